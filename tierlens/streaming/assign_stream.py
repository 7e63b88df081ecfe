"""Assign arriving listings to a saved run's tiers, appending to a sink exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators.saved_runs import SavedRun
from tierlens.plans.run_jobs import default_scoring_run, label_scored
from tierlens.sources.tables import load
from tierlens.streaming.source import fixed_run, job_dirs, listings_stream


def start_assign_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, run_id: int | None = None, available_now: bool = True):
    """Start the stream; returns (query, output folder).  The run is fixed for the stream's life."""
    records = load(spark, data_dir, "run_records")
    checkpoint, output = job_dirs(spark, "stream-assign", work_dir)
    rid = fixed_run(spark, checkpoint, run_id if run_id is not None else default_scoring_run(records))
    run = SavedRun.load(load(spark, data_dir, "run_scalers"), load(spark, data_dir, "run_centres"), rid)
    stream = listings_stream(spark, data_dir)
    scored = label_scored(run.assign(stream), records, rid)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output), output


def stream_assign_listings(spark: SparkSession, data_dir: str, work_dir: str | None = None, run_id: int | None = None) -> DataFrame:
    """Run the assignment stream over everything that has arrived and return the sink's rows."""
    query, output = start_assign_stream(spark, data_dir, work_dir, run_id)
    query.awaitTermination()
    return spark.read.parquet(output).select("Property_ID", "Cluster_ID", "distance", "Cluster_Label")
