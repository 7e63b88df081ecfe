"""Per-tier, per-ward counts kept current as listings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators import tiers, versions
from tierlens.sources.tables import load
from tierlens.streaming.source import job_dirs, listings_stream, publish_each_batch


def start_ward_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, available_now: bool = True):
    """Start the running counts; each arriving row takes its property's current tier.

    The current tiers are a static table joined to the stream on
    Property_ID (a shuffle join: the table grows with the properties).
    """
    current = tiers.current_tiers(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))
    stream = listings_stream(spark, data_dir).select("Property_ID", "Ward")
    labelled = stream.join(current.select("Property_ID", "Cluster_Label"), "Property_ID", "inner")
    counts = (
        labelled.where(F.col("Cluster_Label").isNotNull() & F.col("Ward").isNotNull())
        .groupBy("Cluster_Label", "Ward")
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    checkpoint, output = job_dirs(spark, "stream-wards", work_dir)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_each_batch(output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), output


def stream_ward_distribution(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ward-count stream over everything that has arrived and return the counts."""
    query, output = start_ward_stream(spark, data_dir, work_dir)
    query.awaitTermination()
    return versions.read_current(spark, output).select("Cluster_Label", "Ward", "Count")
