"""Headline portfolio figures kept current as listings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlens.operators import reports, versions
from tierlens.streaming.source import job_dirs, listings_stream, publish_each_batch


def start_kpi_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, available_now: bool = True):
    """Start the running aggregate; returns (query, output folder whose current version is the one row)."""
    kpis = reports.portfolio_kpis(listings_stream(spark, data_dir))
    checkpoint, output = job_dirs(spark, "stream-kpis", work_dir)
    writer = kpis.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_each_batch(output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), output


def stream_portfolio_kpis(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the KPI stream over everything that has arrived and return the current row."""
    query, output = start_kpi_stream(spark, data_dir, work_dir)
    query.awaitTermination()
    return versions.read_current(spark, output).select("total_properties", "avg_price_cr", "avg_yield")
