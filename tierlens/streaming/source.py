"""Listings as a file stream, with the schema taken from the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlens.operators import versions
from tierlens.operators.current_table import MarkerFolder
from tierlens.operators.sizing import scratch_path


def listings_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams every ``listings*.parquet`` file of ``data_dir``; files added later are picked up.

    No watermark is set: a row that arrives months after it was listed is
    processed like any other, so nothing is dropped for lateness.
    """
    pattern = f"{data_dir.rstrip('/')}/listings*.parquet"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def job_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    """(checkpoint folder, output folder) of a streaming job; a new pair unless ``work_dir`` is given."""
    base = (work_dir or scratch_path(spark, name)).rstrip("/")
    return f"{base}/checkpoint", f"{base}/output"


def fixed_run(spark: SparkSession, checkpoint: str, run_id: int) -> int:
    """The run that the stream with this checkpoint began with: ``run_id`` at its first start, the same one ever after."""
    folder = MarkerFolder(spark, checkpoint.rpartition("/")[0])
    folder.ensure_root()
    if "run_id" not in folder.names():
        folder.create_exclusive("run_id", str(run_id))
    return int(folder.read_text("run_id"))


def publish_each_batch(folder: str):
    """A ``foreachBatch`` function that makes the batch's full result the current one of ``folder`` (see ``versions``)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        versions.publish(batch.sparkSession, folder, batch.write.parquet, batch=epoch_id)

    return write
