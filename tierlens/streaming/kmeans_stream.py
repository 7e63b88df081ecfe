"""Tier centres updated incrementally as listings arrive (mini-batch k-means).

The centres start from a saved run, in that run's standardization, each with
the number of properties that the run put in its cluster as its weight.  Each
micro-batch assigns its usable rows to the nearest current centre and moves
every centre to the weighted mean of what it had seen and the batch's
members: with weight ``w`` so far and ``m`` new members of mean ``b``,
``c <- (decay * w * c + m * b) / (decay * w + m)`` and ``w <- decay * w + m``.
A decay below 1 forgets old data geometrically.

The centres after each micro-batch are written as their own folder
``epoch=<id>``; a batch replayed after a failure starts from the previous
epoch's centres and rewrites its own, so the state is exactly-once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.numeric import all_usable
from tierlens.functions.vectors import nearest_centre
from tierlens.operators.saved_runs import SavedRun
from tierlens.plans.run_jobs import default_scoring_run
from tierlens.sources.tables import load
from tierlens.streaming.source import fixed_run, job_dirs, listings_stream

STATE_SCHEMA = "Cluster_ID int, centre array<double>, weight double"


def _read_state(spark: SparkSession, state_dir: str, before_epoch: int, initial: list[tuple[int, list[float], float]]):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                e = int(name[len("epoch=") :])
                if e < before_epoch:
                    epochs.append(e)
    if not epochs:
        return {cid: (np.array(c, dtype=float), w) for cid, c, w in initial}
    rows = spark.read.parquet(f"{state_dir}/epoch={max(epochs)}").collect()
    return {r["Cluster_ID"]: (np.array(r["centre"], dtype=float), r["weight"]) for r in rows}


def start_kmeans_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: int | None = None,
    decay: float = 1.0,
    available_now: bool = True,
):
    """Start the centre updates; returns (query, state folder)."""
    records = load(spark, data_dir, "run_records")
    checkpoint, state_dir = job_dirs(spark, "stream-kmeans", work_dir)
    rid = fixed_run(spark, checkpoint, run_id if run_id is not None else default_scoring_run(records))
    run = SavedRun.load(load(spark, data_dir, "run_scalers"), load(spark, data_dir, "run_centres"), rid)
    members = load(spark, data_dir, "tier_assignments").where(F.col("run_id") == rid).groupBy("Cluster_ID").count()
    sizes = {r["Cluster_ID"]: float(r["count"]) for r in members.where(F.col("Cluster_ID").isin([cid for cid, _ in run.centres])).collect()}
    initial = [(cid, c, sizes.get(cid, 0.0)) for cid, c in run.centres]
    width = len(run.features)
    stream = listings_stream(spark, data_dir).where(all_usable(run.features)).select(run.z_column().alias("z"))

    def update(batch: DataFrame, epoch_id: int) -> None:
        state = _read_state(batch.sparkSession, state_dir, epoch_id, initial)
        centres = [(cid, state[cid][0].tolist()) for cid in sorted(state)]
        near = nearest_centre("z", centres)
        stats = (
            batch.select("z", near["Cluster_ID"].alias("cid"))
            .groupBy("cid")
            .agg(F.count(F.lit(1)).alias("m"), *[F.sum(F.col("z").getItem(i)).alias(f"s{i}") for i in range(width)])
            .collect()
        )
        new = {cid: (c.copy(), w) for cid, (c, w) in state.items()}
        for r in stats:
            c, w = state[r["cid"]]
            m = float(r["m"])
            total = np.array([r[f"s{i}"] for i in range(width)])
            kept = decay * w
            new[r["cid"]] = ((kept * c + total) / (kept + m), kept + m)
        rows = [(cid, [float(v) for v in c], float(w)) for cid, (c, w) in sorted(new.items())]
        batch.sparkSession.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{state_dir}/epoch={epoch_id}"
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), state_dir, rid


def stream_kmeans_update(spark: SparkSession, data_dir: str, work_dir: str | None = None, decay: float = 1.0) -> DataFrame:
    """Run the centre updates over everything that has arrived; return the latest centres.

    Columns: run_id, Cluster_ID, centre (z-space of the run), weight (the run's members and the rows absorbed since).
    """
    query, state_dir, rid = start_kmeans_stream(spark, data_dir, work_dir, decay=decay)
    query.awaitTermination()
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted(int(s.getPath().getName()[6:]) for s in fs.listStatus(root) if s.getPath().getName().startswith("epoch="))
    latest = spark.read.parquet(f"{state_dir}/epoch={epochs[-1]}")
    return latest.select(F.lit(rid).cast("long").alias("run_id"), "Cluster_ID", "centre", "weight")
