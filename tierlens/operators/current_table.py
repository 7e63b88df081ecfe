"""A persistent current-tier table keyed by Property_ID, upserted one run at a time.

Layout of the table folder::

    snap-000001-<id>/      Parquet snapshot written by merge 1
    _commit-000001.json    commit marker: snapshot folder and runs merged so far

A merge reads the latest committed snapshot, combines it with one run's
assignments (a newer run replaces a property's row; equal finish times go
to the larger run_id), writes a new snapshot folder and then the next commit
marker, which is written under another name and renamed when it is whole.  A snapshot without a marker is ignored, so a job stopped at any
point resumes from the last commit without lost or doubled keys, and a run
already listed in the latest marker is skipped.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators.sizing import bounded_broadcast

CURRENT_SCHEMA = "Property_ID bigint, run_id bigint, finished_at timestamp, Cluster_ID int, Cluster_Label string"


class MarkerFolder:
    """Minimal Hadoop FileSystem access for markers (works for any Hadoop-supported store)."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)

    def ensure_root(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._root)]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self.path(name))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_exclusive(self, name: str, text: str) -> None:
        """Create a marker that appears with its whole content or not at all; fails if there is one."""
        draft = self.path(f".draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(self.path(name)) or not self._fs.rename(draft, self.path(name)):
            raise FileExistsError(name)


def latest_commit(fs: MarkerFolder) -> tuple[int, dict | None]:
    """Number and content of the latest commit marker (0 and None before the first)."""
    commits = sorted(n for n in fs.names() if n.startswith("_commit-") and n.endswith(".json"))
    if not commits:
        return 0, None
    name = commits[-1]
    return int(name[len("_commit-") : -len(".json")]), json.loads(fs.read_text(name))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed snapshot (empty, typed, before the first merge)."""
    fs = MarkerFolder(spark, table_dir)
    _, commit = latest_commit(fs)
    if commit is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{table_dir.rstrip('/')}/{commit['snapshot']}")


def merge_run(spark: SparkSession, table_dir: str, run_rows: DataFrame, run_id: int) -> DataFrame:
    """Upsert one run's rows (Property_ID, run_id, finished_at, Cluster_ID, Cluster_Label).

    Returns the table after the merge.  Merging a run already merged is a no-op.
    """
    fs = MarkerFolder(spark, table_dir)
    fs.ensure_root()
    version, commit = latest_commit(fs)
    merged_runs = list(commit["runs"]) if commit else []
    if run_id in merged_runs:
        return read_current(spark, table_dir)
    current = read_current(spark, table_dir)
    incoming = run_rows.select("Property_ID", "run_id", "finished_at", "Cluster_ID", "Cluster_Label")
    combined = (
        current.unionByName(incoming)
        .groupBy("Property_ID")
        .agg(F.max(F.struct("finished_at", "run_id", "Cluster_ID", "Cluster_Label")).alias("c"))
        .select("Property_ID", "c.run_id", "c.finished_at", "c.Cluster_ID", "c.Cluster_Label")
    )
    snapshot = f"snap-{version + 1:06d}-{uuid.uuid4().hex[:12]}"
    combined.write.parquet(f"{table_dir.rstrip('/')}/{snapshot}")
    fs.create_exclusive(
        f"_commit-{version + 1:06d}.json", json.dumps({"snapshot": snapshot, "runs": merged_runs + [run_id]})
    )
    return read_current(spark, table_dir)


def merge_all_runs(spark: SparkSession, table_dir: str, assignments: DataFrame, run_records: DataFrame) -> DataFrame:
    """Merge every run present in ``assignments`` (with a run record), in run_id order."""
    runs = bounded_broadcast(run_records.select("run_id", "finished_at"))
    rows = assignments.join(runs, "run_id", "inner")
    run_ids = sorted(r["run_id"] for r in rows.select("run_id").distinct().collect())
    result = read_current(spark, table_dir)
    for rid in run_ids:
        result = merge_run(spark, table_dir, rows.where(F.col("run_id") == F.lit(rid)), rid)
    return result
