"""The persistent current-tier table: order-free, idempotent and resumable merges."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tierlens.operators import current_table, tiers

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _inputs(spark):
    assignments = spark.createDataFrame(
        [
            (1, 10, 0, "Value"), (1, 10, 0, "Value"), (2, 10, 1, "Luxury"), (3, 10, 1, None),
            (1, 20, 2, "Premium"), (2, 20, 0, None), (4, 20, 1, "Value"),
            (4, 30, 0, "Luxury"), (5, 99, 0, "Value"),
        ],
        "Property_ID long, run_id long, Cluster_ID int, Cluster_Label string",
    )
    records = spark.createDataFrame(
        [(10, T0), (20, T0 + dt.timedelta(days=30)), (30, T0 + dt.timedelta(days=30))], "run_id long, finished_at timestamp"
    )
    return assignments, records


def _rows(df):
    return sorted(tuple(r) for r in df.select("Property_ID", "run_id", "Cluster_ID", "Cluster_Label").collect())


def test_merge_equals_current_tiers_in_any_order(spark):
    a, r = _inputs(spark)
    want = _rows(tiers.current_tiers(a, r))
    assert want == [(1, 20, 2, "Premium"), (2, 20, 0, None), (3, 10, 1, None), (4, 30, 0, "Luxury")]
    rows = a.join(r, "run_id")
    for order in ([10, 20, 30], [30, 10, 20]):
        path = tempfile.mkdtemp(prefix="cur-")
        for rid in order:
            out = current_table.merge_run(spark, path, rows.where(F.col("run_id") == rid), rid)
        assert _rows(out) == want
        again = current_table.merge_run(spark, path, rows.where(F.col("run_id") == 20), 20)
        assert _rows(again) == want


def test_resume_after_stop_keeps_committed_state(spark):
    a, r = _inputs(spark)
    path = tempfile.mkdtemp(prefix="cur-")
    rows = a.join(r, "run_id")
    current_table.merge_run(spark, path, rows.where(F.col("run_id") == 10), 10)
    # A snapshot written without its commit marker (a stopped merge) is ignored.
    rows.where(F.col("run_id") == 20).select("Property_ID", "run_id", "finished_at", "Cluster_ID", "Cluster_Label").write.parquet(
        f"{path}/snap-000002-interrupted"
    )
    assert _rows(current_table.read_current(spark, path)) == [(1, 10, 0, "Value"), (2, 10, 1, "Luxury"), (3, 10, 1, None)]
    out = current_table.merge_all_runs(spark, path, a, r)
    assert _rows(out) == _rows(tiers.current_tiers(a, r))
    assert out.groupBy("Property_ID").count().where("count > 1").count() == 0


def test_stop_before_the_marker_is_whole_changes_nothing(spark):
    a, r = _inputs(spark)
    path = tempfile.mkdtemp(prefix="cur-")
    rows = a.join(r, "run_id")
    current_table.merge_run(spark, path, rows.where(F.col("run_id") == 10), 10)
    before = _rows(current_table.read_current(spark, path))
    with open(f"{path}/.draft-stopped", "w"):
        pass  # a marker that a stopped merge had begun
    assert _rows(current_table.read_current(spark, path)) == before
