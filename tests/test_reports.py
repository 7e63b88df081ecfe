"""Report semantics: selection scope, stable jitter, tier naming, ordering rules."""

import math

import pytest
from pyspark.sql import functions as F

from tierlens.operators import tiers
from tierlens.plans import listings_jobs, report_jobs, tier_jobs
from tierlens.schema import JITTER_SIGMA


def test_selection_reaches_summary_and_points_but_not_distribution(spark, sf001):
    rep = report_jobs.Report(spark, sf001)
    all_out = rep.select("All")
    lux = rep.select("Luxury")
    assert sorted(map(tuple, lux["ward_distribution"].collect())) == sorted(map(tuple, all_out["ward_distribution"].collect()))
    assert lux["summary"].count() == 1
    assert tuple(lux["summary"].collect()[0]) == tuple(all_out["summary"].where("Cluster_Label = 'Luxury'").collect()[0])
    n_lux = rep.segmented.where("Cluster_Label = 'Luxury'").count()
    assert lux["map_points"].count() == n_lux and lux["yield_price_points"].count() == n_lux
    assert all_out["map_points"].count() == rep.segmented.count()
    assert [r.segment for r in lux["importance"].select("segment").distinct().collect()] == ["Luxury"]
    assert rep.select("Unknown")["summary"].count() == 0


def test_points_do_not_move_between_selections(spark, sf001):
    from collections import Counter

    def bag(df):
        return Counter(repr(tuple("NaN" if isinstance(v, float) and v != v else v for v in r)) for r in df.collect())

    every = bag(report_jobs.map_points(spark, sf001, "All"))
    value = bag(report_jobs.map_points(spark, sf001, "Value"))
    assert value and all(every[k] >= n for k, n in value.items())
    again = bag(report_jobs.map_points(spark, sf001, "All").repartition(7))
    assert again == every


def test_jitter_noise_bounds(spark, sf001):
    plain = listings_jobs.geocode_wards(spark, sf001)
    jit = listings_jobs.jitter_coordinates(spark, sf001)
    n = jit.count()
    assert n == plain.count()
    base = report_jobs.jittered_segmented(spark, sf001)
    stats = (
        base.withColumnsRenamed({"Latitude": "jl", "Longitude": "jo"})
        .join(F.broadcast(spark.read.parquet(f"{sf001}/wards.parquet")), "Ward", "left")
        .select(
            (F.col("jl") - F.coalesce("Latitude", F.lit(19.08))).alias("dl"),
            (F.col("jo") - F.coalesce("Longitude", F.lit(72.88))).alias("do"),
        )
        .agg(F.avg("dl"), F.stddev_pop("dl"), F.avg("do"), F.stddev_pop("do"), F.max(F.greatest(F.abs("dl"), F.abs("do"))))
        .collect()[0]
    )
    bound = 4 * JITTER_SIGMA / math.sqrt(n)
    assert abs(stats[0]) < bound and abs(stats[2]) < bound
    assert abs(stats[1] / JITTER_SIGMA - 1) < 0.05 and abs(stats[3] / JITTER_SIGMA - 1) < 0.05
    assert stats[4] <= 7 * JITTER_SIGMA


def test_tiers_named_by_price_not_by_number(spark):
    means = spark.createDataFrame(
        [(1, 0, 10, 300.0), (1, 1, 10, 100.0), (1, 2, 10, 200.0), (2, 0, 5, 50.0), (2, 1, 5, 50.0), (2, 2, 0, None)],
        "run_id long, Cluster_ID int, rows long, mean_price_per_sqft double",
    )
    got = {(r.run_id, r.Cluster_ID): r.Cluster_Label for r in tiers.rank_tiers(means).collect()}
    assert got == {(1, 1): "Value", (1, 2): "Premium", (1, 0): "Luxury", (2, 0): "Value", (2, 1): "Premium", (2, 2): "Luxury"}


def test_more_clusters_than_names_fails(spark):
    means = spark.createDataFrame([(1, i, 1, float(i)) for i in range(5)], "run_id long, Cluster_ID int, rows long, mean_price_per_sqft double")
    with pytest.raises(Exception, match="more clusters than tier names"):
        tiers.rank_tiers(means).collect()


def test_read_segmented_keeps_every_row(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    seg = tier_jobs.read_segmented(spark, sf001)
    assert seg.count() == listings.count()
    unassigned = tier_jobs.unsegmented_listings(spark, sf001).count()
    assigned_ids = spark.read.parquet(f"{sf001}/tier_assignments.parquet").select("Property_ID").distinct()
    assigned_rows = listings.join(assigned_ids, "Property_ID", "left_semi").count()
    assert unassigned + assigned_rows == listings.count()
