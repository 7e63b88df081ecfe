"""Tier assignments: current tier per property, tier naming and run comparisons.

All per-property reductions are hash aggregations (partial on the map side),
so a property or a run holding a large share of the rows never lands whole
in one task; per-run windows only ever see one row per cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.numeric import nan_to_null
from tierlens.operators.sizing import bounded_broadcast
from tierlens.schema import PRICE_MEASURE, TIER_NAMES


def distinct_assignments(assignments: DataFrame) -> DataFrame:
    """One row per (Property_ID, run_id); such rows are copies of each other."""
    return assignments.select("Property_ID", "run_id", "Cluster_ID", "Cluster_Label").dropDuplicates(
        ["Property_ID", "run_id"]
    )


def current_tiers(assignments: DataFrame, run_records: DataFrame) -> DataFrame:
    """Each assigned property's row from the latest-finished run covering it.

    Equal finish times go to the larger run_id.  Assignments of runs without
    a record are ignored.  The choice is a ``max`` over a struct ordered by
    (finished_at, run_id), which Spark aggregates partially before the
    shuffle.
    """
    runs = bounded_broadcast(run_records.select("run_id", "finished_at"))
    latest = (
        assignments.join(runs, "run_id", "inner")
        .groupBy("Property_ID")
        .agg(F.max(F.struct("finished_at", "run_id", "Cluster_ID", "Cluster_Label")).alias("c"))
    )
    return latest.select("Property_ID", "c.run_id", "c.finished_at", "c.Cluster_ID", "c.Cluster_Label")


def attach_current_tier(listings: DataFrame, current: DataFrame) -> DataFrame:
    """Every listings row with its property's current Cluster_ID and Cluster_Label.

    Rows with a null Property_ID cannot match and skip the join, so they do
    not pile into one shuffle partition.  A property may hold many rows;
    adaptive skew-join handling splits such a partition on the listings side.
    """
    tiers = current.select("Property_ID", "Cluster_ID", "Cluster_Label")
    keyed = listings.where(F.col("Property_ID").isNotNull()).join(tiers, "Property_ID", "left")
    unkeyed = listings.where(F.col("Property_ID").isNull()).withColumns(
        {"Cluster_ID": F.lit(None).cast("int"), "Cluster_Label": F.lit(None).cast("string")}
    )
    return keyed.select(*listings.columns, "Cluster_ID", "Cluster_Label").unionByName(unkeyed)


def cluster_mean_price(assignments: DataFrame, listings: DataFrame, measure: str = PRICE_MEASURE) -> DataFrame:
    """Per (run_id, Cluster_ID): joined listings rows and their unscaled mean price.

    Listings are first reduced to one row per property (rows, sum and count
    of valid prices), so the join that follows is one-to-few whatever the
    number of re-listings; NaN and null prices are skipped.
    """
    value = nan_to_null(measure)
    per_property = (
        listings.where(F.col("Property_ID").isNotNull())
        .groupBy("Property_ID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(value).alias("price_sum"),
            F.count(value).alias("price_n"),
        )
    )
    assigned = assignments.select("Property_ID", "run_id", "Cluster_ID").dropDuplicates(["Property_ID", "run_id"])
    return (
        assigned.join(per_property, "Property_ID", "left")
        .groupBy("run_id", "Cluster_ID")
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("rows"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_n").alias("price_n"),
        )
        .select(
            "run_id",
            "Cluster_ID",
            "rows",
            F.when(F.col("price_n") > 0, F.col("price_sum") / F.col("price_n")).alias("mean_price_per_sqft"),
        )
    )


def rank_tiers(cluster_means: DataFrame, names: list[str] = TIER_NAMES) -> DataFrame:
    """Name each run's clusters by ascending mean price (null means last, ties by lower ID).

    A run with more clusters than names fails instead of inventing a name.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("mean_price_per_sqft").asc_nulls_last(), F.col("Cluster_ID"))
    position = F.row_number().over(w)
    name_array = F.array(*[F.lit(n) for n in names])
    return cluster_means.select("run_id", "Cluster_ID", position.cast("int").alias("position")).select(
        "run_id",
        "Cluster_ID",
        "position",
        F.when(
            F.col("position") <= len(names), F.element_at(name_array, F.col("position"))
        ).otherwise(F.raise_error(F.concat(F.lit("more clusters than tier names in run "), F.col("run_id").cast("string")))).alias("Cluster_Label"),
    )


def label_rows_of_run(listings: DataFrame, assignments: DataFrame, ranks: DataFrame, run_id: int) -> DataFrame:
    """Listings rows assigned by ``run_id``, with Cluster_ID and the price-ordered tier name."""
    of_run = (
        assignments.where(F.col("run_id") == F.lit(run_id))
        .select("Property_ID", "Cluster_ID")
        .dropDuplicates(["Property_ID"])
    )
    names = bounded_broadcast(ranks.where(F.col("run_id") == F.lit(run_id)).select("Cluster_ID", "Cluster_Label"))
    return (
        listings.select("Property_ID")
        .where(F.col("Property_ID").isNotNull())
        .join(of_run, "Property_ID", "inner")
        .join(names, "Cluster_ID", "left")
        .select("Property_ID", "Cluster_ID", "Cluster_Label")
    )


def cluster_sizes(assignments: DataFrame, run_records: DataFrame) -> DataFrame:
    """Distinct properties per (run_id, Cluster_ID, Cluster_Label) and their share of the run."""
    distinct = distinct_assignments(assignments)
    sizes = distinct.groupBy("run_id", "Cluster_ID", "Cluster_Label").agg(F.count(F.lit(1)).alias("properties"))
    totals = distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("run_properties"))
    runs = bounded_broadcast(run_records.select("run_id", "finished_at"))
    return (
        sizes.join(totals, "run_id")
        .join(runs, "run_id", "left")
        .select(
            "run_id",
            "finished_at",
            "Cluster_ID",
            "Cluster_Label",
            "properties",
            (F.col("properties") / F.col("run_properties")).alias("share"),
        )
    )


def tier_transitions(assignments: DataFrame, run_records: DataFrame) -> DataFrame:
    """Properties per (earlier run, later run, label there, label here).

    Runs are ordered by (finished_at, run_id); each property counts once per
    run pair.  A property's few runs are gathered in one array, equal arrays
    are counted, and only the different ones are expanded into pairs.
    """
    runs = bounded_broadcast(run_records.select("run_id", "finished_at"))
    step = F.struct("finished_at", "run_id", "Cluster_Label")
    histories = assignments.join(runs, "run_id", "inner").groupBy("Property_ID").agg(F.sort_array(F.collect_set(step)).alias("steps"))
    counted = histories.where(F.size("steps") > 1).groupBy("steps").agg(F.count(F.lit(1)).alias("n"))
    later = lambda a, i: F.transform(F.slice("steps", i + 2, F.size("steps")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = counted.select(F.explode(F.flatten(F.transform("steps", later))).alias("p"), "n")
    named = [F.col(f"p.{side}.{field}").alias(f"{name}_{side}") for field, name in (("run_id", "run"), ("Cluster_Label", "label")) for side in "ab"]
    return pairs.select(*named, "n").groupBy("run_a", "run_b", "label_a", "label_b").agg(F.sum("n").alias("properties"))


def unassigned_listings(listings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Listings rows whose Property_ID has no assignment in any run (null IDs included)."""
    assigned = assignments.select("Property_ID").where(F.col("Property_ID").isNotNull()).distinct()
    cols = ["Property_ID", "Ward", "listed_at", "ingested_at"]
    keyed = listings.where(F.col("Property_ID").isNotNull()).join(assigned, "Property_ID", "left_anti").select(*cols)
    return keyed.unionByName(listings.where(F.col("Property_ID").isNull()).select(*cols))
