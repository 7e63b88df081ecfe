"""Jobs over tier assignments: current tiers, tier naming, run comparisons, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators import tiers
from tierlens.operators.current_table import merge_all_runs
from tierlens.operators.sizing import scratch_path
from tierlens.schema import LISTING_COLUMNS
from tierlens.sources.tables import load


def current_tier_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assigned property's row from the latest-finished run that covers it."""
    return tiers.current_tiers(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))


CURRENT_TIER_PER_PROPERTY_SQL = """
SELECT Property_ID, run_id, finished_at, Cluster_ID, Cluster_Label FROM (
  SELECT a.Property_ID, a.run_id, r.finished_at, a.Cluster_ID, a.Cluster_Label,
         row_number() OVER (PARTITION BY a.Property_ID ORDER BY r.finished_at DESC, a.run_id DESC) AS rn
  FROM tier_assignments a JOIN run_records r ON a.run_id = r.run_id)
WHERE rn = 1
"""


def segmented_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listings row with its property's current Cluster_ID and Cluster_Label."""
    listings = load(spark, data_dir, "listings").select(*LISTING_COLUMNS)
    current = tiers.current_tiers(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))
    return tiers.attach_current_tier(listings, current)


def read_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmented listings the report works on (row count equals that of listings)."""
    return segmented_listings(spark, data_dir)


SEGMENTED_CTE = f"""
current_tier AS ({CURRENT_TIER_PER_PROPERTY_SQL}),
s AS (
  SELECT l.*, c.Cluster_ID, c.Cluster_Label
  FROM listings l LEFT JOIN current_tier c ON l.Property_ID = c.Property_ID)
"""

READ_SEGMENTED_SQL = f"WITH {SEGMENTED_CTE} SELECT * FROM s"


def cluster_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published (run_id, Cluster_ID): joined listings rows and mean unscaled price per sq ft."""
    return tiers.cluster_mean_price(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "listings"))


CLUSTER_MEAN_PRICE_SQL = """
WITH a AS (SELECT DISTINCT Property_ID, run_id, Cluster_ID FROM tier_assignments)
SELECT a.run_id, a.Cluster_ID, count(l.Property_ID)::BIGINT AS rows,
       avg(l.Price_per_SqFt) FILTER (WHERE NOT isnan(l.Price_per_SqFt)) AS mean_price_per_sqft
FROM a LEFT JOIN listings l ON a.Property_ID = l.Property_ID
GROUP BY a.run_id, a.Cluster_ID
"""


def rank_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's clusters named Value, Premium, Luxury, Ultra Luxury by ascending mean price."""
    return tiers.rank_tiers(cluster_mean_price(spark, data_dir))


RANK_TIERS_SQL = f"""
WITH m AS ({CLUSTER_MEAN_PRICE_SQL}),
r AS (SELECT run_id, Cluster_ID,
             row_number() OVER (PARTITION BY run_id ORDER BY mean_price_per_sqft ASC NULLS LAST, Cluster_ID)::INT AS position
      FROM m)
SELECT run_id, Cluster_ID, position, ['Value', 'Premium', 'Luxury', 'Ultra Luxury'][position] AS Cluster_Label FROM r
"""


def latest_assigning_run(assignments: DataFrame) -> int:
    row = assignments.agg(F.max("run_id").alias("r")).collect()[0]
    if row["r"] is None:
        raise ValueError("no tier assignments")
    return int(row["r"])


def label_segments(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Listings rows assigned by a run (default the largest run_id), with price-ordered tier names."""
    assignments = load(spark, data_dir, "tier_assignments")
    listings = load(spark, data_dir, "listings")
    run = run_id if run_id is not None else latest_assigning_run(assignments)
    ranks = tiers.rank_tiers(tiers.cluster_mean_price(assignments.where(F.col("run_id") == run), listings))
    return tiers.label_rows_of_run(listings, assignments, ranks, run)


LABEL_SEGMENTS_SQL = f"""
WITH ranks AS ({RANK_TIERS_SQL}),
r AS (SELECT max(run_id) AS run_id FROM tier_assignments),
a AS (SELECT DISTINCT t.Property_ID, t.Cluster_ID FROM tier_assignments t JOIN r ON t.run_id = r.run_id)
SELECT l.Property_ID, a.Cluster_ID, k.Cluster_Label
FROM listings l JOIN a ON l.Property_ID = a.Property_ID
JOIN r ON true
LEFT JOIN ranks k ON k.run_id = r.run_id AND k.Cluster_ID = a.Cluster_ID
"""


def cluster_sizes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct properties per run, cluster and stored tier name, with the run's finish time and share."""
    return tiers.cluster_sizes(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))


CLUSTER_SIZES_BY_RUN_SQL = """
WITH d AS (SELECT DISTINCT Property_ID, run_id, Cluster_ID, Cluster_Label FROM tier_assignments),
g AS (SELECT run_id, Cluster_ID, Cluster_Label, count(*) AS properties FROM d GROUP BY ALL),
t AS (SELECT run_id, count(*) AS total FROM d GROUP BY run_id)
SELECT g.run_id, r.finished_at, g.Cluster_ID, g.Cluster_Label, g.properties::BIGINT AS properties,
       g.properties / t.total AS share
FROM g JOIN t USING (run_id) LEFT JOIN run_records r USING (run_id)
"""


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties per (earlier run, later run, earlier label, later label)."""
    return tiers.tier_transitions(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))


TIER_TRANSITION_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT a.Property_ID, a.run_id, r.finished_at, a.Cluster_Label
           FROM tier_assignments a JOIN run_records r USING (run_id))
SELECT x.run_id AS run_a, y.run_id AS run_b, x.Cluster_Label AS label_a, y.Cluster_Label AS label_b,
       count(*)::BIGINT AS properties
FROM d x JOIN d y ON x.Property_ID = y.Property_ID
 AND (x.finished_at < y.finished_at OR (x.finished_at = y.finished_at AND x.run_id < y.run_id))
GROUP BY ALL
"""


def unsegmented_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rows whose property no run has assigned, including rows with a null ID."""
    return tiers.unassigned_listings(load(spark, data_dir, "listings"), load(spark, data_dir, "tier_assignments"))


UNSEGMENTED_LISTINGS_SQL = """
SELECT Property_ID, Ward, listed_at, ingested_at FROM listings l
WHERE Property_ID IS NULL OR NOT EXISTS (SELECT 1 FROM tier_assignments a WHERE a.Property_ID = l.Property_ID)
"""


def upsert_current_tiers(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every published run into a persistent current-tier table, one run at a time.

    The table lives in ``table_dir`` (a new folder under the shared
    checkpoint folder by default); the final snapshot is returned.
    """
    target = table_dir or scratch_path(spark, "current-tiers")
    return merge_all_runs(spark, target, load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))


UPSERT_CURRENT_TIERS_SQL = CURRENT_TIER_PER_PROPERTY_SQL
