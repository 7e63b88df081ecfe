"""Jobs over the listings alone: shape, validity, features, scaling, repeats, KPIs, places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.numeric import all_usable
from tierlens.functions.vectors import array_of
from tierlens.operators import dedup, geo, reports, versions
from tierlens.operators.scaler import Scaler, fit_statistics, standardize
from tierlens.operators.sizing import scratch_path
from tierlens.schema import LISTING_COLUMNS, MEASURES
from tierlens.sources.listings import quarantined_rows, read_listings, usable_rows
from tierlens.sources.tables import load

USABLE_SQL = " AND ".join(f"isfinite({m})" for m in MEASURES)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, rows usable for clustering and the number of measures, in one pass."""
    listings = read_listings(spark, data_dir)
    return listings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(all_usable(), F.lit(1))).alias("usable_rows"),
    ).withColumn("features", F.lit(len(MEASURES)).cast("int"))


TABLE_SHAPE_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {USABLE_SQL})::BIGINT AS usable_rows,
       8::INT AS features
FROM listings
"""


def read_properties(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The usable listings rows, all columns unchanged; fails naming a missing required column.

    Rows that fail the check are written by ``quarantine_listings``.
    """
    quarantine_listings(spark, data_dir, quarantine_dir)
    return usable_rows(read_listings(spark, data_dir)).select(*LISTING_COLUMNS)


READ_PROPERTIES_SQL = f"SELECT * FROM listings WHERE {USABLE_SQL}"


def quarantine_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that cannot be clustered, naming the first bad measure; written for inspection.

    The quarantined rows become the current version (see ``versions``) of
    ``out_dir``, by default a new folder in the shared folder, and are
    returned read back.
    """
    rows = quarantined_rows(read_listings(spark, data_dir))
    return spark.read.parquet(versions.publish(spark, out_dir or scratch_path(spark, "quarantine"), rows.write.parquet))


_BAD = " ".join(
    f"WHEN NOT isfinite({m}) OR {m} IS NULL THEN '{m}'" for m in MEASURES
)
_PROBLEM = " ".join(
    f"WHEN {m} IS NULL THEN 'null' WHEN isnan({m}) THEN 'nan' WHEN isinf({m}) THEN 'infinite'" for m in MEASURES
)
QUARANTINE_LISTINGS_SQL = f"""
SELECT Property_ID, ingested_at,
       CASE {_BAD} END AS bad_feature,
       CASE {_PROBLEM} END AS problem,
       ({' + '.join(f"CASE WHEN isfinite({m}) THEN 0 ELSE 1 END" for m in MEASURES)})::INT AS bad_count
FROM listings
WHERE NOT coalesce({USABLE_SQL}, false)
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property_ID and the eight measures as one array, unchanged (null, NaN and infinities stay)."""
    listings = read_listings(spark, data_dir)
    return listings.select("Property_ID", array_of(MEASURES).alias("features"))


SELECT_FEATURES_SQL = f"SELECT Property_ID, [{', '.join(MEASURES)}]::DOUBLE[] AS features FROM listings"


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each measure over the usable rows (1.0 if constant)."""
    stats = fit_statistics(usable_rows(read_listings(spark, data_dir)))
    return stats.select("feature", F.col("position").cast("int"), F.col("n").cast("long"), "mean", "scale")


FIT_SCALER_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS feature, {i}::INT AS position, count(*)::BIGINT AS n, avg({m}) AS mean,
       CASE WHEN min({m}) = max({m}) THEN 1.0 ELSE stddev_pop({m}) END AS scale
FROM listings WHERE {USABLE_SQL}"""
    for i, m in enumerate(MEASURES)
)


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable row's Property_ID and its eight z-scores with the fitted population statistics."""
    rows = usable_rows(read_listings(spark, data_dir))
    return standardize(rows, Scaler.fit(rows))


STANDARDIZE_SQL = f"""
WITH u AS (SELECT * FROM listings WHERE {USABLE_SQL}),
s AS (SELECT {', '.join(f"avg({m}) AS m{i}, stddev_pop({m}) AS s{i}, min({m}) = max({m}) AS c{i}" for i, m in enumerate(MEASURES))} FROM u)
SELECT Property_ID,
       [{', '.join(f"CASE WHEN c{i} THEN 0.0 ELSE ({m} - m{i}) / s{i} END" for i, m in enumerate(MEASURES))}]::DOUBLE[] AS z
FROM u, s
"""


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct listings row over all fifteen columns."""
    return dedup.drop_repeated_rows(load(spark, data_dir, "listings").select(*LISTING_COLUMNS))


DROP_REPEATED_ROWS_SQL = "SELECT DISTINCT * FROM listings"


def latest_listing_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's latest snapshot by listed_at (null earliest), then ingested_at."""
    return dedup.latest_per_key(load(spark, data_dir, "listings").select(*LISTING_COLUMNS))


LATEST_LISTING_PER_PROPERTY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Property_ID
                               ORDER BY listed_at DESC NULLS LAST, ingested_at DESC,
                                        {', '.join(f'{c} DESC NULLS LAST' for c in LISTING_COLUMNS[1:] if c not in ('listed_at', 'ingested_at'))}) AS rn
  FROM listings WHERE Property_ID IS NOT NULL)
WHERE rn = 1
"""


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean sale price in crore and mean yield over all listings rows, unrounded."""
    return reports.portfolio_kpis(load(spark, data_dir, "listings"))


PORTFOLIO_KPIS_SQL = """
SELECT count(*)::BIGINT AS total_properties,
       avg(Sale_Price_INR) FILTER (WHERE NOT isnan(Sale_Price_INR)) / 1e7 AS avg_price_cr,
       avg(Investment_Yield_Pct) FILTER (WHERE NOT isnan(Investment_Yield_Pct)) AS avg_yield
FROM listings
"""


def unmatched_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward texts the gazetteer cannot place exactly, with their listings row counts."""
    return geo.unmatched_wards(load(spark, data_dir, "listings"), load(spark, data_dir, "wards"))


UNMATCHED_WARDS_SQL = """
SELECT Ward, count(*)::BIGINT AS rows FROM listings
WHERE Ward IS NOT NULL AND Ward NOT IN (SELECT Ward FROM wards)
GROUP BY Ward
"""


def geocode_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listings row at its ward's centroid by exact name, or at the default point."""
    listings = load(spark, data_dir, "listings").select("Property_ID", "Ward")
    return geo.geocode(listings, load(spark, data_dir, "wards"))


GEOCODE_WARDS_SQL = """
SELECT l.Property_ID, l.Ward, coalesce(w.Latitude, 19.08) AS Latitude, coalesce(w.Longitude, 72.88) AS Longitude
FROM listings l LEFT JOIN wards w ON l.Ward = w.Ward
"""


def jittered_listings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All listings columns plus jittered Latitude and Longitude (noise keyed on the whole row)."""
    listings = load(spark, data_dir, "listings").select(*LISTING_COLUMNS)
    return geo.jitter(geo.geocode(listings, load(spark, data_dir, "wards")), LISTING_COLUMNS, seed)


def jitter_coordinates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Geocoded listings spread by repeatable Gaussian noise (0.008 degrees per axis)."""
    return jittered_listings(spark, data_dir, seed).select("Property_ID", "Ward", "Latitude", "Longitude")
