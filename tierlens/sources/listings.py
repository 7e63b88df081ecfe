"""Listings: required-column checks, usable rows and the quarantine of bad rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.numeric import all_usable, is_finite_value, value_problem
from tierlens.schema import MEASURES, REQUIRED_LISTING_COLUMNS
from tierlens.sources.tables import load


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail naming the first required column the frame lacks (bound by name)."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise MissingColumnError(f"required column missing: {name}")


def with_measures_as_double(df: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    return df.withColumns({m: F.col(m).cast("double") for m in measures})


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with the required columns checked and measures cast to double."""
    df = load(spark, data_dir, "listings")
    require_columns(df, REQUIRED_LISTING_COLUMNS)
    return with_measures_as_double(df)


def usable_rows(listings: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Rows whose measures are all non-null, not NaN and finite; repeats stay."""
    return listings.where(all_usable(measures))


def quarantined_rows(listings: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Rows that cannot be clustered, with the first bad measure and its problem.

    ``bad_count`` is the number of failing measures.  Zero and extreme finite
    values are accepted.  Together with ``usable_rows`` this covers every row.
    """
    bad_feature = F.coalesce(*[F.when(~is_finite_value(m), F.lit(m)) for m in measures])
    problem = F.coalesce(*[value_problem(m) for m in measures])
    bad_count = reduce(lambda a, b: a + b, [F.when(is_finite_value(m), 0).otherwise(1) for m in measures])
    return (
        listings.where(~all_usable(measures))
        .select(
            "Property_ID",
            "ingested_at",
            bad_feature.alias("bad_feature"),
            problem.alias("problem"),
            bad_count.cast("int").alias("bad_count"),
        )
    )
