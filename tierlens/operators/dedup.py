"""Removing feed repeats and keeping each property's latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeated_rows(listings: DataFrame) -> DataFrame:
    """One row per distinct listings row over all columns (null = null, NaN = NaN).

    A hash aggregation on all columns, so copies combine on the map side.
    """
    return listings.dropDuplicates()


def latest_per_key(rows: DataFrame, key: str = "Property_ID") -> DataFrame:
    """Each key's row with the latest listed_at (null earliest), then latest ingested_at.

    ``max`` over a struct led by (listed_at, ingested_at) is a partial
    aggregation: a key with very many snapshots is reduced on the map side
    instead of being sorted in a single task.  Rows with a null key are dropped.
    """
    others = [c for c in rows.columns if c not in (key, "listed_at", "ingested_at")]
    best = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("listed_at", "ingested_at", *others)).alias("_r"))
    )
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in rows.columns if c != key]).select(*rows.columns)
