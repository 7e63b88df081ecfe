"""Exact order statistics per group without sorting a whole group in one task.

Equal values are counted first, so a frequent value is one row.  The counts
are range-partitioned on (group, value), so a group holding a large share of
the rows spreads over many partitions in value order.  Adding up each
partition's counts gives its rank offset within the group; the wanted rank
then falls into one known partition, where a window over that partition's
values alone picks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize


def value_at_rank(rows: DataFrame, group: str | list[str], value: str, rank: F.Column) -> DataFrame:
    """Per group: the value at 1-based ``rank`` (an expression of ``n``) in ascending order.

    ``rows`` holds the ``group`` columns and ``value`` (no nulls in any of
    them).  Returns ``group``, ``n`` (rows), ``picked``, ``lowest`` and
    ``highest``.
    """
    keys = [group] if isinstance(group, str) else list(group)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = materialize(counted.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id()), "ranged")
    per_part = ranged.groupBy(*keys, "_pid").agg(F.sum("_rows").alias("_cnt"), F.min(value).alias("_low"), F.max(value).alias("_high"))
    whole = Window.partitionBy(*keys)
    targets = (
        per_part.withColumn("_end", F.sum("_cnt").over(whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumns({"n": F.sum("_cnt").over(whole), "lowest": F.min("_low").over(whole), "highest": F.max("_high").over(whole)})
        .withColumn("_local", rank - F.col("_end") + F.col("_cnt"))
        .where("_local > 0 AND _local <= _cnt")
        .select(*keys, "_pid", "n", "lowest", "highest", "_local")
    )
    upto = Window.partitionBy(*keys, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(targets, [*keys, "_pid"])
        .withColumn("_upto", F.sum("_rows").over(upto))
        .where("_local <= _upto AND _local > _upto - _rows")
        .select(*keys, "n", F.col(value).alias("picked"), "lowest", "highest")
    )
