"""How far two groups of rows lie apart in each measure: the largest gap between their distribution functions.

Equal values are counted first, then sorted in ranges of (measure, value).
The rows up to a value are those of the earlier ranges and those before it in
its own, so no measure has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize


def distribution_gaps(values: DataFrame) -> DataFrame:
    """Per feature: old_rows, new_rows and drift, the two-sample Kolmogorov-Smirnov distance (null if a group has no rows).

    `values` holds feature, value and is_old, none null or NaN.
    """
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    old, new = F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
    counted = values.groupBy("feature", "value").agg(old, new)
    ranged = materialize(counted.repartitionByRange(parts, "feature", "value").withColumn("range", F.spark_partition_id()), "ranged")
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    sums = ranged.groupBy("feature", "range").agg(F.sum("old").alias("o"), F.sum("new").alias("n"))
    sums = sums.select(
        "feature", "range", F.coalesce(F.sum("o").over(earlier), F.lit(0)).alias("old_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("new_before"),
        F.sum("o").over(whole).alias("old_rows"), F.sum("n").over(whole).alias("new_rows"),
    )
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = ranged.withColumns({"old": F.sum("old").over(upto), "new": F.sum("new").over(upto)}).join(sums, ["feature", "range"])
    share = lambda kind: F.when(F.col(f"{kind}_rows") > 0, (F.col(kind) + F.col(f"{kind}_before")) / F.col(f"{kind}_rows"))
    return shares.groupBy("feature").agg(F.first("old_rows").alias("old_rows"), F.first("new_rows").alias("new_rows"), F.max(F.abs(share("old") - share("new"))).alias("drift"))
