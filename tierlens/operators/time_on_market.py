"""How long homes take to sell, with those still unsold counted while they are watched (the product-limit estimate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def durations(listed: DataFrame, sales: DataFrame, end_micros: int) -> DataFrame:
    """Add to each home (Property_ID, listed, ...) the whole days until its first later sale, or else until the end, and whether it was sold.

    `listed`, and `sold` in `sales` (Property_ID, sold), are microseconds.
    """
    later = F.when(F.col("sold") > F.col("listed"), F.col("sold"))
    homes = listed.join(sales, "Property_ID", "left").groupBy(*listed.columns).agg(F.min(later).alias("sold"))
    days = F.floor((F.coalesce("sold", F.lit(end_micros)) - F.col("listed")) / DAY_MICROS).cast("int")
    return homes.select(*listed.columns, days.alias("days"), F.col("sold").isNotNull().alias("is_sold"))


def unsold_shares(homes: DataFrame, group: str) -> DataFrame:
    """Per `group` and number of days on which a home was sold: at_risk, sold and unsold_share.

    Homes are counted by their days first, so a window sees one row for a day.
    """
    counted = homes.groupBy(group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_sold").alias("sold"))
    longer = Window.partitionBy(group).orderBy(F.desc("days"))
    upto = Window.partitionBy(group).orderBy("days")
    rows = counted.withColumn("at_risk", F.sum("n").over(longer)).where("sold > 0")
    return rows.select(group, "days", "at_risk", "sold", F.product(1 - F.col("sold") / F.col("at_risk")).over(upto).alias("unsold_share"))
