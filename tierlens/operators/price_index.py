"""A repeat-sales price index: how prices of the same homes changed from sale to sale.

A pair of sales tells the growth between its two quarters.  The growths of all
quarters follow by least squares, and are drawn towards a prior, so that
quarters with few sales stay steady: the market's towards none, a ward's
towards the market's.  Pairs are counted and added up by their two quarters
first, so a solution takes a small table however many sales there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKET = "All"
#: How much a growth is drawn towards its prior, in pairs of sales.
MARKET_RIDGE, WARD_RIDGE = 1.0, 10.0


def quarter_number(time: Column) -> Column:
    """Quarters since year 0 of a timestamp's date in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time.cast("timestamp_ltz")) / 86400).cast("int"))
    return F.year(day) * 4 + F.quarter(day) - 1


def sale_pairs(sales: DataFrame) -> DataFrame:
    """Successive sales of each property: ward (the later sale's), the two quarters, and the logarithm of the price ratio.

    `sales` holds property, sale_id, sold_at, ward and price, none null.
    """
    before = F.lag(F.struct("sold_at", "price")).over(Window.partitionBy("property").orderBy("sold_at", "sale_id"))
    paired = sales.withColumn("before", before).where("before IS NOT NULL")
    return paired.select("ward", quarter_number(F.col("before.sold_at")).alias("start"), quarter_number(F.col("sold_at")).alias("end"), F.log(F.col("price") / F.col("before.price")).alias("growth"))


def fitted_growths(pairs: Iterable[tuple[int, int, int, float]], prior: np.ndarray, ridge: float) -> np.ndarray:
    """The growth of each quarter after the first, from rows (start, end, pairs, sum of their growths), quarters counted from 0."""
    squares, sums = ridge * np.eye(len(prior)), ridge * prior
    for start, end, n, growth in pairs:
        squares[start:end, start:end] += n
        sums[start:end] += growth
    return np.linalg.solve(squares, sums)


def price_index(pairs: DataFrame) -> DataFrame:
    """Ward, quarter_start, price_index (100 in the first quarter) and pairs, for each ward and for MARKET."""
    spark = pairs.sparkSession
    held = pairs.groupBy("ward", "start", "end").agg(F.count(F.lit(1)).alias("n"), F.sum("growth").alias("growth"))
    market = held.groupBy("start", "end").agg(F.sum("n").alias("n"), F.sum("growth").alias("growth")).collect()  # a row for two quarters
    schema = "Ward string, quarter int, price_index double, pairs bigint"
    if not market:
        return spark.createDataFrame([], "Ward string, quarter_start date, price_index double, pairs bigint")
    first, last = min(r.start for r in market), max(r.end for r in market)
    common = fitted_growths([(r.start - first, r.end - first, r.n, r.growth) for r in market], np.zeros(last - first), MARKET_RIDGE)

    def levels(ward: str, growths: np.ndarray, n: int) -> pd.DataFrame:
        index = 100 * np.exp(np.concatenate(([0.0], np.cumsum(growths))))
        return pd.DataFrame({"Ward": ward, "quarter": np.arange(first, last + 1), "price_index": index, "pairs": n})

    def ward_index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = zip(rows["start"] - first, rows["end"] - first, rows["n"], rows["growth"])
        return levels(key[0], fitted_growths(own, common, WARD_RIDGE), int(rows["n"].sum()))

    wards = held.groupBy("ward").applyInPandas(ward_index, schema)
    whole = spark.createDataFrame(levels(MARKET, common, sum(r.n for r in market)), schema)
    start = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    return wards.unionByName(whole).select("Ward", start.alias("quarter_start"), "price_index", "pairs")
