"""Market evidence for listings: the latest earlier sales of similar-sized homes in the same ward.

A ward's sales are cut into bands of area and, within a band, into slices of
time that hold about equally many sales.  A listing looks through the slice
that its date falls into, from its date back.  The few listings that haven't
found enough there go on to the slice before, and so on.  So a ward with a
large share of all sales is spread over many tasks, and no listing is compared
with all sales of its ward.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize

#: A comparable home's area differs by at most a fifth from the listing's.
AREA_PARTS = 5
MOST_SALES = 5
#: Listings of a band are at most so many times as large as its smallest.
BAND_RATIO = 1.5
#: Sales of a slice (or those of one day, if they are more) and listings searched together in it.
SLICE_SALES = 50_000
SLICE_LISTINGS = 100_000

CELL = ["ward", "band", "slice"]


def _band(area: Column) -> Column:
    return F.floor(F.log(area) / math.log(BAND_RATIO)).cast("int")


def _banded_sales(sales: DataFrame, slice_sales: int) -> DataFrame:
    """Each sale in every band whose listings it can be compared with, and in its slice, counted from 1."""
    least, most = _band(F.col("area") / (1 + 1 / AREA_PARTS) * (1 - 1e-9)), _band(F.col("area") / (1 - 1 / AREA_PARTS) * (1 + 1e-9))
    banded = sales.withColumns({"band": F.explode(F.sequence(least, most)), "day": F.to_date("sold_at")})
    earlier = Window.partitionBy("ward", "band").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    days = banded.groupBy("ward", "band", "day").agg(F.count(F.lit(1)).alias("n"))
    number = F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / slice_sales)
    change = F.when(number != F.coalesce(F.lag(number).over(Window.partitionBy("ward", "band").orderBy("day")), F.lit(-1)), 1).otherwise(0)
    upto = Window.partitionBy("ward", "band").orderBy("day")
    slices = days.withColumn("change", change).select("ward", "band", "day", F.sum("change").over(upto).cast("int").alias("slice"))
    return banded.join(slices, ["ward", "band", "day"]).drop("day")


def _first_slices(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the latest slice that has a sale before the listing, 0 if there is none; wards and bands without sales are left out."""
    starts = sales.groupBy(*CELL).agg(F.min("sold_at").alias("start")).groupBy("ward", "band").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    found = F.size(F.filter("starts", lambda start: start < F.col("listed_at")))
    return listings.join(starts, ["ward", "band"]).withColumn("slice", found).drop("starts")


def _search(most: int):
    """Look through one slice for a group of listings, from each one's date back."""

    def run(listings: pa.Table, sales: pa.Table) -> pa.Table:
        sales = sales.sort_by([("sold_at", "ascending"), ("sale_id", "ascending")])
        area, property_id = sales["area"].to_numpy(), sales["sold_property"].fill_null(0).to_numpy()
        known = sales["sold_property"].is_valid().to_numpy()
        own_area, own_property = listings["area"].to_numpy(), listings["Property_ID"].fill_null(0).to_numpy()
        own_known = listings["Property_ID"].is_valid().to_numpy()
        at = np.searchsorted(sales["sold_at"].cast(pa.int64()).to_numpy(), listings["listed_at"].cast(pa.int64()).to_numpy(), side="left")
        found = listings["found"].to_numpy().copy()
        left = np.arange(len(found))
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(left):
            at[left] -= 1
            left = left[at[left] >= 0]
            sale = at[left]
            similar = AREA_PARTS * np.abs(area[sale] - own_area[left]) <= own_area[left]
            similar &= ~(known[sale] & own_known[left] & (property_id[sale] == own_property[left]))
            hit = left[similar]
            found[hit] += 1
            hits.append((hit, at[hit], found[hit]))
            left = left[found[left] < most]
        listing, sale, rank = (np.concatenate(x) if hits else np.zeros(0, dtype=np.int64) for x in (zip(*hits) if hits else [[]] * 3))
        matched = listings.take(pa.array(listing)).set_column(listings.column_names.index("found"), "found", pa.array(rank.astype(np.int32)))
        for name in ("sale_id", "sold_at", "price"):
            matched = matched.append_column(name, sales[name].take(pa.array(sale)))
        more = pc.and_(pa.array(found < most), pc.greater(listings["slice"], 1))
        rest = listings.set_column(listings.column_names.index("found"), "found", pa.array(found)).filter(more)
        for name in ("sale_id", "sold_at", "price"):
            rest = rest.append_column(name, pa.nulls(rest.num_rows, sales[name].type))
        return pa.concat_tables([matched, rest]).drop_columns(["part"])

    return run


def comparable_sales(listings: DataFrame, sales: DataFrame, most: int = MOST_SALES, slice_sales: int = SLICE_SALES, slice_listings: int = SLICE_LISTINGS) -> DataFrame:
    """For each row of `listings` the latest `most` comparable sales before it, in rows of their own.

    `listings` holds Property_ID, listed_at, ward and area; `sales` sale_id,
    sold_property, sold_at, ward, area and price.  Areas are finite and above
    0; only the two property ids may be null.  A sale is comparable if it is of the
    same ward, earlier, of similar area and not of the same property.

    Returns Property_ID, listed_at, rank (1 for the latest; ties: the larger
    sale_id), sale_id, sold_at and price.  Repeated listings get their sales
    each; a listing without comparable sales has no row.
    """
    sales = materialize(_banded_sales(sales, slice_sales), "banded-sales")
    searching = _first_slices(listings.withColumns({"band": _band(F.col("area")), "found": F.lit(0)}), sales)
    columns = ["Property_ID", "listed_at", "area", *CELL, "found"]
    searching = materialize(searching.select(*columns), "searching").where("slice > 0")
    types = dict(searching.dtypes) | dict(sales.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*columns, "sale_id", "sold_at", "price"])
    found = None
    while found is None or not searching.isEmpty():
        groups = searching.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / slice_listings).cast("int").alias("parts"))
        spread = searching.join(groups, CELL).withColumn("part", F.pmod(F.xxhash64("Property_ID", "listed_at", "area", F.monotonically_increasing_id()), F.col("parts")).cast("int"))
        copied = sales.join(groups, CELL).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        cells = [*CELL, "part"]
        result = spread.select(*columns, "part").groupBy(*cells).cogroup(copied.drop("parts").groupBy(*cells)).applyInArrow(_search(most), schema)
        result = materialize(result, "comparables")
        matched = result.where("sale_id IS NOT NULL").select("Property_ID", "listed_at", F.col("found").alias("rank"), "sale_id", "sold_at", "price")
        found = matched if found is None else found.unionByName(matched)
        searching = result.where("sale_id IS NULL").select(*columns).withColumn("slice", F.col("slice") - 1)
    return found
