"""Jobs over registered sales: what homes really sell for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlens.functions.numeric import is_finite_value
from tierlens.functions.text import FOLDED_WARD_SQL, folded
from tierlens.operators import comparables, price_index, time_on_market
from tierlens.operators.order_stats import value_at_rank
from tierlens.operators.tiers import current_tiers
from tierlens.plans.tier_jobs import CURRENT_TIER_PER_PROPERTY_SQL
from tierlens.sources.tables import load

#: Deeds up to this price in rupees are nominal (gifts, transfers within a family).
NOMINAL_PRICE = 1000


def real_sales(deeds: DataFrame) -> DataFrame:
    """Deeds with a finite area above 0 and a finite price above the nominal ones."""
    area, price = F.col("Carpet_Area_SqFt"), F.col("Sold_Price_INR")
    return deeds.where(is_finite_value("Carpet_Area_SqFt") & (area > 0) & is_finite_value("Sold_Price_INR") & (price > NOMINAL_PRICE))


def ward_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and calendar quarter (UTC): sales, median price per square foot, and its ratio to the quarter before.

    The median is a price of the data, the lower of the two middle ones.
    Ward spellings that differ in case and white space count as one ward.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("sold_at").cast("timestamp_ltz")) / 86400).cast("int"))
    prices = real_sales(load(spark, data_dir, "sale_deeds")).where("Ward IS NOT NULL").select(
        folded(F.col("Ward")).alias("Ward"),
        F.trunc(day, "quarter").alias("quarter_start"),
        (F.col("Sold_Price_INR") / F.col("Carpet_Area_SqFt")).alias("psf"),
    )
    medians = value_at_rank(prices, ["Ward", "quarter_start"], "psf", F.ceil(F.col("n") / F.lit(2)))
    # One row per quarter: a ward's window stays small however many sales it has.
    by_time = Window.partitionBy("Ward").orderBy("quarter_start")
    before = F.lag(F.struct("quarter_start", "picked")).over(by_time)
    follows = before["quarter_start"] == F.add_months("quarter_start", -3)
    return medians.select(
        "Ward", "quarter_start", F.col("n").alias("sales"), F.col("picked").alias("median_psf"),
        F.when(follows, F.col("picked") / before["picked"]).alias("ratio_to_previous"),
    )


WARD_PRICE_TREND_SQL = f"""
WITH s AS (SELECT {FOLDED_WARD_SQL} AS Ward, date_trunc('quarter', sold_at)::DATE AS quarter_start,
                  Sold_Price_INR / Carpet_Area_SqFt AS psf
           FROM sale_deeds
           WHERE Ward IS NOT NULL AND isfinite(Carpet_Area_SqFt) AND Carpet_Area_SqFt > 0
             AND isfinite(Sold_Price_INR) AND Sold_Price_INR > {NOMINAL_PRICE}),
r AS (SELECT *, row_number() OVER (PARTITION BY Ward, quarter_start ORDER BY psf) AS rk,
             count(*) OVER (PARTITION BY Ward, quarter_start) AS sales FROM s),
m AS (SELECT Ward, quarter_start, sales, psf AS median_psf FROM r WHERE rk = ceil(sales / 2))
SELECT m.Ward, m.quarter_start, m.sales::BIGINT AS sales, m.median_psf, m.median_psf / b.median_psf AS ratio_to_previous
FROM m LEFT JOIN m b ON b.Ward = m.Ward AND b.quarter_start = m.quarter_start - INTERVAL 3 MONTH"""


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market evidence for each listing's price: up to five latest earlier sales of similar-sized homes in its ward."""
    area = F.col("Carpet_Area_SqFt")
    listed = load(spark, data_dir, "listings").where(F.col("Ward").isNotNull() & F.col("listed_at").isNotNull() & is_finite_value("Carpet_Area_SqFt") & (area > 0))
    sold = real_sales(load(spark, data_dir, "sale_deeds")).where("Ward IS NOT NULL")
    found = comparables.comparable_sales(
        listed.select("Property_ID", "listed_at", folded(F.col("Ward")).alias("ward"), area.alias("area")),
        sold.select("sale_id", F.col("Property_ID").alias("sold_property"), "sold_at", folded(F.col("Ward")).alias("ward"), area.alias("area"), (F.col("Sold_Price_INR") / area).alias("price")),
    )
    return found.withColumnRenamed("price", "sold_price_per_sqft")


COMPARABLE_SALES_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS r, Property_ID, listed_at, Carpet_Area_SqFt AS area, {FOLDED_WARD_SQL} AS ward
           FROM listings
           WHERE Ward IS NOT NULL AND listed_at IS NOT NULL AND isfinite(Carpet_Area_SqFt) AND Carpet_Area_SqFt > 0),
s AS (SELECT sale_id, Property_ID, sold_at, Carpet_Area_SqFt AS area, Sold_Price_INR AS price, {FOLDED_WARD_SQL} AS ward
      FROM sale_deeds
      WHERE Ward IS NOT NULL AND isfinite(Carpet_Area_SqFt) AND Carpet_Area_SqFt > 0
        AND isfinite(Sold_Price_INR) AND Sold_Price_INR > {NOMINAL_PRICE}),
c AS (SELECT l.r, l.Property_ID, l.listed_at, s.sale_id, s.sold_at, s.price / s.area AS sold_price_per_sqft,
             row_number() OVER (PARTITION BY l.r ORDER BY s.sold_at DESC, s.sale_id DESC) AS rank
      FROM l JOIN s ON l.ward = s.ward AND s.sold_at < l.listed_at AND 5 * abs(s.area - l.area) <= l.area
                   AND (l.Property_ID = s.Property_ID) IS NOT TRUE)
SELECT Property_ID, listed_at, rank::INT AS rank, sale_id, sold_at, sold_price_per_sqft FROM c WHERE rank <= 5"""


def home_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarterly price index of each ward, and of the market (Ward "All"), from homes sold more than once."""
    priced = is_finite_value("Sold_Price_INR") & (F.col("Sold_Price_INR") > NOMINAL_PRICE)
    sales = load(spark, data_dir, "sale_deeds").where(F.col("Property_ID").isNotNull() & F.col("Ward").isNotNull() & priced)
    columns = F.col("Property_ID").alias("property"), "sale_id", "sold_at", folded(F.col("Ward")).alias("ward"), F.col("Sold_Price_INR").alias("price")
    return price_index.price_index(price_index.sale_pairs(sales.select(*columns)))


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current tier: for how long what share of the homes stays unsold."""
    listings, deeds = load(spark, data_dir, "listings"), load(spark, data_dir, "sale_deeds")
    micros = lambda name: F.unix_micros(F.col(name).cast("timestamp_ltz"))
    end = listings.select(micros("listed_at").alias("t")).unionAll(deeds.select(micros("sold_at"))).agg(F.max("t")).first()[0]
    current = current_tiers(load(spark, data_dir, "tier_assignments"), load(spark, data_dir, "run_records"))
    first = listings.where("Property_ID IS NOT NULL AND listed_at IS NOT NULL").groupBy("Property_ID").agg(F.min(micros("listed_at")).alias("listed"))
    homes = first.join(current.where("Cluster_Label IS NOT NULL").select("Property_ID", "Cluster_Label"), "Property_ID")
    priced = is_finite_value("Sold_Price_INR") & (F.col("Sold_Price_INR") > NOMINAL_PRICE)
    sales = deeds.where(F.col("Property_ID").isNotNull() & priced).select("Property_ID", micros("sold_at").alias("sold"))
    return time_on_market.unsold_shares(time_on_market.durations(homes, sales, end or 0), "Cluster_Label")


TIME_TO_SALE_SQL = f"""
WITH c AS ({CURRENT_TIER_PER_PROPERTY_SQL}),
f AS (SELECT Property_ID, min(listed_at) AS listed FROM listings WHERE Property_ID IS NOT NULL AND listed_at IS NOT NULL GROUP BY 1),
w AS (SELECT greatest((SELECT max(listed_at) FROM listings), (SELECT max(sold_at) FROM sale_deeds)) AS last),
h AS (SELECT f.Property_ID, c.Cluster_Label, f.listed,
             (SELECT min(d.sold_at) FROM sale_deeds d WHERE d.Property_ID = f.Property_ID AND d.sold_at > f.listed
                AND isfinite(d.Sold_Price_INR) AND d.Sold_Price_INR > {NOMINAL_PRICE}) AS sold
      FROM f JOIN c USING (Property_ID) WHERE c.Cluster_Label IS NOT NULL),
d AS (SELECT Cluster_Label, sold, ((epoch_us(coalesce(sold, last)) - epoch_us(listed)) // 86400000000)::INT AS days FROM h, w),
r AS (SELECT Cluster_Label, days, count(*) AS n, count(sold) AS sold FROM d GROUP BY ALL),
a AS (SELECT *, sum(n) OVER (PARTITION BY Cluster_Label ORDER BY days DESC)::BIGINT AS at_risk FROM r)
SELECT Cluster_Label, days, at_risk, sold, product(1 - sold / at_risk) OVER (PARTITION BY Cluster_Label ORDER BY days) AS unsold_share
FROM a WHERE sold > 0"""
