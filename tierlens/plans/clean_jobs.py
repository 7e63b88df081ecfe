"""From raw listings to the clean property table that segmentation expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.numeric import value_problem
from tierlens.functions.text import FOLDED_WARD_SQL, folded
from tierlens.operators import versions
from tierlens.operators.dedup import latest_per_key
from tierlens.operators.sizing import scratch_path
from tierlens.schema import LISTING_COLUMNS, MEASURES
from tierlens.sources.listings import read_listings
from tierlens.sources.tables import load

PROPERTY_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("source", "description")]


def unsound_reason() -> Column:
    """What first keeps a listings row from being a sound property row; null for a sound row."""
    product = F.col("Price_per_SqFt") * F.col("Carpet_Area_SqFt")
    price = F.nanvl("Sale_Price_INR", F.lit(None).cast("double"))
    return F.coalesce(
        F.when(F.col("Property_ID").isNull(), F.lit("Property_ID is null")),
        *(F.when(value_problem(m).isNotNull(), F.concat(F.lit(f"{m} is "), value_problem(m))) for m in MEASURES),
        *(F.when(F.col(m) <= 0, F.lit(f"{m} is not above 0")) for m in ("Price_per_SqFt", "Carpet_Area_SqFt")),
        F.when((product < price / 2) | (product > price * 2), F.lit("price and area disagree with Sale_Price_INR")),
    )


def with_gazetteer_wards(listings: DataFrame, wards: DataFrame) -> DataFrame:
    """Listings with Ward in the gazetteer's spelling where it differs only in case and white space.

    An exact name stays; otherwise the smallest fitting name is taken, and a
    ward that the gazetteer lacks stays as it is.
    """
    names = wards.groupBy(folded(F.col("Ward")).alias("_ward")).agg(F.min("Ward").alias("_first"), F.collect_set("Ward").alias("_names"))
    spelled = F.when(F.array_contains("_names", F.col("Ward")), F.col("Ward")).otherwise(F.coalesce("_first", "Ward"))
    joined = listings.withColumn("_ward", folded(F.col("Ward"))).join(names, "_ward", "left")
    return joined.withColumn("Ward", spelled).select(*listings.columns)


def clean_properties(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One sound row per property: the latest listing whose measures are usable and agree with its price.

    Rows that are not sound are written with the reason: they become the
    current version (see ``versions``) of ``quarantine_dir``, by default a new
    folder in the shared folder.
    """
    judged = read_listings(spark, data_dir).select(*LISTING_COLUMNS, unsound_reason().alias("reason"))
    versions.publish(spark, quarantine_dir or scratch_path(spark, "unsound"), judged.where("reason IS NOT NULL").write.parquet)
    sound = judged.where("reason IS NULL").select(*PROPERTY_COLUMNS)
    return latest_per_key(with_gazetteer_wards(sound, load(spark, data_dir, "wards")))


_VALUES = [c for c in PROPERTY_COLUMNS if c not in ("Property_ID", "listed_at", "ingested_at")]
CLEAN_PROPERTIES_SQL = f"""
WITH names AS (SELECT {FOLDED_WARD_SQL} AS folded, min(Ward) AS name FROM wards GROUP BY ALL),
l AS (SELECT *, {FOLDED_WARD_SQL} AS folded FROM listings
      WHERE Property_ID IS NOT NULL AND {' AND '.join(f'isfinite({m})' for m in MEASURES)}
        AND Price_per_SqFt > 0 AND Carpet_Area_SqFt > 0
        AND (Sale_Price_INR IS NULL OR isnan(Sale_Price_INR)
             OR Price_per_SqFt * Carpet_Area_SqFt BETWEEN Sale_Price_INR / 2 AND Sale_Price_INR * 2)),
w AS (SELECT l.* EXCLUDE (folded) REPLACE (CASE WHEN l.Ward IN (SELECT Ward FROM wards) THEN l.Ward ELSE coalesce(names.name, l.Ward) END AS Ward)
      FROM l LEFT JOIN names USING (folded)),
r AS (SELECT *, row_number() OVER (PARTITION BY Property_ID ORDER BY listed_at DESC NULLS LAST, ingested_at DESC,
                                   {', '.join(f'{c} DESC NULLS LAST' for c in _VALUES)}) AS rn FROM w)
SELECT {', '.join(PROPERTY_COLUMNS)} FROM r WHERE rn = 1"""
