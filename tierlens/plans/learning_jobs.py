"""Learning jobs: predict tiers, explain them, and value listings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.numeric import all_usable, is_finite_value
from tierlens.operators import learning
from tierlens.operators.scaler import Scaler
from tierlens.operators.tree_shapley import TreeExplainer, add_contributions
from tierlens.plans.tier_jobs import segmented_listings
from tierlens.schema import MEASURES
from tierlens.sources.listings import read_listings, usable_rows
from tierlens.sources.tables import load

HOLD_OUT_MODULUS = 5


def held_out(col: str = "Property_ID"):
    """Rows kept out of training: Property_ID divisible by 5."""
    return F.pmod(F.col(col), F.lit(HOLD_OUT_MODULUS)) == 0


def tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every usable listing's tier from its eight measures, trained on current tier labels.

    Training rows have a label and a Property_ID not divisible by 5; the
    rows divisible by 5 are held out for measuring accuracy.
    """
    rows = usable_rows(segmented_listings(spark, data_dir))
    train = rows.where(F.col("Cluster_Label").isNotNull() & F.col("Property_ID").isNotNull() & ~held_out())
    model = learning.tier_classifier_model(train)
    return learning.predict_tiers(model, rows).select("Property_ID", "Cluster_Label", "predicted_label")


def tier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature-by-tier importance matrix of the current tiers (the layout the report reads)."""
    rows = usable_rows(segmented_listings(spark, data_dir)).where(F.col("Cluster_Label").isNotNull())
    scaler = Scaler.fit(rows)
    z_rows = rows.select("Cluster_Label", scaler.z_column().alias("z"))
    return learning.tier_importance_matrix(z_rows, len(MEASURES))


def _valued(spark: SparkSession, data_dir: str, hold_out: bool):
    """Every usable listing with the model's inputs, and the fitted model."""
    listings = usable_rows(read_listings(spark, data_dir), learning.VALUATION_MEASURES)
    rows = learning.valuation_inputs(listings, load(spark, data_dir, "wards"))
    train = rows.where(F.col("_y").isNotNull() & is_finite_value("_y"))
    if hold_out:
        train = train.where(F.col("Property_ID").isNotNull() & ~held_out())
    return rows, learning.valuation_model(train)


def price_valuation(spark: SparkSession, data_dir: str, hold_out: bool = False) -> DataFrame:
    """A fair sale price for every usable listing from its measures and ward, and the asking gap.

    The model trains on all rows with a positive, finite price per sq ft;
    with ``hold_out``, not on those whose Property_ID is null or divisible by
    5, so that its fit can be measured there.
    Columns: Property_ID, Ward, Sale_Price_INR, fair_price_per_sqft,
    fair_price_inr and price_gap_pct (asking over fair, in percent).
    """
    rows, model = _valued(spark, data_dir, hold_out)
    scored = model.transform(rows)
    fair_psf = F.exp(F.col("prediction"))
    fair = fair_psf * F.col("Carpet_Area_SqFt")
    return scored.select(
        "Property_ID",
        "Ward",
        "Sale_Price_INR",
        fair_psf.alias("fair_price_per_sqft"),
        fair.alias("fair_price_inr"),
        F.when(fair > 0, (F.col("Sale_Price_INR") / fair - 1) * 100).alias("price_gap_pct"),
    )


def explain_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes up each usable listing's fair price per square foot (that of ``price_valuation``).

    It is typical_price_per_sqft, the same for all listings, times a factor
    for each measure and one for the ward: above 1 where that raises the price
    over a typical listing's, below 1 where it lowers it.  The factors' logarithms are exact
    Shapley values.
    """
    rows, model = _valued(spark, data_dir, False)
    inputs = [*learning.VALUATION_MEASURES, *learning.PLACE]
    ward = len(learning.VALUATION_MEASURES)
    explainer = TreeExplainer(model.stages[-1], [min(i, ward) for i in range(len(inputs))], spark)
    explained = add_contributions(rows.select("Property_ID", "Ward", *inputs), explainer, inputs)
    factors = [F.exp(F.col("contributions")[i]).alias(f"{name}_factor") for i, name in enumerate([*learning.VALUATION_MEASURES, "Ward"])]
    total = F.aggregate("contributions", F.lit(explainer.mean), lambda a, x: a + x)
    return explained.select("Property_ID", "Ward", F.exp(total).alias("fair_price_per_sqft"), F.lit(math.exp(explainer.mean)).alias("typical_price_per_sqft"), *factors)
