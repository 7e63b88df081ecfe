"""Model jobs: the segmentation run's laws, classifier accuracy and valuation fit."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from tierlens.plans import learning_jobs


def test_tier_classifier_held_out_accuracy(spark, sf001):
    pred = learning_jobs.tier_classifier(spark, sf001)
    held = pred.where(F.col("Cluster_Label").isNotNull() & (F.pmod("Property_ID", F.lit(5)) == 0))
    acc = held.agg(F.avg((F.col("Cluster_Label") == F.col("predicted_label")).cast("double"))).collect()[0][0]
    assert acc >= 0.9
    seen = {r[0] for r in pred.select("predicted_label").distinct().collect()}
    assert seen <= {"Value", "Premium", "Luxury", "Ultra Luxury"}


def test_valuation_beats_the_mean_on_held_out_rows(spark, sf001):
    val = learning_jobs.price_valuation(spark, sf001, hold_out=True)
    listings = spark.read.parquet(f"{sf001}/listings.parquet").select("Property_ID", "Price_per_SqFt")
    held = val.where(F.pmod("Property_ID", F.lit(5)) == 0).join(listings.dropDuplicates(["Property_ID"]), "Property_ID")
    held = held.where((F.col("Price_per_SqFt") > 0) & (F.col("Price_per_SqFt") < 1e6))
    stats = held.select(
        F.log("Price_per_SqFt").alias("y"), F.log("fair_price_per_sqft").alias("p")
    ).agg(F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"), F.var_pop("y").alias("var")).collect()[0]
    assert stats.mse < 0.8 * stats.var
