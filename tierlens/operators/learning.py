"""Supervised models on the listings with MLlib: tier classifier, tier importances, valuation.

All three train distributed MLlib estimators on DataFrames; predictions are
plain ``transform`` calls with no data on the driver beyond coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.text import folded
from tierlens.schema import IMPORTANCE_TIERS, MEASURES


def tier_classifier_model(train: DataFrame, measures: list[str] = MEASURES, label: str = "Cluster_Label"):
    """Multinomial logistic regression from the measures to the tier name.

    k-means tiers are cells bounded by hyperplanes in (affinely scaled)
    measure space, so a linear softmax model can represent them; MLlib
    standardizes the measures internally.
    """
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol=label, outputCol="_y", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=measures, outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="_y", family="multinomial", maxIter=200, regParam=0.0, tol=1e-8),
        ]
    )
    return pipeline.fit(train)


def predict_tiers(model, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_label`` (always a label seen in training)."""
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    out = model.transform(rows)
    return out.withColumn("predicted_label", F.element_at(names, F.col("prediction").cast("int") + 1)).drop(
        "_x", "_y", "rawPrediction", "probability", "prediction"
    )


# Small ridge penalty: tiers are often linearly separable, where unpenalized
# weights grow without bound and their sizes carry no meaning.
IMPORTANCE_L2 = 1e-3


def tier_importance_matrix(z_rows: DataFrame, width: int, measures: list[str] = MEASURES) -> DataFrame:
    """Feature-by-tier importance: mean absolute contribution of each measure to each tier's logit.

    A multinomial logistic model on z-scores gives tier t the logit
    ``sum_j W[t, j] z_j``; for a linear model on centred inputs the exact
    Shapley value of measure j is ``W[t, j] z_j``, so its mean absolute
    value over the rows is ``|W[t, j]| * mean |z_j|``.  ``z_rows`` holds
    ``z`` (array) and ``Cluster_Label``.
    """
    data = z_rows.select(F.col("Cluster_Label"), *[F.col("z").getItem(i).alias(f"z{i}") for i in range(width)])
    indexer = StringIndexer(inputCol="Cluster_Label", outputCol="_y", stringOrderType="alphabetAsc").fit(data)
    assembled = VectorAssembler(inputCols=[f"z{i}" for i in range(width)], outputCol="_x").transform(indexer.transform(data))
    lr = LogisticRegression(
        featuresCol="_x", labelCol="_y", family="multinomial", maxIter=200, regParam=IMPORTANCE_L2, standardization=False, tol=1e-8
    ).fit(
        assembled
    )
    weights = lr.coefficientMatrix.toArray()
    mean_abs = data.agg(*[F.avg(F.abs(f"z{i}")).alias(f"a{i}") for i in range(width)]).collect()[0]
    labels = indexer.labels
    rows = []
    for j, m in enumerate(measures):
        vals = {}
        for t, name in enumerate(labels):
            vals[name] = float(abs(weights[t, j]) * mean_abs[f"a{j}"])
        rows.append((m, *[vals.get(t) for t in IMPORTANCE_TIERS]))
    schema = "feature string, " + ", ".join(f"`{t}` double" for t in IMPORTANCE_TIERS)
    return z_rows.sparkSession.createDataFrame(rows, schema)


VALUATION_MEASURES = [
    "Carpet_Area_SqFt",
    "Distance_to_Metro_km",
    "Amenity_Score",
    "Floor_Ratio",
    "Building_Age_Years",
    "Crime_Rate_Index",
]
#: The ward counts by where it lies.
PLACE = ["Latitude", "Longitude"]
#: Trees, their depth, and how much each corrects those before.
VALUATION_TREES = {"maxIter": 30, "maxDepth": 5, "stepSize": 0.2}
#: Training prices (logarithms) lie at most so many quartile distances beyond the quartiles.
PRICE_REACH = 1.5


def valuation_inputs(rows: DataFrame, wards: DataFrame) -> DataFrame:
    """Add the ward's place, and ``_y``, the logarithm of the asked price per square foot.

    Ward names may differ from the gazetteer's in case and white space.  Wards
    that it lacks, and rows without one, share the place (0, 0).
    """
    places = wards.groupBy(folded(F.col("Ward")).alias("_ward")).agg(*(F.min(c).alias(c) for c in PLACE))
    placed = rows.withColumn("_ward", folded(F.col("Ward"))).join(places, "_ward", "left").drop("_ward")
    return placed.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in PLACE} | {"_y": F.when(F.col("Price_per_SqFt") > 0, F.log("Price_per_SqFt"))})


def valuation_model(train: DataFrame):
    """Boosted regression trees of log price per sq ft from the non-price measures and the ward's place.

    The asking price, its per-square-foot rate and the yield (rent over
    price) are left out of the inputs, since they restate the price.  Prices
    far off all others, such as those given in another unit, aren't learned.
    """
    low, high = train.select(F.percentile_approx("_y", [0.25, 0.75], 10_000)).first()[0]
    reach = PRICE_REACH * (high - low)
    assembler = VectorAssembler(inputCols=[*VALUATION_MEASURES, *PLACE], outputCol="_x")
    trees = GBTRegressor(featuresCol="_x", labelCol="_y", seed=1, **VALUATION_TREES)
    return Pipeline(stages=[assembler, trees]).fit(train.where(F.col("_y").between(low - reach, high + reach)))
