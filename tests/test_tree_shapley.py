"""Shapley values of tree ensembles against their definition over all sets of players."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tierlens.operators.tree_shapley import TreeExplainer, add_contributions
from tierlens.plans import learning_jobs


def _value(nodes, tree, node, x, known, player_of):
    """A tree's prediction where only `known` players' inputs are given, by walking down the tree."""
    data = nodes[tree, node]
    if data["leftChild"] < 0:
        return data["prediction"]
    children = data["leftChild"], data["rightChild"]
    feature = data["split"]["featureIndex"]
    if player_of[feature] in known:
        return _value(nodes, tree, children[int(x[feature] > data["split"]["leftCategoriesOrThreshold"][0])], x, known, player_of)
    return sum(nodes[tree, c]["rawCount"] / data["rawCount"] * _value(nodes, tree, c, x, known, player_of) for c in children)


def test_contributions_follow_the_definition(spark, tmp_path):
    r = np.random.default_rng(4)
    x = r.integers(0, 8, (400, 5)).astype(float)
    y = x[:, 0] * (x[:, 1] > 3) + np.sin(x[:, 2]) + x[:, 3] * x[:, 4] / 9
    inputs, player_of = list("abcde"), [0, 1, 2, 3, 3]
    rows = spark.createDataFrame(np.column_stack([x, y]).tolist(), "a double, b double, c double, d double, e double, y double")
    model = GBTRegressor(featuresCol="x", labelCol="y", maxIter=4, maxDepth=4, seed=1).fit(VectorAssembler(inputCols=inputs, outputCol="x").transform(rows))
    explainer = TreeExplainer(model, player_of, spark)
    found = np.array([q.contributions for q in add_contributions(rows.limit(12), explainer, inputs).collect()])

    model.save(str(tmp_path / "model"))
    nodes = {(q.treeID, q.nodeData.id): q.nodeData for q in spark.read.parquet(str(tmp_path / "model/data")).collect()}
    worth = lambda row, known: sum(w * _value(nodes, t, 0, row, known, player_of) for t, w in enumerate(model.treeWeights))
    for row, got in zip(x[:12], found):
        for i in range(4):
            others = [p for p in range(4) if p != i]
            sets = [s for n in range(4) for s in itertools.combinations(others, n)]
            expected = sum(math.factorial(len(s)) * math.factorial(3 - len(s)) / 24 * (worth(row, {*s, i}) - worth(row, set(s))) for s in sets)
            assert got[i] == pytest.approx(expected, abs=1e-9)
        assert explainer.mean + got.sum() == pytest.approx(worth(row, {0, 1, 2, 3}))


def test_factors_multiply_to_the_fair_price(spark, odd_dir):
    explained = learning_jobs.explain_valuation(spark, odd_dir)
    factors = [c for c in explained.columns if c.endswith("_factor")]
    product = F.col("typical_price_per_sqft")
    for c in factors:
        product = product * F.col(c)
    assert len(factors) == 7
    assert explained.where(F.abs(product / F.col("fair_price_per_sqft") - 1) > 1e-9).count() == 0
    prices = lambda rows: sorted(round(math.log(q.fair_price_per_sqft), 6) for q in rows.collect())
    assert prices(explained) == prices(learning_jobs.price_valuation(spark, odd_dir))
