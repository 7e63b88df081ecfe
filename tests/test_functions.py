"""Column functions: rounding, validity, formatting and repeatable noise."""

import math

import numpy as np
from tierlens.functions.numeric import all_usable, mean_skipping_nan, round_half_even, round_to_long, value_problem


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.545, 1.015, 2.675, 2.5, 3.5, -2.5, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r for r in df.select(round_half_even("x", 2).alias("r2"), round_half_even("x", 0).alias("r0")).collect()]
    for v, r in zip(values, got):
        if v is None:
            assert r.r2 is None
        elif math.isnan(v):
            assert math.isnan(r.r2)
        else:
            assert r.r2 == float(np.round(v, 2))
            assert r.r0 == float(np.round(v, 0))
    assert [r[0] for r in df.select(round_to_long("x")).collect()][4:] == [2, 4, -2, None, None, None]


def test_usable_and_problem(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),), (0.0,)], "Price_per_SqFt double")
    rows = df.select(all_usable(["Price_per_SqFt"]).alias("u"), value_problem("Price_per_SqFt").alias("p")).collect()
    assert [r.u for r in rows] == [True, False, False, False, False, True]
    assert [r.p for r in rows] == [None, "null", "nan", "infinite", "infinite", None]


def test_mean_skips_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    assert df.agg(mean_skipping_nan("x")).collect()[0][0] == 2.0
