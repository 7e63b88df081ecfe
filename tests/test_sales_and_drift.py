"""Price index, time to sale and drift: hand-worked cases, plain versions and SQL."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tests.compare import assert_same
from tierlens.operators import drift, price_index, time_on_market
from tierlens.plans import sales_jobs


def test_price_index_minimises_its_stated_sums(spark):
    """Compared with a least-squares solution over single pairs, one equation each."""
    r = random.Random(6)
    sales = [(r.randrange(40), i, dt.datetime(2021, 1, 1) + dt.timedelta(days=r.randrange(900)), r.choice(["a", "b", "c"]), r.uniform(2e3, 9e3)) for i in range(150)]
    quarter = lambda t: t.year * 4 + (t.month - 1) // 3
    pairs = []
    for home in range(40):
        own = sorted((s for s in sales if s[0] == home), key=lambda s: (s[2], s[1]))
        pairs += [(b[3], quarter(a[2]), quarter(b[2]), math.log(b[4] / a[4])) for a, b in zip(own, own[1:])]
    first, last = min(p[1] for p in pairs), max(p[2] for p in pairs)

    def solve(rows, prior, ridge):
        covered = np.array([[p[1] - first <= i < p[2] - first for i in range(last - first)] for p in rows], dtype=float)
        weight = math.sqrt(ridge)
        return np.linalg.lstsq(np.vstack([covered, weight * np.eye(last - first)]), np.concatenate([[p[3] for p in rows], weight * prior]), rcond=None)[0]

    market = solve(pairs, np.zeros(last - first), 1)
    expected = {}
    for ward, rows, growths in [("All", pairs, market), *((w, own, solve(own, market, 10)) for w in "abc" if (own := [p for p in pairs if p[0] == w]))]:
        for i, level in enumerate(100 * np.exp(np.concatenate(([0], np.cumsum(growths))))):
            q = first + i
            expected[ward, dt.date(q // 4, q % 4 * 3 + 1, 1)] = (pytest.approx(level), len(rows))
    frame = spark.createDataFrame(sales, "property int, sale_id int, sold_at timestamp, ward string, price double")
    found = price_index.price_index(price_index.sale_pairs(frame)).collect()
    assert {(f.Ward, f.quarter_start): (f.price_index, f.pairs) for f in found} == expected
    assert price_index.price_index(price_index.sale_pairs(frame.limit(1))).count() == 0


def test_home_price_index_covers_every_ward_and_quarter(spark, sf001):
    rows = sales_jobs.home_price_index(spark, sf001).toPandas()
    assert "All" in set(rows["Ward"]) and not rows.duplicated(["Ward", "quarter_start"]).any()
    assert rows.groupby("Ward").size().nunique() == 1
    assert rows.loc[rows["Ward"] != "All"].groupby("Ward")["pairs"].first().sum() == rows.loc[rows["Ward"] == "All", "pairs"].iloc[0]


def test_homes_still_unsold_count_while_they_are_watched(spark):
    day = time_on_market.DAY_MICROS
    homes = spark.createDataFrame([(1, 0, "V"), (2, 0, "V"), (3, 5 * day, "V"), (4, 0, "L")], "Property_ID int, listed bigint, tier string")
    sales = spark.createDataFrame([(1, 2 * day + 9), (1, 7 * day), (2, 0), (2, 9 * day), (3, day)], "Property_ID int, sold bigint")
    found = time_on_market.unsold_shares(time_on_market.durations(homes, sales, 10 * day), "tier").collect()
    # Home 3 is watched for five days without a sale, home 4 for ten.
    assert [tuple(r) for r in found] == [("V", 2, 3, 1, pytest.approx(2 / 3)), ("V", 9, 1, 1, 0.0)]


def test_drift_by_hand(spark):
    values = [("m", 1.0, True), ("m", 2.0, True), ("m", 2.0, False), ("m", 3.0, False), ("n", 1.0, True)]
    found = {r.feature: tuple(r)[1:] for r in drift.distribution_gaps(spark.createDataFrame(values, "feature string, value double, is_old boolean")).collect()}
    assert found == {"m": (2, 2, 0.5), "n": (1, 0, None)}
