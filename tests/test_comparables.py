"""Comparable sales in small slices, against a plain loop and against SQL."""

import datetime as dt
import random

from tests.compare import assert_same
from tierlens.operators.comparables import comparable_sales
from tierlens.plans import sales_jobs

LISTINGS = "Property_ID bigint, listed_at timestamp, ward string, area double"
SALES = "sale_id bigint, sold_property bigint, sold_at timestamp, ward string, area double, price double"


def _tables(spark, n, m, seed=1):
    r = random.Random(seed)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=r.randrange(60), hours=r.randrange(3))
    home = lambda: r.choice([None, *range(20)])
    ward = lambda: r.choice(["hot", "hot", "hot", "calm", f"w{r.randrange(30)}"])
    area = lambda: r.choice([100.0, 80.0, 120.0, 125.0, 96.0, 1e-3, 3e5, r.uniform(50, 900)])
    listings = [(home(), day(), ward(), area()) for _ in range(n)]
    sales = [(i, home(), day(), ward(), area(), float(i)) for i in range(m)]
    return listings + listings[:3], sales


def test_slices_give_what_a_plain_loop_gives(spark):
    listings, sales = _tables(spark, 400, 600)
    expected = []
    for home, listed, ward, area in listings:
        fitting = [s for s in sales if s[3] == ward and s[2] < listed and 5 * abs(s[4] - area) <= area and (home is None or s[1] != home)]
        latest = sorted(fitting, key=lambda s: (s[2], s[0]), reverse=True)[:5]
        expected += [(home, listed, i, s[0], s[2], s[5]) for i, s in enumerate(latest, 1)]
    l, s = spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(sales, SALES)
    for slice_sales, slice_listings in ((10, 7), (50_000, 100_000)):
        found = [tuple(r) for r in comparable_sales(l, s, slice_sales=slice_sales, slice_listings=slice_listings).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_sales_or_no_listings(spark):
    listings, sales = _tables(spark, 5, 5)
    l, s = spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(sales, SALES)
    assert comparable_sales(l, s.limit(0)).count() == comparable_sales(l.limit(0), s).count() == 0


def test_comparable_sales_match_sql(spark, sf001, duck001, odd_dir, duck_odd):
    assert_same(sales_jobs.comparable_sales(spark, sf001), duck001, sales_jobs.COMPARABLE_SALES_SQL)
    assert_same(sales_jobs.comparable_sales(spark, odd_dir), duck_odd, sales_jobs.COMPARABLE_SALES_SQL)
