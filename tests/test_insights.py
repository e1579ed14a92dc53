"""Price periods, watch lists, crawl coverage and plans, and the price index, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from pricewatch import schemas
from pricewatch.operators import insights as IN
from pricewatch.plans import reports as R
from tests.test_pages import page


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (R.price_periods, IN.PRICE_PERIODS_SQL), (R.watchlist_report, IN.WATCHLIST_REPORT_SQL), (R.crawl_coverage, IN.CRAWL_COVERAGE_SQL),
])
def test_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("price_history", "products", "subscriptions"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(job(spark, root).collect()) == order(con.execute(sql).fetchall())


def test_price_index(spark):
    rows = [
        (1, 100, "2024-01-01 04:00:00"), (1, 90, "2024-01-01 10:00:00"), (2, 10, "2024-01-01 04:00:00"),
        (1, 45, "2024-01-02 04:00:00"), (1, 45, "2024-01-02 04:00:00"), (2, 20, "2024-01-02 04:00:00"), (3, 7, "2024-01-02 04:00:00"),
        (1, 0, "2024-01-03 04:00:00"), (4, 5, "2024-01-04 04:00:00"), (4, 10, "2024-01-05 04:00:00"), (3, 70, "2024-01-05 04:00:00"),
    ]
    got = sorted(map(tuple, IN.price_index(spark.createDataFrame(rows, schemas.PRICE_HISTORY)).collect()))
    assert [r[:3] for r in got] == [("2024-01-01", 0, 0), ("2024-01-02", 2, 1), ("2024-01-04", 0, 0), ("2024-01-05", 1, 0)]
    assert all(math.isclose(r[3], want) for r, want in zip(got, (100, 100, 100, 200)))


def test_crawl_plan(spark):
    old, new = dt.datetime(2024, 7, 30, 1), dt.datetime(2024, 7, 30, 7)
    products = [("b", 1, "X"), ("a", 1, "X"), ("c", 1, "X"), ("d", 2, "Y"), ("e", 2, "Y"), ("b", 3, "Z")]
    pages = [("a", page("5", "X", "1"), old), ("a", None, new), ("b", page("5", "X", "1"), new), ("b", None, new),
             ("c", page("5", "X", "1"), new), ("d", page("5", "Y", "9"), new), ("f", page("5", "Y", "2"), new)]
    plan = IN.crawl_plan(spark.createDataFrame(products, schemas.PRODUCTS), spark.createDataFrame(pages, schemas.PAGE_SNAPSHOTS))
    assert sorted(map(tuple, plan.collect())) == [(1, "b", True), (2, "d", False), (2, "e", False), (3, "b", False)]
