"""Real discounts and products back in stock."""

from __future__ import annotations

import datetime as dt

import pytest

from pricewatch import schemas
from pricewatch.operators import offers as OF
from tests.test_pages import page


def test_the_period_of_a_discount_begins_at_its_time_of_day(spark):
    history = [(1, 10, "2024-01-01 11:59:59"), (1, 20, "2024-01-01 12:00:00"), (1, 70, "2024-01-15 12:00:00"), (1, 0, "2024-01-16 12:00:00"),
               (1, 50, "2024-01-31 12:00:00"), (2, 1000, "2024-01-01 00:00:00"), (2, 1500, "2024-01-02 00:00:00"), (2, 1050, "2024-01-03 00:00:00"),
               (3, 9, "2023-01-01 00:00:00"), (3, 6, "2024-01-01 00:00:00")]
    got = sorted(map(tuple, OF.real_discounts(spark.createDataFrame(history, schemas.PRICE_HISTORY)).collect()))
    assert got == [(1, "2024-01-31 12:00:00", 70, 50, 20, -150.0), (2, "2024-01-03 00:00:00", 1500, 1050, 1000, -5.0),
                   (3, "2024-01-01 00:00:00", 9, 6, 9, 100 / 3)]


def test_back_in_stock(spark):
    at = lambda hour: dt.datetime(2024, 7, 30, 1) + dt.timedelta(hours=hour)
    here, gone = page("5", "A", "1"), page("&nbsp;нет в наличии ", "A", "1").replace(" <span>RUB</span>", "")
    pages = [("a", gone, at(0)), ("a", gone, at(0)), ("a", None, at(6)), ("a", here, at(12)), ("a", here, at(18)),
             ("b", gone, at(0)), ("b2", here, at(1)), ("b", here, at(6)), ("c", here, at(0)), ("c", gone, at(6)), ("x", gone, at(0)), ("x", here, at(6))]
    products = [("a", 1, "A"), ("a", 1, "A'"), ("a", 4, "A"), ("b", 2, "B"), ("b2", 2, "B"), ("c", 3, "C")]
    followers = [(10, 1, 5), (10, 1, 7), (11, 1, None), (12, 2, 5), (13, 3, 5), (14, 4, 0)]
    got = OF.back_in_stock(*(spark.createDataFrame(rows, schema) for rows, schema in (
        (products, schemas.PRODUCTS), (followers, schemas.SUBSCRIPTIONS), (pages, schemas.PAGE_SNAPSHOTS)))).collect()
    assert sorted(map(tuple, got)) == [("2024-07-30 13:00:00", 10, 1), ("2024-07-30 13:00:00", 14, 4)]
