"""Chart answers, the legacy cycle and the column profile against written-out results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.plans import cycle as CY
from pricewatch.plans import store as ST
from tests.test_pages import page

T0 = dt.datetime(2024, 7, 30, 1)


def _folder(spark, scratch):
    tables = {
        "price_history": ([(1, 50, "2024-07-29 10:00:00"), (2, 80, "2024-07-28 10:00:00"), (2, 90, "2024-07-29 10:00:00")], schemas.PRICE_HISTORY),
        "products": ([("l1", 1, "A"), ("l2", 2, "B")], schemas.PRODUCTS),
        "subscriptions": ([(10, 1, 20), (11, 1, None), (12, 2, 5), (13, 2, 50)], schemas.SUBSCRIPTIONS),
        "page_snapshots": ([("l1", page("100", "A", "1"), T0), ("l3", page("1", "C", "3"), T0)], schemas.PAGE_SNAPSHOTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_the_legacy_cycle_reports_rises_and_old_changes(spark, scratch):
    sent = CY.refresh_cycle_as_coded(spark, _folder(spark, scratch), "r1", header="H").collect()
    assert sorted(map(tuple, sent)) == [("r1", 10, "H\n•[A](l1)", "MarkdownV2"), ("r1", 12, "H\n•[B](l2)", "MarkdownV2")]


def test_store_roundtrip_profiles_every_column(spark, scratch):
    got = sorted(map(tuple, ST.store_roundtrip(spark, _folder(spark, scratch)).collect()))
    assert got == sorted([
        ("price_history", "vendor_code", "bigint", 3, 0), ("price_history", "price", "bigint", 3, 0),
        ("price_history", "datetime", "string", 3, 0), ("products", "link", "string", 2, 0),
        ("products", "vendor_code", "bigint", 2, 0), ("products", "goods_name", "string", 2, 0),
        ("subscriptions", "user_id", "bigint", 4, 0), ("subscriptions", "vendor_code", "bigint", 4, 0),
        ("subscriptions", "discount_percent", "int", 4, 1)])
