"""Catching up crawl by crawl, against the alert rule applied to each crawl by itself."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import alerts as AL
from pricewatch.operators import pages as PG
from pricewatch.operators import requests as RQ
from pricewatch.plans import store as ST
from pricewatch.plans.catch_up import catch_up, crawl_alerts
from pricewatch.sources.tables import read_table
from tests.test_pages import page

TABLES = ("price_history", "products", "subscriptions")


def stored(spark, root):
    names = (*TABLES, "alerts", "outbox", "rejects")
    return {n: Counter(map(tuple, ST.read_runs(spark, root, n).collect())) for n in names}


@pytest.mark.parametrize("folder", ["odd"])
def test_each_crawl_alerts_as_scheduled(spark, request, folder, scratch):
    source = request.getfixturevalue(folder)
    history, products, subscriptions, pages, asks = (
        read_table(spark, source, n) for n in (*TABLES, "page_snapshots", "watch_requests"))
    ST.create_tables(spark, scratch, history, products, subscriptions)
    first_day = pages.where(F.col("fetched_at") < F.lit("2024-07-30 19:00:00").cast("timestamp_ntz"))
    catch_up(spark, scratch, asks, first_day)
    catch_up(spark, scratch, asks, pages)
    once = stored(spark, scratch)
    catch_up(spark, scratch, asks, pages)
    assert stored(spark, scratch) == once

    resolved = RQ.resolve_requests(asks, pages).checkpoint()
    history, want, start = history.select("vendor_code", "price", "datetime"), set(), dt.datetime(2024, 7, 30, 1)
    for _ in range(8):
        begin, end = (F.lit(str(t)).cast("timestamp_ntz") for t in (start, start + dt.timedelta(hours=6)))
        asked = resolved.where(F.col("fetched_at") < begin)
        known = products.unionByName(RQ.product_candidates(asked)).distinct()
        followed = subscriptions.unionByName(RQ.subscription_candidates(asked)).distinct()
        seen = PG.refresh_history(known, pages.where((F.col("fetched_at") >= begin) & (F.col("fetched_at") < end)))
        seen = seen.select("vendor_code", "price", "datetime").checkpoint()
        history = history.unionByName(seen)
        newest = history.groupBy("vendor_code").agg(F.max("datetime").alias("datetime"))
        moved = newest.join(seen, ["vendor_code", "datetime"], "left_semi")
        found = AL.price_drop_alerts(history.join(moved, "vendor_code", "left_semi"), followed, known).collect()
        want |= {(*map(tuple, [r]), str(start)) for r in found}
        start += dt.timedelta(hours=6)
    got = [((r.user_id, r.goods_name, r.link), r.run_id) for r in ST.read_runs(spark, scratch, "alerts").collect()]
    assert want and len(got) == len(set(got)) and set(got) == want
    assert {run for *_, run in once["outbox"]} == {run for _, run in want}


def test_pages_that_land_late_reach_the_history_once(spark, odd, scratch):
    history, products, subscriptions, pages, asks = (read_table(spark, odd, n) for n in (*TABLES, "page_snapshots", "watch_requests"))
    ST.create_tables(spark, scratch, history, products, subscriptions)
    pages = pages.where(F.col("fetched_at").between(*(F.lit(f"2024-07-30 0{h}:00:00").cast("timestamp_ntz") for h in (1, 6))))
    catch_up(spark, scratch, asks.limit(0), pages.where("hash(link) % 2 = 0"))
    early = ST.read_stored(spark, scratch, "observations").count()
    for _ in range(2):
        catch_up(spark, scratch, asks.limit(0), pages)
        want = Counter(map(tuple, PG.refresh_history(products, pages).collect()))
        assert early < want.total() and Counter(map(tuple, ST.read_stored(spark, scratch, "observations").collect())) == want
        assert ST.read_stored(spark, scratch, "price_history").count() == history.count() + want.total()


def test_a_page_that_lands_late_still_alerts_once(spark, scratch):
    day = "2024-07-29 10:00:00"
    history = spark.createDataFrame([(1, 100, day), (2, 100, day), (3, 100, day)], schemas.PRICE_HISTORY)
    products = spark.createDataFrame([(f"l{i}", i, f"N{i}") for i in (1, 2, 3)], schemas.PRODUCTS)
    subscriptions = spark.createDataFrame([(10, 1, 5), (10, 2, 5), (11, 2, 50), (12, 3, 5)], schemas.SUBSCRIPTIONS)
    ST.create_tables(spark, scratch, history, products, subscriptions)
    landed = [("l1", page("50", "N1", "1"), dt.datetime(2024, 7, 30, 1, 5)), ("l3", page("90", "N3", "3"), dt.datetime(2024, 7, 30, 7, 5))]
    late = [("l2", page("80", "N2", "2"), dt.datetime(2024, 7, 30, 1, 9)), ("l3", page("100", "N3", "3"), dt.datetime(2024, 7, 30, 1, 9))]
    asks = spark.createDataFrame([], schemas.WATCH_REQUESTS)
    sent = {("2024-07-30 01:00:00", 10, "N1"): 1, ("2024-07-30 07:00:00", 12, "N3"): 1}
    for pages in (landed, landed + late, late):
        catch_up(spark, scratch, asks, spark.createDataFrame(pages, schemas.PAGE_SNAPSHOTS))
        got = crawl_alerts(spark, scratch).select("run_id", "user_id", "goods_name").collect()
        assert Counter(map(tuple, got)) == sent
        assert ST.read_stored(spark, scratch, "outbox").count() == len(sent)
        sent = sent | {("2024-07-30 01:00:00", 10, "N2"): 1}
