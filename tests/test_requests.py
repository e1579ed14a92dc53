"""Watch-request parsing and registration: fixed cases and a brute-force comparison."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from pricewatch import schemas
from pricewatch.operators import pages as PG
from pricewatch.operators import requests as RQ
from pricewatch.plans import reports as R
from pricewatch.sources.tables import read_table
from tests import bruteforce as BF

T0 = dt.datetime(2024, 7, 30, 1, 0)

THRESHOLDS = [
    ("25", 25, "ok"), ("25%", 25, "ok"), ("%2%5", 25, "ok"), ("0", 0, "ok"), ("150", 150, "ok"),
    ("007", 7, "ok"), ("-", None, "ok"), ("-5", None, "bad_discount"), ("2.5", None, "bad_discount"),
    ("25 %", None, "bad_discount"), ("%", None, "bad_discount"), ("", None, "bad_discount"),
    (" 15", None, "bad_discount"), ("99999999999", None, "bad_discount"), ("１５", None, "bad_discount"),
    ("15\n", None, "bad_discount"), (None, None, "no_reply"),
]

LINKS = [
    ("see https://shop.example/1-a now", "https://shop.example/1-a", "ok"),
    ("https://shop.example/1-a https://shop.example/2-b", "https://shop.example/1-a", "ok"),
    ("https://m.shop.example/1-a", "https://m.shop.example/1-a", "ok"),
    ("http://SHOP.example.shop.example/x.", "http://SHOP.example.shop.example/x.", "ok"),
    ("https://shop.example/1-a пожалуйста", "https://shop.example/1-a", "ok"),
    ("shop.example/1-a", None, "no_url"),
    ("HTTPS://shop.example/1-a", None, "no_url"),
    ("https://other.example/1", None, "wrong_domain"),
    ("https://other.example/?q=shop.example", None, "wrong_domain"),
    ("https://shop.example.evil/x", None, "wrong_domain"),
    ("https://shop.example /x", "https://shop.example", "ok"),
    ("https://SHOP.EXAMPLE/1-caps", None, "wrong_domain"),
]


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, 7, link, disc, T0) for i, (link, disc) in enumerate(rows)], schemas.WATCH_REQUESTS
    )


def test_threshold_texts(spark):
    df = _requests(spark, [("x", text) for text, _, _ in THRESHOLDS])
    got = {r.request_id: (r.discount_percent, r.status) for r in RQ.parse_discount_thresholds(df).collect()}
    for i, (text, value, status) in enumerate(THRESHOLDS):
        assert got[i] == (value, status), text
        assert BF.threshold_of(text) == (value, status), text


def test_link_texts(spark):
    df = _requests(spark, [(text, "5") for text, _, _ in LINKS])
    got = {r.request_id: (r.link, r.status) for r in RQ.parse_watch_links(df).collect()}
    for i, (text, link, status) in enumerate(LINKS):
        assert got[i] == (link, status), text
        assert BF.link_of(text) == (link, status), text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registration_matches_bruteforce(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = {n: read_table(spark, root, n).collect() for n in ("watch_requests", "page_snapshots", "products", "subscriptions")}
    outcomes, new_products, new_subs = BF.register(t["watch_requests"], t["page_snapshots"], t["products"], t["subscriptions"])
    assert {r.request_id: tuple(r) for r in R.register_watches(spark, root).collect()} == outcomes
    assert {tuple(r) for r in R.insert_new_products(spark, root).collect()} == new_products
    assert {tuple(r) for r in R.insert_new_subscriptions(spark, root).collect()} == new_subs
    stored_p = Counter((p.link, p.vendor_code, p.goods_name) for p in t["products"])
    for r in R.product_match_counts(spark, root).collect():
        assert r.matches == stored_p.get((r.link, r.vendor_code, r.goods_name), 0)
    stored_s = Counter((s.user_id, s.vendor_code, s.discount_percent) for s in t["subscriptions"])
    for r in R.subscription_match_counts(spark, root).collect():
        assert r.matches == stored_s.get((r.user_id, r.vendor_code, r.discount_percent), 0)


def test_insert_if_absent_treats_null_as_its_own_threshold(spark):
    stored = spark.createDataFrame([(1, 7, 10), (1, 7, None)], schemas.SUBSCRIPTIONS)
    candidates = spark.createDataFrame(
        [(1, 7, 10), (1, 7, None), (1, 7, 0), (1, 7, 20), (1, 7, 20)], schemas.SUBSCRIPTIONS
    ).distinct()
    added = RQ.new_subscriptions(candidates, stored)
    assert sorted(tuple(r) for r in added.collect()) == [(1, 7, 0), (1, 7, 20)]
    again = RQ.new_subscriptions(candidates, stored.unionByName(added))
    assert again.count() == 0


def test_known_product_under_new_name_is_new(spark):
    stored = spark.createDataFrame([("https://shop.example/1", 1, "A")], schemas.PRODUCTS)
    candidates = spark.createDataFrame(
        [("https://shop.example/1", 1, "A"), ("https://shop.example/1", 1, "B"), ("https://shop.example/2", 1, "A")],
        schemas.PRODUCTS,
    )
    assert sorted(tuple(r) for r in RQ.new_products(candidates, stored).collect()) == [
        ("https://shop.example/1", 1, "B"), ("https://shop.example/2", 1, "A")]


def test_page_lookup_takes_first_fetch_at_or_after_the_request(spark):
    link = "https://shop.example/1-a"
    made_up = '<div itemprop="offers"><div>{p}</div></div><div value="Description_0"><div><div><div><div><div>N</div> <div>1</div></div></div></div></div></div>'
    pages = spark.createDataFrame(
        [(link, made_up.format(p=100), dt.datetime(2024, 7, 30, 0)),
         (link, made_up.format(p=200), dt.datetime(2024, 7, 30, 1)),
         (link, made_up.format(p=300), dt.datetime(2024, 7, 30, 5))],
        schemas.PAGE_SNAPSHOTS,
    )
    asks = spark.createDataFrame(
        [(1, 7, link, "5", dt.datetime(2024, 7, 30, 1)), (2, 7, link, "5", dt.datetime(2024, 7, 30, 2)),
         (3, 7, link, "5", dt.datetime(2024, 7, 30, 6))],
        schemas.WATCH_REQUESTS,
    )
    resolved = {r.request_id: (r.status, r.vendor_code) for r in RQ.resolve_requests(asks, pages).collect()}
    assert resolved == {1: ("ok", 1), 2: ("ok", 1), 3: ("no_page", None)}


def test_page_lookup_crosses_days(spark):
    link = "https://shop.example/1-a"
    made_up = '<div itemprop="offers"><div>{p}</div></div><div value="Description_0"><div><div><div><div><div>N</div> <div>1</div></div></div></div></div></div>'
    pages = spark.createDataFrame(
        [(link, made_up.format(p=100), dt.datetime(2024, 7, 30, 1)),
         (link, made_up.format(p=200), dt.datetime(2024, 8, 2, 7)),
         (link, made_up.format(p=300), dt.datetime(2024, 8, 2, 3))],
        schemas.PAGE_SNAPSHOTS,
    )
    asks = spark.createDataFrame(
        [(1, 7, link, "5", dt.datetime(2024, 7, 30, 2)), (2, 7, link, "5", dt.datetime(2024, 8, 2, 4)),
         (3, 7, link, "5", dt.datetime(2024, 8, 3, 0))],
        schemas.WATCH_REQUESTS,
    )
    found = {r.request_id: r.found for r in RQ.next_fetch(
        RQ.parse_watch_requests(asks).where("link_status = 'ok'").select("request_id", "link", "received_at"),
        PG.extract_products(pages),
    ).collect()}
    assert found[1].price == 300 and found[2].price == 200 and found[3] is None


def test_page_lookup_spreads_one_busy_link(spark):
    start, rnd = dt.datetime(2024, 7, 30), random.Random(1)
    fetched, asked = ([start + dt.timedelta(seconds=rnd.randrange(86_400)) for _ in range(n)] for n in (300, 500))
    fetches = spark.createDataFrame([("a", t, 1, "N", i, None) for i, t in enumerate(fetched)],
                                    "link string, fetched_at timestamp_ntz, vendor_code long, goods_name string, price long, reject_reason string")
    asks = spark.createDataFrame(list(enumerate(["a"] * 500)), "request_id long, link string").join(
        spark.createDataFrame(list(enumerate(asked)), "request_id long, received_at timestamp_ntz"), "request_id")
    found = RQ.next_fetch(asks, fetches)
    got = {r.request_id: r.found and r.found.fetched_at for r in found.collect()}
    assert got == {i: min((f for f in fetched if f >= t), default=None) for i, t in enumerate(asked)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "same_span" in line]
    assert windows and all("span#" in line.rsplit("[", 2)[-2] for line in windows)
