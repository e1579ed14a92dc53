"""Further products to follow, drops in small steps, and what to fetch first."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pricewatch import schemas
from pricewatch.operators import gradual as GR
from pricewatch.operators import priority as PR
from pricewatch.operators import suggestions as SG
from pricewatch.operators.alerts import crawl_start
from pricewatch.plans import reports as R
from pricewatch.sources.tables import read_table


def plain_points(history) -> dict:
    """``{product: {time: highest price}}``."""
    points: dict = defaultdict(dict)
    for code, price, time in history:
        points[code][time] = max(price, points[code].get(time, price))
    return points


def plain_gradual_drops(history, subscriptions) -> list:
    """The rule price by price, for each user on their own."""
    lowest: dict = {}
    for user, code, percent in subscriptions:
        if percent is not None:
            lowest[user, code] = min(percent, lowest.get((user, code), percent))
    points, out = plain_points(history), []
    for (user, code), d in lowest.items():
        peak = prev = None
        for time, price in sorted(points.get(code, {}).items()):
            if price == 0:
                continue
            if peak is None or price > peak:
                peak = price
            elif price < peak and (peak - price) * 100 >= d * peak:
                if (prev - price) * 100 < d * prev:
                    out.append((user, code, time, peak, price))
                peak = price
            prev = price
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gradual_drops_match_a_plain_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = [[tuple(r) for r in read_table(spark, root, name).select(*columns).collect()] for name, columns in (
        ("price_history", ("vendor_code", "price", "datetime")), ("subscriptions", ("user_id", "vendor_code", "discount_percent")))]
    got = sorted(map(tuple, R.gradual_drop_alerts(spark, root).collect()))
    assert got and got == plain_gradual_drops(*rows)


def test_a_drop_is_measured_from_the_one_before(spark):
    prices = [1000, 920, 0, 840, 700, 690, 590, 595, 580]
    history = [(1, price, f"2024-01-0{day} 04:00:00") for day, price in enumerate(prices, 1)]
    followers = [(5, 1, 15), (5, 1, 40), (6, 1, None), (7, 1, 0), (8, 1, 100), (9, 2, 15)]
    got = GR.gradual_drop_alerts(spark.createDataFrame(history, schemas.PRICE_HISTORY), spark.createDataFrame(followers, schemas.SUBSCRIPTIONS))
    assert sorted(map(tuple, got.collect())) == [(5, 1, "2024-01-04 04:00:00", 1000, 840), (5, 1, "2024-01-07 04:00:00", 700, 590)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_half_of_the_products_show_most_price_changes(spark, request, folder):
    history = read_table(spark, request.getfixturevalue(folder), "price_history")
    crawls: dict = defaultdict(dict)
    numbered = history.select("vendor_code", "price", "datetime", PR.crawl_number(crawl_start(history.datetime)).alias("n"))
    numbers = {r.datetime: r.n for r in numbered.collect()}
    for code, times in plain_points(history.select("vendor_code", "price", "datetime").collect()).items():
        for time in sorted(times):
            crawls[code][numbers[time]] = times[time]
    newest, want = max(numbers.values()), {}
    for code, prices in crawls.items():
        for n in range(max(min(prices) + 1, newest - 55), newest + 2):
            last = prices[max(k for k in prices if k < n)]
            want[n, code] = int(prices[n] != last) if n in prices else None
    rows = PR.crawl_priority(history).withColumn("n", PR.crawl_number(PR.F.col("crawl_start"))).collect()
    assert {(r.n, r.vendor_code): r.changed for r in rows} == want and len(rows) == len(want)
    for n in {r.n for r in rows}:
        here = [r.fetch for r in rows if r.n == n]
        assert 2 * sum(here) <= len(here) < 2 * sum(here) + 10
    changed = [r.fetch for r in rows if r.changed]
    if len(crawls) >= 200:
        assert sum(changed) >= 0.65 * len(changed)


def test_a_choice_uses_nothing_from_its_own_crawl(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    last = max(r.crawl_start for r in PR.crawl_priority(history).where("changed IS NOT NULL").collect())
    changed = history.selectExpr("vendor_code", f"IF(datetime >= '{last}', 1, price) AS price", "datetime")
    choices = [{(r.crawl_start, r.vendor_code): r.fetch for r in PR.crawl_priority(h).where(PR.F.col("crawl_start") <= last).collect()}
               for h in (history, changed)]
    assert choices[0] == choices[1]


def test_crawls_over_midnight_and_empty_tables(spark):
    history = [(1, 10, "2024-01-01 23:00:00"), (1, 12, "2024-01-02 01:00:00"), (1, 11, "2024-01-02 04:00:00")]
    got = PR.crawl_priority(spark.createDataFrame(history, schemas.PRICE_HISTORY)).collect()
    assert sorted(map(tuple, got)) == [("2024-01-02 04:00:00", 1, False, 1), ("2024-01-02 10:00:00", 1, False, None)]
    none = [spark.createDataFrame([], schema) for schema in (schemas.PRICE_HISTORY, schemas.SUBSCRIPTIONS, schemas.PRODUCTS)]
    assert PR.crawl_priority(none[0]).count() == GR.gradual_drop_alerts(*none[:2]).count() == SG.also_followed(*none[1:]).count() == 0
