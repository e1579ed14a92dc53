"""Physical-plan shape: pushdown, pre-shuffle limits, no Python, no whole-product windows."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from pricewatch import schemas
from pricewatch.operators import alerts as AL
from pricewatch.operators import history as HI
from pricewatch.operators import pages as PG
from pricewatch.plans import catch_up as CU
from pricewatch.plans import cycle as CY
from pricewatch.plans import reports as R
from pricewatch.plans import store as ST
from pricewatch.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_product_filter_reaches_the_scan(spark, sf001):
    text = plan(R.product_history(spark, sf001, 17000000042))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(vendor_code,17000000042\)", text)


@pytest.mark.parametrize("job", [R.latest_steps, R.latest_price_change, R.latest_observations])
def test_newest_timestamps_are_limited_before_any_shuffle(spark, sf001, job):
    lines = job(spark, sf001)._jdf.queryExecution().executedPlan().treeString().splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    assert partial and not any("Exchange" in line for line in lines[max(partial):])


def test_only_popular_products_are_split_into_groups(spark, sf001):
    history, subscriptions, products = (read_table(spark, sf001, n) for n in ("price_history", "subscriptions", "products"))
    matches = AL.drop_matches(HI.latest_steps(history), subscriptions).checkpoint()
    whole = AL.alerts_for_matches(matches, products, subscriptions)
    assert not re.search(r"Join \[vendor_code#\d+L?, group#\d+\]", plan(whole))
    split = AL.alerts_for_matches(matches, products, subscriptions, pairs=50)
    assert re.search(r"Join \[vendor_code#\d+L?, group#\d+\]", plan(split))
    assert sorted(split.collect()) == sorted(whole.collect())
    crowded = AL.crowded_products(subscriptions, products, 50)
    assert max(r.groups for r in crowded.collect()) > 16
    assert crowded.count() < products.select("vendor_code").distinct().count() / 10


def test_crawls_are_grouped_by_number(spark, sf001):
    assert "SortAggregate" not in plan(R.crawl_coverage(spark, sf001))


def test_periods_read_and_shuffle_the_history_once(spark, sf001):
    text = plan(R.price_periods(spark, sf001))
    assert text.count("FileScan") == 1 and text.count("Exchange hashpartitioning") == 2


def test_discounts_deal_points_by_product_and_day(spark, sf001):
    text = plan(R.real_discounts(spark, sf001))
    assert not re.search(r"Exchange hashpartitioning\(vendor_code#\d+L?, datetime#", text)


def rows_made(node, kind: str) -> int:
    """Rows that nodes of one kind gave in a plan that has run."""
    inner = [getattr(node, step)() for name, step in (("AdaptiveSparkPlan", "executedPlan"), ("QueryStage", "plan"))
             if name in node.getClass().getSimpleName()]
    children = inner or [node.children().apply(i) for i in range(node.children().size())]
    own = node.metrics().apply("numOutputRows").value() if node.nodeName() == kind else 0
    return own + sum(rows_made(child, kind) for child in children)


def test_a_popular_product_that_alerts_nobody_is_not_copied(spark):
    popular = 40
    subscriptions = spark.createDataFrame([(u, 1, 5) for u in range(popular)] + [(0, 2, 5)], schemas.SUBSCRIPTIONS)
    products = spark.createDataFrame(
        [(f"https://shop.example/1?{i}", 1, "One") for i in range(popular)] + [("https://shop.example/2", 2, "Two")],
        schemas.PRODUCTS)
    matches = spark.createDataFrame([(0, 2)], "user_id bigint, vendor_code bigint")
    alerts = AL.alerts_for_matches(matches, products, subscriptions, pairs=50)
    assert [tuple(row) for row in alerts.collect()] == [(0, "Two", "https://shop.example/2")]
    assert rows_made(alerts._jdf.queryExecution().executedPlan(), "Generate") <= popular + 1


def test_extraction_runs_without_python(spark, sf001):
    text = plan(R.extract_products(spark, sf001))
    assert "Python" not in text and "Exchange" not in text


def _window_keys(line: str) -> list[str]:
    """Partition keys of a ``Window [functions], [keys], [order]`` plan line."""
    depth, groups, current = 0, [], ""
    for ch in line[line.index("Window [") + len("Window "):]:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = ""
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(current)
                continue
        if depth >= 1:
            current += ch
    return [k.split("#")[0].strip() for k in groups[1].split(",") if k.strip()]


def assert_no_whole_product_window(df):
    lines = df._jdf.queryExecution().executedPlan().treeString().splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line or _window_keys(line) != ["vendor_code"]:
            continue
        below = next(x for x in lines[i + 1:] if "Aggregate" in x or "WindowGroupLimit" in x or "Scan" in x)
        summary = "HashAggregate(keys=[vendor_code" in below and "," in below.split("keys=[")[1].split("]")[0]
        assert summary or "WindowGroupLimit" in below, f"product-wide window over raw rows: {line.strip()[:120]}"


def test_stepwise_windows_never_span_a_whole_product(spark, sf001):
    for job in (R.price_steps, R.latest_steps, R.latest_price_change, R.latest_observations, R.crawl_replay_alerts):
        assert_no_whole_product_window(job(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(R.latest_steps(spark, sf001))
    assert "ReadSchema: struct<vendor_code:bigint,price:bigint,datetime:string>" in text
    text = plan(R.product_by_link(spark, sf001))
    assert re.search(r"ReadSchema: struct<link:string,vendor_code:bigint,goods_name:string>", text)


def test_tracked_links_and_new_prices_are_merged_and_never_broadcast(spark, sf001):
    history, products, pages = (read_table(spark, sf001, n) for n in ("price_history", "products", "page_snapshots"))
    for joined in (
        pages.select("link", "fetched_at").join(PG.tracked_links(products), "link", "left_semi"),
        CY.fresh_steps(history, history),
    ):
        assert "SortMergeJoin" in plan(joined) and "Broadcast" not in plan(joined)


def test_stored_fetches_are_merged_and_never_broadcast(spark, scratch):
    fetch = ("https://shop.example/1", datetime(2024, 7, 30, 1), 1, 90, "2024-07-30 04:00:00")
    rows = spark.createDataFrame([fetch], schemas.OBSERVATION)
    ST.write_run(rows, scratch, "observations", "first")
    left = CY.unseen(spark, scratch, "observations", rows, "second", CY.days_of(rows))
    assert "SortMergeJoin" in plan(left) and "Broadcast" not in plan(left)
    assert left.isEmpty()


def test_late_fetches_are_found_without_page_texts_or_broadcasts(spark, scratch):
    link, crawl = "https://shop.example/1", "2024-07-30 01:00:00"
    ST.create_tables(spark, scratch, None, spark.createDataFrame([(link, 1, "One")], schemas.PRODUCTS), None)
    pages = [(link, datetime(2024, 7, 30, 1), "a"), (link, datetime(2024, 7, 30, 2), "b"), ("other", datetime(2024, 7, 30, 2), "c")]
    spark.createDataFrame(pages, "link string, fetched_at timestamp_ntz, html string").write.parquet(f"{scratch}/pages")
    stored = spark.createDataFrame([(*pages[0][:2], 1, 90, "2024-07-30 04:00:00")], schemas.OBSERVATION)
    ST.write_run(stored, scratch, "observations", crawl)
    late = CU.late_fetches(spark, scratch, spark.read.parquet(f"{scratch}/pages"), [crawl], f"{crawl} late 1")
    assert "html" not in plan(late) and "Broadcast" not in plan(late)
    assert [tuple(row) for row in late.collect()] == [pages[1][:2]]
