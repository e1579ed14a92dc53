"""Stored tables, retried runs, compaction and the streaming jobs, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import history as HI
from pricewatch.operators import pages as PG
from pricewatch.plans import cycle as CY
from pricewatch.plans import store as ST
from pricewatch.streaming import state as SS

# Made-up catalogue, subscriptions, history and pages for these tests.
LINK_A = "https://shop.example/1-a"
LINK_B = "https://shop.example/2-b"
PRODUCTS = [(LINK_A, 1, "Alpha"), (LINK_A, 1, "Alpha"), (LINK_B, 2, "Beta")]
SUBS = [(10, 1, 10), (11, 1, None), (12, 2, 0)]
HISTORY = [(1, 1000, "2024-07-29 04:00:00"), (2, 500, "2024-07-29 04:00:00"), (2, 500, "2024-07-29 04:00:00")]


def page(price, name, code):
    return (
        f'<div itemprop="offers"><div> {price} </div></div><div value="Description_0"><div><div><div><div>'
        f"<div> {name} </div> <div> {code} </div></div></div></div></div></div>"
    )


def at(hour):
    return dt.datetime(2024, 7, 30, hour, 0, 0)


PAGES = [
    (LINK_A, page("800", "Alpha", 1), at(1)),
    (LINK_A, page("800", "Alpha", 1), at(1)),
    (LINK_B, page("490", "Beta", 2), at(1)),
    (LINK_B, None, at(7)),
    ("https://shop.example/untracked", page("1", "X", 3), at(1)),
]


def tables(spark, root):
    ST.create_tables(
        spark, root,
        spark.createDataFrame(HISTORY, schemas.PRICE_HISTORY),
        spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        spark.createDataFrame(SUBS, schemas.SUBSCRIPTIONS),
    )
    return spark.createDataFrame(PAGES, schemas.PAGE_SNAPSHOTS)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_store_reads_back_what_it_wrote(spark, scratch):
    tables(spark, scratch)
    assert rows(ST.read_stored(spark, scratch, "price_history")) == Counter(HISTORY)
    assert rows(ST.read_stored(spark, scratch, "products")) == Counter(PRODUCTS)
    assert rows(ST.read_stored(spark, scratch, "subscriptions")) == Counter(SUBS)
    assert ST.read_stored(spark, scratch, "price_history").schema == schemas.PRICE_HISTORY


def test_retried_run_replaces_only_its_own_rows(spark, scratch):
    tables(spark, scratch)
    new = spark.createDataFrame([(1, 900, "2024-07-30 04:00:00")], schemas.PRICE_HISTORY)
    for _ in range(3):
        ST.write_run(new, scratch, "price_history", "run-1")
    ST.write_run(new, scratch, "price_history", "run-2")
    assert rows(ST.read_stored(spark, scratch, "price_history")) == Counter(HISTORY) + Counter(
        {(1, 900, "2024-07-30 04:00:00"): 2})


def test_cycle_alerts_once_and_reruns_change_nothing(spark, scratch):
    pages = tables(spark, scratch)
    for _ in range(2):
        CY.run_refresh_cycle(spark, scratch, pages, "run-1", header="H")
    history = rows(ST.read_stored(spark, scratch, "price_history"))
    assert history == Counter(HISTORY) + Counter({(1, 800, "2024-07-30 04:00:00"): 1, (2, 490, "2024-07-30 04:00:00"): 1})
    outbox = {r.chat_id: r.text for r in ST.read_stored(spark, scratch, "outbox").collect()}
    assert outbox == {10: f"H\n•[Alpha]({LINK_A})", 12: f"H\n•[Beta]({LINK_B})"}
    rejects = rows(ST.read_stored(spark, scratch, "rejects"))
    assert rejects == Counter({(LINK_B, at(7), "no_page"): 1})
    nothing_landed = spark.createDataFrame([], schemas.PAGE_SNAPSHOTS)
    CY.run_refresh_cycle(spark, scratch, nothing_landed, "run-2", header="H")
    again = ST.read_runs(spark, scratch, "outbox").where(F.col("run_id") == "run-2")
    assert again.count() == 0
    assert rows(ST.read_stored(spark, scratch, "price_history")) == history


def test_compaction_keeps_rows_and_sorts_files(spark, scratch):
    tables(spark, scratch)
    for i in range(5):
        ST.write_run(spark.createDataFrame([(3, 10 * i, f"2024-07-3{i % 2} 0{i}:00:00")], schemas.PRICE_HISTORY),
                     scratch, "price_history", f"run-{i}")
    before = rows(ST.read_stored(spark, scratch, "price_history"))
    left = ST.compact_table(spark, scratch, "price_history", files=2)
    assert len(left) == 6 and all(map(os.path.isdir, left))
    after = ST.read_stored(spark, scratch, "price_history")
    assert rows(after) == before
    files = [f for _, _, fs in os.walk(ST.path_of(scratch, "price_history") + "__folded") for f in fs if f.endswith(".parquet")]
    assert len(files) <= 2
    for name in files:
        part = [os.path.join(d, f) for d, _, fs in os.walk(ST.path_of(scratch, "price_history") + "__folded") for f in fs if f == name][0]
        keys = [(r.vendor_code, r.datetime) for r in spark.read.parquet(part).collect()]
        assert keys == sorted(keys)


def split(spark, rows_, schema, dest, parts):
    for i in range(parts):
        chunk = rows_[i::parts]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(dest)


def test_incremental_cycle_matches_full_cycle(spark, scratch):
    later = [
        (LINK_A, page("700", "Alpha", 1), dt.datetime(2024, 7, 30, 13, 0)),
        (LINK_B, page("495", "Beta", 2), dt.datetime(2024, 7, 30, 13, 0)),
        (LINK_B, page("480", "Beta", 2), dt.datetime(2024, 7, 30, 13, 0)),
    ]
    runs = [("2024-07-30T01:00", PAGES), ("2024-07-30T13:00", later), ("2024-07-30T13:00", later)]
    sent = {}
    for incremental in (False, True):
        root = f"{scratch}/{'state' if incremental else 'full'}"
        tables(spark, root)
        for run_id, landed in runs:
            pages = spark.createDataFrame(landed, schemas.PAGE_SNAPSHOTS)
            CY.run_refresh_cycle(spark, root, pages, run_id, header="H", incremental=incremental)
        sent[incremental] = rows(ST.read_runs(spark, root, "outbox"))
        if incremental:
            history = ST.read_stored(spark, root, "price_history")
            last = ST.runs_of(spark, root, "latest_state")[-1]
            state = ST.read_runs(spark, root, "latest_state").where(F.col("run_id") == last).drop("run_id")
            assert rows(state) == rows(HI.latest_steps(history))
    assert sent[True] == sent[False]
    assert sum(sent[True].values()) == 4


def test_stopped_compaction_changes_nothing_and_runs_meanwhile_survive(spark, scratch, monkeypatch):
    tables(spark, scratch)
    price = lambda value: spark.createDataFrame([(1, value, "2024-07-30 04:00:00")], schemas.PRICE_HISTORY)
    ST.write_run(price(900), scratch, "price_history", "a")
    before = rows(ST.read_runs(spark, scratch, "price_history"))

    def stopped(spark, folder, label):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ST, "mark", stopped)
        with pytest.raises(KeyboardInterrupt):
            ST.compact_table(spark, scratch, "price_history")
    assert rows(ST.read_runs(spark, scratch, "price_history")) == before

    def meanwhile(spark, folder, label, mark=ST.mark):
        if "_current" in folder:
            patch.undo()
            ST.write_run(price(800), scratch, "price_history", "a")
            ST.write_run(price(700), scratch, "price_history", "b")
        return mark(spark, folder, label)

    with monkeypatch.context() as patch:
        patch.setattr(ST, "mark", meanwhile)
        ST.compact_table(spark, scratch, "price_history")
    new = {(1, 800, "2024-07-30 04:00:00"): 1, (1, 700, "2024-07-30 04:00:00"): 1}
    assert rows(ST.read_stored(spark, scratch, "price_history")) == Counter(HISTORY) + Counter(new)
    tables(spark, scratch)
    assert rows(ST.read_stored(spark, scratch, "price_history")) == Counter(HISTORY)


def test_only_days_of_the_pages_are_read_and_stored_pages_are_not_parsed_again(spark, scratch):
    pages = tables(spark, scratch)
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    CY.ingest_pages(spark, scratch, products, pages, "run-1")
    old = [(LINK_A, page("1", "Alpha", 1), dt.datetime(2024, 7, 1 + i)) for i in range(3)]
    CY.ingest_pages(spark, scratch, products, spark.createDataFrame(old, schemas.PAGE_SNAPSHOTS), "run-0")
    days = CY.days_of(pages)
    stored = ST.read_stored(spark, scratch, "observations", "run-2", days)
    assert stored.count() == 2
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    left = CY.unread(spark, scratch, pages, "run-2", days)
    assert rows(left.select("link", "fetched_at")) == Counter({(LINK_B, at(7)): 1, ("https://shop.example/untracked", at(1)): 1})


def test_empty_retry_clears_its_run(spark, scratch):
    tables(spark, scratch)
    new = spark.createDataFrame([(1, 900, "2024-07-30 04:00:00")], schemas.PRICE_HISTORY)
    ST.write_run(new, scratch, "price_history", "2024-07-30T01:00")
    ST.write_run(new.limit(0), scratch, "price_history", "2024-07-30T01:00")
    assert rows(ST.read_stored(spark, scratch, "price_history")) == Counter(HISTORY)


def test_retry_after_compaction_adds_nothing(spark, scratch):
    pages = tables(spark, scratch)
    CY.run_refresh_cycle(spark, scratch, pages, "2024-07-30T01:00")
    before = rows(ST.read_runs(spark, scratch, "price_history"))
    for _ in range(2):
        ST.compact_table(spark, scratch, "price_history")
        assert rows(ST.read_runs(spark, scratch, "price_history")) == before
        CY.run_refresh_cycle(spark, scratch, pages, "2024-07-30T01:00")
        assert rows(ST.read_runs(spark, scratch, "price_history")) == before


def test_page_seen_by_two_runs_counts_once(spark, scratch):
    pages = tables(spark, scratch)
    CY.run_refresh_cycle(spark, scratch, pages, "run-1")
    history, sent = (rows(ST.read_stored(spark, scratch, n)) for n in ("price_history", "outbox"))
    CY.run_refresh_cycle(spark, scratch, pages, "run-2")
    assert rows(ST.read_stored(spark, scratch, "price_history")) == history
    assert rows(ST.read_stored(spark, scratch, "outbox")) == sent


def test_mixed_incremental_and_full_runs_send_what_full_runs_send(spark, scratch):
    prices = ("800", "700", "700")
    sent = []
    for kinds in ((False,) * 3, (True, False, True)):
        root = f"{scratch}/{kinds[0]}"
        tables(spark, root)
        for i, (price, incremental) in enumerate(zip(prices, kinds)):
            landed = spark.createDataFrame([(LINK_A, page(price, "Alpha", 1), at(6 * i + 1))], schemas.PAGE_SNAPSHOTS)
            CY.run_refresh_cycle(spark, root, landed, f"2024-07-30T{6 * i + 1:02}:00", incremental=incremental)
        sent.append(rows(ST.read_runs(spark, root, "outbox")))
    assert sent[0] == sent[1] and sum(sent[0].values()) == 2


def test_stream_state_rewrites_only_touched_buckets(spark, scratch):
    day = "2024-07-{:02d} 10:00:00".format
    history = spark.createDataFrame([(i, 100 + i, day(1)) for i in range(50)], schemas.PRICE_HISTORY)
    seen = lambda *new: spark.createDataFrame(list(new), schemas.PRICE_HISTORY)
    SS.first_state(spark, scratch, "b0", HI.latest_steps(history), seen((7, 90, day(2))), buckets=16)
    merged = SS.next_state(spark, scratch, "b0", "b1", seen((7, 80, day(3)), (99, 5, day(3))))
    assert {r.vendor_code: (r.price, r.prev_price) for r in merged.collect()}.items() >= {7: (80, 90), 99: (5, None)}.items()
    first, second = (SS.places_of(spark, scratch, run) for run in ("b0", "b1"))
    changed = {b for b in range(16) if first[b] != second[b]}
    assert 1 <= len(changed) <= 2 and {second[b] for b in changed} == {"b1"}
    assert SS.next_state(spark, scratch, "b1", "b2", seen()).count() == 0
    assert SS.places_of(spark, scratch, "b2") == second
    with pytest.raises(RuntimeError):
        SS.places_of(spark, scratch, "b9")
