"""Alert rules on hand-made histories, and properties over generated ones."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricewatch import schemas
from pricewatch.operators import alerts as AL
from pricewatch.operators import history as HI
from tests import bruteforce as BF

# One product and one subscriber per case: prices oldest first, threshold,
# latest percent change, whether the coded rule alerts, whether the drop rule alerts.
CASES = [
    ("drop", [100, 80], 10, 25.0, False, True),
    ("rise", [80, 100], 10, -20.0, True, False),
    ("drop at threshold", [100, 90], 10, 100 / 90 * 100 - 100, False, True),
    ("drop of 9.1%", [110, 100], 10, 10.000000000000009, False, False),
    ("near miss", [90, 100], 10, -9.999999999999998, False, False),
    ("first observation", [100], 10, None, False, False),
    ("only the last step", [200, 100, 100], 10, 0.0, False, False),
    ("unchanged, zero threshold", [100, 100], 0, 0.0, True, False),
    ("small drop, zero threshold", [100, 99], 0, 1.0101010101010166, False, True),
    ("zero price", [100, 0], 10, None, False, False),
    ("opted out", [100, 50], None, 100.0, False, False),
    ("threshold above 100", [100, 1], 150, 9900.0, False, False),
]


def frames(spark, prices, threshold):
    history = spark.createDataFrame(
        [(1, p, f"2024-02-0{i + 1} 04:00:00") for i, p in enumerate(prices)], schemas.PRICE_HISTORY
    )
    subs = spark.createDataFrame([(9, 1, threshold)], schemas.SUBSCRIPTIONS)
    products = spark.createDataFrame([("https://shop.example/1", 1, "One")], schemas.PRODUCTS)
    return history, subs, products


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_rules(spark, case):
    _, prices, threshold, change, coded, drop = case
    history, subs, products = frames(spark, prices, threshold)
    latest = HI.latest_price_change(history).collect()
    assert len(latest) == 1
    if change is None:
        assert latest[0].price_diff_percent is None
    else:
        prev, price = prices[-2], prices[-1]
        assert latest[0].price_diff_percent == (prev / price - 1) * 100
        assert latest[0].price_diff_percent == pytest.approx(change)
    assert (AL.alerts_as_coded(history, subs, products).count() == 1) is coded
    assert (AL.price_drop_alerts(history, subs, products).count() == 1) is drop


def test_ties_keep_both_rows_for_coded_rule_and_highest_price_for_drop_rule(spark):
    history = spark.createDataFrame(
        [(1, 100, "2024-02-01 04:00:00"), (1, 80, "2024-02-02 04:00:00"), (1, 90, "2024-02-02 04:00:00"),
         (1, 90, "2024-02-02 04:00:00")],
        schemas.PRICE_HISTORY,
    )
    rows = sorted((r.prev, r.price) for r in HI.latest_price_change(history).collect())
    assert rows == [(80, 90), (90, 90), (100, 80)]
    steps = HI.latest_steps(history).collect()[0]
    assert (steps.prev_price, steps.price) == (100, 90)


def test_message_text_escapes_names_and_links(spark):
    lists = spark.createDataFrame(
        [(5, [("A_b*c [1] (x) ~`>#+-=|{}.!\\", "https://shop.example/a)b\\c")])],
        "user_id bigint, items array<struct<goods_name:string,link:string>>",
    )
    row = AL.outbox_rows(lists, header="H").collect()[0]
    assert row.text == "H\n•[A\\_b\\*c \\[1\\] \\(x\\) \\~\\`\\>\\#\\+\\-\\=\\|\\{\\}\\.\\!\\\\](https://shop.example/a\\)b\\\\c)"
    assert row.parse_mode == "MarkdownV2"


def test_crawl_windows(spark):
    from pyspark.sql import functions as F

    times = ["2024-02-01 03:59:59", "2024-02-01 04:00:00", "2024-02-01 09:59:59", "2024-02-01 22:10:00",
             "2024-03-01 01:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "datetime string")
    got = [r.s for r in df.select(AL.crawl_start(F.col("datetime")).alias("s")).collect()]
    assert got == ["2024-01-31 22:00:00", "2024-02-01 04:00:00", "2024-02-01 04:00:00", "2024-02-01 22:00:00",
                   "2024-02-29 22:00:00"]
    numbered = df.select(AL.crawl_text(AL.crawl_number(F.col("datetime"))).alias("s"))
    assert [r.s for r in numbered.collect()] == got


histories = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 5).map(lambda p: p * 10),
              st.sampled_from(["2024-02-01 04:00:00", "2024-02-01 10:00:00", "2024-02-02 04:00:00",
                               "2024-02-03 23:59:59", "2024-02-04 00:00:00"])),
    min_size=1, max_size=25,
)
thresholds = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.one_of(st.none(), st.integers(0, 60))),
                      min_size=1, max_size=8)

PRODUCTS = [("https://shop.example/1", 1, "One"), ("https://shop.example/1?ref=app", 1, "One"),
            ("https://shop.example/2", 2, "Two"), ("https://shop.example/3", 3, "Three")]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories, subs=thresholds)
def test_rules_match_bruteforce(spark, history, subs):
    h = spark.createDataFrame(history, schemas.PRICE_HISTORY).repartition(3)
    s = spark.createDataFrame([(u, v, d) for u, v, d in subs], schemas.SUBSCRIPTIONS)
    p = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    sub_rows, prod_rows = s.collect(), p.collect()
    assert {tuple(r) for r in AL.price_drop_alerts(h, s, p).collect()} == BF.drop_alerts(history, sub_rows, prod_rows)
    assert {tuple(r) for r in AL.alerts_as_coded(h, s, p).collect()} == BF.coded_alerts(history, sub_rows, prod_rows)
    raised = spark.createDataFrame([(u, v, None if d is None else d + 5) for u, v, d in subs], schemas.SUBSCRIPTIONS)
    assert {tuple(r) for r in AL.price_drop_alerts(h, raised, p).collect()} <= {
        tuple(r) for r in AL.price_drop_alerts(h, s, p).collect()}
