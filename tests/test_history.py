"""Stepwise history jobs against a sorted-list walk, on generated multi-day histories."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricewatch import schemas
from pricewatch.operators import history as HI
from tests import bruteforce as BF

times = st.builds(
    lambda d, h, s: f"2024-02-{d:02d} {h:02d}:00:{s:02d}",
    st.integers(1, 4), st.sampled_from([0, 4, 23]), st.integers(0, 2),
)
histories = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4).map(lambda p: p * 50), times),
                     min_size=1, max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories)
def test_price_steps_match_sorted_walk(spark, history):
    df = spark.createDataFrame(history, schemas.PRICE_HISTORY).repartition(4)
    got = Counter((r.vendor_code, r.datetime, r.price, r.prev) for r in HI.price_steps(df).collect())
    assert got == BF.price_steps(history)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories)
def test_latest_steps_and_observations(spark, history):
    df = spark.createDataFrame(history, schemas.PRICE_HISTORY).repartition(4)
    want = BF.latest_steps(history)
    got = {r.vendor_code: (r.datetime, r.price, r.prev_datetime, r.prev_price) for r in HI.latest_steps(df).collect()}
    assert got == want
    newest = {k: v[0] for k, v in want.items()}
    assert Counter(tuple(r) for r in HI.latest_observations(df).collect()) == Counter(
        (c, p, t) for c, p, t in history if t == newest[c])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories)
def test_product_history_numbers_rows_in_order(spark, history):
    df = spark.createDataFrame(history, schemas.PRICE_HISTORY).repartition(4)
    want = sorted((t, p) for c, p, t in history if c == 1)
    got = sorted((r.seq, r.datetime, r.price) for r in HI.product_history(df, 1).collect())
    assert got == [(i + 1, t, p) for i, (t, p) in enumerate(want)]
