"""Price-drop forecasts: outcomes against a plain recount, chances against the best constant."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from pricewatch import schemas
from pricewatch.operators.forecast import drop_forecast
from pricewatch.sources.tables import read_table


def plain_outcomes(rows) -> dict:
    """``{(product, day): (price, fell)}`` of the last five weeks, point by point."""
    points: dict = defaultdict(dict)
    for code, price, time in rows:
        if price > 0:
            key = (code, dt.date.fromisoformat(time[:10]))
            points[key][time] = max(price, points[key].get(time, 0))
    daily = {key: times[max(times)] for key, times in points.items()}
    last = max(day for _, day in daily)
    out = {}
    for (code, day), price in daily.items():
        age = (last - day).days
        if age <= 34:
            week = (daily.get((code, day + dt.timedelta(days=k)), price) for k in range(1, 8))
            out[code, str(day)] = (price, int(min(week) < price) if age >= 7 else None)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcomes_are_right_and_chances_beat_a_constant(spark, request, folder):
    history = read_table(spark, request.getfixturevalue(folder), "price_history")
    got = drop_forecast(history).collect()
    want = plain_outcomes(map(tuple, history.select("vendor_code", "price", "datetime").collect()))
    assert {(r.vendor_code, r.day): (r.price, r.fell) for r in got} == want and len(got) == len(want)
    assert all(0 <= r.chance <= 1 for r in got)
    known = [r for r in got if r.fell is not None]
    rate = sum(r.fell for r in known) / len(known)
    assert sum((r.chance - r.fell) ** 2 for r in known) / len(known) <= 0.95 * rate * (1 - rate)


def test_forecasts_use_nothing_from_later_days(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    last = max(r.day for r in drop_forecast(history).collect())
    before = {(r.vendor_code, r.day): r.chance for r in drop_forecast(history).collect() if r.day < last}
    changed = history.selectExpr("vendor_code", f"IF(datetime >= '{last}', 1, price) AS price", "datetime")
    assert {(r.vendor_code, r.day): r.chance for r in drop_forecast(changed).collect() if r.day < last} == before


def test_short_and_empty_histories(spark):
    rows = [(1, 10, "2024-01-01 04:00:00"), (1, 0, "2024-01-02 04:00:00"), (1, 9, "2024-01-08 04:00:00")]
    got = drop_forecast(spark.createDataFrame(rows, schemas.PRICE_HISTORY)).collect()
    assert sorted(map(tuple, got)) == [(1, "2024-01-01", 10, 1, 0.5), (1, "2024-01-08", 9, None, 0.5)]
    assert drop_forecast(spark.createDataFrame([], schemas.PRICE_HISTORY)).count() == 0
