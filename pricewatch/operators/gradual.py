"""Drops in several small steps: together they reach a user's threshold, but the last step alone doesn't.

The price alerts compare a product's newest price with the one before, so users never hear of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators import history as HI

KEY = HI.KEY
REACHED = f"{KEY} bigint, threshold bigint, datetime string, peak bigint, price bigint"


def reached_in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through falls ``(vendor_code, datetime, prev, price, thresholds)``, sorted by product and time.

    Between two falls a price only rises, so the highest ``prev`` since the last drop reached
    is the peak. Only the current product's peaks are kept, one for each threshold.
    """
    code, peaks = None, {}
    for batch in batches:
        found = []
        for product, time, prev, price, thresholds in zip(*(column.to_pylist() for column in batch.columns)):
            if product != code:
                code, peaks = product, {}
            for threshold in thresholds:
                peak = max(peaks.get(threshold, 0), prev)
                reached = (peak - price) * 100 >= threshold * peak
                if reached and (prev - price) * 100 < threshold * prev:
                    found.append((product, threshold, time, peak, price))
                peaks[threshold] = 0 if reached else peak
        if found:
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [KEY, "threshold", "datetime", "peak", "price"])


def gradual_drop_alerts(history: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each drop from a peak by at least a user's lowest threshold whose last step alone is smaller.

    After a drop is reached, the next is measured from its price. Where a drop ends depends on where
    the one before did, so a product's falls are gone through in order: one task reads them as a
    sorted stream, once for all users, and never holds them together. There is at most one
    fall a second. Thresholds below 1 or above 99 can't be reached in steps.
    """
    users = subscriptions.groupBy("user_id", KEY).agg(F.min("discount_percent").cast("bigint").alias("threshold"))
    users = users.where("threshold BETWEEN 1 AND 99")
    thresholds = users.groupBy(KEY).agg(F.collect_set("threshold").alias("thresholds"))
    points = HI.previous_distinct_price(HI.one_price_per_time(history.where("price > 0")))
    falls = points.where("price < prev_distinct").select(KEY, "datetime", F.col("prev_distinct").alias("prev"), "price")
    falls = falls.join(thresholds, KEY).repartition(KEY).sortWithinPartitions(KEY, "datetime")
    return falls.mapInArrow(reached_in_steps, REACHED).join(users, [KEY, "threshold"]).select(
        "user_id", KEY, "datetime", "peak", "price")
