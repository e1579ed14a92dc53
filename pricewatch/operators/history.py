"""Price-history analytics: de-duplication, latest steps, stepwise changes.

One product may hold a large share of the whole history (a product shared
under thousands of links). Nothing here therefore windows over a product's
whole history in one task:

* repeated and tied rows are first collapsed by an aggregation on
  ``(vendor_code, datetime, price)`` that combines map-side and spreads one
  product over many partitions;
* the newest one or two timestamps of each product are found first, on the raw
  rows, with a rank-limited window that Spark evaluates partially *before* the
  only shuffle, so each task sends the rows of at most two timestamps per product;
* row-by-row predecessors and running counts are computed within one
  product-day (at most one row per second and price) and stitched across days
  through a per-day summary, which is one row per product and day.

Timestamps are ``yyyy-MM-dd HH:mm:ss`` text; text order is time order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "vendor_code"


def day_of(datetime: Column) -> Column:
    """Day prefix of the timestamp text; ordering by it agrees with text order."""
    return F.substring(datetime, 1, 10)


def percent_change(prev: Column, price: Column) -> Column:
    """``(prev / price - 1) * 100`` in double precision; NULL for a zero or missing price.

    Positive when the price fell; the base is the new price.
    """
    return (F.try_divide(prev, price) - F.lit(1.0)) * F.lit(100.0)


def price_counts(history: DataFrame) -> DataFrame:
    """One row per distinct ``(vendor_code, datetime, price)`` with how many rows hold it."""
    return history.groupBy(KEY, "datetime", "price").agg(F.count(F.lit(1)).alias("rows"))


def deduped_history(history: DataFrame) -> DataFrame:
    """One row per ``(vendor_code, datetime)``: the highest price and the number of rows."""
    return history.groupBy(KEY, "datetime").agg(
        F.max("price").alias("price"), F.count(F.lit(1)).alias("rows")
    )


def one_price_per_time(history: DataFrame) -> DataFrame:
    """``(vendor_code, datetime, price)`` with the highest price among tied rows."""
    return history.groupBy(KEY, "datetime").agg(F.max("price").alias("price"))


def points_by_day(history: DataFrame) -> DataFrame:
    """:func:`one_price_per_time` with each point's ``day``, every product-day in one task.

    Steps within a product-day then need no further shuffle of the points.
    """
    rows = history.select(KEY, "datetime", "price", day_of(F.col("datetime")).alias("day")).repartition(KEY, "day")
    return rows.groupBy(KEY, "day", "datetime").agg(F.max("price").alias("price"))


def newest_times(rows: DataFrame, depth: int = 2) -> DataFrame:
    """Rows at each product's ``depth`` newest distinct timestamps, ``step`` 1 = newest.

    A ``dense_rank`` filter is evaluated partially before the exchange, so a
    product's older rows never leave the task that read them.
    """
    w = Window.partitionBy(KEY).orderBy(F.col("datetime").desc())
    return rows.withColumn("step", F.dense_rank().over(w)).where(F.col("step") <= depth)


def latest_steps(history: DataFrame) -> DataFrame:
    """Per product: newest time and price, and the previous distinct time and price.

    Prices are the highest among rows at the same time. ``prev_*`` are NULL when
    the product has a single timestamp.
    """
    top = newest_times(history.select(KEY, "datetime", "price"))
    newest = F.col("step") == 1
    older = F.col("step") == 2
    return top.groupBy(KEY).agg(
        F.max(F.when(newest, F.col("datetime"))).alias("datetime"),
        F.max(F.when(newest, F.col("price"))).alias("price"),
        F.max(F.when(older, F.col("datetime"))).alias("prev_datetime"),
        F.max(F.when(older, F.col("price"))).alias("prev_price"),
    )


def _expand_copies(rows: DataFrame, prev_distinct: str) -> DataFrame:
    """Give back one row per stored copy; only the first copy sees the distinct predecessor.

    Copies of one price are adjacent in (datetime, price) order, so every later
    copy's predecessor is the same price.
    """
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return copies.withColumn(
        "prev", F.when(F.col("copy") == 1, F.col(prev_distinct)).otherwise(F.col("price"))
    )


def latest_price_change(history: DataFrame) -> DataFrame:
    """Every row at its product's newest timestamp with the previous row's price.

    Rows are ordered by ``(datetime, price)``; ties and exact repeats give
    several rows, each with its own ``prev``. ``price_diff_percent`` follows
    :func:`percent_change`, unrounded.
    """
    top = newest_times(history.select(KEY, "datetime", "price"))
    top = top.groupBy(KEY, "datetime", "price", "step").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(KEY).orderBy("datetime", "price")
    latest = top.withColumn("prev_distinct", F.lag("price").over(w)).where(F.col("step") == 1)
    rows = _expand_copies(latest, "prev_distinct")
    return rows.select(
        KEY,
        "datetime",
        "prev",
        "price",
        percent_change(F.col("prev"), F.col("price")).alias("price_diff_percent"),
    )


def latest_observations(history: DataFrame) -> DataFrame:
    """Every stored row at its product's newest timestamp, ties and repeats included."""
    return newest_times(history.select(KEY, "price", "datetime"), depth=1).drop("step")


_WIDE = "decimal(38,0)"


def _wide(value: int) -> Column:
    return F.lit(Decimal(value)).cast(_WIDE)


def _seconds_of_day(datetime: Column) -> Column:
    """Seconds since midnight read from the ``HH:mm:ss`` part of the timestamp text."""
    hours, minutes, seconds = (F.substring(datetime, start, 2).try_cast("int") for start in (12, 15, 18))
    return hours * 3600 + minutes * 60 + seconds


def _pack_seconds_price(seconds: Column, price: Column) -> Column:
    """(seconds, price) as one DECIMAL(38,0) whose order is (seconds, price) order.

    A maximum over a decimal runs as a hash aggregation; over a struct or a
    string it would need a sort.
    """
    offset = price.cast(_WIDE) - _wide(-(2**63))
    return (seconds.cast(_WIDE) * _wide(2**64) + offset).cast(_WIDE)


def _pack_time_price(datetime: Column, price: Column) -> Column:
    """The same for a time of day."""
    return _pack_seconds_price(_seconds_of_day(datetime), price)


def _unpack_price(packed: Column) -> Column:
    return (F.pmod(packed, _wide(2**64)) + _wide(-(2**63))).cast("bigint")


def daily_prices(history: DataFrame) -> DataFrame:
    """``(vendor_code, day, price)``: the highest price above 0 at the latest such time of each day."""
    last = F.max(_pack_time_price(F.col("datetime"), F.col("price")))
    daily = history.where("price > 0").groupBy(KEY, day_of(F.col("datetime")).alias("day")).agg(last.alias("last"))
    return daily.select(KEY, "day", _unpack_price(F.col("last")).alias("price"))


def last_prices(history: DataFrame, span: Column, begins: int) -> DataFrame:
    """``(vendor_code, span, price)``: the highest price at the latest time of each ``span``.

    A span lasts a day at most and may pass midnight, but not ``begins`` o'clock. Rows without one are left out.
    """
    since = F.pmod(_seconds_of_day(F.col("datetime")) - 3600 * begins, F.lit(86400))
    last = F.max(_pack_seconds_price(since, F.col("price")))
    spans = history.groupBy(KEY, span.alias("span")).agg(last.alias("last")).where("span IS NOT NULL")
    return spans.select(KEY, "span", _unpack_price(F.col("last")).alias("price"))


def previous_distinct_price(counts: DataFrame) -> DataFrame:
    """Attach ``prev_distinct``: the price of the distinct row just before, per product.

    Distinct rows are ordered by ``(datetime, price)``. The predecessor is found
    inside the product-day; a day's first row takes the last price of the
    product's previous day with data, from a one-row-per-day summary that is a
    hash aggregation (combined map-side) followed by a window over days.
    """
    if "day" not in counts.columns:
        counts = counts.withColumn("day", day_of(F.col("datetime")))
    in_day = Window.partitionBy(KEY, "day").orderBy("datetime", "price")
    rows = counts.withColumn("prev_in_day", F.lag("price").over(in_day)).withColumn(
        "first_in_day", F.row_number().over(in_day) == 1
    )
    last_of_day = counts.groupBy(KEY, "day").agg(
        F.max(_pack_time_price(F.col("datetime"), F.col("price"))).alias("last")
    )
    by_day = Window.partitionBy(KEY).orderBy("day")
    carried = last_of_day.select(
        KEY, "day", F.lag(_unpack_price(F.col("last"))).over(by_day).alias("prev_day_price")
    )
    return rows.join(carried, [KEY, "day"], "inner").withColumn(
        "prev_distinct",
        F.when(F.col("first_in_day"), F.col("prev_day_price")).otherwise(F.col("prev_in_day")),
    )


def price_steps(history: DataFrame) -> DataFrame:
    """Every history row with the previous row's price and the percent change.

    Rows of a product are ordered by ``(datetime, price)``; the first row's
    ``prev`` is NULL. One output row per input row, repeats kept.
    """
    rows = _expand_copies(previous_distinct_price(price_counts(history)), "prev_distinct")
    return rows.select(
        KEY,
        "datetime",
        "price",
        "prev",
        percent_change(F.col("prev"), F.col("price")).alias("price_diff_percent"),
    )


def history_ties(history: DataFrame) -> DataFrame:
    """Points where one product shows several different prices at the same time.

    Tied points are found with a numeric min/max aggregation; prices are
    collected into arrays only for those few points, not for every point.
    """
    spread = history.groupBy(KEY, "datetime").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    tied = spread.where(F.col("lo") < F.col("hi")).select(KEY, "datetime")
    rows = history.select(KEY, "datetime", "price").join(tied, [KEY, "datetime"], "left_semi")
    return rows.groupBy(KEY, "datetime").agg(F.sort_array(F.collect_set("price")).alias("prices"))


def history_map(history: DataFrame) -> DataFrame:
    """Per product, a map from each timestamp to the highest price at it."""
    points = one_price_per_time(history)
    return points.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("datetime", "price"))).alias("history")
    )


def product_history(history: DataFrame, vendor_code: int) -> DataFrame:
    """One product's rows numbered ``seq`` = 1, 2, ... in ``(datetime, price)`` order.

    Sequence numbers come from running counts within each day plus the rows of
    all earlier days, so even a product with a huge history is numbered by many
    tasks; only the per-day totals (one row per day) are ordered in one place.
    """
    one = history.where(F.col(KEY) == F.lit(vendor_code))
    counts = one.groupBy("datetime", "price").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("day", day_of(F.col("datetime")))
    in_day = Window.partitionBy("day").orderBy("datetime", "price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn("upto", F.sum("rows").over(in_day))
    days = counts.groupBy("day").agg(F.sum("rows").alias("day_rows"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("day", F.coalesce(F.sum("day_rows").over(before), F.lit(0)).alias("offset"))
    rows = counts.join(offsets, "day").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    seq = F.col("offset") + F.col("upto") - F.col("rows") + F.col("copy")
    return rows.select(seq.cast("bigint").alias("seq"), "datetime", "price")


LATEST_STEPS_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY vendor_code, datetime
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_code ORDER BY datetime DESC) AS step FROM points
)
SELECT vendor_code,
       max(CASE WHEN step = 1 THEN datetime END) AS datetime,
       max(CASE WHEN step = 1 THEN price END) AS price,
       max(CASE WHEN step = 2 THEN datetime END) AS prev_datetime,
       max(CASE WHEN step = 2 THEN price END) AS prev_price
FROM ranked WHERE step <= 2 GROUP BY vendor_code
"""

PRICE_STEPS_SQL = """
SELECT vendor_code, datetime, price, prev,
       (CAST(prev AS DOUBLE) / NULLIF(price, 0) - 1) * 100 AS price_diff_percent
FROM (
  SELECT vendor_code, datetime, price,
         lag(price) OVER (PARTITION BY vendor_code ORDER BY datetime, price) AS prev
  FROM price_history
)
"""

LATEST_PRICE_CHANGE_SQL = """
SELECT vendor_code, datetime, prev, price, price_diff_percent
FROM (
  SELECT *, max(datetime) OVER (PARTITION BY vendor_code) AS newest FROM ({steps})
) WHERE datetime = newest
""".format(steps=PRICE_STEPS_SQL)

LATEST_OBSERVATIONS_SQL = """
SELECT vendor_code, price, datetime
FROM (SELECT *, max(datetime) OVER (PARTITION BY vendor_code) AS newest FROM price_history)
WHERE datetime = newest
"""

DEDUPED_HISTORY_SQL = """
SELECT vendor_code, datetime, max(price) AS price, count(*) AS rows
FROM price_history GROUP BY vendor_code, datetime
"""

HISTORY_TIES_SQL = """
SELECT vendor_code, datetime, list_sort(list(DISTINCT price)) AS prices
FROM price_history GROUP BY vendor_code, datetime
HAVING count(DISTINCT price) >= 2
"""

HISTORY_MAP_SQL = """
SELECT vendor_code, map_from_entries(list(struct_pack(k := datetime, v := price))) AS history
FROM (SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY vendor_code, datetime)
GROUP BY vendor_code
"""

PRODUCT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY datetime, price) AS seq, datetime, price
FROM price_history WHERE vendor_code = 17000000042
"""
