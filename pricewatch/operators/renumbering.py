"""Products whose page took a new article number, found by where one price series ends and another begins.

Works on one row per article number. Whether a number has exactly one counterpart is
counted in windows over time, so the possible pairs are never written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators.history import KEY

DAY = 86_400


def _seconds(datetime: Column) -> Column:
    """Seconds since 1970 by the clock the text was written by, whatever the session's time zone."""
    time = datetime.try_cast("timestamp_ntz")
    return F.unix_date(time.cast("date")).cast("bigint") * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def renumbered_products(history: DataFrame, products: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``(old_code, new_code, changed_at, followers)`` for each article number that another one replaced.

    The new number is in no catalogue row, its history begins within 24 hours after the
    old one's ends, and the prices there are equal. A number with several such
    counterparts is left out, since nothing tells which is right.
    """
    ends = history.groupBy(KEY).agg(
        F.min(F.struct("datetime", (-F.col("price")).alias("negative"))).alias("first"), F.max(F.struct("datetime", "price")).alias("last"))
    known = products.select(KEY, F.lit(True).alias("old")).distinct()
    codes = ends.join(known, KEY, "left").withColumn("old", F.col("old").isNotNull()).select(
        KEY, "old",
        F.when(F.col("old"), F.col("last.datetime")).otherwise(F.col("first.datetime")).alias("datetime"),
        F.when(F.col("old"), F.col("last.price")).otherwise(-F.col("first.negative")).alias("price"),
    ).withColumn("at", _seconds(F.col("datetime")))

    # Each day's window also holds the old numbers of the day before and the new ones of the day after.
    day = F.floor(F.col("at") / DAY)
    other = F.when(F.col("old"), day + 1).otherwise(day - 1)
    placed = codes.withColumn("home", day).withColumn("day", F.explode(F.array(day, other)))
    by_time = Window.partitionBy("price", "day").orderBy("at")
    before, after = by_time.rangeBetween(-DAY, -1), by_time.rangeBetween(1, DAY)
    old, new = F.when(F.col("old"), F.col(KEY)), F.when(~F.col("old"), F.col(KEY))
    counted = placed.select(
        KEY, "old", "datetime", "home", "day",
        F.when(F.col("old"), F.count(new).over(after)).otherwise(F.count(old).over(before)).alias("matches"),
        F.when(F.col("old"), F.min(new).over(after)).otherwise(F.min(old).over(before)).alias("match"),
    ).where("day = home AND matches = 1")
    olds = counted.where("old").select(F.col(KEY).alias("old_code"), F.col("match").alias("new_code"))
    news = counted.where("NOT old").select(
        F.col("match").alias("old_code"), F.col(KEY).alias("new_code"), F.col("datetime").alias("changed_at"))
    followers = subscriptions.select(F.col(KEY).alias("old_code"), "user_id").distinct().groupBy("old_code").agg(
        F.count("*").alias("followers"))
    return olds.join(news, ["old_code", "new_code"]).join(followers, "old_code", "left").select(
        "old_code", "new_code", "changed_at", F.coalesce("followers", F.lit(0)).alias("followers"))


def carried_over(rows: DataFrame, renumbered: DataFrame) -> DataFrame:
    """The distinct ``rows`` of old article numbers, under the new ones."""
    codes = renumbered.select(F.col("old_code").alias(KEY), "new_code")
    moved = rows.join(codes, KEY).withColumn(KEY, F.col("new_code"))
    return moved.select(rows.columns).distinct()


RENUMBERED_PRODUCTS_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY ALL
), ends AS (
  SELECT vendor_code, min(datetime) AS first_at, arg_min(price, datetime) AS first_price,
         max(datetime) AS last_at, arg_max(price, datetime) AS last_price,
         vendor_code IN (SELECT vendor_code FROM products) AS known
  FROM points GROUP BY vendor_code
), matches AS (
  SELECT o.vendor_code AS old_code, n.vendor_code AS new_code, n.first_at AS changed_at
  FROM ends o JOIN ends n ON o.known AND NOT n.known AND n.first_price = o.last_price AND n.first_at > o.last_at
   AND n.first_at::TIMESTAMP <= o.last_at::TIMESTAMP + INTERVAL 24 HOURS
)
SELECT old_code, new_code, changed_at,
       (SELECT count(DISTINCT user_id) FROM subscriptions s WHERE s.vendor_code = old_code) AS followers
FROM matches
QUALIFY count(*) OVER (PARTITION BY old_code) = 1 AND count(*) OVER (PARTITION BY new_code) = 1
"""
