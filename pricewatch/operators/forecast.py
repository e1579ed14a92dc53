"""Buy now or wait: how likely each product is to get cheaper within a week.

Shops move prices up and down in turns, so three things about a product tell most: which
way its price last jumped, how long ago, and how often it has fallen so far. The chance
is how often prices fell within a week in the same situation before, drawn towards the
overall rate where there are few such cases.

Everything runs over one row per product and day, and the learned table has a few hundred
rows however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators import history as HI
from pricewatch.session import shared_dir

KEY = HI.KEY
WEEK = 7
#: Days forecast, the last day included.
SPAN = 35
#: Smaller changes are drift, not a jump.
JUMP = 0.04
#: A situation counts as if it had so many more cases at the overall rate.
PRIOR = 20
SITUATION = ["direction", "since", "often"]


def situations(daily: DataFrame) -> DataFrame:
    """Add each product-day's situation, from prices up to that day, and whether a cheaper week followed.

    ``daily`` has the days as numbers in ``n``. The situation has at most a few hundred values.
    """
    by_day = Window.partitionBy(KEY).orderBy("n")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = by_day.rangeBetween(1, WEEK)
    change = F.col("price") / F.col("before") - 1
    jump = F.when(F.abs(change) > JUMP, F.signum(change).cast("int"))
    since = F.col("n") - F.max(F.when(F.col("jump").isNotNull(), F.col("n"))).over(so_far)
    falls = F.count(F.when(F.col("jump") < 0, 1)).over(so_far)
    days = F.count("*").over(so_far)
    return daily.withColumn("before", F.lag("price").over(by_day)).withColumn("jump", jump).select(
        KEY, "day", "n", "price",
        F.coalesce(F.last("jump", ignorenulls=True).over(so_far), F.lit(0)).alias("direction"),
        F.coalesce(F.least(F.floor(since / 2), F.lit(15)), F.lit(-1)).cast("int").alias("since"),
        F.least(F.round(40 * falls / (days + 10)), F.lit(6)).cast("int").alias("often"),
        F.coalesce(F.min("price").over(ahead) < F.col("price"), F.lit(False)).cast("int").alias("fell"),
    )


def drop_forecast(history: DataFrame) -> DataFrame:
    """Per product and day of the last five weeks: its price, the chance of a lower one within a week, and if it came.

    ``fell`` is NULL for days whose week is not over. Only outcomes complete before the
    first forecast day are learned from; without any, every chance is one half.
    """
    spark = history.sparkSession
    shared_dir(spark)
    number = F.datediff(F.col("day").try_cast("date"), F.lit("1970-01-01").cast("date"))
    daily = HI.daily_prices(history).withColumn("n", number).checkpoint()
    last = daily.agg(F.max("n")).first()[0] or 0
    rows = situations(daily)
    past = rows.where(F.col("n") + WEEK < last - SPAN + 1)
    seen = past.groupBy(*SITUATION).agg(F.count("*").alias("cases"), F.sum("fell").alias("falls")).collect()
    cases = sum(r.cases for r in seen)
    rate = sum(r.falls for r in seen) / cases if cases else 0.5
    learned = spark.createDataFrame(
        [(*r[:3], (r.falls + PRIOR * rate) / (r.cases + PRIOR)) for r in seen],
        "direction int, since int, often int, learned double",
    )
    return rows.where(F.col("n") > last - SPAN).join(F.broadcast(learned), SITUATION, "left").select(
        KEY, "day", "price", F.when(F.col("n") <= last - WEEK, F.col("fell")).alias("fell"),
        F.coalesce("learned", F.lit(rate)).alias("chance"),
    )
