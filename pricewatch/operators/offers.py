"""What a shopper wants to know of an offer: whether a discount is real, and whether it can be bought again.

As in :mod:`pricewatch.operators.history`, no task ever holds one product's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions import html as H
from pricewatch.operators import history as HI
from pricewatch.operators import pages as PG

KEY = HI.KEY

# What a product page shows in place of a price when the product is sold out.
SOLD_OUT = "нет в наличии"


def real_discounts(history: DataFrame, days: int = 30) -> DataFrame:
    """Each price drop against the product's lowest price of the ``days`` before it.

    That price is the lowest of three parts: earlier points of the drop's own day, the
    whole days before, of which there is one row each, and the day on which the period
    begins, from the drop's time of day on. ``saving_percent`` is 0 or negative where the
    drop only undid a recent rise. Prices of 0 don't count.
    """
    points = HI.points_by_day(history.where("price > 0"))
    in_day = Window.partitionBy(KEY, "day").orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    drops = HI.previous_distinct_price(points).withColumn("today", F.min("price").over(in_day)).where("price < prev_distinct")
    begin = F.date_format(F.col("datetime").try_cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS"), PG.DATETIME_FORMAT)
    drop = F.struct("datetime", F.col("prev_distinct").alias("prev_price"), "price", "today").alias("drop")
    begins = drops.select(KEY, begin.alias("datetime"), F.lit(None).cast("bigint").alias("price"), drop)
    marks = points.select(KEY, "datetime", "price").unionByName(begins, allowMissingColumns=True)
    marks = marks.withColumn("day", HI.day_of(F.col("datetime")))
    from_there = Window.partitionBy(KEY, "day").orderBy(F.col("datetime").desc(), F.col("drop").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marks = marks.withColumn("first_day", F.min("price").over(from_there)).where("drop IS NOT NULL")
    number = F.unix_date(F.to_date("day"))
    between = Window.partitionBy(KEY).orderBy("number").rangeBetween(1 - days, -1)
    daily = points.groupBy(KEY, "day").agg(F.min("price").alias("price"))
    daily = daily.withColumn("number", number).select(KEY, "day", F.min("price").over(between).alias("between"))
    found = marks.select(KEY, "drop.*", "first_day", HI.day_of(F.col("drop.datetime")).alias("day")).join(daily, [KEY, "day"])
    lowest = F.least("prev_price", "today", "between", "first_day")
    saving = (lowest - F.col("price")).cast("double") * 100 / lowest
    return found.select(KEY, "datetime", "prev_price", "price", lowest.alias("lowest_price"), saving.alias("saving_percent"))


def stock_by_crawl(products: DataFrame, pages: DataFrame) -> DataFrame:
    """``(vendor_code, crawl_start, available)`` for each crawl whose pages say whether a product can be bought.

    A product is available if any page of its links shows it so. Pages are parsed where
    they are read, and the text in place of the price is looked at only where there is none.
    """
    judged = PG.extract_products(pages, keep=("html",)).select(
        "link", "fetched_at", "reject_reason",
        F.expr(f"CASE WHEN reject_reason = '{PG.BAD_PRICE}' THEN {H.price_text_sql(H.visible_sql('html'))} END").alias("shown"))
    available = F.when(F.col("reject_reason").isNull(), True).when(
        F.expr(H.strip_sql(H.decode_references_sql("shown"))) == SOLD_OUT, False)
    crawl = F.date_format(F.window("fetched_at", "6 hours", startTime="1 hour")["start"], PG.DATETIME_FORMAT)
    # Pages that show nothing go after the grouping: a filter before it would repeat the whole parsing.
    by_link = judged.select("link", crawl.alias("crawl_start"), available.alias("available"))
    by_link = by_link.groupBy("link", "crawl_start").agg(F.max("available").alias("available"))
    return by_link.join(products.select(KEY, "link").distinct(), "link").groupBy(KEY, "crawl_start").agg(
        F.max("available").alias("available")).where("available IS NOT NULL")


def back_in_stock(products: DataFrame, subscriptions: DataFrame, pages: DataFrame) -> DataFrame:
    """Whom to tell, crawl by crawl, that a product can be bought again after it was sold out.

    Crawls that show nothing of a product are passed over. Users who opted out of alerts hear nothing.
    """
    before = F.lag("available").over(Window.partitionBy(KEY).orderBy("crawl_start"))
    back = stock_by_crawl(products, pages).withColumn("before", before).where("available AND NOT before")
    followers = subscriptions.where("discount_percent IS NOT NULL").select("user_id", KEY).distinct()
    return back.join(followers, KEY).select("crawl_start", "user_id", KEY)


REAL_DISCOUNTS_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history WHERE price > 0 GROUP BY ALL
), marked AS (
  SELECT *, lag(price) OVER (PARTITION BY vendor_code ORDER BY datetime) AS prev_price,
         min(price) OVER (PARTITION BY vendor_code ORDER BY datetime::TIMESTAMP
                          RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS lowest
  FROM points
), drops AS (
  SELECT *, least(prev_price, lowest) AS lowest_price FROM marked WHERE price < prev_price
)
SELECT vendor_code, datetime, prev_price, price, lowest_price,
       (lowest_price - price)::DOUBLE * 100 / lowest_price AS saving_percent
FROM drops
"""
