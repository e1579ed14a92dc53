"""Views of the history and the catalogue for people who run or use the service.

As in :mod:`pricewatch.operators.history`, no task ever holds one product's whole
history: what runs over a product's time line is one row per day or per price change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators import history as HI
from pricewatch.operators import pages as PG
from pricewatch.operators.alerts import crawl_number, crawl_text

KEY = HI.KEY


def price_periods(history: DataFrame) -> DataFrame:
    """One row per product and unbroken period at one price.

    Each product-day is first cut into its runs of one price, where the points were dealt
    to. Only these runs, often one a day, are then put in order per product and merged over
    days; running sums of their points tell how many lie between two starts.
    """
    day, in_day = Window.partitionBy(KEY, "day"), Window.partitionBy(KEY, "day").orderBy("datetime")
    runs = HI.points_by_day(history).withColumn("at", F.row_number().over(in_day)).withColumn("n", F.count("*").over(day))
    runs = runs.withColumn("before", F.lag("price").over(in_day)).where("at = 1 OR NOT before <=> price")
    runs = runs.withColumn("points", F.coalesce(F.lead("at").over(in_day), F.col("n") + 1) - F.col("at"))
    by_time = Window.partitionBy(KEY).orderBy("datetime")
    runs = runs.select(KEY, "datetime", "price", "points").withColumn("before", F.lag("price").over(by_time))
    runs = runs.withColumn("upto", F.sum("points").over(by_time)).withColumn("all", F.sum("points").over(Window.partitionBy(KEY)))
    starts = runs.where("NOT before <=> price").withColumn("earlier", F.col("upto") - F.col("points"))
    return starts.select(
        KEY, F.col("datetime").alias("valid_from"), F.lead("datetime").over(by_time).alias("valid_to"), "price",
        (F.coalesce(F.lead("earlier").over(by_time), "all") - F.col("earlier")).alias("observations"))


def watchlist_report(subscriptions: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """What each user follows: price now, lowest price so far, and the price of the next alert.

    The next alert fires at the highest price that is a drop of at least the user's
    lowest threshold from the price now.
    """
    followed = subscriptions.groupBy("user_id", KEY).agg(F.min("discount_percent").alias("threshold"))
    names = products.groupBy(KEY).agg(F.min(F.struct("goods_name", "link")).alias("item"))
    lowest = HI.one_price_per_time(history).where("price > 0").groupBy(KEY).agg(F.min("price").alias("lowest_price"))
    known = HI.latest_steps(history).join(lowest, KEY, "left").join(names, KEY, "full")
    wide = "CAST(price AS DECIMAL(20, 0)) * (100 - CAST(threshold AS DECIMAL(11, 0)))"
    next_alert = F.expr(f"least(price - 1, CAST(floor({wide} / 100) AS BIGINT))")
    next_alert = F.when(F.col("threshold").isNotNull() & (F.col("threshold") < 100) & (F.col("price") > 0), next_alert)
    return followed.join(known, KEY, "left").select(
        "user_id", KEY, "item.goods_name", "item.link", "price", "datetime", "lowest_price",
        F.when(next_alert > 0, next_alert).alias("alert_price"),
    )


def crawl_coverage(history: DataFrame) -> DataFrame:
    """Per past crawl, also those that never ran: products due, seen, appeared and vanished.

    A product is due from the crawl it appears in to the one it vanishes in, so running
    sums over the crawls (a few a day) give the number due. Crawls are numbers until the
    end, and each stands for the ones without rows that follow it.
    """
    seen = history.select(KEY, crawl_number(F.col("datetime")).alias("n")).where("n IS NOT NULL").distinct()
    ends = seen.groupBy(KEY).agg(F.min("n").alias("first"), F.max("n").alias("last"))
    ends = ends.selectExpr("stack(2, first, 1L, 0L, last, 0L, 1L) AS (n, appeared, vanished)")
    counts = seen.groupBy("n").agg(F.count("*").alias("seen")).unionByName(ends, allowMissingColumns=True)
    counts = counts.groupBy("n").agg(*(F.sum(name).alias(name) for name in ("seen", "appeared", "vanished"))).fillna(0)
    in_order = Window.orderBy("n")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = counts.withColumn("left", F.sum("appeared").over(upto) - F.sum("vanished").over(upto))
    until = F.coalesce(F.lead("n").over(in_order) - 1, "n")
    crawls = left.withColumn("until", until).withColumn("crawl", F.explode(F.sequence("n", "until")))
    seen, appeared, vanished = (F.when(F.col("crawl") == F.col("n"), F.col(c)).otherwise(0) for c in ("seen", "appeared", "vanished"))
    return crawls.select(
        crawl_text(F.col("crawl")).alias("crawl_start"), (F.col("left") + vanished).alias("due"),
        seen.alias("seen"), appeared.alias("appeared"), vanished.alias("vanished"))


def crawl_plan(products: DataFrame, pages: DataFrame) -> DataFrame:
    """The links to fetch next: one working link per product, or all links of a product without one.

    A link works for a product if its newest page shows that product. Pages are
    parsed where they are read; only outcomes are compared.
    """
    candidates = products.select(KEY, "link").distinct()
    fetched = PG.extract_products(pages).join(PG.tracked_links(products), "link", "left_semi")
    newest = Window.partitionBy("link").orderBy(F.col("fetched_at").desc())
    shown = fetched.withColumn("age", F.rank().over(newest)).where("age = 1 AND reject_reason IS NULL")
    shown = shown.select(KEY, "link").distinct().withColumn("works", F.lit(True))
    judged = candidates.join(shown, [KEY, "link"], "left").fillna(False, ["works"])
    best = judged.where("works").groupBy(KEY).agg(F.min("link").alias("best"))
    return judged.join(best, KEY, "left").where("best IS NULL OR link = best").select(KEY, "link", "works")


def price_index(history: DataFrame) -> DataFrame:
    """The shop's price level per day, 100 on the first, every matched product weighing the same.

    The product-days of one product are at most one row a day, and the chain of
    the index runs over one row per day.
    """
    daily = HI.daily_prices(history)
    by_day = Window.partitionBy(KEY).orderBy("day")
    daily = daily.withColumn("before", F.lag("price").over(by_day)).withColumn("before_day", F.lag("day").over(by_day))
    days = daily.select("day").distinct().withColumn("previous", F.lag("day").over(Window.orderBy("day")))
    matched = F.col("before_day") == F.col("previous")
    change = F.log(F.col("price").cast("double") / F.col("before"))
    per_day = daily.join(days, "day").groupBy("day").agg(
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(matched & (F.col("price") < F.col("before")), 1)).alias("fallen"),
        F.coalesce(F.avg(F.when(matched, change)), F.lit(0.0)).alias("change"),
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "matched", "fallen", (100 * F.exp(F.sum("change").over(upto))).alias("price_index"))


PRICE_PERIODS_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY ALL
), marked AS (
  SELECT *, lag(price) OVER w IS DISTINCT FROM price AS starts FROM points
  WINDOW w AS (PARTITION BY vendor_code ORDER BY datetime)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY vendor_code ORDER BY datetime) AS period FROM marked
), periods AS (
  SELECT vendor_code, min(datetime) AS valid_from, min(price) AS price, count(*) AS observations
  FROM numbered GROUP BY vendor_code, period
)
SELECT vendor_code, valid_from, lead(valid_from) OVER (PARTITION BY vendor_code ORDER BY valid_from) AS valid_to,
       price, observations
FROM periods
"""

WATCHLIST_REPORT_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY ALL
), now AS (
  SELECT vendor_code, arg_max(price, datetime) AS price, max(datetime) AS datetime,
         min(price) FILTER (price > 0) AS lowest_price
  FROM points GROUP BY vendor_code
), names AS (
  SELECT DISTINCT ON (vendor_code) vendor_code, goods_name, link FROM products ORDER BY vendor_code, goods_name, link
), followed AS (
  SELECT user_id, vendor_code, min(discount_percent) AS t FROM subscriptions GROUP BY ALL
)
SELECT user_id, f.vendor_code, goods_name, link, price, datetime, lowest_price,
       CASE WHEN t < 100 AND least(price - 1, price * (100 - t) // 100) > 0
            THEN least(price - 1, price * (100 - t) // 100) END AS alert_price
FROM followed f LEFT JOIN now USING (vendor_code) LEFT JOIN names USING (vendor_code)
"""

CRAWL_COVERAGE_SQL = """
WITH seen AS (
  SELECT DISTINCT vendor_code, time_bucket(INTERVAL 6 HOURS, datetime::TIMESTAMP, TIMESTAMP '2000-01-01 04:00:00') AS c
  FROM price_history
), ends AS (
  SELECT vendor_code, min(c) AS a, max(c) AS b FROM seen GROUP BY vendor_code
), crawls AS (
  SELECT unnest(generate_series((SELECT min(c) FROM seen), (SELECT max(c) FROM seen), INTERVAL 6 HOURS)) AS c
)
SELECT strftime(c, '%Y-%m-%d %H:%M:%S') AS crawl_start,
       (SELECT count(*) FROM ends WHERE a <= c AND b >= c) AS due,
       (SELECT count(*) FROM seen s WHERE s.c = crawls.c) AS seen,
       (SELECT count(*) FROM ends WHERE a = c) AS appeared,
       (SELECT count(*) FROM ends WHERE b = c) AS vanished
FROM crawls
"""
