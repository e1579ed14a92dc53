"""Which products to fetch when a crawl has time for only half of them.

Some products change price far more often than others, so those that changed in the largest
share of the crawls that saw them go first. Everything runs over one row per product and crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators import history as HI
from pricewatch.operators.alerts import crawl_number, crawl_text
from pricewatch.session import shared_dir

KEY = HI.KEY
#: Past crawls to choose for besides the next one, to see how well the choice does.
SPAN = 56
#: A product counts as if it had been seen so many more times, with one change among them.
PRIOR = 10
#: Products with the same share of changes are told apart by hash, in so many groups.
GROUPS = 1024


def crawl_priority(history: DataFrame, span: int = SPAN) -> DataFrame:
    """For the next crawl and ``span`` past ones: which products to fetch, and whose price had changed.

    A choice uses earlier crawls only and takes at most half of the products. It is made by
    counting products per share of changes, so no task sorts all products of a crawl.
    ``changed`` is NULL where the crawl did not see the product.
    """
    shared_dir(history.sparkSession)
    prices = HI.last_prices(history, crawl_number(F.col("datetime")), begins=4)
    prices = prices.select(KEY, F.col("span").alias("n"), "price").checkpoint()
    newest = prices.agg(F.max("n")).first()[0] or 0
    by_crawl = Window.partitionBy(KEY).orderBy("n")
    before = by_crawl.rowsBetween(Window.unboundedPreceding, -1)
    seen = prices.withColumn("changed", (F.col("price") != F.lag("price").over(by_crawl)).cast("int"))
    first = F.greatest(F.min("n") + 1, F.lit(newest + 1 - span))
    due = prices.groupBy(KEY).agg(first.alias("first")).select(KEY, F.explode(F.sequence("first", F.lit(newest + 1))).alias("n"))
    rows = seen.select(KEY, "n", "changed", F.lit(1).alias("seen")).join(due, [KEY, "n"], "full")
    share = (F.coalesce(F.sum("changed").over(before), F.lit(0)) + 1) / (F.count("seen").over(before) + PRIOR)
    place = F.floor(1000 * share) * GROUPS + F.pmod(F.xxhash64(KEY, "n"), F.lit(GROUPS))
    rows = rows.withColumn("place", place).withColumn("earlier", F.count("seen").over(before))
    rows = rows.where((F.col("n") > newest - span) & (F.col("earlier") > 0))
    counts = rows.groupBy("n", "place").agg(F.count("*").alias("products"))
    upto = F.sum("products").over(Window.partitionBy("n").orderBy(F.desc("place")))
    counts = counts.withColumn("upto", upto).withColumn("all", F.sum("products").over(Window.partitionBy("n")))
    lowest = counts.where("2 * upto <= all").groupBy("n").agg(F.min("place").alias("lowest"))
    fetch = F.coalesce(F.col("place") >= F.col("lowest"), F.lit(False))
    return rows.join(F.broadcast(lowest), "n", "left").select(
        crawl_text(F.col("n")).alias("crawl_start"), KEY, fetch.alias("fetch"), "changed")
