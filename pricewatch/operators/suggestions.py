"""What else the followers of a product track, so that further products can be suggested to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators.history import KEY
from pricewatch.session import shared_dir

# Pairs of one user's products that one task is meant to make.
PAIRS_PER_TASK = 1_000_000


def followed_pairs(subscriptions: DataFrame, products: DataFrame, pairs: int = PAIRS_PER_TASK) -> DataFrame:
    """Each two products that share at least two followers, smaller code first.

    ``common`` counts the users who follow both, ``either`` those who follow at least one;
    ``listed`` and ``other_listed`` say whether the catalogue has the product. A product with one
    follower can't share two, so it is left out before products are paired. A user's products
    are paired with each other, and those of a user with very many are dealt to several tasks.
    """
    shared_dir(subscriptions.sparkSession)
    follows = subscriptions.select("user_id", KEY).distinct()
    listed = products.select(KEY).distinct().withColumn("listed", F.lit(True))
    sizes = follows.groupBy(KEY).agg(F.count("*").alias("followers")).where("followers >= 2")
    follows = follows.join(sizes.join(listed, KEY, "left").fillna(False, ["listed"]), KEY)
    parts = F.ceil(F.col("n").cast("double") * F.col("n") / pairs).cast("int")
    users = follows.groupBy("user_id").agg(F.count("*").alias("n")).where("n > 1").select("user_id", parts.alias("parts"))
    follows = follows.join(users, "user_id").checkpoint()
    one = follows.withColumn("part", F.pmod(F.xxhash64(KEY), "parts").cast("int")).drop("parts")
    other = follows.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col(KEY).alias("other_code"),
        F.col("followers").alias("other_followers"), F.col("listed").alias("other_listed"))
    met = one.join(other, ["user_id", "part"]).where(F.col(KEY) < F.col("other_code"))
    counted = met.groupBy(KEY, "other_code", "followers", "other_followers", "listed", "other_listed").agg(F.count("*").alias("common"))
    either = F.col("followers") + F.col("other_followers") - F.col("common")
    return counted.where("common >= 2").select(KEY, "other_code", "listed", "other_listed", "common", either.alias("either"))


def also_followed(subscriptions: DataFrame, products: DataFrame, most: int = 10) -> DataFrame:
    """For each followed product the ``most`` others whose followers are most nearly the same users.

    Products are ranked by ``common / either``. Its first 62 binary digits, taken as two whole
    numbers, tell any two such shares apart up to two billion followers; a double would not.
    """
    pairs = followed_pairs(subscriptions, products)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col(KEY), F.col("other_code"), F.col("other_listed").alias("listed"), "common", "either"),
        F.struct(F.col("other_code").alias(KEY), F.col(KEY).alias("other_code"), "listed", "common", "either"),
    )).alias("pair")).select("pair.*").where("listed")
    digits = both.withColumn("high", F.expr("shiftleft(common, 31) div either")).withColumn(
        "low", F.expr("shiftleft(shiftleft(common, 31) % either, 31) div either"))
    best = Window.partitionBy(KEY).orderBy(F.desc("high"), F.desc("low"), "other_code")
    return digits.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most).select(
        KEY, "position", "other_code", "common", "either")


ALSO_FOLLOWED_SQL = """
WITH follows AS (
  SELECT DISTINCT user_id, vendor_code FROM subscriptions
), sizes AS (
  SELECT vendor_code, count(*) AS n FROM follows GROUP BY ALL
), pairs AS (
  SELECT a.vendor_code, b.vendor_code AS other_code, count(*) AS common
  FROM follows a JOIN follows b ON a.user_id = b.user_id AND a.vendor_code <> b.vendor_code
  GROUP BY ALL HAVING count(*) >= 2
), shares AS (
  SELECT p.*, s.n + o.n - common AS either
  FROM pairs p JOIN sizes s USING (vendor_code) JOIN sizes o ON o.vendor_code = other_code
  WHERE other_code IN (SELECT vendor_code FROM products)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_code
                               ORDER BY common::HUGEINT * 1000000000000000000 // either DESC, other_code) AS position
  FROM shares
)
SELECT vendor_code, position, other_code, common, either FROM ranked WHERE position <= 10
"""
