"""Benchmark decontamination: find test passages in training documents.

A document is read once. Every seventh of its seven-word grams is looked up in a
broadcast hash set of the benchmark's seven-word grams: any 13-word window holds one
of them whole, so none is missed while one word in seven is looked up. The few
hits carry the words around them, from which every 13-word window is verified
word for word. A document with enough of its words in such windows is contaminated.

Null and empty texts have no words and no hits. Each row of the documents is
judged by itself. Benchmark rows without an id mark words but are not counted
or named as items; rows that repeat an id count as one item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import checked_broadcast, nested, table
from pricewatch.session import shared_dir

WINDOW = 13
#: Contaminated: one word in so many lies in a benchmark window.
ONE_IN = 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normal_words(text: str = "text") -> Column:
    """The words of a text: digits, ASCII letters in lower case, and all non-ASCII characters."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _stride(length: int) -> tuple[int, int]:
    """Distance and size of the grams of which every window of ``length`` words holds one."""
    step = (length + 1) // 2
    return step, length - step + 1


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window ``(item_id, length, window)`` of the benchmark items.

    An item of fewer than ``WINDOW`` words is one window.
    """
    words = benchmark.select("item_id", normal_words().alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - WINDOW + 1))
    return (
        words.select("item_id", F.least(F.size("w"), F.lit(WINDOW)).alias("length"), "w", F.explode(starts).alias("i"))
        .select("item_id", "length", F.array_join(F.slice("w", F.col("i"), F.lit(WINDOW)), " ").alias("window"))
        .distinct()
    )


def _lookups(length: int) -> Column:
    """The grams of a document's words ``w`` to look up for windows of ``length`` words.

    Each comes with the words that any window around it can hold.
    """
    step, gram = _stride(length)
    around = f"greatest(i - {step - 1}, 1)"
    return F.expr(
        f"""IF(size(w) < {length}, array(), transform(sequence(1, size(w) - {gram - 1}, {step}), i -> struct(
            xxhash64({length}, array_join(slice(w, i, {gram}), ' ')) AS h, {length} AS length, {around} AS first,
            array_join(slice(w, {around}, i + {length} - {around}), ' ') AS around, CAST(NULL AS int) AS n_words)))"""
    )


def find_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_words``, the ``spans`` (first word, length) of windows found, and ``items``."""
    shared_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark).checkpoint()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    grams = None
    for n in lengths:
        size = _stride(n)[1]
        every = F.expr(f"transform(sequence(1, {n - size + 1}), i -> array_join(slice(split(window, ' '), i, {size}), ' '))")
        some = windows.where(F.col("length") == n).select(F.explode(every).alias("g"))
        some = some.select(F.xxhash64(F.lit(n), "g").alias("h")).distinct()
        grams = some if grams is None else grams.unionAll(some)
    whole = F.expr(
        """array(struct(CAST(NULL AS bigint) AS h, 0 AS length, 0 AS first, CAST(NULL AS string) AS around,
                  size(w) AS n_words))"""
    )
    rows = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), normal_words().alias("w"))
        .select("doc_id", "_row", F.explode(F.concat(whole, *map(_lookups, lengths))).alias("g"))
        .select("doc_id", "_row", "g.*")
    )
    if grams is not None:
        known = checked_broadcast(grams.distinct().withColumn("known", F.lit(True)).checkpoint())
        rows = rows.join(known, "h", "left").where("known OR n_words IS NOT NULL")
        starts = F.expr(
            """IF(around IS NULL, array(struct(0 AS at, CAST(NULL AS string) AS window)),
                  transform(sequence(1, greatest(size(split(around, ' ')) - length + 1, 1)),
                            i -> struct(first + i - 1 AS at, array_join(slice(split(around, ' '), i, length), ' ') AS window)))"""
        )
        found = windows.withColumn("found", F.lit(True))
        rows = (
            rows.select("doc_id", "_row", "n_words", "length", F.explode(starts).alias("x"))
            .select("doc_id", "_row", "n_words", "length", "x.*")
            .join(checked_broadcast(found), ["length", "window"], "left").where("found OR n_words IS NOT NULL")
        )
    else:
        rows = rows.withColumns({"at": F.lit(0), "item_id": F.lit(None).cast("long"), "found": F.lit(None).cast("boolean")})
    return rows.groupBy("_row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("found"), F.struct("at", "length")))).alias("spans"),
        F.collect_set(F.when(F.col("found"), F.col("item_id").cast("string"))).alias("items"),
    ).drop("_row")


def judge(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_windows`` with the number of words hit and the verdict."""
    hit = F.expr(
        """aggregate(spans, struct(0L AS n, 0L AS upto), (a, x) -> struct(
            a.n + greatest(0L, x.at + x.length - greatest(x.at, a.upto)) AS n,
            greatest(a.upto, x.at + x.length) AS upto)).n"""
    )
    bad = (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))
    return find_windows(docs, benchmark).withColumn("n_hit", hit).withColumn("contaminated", bad)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated, unchanged.

    Texts are told apart by a 64-bit hash, so ids may be missing or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    bad = judge(texts, benchmark).where("contaminated").select(F.col("doc_id").alias("hash")).distinct().checkpoint()
    hashed = nested(docs).withColumn("hash", F.xxhash64("doc.text"))
    return hashed.join(checked_broadcast(bad), "hash", "left_anti").select("doc.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, of which items, and how much of them."""
    judged = judge(table(spark, root, "documents", "doc_id", "text"), table(spark, root, "benchmark"))
    items = F.array_sort("items")
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )
