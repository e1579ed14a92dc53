"""Mixing sources to target weights.

Every document gets a random key from a hash of its id and text. Within a source the
documents are ranged by that key, and prefix sums of their word counts say where
the source's budget ends: whole passes over the source first, then the documents
up to the cut, the last of them in part. The sums are taken over 4096 key ranges
per source, then over the keys of the one range that holds the cut, and among rows
with the same key over tasks and single rows, so no task sees a whole source.

A null or empty text has no words and none are taken. Documents without a source
form one source of their own. Rows that repeat an id, or have none, count as documents
of their own, also if they are equal. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import checked_broadcast, nested, row_ids, table
from pricewatch.session import shared_dir

WEIGHTS = (5, 2, 1)
#: A source is repeated this often at most.
MOST_PASSES = 3
SPACES = " \t\n\x0b\f\r"
SEED = 17
#: Columns that order the rows of a source.
PLACE = ("_range", "_key", "_row")


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def _keys(docs: DataFrame) -> DataFrame:
    """Add the source as a joinable name, the size, the random key with its range, and the row's number with its task."""
    key = F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text"))
    return (
        docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .withColumn("_range", F.shiftrightunsigned(key, 52)).withColumn("_key", key)
        .withColumn("_row", row_ids(docs.sparkSession)).withColumn("_task", F.shiftright("_row", 33))
        .withColumn("size", word_count())
    )


def budgets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its size, target and budget in words.

    The weights repeat over the sources in code-point order, null last. A target
    stops at ``MOST_PASSES`` times the source's size and what is left over goes to
    the others by weight. In order of size per weight the capped sources come
    first, which a running sum tells without iterating. There is one row per
    source here, so the windows over all of them are small.
    """
    every = Window.partitionBy(F.lit(0))
    named = every.orderBy(F.col("source").asc_nulls_last())
    by_room = every.orderBy(F.col("_room") / F.col("_weight"), "_source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                            (F.row_number().over(named) - 1) % len(weights) + 1))
        .withColumn("_room", (MOST_PASSES * F.col("source_size")).cast("double"))
        .withColumn("_left", F.sum("source_size").over(every) - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
        .withColumn("_full", F.col("_room") / F.col("_weight") <= F.col("_left") / F.sum("_weight").over(after))
        .withColumn("_rate", (F.sum("source_size").over(every)
                              - F.sum(F.when(F.col("_full"), F.col("_room")).otherwise(0.0)).over(every))
                    / F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(every))
        .withColumn("target", F.when(F.col("_full"), F.col("_room"))
                    .otherwise(F.least("_room", F.col("_weight") * F.col("_rate"))))
        .withColumn("_budget", F.round("target").cast("long"))
        .withColumn("_passes", F.when(F.col("source_size") > 0,
                                      F.floor(F.col("_budget") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", F.col("_budget") - F.col("_passes") * F.col("source_size"))
        .select("_source", "source_size", "target", "_passes", "_rest")
    )


def cuts(sizes: DataFrame) -> DataFrame:
    """Per source: its budget, and the place in key order where the last pass ends."""
    sources = budgets(sizes).checkpoint()
    place = sources.select("_source", "_rest")
    rows, known = sizes.select("_source", *PLACE, "_task", "size"), []
    for level in ("_range", "_key", "_task", "_row"):
        inside = rows.join(checked_broadcast(place), ["_source", *known])
        upto = Window.partitionBy("_source").orderBy(level)
        place = (
            inside.groupBy("_source", *known, "_rest", level).agg(F.sum("size").alias("_size"))
            .withColumn("_before", F.sum("_size").over(upto) - F.col("_size"))
            .where("_before < _rest AND _rest <= _before + _size")
            .select("_source", *known, level, (F.col("_rest") - F.col("_before")).alias("_rest")).checkpoint()
        )
        known.append(level)
    last = place.select("_source", F.struct(*PLACE).alias("_cut"), F.col("_rest").alias("_part"))
    return sources.join(last, "_source", "left").drop("_rest")


def _taken_last(size: Column) -> Column:
    """Words the last, partial pass takes of a document."""
    place = F.struct(*PLACE)
    return F.when(place < F.col("_cut"), size).when(place == F.col("_cut"), F.col("_part")).otherwise(0)


def mix(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its size, its source's size and target, and the words taken of it."""
    shared_dir(docs.sparkSession)
    sizes = _keys(docs.select("doc_id", "source", "text")).drop("text").checkpoint()
    taken = F.col("_passes") * F.col("size") + _taken_last(F.col("size"))
    return sizes.join(checked_broadcast(cuts(sizes).checkpoint()), "_source").select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document once per pass that takes it, with its ``pass`` number.

    ``words_taken`` is the text's word count, or less for the one document per
    source at which the budget ends; its text is left whole. Documents without
    words are in no pass. Only ids, sources and word counts are gathered to find
    the cuts; the texts stay where they are read. ``docs`` is scanned twice and must come
    from stored files, so that its rows keep their order. Columns that it already has under
    the two names are replaced.
    """
    shared_dir(docs.sparkSession)
    sizes = _keys(docs.select("doc_id", "source", "text")).drop("text").checkpoint()
    place = checked_broadcast(cuts(sizes).select("_source", "_passes", "_cut", "_part").checkpoint())
    rows = _keys(nested(docs).select("doc", "doc.doc_id", "doc.source", "doc.text"))
    found = rows.withColumnRenamed("size", "_size").join(place, "_source")
    passes = F.col("_passes") + F.when(_taken_last(F.col("_size")) > 0, 1).otherwise(0)
    return (
        found.where(F.col("_size") > 0).withColumn("_n", passes).where("_n > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .withColumn("words_taken", F.when(F.col("pass") <= F.col("_passes"), F.col("_size"))
                    .otherwise(_taken_last(F.col("_size"))).cast("long"))
        .select(*(f"doc.`{c}`" for c in docs.columns if c not in ("pass", "words_taken")), "pass", "words_taken")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix(table(spark, root, "documents", "doc_id", "source", "text"))
