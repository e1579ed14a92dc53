"""Which quality filters overlap, and what each removes in any order of applying them.

Five filters judge every whole text: A too few words, B too few different words, C too many
capitals, D signs of markup, E a copy of a text with a smaller id. What a document fails is
kept as one bit per filter, so all 120 orders follow from at most 32 counts a source.

Copies are found in radix tries. A task first puts its own texts into a trie, so that of a
text that stands in a third of the table only one row per task travels on. The others go to
ranges that begin and end at text prefixes just long enough to tell sampled neighbours apart,
so near copies with a long common beginning are spread too. Each range inserts its texts into
a trie whose terminals hold the smallest id, and a last pass over its rows reads the flags.

A null text counts as empty, and a null source as an empty name. Rows without an id are
never copies and make none. Repeated rows count each, and are no copies of each other. An
empty table gives an empty result. A text of any length is judged whole.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import groupby, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import slices, small_batches, table

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: In percent: different words of all words, and capitals of all characters.
LEAST_DIFFERENT = 50
MOST_CAPITALS = 2
SIGNS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

#: Bytes of text that a trie holds before its flags are read and the next one begins: a bound on memory only.
TRIE_BYTES = 64_000_000
#: Within a range, texts are sorted by so many first bytes; those that share them stay in one trie.
SORTED = 64
#: Sampled texts per range, from which the ranges' borders are taken.
SAMPLED = 8

_CAPITALS = bytes(range(65, 91))
_CONTINUING = bytes(range(0x80, 0xC0))
JUDGED = "doc_id long, part string, mask int, n long, text binary, range int"
MASKS = "doc_id long, part string, mask int, n long"


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, and the smallest id ending here."""

    __slots__ = ("edge", "children", "least")

    def __init__(self, edge: bytes = b""):
        self.edge, self.children, self.least = edge, {}, None


def _common(a: bytes, b: bytes, at: int) -> int:
    """How many first bytes of ``a`` also stand in ``b`` from ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes, doc_id: int) -> Node:
    """Put ``text`` into the trie and return its terminal, which holds the smallest id so far."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
        elif not text.startswith(child.edge, at):
            same = _common(child.edge, text, at)
            fork = node.children[text[at]] = Node(child.edge[:same])
            child.edge = child.edge[same:]
            fork.children[child.edge[0]] = child
            child = fork
        node, at = child, at + len(child.edge)
    node.least = doc_id if node.least is None else min(node.least, doc_id)
    return node


def failed(text: bytes) -> int:
    """Bits of the filters A to D that ``text`` fails."""
    words, different = 0, set()
    for part in slices(text):
        found = part.split()
        words += len(found)
        different.update(found)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (words < LEAST_WORDS)
        | (100 * len(different) < LEAST_DIFFERENT * words) << 1
        | (100 * capitals > MOST_CAPITALS * len(text.translate(None, _CONTINUING))) << 2
        | (len(text) != len(text.translate(None, SIGNS))) << 3
    )


def _tries(rows, send, most: int, between=lambda a, b: True):
    """Insert ``(doc_id, part, mask, n, text)`` rows into tries; ``send`` turns a full one's rows into output.

    A full trie gives way to the next between two texts for which ``between`` holds.
    """
    root, held, size, before = Node(), [], 0, b""
    for doc_id, part, mask, n, text in rows:
        if size >= most and between(before, text):
            yield from send(held)
            root, held, size = Node(), [], 0
        held.append((insert(root, text, doc_id), doc_id, part, mask, n, text))
        size, before = size + len(text), text
    yield from send(held)


def _batches(rows, kind: str, most: int = 500):
    """Arrow batches of at most ``most`` rows with the columns of ``kind``."""
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                        for c in kind.split(", ")])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def borders(texts: DataFrame, ranges: int) -> list[bytes]:
    """About ``ranges`` text prefixes that cut ``texts(text)`` into ranges of like size.

    A small sample is sorted by Spark. Of every few neighbours one gives a border: as much of it
    as tells it from the text before, so the driver gets short prefixes, not texts.
    """
    rows = texts.count()
    if not rows or ranges < 2:
        return []

    def cut(batches):
        before, place = b"", 0
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                if text != before:
                    place += 1
                    if place % SAMPLED == 0:
                        found.append(text[:_common(before, text, 0) + 1])
                before = text
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["text"])

    sample = texts.sample(min(1.0, SAMPLED * ranges / rows), seed=5).select(F.encode("text", "UTF-8").alias("text"))
    return [r.text for r in sample.repartition(1).sortWithinPartitions("text").mapInArrow(cut, "text binary").collect()]


def filter_masks(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``(doc_id, part, mask, n)``: the filters that rows of ``docs(doc_id, source, text)`` fail, one bit each.

    ``n`` rows of one document in one source share a line if they are equal.
    """
    spark = docs.sparkSession
    small_batches(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = borders(rows.select("text"), ranges)

    def judge(batches):
        def settle(held):
            least = Counter()
            for node, doc_id, part, mask, n, text in held:
                if doc_id == node.least:
                    least[doc_id, part, mask, text] += n
                else:
                    yield doc_id, part, mask | COPY, n, None, doc_id % ranges
            for (doc_id, part, mask, text), n in least.items():
                yield doc_id, part, mask, n, text, bisect_right(cuts, text) % ranges

        loose = Counter()

        def judged():
            for batch in batches:
                for doc_id, part, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "text"))):
                    if doc_id is None:
                        loose[part, failed(text)] += 1
                    else:
                        yield doc_id, part, failed(text), 1, text

        yield from _batches(_tries(judged(), settle, trie_bytes), JUDGED)
        yield from _batches(((None, part, mask, n, None, 0) for (part, mask), n in loose.items()), JUDGED)

    def flag(batches):
        def flags(held):
            return ((doc_id, part, mask | COPY * (doc_id > node.least), n) for node, doc_id, part, mask, n, _ in held)

        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "mask", "n", "text"))))
        for settled, some in groupby(rows, lambda row: row[-1] is None):
            found = (row[:-1] for row in some) if settled else _tries(some, flags, trie_bytes, lambda a, b: a[:SORTED] != b[:SORTED])
            yield from _batches(found, MASKS)

    judged = rows.withColumn("text", F.encode("text", "UTF-8")).mapInArrow(judge, JUDGED)
    ranged = judged.repartitionById(ranges, "range").drop("range")
    return ranged.sortWithinPartitions(F.substring("text", 1, SORTED)).mapInArrow(flag, MASKS)


def interactions(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part of the table.

    ``masks`` comes from :func:`filter_masks`. Each part is reduced to its counts by mask, and
    all orders are read from those.
    """
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    cells = (
        masks.groupBy("doc_id", "part", "mask").agg(F.sum("n").alias("n")).join(marked, "doc_id", "left")
        .groupBy("part", "mask").agg(
            F.sum("n").alias("n"), F.sum(F.expr("n * coalesce(good, 0)")).alias("good"),
            F.sum(F.expr("n * coalesce(toxic, 0)")).alias("toxic"))
        .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    bits = "aggregate(filter(split({}, ''), c -> c != ''), 0, (bits, c) -> bits | shiftleft(1, ascii(c) - 65))"
    steps = (
        cells.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.expr(bits.format("substring(filter_order, step, 1)")))
        .withColumn("before", F.expr(bits.format("substring(filter_order, 1, step - 1)")))
    )

    def total(what: str, where: str):
        return F.expr(f"aggregate(cells, 0L, (sum, c) -> sum + if({where}, {what}, 0L))")

    fails, here = "c.mask & own != 0", "c.mask & own != 0 AND c.mask & before = 0"
    return steps.select(
        "part", "filter_order", "step",
        total("c.n", "c.mask & (own | before) = 0").alias("kept"),
        total("c.n", here).alias("removed"),
        total("c.n", f"{fails} AND c.mask & before != 0").alias("redundant"),
        total("c.n", "c.mask = own").alias("unique_fails"),
        total("c.good", here).alias("good_lost"),
        total("c.toxic", here).alias("toxic_lost"),
        # Of all orders, an equal share has each of the filters that a document fails come first.
        total(f"c.n * {factorial(len(FILTERS))} div bit_count(c.mask)", fails).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five filters over all documents, per source and order."""
    return interactions(filter_masks(table(spark, root, "documents", "doc_id", "source", "text")), table(spark, root, "labels"))


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), fails AS (
  SELECT doc_id, part,
         [len(words) < 200,
          100 * len(list_distinct(words)) < 50 * len(words),
          100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 2 * length(text),
          regexp_matches(text, '[#$%&*|]'),
          coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)] AS f
  FROM texts
), marked AS (
  SELECT doc_id, coalesce(max(quality = 1), false) AS good, coalesce(max(toxic = 1), false) AS toxic
  FROM labels WHERE doc_id IS NOT NULL GROUP BY doc_id
), rows AS (
  SELECT part, f, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, count(*) AS n
  FROM fails LEFT JOIN marked USING (doc_id) GROUP BY ALL
), letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS i),
orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS o FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
), judged AS (
  SELECT part, o, s.i AS step, n, good, toxic, f[o[s.i]] AS failing,
         len(list_filter(o[1:s.i - 1], lambda x: f[x])) > 0 AS gone, len(list_filter(f, lambda x: x)) AS fails
  FROM rows, orders, letters s
), counted AS (
  SELECT part, array_to_string([chr(64 + x) for x in o], '') AS filter_order, step, o[step] AS letter,
         sum(CASE WHEN NOT failing AND NOT gone THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN failing AND NOT gone THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN failing AND gone THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN failing AND fails = 1 THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN failing AND NOT gone AND good THEN n ELSE 0 END) AS good_lost,
         sum(CASE WHEN failing AND NOT gone AND toxic THEN n ELSE 0 END) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted
"""
