"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of
its shingles. To find all fingerprints within ``radius`` bits of each other, every
fingerprint goes into ``2 ** (radius + 1) - 1`` tables, each of which looks at a
structured half of the bits. Whichever ``radius`` bits differ, some table looks at
none of them, so every pair within the radius meets in a table; none is missed.

Equal fingerprints are one node before any comparison, and a bucket yields a
spanning forest of its links, not its pairs. Null, empty and blank texts have the
fingerprint zero and are linked like any other. Repeated rows are near-duplicates
of each other. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import arrays, checked_broadcast, nested, per_text, row_ids, small_batches, table
from pricewatch.llm.components import components
from pricewatch.session import shared_dir

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Buckets of more fingerprints are covered again by other halves of the bits.
DIRECT = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as an unsigned number."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(p), SEED) for p in parts], "<u8")
    ones = np.zeros(64, "int64")
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def masks(radius: int, turn: int = 0) -> list[int]:
    """The bits each table looks at; ``turn`` deals the bits out in another order.

    Bit ``i`` has a code of ``radius + 1`` binary digits. Table ``v`` looks at the
    bits whose code has an odd number of digits in common with ``v``. For any
    ``radius`` codes some ``v`` has an even number in common with each.
    """
    tables = 2 ** (radius + 1) - 1
    codes = [(i * (2 * turn + 1) + i * turn // tables) % tables + 1 for i in range(64)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, tables + 1)]


def forest(values: np.ndarray, radius: int, turn: int = 0) -> list[tuple[int, int]]:
    """Links that connect all distinct ``values`` within ``radius`` bits of each other, directly or not."""
    links: list[tuple[int, int]] = []
    if len(values) > DIRECT and turn < 6:
        for mask in masks(radius, turn + 1):
            kept = values & np.uint64(mask)
            order = np.argsort(kept, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(kept[order])) + 1):
                if len(part) > 1:
                    links += forest(values[part], radius, turn + 1)
        return links
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= radius
            links += [(int(node), int(x)) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints.f`` that connect all within ``radius`` bits."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks(radius)]
    places = F.array(*(F.struct(F.lit(t).alias("t"), F.col("f").bitwiseAND(F.lit(m)).alias("key"))
                       for t, m in enumerate(signed)))

    def link(batches):
        rest = {c: np.zeros(0, "int64") for c in ("t", "key", "f")}
        for part in arrays(batches):
            rest = {c: np.concatenate([rest[c], part[c]]) for c in rest}
            change = np.flatnonzero((np.diff(rest["t"]) != 0) | (np.diff(rest["key"]) != 0)) + 1
            if len(change):
                yield found(np.split(rest["f"][:change[-1]], change[:-1]))
                rest = {c: v[change[-1]:] for c, v in rest.items()}
        yield found([rest["f"]])

    def found(buckets: list[np.ndarray]) -> pa.RecordBatch:
        links = [x for b in buckets if len(b) > 1 for x in forest(b.view("uint64"), radius)]
        ends = np.array(links, "uint64").reshape(-1, 2).view("int64")
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return (
        prints.select("f").distinct().select("f", F.explode(places).alias("x")).select("x.*", "f")
        .repartition("t", "key").sortWithinPartitions("t", "key", "f")
        .mapInArrow(link, "a long, b long").distinct()
    )


def groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, row, f, root, component_id)`` for every row of ``docs``.

    ``f`` is the fingerprint as a signed number, ``row`` tells repeated rows apart,
    ``root`` is the smallest fingerprint that links of ``radius`` bits reach and
    ``component_id`` the smallest id there (null only if all ids there are).
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared_dir(spark)
    prints = per_text(lambda texts: [np.uint64(fingerprint(t, shingle)).astype("int64") for t in texts], "bigint", "text")
    prints = docs.select("doc_id", row_ids(spark).alias("row"), prints.alias("f")).checkpoint()
    nodes = prints.groupBy("f").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(nodes, radius))
    nodes = nodes.join(roots, F.col("f") == F.col("node"), "left").withColumn("root", F.coalesce("root", "f"))
    nodes = nodes.select("f", "root", "least").checkpoint()
    smallest = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(nodes.join(smallest, "root").select("f", "root", "component_id"), "f")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The row of ``docs`` with the smallest id of each group of near-duplicates, unchanged.

    The rows that go are sent to the texts, so no text is shuffled unless they are too many for that.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    found = groups(docs, shingle, radius)
    first = found.groupBy("root").agg(F.min(order).getField("row").alias("first"))
    gone = found.join(first, "root").where("row <> first").select("row").checkpoint()
    numbered = nested(docs).withColumn("row", row_ids(docs.sparkSession))
    return numbered.join(checked_broadcast(gone), "row", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    found = groups(table(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")
