"""Remove passages that stand more than once in a corpus, with a sparse suffix order.

Every string of ``LENGTH`` bytes that also starts elsewhere, in the same text or
another, is to go. Sorting every suffix of a corpus would move hundreds of times its
size, so only some are sorted. Each window of ``LENGTH`` bytes has an anchor, the
place in it whose next ``GRAM`` bytes hash lowest, so equal windows have equal anchors.
Neighbouring windows with the same anchor form a run, and a run is one sorted entry:
first by a hash of the bytes that all its windows share, then by a hash of all its
bytes. Sampled splitters range the entries over tasks, each task sorts its range, and an
entry is compared with those next to it, across range borders too:

- the same whole run next to it: all its windows are repeated;
- only the shared bytes are the same: its windows are sorted one by one, the same way;
- neither: none of its windows is repeated.

Hashes have 64 bits; runs and single windows are compared by two of them. Ordering by the whole key
spreads even a passage that stands in a third of all texts over many tasks.

Null, empty and short texts lose nothing by themselves. Repeated rows are texts of
their own, so all but the shortest of them lose everything. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import arrays, row_ids, small_batches, table
from pricewatch.session import fresh_dir

LENGTH = 200
GRAM = 40
#: Windows of one run have their anchor in the same half of the window.
HALF = (LENGTH - GRAM) // 2 + 1
#: Bytes hashed at once, so that very long texts need little memory.
CHUNK = 1 << 20
#: Runs to look into whose places are sent to all tasks; beyond it the texts are shuffled to them.
MOST_SENT = 1_000_000

BASE = 0x9E3779B97F4A7C15
ENTRY = ["row", "at", "n", "shared", "all"]
COLUMNS = ", ".join(f"`{c}` long" for c in ENTRY)
ORDER = ["shared", "all", "row", "at"]
_LOW = np.uint64(0xFFFFFFFF)


def _mix(h: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    h = h + np.uint64(0xA24BAED4963EE407) * np.asarray(salt).astype("uint64")
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@cache
def _signs(seed: int) -> np.ndarray:
    """A random odd number for each byte."""
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, "uint64") * np.uint64(2) + np.uint64(1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse."""
    powers = []
    for b in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(CHUNK + LENGTH, b, "uint64")
        p[0] = 1
        powers.append(np.multiply.accumulate(p))
    return tuple(powers)


def _hasher(data: bytes, seed: int = 7):
    """A function giving the hashes of ``data[start:end]`` for arrays of starts and ends; each ``seed`` has its own."""
    signs, (powers, inverse) = _signs(seed), _powers()
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(signs[np.frombuffer(data, "uint8")] * powers[:len(data)], out=sums[1:])
    return lambda start, end: (sums[end] - sums[start]) * inverse[start]


def runs(data: bytes) -> list[np.ndarray]:
    """The runs of a text's windows: first window, number of windows, hash of shared and of all bytes."""
    found = []
    for begin in range(0, max(0, len(data) - LENGTH + 1), CHUNK):
        part = data[begin:begin + CHUNK + LENGTH - 1]
        hashed = _hasher(part)
        places = np.arange(len(part) - GRAM + 1)
        low = (_mix(hashed(places, places + GRAM)) & ~_LOW) | places.astype("uint64")
        width, size = LENGTH - GRAM + 1, 1
        while 2 * size <= width:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
        anchor = (low & _LOW).astype("int64")
        half = (anchor - np.arange(len(anchor))) // HALF
        first = np.r_[0, np.flatnonzero(np.diff(2 * anchor + half)) + 1]
        count = np.diff(np.r_[first, len(anchor)])
        shared = anchor[first] - half[first] * HALF
        found.append(np.array([
            first + begin, count,
            _mix(hashed(shared, shared - HALF + 1 + LENGTH), half[first]).view("int64"),
            _mix(hashed(first, first + count - 1 + LENGTH), count).view("int64"),
        ]))
    return found


def _entries(columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ENTRY)


def _runs(batches):
    for batch in batches:
        rows, parts = [], []
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            for part in runs((text or "").encode()):
                rows.append(np.full(part.shape[1], row))
                parts.append(part)
        if parts:
            yield _entries([np.concatenate(rows), *np.concatenate(parts, axis=1)])


def _windows(batches):
    """The single windows of the runs given beside each text, as runs of one."""
    for batch in batches:
        for row, text, at, n in zip(*(batch[c].to_pylist() for c in ("row", "text", "at", "n"))):
            data = (text or "").encode()
            at, n = np.array(at), np.array(n)
            for begin in np.unique(at // CHUNK) * CHUNK:
                here = at // CHUNK * CHUNK == begin
                starts = np.unique(np.repeat(at[here] - begin, n[here]) + np.arange(n[here].sum())
                                   - np.repeat(np.cumsum(n[here]) - n[here], n[here]))
                part, one = data[begin:begin + CHUNK + LENGTH - 1], np.ones(len(starts), "int64")
                keys = [_mix(_hasher(part, seed)(starts, starts + LENGTH)).view("int64") for seed in (7, 8)]
                yield _entries([one * row, starts + begin, one, *keys])


def _compare(batches):
    """Mark sorted entries whose neighbour is equal (``whole``) or shares only the first hash (``part``)."""
    last = {c: np.zeros(0, "int64") for c in ENTRY}
    same = differs = first = True
    for now in arrays(batches):
        now = {c: np.concatenate([last[c], now[c]]) for c in ENTRY}
        shared = now["shared"][1:] == now["shared"][:-1]
        equal = shared & (now["all"][1:] == now["all"][:-1])
        before = len(last["row"]) > 0
        whole = np.r_[same if before else False, equal] | np.r_[equal, False]
        part = np.r_[differs if before else False, shared & ~equal] | np.r_[shared & ~equal, False]
        edge = np.zeros(len(whole), bool)
        edge[0] = first
        yield _marked(now, whole, part, edge, slice(0, -1))
        first = first and len(whole) == 1
        last = {c: v[-1:] for c, v in now.items()}
        same, differs = whole[-1], part[-1]
    if len(last["row"]):
        yield _marked(last, np.array([same]), np.array([differs]), np.array([True]), slice(None))


def _marked(now: dict, whole: np.ndarray, part: np.ndarray, edge: np.ndarray, which: slice) -> pa.RecordBatch:
    kept = np.flatnonzero((whole | part | edge)[which])
    return pa.RecordBatch.from_arrays(
        [pa.array(now[c][kept]) for c in ENTRY] + [pa.array(x[kept]) for x in (whole, part, edge)],
        [*ENTRY, "whole", "part", "edge"])


def repeated(entries: DataFrame) -> DataFrame:
    """The ``entries`` with a neighbour in sorted order that is equal (``whole``) or partly so (``part``).

    Each range reports its first and last entry, and these few are compared once more in order.
    """
    spark = entries.sparkSession
    kind = f"{COLUMNS}, whole boolean, part boolean, edge boolean"
    folder = fresh_dir(spark, "suffixes")
    entries.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_compare, kind).write.parquet(folder)
    marked = spark.read.schema(kind).parquet(folder)
    order = Window.partitionBy(F.lit(0)).orderBy(*ORDER)
    whole, part = F.col("whole"), F.col("part")
    for beside in (F.lag, F.lead):
        shared = F.coalesce(beside("shared").over(order) == F.col("shared"), F.lit(False))
        equal = F.coalesce(beside("all").over(order) == F.col("all"), F.lit(False))
        whole, part = whole | (shared & equal), part | (shared & ~equal)
    edges = marked.where("edge").select(*ENTRY, whole.alias("whole"), part.alias("part"))
    return marked.where("NOT edge").drop("edge").unionByName(edges).where("whole OR part")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(row, at, n)``: runs of ``n`` windows of ``texts(row, text)`` that all start elsewhere too.

    The runs of all texts are written first, since sampling the splitters reads them once more.
    """
    folder = fresh_dir(texts.sparkSession, "runs")
    texts.mapInArrow(_runs, COLUMNS).write.parquet(folder)
    found = repeated(texts.sparkSession.read.schema(COLUMNS).parquet(folder))
    unsure = found.where("part")
    places = unsure.groupBy("row").agg(*(F.collect_list(F.struct("at", "n")).getField(c).alias(c) for c in ("at", "n")))
    if unsure.limit(MOST_SENT + 1).count() <= MOST_SENT:
        places = F.broadcast(places)
    windows = texts.join(places, "row").select("row", "text", "at", "n")
    single = repeated(windows.mapInArrow(_windows, COLUMNS))
    return found.where("whole").select("row", "at", "n").unionByName(single.where("whole").select("row", "at", "n"))


def merged(spans) -> np.ndarray:
    """Disjoint byte ranges, two columns, that the windows of ``spans`` cover."""
    if spans is None or not len(spans):
        return np.zeros((0, 2), int)
    x = np.array([(s["at"], s["at"] + s["n"] - 1 + LENGTH) for s in spans])
    x = x[np.argsort(x[:, 0], kind="stable")]
    upto = np.maximum.accumulate(x[:, 1])
    start = np.r_[True, x[1:, 0] > upto[:-1]]
    return np.column_stack([x[start, 0], upto[np.r_[np.flatnonzero(start)[1:] - 1, len(x) - 1]]])


def kept_bytes(text: str | None, spans) -> tuple[bytes, bytes, np.ndarray]:
    """A text's bytes, those that stay, and the ranges removed."""
    data, gone = (text or "").encode(), merged(spans)
    edges = [0, *gone.ravel().tolist(), len(data)]
    return data, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), gone


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs``.

    ``text`` is what stays; a character cut in two at the border of a passage is dropped.
    """
    small_batches(docs.sparkSession)
    texts = docs.select("doc_id", row_ids(docs.sparkSession).alias("row"), "text")
    spans = repeated_spans(texts.select("row", "text")).groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    names = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, kept, gone in map(kept_bytes, texts, spans):
            out.append((kept.decode("utf-8", "ignore"), len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=names)

    rows = texts.join(spans, "row", "left")
    return rows.select("doc_id", cut.asNondeterministic()("text", "spans").alias("s")).select("doc_id", "s.*")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands elsewhere, and a digest of the rest."""
    return without_repeats(table(spark, root, "documents", "doc_id", "text")).drop("text")
