"""Phrases whose words stand together more often than their parts would suggest.

Words get numbers, first within blocks of text and then, for words frequent enough to be in
a phrase at all, in the whole corpus. Sequences of two, three and four word numbers are then
counted in counting quotient filters: a sequence's bits are permuted, so that they are evenly
spread but can be told back, the leading ones (the quotient) choose a place in a table, and
the rest (the remainder) is stored there in full with its count. Nothing is estimated. Each
task fills filters of its own, and those of one range of quotients are merged in order. A
sequence can only be frequent if those it is made of are, so each length leaves out what the
length before rules out. It does so through a bitmap of fixed size, which may let too much
pass but never too little.

A null text has no words and a null language is ``und``. Repeated rows count each. An empty
table gives an empty result. Texts are read whole, in parts cut at white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import slices, small_batches, table
from pricewatch.session import fresh_dir

LEAST = 30
LONGEST = 4
#: A phrase inside a longer one goes if that one has at least this share of its occurrences, in percent.
COVERED = 80
TOP = 2000
SCALE = 2_000_000

#: Words of text numbered at once, sequences counted at once, and sequences that one merge is meant to see.
BLOCK_WORDS = 2_000_000
HELD = 2_000_000
MERGED = 2_000_000
#: Bits of the bitmap of frequent sequences: 2 to this power. It takes 16 MB however large the corpus is.
BITMAP = 27
PAGE = 15

BREAK = b"\xff"  # stands in no UTF-8 text
BREAKS = bytes(255 if chr(i) in ".,;:!?\n\x0b\x0c\r" else i for i in range(256))


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches):
    """The words of some texts of one language, their counts, and the texts as numbers of words; 0 ends a piece."""
    held: dict[str, tuple[Numbers, list]] = {}
    size = 0

    def rows():
        langs, found = list(held), []
        for words, parts in held.values():
            sequence = np.concatenate(parts)
            found.append((sequence.tobytes(), list(words)[1:], np.bincount(sequence, minlength=len(words))[1:]))
        held.clear()
        names = ["lang", "sequence", "words", "counts"]
        kinds = [pa.string(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([langs, *zip(*found)], kinds)], names)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            words, parts = held.setdefault(lang, (Numbers({BREAK: 0}), []))
            for part in slices(text):
                found = part.lower().translate(BREAKS).replace(BREAK, b" \xff ").split()
                parts.append(np.fromiter(map(words.__getitem__, found), "int32", len(found)))
                size += len(found)
            parts.append(np.zeros(1, "int32"))
            if size >= BLOCK_WORDS:
                yield rows()
                size = 0
    if held:
        yield rows()


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xA24BAED4963EE407) >> np.uint64(7)


class Shape:
    """How ``words`` numbers of ``bits`` bits each are packed into two halves, permuted, and cut into quotients."""

    def __init__(self, words: int, bits: int):
        self.words, self.bits = words, bits
        self.left, self.right = bits * ((words + 1) // 2), bits * (words // 2)
        self._masks = [np.uint64((1 << size) - 1) for size in (self.left, self.right)]

    def packed(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The permuted halves of the sequences that start at ``at``."""
        halves = []
        for first, last in ((0, (self.words + 1) // 2), ((self.words + 1) // 2, self.words)):
            half = np.zeros(len(at), "uint64")
            for i in range(first, last):
                half = half << np.uint64(self.bits) | ids[at + i]
            halves.append(half)
        left, right = halves
        left = left ^ _mixed(right, 1) & self._masks[0]
        right = right ^ _mixed(left, 2) & self._masks[1]
        return left ^ _mixed(right, 3) & self._masks[0], right

    def unpacked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The word numbers behind permuted halves, one row each."""
        left = left ^ _mixed(right, 3) & self._masks[0]
        right = right ^ _mixed(left, 2) & self._masks[1]
        left = left ^ _mixed(right, 1) & self._masks[0]
        one, out = np.uint64((1 << self.bits) - 1), []
        for half, count in ((left, (self.words + 1) // 2), (right, self.words // 2)):
            out += [half >> np.uint64(self.bits * i) & one for i in reversed(range(count))]
        return np.column_stack(out)

    def slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places in the bitmap."""
        return (_mixed(left ^ right << np.uint64(1), 4) & np.uint64((1 << BITMAP) - 1)).astype("int64")


def counted(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Different pairs of halves in order, each with the sum of its counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][:len(left)])
    if counts is None:
        return left[first], right[first], np.diff(np.r_[first, len(left)])
    return left[first], right[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _narrow(x: np.ndarray, bits: int) -> bytes:
    return x.astype("<u8").view("u1").reshape(-1, 8)[:, :(bits + 7) // 8].tobytes()


def _wide(data: bytes, n: int, bits: int) -> tuple[np.ndarray, bytes]:
    width = (bits + 7) // 8
    out = np.zeros((n, 8), "u1")
    out[:, :width] = np.frombuffer(data, "u1", n * width).reshape(n, width)
    return out.view("<u8").ravel(), data[n * width:]


def to_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, low: int, high: int) -> bytes:
    """A counting quotient filter of sorted entries whose halves have ``low`` and ``high`` bits.

    The first bits of ``left`` are a quotient. The filter holds how many entries each quotient has,
    and per entry the remaining bits and a count of one byte, with larger counts behind.
    """
    quotient = min(low, len(left).bit_length())
    runs = np.bincount((left >> np.uint64(low - quotient)).astype("int64"), minlength=1 << quotient)
    rest = left & np.uint64((1 << (low - quotient)) - 1)
    return b"".join([
        len(left).to_bytes(8, "little"), _narrow(runs, 32), _narrow(rest, low - quotient), _narrow(right, high),
        np.minimum(counts, 255).astype("u1").tobytes(), counts[counts >= 255].astype("<i8").tobytes()])


def from_filter(data: bytes, low: int, high: int) -> tuple[np.ndarray, ...]:
    """The entries of :func:`to_filter`."""
    n = int.from_bytes(data[:8], "little")
    quotient = min(low, n.bit_length())
    runs, data = _wide(data[8:], 1 << quotient, 32)
    rest, data = _wide(data, n, low - quotient)
    right, data = _wide(data, n, high)
    counts = np.frombuffer(data, "u1", n).astype("int64")
    counts[counts == 255] = np.frombuffer(data[n:], "<i8")
    return np.repeat(np.arange(1 << quotient, dtype="uint64"), runs.astype("int64")) << np.uint64(low - quotient) | rest, right, counts


def _sequences(texts: DataFrame, shape: Shape, least: int, passes) -> DataFrame:
    """``(lang, ids, f, slot)``: word-number sequences of ``shape`` that stand ``least`` times or more.

    ``texts`` has ``(lang, ranges, ids)``, ``ranges`` being the bits by which a language's filters are
    dealt out. ``passes`` is the bitmap of the sequences one word shorter, or null for pairs.
    """
    shorter = Shape(shape.words - 1, shape.bits)

    def count(batches):
        bitmap = None if passes is None else np.frombuffer(passes.value, "u1")
        held, sizes = {}, 0

        def rows():
            out = []
            for (lang, ranges), parts in held.items():
                left, right, counts = counted(*(np.concatenate(x) for x in zip(*parts)))
                low = shape.left - min(ranges, shape.left)
                numbers = left >> np.uint64(low) if low < 64 else np.zeros_like(left)
                firsts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]][:len(numbers)])
                for a, b in zip(firsts, [*firsts[1:], len(left)]):
                    inside = left[a:b] & np.uint64((1 << low) - 1)
                    out.append((lang, low, int(numbers[a]), to_filter(inside, right[a:b], counts[a:b], low, shape.right)))
            held.clear()
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.binary()]
            columns = zip(*out) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "low", "range", "filter"])

        for batch in batches:
            for lang, ranges, ids in zip(*(batch[c].to_pylist() for c in ("lang", "ranges", "ids"))):
                ids = np.frombuffer(ids, "uint32").astype("uint64")
                for start in range(0, len(ids), HELD):
                    part = ids[start:start + HELD + shape.words - 1]
                    good = part != 0
                    if bitmap is not None:
                        at = np.flatnonzero(np.logical_and.reduce([good[i:len(good) - shape.words + 2 + i] for i in range(shape.words - 1)]))
                        slots = shorter.slots(*shorter.packed(part, at))
                        good = np.zeros(len(part), bool)
                        good[at[bitmap[slots >> 3] >> (slots & 7) & 1 > 0]] = True
                        good = good[:-1] & good[1:]
                        at = np.flatnonzero(good)
                    else:
                        at = np.flatnonzero(good[:-1] & good[1:])
                    held.setdefault((lang, ranges), []).append(shape.packed(part, at))
                    sizes += len(at)
                    if sizes >= HELD:
                        yield rows()
                        sizes = 0
        if held:
            yield rows()

    def merge(group: pa.Table) -> pa.Table:
        lang, low, number = (group[c][0].as_py() for c in ("lang", "low", "range"))
        parts = [from_filter(data, low, shape.right) for data in group["filter"].to_pylist()]
        left, right, counts = counted(*(np.concatenate(x) for x in zip(*parts)))
        often = counts >= least
        left, right = left[often] | np.uint64((number << low) % (1 << 64)), right[often]
        ids = shape.unpacked(left, right).astype("int64")
        ends = pa.array(np.arange(len(ids) + 1, dtype="int32") * shape.words)
        return pa.table({
            "lang": pa.array([lang] * len(ids), pa.string()), "ids": pa.ListArray.from_arrays(ends, ids.ravel()),
            "f": counts[often], "slot": shape.slots(left, right)})

    filters = texts.mapInArrow(count, "lang string, low int, range long, filter binary")
    return filters.groupBy("lang", "low", "range").applyInArrow(merge, "lang string, ids array<long>, f long, slot long")


def _bitmap(sequences: DataFrame) -> bytes:
    """A bitmap of fixed size with the bits in column ``slot`` set."""
    pages = sequences.groupBy(F.shiftright("slot", PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << PAGE) - 1)).alias("bits"))
    out = bytearray(1 << (BITMAP - 3))
    for row in pages.toLocalIterator():
        out[row.page << (PAGE - 3):(row.page + 1) << (PAGE - 3)] = row.bits
    return bytes(out)


def frequent_sequences(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Everything of ``docs(lang, text)`` that stands ``least`` times or more within pieces.

    Returns the frequent words ``(lang, word, f, id)``, the sequences of 2 to ``longest`` of them
    ``(lang, ids, f)``, and the number of all words by language ``(lang, n)``.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = fresh_dir(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    blocks = rows.mapInArrow(_blocks, "lang string, sequence binary, words array<binary>, counts array<long>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    words = words.select("block", "lang", F.col("place") + 1, F.col("w.words").alias("word"), F.col("w.counts").alias("f")).toDF(
        "block", "lang", "place", "word", "f")
    totals = blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (sum, c) -> sum + c)")).alias("n"))
    totals = stored(totals.where("n > 0"), "totals")

    # Word numbers without gaps: the place in the row's task after the rows of all tasks before it.
    often = words.groupBy("lang", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    often = stored(often.withColumn("row", F.monotonically_increasing_id()), "often")
    task = F.shiftright("row", 33)
    before = often.groupBy(task.alias("task")).agg(F.count("*").alias("rows")).withColumn(
        "before", F.sum("rows").over(Window.orderBy("task")) - F.col("rows"))
    often = often.join(before, task == F.col("task")).select(
        "lang", "word", "f", (F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1) + 1).alias("id"))
    often = stored(often, "words")

    found = words.drop("f").join(often.select("lang", "word", "id"), ["lang", "word"])
    found = found.groupBy("block").agg(*(F.collect_list(F.struct("place", "id")).getField(c).alias(c) for c in ("place", "id")))

    def renumber(batches):
        for batch in batches:
            ids = []
            for sequence, place, number in zip(*(batch[c].to_pylist() for c in ("sequence", "place", "id"))):
                sequence = np.frombuffer(sequence, "int32")
                numbers = np.zeros(sequence.max() + 1, "uint32")
                numbers[place] = number
                ids.append(numbers[sequence].tobytes())
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["ranges"], pa.array(ids, pa.binary())], ["lang", "ranges", "ids"])

    ranges = F.ceil(F.log2(F.col("n") / MERGED + 1)).cast("int").alias("ranges")
    texts = blocks.select("block", "lang", "sequence").join(found, "block").join(totals.select("lang", ranges), "lang")
    texts = stored(texts.select("lang", "ranges", "sequence", "place", "id").mapInArrow(renumber, "lang string, ranges int, ids binary"), "texts")

    bits = max(1, often.count().bit_length())
    lengths, passes = [], None
    for length in range(2, longest + 1):
        lengths.append(stored(_sequences(texts, Shape(length, bits), least, passes), f"length{length}"))
        if length < longest:
            passes = spark.sparkContext.broadcast(_bitmap(lengths[-1]))
    sequences = lengths[0]
    for more in lengths[1:]:
        sequences = sequences.unionByName(more)
    return often.withColumn("word", F.col("word").cast("string")), sequences.drop("slot"), totals


def collocations(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts keep together.

    A phrase of ``a`` occurrences, cut into parts that stand ``l`` and ``r`` times, scores
    ``a / (l + r)``, scaled to whole numbers. Its worst cut counts, the first of equal ones.
    Phrases that mostly stand inside one longer phrase are left out.
    """
    words, sequences, totals = frequent_sequences(docs, least, longest)
    parts = sequences.select("ids", "f").unionByName(words.select(F.array("id").alias("ids"), "f"))
    inside = sequences.where("size(ids) > 2").select(
        F.explode(F.expr("flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))")).alias("ids"),
        F.col("f").alias("longer"))
    phrases = sequences.join(inside.groupBy("ids").agg(F.max("longer").alias("longer")), "ids", "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("f").cast("decimal(20,0)") * covered))
    cuts = phrases.select("lang", "ids", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("slice(ids, 1, k)")).withColumn("rest", F.expr("slice(ids, k + 1, size(ids) - k)"))
    cuts = cuts.join(parts.select(F.col("ids").alias("first"), F.col("f").alias("l")), "first").join(
        parts.select(F.col("ids").alias("rest"), F.col("f").alias("r")), "rest")
    score = F.expr(f"CAST(a AS DECIMAL(20,0)) * {SCALE} div (CAST(l AS DECIMAL(20,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "ids", "a", "cut.score", "cut.l", "cut.r")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place")
    named = leading.select("*", F.posexplode("ids").alias("i", "id")).join(words.select("id", "word"), "id")
    named = named.groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("w"))
    named = named.withColumn("phrase", F.concat_ws(" ", "w.word"))
    ranked = named.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The leading phrases of every language in the documents."""
    return collocations(table(spark, root, "documents", "lang", "text"))
