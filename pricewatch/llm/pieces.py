"""Encode and decode texts with a merge-type SentencePiece vocabulary.

The text is cut where no piece of the vocabulary can reach across, which is before each
space that follows another character. In every such part all pairs of neighbouring symbols
that make up a piece stand on an agenda, ordered by the piece's score and then by place.
The best pair is merged, the pairs that it forms with its new neighbours are added, and so
on until the agenda is empty. Characters that end up outside the vocabulary become their
bytes, if it has pieces for bytes. All short parts that a batch of texts brings anew take
their merges in step, as arrays; a long part has a heap for its agenda.

The ``sentencepiece`` library also encodes each batch's new parts, and ``agrees`` says
whether it found the same ids for all parts of a text. Vocabularies with symbols that are cut
out before merging (user-defined ones) or that are not of the merge type are not supported:
they give ``agrees`` false.

A null or empty text has no ids and decodes to an empty text. Repeated rows give repeated
rows, an empty table gives an empty result, and a text of any length is encoded whole.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import nested, small_batches, table

SPACE = "▁"
#: Different parts that a worker remembers with their ids; those not used since the last so many are forgotten.
REMEMBERED = 500_000
#: Longer parts are merged by heap, and are not remembered.
SHORT = 60
NO_PAIR = np.int64(1 << 40)

# Each byte that is not valid UTF-8 decodes to a replacement character of its own.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class Pieces(dict):
    """The ids of text parts, as the bytes of 32-bit numbers, for one vocabulary."""

    def __init__(self, model: bytes):
        self.older: dict[str, bytes] = {}
        self.doubtful: set[str] = set()  # parts for which the library has other ids
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.get_piece_size()
        self.names = [self.library.id_to_piece(i) for i in range(size)]
        self.control = {i for i in range(size) if self.library.is_control(i)}
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        special = self.control | set(self.bytes.values()) | {self.library.unk_id()}
        self.ids = {name: i for i, name in enumerate(self.names) if i not in special}
        scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        place = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = {name: place[score] for name, score in scores.items()}
        spans = any(SPACE in name.lstrip(SPACE) for name in self.ids)
        self.part = re.compile(".+" if spans else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.decoded = [self._surface(i) for i in range(size)]
        self.prefixed = self.library.normalize("a").startswith(SPACE)
        self._pair_table()

    def _pair_table(self) -> None:
        """Every two symbols that make up a piece, as one sorted number, with the piece's rank and id.

        A symbol is a piece, or a character outside the vocabulary, numbered after the pieces.
        """
        self.symbols = np.arange(0x110000, dtype="int64") + self.size
        for name, i in self.ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        symbol = lambda text: int(self.symbols[ord(text)]) if len(text) == 1 else self.ids.get(text)
        pairs = []
        for name, i in self.ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, self.rank[name], i))
        self.pairs, self.pair_rank, self.pair_id = np.array(sorted(pairs) or [(-1, 0, 0)], "int64").T.copy()

    def _surface(self, i: int) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(self.names[i][3:5], 16)])
        if self.library.is_control(i):
            return b""
        return self.library.decode([i]).encode() if self.library.is_unknown(i) else self.names[i].replace(SPACE, " ").encode()

    def _pairs(self, left: np.ndarray, right: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks and ids of the pieces that symbols make with their right neighbours, where these are in the same part."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(inside & (self.pairs[at] == keys), self.pair_rank[at], NO_PAIR), self.pair_id[at]

    def merged_together(self, parts: list[str]) -> list[bytes]:
        """Ids of many short parts; in every round, each merges the best pair on its agenda."""
        sizes = np.fromiter(map(len, parts), "int64", len(parts))
        symbols = self.symbols[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "uint32")]
        owner = np.repeat(np.arange(len(parts)), sizes)
        inside = np.r_[owner[1:] == owner[:-1], False]
        rank, made = self._pairs(symbols, np.roll(symbols, -1), inside)
        done = []
        while len(symbols):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, starts)
            if (over := best == NO_PAIR).any():
                ready = np.repeat(over, sizes)
                done.append((owner[ready], symbols[ready]))
                symbols, owner, rank, made = (x[~ready] for x in (symbols, owner, rank, made))
                sizes, best = sizes[~over], best[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]]  # the first of equal pairs
            symbols[at] = made[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, owner, rank, made = (x[stays] for x in (symbols, owner, rank, made))
            sizes = sizes - 1
            at -= np.arange(len(at))
            changed = np.r_[at, at[at > 0] - 1]
            after = np.minimum(changed + 1, len(symbols) - 1)
            inside = (owner[changed] == owner[after]) & (after > changed)
            rank[changed], made[changed] = self._pairs(symbols[changed], symbols[after], inside)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ids, ends = symbols[order].astype("int32"), np.cumsum(np.bincount(owner, minlength=len(parts))).tolist()
        flat, unknown = ids.tobytes(), set(owner[symbols >= self.size].tolist())
        return [
            self._spelled(ids[a:b].tolist()) if i in unknown else flat[4 * a:4 * b]
            for i, (a, b) in enumerate(zip([0, *ends], ends))]

    def _spelled(self, symbols: list[int]) -> bytes:
        """Ids of symbols some of which are characters outside the vocabulary."""
        ids = array("i")
        for symbol in symbols:
            if symbol < self.size:
                ids.append(symbol)
            else:
                ids.extend(self._outside(chr(symbol - self.size)))
        return ids.tobytes()

    def _outside(self, character: str) -> list[int]:
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.library.unk_id()]

    def learn(self, parts: set[str]) -> list[str]:
        """Work out the ids of ``parts`` that are new and compare them with the library's; returns the long ones."""
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        new = []
        for part in parts.difference(self):
            if part in self.older:
                self[part] = self.older[part]
            else:
                new.append(part)
        short = [part for part in new if len(part) <= SHORT]
        self.update(zip(short, self.merged_together(short) if short else []))
        long = [part for part in new if len(part) > SHORT]
        self.update((part, array("i", self.merged(part)).tobytes()) for part in long)
        compared = [part for part in new if part != SPACE]  # alone, this is what the library puts before a text
        theirs = self.library.encode([part.replace(SPACE, " ")[self.prefixed:] for part in compared], num_threads=1)
        self.doubtful.update(part for part, ids in zip(compared, theirs) if array("i", ids).tobytes() != self[part])
        return long

    def merged(self, part: str) -> list[int]:
        """Ids of one part by merging its best-scored neighbours first."""
        size, rank = len(part), self.rank
        end = list(range(1, size + 1))  # of the symbol that starts at each place
        before = list(range(-1, size - 1))
        pair = [rank.get(part[i:i + 2], -1) for i in range(size - 1)] + [-1]
        agenda = [r * size + i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(agenda)
        while agenda:
            r, left = divmod(heapq.heappop(agenda), size)
            if pair[left] != r:
                continue  # one of the two has been merged with another since
            right = end[left]
            end[left], pair[right] = end[right], -1
            if end[left] < size:
                before[end[left]] = left
            for at in (before[left], left):
                if at >= 0:
                    after = end[at]
                    pair[at] = new = rank.get(part[at:end[after]], -1) if after < size else -1
                    if new >= 0:
                        heapq.heappush(agenda, new * size + at)
        found, at = [], 0
        while at < size:
            symbol = part[at:end[at]]
            found.extend([self.ids[symbol]] if symbol in self.ids else self._outside(symbol))
            at = end[at]
        return found

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, and whether the library agrees with them."""
        parts = [self.part.findall(self.library.normalize(text)) for text in texts]
        long = self.learn(set().union(*parts))
        ids = [np.frombuffer(b"".join(map(self.__getitem__, found)), "int32") for found in parts]
        agree = [not self.doubtful or self.doubtful.isdisjoint(found) for found in parts]
        for part in long:
            del self[part]
        return ids, agree

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        ids = ids.tolist()
        runs = [ids]
        if not self.control.isdisjoint(ids):  # bytes before and after them make no character together
            runs = [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        text = "".join(b"".join(map(self.decoded.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        first = next((i for i in ids if self.decoded[i]), None)
        return text[1:] if self.prefixed and first is not None and self.names[first].startswith(SPACE) else text


@lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> Pieces:
    """The vocabulary, with the parts it remembers, that all tasks of a worker share."""
    return Pieces(model)


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the token ``ids`` of each text, the text ``decoded`` from them, and ``agrees``.

    ``model`` is the path of the vocabulary file on the machine that starts the job, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names; tasks get its content.
    Columns that ``docs`` already has under the three names are replaced.
    """
    small_batches(docs.sparkSession)
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()

    def encode(batches):
        vocabulary = vocabulary_of(content)
        for batch in batches:
            texts = [text or "" for text in batch["_text"].to_pylist()]
            ids, agree = vocabulary.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype("int32")
            flat = np.concatenate([*ids, np.zeros(0, "int32")])
            yield pa.RecordBatch.from_arrays([
                batch["doc"], pa.ListArray.from_arrays(ends, flat), pa.array(map(vocabulary.decode, ids), pa.string()),
                pa.array(agree, pa.bool_()),
            ], ["doc", "ids", "decoded", "agrees"])

    new = ("ids", "decoded", "agrees")
    kept = docs.drop("text", *new)
    rows = nested(docs).select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"doc.`{c}`") for c in kept.columns)).alias("doc"), F.col("doc.text").alias("_text"))
    out = rows.mapInArrow(encode, f"doc {rows.schema['doc'].dataType.simpleString()}, ids array<int>, decoded string, agrees boolean")
    return out.select(*(f"doc.`{c}`" for c in kept.columns), *new)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and digests of its token ids and of the text they decode to."""
    rows = encoded(table(spark, root, "documents", "doc_id", "text"))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees",
    )
