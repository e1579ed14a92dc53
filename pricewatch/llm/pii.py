"""Personal data: fixed patterns plus a linear-chain conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international
phone numbers of a stated form. The random field reads words as shapes (letter case,
digits, punctuation) in context. It is trained on a small labelled table of word
windows and decoded by Viterbi for a whole batch of texts at once. It adds the
look-alikes that the patterns miss; what overlaps a pattern match is not repeated.
A word whose shape was never part of personal data in training cannot be labelled,
so only stretches of other words need decoding.

Null and empty texts have no spans. Repeated rows are read one by one. If the labelled
table is empty, only the patterns apply.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import per_text, small_batches, table

KINDS = ("email", "ip", "card", "phone")
#: Documents that the labelled table is drawn from, and words on each side of a labelled one.
TRAINING_DOCUMENTS = 20_000
AROUND = 2

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` so that long words cost no backtracking."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of every match of a stated form, by kind."""
    if not any(c in text for c in "0123456789@"):
        return {k: [] for k in KINDS}
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    card = lambda d: 13 <= len(d) <= 19 and _luhn(d)
    return {
        "email": _emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(map(small, m[0].split(".")))],
        "card": [m.span() for m in CARD.finditer(text) if m.end() - m.start() > 12 and card(_digits(m[0]))],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15],
    }


_CLASS = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b for b in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.S)


def word_shape(classes: bytes) -> str:
    """Runs of one character class as one sign, and roughly how many digits there are."""
    digits = classes.count(b"0")
    size = next(i for i, n in enumerate((0, 2, 4, 8, 12, 19, 1 << 62)) if digits <= n)
    return f"{_RUN.sub(rb'\1', classes.strip(b'.,;:!?\"')[:200])[:16].decode()}{size}"


def _shapes(text: str, cache: dict[bytes, str]) -> list[str]:
    words = text.encode("utf-8", "replace").translate(_CLASS).split()
    if len(cache) > 100_000:
        cache.clear()
    for w in set(words).difference(cache):
        cache[w] = word_shape(w)
    return [cache[w] for w in words]


def _windows(batches):
    """Windows of word shapes around words that hold digits or ``@``, with their labels."""
    cache: dict[bytes, str] = {}
    counts: Counter = Counter()
    for pdf in batches:
        for text in pdf["text"]:
            if not text or not any(c in text for c in "0123456789@"):
                continue
            shapes = ["", *_shapes(text, cache), ""]
            labels = [0] * len(shapes)
            places = [m.span() for m in WORD.finditer(text)]
            spans = sorted((s, e, k + 1) for k, kind in enumerate(KINDS) for s, e in pattern_spans(text)[kind])
            i = 0
            for start, end, k in spans:
                while i < len(places) and places[i][1] <= start:
                    i += 1
                j = i
                while j < len(places) and places[j][0] < end:
                    labels[j + 1] = labels[j + 1] or k
                    j += 1
            for i, shape in enumerate(shapes):
                if labels[i] or shape[-1:] not in ("", "0") or "@" in shape:
                    a, b = max(0, i - AROUND), i + AROUND + 1
                    counts[" ".join(shapes[a:b]), " ".join(map(str, labels[a:b]))] += 1
    yield pd.DataFrame([(s, k, n) for (s, k), n in counts.items()], columns=["shapes", "labels", "n"])


def labelled_windows(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """A small labelled table ``(shapes, labels, n)``, made by the patterns in at most ``most`` documents.

    The documents are those whose ids hash lowest. Equal windows are one row with
    their number, and the 20,000 most frequent are kept.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    found = rows.mapInPandas(_windows, "shapes string, labels string, n long")
    found = found.groupBy("shapes", "labels").agg(F.sum("n").alias("n"))
    return found.orderBy(F.desc("n"), "shapes", "labels").limit(20_000)


@dataclass
class Tagger:
    """A trained random field: weights of the shape before, at and after a word, and of label pairs."""

    ids: dict[str, int]
    emit: np.ndarray  # (3, shapes + 1, labels); the last row is any unknown shape
    move: np.ndarray
    taggable: np.ndarray
    cache: dict[bytes, str] = field(default_factory=dict, repr=False)

    def tag(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Per text: ``(first word, last word + 1, label)`` of every labelled stretch."""
        unknown = len(self.ids)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        stretches, scores = [], []
        for n, text in enumerate(texts):
            x = np.array([self.ids.get(s, unknown) for s in _shapes(text, self.cache)], int)
            places = np.flatnonzero(self.taggable[x]) if len(x) else x
            if not len(places):
                continue
            x = np.r_[self.ids.get("", unknown), x, self.ids.get("", unknown)]
            scores.append(self.emit[0, x[places]] + self.emit[1, x[places + 1]] + self.emit[2, x[places + 2]])
            for part in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                stretches.append((n, part[0], len(part)))
        if not stretches:
            return found
        labels = viterbi(np.concatenate(scores), np.array([s[2] for s in stretches]), self.move)
        at = 0
        for n, first, size in stretches:
            mine = labels[at:at + size]
            at += size
            cuts = [0, *(np.flatnonzero(np.diff(mine)) + 1), size]
            found[n] += [(first + a, first + b, int(mine[a])) for a, b in zip(cuts, cuts[1:]) if mine[a]]
        return found


def viterbi(scores: np.ndarray, sizes: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Best labels of many sequences at once; each is preceded and followed by label 0."""
    order = np.argsort(-sizes, kind="stable")
    first, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    back = np.zeros(scores.shape, "uint8")
    best = move[0] + scores[first]
    for t in range(1, size[0]):
        n = np.searchsorted(-size, -t, "left")  # sequences longer than t
        through = best[:n, :, None] + move
        back[first[:n] + t] = through.argmax(1)
        best[:n] = through.max(1) + scores[first[:n] + t]
    labels = np.zeros(len(scores), int)
    last = (best + move[:, 0]).argmax(1)
    labels[first + size - 1] = last
    for t in range(size[0] - 1, 0, -1):
        n = np.searchsorted(-size, -t, "left")
        labels[first[:n] + t - 1] = back[first[:n] + t, labels[first[:n] + t]]
    return labels


def train(windows: pd.DataFrame, steps: int = 150, rate: float = 0.5) -> Tagger | None:
    """Maximise the penalised likelihood of the labelled windows by adaptive gradient steps."""
    if not len(windows):
        return None
    shapes = [s.split(" ") for s in windows["shapes"]]
    labels = [list(map(int, s.split(" "))) for s in windows["labels"]]
    ids = {s: i for i, s in enumerate(sorted({s for row in shapes for s in row}))}
    count, width, v, k = len(shapes), 2 * AROUND + 1, len(ids), len(KINDS) + 1
    x, y, real = np.full((count, width + 2), v), np.zeros((count, width), int), np.zeros((count, width), bool)
    for r, (a, b) in enumerate(zip(shapes, labels)):
        x[r, 1:len(a) + 1] = [ids[s] for s in a]
        y[r, :len(b)], real[r, :len(b)] = b, True
    weight = np.log1p(windows["n"].to_numpy(float))
    weight /= weight.sum()
    taggable = np.zeros(v + 1, bool)
    taggable[x[:, 1:-1][y > 0]] = True
    emit, move = np.zeros((3, v + 1, k)), np.zeros((k, k))
    total = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    open_ = np.where(taggable[x[:, 1:-1]][..., None] | (np.arange(k) == 0), 0.0, -1e9)
    for _ in range(steps):
        e = emit[0, x[:, :-2]] + emit[1, x[:, 1:-1]] + emit[2, x[:, 2:]] + open_
        ahead, behind = [e[:, 0]], [np.zeros((count, k))]
        for t in range(1, width):
            ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + move, axis=1) + e[:, t])
            behind.append(np.logaddexp.reduce(move + (e[:, width - t] + behind[-1])[:, None, :], axis=2))
        behind.reverse()
        norm = np.logaddexp.reduce(ahead[-1], axis=1)
        g_emit, g_move = -1e-5 * emit, -1e-5 * move
        for t in range(width):
            p = np.exp(ahead[t] + behind[t] - norm[:, None])
            d = ((np.arange(k) == y[:, t, None]) - p) * (weight * real[:, t])[:, None]
            for place in range(3):
                np.add.at(g_emit[place], x[:, t + place], d)
            if t:
                pair = np.exp(ahead[t - 1][:, :, None] + move + (e[:, t] + behind[t])[:, None, :] - norm[:, None, None])
                g_move -= (pair * (weight * real[:, t])[:, None, None]).sum(0)
                np.add.at(g_move, (y[:, t - 1], y[:, t]), weight * real[:, t])
        for w, g, s in ((emit, g_emit, total[0]), (move, g_move, total[1])):
            s += g * g
            w += rate * g / np.sqrt(s)
    return Tagger(ids, emit, move, taggable)


def find(texts: list[str | None], tagger: Tagger | None) -> list[tuple[dict, list[tuple[str, int, int]]]]:
    """Per text: the pattern matches by kind, and the spans that the random field adds."""
    texts = [t or "" for t in texts]
    tagged = tagger.tag(texts) if tagger else [[] for _ in texts]
    out = []
    for text, stretches in zip(texts, tagged):
        base = pattern_spans(text)
        more = []
        if stretches:
            taken = sorted(s for spans in base.values() for s in spans)
            starts = [s for s, _ in taken]
            places = [m.span() for m in WORD.finditer(text)]
            for a, b, label in stretches:
                start, end = places[a][0], places[b - 1][1]
                while end > start and text[end - 1] in ".,;:!?\"')":
                    end -= 1
                i = np.searchsorted(starts, end)
                if end > start and not any(e > start for _, e in taken[max(0, i - 4):i]):
                    more.append((KINDS[label - 1], start, end))
        out.append((base, more))
    return out


def _row(base: dict, more: list) -> tuple:
    listed = [f"{k}:{s}:{e}" for k in KINDS for s, e in base[k]]
    every = sorted([(k, s, e) for k in KINDS for s, e in base[k]] + more, key=lambda x: (KINDS.index(x[0]), *x[1:]))
    return *(len(base[k]) for k in KINDS), ",".join(listed), ",".join(f"{k}:{s}:{e}" for k, s, e in every)


def _redacted(text: str | None, base: dict, more: list) -> str | None:
    """Each stretch of personal data as its kind in angle brackets; overlapping spans are one."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in sorted([(s, e, k) for k in KINDS for s, e in base[k]] + [(s, e, k) for k, s, e in more]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def learn(docs: DataFrame) -> Tagger | None:
    """A tagger trained on windows that the patterns label in a bounded part of ``docs``."""
    return train(labelled_windows(docs).toPandas())


def spans(text: Column | str, tagger: Tagger | None) -> Column:
    """Counts by kind and all spans of each text, as ``kind:start:end`` in code points."""
    kind = "n_email long, n_ip long, n_card long, n_phone long, stated string, spans string"
    return per_text(lambda texts: [_row(*x) for x in find(list(texts), tagger)], kind, text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, and ``n_chars`` brought up to date."""
    small_batches(docs.sparkSession)
    tagger = learn(docs)
    clean = lambda texts: [_redacted(t, *x) for t, x in zip(texts, find(list(texts), tagger))]
    redacted = docs.withColumn("text", per_text(clean, "string", "text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    small_batches(spark)
    docs = table(spark, root, "documents", "doc_id", "text")
    found = docs.select("doc_id", spans("text", learn(docs)).alias("s")).select("doc_id", "s.*")
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("stated", 256).alias("base_sha256"), "spans")
