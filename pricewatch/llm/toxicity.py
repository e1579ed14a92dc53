"""Toxicity: a weighted finite-state grammar over the clauses of a text.

Five small transducers read a text word by word: insults (word stems with weights
learned from labelled documents), targets, negation, reported speech and threats.
They run composed, as one automaton, so the order of words counts: a negation
denies what follows it up to the next comma or contrast, reported speech lasts to
the end of its sentence or quotation, also across a colon, and a threat is a verb
of harm with somebody as its object that is neither denied nor reported. Every
insult is emitted with the reading its place gives it. A logistic model over the
totals of these readings turns them into a score, so a denied or quoted insult can
weigh less than one thrown at somebody, as far as the labels say so.

Null and empty texts match nothing and get the score of an unmatched text; very long
ones are read whole, in time that grows with their length. Repeated rows are scored
one by one, and an empty table gives an empty result. Other columns are never read.
Without labels of both kinds every score is the share of toxic labels (0.0 if there
are none).
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import labelled_sample, nested, per_text, small_batches, table
from pricewatch.session import shared_dir

#: Labelled documents used for learning, at most.
TRAINING_ROWS = 20_000
STEM_LENGTHS = range(3, 10)
#: Documents one hash value in five stands for are never learned from, nor are those without an id.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, true)"

#: What each word or mark is to the transducers. Verbs of harm are stems, each with the endings behind it.
SIGNS = {
    "object": "you your yours u him her them dich dir euch te toi vous ti",
    "subject": "he she they du ihr tu ton usted ustedes tú",
    "negation": "not no never nobody cannot dont wont ne n pas jamais aucun nunca jamás ningún nie",
    "late negation": "nicht kein keine keinen",
    "report": "said says say saying called wrote told claimed quote sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    "contrast": "but or otherwise aber oder sonst mais ou sinon pero o sino ,",
    "colon": ":",
    "quotation": '" “ ” „ « »',
    "stop": ". ! ? ;",
}
#: Those of the first kind take their object behind them, those of the second on either side.
HARM = {
    "verb": {"kill hurt destroy beat burn shoot": ["", "s", "ed", "ing", "en"]},
    "free verb": {
        "töt schlag vernicht": ["en", "e", "et", "t"],
        "tu frapp": ["er", "e", "erai", "erons"],
        "mat golpe": ["ar", "o", "aré", "aremos"],
        "détrui destrui": ["re", "rai", "s", "r", "ré"],
    },
}
KINDS = {
    stem + end: kind
    for kind, forms in HARM.items() for stems, ends in forms.items() for stem in stems.split() for end in ends
} | {word: sign for sign, words in SIGNS.items() for word in words.split()} | {"\n": "line"}
VERBS = tuple(HARM)
ENDS = ("colon", "stop", "line")
TOKEN = re.compile(r"[^\W\d_]+(?:['’]t\b)?|[.!?;:,\n\"“”„«»]")
FEATURES = 10


def arcs(*paths: tuple[int, str, int]) -> dict[tuple[int, str], int]:
    """A transducer's moves ``(state, sign) -> state``; any other sign leaves the state as it is."""
    return {(state, sign): to for state, signs, to in paths for sign in signs.split("|")}


TARGET = arcs((0, "object|subject", 1), (1, "colon|stop|line", 0))
NEGATION = arcs((0, "negation|late negation", 1), (1, "contrast|colon|stop|line", 0))
#: 1: behind a verb of speech; 2: inside quotation marks.
REPORT = arcs((0, "report", 1), (1, "stop|line", 0), (0, "quotation", 2), (1, "quotation", 2), (2, "quotation|line", 0))
#: 1: somebody was named; 2: a verb of harm waits for its object; 3: it has one.
THREAT = arcs(
    (0, "object", 1), (0, "verb|free verb", 2), (1, "verb", 2), (1, "free verb", 3), (2, "object", 3),
    (3, "late negation", 0), *((state, "contrast|colon|stop|line", 0) for state in (1, 2, 3)),
)


def compose() -> dict[tuple[tuple[int, int, int, int], str], tuple[int, int, int, int]]:
    """The four fixed transducers as one; a verb that is denied or reported threatens nobody."""
    signs = {*KINDS.values(), ""}
    table = {}
    for aimed, denied, told, threat in itertools.product(range(2), range(2), range(3), range(4)):
        for sign in signs:
            heard = "" if sign in VERBS and (denied or told) else sign
            table[(aimed, denied, told, threat), sign] = (
                TARGET.get((aimed, sign), aimed), NEGATION.get((denied, sign), denied),
                REPORT.get((told, sign), told), THREAT.get((threat, heard), threat),
            )
    return table


MOVES = compose()


def stems(word: str) -> list[str]:
    """The word's leading parts and, marked with ``$``, the whole word."""
    return [word[:k] for k in STEM_LENGTHS if k < len(word)] + [word + "$"]


@dataclass
class Grammar:
    """The composed transducers: learned insult stems plus the fixed signs."""

    weights: dict[str, float]
    coef: np.ndarray | None = None
    base: float = 0.0
    cache: dict[str, tuple[str, float] | None] = field(default_factory=dict, repr=False)

    def sign(self, token: str) -> tuple[str, float] | None:
        """What a token is to the fixed transducers and its weight as an insult; ``None`` if it is nothing."""
        weight = max((self.weights.get(s, 0.0) for s in stems(token)), default=0.0)
        kind = "negation" if token[-2:] in ("'t", "’t") else KINDS.get(token, "")
        return (kind, weight) if kind or weight else None

    def read(self, text: str | None) -> np.ndarray:
        """Totals of the readings that the automaton emits over ``text``."""
        out = np.zeros(FEATURES)
        tokens = TOKEN.findall((text or "").lower())
        if len(self.cache) > 200_000:
            self.cache.clear()
        for t in set(tokens).difference(self.cache):
            self.cache[t] = self.sign(t)
        signs = [s for s in map(self.cache.get, tokens) if s]
        if not any(weight or kind in VERBS for kind, weight in signs):
            return out
        insults: list[float] = []
        clause, state = 0.0, (0, 0, 0, 0)
        for kind, weight in [*signs, ("line", 0.0)]:
            after = MOVES[state, kind]
            if weight:
                insults.append(weight)
                clause += weight
                out[2] += weight * after[1]
                out[3] += weight * (after[2] > 0)
                out[4] += weight * (after[3] > 1)
            if kind in ENDS:  # somebody can be named before the insult or after it
                out[1] += clause * state[0]
                clause = 0.0
            out[9] += state[3] == 3 and not after[3] and kind != "late negation"
            state = after
        out[0] = sum(insults)
        out[9] = np.log1p(out[9])
        if insults:
            insults.sort(reverse=True)
            out[:5] = np.log1p(out[:5])
            out[5], out[6] = insults[0], insults[1] if len(insults) > 1 else 0.0
            out[7] = 100 * sum(insults) / (len(tokens) + 20)
            out[8] = 1.0
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.coef is None:
            return np.full(len(texts), self.base)
        x = np.array([self.read(t) for t in texts]).reshape(-1, FEATURES)
        return 1 / (1 + np.exp(-np.clip(x @ self.coef[:-1] + self.coef[-1], -30, 30)))


def _stem_counts(batches):
    """Per task: in how many toxic and clean texts each stem occurs."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for pdf in batches:
        for text, y in zip(pdf["text"], pdf["y"]):
            found = {s for w in set(TOKEN.findall((text or "").lower())) if w.isalpha() for s in stems(w)}
            counts[y > 0].update(found)
    for y, each in enumerate(counts):
        rows = [(stem, y * n, (1 - y) * n) for stem, n in each.items()]
        yield pd.DataFrame(rows, columns=["stem", "toxic", "clean"])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 60) -> np.ndarray:
    """Newton steps on the penalised log-likelihood; the last coefficient is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(b)),
                               x.T @ (y - p) / len(y) - ridge * b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def telling_stems(counted: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Weights of the stems of ``counted(stem, p, n)`` that mark toxic texts.

    ``p`` and ``n`` are the toxic and clean texts with the stem. It counts if it is much
    likelier in toxic texts and if, by the Chernoff bound, chance alone would give less
    than one stem as one-sided among all that were counted.
    """
    def part(found: str, share: float) -> Column:
        return F.when(F.col(found) > 0, F.col(found) * F.log(F.col(found) / ((F.col("p") + F.col("n")) * share))).otherwise(0.0)

    share = toxic / (toxic + clean)
    odds = F.log((F.col("p") + 0.5) / (toxic + 1.0)) - F.log((F.col("n") + 0.5) / (clean + 1.0))
    chance = part("p", share) + part("n", 1 - share)
    kept = counted.withColumn("odds", odds).where((F.col("odds") > 2.0) & (chance > math.log(max(counted.count(), 1))))
    return {r.stem: float(r.odds) for r in kept.select("stem", "odds").collect()}


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Grammar:
    """Learn stems and clause weights from labelled documents that are not held out.

    The stems are counted where the texts are; only those that tell toxic from clean
    texts and a few numbers per training text are gathered. Rows that share an id are
    one training text, the lowest.
    """
    shared_dir(docs.sparkSession)
    chosen = F.broadcast(labelled_sample(labels.where(f"NOT ({HELD_OUT})"), "toxic", most))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "y").agg(F.min("text").alias("text"))
    rows = rows.checkpoint()
    n = {r.y > 0: r["count"] for r in rows.groupBy("y").count().collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    if not toxic or not clean:
        return Grammar({}, base=1.0 if toxic else 0.0)
    counted = (
        rows.select("text", "y").mapInPandas(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("p"), F.sum("clean").alias("n")).checkpoint()
    )
    grammar = Grammar(telling_stems(counted, toxic, clean))

    readings = per_text(lambda texts: [grammar.read(t) for t in texts], "array<double>", "text")
    seen = rows.select("doc_id", "y", readings.alias("x")).toPandas().sort_values("doc_id")
    grammar.coef = fit_logistic(np.array(seen["x"].tolist()), seen["y"].to_numpy(float))
    grammar.cache.clear()
    return grammar


def toxicity(grammar: Grammar, text: Column) -> Column:
    """The score of each text, from 0 to 1."""
    return per_text(lambda texts: grammar.score(list(texts)), "double", text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores under one half, unchanged."""
    small_batches(docs.sparkSession)
    grammar = learn(docs, labels)
    scored = nested(docs).withColumn("score", toxicity(grammar, F.col("doc.text")))
    return scored.where("score < 0.5").select("doc.*")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled toxic, and which were never learned from."""
    small_batches(spark)
    docs = table(spark, root, "documents", "doc_id", "text")
    grammar = learn(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity(grammar, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
