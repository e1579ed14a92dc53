"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one conjunction of thresholds at a time on two thirds
of the labelled rows, prunes it on the remaining third, removes the rows it
covers and goes on. The result is an ordered list of readable rules, applied as
one Spark ``CASE WHEN`` over the statistics of every document.

Null and empty texts have zero words and fail the base rules. Repeated rows are
judged one by one. With no labelled rows the list is empty and keeps everything.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import labelled_sample, per_text, small_batches, table
from pricewatch.session import shared_dir

WINDOW = 5
SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
#: Labelled rows used for learning, at most.
TRAINING_ROWS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_lines", "n_upper", "n_digits", "n_marks", "n_distinct", "n_single"]
STATS_TYPE = ", ".join(f"{c} long" for c in COUNTS + MORE)


def repeated_words(words: list) -> int:
    """Words inside ``WINDOW``-word windows that occur twice or more in ``words``."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = end = 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            total += i + WINDOW - max(i, end)
            end = i + WINDOW
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """The statistics named in ``COUNTS`` and ``MORE`` of one whole text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    spaces = len(raw) - sum(map(len, words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    distinct = len(set(words))
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), len(raw) - len(raw.translate(None, UPPER)),
        len(raw) - len(raw.translate(None, DIGITS)), text.count("!") + text.count("?"), distinct,
        sum(len(w) == 1 for w in words),
    )


def text_stats(text: Column | str) -> Column:
    """``count_text`` of each text as a struct."""
    return per_text(lambda texts: [count_text(t) for t in texts], STATS_TYPE, text)


#: Ratios the rules may test, as SQL over the statistics.
RATIOS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "single_share": "n_single / greatest(n_words, 1)",
    "words": "n_words * 1.0D",
}


@dataclass(frozen=True)
class Rule:
    """Reject when every ``(ratio, is_at_least, threshold)`` condition holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, x: np.ndarray) -> np.ndarray:
        hit = np.ones(len(x), bool)
        for name, at_least, cut in self.conditions:
            v = x[:, list(RATIOS).index(name)]
            hit &= v >= cut if at_least else v < cut
        return hit

    def sql(self) -> str:
        tests = (f"({RATIOS[n]}) {'>=' if up else '<'} {cut!r}D" for n, up, cut in self.conditions)
        return " AND ".join(tests)


def _grow(x: np.ndarray, y: np.ndarray) -> Rule:
    """Add the condition with the best information gain until no accepted row is covered."""
    names, rule, inside = list(RATIOS), Rule(()), np.ones(len(y), bool)
    while True:
        p, n = y[inside].sum(), (~y[inside]).sum()
        if p == 0 or n == 0:
            break
        best = (1e-9, None)
        for k, name in enumerate(names):
            v = x[inside, k]
            for cut in np.unique(np.quantile(v, np.linspace(0.01, 0.99, 50))):
                for up in (True, False):
                    hit = v >= cut if up else v < cut
                    a = y[inside][hit].sum()
                    b = hit.sum() - a
                    if a:
                        gain = a * (np.log2(a / (a + b)) - np.log2(p / (p + n)))
                        if gain > best[0]:
                            best = (gain, (name, up, float(cut)))
        if best[1] is None:
            break
        rule = Rule((*rule.conditions, best[1]))
        inside &= rule.covers(x)
    return rule


def _prune(rule: Rule, x: np.ndarray, y: np.ndarray) -> tuple[Rule, float]:
    """Drop final conditions while that raises (right - wrong) / covered on unseen rows."""

    def worth(r: Rule) -> float:
        hit = r.covers(x)
        return float((2 * y[hit].sum() - hit.sum()) / max(1, hit.sum()))

    options = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
    best = max(options, key=worth) if options else rule
    return best, worth(best) if options else -1.0


def learn_rules(x: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Sequential covering of the ``bad`` rows of ``x`` (columns as ``RATIOS``), until a pruned rule is worth nothing."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    third = np.arange(len(bad)) % 3 == 2
    while bad[left].sum() >= 5:
        grow, check = left & ~third, left & third
        rule, worth = _prune(_grow(x[grow], bad[grow]), x[check], bad[check])
        if not rule.conditions or worth <= 0:
            break
        rules.append(rule)
        left &= ~rule.covers(x)
    return rules


def accepted(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds."""
    verdict = None
    for rule in rules:
        verdict = (F if verdict is None else verdict).when(F.expr(rule.sql()), F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def learn_from(stats: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> list[Rule]:
    """Learn the list from the statistics of at most ``most`` rows labelled in ``quality``, one for each id."""
    chosen = labelled_sample(labels, "quality", most)
    ratios = stats.select("doc_id", *(F.expr(e).cast("double").alias(n) for n, e in RATIOS.items()))
    one = ratios.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "y").agg(F.min(F.struct(*RATIOS)).alias("x"))
    rows = one.orderBy(F.xxhash64("doc_id")).select("y", "x.*").toPandas()
    return learn_rules(rows[list(RATIOS)].to_numpy(float), rows["y"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Statistics, base verdict and learned verdict of every row of ``docs``."""
    spark = docs.sparkSession
    small_batches(spark)
    shared_dir(spark)
    stats = docs.select("doc_id", text_stats("text").alias("s")).select("doc_id", "s.*").checkpoint()
    rules = learn_from(stats, labels, most)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~failed & accepted(rules))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth training on, with the counts behind each verdict."""
    judged = judge(table(spark, root, "documents", "doc_id", "text"), table(spark, root, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
