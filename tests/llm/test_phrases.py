"""Phrase counts and scores against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricewatch.llm import phrases


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = set()
        for longer, f in often.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    if 100 * f >= 80 * found[longer[i:i + n]]:
                        covered.add(longer[i:i + n])
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts(words, texts, seed):
    rnd = random.Random(seed)
    names = [f"{'Wé' if i % 3 else 'x'}{i}" for i in range(words)]
    weights = [1 / (i + 1) for i in range(words)]
    set_phrases = [rnd.choices(names, k=rnd.randint(2, 6)) for _ in range(8)]
    rows = []
    for i in range(texts):
        found = rnd.choices(names, weights, k=rnd.randint(0, 60))
        for _ in range(rnd.randint(0, 3)):
            found[len(found) // 2:len(found) // 2] = rnd.choice(set_phrases)
        signs = [w + rnd.choice([" "] * 9 + [". ", "\t", "\n", ",", " ? ", " "]) for w in found]
        rows.append((rnd.choice(["en", "en", "en", "de", "und", None]), "".join(signs)))
    return rows


@pytest.mark.parametrize("least, top, words", [(3, 2000, 60), (5, 20, 9)])
def test_collocations_equal_a_plain_count(spark, least, top, words):
    rows = [*made_up_texts(words, 300, least), ("en", None), ("xx", ""), ("en", "a a a a a a a a! " * 300), (None, "b." * 10)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = phrases.collocations(docs, least, top=top).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, least, top)


def test_odd_tables(corpus, nothing):
    got = phrases.collocations(corpus, 4)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows = [(r.lang, r.text) for r in corpus.collect()]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 2000)
    assert phrases.collocations(nothing).count() == 0


@pytest.mark.parametrize("words, bits", [(2, 1), (2, 32), (3, 17), (4, 17), (4, 32)])
def test_filters_lose_nothing(words, bits):
    rnd = np.random.default_rng(words * bits)
    ids = rnd.integers(0, 1 << bits, 3000, "uint64")
    at = rnd.integers(0, 2990, 5000)
    shape = phrases.Shape(words, bits)
    left, right, counts = phrases.counted(*shape.packed(ids, at))
    counts = counts * np.where(np.arange(len(counts)) % 7 == 0, 300, 1)
    back = phrases.from_filter(phrases.to_filter(left, right, counts, shape.left, shape.right), shape.left, shape.right)
    assert all((a == b).all() for a, b in zip(back, (left, right, counts)))
    want = Counter(tuple(ids[i:i + words].tolist()) for i in at)
    assert {tuple(row) for row in shape.unpacked(left, right).tolist()} == set(want)
    assert phrases.counted(left, right, counts)[2].sum() == counts.sum()
