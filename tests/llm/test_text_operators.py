"""Counts, spans and verdicts of single texts against plain row-by-row versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import pii, quality, secrets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    hit = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(hit)


def test_text_counts():
    repeated = "a b c d e f a b c d e x\nsame line\nsame line\n\n \n"
    for text in (None, "", " \n", "one", repeated, "x " * 300, "ü\x85b   c", "###|<b>&\n###|<b>&"):
        assert quality.count_text(text)[:5] == plain_counts(text), text


def test_rules_separate_what_thresholds_can():
    x = np.random.default_rng(1).random((3000, len(quality.RATIOS)))
    bad = (x[:, 1] > 0.8) & (x[:, 2] < 0.5) | (x[:, 3] > 0.95)
    covered = np.any([r.covers(x) for r in quality.learn_rules(x, bad)], axis=0)
    assert (covered == bad).mean() > 0.97
    assert quality.learn_rules(x, np.zeros(3000, bool)) == []


def test_quality_of_odd_texts(corpus, nothing, labels):
    got = quality.judge(corpus, labels)
    assert got.count() == corpus.count()
    assert got.where("base_failed AND kept").isEmpty() and got.where("n_words < 10 AND NOT base_failed").isEmpty()
    assert quality.judge(nothing, labels).count() == 0
    assert quality.judge(corpus, labels.limit(0)).where("NOT base_failed AND NOT kept").isEmpty()


def test_toxicity_learns_stems_and_is_right_on_texts_it_never_saw(spark):
    # Made-up words: those that begin with "grub" mark a toxic text.
    rows = [(i, f"text {i} mild words here, " + (f"you are a grub{'abcdefghij'[i % 10]}! more" if i % 3 == 0 else "and more")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    grammar = toxicity.learn(docs, marks)
    assert "grub" in grammar.weights
    scored = docs.join(marks, "doc_id").withColumn("score", toxicity.toxicity(grammar, F.col("text")))
    assert scored.where(toxicity.HELD_OUT).where("(score >= 0.5) <> (toxic = 1)").isEmpty()
    assert toxicity.without_toxic(docs, marks).count() == marks.where("toxic = 0").count()


def test_toxicity_learns_from_tasks_with_texts_of_one_kind(spark):
    # Made-up words; each task holds clean texts only, toxic ones only or none.
    rows = [(i, "you are a grub now" if i < 40 else "mild words for you") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    docs = docs.unionByName(docs.where("doc_id < 0"))
    marks = docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("toxic"))
    assert "grub$" in toxicity.learn(docs, marks).weights


def test_a_clause_is_read_as_a_whole():
    grammar = toxicity.Grammar({"grub$": 4.0})
    plain, aimed, denied, quoted = (grammar.read(t) for t in ("a grub", "you grub", "never a grub", "Bo wrote: x. she said grub"))
    assert plain[1] == plain[2] == 0 and aimed[1] > 0 and denied[2] > 0 and quoted[3] > 0
    assert grammar.read(None).sum() == grammar.read("").sum() == 0


def test_toxicity_reads_threats_without_insults():
    # Made-up sentences for the test.
    read = lambda text: toxicity.Grammar({"grub$": 4.0}).read(text)
    assert read("I will hurt you. Nice day.")[-1] > 0
    for harmless in ("I will never hurt you.", "He said: quote, they hurt you said he", "Burn the logs. You rest.", ""):
        assert not read(harmless)[-1]


@pytest.mark.parametrize("text, threat", [
    # Made-up sentences for the test.
    ("I will hurt you.", True), ("I am killing you", True), ("Don't move or I will shoot you", True),
    ("Ich werde dich schlagen!", True), ("Ich schlage dich", True), ("Te voy a matar", True), ("Je vais te frapper", True),
    ("I won't hurt you.", False), ("I don’t want to hurt you.", False), ("You burn the logs", False),
    ("Ich werde dich nicht schlagen", False), ("Ich schlage dich nicht", False), ("Je ne te frappe pas", False),
    ("He said: I will hurt you", False), ("“I will hurt you. Now!” it read", False),
])
def test_threats_depend_on_the_order_of_words(text, threat):
    assert (toxicity.Grammar({}).read(text)[-1] > 0) == threat


def test_reported_speech_crosses_a_colon():
    read = toxicity.Grammar({"grub$": 4.0}).read
    assert read("He said: you are a grub")[3] > 0 and read('"You grub", it read')[3] > 0
    assert not read("You are a grub, he said")[3] and not read("He said so. You are a grub")[3]
    assert read("You are not a grub")[2] > 0 and not read("You grub are not here")[2]
    assert read("What a grub you are")[1] > 0 and not read("A grub. You rest")[1]


def test_stems_that_chance_explains_are_left_out(spark):
    rows = [("grub", 20, 0), ("grin", 2, 0), ("the", 100, 900), *((f"w{i}", 0, 1) for i in range(500))]
    assert toxicity.telling_stems(spark.createDataFrame(rows, "stem string, p long, n long"), 100, 900).keys() == {"grub"}


def test_an_id_with_many_rows_is_one_training_text(spark, monkeypatch):
    # Made-up texts; one id is stored 300 times.
    rows = [(i, "you are a grub now" if i % 2 else "mild words for you") for i in range(60)] + [(1, "you are a grub now")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = []
    fit = toxicity.fit_logistic
    monkeypatch.setattr(toxicity, "fit_logistic", lambda x, y: sizes.append(len(y)) or fit(x, y))
    toxicity.learn(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"))
    assert 0 < sizes[0] <= 60


def test_toxicity_of_odd_texts(corpus, nothing, labels):
    kept = toxicity.without_toxic(corpus, labels)
    assert kept.schema == corpus.schema and kept.count() <= corpus.count()
    assert toxicity.without_toxic(nothing, labels).count() == 0
    assert toxicity.without_toxic(corpus, labels.limit(0)).count() == corpus.count()


def plain_personal(text):
    digits = lambda x: re.sub("[^0-9]", "", x)

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(d[::-1])) % 10 == 0

    tests = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(len(p) < 9 and int(p) < 256 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    )
    return {k: [m.span() for m in re.finditer(p, text) if ok(m[0])] for k, p, ok in tests}


def test_stated_personal_data(corpus):
    texts = [r.text or "" for r in corpus.select("text").collect() if len(r.text or "") < 20_000]
    texts += ["a@b.c_x@d.e", "@@a@b..c a@b.c.", "1.2.3.4.5.6.7.8 01.002.3.4", "+12345678 +1-2-3-4-5-6-7-8-9)", "é a@b.cd é"]
    found = 0
    for text in texts:
        assert pii.pattern_spans(text) == plain_personal(text), text[:100]
        found += sum(map(len, plain_personal(text).values()))
    assert found > 8


def test_viterbi_finds_the_best_path():
    rnd = np.random.default_rng(3)
    move = rnd.normal(size=(3, 3))
    sizes = np.array([1, 4, 2, 5])
    scores = rnd.normal(size=(12, 3))
    got, at = pii.viterbi(scores, sizes, move), 0
    for n in sizes:
        paths = np.stack(np.meshgrid(*[range(3)] * n, indexing="ij"), -1).reshape(-1, n)
        worth = scores[at + np.arange(n), paths].sum(1) + move[0, paths[:, 0]] + move[paths[:, -1], 0]
        worth += move[paths[:, :-1], paths[:, 1:]].sum(1)
        assert (paths[worth.argmax()] == got[at:at + n]).all()
        at += n


def test_tagger_generalises_by_shape_and_texts_are_redacted(spark, corpus, nothing):
    rows = [(i, f"write to u{i}.x@mail{i}.example.com today and pay {i} coins") for i in range(200)]  # made up
    tagger = pii.learn(spark.createDataFrame(rows, "doc_id long, text string"))
    base, more = pii.find(["ask q7.z@host7.example.com- or wé.9@mail1.example.com now"], tagger)[0]
    assert len(base["email"]) == 2 and tagger.tag(["write to k4.w@host3.example.com today"])[0] == [(2, 3, 1)]
    clean = pii.without_personal_data(corpus)
    assert clean.schema.names == corpus.schema.names and clean.count() == corpus.count()
    assert clean.where("text LIKE '%jo.doe%' OR text LIKE '%4111 1111%'").isEmpty()
    assert clean.where("n_chars <> length(text)").isEmpty()
    assert pii.without_personal_data(nothing).count() == 0


def test_secrets(corpus, nothing):
    patterns = (
        (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
        (re.compile(r"AKIA[A-Z0-9]+"), 0, 20), (re.compile(r"[0-9a-f]+"), 0, 24))
    key = lambda doc_id, spans: (str(doc_id), spans)
    want = sorted(
        key(r.doc_id, sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(patterns)
                             for m in p.finditer(r.text or "") if len(m[g]) >= least))
        for r in corpus.collect())
    got = secrets.find_secrets(corpus.withColumn("source", F.col("source"))).collect()
    assert sorted(key(r.doc_id, [(x.start, x.kind, x.end) for x in r.found if x.kind < 3]) for r in got) == want
    assert sum(len(spans) for _, spans in want) >= 4
    assert secrets.find_secrets(nothing).count() == 0


def test_secrets_tell_copied_from_live(spark):
    # Made-up tokens: one stands at two owners, the other at one.
    both, own = "ghp_" + "x1" * 12, "ghp_" + "y2" * 12
    rows = [(1, "a", f"é {both}"), (2, "b", f"{both} {own}"), (3, "b", None)]
    got = {r.doc_id: r.found for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [(x.start, x.end, x.n_owners, x.n_documents) for x in got[1]] == [(2, 30, 2, 2)]
    assert [x.n_owners for x in got[2]] == [2, 1] and got[3] == []


def test_texts_with_very_many_secrets(spark):
    # Made-up credentials, every second one too short to count.
    one = "é token=abcdef token=abc "
    docs = spark.createDataFrame([(1, "a", one * 40_000)], "doc_id long, source string, text string")
    found = secrets.find_secrets(docs).selectExpr("size(found) AS n", "found[39999] AS last", "found[1].start AS second").first()
    assert found.n == 40_000 and found.second == len(one) + 2
    assert (found.last.start, found.last.end) == (39_999 * len(one) + 2, 39_999 * len(one) + 14)
