"""A small made-up corpus with every odd case: nulls, empty, blank and very long texts, copies and clashing columns."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi tu re na so vi pe du".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, score string, doc string, _row long"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    made = ("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(words))
    return "".join(w + (".\n" if rnd.random() < 0.08 else " ") for w in made).strip()


def corpus_rows() -> list[tuple]:
    """Invented texts; the credentials and addresses in them are made up for the tests."""
    shared = prose(1, 70)
    texts = [prose(100 + i, 20 + 9 * i) for i in range(40)]
    texts += [None, "", " \n\t ", "one", "Zwei wörter", prose(7, 30_000), "a" * 100_000, texts[3], texts[3]]
    texts += [f"{prose(200 + i, 30)} {shared} {prose(300 + i, 25)}" for i in range(6)]
    texts += [texts[5].replace("ka", "KA"), texts[6] + " extra", "ñandú " * 400]
    texts += [
        f'{prose(400, 12)} password = "hunter2hunter2" AKIA{"Q" * 16} {"0f" * 20} {prose(401, 9)}',
        f"{prose(402, 9)} token: {'ab1' * 9} mail jo.doe+x@mail.example.com, ip 10.20.30.40 or 999.1.1.1.",
        f"{prose(403, 9)} card 4111 1111 1111 1111, +1 (212) 555-0100; 4111111111111112 a@b @ x@y.z@q.r {'1' * 5000}",
    ]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None if t is None else len(t), i, "x", "y", 7) for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[9], None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def corpus(spark):
    df = spark.createDataFrame(corpus_rows(), SCHEMA).repartition(3)
    return df.checkpoint()


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)


@pytest.fixture(scope="session")
def labels(spark):
    """Every third text is marked as poor and every fourth as toxic; some labels are missing or repeated."""
    rows = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(60)]
    return spark.createDataFrame([*rows, rows[0], (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
