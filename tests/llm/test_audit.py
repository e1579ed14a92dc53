"""The filter audit against SQL over the same rows, and its tries against plain sets."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from pricewatch.llm import audit
from tests.llm.conftest import prose


def as_sql_says(spark, docs, labels, folder, trie_bytes=audit.TRIE_BYTES):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    db = duckdb.connect()
    for name in ("documents", "labels"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    want = db.sql(audit.FILTER_INTERACTIONS_SQL)
    got = audit.interactions(audit.filter_masks(spark.read.parquet(f"{folder}/documents.parquet"), trie_bytes), labels)
    assert got.columns == want.columns
    rows = Counter(map(tuple, got.collect()))
    assert rows == Counter(want.fetchall())
    return rows


def test_audit_equals_sql(spark, corpus, nothing, labels, scratch):
    rows = as_sql_says(spark, corpus, labels, f"{scratch}/all")
    assert len(rows) == 5 * 600 and sum(r[4] for r in rows) > 0
    assert Counter(map(tuple, audit.filter_interactions(spark, f"{scratch}/all").collect())) == rows
    assert not as_sql_says(spark, nothing, labels, f"{scratch}/none")


@pytest.mark.parametrize("held", [1, 64_000_000])
def test_copies_and_near_copies_over_many_tries(spark, scratch, held):
    """Half the rows are one text, others differ from it only at the end; ids repeat and are missing."""
    rnd = random.Random(8)
    story = prose(9, 300)
    texts = [story] * 60 + [story + f" {i % 25} $" for i in range(50)] + ["", None, "x"] * 4
    rows = [(rnd.choice([None, *range(100)]), t, rnd.choice(["a", "b", None])) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(50)], "doc_id long, quality int, toxic int")
    as_sql_says(spark, docs, labels, scratch, held)


def test_tries_find_equal_texts():
    rnd = random.Random(5)
    texts = ["".join(rnd.choices("ab", k=rnd.randint(0, 7))).encode() for _ in range(500)]
    root = audit.Node()
    ends = [audit.insert(root, text, i) for i, text in enumerate(texts)]
    assert [node.least for node in ends] == [texts.index(text) for text in texts]


def test_borders_are_short_and_in_order(spark):
    rows = [("same beginning " * 40 + prose(i, 50),) for i in range(400)]
    cuts = audit.borders(spark.createDataFrame(rows, "text string"), 10)
    assert 5 < len(cuts) <= 60 and cuts == sorted(cuts) and all(600 < len(c) < 620 for c in cuts)
