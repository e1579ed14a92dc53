"""Operators that compare documents or pages with each other, against brute force."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pricewatch.llm import contamination, html, mixing, passages, simhash, warc
from pricewatch.llm.common import checked_broadcast, row_ids
from pricewatch.llm.components import components
from tests.llm.conftest import prose


def test_masks_cover_every_pair_within_the_radius():
    for turn in (0, 1, 5):
        tables = simhash.masks(3, turn)
        assert len(tables) == 15
        for bits in itertools.combinations(range(64), 3):
            assert any(not any(m >> b & 1 for b in bits) for m in tables)


def test_forest_connects_what_is_near(monkeypatch):
    rnd = np.random.default_rng(5)
    base = rnd.integers(0, 1 << 63, 12, "uint64")
    values = np.unique(np.r_[base, *(base ^ np.uint64((1 << int(a)) | (1 << int(b))) for a, b in rnd.integers(0, 64, (30, 2)))])

    def groups(links):
        group = {int(v): {int(v)} for v in values}
        for a, b in links:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    want = groups((int(a), int(b)) for a, b in itertools.combinations(values, 2) if (int(a) ^ int(b)).bit_count() <= 3)
    assert groups(simhash.forest(values, 3)) == want
    monkeypatch.setattr(simhash, "DIRECT", 8)
    assert groups(simhash.forest(values, 3)) == want


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40) if i % 10 != 9] + [(100, 5), (100, 25), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got[39] == 30 and got[100] == got[29] == got[9] == 0 and got[15] == 10 and len(got) == 41


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(corpus, nothing):
    rows = simhash.groups(corpus).collect()
    assert Counter((r.doc_id, r.f % (1 << 64)) for r in rows) == Counter((r.doc_id, plain_fingerprint(r.text)) for r in corpus.collect())
    for a, b in itertools.combinations(rows, 2):
        if ((a.f ^ b.f) % (1 << 64)).bit_count() <= 3:
            assert a.root == b.root and a.component_id == b.component_id
    assert all(r.component_id is None or r.doc_id is None or r.component_id <= r.doc_id for r in rows)
    kept = simhash.one_of_each_group(corpus)
    assert kept.schema == corpus.schema and kept.count() == len({r.root for r in rows}) < len(rows)
    assert simhash.one_of_each_group(nothing).count() == 0


def plain_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), len(d) - len(kept), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("chunk", [1 << 20, 700])
def test_repeated_passages(spark, corpus, monkeypatch, chunk):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    passages._powers.cache_clear()
    docs = corpus.where("text IS NULL OR length(text) < 20000")
    if chunk == 700:  # the tasks run elsewhere with the usual size, so only the runs themselves are compared
        data = prose(1, 900).encode()
        starts = np.concatenate([p[0] for p in passages.runs(data)])
        counts = np.concatenate([p[1] for p in passages.runs(data)])
        assert counts.sum() == len(data) - 199 and (np.diff(starts) == counts[:-1]).all()
    else:
        got = Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passages.without_repeats(docs).collect())
        assert got == plain_repeats([r.text for r in docs.collect()])
    passages._powers.cache_clear()


def test_repeats_in_one_text_and_none_at_all(spark, nothing):
    rows = [(1, "x" * 450), (2, prose(3, 80)), (3, "y" * 199), (4, "y" * 199)]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (450, 1), 2: (0, 0), 3: (0, 0), 4: (0, 0)}
    assert passages.without_repeats(nothing).count() == 0


def test_contamination(spark, corpus, nothing):
    texts = {r.doc_id: r.text for r in corpus.collect()}
    items = [(1, texts[8][:400].upper()), (2, " ".join(texts[9].split()[5:20])), (3, "zwei WöRTER"), (4, None), (5, ""), (2, "one"), (None, texts[12][:200])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    want = Counter()
    for r in corpus.collect():
        w, hit, found = words(r.text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i:i + n])):
                    found |= items_here
                    hit |= set(range(i, i + n))
        want[r.doc_id, len(w), len(hit), ",".join(sorted(str(x) for x in found if x is not None))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.judge(corpus, benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(sorted(r["items"]))) for r in got.collect()) == want
    kept = contamination.without_contaminated(corpus, benchmark)
    assert kept.schema == corpus.schema and 0 < kept.count() < corpus.count()
    assert contamination.without_contaminated(corpus, benchmark.limit(0)).count() == corpus.count()
    assert contamination.without_contaminated(nothing, benchmark).count() == 0


def test_contaminated_texts_go_whatever_their_ids(spark):
    item = prose(500, 30)
    rows = [(1, item), (1, prose(501, 30)), (None, item), (None, prose(502, 30)), (2, None)]
    docs, benchmark = (spark.createDataFrame(r, f"{c} long, text string") for r, c in ((rows, "doc_id"), ([(1, item)], "item_id")))
    kept = contamination.without_contaminated(docs, benchmark).collect()
    assert Counter(map(tuple, kept)) == Counter(r for r in rows if r[1] != item)


def test_files_are_cut_alike_on_every_scan(spark):
    row_ids(spark)
    fixed = spark.conf.get("spark.sql.leafNodeDefaultParallelism")
    assert int(fixed) == spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    row_ids(spark)
    assert spark.conf.get("spark.sql.leafNodeDefaultParallelism") == "3"
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", fixed)


def test_only_tables_of_a_checked_size_are_broadcast(spark):
    rows = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    sent = lambda df: "Hint" in df._jdf.queryExecution().logical().toString()
    assert sent(checked_broadcast(rows)) and not sent(checked_broadcast(rows, most_bytes=50_000))
    assert checked_broadcast(rows.limit(0)).count() == 0


def plain_targets(sizes):
    left, total, target = dict(enumerate(sizes)), float(sum(sizes)), [0.0] * len(sizes)
    weight = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    while left:
        rate = total / sum(weight[i] for i in left)
        full = [i for i in left if 3 * sizes[i] <= weight[i] * rate]
        for i in full or left:
            target[i] = 3.0 * sizes[i] if full else weight[i] * rate
        if not full:
            break
        total -= sum(target[i] for i in full)
        left = {i: s for i, s in left.items() if i not in full}
    return target


def test_mix_meets_its_targets(spark, nothing):
    sizes = {"a": 40, "b": 3000, "c": 900, "d": 25, "é": 5000, None: 700}
    rows = [(1000 * k + i, s, "w " * (n // 10)) for k, (s, n) in enumerate(sizes.items()) for i in range(10)]
    docs = spark.createDataFrame([*rows, (90_001, "a", None), (90_002, "b", " ")], "doc_id long, source string, text string")
    mix = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    target = dict(zip(sizes, plain_targets([10 * (n // 10) for n in sizes.values()])))
    for source in sizes:
        mine = [r for r in mix if r.source == source]
        assert mine[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in mine) == round(target[source])
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
    passes = mixing.mixed_documents(docs)
    assert passes.agg(F.sum("words_taken")).first()[0] == sum(r.taken for r in mix)
    assert mixing.mix(nothing).count() == 0 and mixing.mixed_documents(nothing).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_mix_of_rows_that_share_an_id(spark, scratch, doc_id):
    rows = [(doc_id, "a", "w " * (1 + i % 50 if i % 2 else 20)) for i in range(400)] + [(9, "b", "w " * 30_000), (8, "c", "w " * 9_000)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    mix = mixing.mix(docs).collect()
    assert len(mix) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in mix)
    for target in {r.target for r in mix}:
        assert sum(r.taken for r in mix if r.target == target) == round(target)
    assert mixing.mixed_documents(docs).agg(F.sum("words_taken")).first()[0] == sum(r.taken for r in mix)


def test_main_text(spark):
    body = "<article><h1>T &amp; U</h1><p>One\n <b>two</b><br>three<div class=ad>buy</div></article>"
    site = "<!DOCTYPE html><title>t</title><style>p{}</style><script>x='<p>'</script><nav>menu</nav><div>Our shop</div>@<!-- c --><footer>f</footer>"
    rows = [
        (1, "http://h.example/a/1", site.replace("@", body)), (2, "http://h.example/a/2", site.replace("@", "<div>Only here</div>")),
        (3, "http://h.example/a/3", site.replace("@", "<div>And here</div>")), (4, None, None), (5, "http://k.example/", "<p>alone"), (5, "http://k.example/", "<p>alone"),
    ]
    got = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter((r.page_id, r.text) for r in got) == Counter(
        {(1, "T & U\nOne two\nthree"): 1, (2, "Only here"): 1, (3, "And here"): 1, (4, ""): 1, (5, "alone"): 2})


def page_texts(spark, pages):
    """Texts by address of ``pages``, each a list of lines in plain elements."""
    rows = [(i, url, "".join(f"<div>{line}</div>" for line in lines)) for i, (url, lines) in enumerate(pages)]
    found = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.url: r.text.split("\n") for r in found}


def test_near_copies_keep_their_article(spark):
    story = [prose(50 + i, 12).replace("\n", " ") for i in range(5)]
    edited = [*story[:4], prose(60, 12).replace("\n", " ")]
    other = [prose(70 + i, 12).replace("\n", " ") for i in range(5)]
    pages = {"http://h.example/a": story, "http://h.example/a?page=2": edited, "http://h.example/b": other, "http://h.example/c": edited, "http://h.example/d": story}
    assert page_texts(spark, [(url, ["Our shop", *lines, "Call us"]) for url, lines in pages.items()]) == pages


def test_equal_pages_lose_the_same_lines(spark):
    story, other = ([prose(80 + i, 30).replace("\n", " ")] for i in range(2))
    pages = {f"http://h.example/{i}": other if i == 5 else story for i in range(9)}
    assert page_texts(spark, [(url, ["Our shop", *lines]) for url, lines in pages.items()]) == pages


def test_pages_find_the_same_neighbour_however_they_are_ranged():
    rnd = np.random.default_rng(4)
    for _ in range(200):
        pages = []
        for host in "abc":
            for i in range(rnd.integers(1, 7)):
                pages.append((host, len(pages), np.array([16, *((rnd.integers(1, 4) * 10 + np.arange(3)) << 16 | 50)])))
        whole = {key: other for _, key, _, other in html.references(pages, {}, {})}
        cuts = [0, *sorted(rnd.integers(0, len(pages) + 1, 4)), len(pages)]
        parts = [pages[a:b] for a, b in itertools.pairwise(cuts)]
        before, after = html.across_ranges([(i, *end) for i, part in enumerate(parts) for end in html.range_ends(part)])
        ranged = {key: other for i, part in enumerate(parts) for _, key, _, other in html.references(part, before.get(i, {}), after.get(i, {}))}
        assert ranged.keys() == whole.keys() and all(ranged[k] is whole[k] for k in whole)


def test_wrappers_of_an_article_drop_nothing():
    text = lambda page: [line for _, line in html.blocks(page)]
    assert text('<div class="layout has-sidebar"><nav>m</nav><article><h1>T</h1>body</article><div class="sidebar">x</div></div>') == ["T", "body"]
    assert text('<a>Skip</a><form id="aspnetForm"><nav>m</nav><div>the body of the page</div></form>') == ["Skip", "the body of the page"]
    assert text('<div class="article-header"><h1>T</h1></div><div>body</div><form>find</form>') == ["T", "body"]
    assert text('<main><h1>T</h1><div class="has-sidebar"><article>long body</article></div></main>') == ["T", "long body"]
    assert text('<article>long body<div id="comments"><article>me too</article></div></article><aside><article>more</article></aside>') == ["long body"]


def test_a_closed_drawing_hides_no_text():
    page = '<p>a<svg class="icon"/>b</p><p>c<svg><text>x</text></svg></p>d'
    assert [text for _, text in html.blocks(page)] == ["a", "b", "c", "d"]


def test_tags_without_an_end():
    assert [text for _, text in html.blocks('<div class="x" <p>a</p>b <i>c</i> 1 < 2')] == ["a", "b c 1 < 2"]
    for piece in ("<a ", "<a", "<div>", "</p><div>", '<a "', "<a '\""):
        times = []
        for n in (20_000, 80_000):
            begun = time.process_time()
            html.blocks(piece * n)
            times.append(time.process_time() - begun)
        assert times[1] < 10 * times[0] + 0.1, piece


def test_long_tables_are_aligned_in_little_memory():
    rnd = np.random.default_rng(3)
    a, b = (rnd.integers(0, 4, 4000).tolist() for _ in range(2))
    tracemalloc.start()
    found = html.shared_lines(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * len(a) * len(b) / 2
    x, y = np.array(a[:300]), np.array(b[:300])
    assert len({tuple(html._common(x, y, step)) for step in (1, 7, 64, 299, 300, 301)}) == 1
    rest = iter(b)
    assert all(a[i] in rest for i in sorted(found))


def test_shared_lines_are_a_longest_common_subsequence():
    rnd = np.random.default_rng(2)
    for _ in range(60):
        a, b = (rnd.integers(0, 5, rnd.integers(0, 12)).tolist() for _ in range(2))
        best = max((len(s) for n in range(len(a) + 1) for s in itertools.combinations(a, n)
                    if (it := iter(b)) is not None and all(x in it for x in s)), default=0)
        assert len(html.shared_lines(a, b)) == best


def test_archives_give_back_what_they_store(spark, scratch):
    # Made-up pages, one of which holds text that looks like an archive record.
    pages = ["<p>é", None, "", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "<p>é", "x" * 200_000, "<p>é"]
    rows = [(7 - i, f"http://h.example/{i} x\n" if i else None, p) for i, p in enumerate(pages)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    got = warc.captures(warc.read_archives(spark, f"{scratch}/a")).collect()
    assert len(got) == 7 and all(r.request and r.metadata for r in got)
    by_page = {int(r.metadata.payload.split()[1]): r.response for r in got}
    for page_id, _, page in rows:
        data, record = (page or "").encode(), by_page[page_id]
        assert record.payload_bytes == len(data)
        assert record.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = min(i for i, _, p in rows if (p or "") == (page or ""))
        assert record.type == ("response" if first == page_id else "revisit")
        assert record.payload == (page or "" if first == page_id else None)
        assert (record.refers_to is None) if first == page_id else record.refers_to.startswith(f"<urn:capture:{first}:")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_equal_pages_without_ids_have_one_payload(spark, scratch):
    rows = [(None, "u", "<p>a"), (2, "u", "<p>a"), (1, "u", "<p>a"), (None, "u", "b"), (None, "u", "b"), (3, None, "c"), (3, None, "c"), (4, "u", "x" * 400_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, scratch).collect())
    assert got == Counter({
        (1, 4, "response", None): 1, (2, 4, "revisit", 1): 1, (None, 4, "revisit", 1): 1, (None, 1, "response", None): 1,
        (None, 1, "revisit", None): 1, (3, 1, "response", None): 1, (3, 1, "revisit", 3): 1, (4, 400_000, "response", None): 1})


def test_pipeline(spark, corpus, labels, scratch):
    corpus.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(108, 60))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "pass", "words_taken"]
    assert 0 < mix.select("doc_id").distinct().count() < corpus.count()
