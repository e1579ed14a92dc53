"""Page extraction and refresh against a DOM-walking parser, plus hand-made pages."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from pricewatch import schemas
from pricewatch.operators import pages as PG
from pricewatch.plans import reports as R
from pricewatch.sources.tables import read_table
from tests import bruteforce as BF

T0 = dt.datetime(2024, 7, 30, 1, 0, 0, 123456)


def page(price: str, name: str, code: str) -> str:
    return (
        '<html><body><div itemprop="offers"><div>' + price + " <span>RUB</span></div></div>"
        '<div value="Description_0"><div><div><div><div><div>' + name + "</div> <div>" + code
        + "</div></div></div></div></div></div></body></html>"
    )


# Made-up pages for the test, one per template variation.
EDGE_PAGES = [
    ("ok", page(" 1 990 ", " Acme Crème ", " 19000000001 "), (None, 19000000001, "Acme Crème", 1990)),
    ("nbsp-digits", page(" 1 990 ", "X", "1"), ("bad_price", None, None, None)),
    ("rouble-sign", page(" 990 ₽ ", "X", "1"), ("bad_price", None, None, None)),
    ("sold-out", page(" нет в наличии ", "X", "1"), ("bad_price", None, None, None)),
    ("entities", page("5", " Ardenne &amp; Fils l&#39;eau &lt;3 &#x41; ", "7"), (None, 7, "Ardenne & Fils l`eau <3 A", 5)),
    ("nested-tag", page("5", " <b>NEW</b> Velora ", "8"), (None, 8, "NEW Velora", 5)),
    ("blank-name", page("5", "   ", "8"), ("bad_name", None, None, None)),
    ("article-text", page("5", "Name", " арт. 8 "), ("bad_code", None, None, None)),
    ("code-overflow", page("5", "Name", "99999999999999999999"), ("bad_code", None, None, None)),
    ("apostrophe", page("5", "L'Or", "0"), (None, 0, "L`Or", 5)),
    ("void-element", page("5", "Name", "8").replace("<div>5 ", "<meta content=x> 5"), ("bad_price", None, None, None)),
    ("comment-before-price", page("5", "Name", "8").replace("<div>5", "<!-- <b>7</b> --><div>5"), (None, 8, "Name", 5)),
    ("upper-case", page("5", "Name", "8").replace("div", "DIV"), (None, 8, "Name", 5)),
    ("sign-in-attribute", page("5", "Name", "8").replace("<div>5", "<div title='a > b'>5"), (None, 8, "Name", 5)),
    ("value-in-other-attribute", "<div title='itemprop=\"offers\"'><b>9</b></div>" + page("5", "Name", "8"), (None, 8, "Name", 5)),
    ("named-references", page("5", "&laquo;Caf&eacute;&raquo; &mdash; &NotEqualTilde; &unknown;", "8"), (None, 8, "«Café» — ≂̸ &unknown;", 5)),
    ("long-references", page("5", "&#000000000065;&#x0000000042;", "8"), (None, 8, "AB", 5)),
    ("offer-in-comment", '<!-- <div itemprop="offers"><div>1</div></div> -->' + page("990", "Name", "8"), (None, 8, "Name", 990)),
    ("offer-in-script", "<script>x = '<div itemprop=\"offers\"><div>1</div></div>'</script>" + page("990", "Name", "8"), (None, 8, "Name", 990)),
    ("comment-in-price", page("<!-- was 7 -->5<!-- 6 -->0", "Name", "8"), (None, 8, "Name", 5)),
    ("nested-div-in-name", page("5", "<div>New</div> <div class=x>Na<div>me</div></div>", "8"), (None, 8, "New Name", 5)),
    ("nested-spans", page("5", "A", "8").replace("<div>A</div> <div>8</div>", "<SPAN>A <span>B</span></span> <span><span> 8</span></SPAN>"), (None, 8, "A B", 5)),
    ("other-tag-alike", page("5", "A", "8").replace("<div>A</div>", "<b>A<br><bdi>B</bdi></b>"), (None, 8, "AB", 5)),
    ("commented-end-tag", page("5", "A<!-- </div> -->B", "8"), (None, 8, "AB", 5)),
    ("one-element", page("5", "<div>A</div>", "8").replace(" <div>8</div>", ""), ("bad_code", None, None, None)),
    ("not-found", "<html><body><h1>404</h1></body></html>", ("bad_price", None, None, None)),
    ("empty", "", ("no_page", None, None, None)),
    ("missing", None, ("no_page", None, None, None)),
]


def test_edge_pages(spark):
    rows = [(f"https://shop.example/{name}", html, T0) for name, html, _ in EDGE_PAGES]
    got = {r.link.rsplit("/", 1)[1]: r for r in PG.extract_products(spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)).collect()}
    for name, html, want in EDGE_PAGES:
        r = got[name]
        assert (r.reject_reason, r.vendor_code, r.goods_name, r.price) == want, name
        assert r.datetime == "2024-07-30 04:00:00"
        assert BF.parse_page(html) == want, name


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extraction_matches_dom_parser(spark, request, folder):
    root = request.getfixturevalue(folder)
    pages = read_table(spark, root, "page_snapshots")
    want = Counter()
    for p in pages.collect():
        want[(p.link, p.fetched_at) + BF.parse_page(p.html)] += 1
    got = Counter(
        (r.link, r.fetched_at, r.reject_reason, r.vendor_code, r.goods_name, r.price)
        for r in PG.extract_products(pages).collect()
    )
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_matches_bruteforce(spark, request, folder):
    root = request.getfixturevalue(folder)
    products = read_table(spark, root, "products").collect()
    pages = read_table(spark, root, "page_snapshots").collect()
    observations, rejects = BF.refresh(products, pages)
    assert Counter(tuple(r) for r in R.refresh_history(spark, root).collect()) == observations
    assert Counter(tuple(r) for r in R.refresh_rejects(spark, root).collect()) == rejects


def test_differing_copies_of_a_fetch(spark):
    link = "https://shop.example/1-a"
    rows = [(link, page("9", "B", "1"), T0), (link, page("5", "A", "1"), T0), (link, page("5", "A", "1"), T0)]
    got = R.PG.refresh_history(
        spark.createDataFrame([(link, 1, "A")], schemas.PRODUCTS), spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)
    ).collect()
    assert [(r.price, r.vendor_code) for r in got] == [(5, 1)]
    rows.append((link, None, T0))
    rejected = R.PG.refresh_rejects(
        spark.createDataFrame([(link, 1, "A")], schemas.PRODUCTS), spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)
    ).collect()
    assert [(r.reject_reason, r.fetched_at) for r in rejected] == [("no_page", T0)]
    kept = R.PG.refresh_history(
        spark.createDataFrame([(link, 1, "A")], schemas.PRODUCTS), spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)
    ).collect()
    assert [r.price for r in kept] == [5]  # the missing copy does not hide the good one


def test_tracked_link_pages_keeps_links_without_pages(spark):
    products = spark.createDataFrame(
        [("https://shop.example/a", 1, "A"), ("https://shop.example/a", 1, "A2"), ("https://shop.example/b", 2, "B")],
        schemas.PRODUCTS,
    )
    pages = spark.createDataFrame(
        [("https://shop.example/a", "<p>", T0), ("https://shop.example/a", "<p>", T0),
         ("https://shop.example/c", "<p>", T0)],
        schemas.PAGE_SNAPSHOTS,
    )
    got = sorted(tuple(r) for r in PG.tracked_link_pages(products, pages).collect())
    assert got == [("https://shop.example/a", T0, "<p>"), ("https://shop.example/b", None, None)]


def test_tracked_link_pages_are_dealt_by_the_length_of_their_text(spark):
    """Texts of one repeated letter, made up for the test, pack to almost nothing."""
    products = spark.createDataFrame([(f"l{i}", i, "n") for i in range(20)], schemas.PRODUCTS)
    rows = [(f"l{i}", "x" * 1000, T0) for i in range(20)] * 2
    paired = PG.tracked_link_pages(products, spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS), per_task=4000)
    text = paired._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(link#\d+, 11\)", text) and "Sort" not in text
    assert sorted(tuple(r) for r in paired.collect()) == sorted((link, at, html) for link, html, at in set(rows))
