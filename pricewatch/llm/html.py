"""Main text of web pages by differencing pages with near addresses.

Each page is parsed into text blocks. Within a host the pages are put in order of
their path, and each page's blocks are aligned by longest common subsequence with those
of the nearest page before it that is not one of a run of near copies with it: blocks
that both have in the same order are the site's template and are deleted. Markup settles
two cases that differencing cannot: a menu, header, footer, sidebar, notice, advert, form,
script or comment section goes even if no other page repeats it, unless it is a wrapper
around the article, and the inside of an ``article`` or ``main`` element stays even if
another page repeats it.

A null or empty page gives an empty text. Pages without a readable address form one
host of their own. Equal pages of a host give equal texts. A host that has nothing but
near copies keeps its blocks, as there is no difference to learn from.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import per_text, row_ids, small_batches, table
from pricewatch.session import shared_dir

RAW = ("script", "style", "textarea", "noscript", "template", "iframe", "svg")
DROPPED = frozenset("nav header footer aside form button select dialog menu head title object canvas".split()) | {*RAW}
KEPT = frozenset(("article", "main"))
#: Elements that do not break a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what is not the article.
ASIDE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|disqus|replies|related|"
    r"share|sharing|social|widget|toolbar|contentinfo|complementary|search)(?![a-z])",
    re.I,
)
#: A comment, a declaration or a tag. A tag without an end ends before the next ``<``, so no text is searched twice.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<))""", re.S
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
SPACE = re.compile(r"\s+")
#: The lowest bits of a line's number hold its length; no text is longer than this.
LENGTH = (1 << 31) - 1


def _kind(name: str, attributes: str) -> str:
    """What an element means for its text: an article, an aside, a form or class that may also wrap the page, or nothing."""
    if name in KEPT:
        return "article"
    if name in DROPPED:
        return "form" if name == "form" else "aside"
    if not attributes or name in ("html", "body"):
        return ""
    if HIDDEN.search(attributes):
        return "aside"
    return "class" if any(ASIDE.search("".join(m)) for m in NAMED.findall(attributes)) else ""


def _staying(around: list[int], kinds: list[str], sizes: list[int], headings: list[int]) -> list[bool]:
    """For each region of a page, given the region around it, whether its own text stays.

    The article with the most text is the page's own and stays whatever is around it;
    other articles, such as comments and teasers, go with the aside they are in. A form or
    class is a wrapper, and drops nothing, if it holds that article or its heading. So is
    a form with most of the page's text, and a class with most of it if nothing else stays.
    """
    wraps = [kind in ("form", "class") for kind in kinds]
    own = max((i for i, kind in enumerate(kinds) if kind == "article"), key=sizes.__getitem__, default=0)
    holds, titles = [False] * len(kinds), [False] * len(kinds)
    at = own
    while at:
        holds[at], at = True, around[at]
    outer = list(range(len(kinds)))
    for i, wrap in enumerate(wraps):
        outer[i] = outer[around[i]] if wrap else i
    titled = own and own in headings
    for at in headings:
        if not own or outer[at] == own or at < own and not titled:
            while wraps[at] and not titles[at]:
                titles[at], at = True, around[at]
    whole = sizes[:]
    for i in range(len(kinds) - 1, 0, -1):
        whole[around[i]] += whole[i]

    def stay(most: tuple[str, ...]) -> list[bool]:
        stays = [True]
        for i in range(1, len(kinds)):
            open_ = kinds[i] == "article" or wraps[i] and (holds[i] or titles[i] or kinds[i] in most and 2 * whole[i] > whole[0])
            stays.append(i == own or bool(open_) and stays[around[i]])
        return stays

    stays = stay(("form",))
    return stays if any(n for n, s in zip(sizes, stays) if s) else stay(("form", "class"))


def blocks(page: str | None) -> list[tuple[bool, str]]:
    """The page's text blocks outside dropped elements, each with whether an article element holds it.

    Line breaks end a block. Inside an article, its own header belongs to the text.
    """
    page = page or ""
    out: list[tuple[int, bool, str]] = []
    parts: list[str] = []
    open_: list[tuple[str, int, bool]] = []  # name, region and kept around it
    names: Counter[str] = Counter()  # how often each name is in open_
    around, kinds, sizes, headings = [0], ["page"], [0], []
    region, kept = 0, False
    at = 0

    def flush() -> None:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            out.append((region, kept, text))
            sizes[region] += len(text)

    while at < len(page):
        tag = MARKUP.search(page, at)
        parts.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            flush()
        if tag[1]:
            if names[name]:
                closed = ""
                while closed != name:
                    closed, outside, kept_outside = open_.pop()
                    names[closed] -= 1
                if region != outside:
                    flush()
                region, kept = outside, kept_outside
        elif name == "svg" and tag[3].endswith("/"):
            continue
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            kind = "" if name == "header" and kept else _kind(name, tag[3])
            open_.append((name, region, kept))
            names[name] += 1
            if kind:
                flush()
                around.append(region)
                kinds.append(kind)
                sizes.append(0)
                region, kept = len(kinds) - 1, kept or kind == "article"
            if name == "h1":
                headings.append(region)
    flush()
    stays = _staying(around, kinds, sizes, headings)
    return [(kept, text) for region, kept, text in out if stays[region]]


def _lengths(a: np.ndarray, b: np.ndarray, row: np.ndarray) -> Iterator[np.ndarray]:
    """For each start of ``a``, the longest common subsequence's length with every start of ``b``.

    ``row`` has these lengths for what comes before ``a``.
    """
    yield row
    for x in a:
        step = np.maximum(row[1:], np.where(b == x, row[:-1] + 1, 0))
        row = np.r_[row[:1], np.maximum.accumulate(step)]
        yield row


def _common(a: np.ndarray, b: np.ndarray, step: int = 0) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, last one first.

    They are read off the table of lengths from its end. Only every ``step``-th row is
    kept, and the rows between are computed again when they are reached, so memory grows
    with the root of the table's size times a row, and the result is that of the full table.
    """
    step = step or max(64, isqrt(len(a)))
    row = np.zeros(len(b) + 1, "int32")
    kept = [row]
    if len(a) > step:
        kept = [row for i, row in enumerate(_lengths(a, b, row)) if i % step == 0 and i < len(a)]
    found = []
    i, j = len(a), len(b)
    for part in range(len(kept) - 1, -1, -1):
        start = part * step
        rows = list(_lengths(a[start:i], b, kept[part]))
        while i > start and j:
            if rows[i - start][j] == rows[i - start][j - 1]:
                j -= 1
            elif rows[i - start][j] == rows[i - start - 1][j]:
                i -= 1
            else:
                i, j = i - 1, j - 1
                found.append(i)
        if not j:
            break
    return found


def shared_lines(mine: list, other: list) -> set[int]:
    """Places in ``mine`` of its longest common subsequence with ``other``."""
    head = 0
    while head < min(len(mine), len(other)) and mine[head] == other[head]:
        head += 1
    tail = 0
    while tail < min(len(mine), len(other)) - head and mine[-1 - tail] == other[-1 - tail]:
        tail += 1
    common = set(mine[head:len(mine) - tail]) & set(other[head:len(other) - tail])
    a = [i for i in range(head, len(mine) - tail) if mine[i] in common]
    b = [x for x in other[head:len(other) - tail] if x in common]
    between = _common(np.array([mine[i] for i in a]), np.array(b))
    return {*range(head), *range(len(mine) - tail, len(mine)), *(a[i] for i in between)}


def near_copy(mine: np.ndarray, other: np.ndarray) -> bool:
    """Whether the page with more text has over half of it in lines that the other has too."""
    mine, other = sorted((np.abs(mine), np.abs(other)), key=lambda x: int((x & LENGTH).sum()))[::-1]
    size = mine & LENGTH
    return bool(2 * size[np.isin(mine, other)].sum() > size.sum())


def template_lines(mine: np.ndarray, other: np.ndarray | None) -> list[int]:
    """The places of lines that a page shares with another that is no near copy, and that no article holds."""
    if other is None or not (mine > 0).any() or near_copy(mine, other):
        return []
    return [i for i in sorted(shared_lines(np.abs(mine).tolist(), np.abs(other).tolist())) if mine[i] > 0]


def references(pages: Iterable[tuple], before: dict, after: dict) -> Iterator[tuple]:
    """``(host, key, lines, other)`` for ``pages(host, key, lines)`` in path order.

    ``other`` is the page before the run of near copies that a page is in, or the one
    after the run if the host begins with it. ``before`` has the last page of a host in
    earlier ranges and that page's ``other``; ``after`` has what ends a run in later ones.
    """
    host = last = far = None
    waiting: list[tuple] = []
    for now, key, lines in pages:
        if now != host:
            yield from ((*page, after.get(host)) for page in waiting)
            waiting = []
            host, (last, far) = now, before.get(now, (None, None))
        if last is not None and not near_copy(lines, last):
            far = last
            yield from ((*page, lines) for page in waiting)
            waiting = []
        last = lines
        if far is None:
            waiting.append((host, key, lines))
        else:
            yield host, key, lines, far
    yield from ((*page, after.get(host)) for page in waiting)


def range_ends(pages: Iterable[tuple]) -> list[tuple]:
    """``(host, first, last, closes, opens)`` for the first and the last host of a range.

    ``opens`` is the first page that is no near copy of the one before it, and ``closes``
    the last page that has such a page after it.
    """
    ends: list[list] = []
    for host, _, lines in pages:
        if not ends or ends[-1][0] != host:
            ends[1:] = []
            ends.append([host, lines, lines, None, None])
            continue
        end = ends[-1]
        if not near_copy(lines, end[2]):
            end[3] = end[2]
            end[4] = lines if end[4] is None else end[4]
        end[2] = lines
    return [tuple(end) for end in ends]


def across_ranges(ends: list[tuple]) -> tuple[dict, dict]:
    """For each range, ``before`` and ``after`` of :func:`references`, from ``(part, *range_ends)`` in order."""
    before: dict = {}
    after: dict = {}
    host = last = far = None
    for part, now, first, final, closes, _ in ends:
        if now != host:
            host, last, far = now, None, None
        if last is not None:
            before.setdefault(part, {})[host] = last, far
            far = far if near_copy(first, last) else last
        last, far = final, far if closes is None else closes
    host = following = other = None
    for part, now, first, final, _, opens in reversed(ends):
        if now != host:
            host, following, other = now, None, None
        if following is not None:
            other = other if near_copy(following, final) else following
        if other is not None:
            after.setdefault(part, {})[host] = other
        following, other = first, other if opens is None else opens
    return before, after


def templates(pages: DataFrame) -> DataFrame:
    """``(_host, _same, away)``: the places of template lines in ``pages(_host, _path, _row, _same, lines)``.

    The rows are ranged over tasks by host and path, so a large host is spread out. What
    a range needs of the others is a few pages at its ends, and there are as many ranges
    as tasks.
    """
    order = ["_host", "_path", "_row"]
    ranged = pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    ranged = ranged.select("_part", "_host", "_same", "lines").checkpoint()

    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for host, same, lines in zip(batch["_host"], batch["_same"], batch["lines"]):
                yield host, same, np.frombuffer(lines, "int64")

    def part_of(batches: Iterator[pd.DataFrame]) -> tuple[int, Iterable[pd.DataFrame]]:
        first = next(batches, None)
        return (-1, ()) if first is None else (int(first["_part"].iloc[0]), itertools.chain([first], batches))

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, batches = part_of(batches)
        packed = [(part, i, end[0], *(x if x is None else x.tobytes() for x in end[1:])) for i, end in enumerate(range_ends(rows(batches)))]
        yield pd.DataFrame(packed, columns=["part", "place", "host", "first", "last", "closes", "opens"])

    kind = "part int, place int, host string, first binary, last binary, closes binary, opens binary"
    found = sorted(ranged.mapInPandas(ends, kind).collect(), key=lambda r: (r.part, r.place))
    unpacked = [(r.part, r.host, *(None if x is None else np.frombuffer(x, "int64") for x in r[3:])) for r in found]
    across = pages.sparkSession.sparkContext.broadcast(across_ranges(unpacked))

    def away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, batches = part_of(batches)
        before, after = (side.get(part, {}) for side in across.value)
        cuts = ((host, same, template_lines(mine, other)) for host, same, mine, other in references(rows(batches), before, after))
        cuts = (cut for cut in cuts if cut[2])
        while some := list(itertools.islice(cuts, 1000)):
            yield pd.DataFrame(some, columns=["_host", "_same", "away"])

    return ranged.mapInPandas(away, "_host string, _same long, away array<int>")


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Blocks travel as numbers, negative inside an article, so that aligning neighbours
    moves eight bytes a block. The texts are cut where the pages are read. Equal pages
    of a host are compared with others once and lose the same lines.
    """
    spark = pages.sparkSession
    small_batches(spark)
    shared_dir(spark)

    def numbers(texts) -> list[bytes]:
        import xxhash

        def number(kept: bool, text: str) -> int:
            return (-1 if kept else 1) * (xxhash.xxh32_intdigest(text) << 31 | len(text))

        return [np.array([number(*b) for b in blocks(t)], "int64").tobytes() for t in texts]

    rows = pages.select("page_id", "url", "html", row_ids(spark).alias("_row"))
    address = F.coalesce(F.col("url"), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    lines = rows.select("_row", host.alias("_host"), path.alias("_path"), per_text(numbers, "binary", "html").alias("lines"))
    lines = lines.withColumn("_same", F.xxhash64("lines")).checkpoint().where("length(lines) > 0")

    @F.pandas_udf("string")
    def cut(html: pd.Series, away: pd.Series) -> pd.Series:
        gone = [set() if a is None else set(a) for a in away]
        return pd.Series(["\n".join(t for i, (_, t) in enumerate(blocks(h)) if i not in g) for h, g in zip(html, gone)])

    one = lines.groupBy("_host", "_same").agg(F.min(F.struct("_path", "_row", "lines")).alias("page"))
    template = lines.select("_row", "_host", "_same").join(templates(one.select("_host", "_same", "page.*")), ["_host", "_same"])
    return rows.join(template.select("_row", "away"), "_row", "left").select("page_id", "url", cut("html", "away").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    text = main_text(table(spark, root, "pages", "page_id", "url", "html"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
