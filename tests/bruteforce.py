"""Plain-Python versions of the jobs, written row by row for small inputs.

They follow the documented semantics directly (walk the page DOM, scan a
sorted list, loop over requests) and serve as independent expectations.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "input", "hr", "area", "base", "col", "embed", "source", "track", "wbr"}
DOMAIN = "shop.example"
INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


class _Node:
    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = dict(attrs)
        self.children = []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [])
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _find(node, pred):
    if isinstance(node, str):
        return None
    if pred(node):
        return node
    for child in node.children:
        hit = _find(child, pred)
        if hit is not None:
            return hit
    return None


def _text(node):
    return node if isinstance(node, str) else "".join(_text(c) for c in node.children)


def _elements(node):
    return [c for c in node.children if not isinstance(c, str)]


def _digits(text):
    if re.fullmatch(r"[0-9]+", text) and int(text) <= LONG_MAX:
        return int(text)
    return None


def parse_page(html):
    """``(reject_reason, vendor_code, goods_name, price)`` for one page."""
    if html is None or html == "":
        return ("no_page", None, None, None)
    tree = _Tree()
    tree.feed(html)
    offers = _find(tree.root, lambda n: n.tag == "div" and n.attrs.get("itemprop") == "offers")
    price = None
    if offers is not None and _elements(offers):
        first = _elements(offers)[0]
        if first.children and isinstance(first.children[0], str):
            price = _digits(first.children[0].strip().replace(" ", ""))
    if price is None:
        return ("bad_price", None, None, None)
    node = _find(tree.root, lambda n: n.tag == "div" and n.attrs.get("value") == "Description_0")
    for _ in range(4):
        if node is None:
            break
        kids = _elements(node)
        node = kids[0] if kids and kids[0].tag == "div" else None
    if node is None or not _elements(node):
        return ("bad_name", None, None, None)
    name = _text(_elements(node)[0]).strip()
    if name == "":
        return ("bad_name", None, None, None)
    if len(_elements(node)) < 2:
        return ("bad_code", None, None, None)
    code = _digits(_text(_elements(node)[1]).strip())
    if code is None:
        return ("bad_code", None, None, None)
    return (None, code, name.replace("'", "`"), price)


def observation_time(fetched_at):
    from datetime import timedelta

    return (fetched_at + timedelta(hours=3)).strftime("%Y-%m-%d %H:%M:%S")


def pick_page(rows):
    """The page kept for one fetch: a missing page if any, else the lowest text."""
    htmls = [r.html for r in rows]
    return None if any(h is None for h in htmls) else min(htmls)


def refresh(products, pages):
    """``(observations, rejects)`` of tracked links, one per fetch."""
    tracked = {p.link for p in products}
    fetches = defaultdict(list)
    for page in pages:
        if page.link in tracked:
            fetches[(page.link, page.fetched_at)].append(page)
    observations, rejects = Counter(), Counter()
    for (link, at), rows in fetches.items():
        reason, code, _, price = parse_page(pick_page(rows))
        if reason is None:
            observations[(link, at, code, price, observation_time(at))] += 1
        else:
            rejects[(link, at, reason)] += 1
    landed = {p.link for p in pages}
    for link in tracked - landed:
        rejects[(link, None, "no_page")] += 1
    return observations, rejects


def link_of(text, domain=DOMAIN):
    if text is None or domain not in text:
        return None, "wrong_domain"
    match = re.search(r"https?://\S+", text)
    if not match:
        return None, "no_url"
    url = match.group(0)
    host = re.match(r"^[A-Za-z]+://([^/?#:]*)", url).group(1).lower()
    if host == domain or host.endswith("." + domain):
        return url, "ok"
    return None, "wrong_domain"


def threshold_of(text):
    if text is None:
        return None, "no_reply"
    bare = text.replace("%", "")
    if bare == "-":
        return None, "ok"
    if re.fullmatch(r"[0-9]+", bare, re.ASCII) and int(bare) <= INT_MAX:
        return int(bare), "ok"
    return None, "bad_discount"


def register(requests, pages, products, subscriptions, domain=DOMAIN):
    """``(outcomes by request_id, new products, new subscriptions)``."""
    by_link = defaultdict(list)
    for page in pages:
        by_link[page.link].append(page)
    outcomes, product_cands, sub_cands = {}, set(), set()
    for r in requests:
        link, link_status = link_of(r.link_text, domain)
        percent, percent_status = threshold_of(r.discount_text)
        code = name = None
        if link_status != "ok":
            status = link_status
        else:
            later = [p for p in by_link.get(link, []) if p.fetched_at >= r.received_at]
            if not later:
                status = "no_page"
            else:
                first = min(p.fetched_at for p in later)
                reason, code, name, _ = parse_page(pick_page([p for p in later if p.fetched_at == first]))
                if reason is not None:
                    status = reason
                else:
                    status = percent_status
                    product_cands.add((link, code, name))
        if status == "ok":
            sub_cands.add((r.user_id, code, percent))
        outcomes[r.request_id] = (r.request_id, status, link, code, name, percent)
    stored_products = {(p.link, p.vendor_code, p.goods_name) for p in products}
    stored_subs = {(s.user_id, s.vendor_code, s.discount_percent) for s in subscriptions}
    return outcomes, product_cands - stored_products, sub_cands - stored_subs


def price_steps(history):
    """Every row with the previous row's price, per product in (datetime, price) order."""
    out = Counter()
    by_code = defaultdict(list)
    for vendor_code, price, datetime in history:
        by_code[vendor_code].append((datetime, price))
    for vendor_code, rows in by_code.items():
        prev = None
        for datetime, price in sorted(rows):
            out[(vendor_code, datetime, price, prev)] += 1
            prev = price
    return out


def latest_steps(history):
    points = defaultdict(dict)
    for vendor_code, price, datetime in history:
        known = points[vendor_code].get(datetime)
        points[vendor_code][datetime] = price if known is None else max(known, price)
    out = {}
    for vendor_code, series in points.items():
        times = sorted(series, reverse=True)
        prev_time = times[1] if len(times) > 1 else None
        out[vendor_code] = (times[0], series[times[0]], prev_time, series.get(prev_time))
    return out


def drop_alerts(history, subscriptions, products):
    steps = latest_steps(history)
    out = set()
    for s in subscriptions:
        step = steps.get(s.vendor_code)
        if step is None or s.discount_percent is None:
            continue
        _, price, _, prev = step
        if prev is None or not (0 < price < prev):
            continue
        if (prev - price) * 100 >= s.discount_percent * prev:
            for p in products:
                if p.vendor_code == s.vendor_code:
                    out.add((s.user_id, p.goods_name, p.link))
    return out


def coded_alerts(history, subscriptions, products):
    steps = price_steps(history)
    newest = {}
    for vendor_code, _, datetime in history:
        newest[vendor_code] = max(newest.get(vendor_code, datetime), datetime)
    out = set()
    for (vendor_code, datetime, price, prev) in steps:
        if datetime != newest[vendor_code] or prev is None or price == 0:
            continue
        change = (prev / price - 1) * 100
        for s in subscriptions:
            if s.vendor_code == vendor_code and s.discount_percent is not None and change <= -s.discount_percent:
                for p in products:
                    if p.vendor_code == vendor_code:
                        out.add((s.user_id, p.goods_name, p.link))
    return out
