"""Watch requests: link and threshold parsing, page lookup, and registration.

A request is a row: the user's first reply (text holding a shop link) and
their threshold reply. Registration resolves each valid link to the page
fetched for it, adds unseen catalogue rows and subscriptions, and reports one
outcome per request. Existence checks are anti-joins over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions import text as TX
from pricewatch.operators import pages as PG

SHOP_DOMAIN = "shop.example"

OK = "ok"
WRONG_DOMAIN = "wrong_domain"
NO_URL = "no_url"
NO_REPLY = "no_reply"
BAD_DISCOUNT = "bad_discount"

# The threshold reply that opts out of alerts while still tracking the product.
OPT_OUT = "-"

# Minutes of one link's requests and fetches that one task puts in order.
SPAN_MINUTES = 10


def _link(domain: str) -> tuple[Column, Column]:
    """The shop link in ``link_text`` (NULL unless fine) and the status of finding it."""
    text = F.col("link_text")
    url = TX.first_url(text)
    status = (
        F.when(~text.contains(domain) | text.isNull(), F.lit(WRONG_DOMAIN))
        .when(url.isNull(), F.lit(NO_URL))
        .when(~TX.host_in_domain(TX.url_host(url), domain), F.lit(WRONG_DOMAIN))
        .otherwise(F.lit(OK))
    )
    return F.when(status == OK, url), status


def _threshold() -> tuple[Column, Column]:
    """The percentage in ``discount_text`` (NULL for an opt-out or a failure) and its status."""
    raw = F.col("discount_text")
    text = F.replace(raw, F.lit("%"), F.lit(""))
    value = F.when(TX.ascii_digits(text), text.try_cast("int"))
    status = (
        F.when(raw.isNull(), F.lit(NO_REPLY))
        .when((text == OPT_OUT) | value.isNotNull(), F.lit(OK))
        .otherwise(F.lit(BAD_DISCOUNT))
    )
    return value, status


def parse_watch_links(requests: DataFrame, domain: str = SHOP_DOMAIN) -> DataFrame:
    """Find and check the shop link in each request: ``(request_id, link, status)``."""
    link, status = _link(domain)
    return requests.select("request_id", link.alias("link"), status.alias("status"))


def parse_discount_thresholds(requests: DataFrame) -> DataFrame:
    """Turn each threshold reply into a percentage, an opt-out (NULL) or a rejection."""
    value, status = _threshold()
    return requests.select("request_id", value.alias("discount_percent"), status.alias("status"))


def parse_watch_requests(requests: DataFrame, domain: str = SHOP_DOMAIN) -> DataFrame:
    """Link and threshold together; the link's failure wins, then the threshold's."""
    (link, link_status), (value, discount_status) = _link(domain), _threshold()
    parsed = requests.select(
        "request_id", "user_id", "received_at", link.alias("link"), value.alias("discount_percent"),
        link_status.alias("link_status"), discount_status.alias("discount_status"),
    )
    status = F.when(F.col("link_status") != OK, F.col("link_status")).otherwise(F.col("discount_status"))
    return parsed.withColumn("status", status)


def _span(at: Column) -> Column:
    """The stretch of ``SPAN_MINUTES`` that a time falls in, as a number that grows with time."""
    return F.floor(F.unix_seconds(at.cast("timestamp")) / (60 * SPAN_MINUTES))


def next_fetch(asks: DataFrame, fetches: DataFrame) -> DataFrame:
    """As-of join: for each ask ``(request_id, link, received_at)`` the first fetch of
    exactly that link at or after ``received_at``.

    A link's time line is cut into short spans. Within one, asks and fetches are unioned
    and ordered by time, fetches before asks at equal times, and each ask takes the
    nearest fetch that follows it (a newest-first running ``last``, one linear pass). An
    ask with no later fetch in its span takes the first fetch of the next span that has
    one, from a summary of one row per link and span. So a link with most of a day's
    pages is spread over many tasks, and no ask is paired with every fetch of its link.
    """
    page = F.struct("fetched_at", "vendor_code", "goods_name", "price", "reject_reason")
    fetch_rows = fetches.select(
        "link",
        F.col("fetched_at").alias("at"),
        _span(F.col("fetched_at")).alias("span"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("request_id"),
        page.alias("page"),
    )
    no_page = F.lit(None).cast(fetch_rows.schema["page"].dataType).alias("page")
    ask_rows = asks.select(
        "link",
        F.col("received_at").alias("at"),
        _span(F.col("received_at")).alias("span"),
        F.lit(0).alias("kind"),
        "request_id",
        no_page,
    )
    in_span = Window.partitionBy("link", "span").orderBy(F.col("at").desc(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = fetch_rows.unionByName(ask_rows).withColumn("same_span", F.last("page", ignorenulls=True).over(in_span))
    answered = scanned.where(F.col("kind") == 0).select("request_id", "link", "span", "same_span")
    spans = (
        fetch_rows.select("link", "span", "page")
        .unionByName(answered.select("link", "span", no_page))
        .groupBy("link", "span")
        .agg(F.min("page").alias("first"))
    )
    later = Window.partitionBy("link").orderBy(F.col("span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("link", "span", F.last("first", ignorenulls=True).over(later).alias("next_span"))
    return answered.join(carried, ["link", "span"], "left").select(
        "request_id", F.coalesce("same_span", "next_span").alias("found")
    )


def resolve_requests(
    requests: DataFrame, pages: DataFrame, domain: str = SHOP_DOMAIN, shift: str = PG.CLOCK_SHIFT
) -> DataFrame:
    """Each request with its parse results and the page its link resolves to.

    Pages are parsed where they are read; only outcomes of links that some request names go on.
    """
    parsed = parse_watch_requests(requests, domain)
    asks = parsed.where(F.col("link_status") == OK).select("request_id", "link", "received_at")
    wanted = asks.select("link").distinct()
    fetches = PG.fetch_outcomes(pages, shift, wanted).where("lowest")
    found = next_fetch(asks, fetches)
    resolved = parsed.join(found, "request_id", "left")
    page_status = F.when(F.col("found").isNull(), F.lit(PG.NO_PAGE)).otherwise(F.col("found.reject_reason"))
    status = (
        F.when(F.col("link_status") != OK, F.col("link_status"))
        .when(page_status.isNotNull(), page_status)
        .otherwise(F.col("discount_status"))
    )
    good_page = (F.col("link_status") == OK) & page_status.isNull()
    return resolved.select(
        "request_id",
        "user_id",
        status.alias("status"),
        "link",
        F.when(good_page, F.col("found.vendor_code")).alias("vendor_code"),
        F.when(good_page, F.col("found.goods_name")).alias("goods_name"),
        "discount_percent",
        good_page.alias("good_page"),
        "found.fetched_at",
    )


def request_outcomes(resolved: DataFrame) -> DataFrame:
    return resolved.select("request_id", "status", "link", "vendor_code", "goods_name", "discount_percent")


def product_candidates(resolved: DataFrame) -> DataFrame:
    """Distinct ``(link, vendor_code, goods_name)`` of requests resolved to a good page."""
    return resolved.where(F.col("good_page")).select("link", "vendor_code", "goods_name").distinct()


def subscription_candidates(resolved: DataFrame) -> DataFrame:
    """Distinct ``(user_id, vendor_code, discount_percent)`` of accepted requests."""
    return resolved.where(F.col("status") == OK).select("user_id", "vendor_code", "discount_percent").distinct()


def _same_subscription(left: DataFrame, right: DataFrame):
    return (
        (left["user_id"] == right["user_id"])
        & (left["vendor_code"] == right["vendor_code"])
        & left["discount_percent"].eqNullSafe(right["discount_percent"])
    )


def new_products(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Candidates equal to no stored catalogue row in all three columns."""
    return candidates.join(products, ["link", "vendor_code", "goods_name"], "left_anti")


def new_subscriptions(candidates: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Candidates equal to no stored subscription; NULL thresholds equal only NULL."""
    stored = subscriptions.select("user_id", "vendor_code", "discount_percent")
    return candidates.join(stored, _same_subscription(candidates, stored), "left_anti")


def product_match_counts(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """For each candidate product triple, the number of stored rows equal to it."""
    stored = products.groupBy("link", "vendor_code", "goods_name").agg(F.count(F.lit(1)).alias("matches"))
    joined = candidates.join(stored, ["link", "vendor_code", "goods_name"], "left")
    return joined.select("link", "vendor_code", "goods_name", F.coalesce("matches", F.lit(0)).alias("matches"))


def subscription_match_counts(candidates: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """For each candidate subscription, the number of stored rows equal to it (NULL = NULL)."""
    stored = subscriptions.groupBy("user_id", "vendor_code", "discount_percent").agg(
        F.count(F.lit(1)).alias("matches")
    )
    joined = candidates.join(stored, _same_subscription(candidates, stored), "left")
    return joined.select(
        candidates["user_id"],
        candidates["vendor_code"],
        candidates["discount_percent"],
        F.coalesce(stored["matches"], F.lit(0)).alias("matches"),
    )


PARSE_DISCOUNT_THRESHOLDS_SQL = """
SELECT request_id,
       CASE WHEN discount_text IS NULL THEN NULL
            WHEN replace(discount_text, '%', '') = '-' THEN NULL
            WHEN regexp_full_match(replace(discount_text, '%', ''), '[0-9]+')
             AND TRY_CAST(replace(discount_text, '%', '') AS INTEGER) IS NOT NULL
            THEN TRY_CAST(replace(discount_text, '%', '') AS INTEGER) END AS discount_percent,
       CASE WHEN discount_text IS NULL THEN 'no_reply'
            WHEN replace(discount_text, '%', '') = '-' THEN 'ok'
            WHEN regexp_full_match(replace(discount_text, '%', ''), '[0-9]+')
             AND TRY_CAST(replace(discount_text, '%', '') AS INTEGER) IS NOT NULL THEN 'ok'
            ELSE 'bad_discount' END AS status
FROM watch_requests
"""
