"""Landed pages: extraction, one page per fetch, and the pages of tracked links.

Extraction is one shuffle-free projection over the page column, so it pipelines
with the Parquet scan. The page text is dropped as soon as the fields are out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions import html as H
from pricewatch.functions.text import DIGITS_PATTERN
from pricewatch.session import shared_dir

# Reject reasons, in the order the checks run; the first failing check wins.
NO_PAGE = "no_page"
BAD_PRICE = "bad_price"
BAD_NAME = "bad_name"
BAD_CODE = "bad_code"

# Observation time: fetch time shifted to the shop's clock (UTC+3), to seconds.
CLOCK_SHIFT = "INTERVAL 3 HOURS"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Bytes of page text that one task is meant to hold when pages are compared.
TEXT_PER_TASK = 16_000_000


def observation_time(fetched_at: Column, shift: str = CLOCK_SHIFT) -> Column:
    return F.date_format(fetched_at + F.expr(shift), DATETIME_FORMAT)


def extract_products(pages: DataFrame, shift: str = CLOCK_SHIFT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every page into article number, name, price and observation time.

    One output row per input row. Failed pages carry ``reject_reason`` and NULL
    fields; good pages have ``reject_reason`` NULL. Each column is read from the one
    before it in a step of its own, so that no text is searched twice, and the page text
    is dropped on the way.
    """
    given = ["link", "fetched_at", *keep]
    rows = pages.select(*given, F.expr("html IS NULL OR html = ''").alias("missing"), F.expr(H.visible_sql("html")).alias("page"))
    rows = rows.select(
        *given, "missing", F.expr(H.parse_price_sql(H.price_text_sql("page"))).alias("price"),
        F.expr(H.description_sql("page")).alias("rest"))
    rows = rows.withColumn("flat", F.expr(H.flat_element_sql("rest")))
    rows = rows.select(*given, "missing", "price", F.expr(H.element_sql("rest", "flat")).alias("named"))
    rows = rows.select(*given, "missing", "price", F.col("named.inner").alias("named"), F.col("named.after").alias("rest"))
    rows = rows.withColumn("flat", F.expr(H.flat_element_sql("rest")))
    rows = rows.withColumn("coded", F.expr(H.element_sql("rest", "flat"))["inner"])
    fields = rows.select(
        *given, "missing", "price", F.expr("named IS NOT NULL").alias("name_found"),
        F.expr(H.element_text_sql("named")).alias("name"), F.expr("coded IS NOT NULL").alias("code_found"),
        F.expr(H.element_text_sql("coded")).alias("code_text"))
    code = F.expr(f"CASE WHEN code_found AND code_text RLIKE {H.raw(DIGITS_PATTERN)} THEN try_cast(code_text AS BIGINT) END")
    reason = F.expr(
        f"CASE WHEN missing THEN '{NO_PAGE}' WHEN price IS NULL THEN '{BAD_PRICE}' "
        f"WHEN NOT name_found OR name = '' THEN '{BAD_NAME}' "
        f"WHEN (CASE WHEN code_found AND code_text RLIKE {H.raw(DIGITS_PATTERN)} "
        f"THEN try_cast(code_text AS BIGINT) END) IS NULL THEN '{BAD_CODE}' END"
    )
    judged = fields.select(
        "link", "fetched_at", *keep, "price", "name", code.alias("vendor_code"), reason.alias("reject_reason")
    )
    good = F.col("reject_reason").isNull()
    return judged.select(
        "link",
        "fetched_at",
        F.when(good, F.col("vendor_code")).alias("vendor_code"),
        F.when(good, F.translate("name", "'", "`")).alias("goods_name"),
        F.when(good, F.col("price")).alias("price"),
        observation_time(F.col("fetched_at"), shift).alias("datetime"),
        "reject_reason",
        *keep,
    )


OUTCOME = ["link", "fetched_at", "vendor_code", "goods_name", "price", "datetime", "reject_reason"]


def fetch_outcomes(pages: DataFrame, shift: str = CLOCK_SHIFT, links: DataFrame | None = None) -> DataFrame:
    """What each ``(link, fetched_at)`` gave, of ``links`` only if given, without shuffling page text.

    Pages are parsed where they are read, and only the small outcome rows travel
    to the join and the de-duplication. Copies of a fetch that give the same
    outcome are one row. If they differ, the fetch has an observation from the
    lowest text that passes, and a reject if the lowest text of all (a missing page
    is lowest) fails. ``lowest`` marks the outcome of the lowest text. Only fetches
    whose copies differ are read again in full. The outcomes are checkpointed to
    the shared folder, so no page is parsed twice for the steps that use them.
    """
    outcomes = extract_products(pages, shift)
    if links is not None:
        outcomes = outcomes.join(links, "link", "left_semi")
    variants = F.count(F.lit(1)).over(Window.partitionBy("link", "fetched_at"))
    shared_dir(pages.sparkSession)
    judged = outcomes.repartition("link", "fetched_at").distinct().withColumn("variants", variants).checkpoint()
    settled = judged.where(F.col("variants") == 1).select(*OUTCOME, F.lit(True).alias("lowest"))
    contested = judged.where(F.col("variants") > 1).select("link", "fetched_at").distinct()
    if contested.isEmpty():
        return settled
    again = pages.select("link", "fetched_at", "html").join(contested, ["link", "fetched_at"], "left_semi")
    copy = F.struct(F.col("html").isNotNull(), "html", *OUTCOME[2:])
    passed = F.col("reject_reason").isNull()
    chosen = extract_products(again, shift, keep=("html",)).groupBy("link", "fetched_at").agg(
        F.min(copy).alias("least"), F.min(F.when(passed, copy)).alias("good"))
    good = chosen.where("good IS NOT NULL").select("link", "fetched_at", "good.*", F.expr("good <=> least").alias("lowest"))
    bad = chosen.where("least.reject_reason IS NOT NULL").select("link", "fetched_at", "least.*", F.lit(True).alias("lowest"))
    return settled.unionByName(good.unionByName(bad).select(*OUTCOME, "lowest"))


def tracked_links(products: DataFrame) -> DataFrame:
    """Every link of the catalogue once. Joins merge them: packed files make them look small enough to broadcast."""
    return products.select("link").where(F.col("link").isNotNull()).distinct().hint("merge")


def tracked_link_pages(products: DataFrame, pages: DataFrame, per_task: int = TEXT_PER_TASK) -> DataFrame:
    """Every tracked link with each distinct ``(fetched_at, html)`` it landed; NULLs if none.

    Page texts are shuffled once, by link, into as many tasks as their length asks for:
    shuffled texts are packed, so Spark alone would judge them far too small. Only the
    links are kept to join them, so no task sorts its pages.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    tasks = size // per_task + 1
    links = products.select("link").where(F.col("link").isNotNull()).repartition(tasks, "link").distinct()
    landed = pages.select("link", "fetched_at", "html").repartition(tasks, "link")
    return landed.join(links.hint("shuffle_hash"), "link", "right").select("link", "fetched_at", "html").distinct()


def tracked_fetches(products: DataFrame, pages: DataFrame, shift: str = CLOCK_SHIFT) -> DataFrame:
    """What each fetch of a tracked link gave, see :func:`fetch_outcomes`."""
    return fetch_outcomes(pages, shift, tracked_links(products))


def refresh_history(products: DataFrame, pages: DataFrame, shift: str = CLOCK_SHIFT) -> DataFrame:
    """New observations from the landed pages of tracked links, one per fetch."""
    return observations_of(tracked_fetches(products, pages, shift))


def observations_of(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("reject_reason").isNull()).select(
        "link", "fetched_at", "vendor_code", "price", "datetime"
    )


def rejects_of(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("reject_reason").isNotNull()).select(
        "link", "fetched_at", "reject_reason"
    )


def refresh_rejects(products: DataFrame, pages: DataFrame, shift: str = CLOCK_SHIFT) -> DataFrame:
    """Tracked links whose page is missing or unparseable, with the reason.

    A tracked link with no landed page at all gives one ``no_page`` row with
    ``fetched_at`` NULL.
    """
    links = tracked_links(products)
    never_landed = links.join(pages.select("link"), "link", "left_anti").select(
        "link", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(NO_PAGE).alias("reject_reason")
    )
    return rejects_of(tracked_fetches(products, pages, shift)).unionByName(never_landed)
