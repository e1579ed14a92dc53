"""After an outage: work through waiting requests and pages as the scheduled service would have.

Pages belong to the six-hour crawl in which they were fetched. The crawls run in time
order, each with what was known when it started, and each is one run of the stored
tables. There are four crawls a day, so looping over them on the driver is cheap; every
step inside one is a Spark job over all its rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import alerts as AL
from pricewatch.operators.history import KEY
from pricewatch.operators import pages as PG
from pricewatch.operators import requests as RQ
from pricewatch.plans import cycle as CY
from pricewatch.plans import store as ST
from pricewatch.plans.marks import mark, marks
from pricewatch.session import shared_dir

LATE = " late "
IS_CRAWL = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def _crawl_of_run() -> Column:
    """The start of the crawl whose run a row is of, or of the one that the run came late for."""
    return F.substring(ST.RUN, 1, 19)


def _crawl() -> Column:
    return F.date_format(F.window("fetched_at", "6 hours", startTime="1 hour")["start"], PG.DATETIME_FORMAT)


def crawls_of(pages: DataFrame) -> list[str]:
    """Starts of the crawls (01:00, 07:00, 13:00, 19:00) that ``pages`` were fetched in, in time order."""
    return sorted(r[0] for r in pages.select(_crawl()).distinct().collect())


def _within(crawl: str) -> Column:
    start = F.lit(crawl).cast("timestamp_ntz")
    return (F.col("fetched_at") >= start) & (F.col("fetched_at") < start + F.expr("INTERVAL 6 HOURS"))


def late_fetches(spark: SparkSession, root: str, pages: DataFrame, done: list[str], run_id: str) -> DataFrame:
    """Link and time of fetches of the crawls ``done`` that no run but ``run_id`` has stored, for links their crawl knew."""
    crawl_run = F.when(F.col(ST.RUN).rlike(IS_CRAWL), F.col(ST.RUN)).otherwise("")
    known = ST.read_runs(spark, root, "products").groupBy("link").agg(F.min(crawl_run).alias("_since"))
    late = pages.select("link", "fetched_at", _crawl().alias("_crawl")).where(F.col("_crawl").isin(done))
    late = late.join(known.hint("merge"), "link").where("_since <= _crawl").select("link", "fetched_at").distinct()
    days = CY.days_of(late)
    for name in ("observations", "rejects"):
        late = CY.unseen(spark, root, name, late, run_id, days)
    return late


def ingest_late(spark: SparkSession, root: str, pages: DataFrame, done: list[str]) -> None:
    """Store what ``pages`` of the crawls ``done`` gave, for fetches that no run has stored yet.

    Only links that their crawl knew count. The run's id sorts right after the last of the
    crawls, so the next one finds the prices among those since the last stored state. The
    fetches are found by link and time alone, and page texts are shuffled only if they are many.
    """
    tries = (f"{done[-1]}{LATE}{i}" for i in itertools.count(1))
    run_id = next(run for run in tries if not ST.is_written(spark, root, "rejects", run))
    late = late_fetches(spark, root, pages, done, run_id).checkpoint()
    if late.isEmpty():
        return
    late = late.hint("broadcast" if CY.size_of(late) <= CY.MOST_SENT else "merge")
    waiting = pages.join(late, ["link", "fetched_at"], "left_semi")
    CY.ingest_pages(spark, root, ST.read_stored(spark, root, "products"), waiting, run_id, missing=False)


def _known(spark: SparkSession, root: str, name: str, crawl: str) -> DataFrame:
    """Rows of a stored table that ``crawl`` knew when it ran."""
    return ST.read_runs(spark, root, name).where(~F.col(ST.RUN).rlike(IS_CRAWL) | (_crawl_of_run() <= crawl)).drop(ST.RUN)


def crawl_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts sent by crawls, ``run_id`` being the start of the crawl whose prices they are about."""
    return ST.read_runs(spark, root, "alerts").withColumn(ST.RUN, _crawl_of_run())


def alert_late(spark: SparkSession, root: str, header: str = AL.DEFAULT_HEADER) -> None:
    """Send what finished crawls would have sent, had they seen the pages that landed late for them.

    Only steps of products with late prices, from the first of these on, are worked out
    again, for all crawls at once. What the record of alerts holds for a crawl is not sent
    again. A mark says which late prices are dealt with, so a stopped job takes them up again.
    """
    folder = f"{root.rstrip('/')}/_runs/late_alerts"
    told = marks(spark, folder)
    open_ = sorted(set(run for run in ST.written_order(spark, root, "observations") if LATE in run) - {run for _, run in told})
    if not open_:
        return
    seen = ST.read_runs(spark, root, "observations")
    late = seen.where(F.col(ST.RUN).isin(open_)).groupBy(KEY).agg(F.min("datetime").alias("since")).checkpoint()
    steps = AL.crawl_steps(ST.read_stored(spark, root, "price_history").join(late, KEY, "left_semi"))
    steps = steps.join(late, KEY).where("datetime >= since AND price < prev_price")
    steps = steps.join(seen.select(KEY, "datetime"), [KEY, "datetime"], "left_semi")
    start = F.col("crawl_start").cast("timestamp_ntz") - F.expr(PG.CLOCK_SHIFT)
    steps = steps.withColumn("crawl", F.date_format(start, PG.DATETIME_FORMAT)).checkpoint()
    number = max((n for n, _ in told), default=0) + 1
    for crawl in sorted(row[0] for row in steps.select("crawl").distinct().collect()):
        if not ST.is_written(spark, root, "outbox", crawl):
            continue
        products, subscriptions = (_known(spark, root, name, crawl) for name in ("products", "subscriptions"))
        matches = AL.drop_matches(steps.where(F.col("crawl") == crawl), subscriptions)
        run_id = f"{crawl}{LATE}{number}"
        sent = ST.read_runs(spark, root, "alerts").where((_crawl_of_run() == crawl) & (F.col(ST.RUN) != run_id)).drop(ST.RUN)
        missed = AL.alerts_for_matches(matches, products, subscriptions).exceptAll(sent.distinct()).checkpoint()
        ST.write_run(missed, root, "alerts", run_id)
        CY.publish_digests(spark, root, missed, run_id, header)
    for run in open_:
        mark(spark, folder, run)


def catch_up(
    spark: SparkSession, root: str, requests: DataFrame, pages: DataFrame, header: str = AL.DEFAULT_HEADER,
    domain: str = RQ.SHOP_DOMAIN,
) -> None:
    """Run every waiting crawl on the stored tables under ``root``.

    A crawl knows the watches of requests whose page was fetched before it started. Its
    run id is its start. It stores new products and subscriptions, observations, rejects,
    alerts and, last of all, messages. A crawl whose messages are written is done and is
    passed over, so a stopped job resumes where it was and a second one adds nothing. Pages
    that landed later for such a crawl are stored first, and users hear of drops that only they show.
    """
    shared_dir(spark)
    resolved = RQ.resolve_requests(requests, pages, domain).checkpoint()
    crawls = crawls_of(pages)
    done = [crawl for crawl in crawls if ST.is_written(spark, root, "outbox", crawl)]
    if done:
        ingest_late(spark, root, pages, done)
        alert_late(spark, root, header)
    for crawl in crawls:
        if crawl in done:
            continue
        CY.store_watches(spark, root, resolved.where(F.col("fetched_at") < F.lit(crawl).cast("timestamp_ntz")), crawl)
        products = ST.read_stored(spark, root, "products")
        observations = CY.ingest_pages(spark, root, products, pages.where(_within(crawl)), crawl, missing=False)
        ST.write_run(CY.alerts_from_state(spark, root, products, observations, crawl), root, "alerts", crawl)
        alerts = ST.read_runs(spark, root, "alerts").where(F.col(ST.RUN) == crawl)
        CY.publish_digests(spark, root, alerts, crawl, header)
