"""The scheduled cycle: ingest landed pages, then alert on fresh drops.

:func:`cycle_frames` is the pure plan (DataFrames in, DataFrames out).
:func:`run_refresh_cycle` runs it against stored tables and writes each output
as the run's own partition, so rerunning a run id changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import alerts as AL
from pricewatch.operators import history as HI
from pricewatch.operators import pages as PG
from pricewatch.operators import requests as RQ
from pricewatch.plans import store as ST
from pricewatch.session import shared_dir
from pricewatch.sources.tables import read_table

DROP = "drop"
AS_CODED = "as_coded"
DEFAULT_RUN = "2024-08-01T01:00"
# Bytes of links and times that may be sent to all tasks to pick or leave out pages by their fetches.
MOST_SENT = 50_000_000


@dataclass
class CycleFrames:
    observations: DataFrame
    rejects: DataFrame
    outbox: DataFrame


def merge_latest(state: DataFrame, observations: DataFrame) -> DataFrame:
    """Two newest timestamps per product of the state's rows plus new observations."""
    known = state.select("vendor_code", "price", "datetime").unionByName(
        state.where(F.col("prev_datetime").isNotNull()).select(
            "vendor_code", F.col("prev_price").alias("price"), F.col("prev_datetime").alias("datetime")
        )
    )
    return HI.latest_steps(known.unionByName(observations.select("vendor_code", "price", "datetime")))


def carried_by(steps: DataFrame, observations: DataFrame) -> DataFrame:
    """Latest steps whose newest price is among ``observations``; these are merged, never sent to all tasks."""
    carried = observations.select("vendor_code", "datetime").distinct()
    return steps.join(carried.hint("merge"), ["vendor_code", "datetime"], "left_semi")


def fresh_steps(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Latest steps of products whose newest timestamp comes from ``observations``.

    The history is extended by the new rows, and only products touched by this
    run are kept, so an old drop never alerts again.
    """
    new_rows = observations.select("vendor_code", "price", "datetime")
    steps = HI.latest_steps(history.select("vendor_code", "price", "datetime").unionByName(new_rows))
    return carried_by(steps, new_rows)


def cycle_alerts(
    history: DataFrame, subscriptions: DataFrame, products: DataFrame, observations: DataFrame, rule: str = DROP
) -> DataFrame:
    """Alerts a cycle sends: fresh drops (``drop``), or every coded match (``as_coded``)."""
    if rule == DROP:
        return AL.alerts_for_matches(AL.drop_matches(fresh_steps(history, observations), subscriptions), products, subscriptions)
    if rule == AS_CODED:
        combined = history.select("vendor_code", "price", "datetime").unionByName(
            observations.select("vendor_code", "price", "datetime")
        )
        return AL.alerts_as_coded(combined, subscriptions, products)
    raise ValueError(f"unknown rule {rule!r}")


def _rejects(fetches: DataFrame, products: DataFrame, pages: DataFrame) -> DataFrame:
    never_landed = PG.tracked_links(products).join(pages.select("link"), "link", "left_anti")
    return PG.rejects_of(fetches).unionByName(
        never_landed.select(
            "link", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(PG.NO_PAGE).alias("reject_reason")
        )
    )


def cycle_frames(
    history: DataFrame,
    products: DataFrame,
    subscriptions: DataFrame,
    pages: DataFrame,
    run_id: str,
    header: str = AL.DEFAULT_HEADER,
    rule: str = DROP,
) -> CycleFrames:
    """Observations, rejects and outbox rows of one cycle, without writing them."""
    fetches = PG.tracked_fetches(products, pages)
    observations = PG.observations_of(fetches)
    alerts = cycle_alerts(history, subscriptions, products, observations, rule)
    outbox = AL.outbox_rows(AL.user_item_lists(alerts), header).select(
        F.lit(run_id).alias("run_id"), "chat_id", "text", "parse_mode"
    )
    return CycleFrames(observations, _rejects(fetches, products, pages), outbox)


def days_of(fetches: DataFrame) -> list[date]:
    """The days on which ``fetches`` happened, from their times alone."""
    return [row[0] for row in fetches.select(F.to_date("fetched_at")).distinct().collect() if row[0]]


def unseen(spark: SparkSession, root: str, name: str, rows: DataFrame, run_id: str, days: list[date]) -> DataFrame:
    """``rows`` whose fetch no other run has stored in table ``name`` yet; only files of ``days`` are read.

    Stored fetches are merged, never sent to all tasks: packed files make them look far smaller than they are.
    """
    stored = ST.read_stored(spark, root, name, run_id, days).select("link", "fetched_at")
    return rows.join(stored.hint("merge"), ["link", "fetched_at"], "left_anti")


def size_of(fetches: DataFrame) -> int:
    """About how many bytes the links and times of ``fetches`` take in memory."""
    return fetches.agg(F.sum(F.length("link") + 40)).first()[0] or 0


def unread(spark: SparkSession, root: str, pages: DataFrame, run_id: str, days: list[date]) -> DataFrame:
    """``pages`` without those of fetches that another run has stored a price of, so that none is parsed again.

    Page texts are never shuffled for this: the fetches that landed again are found by link and
    time alone and sent to all tasks. If they are too many for that, all pages are parsed, and
    :func:`unseen` drops the same ones afterwards.
    """
    stored = ST.read_stored(spark, root, "observations", run_id, days).select("link", "fetched_at")
    landed = pages.select("link", "fetched_at").hint("merge")
    again = stored.join(landed, ["link", "fetched_at"], "left_semi").distinct().checkpoint()
    if not 0 < size_of(again) <= MOST_SENT:
        return pages
    return pages.join(F.broadcast(again), ["link", "fetched_at"], "left_anti")


def ingest_pages(
    spark: SparkSession, root: str, products: DataFrame, pages: DataFrame, run_id: str, missing: bool = True
) -> DataFrame:
    """Store what ``pages`` of tracked links gave as run ``run_id``; returns the new observations.

    Observations go to ``observations`` and ``price_history``, failed pages with their
    reasons to ``rejects``, with ``missing`` also tracked links that have no page. A
    fetch that another run has stored is not stored again. The result is read back from
    what was written, so later steps do not parse pages again.
    """
    days = days_of(pages)
    fetches = PG.tracked_fetches(products, unread(spark, root, pages, run_id, days))
    fresh = unseen(spark, root, "observations", PG.observations_of(fetches), run_id, days)
    ST.write_run(fresh, root, "observations", run_id)
    observations = ST.read_runs(spark, root, "observations").where(F.col(ST.RUN) == run_id).drop(ST.RUN)
    ST.write_run(observations, root, "price_history", run_id)
    rejects = _rejects(fetches, products, pages) if missing else PG.rejects_of(fetches)
    ST.write_run(unseen(spark, root, "rejects", rejects, run_id, days), root, "rejects", run_id)
    return observations


def publish_digests(
    spark: SparkSession, root: str, alerts: DataFrame, run_id: str, header: str = AL.DEFAULT_HEADER
) -> DataFrame:
    """Write one message per alerted user to the outbox as run ``run_id`` and read them back."""
    ST.write_run(AL.outbox_rows(AL.user_item_lists(alerts), header), root, "outbox", run_id)
    return ST.read_runs(spark, root, "outbox").where(F.col(ST.RUN) == run_id).select(*schemas.OUTBOX.fieldNames())


def previous_state(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Latest steps of all that runs other than ``run_id`` have stored, whatever they are called.

    They come from the last stored state, merged with the history of the runs written since. A
    state does not count if it holds prices of a run that was written again later, or of this one.
    Without a state they are computed from the history.
    """
    order = ST.written_order(spark, root, "price_history")
    unmarked = set(ST.runs_of(spark, root, "price_history")) - set(order)

    def counts(state: int) -> bool:
        again = any(numbers[0] <= state < numbers[-1] for run, numbers in order.items())
        own = order.get(run_id, [state + 1])[0] <= state
        return not again and not own and order.get(ST.INITIAL_RUN, [0])[-1] <= state

    states = [run for run in ST.runs_of(spark, root, "latest_state") if counts(int(run))]
    if not states:
        return HI.latest_steps(ST.read_stored(spark, root, "price_history", exclude_run=run_id))
    state = ST.read_runs(spark, root, "latest_state").where(F.col(ST.RUN) == states[-1])
    since = [run for run, numbers in order.items() if numbers[-1] > int(states[-1]) and run != run_id]
    rows = ST.read_runs(spark, root, "price_history").where(F.col(ST.RUN).isin([*since, *(unmarked - {run_id})]))
    return merge_latest(state.select(*schemas.LATEST_STATE.fieldNames()), rows)


def alerts_from_state(
    spark: SparkSession, root: str, products: DataFrame, observations: DataFrame, run_id: str
) -> DataFrame:
    """Alerts about fresh drops from the stored latest steps, merged with this run's ``observations`` and stored.

    A state is stored under the number that the run's history was written as.
    """
    number = f"{ST.written_order(spark, root, 'price_history')[run_id][-1]:012d}"
    ST.write_run(merge_latest(previous_state(spark, root, run_id), observations), root, "latest_state", number)
    state = ST.read_runs(spark, root, "latest_state").where(F.col(ST.RUN) == number).drop(ST.RUN)
    fresh = carried_by(state, observations)
    subscriptions = ST.read_stored(spark, root, "subscriptions")
    return AL.alerts_for_matches(AL.drop_matches(fresh, subscriptions), products, subscriptions)


def store_watches(spark: SparkSession, root: str, resolved: DataFrame, run_id: str) -> None:
    """Append the products and subscriptions of resolved requests that no other run has stored."""
    products = ST.read_stored(spark, root, "products", exclude_run=run_id)
    subscriptions = ST.read_stored(spark, root, "subscriptions", exclude_run=run_id)
    ST.write_run(RQ.new_products(RQ.product_candidates(resolved), products), root, "products", run_id)
    ST.write_run(
        RQ.new_subscriptions(RQ.subscription_candidates(resolved), subscriptions), root, "subscriptions", run_id
    )


def run_refresh_cycle(
    spark: SparkSession,
    root: str,
    pages: DataFrame,
    run_id: str,
    header: str = AL.DEFAULT_HEADER,
    rule: str = DROP,
    incremental: bool = False,
) -> None:
    """Run one cycle on the stored tables under ``root`` and write its partitions.

    The history is read without this run's own rows, so a rerun sees exactly one copy
    of the run's observations and replaces what it wrote before.

    With ``incremental`` (drop rule only), the cycle reads the history of recent runs
    at most: it merges its observations into the stored latest-step state (the two
    newest timestamps of old and new rows are the two newest overall), alerts from
    that, and stores the merged state as this run's.
    """
    shared_dir(spark)
    products = ST.read_stored(spark, root, "products")
    observations = ingest_pages(spark, root, products, pages, run_id)
    if incremental and rule == DROP:
        alerts = alerts_from_state(spark, root, products, observations, run_id)
    else:
        subscriptions = ST.read_stored(spark, root, "subscriptions")
        history = ST.read_stored(spark, root, "price_history", exclude_run=run_id)
        alerts = cycle_alerts(history, subscriptions, products, observations, rule)
    publish_digests(spark, root, alerts, run_id, header)


def refresh_cycle(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN, header: str = AL.DEFAULT_HEADER) -> DataFrame:
    """Messages one cycle sends for the tables in ``root`` (documented drop rule)."""
    t = {n: read_table(spark, root, n) for n in ("price_history", "products", "subscriptions", "page_snapshots")}
    return cycle_frames(
        t["price_history"], t["products"], t["subscriptions"], t["page_snapshots"], run_id, header, DROP
    ).outbox


def refresh_cycle_as_coded(
    spark: SparkSession, root: str, run_id: str = DEFAULT_RUN, header: str = AL.DEFAULT_HEADER
) -> DataFrame:
    """Messages one cycle sends under the legacy rule, old changes included."""
    t = {n: read_table(spark, root, n) for n in ("price_history", "products", "subscriptions", "page_snapshots")}
    return cycle_frames(
        t["price_history"], t["products"], t["subscriptions"], t["page_snapshots"], run_id, header, AS_CODED
    ).outbox
