"""Read-only jobs over a folder of tables: each takes ``(spark, root)``.

``root`` is a folder holding the tables (``price_history``, ``products``,
``subscriptions``, ``page_snapshots``, ``watch_requests``, ``chart_requests``),
each either ``<name>.parquet`` or a folder written by
:mod:`pricewatch.plans.store`. Every job returns a DataFrame. Jobs over
landed pages of tracked links parse the pages once and checkpoint the outcomes
to the shared folder when called; the others are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import alerts as AL
from pricewatch.operators import catalogue as CAT
from pricewatch.operators import charts as CH
from pricewatch.operators import forecast as FC
from pricewatch.operators import gradual as GR
from pricewatch.operators import history as HI
from pricewatch.operators import insights as IN
from pricewatch.operators import offers as OF
from pricewatch.operators import pages as PG
from pricewatch.operators import priority as PR
from pricewatch.operators import requests as RQ
from pricewatch.operators import suggestions as SG
from pricewatch.sources.tables import read_table

# Product followed by the most users; the default for a single-product history.
DEFAULT_PRODUCT = 17000000042


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _alert_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, root, "price_history"), _t(spark, root, "subscriptions"), _t(spark, root, "products")


# --- price history -----------------------------------------------------------


def price_steps(spark: SparkSession, root: str) -> DataFrame:
    return HI.price_steps(_t(spark, root, "price_history"))


def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    return HI.latest_observations(_t(spark, root, "price_history"))


def latest_price_change(spark: SparkSession, root: str) -> DataFrame:
    return HI.latest_price_change(_t(spark, root, "price_history"))


def latest_steps(spark: SparkSession, root: str) -> DataFrame:
    return HI.latest_steps(_t(spark, root, "price_history"))


def deduped_history(spark: SparkSession, root: str) -> DataFrame:
    return HI.deduped_history(_t(spark, root, "price_history"))


def history_ties(spark: SparkSession, root: str) -> DataFrame:
    return HI.history_ties(_t(spark, root, "price_history"))


def history_map(spark: SparkSession, root: str) -> DataFrame:
    return HI.history_map(_t(spark, root, "price_history"))


def product_history(spark: SparkSession, root: str, vendor_code: int = DEFAULT_PRODUCT) -> DataFrame:
    return HI.product_history(_t(spark, root, "price_history"), vendor_code)


def price_periods(spark: SparkSession, root: str) -> DataFrame:
    return IN.price_periods(_t(spark, root, "price_history"))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    return IN.price_index(_t(spark, root, "price_history"))


def drop_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.drop_forecast(_t(spark, root, "price_history"))


def crawl_priority(spark: SparkSession, root: str) -> DataFrame:
    return PR.crawl_priority(_t(spark, root, "price_history"))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    return IN.crawl_coverage(_t(spark, root, "price_history"))


# --- alerts ------------------------------------------------------------------


def price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    return AL.price_drop_alerts(*_alert_inputs(spark, root))


def alerts_as_coded(spark: SparkSession, root: str) -> DataFrame:
    return AL.alerts_as_coded(*_alert_inputs(spark, root))


def alert_fanout(spark: SparkSession, root: str) -> DataFrame:
    return AL.alert_fanout(*_alert_inputs(spark, root))


def alert_rule_diff(spark: SparkSession, root: str) -> DataFrame:
    return AL.alert_rule_diff(*_alert_inputs(spark, root))


def user_item_lists(spark: SparkSession, root: str) -> DataFrame:
    return AL.user_item_lists(AL.price_drop_alerts(*_alert_inputs(spark, root)))


def notification_outbox(spark: SparkSession, root: str, header: str = AL.DEFAULT_HEADER) -> DataFrame:
    return AL.notification_outbox(*_alert_inputs(spark, root), header=header)


def crawl_replay_alerts(spark: SparkSession, root: str) -> DataFrame:
    return AL.crawl_replay_alerts(*_alert_inputs(spark, root))


def gradual_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    return GR.gradual_drop_alerts(_t(spark, root, "price_history"), _t(spark, root, "subscriptions"))


def also_followed(spark: SparkSession, root: str) -> DataFrame:
    return SG.also_followed(_t(spark, root, "subscriptions"), _t(spark, root, "products"))


def watchlist_report(spark: SparkSession, root: str) -> DataFrame:
    return IN.watchlist_report(_t(spark, root, "subscriptions"), _t(spark, root, "products"), _t(spark, root, "price_history"))


# --- catalogue -----------------------------------------------------------------


def product_by_link(spark: SparkSession, root: str) -> DataFrame:
    return CAT.product_by_link(_t(spark, root, "products"))


def multi_link_products(spark: SparkSession, root: str) -> DataFrame:
    return CAT.multi_link_products(_t(spark, root, "products"))


def repeated_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return CAT.repeated_subscriptions(_t(spark, root, "subscriptions"))


def orphan_codes(spark: SparkSession, root: str) -> DataFrame:
    return CAT.orphan_codes(*_alert_inputs(spark, root))


# --- pages ---------------------------------------------------------------------


def extract_products(spark: SparkSession, root: str) -> DataFrame:
    return PG.extract_products(_t(spark, root, "page_snapshots"))


def tracked_link_pages(spark: SparkSession, root: str) -> DataFrame:
    return PG.tracked_link_pages(_t(spark, root, "products"), _t(spark, root, "page_snapshots"))


def back_in_stock(spark: SparkSession, root: str) -> DataFrame:
    return OF.back_in_stock(_t(spark, root, "products"), _t(spark, root, "subscriptions"), _t(spark, root, "page_snapshots"))


def real_discounts(spark: SparkSession, root: str) -> DataFrame:
    return OF.real_discounts(_t(spark, root, "price_history"))


def crawl_plan(spark: SparkSession, root: str) -> DataFrame:
    return IN.crawl_plan(_t(spark, root, "products"), _t(spark, root, "page_snapshots"))


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    return PG.refresh_history(_t(spark, root, "products"), _t(spark, root, "page_snapshots"))


def refresh_rejects(spark: SparkSession, root: str) -> DataFrame:
    return PG.refresh_rejects(_t(spark, root, "products"), _t(spark, root, "page_snapshots"))


# --- watch requests --------------------------------------------------------------


def parse_watch_links(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    return RQ.parse_watch_links(_t(spark, root, "watch_requests"), domain)


def parse_discount_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return RQ.parse_discount_thresholds(_t(spark, root, "watch_requests"))


def parse_watch_requests(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    parsed = RQ.parse_watch_requests(_t(spark, root, "watch_requests"), domain)
    return parsed.select("request_id", "link", "discount_percent", "status")


def _resolved(spark: SparkSession, root: str, domain: str) -> DataFrame:
    return RQ.resolve_requests(_t(spark, root, "watch_requests"), _t(spark, root, "page_snapshots"), domain)


def register_watches(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    """Outcome of every watch request, as registration reports it (nothing is written)."""
    return RQ.request_outcomes(_resolved(spark, root, domain))


def insert_new_products(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    candidates = RQ.product_candidates(_resolved(spark, root, domain))
    return RQ.new_products(candidates, _t(spark, root, "products"))


def insert_new_subscriptions(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    candidates = RQ.subscription_candidates(_resolved(spark, root, domain))
    return RQ.new_subscriptions(candidates, _t(spark, root, "subscriptions"))


def product_match_counts(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    candidates = RQ.product_candidates(_resolved(spark, root, domain))
    return RQ.product_match_counts(candidates, _t(spark, root, "products"))


def subscription_match_counts(spark: SparkSession, root: str, domain: str = RQ.SHOP_DOMAIN) -> DataFrame:
    candidates = RQ.subscription_candidates(_resolved(spark, root, domain))
    return RQ.subscription_match_counts(candidates, _t(spark, root, "subscriptions"))


# --- charts ----------------------------------------------------------------------


def price_series(spark: SparkSession, root: str) -> DataFrame:
    return CH.price_series(_t(spark, root, "chart_requests"), _t(spark, root, "products"), _t(spark, root, "price_history"))


def chart_points(spark: SparkSession, root: str) -> DataFrame:
    return CH.chart_points(_t(spark, root, "chart_requests"), _t(spark, root, "products"), _t(spark, root, "price_history"))
