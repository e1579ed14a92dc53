"""Repair of the stored tables after products took new article numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import renumbering as RN
from pricewatch.operators import requests as RQ
from pricewatch.plans import store as ST
from pricewatch.session import shared_dir


def follow_new_numbers(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Carry catalogue rows and subscriptions over to new article numbers; returns what was renumbered.

    Existing rows stay as they are. The catalogue is written last: until then a number
    still counts as new, so a run that was stopped can be repeated. A run of another name
    finds only what was renumbered since.
    """
    shared_dir(spark)
    history = ST.read_stored(spark, root, "price_history")
    products, subscriptions = (ST.read_stored(spark, root, t, exclude_run=run_id) for t in ("products", "subscriptions"))
    found = RN.renumbered_products(history, products, subscriptions).checkpoint()
    followed = RQ.new_subscriptions(RN.carried_over(subscriptions, found), subscriptions)
    ST.write_run(followed, root, "subscriptions", run_id)
    ST.write_run(RN.carried_over(products, found), root, "products", run_id)
    return found
