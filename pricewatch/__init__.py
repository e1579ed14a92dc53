"""Spark-native price tracking.

Turns landed product pages and chat watch requests into a product catalogue,
subscriptions and an append-only price history; computes each product's latest
price step; matches steps against subscribers' discount thresholds; and
produces per-user alert digests and chart-ready price series.

Every job is a DataFrame-to-DataFrame function built from built-in Spark
expressions, so Catalyst plans it and the work is spread over the cluster.
Only :mod:`pricewatch.plans.store` and :mod:`pricewatch.streaming` write.
"""

__all__ = ["schemas", "session"]
