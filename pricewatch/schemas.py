"""Declared schemas of the stored tables and of the inputs that feed them.

Every reader passes these schemas explicitly, so a table is never read with an
inferred schema and every column stays nullable, as written.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_HISTORY = T.StructType(
    [
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("price", T.LongType(), True),
        T.StructField("datetime", T.StringType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("goods_name", T.StringType(), True),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("discount_percent", T.IntegerType(), True),
    ]
)

# Landed product pages; fetch times are UTC wall-clock timestamps.
PAGE_SNAPSHOTS = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
    ]
)

WATCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("link_text", T.StringType(), True),
        T.StructField("discount_text", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

CHART_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("message_text", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# The three tables the service owns and appends to.
STORED = {
    "price_history": PRICE_HISTORY,
    "products": PRODUCTS,
    "subscriptions": SUBSCRIPTIONS,
}

# Inputs that stand for live traffic: fetched pages and chat messages.
INPUTS = {
    "page_snapshots": PAGE_SNAPSHOTS,
    "watch_requests": WATCH_REQUESTS,
    "chart_requests": CHART_REQUESTS,
}

ALL = {**STORED, **INPUTS}

# A fetched page reduced to what extraction gives.
OBSERVATION = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("price", T.LongType(), True),
        T.StructField("datetime", T.StringType(), True),
    ]
)

REJECT = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("reject_reason", T.StringType(), True),
    ]
)

ALERT = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("goods_name", T.StringType(), True),
        T.StructField("link", T.StringType(), True),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("chat_id", T.LongType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("parse_mode", T.StringType(), True),
    ]
)

# Outcome reported for each watch request.
REQUEST_OUTCOME = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("goods_name", T.StringType(), True),
        T.StructField("discount_percent", T.IntegerType(), True),
    ]
)

# Chart answer for each chart request, without its points.
CHART_ANSWER = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("goods_name", T.StringType(), True),
    ]
)

# One chart point of a requested product: stored once per product and run.
CHART_POINT = T.StructType(
    [
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("datetime", T.StringType(), True),
        T.StructField("price", T.LongType(), True),
    ]
)

# Each product's newest and previous distinct timestamp with the highest price at each.
LATEST_STATE = T.StructType(
    [
        T.StructField("vendor_code", T.LongType(), True),
        T.StructField("datetime", T.StringType(), True),
        T.StructField("price", T.LongType(), True),
        T.StructField("prev_datetime", T.StringType(), True),
        T.StructField("prev_price", T.LongType(), True),
    ]
)
