"""Matching price steps against subscribers' thresholds, and the messages sent.

Two rules exist. The documented rule (``drop``) alerts when the newest price is
below the previous one by at least the threshold, in exact integer arithmetic.
The legacy rule (``as_coded``), which earlier versions of the service applied,
compares the percent change, whose base is the new price, with the negated
threshold; it fires on price rises and is kept for comparison.

Thresholds are reduced to one per ``(user, product)`` and products to distinct
``(vendor_code, name, link)`` before they meet, so repeated rows never multiply
the join; the result is distinct ``(user_id, goods_name, link)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.html import raw
from pricewatch.functions.text import MARKDOWN_LINK_SPECIALS, MARKDOWN_TEXT_SPECIALS
from pricewatch.operators import history as hist
from pricewatch.session import shared_dir

KEY = "vendor_code"
ALERT_COLUMNS = ["user_id", "goods_name", "link"]

# Greeting that opens every alert message, two lines, already MarkdownV2-escaped:
# "Good news from your watch list." / "These products are cheaper now:".
DEFAULT_HEADER = "Хорошие новости по вашему списку\\.\nЭти товары подешевели:"

# Users times catalogue rows that one task is meant to pair for one product.
PAIRS_PER_TASK = 1_000_000
BULLET = "\n•"
PARSE_MODE = "MarkdownV2"


def _wide(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def drop_rule(prev: Column, price: Column, threshold: Column) -> Column:
    """The documented rule: a real drop of at least ``threshold`` percent of ``prev``."""
    return (
        threshold.isNotNull()
        & (price > 0)
        & (price < prev)
        & ((_wide(prev) - _wide(price)) * 100 >= _wide(threshold) * _wide(prev))
    )


def coded_rule(price_diff_percent: Column, threshold: Column) -> Column:
    """The legacy rule: ``price_diff_percent <= -threshold``, unrounded."""
    return price_diff_percent <= -threshold.cast("double")


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(KEY, "goods_name", "link").dropDuplicates()


def _thresholds(subscriptions: DataFrame) -> DataFrame:
    """The lowest threshold of each user and product: both rules hold for it if for any.

    They are as many as the subscriptions, so joins merge them and send none through the driver.
    """
    set_ = subscriptions.where(F.col("discount_percent").isNotNull())
    return set_.groupBy("user_id", KEY).agg(F.min("discount_percent").alias("discount_percent")).hint("merge")


def pair_groups(users: DataFrame, items: DataFrame, pairs: int, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Products whose rows of ``users`` and ``items`` make more than ``pairs`` pairs, with the ``groups`` to split them into."""
    count = F.count(F.lit(1)).cast("double")
    both = users.groupBy(*keys).agg(count.alias("users")).join(items.groupBy(*keys).agg(count.alias("rows")), [*keys])
    return both.where(F.col("users") * F.col("rows") > pairs).select(
        *keys, F.ceil(F.least(F.col("users") * F.col("rows") / pairs, "users")).cast("int").alias("groups"))


def crowded_products(subscriptions: DataFrame, products: DataFrame, pairs: int = PAIRS_PER_TASK) -> DataFrame:
    """Products whose followers and catalogue rows make more than ``pairs`` pairs, with the ``groups`` to split them into.

    Both sides are counted with repeats, so this is an upper bound; it takes no look at prices.
    """
    return pair_groups(subscriptions.where(F.col("discount_percent").isNotNull()), products, pairs)


def alerts_for_matches(
    matches: DataFrame, products: DataFrame, subscriptions: DataFrame, *more: str, pairs: int = PAIRS_PER_TASK
) -> DataFrame:
    """Pair each matched ``(user_id, vendor_code)`` with every catalogue row of the product.

    A product with very many pairs is split: its matches fall into groups, each of which
    meets its own copy of the product's rows. Only matched products are copied, and in no
    more groups than their matches need, so there are always fewer copies than results.
    Where no product could have so many pairs, nothing is counted or grouped. Columns of
    ``matches`` named in ``more`` come first in the result. The catalogue is merged and never
    broadcast: packed files make it look far smaller than its rows are in memory.
    """
    users, items, keys = matches.select(*more, "user_id", KEY), _catalogue(products), [KEY]
    if not crowded_products(subscriptions, products, pairs).isEmpty():
        shared_dir(products.sparkSession)
        users = users.checkpoint()
        crowded = pair_groups(users, items, pairs)
        groups = F.coalesce("groups", F.lit(1))
        group = F.coalesce(F.pmod(F.xxhash64(*more, "user_id"), groups), F.lit(0)).cast("int")
        users = users.join(crowded, KEY, "left").withColumn("group", group).drop("groups")
        items = items.join(crowded, KEY, "left").withColumn("group", F.explode(F.sequence(F.lit(0), groups - 1))).drop("groups")
        keys.append("group")
    return users.join(items.hint("merge"), keys).select(*more, *ALERT_COLUMNS).dropDuplicates()


def drop_matches(steps: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose product's latest step (``prev_price`` to ``price``) meets the drop rule."""
    dropped = steps.where(
        F.col("prev_price").isNotNull() & (F.col("price") > 0) & (F.col("price") < F.col("prev_price"))
    ).select(KEY, "price", "prev_price")
    return dropped.join(_thresholds(subscriptions), KEY).where(
        drop_rule(F.col("prev_price"), F.col("price"), F.col("discount_percent"))
    )


def price_drop_alerts(history: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Users to alert, by the documented rule, about each product and link that dropped."""
    return alerts_for_matches(drop_matches(hist.latest_steps(history), subscriptions), products, subscriptions)


def alert_fanout(history: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Per product whose latest drop alerts someone: matched users, catalogue items and
    the alert rows they make (users times items), to watch link multiplication."""
    matches = drop_matches(hist.latest_steps(history), subscriptions)
    users = matches.select(KEY, "prev_price", "price", "user_id").distinct().groupBy(KEY, "prev_price", "price").agg(
        F.count(F.lit(1)).alias("users")
    )
    items = _catalogue(products).groupBy(KEY).agg(F.count(F.lit(1)).alias("items"))
    return users.join(items, KEY).select(
        KEY, "prev_price", "price", "users", "items", (F.col("users") * F.col("items")).alias("alert_rows")
    )


def coded_matches(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose product has a latest row meeting the coded rule."""
    moved = changes.where(F.col("price_diff_percent").isNotNull())
    moved = moved.groupBy(KEY).agg(F.min("price_diff_percent").alias("price_diff_percent"))
    return moved.join(_thresholds(subscriptions), KEY).where(
        coded_rule(F.col("price_diff_percent"), F.col("discount_percent"))
    )


def alerts_as_coded(history: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """User alerts under the legacy rule (fires on rises)."""
    return alerts_for_matches(coded_matches(hist.latest_price_change(history), subscriptions), products, subscriptions)


def alert_rule_diff(history: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Alerts that exist under only one rule, tagged ``drop`` or ``as_coded``."""
    drop = price_drop_alerts(history, subscriptions, products).withColumn("in_drop", F.lit(True))
    coded = alerts_as_coded(history, subscriptions, products).withColumn("in_coded", F.lit(True))
    both = drop.join(coded, ALERT_COLUMNS, "full_outer")
    return both.where(F.col("in_drop").isNull() | F.col("in_coded").isNull()).select(
        *ALERT_COLUMNS,
        F.when(F.col("in_drop").isNotNull(), F.lit("drop")).otherwise(F.lit("as_coded")).alias("only_in"),
    )


def user_item_lists(alerts: DataFrame) -> DataFrame:
    """One row per alerted user: distinct ``(goods_name, link)`` items in code-point order."""
    return (
        alerts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(F.struct("goods_name", "link"))).alias("items"))
    )


def _escape_sql(column: str, specials: str) -> str:
    """SQL that puts a backslash before each character of ``specials`` in ``column``."""
    escaped = "".join("\\" + ch for ch in specials)
    return f"regexp_replace({column}, {raw('([' + escaped + '])')}, {raw(chr(92) + chr(92) + '$1')})"


def digest_text(items: str = "items", header: str = DEFAULT_HEADER, escape: bool = True) -> Column:
    """The message: ``header`` then, per item, a newline, a bullet and ``[name](link)``.

    ``items`` names an array of ``(goods_name, link)`` structs. Names are
    escaped for MarkdownV2 text and links for MarkdownV2 link targets.
    """
    name, link = "i.goods_name", "i.link"
    if escape:
        name, link = _escape_sql(name, MARKDOWN_TEXT_SPECIALS), _escape_sql(link, MARKDOWN_LINK_SPECIALS)
    lines = F.expr(f"array_join(transform({items}, i -> concat('\\n\u2022[', {name}, '](', {link}, ')')), '')")
    return F.concat(F.lit(header), lines)


def outbox_rows(item_lists: DataFrame, header: str = DEFAULT_HEADER, escape: bool = True) -> DataFrame:
    """One message per user: ``chat_id``, ``text`` and ``parse_mode``."""
    return item_lists.select(
        F.col("user_id").alias("chat_id"),
        digest_text("items", header, escape).alias("text"),
        F.lit(PARSE_MODE).alias("parse_mode"),
    )


def notification_outbox(
    history: DataFrame, subscriptions: DataFrame, products: DataFrame, header: str = DEFAULT_HEADER
) -> DataFrame:
    """Alert messages for the documented rule, ready for the outbox."""
    return outbox_rows(user_item_lists(price_drop_alerts(history, subscriptions, products)), header)


def crawl_start(datetime: Column) -> Column:
    """Start of the six-hour crawl window (04:00, 10:00, 16:00, 22:00) holding ``datetime``."""
    day = F.to_date(F.substring(datetime, 1, 10), "yyyy-MM-dd")
    hour = F.substring(datetime, 12, 2).try_cast("int")
    start_day = F.when(hour < 4, F.date_sub(day, 1)).otherwise(day)
    start_hour = (
        F.when(hour < 4, F.lit("22"))
        .when(hour < 10, F.lit("04"))
        .when(hour < 16, F.lit("10"))
        .when(hour < 22, F.lit("16"))
        .otherwise(F.lit("22"))
    )
    return F.when(
        day.isNotNull() & hour.isNotNull(),
        F.concat(F.date_format(start_day, "yyyy-MM-dd"), F.lit(" "), start_hour, F.lit(":00:00")),
    )


def crawl_number(datetime: Column) -> Column:
    """The crawl window holding ``datetime``, counted from 1970; four a day, from 04:00 on.

    A number is cheaper to group and to shuffle than the window's start as text.
    """
    hour = F.least(F.substring(datetime, 12, 2).try_cast("int"), F.lit(23))
    day = F.unix_date(F.substring(datetime, 1, 10).try_cast("date"))
    return F.when(hour.isNotNull(), day * 4 + F.floor((hour - 4) / 6).cast("int"))


def crawl_text(number: Column) -> Column:
    """The start of a numbered crawl as text."""
    hour = F.lpad((F.pmod(number, F.lit(4)) * 6 + 4).cast("string"), 2, "0")
    return F.concat(F.date_from_unix_date(F.floor(number / 4).cast("int")).cast("string"), F.lit(" "), hour, F.lit(":00:00"))


def crawl_steps(history: DataFrame) -> DataFrame:
    """Per product and crawl window: the newest price in the window and the one before it.

    The predecessor is the price at the product's previous distinct timestamp,
    whatever its age; it comes from the day-stitched predecessor computation,
    so no task holds a product's whole history.
    """
    points = hist.one_price_per_time(history).withColumn("rows", F.lit(1))
    stepped = hist.previous_distinct_price(points).withColumn("crawl_start", crawl_start(F.col("datetime")))
    newest_first = Window.partitionBy(KEY, "crawl_start").orderBy(F.col("datetime").desc())
    newest = stepped.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") == 1)
    return newest.select(
        KEY, "crawl_start", "datetime", "price", F.col("prev_distinct").alias("prev_price")
    ).where(F.col("crawl_start").isNotNull())


def crawl_replay_alerts(history: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Replay the drop rule crawl by crawl: whom each past crawl should have alerted."""
    steps = crawl_steps(history).where(
        F.col("prev_price").isNotNull() & (F.col("price") > 0) & (F.col("price") < F.col("prev_price"))
    )
    matches = steps.join(_thresholds(subscriptions), KEY).where(
        drop_rule(F.col("prev_price"), F.col("price"), F.col("discount_percent"))
    )
    return alerts_for_matches(matches, products, subscriptions, "crawl_start")


PRICE_DROP_ALERTS_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY vendor_code, datetime
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_code ORDER BY datetime DESC) AS step FROM points
), steps AS (
  SELECT vendor_code, max(CASE WHEN step = 1 THEN price END) AS price,
         max(CASE WHEN step = 2 THEN price END) AS prev
  FROM ranked WHERE step <= 2 GROUP BY vendor_code
)
SELECT DISTINCT s.user_id, p.goods_name, p.link
FROM steps c
JOIN subscriptions s ON s.vendor_code = c.vendor_code
JOIN products p ON p.vendor_code = c.vendor_code
WHERE s.discount_percent IS NOT NULL AND c.prev IS NOT NULL AND c.price > 0 AND c.price < c.prev
  AND CAST(c.prev - c.price AS HUGEINT) * 100 >= CAST(s.discount_percent AS HUGEINT) * c.prev
"""

ALERT_FANOUT_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY vendor_code, datetime
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_code ORDER BY datetime DESC) AS step FROM points
), steps AS (
  SELECT vendor_code, max(CASE WHEN step = 1 THEN price END) AS price,
         max(CASE WHEN step = 2 THEN price END) AS prev
  FROM ranked WHERE step <= 2 GROUP BY vendor_code
), users AS (
  SELECT c.vendor_code, c.prev AS prev_price, c.price, count(DISTINCT s.user_id) AS users
  FROM steps c JOIN subscriptions s ON s.vendor_code = c.vendor_code
  WHERE s.discount_percent IS NOT NULL AND c.prev IS NOT NULL AND c.price > 0 AND c.price < c.prev
    AND CAST(c.prev - c.price AS HUGEINT) * 100 >= CAST(s.discount_percent AS HUGEINT) * c.prev
  GROUP BY c.vendor_code, c.prev, c.price
), items AS (
  SELECT vendor_code, count(*) AS items FROM (SELECT DISTINCT vendor_code, goods_name, link FROM products)
  GROUP BY vendor_code
)
SELECT u.vendor_code, u.prev_price, u.price, u.users, i.items, u.users * i.items AS alert_rows
FROM users u JOIN items i ON i.vendor_code = u.vendor_code
"""

ALERTS_AS_CODED_SQL = """
WITH steps AS (
  SELECT vendor_code, datetime, price,
         (CAST(lag(price) OVER (PARTITION BY vendor_code ORDER BY datetime, price) AS DOUBLE)
            / NULLIF(price, 0) - 1) * 100 AS pdp
  FROM price_history
), latest AS (
  SELECT * FROM (SELECT *, max(datetime) OVER (PARTITION BY vendor_code) AS newest FROM steps)
  WHERE datetime = newest
)
SELECT DISTINCT s.user_id, p.goods_name, p.link
FROM latest c
JOIN subscriptions s ON s.vendor_code = c.vendor_code
JOIN products p ON p.vendor_code = c.vendor_code
WHERE c.pdp <= -CAST(s.discount_percent AS DOUBLE)
"""

ALERT_RULE_DIFF_SQL = f"""
WITH a AS ({PRICE_DROP_ALERTS_SQL}), b AS ({ALERTS_AS_CODED_SQL})
SELECT *, 'drop' AS only_in FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'as_coded' AS only_in FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

USER_ITEM_LISTS_SQL = f"""
SELECT user_id, list_sort(list(struct_pack(goods_name := goods_name, link := link))) AS items
FROM ({PRICE_DROP_ALERTS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

NOTIFICATION_OUTBOX_SQL = f"""
SELECT user_id AS chat_id,
       '{DEFAULT_HEADER.replace("'", "''")}' || string_agg(
         '{BULLET}[' || regexp_replace(goods_name, '([_*\\[\\]()~`>#+\\-=|{{}}.!\\\\])', '\\\\\\1', 'g')
         || '](' || regexp_replace(link, '([)\\\\])', '\\\\\\1', 'g') || ')', ''
         ORDER BY goods_name, link) AS text,
       'MarkdownV2' AS parse_mode
FROM ({PRICE_DROP_ALERTS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

CRAWL_REPLAY_ALERTS_SQL = """
WITH points AS (
  SELECT vendor_code, datetime, max(price) AS price FROM price_history GROUP BY vendor_code, datetime
), stepped AS (
  SELECT *, lag(price) OVER (PARTITION BY vendor_code ORDER BY datetime) AS prev,
         CAST(datetime AS TIMESTAMP) - INTERVAL 4 HOUR AS shifted
  FROM points
), windowed AS (
  SELECT *, strftime(date_trunc('day', shifted) + INTERVAL 4 HOUR
                     + to_hours(CAST(floor(hour(shifted) / 6) * 6 AS INTEGER)), '%Y-%m-%d %H:%M:%S') AS crawl_start
  FROM stepped
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vendor_code, crawl_start ORDER BY datetime DESC) AS rn
                 FROM windowed) WHERE rn = 1
)
SELECT DISTINCT c.crawl_start, s.user_id, p.goods_name, p.link
FROM newest c
JOIN subscriptions s ON s.vendor_code = c.vendor_code
JOIN products p ON p.vendor_code = c.vendor_code
WHERE s.discount_percent IS NOT NULL AND c.prev IS NOT NULL AND c.price > 0 AND c.price < c.prev
  AND CAST(c.prev - c.price AS HUGEINT) * 100 >= CAST(s.discount_percent AS HUGEINT) * c.prev
"""
