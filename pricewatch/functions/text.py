"""Column expressions for the text the service handles: whitespace, URLs,
thresholds and MarkdownV2 escaping. All are built-in Spark expressions, so they
run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)\A{_WS}+|{_WS}+\z"

# One or more ASCII digits and nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"

# An http(s) URL runs until the first Unicode whitespace character.
URL_PATTERN = r"(?U)https?://\S+"

# Characters MarkdownV2 requires escaped in message text, and in link targets.
MARKDOWN_TEXT_SPECIALS = r"_*[]()~`>#+-=|{}.!\\"
MARKDOWN_LINK_SPECIALS = r")\\"


def first_url(text: Column) -> Column:
    """The first ``http://`` or ``https://`` URL in ``text``, as typed; NULL if none."""
    url = F.regexp_extract(text, URL_PATTERN, 0)
    return F.when(url != "", url)


def url_host(url: Column) -> Column:
    """Lower-cased host: after ``://`` up to the first ``/``, ``?``, ``#`` or ``:``."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z]+://([^/?#:]*)", 1))


def host_in_domain(host: Column, domain: str) -> Column:
    """True when ``host`` is ``domain`` or one of its subdomains."""
    return (host == F.lit(domain)) | host.endswith("." + domain)


def ascii_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else."""
    return text.rlike(DIGITS_PATTERN)
