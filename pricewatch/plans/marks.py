"""Small numbered marks on shared storage: what happened to a table, in order.

A mark is an empty file whose name holds its number and a label, so one listing reads them
all and a stop at any moment leaves either a whole mark or none. Two writers that take the
same number at once both see it and take higher ones.
"""

from __future__ import annotations

import random
import time
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from pricewatch.sources.tables import exists


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what ``folder`` holds, or none if there is no such folder."""
    if not exists(spark, folder):
        return []
    fs, place = _place(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(place)]


def marks(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """All marks in ``folder`` as ``(number, label)``, oldest first."""
    found = (name.partition(".") for name in names_in(spark, folder) if not name.startswith((".", "_")))
    return sorted((int(number), unquote(label)) for number, _, label in found)


def mark(spark: SparkSession, folder: str, label: str) -> int:
    """Add a mark after all others and return its number."""
    while True:
        number = max((n for n, _ in marks(spark, folder)), default=0) + 1
        fs, place = _place(spark, f"{folder}/{number:012d}.{quote(label, safe='')}")
        if fs.createNewFile(place) and sum(n == number for n, _ in marks(spark, folder)) == 1:
            return number
        fs.delete(place, False)
        time.sleep(random.random())
