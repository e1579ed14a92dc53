"""Table access and settings that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 500
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
CUT = "spark.sql.leafNodeDefaultParallelism"


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, reading only ``columns`` when they are given."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def nested(rows: DataFrame) -> DataFrame:
    """``rows`` with all columns inside one struct ``doc``, so that added columns clash with none."""
    return rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("doc"))


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python a few hundred at a time, so one batch of long texts fits in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def row_ids(spark: SparkSession) -> Column:
    """A number for each row, the same each time that stored rows are read.

    It follows from how Spark cuts files into tasks, and that from the number of cores at
    the moment. The cut is therefore fixed for the session, or an executor lost between
    two scans would give the rows other numbers.
    """
    if not spark.conf.get(CUT, None):
        spark.conf.set(CUT, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()


def checked_broadcast(small: DataFrame, most_bytes: int = 100_000_000) -> DataFrame:
    """``small`` marked for broadcast if its rows, as JSON text, take at most ``most_bytes``.

    For tables that come from a checkpoint or a small scan, so that measuring them is
    cheap. Beyond the bound the join is left to the planner; results are equal.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0]
    return F.broadcast(small) if (size or 0) <= most_bytes else small


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids ``(doc_id, y)``, the same ones on every run.

    Rows without an id or label are left out and an id labelled twice counts
    once, with its highest label. The order of a hash of the id picks the
    sample, so it is independent of how the table is stored.
    """
    one = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    )
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def slices(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes, each but the last ending with white space."""
    start = 0
    while start < len(text):
        space = WHITE_SPACE.search(text, start + size)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def per_text(function: Callable[[Iterable], list], kind: str, text: Column | str) -> Column:
    """``function`` of each batch of texts as a column of SQL type ``kind``.

    For a struct, ``function`` gives one tuple per text. The column counts as
    nondeterministic so that the planner evaluates it once per row and never
    copies it into a filter.
    """
    names = [part.split()[0] for part in kind.split(", ")] if " " in kind else None

    @F.pandas_udf(kind)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(function(texts), index=texts.index)

    @F.pandas_udf(kind)
    def apply_struct(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(function(texts), columns=names, index=texts.index)

    return (apply_struct if names else apply).asNondeterministic()(text)


def arrays(batches: Iterable[pa.RecordBatch], rows: int = 200_000) -> Iterator[dict[str, np.ndarray]]:
    """Arrow batches of numbers gathered into numpy columns of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if len(held) * held[0].num_rows >= rows:
            yield _columns(held)
            held = []
    if sum(b.num_rows for b in held):
        yield _columns(held)


def _columns(held: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    whole = pa.Table.from_batches(held)
    return {name: whole[name].to_numpy() for name in whole.column_names}
