"""The service's stored tables and how runs write to them.

Layout under one root folder::

    <root>/price_history/run_id=<run>/part-*.parquet
    <root>/products/run_id=<run>/...
    <root>/subscriptions/run_id=<run>/...
    <root>/observations/run_id=<run>/...   extracted pages behind the history rows
    <root>/rejects/run_id=<run>/...        pages a run could not use, with reasons
    <root>/alerts/run_id=<run>/...         who hears of what in a run that caught up
    <root>/outbox/run_id=<run>/...         messages a run produced

Every run overwrites its own ``run_id`` folder, so a retried run replaces exactly its
own rows, even if it now has none, and rows of other runs are never touched. Each write
ends with a numbered mark under ``<root>/_runs/<table>``, so runs have an order that does not
depend on their names.

Compaction writes the rows of all runs so far into one folder beside the table,
``<root>/<table>__folded/<name>``, and then sets a mark that names it under
``<root>/_current/<table>``. Until that mark is set, readers see the table as it was; from
then on they take folded runs from there, and runs written since from their own folders.
Tables of fetches are also parted by day. Readers pass the declared schema and drop the
columns of run and day.
"""

from __future__ import annotations

import uuid
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch import schemas
from pricewatch.plans.marks import mark, marks, names_in
from pricewatch.sources.tables import exists

RUN = "run_id"
INITIAL_RUN = "initial"
# Tables whose rows are fetches, and the column by which their files are parted.
BY_DAY = ("observations", "rejects")
DAY = "day"
# The label of a mark that says that no folder of folded runs counts any more.
UNFOLDED = "none"

TABLE_SCHEMAS = {
    **schemas.STORED,
    "observations": schemas.OBSERVATION,
    "rejects": schemas.REJECT,
    "alerts": schemas.ALERT,
    "outbox": T.StructType([f for f in schemas.OUTBOX.fields if f.name != RUN]),
    "request_outcomes": schemas.REQUEST_OUTCOME,
    "chart_answers": schemas.CHART_ANSWER,
    "latest_state": schemas.LATEST_STATE,
    "chart_points": schemas.CHART_POINT,
}

# Sort order inside written files, so scans can skip row groups by product.
SORT_KEYS = {
    "price_history": ["vendor_code", "datetime"],
    "observations": ["link", "fetched_at"],
    "products": ["vendor_code", "link"],
    "subscriptions": ["vendor_code", "user_id"],
    "rejects": ["link", "fetched_at"],
    "alerts": ["user_id"],
    "outbox": ["chat_id"],
    "request_outcomes": ["request_id"],
    "chart_answers": ["request_id"],
    "latest_state": ["vendor_code"],
    "chart_points": ["vendor_code", "datetime"],
}


def path_of(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _run_folder(root: str, name: str, run_id: str) -> str:
    return f"{path_of(root, name)}/{RUN}={quote(run_id, safe='')}"


def _with_runs(name: str) -> T.StructType:
    """The table's columns with those by which its files are parted."""
    parted = [T.StructField(DAY, T.DateType(), True)] if name in BY_DAY else []
    return T.StructType([*TABLE_SCHEMAS[name].fields, *parted, T.StructField(RUN, T.StringType(), True)])


def _mark_folder(root: str, kind: str, name: str) -> str:
    return f"{root.rstrip('/')}/{kind}/{name}"


def written_order(spark: SparkSession, root: str, name: str) -> dict[str, list[int]]:
    """The numbers under which each run of a table was written, more than one if it was retried."""
    order: dict[str, list[int]] = {}
    for number, run in marks(spark, _mark_folder(root, "_runs", name)):
        order.setdefault(run, []).append(number)
    return order


def _folded(spark: SparkSession, root: str, name: str) -> tuple[str, int] | None:
    """The current folder of folded runs, and the number up to which it holds what was written."""
    current = marks(spark, _mark_folder(root, "_current", name))
    if not current or current[-1][1] == UNFOLDED:
        return None
    return f"{path_of(root, name)}__folded/{current[-1][1]}", int(current[-1][1].split("-")[0])


def _scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of a stored table with the columns by which its files are parted."""
    schema, path = _with_runs(name), path_of(root, name)
    folded = _folded(spark, root, name)
    if folded is None:
        if not exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)
    order = written_order(spark, root, name)
    newer = [run for run in runs_of(spark, root, name) if order.get(run, [folded[1] + 1])[-1] > folded[1]]
    rows = spark.read.schema(schema).parquet(folded[0])
    if not newer:
        return rows
    own = spark.read.schema(schema).option("basePath", path).parquet(*(_run_folder(root, name, run) for run in newer))
    return rows.where(~F.col(RUN).isin(newer)).unionByName(own)


def read_runs(spark: SparkSession, root: str, name: str, days: list[date] | None = None) -> DataFrame:
    """A stored table with its ``run_id`` column; empty if nothing was written yet.

    For tables of fetches, ``days`` limits what is read to files of those days.
    """
    rows = _scan(spark, root, name)
    if days is not None:
        rows = rows.where(F.col(DAY).isin(days))
    return rows.select(*TABLE_SCHEMAS[name].fieldNames(), RUN)


def read_stored(
    spark: SparkSession, root: str, name: str, exclude_run: str | None = None, days: list[date] | None = None
) -> DataFrame:
    """A stored table under its declared schema, optionally without one run's rows."""
    rows = read_runs(spark, root, name, days)
    if exclude_run is not None:
        rows = rows.where(F.col(RUN) != F.lit(exclude_run))
    return rows.select(*TABLE_SCHEMAS[name].fieldNames())


def write_run(df: DataFrame, root: str, name: str, run_id: str) -> int:
    """Write ``df`` as run ``run_id`` of table ``name``, replacing that run's earlier rows.

    Returns the number of this write in the order of all writes to the table.
    """
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])
    rows = _parted(rows, name).write.mode("overwrite")
    (rows.partitionBy(DAY) if name in BY_DAY else rows).parquet(_run_folder(root, name, run_id))
    return mark(df.sparkSession, _mark_folder(root, "_runs", name), run_id)


def _parted(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` sorted as their files keep them, with their day if files are parted by it."""
    if name in BY_DAY:
        return rows.withColumn(DAY, F.to_date("fetched_at")).sortWithinPartitions(DAY, *SORT_KEYS[name])
    return rows.sortWithinPartitions(*SORT_KEYS[name])


def is_written(spark: SparkSession, root: str, name: str, run_id: str) -> bool:
    """Whether run ``run_id`` of table ``name`` was written to the end, be it without rows."""
    return exists(spark, f"{_run_folder(root, name, run_id)}/_SUCCESS")


def create_tables(
    spark: SparkSession,
    root: str,
    history: DataFrame | None,
    products: DataFrame | None,
    subscriptions: DataFrame | None,
) -> None:
    """Create or reset the stored tables under ``root`` from the given rows.

    A table given as ``None`` is left as it is (or absent).
    """
    for name, df in (("price_history", history), ("products", products), ("subscriptions", subscriptions)):
        if df is None:
            continue
        schema = TABLE_SCHEMAS[name]
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn(
            RUN, F.lit(INITIAL_RUN)
        )
        rows.sortWithinPartitions(*SORT_KEYS[name]).write.mode("overwrite").partitionBy(RUN).parquet(
            path_of(root, name)
        )
        if _folded(spark, root, name):
            mark(spark, _mark_folder(root, "_current", name), UNFOLDED)
        mark(spark, _mark_folder(root, "_runs", name), INITIAL_RUN)


def column_profile(spark: SparkSession, given: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: declared type, row count and NULL count, in one pass per table."""
    parts = []
    for name, df in given.items():
        schema = TABLE_SCHEMAS[name]
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}") for f in schema.fields],
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col("row_count").alias("row_count"),
                                F.col(f"n_{f.name}").alias("null_count"),
                            )
                            for f in schema.fields
                        ]
                    )
                ).alias("c")
            ).select("c.*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def runs_of(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run ids of a stored table, from its partition folder names (no data is read).

    Spark escapes characters such as ``:`` in folder names; they are unescaped here.
    """
    names = names_in(spark, path_of(root, name))
    return sorted(unquote(n[len(RUN) + 1:]) for n in names if n.startswith(RUN + "="))


def compact_table(
    spark: SparkSession, root: str, name: str = "price_history", files: int | None = None
) -> list[str]:
    """Rewrite a table made of many small appends into ``files`` large sorted files.

    ``files`` follows from the table's size unless given. Every row keeps its run.

    The rows are range-partitioned on the sort keys, so one very large product
    still spreads over several files, written beside the table, and counted. Only
    then does a mark make the new folder current. A stop before that changes
    nothing, and runs written or retried meanwhile count from their own folders.
    Returns the folders that no new reader uses; nothing is deleted here.
    """
    order = written_order(spark, root, name)
    runs, before = runs_of(spark, root, name), _folded(spark, root, name)
    for run in runs:
        if run not in order:  # written by other means than write_run
            order[run] = [mark(spark, _mark_folder(root, "_runs", name), run)]
    upto = max((numbers[-1] for numbers in order.values()), default=0)
    rows = _scan(spark, root, name)
    if files is None:
        size = _size_of(spark, path_of(root, name)) + (_size_of(spark, before[0]) if before else 0)
        files = max(1, int(size // (128 * 1024 * 1024)) + 1)
    folder = f"{upto:012d}-{uuid.uuid4().hex[:12]}"
    target, keys = f"{path_of(root, name)}__folded/{folder}", SORT_KEYS[name]
    ranged = rows.repartitionByRange(files, *keys).sortWithinPartitions(*([DAY] if name in BY_DAY else []), *keys)
    (ranged.write.partitionBy(DAY) if name in BY_DAY else ranged.write).parquet(target)
    expected, written = rows.count(), spark.read.schema(_with_runs(name)).parquet(target).count()
    if written != expected:
        raise RuntimeError(f"compaction of {name} wrote {written} rows, expected {expected}")
    mark(spark, _mark_folder(root, "_current", name), folder)
    return [*(_run_folder(root, name, run) for run in runs if order[run][-1] <= upto), *([before[0]] if before else [])]


def _size_of(spark: SparkSession, path: str) -> int:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength())


def store_roundtrip(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create the three tables under ``target`` from the tables in ``root``, read them
    back under their declared schemas, and profile every column of what was read.

    ``target`` defaults to a fresh folder under the session's shared folder.
    """
    from pricewatch.session import fresh_dir
    from pricewatch.sources.tables import read_table

    target = target or fresh_dir(spark, "store")
    given = {name: read_table(spark, root, name) for name in schemas.STORED}
    create_tables(spark, target, given["price_history"], given["products"], given["subscriptions"])
    back = {name: read_stored(spark, target, name) for name in schemas.STORED}
    return column_profile(spark, back)
