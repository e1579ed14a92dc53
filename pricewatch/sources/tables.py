"""Scans of the stored tables and of the landed inputs, under declared schemas.

A table lives either as a single Parquet file or folder named ``<name>.parquet``
(landed data) or as a folder ``<name>`` written by :mod:`pricewatch.plans.store`,
possibly split into ``run_id=...`` partitions. Readers always pass the declared
schema and project it, so run columns and stray columns never leak out and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewatch import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet at ``path`` with ``schema`` and keep exactly its columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark itself reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Locate ``name`` under ``root``: the folder ``name`` if present, else ``name.parquet``."""
    stored = f"{root.rstrip('/')}/{name}"
    return stored if exists(spark, stored) else f"{stored}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    return read_parquet(spark, table_path(spark, root, name), schemas.ALL[name])


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
