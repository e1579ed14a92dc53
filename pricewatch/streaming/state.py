"""Latest steps per product as a stream keeps them: in buckets, of which a batch rewrites only some.

Every batch writes the buckets that its observations touch into a folder of its own, and
then a small table of places: for each bucket, the batch that wrote it last. A batch that
is replayed starts from the places of the one before it, so it gives the same state again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators.history import KEY
from pricewatch.plans.cycle import merge_latest
from pricewatch.sources.tables import exists

BUCKETS = 64
PLACES = "bucket int, run string"


def _path(root: str, kind: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{kind}/{run_id}"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash(KEY), F.lit(buckets))


def _write(spark: SparkSession, root: str, run_id: str, steps: DataFrame, places: dict[int, str | None]) -> None:
    parted = steps.withColumn("bucket", _bucket(len(places))).repartition("bucket")
    parted.write.mode("overwrite").partitionBy("bucket").parquet(_path(root, "stream_state", run_id))
    rows = spark.createDataFrame(sorted(places.items()), PLACES).coalesce(1)
    rows.write.mode("overwrite").parquet(_path(root, "stream_places", run_id))


def places_of(spark: SparkSession, root: str, run_id: str) -> dict[int, str | None]:
    """For each bucket, the batch that holds it as of ``run_id``, or none if it is empty."""
    path = _path(root, "stream_places", run_id)
    if not exists(spark, path):
        raise RuntimeError(f"the state of the previous batch is missing: {path}")
    return {row.bucket: row.run for row in spark.read.schema(PLACES).parquet(path).collect()}


def first_state(
    spark: SparkSession, root: str, run_id: str, steps: DataFrame, observations: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Store ``steps`` merged with the first batch's ``observations``; returns them.

    ``buckets`` holds for as long as the stream goes on.
    """
    merged = merge_latest(steps, observations).checkpoint()
    held = {row[0] for row in merged.select(_bucket(buckets)).distinct().collect()}
    _write(spark, root, run_id, merged, {b: run_id if b in held else None for b in range(buckets)})
    return merged


def next_state(spark: SparkSession, root: str, before: str, run_id: str, observations: DataFrame) -> DataFrame:
    """Merge ``observations`` into the buckets that they touch, as of batch ``before``; returns those buckets."""
    places = places_of(spark, root, before)
    touched = {row[0] for row in observations.select(_bucket(len(places))).distinct().collect()}
    paths = [f"{_path(root, 'stream_state', places[b])}/bucket={b}" for b in sorted(touched) if places[b]]
    reader = spark.read.schema(schemas.LATEST_STATE)
    state = reader.parquet(*paths) if paths else spark.createDataFrame([], schemas.LATEST_STATE)
    merged = merge_latest(state, observations).checkpoint()
    _write(spark, root, run_id, merged, places | dict.fromkeys(touched, run_id))
    return merged
