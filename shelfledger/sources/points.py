"""Read the stock history as daily points, the input to most audits and reports.

Computing the points and partitioning them by series takes two shuffles of the full history.
An on-disk cache bucketed by series incurs that cost once, so later jobs avoid both shuffles.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.parts import Transform, transform_by_key
from shelfledger.operators.series import daily_points
from shelfledger.schema import KEY, SERIES_KEY
from shelfledger.sources import folders
from shelfledger.sources.tables import STOCK_HISTORY

POINTS_FOLDER = "daily_points"
POINTS_SCHEMA = "ItemCode string, WhsCode string, RecordDate date, OnHand double"

# Prefix of the empty marker file whose name records the cache's bucket count.
_BUCKETS_MARKER = "_BUCKETS_"


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily points cached in ``data_dir``, or compute them if missing or stale."""
    cached = _read_copy_if_fresh(spark, data_dir)
    return (
        daily_points(STOCK_HISTORY.read(spark, data_dir)) if cached is None else cached
    )


def transform_points_by_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply ``transform`` to the daily points, as returned by `read_points`.

    ``keys`` is a subset of the key columns, and ``transform`` must process each group
    independently. Computing and transforming the points share one shuffle by ``keys`` into small
    tasks.
    """
    if (cached := _read_copy_if_fresh(spark, data_dir)) is not None:
        return transform_by_key(cached, keys, transform)
    history = STOCK_HISTORY.read(spark, data_dir)
    return transform_by_key(history, keys, lambda df: transform(daily_points(df)))


def _read_copy_if_fresh(spark: SparkSession, data_dir: str) -> DataFrame | None:
    path = f"{data_dir}/{POINTS_FOLDER}"
    names = folders.list_names(spark, path)
    if names and _history_fingerprint(spark, data_dir) in names:
        marker = next(name for name in names if name.startswith(_BUCKETS_MARKER))
        return _scan(spark, path, int(marker.removeprefix(_BUCKETS_MARKER)))
    return None


def write_bucketed_points(
    spark: SparkSession, data_dir: str, path: str, buckets: int
) -> DataFrame:
    """Overwrite the cache at ``path`` with one sorted file per bucket, and read it back."""
    fingerprint = _history_fingerprint(spark, data_dir)
    points = daily_points(STOCK_HISTORY.read(spark, data_dir)).repartition(
        buckets, *SERIES_KEY
    )
    writer = points.write.bucketBy(buckets, *SERIES_KEY).sortBy(*KEY)
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", "overwrite", path=folders.qualify_path(spark, path)
        )
    folders.write_marker(spark, path, f"{_BUCKETS_MARKER}{buckets}")
    folders.write_marker(spark, path, fingerprint)
    return _scan(spark, path, buckets)


def _history_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return folders.fingerprint_marker(spark, [STOCK_HISTORY.path(data_dir)])


def _scan(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({POINTS_SCHEMA}) USING parquet"
            f" CLUSTERED BY ({', '.join(SERIES_KEY)}) INTO {buckets} BUCKETS LOCATION {{path}}",
            path=folders.qualify_path(spark, path),
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark tracks bucketing only in the catalog.

    The table is dropped on exit, which removes the catalog entry but keeps the data files.
    """
    name = f"shelfledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
