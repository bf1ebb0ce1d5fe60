"""Read tables as file streams and run a function on every micro-batch."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfledger.operators.batches import split_by_time
from shelfledger.sources.folders import (
    data_files,
    is_write_complete,
    is_folder,
    literally,
    fingerprint_marker,
)
from shelfledger.sources.parquet import write_parquet
from shelfledger.sources.tables import BALANCE_CHANGES, STOCK_LOGS, Table

# By default, a stored table is replayed in REPLAY_BATCHES batches, or more if a batch would
# otherwise exceed MAX_FILES_PER_BATCH.
REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000

_ARRIVAL_TIME_COLUMNS = {
    STOCK_LOGS.name: "logged_at",
    BALANCE_CHANGES.name: "arrived_at",
}

# State has one row per series and never expires, so use RocksDB to keep it off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using ``table``'s declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return table.rename(reader.parquet(literally(folder)))


def replay(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a stored table in batches of ``files_per_batch`` to backfill a streaming job.

    A table stored as a directory is streamed in place, so later runs pick up only new files.
    Spark cannot split a single file across micro-batches, so a single-file table is first staged
    in chunks under ``folder``.
    """
    source_path = table.path(data_dir)
    if not is_folder(spark, source_path):
        source_path = f"{folder}/feeds/{table.name}"
        _copy_to_landing(spark, table, data_dir, source_path)
    if files_per_batch is None:
        files = islice(
            data_files(spark, source_path), REPLAY_BATCHES * MAX_FILES_PER_BATCH
        )
        files_per_batch = math.ceil(sum(1 for _ in files) / REPLAY_BATCHES)
    return read_feed(spark, table, source_path, files_per_batch)


def _copy_to_landing(
    spark: SparkSession, table: Table, data_dir: str, landing_dir: str
) -> None:
    """Stage the table in chunks ordered by arrival time. A replaced source file is staged again."""
    df = table.read_as_stored(spark, data_dir)
    fingerprint = fingerprint_marker(spark, [table.path(data_dir)])
    chunks = split_by_time(df, _ARRIVAL_TIME_COLUMNS[table.name], REPLAY_BATCHES) or [
        df
    ]
    for index, chunk in enumerate(chunks):
        chunk_path = f"{landing_dir}/delivery_{index}{fingerprint}"
        if not is_write_complete(spark, chunk_path):
            write_parquet(chunk, chunk_path)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(df, batch_id)``, resuming from ``checkpoint``.

    The last batch may be reprocessed after a restart, so ``process_batch`` must be idempotent.
    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(stream.sparkSession, _STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set; a query copies them when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
