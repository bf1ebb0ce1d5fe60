"""Nightly snapshot job that adds each day's closing balances to the history."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfledger.functions.dates import business_day
from shelfledger.operators.balances import (
    explode_by_night,
    nightly_balances,
    get_effective_changes,
)
from shelfledger.sources.folders import list_names
from shelfledger.sources.parquet import (
    replace_partitions,
    read_with_schema_of,
    write_parquet,
)
from shelfledger.sources.tables import BALANCE_CHANGES
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)

SNAPSHOT_TABLE = "nightly_history"
DEFAULT_NIGHTS = (date(2025, 2, 1), date(2025, 2, 28))


def capture_nights(
    changes: DataFrame,
    table_path: str,
    first_night: date,
    last_night: date | None = None,
) -> DataFrame:
    """Write balance snapshots for one night or a range of nights, and return the stored rows.

    The table is partitioned by ``RecordDate``. Rerunning a night overwrites only its partition.
    """
    last_night = last_night or first_night
    if last_night < first_night:
        raise ValueError(
            f"the last night, {last_night}, is before the first, {first_night}"
        )
    spark = changes.sparkSession
    balances = nightly_balances(changes, first_night, last_night)
    nights = (
        first_night + timedelta(days=n)
        for n in range((last_night - first_night).days + 1)
    )
    partition_paths = (f"{table_path}/RecordDate={night}" for night in nights)
    files_before = {path: list_names(spark, path) for path in partition_paths}

    # Rebalancing writes one file for a small partition and splits a large one across tasks.
    replace_partitions(
        balances.hint("rebalance", "RecordDate"), table_path, ["RecordDate"]
    )
    # Partitions with no new rows were not overwritten, so clear their stale files explicitly.
    for path, files in files_before.items():
        if files and files == list_names(spark, path):
            write_parquet(balances.drop("RecordDate").limit(0), path)

    log.info("captured the nights %s to %s in %s", first_night, last_night, table_path)
    return read_with_schema_of(balances, table_path).filter(
        col("RecordDate").between(first_night, last_night)
    )


def nightly_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_night: date | None = None,
    last_night: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot all balances as of 23:00, when no goods move, into the stored history.

    Pass one night for the daily run, or both the first and last to backfill missed runs.
    """
    nights = [night for night in (first_night, last_night) if night] or DEFAULT_NIGHTS
    table_path = f"{output_folder(spark, output_dir)}/{SNAPSHOT_TABLE}"
    return capture_nights(BALANCE_CHANGES.read(spark, data_dir), table_path, *nights)


def stale_nights(
    spark: SparkSession,
    data_dir: str,
    first_night: date = DEFAULT_NIGHTS[0],
    last_night: date = DEFAULT_NIGHTS[1],
) -> DataFrame:
    """List the snapshots to reprocess because their effective changes arrived after 23:00.

    A snapshot last written before its ``complete_since`` is missing at least one late change.
    """
    effective_changes = get_effective_changes(
        BALANCE_CHANGES.read(spark, data_dir), first_night, last_night
    )
    is_late = business_day(col("arrived_at")) > col("RecordDate")
    return (
        explode_by_night(effective_changes.filter(is_late))
        .filter(is_late)
        .groupBy("RecordDate")
        .agg(
            count("*").alias("stale_balances"),
            F.max("arrived_at").alias("complete_since"),
        )
    )
