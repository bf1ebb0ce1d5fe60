"""Incremental upsert jobs that write only new and changed rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfledger.functions.dates import is_in_dates, month_start
from shelfledger.operators.balances import CHANGE_ORDER
from shelfledger.operators.batches import count_by_day, split_by_time
from shelfledger.operators.cleaning import parse_readings
from shelfledger.operators.dedup import deduplicate_by_key, union_all
from shelfledger.operators.joins import prefilter_by_batch_keys
from shelfledger.operators.parts import transform_by_key
from shelfledger.operators.series import latest_points, filter_valid_records
from shelfledger.schema import KEY, SERIES_KEY, YEAR_AND_MONTH
from shelfledger.sources.keyed_table import KeyedTable
from shelfledger.sources.tables import BALANCE_CHANGES, STOCK_HISTORY, STOCK_LOGS
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)


def history_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the history table, partitioned by year and month; ``updated`` flags raised values."""
    schema = (
        "ItemCode string, WhsCode string, RecordDate date, OnHand double, updated boolean,"
        " Year int, month_start date"
    )
    return KeyedTable(
        spark, f"{base_dir}/upserted_history", schema, KEY, YEAR_AND_MONTH
    )


def upsert_max_readings(table: KeyedTable, readings: DataFrame) -> int:
    """Upsert readings: insert new keys and update keys whose stored value is smaller.

    Uses the maximum reading per key and ignores nulls. Only stored dates present in ``readings``
    are scanned. The upsert is idempotent.
    Returns the committed version.
    """
    existing = table.read_versions()
    if table.version() is not None:
        daily_counts = count_by_day(readings, "RecordDate")
        days = daily_counts.keys() - {None}
        month_filter = is_in_dates("month_start", {day.replace(day=1) for day in days})
        existing = existing.filter(month_filter & is_in_dates("RecordDate", days))
        existing = prefilter_by_batch_keys(
            existing, readings, KEY, sum(daily_counts.values())
        )
    union_inputs = [
        readings.select(*KEY, "OnHand"),
        existing.selectExpr(*KEY, "OnHand AS stored"),
    ]
    return table.commit(
        transform_by_key(
            union_all(union_inputs, allow_missing=True),
            SERIES_KEY,
            _select_readings_to_upsert,
        )
    )


def _select_readings_to_upsert(figures: DataFrame) -> DataFrame:
    """Return the maximum reading for each key whose ``stored`` value is missing or smaller."""
    return (
        figures.groupBy(KEY)
        .agg(F.max("OnHand").alias("OnHand"), F.max("stored").alias("stored"))
        .filter("OnHand > stored OR (OnHand IS NOT NULL AND stored IS NULL)")
        .selectExpr("*", "stored IS NOT NULL AS updated", "year(RecordDate) AS Year")
        .select("*", month_start("RecordDate"))
    )


def upsert_log_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log readings into the history table without rebuilding it.

    The first run seeds the table from the stock history. Returns all rows, each with its
    ``outcome`` for this run: ``inserted``, ``updated`` or ``kept``.
    """
    table = history_table(spark, output_folder(spark, output_dir))
    if table.version() is None:
        upsert_max_readings(
            table, filter_valid_records(STOCK_HISTORY.read(spark, data_dir))
        )
    version = upsert_max_readings(
        table, parse_readings(STOCK_LOGS.read(spark, data_dir))
    )

    counts = table.written_in(version).selectExpr(
        "count_if(NOT updated)", "count_if(updated)"
    )
    log.info("inserted %d rows, updated %d", *counts.first())
    outcome = (
        when(col("version") != version, "kept")
        .when(col("updated"), "updated")
        .otherwise("inserted")
    )
    return table.read(with_version=True).select(
        *KEY, "OnHand", outcome.alias("outcome")
    )


def current_stock_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table that holds the current balance of each series.

    Removed balances are kept as tombstones so that an older change cannot restore them.
    """
    schema = (
        "ItemCode string, WhsCode string, OnHand double, RecordDate date,"
        " changed_at timestamp_ntz, change_id bigint, removed boolean"
    )
    return KeyedTable(spark, f"{base_dir}/current_stock", schema, SERIES_KEY)


def merge_changes(table: KeyedTable, changes: DataFrame) -> int:
    """Merge one batch of the change feed, applying only changes newer than the stored row.

    Batches can therefore arrive out of order or be replayed. Returns the committed version.
    """
    change_date = col("changed_at").cast("date")
    incoming = changes.withColumn("RecordDate", change_date).select(table.columns)
    existing = prefilter_by_batch_keys(
        table.read_versions(), incoming, SERIES_KEY, incoming.count()
    )
    combined = union_all([incoming, existing.drop("deleted")], allow_missing=True)
    # Only stored rows have a version, so they take precedence over a redelivered change.
    latest = deduplicate_by_key(combined, SERIES_KEY, [*CHANGE_ORDER, "version"])
    return table.commit(latest.filter("version IS NULL"))


def apply_balance_changes(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the current-stock table in batches, and return the active rows.

    The first run seeds the table with the latest record of each series in the stock history;
    those rows have no ``change_id``.
    """
    table = current_stock_table(spark, output_folder(spark, output_dir))
    if table.version() is None:
        opening_balances = latest_points(STOCK_HISTORY.read(spark, data_dir))
        opening_balances = opening_balances.withColumn("removed", lit(False))
        table.commit(
            table.read().unionByName(opening_balances, allowMissingColumns=True)
        )
    for batch in split_by_time(
        BALANCE_CHANGES.read(spark, data_dir), "arrived_at", batches
    ):
        merge_changes(table, batch)
    return table.read().filter(~col("removed")).drop("changed_at", "removed")
