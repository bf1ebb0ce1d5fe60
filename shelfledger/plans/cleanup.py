"""Standalone cleaning jobs that run on a whole table outside the full curation pipeline."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfledger.functions.dates import (
    ISO_DATE_FORMAT,
    TYPED_DATE_FORMAT,
    reformat_date,
)
from shelfledger.operators import wide
from shelfledger.operators.cleaning import (
    RAW_TEXT_COLUMNS,
    to_history_schema,
    rejection_reason,
    mark_discontinued,
)
from shelfledger.operators.dedup import deduplicate_by_key, union_all
from shelfledger.schema import HISTORY_COLUMNS, KEY, SERIES_KEY
from shelfledger.sources.parquet import write_parquet
from shelfledger.sources.sheets import Sheet, read_sheets
from shelfledger.sources.tables import STOCK_HISTORY, STOCK_LOGS
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)

SCREENED_LOGS_TABLE = "screened_logs"


def sheet_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all sheets to one row per non-null raw stock cell, with its row and column number."""

    def get_non_null_cells(sheet: Sheet) -> DataFrame:
        cells_df = wide.unpivot(sheet, wide.pack_cells(sheet, sheet.layout.stock))
        return cells_df.filter(col("onhand_text").isNotNull()).select(
            "row_no", "col_no", *RAW_TEXT_COLUMNS
        )

    return wide.transform_sheets(read_sheets(spark, data_dir), get_non_null_cells)


def drop_repeated_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sheet rows, keeping the first occurrence and counting the ``copies``.

    Rows with the same item code but different values are all kept.
    """
    deduplicated_df = wide.transform_sheets(
        read_sheets(spark, data_dir), wide.distinct_rows
    )
    return deduplicated_df.select("Year", "row_no", "ItemCode", "copies")


def flag_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``ValidFor`` to N on discontinued log entries, to distinguish them from missing data."""
    return mark_discontinued(STOCK_LOGS.read(spark, data_dir))


def reformat_dates(
    spark: SparkSession,
    data_dir: str,
    column: str = "recorddate",
    input_format: str = TYPED_DATE_FORMAT,
    output_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Convert each log entry's date string to ``output_format``, or null if it is unparseable."""
    logs_df = STOCK_LOGS.read_as_stored(spark, data_dir)
    dates_df = logs_df.select("log_id", col(column).alias("date_text")).distinct()
    return dates_df.withColumn(
        "iso_text", reformat_date("date_text", input_format, output_format)
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the history's missing committed, on-order, price and validity values with defaults."""
    return to_history_schema(STOCK_HISTORY.read(spark, data_dir))


def dedup_keep_lowest(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = tuple(KEY),
    order_by: str = "OnHand",
    descending: bool = False,
) -> DataFrame:
    """Deduplicate the history by key, by default keeping the lowest ``OnHand``, nulls first."""
    history_df = STOCK_HISTORY.read(spark, data_dir).select(HISTORY_COLUMNS)
    return deduplicate_by_key(history_df, keys, order_by, descending)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record of each series, breaking ties by the highest ``OnHand``."""
    history_df = STOCK_HISTORY.read(spark, data_dir).select(HISTORY_COLUMNS)
    return deduplicate_by_key(history_df, SERIES_KEY, ["RecordDate", "OnHand"])


def screen_logs(logs_df: DataFrame, path: str) -> DataFrame:
    """Write each distinct entry to the ``verdict=accepted`` or ``verdict=quarantined`` partition.

    Quarantined entries include a ``reason``. Returns the written table, or raises ``RuntimeError``
    if it does not contain every ``log_id`` exactly once.
    """
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = (
        logs_df.distinct()
        .withColumn("reason", rejection_reason())
        .withColumn("verdict", verdict)
    )
    written_df = write_parquet(validated_df, path, partition_by=["verdict"])

    reconciliation_df = union_all(
        df.select("log_id", lit(weight).alias("times_stored"))
        for df, weight in ((logs_df, 0), (written_df, 1))
    )
    counts_df = reconciliation_df.groupBy("log_id").agg(
        F.sum("times_stored").alias("times_stored")
    )
    if mismatch_count := counts_df.filter(col("times_stored") != 1).count():
        raise RuntimeError(
            f"{mismatch_count} log entries are not stored exactly once in {path}"
        )
    log.info("every log entry is stored exactly once in %s", path)
    return written_df


def quarantine_bad_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid log entries for manual correction; return their raw values and reasons."""
    path = f"{output_folder(spark, output_dir)}/{SCREENED_LOGS_TABLE}"
    written_df = screen_logs(STOCK_LOGS.read(spark, data_dir), path)
    return written_df.filter(col("verdict") == "quarantined").select(
        "log_id", "reason", *RAW_TEXT_COLUMNS
    )
