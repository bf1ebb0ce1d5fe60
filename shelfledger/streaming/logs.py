"""Streaming jobs for the manually entered stock log.

Each ``start_...`` function accepts any stream of log rows and writes its tables and checkpoint
under ``folder``; restarting with the same folder resumes the query. Each ``stream_...`` job replays
the stored log through one of them, ``files_per_batch`` at a time, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.dates import month_start
from shelfledger.functions.jumps import ABS_JUMP, REL_JUMP, STANDARD_RULE, JumpRule
from shelfledger.functions.literals import date_literal
from shelfledger.operators.cleaning import (
    RAW_TEXT_COLUMNS,
    to_history_schema,
    is_valid_reading,
    parse_raw_columns,
    parse_readings,
)
from shelfledger.operators.dedup import max_on_hand_per_key, union_all
from shelfledger.operators.parts import (
    group_sizes,
    repartition_sorted,
    split_reducible_groups,
)
from shelfledger.operators.series import date_window, series_window
from shelfledger.plans.upserts import history_table, upsert_max_readings
from shelfledger.schema import KEY, SERIES_KEY, YEAR_AND_MONTH
from shelfledger.sources.folders import literally
from shelfledger.sources.keyed_table import KeyedTable
from shelfledger.sources.parquet import replace_partitions
from shelfledger.sources.tables import STOCK_LOGS
from shelfledger.streaming.feeds import for_each_batch, replay
from shelfledger.streaming.journal import Journal
from shelfledger.streaming.reach import Reach
from shelfledger.workspace import output_folder

SORTED_LOGS_TABLE = "sorted_logs"
CLEAN_SCHEMA = (
    "log_id bigint, ItemCode string, WhsCode string, RecordDate date, OnHand double"
)

# Input years have at most four digits, so this year sorts after every reading.
_SENTINEL_YEAR = 10_000


def stream_clean_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and parse log rows as they arrive, writing each entry exactly once."""
    folder = output_folder(spark, output_dir)
    logs = replay(spark, STOCK_LOGS, data_dir, folder, files_per_batch)
    start_cleaning(logs, folder).awaitTermination()
    return read_clean_logs(spark, folder)


def read_clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid entries written so far by `start_cleaning`."""
    reader = spark.read.schema(f"{CLEAN_SCHEMA}, verdict string, batch bigint")
    entries = reader.parquet(literally(f"{folder}/{SORTED_LOGS_TABLE}"))
    return entries.filter("verdict = 'clean'").drop("batch", "verdict")


def start_cleaning(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that routes valid rows to ``verdict=clean`` and others to ``verdict=left_out``.

    Rejected rows retain the raw record in ``as_sent``. A row can be redelivered at any time, but
    always with the same ``logged_at``, so a batch is deduplicated only against earlier rows from
    the same days. Each batch writes its own pair of partitions, which a retry overwrites.
    """
    schema = "log_id bigint, batch bigint"
    journal = Journal(
        logs.sparkSession, f"{folder}/log_journal", schema, ["log_id", "batch"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint").alias("batch")
        day = col("logged_at").cast("date").alias("day")
        journal_batch = journal.record(batch.select("log_id", batch_id_col, day))
        prior_entries = journal.on_days(journal_batch.days).filter(
            col("batch") < batch_id
        )
        seen = journal_batch.narrow(prior_entries, ["log_id"])
        new_logs = batch.distinct().join(seen, "log_id", "left_anti")
        entries = with_verdict(new_logs).select("*", batch_id_col)
        replace_partitions(
            entries, f"{folder}/{SORTED_LOGS_TABLE}", ["verdict", "batch"]
        )

    return for_each_batch(logs, write_batch, f"{folder}/checkpoints/cleaning", interval)


def with_verdict(logs: DataFrame) -> DataFrame:
    """Parse rows and label them ``clean`` or ``left_out``, keeping raw rejects in ``as_sent``."""
    return parse_raw_columns(logs.withColumn("as_sent", struct("*"))).select(
        "log_id",
        *KEY,
        "OnHand",
        when(~is_valid_reading(), col("as_sent")).alias("as_sent"),
        when(is_valid_reading(), "clean").otherwise("left_out").alias("verdict"),
    )


def stream_upsert_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming readings into the history, keeping the maximum value per series and day."""
    folder = output_folder(spark, output_dir)
    logs = replay(spark, STOCK_LOGS, data_dir, folder, files_per_batch)
    start_upserting(logs, folder).awaitTermination()
    return to_history_schema(history_table(spark, folder).read())


def start_upserting(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into the same table as the batch upsert job."""
    table = history_table(logs.sparkSession, folder)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_max_readings(table, parse_readings(batch))

    checkpoint = f"{folder}/checkpoints/upserting"
    return for_each_batch(
        logs.select(RAW_TEXT_COLUMNS), upsert_batch, checkpoint, interval
    )


def stream_repair(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Repair outliers on arrival, recomputing the next day after a late or corrected reading."""
    folder = output_folder(spark, output_dir)
    logs = replay(spark, STOCK_LOGS, data_dir, folder, files_per_batch)
    start_repairing(logs, folder, JumpRule(abs_jump, rel_jump)).awaitTermination()
    return read_repaired(spark, folder)


def repaired_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of readings with their raw, previous raw and repaired values.

    Each series also has a sentinel row, dated after all readings and with no value of its own.
    Its ``prev_value`` holds the last reading of the series.
    """
    schema = (
        "ItemCode string, WhsCode string, RecordDate date,"
        " raw_value double, prev_value double, OnHand double, Year int, month_start date"
    )
    return KeyedTable(spark, f"{folder}/repaired_readings", schema, KEY, YEAR_AND_MONTH)


def read_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw and repaired values written so far by `start_repairing`."""
    readings = repaired_table(spark, folder).read().filter(col("Year") < _SENTINEL_YEAR)
    return readings.select(*KEY, "raw_value", "OnHand")


def start_repairing(
    logs: DataFrame,
    folder: str,
    rule: JumpRule = STANDARD_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the repaired table.

    Each series is read back only to its earliest reading in the batch. The preceding value can be
    arbitrarily old, but the next stored row (possibly the sentinel) holds it in ``prev_value``.
    """
    table = repaired_table(logs.sparkSession, folder)

    def repair_batch(batch: DataFrame, _batch_id: int) -> None:
        readings = parse_readings(batch)
        # Persist the summary so that its three uses do not each reparse the batch.
        summary = _series_summary(readings).persist()
        try:
            if not (lookback := Reach.of(summary, "first_day")):
                return
            partition_filter = col("month_start") >= date_literal(
                lookback.earliest_day.replace(day=1)
            )
            stored = lookback.with_start_day(
                table.read_versions().filter(partition_filter)
            )
            stored = stored.filter(col("RecordDate") >= col("start_day"))
            table.commit(restated_rows(readings, stored, rule, summary))
        finally:
            summary.unpersist()

    checkpoint = f"{folder}/checkpoints/repairing"
    return for_each_batch(
        logs.select(RAW_TEXT_COLUMNS), repair_batch, checkpoint, interval
    )


def _series_summary(readings: DataFrame) -> DataFrame:
    """Return the ``first_day``, reading count and approximate distinct day count per series."""
    day = when(col("OnHand").isNotNull(), col("RecordDate")).alias("day")
    by_series = readings.select(*SERIES_KEY, day).groupBy(SERIES_KEY)
    return by_series.agg(F.min("day").alias("first_day"), *group_sizes("day"))


def restated_rows(
    readings: DataFrame,
    stored: DataFrame,
    rule: JumpRule,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``readings`` insert or update in the repaired table.

    ``stored`` must hold each series' row versions from at least its earliest new reading onward.
    ``summary`` is an optional precomputed `_series_summary` of ``readings``.

    A single shuffle by series is used both to select each day's value and to compare it with the
    previous one. Only series with many readings per day are pre-aggregated before that shuffle.
    """
    sizes = _series_summary(readings) if summary is None else summary
    regular, regular_row_count, reducible = split_reducible_groups(
        readings, SERIES_KEY, sizes
    )
    incoming = (
        regular
        if reducible is None
        else regular.unionByName(max_on_hand_per_key(reducible))
    )
    # Drop null readings with explode: a filter would be pushed down and parse each string again.
    raw_value = explode(when(col("OnHand").isNotNull(), array("OnHand"))).alias(
        "raw_value"
    )
    inputs = [
        incoming.select(*KEY, raw_value),
        stored.select(
            *KEY, "raw_value", col("prev_value").alias("stored_prev"), "version"
        ),
    ]
    rows = repartition_sorted(
        union_all(inputs, allow_missing=True),
        SERIES_KEY,
        ["RecordDate"],
        regular_row_count,
    )

    # Stored values never decrease, so a day's last row is its latest version or a larger new value.
    ordered_window = series_window("RecordDate", "raw_value", "version")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stored_order = when(
        col("version").isNotNull(), struct("RecordDate", -col("version"))
    )
    daily = rows.select(
        "*",
        min_by("stored_prev", stored_order).over(full_window).alias("before_all"),
        lead("RecordDate").over(ordered_window).alias("next_date"),
    ).filter("NOT next_date <=> RecordDate")

    # Emit the sentinel row along with the last reading of a new series.
    sentinel_date = f"IF(next_date IS NULL AND version IS NULL, make_date({_SENTINEL_YEAR}, 1, 1), NULL)"
    stack_expr = (
        f"stack(2, RecordDate, raw_value, prev_value, {sentinel_date}, NULL, raw_value)"
    )
    return (
        daily.withColumn(
            "prev_value", coalesce(lag("raw_value").over(date_window()), "before_all")
        )
        .filter("version IS NULL OR NOT prev_value <=> stored_prev")
        .selectExpr(*SERIES_KEY, f"{stack_expr} AS (RecordDate, raw_value, prev_value)")
        .filter("RecordDate IS NOT NULL")
        .withColumn("OnHand", rule.repair(col("raw_value"), col("prev_value")))
        .select("*", year("RecordDate").alias("Year"), month_start("RecordDate"))
    )
