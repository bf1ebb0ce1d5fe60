"""Flag manual stock counts that were logged during a stock movement."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.dates import is_in_dates
from shelfledger.functions.text import without_spaces
from shelfledger.operators.batches import count_by_day
from shelfledger.operators.dedup import union_all
from shelfledger.operators.ranges import with_previous_non_null
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.keyed_table import KeyedTable
from shelfledger.sources.tables import BALANCE_CHANGES, STOCK_LOGS
from shelfledger.streaming.feeds import for_each_batch, replay
from shelfledger.streaming.journal import JournalBatch, Journal
from shelfledger.workspace import output_folder

# A stock count is considered unreliable for this long after a change to its balance.
SETTLING_MINUTES = 60


def stream_counts_during_movement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream both feeds and flag entries logged within an hour after a change to their balance."""
    folder = output_folder(spark, output_dir)
    logs = replay(spark, STOCK_LOGS, data_dir, folder, files_per_batch)
    changes = replay(spark, BALANCE_CHANGES, data_dir, folder, files_per_batch)
    start_flagging(logs, changes, folder).awaitTermination()
    return flagged_table(spark, folder).read()


def flagged_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of flagged log entries, each with its latest preceding change."""
    schema = (
        "log_id bigint, ItemCode string, WhsCode string, logged_at timestamp_ntz,"
        " change_id bigint, changed_at timestamp_ntz"
    )
    return KeyedTable(spark, f"{folder}/counts_during_movement", schema, ["log_id"])


def start_flagging(
    logs: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the flagged counts, regardless of lag between the streams.

    A stream-stream join would match every count to every change in the preceding hour and, without
    a watermark, keep both feeds in state indefinitely. Instead, both feeds are written to one
    journal, and each batch re-evaluates the entries close in time to its own events.
    """
    spark = logs.sparkSession
    flagged = flagged_table(spark, folder)
    schema = "ItemCode string, WhsCode string, at timestamp_ntz, log_id bigint, change_id bigint"
    keys = [*SERIES_KEY, "log_id", "change_id"]
    journal = Journal(spark, f"{folder}/movement_journal", schema, keys)

    def update_flags(batch: DataFrame, _batch_id: int) -> None:
        dated_events = batch.withColumn("day", col("at").cast("date"))
        journal_batch = journal.record(dated_events, allow_copies=True)
        events = journal_batch.narrow(
            _events_to_match(journal, journal_batch), SERIES_KEY
        )
        flagged.commit(
            _match_recent_changes(
                events.withColumn("is_new", col("version") == journal_batch.version)
            )
        )

    checkpoint = f"{folder}/checkpoints/flagging"
    return for_each_batch(_timeline(logs, changes), update_flags, checkpoint, interval)


def counts_during_movement(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the same flags as `start_flagging` in batch mode, from two complete tables."""
    return _match_recent_changes(
        _timeline(logs, changes).distinct().withColumn("is_new", lit(True))
    )


def _timeline(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Union both feeds with event time ``at``; each row has either a log ID or a change ID."""
    key_cols = [without_spaces(key).alias(key) for key in SERIES_KEY]
    count_events = logs.dropna(subset=SERIES_KEY).select(
        *key_cols, col("logged_at").alias("at"), "log_id"
    )
    change_events = changes.select(
        *SERIES_KEY, col("changed_at").alias("at"), "change_id"
    )
    return union_all([count_events, change_events], allow_missing=True)


def _events_to_match(journal: Journal, batch: JournalBatch) -> DataFrame:
    """Return the counts whose flag ``batch`` may set or update, plus their candidate changes.

    Filtering by day alone avoids shuffling events. A count qualifies only if there is a change on
    the same or the previous day. For a count from an earlier batch, that change must be new.
    """
    changes = journal.on_days(_shift_days(batch.days, -1, 0, 1)).filter(
        "change_id IS NOT NULL"
    )
    latest_versions = changes.groupBy("day").agg(F.max("version")).collect()
    candidate_days = _shift_days((day for day, _ in latest_versions), 0, 1)
    recheck_days = _shift_days(
        (day for day, version in latest_versions if version == batch.version), 0, 1
    )
    counts = journal.on_days(candidate_days).filter("log_id IS NOT NULL")
    counts = counts.filter(
        (col("version") == batch.version) | is_in_dates("day", recheck_days)
    )
    lookback_days = _shift_days(count_by_day(counts, "day"), -1, 0)
    return union_all([counts, changes.filter(is_in_dates("day", lookback_days))])


def _shift_days(days: Iterable[date], *offsets: int) -> set[date]:
    return {day + timedelta(days=n) for day in days for n in offsets}


def _match_recent_changes(events: DataFrame) -> DataFrame:
    """As-of join each count to its latest preceding change within ``SETTLING_MINUTES``.

    Only pairs where at least one side ``is_new`` are returned. Skewed series are split across
    tasks, and each count matches at most one change. Events may be duplicated, though not heavily,
    and an event is new if any of its duplicates is.
    """
    order_cols = ["at", "log_id", "change_id"]
    projected = events.select(*SERIES_KEY, *order_cols, "is_new")
    change = when(col("change_id").isNotNull(), struct("change_id", "at", "is_new"))
    return (
        with_previous_non_null(
            projected, SERIES_KEY, order_cols, "change", change, last_copy_by="is_new"
        )
        .filter("log_id IS NOT NULL AND (is_new OR change.is_new)")
        .filter(f"at <= change.at + INTERVAL {SETTLING_MINUTES} MINUTES")
        .selectExpr(
            "log_id",
            *SERIES_KEY,
            "at AS logged_at",
            "change.change_id",
            "change.at AS changed_at",
        )
    )
