"""Shortage alerts: opened when a product's available stock runs out, closed when it recovers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.numbers import finite_or_zero, is_finite
from shelfledger.operators.balances import CHANGE_ORDER
from shelfledger.operators.dedup import diff_by_key, union_all
from shelfledger.operators.ranges import with_range_id
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.keyed_table import KeyedTable
from shelfledger.sources.tables import BALANCE_CHANGES
from shelfledger.streaming.feeds import for_each_batch, replay
from shelfledger.streaming.journal import Journal
from shelfledger.streaming.reach import Reach
from shelfledger.workspace import output_folder

_EVENT = [*SERIES_KEY, *CHANGE_ORDER, "shortfall"]


def stream_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise one alert per shortage, and update or retract it if a late change invalidates it."""
    folder = output_folder(spark, output_dir)
    changes = replay(spark, BALANCE_CHANGES, data_dir, folder, files_per_batch)
    start_alerting(changes, folder).awaitTermination()
    return alerts_table(spark, folder).read()


def alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the alerts table, keyed by series and the change that opened the alert."""
    schema = (
        "change_id bigint, ItemCode string, WhsCode string,"
        " opened_at timestamp_ntz, closed_at timestamp_ntz, shortfall double"
    )
    return KeyedTable(
        spark, f"{folder}/shortage_alerts", schema, [*SERIES_KEY, "change_id"]
    )


def start_alerting(
    changes: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the alerts table, writing only changed alerts in each batch.

    Alerts for a series are recomputed from the day of its earliest change in the batch. The only
    prior state needed is whether an alert was still open, which is read from the table itself.
    """
    spark = changes.sparkSession
    alerts = alerts_table(spark, folder)
    schema = (
        "ItemCode string, WhsCode string, changed_at timestamp_ntz, change_id bigint,"
        " shortfall double"
    )
    journal = Journal(spark, f"{folder}/shortfall_journal", schema, ["change_id"])

    def update_alerts(batch: DataFrame, _batch_id: int) -> None:
        journal_batch = journal.record(
            batch.withColumn("day", col("changed_at").cast("date"))
        )
        if not (lookback := Reach.of(journal_batch.events, "day")):
            return
        start_day = col("start_day")
        already_closed = coalesce(col("closed_at").cast("date") < start_day, lit(False))
        affected = lookback.with_start_day(alerts.read(narrow=lookback.narrow)).filter(
            ~already_closed
        )
        open_at_start = affected.filter(col("opened_at").cast("date") < start_day)
        recent_events = lookback.with_start_day(journal.since(lookback.earliest_day))
        events = [
            recent_events.filter(col("day") >= start_day).select(_EVENT),
            open_at_start.withColumnRenamed("opened_at", "changed_at").select(_EVENT),
        ]
        recomputed = find_alerts(union_all(events))
        alerts.commit(diff_by_key(affected.drop("start_day"), recomputed, alerts.keys))

    return for_each_batch(
        shortfalls(changes), update_alerts, f"{folder}/checkpoints/alerting", interval
    )


def shortfalls(changes: DataFrame) -> DataFrame:
    """Compute ``shortfall`` (committed minus on hand), skipping removals and non-finite stock."""
    shortfall = finite_or_zero(col("IsCommited")) - col("OnHand")
    valid_changes = changes.filter(~col("removed") & is_finite(col("OnHand")))
    return valid_changes.withColumn("shortfall", shortfall).select(_EVENT)


def find_alerts(events: DataFrame) -> DataFrame:
    """Return one alert per run of consecutive events with a non-negative ``shortfall``.

    A series can be arbitrarily large, even at a single timestamp, so runs are first detected within
    equal-sized ranges of events (``slot``). Runs in the interior of a range are already complete.
    Only the first and last run of each range are compared across the series, and merged where they
    continue over a range boundary.
    """
    range_window = Window.partitionBy(*SERIES_KEY, "slot").orderBy(*CHANGE_ORDER)
    partial_runs = (
        with_range_id(events, [*SERIES_KEY, *CHANGE_ORDER])
        .withColumnRenamed("range_no", "slot")
        .withColumn("short", col("shortfall") >= 0)
        .withColumn("was_short", lag("short").over(range_window))
        .filter(~col("short").eqNullSafe(col("was_short")))
        .withColumn("ended_at", lead("changed_at").over(range_window))
    )

    is_first_run = col("was_short").isNull()
    is_last_run = col("ended_at").isNull()
    merge_window = Window.partitionBy(*SERIES_KEY, "inner_slot").orderBy(*CHANGE_ORDER)
    is_continuation = is_first_run & col("short").eqNullSafe(
        lag("short").over(merge_window)
    )
    ended_at = coalesce("ended_at", lead("changed_at").over(merge_window))
    return (
        partial_runs.withColumn(
            "inner_slot", when(~is_first_run & ~is_last_run, col("slot"))
        )
        .withColumns({"continues": is_continuation, "ended_at": ended_at})
        .withColumn("run_no", count_if(~col("continues")).over(merge_window))
        .filter("short")
        .groupBy(*SERIES_KEY, "inner_slot", "run_no")
        .agg(
            min_by("change_id", "slot").alias("change_id"),
            F.min("changed_at").alias("opened_at"),
            max_by("ended_at", "slot").alias("closed_at"),
            min_by("shortfall", "slot").alias("shortfall"),
        )
        .select("change_id", *SERIES_KEY, "opened_at", "closed_at", "shortfall")
    )
