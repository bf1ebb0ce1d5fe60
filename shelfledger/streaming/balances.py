"""Streaming jobs that maintain balances and running totals from the stock system's change feed.

No watermark is set, because changes must be applied no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.dates import business_day, is_in_dates
from shelfledger.functions.numbers import null_to_zero
from shelfledger.operators.balances import CHANGE_ORDER, get_latest_changes
from shelfledger.operators.dedup import union_all
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.keyed_table import KeyedTable
from shelfledger.sources.tables import BALANCE_CHANGES
from shelfledger.streaming.feeds import for_each_batch, replay
from shelfledger.streaming.journal import Journal
from shelfledger.workspace import output_folder


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the live balance and available quantity for each item and warehouse."""
    folder = output_folder(spark, output_dir)
    changes = replay(spark, BALANCE_CHANGES, data_dir, folder, files_per_batch)
    start_live_balances(changes, folder).awaitTermination()
    return live_balances_table(spark, folder).read()


def live_balances_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the balances table, with one row per series whose latest change is not a removal."""
    schema = (
        "ItemCode string, WhsCode string, change_id bigint, changed_at timestamp_ntz,"
        " OnHand double, available double"
    )
    return KeyedTable(spark, f"{folder}/live_balances", schema, SERIES_KEY)


def start_live_balances(
    changes: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the balances of the series updated in each batch.

    State holds the latest change per series. Removals are retained as tombstones, so an older
    change cannot restore a deleted balance.
    """
    balances = changes.select(
        *SERIES_KEY,
        *CHANGE_ORDER,
        "OnHand",
        (col("OnHand") - null_to_zero("IsCommited")).alias("available"),
        col("removed").alias("deleted"),
    )
    table = live_balances_table(changes.sparkSession, folder)

    def upsert_balances(updates: DataFrame, _batch_id: int) -> None:
        table.commit(updates)

    checkpoint = f"{folder}/checkpoints/balances"
    return for_each_batch(
        get_latest_changes(balances), upsert_balances, checkpoint, interval, "update"
    )


def stream_nightly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count changes per warehouse and business day, and how many missed the nightly cutoff."""
    folder = output_folder(spark, output_dir)
    changes = replay(spark, BALANCE_CHANGES, data_dir, folder, files_per_batch)
    start_nightly_totals(changes, folder).awaitTermination()
    return read_nightly_totals(spark, folder)


def nightly_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of totals per warehouse and business day, with the last applied ``batch``."""
    schema = (
        "WhsCode string, RecordDate date, change_count long, removals long, late_count long,"
        " batch long"
    )
    return KeyedTable(
        spark, f"{folder}/nightly_totals", schema, ["WhsCode", "RecordDate"]
    )


def read_nightly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals written so far by `start_nightly_totals`."""
    return nightly_totals_table(spark, folder).read().drop("batch")


def start_nightly_totals(
    changes: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates changes across batches and adds them to the stored totals.

    A change can be redelivered at any time, but always for the same day, so the duplicate lookup
    is limited to the batch's days and ID range. Totals that already include the batch are skipped,
    which makes retries idempotent.
    """
    spark = changes.sparkSession
    totals = nightly_totals_table(spark, folder)
    schema = "change_id bigint, batch bigint"
    journal = Journal(spark, f"{folder}/change_journal", schema, ["change_id", "batch"])

    day = business_day(col("changed_at"))
    is_late = (business_day(col("arrived_at")) > day).alias("is_late")
    events = changes.select(
        "change_id", "WhsCode", "removed", is_late, day.alias("day")
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        journal_batch = journal.record(
            batch.select("change_id", "day", batch_id_col.alias("batch"))
        )
        if not journal_batch.days:
            return
        id_range = journal_batch.events.agg(
            F.min("change_id"), F.max("change_id")
        ).first()
        is_candidate = (col("batch") < batch_id) & col("change_id").between(*id_range)
        seen = journal_batch.narrow(
            journal.on_days(journal_batch.days).filter(is_candidate), ["change_id"]
        )
        increments = (
            batch.distinct()
            .join(seen, "change_id", "left_anti")
            .selectExpr(
                "WhsCode",
                "day AS RecordDate",
                "1 AS change_count",
                "int(removed) AS removals",
                "int(is_late) AS late_count",
            )
        )
        stored = totals.read().filter(is_in_dates("RecordDate", journal_batch.days))
        sums = [
            F.sum(name).alias(name)
            for name in ("change_count", "removals", "late_count")
        ]
        needs_update = bool_or(isnull("batch")) & ~F.max("batch").eqNullSafe(
            batch_id_col
        )
        totals.commit(
            union_all([stored, increments], allow_missing=True)
            .groupBy(*totals.keys)
            .agg(*sums, needs_update.alias("has_news"))
            .filter("has_news")
            .withColumn("batch", batch_id_col)
        )

    return for_each_batch(
        events, update_totals, f"{folder}/checkpoints/nightly_totals", interval
    )
