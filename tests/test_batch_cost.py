"""Test that micro-batch cost scales with batch size, regardless of how much data is stored."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from shelfledger.operators import joins
from shelfledger.sources.tables import BALANCE_CHANGES, STOCK_LOGS
from shelfledger.streaming import alerts, balances, logs
from shelfledger.streaming.movement import flagged_table, start_flagging
from tests.event_log import RUN_LABEL, read_run_metrics
from tests.test_streaming import StreamHarness, change

ITEMS, DAYS = 50, 200


def noon(day: int) -> datetime:
    return datetime(2024, 1, 1, 12) + timedelta(days=day)


def entry(item: int, day: int, figure: object = 5) -> tuple:
    return (
        item * 1_000 + day,
        str(item),
        "W",
        str(figure),
        f"{noon(day):%Y-%b-%d}",
        noon(day),
    )


def movement(item: int, day: int) -> tuple:
    return change(item * 1_000 + day, noon(day), on_hand=day % 2 * 9.0, item=str(item))


def count_shuffled_rows(
    spark, start_query, table, folder: Path, stored_rows: list, new_rows: list
) -> int:
    """Ingest ``stored_rows``, then return the shuffle read row count for ``new_rows``."""
    harness = StreamHarness(spark, table, folder)
    for rows, label in ((stored_rows, None), (new_rows, str(folder))):
        harness.deliver(rows)
        spark.sparkContext.setLocalProperty(RUN_LABEL, label)
        start_query(harness.stream, str(folder / "out")).awaitTermination()
    spark.sparkContext.setLocalProperty(RUN_LABEL, None)
    return read_run_metrics(spark)[str(folder)].shuffled_rows


@pytest.mark.parametrize("max_broadcast_rows", [joins.MAX_BROADCAST_ROWS, 5])
@pytest.mark.parametrize(
    "start, table, row, junk",
    [
        (
            logs.start_repairing,
            STOCK_LOGS,
            entry,
            [entry(n, -5, "n/k") for n in range(ITEMS)],
        ),
        (alerts.start_alerting, BALANCE_CHANGES, movement, []),
    ],
    ids=["repair", "alerts"],
)
def test_late_row_reprocesses_only_its_own_series(
    spark, tmp_path, monkeypatch, start, table, row, junk, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    stored_rows = [row(item, day) for item in range(ITEMS) for day in range(DAYS)]
    new_rows = [row(0, -1), *(row(item, DAYS) for item in range(ITEMS)), *junk]
    assert (
        DAYS
        < count_shuffled_rows(spark, start, table, tmp_path, stored_rows, new_rows)
        < len(stored_rows) / 3
    )


def test_repair_shuffles_each_reading_once(spark, tmp_path):
    stored_rows = [entry(item, 0) for item in range(ITEMS)]
    new_rows = [entry(item, day) for item in range(ITEMS) for day in range(1, DAYS)]
    shuffled_rows = count_shuffled_rows(
        spark, logs.start_repairing, STOCK_LOGS, tmp_path, stored_rows, new_rows
    )
    assert shuffled_rows < 1.2 * len(new_rows)


def test_same_day_readings_are_aggregated_before_shuffle(spark, tmp_path):
    stored_rows = [entry(item, 0) for item in range(ITEMS)]
    new_rows = [entry(item, 1, qty) for item in range(ITEMS) for qty in range(200)]
    shuffled_rows = count_shuffled_rows(
        spark, logs.start_repairing, STOCK_LOGS, tmp_path, stored_rows, new_rows
    )
    assert shuffled_rows < len(new_rows) / 10


def count_flagging_shuffled_rows(
    spark, folder: Path, *batches: tuple[list, list]
) -> int:
    """Process each (counts, changes) batch and return the last one's shuffle read row count."""
    counts = StreamHarness(spark, STOCK_LOGS, folder)
    changes = StreamHarness(spark, BALANCE_CHANGES, folder)
    for batch_id, (new_counts, new_changes) in enumerate(batches):
        counts.deliver(new_counts)
        changes.deliver(new_changes)
        spark.sparkContext.setLocalProperty(RUN_LABEL, label := f"{folder} {batch_id}")
        start_flagging(
            counts.stream, changes.stream, str(folder / "out")
        ).awaitTermination()
    spark.sparkContext.setLocalProperty(RUN_LABEL, None)
    return read_run_metrics(spark)[label].shuffled_rows


def test_deduplicating_stock_counts_adds_no_shuffle(spark, tmp_path):
    counts = [entry(item, day) for item in range(10 * ITEMS) for day in range(DAYS)]
    changes = [movement(0, day) for day in range(DAYS)]
    assert count_flagging_shuffled_rows(spark, tmp_path, (counts, changes)) < 3 * len(
        counts
    )
    assert flagged_table(spark, str(tmp_path / "out")).read().count() == DAYS


@pytest.mark.parametrize(
    "stored_changes, flags",
    [([], 1), ([movement(0, day) for day in range(DAYS)], DAYS + 1)],
    ids=["no change", "no new change"],
)
def test_stored_counts_are_rejoined_only_near_new_changes(
    spark, tmp_path, stored_changes, flags
):
    stored_counts = [entry(item, day) for item in range(ITEMS) for day in range(DAYS)]
    new_batch = [entry(day % ITEMS, day) for day in range(DAYS)], [movement(1, 7)]
    shuffled_rows = count_flagging_shuffled_rows(
        spark, tmp_path, (stored_counts, stored_changes), new_batch
    )
    assert shuffled_rows < len(stored_counts) / 3
    assert flagged_table(spark, str(tmp_path / "out")).read().count() == flags


def test_nightly_totals_are_updated_incrementally(spark, tmp_path):
    stored_rows = [change(n, noon(0)) for n in range(10_000)]
    new_rows = [stored_rows[0], change(10_000, noon(0))]
    start_query = balances.start_nightly_totals
    assert (
        count_shuffled_rows(
            spark, start_query, BALANCE_CHANGES, tmp_path, stored_rows, new_rows
        )
        < 50
    )
    totals = balances.read_nightly_totals(spark, str(tmp_path / "out")).collect()
    assert totals == [("W", date(2024, 1, 1), 10_001, 0, 0)]
