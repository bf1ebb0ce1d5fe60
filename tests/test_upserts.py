"""Tests for KeyedTable and the upsert jobs that write to it."""

import random
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shelfledger.plans import upserts
from shelfledger.sources.keyed_table import KeyedTable
from shelfledger.sources.points import POINTS_SCHEMA
from shelfledger.sources.tables import BALANCE_CHANGES
from tests.compare import assert_rows, list_data_files, collect_rows

SCHEMA = "id int, figure int, shelf int"


@pytest.mark.parametrize("partition_by", [(), ["shelf"], ["shelf", "id"]])
def test_keyed_table_upserts_and_deletes_by_key(spark, frame, out, partition_by):
    table = KeyedTable(spark, out, SCHEMA, ["id"], partition_by, compact_every=3)
    rng, expected = random.Random(0), {}
    assert_rows(table.read(), [])
    for _ in range(7):
        ids = rng.sample(range(6), 3)
        changes = [
            (n, rng.choice([None, 1, 2]), n // 2, rng.random() < 0.4) for n in ids
        ]
        version = table.commit(frame(f"{SCHEMA}, deleted boolean", changes))
        expected |= {row[0]: row for row in changes}
        assert_rows(table.read(), [row[:3] for row in expected.values() if not row[3]])
    assert_rows(table.written_in(version), [row[:3] for row in changes if not row[3]])

    superseded = table.superseded_folders()
    rows_before = collect_rows(table.read())
    for folder in superseded:
        shutil.rmtree(folder)
    assert f"{out}/commit=1" in superseded
    assert_rows(table.read(), rows_before)


def test_compaction_skips_unchanged_month_partitions(spark, frame, out):
    table = replace(upserts.history_table(spark, out), compact_every=2)
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    for on_hand, changed_days in enumerate([days, days[2:], days[2:]], start=1):
        readings = [("A", "W", day, float(on_hand)) for day in changed_days]
        upserts.upsert_max_readings(table, frame(POINTS_SCHEMA, readings))
    compacted = {
        Path(path).parts[-3:-1] for path in list_data_files(f"{table.path}/commit=2")
    }
    assert compacted == {("Year=2024", "month_start=2024-03-01")}
    assert_rows(table.read().select("RecordDate", "OnHand"), zip(days, [1, 1, 3]))


def test_incomplete_commit_is_not_visible_to_readers(spark, frame, out):
    table = KeyedTable(spark, out, SCHEMA, ["id"])
    table.commit(frame(SCHEMA, [(1, 10, 0)]))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            frame(SCHEMA, [(1, 20, 0)]).withColumn("id", raise_error("stopped") + 1)
        )
    assert_rows(table.read(), [(1, 10, 0)])

    incomplete_version = table.commit(frame(SCHEMA, [(1, 30, 0)]))
    Path(out, f"commit={incomplete_version}", "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, 10, 0)])

    table.commit(frame(SCHEMA, [(2, 40, 0)]))
    assert_rows(table.read(), [(1, 10, 0), (2, 40, 0)])


def test_upsert_reports_row_counts_and_is_idempotent(spark, tables, out, reported):
    days = [date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 1)]
    history = [
        {"itemcode": "A", "whscode": "W", "onhand": 5.0, "recorddate": d}
        for d in days[:2]
    ]
    logs = [(n, "A", "W", str(5 + n), f"{day:%Y-%b-%d}") for n, day in enumerate(days)]
    data_dir = tables(stock_history=history, stock_logs=logs)

    first_run_df = upserts.upsert_log_readings(spark, data_dir, out).select(
        "OnHand", "outcome"
    )
    assert_rows(first_run_df, [(5, "kept"), (6, "updated"), (7, "inserted")])
    assert "inserted 1 rows, updated 1" in reported()

    files_before = list_data_files(out)
    second_run_df = upserts.upsert_log_readings(spark, data_dir, out).select(
        "OnHand", "outcome"
    )
    assert_rows(second_run_df, [(5, "kept"), (6, "kept"), (7, "kept")])
    assert list_data_files(out) == files_before


def test_late_and_duplicate_changes_do_not_overwrite_or_undelete_rows(
    spark, frame, out
):
    def make_batch(*changes: tuple):
        rows = [
            (
                hour,
                item,
                "W",
                float(hour),
                0.0,
                0.0,
                0.0,
                "Y",
                removed,
                datetime(2025, 2, 3, hour),
            )
            for item, hour, removed in changes
        ]
        return BALANCE_CHANGES.rename(frame(BALANCE_CHANGES.schema, rows))

    table = upserts.current_stock_table(spark, out)
    latest_df = make_batch(("live", 12, False), ("gone", 13, True))
    upserts.merge_changes(table, latest_df)
    for batch_df in (make_batch(("live", 8, True), ("gone", 9, False)), latest_df):
        assert_rows(table.written_in(upserts.merge_changes(table, batch_df)), [])
    assert_rows(
        table.read().filter("NOT removed").select("ItemCode", "OnHand"), [("live", 12)]
    )
