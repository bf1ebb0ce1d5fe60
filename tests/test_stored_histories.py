"""Test writing, merging and inspecting Parquet histories."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shelfledger.plans.check import inspect_history
from shelfledger.plans.cleanup import SCREENED_LOGS_TABLE, quarantine_bad_logs
from shelfledger.plans.merge import merge_curated, merge_histories, merge_year_folders
from shelfledger.plans.snapshots import SNAPSHOT_TABLE, nightly_snapshot
from shelfledger.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, HISTORY_TYPES
from shelfledger.sources.parquet import MERGED_FOLDER, YEAR_FOLDER_PREFIX, write_parquet
from shelfledger.sources.tables import STOCK_HISTORY
from tests.compare import assert_rows, list_data_files, collect_rows

DAY = date(2024, 12, 31)


def record(item: str | None, on_hand: float | None, price: float = 0.0) -> tuple:
    return item, "W", on_hand, 0.0, 0.0, price, "Y", DAY


def change(change_id: int, day: int, on_hand: float, removed: bool = False) -> tuple:
    ts = datetime(2025, 3, day, 9)
    return change_id, "A", "W", on_hand, None, None, None, None, removed, ts, ts


def test_write_modes_overwrite_append_ignore_and_error(frame, out):
    df1, df2, df3 = (frame("n int", [(n,)]) for n in (1, 2, 3))
    write_parquet(df3, out)
    assert_rows(write_parquet(df1, out), [(1,)])
    assert_rows(write_parquet(df2, out, "append"), [(1,), (2,)])

    original_files = list_data_files(out)
    assert_rows(write_parquet(df3, out, "ignore"), [(1,), (2,)])
    with pytest.raises(AnalysisException, match="already exists"):
        write_parquet(df3, out, "error")
    with pytest.raises(ValueError, match="unknown write mode"):
        write_parquet(df3, out, "upsert")
    assert list_data_files(out) == original_files


def test_merge_reads_only_year_folders_and_matches_columns_by_name(spark, frame, out):
    def write_history(
        name: str, rows: list[tuple], columns: list[str] = HISTORY_COLUMNS
    ) -> None:
        write_parquet(frame(HISTORY_SCHEMA, rows).select(columns), f"{out}/{name}")

    reordered = [name.lower() for name in reversed(HISTORY_COLUMNS)]
    write_history(
        f"{YEAR_FOLDER_PREFIX}2024", [record("A", 5.0, price=9.0), record("B", None)]
    )
    write_history(
        f"{YEAR_FOLDER_PREFIX}2024 [copy]", [record("A", 7.0, price=1.0)], reordered
    )
    write_history("trial_2024", [record("A", 99.0)])
    write_history(MERGED_FOLDER, [record("outdated", 1.0)])

    expected = [record("A", 7.0, price=1.0), record("B", None)]
    assert_rows(merge_year_folders(spark, out), expected)
    assert_rows(spark.read.parquet(f"{out}/{MERGED_FOLDER}"), expected)


def test_merge_fails_on_missing_column(spark, frame, out):
    incomplete_df = frame(HISTORY_SCHEMA, [record("A", 1.0)]).drop("OnOrder")
    write_parquet(incomplete_df, f"{out}/{YEAR_FOLDER_PREFIX}2024")
    with pytest.raises(ValueError, match="2024 lacks the columns OnOrder"):
        merge_year_folders(spark, out)
    assert not Path(out, MERGED_FOLDER).exists()


def test_merge_without_input_writes_nothing(spark, out, reported):
    assert merge_year_folders(spark, out) is None
    assert "nothing to merge" in reported()
    assert not Path(out).exists()


def test_merge_is_idempotent_and_order_independent(spark, awkward_data):
    history = STOCK_HISTORY.read(spark, awkward_data)
    subsets = [
        history.filter(f"folder {op} 'trial'").drop("folder") for op in ("=", "<>")
    ]
    merged = merge_histories(subsets)
    assert_rows(merge_histories([merged, *reversed(subsets)]), collect_rows(merged))


@pytest.mark.parametrize("shared", [[], [DAY], [DAY, None]])
def test_curated_merge_on_overlapping_dates_matches_full_merge(frame, shared):
    histories = [
        frame(HISTORY_SCHEMA, [(*record("A", on_hand)[:-1], day) for day in days])
        for on_hand, days in [
            (1.0, [None, date(2024, 6, 1), DAY]),
            (2.0, [*shared, date.max]),
        ]
    ]
    assert_rows(merge_curated(histories), collect_rows(merge_histories(histories)))


def test_inspection_reports_schema_untruncated_rows_and_counts(
    spark, frame, out, reported
):
    long_code = "X" * 300
    write_parquet(
        frame(HISTORY_SCHEMA, [record(long_code, 1.0)] * 11 + [record(None, 1.0)]), out
    )
    report = inspect_history(spark, out)
    assert (report.row_count, report.distinct_items, report.distinct_warehouses) == (
        12,
        2,
        1,
    )
    assert report.columns == list(HISTORY_TYPES.items())
    assert len(report.sample) == 10
    assert long_code in reported()


def test_inspection_skips_distinct_counts_when_key_column_is_missing(spark, frame, out):
    write_parquet(frame("ItemCode string", [("A",)]), out)
    report = inspect_history(spark, out)
    assert (report.row_count, report.distinct_items, report.distinct_warehouses) == (
        1,
        None,
        None,
    )


def test_each_log_entry_is_either_accepted_or_quarantined(spark, tables, out):
    valid = (1, "A", "W", "0", "2024-Jan-05")
    invalid = (2, "A", "W", "12pcs", "2024-Jan-05")
    quarantined = quarantine_bad_logs(
        spark, tables(stock_logs=[valid, invalid] * 2), output_dir=out
    )
    assert_rows(quarantined, [(2, "bad_number", *invalid[1:])])
    accepted = spark.read.parquet(f"{out}/{SCREENED_LOGS_TABLE}/verdict=accepted")
    assert_rows(accepted.select("log_id"), [(1,)])

    with pytest.raises(RuntimeError, match="1 log entries are not stored exactly once"):
        quarantine_bad_logs(spark, tables(stock_logs=[valid, (1, *invalid[1:])]))


def test_snapshot_rerun_overwrites_only_its_date_partition(spark, tables, out):
    first, second, third = (date(2025, 3, day) for day in (1, 2, 3))
    table_path = f"{out}/{SNAPSHOT_TABLE}"

    def run_snapshot(changes: list[tuple], *date_range: date):
        nightly_snapshot(
            spark, tables(balance_changes=changes), *date_range, output_dir=out
        )
        return spark.read.parquet(table_path).select("RecordDate", "OnHand")

    assert_rows(
        run_snapshot([change(1, 1, 5.0)], first, third),
        [(first, 5), (second, 5), (third, 5)],
    )
    original_files = list_data_files(f"{table_path}/RecordDate={third}")

    late_changes = [change(1, 1, 5.0), change(2, 2, 8.0)]
    assert_rows(
        run_snapshot(late_changes, second), [(first, 5), (second, 8), (third, 5)]
    )
    assert_rows(
        run_snapshot([*late_changes, change(3, 2, 0.0, removed=True)], second),
        [(first, 5), (third, 5)],
    )
    assert list_data_files(f"{table_path}/RecordDate={third}") == original_files

    with pytest.raises(ValueError, match="is before the first"):
        run_snapshot(late_changes, third, first)
