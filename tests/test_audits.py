"""Test audits against hand-computed results. All data entry errors are synthetic."""

from datetime import date

from shelfledger.audits import (
    accuracy,
    codes,
    history,
    jumps,
    reconciliation,
    sheets,
    years,
)
from shelfledger.audits.delays import logging_delays
from shelfledger.audits.orders import duplicate_open_orders
from shelfledger.plans.check import preview_history
from shelfledger.plans.snapshots import stale_nights
from tests.compare import assert_rows
from tests.rows import (
    FEBRUARY,
    change,
    day,
    moment,
    order,
    point,
    points,
    readings,
    sale_row,
    log_row,
)
from tests.tables import one_item_sheet


def test_repair_methods_are_scored_against_stock_history(spark, tables):
    spike, delivery = [10, 1000, 10], [10, 1000, 1000]
    data_dir = tables(
        stock_logs=readings("A", spike)
        + readings("B", delivery)
        + readings("uncaptured", spike),
        stock_history=points("A", [10, 10, 10]) + points("B", delivery),
    )
    expected = [
        ("none", 6, 0, 0, 0, 990),
        ("standard", 6, 3, 1, 2, 2 * 990),
        ("spikes_only", 6, 1, 1, 0, 0),
        ("recursive", 6, 3, 1, 2, 2 * 990),
    ]
    assert_rows(accuracy.evaluate_repair_accuracy(spark, data_dir), expected)


def test_typing_errors_are_classified_by_first_matching_rule(spark, tables):
    quantities = [350, 420, 351, -350, 35, 42_000, 530, 850, 777]
    data_dir = tables(
        stock_logs=[log_row(str(qty), 2, qty) for qty in quantities],
        stock_history=[
            row for qty in quantities for row in points(str(qty), [420, 350])
        ],
    )
    expected = [
        ("read_during_day", 2, 70 + 1),
        ("wrong_sign", 1, 700),
        ("decimal_shift", 2, 315 + 41_650),
        ("swapped_digits", 1, 180),
        ("one_digit", 1, 500),
        ("other", 1, 427),
    ]
    assert_rows(accuracy.typing_error_types(spark, data_dir).drop("WhsCode"), expected)


def test_snapshot_is_stale_only_if_latest_change_arrived_late(spark, tables):
    changes = [
        change("just in time", moment(1, 9), 1, arrived=moment(1, 23)),
        change("two nights late", moment(3, 23), 1, arrived=moment(4, 23, 0, 1)),
        change("overtaken", moment(7, 9), 1, arrived=moment(20, 9)),
        change("overtaken", moment(7, 10), 2),
        change("last night", moment(28, 23), 1, arrived=moment(40, 9)),
        change("next month", moment(28, 23, 0, 1), 1, arrived=moment(50, 9)),
    ]
    expected = [(day(n), 1, moment(4, 23, 0, 1)) for n in (3, 4)] + [
        (day(28), 1, moment(40, 9))
    ]
    assert_rows(stale_nights(spark, tables(balance_changes=changes)), expected)


def test_logging_delays_are_bucketed_after_deduplication(spark, tables):
    entries = [log_row("A", offset, 1, logged=10) for offset in (11, 10, 9, 3, 2)]
    delays_df = logging_delays(spark, tables(stock_logs=entries * 2))
    assert_rows(delays_df, [("W", FEBRUARY, 5, 1, 1, 2, 1, 8)])


def test_duplicate_order_surplus_excludes_one_original_line(spark, tables):
    receipts = {"A": [None] * 3, "B": [None, None, 0], "C": [0, 0], "D": [None]}
    lines = [
        order(item, 5, received=offset)
        for item, days in receipts.items()
        for offset in days
    ]
    duplicates_df = duplicate_open_orders(spark, tables(purchase_lines=lines))
    surplus_df = duplicates_df.select(
        "ItemCode", "line_count", "surplus_lines", "surplus_units"
    )
    assert_rows(surplus_df, [("A", 3, 2, 10), ("B", 3, 2, 10)])


def test_preview_returns_latest_rows_and_breaks_ties_by_item_code(spark, tables):
    data_dir = tables(
        stock_history=[point("C", 2, 1), point("B", 1, 2), point("A", 1, 3)]
    )
    assert_rows(
        preview_history(spark, data_dir, 2).select("ItemCode"), [("C",), ("A",)]
    )


def test_change_equal_to_threshold_is_not_flagged_as_jump(spark, tables):
    data_dir = tables(
        stock_logs=readings("A", [10, 60, 361, 861, 1362]) + readings("B", [1, 900, 1])
    )
    flagged_df = jumps.flag_jumps(spark, data_dir).select("OnHand", "broken_rule")
    assert_rows(
        flagged_df,
        [(361, "relative"), (1362, "absolute"), (900, "both"), (1, "absolute")],
    )
    sweep_df = jumps.threshold_sweep(spark, data_dir).filter(
        "abs_jump IN (500, 1000) AND rel_jump = 10"
    )
    assert_rows(sweep_df, [(500, 10, 6, 3, 2), (1000, 10, 6, 1, 1)])
    assert_rows(
        jumps.repair_impact(spark, data_dir),
        [("W", FEBRUARY, 8, 4, 1, 301 + 501 + 2 * 899)],
    )


def test_gap_detection_skips_weekends_and_treats_nulls_as_missing(spark, tables):
    data_dir = tables(
        stock_history=[point("A", n, None if n == 4 else 0) for n in (0, 3, 4, 11)]
    )
    assert_rows(
        history.missing_record_gaps(spark, data_dir), [("A", "W", day(3), day(11), 5)]
    )


def test_flags_coverage_below_half_of_baseline(spark, tables):
    items_by_day = {0: "ABCD", 3: "AB", 5: "A"}
    data_dir = tables(
        stock_history=[
            point(item, n, 1) for n in items_by_day for item in items_by_day[n]
        ]
    )
    coverage = [(0, 4, None, False), (3, 2, 4, False), (4, 0, 4, True), (5, 1, 4, True)]
    expected = [("W", day(n), *rest) for n, *rest in coverage]
    assert_rows(history.daily_coverage_drops(spark, data_dir), expected)


def test_merge_conflicts_consider_only_yearly_folders(spark, tables):
    dir_2024 = "cleaned_stock_parquet_2024"
    dir_2025 = "cleaned_stock_parquet_2025"
    rows = [
        ("A", 1, dir_2024),
        ("A", 1, dir_2024),
        ("A", 2, dir_2025),
        ("B", 1, dir_2024),
        ("B", 2, "trial"),
    ]
    data_dir = tables(
        stock_history=[point(item, 0, qty, folder=folder) for item, qty, folder in rows]
    )
    conflicts_df = history.merge_conflicts(spark, data_dir)
    assert_rows(conflicts_df, [("A", "W", day(0), 1, 2, 3, [dir_2024, dir_2025])])


def test_resolves_successor_chains_and_matches_mistyped_codes(spark, tables):
    successors = {
        "AB1": "AB2",
        "AB2": "NEW",
        "NEW": None,
        "OLD": "GONE",
        "RING": "RING",
    }
    data_dir = tables(
        item_master=[
            {"itemcode": old, "replaced_by": new} for old, new in successors.items()
        ],
        stock_logs=[log_row(code, 0, 1) for code in ("N EW", "new", "ab", "NWE")],
    )
    expected = [
        ("AB1", "NEW", 2, "replaced"),
        ("AB2", "NEW", 1, "replaced"),
        ("NEW", "NEW", 0, "current"),
        ("OLD", "GONE", 1, "unlisted"),
        ("RING", None, None, "loop"),
    ]
    assert_rows(codes.item_successors(spark, data_dir), expected)
    expected_unknown = [("new", 1, 1, "NEW"), ("ab", 1, 2, "AB1"), ("NWE", 1, 0, None)]
    assert_rows(codes.unknown_item_codes(spark, data_dir), expected_unknown)


def test_drift_window_excludes_noon_and_includes_closing_time(spark, tables):
    qty_by_time = {(12,): 10, (12, 0, 1): 50, (23,): 7, (23, 0, 1): 99}
    data_dir = tables(
        balance_changes=[
            change("A", moment(28, *hms), qty) for hms, qty in qty_by_time.items()
        ]
    )
    expected = [("W", day(n), 0, 0) for n in range(1, 28)] + [("W", day(28), 1, 3)]
    assert_rows(reconciliation.working_hours_drift(spark, data_dir), expected)


def test_reconciles_history_with_logs_and_stock_movements(spark, tables):
    data_dir = tables(
        stock_history=points("A", [10, 14, 0, 5]),
        stock_logs=readings("A", [10, 11, 3]),
        invoice_lines=[
            sale_row("A", 1, 99),
            sale_row("A", 2, 2),
            sale_row("A", 3, 13),
            sale_row("A", 4, -5),
        ],
        purchase_lines=[order("A", 6, received=2)],
    )
    summary_df = reconciliation.log_history_reconciliation(spark, data_dir)
    assert_rows(summary_df, [("W", FEBRUARY, 1, 1, 1, 1, 3)])
    discrepancies_df = reconciliation.stock_movement_reconciliation(spark, data_dir)
    assert_rows(discrepancies_df, [("A", "W", day(3), day(2), -14, 0, 13, -1)])


def test_repairs_are_traced_to_source_cells_and_previewed(spark, tables):
    data_dir = tables(sheets={2023: one_item_sheet(2023, [100, 600, 1101])})
    repaired_cells_df = sheets.repaired_sheet_cells(spark, data_dir)
    assert_rows(
        repaired_cells_df, [(2023, 2, 5, "A", "W", date(2023, 1, 3), 1101, 600)]
    )
    preview_df = sheets.preview_recuration(spark, data_dir, abs_jump=499, rel_jump=5)
    assert_rows(preview_df, [("A", "W", date(2023, 1, 2), 600, 100)])


def test_sheet_audits_account_for_every_cell(spark, tables):
    cells = [
        ["Item", "V", "W", "W.1", "Date"],
        ["A", None, "1", "2", "2023-Jan-05"],
        [" A", "4", " 1", "3", "2023-jan-6"],
        ["B", "DC", "0", "n/k", "2023-Jan-06"],
        ["C", "7", None, None, "soon"],
    ]
    data_dir = tables(sheets={2023: cells})
    assert_rows(
        sheets.sheet_cleaning_funnel(spark, data_dir), [(2023, 12, 3, 3, 1, 1, 1, 1, 2)]
    )
    assert_rows(
        sheets.duplicate_item_conflicts(spark, data_dir), [(2023, 3, "A", 2, 2, 1)]
    )
    dates = date(2023, 1, 5), date(2023, 1, 6)
    assert_rows(
        sheets.block_date_mismatches(spark, data_dir), [(2023, 4, *dates, 1, 2)]
    )


def test_sheets_are_compared_only_across_consecutive_years(spark, tables):
    def make_sheet(year: int, **quantities: int) -> list[list]:
        rows = ([item, str(qty), f"{year}-Jun-01"] for item, qty in quantities.items())
        return [["Item", "W", "Date"], *rows]

    stock_by_year = {
        2020: dict(A=10, B=10, C=1, D=0),
        2021: dict(A=60, B=61, D=1),
        2023: dict(A=9000),
    }
    data_dir = tables(
        sheets={
            year: make_sheet(year, **stock) for year, stock in stock_by_year.items()
        }
    )
    assert_rows(
        years.yearly_assortment_changes(spark, data_dir), [(2021, "W", 2, 1, 1)]
    )
    expected_jump = ("B", "W", 2021, date(2020, 6, 1), 10, date(2021, 6, 1), 61)
    assert_rows(years.year_boundary_jumps(spark, data_dir), [expected_jump])
