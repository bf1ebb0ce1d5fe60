"""Test backfills of missing days, open orders and costs against hand-computed results."""

from decimal import Decimal
from pathlib import Path

from shelfledger.plans.completion import (
    DAILY_STOCK_TABLE,
    backfill_orders_and_costs,
    reconstruct_daily_stock,
)
from tests.compare import assert_rows
from tests.rows import day, moment, order, point, readings, sale_row


def test_fills_missing_days_from_movements_and_preserves_recorded_values(spark, tables):
    sales = [
        sale_row("A", offset, units)
        for offset, units in [(0, 7), (1, 3), (2, 12), (4, -1), (7, 9)]
    ]
    data_dir = tables(
        stock_history=[
            point("A", *record) for record in [(1, 10.5), (1, 4), (3, None), (6, 2)]
        ],
        invoice_lines=[*sales, sale_row(None, 2, 50), sale_row("B", 2, 50)],
        purchase_lines=[order("A", 20, placed=9, received=4), order("A", 99)],
    )
    expected = [
        (day(1), 10.5, False, 3, 0),
        (day(2), -1.5, True, 12, 0),
        (day(3), -1.5, True, 0, 0),
        (day(4), 19.5, True, -1, 20),
        (day(5), 19.5, True, 0, 0),
        (day(6), 2, False, 0, 0),
    ]
    assert_rows(
        reconstruct_daily_stock(spark, data_dir).drop("ItemCode", "WhsCode"), expected
    )


def test_daily_table_is_partitioned_by_year_and_fully_overwritten(spark, tables, out):
    for first_day, partitions in [
        (-31, {"Year=2024", "Year=2025"}),
        (-30, {"Year=2025"}),
    ]:
        data_dir = tables(stock_history=[point("A", first_day, 1), point("A", 0, 1)])
        assert reconstruct_daily_stock(spark, data_dir, out).count() == 1 - first_day
        assert {
            path.name for path in Path(out, DAILY_STOCK_TABLE).glob("Year=*")
        } == partitions


def test_backfills_orders_and_costs_as_of_each_record_date(spark, tables, reported):
    data_dir = tables(
        stock_logs=[
            *readings("A", [5, 5, 5, 5]),
            (0, "A", "W", "5", "no date", moment(1, 9)),
        ],
        purchase_lines=[
            (*order("A", 10, placed=2, received=3), Decimal(2)),
            (*order("A", 30, placed=4, received=1), Decimal(6)),
            (*order("A", -4, placed=2, received=4), Decimal(100)),
            order("A", 7, placed=3, received=3),
            order("A", 1, placed=4),
            order("A ", 500, placed=1),
        ],
    )
    backfilled_df = backfill_orders_and_costs(spark, data_dir).select(
        "RecordDate", "OnOrder", "AvgPrice"
    )
    expected = [
        (None, 0, 0),
        (day(1), 0, 0),
        (day(2), 6, 0),
        (day(3), -4, 2),
        (day(4), 1, 5),
    ]
    assert_rows(backfilled_df, expected)
    assert "wrote 5 completed log rows" in reported()
