"""Test the replenishment backtest against hand-computed results."""

import pytest

from shelfledger.reports.backtest import replenishment_backtest
from tests.compare import assert_rows
from tests.event_log import RUN_LABEL, read_run_metrics
from tests.rows import day, order, point, sale_row


def run_backtest(spark, data_dir: str):
    """Backtest days 1 to 5 with a three-day lead time, so orders cover 1/30 of 90-day demand."""
    return replenishment_backtest(spark, data_dir, day(1), day(5), lead_days=3).drop(
        "WhsCode"
    )


def test_order_arrives_after_lead_time_and_before_same_day_sales(spark, tables):
    data_dir = tables(
        stock_history=[point("A", -5, 99), point("A", 0, 10.9), point("A", 1, 99)],
        invoice_lines=[
            sale_row("A", 1, 60),
            sale_row("A", 3, 1),
            sale_row("A", 4, 1),
            sale_row("A", 4, -9),
        ],
    )
    # 2 units are ordered on day 1, due on day 4. The target rises to 3 on day 3, and the unit
    # sold on day 4 is reordered that day.
    assert_rows(run_backtest(spark, data_dir), [("A", 62, 51, 4, 2, 0.4)])


def test_demand_uses_ninety_day_lookback(spark, tables):
    data_dir = tables(
        stock_history=[
            point("A", 0, -3),
            point("B", 0, 0),
            point("C", 0, 1),
            point("D", 1, 5),
        ],
        invoice_lines=[
            sale_row("A", -88, 30),
            sale_row("B", -89, 30),
            sale_row("C", -88, 30),
            sale_row("C", 2, 1),
        ],
    )
    expected = [("A", 0, 0, 1, 0, 0.4), ("B", 0, 0, 0, 0, 0), ("C", 1, 0, 1, 0, 0.4)]
    assert_rows(run_backtest(spark, data_dir), expected)


def test_includes_only_orders_open_at_start(spark, tables):
    data_dir = tables(
        stock_history=[point("A", 0, 0)],
        invoice_lines=[sale_row("A", 0, 300)],
        purchase_lines=[
            order("A", 4, placed=0, received=5),
            order("A", 5),
            order("A", -5),
            order("A", 500, received=0),
            order("A", 500, placed=1, received=2),
        ],
    )
    assert_rows(run_backtest(spark, data_dir), [("A", 0, 0, 1, 0, 1.2)])


def test_null_join_keys_do_not_match_and_duplicate_lines_are_counted(spark, tables):
    data_dir = tables(
        stock_history=[point("A", 0, 4), point(None, 0, 7), point("A", 0, 2, whs=None)]
        * 2,
        invoice_lines=[
            *[sale_row("A", 1, 3)] * 2,
            sale_row(None, 1, 5),
            sale_row("A", 1, 5, whs=None),
            sale_row("A", None, 5),
            sale_row("A", 2, None),
            sale_row("B", 1, 5),
        ],
        purchase_lines=[*[order("A", 2, received=1)] * 2, order(None, 9, received=2)],
    )
    expected = [("A", 6, 0, 0, 0, 2), ("A", 0, 0, 0, 0, 2), (None, 0, 0, 0, 0, 7)]
    assert_rows(run_backtest(spark, data_dir), expected)


@pytest.mark.parametrize("lines_a_day, most_shuffles", [(1, 1.2), (10, 2.2)])
def test_daily_sales_are_shuffled_once_or_preaggregated(
    spark, tables, lines_a_day, most_shuffles
):
    items = [f"I{n}" for n in range(20)]
    days = range(-364, 1, 4)
    sales = [
        sale_row(item, offset, 1)
        for item in items
        for offset in days
        for _ in range(lines_a_day)
    ]
    data_dir = tables(
        stock_history=[point(item, -400, 5) for item in items], invoice_lines=sales
    )
    spark.sparkContext.setLocalProperty(RUN_LABEL, data_dir)
    results = replenishment_backtest(spark, data_dir).collect()
    spark.sparkContext.setLocalProperty(RUN_LABEL, None)
    assert sum(row.demand_units for row in results) == len(sales)
    assert read_run_metrics(spark)[data_dir].shuffled_rows < most_shuffles * len(
        items
    ) * len(days)


@pytest.mark.parametrize("last, lead_days", [(0, 3), (5, 0)])
def test_rejects_empty_period_or_zero_lead_time(spark, empty_data, last, lead_days):
    with pytest.raises(ValueError, match="at least one day"):
        replenishment_backtest(spark, empty_data, day(1), day(last), lead_days)
