"""Test report boundary conditions against hand-calculated results."""

from datetime import date
from math import sqrt
from statistics import NormalDist

from shelfledger.reports import levels, planning, sales, stockouts
from shelfledger.reports.reordering import reorder_points
from shelfledger.reports.transfers import transfer_proposals
from tests.compare import assert_rows
from tests.rows import FEBRUARY, JANUARY, day, order, point, points, sale_row


def make_stock_rows(**on_hand_by_item: float) -> list[dict]:
    return [point(item, 0, on_hand) for item, on_hand in on_hand_by_item.items()]


def make_daily_sales(items: str, whs: str = "W") -> list[tuple]:
    """Build sales of 90 units in the 90-day window (120 per lead time), plus some just outside."""
    return [
        sale_row(item, offset, 90, whs) for item in items for offset in (-90, -89, 1)
    ]


def test_stock_covering_exactly_the_lead_time_is_not_at_risk(spark, tables):
    data = tables(
        stock_history=[*make_stock_rows(A=120, B=119, C=-5, D=1), point("A", 1, 0)],
        invoice_lines=[*make_daily_sales("ABCD"), sale_row("D", 0, -90)],
    )
    risks = planning.stockout_risk(spark, data).select(
        "ItemCode", "days_cover", "at_risk"
    )
    assert_rows(risks, [("A", 120, False), ("B", 119, True), ("C", 0, True)])


def test_replenishment_rounds_up_only_partial_packs(spark, tables):
    data = tables(
        stock_history=make_stock_rows(A=60, B=59, C=120, D=119.5),
        invoice_lines=make_daily_sales("ABCD"),
        purchase_lines=[
            order("A", 36, received=1),
            order("A", 500, received=0),
            order("B", 36, placed=0),
            order("B", 500, placed=1),
        ],
        item_master=[(item, None, None, "S", 12) for item in "ABC"],
    )
    expected = [
        ("A", "S", 60, 36, 24),
        ("B", "S", 59, 36, 36),
        ("D", None, 119.5, 0, 1),
    ]
    assert_rows(
        planning.replenishment_plan(spark, data).drop("WhsCode", "units_sold"), expected
    )


def test_projected_stockout_is_day_after_stock_reaches_zero(spark, tables):
    data = tables(
        stock_history=make_stock_rows(A=10, B=120, C=0, D=0),
        invoice_lines=make_daily_sales("ABCD"),
        purchase_lines=[
            order("A", 50, due=15),
            order("C", 119, due=-3),
            order("D", 500, -118),
        ],
    )
    dates = planning.projected_stockout_dates(spark, data)
    expected = [
        ("A", day(11), 4 + 60),
        ("B", None, 0),
        ("C", day(120), 1),
        ("D", day(1), 1),
    ]
    assert_rows(dates.select("ItemCode", "stockout_date", "short_days"), expected)


def test_transfers_prioritise_largest_shortage_and_use_only_on_hand_stock(
    spark, tables
):
    stock = {"A1": 100, "A2": 130, "A3": 20, "A4": 0}
    stock |= {"B1": 5, "B2": 119.5, "B3": 120, "C1": 5, "C2": 0}
    data = tables(
        stock_history=[
            point(item, 0, on_hand, whs) for (item, whs), on_hand in stock.items()
        ],
        invoice_lines=[
            line
            for item, whs in stock
            if whs != "1"
            for line in make_daily_sales(item, whs)
        ],
        purchase_lines=[order("A", 90, whs="4"), order("C", 500, whs="1")],
    )
    expected = [
        ("A", "1", "3", 100),
        ("A", "2", "4", 10),
        ("B", "1", "2", 1),
        ("C", "1", "2", 5),
    ]
    assert_rows(transfer_proposals(spark, data), expected)


def test_safety_stock_covers_lead_time_and_demand_variability(spark, tables):
    data = tables(
        invoice_lines=[sale_row("A", -n, 2) for n in range(90)]
        + [sale_row("B", -n, 2) for n in range(45)],
        purchase_lines=[
            order("A", 1, placed=-100, received=0),
            order("A", 1, placed=-140, received=0),
            order("B", 1, received=1),
        ],
    )
    one_sigma_points = reorder_points(spark, data, service_level=NormalDist().cdf(1))
    expected = [
        ("A", "W", 2, 120, 2 * 20, 280),
        ("B", "W", 1, 120, sqrt(120), 120 + sqrt(120)),
    ]
    assert_rows(one_sigma_points, expected)


def test_slow_moving_stock_starts_at_120_idle_days_and_ignores_returns(spark, tables):
    data = tables(
        stock_history=make_stock_rows(A=1, B=1, C=1, D=0),
        invoice_lines=[
            sale_row("A", -120, 1),
            sale_row("B", -119, 1),
            sale_row("C", 0, -1),
            sale_row("C", 1, 1),
        ],
    )
    slow_moving = planning.slow_moving_stock(spark, data).select(
        "ItemCode", "idle_days"
    )
    assert_rows(slow_moving, [("A", 120), ("C", None)])


def test_stock_ageing_allocates_stock_to_latest_receipts(spark, tables):
    ages = (-1, 90, 91, 180, 181)
    receipts = [order(item, 10, -300, received=-age) for item in "AB" for age in ages]
    data = tables(stock_history=make_stock_rows(A=45, B=15), purchase_lines=receipts)
    expected = [("A", "W", 45, 10, 20, 10, 5), ("B", "W", 15, 10, 5, 0, 0)]
    assert_rows(planning.stock_ageing(spark, data), expected)


def test_lead_time_percentiles_are_not_interpolated(spark, tables):
    lines = [order("A", 1, 0, due=7, received=n) for n in (*range(10), -1, None)]
    statistics = planning.supplier_lead_times(spark, tables(purchase_lines=lines))
    assert_rows(statistics, [("S", 10, 4.5, 4, 8, 2)])


def test_daily_totals_forward_fill_at_most_seven_days(spark, tables):
    data = tables(
        stock_history=[point("A", 0, 10), point("B", 1, 5), point("B", 10, 0)]
    )
    totals = [
        (1, 0, 10),
        (2, 1, 15),
        *[(2, 2, 15)] * 6,
        (1, 1, 5),
        (0, 0, 0),
        (1, 0, 0),
    ]
    expected = [("W", day(n), *values) for n, values in enumerate(totals)]
    assert_rows(levels.daily_stock_totals(spark, data), expected)


def test_rolling_window_includes_27_preceding_days(spark, tables):
    data = tables(
        stock_history=[point("A", 0, 10), point("A", 27, 20), point("A", 28, -2)]
    )
    rolling = levels.rolling_stock_levels(spark, data).select(
        "points", "mean_stock", "max_stock"
    )
    assert_rows(rolling, [(1, 10, 10), (2, 15, 20), (2, 9, 20)])


def test_runs_split_on_value_changes_but_not_date_gaps(spark, tables):
    data = tables(stock_history=[*points("A", [5, 6, 5]), point("A", 9, 5)])
    expected = [(1, 1, 2, 5, 1), (2, 2, 3, 6, 1), (3, 9, None, 5, 2)]
    runs = [("A", "W", *map(day, run[:3]), *run[3:]) for run in expected]
    assert_rows(levels.compact_unchanged_runs(spark, data), runs)


def test_stock_moves_are_ranked_by_magnitude_per_month(spark, tables):
    series = {"A": [9, 4], "B": [1, 99, 6], "C": [7, 0, 7], "D": [0, 1]}
    history = [row for item, values in series.items() for row in points(item, values)]
    moves = levels.top_stock_moves(
        spark, tables(stock_history=[*history, point("C", 0, 99)]), 2
    )
    assert_rows(
        moves, [("W", FEBRUARY, 1, "A", 9, 4, -5), ("W", FEBRUARY, 2, "B", 1, 6, 5)]
    )


def test_depletion_trend_requires_five_points_since_last_increase(spark, tables):
    history = points("A", [1, 20, 18, 16, 14, 12])
    history += points("B", [4, 3, 2, 1]) + points("C", [3] * 5)
    trend = levels.depletion_trend(spark, tables(stock_history=history))
    assert_rows(trend, [("A", "W", day(2), 5, 12, -2, 6)])


def test_valuation_uses_latest_position_and_adds_subtotals(spark, tables):
    priced_points = [point("A", 1, 99, avgprice=9), point("A", 2, 4, avgprice=3)]
    data = tables(
        stock_history=[*priced_points, point("B", 1, -1)],
        item_master=[("A", None, "tea")],
        warehouse_master=[("W", None, "north")],
    )
    expected = [
        (FEBRUARY, "north", "tea", 1, 4, 12),
        (FEBRUARY, "north", "unknown", 1, -1, 0),
        (FEBRUARY, "north", None, 2, 3, 12),
        (FEBRUARY, None, None, 2, 3, 12),
    ]
    assert_rows(levels.month_end_valuation(spark, data), expected)


def test_abc_class_ends_at_cumulative_share_threshold(spark, tables):
    revenue = {"A": 80, "B": 10, "C": 5, "D": 5, "E": -3}
    data = tables(
        invoice_lines=[sale_row(item, 0, units) for item, units in revenue.items()]
    )
    classes = sales.abc_classes(spark, data).select(
        "ItemCode", "share_before", "abc_class"
    )
    assert_rows(
        classes, [("A", 0, "A"), ("B", 0.8, "B"), ("C", 0.9, "B"), ("D", 0.95, "C")]
    )


def test_stock_at_sale_uses_latest_point_before_sale_date(spark, tables):
    lines = [
        sale_row("A", 1, 1),
        sale_row("A", 2, 5),
        sale_row("A", 2, 6),
        sale_row("A", 30, -1),
    ]
    data = tables(stock_history=points("A", [5, -9]), invoice_lines=lines)
    expected = [
        (None, None, None),
        (day(1), 5, False),
        (day(1), 5, True),
        (day(2), -9, False),
    ]
    assert_rows(sales.stock_at_sale(spark, data).drop("line_id"), expected)


def test_turnover_and_trend_combine_sales_with_stock(spark, tables):
    data = tables(
        stock_history=[point("A", 0, 12), point("A", 1, -4), point("A", 60, 6)],
        invoice_lines=[sale_row("A", 1, 20, price=2), sale_row("A", 2, -2, price=2)],
    )
    assert_rows(sales.stock_turnover(spark, data), [("A", "W", 2025, 3, 6, 18, 3)])
    april = date(2025, 4, 1)
    expected = [
        (JANUARY, 12, None, 0, 0),
        (FEBRUARY, -4, -16, 18, 36),
        (april, 6, None, 0, 0),
    ]
    assert_rows(sales.stock_sales_trend(spark, data).drop("ItemCode"), expected)


def test_smoothed_demand_decays_over_weeks_without_sales(spark, tables):
    sunday, monday = 2, 10
    data = tables(invoice_lines=[sale_row("A", sunday, 100), sale_row("B", monday, 7)])
    assert_rows(sales.demand_smoothing(spark, data), [("A", 3, 64), ("B", 1, 7)])


def test_lost_sales_use_sales_rate_from_28_days_before_stockout(spark, tables):
    data = tables(
        stock_history=[point("A", 1, 0), point("A", 7, -1), point("A", 9, 3)],
        invoice_lines=[
            sale_row("A", -28, 99),
            sale_row("A", -27, 8, price=5),
            sale_row("A", 1, 99),
        ],
    )
    episodes = stockouts.stockout_episodes(spark, data)
    assert_rows(episodes, [("A", "W", day(1), day(7), day(9), 2, 7)])
    assert_rows(
        stockouts.lost_sales_estimate(spark, data), [("A", "W", day(1), 7, 8, 2, 10)]
    )
