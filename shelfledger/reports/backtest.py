"""Backtest the replenishment policy against historical sales."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    get,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfledger.functions.numbers import clamp_non_negative, null_to_zero
from shelfledger.operators.dedup import union_all
from shelfledger.operators.parts import group_sizes, split_reducible_groups
from shelfledger.operators.series import series_window
from shelfledger.reports.planning import (
    LEAD_DAYS,
    REPORT_DATE,
    SALES_DAYS,
    open_orders,
    stock_as_of,
)
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import INVOICE_LINES, PURCHASE_LINES, STOCK_HISTORY

FIRST_DAY = date(2024, 2, 1)

_FLOW_COLUMNS = ["demand", "arrived"]


def replenishment_backtest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = REPORT_DATE,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Report the lost sales and stock levels that result from ordering for lead-time demand."""
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES)
    history, sales, purchases = (table.read(spark, data_dir) for table in tables)
    return simulate_replenishment(
        history, sales, purchases, first_day, last_day, lead_days
    )


def simulate_replenishment(
    history: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    first_day: date,
    last_day: date,
    lead_days: int,
) -> DataFrame:
    """Simulate replenishment and return demand, lost sales, orders and mean closing stock.

    Covers each series with a record before the period. Opening stock is the latest such value,
    truncated to whole units and clamped at 0. Orders open at the start arrive on their actual
    receipt dates. Each day, the simulation receives deliveries, fills demand from available stock,
    and orders any demand expected in ``lead_days`` that stock and outstanding orders do not cover.
    Sales returns and other lines without a positive quantity are excluded.

    Each day depends on the previous one, so each series is computed by an array aggregate within a
    single row. That row holds at most one entry per day, regardless of the number of lines.
    """
    if last_day < first_day or lead_days < 1:
        raise ValueError("the period and the lead time must each be at least one day")
    as_of_date = first_day - timedelta(days=1)
    num_days = (last_day - first_day).days + 1
    lines = _flow_lines(sales, open_orders(purchases, as_of_date), first_day, last_day)
    metrics = aggregate(
        sequence(lit(0), lit(num_days - 1)),
        _initial_state(clamp_non_negative("stock")),
        # The one-element array binds the updated state to a variable, so it is evaluated only once.
        lambda state, day: transform(
            array(_apply_daily_flows(state, day)),
            lambda updated: _reorder(updated, day, lead_days),
        )[0],
        lambda state: struct(
            *[
                state[name].alias(name)
                for name in ("demand_units", "lost_units", "ordered_units")
            ],
            state["short_days"].cast("int").alias("short_days"),
            (state["stock_days"] / num_days).alias("mean_stock"),
        ),
    )
    series = _daily_flows(stock_as_of(history, as_of_date), lines)
    return series.select(*SERIES_KEY, inline(array(metrics)))


def _flow_lines(
    sales: DataFrame, orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Convert sales and order lines to ``demand`` or ``arrived`` units with a zero-based ``day``.

    Sales are included from the start of the first day's lookback window. Orders not received
    within the period are assigned to the day after it ends.
    """

    def to_flows(lines: DataFrame, day: Column, flow_column: str) -> DataFrame:
        units = [
            (col("quantity") if name == flow_column else lit(0)).alias(name)
            for name in _FLOW_COLUMNS
        ]
        return lines.filter("quantity > 0").select(
            *SERIES_KEY, day.alias("day"), *units
        )

    sale_day, receipt_day = (
        datediff(name, lit(first_day)) for name in ("sold_on", "received_on")
    )
    lookback_start = first_day - timedelta(days=SALES_DAYS - 1)
    demand = to_flows(
        sales.filter(col("sold_on").between(lookback_start, last_day)),
        sale_day,
        "demand",
    )
    supply = to_flows(
        orders, least(receipt_day, lit((last_day - first_day).days + 1)), "arrived"
    )
    return demand.unionByName(supply).dropna(subset=SERIES_KEY)


def _daily_flows(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Collect daily totals into a sorted ``flows`` array for each series with a ``stock`` value.

    The first ``flows_before`` entries precede the period and total ``sold_before`` units of demand.
    ``on_order`` is the sum of the open orders. All of this shares one shuffle by series key; only
    series with many lines per day are pre-aggregated.
    """
    sizes = lines.groupBy(SERIES_KEY).agg(*group_sizes("day"))
    regular_lines, _, hot_key_lines = split_reducible_groups(lines, SERIES_KEY, sizes)
    union_inputs = [stock.select(*SERIES_KEY, "stock"), regular_lines]
    if hot_key_lines is not None:
        union_inputs.append(
            hot_key_lines.groupBy(*SERIES_KEY, "day").agg(
                *[F.sum(n).alias(n) for n in _FLOW_COLUMNS]
            )
        )
    # Sorted rows compress far better in the shuffle.
    combined = union_all(union_inputs, allow_missing=True).sortWithinPartitions(
        *SERIES_KEY, "day"
    )
    # The simulation is CPU-heavy on little data, so AQE must not coalesce partitions by size.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    day = col("day")
    ordered_window = series_window("day")
    same_day_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    flow = when(day.isNotNull(), struct("day", *_FLOW_COLUMNS))
    return (
        combined.repartition(num_partitions, *SERIES_KEY)
        .withColumn("day_before", lag("day").over(ordered_window))
        .withColumns(
            {name: F.sum(name).over(same_day_window) for name in _FLOW_COLUMNS}
        )
        .filter("day_before IS NULL OR day_before < day")
        .groupBy(SERIES_KEY)
        .agg(
            F.max("stock").alias("stock"),
            sort_array(collect_list(flow)).alias("flows"),
            count_if(day < 0).alias("flows_before"),
            F.sum(when(day < 0, col("demand"))).alias("sold_before"),
            F.sum("arrived").alias("on_order"),
        )
        .filter("stock IS NOT NULL")
    )


def _initial_state(stock: Column) -> Column:
    """Build the initial simulation state. ``under_way`` lists simulated orders by arrival day.

    ``recent`` is the demand over the last `SALES_DAYS`, covering the flows between the indexes
    ``flows_expired`` and ``flows_seen``.
    """
    counter_fields = ["demand_units", "lost_units", "ordered_units", "short_days"]
    return struct(
        (stock - stock % 1).alias("stock"),
        lit(0.0).alias("stock_days"),
        null_to_zero("flows_before").cast("int").alias("flows_seen"),
        lit(0).alias("flows_expired"),
        array().cast("array<struct<day: int, units: bigint>>").alias("under_way"),
        null_to_zero("on_order").alias("outstanding"),
        null_to_zero("sold_before").alias("recent"),
        *[lit(0).cast("bigint").alias(name) for name in counter_fields],
    )


def _apply_daily_flows(state: Column, day: Column) -> Column:
    """Return the state after applying the day's arrivals and sales."""
    flow = get("flows", state["flows_seen"])
    in_transit = state["under_way"]
    next_order = get(in_transit, 0)
    oldest_flow = get("flows", state["flows_expired"])
    is_expired = oldest_flow["day"].eqNullSafe(day - SALES_DAYS)

    def get_units_today(event: Column, field: str) -> Column:
        return when(event["day"] == day, event[field]).otherwise(0)

    arrived_units = get_units_today(flow, "arrived") + get_units_today(
        next_order, "units"
    )
    net_stock = state["stock"] + arrived_units - get_units_today(flow, "demand")
    expired_demand = when(is_expired, oldest_flow["demand"]).otherwise(0)
    remaining_orders = F.slice(in_transit, 2, size(in_transit))
    return _with_fields(
        state,
        stock=clamp_non_negative(net_stock),
        stock_days=state["stock_days"] + clamp_non_negative(net_stock),
        flows_seen=state["flows_seen"] + flow["day"].eqNullSafe(day).cast("int"),
        flows_expired=state["flows_expired"] + is_expired.cast("int"),
        under_way=when(next_order["day"] == day, remaining_orders).otherwise(
            in_transit
        ),
        outstanding=state["outstanding"] - arrived_units,
        recent=state["recent"] + get_units_today(flow, "demand") - expired_demand,
        demand_units=state["demand_units"] + get_units_today(flow, "demand"),
        lost_units=state["lost_units"] + clamp_non_negative(-net_stock).cast("bigint"),
        short_days=state["short_days"] + (net_stock < 0).cast("int"),
    )


def _reorder(state: Column, day: Column, lead_days: int) -> Column:
    """Return the state after the end-of-day order. Integer division keeps the rounding exact."""
    lead_time_demand = call_function(
        "div", lead_days * state["recent"] + SALES_DAYS - 1, lit(SALES_DAYS)
    )
    units = clamp_non_negative(
        lead_time_demand - state["outstanding"] - state["stock"]
    ).cast("bigint")
    order = struct((day + lead_days).alias("day"), units.alias("units"))
    in_transit = state["under_way"]
    return _with_fields(
        state,
        under_way=when(units > 0, concat(in_transit, array(order))).otherwise(
            in_transit
        ),
        outstanding=state["outstanding"] + units,
        ordered_units=state["ordered_units"] + units,
    )


def _with_fields(state: Column, **fields: Column) -> Column:
    for name, value in fields.items():
        state = state.withField(name, value)
    return state
