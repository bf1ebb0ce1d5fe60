"""Jobs that backfill gaps in the recorded history from sales and purchases.

Invoice and purchase lines are aggregated per series and day before any window is applied, so a
window partition holds one or two rows per calendar day however many lines a product has.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
    year,
)

from shelfledger.functions.jumps import ABS_JUMP, REL_JUMP, JumpRule
from shelfledger.functions.numbers import null_to_zero, total
from shelfledger.operators.cleaning import parse_complete_rows
from shelfledger.operators.dedup import union_all
from shelfledger.operators.parts import transform_by_key, spread
from shelfledger.operators.repair import curate
from shelfledger.operators.series import date_window, filter_valid_records
from shelfledger.schema import HISTORY_COLUMNS, KEY, SERIES_KEY
from shelfledger.sources.parquet import write_parquet
from shelfledger.sources.tables import (
    INVOICE_LINES,
    PURCHASE_LINES,
    STOCK_HISTORY,
    STOCK_LOGS,
)
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)

DAILY_STOCK_TABLE = "reconstructed_daily_stock"
COMPLETED_LOGS_FOLDER = "completed_logs"


def reconstruct_daily_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write stock, sales and receipts for every calendar day, so that charts have no gaps.

    The table is partitioned by ``Year`` and overwritten on each run. It is kept separate from the
    recorded history because some of its values are estimates: see `build_daily_series`.
    """
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES)
    daily_df = build_daily_series(*(table.read(spark, data_dir) for table in tables))
    path = f"{output_folder(spark, output_dir)}/{DAILY_STOCK_TABLE}"
    output_df = daily_df.withColumn("Year", year("RecordDate"))
    return write_parquet(output_df, path, partition_by=["Year"]).drop("Year")


def build_daily_series(
    history_df: DataFrame, sales_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Return daily stock, ``sold`` and ``received`` from each series' first point to its last.

    Days with a point keep the recorded value. Other days are ``estimated`` as the previous day's
    stock plus receipts minus sales, even if the result is negative. All lines are included except
    those with a null code or date.
    """
    events_df = _union_events(history_df, sales_df, purchases_df)
    return transform_by_key(
        events_df,
        SERIES_KEY,
        lambda df: _fill_missing_days(_aggregate_daily_events(df)),
    )


def _fill_missing_days(daily_events_df: DataFrame) -> DataFrame:
    """Roll each series' stock level forward between points and add rows for the missing days."""
    is_point = col("OnHand").isNotNull()
    window = date_window()

    def forward_fill_from_point(name: str) -> Column:
        return last(when(is_point, col(name)), ignorenulls=True).over(window)

    cumulative_df = daily_events_df.withColumns(
        {
            "moved": F.sum(col("received") - col("sold")).over(window),
            "until": date_sub(lead("RecordDate").over(window), 1),
            "end": F.max(when(is_point, col("RecordDate"))).over(
                Window.partitionBy(SERIES_KEY)
            ),
        }
    )
    level = forward_fill_from_point("OnHand") + (
        col("moved") - forward_fill_from_point("moved")
    )
    intervals_df = cumulative_df.withColumn("level", level).filter(
        "level IS NOT NULL AND RecordDate <= end"
    )

    # Generate days without events last to keep them out of the shuffle and the windows.
    calendar_df = intervals_df.withColumn(
        "day", explode(sequence("RecordDate", least("until", "end")))
    )
    is_event_day = col("day") == col("RecordDate")
    return calendar_df.select(
        *SERIES_KEY,
        col("day").alias("RecordDate"),
        col("level").alias("OnHand"),
        (~(is_event_day & is_point)).alias("estimated"),
        *[
            when(is_event_day, col(name)).otherwise(0).alias(name)
            for name in ("sold", "received")
        ],
    )


def _union_events(
    history_df: DataFrame, sales_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Union the valid stock records, sales and receipts, keyed by series and date."""

    def select_movements(lines_df: DataFrame, name: str) -> DataFrame:
        movements_df = lines_df.selectExpr(
            *SERIES_KEY, f"{name}_on AS RecordDate", f"quantity AS {name}"
        )
        return movements_df.dropna(subset=KEY)

    valid_df = filter_valid_records(history_df).select(*KEY, "OnHand")
    event_dfs = [
        valid_df,
        select_movements(sales_df, "sold"),
        select_movements(purchases_df, "received"),
    ]
    return union_all(event_dfs, allow_missing=True)


def _aggregate_daily_events(events_df: DataFrame) -> DataFrame:
    """Aggregate to one row per series and day that has a point, a sale or a receipt."""
    sum_exprs = [total(name).alias(name) for name in ("sold", "received")]
    return events_df.groupBy(KEY).agg(F.max("OnHand").alias("OnHand"), *sum_exprs)


def backfill_orders_and_costs(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
    output_dir: str | None = None,
) -> DataFrame:
    """Curate the daily log and backfill the on-order quantity and cost, which staff do not enter."""
    logs_df = STOCK_LOGS.read(spark, data_dir)
    curated_df = curate(parse_complete_rows(logs_df), JumpRule(abs_jump, rel_jump))
    backfilled_df = with_orders_and_costs(
        curated_df, PURCHASE_LINES.read(spark, data_dir), logs_df.count()
    )
    path = f"{output_folder(spark, output_dir)}/{COMPLETED_LOGS_FOLDER}"
    written_df = write_parquet(backfilled_df, path)
    log.info("wrote %d completed log rows to %s", written_df.count(), path)
    return written_df


def with_orders_and_costs(
    history_df: DataFrame, purchases_df: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Set ``OnOrder`` and ``AvgPrice`` from the purchase lines ordered as of each row's date.

    ``OnOrder`` is the quantity not yet received. ``AvgPrice`` is the weighted average unit cost of
    received lines with a cost and a positive quantity. Each is 0 if there are no such lines or the
    row has no date.

    Pass ``max_rows`` to avoid counting a history that is expensive to compute. It only affects
    partition sizing.
    """
    n_rows = (
        history_df.count() if max_rows is None else max_rows
    ) + 2 * purchases_df.count()
    records_df = history_df.withColumn("is_record", lit(True))
    timeline_df = union_all(
        [records_df, _order_book_changes(purchases_df)], allow_missing=True
    )
    timeline_df = spread(timeline_df, SERIES_KEY, n_rows)
    on_order, units, cost = (
        F.sum(name).over(date_window()) for name in ("ordered", "units", "cost")
    )
    measures = {
        "OnOrder": null_to_zero(on_order).cast("double"),
        "AvgPrice": null_to_zero(cost.cast("double") / units),
    }
    return timeline_df.withColumns(measures).filter("is_record").select(HISTORY_COLUMNS)


def _order_book_changes(purchases_df: DataFrame) -> DataFrame:
    """Sum net units ``ordered``, priced ``units`` received and their ``cost`` per series and day.

    A receipt dated before its order takes effect on the order date.
    """
    lines_df = purchases_df.dropna(subset=[*SERIES_KEY, "ordered_on"])
    quantity = col("quantity")
    priced_quantity = when((quantity > 0) & col("unit_cost").isNotNull(), quantity)
    orders_df = lines_df.selectExpr(
        *SERIES_KEY, "ordered_on AS RecordDate", "bigint(quantity) AS ordered"
    )
    receipts_df = lines_df.filter(col("received_on").isNotNull()).select(
        *SERIES_KEY,
        greatest("ordered_on", "received_on").alias("RecordDate"),
        (-quantity.cast("bigint")).alias("ordered"),
        priced_quantity.alias("units"),
        (priced_quantity * col("unit_cost")).alias("cost"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("ordered", "units", "cost")]
    changes_df = union_all([orders_df, receipts_df], allow_missing=True)
    return transform_by_key(
        changes_df, SERIES_KEY, lambda df: df.groupBy(KEY).agg(*sum_exprs)
    )
