"""Audits of yearly sheet curation: how sheets are parsed, what is assumed and what is dropped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.functions.dates import parse_date
from shelfledger.functions.jumps import (
    ABS_JUMP,
    REL_JUMP,
    STANDARD_RULE,
    TIGHT_RULE,
    JumpRule,
)
from shelfledger.functions.literals import array_literal, create_literal_df
from shelfledger.functions.numbers import null_to_zero, total
from shelfledger.functions.text import without_spaces
from shelfledger.layout import ColumnRole
from shelfledger.operators import wide
from shelfledger.operators.cleaning import max_on_hand_where, has_nonzero_stock
from shelfledger.operators.dedup import deduplicate_by_key
from shelfledger.operators.joins import join_narrow_lookup
from shelfledger.operators.repair import RAW_KEY, with_previous_quantity
from shelfledger.schema import DISCONTINUED, KEY
from shelfledger.sources.sheets import Sheet, read_sheet, read_sheets

# Approximate rows per salt bucket when comparing the duplicate rows of an item code.
ROWS_PER_PART = 1_000


def sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred role and non-null count of every column in every sheet.

    A warehouse column marked ``dropped`` or ``ignored`` indicates data loss from a layout change.
    """
    return wide.transform_sheets(read_sheets(spark, data_dir), describe_columns)


def describe_columns(sheet: Sheet) -> DataFrame:
    """Return each column's role, block, block date, warehouse and non-null cell count."""
    cells = wide.pack_cells(sheet, sheet.layout.columns).select(posexplode("cells"))
    cell_counts = cells.groupBy(col("pos").alias("col_no")).agg(
        count("col").alias("filled")
    )
    block_date = get(wide.block_dates(sheet), col("block_no") - 1)["date_text"]
    return (
        _build_layout_df(sheet)
        .join(cell_counts, "col_no", "left")
        .select(
            "col_no",
            "header_text",
            "role",
            "block_no",
            without_spaces(block_date).alias("date_text"),
            "WhsCode",
            null_to_zero("filled").alias("filled_cells"),
        )
    )


def sheet_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's stock cells that are kept in the history or dropped, by drop reason."""
    return wide.transform_sheets(read_sheets(spark, data_dir), account_for_cells)


def account_for_cells(sheet: Sheet) -> DataFrame:
    """Return one row of counts summing to ``cells``, using each cell's first matching drop reason.

    ``merged`` cells are valid but duplicate the item, warehouse and date of a ``kept`` cell.
    """
    drop_rules = {
        "missing": expr("ItemCode IS NULL OR onhand_text IS NULL OR date_text IS NULL"),
        "discontinued": col("onhand_text") == DISCONTINUED,
        "not_number": col("OnHand").isNull(),
        "zeros": col("OnHand") == 0,
    }
    status = coalesce(
        *[when(cond, name) for name, cond in drop_rules.items()], lit("usable")
    )
    status_counts = (
        wide.parsed_cells(sheet)
        .groupBy(*KEY, status.alias("fate"))
        .agg(count("*").alias("first_row_cells"), F.sum("copies").alias("all_cells"))
    )

    def count_with_status(name: str) -> Column:
        return total(when(col("fate") == name, col("first_row_cells")))

    kept_count = count_if(col("fate") == "usable")
    return status_counts.agg(
        total("all_cells").alias("cells"),
        total(col("all_cells") - col("first_row_cells")).alias("repeated_item"),
        *[count_with_status(name).alias(name) for name in drop_rules],
        (count_with_status("usable") - kept_count).alias("merged"),
        kept_count.alias("kept"),
    )


def duplicate_item_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sheet rows dropped as duplicates of an item's first row, and the resulting data loss."""
    return wide.transform_sheets(read_sheets(spark, data_dir), compare_with_first_row)


def compare_with_first_row(sheet: Sheet) -> DataFrame:
    """Count each duplicate's stock cells that differ from, or are null in, the item's first row.

    Duplicate codes are found using two narrow columns, so only their wide rows are shuffled. Each
    code's rows are salted into buckets, and its first row is replicated to every bucket.
    """
    packed = wide.pack_cells(sheet, sheet.layout.stock).filter("ItemCode IS NOT NULL")
    rows = packed.withColumn("ItemCode", without_spaces("ItemCode"))
    duplicate_codes = (
        rows.groupBy("ItemCode")
        .agg(F.min("row_no").alias("kept_row_no"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_first = col("row_no") == col("kept_row_no")
    num_buckets = ceil(col("copies") / ROWS_PER_PART)
    row_salt = array(pmod(xxhash64("row_no"), num_buckets))
    salts = when(is_first, sequence(lit(0), num_buckets - 1)).otherwise(row_salt)
    bucket_window = Window.partitionBy("ItemCode", "part").orderBy("row_no")

    def count_cells(predicate: Callable[[Column, Column], Column]) -> Column:
        return size(array_remove(zip_with("kept", "cells", predicate), False))

    return (
        join_narrow_lookup(rows, duplicate_codes, ["ItemCode"], "row_no")
        .withColumn("part", explode(salts))
        .withColumn("kept", F.first("cells").over(bucket_window))
        .filter(~is_first)
        .withColumns(
            {name: transform(name, without_spaces) for name in ("kept", "cells")}
        )
        .select(
            "row_no",
            "ItemCode",
            "kept_row_no",
            count_cells(lambda first, dup: ~first.eqNullSafe(dup)).alias(
                "differing_cells"
            ),
            count_cells(lambda first, dup: first.isNull() & dup.isNotNull()).alias(
                "lost_cells"
            ),
        )
    )


def block_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each block's date, which is read from the first row only, against the other rows."""
    return wide.transform_sheets(read_sheets(spark, data_dir), compare_block_dates)


def compare_block_dates(sheet: Sheet) -> DataFrame:
    """Return each date column's first-row date, mode, and counts of undated and mismatched rows."""
    col_nos = array_literal((column.col_no for column in sheet.layout.dates), "int")
    cells = wide.pack_cells(sheet, sheet.layout.dates).select(
        "row_no", posexplode("cells")
    )
    # Date columns have low cardinality, so aggregate the strings before parsing them.
    text_counts = cells.groupBy("pos", "col").agg(
        count("*").alias("n"), F.min("row_no").alias("top")
    )
    date_counts = text_counts.groupBy(
        get(col_nos, "pos").alias("col_no"),
        parse_date(without_spaces("col")).alias("day"),
    ).agg(F.sum("n").alias("n"), F.min("top").alias("top"))

    dated_count = when(col("day").isNotNull(), col("n"))
    summary = date_counts.groupBy("col_no").agg(
        min_by("day", "top").alias("block_date"),
        min_by("day", struct(-null_to_zero(dated_count), "day")).alias(
            "commonest_date"
        ),
        (total("n") - total(dated_count)).alias("undated_rows"),
        (total(dated_count) - null_to_zero(min_by(dated_count, "top"))).alias(
            "other_date_rows"
        ),
    )
    date_columns = (
        _build_layout_df(sheet)
        .filter(col("role") == ColumnRole.DATE.value)
        .select("col_no")
    )
    return date_columns.join(summary, "col_no", "left").fillna(0)


def repaired_sheet_cells(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """List the row and column of every value replaced during curation, for manual review."""
    rule = JumpRule(abs_jump, rel_jump)
    return wide.transform_sheets(
        read_sheets(spark, data_dir), lambda sheet: trace_repairs(sheet, rule)
    )


def trace_repairs(sheet: Sheet, rule: JumpRule) -> DataFrame:
    """Return cells flagged as jumps, with their original ``typed_value`` and its ``replacement``.

    Cells with the same item, warehouse and date are deduplicated by highest value, then rightmost.
    """
    cells = wide.complete_cells(sheet).filter(has_nonzero_stock())
    indexed_cells = cells.select(*RAW_KEY, "OnHand", "col_no", "row_no")
    quantities = with_previous_quantity(
        deduplicate_by_key(indexed_cells, RAW_KEY, ["OnHand", "col_no"])
    )
    return quantities.filter(rule.jumps(col("OnHand"), col("prev_value"))).selectExpr(
        "row_no", "col_no", *KEY, "OnHand AS typed_value", "prev_value AS replacement"
    )


def preview_recuration(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    abs_jump: float = TIGHT_RULE.abs_jump,
    rel_jump: float = TIGHT_RULE.rel_jump,
) -> DataFrame:
    """Preview which of a year's values would change under new thresholds, as a dry run."""
    proposed = JumpRule(abs_jump, rel_jump)
    return compare_rules(read_sheet(spark, data_dir, year), STANDARD_RULE, proposed)


def compare_rules(sheet: Sheet, current: JumpRule, proposed: JumpRule) -> DataFrame:
    """Return keys whose curated value differs between two rules, applying both in a single pass."""
    quantities = max_on_hand_where(
        wide.complete_cells(sheet), has_nonzero_stock(), RAW_KEY
    )
    agg_exprs = [
        F.max(rule.repair(col("OnHand"), col("prev_value"))).alias(name)
        for name, rule in (("current_value", current), ("proposed_value", proposed))
    ]
    daily_values = with_previous_quantity(quantities).groupBy(KEY).agg(*agg_exprs)
    return daily_values.filter("current_value <> proposed_value")


def _build_layout_df(sheet: Sheet) -> DataFrame:
    return create_literal_df(
        sheet.rows.sparkSession,
        [
            (c.col_no, c.header, c.role, c.block_no, c.warehouse)
            for c in sheet.layout.columns
        ],
        "col_no int, header_text string, role string, block_no int, WhsCode string",
    )
