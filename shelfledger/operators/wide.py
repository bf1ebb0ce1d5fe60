"""Normalise wide sheets and reshape them to long format.

Each row's cells are packed into one array column. This keeps query plans narrow regardless of
sheet width, and lets a single generator unpivot all blocks in one scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, min_by, posexplode

from shelfledger.concurrency import map_concurrently
from shelfledger.functions.dates import parse_date
from shelfledger.functions.literals import records_literal
from shelfledger.functions.numbers import parse_number
from shelfledger.functions.text import without_spaces
from shelfledger.layout import SheetColumn
from shelfledger.operators.dedup import union_all
from shelfledger.operators.parts import spread
from shelfledger.schema import MEASURES
from shelfledger.sources.sheets import Sheet


def transform_sheets(
    sheets: Sequence[Sheet], transform: Callable[[Sheet], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each sheet and union the results, with ``Year`` as the first column."""

    def transform_with_year(sheet: Sheet) -> DataFrame:
        return transform(sheet).select(lit(sheet.year).alias("Year"), "*")

    return union_all(
        map_concurrently(sheets[0].rows.sparkSession, transform_with_year, sheets)
    )


def pack_cells(sheet: Sheet, columns: Sequence[SheetColumn]) -> DataFrame:
    """Select ``row_no``, ``ItemCode`` and a ``cells`` array of the raw strings in ``columns``."""
    cells_sql = ", ".join(f"string({column.name})" for column in columns)
    return sheet.rows.selectExpr(
        "row_no",
        f"{sheet.layout.columns[0].name} AS ItemCode",
        f"CAST(array({cells_sql}) AS array<string>) AS cells",
    )


def remove_spaces(packed_df: DataFrame) -> DataFrame:
    """Remove all spaces from the item code and the cells."""
    cleaned_cells = F.transform("cells", without_spaces)
    return packed_df.withColumns(
        {"ItemCode": without_spaces("ItemCode"), "cells": cleaned_cells}
    )


def first_row_per_item(packed_df: DataFrame) -> DataFrame:
    """Keep the first row per item code, after removing its spaces. Null codes form one group.

    ``copies`` is the row count per code. Partial aggregation keeps one row per code in each task
    before the shuffle, so a very frequent catch-all code does not cause skew.
    """
    return packed_df.groupBy(without_spaces("ItemCode").alias("ItemCode")).agg(
        F.min("row_no").alias("row_no"),
        min_by("cells", "row_no").alias("cells"),
        count("*").alias("copies"),
    )


def item_rows(sheet: Sheet, columns: Sequence[SheetColumn]) -> DataFrame:
    """Return the first packed row per item. Staged sheets are already deduplicated."""
    packed_df = pack_cells(sheet, columns)
    return packed_df if sheet.is_staged else first_row_per_item(packed_df)


def distinct_rows(sheet: Sheet) -> DataFrame:
    """Return the distinct packed rows, ignoring spaces, with their counts in ``copies``.

    Columns without a meaningful header are excluded from the comparison.
    """
    cleaned_df = remove_spaces(pack_cells(sheet, sheet.layout.kept))
    return cleaned_df.groupBy("ItemCode", "cells").agg(
        F.min("row_no").alias("row_no"), count("*").alias("copies")
    )


def normalise(sheet: Sheet) -> DataFrame:
    """Convert a sheet to staging format: one row per item and one column per meaningful header.

    Spaces are removed from all cells. The four measures become doubles; other cells stay strings.
    """
    columns = sheet.layout.kept
    cleaned_df = remove_spaces(item_rows(sheet, columns))
    cell_exprs = [
        f"cells[{index}] AS {column.name}" for index, column in enumerate(columns)
    ]
    measures = {
        c.name: parse_number(col(c.name)) for c in columns if c.header in MEASURES
    }
    typed_df = cleaned_df.selectExpr("row_no", "ItemCode", *cell_exprs).withColumns(
        measures
    )
    return typed_df.toDF(
        *_unique_names(["row_no", "ItemCode", *(c.header for c in columns)])
    )


def _unique_names(headers: Sequence[str]) -> list[str]:
    """Suffix case-insensitive duplicate headers with ``.1``, ``.2`` so they are valid in Parquet."""
    names, seen = [], set()
    for header in headers:
        name, suffix = header, 0
        while name.lower() in seen:
            suffix += 1
            name = f"{header}.{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names


def from_staging(sheet: Sheet, staged_df: DataFrame) -> Sheet:
    """Return a copy of ``sheet`` backed by ``staged_df``, the stored output of `normalise`."""
    columns = [sheet.layout.columns[0], *sheet.layout.kept]
    renamed_df = staged_df.toDF("row_no", *(column.name for column in columns))
    return replace(sheet, rows=renamed_df, is_staged=True)


def read_block_dates(sheet: Sheet) -> list[tuple[str | None, str | None]]:
    """Return each block's raw date string and its parsed date as ``yyyy-MM-dd``.

    Block dates come from the first row of the sheet. Only that row is collected, using a filter
    that lets the scan skip all other row groups, and each date is parsed once per block rather
    than once per cell.
    """
    min_row_no = sheet.rows.agg(F.min("row_no")).scalar()
    first_row_df = pack_cells(sheet, sheet.layout.dates).filter(
        col("row_no") == min_row_no
    )
    parsed_dates = F.transform(
        "cells", lambda text: parse_date(without_spaces(text)).cast("string")
    )
    null_dates = [None] * len(sheet.layout.dates)
    raw_dates, parsed_dates = first_row_df.select("cells", parsed_dates).first() or (
        null_dates,
        null_dates,
    )
    return list(zip(raw_dates, parsed_dates))


def block_dates(sheet: Sheet) -> Column:
    """Return the block dates as a literal array of ``(date_text, RecordDate)`` structs."""
    return records_literal(read_block_dates(sheet), "date_text string, RecordDate date")


def unpivot(sheet: Sheet, packed_df: DataFrame) -> DataFrame:
    """Explode the sheet's packed stock columns into one row per cell, including null cells.

    Replaces ``cells`` with ``col_no``, ``WhsCode``, the raw ``onhand_text`` and ``date_text``,
    and the block's ``RecordDate``.
    """
    column_lookup = records_literal(
        [
            (column.col_no, column.warehouse, column.block_no)
            for column in sheet.layout.stock
        ],
        "col_no int, WhsCode string, block_no int",
    )
    column_info = get(column_lookup, "place")
    block_date = get(block_dates(sheet), column_info["block_no"] - 1)
    cells_df = packed_df.select("*", posexplode("cells").alias("place", "onhand_text"))
    metadata_cols = {
        "col_no": column_info["col_no"],
        "WhsCode": column_info["WhsCode"],
        "date_text": block_date["date_text"],
        "RecordDate": block_date["RecordDate"],
    }
    return cells_df.withColumns(metadata_cols).drop("cells", "place")


def parsed_cells(sheet: Sheet) -> DataFrame:
    """Unpivot the stock cells of each item's first row, remove spaces and parse ``OnHand``.

    Partitions are sized by cell count, since each row explodes into hundreds.
    """
    stock_cols = sheet.layout.stock
    items_df = first_row_per_item(pack_cells(sheet, stock_cols))
    cells_df = unpivot(
        sheet, spread(items_df, ["ItemCode"], sheet.rows.count() * len(stock_cols))
    )
    cleaned_df = cells_df.withColumns(
        {name: without_spaces(name) for name in ("onhand_text", "date_text")}
    )
    return cleaned_df.withColumn("OnHand", parse_number(col("onhand_text")))


def complete_cells(sheet: Sheet) -> DataFrame:
    """Return the `parsed_cells` with non-null ``ItemCode``, ``onhand_text`` and ``date_text``."""
    return parsed_cells(sheet).filter(
        "ItemCode IS NOT NULL AND onhand_text IS NOT NULL AND date_text IS NOT NULL"
    )
