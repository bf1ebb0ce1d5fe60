"""Parse manually entered cells into typed stock readings.

Raw input is in long format, with the string columns ``ItemCode``, ``WhsCode``, ``onhand_text`` and
``date_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from shelfledger.functions.dates import parse_date
from shelfledger.functions.numbers import parse_number
from shelfledger.functions.text import without_spaces
from shelfledger.schema import DEFAULTS, DISCONTINUED, HISTORY_COLUMNS, KEY, SERIES_KEY

RAW_TEXT_COLUMNS = [*SERIES_KEY, "onhand_text", "date_text"]


def parse_raw_columns(raw: DataFrame) -> DataFrame:
    """Remove spaces from the raw text columns and parse ``OnHand`` and ``RecordDate`` from them.

    No rows are dropped: unparseable numbers and dates become null.
    """
    cleaned = raw.withColumns({name: without_spaces(name) for name in RAW_TEXT_COLUMNS})
    return cleaned.withColumns(
        {
            "OnHand": parse_number(col("onhand_text")),
            "RecordDate": parse_date("date_text"),
        }
    )


def parse_complete_rows(raw: DataFrame) -> DataFrame:
    """Apply `parse_raw_columns` to the rows whose raw text columns are all non-null."""
    return parse_raw_columns(
        raw.filter(" AND ".join(f"{name} IS NOT NULL" for name in RAW_TEXT_COLUMNS))
    )


def has_nonzero_stock() -> Column:
    """Check that a parsed row has a nonzero quantity. Invalid text and markers parse to null."""
    return col("OnHand").isNotNull() & (col("OnHand") != 0)


def is_valid_reading() -> Column:
    """Check that a parsed row has item and warehouse codes, a valid date and a nonzero quantity."""
    return (
        expr(" AND ".join(f"{name} IS NOT NULL" for name in KEY)) & has_nonzero_stock()
    )


def max_on_hand_where(
    parsed: DataFrame, condition: Column, keys: Sequence[str] = KEY
) -> DataFrame:
    """Return the maximum ``OnHand`` per key among the parsed rows that satisfy ``condition``.

    The condition is evaluated inside the aggregate. As a filter it would be pushed down below the
    parsing, and the text would be reparsed for each of its clauses.
    """
    max_on_hand = F.max(when(condition, col("OnHand"))).alias("OnHand")
    return parsed.groupBy(*keys).agg(max_on_hand).filter(col("OnHand").isNotNull())


def parse_readings(raw: DataFrame) -> DataFrame:
    """Return the key and ``OnHand`` of each complete row; ``OnHand`` is null for invalid readings.

    Intended for callers that then aggregate by key together with other rows.
    """
    reading = when(is_valid_reading(), col("OnHand")).alias("OnHand")
    return parse_complete_rows(raw).select(*KEY, reading)


def daily_readings(raw: DataFrame) -> DataFrame:
    """Return the maximum valid reading per item, warehouse and day, without any repairs."""
    return max_on_hand_where(parse_complete_rows(raw), is_valid_reading())


def parse_dated_quantities(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that have both codes, a valid date and a quantity, including zero."""
    parsed = parse_complete_rows(raw)
    is_valid = col("RecordDate").isNotNull() & col("OnHand").isNotNull()
    # Drop invalid rows with a generator: a filter would be pushed down and reparse the text.
    valid_fields = inline(when(is_valid, array(struct("RecordDate", "OnHand"))))
    return parsed.select(*raw.columns, valid_fields)


def latest_entry_per_day(readings: DataFrame) -> DataFrame:
    """Return the last logged quantity per item, warehouse and day, so recounts take precedence."""
    return readings.groupBy(KEY).agg(max_by("OnHand", "log_id").alias("OnHand"))


def mark_discontinued(raw: DataFrame) -> DataFrame:
    """Aggregate per item, warehouse and day; ``ValidFor`` is N if any row is marked discontinued.

    ``OnHand`` is the day's maximum quantity, including zero, or null if there is none.
    """
    has_date = col("RecordDate").isNotNull()
    is_discontinued = bool_or(when(has_date, col("onhand_text") == DISCONTINUED))
    flag = when(is_discontinued, "N").when(~is_discontinued, "Y")
    grouped = parse_complete_rows(raw).groupBy(KEY)
    flagged = grouped.agg(flag.alias("ValidFor"), F.max("OnHand").alias("OnHand"))
    return flagged.filter(col("ValidFor").isNotNull())


def rejection_reason() -> Column:
    """Return a raw row's first validation error, or null. Zero and negative values are valid."""
    item, warehouse, quantity, date_text = (
        without_spaces(name) for name in RAW_TEXT_COLUMNS
    )

    def is_missing(text: Column) -> Column:
        return coalesce(text, lit("")) == ""

    return (
        when(is_missing(item), "no_item")
        .when(is_missing(warehouse), "no_warehouse")
        .when(is_missing(date_text), "no_date")
        .when(is_missing(quantity), "no_value")
        .when(parse_date(date_text).isNull(), "bad_date")
        .when(
            parse_number(quantity).isNull() & (quantity != DISCONTINUED), "bad_number"
        )
    )


def to_history_schema(df: DataFrame) -> DataFrame:
    """Select the eight history columns in order, using defaults for missing columns and nulls.

    NaN and empty strings are left unchanged.
    """
    filled_columns = {
        name: coalesce(name, lit(default)) if name in df.columns else lit(default)
        for name, default in DEFAULTS.items()
    }
    return df.withColumns(filled_columns).select(HISTORY_COLUMNS)
