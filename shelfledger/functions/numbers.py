"""Column expressions for parsing and aggregating numeric values."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log1p,
    shiftright,
    signum,
    sort_array,
    when,
)

_NUMBER = r"^[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other input.

    A plain cast is too permissive for manual input: it accepts ``NaN``, ``inf`` and ``5d``.
    """
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def signed_log(value: Column) -> Column:
    """Apply the symmetric log transform ``sign(value) * log1p(abs(value))``."""
    return signum(value) * log1p(F.abs(value))


def row_median(columns: Collection[str]) -> Column:
    """Return the row-wise median of non-null values, using the lower median for even counts."""
    non_null_count = sum(col(name).isNotNull().cast("int") for name in columns)
    return get(sort_array(array(*columns), asc=False), shiftright(non_null_count, 1))
