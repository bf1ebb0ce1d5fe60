"""Date parsing and calendar arithmetic, independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    date_format,
    expr,
    find_in_set,
    floor,
    get,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    rpad,
    startswith,
    substring,
    trunc,
    try_to_date,
    unix_date,
    weekday,
    when,
)

from shelfledger.functions.literals import array_literal

# Date formats and month names used in the sheets, logs and exports.
TYPED_DATE_FORMAT = "yyyy-MMM-dd"
ISO_DATE_FORMAT = "yyyy-MM-dd"
MONTHS = (
    "january february march april may june july august september october november december"
).split()

# The hour at which the nightly snapshot is taken and the business day ends.
SNAPSHOT_HOUR = 23

_MONTH = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS)
_TYPED_DATE = rf"^[ \t]*(?!0+-)([0-9]{{1,4}})(-(?i:{_MONTH}))-0*([0-9]{{1,2}})(?![0-9])"


def parse_date(text: Column | str) -> Column:
    """Leniently parse a manually entered ``yyyy-MMM-dd`` date, returning null if it is invalid.

    Month names are case-insensitive and may be abbreviated or full. The day's leading zero is
    optional and trailing text is ignored, so ``2024-jan-5`` and ``2024-January-05 (late)`` parse
    to the same date. The result does not depend on ANSI mode or the time parser policy.
    """
    # Fast path: nearly all dates are fixed-width and skip the slower regex.
    is_fixed_width = (octet_length(text) == len(TYPED_DATE_FORMAT)) & ~startswith(
        text, lit("0")
    )
    fixed_width_date = _date_from_parts(
        substring(text, 1, 4), substring(text, 5, 5), substring(text, 10, 2)
    )
    year, month, day = (regexp_extract(text, _TYPED_DATE, group) for group in (1, 2, 3))
    regex_date = _date_from_parts(
        lpad(year, 4, "0"), rpad(substring(month, 1, 4), 5, "-"), day
    )
    return coalesce(when(is_fixed_width, fixed_width_date), regex_date)


def _date_from_parts(year: Column, dashed_month: Column, day: Column) -> Column:
    """Build a date from strings such as ``2024``, ``-Jan-`` and ``05``; null if invalid."""
    month_names = lit(",".join(f"-{name[:3]}-" for name in MONTHS))
    month_numbers = array_literal(
        [None, *(f"-{number}-" for number in range(1, 13))], "string"
    )
    month = get(month_numbers, find_in_set(lower(dashed_month), month_names))
    return concat(year, month, day).try_cast("date")


def reformat_date(
    text: Column | str,
    input_format: str = TYPED_DATE_FORMAT,
    output_format: str = ISO_DATE_FORMAT,
) -> Column:
    """Convert a date string to another format, returning null if it cannot be parsed.

    `TYPED_DATE_FORMAT` is parsed leniently; any other format is a strict Spark datetime pattern.
    """
    if input_format == TYPED_DATE_FORMAT:
        return date_format(parse_date(text), output_format)
    return date_format(try_to_date(text, input_format), output_format)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Test whether a date column is in ``dates``, in a form that allows predicate pushdown."""
    literals = ", ".join(sorted(f"DATE '{day}'" for day in dates if day))
    predicate = expr(f"{column} IN ({literals})") if literals else lit(False)
    return (predicate | col(column).isNull()) if None in dates else predicate


def week_number(day: Column | str) -> Column:
    """Return a sequential Monday-to-Sunday week index that does not reset each year."""
    days_since_epoch_monday = unix_date(day) + 3
    return floor(days_since_epoch_monday / 7)


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday to Friday."""
    return weekday(day) < 5


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays between two distinct dates, excluding both endpoints."""

    def count_weekdays_before(day: Column | str) -> Column:
        return week_number(day) * 5 + least(weekday(day), lit(5))

    return (
        count_weekdays_before(end) - count_weekdays_before(date_add(start, 1))
    ).cast("int")


def business_day(timestamp: Column, closing_hour: int = SNAPSHOT_HOUR) -> Column:
    """Return the first date whose ``closing_hour`` cutoff is at or after ``timestamp``."""
    midnight_offset = expr(
        f"INTERVAL {24 - closing_hour} HOURS - INTERVAL 1 MICROSECOND"
    )
    return (timestamp + midnight_offset).cast("date")


def closing_time(day: date) -> Column:
    """Return the inclusive end of a `business_day` as a literal, for predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{day} {SNAPSHOT_HOUR}:00:00'")
