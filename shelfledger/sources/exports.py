"""Read and parse archived CSV exports: yearly files with the eight history columns.

These functions work on raw lines, with the columns ``line_id``, ``file_name`` and ``line_text``.
Lines are validated individually because the files contain mid-file headers, extra delimiters and
unbalanced quotes, which a CSV reader would silently parse as rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    substring,
    url_decode,
    when,
)

from shelfledger.functions.dates import parse_date
from shelfledger.functions.numbers import parse_number
from shelfledger.functions.text import empty_to_null, without_spaces
from shelfledger.schema import HISTORY_COLUMNS, HISTORY_TYPES
from shelfledger.sources.folders import literally

SKIPPED, WELL_FORMED, MALFORMED = LINE_KINDS = ("skipped", "well_formed", "malformed")

_YEARLY_FILE = r"^[0-9]{4}\.csv\z"
_HEADER_START = f"{HISTORY_COLUMNS[0]},"
_FIELD = r'(?:"[^"]*+"|[^",]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD}){{{len(HISTORY_COLUMNS) - 1}}}\z"

_PARSERS = {"string": empty_to_null, "double": parse_number, "date": parse_date}


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in ``folder`` as raw lines."""
    return spark.read.text(literally(folder)).select(
        monotonically_increasing_id().alias("line_id"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("value").alias("line_text"),
    )


def file_year() -> Column:
    """Extract the year from a file name like ``2019.csv``; return null for any other name."""
    name = col("file_name")
    return when(name.rlike(_YEARLY_FILE), substring(name, 1, 4).try_cast("int")).alias(
        "Year"
    )


def line_kind() -> Column:
    """Classify a line as skipped (empty or a header), well formed (eight fields) or malformed."""
    text = col("line_text")
    return (
        when((text == "") | text.startswith(_HEADER_START), SKIPPED)
        .when(text.rlike(_WELL_FORMED), WELL_FORMED)
        .otherwise(MALFORMED)
    )


def yearly_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Filter to lines of the given ``kind`` from the yearly files."""
    return lines.filter(file_year().isNotNull() & (line_kind() == kind))


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into ``line_id``, ``Year`` and the eight typed columns.

    Quotes and spaces are removed. Fields that are empty or invalid for their type become null.
    """
    terminated_line = concat(without_spaces("line_text"), lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_FIELD}),"), 1)
    split_df = yearly_lines(lines, WELL_FORMED).select(
        "line_id", file_year(), fields.alias("fields")
    )
    typed_cols = [
        _PARSERS[dtype](btrim(get("fields", index), lit('"'))).alias(name)
        for index, (name, dtype) in enumerate(HISTORY_TYPES.items())
    ]
    return split_df.select("line_id", "Year", *typed_cols)
