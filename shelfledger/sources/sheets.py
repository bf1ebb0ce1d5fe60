"""Find and read the yearly wide-format sheets.

A sheet is stored in one of two formats:

* ``sheet_2022.parquet`` with the columns ``row_no, c000, c001, ...``, whose headers are in the
  ``sheet_headers`` table;
* ``sheet_2022.csv`` with a header line, as exported by a spreadsheet program, or a folder of that
  name whose files, sorted by name, are the consecutive parts of such a file.

The ``sheet_`` prefix is optional.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from shelfledger.concurrency import map_concurrently
from shelfledger.functions.literals import array_literal
from shelfledger.layout import Layout
from shelfledger.sources.folders import data_files, list_names, literally
from shelfledger.sources.tables import SHEET_HEADERS

_SHEET_NAME = re.compile(r"(?:sheet_)?([0-9]{4})\.(?:parquet|csv)")
_YEAR_FILE_NAME = re.compile(r"([0-9]{4})\.csv")

# Null placeholders that spreadsheet tools write for missing values.
MISSING_TEXTS = (
    "#N/A,#N/A N/A,#NA,-1.#IND,-1.#QNAN,-NaN,-nan,1.#IND,1.#QNAN,<NA>,N/A,NA,NULL,NaN,n/a,nan,null"
).split(",")

# Number of low bits that monotonically_increasing_id() uses for the row index in a partition.
_ROW_COUNTER_BITS = 33

# Row number range reserved for each part file of a CSV sheet, and so its maximum size in bytes.
_PART_SPAN = 1 << 44

# Match the leading cells of a CSV string that have no unclosed quote. A quote is special only at
# the start of a cell. Text may follow the closing quote, unless that would consume a delimiter.
_CLOSED_CELL = r"""(?:"(?:[^"]++|"")*+"|(?:"[^",\r\n]*+"|(?!"))[^,\r\n]*+)"""
_CLOSED_CELLS = rf"\A\x{{FEFF}}?+(?:{_CLOSED_CELL}(?:[,\r\n]|\z))*+"


@dataclass(frozen=True)
class Sheet:
    """One year's sheet. ``rows`` contains ``row_no`` and the columns defined in ``layout``."""

    year: int
    path: str
    layout: Layout
    rows: DataFrame
    is_staged: bool = False


def find_sheets(
    spark: SparkSession, data_dir: str, name_pattern: re.Pattern = _SHEET_NAME
) -> dict[int, str]:
    """Return sheet paths keyed by the four-digit year in their names, oldest first."""
    paths: dict[int, str] = {}
    for name in list_names(spark, data_dir):
        if match := name_pattern.fullmatch(name):
            year = int(match[1])
            if year in paths:
                raise ValueError(f"two sheets for {year}: {paths[year]} and {name}")
            paths[year] = f"{data_dir}/{name}"
    return dict(sorted(paths.items()))


def read_sheets(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = None,
    multiline_cells: bool = False,
) -> list[Sheet]:
    """Read the sheets for ``years``, or all sheets in ``data_dir``. See `read_csv_sheet`."""
    paths = find_sheets(spark, data_dir)
    if not paths:
        raise FileNotFoundError(f"no yearly sheet in {data_dir}")
    years = list(paths if years is None else years)
    if missing_years := [str(year) for year in years if year not in paths]:
        raise FileNotFoundError(
            f"no sheet for {', '.join(missing_years)} in {data_dir}"
        )

    parquet_years = [year for year in years if paths[year].endswith(".parquet")]
    headers = _read_headers(spark, data_dir, parquet_years) if parquet_years else {}
    return [
        (
            _read_parquet_sheet(spark, paths[year], year, headers[year])
            if year in headers
            else read_csv_sheet(spark, paths[year], year, multiline_cells)
        )
        for year in years
    ]


def read_sheet(
    spark: SparkSession, data_dir: str, year: int, multiline_cells: bool = False
) -> Sheet:
    """Read the sheet for one year."""
    return read_sheets(spark, data_dir, [year], multiline_cells)[0]


def read_sheet_files(
    spark: SparkSession, folder: str, multiline_cells: bool = False
) -> list[Sheet]:
    """Read the sheets in ``folder`` named like ``2022.csv``. Only empty cells become null."""
    paths = find_sheets(spark, folder, _YEAR_FILE_NAME)
    if not paths:
        raise FileNotFoundError(f"no file named like 2022.csv in {folder}")

    def read_year(year: int) -> Sheet:
        return read_csv_sheet(
            spark, paths[year], year, multiline_cells, missing_texts=()
        )

    return map_concurrently(spark, read_year, paths)


def read_csv_sheet(
    spark: SparkSession,
    path: str,
    year: int,
    multiline_cells: bool = False,
    missing_texts: Sequence[str] = MISSING_TEXTS,
) -> Sheet:
    """Read one CSV sheet in parallel splits, raising ValueError on an unclosed quote.

    With ``multiline_cells``, quoted cells may contain newlines, and one task reads the whole file.

    Empty cells and ``missing_texts`` become null. ``row_no`` is the split's offset plus the row's
    index within the split, so it preserves file order without a sort, but is not consecutive.
    """
    _require_closed_quotes(spark, path, multiline_cells)
    reader = spark.read.options(escape='"', multiLine=multiline_cells)
    part_files = sorted(name for name, size, _ in data_files(spark, path) if size)
    first_part = reader.csv(literally(path + min(part_files, default="")))
    headers = first_part.filter("_metadata.file_block_start = 0").first()
    if not headers:
        raise ValueError(f"{path} has no header line")
    layout = Layout.from_headers([header or "" for header in headers])

    cells = reader.csv(literally(path), schema=_cell_schema(layout))
    index_in_split = monotonically_increasing_id().bitwiseAND(
        (1 << _ROW_COUNTER_BITS) - 1
    )
    row_no = (
        _part_row_offset(part_files)
        + col("_metadata.file_block_start")
        + index_in_split
    )
    rows = cells.select(row_no.alias("row_no"), "*").filter("row_no != 0")
    if null_values := ", ".join(map(repr, missing_texts)):
        cell_exprs = [
            f"if({c} IN ({null_values}), NULL, {c}) AS {c}" for c in cells.columns
        ]
        rows = rows.selectExpr("row_no", *cell_exprs)
    return Sheet(year, path, layout, rows)


def _part_row_offset(part_files: Sequence[str]) -> Column:
    """Return the row number offset of each row's source file among the sorted ``part_files``."""
    if len(part_files) == 1:
        return lit(0)
    file_names = array_literal(
        [part.rpartition("/")[2] for part in part_files], "string"
    )
    # Spark returns the name URI-encoded, so escape "+" to stop it being decoded as a space.
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return (array_position(file_names, file_name) - 1) * _PART_SPAN


def _require_closed_quotes(
    spark: SparkSession, path: str, multiline_cells: bool
) -> None:
    """Raise on an unclosed quote, which would silently merge all following text into one cell."""
    text_df = spark.read.text(literally(path), wholetext=multiline_cells)
    unparsed_df = text_df.select(
        regexp_replace("value", _CLOSED_CELLS, "").alias("rest")
    )
    if (
        unclosed := unparsed_df.filter("rest != ''")
        .select(left("rest", lit(60)))
        .first()
    ):
        hint = (
            ""
            if multiline_cells
            else "; if cells hold line breaks, set multiline_cells"
        )
        raise ValueError(f"{path} has an unclosed quote at {unclosed[0]!r}{hint}")


def _read_parquet_sheet(
    spark: SparkSession, path: str, year: int, headers: list[str]
) -> Sheet:
    layout = Layout.from_headers(headers)
    rows = spark.read.schema(f"row_no bigint, {_cell_schema(layout)}").parquet(
        literally(path)
    )
    return Sheet(year, path, layout, rows)


def _cell_schema(layout: Layout) -> str:
    return ", ".join(f"{column.name} string" for column in layout.columns)


def _read_headers(
    spark: SparkSession, data_dir: str, years: list[int]
) -> dict[int, list[str]]:
    """Collect headers by year. The result is small: one per column, regardless of row count."""
    headers_df = SHEET_HEADERS.read(spark, data_dir).filter(
        col("sheet_year").isin(years)
    )
    by_year: dict[int, dict[int, str]] = {year: {} for year in years}
    for year, col_no, header in headers_df.collect():
        by_year[year][col_no] = header
    for year, headers in by_year.items():
        if not headers or sorted(headers) != list(range(len(headers))):
            raise ValueError(
                f"{SHEET_HEADERS.name} does not head every column of sheet {year}"
            )
    return {
        year: [headers[i] for i in sorted(headers)] for year, headers in by_year.items()
    }
