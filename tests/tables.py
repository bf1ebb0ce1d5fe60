"""Write small input tables for tests."""

import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfledger.sources import tables

_TABLES = {t.name: t for t in vars(tables).values() if isinstance(t, tables.Table)}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in map(str.split, re.split(", +", schema))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields.items()))


def one_item_sheet(year: int, quantities: Sequence[float]) -> list[list]:
    """Build a sheet of daily quantities for item A at warehouse W, starting on 1 January."""
    headers, row = ["Item"], ["A"]
    for day, quantity in enumerate(quantities, start=1):
        headers += [f"W.{day}", f"Date.{day}"]
        row += [str(quantity), f"{year}-Jan-{day:02d}"]
    return [headers, row]


def write_tables(
    folder: Path, sheets: Mapping[int, list[list]] | None = None, **rows
) -> str:
    """Write every input table, empty unless rows are given. A sheet's first row is its header."""
    folder.mkdir(parents=True, exist_ok=True)
    rows["sheet_headers"] = []
    for year, (headers, *data_rows) in (sheets or {}).items():
        rows["sheet_headers"] += [
            (year, col_no, text) for col_no, text in enumerate(headers)
        ]
        schema = ", ".join(
            ["row_no bigint", *(f"c{n:03d} string" for n in range(len(headers)))]
        )
        # Write rows in reverse, since readers must order by row_no and not rely on file order.
        numbered_rows = [
            (row_no, *row) for row_no, row in enumerate(data_rows, start=2)
        ][::-1]
        pq.write_table(
            arrow_table(schema, numbered_rows), folder / f"sheet_{year}.parquet"
        )
    for name, table in _TABLES.items():
        pq.write_table(
            arrow_table(table.schema, rows.pop(name, [])), table.path(str(folder))
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)
