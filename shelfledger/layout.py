"""Infer the column layout of a wide stock sheet from its header row.

A sheet has one row per item. Column 0 holds the item code, followed by blocks of warehouse columns
that each end with a date column::

    Item | WH01 | WH02 | Date | WH01.1 | WH02.1 | Date.1 | Note
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

# A header containing this marker identifies the date column that ends a block.
DATE_HEADER_MARKER = "Date"

# Invalid headers: blank, auto-generated by a spreadsheet tool, or purely numeric.
_EMPTY_HEADER = re.compile(r"\s*|Unnamed.*", re.DOTALL)
_NUMERIC_HEADER = re.compile(r"\d+(\.\d+)?")


class ColumnRole(StrEnum):
    ITEM = "item"
    DROPPED = "dropped"
    DATE = "date"
    STOCK = "stock"
    IGNORED = "ignored"


@dataclass(frozen=True)
class SheetColumn:
    """Metadata for a sheet column. Date and stock columns have a 1-based block number."""

    col_no: int
    header: str
    role: ColumnRole
    block_no: int | None = None

    @property
    def name(self) -> str:
        """The positional name, such as ``c017``, since headers may be duplicated or malformed."""
        return f"c{self.col_no:03d}"

    @property
    def warehouse(self) -> str | None:
        """A stock column's header without the duplicate suffix (``.1``, ``.2``, ...)."""
        return self.header.partition(".")[0] if self.role is ColumnRole.STOCK else None


@dataclass(frozen=True)
class Layout:
    """The columns of one sheet, in sheet order."""

    columns: tuple[SheetColumn, ...]

    @classmethod
    def from_headers(
        cls, headers: Sequence[str], numeric_warehouses: bool = False
    ) -> "Layout":
        """Infer each column's role. Columns after the last date column belong to no block.

        Columns with numeric headers such as ``901`` are dropped unless ``numeric_warehouses``.
        """
        roles = [
            _infer_role(col_no, header, numeric_warehouses)
            for col_no, header in enumerate(headers)
        ]
        block_count = roles.count(ColumnRole.DATE)
        columns, block_no = [], 1
        for col_no, (header, role) in enumerate(zip(headers, roles)):
            if role in (ColumnRole.ITEM, ColumnRole.DROPPED):
                columns.append(SheetColumn(col_no, header, role))
            elif block_no > block_count:
                columns.append(SheetColumn(col_no, header, ColumnRole.IGNORED))
            else:
                columns.append(SheetColumn(col_no, header, role, block_no))
            if role is ColumnRole.DATE:
                block_no += 1
        return cls(tuple(columns))

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]

    @property
    def stock(self) -> list[SheetColumn]:
        return self._having(ColumnRole.STOCK)

    @property
    def dates(self) -> list[SheetColumn]:
        return self._having(ColumnRole.DATE)

    @property
    def kept(self) -> list[SheetColumn]:
        """The columns with a valid header, excluding the item code column."""
        return self._having(ColumnRole.STOCK, ColumnRole.DATE, ColumnRole.IGNORED)

    def _having(self, *roles: ColumnRole) -> list[SheetColumn]:
        return [column for column in self.columns if column.role in roles]


def _infer_role(col_no: int, header: str, numeric_warehouses: bool) -> ColumnRole:
    if col_no == 0:
        return ColumnRole.ITEM
    if _EMPTY_HEADER.fullmatch(header):
        return ColumnRole.DROPPED
    if _NUMERIC_HEADER.fullmatch(header) and not numeric_warehouses:
        return ColumnRole.DROPPED
    return ColumnRole.DATE if DATE_HEADER_MARKER in header else ColumnRole.STOCK
