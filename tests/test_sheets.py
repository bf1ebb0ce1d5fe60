"""Test discovering, reading, normalising and curating wide sheets. All cells are synthetic."""

import csv
from datetime import date

import pytest

from shelfledger.layout import Layout, ColumnRole
from shelfledger.operators import wide
from shelfledger.sources.sheets import find_sheets, read_sheet, read_sheets
from tests.compare import assert_rows

JAN_1, JAN_2 = date(2020, 1, 1), date(2020, 1, 2)
STOCK_COLUMNS = ["ItemCode", "WhsCode", "RecordDate", "OnHand"]


def write_csv(path, rows: list[list]) -> None:
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)


def test_layout_infers_roles_blocks_and_warehouses_from_headers():
    expected = [
        ("Date added", ColumnRole.ITEM, None, None),
        ("WH01", ColumnRole.STOCK, 1, "WH01"),
        (" \t", ColumnRole.DROPPED, None, None),
        ("BOND.A", ColumnRole.STOCK, 1, "BOND"),
        ("Stock Date", ColumnRole.DATE, 1, None),
        ("Date.1", ColumnRole.DATE, 2, None),
        ("Unnamed: Date", ColumnRole.DROPPED, None, None),
        ("901.1", ColumnRole.DROPPED, None, None),
        ("count date", ColumnRole.STOCK, 3, "count date"),
        ("WH01.1", ColumnRole.STOCK, 3, "WH01"),
        ("Date.2", ColumnRole.DATE, 3, None),
        ("WH01.2", ColumnRole.IGNORED, None, None),
    ]
    layout = Layout.from_headers([header for header, *_ in expected])
    assert [
        (c.header, c.role, c.block_no, c.warehouse) for c in layout.columns
    ] == expected


def test_numeric_headers_can_be_parsed_as_warehouses():
    layout = Layout.from_headers(
        ["Item", "901", "901.1", "Date"], numeric_warehouses=True
    )
    assert [column.warehouse for column in layout.stock] == ["901", "901"]


def test_sheets_are_identified_by_year_in_filename(spark, tmp_path):
    for name in (
        "sheet_2022.parquet",
        "2019.csv",
        "2019 (copy).csv",
        "20201.csv",
        "2018.CSV",
    ):
        (tmp_path / name).touch()
    assert list(find_sheets(spark, str(tmp_path))) == [2019, 2022]

    (tmp_path / "2022.csv").touch()
    with pytest.raises(ValueError, match="two sheets for 2022"):
        find_sheets(spark, str(tmp_path))


def test_missing_sheets_raise_descriptive_errors(spark, tables, out):
    with pytest.raises(FileNotFoundError, match="no yearly sheet"):
        read_sheets(spark, out)
    with pytest.raises(FileNotFoundError, match="no sheet for 2019"):
        read_sheet(spark, tables(sheets={2020: [["Item"]]}), 2019)


def test_staging_casts_measures_and_disambiguates_duplicate_headers(spark, tables):
    cells = [
        ["Item", "wh", "WH", "17", "Date", "OnHand", "AvgPrice", "ItemCode"],
        ["A 1", " 5", "", "x", None, "1 200", "n/k", "old\tcode"],
    ]
    staged = wide.normalise(read_sheet(spark, tables(sheets={2020: cells}), 2020))
    columns = [
        "row_no",
        "ItemCode",
        "wh",
        "WH.1",
        "Date",
        "OnHand",
        "AvgPrice",
        "ItemCode.1",
    ]
    assert staged.columns == columns
    assert_rows(staged, [(2, "A1", "5", "", None, 1200.0, None, "old\tcode")])


def write_sheet_with_notes(folder, *notes: str) -> str:
    """Write a 1,000-row CSV sheet with unescaped notes starting at the eleventh data row."""
    notes_by_row = dict(enumerate(notes, start=10))
    lines = [f"A{n},5,2020-Jan-01,{notes_by_row.get(n, '')}" for n in range(1_000)]
    (folder / "2020.csv").write_text("\n".join(["Item,W,Date,Note", *lines]))
    return str(folder)


def test_empty_csv_file_is_rejected(spark, tmp_path):
    (tmp_path / "2020.csv").touch()
    with pytest.raises(ValueError, match="has no header line"):
        read_sheet(spark, str(tmp_path), 2020)


def test_csv_missing_value_markers_are_read_as_null(spark, tmp_path):
    write_csv(
        tmp_path / "2020.csv",
        [["Item", "W", "Date"], ["NA", "#N/A", ""], ["na", 'a,"b"']],
    )
    rows = read_sheet(spark, str(tmp_path), 2020).rows.drop("row_no")
    assert_rows(rows, [(None, None, None), ("na", 'a,"b"', None)])
