"""Test the output of curation jobs and how they resume after an interruption."""

from datetime import date
from pathlib import Path

import pytest
from shelfledger.plans.merge import history_by_current_code
from shelfledger.plans.rebuild import rebuild_history
from shelfledger.sources.parquet import MERGED_FOLDER
from tests.compare import list_data_files
from tests.tables import one_item_sheet

YEARS = (2021, 2022, 2023)


@pytest.fixture
def data(tables):
    return tables(sheets={year: one_item_sheet(year, [100, 400]) for year in YEARS})


def figures(history_df) -> list[float]:
    return [row.OnHand for row in history_df.orderBy("RecordDate").collect()]


def simulate_incomplete_write(folder: str) -> None:
    """Delete marker files to simulate a write interrupted after the data files were written."""
    for marker in Path(folder).glob("_*"):
        marker.unlink()


def test_rebuild_resumes_from_first_incomplete_stage(spark, tables, out, reported):
    data_dir = tables(
        sheets={2021: one_item_sheet(2021, [10]), 2022: one_item_sheet(2022, [9000])}
    )
    merged_dir = f"{out}/{MERGED_FOLDER}"
    assert figures(rebuild_history(spark, data_dir, output_dir=out)) == [10, 9000]
    assert "2 rows" in reported() and "1 items, 1 warehouses" in reported()

    files_before = list_data_files(out)
    rebuild_history(spark, data_dir, output_dir=out)
    assert list_data_files(out) == files_before

    simulate_incomplete_write(merged_dir)
    assert figures(rebuild_history(spark, data_dir, output_dir=out)) == [10, 9000]
    assert list_data_files(out) - files_before == list_data_files(merged_dir)


def test_overlapping_sheets_do_not_double_count_replaced_item_codes(spark, tables):
    headers = ["Item", "W", "Date", "W.1", "Date.1"]
    sheets = {
        2021: [headers, ["OLD", "100", "2021-Dec-30", "100", "2021-Dec-31"]],
        2022: [headers, ["NEW", "100", "2021-Dec-31", "100", "2022-Jan-01"]],
        2023: [headers, ["NEW", "70", "2023-Jan-01"], ["OLD", "5"]],
    }
    items = [{"itemcode": "OLD", "replaced_by": "NEW"}, {"itemcode": "NEW"}]
    history_df = history_by_current_code(
        spark, tables(sheets=sheets, item_master=items)
    )
    assert (
        figures(history_df.filter("ItemCode = 'NEW'"))
        == figures(history_df)
        == [100, 100, 100, 75]
    )
