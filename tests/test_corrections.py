"""Test that source corrections are detected even when file sizes are unchanged."""

import shutil
from pathlib import Path

import pytest
from shelfledger.plans.points import store_daily_points
from shelfledger.plans.rebuild import rebuild_history
from shelfledger.reports.levels import rolling_stock_levels
from shelfledger.sources.parquet import has_unique_keys, mark_unique_keys
from tests.compare import assert_rows, list_data_files
from tests.rows import point
from tests.tables import one_item_sheet, write_tables


@pytest.fixture
def data_with(tmp_path):
    """Return a function that writes input tables with a given quantity and no success markers."""

    def write_inputs(on_hand: int) -> str:
        sheets = {
            2021: one_item_sheet(2021, [on_hand]),
            2022: one_item_sheet(2022, [7]),
        }
        staging_dir = write_tables(
            tmp_path / "files", sheets, stock_history=[point("A", 0, on_hand)]
        )
        for source in Path(staging_dir).iterdir():
            target = tmp_path / "data" / source.name / "rows.parquet"
            target.parent.mkdir(parents=True, exist_ok=True)
            if not target.exists() or target.read_bytes() != source.read_bytes():
                assert (
                    not target.exists()
                    or target.stat().st_size == source.stat().st_size
                )
                shutil.copyfile(source, target)
        return str(tmp_path / "data")

    return write_inputs


@pytest.mark.parametrize("job", [rebuild_history])
def test_only_corrected_year_is_reprocessed(spark, data_with, out, job):
    assert_rows(
        job(spark, data_with(12), output_dir=out).select("OnHand"), [(12,), (7,)]
    )
    files_2022 = {
        path for path in list_data_files(out) if Path(path).parent.name.endswith("2022")
    }
    assert_rows(
        job(spark, data_with(21), output_dir=out).select("OnHand"), [(21,), (7,)]
    )
    assert files_2022 and files_2022 < list_data_files(out)


def test_reports_ignore_stale_daily_points_after_correction(spark, data_with):
    data_dir = data_with(12)
    store_daily_points(spark, data_dir, output_dir=data_dir)
    assert_rows(rolling_stock_levels(spark, data_with(21)).select("OnHand"), [(21,)])


def test_replacing_history_file_invalidates_unique_keys_marker(spark, data_with):
    path = f"{data_with(12)}/stock_history.parquet"
    mark_unique_keys(spark, path)
    assert has_unique_keys(spark, path)
    data_with(21)
    assert not has_unique_keys(spark, path)
