"""Test the command-line interface."""

from datetime import date

import pytest

from shelfledger.cli import build_parser, find_jobs, main
from tests.compare import assert_rows
from tests.tables import one_item_sheet


def test_every_job_has_help(capsys):
    parser = build_parser()
    for argv in (["--help"], *([name, "--help"] for name in find_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
    assert "Stage one year's sheet" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, expected",
    [
        (
            "curate_year d --year 2020 --drop-bad-dates",
            {"year": 2020, "drop_bad_dates": True},
        ),
        (
            "nightly_snapshot d --first-night 2025-03-01",
            {"first_night": date(2025, 3, 1)},
        ),
        ("threshold_sweep d --rel-jumps 0.5 2", {"rel_jumps": [0.5, 2.0]}),
        ("rebuild_history d", {"settings": None, "abs_jump": 500.0}),
    ],
)
def test_options_are_parsed_as_job_parameter_types(line, expected):
    parsed = vars(build_parser().parse_args(line.split()))
    assert {name: parsed[name] for name in expected} == expected


def test_reports_run_on_rebuilt_history(spark, tables, out):
    data_dir = tables(sheets={2020: one_item_sheet(2020, [100, 400])})
    main(["rebuild_history", data_dir, "--save", f"{out}/stock_history.parquet"])
    jobs = find_jobs()
    assert_rows(
        jobs["rolling_stock_levels"](spark, out).select("mean_stock"), [(100,), (250,)]
    )
    assert_rows(jobs["approx_coverage_counts"](spark, out), [(None, 2, 1, 1, 2)])
    with pytest.raises(ValueError, match="lacks the column folder"):
        jobs["merge_conflicts"](spark, out)


def test_result_is_printed_or_saved(spark, tables, out, capsys):
    data_dir = tables(stock_logs=[(7, "A", "W", "1", "2024-jan-5")])
    main(["reformat_dates", data_dir])
    assert "2024-01-05" in capsys.readouterr().out
    main(["reformat_dates", data_dir, "--output-format", "d/M/yy", "--save", out])
    assert_rows(spark.read.parquet(out), [(7, "2024-jan-5", "5/1/24")])
