"""Test that the physical plans of the main jobs scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from shelfledger.cli import find_jobs
from shelfledger.definitions import sql_definition
from shelfledger.operators.balances import nightly_balances
from shelfledger.plans.points import store_daily_points
from shelfledger.sources.points import read_points
from shelfledger.sources.tables import BALANCE_CHANGES
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import write_tables

JOBS = find_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def bucketed_data(spark, tmp_path_factory):
    data = write_tables(
        tmp_path_factory.mktemp("bucketed") / "it's 100%",
        **generate_edge_case_tables(seed=1),
    )
    store_daily_points(spark, data, buckets=5, output_dir=data)
    return data


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("fill_defaults", 0),
        ("dedup_keep_lowest", 1),
        ("latest_position", 1),
        ("flag_discontinued", 1),
        ("approx_coverage_counts", 2),
        ("repair_series", 2),
        ("repair_recursive", 2),
        ("top_stock_moves", 2),
    ],
)
def test_single_table_jobs_scan_once(spark, awkward_data, plan_of, name, shuffles):
    plan = plan_of(JOBS[name](spark, awkward_data))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, shuffles)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_data, plan_of):
    plan = plan_of(JOBS["stockout_risk"](spark, awkward_data))
    pushed_filters = " ".join(re.findall("PushedFilters: (.*)", plan))
    assert "LessThanOrEqual(recorddate,2025-01-31)" in pushed_filters
    assert "GreaterThanOrEqual(sold_on,2024-11-03)" in pushed_filters
    assert "avgprice" not in plan and "unit_price" not in plan
    assert "remark" not in plan_of(JOBS["flag_jumps"](spark, awkward_data))


def test_nightly_backfill_pushes_down_cutoff_filter(spark, awkward_data, plan_of):
    night = date(2025, 2, 3)
    changes = BALANCE_CHANGES.read(spark, awkward_data)
    audits = (JOBS[name] for name in ("stale_nights", "working_hours_drift"))
    results = [audit(spark, awkward_data, night, night) for audit in audits]
    for result in (nightly_balances(changes, night, night), *results):
        pushed_filters = " ".join(re.findall("PushedFilters: (.*)", plan_of(result)))
        assert "LessThanOrEqual(changed_at,2025-02-03T23:00)" in pushed_filters


def test_conflict_detection_scans_and_shuffles_wide_rows_once(
    spark, sample_data, plan_of
):
    plan = plan_of(JOBS["duplicate_item_conflicts"](spark, sample_data("sf0.001")))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (3, 3)


@pytest.mark.parametrize("name", ["top_stock_moves", "audit_sample"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, awkward_data, plan_of, name
):
    assert "row_number(), 10, Partial" in plan_of(JOBS[name](spark, awkward_data))


@pytest.mark.parametrize(
    "name",
    [
        "rolling_stock_levels",
        "missing_record_gaps",
        "stockout_episodes",
        "depletion_trend",
    ],
)
def test_reports_on_bucketed_points_avoid_shuffle(spark, bucketed_data, plan_of, name):
    report = JOBS[name](spark, bucketed_data)
    assert count(plan_of(report), "Exchange") == 0
    assert_matches_sql(report, sql_definition(name), bucketed_data)


def test_stored_points_are_invalidated_when_history_changes(spark, tables):
    def make_history(on_hand: float) -> list[tuple]:
        return [("A", "W", on_hand, 0.0, 0.0, 0.0, "Y", date(2025, 1, 2), "folder")]

    data = tables(stock_history=make_history(1.0))
    store_daily_points(spark, data, output_dir=data)
    tables(stock_history=make_history(2.0))
    assert_rows(read_points(spark, data).select("OnHand"), [(2.0,)])

    assert_rows(
        store_daily_points(spark, data, 3, output_dir=data).select("OnHand"), [(2.0,)]
    )
    assert not spark.catalog.listTables()
