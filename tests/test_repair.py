"""Test the three repair operators against known results and a sequential reference."""

import random
from datetime import date, timedelta

import pytest

from shelfledger.functions.jumps import JumpRule
from shelfledger.operators import repair
from shelfledger.sources.points import POINTS_SCHEMA
from tests.awkward import INF, NAN
from tests.compare import assert_rows


def as_points(series: list[list]) -> list[tuple]:
    """Convert each list of values to one item's points, with increasing gaps between dates."""
    return [
        (
            f"item {item_index}",
            "W",
            date(2024, 12, 30) + timedelta(days=step * step),
            value,
        )
        for item_index, values in enumerate(series)
        for step, value in enumerate(values)
    ]


@pytest.fixture
def assert_repairs(frame):
    def check(operator, cases: list[tuple[list, list]], **options) -> None:
        raw, expected = map(as_points, zip(*cases))
        points = frame(POINTS_SCHEMA, reversed(raw))
        assert_rows(operator(points, **options).select(points.columns), expected)

    return check


def test_outliers_are_replaced_with_previous_raw_value(assert_repairs):
    cases = [
        ([10, 1000, 10, 10], [10, 10, 1000, 10]),
        ([10, 1000, 1000], [10, 10, 1000]),
        ([10, NAN, 10, 11], [10, 10, NAN, 11]),
        ([1000, 1500], [1000, 1500]),
        ([600, 50], [600, 600]),
        ([1, -5], [1, 1]),
        ([9000], [9000]),
    ]
    assert_repairs(repair.repair_from_neighbours, cases)


def test_nulls_are_forward_filled_then_backward_filled(assert_repairs):
    cases = [
        ([None, None, 5, None, 7], [5, 5, 5, 5, 7]),
        ([10, None, None, 1000], [10, 10, 10, 10]),
        ([None, None], [None, None]),
    ]
    assert_repairs(repair.repair_from_neighbours, cases)


def test_remove_spikes_replaces_only_isolated_outliers(assert_repairs):
    cases = [
        ([10, 1000, 10, 10], [10, 10, 10, 10]),
        ([10, 1000, 1000], [10, 1000, 1000]),
        ([1000, 10, 10, 1000], [1000, 10, 10, 1000]),
    ]
    assert_repairs(repair.remove_spikes, cases)


def test_recursive_repair_replaces_short_runs_and_accepts_level_shifts(assert_repairs):
    cases = [
        ([10, 1000, 1000, 10], [10, 10, 10, 10]),
        ([10, 1000, 1000, 1000, 1000, 990], [10, 10, 10, 10, 1000, 990]),
    ]
    assert_repairs(repair.repair_against_repaired, cases)


@pytest.mark.parametrize("max_run", [1, 2, 4])
def test_recursive_repair_matches_sequential_reference(assert_repairs, max_run):
    def repair_sequentially(values: list) -> list:
        repaired, run_length = values[:1], 0
        for value in values[1:]:
            is_jump = abs(value - repaired[-1]) > min(500, 5 * abs(repaired[-1]))
            run_length = run_length + 1 if is_jump and run_length < max_run else 0
            repaired.append(repaired[-1] if run_length else value)
        return repaired

    rng = random.Random(max_run)
    series = [
        rng.choices([-3, 10, 12, 55, 300, 700, 1000, 1300], k=40) for _ in range(60)
    ]
    cases = [(values, repair_sequentially(values)) for values in series]
    assert_repairs(repair.repair_against_repaired, cases, max_run=max_run)


@pytest.mark.parametrize(
    "operator",
    [
        repair.repair_from_neighbours,
        repair.remove_spikes,
        repair.repair_against_repaired,
    ],
)
def test_infinite_thresholds_leave_values_unchanged(assert_repairs, operator):
    values = [10, 1e9, -4, 0, 10]
    assert_repairs(operator, [(values, values)], rule=JumpRule(INF, INF))
