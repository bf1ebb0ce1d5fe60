"""Test that approximate aggregations and samples stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from shelfledger.audits.codes import approx_frequent_items, find_frequent_values
from shelfledger.audits.history import approx_coverage_counts, audit_sample
from shelfledger.audits.jumps import approx_jump_quantiles
from shelfledger.definitions import sql_definition
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_rows, collect_rows, sql_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def data(request, awkward_data, sample_data):
    return awkward_data if request.param == "awkward" else sample_data(request.param)


def group_by_warehouse_and_month(points: list[tuple]) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for point in points:
        groups[point[1], point[2].replace(day=1)].append(point)
    return groups


def test_distinct_counts_are_within_five_percent(spark, data):
    exact_sql = """
        SELECT folder, count(*), count(DISTINCT itemcode), count(DISTINCT whscode),
               count(DISTINCT (itemcode, whscode, recorddate))
        FROM stock_history GROUP BY ROLLUP (folder)"""
    expected = {folder: counts for folder, *counts in sql_rows(exact_sql, data)}
    actual = collect_rows(approx_coverage_counts(spark, data))
    assert Counter(row[0] for row in actual) == Counter(list(expected))
    for folder, row_count, *estimates in actual:
        assert row_count == expected[folder][0]
        assert estimates == pytest.approx(expected[folder][1:], rel=0.05, abs=2)


def test_empty_history_returns_grand_total_row_of_zeros(spark, empty_data):
    assert_rows(approx_coverage_counts(spark, empty_data), [(None, 0, 0, 0, 0)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    exact_sql = f"""
        SELECT WhsCode, list_sort(list(abs_change)), list_sort(list(abs_change / abs(prev_value)))
        FROM ({sql_definition("reading_steps")}) WHERE prev_value IS NOT NULL GROUP BY WhsCode"""
    expected = {warehouse: changes for warehouse, *changes in sql_rows(exact_sql, data)}
    actual = collect_rows(approx_jump_quantiles(spark, data))
    assert len({row[:2] for row in actual}) == len(actual) == 4 * len(expected)
    for warehouse, per_mille, count, *estimates in actual:
        target_rank = count * per_mille / 1000
        tolerance = count / 2000 + 1
        for estimate, changes in zip(estimates, expected[warehouse]):
            min_rank = bisect_left(changes, estimate) + 1
            max_rank = bisect_right(changes, estimate)
            assert count == len(changes) and min_rank <= max_rank
            assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_includes_frequent_items_and_excludes_rare_items(spark, data):
    exact_sql = "SELECT replace(itemcode, ' ', '') AS code, count(*) FROM stock_logs GROUP BY code"
    counts = {
        code: count for code, count in sql_rows(exact_sql, data) if code is not None
    }
    total_rows = sum(counts.values())
    actual = dict(collect_rows(approx_frequent_items(spark, data)))
    assert actual.keys() >= {
        code for code, count in counts.items() if count > 0.005 * total_rows
    }
    for code, estimate in actual.items():
        assert counts[code] >= 0.0025 * total_rows >= abs(estimate - counts[code])


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    code_col = when(id_col % 190 == 0, "spread").when(id_col < 1100, "bunched")
    ids_df = spark.range(200_000, numPartitions=7)
    codes_df = ids_df.select(code_col.otherwise(id_col.cast("string")).alias("code"))
    actual = dict(collect_rows(find_frequent_values(codes_df, "code", min_share=0.005)))
    assert actual == pytest.approx({"spread": 1053, "bunched": 1094}, abs=100)


def test_sample_contains_up_to_ten_source_rows_per_group(spark, data):
    groups = group_by_warehouse_and_month(
        sql_rows(sql_definition("daily_points"), data)
    )
    samples = group_by_warehouse_and_month(collect_rows(audit_sample(spark, data)))
    assert samples.keys() == groups.keys()
    for key, points in groups.items():
        assert (
            len(samples[key])
            == len(set(samples[key]) & set(points))
            == min(10, len(points))
        )


def test_sample_is_unbiased_by_item_and_date(spark, sample_data):
    data_dir = sample_data("sf0.1")
    groups = group_by_warehouse_and_month(
        sql_rows(sql_definition("daily_points"), data_dir)
    )
    sampled_rows = set(collect_rows(audit_sample(spark, data_dir)))
    for sort_key in (lambda point: point, lambda point: (point[2], point[0])):
        percent_ranks = [
            rank / (len(points) - 1)
            for points in groups.values()
            for rank, point in enumerate(sorted(points, key=sort_key))
            if len(points) > 100 and point in sampled_rows
        ]
        assert len(percent_ranks) > 1000 and 0.45 < mean(percent_ranks) < 0.55


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_data, tables):
    history = generate_edge_case_tables(seed=1)["stock_history"]
    reordered_dir = tables(stock_history=random.Random(0).sample(history, len(history)))
    sampled_rows = set(collect_rows(audit_sample(spark, awkward_data)))
    assert set(collect_rows(audit_sample(spark, reordered_dir))) == sampled_rows
    assert set(collect_rows(audit_sample(spark, reordered_dir, seed=1))) != sampled_rows
