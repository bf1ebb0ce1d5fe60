"""Models must detect injected patterns, perform well on holdout data and avoid data leakage."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest

from shelfledger.definitions import sql_definition
from shelfledger.models.anomalies import score_series, extract_series_features
from shelfledger.models.demand import demand_forecast
from shelfledger.models.fitting import area_under_roc
from shelfledger.models.misreads import misread_classifier
from shelfledger.models.seasons import season_clusters
from shelfledger.models.shifts import level_shift_segments, segment_series
from shelfledger.models.stockouts import stockout_classifier
from shelfledger.sources.points import POINTS_SCHEMA
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_rows, collect_rows, sql_rows

FIRST_HELD_OUT_DAY = date(2024, 11, 1)
YEAR_END = date(2024, 12, 31)
WORKDAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(140) if n % 7 < 5]


def compute_roc_auc(scored: list[tuple[float, bool | None]]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    negatives = sorted(score for score, label in scored if label is False)
    ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s, label in scored
        if label
    ]
    return mean(ranks) / 2 / len(negatives)


def test_roc_auc_matches_pairwise_comparison(frame):
    rng = random.Random(0)
    labels = rng.choices([True, False, None], k=300)
    scored = [
        (round(rng.uniform(0, 0.7) + 0.3 * bool(label), 1), label) for label in labels
    ]
    df = frame("score double, label boolean", scored)
    assert area_under_roc(df, "score", "label") == pytest.approx(
        compute_roc_auc(scored)
    )
    assert area_under_roc(df.filter("label"), "score", "label") is None


def test_forecast_outperforms_naive_baseline(spark, sample_data, reported):
    rows = collect_rows(demand_forecast(spark, sample_data("sf0.1")))
    model_error, baseline_error = (
        sum(abs(row[i] - row[3]) for row in rows) for i in (1, 2)
    )
    assert len(rows) >= 500 and model_error < baseline_error
    assert f"model {model_error:.0f}, baseline {baseline_error:.0f}" in reported()


def test_holdout_sales_do_not_leak_into_forecast(spark, awkward_data, tables):
    sales = generate_edge_case_tables(seed=1)["invoice_lines"]
    train_data = tables(
        invoice_lines=[line for line in sales if line[3] < FIRST_HELD_OUT_DAY]
    )
    forecasts = demand_forecast(spark, awkward_data)
    expected = collect_rows(demand_forecast(spark, train_data).drop("actual_units"))
    assert_rows(forecasts.drop("actual_units"), expected)
    assert all(0 <= units < float("inf") for _, units, _ in expected)

    reference_sql = """
        SELECT itemcode, coalesce(sum(quantity) FILTER (day BETWEEN -120 AND -1), 0),
               coalesce(sum(quantity) FILTER (day BETWEEN 0 AND 119), 0)
        FROM (SELECT *, sold_on - DATE '2024-11-01' AS day FROM invoice_lines)
        WHERE itemcode IS NOT NULL AND quantity > 0 GROUP BY itemcode HAVING min(day) < 0"""
    assert_rows(forecasts.drop("forecast_units"), sql_rows(reference_sql, awkward_data))


def test_stockout_classifier_meets_auc_threshold(spark, sample_data, reported):
    scored = stockout_classifier(spark, sample_data("sf0.1")).select("risk", "ran_out")
    assert compute_roc_auc(collect_rows(scored)) >= 0.82
    assert "area under the ROC curve" in reported()


def test_data_after_report_date_does_not_leak_into_risk(spark, awkward_data, tables):
    def is_after_cutoff(day: date | None) -> bool:
        return day is not None and day > YEAR_END

    rows = generate_edge_case_tables(seed=1)
    masked_data = tables(
        stock_history=[
            row for row in rows["stock_history"] if not is_after_cutoff(row[7])
        ],
        invoice_lines=[
            line for line in rows["invoice_lines"] if not is_after_cutoff(line[3])
        ],
        purchase_lines=[
            (*line[:6], None if is_after_cutoff(line[6]) else line[6], *line[7:])
            for line in rows["purchase_lines"]
            if not is_after_cutoff(line[4])
        ],
    )
    scored = stockout_classifier(spark, awkward_data)
    expected = collect_rows(stockout_classifier(spark, masked_data).drop("ran_out"))
    assert expected and all(0 <= risk <= 1 for *_, risk in expected)
    assert_rows(scored.drop("ran_out"), expected)

    reference_sql = f"""
        SELECT ItemCode, WhsCode, max(OnHand) FILTER (RecordDate = '2024-12-31') AS stock,
               bool_or(OnHand <= 0 AND RecordDate BETWEEN '2025-01-01' AND '2025-01-31')
        FROM ({sql_definition("daily_points")}) GROUP BY ItemCode, WhsCode HAVING stock > 0"""
    assert_rows(scored.drop("risk"), sql_rows(reference_sql, awkward_data))


def test_misread_classifier_meets_auc_threshold(spark, sample_data, reported):
    scored = misread_classifier(spark, sample_data("sf0.1")).drop("log_id")
    assert compute_roc_auc(collect_rows(scored)) >= 0.95
    assert "area under the ROC curve" in reported()


def test_holdout_audits_do_not_leak_into_error_score(spark, awkward_data, tables):
    def mask_holdout_label(row: tuple) -> tuple:
        return row if row[5].date() < FIRST_HELD_OUT_DAY else (*row[:7], None)

    masked_data = tables(
        stock_logs=map(
            mask_holdout_label, generate_edge_case_tables(seed=1)["stock_logs"]
        )
    )
    scored = misread_classifier(spark, awkward_data)
    expected = collect_rows(misread_classifier(spark, masked_data).drop("audit_wrong"))
    assert expected and all(0 <= score <= 1 for _, score in expected)
    assert_rows(scored.drop("audit_wrong"), expected)

    reference_sql = f"""
        SELECT DISTINCT log_id, audit_wrong
        FROM ({sql_definition("parsed_logs")}) p JOIN stock_logs USING (log_id)
        WHERE p.logged_at >= '2024-11-01' AND p.ItemCode IS NOT NULL AND p.WhsCode IS NOT NULL
          AND p.RecordDate IS NOT NULL AND p.OnHand IS NOT NULL"""
    assert_rows(scored.drop("error_score"), sql_rows(reference_sql, awkward_data))


def test_season_clusters_separate_injected_seasonal_patterns(spark, tables, reported):
    rng = random.Random(0)
    sales = [
        {
            "itemcode": f"{peak} {n}",
            "sold_on": date(2024, month, 9),
            "quantity": quantity,
        }
        for peak in range(1, 13, 2)
        for n in range(1, 11)
        for month, quantity in [
            (peak, 40 * n),
            (rng.randint(1, 12), 5 * n),
            (peak + 1, -999),
        ]
    ]
    sales.append({"itemcode": None, "sold_on": date(2024, 1, 1), "quantity": 1})
    items = collect_rows(season_clusters(spark, tables(invoice_lines=sales)))

    assert {item[:3] for item in items} == {
        (f"{peak} {n}", 45 * n, peak) for peak in range(1, 13, 2) for n in range(1, 11)
    }
    assert sorted(cluster for _, cluster in {item[2:] for item in items}) == list(
        range(6)
    )
    assert "season group 5 has 10 items" in reported()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_season_clusters_are_compact_and_converged(spark, sample_data, size):
    clusters = {
        row[0]: row[3]
        for row in collect_rows(season_clusters(spark, sample_data(size)))
    }
    monthly_units = {item: np.zeros(12) for item in clusters}
    reference_sql = """
        SELECT itemcode, month(sold_on), sum(quantity) FROM invoice_lines
        WHERE year(sold_on) = 2024 AND quantity > 0 AND itemcode IS NOT NULL GROUP BY ALL"""
    for item, month, quantity in sql_rows(reference_sql, sample_data(size)):
        monthly_units[item][month - 1] = quantity

    shares = np.array([units / units.sum() for units in monthly_units.values()])
    labels = np.array(list(clusters.values()))
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(6)])
    nearest = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.6 * shares.var(
        axis=0
    ).sum() * len(shares)


def test_injected_anomalies_rank_highest(frame):
    rng = random.Random(0)

    def make_baseline() -> list[float]:
        rate = rng.randint(2, 5)
        return [
            300.0 - rate * (day % 30) - rng.random() for day in range(len(WORKDAYS))
        ]

    series = {f"ordinary {n}": make_baseline() for n in range(80)} | {"new": [5.0]}
    series["negative"] = [value - 280 for value in make_baseline()]
    series["jumps"] = [value * rng.choice([1, 1, 10]) for value in make_baseline()]
    series["unrecorded"] = [
        None if day % 5 else value for day, value in enumerate(make_baseline())
    ]
    points = [
        (item, "W", day, value)
        for item, values in series.items()
        for day, value in zip(WORKDAYS, values)
        if value is not None
    ]
    scored = score_series(
        extract_series_features(frame(POINTS_SCHEMA, points)), groups=6
    )
    ranked = scored.orderBy("anomaly_rank").collect()

    assert [row.anomaly_rank for row in ranked] == list(range(1, len(series) + 1))
    reasons = {row.ItemCode: row.main_reason for row in ranked[:4]}
    assert all(
        reasons[anomaly] == anomaly for anomaly in ("negative", "jumps", "unrecorded")
    )


def test_anomaly_scores_are_finite_for_extreme_values(frame):
    values = (6, -1e12, 1e300)
    points = [
        (str(value), "W", *point)
        for value in values
        for point in zip(WORKDAYS, [5, value])
    ]
    scored = score_series(
        extract_series_features(frame(POINTS_SCHEMA, points)), groups=2
    )
    assert np.isfinite(collect_rows(scored.select("anomaly_score"))).sum() == 3


def test_segmentation_distinguishes_deliveries_and_write_offs_from_typing_errors(frame):
    segments = [
        ("opening", range(400, 350, -5)),
        ("typing_error", [3500, 3450]),
        ("resumed", range(340, 290, -5)),
        ("delivery", range(900, 850, -5)),
        ("write_off", range(200, 150, -5)),
        ("unconfirmed", [15000]),
    ]
    series = [value for _, values in segments for value in values]
    points = frame(
        POINTS_SCHEMA, [("A", "W", *point) for point in zip(WORKDAYS, series)]
    )
    assert_rows(
        segment_series(points, max_error_run=3).select(
            "segment_no", "kind", "first_value"
        ),
        [
            (number, kind, values[0])
            for number, (kind, values) in enumerate(segments, start=1)
        ],
    )


def test_each_logged_day_belongs_to_one_segment(spark, awkward_data):
    segments = level_shift_segments(spark, awkward_data)
    reference_sql = f"""
        SELECT ItemCode, WhsCode, count(DISTINCT RecordDate) FROM ({sql_definition("parsed_logs")})
        WHERE COLUMNS('ItemCode|WhsCode|RecordDate|OnHand') IS NOT NULL GROUP BY ALL"""
    readings_per_series = segments.groupBy("ItemCode", "WhsCode").sum("readings")
    assert_rows(readings_per_series, sql_rows(reference_sql, awkward_data))
