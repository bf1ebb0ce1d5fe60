"""No job may shuffle all rows of a hot key, or a large set of duplicates, to a single task."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lag
from shelfledger.operators.series import date_window
from shelfledger.sources.tables import STOCK_HISTORY
from tests.awkward import FOLDERS, generate_edge_case_tables
from tests.event_log import RUN_LABEL, read_run_metrics
from tests.tables import write_tables

SKEW_ROW_COUNT = 40_000
SERIES, DAY = ("A1", "WH01"), date(2024, 12, 31)


def make_skewed_tables() -> dict:
    """Build the edge-case tables with a hot (series, day) key and many duplicates of one row."""
    tables = generate_edge_case_tables(seed=1)
    ids = range(10_000, 10_000 + SKEW_ROW_COUNT)
    ids_with_duplicates = [*ids, *[ids[0]] * SKEW_ROW_COUNT]
    price = Decimal("2.50")

    def make_ts(n: int) -> datetime:
        return datetime(2025, 2, 3) + timedelta(seconds=20 * n)

    skewed_rows = {
        "stock_logs": [
            (n, *SERIES, str(n), f"{DAY:%Y-%b-%d}", make_ts(n), None, None)
            for n in ids_with_duplicates
        ],
        "stock_history": [
            (*SERIES, float(n), 0.0, 0.0, 1.0, "Y", DAY, FOLDERS[0]) for n in ids
        ],
        "balance_changes": [
            (
                n,
                *SERIES,
                float(n % 7),
                2.0,
                0.0,
                1.0,
                "Y",
                False,
                make_ts(n),
                make_ts(n),
            )
            for n in ids_with_duplicates
        ],
        "export_lines": [
            (n, "2019.csv", f"A1,WH01,{n},0,0,1,Y,2019-Jan-31") for n in ids
        ],
        "invoice_lines": [(n, *SERIES, DAY, n % 9, price) for n in ids],
        "purchase_lines": [
            (n, *SERIES, "S1", DAY, DAY, DAY if n % 2 else None, 5) for n in ids
        ],
    }
    for name, rows in skewed_rows.items():
        tables[name] += rows
    tables["sheets"][2022] += [["A1", None, str(n)] for n in range(SKEW_ROW_COUNT)]
    return tables


def make_tables_with_timestamp_ties(scenario: str) -> dict:
    """Build the edge-case tables with many distinct rows that share a timestamp or an hour."""
    tables = generate_edge_case_tables(seed=1)
    start = datetime(2025, 2, 3, 10)
    for n in range(10_000, 10_000 + SKEW_ROW_COUNT):
        raw_date = {"spellings": f"{DAY:%Y-%b-%d}({n})", "no dates": f"day {n}"}.get(
            scenario
        )
        ts = start + timedelta(milliseconds=70 * n * (scenario == "hour"))
        tables["stock_logs"].append((n, *SERIES, str(n * n % 1_013), raw_date, ts))
        tables["balance_changes"].append(
            (n, *SERIES, n % 7, 2, 0, 1, "Y", False, ts, ts)
        )
    return tables


@pytest.fixture(scope="module")
def session(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def run_on_flood(session, tmp_path_factory):
    data = write_tables(tmp_path_factory.mktemp("flooded"), **make_skewed_tables())

    def run(job) -> None:
        session.sparkContext.setLocalProperty(RUN_LABEL, job.__name__)
        job(session, data).write.format("noop").mode("overwrite").save()
        session.sparkContext.setLocalProperty(RUN_LABEL, None)

    return run


def test_metrics_detect_skew_in_window_over_raw_rows(spark, run_on_flood):
    def careless(session, data):
        return STOCK_HISTORY.read(session, data).select(
            lag("OnHand").over(date_window())
        )

    run_on_flood(careless)
    assert read_run_metrics(spark)["careless"].largest_task_rows >= SKEW_ROW_COUNT
