"""Test that rows per task stay bounded, however few shuffle partitions are configured."""

from decimal import Decimal

import pytest
from shelfledger.operators import parts
from tests.awkward import FOLDERS
from tests.event_log import RUN_LABEL
from tests.rows import order, point, sale_row, log_row
from tests.tables import one_item_sheet, write_tables

ITEMS, DAYS, FLOOD = 200, 30, 3_000


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write synthetic tables with many regular series and one heavily skewed to a single day."""
    items = [f"I{n}" for n in range(ITEMS)]
    keys = [(item, 2 * n) for item in items for n in range(DAYS)] + [
        (items[0], 4)
    ] * FLOOD
    readings = [(item, day, float(n * n % 1_013)) for n, (item, day) in enumerate(keys)]
    sheets = {}
    for year in (2021, 2022, 2023):
        headers, (_, *cells) = one_item_sheet(year, range(DAYS))
        sheets[year] = [headers, *([item, *cells] for item in items)]
    return write_tables(
        tmp_path_factory.mktemp("many_series"),
        sheets=sheets,
        stock_logs=[log_row(*reading) for reading in readings],
        stock_history=[
            point(item, day, 900 - n, folder=FOLDERS[0]) for item, day, n in readings
        ],
        invoice_lines=[sale_row(item, 3, 2) for item in items],
        purchase_lines=[(*order(item, 9, received=7), Decimal(3)) for item in items],
    )


@pytest.fixture
def session(spark, monkeypatch):
    """Yield a session with one shuffle partition and row limits lowered to mimic large tables."""
    for limit in ("ROWS_PER_TASK", "MIN_ROWS_PER_TASK", "FLOOD_ROWS"):
        monkeypatch.setattr(parts, limit, 800)
    monkeypatch.setattr(parts, "SLOTS", 64)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    yield session
    session.sparkContext.setLocalProperty(RUN_LABEL, None)


@pytest.mark.parametrize("n_rows, tasks", [(100, 1), (4_000, 4)])
def test_sorted_partitions_are_not_coalesced(session, n_rows, tasks):
    session.conf.set("spark.sql.shuffle.partitions", "4")
    repartitioned = parts.repartition_sorted(session.range(n_rows), ["id"], [], n_rows)
    assert (repartitioned.rdd.getNumPartitions(), repartitioned.count()) == (
        tasks,
        n_rows,
    )
