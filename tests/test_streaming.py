"""Streaming results must not depend on batch boundaries, arrival order, duplicates or restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shelfledger.definitions import sql_definition
from shelfledger.operators import joins
from shelfledger.operators.cleaning import to_history_schema
from shelfledger.plans.upserts import history_table
from shelfledger.sources.tables import BALANCE_CHANGES, STOCK_LOGS, Table
from shelfledger.streaming import alerts, balances, logs, movement
from shelfledger.streaming.feeds import for_each_batch, read_feed, replay
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import arrow_table

# Job name -> (input tables, function that starts the query, function that reads the result).
STREAMS = {
    "stream_clean_logs": ([STOCK_LOGS], logs.start_cleaning, logs.read_clean_logs),
    "stream_repair": ([STOCK_LOGS], logs.start_repairing, logs.read_repaired),
    "stream_upsert_history": (
        [STOCK_LOGS],
        logs.start_upserting,
        lambda *args: to_history_schema(history_table(*args).read()),
    ),
    "stream_current_stock": (
        [BALANCE_CHANGES],
        balances.start_live_balances,
        lambda *args: balances.live_balances_table(*args).read(),
    ),
    "stream_nightly_totals": (
        [BALANCE_CHANGES],
        balances.start_nightly_totals,
        balances.read_nightly_totals,
    ),
    "stream_shortage_alerts": (
        [BALANCE_CHANGES],
        alerts.start_alerting,
        lambda *args: alerts.alerts_table(*args).read(),
    ),
    "stream_counts_during_movement": (
        [STOCK_LOGS, BALANCE_CHANGES],
        movement.start_flagging,
        lambda *args: movement.flagged_table(*args).read(),
    ),
}


class StreamHarness:
    """A landing directory for test input files and the stream that reads from it."""

    def __init__(self, spark, table: Table, base_dir: Path):
        self.table = table
        self.folder = base_dir / table.name
        self.folder.mkdir()
        self.stream = read_feed(spark, table, str(self.folder), files_per_batch=1)

    def deliver(self, rows: list) -> None:
        """Write one Parquet file atomically so a running stream never reads a partial file."""
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        temp_file = self.folder / ".arriving"
        pq.write_table(arrow_table(self.table.schema, rows), temp_file)
        temp_file.rename(self.folder / filename)


@pytest.fixture
def stop_in_second_batch(monkeypatch):
    """Fail once after the second batch is written but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def patched_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def change(
    change_id: int, changed_at: datetime, on_hand: float = 0.0, item: str = "A"
) -> tuple:
    return (
        change_id,
        item,
        "W",
        on_hand,
        5.0,
        0.0,
        0.0,
        "Y",
        False,
        changed_at,
        changed_at,
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [joins.MAX_BROADCAST_ROWS, 3], ids=["few", "many"]
)
@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_and_restart_do_not_change_result(
    spark,
    tables,
    tmp_path,
    out,
    stop_in_second_batch,
    monkeypatch,
    name,
    max_broadcast_rows,
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    input_tables, start_query, read_result = STREAMS[name]
    rows = generate_edge_case_tables(seed=2)
    feeds = [StreamHarness(spark, table, tmp_path) for table in input_tables]
    for feed in feeds:
        shuffled = random.Random(0).sample(
            rows[feed.table.name], len(rows[feed.table.name])
        )
        for batch_rows in (shuffled[20::2], shuffled[21::2], shuffled[:40]):
            feed.deliver(batch_rows)

    streams = [feed.stream for feed in feeds]
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query(*streams, out).awaitTermination()
    start_query(*streams, out).awaitTermination()
    assert (
        assert_matches_sql(
            read_result(spark, out), sql_definition(name), tables(**rows)
        )
        > 0
    )


def test_late_reading_recomputes_next_reading(spark, tmp_path, out):
    feed = StreamHarness(spark, STOCK_LOGS, tmp_path)

    def run_batch(*readings: tuple[date, int]):
        feed.deliver(
            [(0, "A", "W", str(value), f"{day:%Y-%b-%d}") for day, value in readings]
        )
        logs.start_repairing(feed.stream, out).awaitTermination()
        return logs.read_repaired(spark, out).select("RecordDate", "OnHand")

    old = date(2023, 5, 1)
    late = date(2024, 12, 31)
    new = date(2025, 1, 2)
    assert_rows(run_batch((old, 10), (new, 1000)), [(old, 10), (new, 10)])
    assert_rows(run_batch((late, 990)), [(old, 10), (late, 10), (new, 1000)])


def test_repair_writes_only_changed_rows(spark, tmp_path, out):
    feed = StreamHarness(spark, STOCK_LOGS, tmp_path)
    table = logs.repaired_table(spark, out)

    def make_log(day: int, value: object, item: str | None = "A") -> tuple:
        return 0, item, "W", None if value is None else str(value), f"2025-Jan-{day:02}"

    def run_batch(*rows: tuple):
        """Process rows and return (day, raw, previous, repaired) per row written; end rows use day 0."""
        prev_version = table.version()
        feed.deliver(rows)
        logs.start_repairing(feed.stream, out).awaitTermination()
        written_df = table.read_versions().filter(
            f"version > {-1 if prev_version is None else prev_version}"
        )
        day_expr = "IF(Year = 2025, day(RecordDate), 0) AS day"
        return written_df.selectExpr(day_expr, "raw_value", "prev_value", "OnHand")

    # Synthetic invalid log records.
    invalid_rows = [
        make_log(3, None),
        make_log(3, 0),
        make_log(32, 9),
        make_log(3, 9, None),
        make_log(3, "n/k", "B"),
    ]
    first_batch = [
        make_log(2, 8),
        make_log(2, 10),
        make_log(2, 10),
        make_log(5, 900),
        *invalid_rows,
    ]
    assert_rows(
        run_batch(*first_batch),
        [(2, 10, None, 10), (5, 900, 10, 10), (0, None, 900, None)],
    )
    for noop_batch in ([], invalid_rows, [*first_batch, make_log(5, 899)]):
        assert_rows(run_batch(*noop_batch), [])
    assert_rows(run_batch(make_log(3, 800)), [(3, 800, 10, 10), (5, 900, 800, 900)])
    # Day 5 now has two stored versions; only the latest holds the value that precedes day 4.
    assert_rows(
        run_batch(make_log(4, 700), make_log(5, 950)),
        [(4, 700, 800, 700), (5, 950, 700, 950), (0, None, 950, None)],
    )


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path, out):
    feed = StreamHarness(spark, BALANCE_CHANGES, tmp_path)
    changed_at = datetime(2025, 2, 3)
    query = balances.start_live_balances(feed.stream, out, interval="100 milliseconds")
    try:
        for change_id, on_hand in enumerate([8.0, 6.0]):
            feed.deliver([change(change_id, changed_at, on_hand)])
            # The first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            balances_df = balances.live_balances_table(spark, out).read()
            assert_rows(
                balances_df.select("OnHand", "available"), [(on_hand, on_hand - 5)]
            )
    finally:
        query.stop()


def test_late_change_retracts_alert_and_restock_closes_it(spark, tmp_path, out):
    feed = StreamHarness(spark, BALANCE_CHANGES, tmp_path)

    def run_batch(*changes: tuple):
        feed.deliver(changes)
        alerts.start_alerting(feed.stream, out).awaitTermination()
        return alerts.alerts_table(spark, out).read().select("change_id", "closed_at")

    earliest = datetime(2025, 1, 31)
    middle = datetime(2025, 2, 3)
    latest = datetime(2025, 3, 1)
    assert_rows(
        run_batch(change(2, middle), change(9, middle, item="B")),
        [(2, None), (9, None)],
    )
    assert_rows(run_batch(change(1, earliest)), [(1, None), (9, None)])
    assert_rows(run_batch(change(3, latest, on_hand=6.0)), [(1, latest), (9, None)])


def test_late_change_from_previous_day_flags_count(spark, tmp_path, out):
    counts = StreamHarness(spark, STOCK_LOGS, tmp_path)
    changes = StreamHarness(spark, BALANCE_CHANGES, tmp_path)

    def run_flagging():
        movement.start_flagging(counts.stream, changes.stream, out).awaitTermination()
        return movement.flagged_table(spark, out).read().select("log_id", "change_id")

    counts.deliver(
        [(m, "A", " W", None, None, datetime(2025, 3, 1, 0, m)) for m in (30, 31)]
    )
    assert_rows(run_flagging(), [])
    changes.deliver([change(7, datetime(2025, 2, 28, 23, 30))])
    assert_rows(run_flagging(), [(30, 7)])


def test_duplicates_null_keys_and_empty_batches_yield_one_flag_per_count(
    spark, tmp_path, out
):
    counts = StreamHarness(spark, STOCK_LOGS, tmp_path)
    changes = StreamHarness(spark, BALANCE_CHANGES, tmp_path)

    def run_batch(new_counts: list, new_changes: list):
        counts.deliver(new_counts)
        changes.deliver(new_changes)
        movement.start_flagging(counts.stream, changes.stream, out).awaitTermination()
        return movement.flagged_table(spark, out).read().select("log_id", "change_id")

    def make_count(log_id: int, item: str | None = "A", whs: str | None = "W") -> tuple:
        return log_id, item, whs, None, None, datetime(2025, 3, 1, 0, 30)

    prev_day = datetime(2025, 2, 28, 23, 45)
    midnight = datetime(2025, 3, 1)
    count_rows = [
        make_count(1),
        make_count(2, item=None),
        make_count(3, whs=None),
        make_count(4, item=" "),
    ]
    change_rows = [
        change(7, midnight),
        change(8, prev_day, item=None),
        change(9, prev_day, item=""),
    ]
    assert_rows(run_batch(count_rows * 2, change_rows * 2), [(1, 7), (4, 9)])
    assert_rows(run_batch([], []), [(1, 7), (4, 9)])
    # A late-arriving change must not overwrite a stored change with a newer event time.
    assert_rows(run_batch([], [change(10, prev_day)]), [(1, 7), (4, 9)])
    assert_rows(run_batch([make_count(5, item="")], []), [(1, 7), (4, 9), (5, 9)])
    assert_rows(
        run_batch(count_rows, [*change_rows, change(11, midnight)]),
        [(1, 11), (4, 9), (5, 9)],
    )


def test_batch_counts_during_movement_matches_sql_definition(spark, awkward_data):
    input_dfs = (
        table.read(spark, awkward_data) for table in (STOCK_LOGS, BALANCE_CHANGES)
    )
    definition = sql_definition("stream_counts_during_movement")
    assert_matches_sql(
        movement.counts_during_movement(*input_dfs), definition, awkward_data
    )


def test_rerun_ingests_new_rows_from_overwritten_file(spark, tables, out):
    rows = [(n, "A", "W", "5", "2025-Jan-02", datetime(2025, 1, 2)) for n in (1, 2)]
    invalid_row = (3, "A", "W", "n/k", "2025-Jan-02", datetime(2025, 1, 2))
    logs.stream_clean_logs(spark, tables(stock_logs=rows[:1]), out)
    clean_df = logs.stream_clean_logs(
        spark, tables(stock_logs=[*rows, invalid_row]), out
    )
    assert_rows(clean_df.select("log_id"), [(1,), (2,)])
    rejected_df = spark.read.parquet(f"{out}/{logs.SORTED_LOGS_TABLE}/verdict=left_out")
    assert_rows(rejected_df.select("log_id", "as_sent.onhand_text"), [(3, "n/k")])


@pytest.mark.parametrize(
    "form, files_per_batch, batches",
    [("file", None, 3), ("folder", None, 3), ("folder", 1, 6)],
)
def test_replay_streams_full_table_in_multiple_batches(
    spark, awkward_data, tmp_path, form, files_per_batch, batches
):
    source_df = STOCK_LOGS.read_as_stored(spark, awkward_data)
    batch_sizes = []
    source_df.repartition(6).write.parquet(STOCK_LOGS.path(str(tmp_path)))
    data_dir = {"file": awkward_data, "folder": str(tmp_path)}[form]
    stream = replay(
        spark, STOCK_LOGS, data_dir, str(tmp_path / "work"), files_per_batch
    )
    original_conf = dict(spark.conf.getAll)

    query = for_each_batch(
        stream, lambda df, _: batch_sizes.append(df.count()), f"{tmp_path}/state"
    )
    query.awaitTermination()
    assert len(batch_sizes) == batches and sum(batch_sizes) == source_df.count()
    assert dict(spark.conf.getAll) == original_conf
