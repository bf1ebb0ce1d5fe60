"""Event history for streaming jobs, persisted to storage instead of the streaming state store."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.functions.dates import is_in_dates, month_start
from shelfledger.functions.literals import date_literal
from shelfledger.operators.batches import count_by_day
from shelfledger.operators.joins import prefilter_by_batch_keys
from shelfledger.operators.parts import reduce_skewed_groups
from shelfledger.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class JournalBatch:
    """One batch of events as written to the journal, with event counts per day."""

    version: int
    events: DataFrame
    days: dict[date, int]

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``df`` to rows that match this batch on ``keys``; unmatched rows may remain."""
        return prefilter_by_batch_keys(df, self.events, keys, sum(self.days.values()))


class Journal:
    """A persistent log of a feed's events, queried by event date (``day``).

    Events are accepted no matter how late they arrive, so a watermark could never evict them from
    streaming state. In the journal they are read only when a batch needs their day. An event
    delivered in several batches may be returned several times, each with its commit ``version``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._table = KeyedTable(
            spark,
            path,
            f"{schema}, day date, month_start date",
            [*keys, "day"],
            ["month_start"],
        )

    def record(self, events: DataFrame, allow_copies: bool = False) -> JournalBatch:
        """Write a batch, deduplicating before the shuffle so that heavy duplication stays cheap.

        With ``allow_copies``, only heavily duplicated events are deduplicated. The rest are written
        as is, without a shuffle, and their duplicates remain until the next compaction.
        """
        if allow_copies:
            to_write = reduce_skewed_groups(
                events, events.columns, lambda skewed: skewed.distinct()
            )
        else:
            to_write = events.distinct()
        version = self._table.commit(to_write.select("*", month_start("day")))
        committed = self._table.written_in(version)
        return JournalBatch(version, committed, count_by_day(committed, "day"))

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the events for the given days."""
        months = {day.replace(day=1) for day in days}
        date_filter = is_in_dates("month_start", months) & is_in_dates("day", days)
        return self._table.read_versions().filter(date_filter)

    def since(self, day: date) -> DataFrame:
        """Read the events on or after ``day``."""
        partition_filter = col("month_start") >= date_literal(day.replace(day=1))
        return self._table.read_versions().filter(
            partition_filter & (col("day") >= date_literal(day))
        )
