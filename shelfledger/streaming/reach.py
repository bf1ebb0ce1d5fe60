"""Per-series lookback: how much stored history must be reprocessed for a batch."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col

from shelfledger.functions.literals import date_literal
from shelfledger.operators import joins
from shelfledger.operators.batches import count_by_day
from shelfledger.schema import SERIES_KEY


@dataclass(frozen=True)
class Reach:
    """The start day from which each series must be recomputed.

    ``starts`` holds the series with the earliest start days, up to the broadcast row limit. If a
    batch exceeds that limit, all other series default to the next start day, ``common_day``. A very
    late row therefore reprocesses only its own series' history, which is found without a shuffle.
    """

    earliest_day: date
    starts: DataFrame
    common_day: date | None

    @classmethod
    def of(cls, events: DataFrame, day_col: str) -> "Reach | None":
        """Build the lookback from each series' earliest ``day_col``; None if no event has one."""
        starts = events.groupBy(SERIES_KEY).agg(F.min(day_col).alias("start_day"))
        series_per_day = count_by_day(starts, "start_day")
        days = sorted(series_per_day.keys() - {None})
        if not days:
            return None
        running_totals = accumulate(map(series_per_day.get, days))
        common_day = next(
            (d for d, n in zip(days, running_totals) if n > joins.MAX_BROADCAST_ROWS),
            None,
        )
        start_day = col("start_day")
        should_broadcast = (
            start_day < date_literal(common_day)
            if common_day
            else start_day.isNotNull()
        )
        return cls(days[0], starts.filter(should_broadcast), common_day)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the series that may be affected."""
        return self.with_start_day(df).drop("start_day")

    def with_start_day(self, df: DataFrame) -> DataFrame:
        """Return the same rows as `narrow`, with each series' ``start_day`` added."""
        if self.common_day is None:
            return df.join(broadcast(self.starts), SERIES_KEY)
        start_day = coalesce("start_day", date_literal(self.common_day))
        return df.join(broadcast(self.starts), SERIES_KEY, "left").withColumn(
            "start_day", start_day
        )
