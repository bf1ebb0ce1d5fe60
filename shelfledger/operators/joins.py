"""Join strategies for skewed keys and for tables of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, lit, pmod, struct, xxhash64

from shelfledger.operators.dedup import union_all
from shelfledger.operators.series import series_window
from shelfledger.schema import SERIES_KEY
from shelfledger.workspace import truncate_lineage

# Salting distributes the rows of one key across up to this many tasks.
NUM_SALTS = 256

# Broadcast keys only if their row count is known and does not exceed this limit.
MAX_BROADCAST_ROWS = 50_000


def prefilter_by_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Return a superset of the ``target`` rows whose key occurs in ``batch``, without a shuffle.

    A small batch filters the scan through a broadcast semi join, which avoids shuffling a large
    table for only a few keys. For a large batch, ``target`` is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_ROWS:
        return target
    return target.join(broadcast(batch.select(*keys)), list(keys), "left_semi")


def _with_salt(df: DataFrame, row_id: str, num_salts: int) -> DataFrame:
    """Add a salt hashed from ``row_id``, so partitioning is deterministic across task retries."""
    return df.withColumn("salt", pmod(xxhash64(row_id), lit(num_salts)).cast("int"))


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Join ``rows`` on salted keys to a ``lookup`` of any size that has one row per key.

    Each lookup row is replicated only for the salts that occur with its key: ``num_salts`` times
    for a hot key, once for a key with a single row. Broadcasting is avoided because Spark estimates
    from the size on disk, and a compressed sheet is a hundred times larger in memory.
    """
    salted = _with_salt(rows, row_id, num_salts)
    salted_lookup = (
        salted.select(*keys, "salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "salt"], how).drop("salt")


def join_narrow_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Join a lookup of a few narrow columns: broadcast if small, else use `salted_lookup_join`."""
    lookup = truncate_lineage(lookup)
    if lookup.count() > MAX_BROADCAST_ROWS:
        return salted_lookup_join(rows, lookup, keys, row_id)
    return rows.join(broadcast(lookup), list(keys))


def asof_join_points(
    events: DataFrame,
    points: DataFrame,
    day: str,
    row_id: str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """As-of join each event to the latest point in its series strictly before ``day``.

    Adds ``point_date`` and ``point_value``. To avoid a window over the events, their distinct dates
    are unioned with the points, forward-filled per series and equi-joined back.
    """
    salted = _with_salt(events, row_id, num_salts)
    event_dates = salted.select(*SERIES_KEY, day, "salt").dropna().distinct()
    point = struct(
        col("RecordDate").alias("point_date"), col("OnHand").alias("point_value")
    )
    observations = points.select(
        *SERIES_KEY, col("RecordDate").alias(day), point.alias("point")
    )

    events_first_window = series_window(day, col("salt").isNull())
    fill_window = events_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matches = (
        union_all([event_dates, observations], allow_missing=True)
        .withColumn("point", last("point", ignorenulls=True).over(fill_window))
        .filter(col("salt").isNotNull())
        .select(*SERIES_KEY, day, "salt", "point.*")
    )
    return salted.join(matches.hint("merge"), [*SERIES_KEY, day, "salt"], "left").drop(
        "salt"
    )
