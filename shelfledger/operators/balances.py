"""Stock balances derived from the stock system's change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
)

from shelfledger.functions.dates import business_day, closing_time
from shelfledger.operators.cleaning import to_history_schema
from shelfledger.operators.dedup import deduplicate_by_key
from shelfledger.operators.series import date_window
from shelfledger.schema import KEY, SERIES_KEY

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ["changed_at", "change_id"]


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest change for each key, which may be a delete."""
    return deduplicate_by_key(changes, keys, CHANGE_ORDER)


def get_effective_changes(
    changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the changes in effect at nightly snapshots, valid from ``RecordDate`` to ``until``.

    Each series is deduplicated to its latest change per business day, with earlier days clamped to
    ``start_date``. A change remains in effect through the day before the next one.
    """
    business_date = business_day(col("changed_at"))
    within_cutoff = changes.filter(col("changed_at") <= closing_time(end_date))
    latest_changes = get_latest_changes(
        within_cutoff.withColumn(
            "RecordDate", greatest(business_date, lit(start_date))
        ),
        KEY,
    )
    valid_to = coalesce(
        date_sub(lead("RecordDate").over(date_window()), 1), lit(end_date)
    )
    return latest_changes.withColumn("until", valid_to)


def explode_by_night(effective_changes: DataFrame) -> DataFrame:
    """Explode each change from `get_effective_changes` into one row per night it is in effect."""
    return effective_changes.withColumn(
        "RecordDate", explode(sequence("RecordDate", "until"))
    )


def nightly_balances(changes: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return all active balances as of each nightly snapshot, in the history schema."""
    effective_changes = get_effective_changes(
        changes.drop("arrived_at"), start_date, end_date
    )
    return to_history_schema(
        explode_by_night(effective_changes.filter(~col("removed")))
    )
