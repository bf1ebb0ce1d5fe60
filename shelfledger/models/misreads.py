"""Detect data entry errors in logged quantities, using audit recounts as labels."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, least, log1p

from shelfledger.functions.numbers import clamp, row_median, null_to_zero, signed_log
from shelfledger.models.fitting import area_under_roc, fit_probability
from shelfledger.operators.cleaning import parse_dated_quantities, latest_entry_per_day
from shelfledger.operators.joins import salted_lookup_join
from shelfledger.operators.series import date_window
from shelfledger.schema import KEY
from shelfledger.sources.tables import STOCK_LOGS
from shelfledger.workspace import truncate_lineage

log = logging.getLogger(__name__)

# Each quantity is compared with this many recorded days before and after it.
DAYS_EACH_SIDE = 3

# Quantities are compared by ratio, except below roughly this level, where ratios are unreliable.
SMALL_STOCK = 5


def misread_classifier(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 11, 1)
) -> DataFrame:
    """Score quantities logged on or after ``first_day``, more accurately than the jump rule."""
    return score_log_entries(STOCK_LOGS.read(spark, data_dir), first_day)


def score_log_entries(logs: DataFrame, first_day: date) -> DataFrame:
    """Compute ``error_score`` for entries on or after ``first_day``, training on earlier audits.

    Audits of the scored entries are used only for evaluation.
    """
    features = _build_features()
    is_later = (col("logged_at").cast("date") >= first_day).alias("is_later")
    quantities = parse_dated_quantities(logs).select(
        "log_id", *KEY, "OnHand", is_later, "audit_wrong"
    )
    entries = truncate_lineage(quantities.distinct())
    eligible = entries.filter("is_later OR audit_wrong IS NOT NULL")
    with_features = salted_lookup_join(
        eligible, _neighbour_statistics(entries), KEY, "log_id"
    ).withColumns(features)
    examples = truncate_lineage(
        with_features.select("log_id", "audit_wrong", "is_later", *features)
    )

    probability = fit_probability(
        examples.filter(~col("is_later")), list(features), "audit_wrong"
    )
    scored = examples.filter("is_later").select(
        "log_id", probability.alias("error_score"), "audit_wrong"
    )
    auc = area_under_roc(scored, "error_score", "audit_wrong")
    log.info("area under the ROC curve on the audits from %s on: %s", first_day, auc)
    return scored


def _neighbour_statistics(entries: DataFrame) -> DataFrame:
    """Return the adjacent and median quantities before and after each day of each series."""
    offsets = range(1, DAYS_EACH_SIDE + 1)
    lag_cols = {f"before_{n}": lag("OnHand", n).over(date_window()) for n in offsets}
    lead_cols = {f"after_{n}": lead("OnHand", n).over(date_window()) for n in offsets}
    daily_entries = latest_entry_per_day(entries).withColumns(lag_cols | lead_cols)
    return daily_entries.select(
        *KEY,
        "before_1",
        "after_1",
        row_median(lag_cols).alias("level_before"),
        row_median(lead_cols).alias("level_after"),
    )


def _build_features() -> dict[str, Column]:
    """Build features that measure how far a quantity deviates from its neighbours.

    A correct quantity is close to the values before or after it, even on a delivery day. An
    incorrect one is close to neither.
    """
    quantity = col("OnHand")

    def min_log_gap(*reference_cols: str) -> Column:
        scaled = [
            signed_log(col(name) / SMALL_STOCK) for name in ("OnHand", *reference_cols)
        ]
        return least(*[F.abs(scaled[0] - reference) for reference in scaled[1:]])

    level_gap = min_log_gap("level_before", "level_after")
    neighbour_gap = min_log_gap("before_1", "after_1")
    unit_gap = least(
        F.abs(quantity - col("level_before")), F.abs(quantity - col("level_after"))
    )
    return {
        "level_gap": clamp(level_gap, 0, 3),
        "small_level_gap": clamp(level_gap, 0, 0.5),
        "neighbour_gap": clamp(neighbour_gap, 0, 3),
        "small_neighbour_gap": clamp(neighbour_gap, 0, 0.5),
        "unit_gap": clamp(log1p(null_to_zero(unit_gap)), 0, 15),
        "is_negative": (quantity < 0).cast("double"),
    }
