"""Audits of day-over-day changes in the log, used to validate and tune the repair."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    count_if,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
)

from shelfledger.functions.dates import month_start
from shelfledger.functions.jumps import (
    ABS_JUMP,
    REL_JUMP,
    JumpRule,
    abs_change,
    rel_change,
)
from shelfledger.functions.numbers import total
from shelfledger.operators.cleaning import daily_readings
from shelfledger.operators.series import (
    date_window,
    consecutive_pairs,
    with_previous_point,
)
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import STOCK_LOGS

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def flag_jumps(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """List implausible changes in the log for manual review, without repairing them."""
    readings = daily_readings(STOCK_LOGS.read(spark, data_dir))
    return list_jumps(readings, JumpRule(abs_jump, rel_jump))


def list_jumps(readings: DataFrame, rule: JumpRule) -> DataFrame:
    """Return readings flagged as jumps, with absolute and relative change and ``broken_rule``."""
    exceeds_abs = F.col("abs_change") > rule.abs_jump
    exceeds_rel = F.col("rel_change") > rule.rel_jump
    violation = (
        when(exceeds_abs & exceeds_rel, "both")
        .when(exceeds_abs, "absolute")
        .otherwise("relative")
    )
    return (
        _steps_with_change_sizes(readings)
        .filter(exceeds_abs | exceeds_rel)
        .withColumn("broken_rule", violation)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    abs_jumps: Sequence[float] = (100, 250, 500, 1000, 2500),
    rel_jumps: Sequence[float] = (1, 2, 5, 10),
) -> DataFrame:
    """Count the readings each pair of thresholds would replace, to help tune the thresholds."""
    rules = [JumpRule(*pair) for pair in product(abs_jumps, rel_jumps)]
    return count_jumps(daily_readings(STOCK_LOGS.read(spark, data_dir)), rules)


def count_jumps(readings: DataFrame, rules: Sequence[JumpRule]) -> DataFrame:
    """Count the readings ``compared`` and ``flagged``, and the ``series_flagged``, for each rule.

    Each rule is aggregated as its own column in a single pass, so rows are not replicated per rule.
    """
    value = F.col("OnHand")
    previous = F.col("prev_value")
    rules_by_alias = {f"flagged_{i}": rule for i, rule in enumerate(rules)}
    counts = [
        count_if(rule.jumps(value, previous)).alias(name)
        for name, rule in rules_by_alias.items()
    ]
    per_series = (
        consecutive_pairs(readings)
        .groupBy(SERIES_KEY)
        .agg(count("*").alias("compared"), *counts)
    )
    results = [
        struct(
            lit(rule.abs_jump).alias("abs_jump"),
            lit(rule.rel_jump).alias("rel_jump"),
            total("compared").alias("compared"),
            total(name).alias("flagged"),
            count_if(F.col(name) > 0).alias("series_flagged"),
        )
        for name, rule in rules_by_alias.items()
    ]
    return per_series.agg(array(results).alias("results")).select(inline("results"))


def repair_impact(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """Measure the standard repair's impact on the log, per warehouse and month."""
    readings = daily_readings(STOCK_LOGS.read(spark, data_dir))
    return measure_repair(readings, JumpRule(abs_jump, rel_jump))


def measure_repair(readings: DataFrame, rule: JumpRule) -> DataFrame:
    """Count ``replaced`` readings and sum ``units_changed``, per warehouse and month.

    ``echoes`` counts suspect replacements, whose source reading was itself replaced.
    """
    value = F.col("OnHand")
    previous = F.col("prev_value")
    is_replaced = F.col("is_replaced")
    return (
        with_previous_point(readings)
        .withColumn("before_previous", lag("OnHand", 2).over(date_window()))
        .withColumn("is_replaced", rule.jumps(value, previous))
        .groupBy("WhsCode", month_start("RecordDate"))
        .agg(
            count("*").alias("readings"),
            count_if(is_replaced).alias("replaced"),
            count_if(
                is_replaced & rule.jumps(previous, F.col("before_previous"))
            ).alias("echoes"),
            total(when(is_replaced, abs_change(value, previous))).alias(
                "units_changed"
            ),
        )
    )


def approx_jump_quantiles(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate the distribution of change sizes per warehouse, to help choose thresholds."""
    return change_quantiles(daily_readings(STOCK_LOGS.read(spark, data_dir)), per_mille)


def change_quantiles(readings: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Return approximate quantiles of the absolute and relative changes per warehouse.

    Each task emits a small summary per warehouse, avoiding a sort of the largest warehouse's rows.
    """
    probs = [level / 1000 for level in per_mille]
    change_cols = ("abs_change", "rel_change")
    summaries = (
        _steps_with_change_sizes(readings)
        .groupBy("WhsCode")
        .agg(
            count("*").alias("change_count"),
            lit(list(per_mille)).alias("per_mille"),
            *[
                percentile_approx(col, probs, QUANTILE_ACCURACY).alias(col)
                for col in change_cols
            ],
        )
    )
    quantiles = inline(arrays_zip("per_mille", *change_cols))
    quantile_rows = summaries.select("WhsCode", "change_count", quantiles)
    return quantile_rows.select("WhsCode", "per_mille", "change_count", *change_cols)


def _steps_with_change_sizes(readings: DataFrame) -> DataFrame:
    value = F.col("OnHand")
    previous = F.col("prev_value")
    return consecutive_pairs(readings).withColumns(
        {
            "abs_change": abs_change(value, previous),
            "rel_change": rel_change(value, previous),
        }
    )
