"""Accuracy audits of the log and its repairs, using the captured history as ground truth."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    levenshtein,
    lit,
    log10,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from shelfledger.functions.jumps import ABS_JUMP, REL_JUMP, JumpRule
from shelfledger.functions.numbers import total
from shelfledger.operators.cleaning import daily_readings
from shelfledger.operators.repair import repair_against_repaired
from shelfledger.operators.series import date_window, with_previous_point
from shelfledger.schema import KEY
from shelfledger.sources.points import read_points
from shelfledger.sources.tables import STOCK_LOGS


def evaluate_repair_accuracy(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """Compare repair methods by how closely the repaired log matches the captured history."""
    readings = daily_readings(STOCK_LOGS.read(spark, data_dir))
    return score_repairs(
        readings, read_points(spark, data_dir), JumpRule(abs_jump, rel_jump)
    )


def score_repairs(readings: DataFrame, points: DataFrame, rule: JumpRule) -> DataFrame:
    """Score each repair ``method`` on the readings that have a matching history point.

    Returns counts of readings ``compared``, ``replaced``, ``improved`` and ``worsened``, and the
    remaining absolute error as ``unit_error``. All methods run in a single pass over each series.
    """
    raw, prev_raw, next_raw, truth = map(col, ("raw_value", "before", "after", "truth"))
    repaired = repair_against_repaired(readings, rule).withColumns(
        {"before": lag(raw).over(date_window()), "after": lead(raw).over(date_window())}
    )
    methods = {
        "none": raw,
        "standard": rule.repair(raw, prev_raw),
        "spikes_only": when(rule.is_spike(raw, prev_raw, next_raw), prev_raw).otherwise(
            raw
        ),
        "recursive": col("OnHand"),
    }

    def score_method(method: str, result: Column) -> Column:
        error = F.abs(result - truth)
        raw_error = F.abs(raw - truth)
        return struct(
            lit(method).alias("method"),
            count("*").alias("compared"),
            count_if(result != raw).alias("replaced"),
            count_if(error < raw_error).alias("improved"),
            count_if(error > raw_error).alias("worsened"),
            total(error).alias("unit_error"),
        )

    scores = array([score_method(method, result) for method, result in methods.items()])
    joined = repaired.join(
        points.withColumnRenamed("OnHand", "truth").hint("merge"), KEY
    )
    return joined.agg(scores.alias("scores")).select(inline("scores"))


def typing_error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data-entry errors by warehouse and type, so staff know which to watch for."""
    readings = daily_readings(STOCK_LOGS.read(spark, data_dir))
    return count_error_types(readings, read_points(spark, data_dir))


def count_error_types(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Count readings that differ from history and sum ``unit_gap``, by warehouse and ``kind``."""
    logged, closing, opening = map(col, ("logged", "OnHand", "prev_value"))
    return (
        readings.withColumnRenamed("OnHand", "logged")
        .join(with_previous_point(points).hint("merge"), KEY)
        .filter(logged != closing)
        .groupBy("WhsCode", classify_error(logged, opening, closing).alias("kind"))
        .agg(
            count("*").alias("readings"),
            F.sum(F.abs(logged - closing)).alias("unit_gap"),
        )
    )


def classify_error(logged: Column, opening: Column, closing: Column) -> Column:
    """Return the first matching error type for a logged value that differs from closing stock.

    A value between the opening and closing stock is treated as an intraday reading, not a typo.
    Any other value is checked as a possible typo of either the opening or the closing stock.
    """

    def to_digits(value: Column) -> Column:
        return F.abs(value).try_cast("bigint").cast("string")

    def is_decimal_shift(stock: Column) -> Column:
        places = F.abs(log10(try_divide(logged, stock)))
        return F.round(places, 9).isin(1, 2, 3)

    def is_digit_permutation(stock: Column) -> Column:
        actual, expected = (
            sort_array(split(to_digits(qty), "")) for qty in (logged, stock)
        )
        return (actual == expected) & (to_digits(logged) != to_digits(stock))

    typo_checks: dict[str, Callable[[Column], Column]] = {
        "wrong_sign": lambda stock: logged == -stock,
        "decimal_shift": is_decimal_shift,
        "swapped_digits": is_digit_permutation,
        "one_digit": lambda stock: levenshtein(to_digits(logged), to_digits(stock))
        == 1,
    }
    is_intraday = logged.between(least(opening, closing), greatest(opening, closing))
    error_type = when(is_intraday, "read_during_day")
    for name, is_typo_of in typo_checks.items():
        error_type = error_type.when(is_typo_of(closing) | is_typo_of(opening), name)
    return error_type.otherwise("other")
