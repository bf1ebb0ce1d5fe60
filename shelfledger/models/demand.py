"""Forecast each item's demand over the next lead time."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from shelfledger.functions.numbers import clamp, clamp_non_negative, total
from shelfledger.models.fitting import DECIMALS, fit_probability
from shelfledger.reports.planning import LEAD_DAYS
from shelfledger.reports.sales import demand_lines
from shelfledger.sources.tables import INVOICE_LINES
from shelfledger.workspace import truncate_lineage

log = logging.getLogger(__name__)

YEAR_DAYS = 365


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 1),
    days: int = LEAD_DAYS,
) -> DataFrame:
    """Forecast each item's unit sales over a horizon of ``days`` starting on ``first_day``.

    The result also includes actual sales and, as a baseline, sales in the preceding period of the
    same length. The total absolute errors of the forecast and the baseline are logged.
    """
    forecasts = forecast_demand(INVOICE_LINES.read(spark, data_dir), first_day, days)
    abs_errors = [
        F.abs(col(c) - col("actual_units"))
        for c in ("forecast_units", "baseline_units")
    ]
    total_errors = forecasts.agg(*map(total, abs_errors)).first()
    log.info("absolute error in units: model %.0f, baseline %.0f", *total_errors)
    return forecasts


def forecast_demand(sales: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast demand as P(item is still active) * seasonal daily rate * ``days``.

    The probability and the rate are fitted across all items on sales before ``first_day``.
    """
    if not 0 < days <= YEAR_DAYS:
        raise ValueError(f"can forecast 1 to {YEAR_DAYS} days, not {days}")
    items = truncate_lineage(_summarise_item_sales(sales, first_day, days))
    forecast = _fit_active_probability(items, days) * _seasonal_rate(items, days) * days
    return _with_inactivity(items, "all", 0).select(
        "ItemCode", forecast.alias("forecast_units"), "baseline_units", "actual_units"
    )


def _summarise_item_sales(sales: DataFrame, first_day: date, days: int) -> DataFrame:
    """Aggregate to one row per item sold before ``first_day``. Ages are days before that date."""
    age = datediff(lit(first_day), "sold_on")
    quantity = col("quantity")

    def sum_between(min_age: int, max_age: int, value: Column = quantity) -> Column:
        return total(when(age.between(min_age, max_age), value))

    def stats_older_than(cutoff_days: int) -> Column:
        ages = when(age > cutoff_days, age)
        return struct(
            count(ages).alias("lines"),
            F.min(ages).alias("youngest"),
            F.max(ages).alias("oldest"),
        )

    by_item = demand_lines(sales).groupBy("ItemCode")
    return by_item.agg(
        sum_between(1 - days, 0).alias("actual_units"),
        sum_between(1, days).alias("baseline_units"),
        sum_between(YEAR_DAYS - days + 1, YEAR_DAYS).alias("season_units"),
        sum_between(1, YEAR_DAYS).alias("year_units"),
        sum_between(1, YEAR_DAYS, F.pow(quantity, 2)).alias("year_squares"),
        stats_older_than(0).alias("all"),
        stats_older_than(days).alias("earlier"),
    ).filter(col("all.lines") > 0)


def _with_inactivity(items: DataFrame, stats_col: str, days_ago: int) -> DataFrame:
    """Add features as of ``days_ago``: log days without a sale, and lines expected in that gap."""
    n_lines, min_age, max_age = (
        col(f"{stats_col}.{field}") for field in ("lines", "youngest", "oldest")
    )
    inactive_days = min_age - days_ago - 1
    missed_lines = inactive_days * n_lines / (max_age - min_age + 30)
    return items.withColumns(
        {"silence": log1p(inactive_days), "missed_lines": clamp(missed_lines, 0, 15)}
    )


def _fit_active_probability(items: DataFrame, days: int) -> Column:
    """Fit the probability that an item sells again, using its inactivity as of ``days`` ago."""
    examples = _with_inactivity(items.filter(col("earlier.lines") > 0), "earlier", days)
    labelled = examples.withColumn("sold_again", col("baseline_units") > 0)
    return fit_probability(labelled, ["silence", "missed_lines"], "sold_again")


def _seasonal_rate(items: DataFrame, days: int) -> Column:
    """Estimate daily units as last year's same-season rate, shrunk towards the annual rate.

    Shrinkage weighs the item's sampling variance, based on the number and size of its invoice
    lines, against the true seasonal variance. The latter is estimated across all items as observed
    variance minus sampling variance (empirical Bayes). An item that was not on sale last season
    falls back to its mean rate to date.
    """
    days_on_sale = clamp(col("all.oldest") * (1 + 1 / col("all.lines")), 30, YEAR_DAYS)
    days_in_season = clamp_non_negative(days_on_sale - (YEAR_DAYS - days))
    mean_rate = col("year_units") / days_on_sale
    lift = try_divide(col("season_units"), mean_rate * days_in_season) - 1
    relative_size = try_divide("year_squares", F.pow("year_units", 2))
    sampling_var = relative_size * (try_divide(days_on_sale, days_in_season) - 1)

    weight = F.pow(1 + sampling_var, -2)
    excess_var = try_divide(
        F.sum(weight * (F.pow(lift, 2) - sampling_var)), F.sum(weight)
    )
    seasonal_var = items.agg(F.round(clamp_non_negative(excess_var), DECIMALS)).first()[
        0
    ]
    log.info("the season moves an item's rate by about %.0f%%", 100 * seasonal_var**0.5)
    shrunk_lift = coalesce(
        try_divide(lift * seasonal_var, seasonal_var + sampling_var), lit(0.0)
    )
    return mean_rate * (1 + shrunk_lift)
