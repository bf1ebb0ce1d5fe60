"""Year-over-year audits of the sheets, which curation only processes independently."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, max_by, min_by

from shelfledger.functions.jumps import ABS_JUMP, REL_JUMP, JumpRule
from shelfledger.operators import wide
from shelfledger.operators.cleaning import max_on_hand_where, has_nonzero_stock
from shelfledger.operators.series import series_window
from shelfledger.operators.sheet_curation import curate_sheet
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.sheets import Sheet, read_sheets


def year_boundary_jumps(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """Find jumps between consecutive yearly sheets, which the per-year repair cannot detect."""
    rule = JumpRule(abs_jump, rel_jump)
    sheets = read_sheets(spark, data_dir)
    endpoints = wide.transform_sheets(
        sheets, lambda sheet: get_series_endpoints(curate_sheet(sheet, rule))
    )
    return find_jumps_between_years(endpoints, rule)


def get_series_endpoints(history: DataFrame) -> DataFrame:
    """Return the first and last date and value of each series, ignoring null dates."""
    return (
        history.filter(col("RecordDate").isNotNull())
        .groupBy(SERIES_KEY)
        .agg(
            F.min("RecordDate").alias("opening_date"),
            min_by("OnHand", "RecordDate").alias("opening_value"),
            F.max("RecordDate").alias("last_date"),
            max_by("OnHand", "RecordDate").alias("last_value"),
        )
    )


def find_jumps_between_years(endpoints: DataFrame, rule: JumpRule) -> DataFrame:
    """Return series with a jump between one year's closing value and the next's opening value."""
    prev_year_window = series_window("Year").rangeBetween(-1, -1)
    return endpoints.select(
        *SERIES_KEY,
        "Year",
        F.max("last_date").over(prev_year_window).alias("closing_date"),
        F.max("last_value").over(prev_year_window).alias("closing_value"),
        "opening_date",
        "opening_value",
    ).filter(rule.jumps(col("opening_value"), col("closing_value")))


def yearly_assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items each warehouse added and dropped between consecutive yearly sheets.

    If a warehouse drops all its items, it has closed or its header is no longer recognized.
    """

    def get_stocked_series(sheet: Sheet) -> DataFrame:
        return max_on_hand_where(
            wide.complete_cells(sheet), has_nonzero_stock(), SERIES_KEY
        ).select(SERIES_KEY)

    sheets = read_sheets(spark, data_dir)
    return compare_assortments(
        wide.transform_sheets(sheets, get_stocked_series), {s.year for s in sheets}
    )


def compare_assortments(stocked_series: DataFrame, years: Collection[int]) -> DataFrame:
    """Count items ``continued``, ``added`` and ``dropped`` per warehouse in consecutive ``years``.

    ``stocked_series`` has one row per series and ``Year`` in which the series held stock.
    """
    comparable_years = [year for year in years if year - 1 in years]
    in_current_year = col("now")
    in_prev_year = col("before")
    return (
        stocked_series.selectExpr(
            *SERIES_KEY, "stack(2, Year, true, Year + 1, false) AS (Year, own_year)"
        )
        .filter(col("Year").isin(comparable_years))
        .groupBy("Year", *SERIES_KEY)
        .agg(
            bool_or("own_year").alias("now"), bool_or(~col("own_year")).alias("before")
        )
        .groupBy("Year", "WhsCode")
        .agg(
            count_if(in_current_year & in_prev_year).alias("continued"),
            count_if(~in_prev_year).alias("added"),
            count_if(~in_current_year).alias("dropped"),
        )
    )
