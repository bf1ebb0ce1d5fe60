"""Repair implausible figures from their neighbours in the same series.

No repair adds rows: the neighbour of a figure is the nearest recorded one, at any distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    expr,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shelfledger.functions.jumps import STANDARD_RULE, JumpRule
from shelfledger.operators.cleaning import (
    to_history_schema,
    max_on_hand_where,
    has_nonzero_stock,
    is_valid_reading,
)
from shelfledger.operators.dedup import max_on_hand_per_key
from shelfledger.operators.parts import transform_by_key
from shelfledger.operators.ranges import with_previous_non_null
from shelfledger.operators.series import date_window, series_window
from shelfledger.schema import KEY, SERIES_KEY

# Until the repair is done, each spelling of a day counts as a day of its own.
RAW_KEY = [*KEY, "date_text"]

# The calendar bounds a series' days, but not the ways of writing them. Beyond about this many date
# texts, a series is no longer left to one task.
MAX_DATE_TEXTS = 10_000


def curate(
    parsed: DataFrame, rule: JumpRule = STANDARD_RULE, drop_bad_dates: bool = False
) -> DataFrame:
    """The standard treatment of typed figures, giving a history with one row per key.

    ``parsed`` has non-null ``ItemCode``, ``WhsCode`` and ``date_text``, and the ``OnHand`` and
    ``RecordDate`` read from the texts. Zeros and non-numbers are dropped, and the greatest figure
    is kept for each date as it was written. A figure that jumps from the unrepaired one before it
    is replaced by that one. Where a day was spelt in several ways, its greatest result stands.

    Figures with an unreadable date come first in their series and share one null ``RecordDate``,
    unless ``drop_bad_dates`` leaves them out.
    """
    usable = is_valid_reading() if drop_bad_dates else has_nonzero_stock()

    def treat(rows: DataFrame, split_series: bool = False) -> DataFrame:
        paired = with_previous_quantity(
            max_on_hand_where(rows, usable, RAW_KEY), split_series
        )
        repaired = paired.withColumn(
            "OnHand", rule.repair(col("OnHand"), col("prev_value"))
        )
        return max_on_hand_per_key(repaired)

    def treat_floods(rows: DataFrame) -> DataFrame:
        return treat(rows, split_series=_has_oversized_series(rows))

    return to_history_schema(transform_by_key(parsed, SERIES_KEY, treat, treat_floods))


def with_previous_quantity(figures: DataFrame, split_series: bool = False) -> DataFrame:
    """Add to figures that have one row per `WRITTEN_KEY` the ``prev_value`` they are held to.

    ``split_series`` gives the same rows for series of any length, at the price of more shuffles.
    """
    order = ["RecordDate", "date_text"]
    if split_series:
        return with_previous_non_null(
            figures, SERIES_KEY, order, "prev_value", col("OnHand")
        )
    return figures.withColumn("prev_value", lag("OnHand").over(series_window(*order)))


def _has_oversized_series(parsed: DataFrame) -> bool:
    texts = parsed.groupBy(SERIES_KEY).agg(
        approx_count_distinct("date_text", 0.2).alias("texts")
    )
    return not texts.filter(col("texts") > MAX_DATE_TEXTS).isEmpty()


def repair_from_neighbours(
    figures: DataFrame, rule: JumpRule = STANDARD_RULE
) -> DataFrame:
    """Replace outliers and nulls in series that have one row per date.

    An outlier takes the nearest earlier non-null figure; a null takes that too, or failing it the
    nearest later one. Neighbours are unrepaired, so 10, 1000, 10, 10 becomes 10, 10, 1000, 10.
    """
    # Offset functions find a neighbour in one pass; a frame reaching to the end of the series
    # would be scanned again for every row.
    neighbours = figures.select(
        *KEY,
        col("OnHand").alias("raw_value"),
        expr("lag(OnHand) IGNORE NULLS").over(date_window()).alias("prev_valid"),
        expr("lead(OnHand) IGNORE NULLS").over(date_window()).alias("next_valid"),
    )
    repaired = rule.repair(col("raw_value"), col("prev_valid"))
    return neighbours.withColumn(
        "OnHand", coalesce(repaired, "prev_valid", "next_valid")
    )


def remove_spikes(points: DataFrame, rule: JumpRule = STANDARD_RULE) -> DataFrame:
    """Replace a figure only if it jumps away and the next one is back near the old level.

    10, 1000, 10, 10 becomes four tens, while a delivery such as 10, 1000, 1000 stays.
    """
    raw = col("raw_value")
    before = col("before")
    after = col("after")
    neighbours = points.select(
        *KEY,
        col("OnHand").alias("raw_value"),
        lag("OnHand").over(date_window()).alias("before"),
        lead("OnHand").over(date_window()).alias("after"),
    )
    is_spike = rule.is_spike(raw, before, after)
    repaired = when(is_spike, before).otherwise(raw)
    return neighbours.select(
        *KEY, raw, is_spike.alias("is_spike"), repaired.alias("OnHand")
    )


def repair_against_repaired(
    points: DataFrame, rule: JumpRule = STANDARD_RULE, max_run: int = 3
) -> DataFrame:
    """Compare each figure with the last repaired one, so that a run of bad figures goes whole.

    After ``max_run`` replacements in a row, the next figure is accepted as a new level.

    The rule is sequential, but the last repaired figure is always one of the ``max_run`` raw
    figures before, or else is not consulted. A figure that jumps from none of them is therefore
    kept whatever happened earlier. Series are cut there, and only the short stretches in between
    are folded step by step.
    """
    if max_run < 1:
        raise ValueError("max_run must be at least 1")
    lags = {
        f"lag_{n}": lag("OnHand", n).over(date_window()) for n in range(1, max_run + 1)
    }
    doubts = array([rule.jumps(col("OnHand"), col(name)) for name in lags])
    surely_kept = ~array_contains(doubts, True)
    figure = struct("RecordDate", col("OnHand").alias("raw_value"), "OnHand", "streak")
    stretches = (
        points.withColumns({**lags, "streak": lit(0)})
        .withColumn("stretch_no", count_if(surely_kept).over(date_window()))
        .groupBy(*SERIES_KEY, "stretch_no")
        .agg(sort_array(collect_list(figure)).alias("figures"))
    )

    def advance(done: Column, current: Column) -> Column:
        last = element_at(done, -1)
        replace = (last["streak"] < max_run) & rule.jumps(
            current["raw_value"], last["OnHand"]
        )
        held = current.withField("OnHand", last["OnHand"]).withField(
            "streak", last["streak"] + 1
        )
        return array_append(done, when(replace, held).otherwise(current))

    first = F.slice("figures", 1, 1)
    rest = F.slice("figures", 2, size("figures"))
    folded = stretches.select(*SERIES_KEY, inline(aggregate(rest, first, advance)))
    return folded.select(
        *KEY, "raw_value", (col("streak") > 0).alias("replaced"), "OnHand"
    )
