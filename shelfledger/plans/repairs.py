"""Jobs that repair time series tables and return both the original and repaired values."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.jumps import ABS_JUMP, REL_JUMP, JumpRule
from shelfledger.operators import repair
from shelfledger.operators.cleaning import daily_readings
from shelfledger.operators.dedup import max_on_hand_per_key
from shelfledger.sources.tables import STOCK_HISTORY, STOCK_LOGS


def repair_series(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """Repair outliers and missing values in the stock history using their nearest neighbours."""
    deduplicated = max_on_hand_per_key(STOCK_HISTORY.read(spark, data_dir))
    return repair.repair_from_neighbours(deduplicated, JumpRule(abs_jump, rel_jump))


def repair_spikes_only(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
) -> DataFrame:
    """Remove one-day spikes from the log, preserving deliveries and the day after a spike."""
    readings = daily_readings(STOCK_LOGS.read(spark, data_dir))
    return repair.remove_spikes(readings, JumpRule(abs_jump, rel_jump))


def repair_recursive(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
    max_run: int = 3,
) -> DataFrame:
    """Remove runs of up to ``max_run`` outliers from the log; treat longer runs as level shifts."""
    readings = daily_readings(STOCK_LOGS.read(spark, data_dir))
    return repair.repair_against_repaired(
        readings, JumpRule(abs_jump, rel_jump), max_run
    )
