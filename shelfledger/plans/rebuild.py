"""End-to-end pipeline that rebuilds and validates the stock history from the yearly sheets."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.jumps import ABS_JUMP, REL_JUMP, JumpRule
from shelfledger.plans.check import inspect_history
from shelfledger.plans.curate import backfill
from shelfledger.plans.load import Settings, load_once
from shelfledger.plans.merge import merge_year_folders
from shelfledger.sources.database import DatabaseTable
from shelfledger.sources.parquet import MERGED_FOLDER, YEAR_FOLDER_PREFIX
from shelfledger.sources.sheets import read_sheets
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)


def rebuild_history(
    spark: SparkSession,
    data_dir: str,
    abs_jump: float = ABS_JUMP,
    rel_jump: float = REL_JUMP,
    output_dir: str | None = None,
    settings: Settings | None = None,
    multiline_cells: bool = False,
) -> DataFrame:
    """Curate every sheet into its yearly folder, merge the folders and validate the result.

    If ``settings`` is given, also load the merged history into the database. A rerun with the same
    ``output_dir`` resumes from the first incomplete or stale stage.
    """
    if settings is not None:
        DatabaseTable.from_settings(settings)
    folder = output_folder(spark, output_dir)
    rule = JumpRule(abs_jump, rel_jump)
    sheets = read_sheets(spark, data_dir, multiline_cells=multiline_cells)

    backfill(spark, sheets, lambda year: f"{folder}/{YEAR_FOLDER_PREFIX}{year}", rule)
    history = merge_year_folders(spark, folder, resume=True)
    inspect_history(spark, f"{folder}/{MERGED_FOLDER}")
    if settings is not None:
        load_once(history, settings)
    return history
