"""Job that materialises daily points from the captured history for reporting."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.points import POINTS_FOLDER, write_bucketed_points
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)


def store_daily_points(
    spark: SparkSession,
    data_dir: str,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one value per item, warehouse and day, bucketed so that reports avoid a shuffle.

    If ``output_dir`` is ``data_dir``, other jobs read this table until the history changes.
    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{output_folder(spark, output_dir)}/{POINTS_FOLDER}"
    written_df = write_bucketed_points(spark, data_dir, path, buckets)
    log.info("stored the daily points in %d buckets in %s", buckets, path)
    return written_df
