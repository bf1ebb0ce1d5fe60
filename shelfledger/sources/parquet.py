"""Parquet sinks, and readers for the yearly folders that make up a history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.schema import HISTORY_COLUMNS, HISTORY_TYPES
from shelfledger.sources.folders import (
    is_write_complete,
    write_marker,
    list_names,
    literally,
    fingerprint_marker,
)
from shelfledger.sources.tables import STOCK_HISTORY, normalise_column_case

# Folder names that downstream reporting expects.
YEAR_FOLDER_PREFIX = "cleaned_stock_parquet_"
MERGED_FOLDER = "final_cleaned_stock_parquet"

WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame of the folder's contents.

    If the folder exists, ``overwrite`` replaces it, ``append`` adds to it, ``ignore`` skips the
    write and ``error`` raises. A completed write always creates a success marker, which resumed
    jobs use to distinguish it from a partial write.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )
    (
        df.write.mode(mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_with_schema_of(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema and column order of ``df``, even if it has no data files."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(literally(path))
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(df.columns)
    )


def mark_unique_keys(spark: SparkSession, path: str) -> None:
    """Mark the history at ``path`` as having unique keys. Any file change invalidates this."""
    write_marker(spark, path, _unique_keys_marker(spark, path))


def has_unique_keys(spark: SparkSession, path: str) -> bool:
    """Return whether the history was marked by `mark_unique_keys` and has not changed since."""
    return is_write_complete(spark, path, _unique_keys_marker(spark, path))


def _unique_keys_marker(spark: SparkSession, path: str) -> str:
    return f"_UNIQUE_KEYS{fingerprint_marker(spark, [path])}"


def find_year_folders(
    spark: SparkSession, folder: str, prefix: str = YEAR_FOLDER_PREFIX
) -> list[str]:
    """Return the paths of the subfolders whose names start with ``prefix``, sorted by name."""
    names = list_names(spark, folder, folders_only=True)
    return [f"{folder}/{name}" for name in names if name.startswith(prefix)]


def read_captured_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history rows whose ``folder`` is eligible for a merge, excluding trial runs."""
    STOCK_HISTORY.require(spark, data_dir, "folder")
    return STOCK_HISTORY.read(spark, data_dir).filter(
        col("folder").startswith(YEAR_FOLDER_PREFIX)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history as the eight standard columns, matched by name and cast to their types."""
    df = normalise_column_case(spark.read.parquet(literally(path)))
    missing_cols = [name for name in HISTORY_COLUMNS if name not in df.columns]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return df.select([col(name).cast(dtype) for name, dtype in HISTORY_TYPES.items()])
