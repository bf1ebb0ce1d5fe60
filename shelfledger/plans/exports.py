"""Jobs that ingest CSV exports and export the history as a wide sheet."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    when,
    year,
)

from shelfledger.functions.dates import TYPED_DATE_FORMAT
from shelfledger.sources import exports
from shelfledger.sources.folders import literally
from shelfledger.sources.parquet import write_parquet
from shelfledger.sources.points import transform_points_by_key
from shelfledger.sources.tables import EXPORT_LINES
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)

EXPORTS_TABLE = "ingested_exports"
MALFORMED_FOLDER = "malformed_export_lines"
IGNORED_FOLDER = "ignored_export_files"
WIDE_SHEET_FOLDER = "wide_sheet"

# Maximum number of ignored file names to log; the full list is written to IGNORED_FOLDER.
MAX_LOGGED_NAMES = 20

MAIN_WAREHOUSES = ("WH01", "WH02", "WH03", "WH04", "WH05")
SHEET_ROW_KEY = ("ItemCode", "RecordDate")

# Escape quotes by doubling them, as spreadsheet programs expect, and preserve whitespace in codes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def count_lines_by_file(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``Year`` (null for unrecognised files) and its line counts by kind."""
    classified_df = lines_df.select("file_name", exports.line_kind().alias("kind"))
    counts_df = classified_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *[count_if(col("kind") == kind).alias(kind) for kind in exports.LINE_KINDS],
    )
    return counts_df.select(
        "file_name", exports.file_year(), "line_count", *exports.LINE_KINDS
    )


def discover_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available export files to preview what ingestion would load and skip."""
    return count_lines_by_file(EXPORT_LINES.read(spark, data_dir))


def ingest_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write parsed rows partitioned by ``Year``, plus tables of malformed lines and ignored files."""
    unrecognised_df = (
        lines_df.select("file_name").filter(exports.file_year().isNull()).distinct()
    )
    ignored_df = write_parquet(unrecognised_df, f"{folder}/{IGNORED_FOLDER}")
    if names := [row.file_name for row in ignored_df.take(MAX_LOGGED_NAMES)]:
        log.warning(
            "ignored the files listed in %s/%s, such as %s",
            folder,
            IGNORED_FOLDER,
            names,
        )
    malformed_df = exports.yearly_lines(lines_df, exports.MALFORMED)
    quarantined_df = write_parquet(malformed_df, f"{folder}/{MALFORMED_FOLDER}")
    log.info("set %d malformed lines aside in %s", quarantined_df.count(), folder)
    parsed_df = exports.parse_exports(lines_df)
    return write_parquet(parsed_df, f"{folder}/{EXPORTS_TABLE}", partition_by=["Year"])


def ingest_year_exports(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest archived yearly exports, reporting unrecognised files and quarantining malformed lines.

    Reads the files in ``csv_dir`` if given, otherwise the ``export_lines`` table.
    """
    if csv_dir:
        lines_df = exports.read_export_files(spark, csv_dir)
    else:
        lines_df = EXPORT_LINES.read(spark, data_dir)
    return ingest_lines(lines_df, output_folder(spark, output_dir))


def pivot_by_warehouse(
    points_df: DataFrame, warehouses: Sequence[str] = MAIN_WAREHOUSES
) -> DataFrame:
    """Pivot ``warehouses`` into columns per item and day, summing the rest into ``other_stock``."""
    warehouse = col("WhsCode")
    on_hand = col("OnHand")
    return points_df.groupBy(*SHEET_ROW_KEY).agg(
        *[F.max(when(warehouse == code, on_hand)).alias(code) for code in warehouses],
        F.sum(when(~warehouse.isin(*warehouses), on_hand)).alias("other_stock"),
    )


def export_wide_sheet(
    spark: SparkSession,
    data_dir: str,
    warehouses: Sequence[str] = MAIN_WAREHOUSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the history as CSV in the wide format buyers use, partitioned by calendar year.

    The warehouse columns are followed by the date. Returns the rows read back from the files.
    """
    wide_df = transform_points_by_key(
        spark, data_dir, SHEET_ROW_KEY, lambda df: pivot_by_warehouse(df, warehouses)
    )
    output_df = wide_df.withColumns(
        {
            "date_text": date_format("RecordDate", TYPED_DATE_FORMAT),
            "Year": year("RecordDate"),
        }
    ).drop("RecordDate")
    path = f"{output_folder(spark, output_dir)}/{WIDE_SHEET_FOLDER}"
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("Year").options(**_CSV_OPTIONS).csv(path)
    reader = spark.read.schema(output_df.schema).options(
        multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )
    written_df = reader.csv(literally(path)).drop("Year")
    return written_df.withColumn("ItemCode", coalesce("ItemCode", lit("")))
