"""Jobs that validate a stored history before it is merged or loaded."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit

from shelfledger.functions.literals import create_literal_df
from shelfledger.operators.dedup import union_all
from shelfledger.operators.quality import coverage, schema_drift
from shelfledger.schema import HISTORY_COLUMNS, KEY
from shelfledger.sources.folders import literally
from shelfledger.sources.tables import STOCK_HISTORY, STOCK_LOGS, normalise_column_case

log = logging.getLogger(__name__)

SAMPLE_SIZE = 10


@dataclass(frozen=True)
class HistoryReport:
    """Summary of a stored history. The distinct counts are None if a code column is missing."""

    path: str
    columns: list[tuple[str, str]]
    sample: list[Row]
    row_count: int
    distinct_items: int | None
    distinct_warehouses: int | None

    def __str__(self) -> str:
        lines = [
            f"{self.path}: {self.row_count} rows",
            "columns: " + ", ".join(f"{name} {dtype}" for name, dtype in self.columns),
            *(f"sample: {' | '.join(map(str, row))}" for row in self.sample),
        ]
        if self.distinct_items is not None:
            lines.append(
                f"{self.distinct_items} items, {self.distinct_warehouses} warehouses"
            )
        return "\n".join(lines)


def inspect_history(spark: SparkSession, path: str) -> HistoryReport:
    """Log and return the schema, sample rows and counts of the Parquet history at ``path``."""
    history_df = spark.read.parquet(literally(path))
    counts = coverage(normalise_column_case(history_df)).first()
    report = HistoryReport(
        path, history_df.dtypes, history_df.take(SAMPLE_SIZE), *counts
    )
    log.info("%s", report)
    return report


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a summary of the captured history and return its row, item and warehouse counts."""
    report = inspect_history(spark, STOCK_HISTORY.path(data_dir))
    return create_literal_df(
        spark,
        [(report.row_count, report.distinct_items, report.distinct_warehouses)],
        "row_count bigint, distinct_items bigint, distinct_warehouses bigint",
    )


def preview_history(
    spark: SparkSession, data_dir: str, rows: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the latest rows of the captured history in a deterministic order."""
    tiebreaker_cols = [name for name in HISTORY_COLUMNS if name not in KEY]
    history_df = STOCK_HISTORY.read(spark, data_dir).select(HISTORY_COLUMNS)
    return history_df.orderBy(
        desc("RecordDate"), "ItemCode", "WhsCode", *tiebreaker_cols
    ).limit(rows)


def schema_check(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (STOCK_HISTORY.name, STOCK_LOGS.name),
) -> DataFrame:
    """Check stored tables for drift from the standard schema. Only Parquet footers are read."""
    return union_all(
        schema_drift(
            spark.read.parquet(literally(f"{data_dir}/{name}.parquet"))
        ).select(lit(name).alias("table_name"), "*")
        for name in tables
    )
