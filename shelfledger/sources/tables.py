"""The input tables, stored as ``<data_dir>/<name>.parquet``.

Every table is read with an explicit schema, and its columns are renamed to the standard names.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfledger.schema import HISTORY_COLUMNS
from shelfledger.sources.folders import literally

_STANDARD_SPELLING = {name.lower(): name for name in HISTORY_COLUMNS}


def normalise_column_case(df: DataFrame) -> DataFrame:
    """Rename history columns to their standard case, leaving other columns unchanged."""
    return df.toDF(*[_STANDARD_SPELLING.get(name.lower(), name) for name in df.columns])


@dataclass(frozen=True)
class Table:
    """An input table: its name, its stored schema and the columns to rename on read."""

    name: str
    schema: str
    renames: dict[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.rename(self.read_as_stored(spark, data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(literally(self.path(data_dir)))

    def require(self, spark: SparkSession, data_dir: str, column: str) -> None:
        """Raise if the stored table lacks ``column``, which would otherwise be read as null."""
        stored_cols = spark.read.parquet(literally(self.path(data_dir))).columns
        if column not in map(str.lower, stored_cols):
            raise ValueError(f"{self.path(data_dir)} lacks the column {column}")

    def rename(self, df: DataFrame) -> DataFrame:
        return normalise_column_case(df.withColumnsRenamed(self.renames))


SHEET_HEADERS = Table("sheet_headers", "sheet_year int, col_no int, header_text string")

STOCK_LOGS = Table(
    "stock_logs",
    "log_id bigint, itemcode string, whscode string, onhand string, recorddate string,"
    " logged_at timestamp_ntz, remark string, audit_wrong boolean",
    {"onhand": "onhand_text", "recorddate": "date_text"},
)

STOCK_HISTORY = Table(
    "stock_history",
    "itemcode string, whscode string, onhand double, iscommited double, onorder double,"
    " avgprice double, validfor string, recorddate date, folder string",
)

BALANCE_CHANGES = Table(
    "balance_changes",
    "change_id bigint, itemcode string, whscode string, onhand double, iscommited double,"
    " onorder double, avgprice double, validfor string, removed boolean,"
    " changed_at timestamp_ntz, arrived_at timestamp_ntz",
)

EXPORT_LINES = Table(
    "export_lines", "line_id bigint, file_name string, line_text string"
)

INVOICE_LINES = Table(
    "invoice_lines",
    "line_id bigint, itemcode string, whscode string, sold_on date, quantity int,"
    " unit_price decimal(12,2)",
)

PURCHASE_LINES = Table(
    "purchase_lines",
    "po_line_id bigint, itemcode string, whscode string, supplier_code string, ordered_on date,"
    " due_on date, received_on date, quantity int, unit_cost decimal(12,2)",
)

ITEM_MASTER = Table(
    "item_master",
    "itemcode string, item_name string, item_group string, supplier_code string, pack_size int,"
    " replaced_by string",
)

WAREHOUSE_MASTER = Table(
    "warehouse_master", "whscode string, whs_name string, area string"
)
