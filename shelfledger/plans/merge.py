"""Jobs that merge multiple histories into one."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    lit,
    when,
    year,
)

from shelfledger.concurrency import map_concurrently
from shelfledger.functions.dates import is_in_dates
from shelfledger.functions.numbers import is_finite
from shelfledger.operators import wide
from shelfledger.operators.chains import final_successors
from shelfledger.operators.cleaning import parse_complete_rows
from shelfledger.operators.dedup import (
    max_on_hand_per_key,
    deduplicate_by_key,
    union_all,
)
from shelfledger.operators.parts import split_skewed_groups, spread
from shelfledger.operators.repair import curate
from shelfledger.operators.series import filter_valid_records
from shelfledger.operators.sheet_curation import curate_sheet
from shelfledger.schema import KEY, SERIES_KEY
from shelfledger.sources.exports import parse_exports
from shelfledger.sources.folders import (
    is_write_complete,
    write_marker,
    fingerprint_marker,
)
from shelfledger.sources.parquet import (
    MERGED_FOLDER,
    YEAR_FOLDER_PREFIX,
    find_year_folders,
    has_unique_keys,
    read_captured_years,
    read_history,
    write_parquet,
)
from shelfledger.sources.sheets import read_sheets
from shelfledger.sources.tables import EXPORT_LINES, ITEM_MASTER, STOCK_LOGS
from shelfledger.workspace import output_folder

log = logging.getLogger(__name__)

CONSOLIDATED_TABLE = "consolidated_history"


def merge_histories(histories: Sequence[DataFrame]) -> DataFrame:
    """Union histories, keeping the row with the highest ``OnHand`` per item, warehouse and date.

    No repair is applied, so jumps between histories are preserved.
    """
    return deduplicate_by_key(union_all(histories))


def merge_curated(histories: Sequence[DataFrame]) -> DataFrame:
    """Merge like `merge_histories`, assuming each history already has one row per key.

    Duplicate keys can then occur only on the few dates where histories overlap, such as around
    New Year. Only the rows for those dates are shuffled.
    """
    tagged_df = union_all(
        df.withColumn("origin", lit(index)) for index, df in enumerate(histories)
    )
    dates_df = tagged_df.groupBy("RecordDate").agg(
        (F.min("origin") < F.max("origin")).alias("shared")
    )
    is_overlap = is_in_dates(
        "RecordDate", [day for day, _ in dates_df.filter("shared").collect()]
    )
    union_df = union_all(histories)
    return union_df.filter(~is_overlap.eqNullSafe(True)).unionByName(
        deduplicate_by_key(union_df.filter(is_overlap))
    )


def merge_year_folders(
    spark: SparkSession,
    folder: str,
    prefix: str = YEAR_FOLDER_PREFIX,
    resume: bool = False,
) -> DataFrame | None:
    """Merge the yearly histories in ``folder`` and overwrite the merged history in that folder.

    Returns the merged rows, or None without writing if there are no yearly folders. With
    ``resume``, a completed merge is reused if its inputs have not changed.
    """
    target_path = f"{folder}/{MERGED_FOLDER}"
    year_paths = [
        path for path in find_year_folders(spark, folder, prefix) if path != target_path
    ]
    if not year_paths:
        log.warning("nothing to merge: no folder in %s starts with %s", folder, prefix)
        return None
    marker = fingerprint_marker(spark, year_paths)
    if resume and is_write_complete(spark, target_path, marker):
        log.info("%s is up to date", target_path)
        return read_history(spark, target_path)
    histories = map_concurrently(
        spark, lambda path: read_history(spark, path), year_paths
    )
    all_curated = all(has_unique_keys(spark, path) for path in year_paths)
    merged_df = write_parquet(
        (merge_curated if all_curated else merge_histories)(histories), target_path
    )
    write_marker(spark, target_path, marker)
    log.info("merged %d folders into %s", len(year_paths), target_path)
    return merged_df


def consolidate(
    sources: Mapping[str, DataFrame], max_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the maximum finite ``OnHand`` per non-null key across the named histories.

    ``source`` names the history that supplied the value, with ties broken alphabetically, and
    ``source_count`` is the number of histories with the key. A history with duplicate rows for a
    key contributes its maximum, or is ignored for that key if the maximum is NaN or infinite.

    Each history is first counted and checked for hot keys. An entry in ``max_rows`` skips this
    for curated histories, which have no hot keys and are expensive to compute. Its value only
    affects partition sizing.
    """
    names = sorted(sources)
    source_dfs, row_counts = zip(
        *(_prepare_source(sources[name], (max_rows or {}).get(name)) for name in names)
    )
    tagged_df = union_all(
        df.withColumn("source", lit(name)) for name, df in zip(names, source_dfs)
    )
    max_per_source = [
        F.max(when(col("source") == name, col("OnHand"))) for name in names
    ]
    finite_values = [when(is_finite(value), value) for value in max_per_source]
    max_value = array_max(array(finite_values))
    matching_sources = [
        when(value == max_value, name) for name, value in zip(names, finite_values)
    ]
    return (
        spread(tagged_df, KEY, sum(row_counts))
        .groupBy(KEY)
        .agg(
            max_value.alias("OnHand"),
            coalesce(*matching_sources).alias("source"),
            sum(value.isNotNull().cast("int") for value in finite_values).alias(
                "source_count"
            ),
        )
        .filter(col("source_count") > 0)
    )


def _prepare_source(
    history_df: DataFrame, max_rows: int | None
) -> tuple[DataFrame, int]:
    """Cast columns, drop null keys and pre-aggregate hot keys; also return an estimated row count."""
    typed_df = history_df.select(
        *[col(name).cast("string") for name in SERIES_KEY],
        col("RecordDate").cast("date"),
        col("OnHand").cast("double"),
    ).dropna(subset=KEY)
    if max_rows is not None:
        return typed_df, max_rows
    unskewed_df, unskewed_count, skewed_df = split_skewed_groups(typed_df, KEY)
    return (
        unskewed_df
        if skewed_df is None
        else unskewed_df.unionByName(max_on_hand_per_key(skewed_df))
    ), unskewed_count


def consolidate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one history, partitioned by calendar year, from exports, folders, logs and sheets.

    Each source goes through its standard cleaning first, and every output row records its source.
    """
    sheets = read_sheets(spark, data_dir)
    logs_df = STOCK_LOGS.read(spark, data_dir)
    cell_count = sum(sheet.rows.count() * len(sheet.layout.stock) for sheet in sheets)
    consolidated_df = consolidate(
        {
            "export": filter_valid_records(
                parse_exports(EXPORT_LINES.read(spark, data_dir))
            ),
            "history": read_captured_years(spark, data_dir),
            "log": curate(parse_complete_rows(logs_df)),
            "sheet": filter_valid_records(wide.transform_sheets(sheets, curate_sheet)),
        },
        max_rows={"log": logs_df.count(), "sheet": cell_count},
    )
    path = f"{output_folder(spark, output_dir)}/{CONSOLIDATED_TABLE}"
    output_df = consolidated_df.withColumn("Year", year("RecordDate"))
    return write_parquet(output_df, path, partition_by=["Year"]).drop("Year")


def history_by_current_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sheets' history to current item codes, so series stay continuous across renames."""
    curated_df = wide.transform_sheets(read_sheets(spark, data_dir), curate_sheet)
    successors_df = final_successors(ITEM_MASTER.read(spark, data_dir))
    return aggregate_by_final_code(filter_valid_records(curated_df), successors_df)


def aggregate_by_final_code(
    points_df: DataFrame, successors_df: DataFrame
) -> DataFrame:
    """Sum stock per warehouse and day across all item codes that resolve to the same final code.

    Sums are computed within each sheet's ``Year``. Overlapping sheets count the same goods,
    possibly under an old and a new code, so only the highest sum is kept, as in a merge.

    Codes that are unlisted or caught in a cycle are unchanged. The join key cannot be hot: an
    item has at most one point per sheet, warehouse and day.
    """
    code_mapping_df = successors_df.filter(col("hops") > 0).select(
        "ItemCode", "final_code"
    )
    sheet_totals_df = (
        points_df.join(code_mapping_df, "ItemCode", "left")
        .withColumn("ItemCode", coalesce("final_code", "ItemCode"))
        .groupBy("Year", *KEY)
        .agg(F.sum("OnHand").alias("OnHand"), count("final_code").alias("former_codes"))
    )
    return deduplicate_by_key(sheet_totals_df.drop("Year"))
