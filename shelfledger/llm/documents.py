"""Shared helpers for keying, joining, deduplicating and filtering documents.

A document table has an integer ``doc_id`` and a ``text`` column. Operators read only these two, so
other columns may have any name. Ids may be null or duplicated, and null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfledger.sources.parquet import write_parquet
from shelfledger.workspace import truncate_lineage, output_folder

# Keys are fixed-width, so broadcasting this many uses about 50 MB per executor.
MAX_BROADCAST_KEYS = 500_000


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a non-null composite ``key`` from the document id and a hash of its text.

    Keys sort by id, nulls last.
    """
    return struct(
        document_id().isNull().alias("unnumbered"),
        document_id(),
        xxhash64(document_text()).alias("text_hash"),
    ).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each row."""
    return docs.select(document_key(), document_text())


def store(df: DataFrame) -> DataFrame:
    """Truncate lineage for iterative joins by materializing to Parquet in the shared folder.

    A checkpoint would retain Spark's size estimate, which every join multiplies. After a dozen
    iterations, the estimate itself has millions of digits.
    """
    return write_parquet(df, output_folder(df.sparkSession), mode="error")


def skew_aware_join(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregated DataFrame.

    ``aggregated_df`` is materialized first, because adaptive query execution cannot split a skewed
    join across tasks when one side comes directly from an aggregation.
    """
    return skewed_df.join(truncate_lineage(aggregated_df), join_keys, how)


def keep_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` in ``keys``.

    Ties between rows with the same id and text are broken by the other columns, cast to a string
    and sorted in ascending order.
    """
    tiebreak_cols = [
        _quote_identifier(name) for name in docs.columns if name.lower() != "text"
    ]
    keyed_docs = docs.select(
        document_key(),
        struct(*tiebreak_cols).cast("string").alias("order"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("order"))
    deduplicated = keyed_docs.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated.join(
        keys.select("key").hint("merge"), "key", "left_semi"
    ).select("row.*")


def drop_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``keys`` on ``key``, broadcasting small key sets to avoid a shuffle."""
    keys = truncate_lineage(keys.select("key").distinct())
    keys = keys.hint("broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "merge")
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(keys, "key", "left_anti").select("row.*")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
