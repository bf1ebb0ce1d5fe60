"""Find exact duplicate texts using most-significant-digit (MSD) radix partitioning.

All texts start in one bucket. Each pass splits buckets on the next chunk of bytes, the radix digit.
A text in a singleton bucket is unique, and texts that end in the same bucket are duplicates, so
equality is determined by byte comparison, never by a hash. Only the unread suffixes of unresolved
texts enter the next pass. Digit width grows exponentially, so a 1 GB text takes seven passes.

Buckets are only counted, which uses map-side partial aggregation, and joined to their counts, which
Spark can split when skewed. No task has to hold an entire duplicate group.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
)

from shelfledger.llm.documents import keep_one_per_key, keyed_texts, skew_aware_join
from shelfledger.operators.dedup import union_all
from shelfledger.workspace import truncate_lineage

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
FIRST_DIGIT_BYTES = 256
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 1 << 30


def find_exact_duplicates(
    docs: DataFrame,
    ignored: str | None = WHITESPACE_PATTERN,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing all matches of the ``ignored`` regex.
    Null and empty texts are equal. Each group keeps the longest original text in code points, with
    ties broken by lowest id, nulls last. Duplicate rows each get a result and count towards
    ``group_size``; exactly one row per group is ``kept``. The digest of the normalized text
    identifies the group for downstream systems and is not used for comparison.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _mark_duplicates(docs, ignored, first_digit_bytes).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored: str | None = WHITESPACE_PATTERN
) -> DataFrame:
    """Return the rows marked ``kept`` by `find_exact_duplicates`, preserving all columns."""
    return keep_one_per_key(
        docs, _mark_duplicates(docs, ignored, FIRST_DIGIT_BYTES).filter("kept")
    )


def _mark_duplicates(
    docs: DataFrame, ignored: str | None, first_digit_bytes: int
) -> DataFrame:
    normalized_text = regexp_replace("text", ignored, "") if ignored else col("text")
    texts = keyed_texts(docs).select(
        "key",
        length("text").alias("n_chars"),
        normalized_text.cast("binary").alias("rest"),
    )
    metadata = struct("key", "n_chars", sha2("rest", 256).alias("text_sha256"))
    bucketed = _partition(
        texts.select(metadata.alias("facts"), "rest"), first_digit_bytes
    )

    sort_key = struct(-col("n_chars"), "key", "row_no")
    duplicates = bucketed.filter(col("group_size") > 1)
    representatives = duplicates.groupBy("level", "bucket").agg(
        F.min(sort_key).alias("best")
    )

    def select_results(df: DataFrame, keep_id_col: str, is_kept: Column) -> DataFrame:
        return df.select(
            "key",
            col(keep_id_col).alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
        )

    joined = skew_aware_join(duplicates, representatives, ["level", "bucket"])
    return select_results(
        joined, "best.key.doc_id", col("best.row_no") == col("row_no")
    ).unionByName(
        select_results(bucketed.filter(col("group_size") == 1), "key.doc_id", lit(True))
    )


def _partition(df: DataFrame, first_digit_bytes: int) -> DataFrame:
    """Radix-partition ``df`` on ``rest`` until every bucket is a singleton or has no bytes left.

    Returns each row's ``facts`` fields, its ``group_size``, the ``level`` and ``bucket`` that
    identify its duplicate group, and a ``row_no`` that is unique within the group.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit needs at least one byte")
    unresolved = df.withColumn("bucket", lit(0).cast("bigint"))
    resolved = []
    for level in count():
        width = min(first_digit_bytes * DIGIT_GROWTH**level, MAX_DIGIT_BYTES)
        bucketed = _split_buckets(unresolved, width)
        resolved.append(
            bucketed.filter(col("rest").isNull()).select(
                "facts.*", lit(level).alias("level"), "bucket", "group_size", "row_no"
            )
        )
        unresolved = bucketed.filter(col("rest").isNotNull())
        if unresolved.isEmpty():
            return union_all(resolved)


def _split_buckets(df: DataFrame, width: int) -> DataFrame:
    """Split buckets on the next ``width`` bytes, setting ``rest`` to null for resolved rows."""
    digits = df.select(
        "facts",
        "bucket",
        substring("rest", 1, width).alias("digit"),
        substring("rest", lit(width + 1), length("rest") - width).alias("rest"),
    )
    child_buckets = (
        digits.groupBy("bucket", "digit")
        .agg(F.count("*").alias("group_size"))
        .filter(col("group_size") > 1)
        .withColumn("child", monotonically_increasing_id())
    )
    is_unresolved = col("child").isNotNull() & (length("digit") == width)
    return truncate_lineage(
        skew_aware_join(digits, child_buckets, ["bucket", "digit"], "left").select(
            "facts",
            col("child").alias("bucket"),
            coalesce("group_size", lit(1)).alias("group_size"),
            monotonically_increasing_id().alias("row_no"),
            when(is_unresolved, col("rest")).alias("rest"),
        )
    )
