"""Remove runs of lines that duplicate earlier ones, within or across documents.

Each line is hashed to a 128-bit id. A unique line cannot be part of a repeat, so each document is
reduced to *spans* of consecutive repeated lines. A span identical to an earlier one is a full
duplicate, so any number of copies costs no more than a count. The distinct spans are concatenated,
and their suffix array (see `suffix_array`) finds the remaining partial repeats.

Documents are ordered by id, nulls last; different texts with the same id are ordered by hash.
The full texts are shuffled only once, to apply the deletions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfledger.llm.documents import document_key, keyed_texts, skew_aware_join
from shelfledger.llm.suffix_array import SuffixArray
from shelfledger.operators.ranking import with_global_rank
from shelfledger.workspace import truncate_lineage

# Short lines such as "Yes." or "}" repeat by chance, so only remove runs of at least this length.
MIN_RUN_CHARS = 50


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_deleted`` and the deduplicated ``text`` for each row.

    A line is deleted if and only if it is in a run reported by `find_repeated_runs`. The first
    occurrence of a line is always kept. Null text stays null; null and empty texts have zero lines.
    Rows with the same id and text count as one document and get the same result. Other columns are
    ignored, and empty input produces an empty result.
    """
    end = col("first_line") + col("n_lines")
    doc_window = Window.partitionBy("key").orderBy("first_line")
    non_overlapping_start = greatest("first_line", lag(end).over(doc_window))
    deletions = (
        _find_repeated_runs(docs, min_chars)
        .select("key", sequence(non_overlapping_start, end - 1).alias("deleted"))
        .groupBy("key")
        .agg(flatten(collect_list("deleted")).alias("deleted"))
    )
    lines = col("lines")
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "deleted")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
    )
    keyed_docs = docs.select(document_key(), col("text").cast("string"))
    return (
        skew_aware_join(keyed_docs, deletions, ["key"], "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "key.doc_id",
            when(col("text") != "", size(lines)).otherwise(0).alias("n_lines"),
            size(coalesce("deleted", array())).alias("n_deleted"),
            when(col("deleted").isNull(), col("text"))
            .otherwise(deduped_text)
            .alias("text"),
        )
    )


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Find the maximal runs of lines that also occur at an earlier position.

    Returns ``doc_id``, the zero-based ``first_line``, ``n_lines``, and one earlier occurrence as
    ``source_id`` and ``source_line``. Lines are split on line feeds and compared exactly. A run must
    have at least ``min_chars`` characters, excluding line feeds, and may overlap its source.
    """
    return _find_repeated_runs(docs, min_chars).select(
        "key.doc_id",
        "first_line",
        "n_lines",
        col("source.key.doc_id").alias("source_id"),
        col("source.first_line").alias("source_line"),
    )


def _find_repeated_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    spans = truncate_lineage(_find_candidate_spans(docs, min_chars))
    distinct_spans = truncate_lineage(
        spans.groupBy("lines").agg(F.min("place").alias("source"))
    )
    duplicates = spans.join(distinct_spans, "lines").filter(
        col("place") != col("source")
    )
    full_repeats = duplicates.select(
        "place.*", size("lines").alias("n_lines"), "source"
    )
    return full_repeats.unionByName(_find_partial_repeats(distinct_spans, min_chars))


def _find_candidate_spans(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``place`` and ``lines`` for each span of repeated lines that meets ``min_chars``."""
    line = col("line")
    hash_parts = xxhash64(line), xxhash64(lit(1), line)
    line_id = struct(*hash_parts, F.length(line).alias("n_chars"))
    lines = truncate_lineage(
        keyed_texts(docs)
        .select("key", posexplode_outer(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", line_id)
    )
    sorted_lines = sort_array(collect_set(struct("line_no", line)))
    return (
        _filter_repeated_lines(lines)
        .groupBy("key")
        .agg(sorted_lines.alias("repeated"))
        .select("key", posexplode("repeated").alias("rank", "entry"))
        .select("key", "entry.*", (col("entry.line_no") - col("rank")).alias("stretch"))
        .groupBy("key", "stretch")
        .agg(
            struct("key", F.min("line_no").alias("first_line")).alias("place"),
            sorted_lines["line"].alias("lines"),
            F.sum("line.n_chars").alias("n_chars"),
        )
        .filter(col("n_chars") >= max(min_chars, 1))
        .select("place", "lines")
    )


def _find_partial_repeats(distinct_spans: DataFrame, min_chars: int) -> DataFrame:
    """Find the maximal runs within the distinct spans that repeat earlier lines."""
    # Leave one empty position after each span as a separator.
    padded_spans = distinct_spans.withColumn("width", size("lines") + 1)
    ranked_spans = with_global_rank(padded_spans, [col("source")], amount="width")
    first_line = (col("source.first_line") + col("offset")).alias("first_line")
    lines = ranked_spans.select(
        "*", posexplode("lines").alias("offset", "line")
    ).select(
        col("rank").alias("sequence"),
        (col("amount_before") + col("offset")).alias("position"),
        struct("source.key", first_line).alias("place"),
        "line",
    )
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    lines = truncate_lineage(
        _filter_repeated_lines(lines).withColumn(
            "chars_so_far", F.sum("line.n_chars").over(sequence_window)
        )
    )
    repeats = SuffixArray(lines.withColumnRenamed("line", "symbol")).earlier_repeats()

    length = col("length")
    last_lines = lines.select("position", "chars_so_far").toDF("last", "chars_at_end")
    sources = lines.select("position", "place").toDF("source", "source_place")
    n_chars = col("chars_at_end") - col("chars_so_far") + col("line.n_chars")
    return (
        repeats.join(lines, "position")
        .withColumn("last", col("position") + length - 1)
        .withColumn(
            "is_tail", lag("last").over(sequence_window).eqNullSafe(col("last"))
        )
        .filter(~col("is_tail"))
        .join(last_lines, "last")
        .filter(n_chars >= max(min_chars, 1))
        .join(sources, "source")
        .select("place.*", length.alias("n_lines"), col("source_place").alias("source"))
    )


def _filter_repeated_lines(lines: DataFrame) -> DataFrame:
    repeated_lines = (
        lines.groupBy("line").count().filter(col("count") > 1).drop("count")
    )
    return skew_aware_join(lines, repeated_lines, ["line"], "left_semi")
