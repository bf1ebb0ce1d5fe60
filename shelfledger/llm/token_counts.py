"""Compute exact token statistics from a histogram of document token lengths.

The corpus is tokenized once and pre-aggregated to a count per length before the shuffle. Cumulative
sums in descending length order then give the total, every quantile, and the tokens retained at any
context limit. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from shelfledger.llm.bpe import BpeCodec
from shelfledger.llm.documents import document_text
from shelfledger.workspace import truncate_lineage

# Cumulative sums are computed within bands of this many lengths, then across bands. A text has
# fewer than 2**31 tokens, so neither window can exceed 65,536 rows.
BAND_WIDTH = 1 << 16


def token_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize the full texts of ``docs`` with BPE and return their `length_histogram`.

    Every row is counted, including duplicates. Null or empty text has length 0. Only the ``text``
    column is read.
    """
    n_tokens = BpeCodec(docs.sparkSession, tokenizer_file).count(document_text())
    return length_histogram(docs.select(n_tokens.alias("n_tokens")))


def length_histogram(lengths: DataFrame, band_width: int = BAND_WIDTH) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, treating null as 0.

    - ``n_docs``: the number of documents of exactly that length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts at that length or longer.
    - ``truncated_tokens``: the tokens retained if all documents are truncated to that length. Down
      to the next shorter length, lowering the limit by one drops ``docs_at_least`` more tokens.
    - ``quantile``: the fraction of documents of that length or shorter.
    - ``total_docs``, ``total_tokens``: totals for the whole corpus.

    Empty input produces no rows.
    """
    length = col("n_tokens")
    counts = truncate_lineage(
        lengths.groupBy(coalesce(length.cast("bigint"), lit(0)).alias("n_tokens"))
        .agg(count("*").alias("n_docs"))
        .withColumns(
            {"tokens": length * col("n_docs"), "band": floor(length / band_width)}
        )
    )
    cumulative_window = Window.orderBy(desc("band"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = counts.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum")
    )
    bands = bands.select(
        "band",
        (F.sum("docs").over(cumulative_window) - col("docs")).alias("docs_above"),
        (F.sum("sum").over(cumulative_window) - col("sum")).alias("tokens_above"),
        F.sum("docs").over(total_window).alias("total_docs"),
        F.sum("sum").over(total_window).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(length.desc())
    cumulative_counts = counts.join(bands, "band").withColumns(
        {
            "docs_at_least": col("docs_above") + F.sum("n_docs").over(band_window),
            "tokens_at_least": col("tokens_above") + F.sum("tokens").over(band_window),
        }
    )
    return cumulative_counts.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (col("total_tokens") - _tokens_beyond(length)).alias("truncated_tokens"),
        (_docs_at_most() / col("total_docs")).alias("quantile"),
        "total_docs",
        "total_tokens",
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` per ``context_limit``."""

    def compute_totals(limit: int) -> Column:
        def value_at_next_length(value: Column) -> Column:
            length_over_limit = when(col("n_tokens") > limit, col("n_tokens"))
            return coalesce(min_by(value, length_over_limit), lit(0))

        lost_tokens = value_at_next_length(_tokens_beyond(lit(limit)))
        return struct(
            lit(limit).cast("bigint").alias("context_limit"),
            value_at_next_length(col("docs_at_least")).alias("truncated_docs"),
            (coalesce(F.max("total_tokens"), lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(array(*map(compute_totals, limits)).alias("rows")).select(
        inline("rows")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each ``share`` of documents, or null if none does."""

    def compute_quantile(probability: float) -> Column:
        meets_threshold = _docs_at_most() >= col("total_docs") * lit(
            Decimal(str(probability))
        )
        min_length = F.min(when(meets_threshold, col("n_tokens")))
        return struct(
            lit(float(probability)).alias("share"), min_length.alias("n_tokens")
        )

    return histogram.agg(
        array(*map(compute_quantile, probabilities)).alias("rows")
    ).select(inline("rows"))


def _tokens_beyond(limit: Column) -> Column:
    """Count the tokens dropped at a limit between the row's length and the next shorter length."""
    return col("tokens_at_least") - limit * col("docs_at_least")


def _docs_at_most() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")
