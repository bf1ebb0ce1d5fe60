"""Queries that run each operator with default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfledger.llm.bpe import tokenize
from shelfledger.llm.chat import format_chats
from shelfledger.llm.decontamination import find_contamination
from shelfledger.llm.exact_dedup import find_exact_duplicates
from shelfledger.llm.jaccard import JaccardJoin
from shelfledger.llm.line_dedup import drop_repeated_lines
from shelfledger.llm.pii import find_pii
from shelfledger.llm.pii_labelers import BASE_PII_KINDS
from shelfledger.llm.token_counts import token_histogram
from shelfledger.llm.toxicity import fit_toxicity, score_toxicity
from shelfledger.sources.folders import literally

# One in this many documents is held out from training to evaluate the scorer.
HOLDOUT_MODULUS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``pages`` as stored."""
    return spark.read.parquet(literally(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set. False for null ids, which have no label."""
    return (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or as template variants."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and the tokens retained at each context limit."""
    return token_histogram(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return tokenize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, excluding those that are earlier snapshots of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones from each document."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
