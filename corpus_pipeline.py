"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every stage except the last returns a
subset of the rows of ``docs`` with the same schema.

Null text is treated as empty. Empty texts are never toxic or contaminated, and are deduplicated to
one document with no tokens. Duplicate rows are kept once. Rows with null or duplicate ids are
evaluated on their own text, other columns pass through regardless of name, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.llm.bpe import tokenize
from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.exact_dedup import drop_exact_duplicates
from shelfledger.llm.jaccard import drop_near_duplicates
from shelfledger.llm.queries import read_table, training_labels
from shelfledger.llm.toxicity import drop_toxic, fit_toxicity
from shelfledger.sources.parquet import write_parquet
from shelfledger.workspace import output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated text."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or as a templated variant."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and their decoded text."""
    return tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared output folder."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_folder(spark)
    for name, stage in STAGES:
        docs = write_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}", mode="error"
        )
    return docs
