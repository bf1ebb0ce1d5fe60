"""Score texts for toxicity after deobfuscating them.

Texts are deobfuscated with a character model fitted on the whole corpus (see `deobfuscation`). The
scorer learns from labelled examples which word stems are far more common in toxic texts, in any
language, and logistic regression maps the density of those stems in a text to a probability. There
is no built-in word list. Scoring reads only the text and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    lit,
    log,
    pmod,
    size,
    split,
    substring,
    xxhash64,
)

from shelfledger.llm.arrays import (
    EncodedWords,
    to_list_array,
    lengths_to_parent_indices,
    split_words,
    iter_text_blocks,
)
from shelfledger.llm.deobfuscation import Deobfuscator, fit_character_model
from shelfledger.llm.documents import document_id, document_text
from shelfledger.llm.weak_supervision import logistic
from shelfledger.operators.dedup import union_all
from shelfledger.workspace import truncate_lineage

THRESHOLD = 0.5
MAX_EXAMPLES_PER_CLASS = 5_000
MAX_STEMS = 50_000

# Stems are prefixes of a word with a trailing space, so short words also get a whole-word stem.
STEM_LENGTHS = range(4, 11)
# A stem gets a positive weight once its toxic-to-clean frequency ratio exceeds this value.
MIN_LIFT = 4.0
# Calibration is out-of-fold: each example is scored with stem weights fitted without its fold.
NUM_FOLDS = 5
# Added to the word count when computing stem density, to smooth the estimate for short texts.
SMOOTHING_WORDS = 100
L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted scoring parameters. Model size is bounded by the alphabet and by `MAX_STEMS`."""

    character_model: np.ndarray
    stems: pa.Array
    stem_weights: np.ndarray
    coefficients: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Nulls count as empty and score low."""

        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in _iter_deobfuscated_words(batches, self.character_model):
                log_density = _log_stem_density(words, self.stems, self.stem_weights)
                yield pa.array(logistic(np.polyval(self.coefficients, log_density)))

        return arrow_udf(predict_toxicity, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the scorer on the labelled subset.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples_per_class`` ids are
    sampled deterministically from each class. Labels that are null or match no document are
    ignored. An id or text with conflicting labels is treated as toxic, and texts are deduplicated.
    Unless both classes have examples, the model has no stems and classifies nothing as toxic.
    """
    character_model = fit_character_model(docs)
    examples = truncate_lineage(
        _sample_examples(docs, labels, max_examples_per_class, character_model)
    )
    stems, weights = _fit_stem_weights(examples)
    coefficients = _calibrate(examples, stems, weights[:NUM_FOLDS])
    return ToxicityModel(character_model, stems, weights[NUM_FOLDS], coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above `THRESHOLD`) for every row.

    Duplicate rows and null ids pass through, other columns are ignored, and empty input produces
    an empty result.
    """
    scores = docs.select(document_id(), model.score(document_text()).alias("score"))
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below `THRESHOLD`, with all columns unchanged."""
    return docs.filter(model.score(document_text()) < THRESHOLD)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int, character_model: np.ndarray
) -> DataFrame:
    """Return the ``toxic`` flag, ``fold`` and deobfuscated ``words`` of one text per sampled id."""

    def deobfuscate_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in _iter_deobfuscated_words(batches, character_model):
            yield pc.binary_join(
                to_list_array(words.offsets, words.distinct.take(words.codes)), " "
            )

    texts = docs.select(document_id(), document_text())
    labelled = truncate_lineage(
        labels.groupBy(document_id())
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = union_all(
        labelled.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for is_toxic in (False, True)
    )
    return (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(
            "toxic",
            pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"),
            arrow_udf(deobfuscate_words, "string")("text").alias("words"),
        )
    )


def _fit_stem_weights(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return predictive stems and their weights: a row per held-out fold, then one for all data."""
    words = array_distinct(split("words", " "))
    class_totals = dict(examples.groupBy("toxic").agg(F.sum(size(words))).collect())
    if len(class_totals) < 2:
        return pa.array([], pa.string()), np.zeros((NUM_FOLDS + 1, 0))

    def stem_weight(held_out_fold: int) -> Column:
        train_count = col("count") * (col("fold") != held_out_fold).cast("int")
        toxic_count = F.sum(train_count * col("toxic").cast("int"))
        expected = (F.sum(train_count) - toxic_count + 1) * (
            class_totals[True] / class_totals[False]
        )
        return greatest(
            log((toxic_count + 1) / (expected + 1)) - math.log(MIN_LIFT), lit(0.0)
        )

    padded_word = concat("word", lit(" "))
    stems = array_distinct(array(*(substring(padded_word, 1, n) for n in STEM_LENGTHS)))
    top_stems = (
        examples.select("toxic", "fold", explode(words).alias("word"))
        .groupBy("word", "toxic", "fold")
        .count()
        .withColumn("stem", explode(stems))
        .groupBy("stem", "toxic", "fold")
        .agg(F.sum("count").alias("count"))
        .groupBy("stem")
        .agg(array(*map(stem_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "stem")
        .limit(MAX_STEMS)
        .toArrow()
    )
    weights = (
        pc.list_flatten(top_stems["weights"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    )
    return top_stems["stem"].combine_chunks(), weights.T


def _calibrate(
    examples: DataFrame, stems: pa.Array, fold_weights: np.ndarray
) -> np.ndarray:
    """Fit the logistic slope and intercept by Newton's method, using one density per example."""

    def out_of_fold_density(texts: pa.Array, folds: pa.Array) -> pa.Array:
        by_fold = [
            [_log_stem_density(words, stems, weights) for weights in fold_weights]
            for words in map(split_words, iter_text_blocks([texts]))
        ]
        return pa.array(
            np.concatenate(by_fold, axis=1)[folds.to_numpy(), np.arange(len(texts))]
        )

    # Initialise at, and regularise towards, a model that classifies every text as clean.
    prior = coefficients = np.array([0.0, -4.0])
    if not len(stems):
        return prior
    density_col = arrow_udf(out_of_fold_density, "double")("words", "fold")
    log_density, labels = np.array(
        sorted(examples.select(density_col, "toxic").collect())
    ).T
    features = np.vander(log_density, 2)
    for _ in range(100):
        probs = logistic(features @ coefficients)
        gradient = features.T @ (probs - labels) + L2_PENALTY * (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + L2_PENALTY * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return coefficients


def _iter_deobfuscated_words(
    batches: Iterator[pa.Array], character_model: np.ndarray
) -> Iterator[EncodedWords]:
    deobfuscator = Deobfuscator(character_model)
    for texts in iter_text_blocks(batches):
        yield split_words(
            pc.replace_substring_regex(deobfuscator.restore(texts), r"[^\pL\pM ]+", " ")
        )


def _log_stem_density(
    words: EncodedWords, stems: pa.Array, stem_weights: np.ndarray
) -> np.ndarray:
    """Return log1p of each text's smoothed stem density, using the maximum stem weight per word."""
    padded_words = pc.binary_join_element_wise(
        words.distinct.cast(pa.string()), "", " "
    )
    weights = np.append(stem_weights, 0.0)
    max_weights = np.zeros(len(padded_words))
    for length in STEM_LENGTHS:
        stem_indices = pc.index_in(
            pc.utf8_slice_codeunits(padded_words, 0, length), stems
        )
        max_weights = np.maximum(
            max_weights, weights[stem_indices.fill_null(len(stems)).to_numpy()]
        )
    n_words = np.diff(words.offsets)
    total = np.bincount(
        lengths_to_parent_indices(n_words), max_weights[words.codes], len(n_words)
    )
    return np.log1p(total * SMOOTHING_WORDS / (n_words + SMOOTHING_WORDS))
