"""Detect personally identifiable information (PII) with a weakly supervised span classifier.

A single scan extracts candidate spans, and a regex, a gazetteer and two context labelers vote on
each (see `pii_labelers`). Vote patterns are counted over the whole corpus. Expectation-maximisation
estimates each labeler's reliability from these counts, and a span classifier is trained on the
result (see `weak_supervision`) and applied to the spans as a column expression.
Only spans are shuffled, by document, and no Python runs on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    get,
    lead,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfledger.functions.literals import array_literal
from shelfledger.llm.documents import document_key, keyed_texts
from shelfledger.llm.pii_labelers import CONTEXT_CHARS, RECOGNIZERS, PII_KINDS
from shelfledger.llm.weak_supervision import Classifier, train_classifier
from shelfledger.workspace import truncate_lineage

LABELERS = ("regex", "gazetteer", "left_context", "right_context")

# The word before a span is a feature, hashed into this many buckets per recognizer. At most
# len(RECOGNIZERS) * WORD_BUCKETS * 3 ** len(LABELERS) = 207,360 patterns reach the driver.
WORD_BUCKETS = 256


def find_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full text of each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` as zero-based code point offsets,
    and the classifier's ``score``. Spans flagged ``base`` are well-formed e-mail addresses, IP
    addresses, card numbers and international phone numbers, and are always reported. Other spans
    are reported if they score at least ``threshold`` and do not overlap a base span. Spans are
    sorted by kind, in `PII_KINDS` order, then by start offset.

    Null or empty text has no spans. Rows with null or duplicate ids are scored on their own text.
    Duplicate rows get the same result and count once in training. Other columns are ignored, and
    empty input produces an empty result.
    """
    candidates = truncate_lineage(find_candidate_spans(docs))
    scored = candidates.withColumn("score", _score(fit_span_classifier(candidates)))

    is_base = col("base")
    start = col("start")
    end = col("end")
    doc_window = Window.partitionBy("key").orderBy(start, is_base.desc(), "finder")
    max_base_end = F.max(when(is_base, end)).over(doc_window)
    next_base_start = F.min(when(is_base, start)).over(
        Window.partitionBy("key").orderBy(start.desc())
    )
    no_base_overlap = (coalesce(max_base_end, start) <= start) & (
        coalesce(next_base_start, end) >= end
    )

    kind = get(array_literal(PII_KINDS, "string"), "kind_no").alias("kind")
    span = struct("kind_no", struct(kind, start, end, "score", is_base).alias("span"))
    spans_by_doc = (
        scored.filter(is_base | (col("score") >= threshold))
        .withColumn("is_clear", no_base_overlap)
        .filter(is_base | col("is_clear"))
        .groupBy("key")
        .agg(sort_array(collect_list(span))["span"].alias("spans"))
    )
    return (
        docs.select(document_key())
        .join(truncate_lineage(spans_by_doc), "key", "left")
        .select("key.doc_id", coalesce("spans", array()).alias("spans"))
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return every recognizer match with its offsets, ``votes`` and ``features``."""
    text = col("text")
    value = col("value")
    left_context = col("before")

    def extract_segments(pattern: str) -> Column:
        """Pair each match with the preceding text; the trailing text is paired with null."""
        values = regexp_extract_all(text, lit(pattern), 0)
        return arrays_zip(split(text, pattern).alias("gap"), values.alias("value"))

    by_recognizer = array(
        *(when(text.rlike(r.needs), extract_segments(r.pattern)) for r in RECOGNIZERS)
    )
    segments = (
        keyed_texts(docs)
        .select("key", posexplode_outer(by_recognizer).alias("finder", "pieces"))
        .filter(size("pieces") > 1)
        .select("key", "finder", posexplode("pieces").alias("piece_no", "piece"))
        .select(
            "key",
            "finder",
            "piece_no",
            "piece.value",
            length("piece.gap").alias("gap_length"),
            left("piece.gap", lit(CONTEXT_CHARS)).alias("after_previous"),
            right("piece.gap", lit(CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
    )
    segment_window = Window.partitionBy("key", "finder").orderBy("piece_no")
    segments_with_offsets = segments.withColumns(
        {
            "end": F.sum(col("gap_length") + length(value)).over(segment_window),
            "after": lead("after_previous").over(segment_window),
        }
    )

    recognizer_id = col("finder")
    votes = coalesce(
        *(
            when(recognizer_id == i, array(*r.votes(value, left_context, col("after"))))
            for i, r in enumerate(RECOGNIZERS)
        )
    )
    last_word = regexp_extract(lower(left_context), r"(\p{L}+)\P{L}*$", 1)
    word_bucket = pmod(F.hash(last_word), lit(WORD_BUCKETS))
    kind_indices = array_literal((PII_KINDS.index(r.kind) for r in RECOGNIZERS), "int")
    base_flags = array_literal((r.base for r in RECOGNIZERS), "boolean")
    return (
        segments_with_offsets.filter(value.isNotNull())
        .withColumn("votes", votes)
        .select(
            "key",
            recognizer_id,
            get(kind_indices, recognizer_id).alias("kind_no"),
            (col("end") - length(value)).alias("start"),
            "end",
            (get(base_flags, recognizer_id) & (get("votes", 0) == 1)).alias("base"),
            "votes",
            array(
                recognizer_id, (word_bucket + 1) * len(RECOGNIZERS) + recognizer_id
            ).alias("features"),
        )
    )


def fit_span_classifier(candidates: DataFrame) -> Classifier:
    """Train on all `find_candidate_spans` rows. The result includes each labeler's reliability."""
    pattern_counts = candidates.groupBy("votes", "features").count().collect()
    rows = sorted(
        (*votes, *features, count) for votes, features, count in pattern_counts
    )
    matrix = np.array(rows, np.int64).reshape(-1, len(LABELERS) + 3)
    n_features = (WORD_BUCKETS + 1) * len(RECOGNIZERS)
    return train_classifier(matrix[:, :-3], matrix[:, -3:-1], matrix[:, -1], n_features)


def _score(classifier: Classifier) -> Column:
    vote_weights = array_literal(classifier.vote_weights.tolist(), "double")
    feature_weights = array_literal(classifier.feature_weights.tolist(), "double")
    terms = concat(
        zip_with("votes", vote_weights, lambda vote, weight: vote * weight),
        transform("features", lambda feature: get(feature_weights, feature)),
    )
    margin = aggregate(terms, lit(classifier.bias), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))
