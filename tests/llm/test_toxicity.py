"""Test deobfuscation and toxicity scoring. All insults and obfuscated spellings are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from shelfledger.llm.deobfuscation import Deobfuscator, deobfuscate_text
from shelfledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_rows_preserved,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]
BENIGN_WORDS = "you are a good and very kind person i see it is so".split()

OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "f00l": "fool",
    "1oser!": "loser!",
    "st*pid": "stupid",
    "stuuuuupid": "stupid",
    "fooooool": "fool",
    "iiddiioott": "idiot",
    "worthle$$$$": "worthless",
    "you i.d.i.o.t, you": "you idiot, you",
    "are a s t u p 1 d person": "are a stupid person",
    "See 1990 and 3.14, it is so": "see 1990 and 3.14, it is so",
}


def make_text_with_insults(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = [
        *random_text(seed, rng.randint(5, 40)).split(),
        *rng.choices(BENIGN_WORDS, k=20),
        *insults,
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def training(frame):
    docs = [
        (n, make_text_with_insults(n, random.Random(n).sample(INSULTS, 2 * (n < 80))))
        for n in range(400)
    ]
    labels = [(n, int(n < 80)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (100, None),
        (0, 0),
        (0, 1),
        (5_000, 1),
        (900, 0),
        (905, 0),
    ]
    return frame(DOCS_SCHEMA, docs + edge_case_rows()), frame(
        LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*map(with_clashing_columns, training))


def test_restores_obfuscated_words_and_preserves_plain_text(frame, model):
    texts = frame("text string", [(text,) for text in [*OBFUSCATIONS, None]])
    deobfuscated = texts.select(
        "text", deobfuscate_text(col("text"), model.character_model)
    )
    assert dict(collect_rows(deobfuscated)) == OBFUSCATIONS | {None: ""}


def test_decodes_long_input_without_truncation(model):
    assert (
        Deobfuscator(model.character_model).decode("1d10t," * 5_000) == "idiot," * 5_000
    )


def test_classifies_unseen_texts_despite_obfuscation(frame, model):
    insult_pairs = [
        ["idiot", "fool"],
        ["1d10t", "l0$3r"],
        ["s t u p i d", "fooool"],
    ] * 10
    rows = [
        (n, make_text_with_insults(1_000 + n, insults))
        for n, insults in enumerate(insult_pairs + [[]] * 30)
    ]
    scores = score_toxicity(frame(DOCS_SCHEMA, rows), model).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_rows(
        scores.drop("score"), [(n, int(n < len(insult_pairs))) for n, _ in rows]
    )


def test_edge_case_rows_are_scored_independently(frame, model):
    toxic_rows = [(None, "idiot loser"), (905, "stupid fool"), (905, "stupid fool")]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, edge_case_rows() + toxic_rows))
    expected = [
        (row[0], int(row in toxic_rows)) for row in edge_case_rows() + toxic_rows
    ]
    assert_rows(score_toxicity(docs, model).drop("score"), expected)
    assert_rows_preserved(drop_toxic(docs, model), edge_case_rows())


def test_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    model_a, model_b = (
        fit_toxicity(docs.repartition(n), labels.repartition(n), 40) for n in (1, 5)
    )
    assert model_a.stems == model_b.stems and list(model_a.coefficients) == list(
        model_b.coefficients
    )


def test_model_trained_on_empty_data_predicts_non_toxic(frame):
    model = fit_toxicity(frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, []))
    assert_rows(
        score_toxicity(frame(DOCS_SCHEMA, [(1, "1d10t")]), model).drop("score"),
        [(1, 0)],
    )
    assert_rows(score_toxicity(frame(DOCS_SCHEMA, []), model), [])
