"""Test PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np

from shelfledger.llm.pii import find_pii
from shelfledger.llm.weak_supervision import (
    estimate_reliabilities,
    logistic,
    train_classifier,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def places(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_base_spans_match_reference_regexes(frame):
    rng = random.Random(0)
    parts = [
        *"a_@.-+ ()1😀\n",
        *[
            "x@y.z",
            "1.2.3.4",
            "256",
            "0255",
            "4111 1111-1111 1111",
            "+44 20 7946",
            "0958",
            "79927",
        ],
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "00001.2.3.0255"]
    spans_by_doc = dict(collect_rows(find_pii(frame(DOCS_SCHEMA, enumerate(texts)))))
    for doc_id, text in enumerate(texts):
        assert places(
            [span for span in spans_by_doc[doc_id] if span["base"]]
        ) == reference_spans(text), text


def test_labelers_add_spans_without_false_positives(frame):
    cases = {
        "Dear Maria Lopez, call me on (415) 555-0132.": [
            "(415) 555-0132",
            "Maria Lopez",
        ],
        "Dr. Quill Farrow said so; born 1980-02-29, SSN 123-45-6789": [
            "123-45-6789",
            "1980-02-29",
            "Quill Farrow",
        ],
        "She lives at 12 Mulberry Lane and is kim [at] example [dot] org": [
            "kim [at] example [dot] org",
            "12 Mulberry Lane",
        ],
        "phone +1 (415) 555-0132": ["+1 (415) 555-0132"],
        "Under the Apache License, released 2004-01-15, part 000-12-3456 of 3 Red Boxes": [],
        "order 123-045-6789 went to John Carroll University": [],
    }
    spans_by_doc = dict(collect_rows(find_pii(frame(DOCS_SCHEMA, enumerate(cases)))))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            text[start:end] for _, start, end in places(spans_by_doc[doc_id])
        ] == expected


def test_classifier_learns_context_not_covered_by_labelers(frame):
    rows = [(n, f"{random_text(n, 3)} witness Maria Lopez said no") for n in range(60)]
    rows += [(100 + n, f"{random_text(n, 3)} near Upper Norwood") for n in range(200)]
    rows += [(-1, "the witness Quill Farrow left"), (-2, "it is near Quill Farrow")]
    spans_by_doc = dict(collect_rows(find_pii(frame(DOCS_SCHEMA, rows))))
    assert (places(spans_by_doc[-1]), spans_by_doc[-2]) == ([("name", 12, 24)], [])


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    is_correct = rng.random((20_000, 4)) < accuracies
    has_vote = rng.random((20_000, 4)) < 0.7
    votes, counts = np.unique(
        np.where(is_correct, labels, -labels) * has_vote, axis=0, return_counts=True
    )
    assert np.allclose(estimate_reliabilities(votes, counts), accuracies, atol=0.02)

    model = train_classifier(
        votes, np.zeros((len(votes), 1), int), counts, n_features=1
    )
    best_vs_two_logit = (
        model.vote_weights @ [1, 0, -1, -1] + model.bias + model.feature_weights[0]
    )
    assert logistic(best_vs_two_logit) > 0.5


def test_handles_edge_cases_and_catastrophic_backtracking_inputs(frame):
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "Aa " * 50_000,
        "+1" + "-" * 100_000,
    ]
    rows = [(n, f"{run}; x@y.z") for n, run in enumerate(runs)] + [(None, "x@y.z")] * 2
    result = find_pii(
        with_clashing_columns(frame(DOCS_SCHEMA, rows + edge_case_rows()))
    )
    expected = [(n, [len(text)]) for n, text in rows] + [
        (n, []) for n, _ in edge_case_rows()
    ]
    assert_rows(result.select("doc_id", "spans.end"), expected)


def test_empty_input_returns_no_rows(frame):
    assert_rows(find_pii(frame(DOCS_SCHEMA, [])), [])
