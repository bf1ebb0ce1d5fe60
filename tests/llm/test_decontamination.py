"""Test benchmark contamination detection. All questions and names are synthetic."""

import pytest

from shelfledger.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_rows_preserved,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour at the market and gives {} {} of it to {}. "
    "How much flour does {} carry home afterwards?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Alice", 12, "kg", 5, "kg", "Bob", "Alice")
NUMERIC_TEXT = "1 2 3 5 8 13 21 34 55 89 144 233 377 610"
BENCHMARK = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, random_text(2, 60)),
    (3, "what colour is a ripe lemon"),
    (4, NUMERIC_TEXT),
    (5, "too short"),
    (6, None),
    (None, random_text(7, 20)),
]

# Each case is (passage, expected benchmark item IDs, whether values were substituted).
CASES = [
    (ORIGINAL, [1], False),
    (ORIGINAL.lower().replace(" ", " \n"), [1], False),
    (ORIGINAL.upper().replace(".", ""), [1], False),
    (random_text(2, 60).title(), [2], False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "pounds", "seven", "pounds", "Raj", "Zoë"
        ),
        [1],
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Zoë", 3, "pounds", 2, "pounds", "Raj", "Omar"),
        [],
        False,
    ),
    (QUESTION_TEMPLATE.format("Zoë", 3, "pounds", 2, "hours", "Raj", "Zoë"), [], False),
    (
        QUESTION_TEMPLATE.format("Zoë", 3, "pounds", 2, "pounds", "Zoë", "Zoë"),
        [],
        False,
    ),
    (QUESTION_TEMPLATE.format("Alice", 12, "kg", 5, "kg", "Bob", "Omar"), [1], False),
    (random_text(2, 13), [2], False),
    (random_text(2, 12), [], False),
    (f"{ORIGINAL} What colour is a ripe lemon?", [1, 3], False),
    ("what colour is a ripe lime, too short", [], False),
    (NUMERIC_TEXT, [4], False),
    (" ".join(map(str, range(40))), [], False),
    (random_text(7, 20), [None], False),
]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_detects_copies_and_consistent_value_substitutions(frame, max_broadcast_bytes):
    rows = [
        (n, f"{random_text(50, 30)} {case[0]} {random_text(51, 30)}")
        for n, case in enumerate(CASES)
    ]
    docs = frame(DOCS_SCHEMA, rows)
    items = frame(ITEMS_SCHEMA, BENCHMARK)
    result = find_contamination(docs, items, max_broadcast_bytes=max_broadcast_bytes)
    actual = sorted(collect_rows(result))
    assert [(row[2], row[4]) for row in actual] == [case[1:] for case in CASES]
    assert [row[1] for row in actual] == [bool(case[1]) for case in CASES]
    assert (actual[0][3], actual[9][3], actual[10][3]) == (1, 13 / 60, 0)


def test_edge_case_rows_are_checked_independently_on_full_text(frame):
    contaminated = [
        (905, ORIGINAL),
        (905, ORIGINAL),
        (None, f"{random_text(1, 60_000)} {ORIGINAL}"),
    ]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, edge_case_rows() + contaminated))
    items = with_clashing_columns(frame(ITEMS_SCHEMA, BENCHMARK))
    expected = [
        (row[0], row in contaminated) for row in edge_case_rows() + contaminated
    ]
    assert_rows(
        find_contamination(docs, items).select("doc_id", "contaminated"), expected
    )
    assert_rows_preserved(drop_contaminated(docs, items), edge_case_rows())


def test_handles_empty_corpus_or_benchmark(frame):
    assert_rows(
        find_contamination(frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, BENCHMARK)), []
    )
    result = find_contamination(
        frame(DOCS_SCHEMA, [(1, ORIGINAL)]), frame(ITEMS_SCHEMA, [])
    )
    assert_rows(result, [(1, False, [], 0.0, False)])
