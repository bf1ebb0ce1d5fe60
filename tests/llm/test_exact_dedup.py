"""Test radix-based exact deduplication against a reference that groups by full text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shelfledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_rows_preserved,
    id_sort_key,
    edge_case_rows,
    with_clashing_columns,
)


def group_duplicates(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Group rows by text, ignoring whitespace. The first row in each group is the one to keep."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))):
        groups[re.sub(r"[ \t-\r]", "", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("first_digit_bytes", [1, 256])
def test_duplicates_match_reference_grouping(frame, first_digit_bytes):
    rng = random.Random(0)
    short_texts = [
        "".join(rng.choices("aé \n", k=rng.randrange(6))) for _ in range(200)
    ]
    boundary_texts = [
        "x" * n + tail for n in (16, 17, 255, 256) for tail in ("", "", " ", "y")
    ]
    rows = [*enumerate(short_texts + boundary_texts), *edge_case_rows()]
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_duplicates(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, rows))
    assert_rows(
        find_exact_duplicates(docs, first_digit_bytes=first_digit_bytes), expected
    )


def test_keeps_longest_variant_and_can_be_whitespace_sensitive(frame):
    docs = frame(DOCS_SCHEMA, [(1, "a b"), (3, "a  b"), (2, "a\t\nb"), (4, "a b")])
    assert_rows(
        find_exact_duplicates(docs).select("doc_id", "keep_id"),
        [(1, 2), (2, 2), (3, 2), (4, 4)],
    )
    assert find_exact_duplicates(docs, ignored=None).filter("kept").count() == 4


def test_drop_exact_duplicates_keeps_one_full_row_per_group(frame):
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(frame(DOCS_SCHEMA, edge_case_rows()))
    )
    assert_rows_preserved(
        deduplicated,
        [group[0] for group in group_duplicates(edge_case_rows()).values()],
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows(find_exact_duplicates(frame(DOCS_SCHEMA, [])), [])
