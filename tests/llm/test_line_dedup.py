"""Test the suffix array and line deduplication against brute-force reference implementations."""

import random
from itertools import groupby
from os.path import commonprefix

import pytest

from shelfledger.llm.line_dedup import drop_repeated_lines, find_repeated_runs
from shelfledger.llm.suffix_array import SuffixArray
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    id_sort_key,
    edge_case_rows,
    with_clashing_columns,
)


def reference_line_dedup(rows: list[tuple], min_chars: int) -> list[tuple]:
    seen_suffixes, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_sort_key(row[0])):
        lines, deleted = text.split("\n") if text else [], set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], s]) for s in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(map(len, run)) >= min_chars:
                deleted.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        cleaned_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
        results[doc_id, text] = (doc_id, len(lines), len(deleted), cleaned_text)
    return [results[row] for row in rows]


@pytest.mark.parametrize("doublings", [1, 3])
def test_suffix_array_ranks_suffixes_and_finds_longest_previous_matches(
    frame, doublings
):
    text = "mississippi ississippa aaaaaaaaaaaa banana missis z"
    suffixes = {
        pos: text[pos:].split()[0] for pos in range(len(text)) if text[pos] != " "
    }
    symbols = [(text[:pos].count(" "), pos, text[pos]) for pos in suffixes]
    suffix_array = SuffixArray(
        frame("sequence int, position bigint, symbol string", symbols), doublings
    )

    ranks = dict(collect_rows(suffix_array.ranks()))
    rank_groups = groupby(sorted(ranks, key=ranks.get), ranks.get)
    ranked_suffixes = [
        {suffixes[pos] for pos in positions} for _, positions in rank_groups
    ]
    assert ranked_suffixes == [{suffix} for suffix in sorted(set(suffixes.values()))]

    expected = []
    for pos, suffix in suffixes.items():
        lcp_lengths = {
            prev: len(commonprefix([suffix, suffixes[prev]]))
            for prev in suffixes
            if prev < pos
        }
        if any(lcp_lengths.values()):
            expected.append(
                (pos, max(lcp_lengths, key=lcp_lengths.get), max(lcp_lengths.values()))
            )
    assert_rows(suffix_array.earlier_repeats(), expected)


def test_drops_only_repeated_runs_of_at_least_min_chars(frame):
    rng = random.Random(0)
    line_pool = ["", "}", "ok", "four", "a long line"]
    rows = [
        (
            n,
            "\n".join(
                rng.choice([*line_pool, *line_pool, f"only {n} {k}"])
                for k in range(n % 14)
            ),
        )
        for n in rng.sample(range(60), 60)
    ]
    assert_rows(
        drop_repeated_lines(frame(DOCS_SCHEMA, rows), min_chars=13),
        reference_line_dedup(rows, 13),
    )


def test_repeated_runs_are_maximal_and_reference_their_source(frame):
    texts = ["a\nb\nc\nd", "x\nb\nc\ny", "a\nb\nc\nd", "r\nr\nr\nr", "z\nd"]
    runs = find_repeated_runs(frame(DOCS_SCHEMA, enumerate(texts)), min_chars=2)
    assert_rows(runs, [(1, 1, 2, 0, 1), (2, 0, 4, 0, 0), (3, 1, 3, 3, 0)])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(frame, rows):
    docs = with_clashing_columns(frame(DOCS_SCHEMA, rows))
    assert_rows(drop_repeated_lines(docs), reference_line_dedup(rows, 50))


def test_drops_very_long_repeated_run_in_full(frame):
    text = "\n".join(map(str, range(50_000)))
    cleaned = drop_repeated_lines(frame(DOCS_SCHEMA, [(1, text), (2, f"{text}\nnew")]))
    assert_rows(cleaned, [(1, 50_000, 0, text), (2, 50_001, 50_000, "new")])
