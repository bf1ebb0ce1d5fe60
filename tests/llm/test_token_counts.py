"""Test histogram-based token statistics against values computed from the raw lengths."""

from tokenizers import Tokenizer

from shelfledger.llm.bpe import DEFAULT_TOKENIZER
from shelfledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_histogram,
    truncation_totals,
)
from tests.compare import assert_rows
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, with_clashing_columns
from tests.llm.test_bpe import tokenizer_file

LENGTHS = [0, 0, 1, 3, 3, 3, 4, 9, 17, 40]


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]


def test_cumulative_sums_truncation_totals_and_quantiles_across_buckets(frame):
    histogram = length_histogram(
        frame("n_tokens int", [(n or None,) for n in LENGTHS]), 4
    )
    assert_rows(histogram, reference_histogram(LENGTHS))
    expected = [
        (
            limit,
            sum(n > limit for n in LENGTHS),
            retained_tokens,
            sum(LENGTHS) - retained_tokens,
        )
        for limit in range(42)
        for retained_tokens in [sum(min(n, limit) for n in LENGTHS)]
    ]
    assert_rows(truncation_totals(histogram, range(42)), expected)
    quantiles = {0: 0, 0.2: 0, 0.21: 1, 0.3: 1, 0.5: 3, 0.7: 4, 0.95: 40, 1: 40}
    assert_rows(length_quantiles(histogram, list(quantiles)), quantiles.items())


def test_token_histogram_counts_every_row_without_truncation(frame):
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    lengths = [len(tokenizer.encode(text or "").ids) for _, text in edge_case_rows()]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, edge_case_rows()))
    assert_rows(token_histogram(docs), reference_histogram(lengths))


def test_handles_empty_input(frame):
    histogram = token_histogram(frame(DOCS_SCHEMA, []))
    assert_rows(histogram, [])
    assert_rows(truncation_totals(histogram, [8]), [(8, 0, 0, 0)])
    assert_rows(length_quantiles(histogram, [0.5]), [(0.5, None)])
