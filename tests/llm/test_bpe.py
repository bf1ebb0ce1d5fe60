"""Test the trie encoder against a naive BPE implementation and the tokenizers library."""

import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from shelfledger.llm.bpe import DEFAULT_TOKENIZER, BpeCodec, tokenize
from shelfledger.llm.bpe_trie import MergeTable
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"

TRICKY_TEXTS = [
    "It's they'LL  we've 'tis 1234 3.14 a_b x</w> </w>",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́ Å 한국어 한 漢字 ½ ²",
    "a\x1cb\x1fc\x85d e​f　g﻿h᠎ 👩‍👩‍👧 \U0001e4d0 \U000105c0",
    "a" * 20_001 + " " + "a" * 20_000 + " " + "!" * 999,
    "the then there thereby the, t th",
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_merge(symbols: list[str], merges: list[tuple]) -> list[str]:
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed, word_end", list(product(range(10), ["", "_"])))
def test_trie_encoding_matches_reference_merge(seed, word_end):
    rng, merges = random.Random(seed), []
    tokens = sorted({letter + end for letter in "ab" for end in ("", word_end)})
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if not left.endswith("_") and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    table = MergeTable({token: n for n, token in enumerate(tokens)}, merges, word_end)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(400)]

    encoded = dict(table.encode_all(words))
    for word in words:
        expected = reference_merge([*word[:-1], word[-1] + word_end], merges)
        assert [tokens[n] for n in encoded[word]] == expected


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_and_decoded_text_match_tokenizers_library(frame, name):
    rows = [*enumerate(TRICKY_TEXTS), *edge_case_rows()]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded))
    assert_rows(
        tokenize(with_clashing_columns(frame(DOCS_SCHEMA, rows)), tokenizer_file(name)),
        expected,
    )


def test_cached_words_keep_token_ids_across_blocks(frame):
    texts = [
        random_text(1, 50),
        "filler " * 700_000,
        f"{random_text(2, 50)} {random_text(1, 50)}",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    encoded = (
        tokenize(frame(DOCS_SCHEMA, enumerate(texts)).coalesce(1))
        .select("token_ids")
        .collect()
    )
    assert (
        np.frombuffer(encoded[2][0], "<u4").tolist() == tokenizer.encode(texts[2]).ids
    )


def test_lossless_tokenizer_round_trips_text(spark, frame):
    codec = BpeCodec(spark, tokenizer_file(BYTE_TOKENIZER))
    decoded = frame(DOCS_SCHEMA, enumerate(TRICKY_TEXTS)).select(
        codec.decode(codec.encode(col("text")))
    )
    assert_rows(decoded, [(text,) for text in TRICKY_TEXTS])


def test_decode_skips_unknown_ids_and_nulls(spark):
    packed_ids = lit(np.array([49406, 2**32 - 1, 256], "<u4").tobytes())
    decode = BpeCodec(spark).decode
    decoded = spark.range(1).select(
        decode(packed_ids), decode(lit(None).cast("binary"))
    )
    assert_rows(decoded, [("<|startoftext|> !</w>", "")])


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, str(tmp_path / "random.json"))


def test_handles_empty_input_and_null_text(frame):
    assert_rows(tokenize(frame(DOCS_SCHEMA, [])), [])
    assert_rows(tokenize(frame(DOCS_SCHEMA, [(1, None)])), [(1, 0, b"", "")])
