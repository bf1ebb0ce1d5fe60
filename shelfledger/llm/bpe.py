"""Encode texts to BPE token ids and decode them again, without a shuffle.

Each worker deduplicates the words in a block of texts, encodes the cache misses in a single trie
traversal (see `bpe_trie`), and maps the ids back to every occurrence. During encoding, the
``tokenizers`` library only normalises and pre-tokenises, so that Unicode handling matches its own.

Ids are packed as little-endian unsigned 32-bit integers in one binary value per text. This matches
the training shard format and allows zero-copy reads with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length
from tokenizers import Tokenizer

from shelfledger.llm.arrays import (
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
)
from shelfledger.llm.bpe_trie import MergeTable
from shelfledger.llm.documents import document_id, document_text
from shelfledger.llm.workers import prepare_workers

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Each worker caches words and their ids until it reaches this size. Entries are never evicted.
MAX_CACHE_BYTES = 32 << 20


class BpeCodec:
    """Column functions for a byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The file defaults to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR`` and is read only on the driver.
    The broadcast size depends on the vocabulary, not on the corpus.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        prepare_workers(spark)
        self._coder = spark.sparkContext.broadcast(
            _CachedTokenizer(path.read_text("utf-8"))
        )

    def encode(self, text: Column) -> Column:
        """Encode text as packed ids. Special tokens in the text are recognised; none are added."""
        return self._apply(_CachedTokenizer.encode, "binary", text)

    def decode(self, token_ids: Column) -> Column:
        """Decode packed ids to text, keeping special tokens and skipping unknown ids."""
        return self._apply(_CachedTokenizer.decode, "string", token_ids)

    def count(self, text: Column) -> Column:
        """Count the tokens in ``text``."""
        return self._apply(_CachedTokenizer.count, "bigint", text)

    def encode_and_decode(self, text: Column) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text from a single UDF call."""
        return self._apply(
            _CachedTokenizer.encode_and_decode, "token_ids binary, decoded string", text
        )

    def _apply(self, method, return_type: str, column: Column) -> Column:
        broadcast_tokenizer = self._coder

        def bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                partial(method, broadcast_tokenizer.value), iter_text_blocks(batches)
            )

        return arrow_udf(bpe, return_type)(column)


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and ``decoded`` text for each row.

    Texts are never truncated. A null or empty text has no tokens and decodes to an empty string.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns
    an empty result.
    """
    encoded = BpeCodec(docs.sparkSession, tokenizer_file).encode_and_decode(
        document_text()
    )
    n_tokens = (length("coded.token_ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    return docs.select(document_id(), encoded.alias("coded")).select(
        "doc_id", n_tokens.alias("n_tokens"), "coded.*"
    )


class _CachedTokenizer:
    """A BPE tokenizer with a size-bounded, per-worker cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer.to_str())
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        word_suffix = settings["model"]["end_of_word_suffix"]
        self._merges = MergeTable(model["vocab"], model["merges"], word_suffix or "")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        id_count = max(tokenizer.get_vocab().values()) + 1
        self._spellings = pa.array([*map(tokenizer.id_to_token, range(id_count)), None])
        self._specials = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        escaped_tokens = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._drops_space = self._pieces(" a \t\n\v\f\rb ") == self._pieces(
            "a"
        ) + self._pieces("b")
        self._known = pa.schema(
            {"word": pa.string(), "ids": _ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._token_ids(texts)
        return pa.array(
            [ids[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(self._token_ids(texts)[1]), pa.int64())

    def decode(self, packed: pa.Array) -> pa.Array:
        rows = [np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in packed.to_pylist()]
        tokens = self._spellings.take(
            np.minimum(np.concatenate(rows), len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets([len(ids) for ids in rows])
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        packed = self.encode(texts)
        return pa.StructArray.from_arrays(
            [packed, self.decode(packed)], ["token_ids", "decoded"]
        )

    def _token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._drops_space:
            words = split_words(texts)
        else:
            words = EncodedWords(
                texts, np.arange(len(texts)), np.arange(len(texts) + 1)
            )
        ids = self._recall(words.distinct.cast(pa.string())).take(words.codes)
        return (
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
            ids.offsets.to_numpy()[words.offsets],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding any misses."""
        positions = pc.index_in(self._known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        if len(miss_indices) and self._known.nbytes < MAX_CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: Iterable[str]) -> pa.ListArray:
        pieces, word_offsets = [], [0]
        for word in words:
            pieces += self._pieces(word)
            word_offsets.append(len(pieces))
        ids_by_piece = {token: (token,) for token in self._specials.values()}
        ids_by_piece.update(self._merges.encode_all(set(pieces) - ids_by_piece.keys()))
        ids = pa.array([ids_by_piece[piece] for piece in pieces], _ID_LIST_TYPE)
        return to_list_array(ids.offsets.to_numpy()[word_offsets], ids.values)

    def _pieces(self, text: str) -> list[str | int]:
        """Pre-tokenise ``text`` into normalised strings for BPE and ids for special tokens."""
        pieces = []
        for part in self._special_pattern.split(text):
            if part in self._specials:
                pieces.append(self._specials[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pieces += [
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pieces


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
        settings["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = set(
        filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in settings["added_tokens"]:
        unsupported.update(
            filter(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        )
    if unsupported:
        raise ValueError(
            f"tokenizers with {', '.join(sorted(unsupported))} are not supported"
        )
