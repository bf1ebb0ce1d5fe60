"""Restore words obfuscated by leetspeak, spacing or character repetition.

Obfuscation is modeled as a noisy channel. Each run of identical characters in a candidate span has
a few possible decodings, each with a cost, which together form a lattice. The Viterbi algorithm
finds the lowest-cost path under these channel costs and a character 4-gram model of the corpus.
A single regular expression selects the candidate spans; all other text skips decoding.
"""

import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfledger.llm.arrays import iter_text_blocks
from shelfledger.llm.documents import document_text
from shelfledger.llm.workers import prepare_workers

# The letters that each homoglyph can represent. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "|": "il",
    "!": "i",
    "*": "aeiou",
}
SEPARATORS = " ._*-"

# Channel costs, as negative natural log probabilities. The language model maps all non-letters to
# one symbol, so decoding a homoglyph literally adds SIGN_COST to account for the specific
# character. The exclamation mark is common enough to be exempt.
HOMOGLYPH_COST = 2.0
REPETITION_COST = 4.0
SEPARATOR_COST = 0.5
SIGN_COST = 4.0
# Prune paths whose cost exceeds the best path's by more than this margin.
BEAM_THRESHOLD = 30.0

# Model alphabet: 0 for word boundaries, then a to z, then five buckets for all other characters.
NGRAM_ORDER = 4
ALPHABET_SIZE = 32
SMOOTHING = 4.0
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
_SYMBOL_OF_BYTE = bytes(
    27 + byte % 5 if byte >= 0xC0 else string.ascii_lowercase.find(chr(byte)) + 1
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_SIGN = "[013-9@$+|]"
_GLYPH = r"[\pL013-9@$+|!]"
_TRIPLE = "|".join(letter * 3 for letter in string.ascii_lowercase + "àáâäçèéêíñóöúü")
_DOUBLE = "|".join(letter * 2 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL{_SIGN}|(?:{_SIGN}|!)\pL|\pL\*+\pL|{_TRIPLE}|(?:{_DOUBLE}){{3}}"
)
_SPACED_OUT_PATTERN = (
    rf"(?:^|[^\pL\pN])(?:{_GLYPH}[{SEPARATORS}]{{1,3}}){{2,}}{_GLYPH}(?:$|[^\pL\pN])"
)
_CANDIDATE_PATTERN = rf"{_SPACED_OUT_PATTERN}|\S*(?:{_OBFUSCATION_PATTERN})\S*"
_SPLIT_MARKER = "\x00"


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on ``docs`` and return each symbol's cost in each context.

    Each task counts into a fixed-size table, so the driver collects at most
    ``ALPHABET_SIZE ** NGRAM_ORDER`` counts. An empty corpus yields uniform costs.
    """
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(document_text()).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    total_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
    counts[total_counts["gram"].to_numpy()] = total_counts["n"].to_numpy()

    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[ALPHABET_SIZE] * order).sum(axis=0)
        probs = (order_counts + SMOOTHING * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
    return -np.log(probs).astype(np.float32).ravel()


def deobfuscate_text(text: Column, character_model: np.ndarray) -> Column:
    """Lowercase ``text`` and restore obfuscated words. Nulls become empty strings."""

    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Deobfuscator(character_model).restore, iter_text_blocks(batches))

    return arrow_udf(restore, "string")(text)


class Deobfuscator:
    """Per-task Viterbi decoder with an LRU cache for short spans."""

    def __init__(self, character_model: np.ndarray):
        self._costs = memoryview(character_model)
        self._decode_again = lru_cache(1 << 16)(self.decode)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase each text, replace NULs with spaces and decode its candidate spans."""
        lowercased = pc.replace_substring(pc.utf8_lower(texts), _SPLIT_MARKER, " ")
        restored = []
        for delimited in pc.replace_substring_regex(
            lowercased, _CANDIDATE_PATTERN, rf"{_SPLIT_MARKER}\0{_SPLIT_MARKER}"
        ).to_pylist():
            spans = delimited.split(_SPLIT_MARKER)
            spans[1::2] = [
                (
                    self._decode_again(candidate)
                    if len(candidate) < 100
                    else self.decode(candidate)
                )
                for candidate in spans[1::2]
            ]
            restored.append("".join(spans))
        return pa.array(restored, pa.string())

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span that starts and ends at word boundaries."""
        # Best path per context: its cost and a backpointer (a linked list of decodings).
        paths = {0: (0.0, None)}
        for candidates in [*build_lattice(span), [("", b"\0", 0.0)]]:
            next_paths = {}
            beam_cutoff = min(cost for cost, _ in paths.values()) + BEAM_THRESHOLD
            for prev_context, (prev_cost, backpointer) in paths.items():
                for decoding, symbols, channel_cost in (
                    candidates if prev_cost <= beam_cutoff else ()
                ):
                    context, cost = prev_context, prev_cost + channel_cost
                    for symbol in symbols:
                        if symbol or context:
                            ngram = context * ALPHABET_SIZE + symbol
                            cost += self._costs[ngram]
                            context = ngram % _NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (decoding, backpointer))
            paths = next_paths
        decoded_parts, (_, backpointer) = [], paths[0]
        while backpointer:
            decoding, backpointer = backpointer
            decoded_parts.append(decoding)
        return "".join(reversed(decoded_parts))


def build_lattice(span: str) -> list[list[tuple[str, bytes, float]]]:
    """Return (decoding, symbols, channel cost) candidates for each run of identical characters."""
    return [
        _candidate_decodings(character, len(list(run)))
        for character, run in groupby(span)
    ]


@lru_cache(4096)
def _candidate_decodings(character: str, times: int) -> list[tuple[str, bytes, float]]:
    is_rare_homoglyph = character in HOMOGLYPHS and character != "!"
    costs = {character * times: SIGN_COST * min(times, 2) * is_rare_homoglyph}
    if character in SEPARATORS:
        costs[""] = SEPARATOR_COST * times**2
    for letter in character if character.isalpha() else HOMOGLYPHS.get(character, ""):
        for length in range(1, min(times, 2) + 1):
            cost = HOMOGLYPH_COST * (letter != character) + REPETITION_COST * (
                length < times
            )
            costs[letter * length] = cost
    return [
        (decoding, _to_symbols(decoding.encode()), cost)
        for decoding, cost in costs.items()
    ]


def _to_symbols(utf8: bytes) -> bytes:
    return utf8.translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for texts in iter_text_blocks(batch["text"] for batch in batches):
        joined = b" ".join(
            [b" " * NGRAM_ORDER, *pc.utf8_lower(texts).cast("binary").to_pylist(), b""]
        )
        symbols = np.frombuffer(_to_symbols(joined), np.uint8)
        # Contexts never cross a word boundary.
        ngrams = symbols[NGRAM_ORDER:].astype(np.int32)
        in_word = True
        for lag in range(1, NGRAM_ORDER):
            lagged_symbols = symbols[NGRAM_ORDER - lag : -lag] * in_word
            in_word = lagged_symbols > 0
            ngrams += lagged_symbols * np.int32(ALPHABET_SIZE**lag)
        counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})
