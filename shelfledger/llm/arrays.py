"""Array helpers for code that runs inside tasks, on one bounded block of texts at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this size. A longer text is never cut.
BLOCK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Cut texts into consecutive blocks, each of less than ``block_bytes`` plus its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = find_run_starts(starts // block_bytes).tolist()
    return [slice(start, end) for start, end in pairwise([*cuts, len(texts)])]


def iter_text_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The texts of ``batches`` in blocks, with nulls made empty.

    What a block has used goes back to the system, as a worker lives on for other stages.
    """
    for texts in batches:
        for rows in block_slices(texts):
            yield texts[rows].fill_null("")
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of anything but ASCII white space in texts that are not null."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    coded = words.filter(filled).dictionary_encode()
    offsets = lengths_to_offsets(filled)[lists.offsets.to_numpy()]
    return EncodedWords(coded.dictionary, coded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, all laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut into one list between each two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
