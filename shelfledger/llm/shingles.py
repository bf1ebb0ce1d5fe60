"""Compress the shingle sets of a corpus for a similarity join, preserving exact overlaps.

A shingle that occurs in only one document cannot contribute to an overlap, so it is only counted.
Shingles that occur in exactly the same documents always contribute together, so they are merged
into one weighted *token*. A passage shared by a million documents becomes a single token, as does
the content shared by two near-duplicates. The overlap of two documents is the total weight of their
common tokens.

Each shingle is shuffled once, as a 64-bit hash inside an array:

1. Each block of texts groups its shingles into equivalence classes and hash-partitions them into
   buckets. A shingle is emitted once per block, however many of its documents contain it.
2. Each bucket sums a shingle's document frequency across blocks and derives its token id from the
   set of documents containing it. Only shingles in more than one document are returned.
3. Each block assembles the results into per-document profiles.

Blocks and buckets each correspond to a fixed amount of text, which bounds memory use per task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from shelfledger.llm.arrays import (
    BLOCK_BYTES,
    to_list_array,
    block_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    split_words,
)
from shelfledger.llm.documents import keyed_texts
from shelfledger.llm.workers import prepare_workers

_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_KEY_TYPE = pa.struct(
    {"unnumbered": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)

# Schema for both shuffles, from block to bucket and back. A block's document index ("roster"),
# which lists the classes of each document, passes through both as a separate row.
_SHUFFLE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "hashes": _LONGS,
        "classes": _INTS,
        "holders": _INTS,
        "weights": _INTS,
        "roster": pa.binary(),
    }
)
_PROFILE_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "size": pa.int64(),
        "tokens": _LONGS,
        "weights": _INTS,
        "remaining": _INTS,
        "commonness": pa.float64(),
    }
)
_MAX_DOC_FREQUENCY = 2**31 - 1


def build_shingle_profiles(
    docs: DataFrame, n_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, and the tokens it shares with other rows.

    ``tokens`` are sorted rarest first, in a consistent order across the corpus. ``weights`` holds
    the shingle count of each token, and ``remaining`` the suffix sums of those weights.
    ``commonness`` is the mean log document frequency of the row's shingles.
    """
    prepare_workers(docs.sparkSession)
    texts = keyed_texts(docs)
    n_buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    bucket_fn = partial(
        _bucket_blocks, n_words=n_words, n_buckets=n_buckets, block_bytes=block_bytes
    )
    shuffle_schema = from_arrow_schema(_SHUFFLE_SCHEMA)
    return (
        # Sort so that a retried task produces the same blocks regardless of input row order.
        texts.sortWithinPartitions("key")
        .mapInArrow(bucket_fn, shuffle_schema)
        .groupBy("bucket")
        .applyInArrow(_assign_tokens, shuffle_schema)
        .groupBy("block")
        .applyInArrow(_assemble_profiles, from_arrow_schema(_PROFILE_SCHEMA))
    )


def _bucket_blocks(
    batches: Iterator[pa.RecordBatch], n_words: int, n_buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield from _bucket_shingles(
                batch[row_slice], next(block_ids), n_words, n_buckets
            ).to_batches()


def _bucket_shingles(
    docs: pa.RecordBatch, block: int, n_words: int, n_buckets: int
) -> pa.Table:
    """Return a block's document index row, plus one row of distinct shingles per bucket."""
    shingles, row_ids = _shingle_sets(docs["text"], n_words)
    run_starts = find_run_starts(shingles)
    doc_freqs = np.diff(run_starts, append=len(shingles)).astype(np.int32)

    # A shingle found in only one document uses that document's row index as its class id.
    classes = row_ids[run_starts]
    shared = np.flatnonzero(doc_freqs > 1)
    doc_set_hashes = np.add.reduceat(_mix64(np.arange(len(docs)))[row_ids], run_starts)[
        shared
    ]
    _, unique_idx, inverse_idx = np.unique(
        doc_set_hashes, return_index=True, return_inverse=True
    )
    classes[shared] = len(docs) + inverse_idx
    class_sizes = doc_freqs[shared[unique_idx]]
    members = np.append(
        np.arange(len(docs)),
        row_ids[concat_ranges(run_starts[shared[unique_idx]], class_sizes)],
    )
    memberships = np.append(
        np.arange(len(docs)), len(docs) + lengths_to_parent_indices(class_sizes)
    )
    doc_index = pa.record_batch(
        {
            "key": docs["key"].cast(_KEY_TYPE),
            "size": np.bincount(row_ids, minlength=len(docs)),
            "classes": to_list_array(
                lengths_to_offsets(np.bincount(members)),
                memberships[np.argsort(members)],
            ),
        }
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, doc_index.schema) as writer:
        writer.write(doc_index)

    hashes = shingles[run_starts].view(np.int64)
    buckets = hashes % n_buckets
    # Sort by class within each bucket, since runs of the same class compress well in the shuffle.
    order = np.argsort(buckets * (len(docs) + len(unique_idx)) + classes)
    starts = find_run_starts(buckets[order])
    bucket_rows = _build_shuffle_table(
        block=np.full(len(starts), block),
        bucket=buckets[order[starts]],
        **_split_into_lists(
            starts,
            hashes=hashes[order],
            classes=classes[order],
            holders=doc_freqs[order],
        ),
    )
    index_row = _build_shuffle_table(
        block=[block], bucket=[block % n_buckets], roster=[bytes(stream.getvalue())]
    )
    return pa.concat_tables([index_row, bucket_rows])


def _shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, row index) pairs as two parallel arrays."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(words.offsets)

    # Zero-pad each text so that one shorter than n_words still produces a single shingle.
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset, factor in enumerate(_mix64(np.arange(n_words)) | 1):
        rolling_hashes += padded[offset : offset + starts[-1]] * factor

    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    shingles = rolling_hashes[concat_ranges(starts[:-1], counts)]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_ids = lengths_to_parent_indices(counts)[order]
    unique_idx = find_run_starts(shingles, row_ids)
    return shingles[unique_idx], row_ids[unique_idx]


def _assign_tokens(bucket: pa.Table) -> pa.Table:
    """Return the token id, document frequency and weight of shared shingles by block and class."""
    blocks = np.repeat(
        bucket["block"], pc.list_value_length(bucket["hashes"]).fill_null(0)
    )
    hashes, classes, doc_freqs = _flatten_columns(
        bucket, "hashes", "classes", "holders"
    )
    order = np.argsort(hashes)
    run_starts = find_run_starts(hashes[order])
    block_counts = np.diff(run_starts, append=len(order))
    total_freqs = np.add.reduceat(doc_freqs[order].astype(np.int64), run_starts).clip(
        max=_MAX_DOC_FREQUENCY
    )
    order = order[np.repeat(total_freqs > 1, block_counts)]
    block_counts = block_counts[total_freqs > 1]
    total_freqs = total_freqs[total_freqs > 1]

    blocks, classes = blocks[order], classes[order]
    class_hashes = _mix64(_mix64(blocks) + classes.astype(np.uint64))
    token_ids = np.add.reduceat(class_hashes, lengths_to_offsets(block_counts)[:-1])
    tokens = np.repeat(token_ids.view(np.int64), block_counts)
    doc_freqs = np.repeat(total_freqs, block_counts)

    order = np.lexsort((tokens, classes, blocks))
    token_starts = find_run_starts(blocks[order], tokens[order])
    weights = np.diff(token_starts, append=len(order))
    order = order[token_starts]
    starts = find_run_starts(blocks[order])
    list_cols = _split_into_lists(
        starts, hashes=tokens[order], classes=classes[order], holders=doc_freqs[order]
    )
    token_rows = _build_shuffle_table(
        block=blocks[order[starts]],
        **list_cols,
        **_split_into_lists(starts, weights=weights),
    )
    index_cols = bucket.select(["block", "roster"]).drop_null().to_pydict()
    return pa.concat_tables([_build_shuffle_table(**index_cols), token_rows])


def _assemble_profiles(block: pa.Table) -> pa.Table:
    """Build the shingle profile of each document in a block."""
    doc_index = pa.ipc.open_stream(block["roster"].drop_null()[0].as_py()).read_all()
    hashes, classes, doc_freqs, partial_weights = _flatten_columns(
        block, "hashes", "classes", "holders", "weights"
    )
    tokens, unique_idx, inverse_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    classes, doc_freqs = classes[unique_idx], doc_freqs[unique_idx]
    weights = np.bincount(inverse_idx, partial_weights).astype(np.int64)

    (memberships,) = _flatten_columns(doc_index, "classes")
    class_order = np.argsort(classes)
    starts, ends = (
        np.searchsorted(classes[class_order], memberships, side)
        for side in ("left", "right")
    )
    token_idx = class_order[concat_ranges(starts, ends - starts)]
    row_ids = np.repeat(pc.list_parent_indices(doc_index["classes"]), ends - starts)
    token_idx = token_idx[np.lexsort((token_idx, doc_freqs[token_idx], row_ids))]

    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(doc_index)))
    weight_prefix_sums = lengths_to_offsets(weights[token_idx])
    log_freq_sums = np.bincount(
        row_ids, weights[token_idx] * np.log(doc_freqs[token_idx]), len(doc_index)
    )
    columns = [
        doc_index["key"],
        doc_index["size"],
        to_list_array(offsets, tokens[token_idx]),
        to_list_array(offsets, weights[token_idx]),
        to_list_array(
            offsets, weight_prefix_sums[offsets[row_ids + 1]] - weight_prefix_sums[:-1]
        ),
        log_freq_sums / np.maximum(doc_index["size"], 1),
    ]
    return pa.table(columns, schema=_PROFILE_SCHEMA)


def _build_shuffle_table(**columns) -> pa.Table:
    null_column = pa.nulls(len(columns["block"]))
    return pa.table(
        [columns.get(name, null_column) for name in _SHUFFLE_SCHEMA.names],
        schema=_SHUFFLE_SCHEMA,
    )


def _split_into_lists(starts: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: to_list_array(np.append(starts, len(v)), v) for name, v in columns.items()
    }


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 mixing constants."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
