"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substring, xxhash64

from shelfledger.llm.arrays import BLOCK_BYTES, block_slices
from shelfledger.llm.workers import prepare_workers
from shelfledger.sources.folders import literally

RECORD_START = b"WARC/"
RECORD_END = b"\r\n\r\n"

_RECORD_BOUNDARY = RECORD_END + RECORD_START
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,15})[ \t]*\r?\n", re.IGNORECASE
)


class Message(NamedTuple):
    """The structure shared by WARC records and HTTP messages."""

    start_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Message":
        """Split at the first blank line, preserving header order, case and duplicates."""
        header_bytes, *body = _BLANK_LINE.split(raw, maxsplit=1)
        text = header_bytes.decode("utf-8", "backslashreplace").replace("\r", "")
        start_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(start_line, headers, b"".join(body))

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_record(raw: bytes) -> Message:
    """Parse a record, with its content block as the body. Raise `ValueError` if malformed."""
    record = Message.parse(raw)
    if not raw.startswith(RECORD_START) or _declared_size(raw) != len(raw):
        raise ValueError("not a whole WARC record")
    return record._replace(body=record.body[: -len(RECORD_END)])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting empty ``headers`` and adding ``Content-Length``."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value]
    )
    header_text = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return header_text.encode() + block + RECORD_END


def write_warc(records: DataFrame, folder: str, compress: bool = True) -> None:
    """Write each non-null ``record`` to a new directory, with one WARC file per partition.

    A compressed file is a single gzip stream and must be read from the beginning.
    """
    record = col("record")
    # The text sink writes bytes unchanged, and its line separator restores the final line feed.
    unterminated = substring(record, lit(1), length(record) - 1).cast("string")
    rows = records.filter(record.isNotNull()).select(unterminated)
    rows.write.text(folder, compression="gzip" if compress else "none", lineSep="\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzipped WARC file, or a directory of them, into ``record`` rows.

    Files are streamed. Corrupt fragments become separate rows, which `parse_record` rejects. Large
    uncompressed files are split across tasks, and a record with nested WARC records is returned as
    corrupt fragments if it spans a split boundary. Gzipped files are never split.
    """
    prepare_workers(spark)
    fragments = spark.read.text(literally(path), lineSep=_RECORD_BOUNDARY.decode())
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "origin"
    )
    return fragments.select(split_id, col("value").cast("binary")).mapInArrow(
        _reassemble_batches, "record binary"
    )


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (batch[rows] for batch in batches for rows in block_slices(batch["value"]))
    fragments = chain.from_iterable(
        zip(*block.to_pydict().values()) for block in blocks
    )
    buffer, buffered_bytes = [], 0
    for _, split_fragments in groupby(fragments, itemgetter(0)):
        for record in _reassemble_records(map(itemgetter(1), split_fragments)):
            buffer.append(record)
            if (buffered_bytes := buffered_bytes + len(record)) >= BLOCK_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _reassemble_records(fragments: Iterable[bytes]) -> Iterator[bytes]:
    """Reassemble fragments split at candidate record boundaries, using the declared lengths."""
    buffer = bytearray()
    for fragment in chain(fragments, [None]):
        if fragment is not None:
            buffer += (
                _RECORD_BOUNDARY + fragment
                if buffer
                else RECORD_START + fragment.removeprefix(RECORD_START)
            )
        elif _declared_size(buffer) == len(buffer) + len(RECORD_END):
            # At a split boundary, the reader has consumed the last record's terminator.
            buffer += RECORD_END
        while buffer and (
            (size := _declared_size(buffer)) < len(buffer) or fragment is None
        ):
            if not size or not buffer.startswith(RECORD_END, size - len(RECORD_END)):
                boundary = buffer.find(_RECORD_BOUNDARY)
                size = len(buffer) if boundary < 0 else boundary + len(RECORD_END)
            if record := bytes(buffer[:size]).lstrip(b"\r\n"):
                yield record
            del buffer[:size]


def _declared_size(raw: bytes | bytearray) -> int:
    """Return the first record's total size based on its ``Content-Length``, or 0 if missing."""
    blank_line = _BLANK_LINE.search(raw)
    length_match = blank_line and _CONTENT_LENGTH.search(raw, 0, blank_line.end())
    return (
        blank_line.end() + int(length_match[1]) + len(RECORD_END) if length_match else 0
    )
