"""Derive a metadata record and a plain-text conversion record from each archived response.

Both reference the response through ``WARC-Refers-To``, and the metadata record references the
conversion through ``WARC-Concurrent-To``. Their ids are derived deterministically from the response
and they reuse its date, so a retried task writes identical bytes. No shuffle is needed.
"""

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shelfledger.llm.arrays import iter_text_blocks
from shelfledger.llm.html_text import Page, parse_html
from shelfledger.llm.warc import Message, format_record, parse_record
from shelfledger.llm.workers import prepare_workers

HTML_TYPES = ("text/html", "application/xhtml+xml")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# A payload that decompresses beyond this limit is treated as a decompression bomb and reported.
MAX_DECOMPRESSED_BYTES = 256 << 20

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_OUTPUT_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` row for each response in the ``record`` column, plus a ``conversion``
    row for HTML or other text payloads, even empty ones. `warc.write_warc` accepts the result.

    The metadata is JSON. It contains all WARC and HTTP headers in order, the declared digests and
    whether they are valid, and the page's title, language and links.

    Unreadable payloads and digest mismatches are reported in ``problem``. A null, empty or corrupt
    record produces one ``damaged`` row with a null ``record``. Other record types are skipped.
    Duplicates are preserved, other columns are ignored, and empty input produces an empty result.
    """
    prepare_workers(records.sparkSession)
    raw = records.select(col("record").cast("binary").alias("record"))
    return raw.mapInArrow(_derive_batches, from_arrow_schema(_OUTPUT_SCHEMA))


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in iter_text_blocks(batch["record"] for batch in batches):
        rows = [row for raw in records.to_pylist() for row in _derive_records(raw)]
        yield pa.RecordBatch.from_pylist(rows, _OUTPUT_SCHEMA)


def _derive_records(raw: bytes) -> list[dict]:
    try:
        record = parse_record(raw)
    except ValueError as error:
        source_id = Message.parse(raw).fields().get("warc-record-id")
        return [
            {"record_type": "damaged", "refers_to": source_id, "problem": str(error)}
        ]
    source = record.fields()
    if source.get("warc-type") != "response":
        return []
    if not source.get("warc-record-id"):
        source["warc-record-id"] = _record_id(raw)

    is_http = record.body.startswith(b"HTTP/")
    http = Message.parse(record.body) if is_http else Message("", [], record.body)
    digests = {
        "block": _check_digest(source.get("warc-block-digest"), record.body),
        "payload": _check_digest(source.get("warc-payload-digest"), http.body),
    }
    problems = [
        f"wrong {part} digest" for part in digests if digests[part]["right"] is False
    ]
    try:
        page = _read_payload(http.fields() if is_http else source, http.body)
    except (ValueError, zlib.error) as error:
        page, problems = None, [*problems, f"unreadable payload: {error}"]

    source_digest = digests["block"]["sha1"]
    conversions = (
        [
            _build_derived_record(
                "conversion", "text/plain", page.text, source, source_digest
            )
        ]
        if page
        else []
    )
    content = {
        "warc_headers": record.headers,
        "http_status": http.start_line,
        "http_headers": http.headers,
        "payload_length": len(http.body),
        "digests": digests,
        "page": page
        and {"title": page.title, "language": page.language, "links": page.links},
    }
    conversion_id = conversions[0]["record_id"] if conversions else None
    metadata = _build_derived_record(
        "metadata",
        "application/json",
        json.dumps(content),
        source,
        source_digest,
        conversion_id,
    )
    common_fields = {
        "source_payload_digest": digests["payload"]["stated"]
        or digests["payload"]["sha1"],
        "problem": "; ".join(problems) or None,
    }
    return [row | common_fields for row in (metadata, *conversions)]


def _build_derived_record(
    record_type: str,
    media_type: str,
    text: str,
    source: dict,
    source_digest: str,
    concurrent_to: str | None = None,
) -> dict:
    block = text.encode(errors="replace")
    source_id = source["warc-record-id"]
    uri = source.get("warc-target-uri")
    record_id = _record_id(f"{record_type} {source_id} {source_digest}".encode())
    digest = _sha1(block)
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.get("warc-date"),
        "WARC-Target-URI": uri,
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest,
        "Content-Type": f"{media_type}; charset=utf-8",
    }
    return {
        "record_type": record_type,
        "record_id": record_id,
        "refers_to": source_id,
        "target_uri": uri,
        "block_digest": digest,
        "record": format_record(headers, block),
    }


def _read_payload(headers: dict[str, str], payload: bytes) -> Page | None:
    """Parse a payload into a `Page`, or None if it is not text. The type defaults to HTML."""
    content_type = headers.get("content-type", HTML_TYPES[0]).lower()
    if not content_type.startswith(("text/", *HTML_TYPES)):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = b"".join(_iter_http_chunks(payload))
    if payload and headers.get("content-encoding", "").lower() not in ("", "identity"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
        payload = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        if not decompressor.eof:
            raise ValueError("the compressed stream is cut short or too large")
    text = _decode(payload, content_type)
    return (
        parse_html(text)
        if content_type.startswith(HTML_TYPES)
        else Page(text, None, None, [])
    )


def _iter_http_chunks(payload: bytes) -> Iterator[bytes]:
    offset = 0
    while header := _CHUNK_HEADER.match(payload, min(offset, len(payload))):
        offset = header.end() + int(header[1], 16)
        if offset == header.end():
            return
        yield payload[header.end() : offset]
    raise ValueError("the chunks are cut short")


def _decode(payload: bytes, content_type: str) -> str:
    """Decode using the BOM, else the charset in the header or first kilobyte, else UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, 1024
    )
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError):
            return payload.decode(charset_match[1].decode(), "replace")
    return payload.decode("utf-8-sig", "replace")


def _check_digest(declared_digest: str | None, content: bytes) -> dict:
    """Verify a declared digest. ``right`` is None if it is missing or its algorithm is unknown."""
    label, _, value = (declared_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    is_valid = None
    if algorithm in DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = actual.hex().upper(), base64.b32encode(
            actual
        ).decode().rstrip("=")
        is_valid = value.rstrip("=").upper() in encoded_digests
    return {"stated": declared_digest, "right": is_valid, "sha1": _sha1(content)}


def _sha1(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(key: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"
