"""Write web pages to WARC 1.1 archives and read them back.

Each record is compressed as a separate gzip member. A page that duplicates an earlier page's payload
is stored as a *revisit* record, which holds only the HTTP header and references the earlier page's
*response* record.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.arrays import MEBIBYTE, limit_arrow_batch_bytes
from sensorlake.llm.columns import text_or_empty
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.session import materialize
from sensorlake.sources.folders import Location

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "archive_offset": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 8 * MEBIBYTE
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 10_000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``*.warc.gz`` in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page_id is written as
    the response and the others as revisits. A row with a null page_id is always a response.

    A null html becomes an empty payload and a null url becomes ``about:blank``. Spaces and control
    characters in a url are percent-encoded. Duplicate rows produce duplicate records, extra columns
    are ignored, and empty input produces no records.
    """
    limit_arrow_batch_bytes(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    revisits = _find_revisits(payloads.where(F.length("payload") >= min_revisit_bytes))

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                records = (
                    _serialize_record(date, **page)
                    for page in batch.slice(start, 500).to_pylist()
                )
                members = [
                    _compress_gzip_member(record, compression_level)[:-1]
                    for record in records
                ]
                yield pa.record_batch([members], ["member"])

    # Spark's text writer preserves raw bytes, supports any file system, and commits each task once.
    # Its line separator restores the trailing zero byte stripped from each gzip member.
    (
        payloads.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")
        .mapInArrow(compress_batches, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("maxRecordsPerFile", records_per_archive)
        .text(output_dir, compression="none", lineSep="\0")
    )
    output_location = Location(pages.sparkSession, output_dir)
    for name in output_location.names():
        if name.endswith(".txt"):
            (output_location / name).move_to(
                output_location / f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(
    spark: SparkSession, path: str, stream_files: bool = False
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    Each archive is read sequentially by a single task, which decompresses one record at a time. By
    default, Spark loads the whole compressed file, up to a 2 GB limit. With ``stream_files``, the
    task reads it in chunks instead, which suits large archives on a file system that Arrow supports.

    ``fault`` is null for a valid record, otherwise bad_gzip, bad_header, bad_length or bad_digest.
    After a corrupt gzip member, reading resumes at the next one. ``payload_digest`` has the format
    ``algorithm:hex``. For a revisit, ``payload_digest`` and ``payload_bytes`` describe the
    referenced payload, and ``payload`` is null.
    """

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, archive_path in enumerate(batch["path"].to_pylist()):
                if stream_files:
                    filesystem, file_path = FileSystem.from_uri(
                        quote(archive_path, safe="/:@")
                    )
                    source = filesystem.open_input_file(file_path)
                else:
                    source = pa.BufferReader(batch["content"][index].as_buffer())
                with source:
                    yield from _iter_record_batches(read_records(source), archive_path)

    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    projected_df = (
        archives.select("path") if stream_files else archives.select("path", "content")
    )
    return projected_df.mapInArrow(read_batches, from_arrow_schema(RECORD_SCHEMA))


def read_records(source: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records in order, as dictionaries keyed by ``RECORD_SCHEMA`` field names."""
    for offset, member in _iter_gzip_members(source):
        if member is None:
            yield {"archive_offset": offset, "fault": "bad_gzip"}
        position = 0
        while member and position < len(member):
            record, position = _parse_record(member, position)
            yield record | {"archive_offset": offset}


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return page_id, digest and refers_to for pages that share a payload with a smaller page_id."""
    digests = materialize(payloads.select("page_id", "digest"))
    duplicate_digests = materialize(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where("last > refers_to")
        .drop("last")
    )
    revisits = digests.join(broadcast_if_small(duplicate_digests), "digest").where(
        "page_id > refers_to"
    )
    return materialize(revisits.distinct())


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    def build_record_id(page_key: int | str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_key}/{digest}').urn}>"

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(refers_to),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    For records of 16 MiB or more, this requires appending an empty gzip member.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member


def _iter_gzip_members(source: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and decompressed content; the content is None if corrupt."""
    offset, buffer = 0, b""
    while buffer := buffer or source.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            chunks = [decompressor.decompress(buffer)]
            while not decompressor.eof and (buffer := source.read(_READ_BYTES)):
                chunks.append(decompressor.decompress(buffer))
        except zlib.error:
            chunks = []
        if decompressor.eof:
            yield offset, b"".join(chunks)
            buffer = decompressor.unused_data
        else:
            yield offset, None
            source.seek(offset + 1)
            buffer = _seek_next_member(source)
        offset = source.tell() - len(buffer)


def _seek_next_member(source: BinaryIO) -> bytes:
    buffer = b""
    while chunk := source.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(member: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at ``start`` and return it with the next offset to read."""
    header_end = member.find(_BLANK_LINE, start)
    if header_end < 0 or not member.startswith(b"WARC/", start):
        return {"fault": "bad_header"}, len(member)
    fields = _parse_header_fields(member[start:header_end])
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _try_parse_int(fields.get("page-id")),
        "refers_to": _try_parse_int(fields.get("refers-to-page-id")),
    }
    block_start = header_end + len(_BLANK_LINE)
    length = _try_parse_int(fields.get("content-length"))
    if (
        length is None
        or length < 0
        or not member.startswith(_BLANK_LINE, block_start + length)
    ):
        return record | {"fault": "bad_length"}, len(member)
    block = member[block_start : block_start + length]
    return record | _verify_payload(fields, block), block_start + length + len(
        _BLANK_LINE
    )


def _verify_payload(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    digest = _digest_to_hex(fields.get("warc-payload-digest"))
    is_valid = _matches_digest(block, _digest_to_hex(fields.get("warc-block-digest")))
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _try_parse_int(_parse_header_fields(http_header).get("content-length"))
    else:
        size = len(payload)
        is_valid = is_valid and _matches_digest(payload, digest)
    fault = None if is_valid else "bad_digest"
    return {
        "fault": fault,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _try_parse_int(text: str | None) -> int | None:
    if text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def _digest_to_hex(digest: str | None) -> str | None:
    """Normalize a digest to lowercase ``algorithm:hex``. SHA-1 is commonly Base32-encoded."""
    if digest and (base32_match := re.fullmatch(r"(?i)sha-?1:([A-Z2-7]{32})", digest)):
        return f"sha1:{base64.b32decode(base32_match[1], casefold=True).hex()}"
    return digest and digest.lower().replace("-", "")


def _matches_digest(content: bytes, digest: str | None) -> bool:
    if digest is None:
        return True
    algorithm, _, expected_hex = digest.partition(":")
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    return is_supported and hashlib.new(algorithm, content).hexdigest() == expected_hex


def _iter_record_batches(
    records: Iterable[dict], archive_path: str
) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for record in records:
        rows.append(record | {"archive": archive_path})
        estimated_bytes += 1024 + len(record.get("payload") or b"")
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
