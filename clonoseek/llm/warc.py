"""Read and write WARC 1.1 web archives, with one gzip member per record.

Tasks stream files through ``pyarrow.fs``, so archives can live on any supported filesystem that all
executors share. Each task attempt writes to a unique file name, and only files listed in the returned
manifest are part of the output. At worst, a lost executor leaves an orphaned file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_extract, sha1, to_timestamp, unhex

from clonoseek.llm.texts import CHUNK_BYTES, limit_arrow_batch_size
from clonoseek.operators.skew import salted_join, repartition_for_fanout
from clonoseek.workspace import resolve_hadoop_path, materialise

# Defined by the WARC 1.1 specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 2**14
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [
                "record_id",
                "record_type",
                "url",
                "date",
                "refers_to",
                "payload_digest",
                "path",
            ],
            pa.string(),
        ),
        **dict.fromkeys(["payload_bytes", "offset", "length"], pa.int64()),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _format_headers(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the WARC or HTTP headers, keyed by lower-case name, and the remaining bytes."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _serialise_record(capture: dict, content_type: str) -> bytes:
    original = capture["original"]
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": len(capture["payload"])},
    )
    block = http_headers if original else http_headers + capture["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate records and add each revisit's ``original``, without shuffling payloads by digest."""
    utc_sql = "timestampadd(SECOND, zeroifnull(unix_seconds(timestamp(captured_at))), TIMESTAMP_NTZ '1970-01-01')"
    records = (
        captures.selectExpr(
            "bigint(capture_id) AS capture_id",
            "coalesce(nullif(url, ''), 'about:blank') AS url",
            f"""date_format({utc_sql}, "yyyy-MM-dd'T'HH:mm:ss'Z'") AS date""",
            "coalesce(binary(payload), X'') AS payload",
        )
        .withColumn("digest", unhex(sha1("payload")))
        .selectExpr(
            "*",
            "format_string('urn:capture:%s:%016x', capture_id, xxhash64(url, date, digest)) AS record_id",
        )
    )
    capture_sql = "struct(capture_id IS NULL AS is_last, capture_id, date, record_id, url) AS capture"
    eligible = materialise(
        records.filter(f"length(payload) >= {min_revisit_bytes}").selectExpr(
            "digest", capture_sql
        )
    )
    originals = eligible.groupBy("digest").agg(
        expr("min(capture) AS original"), expr("count(*) AS count")
    )
    duplicates = materialise(originals.filter("count > 1"))
    revisits = salted_join(
        eligible, duplicates, ["digest"], row_counts=duplicates
    ).filter("capture <> original")
    revisits = (
        revisits.select("capture.record_id", "original")
        .repartition("record_id")
        .distinct()
    )
    return (
        records.repartition("record_id")
        .dropDuplicates(["record_id"])
        .join(revisits, "record_id", "left")
    )


def write_warc(
    captures: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Archive ``(capture_id, url, captured_at, payload)`` rows and return a ``(path, records, bytes)`` manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the lowest
    id (nulls last) is written as a response, and the rest as revisits that refer to it and have no
    payload. A null payload defaults to empty, a null or empty URL to ``about:blank``, and a null
    timestamp to the Unix epoch. Spaces and control characters in URLs are percent-encoded. Duplicate
    rows are written once, extra columns are ignored, and empty input produces no files. Existing
    files in ``output_dir`` are never overwritten.
    """
    limit_arrow_batch_size()
    hadoop_fs, hadoop_path = resolve_hadoop_path(captures.sparkSession, output_dir)
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.resolvePath(hadoop_path).toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (
            gzip.compress(
                _serialise_record(row, content_type), compresslevel=4, mtime=0
            )
            for row in rows
        )
        for first_member in members:
            path = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            arrow_fs, fs_path = _resolve_filesystem(path)
            with arrow_fs.open_output_stream(
                fs_path, compression=None, buffer_size=CHUNK_BYTES
            ) as archive:
                for member in chain([first_member], members):
                    archive.write(member)
                    record_count, file_bytes = record_count + 1, archive.tell()
                    if file_bytes >= max_file_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [file_bytes]}
            )

    records = _with_originals(captures, min_revisit_bytes)
    return materialise(
        records.mapInArrow(write_partition, "path string, records bigint, bytes bigint")
    )


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    with arrow_fs.open_input_stream(
        fs_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        offset, buffer = 0, b""
        while buffer := buffer or archive.read(_READ_BYTES):
            decompressor, content, length = (
                zlib.decompressobj(16 + zlib.MAX_WBITS),
                io.BytesIO(),
                0,
            )
            while not decompressor.eof:
                if not (buffer := buffer or archive.read(_READ_BYTES)):
                    raise ValueError(f"{path} is cut off in the record at {offset}.")
                content.write(decompressor.decompress(buffer))
                length, buffer = (
                    length + len(buffer) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            yield offset, length, content.getvalue()
            offset += length


def _iter_captures(path: str) -> Iterator[dict]:
    for offset, length, content in _iter_gzip_members(path):
        headers, body = _parse_headers(content)
        if not content.startswith(b"WARC/") or str(
            len(body) - len(_BLANK_LINE)
        ) != headers.get("content-length"):
            raise ValueError(
                f"The gzip member at {offset} of {path} is not one WARC record."
            )
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        block = body.removesuffix(_BLANK_LINE)
        http_headers, payload = (
            _parse_headers(block) if block.startswith(b"HTTP/") else ({}, block)
        )
        if headers["warc-type"] == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            payload_bytes = len(payload)
        else:
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            content_length = http_headers.get("content-length", "")
            payload = None
            payload_bytes = int(content_length) if content_length.isdecimal() else None
        yield {
            "record_id": headers["warc-record-id"].strip("<>"),
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "date": headers["warc-date"],
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest or None,
            "payload_bytes": payload_bytes,
            "path": path,
            "offset": offset,
            "length": length,
            "payload": payload,
        }


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the distinct, non-null paths in the ``path`` column.

    Each row has ``record_id``, ``record_type``, ``url``, ``captured_at``, the ``payload_digest`` (base32
    SHA-1) and ``payload_bytes`` of the full payload, and the record's ``path``, ``offset`` and ``length``.
    Response digests are recomputed from the payload. Revisits have the original's record id in
    ``refers_to`` and a null ``payload``. Each file is streamed by one task; a corrupt file raises an error.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for capture in _iter_captures(path):
                buffer.append(capture)
                buffered_bytes += capture["length"] + len(capture["payload"] or b"")
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    schema_ddl = ", ".join(
        f"{field.name} {'bigint' if field.type == pa.int64() else field.type}"
        for field in schema
    )
    records = repartition_for_fanout(
        archives.select("path").dropna().distinct()
    ).mapInArrow(read_partition, schema_ddl)
    return records.withColumn("date", to_timestamp("date")).withColumnRenamed(
        "date", "captured_at"
    )


def extract_capture_id(record_id: Column | str) -> Column:
    """Extract the capture id from a record id generated by ``write_warc``; return null for other ids."""
    return regexp_extract(record_id, r"^urn:capture:(-?\d+):", 1).try_cast("bigint")
