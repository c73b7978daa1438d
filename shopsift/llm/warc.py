"""Read and write pages as WARC 1.1 archives.

Each record is a separate gzip member, so it can be fetched by its offset. Executors stream the files through
PyArrow, which accepts the same URIs as Spark for local folders, HDFS and common object stores. Every task attempt
writes to unique file names, and only files from successful attempts are listed in the folder's ``manifest`` table,
so losing an executor cannot cause missing or duplicate records on read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shopsift.llm.frames import join_groups, spread, stored
from shopsift.operators.groups import lookup
from shopsift.sources import files
from shopsift.sources.scratch import write_and_read_back

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP, _COMPRESSION_LEVEL = 31, 3
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row to a new folder and return the manifest: ``file``, ``records`` and ``bytes``.

    ``pages`` has ``page_id``, ``url``, ``html`` and optionally ``captured_at``; other columns are ignored. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response and the
    others as revisits of it. Null ids sort lowest, and rows that tie for the largest id are all responses.
    Null html defaults to empty, a null url to ``about:blank``, and a missing timestamp to the Unix epoch. Duplicate
    rows produce duplicate records. Empty input produces no archives.
    """
    spark = pages.sparkSession
    files.make_folder(spark, folder)
    folder = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_buffer() for batch in batches for record in batch[0])
        for first_record in records:
            uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            count = 0
            size = 0
            filesystem, path = _located(uri)
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                for record in chain([first_record], records):
                    count, size = count + 1, size + stream.write(
                        zlib.compress(record, _COMPRESSION_LEVEL, _GZIP)
                    )
                    if size >= file_bytes:
                        break
            yield pa.record_batch({"file": [uri], "records": [count], "bytes": [size]})

    original = F.max(struct("page_id", "record_id", "url", "date")).alias("original")
    digest_groups = (
        _prepare_captures(pages)
        .groupBy("digest")
        .agg(original, F.count("*").alias("group_size"))
    )
    duplicate_groups = stored(digest_groups.where("group_size > 1"))
    captures = join_groups(
        _prepare_captures(spread(pages)),
        duplicate_groups,
        "digest",
        "record_id",
        "left",
    )
    meets_min_size = F.length("payload") >= min_revisit_bytes
    is_revisit = (
        meets_min_size
        & isnotnull("original")
        & ~col("page_id").eqNullSafe(col("original.page_id"))
    )
    manifest = captures.select(_serialize_record(is_revisit)).mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    )
    return write_and_read_back(manifest, f"{folder}/manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List archive paths as ``file``, from the folder's manifest or, if absent, a recursive ``.warc.gz`` search."""
    if files.exists(spark, f"{folder}/manifest"):
        return spark.read.parquet(f"{folder}/manifest").select("file")
    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select(col("path").alias("file"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives listed in the ``file`` column into one row per record, using one task per archive.

    Rows have the gzip member's ``offset`` and ``length``, ``record_type``, ``record_id``, ``url``, ``captured_at``,
    ``page_id``, the ``original_id`` that a revisit refers to, ``payload_digest`` (hex SHA-1), ``payload_bytes``
    and, if ``payloads`` is set, ``payload``. Revisits have only their declared digest, with no payload or size.
    A corrupt or truncated archive fails the job.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            rows, buffered_bytes = [], 0
            for offset, length, member in _iter_gzip_members(uri):
                rows.extend(
                    {"file": uri, "offset": offset, "length": length, **record}
                    for record in _parse_records(member)
                )
                buffered_bytes += len(member)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("file").repartitionByRange(max(archives.count(), 1), "file")
    casts = {
        "captured_at": col("captured_at").try_cast("timestamp"),
        "page_id": col("page_id").try_cast("bigint"),
    }
    return paths.mapInArrow(read_partition, from_arrow_schema(schema)).withColumns(
        casts
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``refers_to`` (page id) from its original response.

    Both are null if that response is not in ``records``. The input should already be materialized.
    """
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop("payload_bytes")
    non_revisits = records.where(~is_revisit)
    revisit_counts = revisits.groupBy("original_id").agg(
        F.count("*").alias("group_size")
    )
    originals = non_revisits.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload_bytes"
    )
    groups = stored(
        lookup(originals, revisit_counts, "original_id").dropDuplicates(["original_id"])
    )
    resolved = join_groups(revisits, groups, "original_id", "offset", "left").drop(
        "group_size"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    dtypes = dict(pages.dtypes)
    timestamp = (
        col("captured_at")
        if dtypes.get("captured_at", "").startswith("timestamp")
        else lit(None)
    )
    if dtypes.get("captured_at") == "timestamp":
        timestamp = expr(
            "timestampadd(MICROSECOND, unix_micros(captured_at), TIMESTAMP_NTZ '1970-01-01')"
        )
    timestamp = coalesce(timestamp, expr("TIMESTAMP_NTZ '1970-01-01'"))
    date = concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id", url.alias("url"), date.alias("date"), payload.alias("payload")
    )
    captures = captures.withColumn("digest", sha1("payload"))
    record_hash = md5(to_json(struct("page_id", "url", "date", "digest")))
    name_based_uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", name_based_uuid)


def _serialize_record(is_revisit: Column) -> Column:
    """Serialize a capture as a WARC record. Revisits keep the HTTP headers and omit the payload."""
    http_headers = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(header.cast("binary"), body, lit(b"\r\n\r\n")).alias("record")


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _iter_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    filesystem, path = _located(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor = zlib.decompressobj(_GZIP)
            parts, bytes_read = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (buffer := stream.read(_READ_BYTES)):
                    raise ValueError(f"{uri} is cut off in the record at {offset}")
                parts.append(decompressor.decompress(buffer))
                bytes_read += len(buffer)
            buffer = decompressor.unused_data
            yield offset, bytes_read - len(buffer), b"".join(parts)
            offset += bytes_read - len(buffer)


def _parse_records(member: bytes) -> Iterator[dict]:
    """Parse the WARC records in a decompressed gzip member, which usually holds just one."""
    start = 0
    while start < len(member):
        if not member.startswith(b"WARC/", start):
            raise ValueError(
                f"no WARC record starts with {member[start : start + 20]!r}"
            )
        body_start = member.index(b"\r\n\r\n", start) + 4
        lines = (
            line.partition(":")
            for line in member[start : body_start - 4]
            .decode(errors="replace")
            .split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
        body_end = body_start + int(headers["content-length"])
        payload, start = member[body_start:body_end], body_end + 4
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        record = {
            "record_type": headers["warc-type"],
            "record_id": headers.get("warc-record-id"),
            "url": headers.get("warc-target-uri"),
            "captured_at": headers.get("warc-date"),
            "page_id": headers.get("page-id"),
            "original_id": headers.get("warc-refers-to"),
        }
        if headers["warc-type"] == "revisit":
            yield record | {
                "payload_digest": _parse_sha1_digest(
                    headers.get("warc-payload-digest", "")
                )
            }
        else:
            digest = hashlib.sha1(payload).hexdigest()
            yield record | {
                "payload_digest": digest,
                "payload_bytes": len(payload),
                "payload": payload,
            }


def _parse_sha1_digest(header_value: str) -> str | None:
    """Return a ``sha1:`` digest as hex, or None for other algorithms. Also accepts base32, which other tools write."""
    algorithm, _, digest = header_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )
