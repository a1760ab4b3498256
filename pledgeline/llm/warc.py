"""Read and write web pages as WARC records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
ID to its bundle, frame and offset within the frame. Fetching a record reads only one small frame.

Each task attempt writes bundles under unique names, and Spark commits index rows only for successful
attempts. Readers rely on the index, so orphaned files from a lost executor are never read. The
directory can be on any file system supported by both Spark and ``pyarrow.fs``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pledgeline.functions.columns import or_blank
from pledgeline.llm.frames import broadcast_if_small
from pledgeline.llm.seekable import SeekableReader, build_seek_table
from pledgeline.operators.joins import enrich_left, skew_join
from pledgeline.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Percent-encode control characters and spaces in URLs, since they would break a header line.
_URI_ESCAPES = {code: f"%{code:02X}" for code in range(0x21)}
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "response_id": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: str) -> Column:
    """Build a deterministic, name-based UUID from the page ID and payload digest."""
    digest = F.md5(F.concat_ws(":", page_id, "digest"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record ID and, for revisits, the ID of the original response.

    Duplicates are detected from digests alone, so payloads are never shuffled by content.
    """
    payload = or_blank("html").cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    digests = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        ),
        "digests",
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .drop("last")
    )
    duplicates = skew_join(digests, duplicate_digests, ["digest"], salt_from=digests)
    revisits = materialize(
        duplicates.where(F.col("page_id") > F.col("first")).distinct(), "revisits"
    )
    return pages.join(
        broadcast_if_small(revisits, revisits.count()), ["page_id", "digest"], "left"
    ).select(
        *pages.columns,
        _record_id("page_id").alias("record_id"),
        F.when(F.col("first").isNotNull(), _record_id("first")).alias("response_id"),
    )


def _serialize_record(page: dict, date: str) -> bytes:
    is_revisit = page["response_id"] is not None
    block = _HTTP_HEAD if is_revisit else _HTTP_HEAD + page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": (page["url"] or "about:blank").translate(_URI_ESCAPES),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['response_id']}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_records(data: bytes) -> Iterator[dict]:
    """Parse the concatenated WARC records in ``data``."""
    offset = 0
    while offset < len(data):
        header_end = data.index(_BLANK_LINE, offset)
        headers = dict(
            line.split(": ", 1)
            for line in data[offset:header_end].decode().split("\r\n")[1:]
        )
        start = header_end + len(_BLANK_LINE)
        end = start + int(headers["Content-Length"])
        is_response = headers["WARC-Type"] == "response"
        yield {
            "record_id": headers["WARC-Record-ID"].strip("<>"),
            "page_id": (
                int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
            ),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "response_id": headers.get(
                "WARC-Refers-To", headers["WARC-Record-ID"]
            ).strip("<>"),
            "payload": (
                data[start:end].partition(_BLANK_LINE)[2] if is_response else None
            ),
        }
        offset = end + len(_BLANK_LINE)


def _iter_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Buffer whole records until they reach ``frame_bytes``; yield each frame and its index entries."""
    content, entries = bytearray(), []
    for page in pages:
        record = _serialize_record(page, date)
        location = {"offset": len(content), "length": len(record)}
        entries.append(
            {"record_id": page["record_id"], "page_id": page["page_id"], **location}
        )
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _resolve_bundle_dir(archive: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, path = archive.partition("://")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}{separator}{path}/bundles"
    )


def _create_bundle(archive: str, name: str) -> BinaryIO:
    file_system, bundle_dir = _resolve_bundle_dir(archive)
    file_system.create_dir(bundle_dir)
    return file_system.open_output_stream(f"{bundle_dir}/{name}", compression=None)


def _open_bundle(archive: str, name: str) -> BinaryIO:
    file_system, bundle_dir = _resolve_bundle_dir(archive)
    return file_system.open_input_file(f"{bundle_dir}/{name}")


def write_archive(
    pages: DataFrame,
    archive: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    frames_per_bundle: int = 1_024,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as the response and
    the others as revisits. A page with a null ID is always a response, and a missing URL is written
    as ``about:blank``. Duplicate rows produce duplicate records with the same ID. Records are never
    split, so frames can exceed ``frame_bytes``. Other columns are ignored, and empty input gives an
    empty index. ``archive`` is a URI or an absolute path and must not already contain an index.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches):
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 64)
            for row in batch.slice(start, 64).to_pylist()
        )
        frames = _iter_frames(rows, date, frame_bytes)
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        for first_frame in frames:
            name = f"{uuid.uuid4().hex}.warc.zst"
            frame_sizes = []
            with _create_bundle(archive, name) as file:
                for content, entries in chain(
                    [first_frame], islice(frames, frames_per_bundle - 1)
                ):
                    location = {"bundle": name, "frame": len(frame_sizes)}
                    frame_sizes.append(
                        (file.write(compressor.compress(content)), len(content))
                    )
                    yield pa.RecordBatch.from_pylist(
                        [e | location for e in entries], _INDEX
                    )
                file.write(build_seek_table(frame_sizes))

    records = _plan_records(pages, min_revisit_bytes)
    records.mapInArrow(write_bundles, from_arrow_schema(_INDEX)).write.parquet(
        f"{archive}/index"
    )
    return read_index(pages.sparkSession, archive)


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    """Read each ``record_id`` and ``page_id`` with its bundle, frame, in-frame offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(f"{archive}/index")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all records, parsing the bundles frame by frame.

    ``response_id`` identifies the record that holds the payload; for a response, this is its own ID.
    A revisit's ``payload`` is null.
    """

    def read_bundles(batches):
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with _open_bundle(archive, name) as file:
                reader = SeekableReader(file)
                for frame_index in range(len(reader)):
                    records = list(_parse_records(reader.frame(frame_index)))
                    yield pa.RecordBatch.from_pylist(records, _RECORDS)

    bundles = read_index(spark, archive).select("bundle").distinct()
    return bundles.repartitionByRange(max(bundles.count(), 1), "bundle").mapInArrow(
        read_bundles, from_arrow_schema(_RECORDS)
    )


def fetch_records(record_ids: DataFrame, archive: str) -> DataFrame:
    """Look up records by ``record_id``, decompressing only the frames that contain them.

    Unknown and null IDs are ignored. The schema matches that of ``read_archive``.
    """

    def read_indexed_records(batches):
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with _open_bundle(archive, name) as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    raw_records = (
                        frame[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    )
                    records = list(_parse_records(b"".join(raw_records)))
                    yield pa.RecordBatch.from_pylist(records, _RECORDS)

    return (
        read_index(record_ids.sparkSession, archive)
        .join(record_ids.select("record_id").distinct(), "record_id", "semi")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_indexed_records, from_arrow_schema(_RECORDS))
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each record's full payload from the bytes actually read.

    A revisit inherits both from the response it references, whose page ID is given in ``refers_to``.
    """
    stat_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    with_stats = materialize(
        records.withColumns(stat_columns).drop("payload", "url"), "records"
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = with_stats.where(~is_revisit)
    response_stats = responses.select(
        "response_id", F.col("page_id").alias("refers_to"), *stat_columns
    )
    revisits = enrich_left(
        with_stats.where(is_revisit).drop(*stat_columns),
        response_stats.distinct(),
        ["response_id"],
        with_stats,
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id", *stat_columns, "record_type", "refers_to", "record_id"
    )
