"""Tests that WARC archives preserve every payload for both full scans and record lookups."""

from __future__ import annotations

import hashlib
from pathlib import Path
from unittest.mock import patch

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pledgeline.llm import warc
from pledgeline.llm.seekable import SeekableReader
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_same_rows, frame, tuples

SCHEMA = "page_id bigint, url string, html string"
DUPLICATE_TEXT = "é" * 50
# The page that mimics a record boundary and the URL containing a line break are fake test data.
PAGES = [
    *((n, f"https://site.example/{n}", TextGenerator(n).prose(60)) for n in range(30)),
    *((100 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, "https://copy.example/", DUPLICATE_TEXT) for n in (52, 50, 50, 51, 52, None)),
    *((n, "", "s" * 99) for n in (60, 61)),
    (
        70,
        "http://a b/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("archive"))
    pages_df = (
        frame(spark, SCHEMA, PAGES).repartition(2).withColumn("digest", F.lit("own"))
    )
    warc.write_archive(pages_df, path, frame_bytes=2_000, frames_per_bundle=3)
    return path


def test_round_trip_preserves_payloads_and_stores_duplicates_once(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 50) if page_id in (51, 52) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    metadata_df = warc.describe_payloads(warc.read_archive(spark, archive))
    assert_same_rows(metadata_df.drop("record_id").collect(), expected)


def test_index_locates_each_record_within_its_frame(spark, archive):
    index = warc.read_index(spark, archive).collect()
    assert len(index) == len(PAGES) and len({row.bundle for row in index}) > 2
    for row in index:
        with Path(archive, "bundles", row.bundle).open("rb") as file:
            record = SeekableReader(file).frame(row.frame)[
                row.offset : row.offset + row.length
            ]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: <{row.record_id}>".encode() in record


def test_standard_zstd_decoder_reads_bundle_as_single_stream(archive):
    for bundle in Path(archive, "bundles").iterdir():
        with bundle.open("rb") as file, zstandard.open(bundle) as stream:
            reader = SeekableReader(file)
            assert stream.readall() == b"".join(map(reader.frame, range(len(reader))))


def test_fetches_records_by_id(spark, archive):
    known_ids_df = (
        warc.read_index(spark, archive)
        .filter("page_id IN (7, 51, 70)")
        .select("record_id")
    )
    requested_ids_df = known_ids_df.union(
        frame(spark, "record_id string", [("unknown",), (None,)])
    )
    fetched_df = warc.fetch_records(requested_ids_df, archive)
    assert tuples(
        fetched_df.select("page_id", "url", F.col("payload").cast("string"))
    ) == [
        PAGES[7],
        (51, "https://copy.example/", None),
        (70, "http://a%20b/%0D%0AWARC-Type:%20revisit", PAGES[-1][2]),
    ]


def test_ignores_orphan_files_from_failed_tasks_and_raises_on_corruption(
    spark, tmp_path
):
    warc.write_archive(frame(spark, SCHEMA, PAGES[:1]), tmp_path.as_uri())
    (bundle,) = tmp_path.glob("bundles/*")
    content = bundle.read_bytes()
    bundle.with_name("unfinished.warc.zst").write_bytes(content[:50])
    assert warc.read_archive(spark, tmp_path.as_uri()).count() == 1
    bundle.write_bytes(content[:200] + bytes([content[200] ^ 1]) + content[201:])
    with pytest.raises(PySparkException, match="decompress"):
        warc.read_archive(spark, tmp_path.as_uri()).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archive(frame(spark, SCHEMA, []), str(tmp_path)).collect() == []
    assert (
        warc.describe_payloads(warc.read_archive(spark, str(tmp_path))).collect() == []
    )


@pytest.mark.parametrize(
    ("archive", "address"),
    [
        ("s3a://crawl/a", "s3://crawl/a"),
        ("hdfs://node/a", "hdfs://node/a"),
        ("/s3a/a", "/s3a/a"),
    ],
)
def test_bundle_dir_uses_arrow_compatible_uri_scheme(archive, address):
    # These URIs are fake test data.
    with patch.object(warc, "fs") as mock_fs:
        warc._resolve_bundle_dir(archive)
    mock_fs.FileSystem.from_uri.assert_called_once_with(f"{address}/bundles")
