"""Tests for corpus queries on the sample tables, using reference SQL or held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pytest

from pledgeline.llm import queries, queries_sql
from tests.llm.corpus import create_documents_df
from tests.llm.test_credentials import FAKE_ACCESS_KEY_ID, HEX, reference_scan
from tests.support import assert_same_rows


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()


def test_warc_round_trip_preserves_all_pages(spark, sample):
    records = queries.warc_round_trip(spark, sample).collect()
    assert_same_rows(records, run_sql(sample, queries_sql.WARC_ROUND_TRIP))


def test_nearest_embeddings_match_full_sort(spark, sample):
    hits = queries.nearest_embeddings(spark, sample).collect()
    assert_same_rows(hits, run_sql(sample, queries_sql.NEAREST_EMBEDDINGS))


def test_credential_counts_and_digests_match_reference_spans(spark, sample):
    counted_kinds = ("assign", "access", "hex")
    expected = []
    for doc_id, text in run_sql(
        sample, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        spans = [
            ":".join(map(str, span))
            for span in reference_scan(text, whole_matches=True)
        ]
        digest = hashlib.sha256(
            ",".join(s for s in spans if s.startswith(counted_kinds)).encode()
        )
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in counted_kinds
        )
        expected.append((doc_id, *counts, digest.hexdigest(), ",".join(spans)))
    assert_same_rows(queries.credential_findings(spark, sample).collect(), expected)


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The keys and the password are fake test data.
    text = f'é Token = "{HEX}" passwd=elevenchars {FAKE_ACCESS_KEY_ID}'
    create_documents_df(spark, [(1, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digest_input = "assign:2:27,hex:11:27,access:48:68"
    spans = "assign:2:27,hex:11:27,password:36:47,access:48:68"
    expected = (1, 1, 1, 1, hashlib.sha256(digest_input.encode()).hexdigest(), spans)
    assert_same_rows(
        queries.credential_findings(spark, str(tmp_path)).collect(), [expected]
    )


def test_detects_all_verbatim_benchmark_leaks(spark, sample):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_ids = {doc_id for (doc_id,) in run_sql(sample, sql)}
    rows = queries.benchmark_leaks(spark, sample).filter("contaminated").collect()
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in rows}
    assert len(rows) <= 1.1 * len(verbatim_ids)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.9),
    ],
)
def test_held_out_accuracy(spark, sample, query, label, folds, fold, least):
    true_labels = dict(run_sql(sample, f"SELECT doc_id, {label} FROM labels"))
    rows = query(spark, sample).collect()
    assert len(rows) == run_sql(sample, "SELECT count(*) FROM documents")[0][0]
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(correct) / len(correct) >= least


def test_shards_are_balanced_by_byte_size(spark, sample):
    shard_sizes = dict(
        queries.balanced_shards(spark, sample).groupBy("shard").sum("size").collect()
    )
    assert sorted(shard_sizes) == list(range(24))
    assert min(shard_sizes.values()) > 0.99 * sorted(shard_sizes.values())[12]
