"""Tests that each pipeline stage removes exactly the expected documents or content."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pledgeline.scratch import materialize
from tests.llm.corpus import TextGenerator, create_documents_df
from tests.support import frame

TEXT_GENERATOR = TextGenerator(0)
BENCHMARK_ITEM = TEXT_GENERATOR.prose(30)
GOOD_DOCS = dict(enumerate(TEXT_GENERATOR.prose(150) for _ in range(60)))
JUNK_DOCS = {100 + n: TEXT_GENERATOR.junk(100) for n in range(45)}
EMPTY_DOCS = {200: None, 201: ""}
DUPLICATE_DOCS = {300: GOOD_DOCS[0], 301: TEXT_GENERATOR.reworded(GOOD_DOCS[1], 1)}
CONTAMINATED_DOCS = {
    400: f"{TEXT_GENERATOR.prose(80)} {BENCHMARK_ITEM} {TEXT_GENERATOR.prose(80)}"
}
OPENING_TEXT = TEXT_GENERATOR.prose(150)
# This token is fake test data.
OTHER_DOCS = {
    500: f"{OPENING_TEXT} token=MadeUpForThisTest",
    501: TEXT_GENERATOR.prose(30_000),
}
ALL_DOCS = (
    GOOD_DOCS | JUNK_DOCS | EMPTY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | OTHER_DOCS
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id in GOOD_DOCS))
        for doc_id in GOOD_DOCS | JUNK_DOCS
        if doc_id % 5
    ]
    frame(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = frame(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_produce_expected_rows_and_preserve_schema(spark, folder):
    rows = [*ALL_DOCS.items(), (2, GOOD_DOCS[2])]
    docs_df = create_documents_df(spark, rows, "score", "leaks", "key").withColumn(
        "n_chars", F.length("text")
    )
    remaining_ids = set(ALL_DOCS)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_docs in zip(
        filters,
        (JUNK_DOCS | EMPTY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}),
        strict=True,
    ):
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        remaining_ids -= set(dropped_docs)
        assert {row.doc_id for row in filtered_df.collect()} == remaining_ids, name
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df

    expected = ALL_DOCS | {500: f"{OPENING_TEXT} token=[REDACTED]"}
    assert docs_df.count() == len(remaining_ids)
    for doc_id, *values in docs_df.collect():
        assert values == [expected[doc_id], "own", "own", "own", len(expected[doc_id])]
    packed = pack(spark, docs_df, folder).collect()
    assert {row.doc_id for row in packed} == remaining_ids
    assert {row.doc_id for row in packed if row.piece} == {501}


def test_empty_corpus_returns_no_batches(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
