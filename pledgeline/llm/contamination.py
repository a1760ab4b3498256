"""Benchmark contamination detection using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages. The corpus is then scanned twice,
and neither pass shuffles the text:

1. Compute each term's passage frequency and sketch the TF-IDF matrix of all passages for a
   randomised SVD. The benchmark and the corpus get equal total weight. Only benchmark terms get a
   column, since no other term can contribute to a match.
2. Compare every document passage with every benchmark passage in the latent space, then verify the
   candidates using their longest common subsequence of words and the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pledgeline.functions.columns import column, or_blank
from pledgeline.llm.latent import (
    SparseMatrix,
    gram_product,
    smoothed_idf,
    random_probes,
    svd_from_sketch,
    l2_normalize_rows,
)
from pledgeline.llm.subsequences import LeakRules, max_window_overlap
from pledgeline.llm.tasks import map_texts, sum_over_texts
from pledgeline.llm.words import Windows, Words, split_words

PASSAGE_WORDS, PASSAGE_STRIDE = 32, 16
# If an item has no answer, this many trailing words are used as its answer.
_TRAILING_WORDS = 3
# Words are hashed to term ids 1 to 2**20. Term 0 is reserved for padding.
_NUM_FEATURES = (1 << 20) + 1
_MAX_COSINES_PER_BLOCK = 500_000
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "overlap": pa.float64(), "kind": pa.string()})
)


def _build_passage_matrix(words: Words) -> tuple[Windows, np.ndarray]:
    """Return the passages and a matrix with one zero-padded row of distinct terms per passage."""
    windows = words.windows(PASSAGE_WORDS, PASSAGE_STRIDE)
    terms = windows.gather((words.hashes >> 44).astype(np.int32) + 1, PASSAGE_WORDS)
    terms.sort(axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return windows, terms


class _Vocabulary:
    """Maps the benchmark's distinct ``terms`` to matrix column indices."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = np.unique(terms[terms > 0])
        self._columns = np.full(_NUM_FEATURES, -1, np.int32)
        self._columns[self.terms] = np.arange(len(self.terms))

    def matrix(self, terms: np.ndarray, values: np.ndarray) -> SparseMatrix:
        """Build a sparse passage-term matrix of ``values``, skipping out-of-vocabulary terms."""
        columns = self._columns.take(terms)
        flat_indices = np.flatnonzero(columns >= 0)
        entries = (
            flat_indices // PASSAGE_WORDS,
            columns.take(flat_indices),
            values.take(flat_indices),
        )
        return SparseMatrix(*entries, (len(terms), len(self.terms)))

    def tf_idf(self, terms: np.ndarray, weights: np.ndarray) -> SparseMatrix:
        """Return TF-IDF rows, L2-normalised over all terms and then restricted to the vocabulary."""
        return self.matrix(terms, l2_normalize_rows(weights.take(terms)))


def _sketch_corpus(
    docs: DataFrame, vocabulary: _Vocabulary, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDF weights, probes Q, and A'AQ for the corpus TF-IDF matrix A scaled to norm 1.

    A single pass is enough even though A = BW depends on the weights W: tasks multiply the
    unweighted B'B by random directions R, and W B'B R equals A'AQ for the probes Q = R / W.
    """
    directions = random_probes(len(vocabulary.terms), rank)

    def accumulate_passages(texts: list[str], acc: np.ndarray) -> None:
        _, terms = _build_passage_matrix(split_words(texts))
        acc[0] += len(terms)
        np.add.at(acc, terms[terms > 0], 1.0)
        unweighted = vocabulary.matrix(terms, np.ones_like(terms, np.float32))
        acc[_NUM_FEATURES:] += gram_product(unweighted, directions).ravel()

    totals = sum_over_texts(
        docs,
        "text",
        accumulate_passages,
        (_NUM_FEATURES + directions.size,),
        np.float64,
    )
    passage_freq = totals[:_NUM_FEATURES]
    product = totals[_NUM_FEATURES:].reshape(directions.shape)
    weights = smoothed_idf(passage_freq, passage_freq[0])
    weights[0] = 0
    vocab_weights = weights[vocabulary.terms, None]
    squared_norm = passage_freq @ np.square(weights)
    return (
        weights,
        directions / vocab_weights,
        vocab_weights * product / max(squared_norm, 1),
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index of benchmark items, with one latent probe vector per passage.

    Each probe is normalised by the cosine similarity that a verbatim copy of its passage would
    score. A single threshold therefore works regardless of an item's length or how well the latent
    space represents it.
    """

    vocabulary: _Vocabulary
    weights: np.ndarray
    basis: np.ndarray
    probes: np.ndarray
    passages: Windows
    item_ids: list[int]
    items: list[list[int]]
    answers: list[list[int]]

    def candidates(
        self, terms: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (document passage, benchmark passage) index pairs scoring at least ``min_cosine``."""
        embeddings = self.vocabulary.tf_idf(terms, self.weights) @ self.basis
        block_size = _MAX_COSINES_PER_BLOCK // len(self.probes) + 1
        for start in range(0, len(embeddings), block_size):
            hits = np.flatnonzero(
                embeddings[start : start + block_size] @ self.probes.T >= min_cosine
            )
            rows, passages = np.divmod(hits, len(self.probes))
            yield from zip((rows + start).tolist(), passages.tolist())

    def find(
        self, texts: Sequence[str], min_cosine: float, rules: LeakRules
    ) -> list[list[tuple]]:
        """Return, for each text, the (item id, overlap, kind) of every benchmark item found in it."""
        words = split_words(texts)
        windows, terms = _build_passage_matrix(words)
        best_leaks: list[dict[int, tuple[float, str]]] = [{} for _ in texts]
        seen_alignments = set()

        def get_context(text_idx: int, start: int, length: int) -> list[int]:
            margin = PASSAGE_WORDS + length // 2
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            span = slice(
                max(start - margin, text_start), min(start + length + margin, text_end)
            )
            return words.hashes[span].tolist()

        for window, passage in self.candidates(terms, min_cosine):
            text_idx, start = int(windows.text[window]), int(windows.start[window])
            item_idx = int(self.passages.text[passage])
            offset = int(self.passages.start[passage])
            item, answer, item_id = (
                self.items[item_idx],
                self.answers[item_idx],
                self.item_ids[item_idx],
            )
            leaks = [best_leaks[text_idx].get(item_id)]
            # All passages of one occurrence align to roughly the same position, so verify it once.
            alignment = (
                text_idx,
                item_idx,
                (start - words.offsets[text_idx] - offset) // PASSAGE_STRIDE,
            )
            if alignment not in seen_alignments:
                seen_alignments.add(alignment)
                context = get_context(text_idx, start - offset, len(item) + len(answer))
                leaks.append(rules.judge_item(item, answer, context))
            if len(item) > PASSAGE_WORDS:
                excerpt = item[offset : offset + PASSAGE_WORDS]
                overlap = max_window_overlap(
                    excerpt, get_context(text_idx, start, PASSAGE_WORDS), rules.excerpt
                )
                if overlap >= rules.excerpt:
                    leaks.append((overlap * PASSAGE_WORDS / len(item), "excerpt"))
            if any(leaks):
                best_leaks[text_idx][item_id] = max(
                    filter(None, leaks), key=lambda leak: leak[0]
                )
        return [
            [(item_id, *leak) for item_id, leak in leaks.items()]
            for leaks in best_leaks
        ]


def _build_index(
    docs: DataFrame, items: Sequence[Row], rank: int
) -> BenchmarkIndex | None:
    words, answers = (
        split_words([item[name] for item in items]) for name in ("text", "answer")
    )
    passages, terms = _build_passage_matrix(words)
    if not len(passages):
        return None
    vocabulary = _Vocabulary(terms)
    weights, probes, corpus_sketch = _sketch_corpus(docs, vocabulary, rank)
    benchmark_tf_idf = vocabulary.tf_idf(terms, weights)
    benchmark_sketch = gram_product(benchmark_tf_idf, probes) / len(passages)
    _, basis = svd_from_sketch(probes, corpus_sketch + benchmark_sketch, rank)
    embeddings = benchmark_tf_idf @ basis
    self_similarity = np.square(embeddings).sum(axis=1) * np.sqrt(
        passages.length / PASSAGE_WORDS
    )
    item_tokens = words.per_text()
    return BenchmarkIndex(
        vocabulary,
        weights,
        basis,
        (embeddings / np.maximum(self_similarity, 1e-12)[:, None]).astype(np.float32),
        Windows(
            passages.text,
            passages.start - words.offsets[passages.text],
            passages.length,
        ),
        [item.item_id for item in items],
        item_tokens,
        [
            answer or tokens[-_TRAILING_WORDS:]
            for tokens, answer in zip(item_tokens, answers.per_text())
        ],
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, answer: str | None, max_chars: int
) -> Iterator[list[Row]]:
    """Collect the distinct items in batches of up to roughly ``max_chars`` characters."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        or_blank("text").alias("text"),
        or_blank(answer or F.lit(None)).alias("answer"),
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length("text") + F.length("answer") + 1)).first()[0] or 0
    )
    num_batches = math.ceil(total_chars / max_chars)
    for batch_idx in range(num_batches):
        in_batch = F.pmod(F.xxhash64(*items.columns), F.lit(num_batches)) == batch_idx
        yield sorted(
            items.where(in_batch).collect(), key=lambda item: (item.text, item.answer)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
    rank: int = 128,
    min_cosine: float = 0.3,
    index_characters: int = 1_000_000,
    name: str = "leaks",
) -> DataFrame:
    """Add column ``name`` listing the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Texts are scanned in full. Each leak has an ``item_id``, an ``overlap`` (the fraction of the
    item's words matched in order) and a ``kind`` determined by ``rules``; leaks are sorted by id.
    ``answer`` is the name of the benchmark's answer column. Matching ignores case, punctuation and
    whitespace. A benchmark larger than ``index_characters`` is indexed in batches to bound the size
    of each broadcast.

    Null and empty texts have no leaks, and items without words never match. Items that share an id
    are reported once, with the highest overlap. Each row is evaluated on its text alone. An
    existing column called ``name`` is replaced, and all other columns pass through.
    """
    leaks_type = from_arrow_type(_LEAKS_ARROW_TYPE).simpleString()

    def build_leaks_column(index: BenchmarkIndex) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(index)
        )

        def search_chunks(chunks):
            local_index = cloudpickle.loads(broadcast_index.value)
            for texts in chunks:
                yield pa.array(
                    local_index.find(texts, min_cosine, rules), _LEAKS_ARROW_TYPE
                )

        return map_texts(search_chunks, "text", leaks_type)

    result = docs.withColumn(name, F.array().cast(leaks_type))
    for items in _iter_benchmark_batches(benchmark, answer, index_characters):
        if index := _build_index(docs, items, rank):
            result = result.withColumn(
                name, F.concat(column(name), build_leaks_column(index))
            )
    sorted_leaks = F.sort_array(column(name))
    return result.withColumn(name, sorted_leaks).withColumn(
        name, _max_overlap_per_item(column(name))
    )


def _max_overlap_per_item(leaks: Column) -> Column:
    """Keep each item's highest-overlap entry. ``leaks`` must be sorted by item id and overlap."""

    def is_last_for_item(leak: Column, position: Column) -> Column:
        next_leak = F.get(leaks, position + 1)
        return next_leak.isNull() | ~next_leak.item_id.eqNullSafe(leak.item_id)

    return F.filter(leaks, is_last_for_item)
