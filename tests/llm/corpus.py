"""Helpers for generating small test corpora. All words, texts and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES = "ba ke mi no ru sa té vo wü xa yo zi lem pan dor".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "word",
    "\N{SLIGHTLY SMILING FACE}\x00İ",
    "x" * 700_000,
]


class TextGenerator(random.Random):
    """Generates random text with Zipf-distributed word frequencies."""

    def words(self, num_words: int) -> list[str]:
        return self.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)

    def prose(self, num_words: int) -> str:
        words = self.words(num_words)
        sentences = (
            " ".join(words[i : i + 9]).capitalize() for i in range(0, num_words, 9)
        )
        return ". ".join(sentences) + "."

    def junk(self, num_words: int) -> str:
        words = self.words(num_words)
        return self.choice(
            [
                " | ".join(words),
                "!! ".join(words).upper(),
                " ".join(word for word in words for _ in range(3)),
            ]
        )

    def reworded(self, text: str, num_replacements: int, keep_last: int = 0) -> str:
        words = text.split()
        for i in self.sample(range(len(words) - keep_last), num_replacements):
            words[i] = self.choice(VOCABULARY[500:])
        return " ".join(words)

    def around(self, passage: str, num_words: int = 120) -> str:
        prefix_len = self.randrange(num_words)
        return " ".join(
            [*self.words(prefix_len), passage, *self.words(num_words - prefix_len)]
        )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *conflicting_cols: str
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame, adding ``conflicting_cols`` to test name collisions."""
    df = frame(spark, "doc_id bigint, text string", rows).repartition(2)
    return (
        df.withColumns({name: F.lit("own") for name in conflicting_cols})
        if conflicting_cols
        else df
    )
