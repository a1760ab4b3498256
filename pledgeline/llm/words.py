"""Vectorised tokenisation and word hashing for a batch of texts.

A word is a run of letters, digits and combining marks. Words are compared in lower case.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_ASCII_SIZE = 128


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Build power lookup tables: ``base ** n == coarse[n >> 10] * fine[n & 1023]``, n <= count."""
    coarse = np.arange(0, count + 1, 1_024, np.uint64)
    fine = np.arange(1_024, dtype=np.uint64)
    return np.uint64(base) ** coarse, np.uint64(base) ** fine


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]`` in O(len(values)) time."""
    prefix_sums = np.outer(*_power_tables(_HASH_BASE, len(values))).ravel()[
        : len(values) + 1
    ]
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    coarse, fine = _power_tables(_HASH_BASE_INVERSE, len(values))
    fine *= np.uint64(_HASH_BASE_INVERSE)
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * coarse[starts >> 10]
        * fine[starts & 1_023]
    )


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count, e.g. (2, 3) gives 0, 1, 0, 1, 2."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass(frozen=True)
class Windows:
    """Sliding windows over words, each stored as a text index, first word index and length."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: slice | np.ndarray) -> Windows:
        return Windows(self.text[index], self.start[index], self.length[index])

    def gather(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return one row per window with its words' ``values``, zero-padded to ``width``."""
        padded = np.concatenate([values, np.zeros(width, values.dtype)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[self.start]
        short_indices = np.flatnonzero(self.length < width)
        rows[short_indices] *= np.arange(width) < self.length[short_indices, None]
        return rows


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, concatenated with a newline after each text.

    ``points`` holds the code points; ``letters`` holds them in lower case, with 0 outside words.
    Word ``i`` spans ``starts[i]:ends[i]``; text ``t`` has the words ``offsets[t]:offsets[t + 1]``
    and the code points ``bounds[t]:bounds[t + 1] - 1``.
    """

    points: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def per_text(self) -> list[list[int]]:
        """Return a list of word hashes for each text."""
        return [hashes.tolist() for hashes in np.split(self.hashes, self.offsets[1:-1])]

    def windows(self, width: int, stride: int) -> Windows:
        """Return sliding windows covering every word, aligning each text's last window to its end.

        A text with fewer than ``width`` words has one short window; a text with no words has none.
        """
        counts = self.counts
        last_start = np.maximum(counts - width, 0)
        window_counts = np.where(counts > 0, -(-last_start // stride) + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), window_counts)
        start = np.minimum(
            concat_ranges(window_counts) * stride, last_start[text_indices]
        )
        return Windows(
            text_indices,
            self.offsets[text_indices] + start,
            np.minimum(counts, width)[text_indices],
        )


def _casefold_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(max(int(code_points.max(initial=0)) + 1, _ASCII_SIZE), np.uint32)
    lookup[:_ASCII_SIZE] = lookup[code_points[code_points >= _ASCII_SIZE]] = 1
    for code_point in np.flatnonzero(lookup).tolist():
        character = chr(code_point)
        is_word_char = unicodedata.category(character)[0] in "LNM"
        lookup[code_point] = ord(character.lower()[0]) if is_word_char else 0
    return lookup.take(code_points)


def split_words(texts: Sequence[str]) -> Words:
    """Tokenise the texts and hash each word."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    letters = _casefold_code_points(code_points)
    word_boundaries = np.flatnonzero(np.diff(letters > 0, prepend=False))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    hashes = span_hashes(letters, starts, ends)
    return Words(
        code_points,
        letters,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, bounds),
        bounds,
    )
