"""Subsequence matching to verify that a document region copies or paraphrases a benchmark item."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass


def lcs_length(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel algorithm."""
    position_masks: dict[Hashable, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = row = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def max_window_overlap(
    target: Sequence[Hashable], region: Sequence[Hashable], min_overlap: float
) -> float:
    """Return the largest fraction of ``target`` found in order in a sliding window of ``region``.

    Windows are 1.5 times the length of ``target``, so scattered stop words do not add up to a
    match. Returns 0 if the overlap with the entire region is below ``min_overlap``.
    """
    if lcs_length(target, region) < min_overlap * len(target):
        return 0.0
    width = len(target) * 3 // 2
    stride = max(len(target) // 4, 1)
    starts = range(0, max(len(region) - width, 0) + stride, stride)
    return max(lcs_length(target, region[i : i + width]) for i in starts) / len(target)


def contains_phrase(region: list[Hashable], phrase: list[Hashable]) -> bool:
    """Return whether ``phrase`` appears verbatim in ``region``."""
    return any(region[i : i + len(phrase)] == phrase for i in range(len(region)))


@dataclass(frozen=True)
class LeakRules:
    """Thresholds on in-order overlap with a benchmark item that mark a document as contaminated.

    * ``copy``: minimum fraction of the item's words.
    * ``paraphrase``: lower minimum that applies when the item's answer is also present.
    * ``excerpt``: minimum fraction of a single passage of a longer item.

    Items with fewer than ``whole_below`` words must match verbatim.
    """

    copy: float = 0.7
    paraphrase: float = 0.5
    excerpt: float = 0.75
    whole_below: int = 10

    def judge_item(
        self, item: list, answer: list, region: list
    ) -> tuple[float, str] | None:
        """Return (overlap, leak kind) if ``region`` copies or paraphrases the item, else None."""
        if len(item) < self.whole_below:
            return (1.0, "copy") if contains_phrase(region, item) else None
        overlap = max_window_overlap(item, region, self.paraphrase)
        if overlap >= self.copy:
            return overlap, "copy"
        if overlap >= self.paraphrase and contains_phrase(region, answer):
            return overlap, "paraphrase"
        return None
