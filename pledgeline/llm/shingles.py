"""Word shingle sets, MinHash signatures and Jaccard similarity, computed within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import xxhash

from pledgeline.llm.words import splitmix64, span_hashes, split_words

NUM_MINHASHES = 64
_MINHASH_MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ]
    | 1
)
_MINHASH_BATCH_SIZE = 4_096
_MAX_INCIDENCE_CELLS = 4_000_000


def shingle_sets(texts: Sequence[str], shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words. A text without words produces a
    single hash of its raw content.
    """
    words = split_words(texts)
    windows = words.windows(shingle_size, 1)
    hashes = span_hashes(words.hashes, windows.start, windows.start + windows.length)
    boundaries = np.searchsorted(windows.text, np.arange(1, len(texts)))
    for text, shingles in zip(texts, np.split(hashes, boundaries)):
        if len(shingles):
            shingles.sort()
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        else:
            yield np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    hashes32 = shingles.astype(np.uint32)
    starts = range(0, len(hashes32), _MINHASH_BATCH_SIZE)
    minima = [
        (_MINHASH_MULTIPLIERS * hashes32[i : i + _MINHASH_BATCH_SIZE]).min(axis=1)
        for i in starts
    ]
    return np.minimum.reduce(minima).view(np.int32)


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` after adding the edges ``src``-``dst``.

    In both input and output, a node's root is the smallest node in its connected component.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        edge_roots = (roots[src], roots[dst])
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def cluster_signatures(
    signatures: np.ndarray, bucket_sizes: np.ndarray, min_matches: int
) -> np.ndarray:
    """Cluster the signatures within each bucket and return each signature's root.

    Two signatures are linked if they match in at least ``min_matches`` positions. All buckets are
    processed together by comparing each row with the row at offset 1, then offset 2, and so on.
    """
    roots = rows = np.arange(len(signatures))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            return roots
        unmerged = rows[roots[rows] != roots[rows + offset]]
        similar = unmerged[
            np.count_nonzero(signatures[unmerged] == signatures[unmerged + offset], 1)
            >= min_matches
        ]
        roots = merge_roots(roots, similar, similar + offset)


def jaccard_block(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between the sets at indices ``left`` and ``right``.

    Intersection sizes are products of incidence matrices over shingles that occur more than once.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    equals_next = np.diff(shingles[order]) == 0
    is_first = ~np.append(False, equals_next)
    is_shared = ~is_first | np.append(equals_next, False)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    num_columns = np.count_nonzero(is_first[is_shared])

    intersections = np.zeros((len(left), len(right)))
    step = _MAX_INCIDENCE_CELLS // len(sets)
    for start in range(0, num_columns, step):
        entries = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, num_columns - start)), np.float32)
        incidence[set_ids[entries], columns[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
