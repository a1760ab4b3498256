"""Latent semantic analysis using randomised singular value decomposition.

Based on Halko, Martinsson and Tropp, "Finding Structure with Randomness" (SIAM Review, 2011). The
TF-IDF matrix A has one row per text or passage and is never materialized: each task builds its own
rows and returns only its partial sum of A'AQ for a thin matrix Q, whose size is independent of the
corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_OVERSAMPLING = 8
_MAX_GATHERED_VALUES = 100_000


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> SparseMatrix:
        """Return the transposed matrix."""
        downcast_columns = self.columns.astype(np.min_scalar_type(self.shape[1]))
        order = np.argsort(downcast_columns, kind="stable")
        entries = (self.columns[order], self.rows[order], self.values[order])
        return SparseMatrix(*entries, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of non-zero entries."""
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        row_nnz = np.bincount(self.rows, minlength=self.shape[0])
        row_offsets = np.cumsum(row_nnz) - row_nnz
        for nnz in np.flatnonzero(np.bincount(row_nnz)[1:]) + 1:
            matching_rows = np.flatnonzero(row_nnz == nnz)
            batch_size = _MAX_GATHERED_VALUES // max(nnz * dense.shape[1], 1) + 1
            for start in range(0, len(matching_rows), batch_size):
                rows = matching_rows[start : start + batch_size]
                entry_indices = row_offsets[rows, None] + np.arange(nnz)
                gathered = dense.take(self.columns[entry_indices], axis=0)
                product[rows] = (self.values[entry_indices][:, None, :] @ gathered)[
                    :, 0
                ]
        return product


def smoothed_idf(doc_freq: np.ndarray, num_docs: int) -> np.ndarray:
    """Return the smoothed IDF of terms that occur in ``doc_freq`` of ``num_docs`` documents."""
    return (np.log((1 + num_docs) / (1 + doc_freq)) + 1).astype(np.float32)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def gram_product(matrix: np.ndarray | SparseMatrix, probes: np.ndarray) -> np.ndarray:
    """Compute A'AQ for a block of rows of A. Summing over all blocks gives the full product."""
    return matrix.transpose() @ (matrix @ probes)


def random_probes(num_columns: int, rank: int) -> np.ndarray:
    """Return random orthonormal probe vectors, oversampled slightly beyond ``rank``."""
    gaussian = np.random.default_rng(0).standard_normal(
        (num_columns, rank + _OVERSAMPLING)
    )
    return np.ascontiguousarray(np.linalg.qr(gaussian).Q, np.float32)


def svd_from_sketch(
    probes: np.ndarray, sketch: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values of A and its right singular vectors as columns.

    Uses the Nystrom approximation of A'A, where ``sketch`` is A'A multiplied by ``probes``. Fewer
    than ``rank`` components are returned if the matrix has lower rank.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch.astype(np.float64))
    is_significant = eigenvalues > 1e-6 * eigenvalues.max(initial=0)
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return singular_values[:rank], np.ascontiguousarray(
        singular_vectors[:, :rank], np.float32
    )


def randomised_svd(
    multiply: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine random probes with ``passes - 1`` power iterations, then apply ``svd_from_sketch``.

    ``multiply`` computes A'AQ and is called once per pass.
    """
    probes = random_probes(num_columns, rank)
    for _ in range(passes - 1):
        probes = np.ascontiguousarray(np.linalg.qr(multiply(probes)).Q, np.float32)
    return svd_from_sketch(probes, multiply(probes), rank)
