"""Exact inner products of vectors of whole numbers."""

from __future__ import annotations

import numpy as np

#: Below this size, sums of up to 8192 products are exact in doubles.
SMALL = float(1 << 20)


def is_large(vectors: np.ndarray) -> np.ndarray:
    """Whether sums of a row's products may be inexact in doubles."""
    return (np.abs(vectors) >= SMALL).any(axis=1) | (vectors.shape[1] > 8192)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers, given as doubles.

    Rows with very large components are multiplied as Python integers. A product that doesn't fit a 64-bit
    integer raises an OverflowError.
    """
    large_left, large_right = is_large(left), is_large(right)
    if not large_left.any() and not large_right.any():
        return (left @ right.T).astype(np.int64)
    out = np.zeros((len(left), len(right)), dtype=np.int64)
    out[np.ix_(~large_left, ~large_right)] = (left[~large_left] @ right[~large_right].T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    for rows, columns in ((large_left, np.ones(len(right), dtype=bool)), (~large_left, large_right)):
        if rows.any() and columns.any():
            out[np.ix_(rows, columns)] = (whole(left[rows]) @ whole(right[columns]).T).astype(np.int64)
    return out


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))
