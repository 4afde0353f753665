"""Nearest vectors by cosine, through products of int8 blocks.

Vectors are scaled to length one and rounded to int8. The product of two int8 blocks estimates every
cosine, and the rounding errors bound how far off each estimate can be. Pairs whose upper bound misses
a query's k-th best lower bound are dropped; the others are recomputed from the original vectors, so
the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import read_table
from courtside.llm.vectors import Found, Search, search_blocks, usable

K = 5
QUERY_EVERY = 50
ROWS_PER_BLOCK = 32_768
#: Rows of a block that are multiplied at once.
TILE = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to length one."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 numbers, the scale of each vector, and the length of its rounding error."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    numbers = np.rint(units / scale).astype(np.int8)
    return numbers, scale[:, 0], np.sqrt(((units - numbers * scale) ** 2).sum(axis=1))


def index_block(row_ids: np.ndarray, rows: np.ndarray) -> Search:
    """Prepare the int8 tiles of a block of rows; the search finds the rows with the largest cosine to each query,
    apart from the query's own row."""
    tiles = []
    for low in range(0, len(row_ids), TILE):
        units = _unit(rows[low : low + TILE])
        numbers, scale, error = _quantise(units)
        tiles.append((row_ids[low : low + TILE], units, numbers, scale, error))

    def search(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Found:
        q_units = _unit(queries)
        q8, q_scale, q_error = _quantise(q_units)
        best: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # (score, -id), the best first
        floor = np.full(len(query_ids), -np.inf)
        for ids, units, r8, r_scale, r_error in tiles:
            # int8 products of up to 1000 components are exact in float32
            estimate = (q8.astype(np.float32) @ r8.T.astype(np.float32)) * q_scale[:, None] * r_scale
            slack = q_error[:, None] + r_error + q_error[:, None] * r_error + 1e-6
            own = query_ids[:, None] == ids
            lower = np.where(own, -np.inf, estimate - slack)
            if len(ids) > k:
                floor = np.maximum(floor, np.partition(lower, -k, axis=1)[:, -k])
            near = (estimate + slack >= floor[:, None]) & ~own
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                rows_left = np.flatnonzero(near[i])
                scores = (q_units[i] * units[rows_left]).sum(axis=1)
                order = np.lexsort((ids[rows_left], -scores))[:k]
                entries = zip(scores[order].tolist(), (-ids[rows_left[order]]).tolist(), strict=True)
                best[i] = heapq.nlargest(k, [*best[i], *entries])
        found = [(q, -r, s) for q, heap in zip(query_ids.tolist(), best, strict=True) for s, r in heap]
        return tuple(map(np.array, zip(*found, strict=True))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    return search


def nearest(vectors: DataFrame, every: int = QUERY_EVERY, k: int = K) -> DataFrame:
    """The ``k`` nearest vectors of each query, nearest first, equal scores by smaller id.

    ``vectors`` has vec_id and embedding; ids divisible by ``every`` are the queries. Vectors that are
    null, zero or hold null or non-finite components take no part. Rows that share an id count as one, with
    their best score. Other columns are left out.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).where(F.exists("embedding", lambda x: x != 0))
    return search_blocks(vectors, every, k, index_block, "double", ROWS_PER_BLOCK)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, root, "embeddings"))
