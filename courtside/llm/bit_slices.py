"""Exact top k by integer inner product on a bit-sliced index.

Each component is quantised to an integer and stored as slices: slice i of a component is a bitmap over
all rows of the block that holds bit i. A query's scores are sums of slices, added for all rows at once
with bitwise operations. The best rows are then chosen from the most significant slice of the sums
downward; rows that are still equal after the last slice share the boundary score and go by id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import read_table
from courtside.llm.exact import best_rows, exact_products, is_large
from courtside.llm.vectors import Found, Index, Search, search_blocks, usable

K = 20
QUERY_EVERY = 20
STEPS = 64
ROWS_PER_BLOCK = 65_536


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack rows of booleans into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    gap = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, gap)])).view(np.uint64)


class BitSlices:
    """Slices of every component of a block of integer vectors, which lie in order of their ids."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.n = len(vectors)
        self.least = vectors.min(axis=0)
        offset = (vectors - self.least).T
        self.top = [int(x).bit_length() for x in offset.max(axis=1)]
        self.slices = [
            _bitmaps((column >> np.arange(bits)[:, None] & 1).astype(bool)) for column, bits in zip(offset, self.top, strict=True)
        ]
        self.everyone = _bitmaps(np.ones(self.n, dtype=bool))

    def _sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of all rows' scores, each raised by the same amount so that none is negative."""
        by_weight: dict[int, list[np.ndarray]] = {}
        for factor, bits, planes in zip(query.tolist(), self.top, self.slices, strict=True):
            planes = planes if factor >= 0 else planes ^ self.everyone  # -x is (2**bits - 1 - x) less a constant
            for shift in range(abs(factor).bit_length()):
                if abs(factor) >> shift & 1:
                    for i in range(bits):
                        by_weight.setdefault(shift + i, []).append(planes[i])
        out, weight = [], 0
        while by_weight:
            group = np.array(by_weight.pop(weight, [np.zeros_like(self.everyone)]))
            carried = []
            while len(group) > 1:  # three bitmaps of one weight become one of that weight and one of the next
                if len(group) == 2:
                    group = np.concatenate((group, np.zeros_like(group[:1])))
                m = len(group) // 3 * 3
                a, b, c = group[0:m:3], group[1:m:3], group[2:m:3]
                either = a ^ b
                carried.extend((a & b) | (c & either))
                group = np.concatenate((either ^ c, group[m:]))
            out.append(group[0])
            weight += 1
            if carried:
                by_weight.setdefault(weight, []).extend(carried)
        return out

    def top_rows(self, query: np.ndarray, k: int, skip: range = range(0)) -> np.ndarray:
        """Positions of the ``k`` rows with the largest scores, without the rows ``skip``; ties by position."""
        sure, equal = np.zeros_like(self.everyone), self.everyone.copy()
        for row in skip:
            equal[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        for plane in reversed(self._sums(query)):
            higher = sure | (equal & plane)
            n = int(np.bitwise_count(higher).sum())
            if n > k:
                equal &= plane
            else:
                sure, equal = higher, equal & ~plane
                if n == k:
                    return self._positions(sure)
        chosen = self._positions(sure)
        return np.concatenate((chosen, self._positions(equal)[: k - len(chosen)]))

    def _positions(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), count=self.n, bitorder="little"))


def index_block(steps: int) -> Index:
    """How to index a block of rows: bit slices for usual vectors, exact products for very large ones."""

    def index(row_ids: np.ndarray, rows: np.ndarray) -> Search:
        rows = np.floor(steps * rows)
        large = is_large(rows)
        usual_ids, usual, large_ids, huge = row_ids[~large], rows[~large].astype(np.int64), row_ids[large], rows[large]
        slices = BitSlices(usual) if len(usual) else None

        def exact(query_id: int, query: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
            other = np.flatnonzero(ids != query_id)
            scores = exact_products(query[None], among[other])[0]
            best = best_rows(scores, ids[other], k)
            return ids[other][best], scores[best]

        def search(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Found:
            queries, found = np.floor(steps * queries), [(np.zeros(0, np.int64),) * 3]
            own = (np.searchsorted(usual_ids, query_ids, side).tolist() for side in ("left", "right"))
            for query_id, query, whole, low, high in zip(query_ids.tolist(), queries, ~is_large(queries), *own, strict=True):
                if not whole:
                    hits = [exact(query_id, query, row_ids, rows, k)]
                else:
                    hits = [exact(query_id, query, large_ids, huge, k)] if len(huge) else []
                    if slices:
                        chosen = slices.top_rows(query.astype(np.int64), k, range(low, high))
                        hits.append((usual_ids[chosen], usual[chosen] @ query.astype(np.int64)))
                found += [(np.full(len(ids), query_id), ids, scores) for ids, scores in hits]
            return tuple(map(np.concatenate, zip(*found, strict=True)))

        return search

    return index


def top_products(vectors: DataFrame, every: int = QUERY_EVERY, k: int = K, steps: int = STEPS) -> DataFrame:
    """The ``k`` rows with the largest inner product of floor(steps * component) for each query.

    ``vectors`` has vec_id and embedding; ids divisible by ``every`` are the queries. Equal scores go
    to the smaller id. Vectors that are null or empty, or hold null or non-finite components, take no part.
    Rows that share an id count as one, with their best score. Other columns are left out. A score beyond 64
    bits raises an error.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    return search_blocks(vectors, every, k, index_block(steps), "long", ROWS_PER_BLOCK)


def top_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return top_products(read_table(spark, root, "embeddings"))
