"""Blocks of vectors: each block is loaded and indexed once, and all queries are streamed past it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.passing import Visit, stream_past

Found = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Query ids, their vectors and how many rows to find; gives matching query ids, row ids and scores.
Search = Callable[[np.ndarray, np.ndarray, int], Found]
#: Row ids in ascending order and their vectors.
Index = Callable[[np.ndarray, np.ndarray], Search]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def search_blocks(rows: DataFrame, every: int, k: int, index: Index, score_type: str, rows_per_block: int) -> DataFrame:
    """The ``k`` best rows for each query among all other rows: query_id, rank, vec_id, score.

    ``rows`` has vec_id and embedding; rows whose id is divisible by ``every`` are the queries. ``index`` prepares
    a block of rows and returns the function that searches it. Only vectors of equal length meet. Equal scores
    go to the smaller id. Rows that share an id and a length count as one, with the best score of any of their
    vectors.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("width"))
    blocks = 1 + rows.count() // rows_per_block
    # with fewer blocks than cores, the queries are shared out over copies of each block
    copies = -(-rows.sparkSession.sparkContext.defaultParallelism // blocks)

    def dealt(own: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.col("vec_id")), F.lit(own)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    residents = rows.select("*", each(copies).alias("copy")).withColumn("block", dealt(blocks, 0) * copies + F.col("copy")).drop("copy")
    visitors = rows.where(F.col("vec_id") % every == 0).select("*", each(blocks).alias("to"))
    visitors = visitors.withColumn("block", F.col("to") * copies + dealt(copies, 1)).drop("to")
    score_arrow = pa.int64() if score_type == "long" else pa.float64()

    def settle(block: pa.Table) -> Visit:
        searches = {}
        for width in pc.unique(block["width"]).to_pylist():
            own = block.filter(pc.equal(block["width"], width)).sort_by("vec_id")
            ids = own["vec_id"].to_numpy()
            searches[width] = index(ids, matrix(own["embedding"])), int(np.unique(ids, return_counts=True)[1].max())

        def visit(queries: pa.RecordBatch) -> pa.RecordBatch:
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for width in pc.unique(queries.column("width")).to_pylist():
                if width in searches:
                    search, copies = searches[width]
                    asked = pa.Table.from_batches([queries.filter(pc.equal(queries.column("width"), width))])
                    parts.append(search(asked["vec_id"].to_numpy(), matrix(asked["embedding"]), k * copies))
            types = (pa.int64(), pa.int64(), score_arrow)
            columns = [np.concatenate(c) if len(parts) == 1 else np.concatenate(c[1:]) for c in zip(*parts, strict=True)]
            return pa.record_batch([pa.array(x).cast(t) for x, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])

        return visit

    found = stream_past(residents, visitors, settle, f"query_id long, vec_id long, score {score_type}")
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
