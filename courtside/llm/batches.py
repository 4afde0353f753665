"""Reading documents and walking through their texts in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import runs_by_size

TEXT_BYTES = 4 << 20
#: Rows per run, as a power of two.
ROW_BITS = 13


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_runs(
    batches: Iterable[pa.RecordBatch], text: str, limit: int = TEXT_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into runs of bounded rows and text bytes and give the UTF-8 texts of each."""
    rows = 1 << ROW_BITS
    for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
        texts = batch.column(text).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        for low, high in runs_by_size(sizes, limit):
            yield batch.slice(low, high - low), texts.slice(low, high - low).to_pylist()


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the items ``bounds[i]:bounds[i + 1]`` of the array."""
    width = data.dtype.itemsize
    offsets = pa.py_buffer(np.ascontiguousarray(bounds * width, dtype=np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that is kept for testing; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
