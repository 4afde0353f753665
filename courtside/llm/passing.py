"""Streaming visiting rows past resident blocks.

A join that copies every block once for each group of visitors moves the large side many times. Here each
block is shuffled once and loaded once; the rows that want to see it come after it in the same partition and
pass it batch by batch, so a task holds one block, however many visitors it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Visit = Callable[[pa.RecordBatch], pa.RecordBatch]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slices of a batch with the same block and kind of row."""
    if not batch.num_rows:
        return
    block, visiting = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("block", "visiting"))
    cuts = 1 + np.flatnonzero((block[1:] != block[:-1]) | (visiting[1:] != visiting[:-1]))
    for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield int(block[low]), bool(visiting[low]), batch.slice(low, high - low)


def _pass(batches: Iterable[pa.RecordBatch], settle: Callable[[pa.Table], Visit], at_once: int) -> Iterator[pa.RecordBatch]:
    current, parts, visit = None, [], None
    for block, visiting, rows in (run for batch in batches for run in _runs(batch)):
        if block != current:
            current, parts, visit = block, [], None
        if not visiting:
            parts.append(rows)
        elif parts:
            visit = visit or settle(pa.Table.from_batches(parts).combine_chunks())
            for low in range(0, rows.num_rows, at_once):
                yield visit(rows.slice(low, at_once))


def stream_past(
    residents: DataFrame, visitors: DataFrame, settle: Callable[[pa.Table], Visit], schema: str, at_once: int = 256
) -> DataFrame:
    """What visitors find in the blocks that they pass.

    Both sides have an integer column ``block``; columns of the same name must have the same type. ``settle``
    gets all residents of a block and returns the function that is called with up to ``at_once`` of its
    visitors at a time and gives rows of ``schema``. Either function sees the columns of both sides.
    """
    both = residents.withColumn("visiting", F.lit(False)).unionByName(
        visitors.withColumn("visiting", F.lit(True)), allowMissingColumns=True)
    ordered = both.repartition("block").sortWithinPartitions("block", "visiting")
    return ordered.mapInArrow(lambda batches: _pass(batches, settle, at_once), schema)
