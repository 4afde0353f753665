"""Hard negatives: rows of another label that are almost as close to an anchor as one of its positives.

Candidates are stored as Parquet blocks in the order of a Hilbert curve through the space of their vectors,
label by label, so that a block holds rows that lie close together. A zone map keeps the least and greatest
value of each dimension for every few rows. Interval arithmetic on it bounds the scores that an anchor can
find in a block, and an anchor is only sent to the blocks that can hold rows of its score windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.exact import best_rows, exact_products
from courtside.llm.passing import Visit, stream_past
from courtside.llm.vectors import matrix, usable
from courtside.session import work_root

ANCHOR_EVERY, POSITIVES, NEGATIVES = 50, 5, 3
STEPS = 256
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
ROWS_PER_BLOCK, ROWS_PER_ZONE = 16_384, 256
#: Blocks whose zones are searched together, and anchors that are sent to the same copy of them.
BLOCKS_PER_GROUP, ANCHORS_PER_GROUP = 256, 65_536
CURVE_BITS = 4

CANDIDATE = "vec_id long, label long, vector array<double>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below ``2**bits``, as rows of bytes.

    The bytes sort like the places. Each coordinate is a column of ``cells``.
    """
    axes = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):  # turn and mirror each subcube as the curve runs through it
        low = np.uint32((1 << level) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(level) & np.uint32(1)).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low).astype(np.uint32)
            axis ^= swapped
            axes[0] ^= np.where(upper, low, swapped)
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= flips
    planes = [axes >> np.uint32(level) & np.uint32(1) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _on_curve(batches: Iterable[pa.RecordBatch], steps: int, largest: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = matrix(pa.chunked_array([batch.column("embedding")]))
        scaled = vectors / (largest or 1.0) * 0.5 + 0.5
        cells = np.minimum(scaled * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
        keys = pa.array([k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)], pa.binary())
        yield pa.record_batch([batch.column("vec_id"), batch.column("label"), _lists(np.floor(steps * vectors)), keys],
                              names=["vec_id", "label", "vector", "place"])


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))


def _zones(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least and greatest label and components of every few rows of a block."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = {0, len(blocks), *range(0, len(blocks), ROWS_PER_ZONE), *(1 + np.flatnonzero(blocks[1:] != blocks[:-1])).tolist()}
        cuts = sorted(cuts)
        if len(cuts) < 2:
            continue
        vectors, labels = matrix(pa.chunked_array([batch.column("vector")])), batch.column("label").to_numpy()
        starts = cuts[:-1]
        yield pa.record_batch(
            [pa.array(blocks[starts]), pa.array(np.minimum.reduceat(labels, starts)), pa.array(np.maximum.reduceat(labels, starts)),
             _lists(np.minimum.reduceat(vectors, starts)), _lists(np.maximum.reduceat(vectors, starts))],
            names=["zone_block", "least_label", "most_label", "least", "most"])


class Candidates:
    """The stored blocks and their zone map."""

    def __init__(self, vectors: DataFrame, every: int, steps: int) -> None:
        spark = vectors.sparkSession
        rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
        rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*").checkpoint()
        size = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
        n, anchors, width, largest = rows.agg(
            F.count("*"), F.count_if(F.col("vec_id") % every == 0), F.max(F.size("embedding")), F.max(size)).first()
        padding = F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("embedding"))
        placed = rows.withColumn("embedding", F.concat("embedding", padding)).mapInArrow(
            lambda batches: _on_curve(batches, steps, largest), f"{CANDIDATE}, place binary")
        order = ["label", "place", "vec_id"]
        path = f"{work_root(spark)}/hard-negatives-{uuid.uuid4().hex}"
        placed.repartitionByRange(1 + n // ROWS_PER_BLOCK, *order).sortWithinPartitions(*order).select(
            "vec_id", "label", "vector", F.spark_partition_id().alias("block")).write.parquet(path)
        self.rows = spark.read.parquet(path)
        self.anchors = self.rows.where(F.col("vec_id") % every == 0)
        self.zones = self.rows.select("label", "vector", "block").mapInArrow(
            _zones, "zone_block int, least_label long, most_label long, least array<double>, most array<double>").checkpoint()
        last = self.zones.agg(F.max("zone_block")).first()[0] or 0
        self.groups, self.copies = 1 + last // BLOCKS_PER_GROUP, 1 + anchors // ANCHORS_PER_GROUP

    def send(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """A row for each anchor and block that can hold a score from ``floor`` to ``ceiling`` for it.

        With ``same_label`` only rows of the anchor's label count, and its own block is left out; else only
        rows of other labels.
        """
        copy = F.pmod(F.xxhash64("vec_id"), F.lit(self.copies)).cast("int")
        groups = F.explode(F.sequence(F.lit(0), F.lit(self.groups - 1)))
        visitors = anchors.withColumnRenamed("block", "own").select("*", groups.alias("group"))
        visitors = visitors.withColumn("block", F.col("group") * self.copies + copy).drop("group")
        group = F.floor(F.col("zone_block") / BLOCKS_PER_GROUP).cast("int")
        residents = self.zones.select("*", F.explode(F.sequence(F.lit(0), F.lit(self.copies - 1))).alias("copy"))
        residents = residents.withColumn("block", group * self.copies + F.col("copy")).drop("copy")
        kept = [f for f in anchors.schema if f.name != "block"]
        ddl = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "block int"])
        return stream_past(residents, visitors, lambda zones: _chooser(zones, same_label, [f.name for f in kept]), ddl)


def _chooser(zones: pa.Table, same_label: bool, names: list[str]) -> Visit:
    block = zones["zone_block"].to_numpy()
    order = np.argsort(block, kind="stable")
    block = block[order]
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    least, most = matrix(zones["least"])[order], matrix(zones["most"])[order]
    least_label, most_label = zones["least_label"].to_numpy()[order], zones["most_label"].to_numpy()[order]
    reach = np.maximum(np.abs(least), np.abs(most))

    def visit(anchors: pa.RecordBatch) -> pa.RecordBatch:
        vectors = matrix(pa.chunked_array([anchors.column("vector")]))
        label = anchors.column("label").to_numpy()[:, None]
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        slack = 1e-12 * (np.abs(vectors) @ reach.T)  # covers rounding
        highest, lowest = up @ most.T + down @ least.T + slack, up @ least.T + down @ most.T - slack
        floor, ceiling = (anchors.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("floor", "ceiling"))
        wanted = (highest >= floor) & (lowest <= ceiling)
        if same_label:
            wanted &= (least_label <= label) & (most_label >= label)
        else:
            wanted &= (least_label != label) | (most_label != label)
        chosen = np.logical_or.reduceat(wanted, starts, axis=1)
        if same_label:
            chosen &= anchors.column("own").to_numpy()[:, None] != block[starts]
        who, where = np.nonzero(chosen)
        rows = anchors.select(names).take(pa.array(who))
        return pa.record_batch([*rows.columns, pa.array(block[starts][where].astype(np.int32))], names=[*names, "block"])

    return visit


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)


def _positives(block: pa.Table, k: int) -> Visit:
    ids, labels, vectors = block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])

    def visit(anchors: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        scores = exact_products(matrix(pa.chunked_array([anchors.column("vector")])), vectors)
        for own, label, row in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), scores):
            same = np.flatnonzero((labels == label) & (ids != own))
            best = same[best_rows(row[same], ids[same], k)]
            found += [(own, i, s) for i, s in zip(ids[best].tolist(), row[best].tolist())]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return visit


def score_window(positive_score: int, least_percent: int, most_percent: int) -> tuple[int, int]:
    """Lowest and highest whole score between two percentages of a positive's score."""
    return -(-least_percent * positive_score // 100), most_percent * positive_score // 100


def _negatives(block: pa.Table, k: int, percents: tuple[int, int]) -> Visit:
    ids, labels, vectors = block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])

    def visit(anchors: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        scores = exact_products(matrix(pa.chunked_array([anchors.column("vector")])), vectors)
        columns = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives"))
        for own, label, positives, row in zip(*columns, scores):
            other = np.flatnonzero((labels != label) & (ids != own))
            for positive in positives:
                low, high = score_window(positive["positive_score"], *percents)
                fit = other[(row[other] >= low) & (row[other] <= high)]
                best = fit[best_rows(row[fit], ids[fit], k)]
                found += [(own, positive["positive_id"], i, positive["positive_score"], s)
                          for i, s in zip(ids[best].tolist(), row[best].tolist())]
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return visit


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES, steps: int = STEPS,
    percents: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
) -> DataFrame:
    """For each anchor and positive the best rows of other labels whose score lies in the positive's window.

    ``vectors`` has vec_id, label and embedding; other columns are left out. Anchors are the rows whose id is
    divisible by ``every``. A score is the inner product of floor(steps * component); higher ones come first,
    equal ones by smaller id. An anchor's positives are its best other rows of the same label. The window
    runs from the first to the second of ``percents`` of the positive's score, so a negative one has none.

    Rows with a null id, label or vector, an empty vector or null or non-finite components take no part. Of
    rows with the same id the one with the least label and vector counts. Vectors that are shorter than the
    longest are filled with zeros. A score beyond 64 bits raises an error.
    """
    candidates = Candidates(vectors, every, steps)
    found = "anchor_id long, positive_id long, positive_score long"
    near = stream_past(candidates.rows, candidates.anchors, lambda b: _positives(b, positives), found).checkpoint()
    full = near.groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("positive_score").alias("worst"))
    known = candidates.anchors.join(full, F.col("vec_id") == F.col("anchor_id"), "left")
    floor = F.when(F.col("n") >= positives, F.col("worst").cast("double")).otherwise(F.lit(float("-inf")))
    seeking = known.select("vec_id", "label", "vector", "block", floor.alias("floor"), F.lit(float("inf")).alias("ceiling"))
    far = stream_past(candidates.rows, candidates.send(seeking, True), lambda b: _positives(b, positives), found)
    chosen = _first(near.unionByName(far), ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").checkpoint()

    pairs = chosen.groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"),
        (F.min("positive_score") * (percents[0] / 100)).alias("floor"), (F.max("positive_score") * (percents[1] / 100)).alias("ceiling"))
    seeking = candidates.anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", "block", "positives", "floor", "ceiling")
    found = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hits = stream_past(candidates.rows, candidates.send(seeking, False), lambda b: _negatives(b, negatives, percents), found)
    return _first(hits, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
