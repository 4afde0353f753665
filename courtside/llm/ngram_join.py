"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is a blocked product of the sparse matrix of documents by n-grams with its transpose, and
never holds all pairs:

1. The columns are dealt out in blocks. Each block counts how many n-grams of a document occur in no
   other one. A document with more such n-grams than a partner may lack has no partner at all. Half of
   the columns settle most documents; all columns are then counted again among those left.
2. The rows left are grouped by the least hash of their n-grams, in blocks of bounded size. Within a
   block, pivots are multiplied with all rows, and the overlap counts link most copies.
3. Two documents that are similar enough share one of the first n-grams in a fixed order, as many as
   their sizes allow to be missing, and one. Pairs that share such an n-gram and aren't connected yet
   are compared exactly, so no link that would join two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import ROW_BITS, binary_rows, read_table, text_runs
from courtside.llm.components import components
from courtside.llm.words import mix64, words_of

N = 5
PERCENT = 75
#: Documents whose ids are broadcast to pick their texts; beyond that they are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Share of the columns that the first pass over all documents looks at.
FIRST_COLUMNS = 0.5
#: n-grams per column block, and rows per row block.
COLUMNS = 1 << 21
ROWS = 2048
#: Pivots per row block; what they leave over is found by the exact step.
PIVOTS = 48
ROUNDS = 2
#: Bits of an n-gram's hash; a text's place in its run fills up the 64.
GRAM_BITS = 64 - ROW_BITS
#: n-grams in at least so many documents are tried last, the most frequent of them at most.
OFTEN = 16
#: Rows up to which a column's pairs are added one by one.
FEW_ROWS = 24
MOST_FREQUENT = 50_000


def ngram_sets(texts: list[bytes | None], n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text, ascending, and where each text's begin.

    Words are compared with A-Z as a-z. Fewer than ``n`` words form one gram; no words, none.
    """
    words = words_of([t or b"" for t in texts], fold_case=True)
    counts = np.diff(words.first)
    factors = mix64(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    grams = np.zeros(len(words.hashes), dtype=np.uint64)
    place = np.arange(len(grams)) - np.repeat(words.first[:-1], counts)
    left = np.repeat(counts, counts) - place
    for k in range(n):  # words beyond the end of a short text count as absent
        inside = left > k
        grams[inside] += mix64(words.hashes[np.flatnonzero(inside) + k]) * factors[k]
    keep = (left >= n) | (place == 0)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)[keep]
    marked = np.sort(owner << np.uint64(GRAM_BITS) | mix64(grams[keep]) >> np.uint64(ROW_BITS))
    marked = marked[np.append(marked[:1] == marked[:1], marked[1:] != marked[:-1])]
    bounds = np.searchsorted(marked >> np.uint64(GRAM_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return marked & np.uint64((1 << GRAM_BITS) - 1), bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values; texts may be empty."""
    total = np.concatenate((np.zeros(1, dtype=values.dtype), np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def digests(docs: DataFrame, n: int = N) -> DataFrame:
    """doc_id, n_shingles and a digest that equal sets of n-grams share."""

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, "text"):
            grams, bounds = ngram_sets(texts, n)
            digest = _sums(mix64(grams ^ np.uint64(0x5DEECE66D)), bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(digest.view(np.int64))],
                names=["doc_id", "n_shingles", "digest"],
            )

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, digest long")


def _sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, n-grams and their bounds for runs of documents that have a text or an array of n-grams."""
    for batch in batches:
        if "grams" not in batch.schema.names:
            for run, texts in text_runs([batch], "text"):
                yield run.column("doc_id").to_numpy(), *ngram_sets(texts, n)
            continue
        for low in range(0, batch.num_rows, 1 << ROW_BITS):
            run = batch.slice(low, 1 << ROW_BITS)
            lists = run.column("grams")
            bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            yield run.column("doc_id").to_numpy(), lists.flatten().to_numpy().view(np.uint64), bounds


def with_partners(docs: DataFrame, n_grams: int, columns: float = 1.0, n: int = N, percent: int = PERCENT) -> DataFrame:
    """Ids of the documents that may have a partner, judging by a share of the columns.

    An n-gram that several documents of a batch hold is sent once, without an owner, so a frequent one
    adds one entry per batch to its block.
    """
    blocks = 1 << int(max(6, np.ceil(np.log2(max(1, n_grams * columns / COLUMNS)))))
    nobody, limit = np.iinfo(np.uint16).max, np.uint64(2 ** (GRAM_BITS - 1) * columns * 2)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 24
        for ids, grams, bounds in _sets(batches, n):
            owner = np.repeat(np.arange(len(ids), dtype=np.uint64), np.diff(bounds))
            marked = np.sort((grams << np.uint64(ROW_BITS) | owner)[grams < limit])
            grams, owner = marked >> np.uint64(ROW_BITS), (marked & np.uint64((1 << ROW_BITS) - 1)).astype(np.uint16)
            new = np.append(grams[:1] == grams[:1], grams[1:] != grams[:-1])
            single = new & np.append(new[1:], grams[:1] == grams[:1])
            grams, owner = grams[new], np.where(single, owner, nobody)[new]
            width = int(limit) // blocks
            cuts = np.searchsorted(grams, np.arange(blocks + 1, dtype=np.uint64) * np.uint64(width))
            cuts[-1] = len(grams)
            inside = (grams >> np.uint64(max(0, width.bit_length() - 32)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(blocks)), pa.array(np.full(blocks, run)), binary_rows(inside, cuts), binary_rows(owner, cuts), pa.nulls(blocks, pa.binary())],
                names=["block", "run", "grams", "owners", "ids"],
            )
            ids = np.stack((ids, (percent * np.diff(bounds) + 99) // 100, np.diff(bounds)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - run % blocks]), pa.array([run]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([ids.astype(np.int64).tobytes()])],
                names=["block", "run", "grams", "owners", "ids"],
            )
            run += 1

    def count(table: pa.Table) -> pa.Table:
        """Per batch, how many n-grams of each document no other document has."""
        runs = table["run"].to_pylist()
        if table["block"][0].as_py() < 0:
            return pa.table({"run": runs, "alone": pa.nulls(len(runs), pa.binary()), "ids": table["ids"]})
        grams = [np.frombuffer(x, np.uint32) for x in table["grams"].to_pylist()]
        owners = [np.frombuffer(x, np.uint16) for x in table["owners"].to_pylist()]
        every = np.sort(np.concatenate(grams))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        alone = []
        for own, owner in zip(grams, owners, strict=True):
            found = np.searchsorted(shared, own)
            known = np.append(shared, 0)[found] == own if len(shared) else np.zeros(len(own), dtype=bool)
            mine = owner[(owner != nobody) & ~known]
            alone.append(np.bincount(mine).astype(np.uint32).tobytes())
        return pa.table({"run": runs, "alone": pa.array(alone, pa.binary()), "ids": pa.nulls(len(runs), pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        ids, needed, sizes = np.frombuffer(next(x for x in table["ids"].to_pylist() if x is not None), np.int64).reshape(3, -1)
        alone = np.zeros(len(ids), dtype=np.int64)
        for x in table["alone"].to_pylist():
            if x:
                counts = np.frombuffer(x, np.uint32)
                alone[: len(counts)] += counts
        return pa.table({"doc_id": ids[(sizes > 0) & (sizes - alone >= needed)]})

    dealt = docs.select("doc_id", "grams" if "grams" in docs.columns else "text").mapInArrow(deal, "block long, run long, grams binary, owners binary, ids binary")
    counted = dealt.groupBy("block").applyInArrow(count, "run long, alone binary, ids binary")
    return counted.groupBy("run").applyInArrow(judge, "doc_id long")


def _gram_rows(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, its n-grams as an ascending array, and the least hash of them for each round."""
    rounds = [f"least_{r}" for r in range(ROUNDS)]

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, "text"):
            grams, bounds = ngram_sets(texts, n)
            least = [np.minimum.reduceat(mix64(grams + np.uint64(r + 1)), bounds[:-1]).view(np.int64) for r in range(ROUNDS)]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, *map(pa.array, least)], names=["doc_id", "grams", *rounds])

    return docs.select("doc_id", "text").mapInArrow(gather, f"doc_id long, grams array<long>, {', '.join(f'{r} long' for r in rounds)}")


def overlaps(grams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers of n-grams that the rows ``left`` share with the rows ``right``: a product of incidence matrices.

    Columns with few rows add their pairs one by one, the others are multiplied as dense blocks.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(grams, kind="stable")
    row, new = row[order], np.append(True, np.diff(grams[order]) != 0)
    column = np.cumsum(new) - 1
    held = np.bincount(column)
    place = np.full((2, len(sizes)), -1)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)

    few = (held[column] > 1) & (held[column] <= FEW_ROWS)
    at, start = np.flatnonzero(few), np.flatnonzero(new)
    for step in range(FEW_ROWS):  # meet the row that lies ``step`` places further in the same column, going round
        i, c = row[at], column[at]
        j = row[start[c] + (at - start[c] + step) % held[c]]
        good = (step < held[c]) & (place[0, i] >= 0) & (place[1, j] >= 0)
        out += np.bincount(place[0, i[good]] * len(right) + place[1, j[good]], minlength=out.size).reshape(out.shape)
        at = at[held[c] > step + 1]
        if not len(at):
            break

    many = np.flatnonzero(held > FEW_ROWS)
    for low in range(0, len(many), 2048):
        chosen = many[low : low + 2048]
        dense = np.zeros((len(sizes), len(chosen)), dtype=np.float32)
        inside = np.flatnonzero((column >= chosen[0]) & (column <= chosen[-1]) & (held[column] > FEW_ROWS))
        dense[row[inside], np.searchsorted(chosen, column[inside])] = 1
        out += dense[left] @ dense[right].T
    return out.astype(np.int64)


def _pivot_links(rows: DataFrame, key: str, percent: int) -> DataFrame:
    """Link rows of equal ``key`` to pivots, in blocks of about ``ROWS`` rows."""

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, lists = table["doc_id"].to_numpy(), table["grams"].combine_chunks()
        bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        grams, sizes, left, found = lists.flatten().to_numpy(), np.diff(bounds), np.arange(len(ids)), []
        for _ in range(PIVOTS):
            if len(left) < 2:
                break
            pivot = left[0]
            own = grams[bounds[pivot] : bounds[pivot + 1]]
            shared = _sums(np.isin(grams, own).astype(np.int64), bounds)
            close = 100 * shared >= percent * (sizes + len(own) - shared)
            found.append(np.stack((ids[close], np.full(close.sum(), ids[pivot]))))
            left = left[~close[left]]
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    sizes = rows.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    part = F.pmod(F.xxhash64("doc_id", F.lit(key)), F.ceil(F.col("copies") / ROWS))
    blocks = rows.select("doc_id", "grams", key).join(sizes, key).withColumn("part", part)
    return blocks.groupBy(key, "part").applyInArrow(multiply, "a long, b long")


def _first_grams(rows: DataFrame, percent: int) -> DataFrame:
    """The n-grams of which two similar documents must share one: doc_id, size, gram.

    Any fixed order of the n-grams serves. Frequent ones come last, so that few documents share a gram;
    the list of them is bounded and decides on the order alone.
    """
    counted = rows.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").cast("int").alias("n")).where("n > 1").checkpoint()
    least, listed = 1 << 31, 0
    sizes = counted.groupBy("n").agg(F.count("*").alias("grams"))
    for n, grams in sizes.orderBy(F.desc("n")).limit(100_000).collect():  # as many of the most frequent as the list may hold
        if listed + grams > MOST_FREQUENT:
            break
        least, listed = n, listed + grams
    often = counted.where(F.col("n") >= least).toPandas().sort_values("gram")
    known, counts = np.append(often["gram"].to_numpy(np.int64), -1), np.append(often["n"].to_numpy(np.int64), 0)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, grams = batch.column("grams").value_lengths().to_numpy(), batch.column("grams").flatten().to_numpy()
            place = np.searchsorted(known[:-1], grams)
            order = np.lexsort((grams, np.where(known[place] == grams, counts[place], 0), np.repeat(np.arange(len(sizes)), sizes)))
            taken = sizes - (percent * sizes + 99) // 100 + 1
            within = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = grams[order][within < np.repeat(taken, sizes)]
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, taken)), pa.array(np.repeat(sizes, taken).astype(np.int64)), pa.array(chosen)],
                names=["doc_id", "size", "gram"],
            )

    return rows.select("doc_id", "grams").mapInArrow(choose, "doc_id long, size long, gram long")


def _rest(rows: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Links between documents that aren't connected yet, compared exactly."""
    keys = (
        _first_grams(rows, percent)
        .join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
        .checkpoint()
    )
    mixed = keys.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    keys = keys.join(mixed.select("gram", "low"), "gram").select("doc_id", "root", "low").distinct().checkpoint()
    near = components(keys.select(F.col("root").alias("a"), F.col("low").alias("b")))
    members = keys.select("doc_id", "root").distinct().join(near.select(F.col("node").alias("root"), F.col("root").alias("family")), "root", "left")
    members = members.withColumn("family", F.coalesce("family", "root")).checkpoint()

    def multiply(table: pa.Table) -> pa.Table:
        """Compare the two row blocks of a pair; one link for each two groups is enough."""
        ids, roots, parts = (table[c].to_numpy() for c in ("doc_id", "root", "own_part"))
        lists = table["grams"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        left, right = np.flatnonzero(parts == parts.min()), np.flatnonzero(parts == parts.max())
        shared = overlaps(lists.flatten().to_numpy(), sizes, left, right)
        close = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
        i, j = np.nonzero(close & (roots[left][:, None] != roots[right]))
        _, one = np.unique(np.stack((roots[left[i]], roots[right[j]])), axis=1, return_index=True)
        return pa.table({"a": ids[left[i[one]]], "b": ids[right[j[one]]]})

    # a large family falls into classes of size, of which only neighbours can hold similar rows
    members = members.join(members.groupBy("family").agg(F.count("*").alias("n")), "family").join(rows.select("doc_id", "grams"), "doc_id")
    own_class = F.floor(F.log(F.size("grams")) / float(np.log(100.1 / percent)))
    members = members.withColumn("class", F.explode(F.when(F.col("n") > ROWS, F.array(own_class, own_class + 1)).otherwise(F.array(F.lit(0).cast("long")))))
    counts = (
        members.groupBy("family", "class").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("parts"), F.countDistinct("root").alias("groups"))
        .where("groups > 1")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    blocks = (
        members.join(counts, ["family", "class"]).withColumn("own_part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("own_part", "other")).withColumn("high", F.greatest("own_part", "other"))
        .select("doc_id", "root", "grams", "own_part", "family", "class", "low", "high")
    )
    return blocks.groupBy("family", "class", "low", "high").applyInArrow(multiply, "a long, b long")


def _small(ids: DataFrame) -> DataFrame:
    """Broadcast a table of ids if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_duplicates(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns doc_id, n_shingles (distinct n-grams) and component_id, the smallest id that links reach.
    Null and empty texts have no n-grams and no links. Rows of one id count as linked; rows with a null
    id have a null component. Other columns are left out.
    """
    known = digests(docs, n).checkpoint()
    sets = known.where("n_shingles > 0 and doc_id is not null")
    first = sets.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = sets.join(first, ["digest", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    again = copies.where("a <> b").select(F.col("a").alias("doc_id")).distinct()
    whole = docs.select("doc_id", "text").where("doc_id is not null and text is not null").join(_small(again), "doc_id", "left_anti")
    n_grams = sets.agg(F.sum("n_shingles")).first()[0] or 0
    picked = with_partners(whole, n_grams, FIRST_COLUMNS, n, percent).distinct().checkpoint()
    rows = _gram_rows(whole.join(_small(picked), "doc_id", "left_semi"), n).checkpoint()
    for _ in range(ROUNDS):  # without the dropped rows, others lose their partners too
        n_grams = rows.agg(F.sum(F.size("grams"))).first()[0] or 0
        rows = rows.join(_small(with_partners(rows, n_grams, 1.0, n, percent).distinct().checkpoint()), "doc_id", "left_semi")
    rows = rows.checkpoint()

    links = copies
    for r in range(ROUNDS):
        links = links.unionByName(_pivot_links(rows, f"least_{r}", percent))
    joined = components(links).checkpoint()
    more = _rest(rows, joined, percent)
    joined = components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    return (
        known.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by word five-grams and a similarity of at least 0.75."""
    return near_duplicates(read_table(spark, root, "documents"))
