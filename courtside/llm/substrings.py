"""Removal of passages that several documents share, by content-defined chunks.

A gear hash rolls over the last 16 bytes; where it falls below a threshold at the end of a word, a chunk
ends. The cuts depend on the text around them only, so an insertion shifts none but its own chunk. From
each chunk on, as many as hold enough words together form a run. A run that occurs in several documents
stays in the one with the smallest id and is removed elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import read_table, text_runs
from courtside.llm.words import Words, hash_runs, words_of

#: Words per chunk on average, and at most.
CHUNK_WORDS = 4
LONGEST_CHUNK = 64
#: Words that a run has at least.
REPEATED_WORDS = 15
_GEAR = np.random.default_rng(41).integers(0, 1 << 16, 256, dtype=np.uint16)


def _gear(data: np.ndarray) -> np.ndarray:
    """The gear hash h = 2 * h + value[byte] of the last 16 bytes at each position, modulo 2**16."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] << np.uint16(width)
    return h


def runs(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, and each run's digest, first word and end.

    A text's last run reaches to its end, so that the runs cover every text that is long enough for one.
    """
    words = words_of(texts, fold_case=False)
    n = len(words.hashes)
    cuts = np.zeros(n + 1, dtype=bool)
    cuts[1:] = _gear(words.data)[words.ends - 1] < (1 << 16) // CHUNK_WORDS if n else False
    cuts[words.first] = True
    cuts = np.flatnonzero(cuts)
    more = np.maximum(np.diff(cuts) - 1, 0) // LONGEST_CHUNK
    if more.any():  # cut overlong chunks evenly
        extra = np.repeat(cuts[:-1], more) + LONGEST_CHUNK * (1 + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
        cuts = np.sort(np.concatenate((cuts, extra)))
    text_ends = words.first[np.searchsorted(words.first, cuts[:-1], side="right")]
    fits = cuts[:-1] + REPEATED_WORDS <= text_ends
    starts, text_ends = cuts[:-1][fits], text_ends[fits]
    ends = cuts[np.searchsorted(cuts, starts + REPEATED_WORDS)]
    last = np.append(text_ends[1:] != text_ends[:-1], True)[: len(starts)] & (ends < text_ends)
    starts, ends = np.concatenate((starts, starts[last])), np.concatenate((ends, text_ends[last]))
    return words, hash_runs(words.hashes, starts, ends).view(np.int64), starts, ends


def _run_rows(docs: DataFrame) -> DataFrame:
    """The digests of each document's runs: id, digest."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, "text"):
            words, digests, starts, _ = runs(texts)
            ids = batch.column("id").to_numpy()[np.searchsorted(words.first, starts, side="right") - 1]
            new = np.ones(len(ids), dtype=bool)  # one word over and over gives the same run again and again
            new[1:] = (digests[1:] != digests[:-1]) | (ids[1:] != ids[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(digests[new])], names=["id", "digest"])

    return docs.select("id", "text").where("text is not null").mapInArrow(cut, "id long, digest long")


def remove_runs(text: bytes, repeated: np.ndarray) -> tuple[bytes, int]:
    """The text without its repeated runs, and the number of words removed."""
    words, digests, starts, ends = runs([text])
    known, n = np.isin(digests, repeated), len(words.hashes)
    depth = np.cumsum(np.bincount(starts[known], minlength=n + 1) - np.bincount(ends[known], minlength=n + 1))
    inside = depth[:n] > 0
    if inside.all():
        return b"", n
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0]))))
    parts, kept = [], 0
    for low, high in zip(edges[0::2].tolist(), edges[1::2].tolist(), strict=True):
        parts.append(text[kept : words.starts[low]])
        kept = words.starts[high] if high < n else len(text)
    return b"".join([*parts, text[kept:]]), int(inside.sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut passages that a document with a smaller id has from each text; add ``removed_words``.

    Texts without such passages stay as they are; an exact copy of a longer text becomes empty. Passages
    within one document, rows that share an id, and null texts are left alone. Up to a few words at either
    end of a passage may stay. An existing ``removed_words`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "removed_words"]
    docs = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"), "text")
    rows = _run_rows(docs)
    owners = rows.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    repeated = rows.join(owners.select("digest", "owner"), "digest").where("id <> owner")
    cuts = repeated.groupBy("id").agg(F.collect_set("digest").alias("repeated"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, "text"):
            lists = batch.column("repeated")
            found = [
                remove_runs(t, lists[i].values.to_numpy()) if t and lists[i].is_valid else (t, 0) for i, t in enumerate(texts)
            ]
            out, removed = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())],
                names=["row", "text", "removed_words"],
            )

    joined = docs.withColumn("row", F.col("row").dropFields("text")).join(cuts, "id", "left").select("row", "text", "repeated")
    done = joined.mapInArrow(cut, joined.select("row", "text").schema.add("removed_words", "long"))
    return done.select(*(F.col("text") if c.lower() == "text" else F.col("row")[c].alias(c) for c in kept), "removed_words")


def remove_document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that they share with earlier ones."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
