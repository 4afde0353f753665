"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages with one label. Each passage is encoded by the kinds of bytes that follow
each other in it and by how often its words repeat. A gate learns which passages matter; the document's
score comes from the passages' representation weighted by that attention.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.batches import held_out, read_table, text_runs
from courtside.llm.words import words_of

PASSAGE_WORDS = 50
#: Labelled documents of each class to learn from, with all their passages.
SAMPLE_PER_CLASS = 1000
#: Encoded passages of a class, in bytes, after which no further document is taken.
SAMPLE_BYTES = 64 << 20
THRESHOLD = 0.7
HIDDEN = 24
STEPS = 250

#: Kinds of bytes: blank, line end, a-z, A-Z, digit, sentence marks, other marks, parts of non-ASCII characters.
_KINDS = 8
_KIND = np.full(256, 6)
_KIND[128:] = 7
_KIND[[0x20, 0x09]] = 0
_KIND[0x0A:0x0E] = 1
_KIND[0x61:0x7B] = 2
_KIND[0x41:0x5B] = 3
_KIND[0x30:0x3A] = 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 5
FEATURES = _KINDS * _KINDS + 3


def encode_passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages begin; a text without words has one."""
    words = words_of([t or b"" for t in texts], fold_case=False)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(passages)))
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    of_word = np.repeat(first[:-1], counts) + place // PASSAGE_WORDS
    out = np.zeros((first[-1], FEATURES), dtype=np.float32)
    if not len(of_word):
        return out, first
    n_words = np.bincount(of_word, minlength=first[-1])
    # bytes from a passage's first word to the next passage's, or to the text's end
    begins = words.starts[np.flatnonzero(np.diff(of_word, prepend=-1))]
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(words.data))))
    kind = _KIND[words.data[begins[0] :]]
    pairs = owner[:-1] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:]
    pairs = np.bincount(pairs, minlength=len(begins) * _KINDS**2).reshape(-1, _KINDS**2)
    full = n_words > 0
    out[full, : _KINDS**2] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    marked = np.sort(of_word.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    again = (marked[1:][marked[1:] == marked[:-1]] >> np.uint64(40)).astype(np.int64)
    same = of_word[1:][words.hashes[1:] == words.hashes[:-1]]
    out[:, -3] = np.bincount(again, minlength=len(out)) / np.maximum(1, n_words)
    out[:, -2] = np.bincount(same, minlength=len(out)) / np.maximum(1, n_words)
    out[:, -1] = np.log1p(n_words) / np.log(PASSAGE_WORDS)
    return out, first


class Attention(NamedTuple):
    """Encoder, gated attention and classifier; ``mean`` and ``scale`` standardise the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def scores(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return _forward(self.weights, (passages - self.mean) / self.scale, first)[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    encoder, bias, content, gate, importance, out, shift = weights
    h = np.tanh(x @ encoder + bias)
    t, s = np.tanh(h @ content), _sigmoid(h @ gate)
    raw = (t * s) @ importance
    starts, sizes = first[:-1], np.diff(first)
    e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    a = e / np.repeat(np.add.reduceat(e, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts, axis=0)
    return _sigmoid(z @ out + shift), h, t, s, a, z


def train(passages: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> Attention:
    """Learn from bags of passages with labels 0 and 1; both classes weigh the same."""
    mean, scale = passages.mean(axis=0), passages.std(axis=0) + 0.02
    x, sizes, starts = (passages - mean) / scale, np.diff(first), first[:-1]
    rng = np.random.default_rng(5)
    shapes = [(x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), ()]
    weights = [np.asarray(rng.normal(0, 0.5 / np.sqrt(s[0]) if s else 0, s), dtype=np.float32) for s in shapes]
    first_moment, second_moment = ([np.zeros_like(w) for w in weights] for _ in range(2))
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    for step in range(1, steps + 1):
        encoder, bias, content, gate, importance, out, shift = weights
        p, h, t, s, a, z = _forward(tuple(weights), x, first)
        d_logit = (p - labels) * share
        d_z = np.repeat(d_logit, sizes)[:, None] * out
        d_a = (d_z * h).sum(axis=1)
        d_raw = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), sizes))
        d_t = d_raw[:, None] * importance * s * (1 - t * t)
        d_s = d_raw[:, None] * importance * t * s * (1 - s)
        d_h = (a[:, None] * d_z + d_t @ content.T + d_s @ gate.T) * (1 - h * h)
        slopes = [x.T @ d_h, d_h.sum(axis=0), h.T @ d_t, h.T @ d_s, (t * s).T @ d_raw, z.T @ d_logit, d_logit.sum()]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[i]
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * slope
            second_moment[i] = 0.99 * second_moment[i] + 0.01 * slope**2
            move = first_moment[i] / (1 - 0.9**step) / (np.sqrt(second_moment[i] / (1 - 0.99**step)) + 1e-8)
            weights[i] = np.asarray(weights[i] - 0.02 * move, dtype=np.float32)
    return Attention(mean, scale, tuple(weights))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> Attention | None:
    """Learn from up to ``sample`` labelled documents of each class, chosen by a hash of their ids.

    Fewer are taken where their passages fill ``SAMPLE_BYTES``; a document that is taken counts with all of them.
    ``labels`` has doc_id and quality (0 or 1; others are ignored). Returns None if a class is missing.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, "text"):
            passages, first = encode_passages(texts)
            bags = pa.array([passages[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality"), batch.column("place"), bags], names=["quality", "place", "passages"])

    def some(label: int) -> DataFrame:
        return labels.where(F.col("quality") == label).select("doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    chosen = F.broadcast(some(0).unionByName(some(1)).dropDuplicates(["doc_id"]))
    rows = docs.join(chosen, "doc_id").select("quality", F.xxhash64("doc_id").alias("place"), "text")
    rows = rows.mapInArrow(encode, "quality int, place long, passages binary")
    before = Window.partitionBy("quality").orderBy("place", "passages").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.length("passages")).over(before), F.lit(0)) < SAMPLE_BYTES
    rows = rows.withColumn("taken", taken).where("taken").select("quality", "passages").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.sort_values(["quality", "passages"])
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["passages"]]
    return train(np.concatenate(bags), np.concatenate(([0], np.cumsum([len(b) for b in bags]))), rows["quality"].to_numpy())


def score(docs: DataFrame, model: Attention | None, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted`` (1 from ``threshold`` on, else 0).

    Null and empty texts count as one passage without words. Without a model every score is 0.5.
    Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    text = next(c for c in kept if c.lower() == "text")

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, text):
            found = model.scores(*encode_passages(texts)) if model else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.float64))], names=[*kept, "score"])

    rated = docs.select(*kept).mapInArrow(rate, docs.select(*kept).schema.add("score", "double"))
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Attention | None:
    """Fit on the labelled documents outside the test fold."""
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document's whole text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rated = score(docs, learn_quality(docs, read_table(spark, root, "labels")))
    return rated.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
