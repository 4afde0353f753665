"""Language identification by prediction by partial matching.

For each language, the counts of all byte triples of its training texts form a context tree of depth
two. A byte that was seen after its two predecessors is coded with its share there; otherwise the
coder escapes to the context of one byte, then to none, then to equal shares, leaving out the bytes
that the longer context has ruled out. The counts are frozen, so the code length of a byte depends on
three bytes alone and is looked up. The language with the shortest code for the whole text wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import held_out, read_table, text_runs

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_GAP = b"\0\0"


class LanguageModel(NamedTuple):
    """``bits[context[a << 8 | b] * n_symbols + c]``: code length of byte c after a and b in each language."""

    languages: list[str]
    context: np.ndarray
    n_symbols: int
    bits: np.ndarray


def count_triples(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Count the byte triples of every language's texts: lang, triple, n."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch, texts in text_runs(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in set(langs.tolist()):
                data = np.frombuffer(_GAP + _GAP.join(texts[i] for i in np.flatnonzero(langs == name)), np.uint8)
                wide = data.astype(np.uint32)
                triples = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:])[data[2:] != 0]
                keys, counts = np.unique(triples, return_counts=True)
                if name in seen:
                    keys, place = np.unique(np.concatenate((seen[name][0], keys)), return_inverse=True)
                    counts = np.bincount(place, np.concatenate((seen[name][1], counts))).astype(np.int64)
                seen[name] = keys, counts
        for name, (keys, counts) in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keys), pa.string()), pa.array(keys.astype(np.int32)), pa.array(counts, pa.int64())],
                names=["lang", "triple", "n"],
            )

    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    return texts.mapInArrow(count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def _code_lengths(counts: np.ndarray, last: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Bits of every byte after each context, for one language.

    ``counts[i]`` are the bytes seen after context i, which ends in byte ``last[i]``; ``pairs`` counts byte pairs.
    """
    singles = pairs.sum(axis=0)

    def level(seen: np.ndarray, allowed: np.ndarray, lower: np.ndarray) -> np.ndarray:
        open_counts = np.where(allowed, seen, 0)
        kinds = (open_counts > 0).sum(axis=-1, keepdims=True)
        total = np.maximum(open_counts.sum(axis=-1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / total, 1.0)
        return np.where(open_counts > 0, open_counts / total, escape * lower)

    unseen = singles == 0
    everywhere = np.full(singles.shape, 1 / max(1, unseen.sum()))
    none = level(np.broadcast_to(singles, pairs.shape), pairs == 0, everywhere)
    one = level(pairs[last], counts == 0, none[last])
    return -np.log2(level(counts, np.ones(counts.shape, dtype=bool), one))


def fit(triples: DataFrame) -> LanguageModel:
    """Freeze the counts of ``count_triples`` into code lengths.

    At most 2**24 counts per language reach the driver. The table holds 256 numbers per language for each
    pair of bytes that was seen before a third, and for each single byte, whatever the size of the corpus.
    """
    rows = triples.toPandas()
    languages = sorted(rows["lang"].unique())
    keys, n = rows["triple"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    seen = np.unique(keys >> 8)
    context = np.arange(1 << 16, dtype=np.int32) & 255  # pairs that were never seen count as their last byte
    context[seen] = 256 + np.arange(len(seen))
    last = np.concatenate((np.arange(256), seen & 255))
    bits = np.zeros((len(last) * 256, len(languages)), dtype=np.float32)
    places = context[keys >> 8].astype(np.int64) * 256 + (keys & 255)
    for k, name in enumerate(languages):
        own = (rows["lang"] == name).to_numpy()
        counts = np.bincount(places[own], weights=n[own], minlength=len(bits)).reshape(-1, 256)
        pairs = np.bincount(keys[own] & 0xFFFF, weights=n[own], minlength=1 << 16).reshape(256, 256)
        lengths = _code_lengths(counts, last, pairs)
        lengths[:, 0] = 0
        bits[:, k] = lengths.ravel()
    return LanguageModel(languages, context, 256, bits)


def code_bits(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Exact code length of each text in each language."""
    data = np.frombuffer(_GAP + b"".join(t + _GAP for t in texts), np.uint8)
    ends = np.cumsum([len(t) + 2 for t in texts])
    out, step = np.zeros((len(texts), len(model.languages))), 1 << 20
    for low in range(0, len(data) - 2, step):
        s = data[low : low + step + 2].astype(np.int32)
        bits = model.bits[model.context[s[:-2] << 8 | s[1:-1]] * model.n_symbols + s[2:]]
        first, last = np.searchsorted(ends, [low, low + len(bits) - 1], side="right")
        cuts = np.concatenate(([0], ends[first:last] - low))
        out[first : last + 1] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
    return out


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's share of the probability; same-named columns are replaced.

    A text that is null or has no letter gets ``und`` and 0, and so does every text when no language
    was learned. Equal code lengths go to the language first in code-point order.
    """

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    place = [c.lower() for c in kept].index(text.lower())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, kept[place]):
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if t and _LETTER.search(t.decode("utf-8", "replace"))]
            if rows and model.languages:
                bits = code_bits(model, [texts[i] for i in rows])
                best = bits.argmin(axis=1)
                behind = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
                scores[rows] = 1 / np.exp2(-behind).sum(axis=1)
                for i, k in zip(rows, best.tolist(), strict=True):
                    names[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(scores)], names=[*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(score, schema)


def predict_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from the labelled texts outside the test fold."""
    docs = read_table(spark, root, "documents")
    model = fit(count_triples(docs.where(~held_out(F.col("doc_id")))))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
