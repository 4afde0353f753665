"""Packing tokenised documents into training sequences, online and with bounded memory.

Every partition keeps a fixed number of open windows. A document goes where it leaves the least room;
when it fits nowhere, its head fills the fullest window, which is then emitted. The windows left open
at the end of the partitions are merged in a second pass. Sequences are full, except for the last of a
merge, whose lengths are powers of two and need no padding either.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.batches import read_table, text_runs

LENGTH = 2048
OPEN_WINDOWS = 16
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Leftover windows that one task merges.
MERGED_AT_ONCE = 4096
#: Words, and parts of words, that a process keeps twice at most (about 150 MB in all).
_CACHED_WORDS = 400_000
_ID_BYTES = 4
#: Text whose words are looked up together; a longer text is a run of its own.
_RUN_BYTES = 4 << 20


class Piece(NamedTuple):
    """Part of a document: its ids from ``start`` on as little-endian 32-bit numbers."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        at = n * _ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + n, ids=self.ids[at:])

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES


class Packer:
    """A fixed number of open windows of ``length`` ids each."""

    def __init__(self, length: int, windows: int) -> None:
        self.length, self.most = length, windows
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece, cutting it where needed, and give the windows that this fills."""
        while piece.length >= self.length:
            head, piece = piece.cut(self.length)
            yield [head]
        while piece.length:
            room = [(self.length - used, i) for i, (used, _) in enumerate(self.open)]
            fitting = min((x for x in room if x[0] >= piece.length), default=None)
            if fitting:
                yield from self._put(fitting[1], piece)
                return
            if len(self.open) < self.most:
                self.open.append((piece.length, [piece]))
                return
            gap, fullest = min(room)
            head, piece = piece.cut(gap)
            yield from self._put(fullest, head)

    def _put(self, i: int, piece: Piece) -> Iterator[list[Piece]]:
        used, pieces = self.open[i]
        pieces.append(piece)
        self.open[i] = (used + piece.length, pieces)
        if self.open[i][0] == self.length:
            yield self.open.pop(i)[1]

    def drain(self) -> Iterator[list[Piece]]:
        """Join what is still open into full windows, then into ones whose lengths are powers of two."""
        pieces = [p for _, own in sorted(self.open, key=lambda x: -x[0]) for p in own][::-1]
        left, self.open = sum(p.length for p in pieces), []
        while left:
            want = min(self.length, 1 << left.bit_length() - 1)
            left, window = left - want, []
            while want:
                piece = pieces.pop()
                if piece.length > want:
                    piece, rest = piece.cut(want)
                    pieces.append(rest)
                window.append(piece)
                want -= piece.length
            yield window


#: A word that is split into its letters and the mark behind them at most.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)[.,;:!?]?$"


def _strings(words: pa.Array) -> list[str]:
    """The items of an array without nulls and blanks; much faster than one by one."""
    if not len(words):
        return []
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(whole, " ")[0].as_py().split(" ")


class Kept(dict):
    """A cache of bounded size: once full, it forgets the entries that weren't used since it was last full."""

    def __init__(self, work_out: Callable[[Hashable], bytes]) -> None:
        self.work_out, self.older = work_out, {}

    def __missing__(self, key: Hashable) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.work_out(key)
        if len(self) >= _CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if it is printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(0x100 + i) for i, b in enumerate(b for b in range(0x100) if b not in printable)}


class WordIds:
    """Ids of texts, as bytes. Blanks separate tokens, so a text's ids are those of its words in order.

    Each run of texts is reduced to its different words, and those to their different letters, which are then
    tokenised. That takes less time than to look every word up in a large cache. Other words of Latin letters,
    digits and marks are split into parts as the vocabulary file says, and all others go through the tokenizer
    as they are; these are cached.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            splitter = json.load(file)["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(splitter["pattern"]["Regex"]).findall
        self.letters, self.tokenize = _byte_letters(), self.tokenizer.model.tokenize
        self.id_bytes = [i.to_bytes(_ID_BYTES, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.parts, self.words = Kept(self._part), Kept(self._word)
        self.marks = {mark: self._part(mark) for mark in ".,;:!?"}

    def _part(self, part: str) -> bytes:
        part = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.tokenize(part)])

    def _word(self, word: str) -> bytes:
        if word.isascii() or max(word) < "\u0250":
            text = word.lower()
            if text.isprintable() and "<|" not in text:
                return b"".join([self.parts[part] for part in self.split(text)])
        return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _different(self, words: pa.Array) -> list[bytes]:
        """The ids of different words. Those of Latin letters, with a mark behind them or none, share their letters."""
        letters = pc.utf8_lower(pc.struct_field(pc.extract_regex(words, _PLAIN_WORD), "letters")).dictionary_encode()
        parts = [self._part(part) for part in _strings(letters.dictionary)]
        own = letters.indices.fill_null(-1).to_numpy().tolist()
        return [parts[i] + self.marks.get(word[-1], b"") if i >= 0 else self.words[word] if word else b""
                for i, word in zip(own, _strings(words), strict=True)]

    def of(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text. Each different word is worked out once, and its ids are then copied to its places."""
        split = pc.ascii_split_whitespace(pa.array([text or b"" for text in texts], pa.binary()).cast(pa.string()))
        words = split.flatten().dictionary_encode()
        known = self._different(words.dictionary)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // _ID_BYTES
        places = words.indices.to_numpy()
        counts = sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shifts = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        ids = np.frombuffer(b"".join(known), np.uint32)[np.repeat(shifts, counts) + np.arange(ends[-1])].tobytes()
        return [ids[low:high] for low, high in pairwise((ends[split.offsets.to_numpy()] * _ID_BYTES).tolist())]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The cache of this Python process; tasks that follow each other in it share what they have learnt."""
    return WordIds(path)


def _rows(windows: Iterable[tuple[int | None, list[Piece]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per piece, in batches; ``sequence_id`` is null for windows that are still open."""
    columns: list[list] = [[] for _ in schema]
    for sequence, pieces in windows:
        offset = 0
        for p in pieces:
            for column, value in zip(columns, (p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset), strict=True):
                column.append(value)
            offset += p.length
        if len(columns[0]) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            columns = [[] for _ in schema]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Pack every document's ids, followed by ``end_id``, into sequences of at most ``length`` ids.

    ``tokenizer`` is the path of a vocabulary whose tokens never span blanks; every executor must
    reach it. Returns a row per piece: doc_id, start, length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset within the sequence. A null or empty text gives the end id alone; repeated
    rows are packed as often as they occur. Other columns are left out.
    """
    doc_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", doc_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    end = end_id.to_bytes(_ID_BYTES, "little")

    def first_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, base = word_ids(tokenizer), Packer(length, windows), TaskContext.get().partitionId() << 32
        arrow = None

        def filled(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[tuple[int, list[Piece]]]:
            nonlocal base
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.of(texts), strict=True):
                ids += end
                for window in packer.add(Piece(doc_id, 0, ids, len(ids) // _ID_BYTES)):
                    yield 2 * base, window
                    base += 1

        for batch, texts in text_runs(batches, "text", _RUN_BYTES):
            arrow = arrow or _arrow_schema(batch.schema.field("doc_id").type)
            yield from _rows(filled(batch, texts), arrow)
        if arrow:
            yield from _rows(((None, pieces) for _, pieces in packer.open), arrow)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        packer, arrow, base = Packer(length, windows), _arrow_schema(table.schema.field("doc_id").type), key[0].as_py() << 32
        table = table.sort_by([("ids", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        done: list[list[Piece]] = []
        for row in table.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist():
            done.extend(packer.add(Piece(**row)))
        done.extend(packer.drain())
        return pa.Table.from_batches(_rows(((2 * (base + i) + 1, w) for i, w in enumerate(done)), arrow))

    placed = docs.select("doc_id", "text").mapInArrow(first_pass, schema).checkpoint()
    left = placed.where("sequence_id is null")
    groups = 1 + left.where("offset = 0").count() // MERGED_AT_ONCE
    merged = left.groupBy(F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("part")).applyInArrow(merge, schema)
    return placed.where("sequence_id is not null").unionByName(merged)


def _arrow_schema(doc_id: pa.DataType) -> pa.Schema:
    number = pa.int64()
    return pa.schema([
        ("doc_id", doc_id), ("start", number), ("length", number), ("ids", pa.binary()),
        ("doc_tokens", number), ("sequence_id", number), ("offset", number),
    ])


def digest_ids(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their checksum."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; one row per piece with its place and checksum."""
    return digest_ids(pack(read_table(spark, root, "documents"), vocabulary_path()))
