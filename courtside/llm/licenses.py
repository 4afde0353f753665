"""Licence scan: one automaton finds notice phrases and identifier tags; tagged expressions are evaluated.

Texts are lower-cased and cut into words of letters, digits and non-ASCII characters. A phrase matches
where its words stand in a row. Expressions such as ``(MIT OR GPL-3.0-only) AND CC-BY-4.0`` go through
a shunting-yard parser: ``or`` lets the reader choose the freer side, ``and`` binds to the stricter one,
and ``with`` loosens a licence by an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import read_table, text_runs

#: Phrases every scan looks for, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notice phrases.
NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc0": "public-domain",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
#: How much a licence restricts use, from 0 (free) to 1 (nothing allowed).
STRICTNESS = {
    "public-domain": 0.1, "mit": 0.2, "bsd": 0.2, "apache": 0.2, "cc-by": 0.3, "mpl": 0.5, "lgpl": 0.6, "gpl": 0.8,
    "agpl": 0.9, "reserved": 1.0,
}
UNKNOWN = 0.7
_FAMILIES = ("agpl", "lgpl", "gpl", "apache", "mit", "bsd", "mpl", "cc-by")
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_TAGGED = re.compile(rb"spdx-license-identifier:", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
_NEXT = re.compile(r"\s*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
_PROSE = re.compile(r"[ \t]+(?!(?:or|and|with)\b)[A-Za-z]", re.IGNORECASE)
#: Identifiers that look like plain words.
_PLAIN = frozenset(
    "blessing checkmk curl diffmark dvipdfm etalab fwlw gnuplot gtkbook hdparm isc lsof magaz mailprio metamail mplus pkgconf"
    " pnmstitch psfrag psutil radvd snprintf swrule threeparttable ulem unlicense xinetd xlock xpp xzoom zlib".split()
)


def licence_label(identifier: str) -> str:
    """The family of an identifier, such as ``gpl`` for ``GPL-3.0-only``, or the identifier in lower case."""
    name = identifier.lower()
    if name in ("cc0-1.0", "unlicense", "0bsd"):
        return "public-domain"
    return next((f for f in _FAMILIES if name == f or name.startswith((f"{f}-", f"{f}v"))), name)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and strictness of a licence expression; None when it doesn't parse."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> bool:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        if operator == "with":  # the exception has no licence of its own
            values.append((left[0], left[1] * 0.9))
        else:
            pick = min if operator == "or" else max
            values.append((left[0] | right[0], pick(left[1], right[1])))
        return True

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word == "(":
            if not operand_next:
                return None
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                if not apply():
                    return None
            if not waiting or operand_next:
                return None
            waiting.pop()
        elif word in _BINDS:
            if operand_next:
                return None
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                if not apply():
                    return None
            waiting.append(word)
            operand_next = True
        else:
            if not operand_next:
                return None
            label = licence_label(token)
            values.append(({label}, STRICTNESS.get(label, UNKNOWN)))
            operand_next = False
    while waiting:
        if not apply():
            return None
    return values[0] if len(values) == 1 and not operand_next else None


def leading_expression(text: str) -> str:
    """The licence expression that ``text`` begins with, up to the first token that can't continue it.

    A plain lower-case word that is no known identifier and has another word after it is prose.
    """
    text = text.lstrip(" \t\"'`*[")
    at, end, depth, operand_next, shouted = 0, 0, 0, True, False
    while token := _NEXT.match(text, at):
        name, at = token.group(1), token.end()
        word = name.lower()
        if operand_next:
            if word == "(":
                depth += 1
                continue
            known = word in _PLAIN or licence_label(word) in STRICTNESS
            if word == ")" or word in _BINDS or name.isalpha() and name.islower() and not (known or shouted) and _PROSE.match(text, at):
                break
            operand_next = False
        elif word in _BINDS:
            operand_next, shouted = True, name.isupper()
        elif word == ")" and depth:
            depth -= 1
        else:
            break
        if not depth and not operand_next:
            end = at
    return text[:end]


def _automaton() -> object:
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **BASE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, automaton: object) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = b" ".join(text.translate(_WORD_BYTES).split())
    if not words:
        return 0, 0, None, None, "", "", 0.0
    line = f" {words.decode('latin-1')} "
    places, base, labels, strictness = [], set(), set(), 0.0
    word, counted, tagged = 0, 0, False
    for end, phrase in automaton.iter(line):
        start = end - len(phrase) - 1
        if start >= counted:
            word, counted = word + line.count(" ", counted, start), start
            at = word
        else:  # a longer phrase that began earlier
            at = word - line.count(" ", start, counted)
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            places.append(at)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or NOTICES[phrase]
        labels.add(label)
        strictness = max(strictness, STRICTNESS[label])
    if tagged:
        for rest in _TAGGED.split(text)[1:]:
            line = re.match(rb"[^\r\n]*", rest).group().decode("utf-8", "replace")
            if found := evaluate(leading_expression(line)):
                labels |= found[0]
                strictness = max(strictness, found[1])
    first, last = (min(places), max(places)) if places else (None, None)
    return words.count(b" ") + 1, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), strictness


_FOUND = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
    "labels": "string", "score": "double",
}
_ARROW = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}


def scan(docs: DataFrame) -> DataFrame:
    """Add what the scan finds in ``text`` to each document; columns of the same names are replaced.

    ``n_base`` counts every place of a base phrase, ``first_word`` and ``last_word`` are the smallest
    and largest word positions of these places. ``score`` is the strictness of all licences found,
    0 if there is none. A null text counts as empty: no words, no labels.
    """
    kept = [c for c in docs.columns if c.lower() not in _FOUND]
    text = next(c for c in kept if c.lower() == "text")
    schema = docs.select(*kept).schema
    for name, kind in _FOUND.items():
        schema = schema.add(name, kind)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch, texts in text_runs(batches, text):
            found = zip(*(scan_text(t or b"", automaton) for t in texts), strict=True)
            columns = [pa.array(c, _ARROW[kind]) for c, kind in zip(found, _FOUND.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*kept, *_FOUND])

    return docs.select(*kept).mapInArrow(search, schema)


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document for licence notices and tags."""
    return scan(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", *map(F.col, _FOUND))
