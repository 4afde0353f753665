"""Repair of the turn structure of conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns can be kept, deleted or given another role, and empty turns can be inserted, each at a cost. The edits
of a conversation form a lattice: how many turns are used up, and what the sound conversation expects next.
The cheapest way through it is found by Dijkstra's search from both ends. When the two searches meet, all
crossings of equal cost are finished, and the audit (the initials of the edits) that sorts first wins.

Texts never meet in one place: a conversation's task gets one small code for each turn, and repaired turns
are streamed in order, so a conversation may be much longer than a task's memory.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of the edits; a cut-off turn that stays costs extra.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What a sound conversation may hold next, by the role of its last turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
        AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
SOUND_ENDS = (START, AFTER_ASSISTANT)

INITIALS = ["s", "u", "a", None]
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Turns searched at once; longer conversations are joined from such blocks.
BLOCK = 512
#: Turns and characters of an output batch.
BATCH_TURNS, BATCH_CHARS = 4096, 4 << 20

BLANKS = " \t\n\v\f\r"
#: Ascending, nulls first.
TURN_ORDER = ["turn", "role", "digest"]


def _insertions() -> list[tuple[int, int, int, str]]:
    return [(q, to, INSERT, "I") for q in NEXT for role, to in NEXT[q].items() if role != "s"]


def _edits(code: int) -> list[tuple[int, int, int, str]]:
    """What can be done with a turn: state before, state after, cost and initial of the edit."""
    initial, fault = INITIALS[code // 4], code % 4
    edits = [(q, q, DELETE, "D") for q in NEXT]
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        edits += [(q, NEXT[q][initial], extra, "K") for q in NEXT if initial in NEXT[q]]
        edits += [(q, to, REROLE + extra, "R") for q in NEXT for role, to in NEXT[q].items() if role != "s"]
    return edits


EDITS = [_edits(code) for code in range(16)]
INSERTIONS = _insertions()


class _Side:
    """One of the two searches: settled and open nodes with their cost and least audit."""

    def __init__(self, starts: Iterable[tuple[int, int]], step: int) -> None:
        self.step = step
        self.best = dict.fromkeys(starts, (0, ""))
        self.heap = [(0, i * step, i, q) for i, q in self.best]
        heapq.heapify(self.heap)
        self.settled: set[tuple[int, int]] = set()

    def next_cost(self) -> float:
        while self.heap and (self.heap[0][2:] in self.settled or self.heap[0][0] > self.best[self.heap[0][2:]][0]):
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> tuple[int, int]:
        node = heapq.heappop(self.heap)[2:]
        self.settled.add(node)
        return node

    def offer(self, node: tuple[int, int], label: tuple[int, str]) -> None:
        old = self.best.get(node)
        if old is None or label < old:
            self.best[node] = label
            if old is None or label[0] < old[0]:
                # among equal costs the turns nearest to this search's start come first, so that a
                # node's audit is final when it is settled
                heapq.heappush(self.heap, (label[0], node[0] * self.step, *node))


@lru_cache(maxsize=50_000)
def search(codes: bytes, start: int, ends: tuple[int, ...]) -> tuple[float, str]:
    """Cost and audit of the cheapest edits of a block of turns from state ``start`` to one of ``ends``."""
    n = len(codes)
    ahead, back = _Side([(0, start)], 1), _Side([(n, q) for q in ends], -1)
    found = (float("inf"), "")
    while ahead.next_cost() + back.next_cost() <= found[0] and (ahead.heap or back.heap):
        forward = ahead.next_cost() < back.next_cost()
        side, other = (ahead, back) if forward else (back, ahead)
        i, q = side.settle()
        cost, audit = side.best[i, q]
        turn = i if forward else i - 1
        edits = [(turn + forward, e) for e in EDITS[codes[turn]]] if 0 <= turn < n else []
        for j, (before, after, price, letter) in [*edits, *((i, e) for e in INSERTIONS)]:
            if q != (before if forward else after):
                continue
            node = (j, after) if forward else (j, before)
            if node in other.settled:
                rest_cost, rest = other.best[node]
                whole = audit + letter + rest if forward else rest + letter + audit
                found = min(found, (cost + price + rest_cost, whole))
            side.offer(node, (cost + price, audit + letter if forward else letter + audit))
    return found


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation given by its turns' codes."""
    reached = {START: (0, "")}
    for low in range(0, len(codes), BLOCK):
        block = codes[low : low + BLOCK]
        goals = [SOUND_ENDS] if low + BLOCK >= len(codes) else [(q,) for q in NEXT]
        onward = {}
        for ends in goals:
            ways = [(cost, audit, search(block, q, ends)) for q, (cost, audit) in reached.items()]
            onward[ends[0]] = min((cost + more, audit + rest) for cost, audit, (more, rest) in ways)
        reached = {q: way for q, way in onward.items() if way[0] < float("inf")}
    return reached[START]


def coded_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest of the text, and a code for the role and the first fault of each turn.

    All turns of a conversation lie in one partition.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    initial = F.substring(role, 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    last = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    rows = turns.select("conv_id", "turn", role.alias("role"), F.sha2(text, 256).alias("digest"), place.alias("place"), last.alias("last"))
    rows = rows.repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", BLANK).when(earlier, DUPLICATE).when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return rows.select("conv_id", "turn", "role", "digest", (F.col("place") * 4 + fault).cast("int").alias("code"))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _audits(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    legal = {(0, 1), (1, 2), (2, 1)}
    out = []
    for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
        codes, first, last, distinct = bytearray(), None, None, 0
        for _, turn, code in turns:
            codes.append(code)
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        counts = [sum(codes.count(4 * place + fault) for place in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        illegal = sum((a // 4, b // 4) not in legal for a, b in zip(codes, codes[1:]))
        out.append((conv_id, gaps, *counts, illegal, *cheapest_edits(bytes(codes))))
        if len(out) == BATCH_TURNS:
            yield _batch(out, schema)
            out = []
    yield _batch(out, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that give it a sound structure.

    ``turns`` has conv_id, turn (an integer), role and text; other columns are left out. Turns go by number,
    nulls first, and equal numbers by role and a digest of the text. A turn has one fault at most: blank
    (no text), duplicate (role and text came before in the conversation) or truncated (the text doesn't end
    with ``.``, ``!`` or ``?``). ``gaps`` counts missing turn numbers and ``illegal`` neighbours that no sound
    conversation has. ``audit`` holds a letter for each edit: Keep, Rerole, Delete or Insert. Null roles and
    texts count as empty, an empty or unknown role fits nowhere, and a null conv_id is a conversation.
    """
    coded = coded_turns(turns).sortWithinPartitions("conv_id", *TURN_ORDER)
    kind = turns.schema["conv_id"].dataType.simpleString()
    ddl = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = _arrow_schema(ddl)
    return coded.select("conv_id", "turn", "code").mapInArrow(lambda batches: _audits(batches, schema), ddl)


def _edited(letters: Iterator[str], texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns."""
    state = START
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(texts)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if state == AFTER_USER else "user"
        state = NEXT[state][role[0]]
        yield role, text


def _repaired(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out, chars = [], 0
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        letters = next(rows)[1]  # the audit comes before the turns
        for position, (role, text) in enumerate(_edited(iter(letters), ((r[2], r[3]) for r in rows))):
            out.append((conv_id, position, role, text))
            chars += len(text)
            if len(out) >= BATCH_TURNS or chars >= BATCH_CHARS:
                yield _batch(out, schema)
                out, chars = [], 0
    yield _batch(out, schema)


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position from 0, role and text.

    ``audits`` is what ``audit`` gives for the same turns. All turns of a conversation lie in one partition of
    the result, in order. Inserted turns have an empty text; a conversation may lose all its turns.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), F.coalesce("role", F.lit("")).alias("role"),
                        text.alias("text"), "turn", F.sha2(text, 256).alias("digest"))
    both = audits.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *TURN_ORDER)
    ddl = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string"
    schema = _arrow_schema(ddl)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(lambda batches: _repaired(batches, schema), ddl)


def _digests(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out = []
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, position, role, text in rows:
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        out.append((conv_id, digest.hexdigest()))
        if len(out) == BATCH_TURNS:
            yield _batch(out, schema)
            out = []
    yield _batch(out, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, to tell whether two repairs agree.

    ``repaired`` is what ``repair`` gives, unchanged: its order inside partitions is relied on.
    """
    ddl = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    schema = _arrow_schema(ddl)
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(lambda batches: _digests(batches, schema), ddl)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of every conversation."""
    audits = audit(turns).checkpoint()
    hashes = digests(repair(turns, audits)).select(F.col("conv_id").alias("_id"), "repaired_sha256")
    empty = F.lit(hashlib.sha256().hexdigest())
    same = F.col("conv_id").eqNullSafe(F.col("_id"))
    return audits.join(hashes, same, "left").drop("_id").withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
