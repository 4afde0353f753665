"""DuckDB statements of what the jobs return, for comparison in tests.

Each ``<query>.sql`` file in this folder is one query over the input tables,
registered as views under their table names.  Report queries start from the
scored rows, so their files may use the shared ``WITH`` clauses in
``scored_rows.sql`` (men) or ``women_rows.sql`` (women); ``{scored}`` and
``{women}`` in a file mark where they go.  ``{curated}`` stands for the men's
clauses with those of ``curated_rows.sql`` in place of the ones of that name.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    body = _text(name)
    for mark, shared in (("{scored}", "scored_rows"), ("{women}", "women_rows")):
        if mark in body:
            body = body.replace(mark, _strip_comments(_text(shared)))
    if "{curated}" in body:
        usual, own = _clauses("scored_rows"), _clauses("curated_rows")
        first = {name: own[name] for name in own if name not in usual}
        body = body.replace("{curated}", ",\n".join({**first, **usual, **own}.values()))
    return body


def _clauses(name: str) -> dict[str, str]:
    """The clauses of a shared file by name; each starts at the beginning of a line."""
    parts = re.split(r",\n(?=\w+ AS \()", _strip_comments(_text(name)))
    return {part.split()[0]: part for part in parts}


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


SHARED = ("scored_rows", "women_rows", "curated_rows")

# Columns whose values a query leaves free, with only their order fixed: a
# statement numbers them 1..n, so they are compared by rank, not by value.
ORDER_ONLY_COLUMNS = {"canonicalize_matches": "match_seq", "prepare_women_tour": "match_seq"}


def all_queries() -> dict[str, str]:
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED)
    return {n: statement(n) for n in names}


def exact_queries() -> dict[str, str]:
    """The statements whose every value is fixed, so results compare as they are."""
    return {n: q for n, q in all_queries().items() if n not in ORDER_ONLY_COLUMNS}
