"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["match_feed", "secondary_feed", "women_feed", "player_registry", "women_registry",
          "secondary_registry", "ranking_feed", "women_rankings", "name_rankings", "player_notes",
          "country_names", "gazetteer", "name_aliases", "snapshot_calendar", "elo_exclusions"]


def duck(root: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results as multisets of rows (empty when equal)."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    if scols != dcols:
        return [f"columns differ: {scols} vs {dcols}"]
    if len(srows) != len(drows):
        return [f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"]
    srows.sort(key=_key)
    drows.sort(key=_key)
    problems = []
    for a, b in zip(srows, drows):
        if not all(same_value(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
