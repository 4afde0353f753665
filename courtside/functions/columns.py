"""Column expressions: names, dates, rounds and labels.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: str | Column) -> Column:
    """Secondary-feed spelling to primary style: ``jean-luc o'hara`` -> ``Jean Luc Ohara``.

    Hyphens become blanks, apostrophes go, and each blank-separated word is
    title-cased (first character upper case, the rest lower case, by Unicode
    rules), so ``'t-hart`` gives ``T Hart``.  Blanks are neither trimmed nor
    collapsed, so the function is idempotent.
    """
    return F.initcap(F.translate(col(c), "-'", " "))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last``; null if either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Integer ``yyyymmdd`` to a date; impossible dates (``19500000``) give null."""
    v = col(c)
    text = v.cast("string")
    # A cast reads ISO text much faster than to_date reads text by a pattern.
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(v.between(1000_01_01, 9999_12_31), iso.try_cast("date"))


def parse_mdy(c: str | Column) -> Column:
    """Month/day/year text with a two- or four-digit year to a date.

    Two-digit years read as 20yy first; any date after 2050-01-01 then moves
    back 100 years, so ``4/1/68`` is 1968-04-01.  Unparseable text is null.
    """
    v = F.trim(col(c))
    short = F.when(v.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), F.try_to_date(v, "M/d/yy"))
    long_ = F.when(v.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(v, "M/d/yyyy"))
    d = F.coalesce(short, long_)
    return F.when(d > F.lit(_dt.date(2050, 1, 1)), F.add_months(d, -1200)).otherwise(d)


def round_ordinal(c: str | Column) -> Column:
    """R128 1, R64 2, R32 3, R16 4, QF 5, SF 6, F 7; any other label null."""
    pos = F.array_position(F.array(*[F.lit(r) for r in config.ROUNDS]), col(c))
    return F.when(pos > 0, pos.cast("int"))


def canonical_tournament(c: str | Column) -> Column:
    """Fix the known spelling variants of event names; other values pass."""
    out = col(c)
    for variant, fixed in config.TOURNAMENT_NAME_FIXES.items():
        out = F.when(col(c) == variant, F.lit(fixed)).otherwise(out)
    return out


def season_of(tourney_id: str | Column) -> Column:
    """Season = the first four characters of the event id, as an integer."""
    return F.substring(col(tourney_id), 1, 4).try_cast("int")


def round_bonus(round_: str | Column, result: str | Column) -> Column:
    """Bonus for a won match in R16, QF, SF or F (10, 20, 30, 40); else 0."""
    out = F.lit(0)
    for r, b in config.ROUND_BONUS.items():
        out = F.when((col(result) == "winner") & (col(round_) == r), F.lit(b)).otherwise(out)
    return out.cast("int")


def label_from(mapping: dict[int, str], c: str | Column, default: Column | None = None) -> Column:
    """Look an integer up in a small literal mapping."""
    out = default if default is not None else F.lit(None).cast("string")
    for k in sorted(mapping):
        out = F.when(col(c) == k, F.lit(mapping[k])).otherwise(out)
    return out


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))
