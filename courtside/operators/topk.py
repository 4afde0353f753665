"""Top-k with positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The limit is planned as a take-ordered (a per-partition top-k and a merge
    of k rows per partition), and only the k survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k per group.

    Spark plans the filter on ``row_number`` as a window group limit, which
    drops rows before the shuffle as well as after it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("long"))
            .where(F.col(position) <= k))


def total_order(measure: str, keys: list[str], descending: bool = True) -> list[Column]:
    """Sort on ``measure`` rounded to six decimals, then ``keys`` ascending, nulls last."""
    m = F.round(F.col(measure), 6)
    first = m.desc_nulls_last() if descending else m.asc_nulls_last()
    return [first, *[F.col(k).asc_nulls_last() for k in keys]]
