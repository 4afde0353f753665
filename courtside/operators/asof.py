"""As-of lookups between two date lists.

Spark has no DataFrame as-of join.  Both inputs here are reduced to distinct
dates first, so the ordered union that the lookup scans has at most one row
per calendar day of each list, however many rows the feeds hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(targets: DataFrame, target_col: str, points: DataFrame, point_col: str,
                        name: str) -> DataFrame:
    """For each distinct ``target_col`` date, the greatest ``point_col`` date <= it (or null)."""
    t = targets.select(F.col(target_col).alias("__d")).where("__d IS NOT NULL").distinct() \
        .withColumn("__kind", F.lit(1)).withColumn("__p", F.lit(None).cast("date"))
    p = points.select(F.col(point_col).alias("__d")).where("__d IS NOT NULL").distinct() \
        .withColumn("__kind", F.lit(0)).withColumn("__p", F.col("__d"))
    upto = Window.orderBy("__d", "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (t.unionByName(p)
            .withColumn(name, F.last("__p", ignorenulls=True).over(upto))
            .where("__kind = 1")
            .select(F.col("__d").alias(target_col), name))


def first_on_or_after(sources: DataFrame, source_col: str, targets: DataFrame, target_col: str,
                      name: str) -> DataFrame:
    """For each distinct ``source_col`` date, the least ``target_col`` date >= it (or null)."""
    s = sources.select(F.col(source_col).alias("__d")).where("__d IS NOT NULL").distinct() \
        .withColumn("__kind", F.lit(0)).withColumn("__t", F.lit(None).cast("date"))
    t = targets.select(F.col(target_col).alias("__d")).where("__d IS NOT NULL").distinct() \
        .withColumn("__kind", F.lit(1)).withColumn("__t", F.col("__d"))
    onward = Window.orderBy("__d", "__kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (s.unionByName(t)
            .withColumn(name, F.first("__t", ignorenulls=True).over(onward))
            .where("__kind = 0")
            .select(F.col("__d").alias(source_col), name))
