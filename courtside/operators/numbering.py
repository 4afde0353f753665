"""Global numbering and competition ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here rows are range-partitioned on the sort key instead, numbered inside each
partition, and shifted by the row counts of the earlier partitions (one small
row per partition, broadcast).  The result equals the global row number
whenever the sort key is a total order.  When only uniqueness and order
matter, ``ordered_ids`` skips the counting pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole table."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partitioned rows are checkpointed (written to the checkpoint folder)
    # so that the counts and the numbering read the very same partitions.
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("__pid").cast("long"), 33))
              .checkpoint(eager=True))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (ranged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("long"))
            .drop("__pid", "__local", "__offset"))


def ordered_ids(df: DataFrame, order: list[Column], name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: a unique bigint that increases with ``order`` (values have gaps).

    Range partitions are ordered and each is sorted on ``order``, so the
    partition id in the high bits and the position inside the partition in
    the low bits (what ``monotonically_increasing_id`` yields) follow the
    sort.  A recomputed partition holds the same rows in the same order when
    ``order`` is total, so the ids are stable across task retries.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn(name, F.monotonically_increasing_id()))


def competition_rank(df: DataFrame, value: str, name: str = "rank",
                     partition: list[str] | None = None) -> DataFrame:
    """``name`` = 1 + number of rows (in the same partition) with a greater ``value``.

    Ties share a rank and gaps follow (1, 1, 3).  Only the histogram of
    ``value`` per partition is ordered, never the rows themselves.
    """
    part = partition or []
    hist = df.groupBy(*part, value).agg(F.count(F.lit(1)).alias("__c"))
    greater = (Window.partitionBy(*part).orderBy(F.col(value).desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select(*part, value,
                       (F.coalesce(F.sum("__c").over(greater), F.lit(0)) + 1).cast("long").alias(name))
    return df.join(hist, [*part, value])
