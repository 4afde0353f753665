"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch may be replayed after a restart with the same batch id.  Each
sink publishes a batch's output under a name derived from that id and skips a batch whose output is already published - so a
replay neither doubles nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import (
    _filesystem, append_log_entry, latest_log_entry, publish, published,
)


def _parts(spark: SparkSession, root: str) -> list[str]:
    _, fs, jroot = _filesystem(spark, root)
    if not fs.exists(jroot):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(jroot))
    found = [published(spark, f"{root}/{name}") for name in names if name.startswith("batch=")]
    return [path for path in found if path]


class NewKeysSink:
    """Append, per batch, the keys first seen in that batch (see ``first_arrivals``).

    Each batch's new rows are published as one part named by the batch id,
    so a replayed batch is skipped; the sink never reads the stored table
    back, and its cost follows the batch, not the table.
    """

    def __init__(self, root: str, keys: list[str], columns: list[str]):
        self.root = root.rstrip("/")
        self.keys = keys
        self.columns = columns

    def read(self, spark: SparkSession) -> DataFrame | None:
        parts = _parts(spark, self.root)
        if not parts:
            return None
        return spark.read.parquet(*parts).select(*self.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.root}/batch={batch_id:012d}"
        if published(spark, target):
            return
        new = batch.where(F.col("__first_seen") == F.col("__batch_ts")).select(*self.keys, "__row.*")
        publish(new.select(*self.columns), target)


class TotalsSink:
    """Fold the keys first seen in each batch into running per-group totals.

    ``measure`` turns the batch's new rows into per-group sums of the
    ``sums`` columns; they are added to the previous totals and the result is
    published as a new version named by the batch id, then logged.  A
    replayed batch finds its version published and only completes the log,
    so nothing is added twice.  ``finish`` turns stored sums into the output.
    """

    def __init__(self, root: str, keys: list[str], columns: list[str], group: list[str],
                 sums: list[str], measure, finish):
        self.root = root.rstrip("/")
        self.keys = keys
        self.columns = columns
        self.group = group
        self.sums = sums
        self.measure = measure
        self.finish = finish

    def read(self, spark: SparkSession) -> DataFrame | None:
        head = latest_log_entry(spark, f"{self.root}/_log")
        if head is None:
            return None
        return self.finish(spark.read.parquet(published(spark, f"{self.root}/{head[1]}")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"v{batch_id:012d}"
        target = f"{self.root}/{name}"
        if not published(spark, target):
            new = batch.where(F.col("__first_seen") == F.col("__batch_ts")).select(*self.keys, "__row.*")
            sums = self.measure(new.select(*self.columns)).select(*self.group, *self.sums)
            head = latest_log_entry(spark, f"{self.root}/_log")
            if head is not None:
                sums = sums.unionByName(spark.read.parquet(published(spark, f"{self.root}/{head[1]}")))
            merged = sums.groupBy(*self.group).agg(*[F.sum(c).alias(c) for c in self.sums])
            publish(merged, target)
        append_log_entry(spark, f"{self.root}/_log", batch_id + 1, name)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Deduplication without a watermark keeps every key, so the state must
    live on disk rather than in executor memory.  The provider is recorded in
    the checkpoint on the first run, and a restart keeps it.  Counting the
    stored keys would cost a further read for every write, so it is off
    unless the session asks for it.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    if "rocksdb" in spark.conf.get(STATE_PROVIDER_KEY).lower() and spark.conf.get(ROW_COUNT_KEY, None) is None:
        spark.conf.set(ROW_COUNT_KEY, "false")


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``sink``, then stop."""
    use_disk_state(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
