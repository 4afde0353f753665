"""Feed quality: per-file counts, rule checks with a quarantine, and an
incremental keyed upsert of arriving rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import parse_yyyymmdd
from courtside.plans import ingest
from courtside.plans.build import output_base, state_base
from courtside.plans.inputs import Inputs
from courtside.sources.tables import append_log_entry, latest_log_entry, publish


def file_counts(feed: DataFrame) -> DataFrame:
    """Per source file: rows, slam rows kept, repeated copies and late arrivals.

    The per-key pre-aggregate bounds each group by the copies of one match, so
    a file holding most rows still spreads over many tasks.
    """
    date = parse_yyyymmdd("tourney_date")
    kept = ((F.col("tourney_level") == config.SLAM_LEVEL) & (date > F.lit(config.CUTOFF_DATE)))
    late = F.col("ingested_at") > F.date_add(date, config.LATE_AFTER_DAYS).cast("timestamp")
    per_key = (feed.groupBy("source_file", "tourney_id", "match_num")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.coalesce(kept, F.lit(False))).alias("kept"),
                    F.count_if(F.coalesce(late, F.lit(False))).alias("late")))
    return (per_key.groupBy("source_file")
            .agg(F.sum("n").alias("rows"), F.sum("kept").alias("kept"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeats"), F.sum("late").alias("late"))
            .select("source_file", *[F.col(c).cast("long").alias(c)
                                     for c in ("rows", "kept", "repeats", "late")]))


RULES = ["bad_date", "missing_id", "self_match", "bad_round", "duplicate"]


#: Rows are told apart by a bit each out of so many when looking for copies.
_CODES = 1 << 26


def mark_repeated(feed: DataFrame) -> DataFrame:
    """Add ``__repeated``: false only for rows that surely have no copy.

    Rows are counted by a hash, and the hashes found more than once set bits in a bitmap of fixed size, so
    it can be broadcast and no whole row is shuffled. Different rows may share a bit.
    """
    digest = F.xxhash64(*feed.columns)

    def code(c: Column) -> Column:
        return F.pmod(c, F.lit(_CODES)) + 1

    often = feed.groupBy(digest.alias("__digest")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(code(F.col("__digest")).alias("__c"))
    bitmaps = (often.groupBy(F.bitmap_bucket_number("__c").alias("__bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("__c")).alias("__bits")))
    at = F.bitmap_bit_position(code(digest))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return (feed.withColumn("__bucket", F.bitmap_bucket_number(code(digest))).join(F.broadcast(bitmaps), "__bucket", "left")
            .select(*feed.columns, F.coalesce(is_set, F.lit(False)).alias("__repeated")))


def checked(feed: DataFrame, salts: int | None = None) -> DataFrame:
    """Every feed row, unchanged, with the ``reason`` for its quarantine (null for a valid row).

    The reason is the first failing rule: bad_date, missing_id, self_match,
    bad_round, then duplicate - every exact copy after the first.  Rows that
    surely have no copy (``mark_repeated``) pass without a shuffle.  Copies
    are counted by grouping on all columns plus a salt (the row's position
    modulo ``salts``, by default the shuffle partition count), so a row
    repeated across a large share of the feed is counted and expanded back in
    many tasks, not one.  The first copy is copy 1 of the smallest salt;
    copies are identical, so which one is kept does not matter.
    """
    cols = feed.columns
    n = salts or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reason = (F.when(parse_yyyymmdd("tourney_date").isNull(), F.lit("bad_date"))
              .when(F.col("winner_id").isNull() | F.col("loser_id").isNull(), F.lit("missing_id"))
              .when(F.col("winner_id") == F.col("loser_id"), F.lit("self_match"))
              .when(~F.coalesce(F.col("round").isin(config.ROUNDS), F.lit(False)), F.lit("bad_round")))
    marked = mark_repeated(feed)
    single = marked.where(~F.col("__repeated")).select(*cols, reason.alias("reason"))
    salted = marked.where("__repeated").drop("__repeated").withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(n)))
    grouped = (salted.groupBy(*cols, "__salt").agg(F.count(F.lit(1)).alias("__copies"))
               .withColumn("__first_salt", F.min("__salt").over(Window.partitionBy(*cols)))
               .withColumn("__rule", reason))
    rows = grouped.select(
        *cols, "__rule", "__salt", "__first_salt",
        F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
    repeat = (F.col("__salt") != F.col("__first_salt")) | (F.col("__copy") > 1)
    return single.unionByName(rows.select(*cols, F.coalesce(F.col("__rule"), F.when(repeat, F.lit("duplicate"))).alias("reason")))


def split_checked(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows with the feed's own columns, and quarantined rows with their reason."""
    valid = rows.where(F.col("reason").isNull()).drop("reason", "quarantined")
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        "tourney_id", "match_num", "ingested_at", "reason")
    return valid, quarantine


def store_checked(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Check the primary feed, store both outcomes and return (valid, quarantined) as stored.

    Both are written by one job and appear together, each in a partition of its own.
    """
    target = f"{output_base(spark, root, 'feed_check', ['match_feed'])}/checked"
    rows = checked(Inputs(spark, root).match_feed)
    rows = rows.withColumn("quarantined", F.col("reason").isNotNull())
    stored = publish(rows, target, partition_by=["quarantined"])
    return split_checked(spark.read.schema(rows.schema).parquet(stored))


UPSERT_COLUMNS = ["tourney_id", "match_num", "tourney_name", "tourney_date", "winner_id",
                  "loser_id", "winner_name", "loser_name", "winner_rank", "loser_rank", "round",
                  "score", "ingested_at"]


def store_part(tourney_id: str = "tourney_id") -> F.Column:
    """Partition of a key in the stored matches: the season in the event id (-1 if none).

    It depends on the key alone, so a key is always stored in one partition.
    """
    return F.coalesce(F.substring(F.col(tourney_id), 1, 4).try_cast("int"), F.lit(-1))


def _parse_log(text: str) -> tuple[str | None, dict[str, str]]:
    lines = text.split("\n")
    mark = lines[0] or None
    manifest = dict(line.split("\t", 1) for line in lines[1:] if line)
    return mark, manifest


def _read_manifest(spark: SparkSession, store: str, manifest: dict[str, str]) -> DataFrame | None:
    if not manifest:
        return None
    paths = [f"{store}/parts/{manifest[k]}" for k in sorted(manifest, key=int)]
    return spark.read.parquet(*paths).select(*UPSERT_COLUMNS)


def upsert(spark: SparkSession, store: str, arrivals: DataFrame) -> DataFrame:
    """Merge arriving rows into the stored matches table by (tourney_id, match_num).

    The table is stored per partition (``store_part``), each partition as a
    sequence of versions, with an append-only log whose newest entry holds
    the latest ``ingested_at`` applied and the current version of every
    partition.  A run reads only arrivals at or after that mark (rows at the
    mark are re-applied harmlessly: equal keys hold equal rows), rewrites
    only the partitions they touch - the newest row per key wins - and
    publishes them as a new version before adding the log entry.  Nothing is
    overwritten or deleted, so a stop at any point leaves the previous entry
    current and a rerun converges.
    """
    log = f"{store}/_log"
    head = latest_log_entry(spark, log)
    seq, mark, manifest = 0, None, {}
    if head is not None:
        seq = head[0]
        mark, manifest = _parse_log(head[1])
    new = arrivals.select(*UPSERT_COLUMNS)
    if mark is not None:
        # The mark stays text that Spark wrote and reads back, so the process's time zone has no say.
        new = new.where(F.col("ingested_at") >= F.lit(mark).cast(new.schema["ingested_at"].dataType))
    new = new.withColumn("part", store_part())
    # One value per partition touched: bounded by the number of seasons.
    touched = sorted(str(r[0]) for r in new.select("part").distinct().collect())
    next_manifest = dict(manifest)
    if touched:
        kept = [f"{store}/parts/{manifest[k]}" for k in touched if k in manifest]
        merged = new
        if kept:
            current = spark.read.parquet(*kept).select(*UPSERT_COLUMNS).withColumn("part", store_part())
            merged = current.unionByName(new)
        latest = (merged.groupBy("tourney_id", "match_num")
                  .agg(F.max_by(F.struct(*UPSERT_COLUMNS, "part"), F.col("ingested_at")).alias("r"))
                  .select("r.*"))
        # A run that stopped before its log entry may have left a version of fewer arrivals.
        target = f"{store}/parts/v{seq + 1:012d}-{uuid.uuid4().hex}"
        version = publish(latest, target, partition_by=["part"]).removeprefix(f"{store}/parts/")
        for k in touched:
            next_manifest[k] = f"{version}/part={k}"
    new_mark = new.agg(F.max("ingested_at").cast("string")).first()[0] or mark
    entry = "\n".join([new_mark or "",
                       *[f"{k}\t{v}" for k, v in sorted(next_manifest.items(), key=lambda kv: int(kv[0]))]])
    append_log_entry(spark, log, seq + 1, entry)
    out = _read_manifest(spark, store, next_manifest)
    return out if out is not None else spark.createDataFrame([], arrivals.select(*UPSERT_COLUMNS).schema)


# Jobs ---------------------------------------------------------------------------------------

def source_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source file of the primary feed: rows, kept, repeats and late rows."""
    return file_counts(Inputs(spark, root).match_feed)


def validate_match_feed(spark: SparkSession, root: str) -> DataFrame:
    """Primary feed rows that break a rule, with the first failing rule; valid rows are stored too."""
    return store_checked(spark, root)[1]


def incremental_match_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the primary feed's arrivals to the stored matches table and return it."""
    store = f"{state_base(spark, root, 'upsert')}/matches"
    feed = Inputs(spark, root).match_feed
    return upsert(spark, store, feed)
