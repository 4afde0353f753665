"""Feed checks, the keyed upsert and the streaming jobs on feeds built here.

The feed rows below are made up for the tests.
"""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_dir
from courtside.plans import inputs, quality


def small_feed(spark):
    return spark.read.parquet(str(data_dir() / "odd" / "match_feed.parquet"))


def test_validate_routes_each_row_to_its_first_failing_rule(spark):
    schema = ("tourney_id string, match_num int, tourney_date int, winner_id long, loser_id long, "
              "round string, ingested_at timestamp")
    t = dt.datetime(2020, 1, 1)
    rows = [("a", 1, 20200101, 1, 2, "F", t), ("a", 1, 20200101, 1, 2, "F", t),
            ("a", 1, 20200101, 1, 2, "F", t), ("b", 1, 20201301, None, 2, "F", t),
            ("c", 1, 20200101, None, 2, "XX", t), ("d", 1, 20200101, 3, 3, "F", t),
            ("e", 1, 20200101, 3, 4, "RR", t), ("f", 1, 20200101, 3, 4, None, t)]
    valid, bad = quality.split_checked(quality.checked(spark.createDataFrame(rows, schema)))
    got = sorted((r["tourney_id"], r["reason"]) for r in bad.collect())
    assert got == [("a", "duplicate"), ("a", "duplicate"), ("b", "bad_date"), ("c", "missing_id"),
                   ("d", "self_match"), ("e", "bad_round"), ("f", "bad_round")]
    assert valid.count() == 1


def test_validate_keeps_one_copy_of_a_row_repeated_across_partitions_and_salts(spark):
    schema = ("tourney_id string, match_num int, tourney_date int, winner_id long, loser_id long, "
              "round string, ingested_at timestamp")
    t = dt.datetime(2021, 5, 1)
    hot = ("h", 7, 20210501, 5, 6, "SF", t)
    nulls = ("n", None, 20210501, 5, 6, "QF", None)
    rows = [hot] * 500 + [nulls] * 3 + [("k", 1, 20210501, 5, 6, "F", t)]
    feed = spark.createDataFrame(rows, schema).repartition(4)
    valid, bad = quality.split_checked(quality.checked(feed, salts=3))
    got = sorted((r["tourney_id"], r["reason"]) for r in bad.collect())
    assert got == [("h", "duplicate")] * 499 + [("n", "duplicate")] * 2
    assert sorted(r["tourney_id"] for r in valid.collect()) == ["h", "k", "n"]


def test_upsert_converges_for_any_batching_and_rerun(spark, scratch):
    feed = small_feed(spark).select(*quality.UPSERT_COLUMNS)
    expected = sorted(map(tuple, feed.dropDuplicates(["tourney_id", "match_num"]).collect()))
    # three arrival batches by ingest time, then a rerun of the last one
    times = sorted(r[0] for r in feed.select("ingested_at").distinct().collect())
    marks = [times[len(times) // 3], times[2 * len(times) // 3]]
    store = f"{scratch}/matches"
    quality.upsert(spark, store, feed.where(F.col("ingested_at") < marks[0]))
    quality.upsert(spark, store, feed.where(F.col("ingested_at") < marks[1]))
    quality.upsert(spark, store, feed)
    again = quality.upsert(spark, store, feed)
    assert sorted(map(tuple, again.collect())) == expected
    one_shot = quality.upsert(spark, f"{scratch}/other", feed)
    assert sorted(map(tuple, one_shot.collect())) == expected


def test_upsert_rewrites_only_the_partitions_its_arrivals_touch(spark, scratch):
    from courtside.sources.tables import latest_log_entry
    feed = small_feed(spark).select(*quality.UPSERT_COLUMNS)
    store = f"{scratch}/store"
    last = feed.agg(F.max("ingested_at")).first()[0]
    quality.upsert(spark, store, feed.where(F.col("ingested_at") < last))
    mark, before = quality._parse_log(latest_log_entry(spark, f"{store}/_log")[1])
    late = feed.where(F.col("ingested_at") >= F.lit(mark))
    touched = {str(r[0]) for r in late.select(quality.store_part()).distinct().collect()}
    quality.upsert(spark, store, feed)
    after = quality._parse_log(latest_log_entry(spark, f"{store}/_log")[1])[1]
    assert touched and set(before) <= set(after)
    for part, folder in after.items():
        if part in touched:
            assert folder != before.get(part)
        else:
            assert folder == before[part]


HOUR_APART = """
import sys
from datetime import datetime
from pyspark.sql import functions as F
from courtside.plans import inputs, quality
from courtside.session import make_session
spark = make_session("local[2]", shuffle_partitions=2)
feed = spark.read.parquet(sys.argv[1]).select(*quality.UPSERT_COLUMNS).limit(1)
kind = feed.schema["ingested_at"].dataType
def arrival(n, at):
    return feed.withColumn("match_num", F.lit(n).cast("int")).withColumn("ingested_at", F.lit(at).cast(kind))
first, second = arrival(1, "2020-05-01 10:00:00"), arrival(2, "2020-05-01 11:00:00")
quality.upsert(spark, sys.argv[2], first)
print("ROWS", quality.upsert(spark, sys.argv[2], first.unionByName(second)).count())
"""


def test_upsert_keeps_rows_an_hour_apart_when_the_process_is_west_of_the_session(scratch):
    repo = str(Path(__file__).resolve().parents[1])
    run = subprocess.run(
        [sys.executable, "-c", HOUR_APART, str(data_dir() / "sf0.001" / "match_feed.parquet"), f"{scratch}/store"],
        env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": repo}, capture_output=True, text=True, timeout=120)
    assert "ROWS 2" in run.stdout, run.stderr[-2000:]


def batches(out):
    return len(list(Path(out, "table").glob("batch=*")))


def test_both_outcomes_of_the_feed_check_are_stored_and_add_up_to_the_feed(spark):
    root = str(data_dir() / "odd")
    feed = small_feed(spark)
    valid, quarantined = quality.store_checked(spark, root)
    assert valid.columns == feed.columns
    assert valid.count() + quarantined.count() == feed.count()
    assert quarantined.where("reason is null").count() == 0
    assert valid.exceptAll(feed).count() == 0
    assert sorted(quality.validate_match_feed(spark, root).collect()) == sorted(quarantined.collect())


def test_feed_rows_without_copies_are_checked_without_a_shuffle(spark):
    """Made-up rows: 300 different ones, of which number 7 occurs three times and one breaks a rule."""
    feed = spark.range(300).selectExpr(
        "cast(id as string) as tourney_id", "cast(id as int) as match_num", "if(id = 9, 0, 20200120) as tourney_date", "id as winner_id",
        "id + 1 as loser_id", "if(id % 2 = 0, 'F', 'SF') as round", "if(id % 3 = 0, null, 0.5D) as age", "timestamp'2020-02-01' as ingested_at")
    copies = feed.unionByName(feed.where("match_num = 7")).unionByName(feed.where("match_num = 7"))
    marked = quality.mark_repeated(copies)
    assert [r["match_num"] for r in marked.where("__repeated").collect()] == [7, 7, 7]
    found = quality.checked(copies)
    assert found.where("reason is null").count() == 299
    assert sorted((r["match_num"], r["reason"]) for r in found.where("reason is not null").collect()) == [
        (7, "duplicate"), (7, "duplicate"), (9, "bad_date")]
