"""Ranking careers: how high each player stood on the official lists, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import parse_yyyymmdd
from courtside.plans import ingest
from courtside.plans.inputs import Inputs

CAREER_COLUMNS = ["player_id", "name", "issues", "best_rank", "best_date", "days_first", "days_top10", "days_top100",
                  "longest_top10"]


def careers(ranking_feed: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per ranked player: best rank, and the days that lists with a high rank were in force.

    A list is in force until the next one appears, the newest for no days yet. A player who stands
    twice in a list counts with the better rank. Rows without a valid date are left out.
    """
    rows = ranking_feed.select(F.col("player").alias("player_id"), "rank", parse_yyyymmdd("ranking_date").alias("issued")) \
        .where("issued is not null")
    # One row per issue date, so this window is no larger than the calendar.
    by_date = Window.orderBy("issued")
    issues = rows.select("issued").distinct().select(
        "issued", F.row_number().over(by_date).alias("issue"),
        F.coalesce(F.date_diff(F.lead("issued").over(by_date), "issued"), F.lit(0)).cast("long").alias("days"))
    listed = (rows.where("player_id is not null").groupBy("player_id", "issued").agg(F.min("rank").alias("rank"))
              .join(F.broadcast(issues), "issued"))
    # Successive issues in the top ten keep the same distance between issue number and count.
    top10 = F.col("rank") <= 10
    seen = F.count_if(top10).over(Window.partitionBy("player_id").orderBy("issued"))
    runs = (listed.withColumn("run", F.when(top10, F.col("issue") - seen)).groupBy("player_id", "run")
            .agg(F.count(F.lit(1)).alias("issues"), F.min(F.struct("rank", "issued")).alias("best"),
                 *[F.sum(F.when(F.col("rank") <= most, F.col("days")).otherwise(0)).alias(name)
                   for name, most in (("days_first", 1), ("days_top10", 10), ("days_top100", 100))]))
    found = runs.groupBy("player_id").agg(
        F.sum("issues").alias("issues"), F.min("best").alias("best"),
        *[F.sum(c).alias(c) for c in ("days_first", "days_top10", "days_top100")], F.max("days_top10").alias("longest_top10"))
    return (found.join(ingest.primary_names(registry), "player_id", "left")
            .withColumns({"best_rank": F.col("best.rank"), "best_date": F.col("best.issued")}).select(*CAREER_COLUMNS))


def ranking_careers(spark: SparkSession, root: str) -> DataFrame:
    """Each man's official ranking career."""
    t = Inputs(spark, root)
    return careers(t.ranking_feed, t.player_registry)
