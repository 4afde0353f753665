"""Winning streaks: series of victories that no defeat interrupts.

Every defeat starts a new stretch of a player's matches, so a running count of defeats numbers the
stretches. A career has a few hundred slam matches at most, however long the tables get, so the matches are
brought together by player once, and every later step works on them where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import config
from courtside.operators.keys import join_null_safe
from courtside.operators.topk import top_k_per_group
from courtside.plans.build import scored_table
from courtside.plans.players import PLAYER
from courtside.plans.timelines import BUCKET, timeline_rows, within_bucket

ALL_TOURNAMENTS = "All"
STREAK_COLUMNS = ["scope", "position", *PLAYER, "victories", "first_date", "last_date", "running"]


def longest_streaks(scored: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` longest streaks over all tournaments, and the ``k`` longest at each of them.

    A streak at one tournament is only ended by a defeat there. Walkovers neither extend nor end one.
    ``running`` tells whether the player hasn't lost since.
    """
    scope = F.explode(F.array_distinct(F.array(F.lit(ALL_TOURNAMENTS), "tourney_name")))
    last_round = F.coalesce("round_ord", F.lit(len(config.ROUNDS) + 1))
    played = timeline_rows(scored.where(F.col("points") != 0)).select(
        *PLAYER, "tourney_name", "date", last_round.alias("round_ord"), "__side", "tourney_id", "match_num",
        (F.col("points") < 0).cast("long").alias("defeat"))
    rows = played.repartition(*PLAYER).withColumn("scope", scope)
    series = ["scope", *PLAYER]
    so_far = (Window.partitionBy(*series).orderBy(*BUCKET, *within_bucket())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretches = rows.withColumn("stretch", F.sum("defeat").over(so_far))
    streaks = (stretches.where("defeat = 0").groupBy(*series, "stretch")
               .agg(F.count(F.lit(1)).alias("victories"), F.min("date").alias("first_date"),
                    F.max("date").alias("last_date")))
    order = [F.desc("victories"), F.asc("first_date"), *[F.asc_nulls_last(c) for c in PLAYER], F.asc("stretch")]
    top = top_k_per_group(streaks, ["scope"], order, k)
    defeats = rows.groupBy(*series).agg(F.sum("defeat").alias("defeats"))
    return (join_null_safe(top, defeats, series)
            .withColumn("running", F.col("stretch") == F.col("defeats")).select(*STREAK_COLUMNS))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """The 25 longest winning streaks of men at slams, over all slams and at each of them."""
    return longest_streaks(scored_table(spark, root))
