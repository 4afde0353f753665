"""Champion and runner-up of every slam event, from the canonical matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.build import canonical_table

CHAMPION_COLUMNS = ["tourney_id", "tourney_name", "date", "champion_id", "champion",
                    "runner_up_id", "runner_up"]


def champions(canonical: DataFrame) -> DataFrame:
    """One row per event with a final: its winner and loser.

    Should an event hold more than one final, the one with the smallest
    match number counts, so the list keeps one title per event.
    """
    final = F.struct("match_num", "tourney_name", "date",
                     F.col("winner_id").alias("champion_id"), F.col("winner_name").alias("champion"),
                     F.col("loser_id").alias("runner_up_id"), F.col("loser_name").alias("runner_up"))
    return (canonical.where(F.col("round") == "F").groupBy("tourney_id")
            .agg(F.min_by(final, F.col("match_num")).alias("f"))
            .select("tourney_id", *[F.col(f"f.{c}").alias(c) for c in CHAMPION_COLUMNS[1:]]))


def event_champions(spark: SparkSession, root: str) -> DataFrame:
    """Champion and runner-up of every men's slam event, both feeds merged."""
    return champions(canonical_table(spark, root))
