"""Head-to-head rivalries between names.

Both sides of every match are in the scored table.  The winner's side tells
all about a meeting, so only these rows are grouped, by the two names in
order: each pair comes once, with the wins of either.  The leader is listed
first: more wins, or equal wins and the greater name in code-point order.
Walkovers and rows without a score are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.operators.numbering import competition_rank
from courtside.plans.build import scored_table

RIVALRY_COLUMNS = ["rank", "name", "opp_name", "meetings", "wins", "losses", "first_year",
                   "last_year"]


def rivalry_table(scored: DataFrame, min_meetings: int, group: list[str] | None = None) -> DataFrame:
    g = group or []
    won = scored.where(F.col("score").isNotNull() & (F.col("score") != "W/O") & (F.col("result") == "winner"))
    # A missing name comes before all others.
    greater_won = F.coalesce(F.col("name") > F.col("opp_name"), F.col("name").isNotNull())
    pairs = (won.select(*g, "date", greater_won.alias("greater_won"),
                        F.when(greater_won, F.col("name")).otherwise(F.col("opp_name")).alias("greater"),
                        F.when(greater_won, F.col("opp_name")).otherwise(F.col("name")).alias("lesser"))
             .groupBy(*g, "greater", "lesser")
             .agg(F.count(F.lit(1)).alias("meetings"),
                  F.count_if("greater_won").alias("greater_wins"),
                  F.min(F.year("date")).alias("first_year"),
                  F.max(F.year("date")).alias("last_year"))
             .withColumn("lesser_wins", F.col("meetings") - F.col("greater_wins")))
    # Namesakes are no pair, and without both names an equal record has no leader.
    led = ~F.col("greater").eqNullSafe(F.col("lesser")) & (
        (F.col("greater_wins") != F.col("lesser_wins")) | F.col("lesser").isNotNull())
    greater_leads = F.col("greater_wins") >= F.col("lesser_wins")
    kept = pairs.where(led & (F.col("meetings") >= min_meetings)).select(
        *g, F.when(greater_leads, F.col("greater")).otherwise(F.col("lesser")).alias("name"),
        F.when(greater_leads, F.col("lesser")).otherwise(F.col("greater")).alias("opp_name"), "meetings",
        F.greatest("greater_wins", "lesser_wins").alias("wins"), F.least("greater_wins", "lesser_wins").alias("losses"),
        "first_year", "last_year")
    ranked = competition_rank(kept, "meetings", "rank", partition=g)
    return ranked.select(*g, *RIVALRY_COLUMNS)


# Jobs ---------------------------------------------------------------------------------------

def rivalries(spark: SparkSession, root: str) -> DataFrame:
    """Men's slam rivalries with at least six meetings."""
    return rivalry_table(scored_table(spark, root), config.RIVALRY_MIN_MEETINGS)


def final_rivalries(spark: SparkSession, root: str) -> DataFrame:
    """Rivalries in slam finals with at least three final meetings."""
    finals = scored_table(spark, root).where(F.col("round") == "F")
    return rivalry_table(finals, config.FINAL_RIVALRY_MIN_MEETINGS)


def tournament_rivalries(spark: SparkSession, root: str) -> DataFrame:
    """For each slam, rivalries with at least three meetings there."""
    return rivalry_table(scored_table(spark, root), config.TOURNAMENT_RIVALRY_MIN_MEETINGS,
                         group=["tourney_name"])
