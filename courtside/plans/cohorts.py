"""Year-end ranking cohorts: the final issue of each year and ages in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import full_name, parse_yyyymmdd
from courtside.plans.inputs import Inputs


def year_end_rows(issues: DataFrame, registry: DataFrame, max_rank: int = 100) -> DataFrame:
    """Rows of each year's last issue with rank <= max_rank, with biography and age.

    The issue list has one date per calendar year, so it is broadcast into
    the semi-join; repeated rows and unknown players are kept.
    """
    dated = issues.where(F.col("ranking_date").isNotNull())
    last = dated.groupBy(F.year("ranking_date").alias("y")).agg(F.max("ranking_date").alias("ranking_date"))
    rows = dated.join(F.broadcast(last.select("ranking_date")), "ranking_date", "left_semi") \
        .where(F.col("rank") <= max_rank)
    bio = registry.select(F.col("player_id").alias("__id"),
                          full_name("name_first", "name_last").alias("__name"),
                          parse_yyyymmdd("dob").alias("dob"), "hand", "ioc", "height")
    out = rows.join(bio, rows["player_id"] == bio["__id"], "left")
    return out.select(F.col("ranking_date").alias("rank_date"), "rank", "player_id",
                      F.col("__name").alias("name"), "dob", "hand", "ioc", "height",
                      (F.datediff("ranking_date", "dob") / 365.25).alias("age"))


def mean_ages(top: DataFrame, max_rank: int = 50) -> DataFrame:
    """Per year: rows, mean age (null if any age is unknown) and mean of known ages."""
    rows = top.where(F.col("rank") <= max_rank)
    return (rows.groupBy(F.year("rank_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("age").alias("__known"),
                 F.avg("age").alias("mean_age_known"))
            .select("year", "n",
                    F.when(F.col("__known") == F.col("n"), F.col("mean_age_known")).alias("mean_age"),
                    "mean_age_known"))


def year_end_of(t: Inputs) -> DataFrame:
    issues = t.ranking_feed.select(parse_yyyymmdd("ranking_date").alias("ranking_date"), "rank",
                                   F.col("player").alias("player_id"))
    return year_end_rows(issues, t.player_registry)


# Jobs ---------------------------------------------------------------------------------------

def year_end_top(spark: SparkSession, root: str) -> DataFrame:
    """Each year's final official issue: its top 100 with ages at the issue date."""
    return year_end_of(Inputs(spark, root))


def mean_age_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean age of each year-end top 50."""
    return mean_ages(year_end_of(Inputs(spark, root)))
