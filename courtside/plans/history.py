"""The all-time leaderboard as it stood after every slam date.

A player's total changes only on dates with matches of the player, but counts on all later ones.
Copying everyone to every date would multiply the players by the dates. So each player first gets the
lowest and highest total of every year; who never reached the lowest total of that year's 25th player
can't have been listed in it. Only the others are followed date by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import config
from courtside.operators.topk import top_k_per_group, total_order
from courtside.plans.build import scored_table
from courtside.plans.players import PLAYER

HISTORY_COLUMNS = ["date", "position", *PLAYER, "total_points", "gained", "previous_position"]


def yearly_totals(gains: DataFrame, last_year: DataFrame) -> DataFrame:
    """Each player's lowest and highest total of every year from the first match on.

    ``opening`` is the total before the year, null in a player's first. Such a player may be missing
    from the year's first lists, so ``low`` is null there too. ``gains`` maps the year's dates with
    matches of the player to the points gained on them; it is null in years without any.
    """
    career = Window.partitionBy(*PLAYER).orderBy("date")
    years = Window.partitionBy(*PLAYER).orderBy("year")
    played = (gains.withColumn("total", F.sum("gained").over(career))
              .groupBy(*PLAYER, F.year("date").alias("year"))
              .agg(F.min("total").alias("least"), F.max("total").alias("most"), F.max_by("total", "date").alias("closing"),
                   F.map_from_entries(F.collect_list(F.struct("date", "gained"))).alias("gains"))
              .withColumn("opening", F.lag("closing").over(years))
              .withColumn("until", F.coalesce(F.lead("year").over(years) - 1, last_year.scalar())))
    own = F.struct(F.col("year"), F.col("opening"),
                   F.when(F.col("opening").isNotNull(), F.least("opening", "least")).alias("low"),
                   F.greatest("opening", "most").alias("high"), F.col("gains"))
    idle = F.when(F.col("until") > F.col("year"), F.sequence(F.col("year") + 1, F.col("until")))
    later = F.transform(F.coalesce(idle, F.array().cast("array<int>")), lambda y: F.struct(
        y.alias("year"), F.col("closing").alias("opening"), F.col("closing").alias("low"), F.col("closing").alias("high"),
        F.lit(None).cast("map<date,double>").alias("gains")))
    return played.select(*PLAYER, F.inline(F.concat(F.array(own), later)))


def boards_by_date(scored: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` players with most points after every date, with the points gained on it and the place before."""
    gains = scored.groupBy(*PLAYER, "date").agg(F.sum(F.col("points") + F.col("bonus")).alias("gained"))
    dates = scored.select("date").distinct()
    spans = yearly_totals(gains, dates.select(F.max(F.year("date"))))
    bar = (top_k_per_group(spans.where("low is not null"), ["year"], [F.desc("low")], k, "place")
           .where(F.col("place") == k).select("year", F.col("low").alias("bar")))
    # Sums of the same points in another order may differ in the last digits.
    near = F.col("bar").isNull() | (F.col("high") >= F.col("bar") - 1e-5)
    in_reach = spans.join(F.broadcast(bar), "year", "left").where(near).select(*PLAYER, "year", "opening", "gains")
    # Both broadcasts are bounded by the calendar: a row per year, and one per date with matches.
    previous = F.lag("date").over(Window.orderBy("date"))
    calendar = dates.select("date", F.year("date").alias("year"), previous.alias("previous_date"))
    so_far = Window.partitionBy(*PLAYER, "year").orderBy("date")
    followed = (in_reach.join(F.broadcast(calendar), "year")
                .withColumn("gained", F.try_element_at("gains", F.col("date"))).drop("gains")
                .withColumn("since", F.sum("gained").over(so_far))
                .where("opening is not null or since is not null")
                .withColumn("total_points", F.coalesce("opening", F.lit(0.0)) + F.coalesce("since", F.lit(0.0))))
    boards = top_k_per_group(followed, ["date"], total_order("total_points", PLAYER), k)
    listed = Window.partitionBy(*PLAYER).orderBy("date")
    stayed = F.lag("date").over(listed) == F.col("previous_date")
    return (boards.withColumn("previous_position", F.when(stayed, F.lag("position").over(listed)))
            .withColumn("gained", F.coalesce("gained", F.lit(0.0))).select(*HISTORY_COLUMNS))


def leaderboard_history(spark: SparkSession, root: str) -> DataFrame:
    """The all-time top 25 men by slam points after every slam date."""
    return boards_by_date(scored_table(spark, root))
