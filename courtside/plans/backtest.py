"""Does one win-rate curve suit all seasons? Each season is predicted from earlier ones alone.

All that the fits and their errors need are wins and losses by season and rank. The results are
counted once, and everything after that works on at most a hundred rows per season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import season_of
from courtside.plans.build import scored_table
from courtside.plans.scoring import rate_moments, solved_rates

BACKTEST_COLUMNS = ["season", "train_rows", "test_rows", "b0", "b1", "b2", "curve_error", "flat_error", "bias"]


def counts_with_past(results: DataFrame, max_rank: int = config.MAX_CURVE_RANK) -> DataFrame:
    """Wins and losses for every season and rank 1..max_rank, and those of all earlier seasons."""
    counts = (results.where(F.col("rank").between(1, max_rank)).withColumn("season", season_of("tourney_id"))
              .where("season is not null").groupBy("season", F.col("rank").cast("int").alias("rank"))
              .agg(F.count_if(F.col("result") == "winner").alias("wins"), F.count_if(F.col("result") == "loser").alias("losses")))
    grid = counts.select("season").distinct().withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(max_rank))))
    earlier = Window.partitionBy("rank").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return grid.join(counts, ["season", "rank"], "left").fillna(0, ["wins", "losses"]).select(
        "*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"past_{c}") for c in ("wins", "losses")])


def backtest(results: DataFrame) -> DataFrame:
    """One row per season whose past holds three ranks or more: the curve fitted to it, and how it did.

    ``curve_error`` is the mean squared error of the curve's predictions, ``flat_error`` that of the past
    share of wins, and ``bias`` the mean of prediction less outcome.
    """
    counts = counts_with_past(results)
    past = F.col("past_wins") + F.col("past_losses")
    b0, b1, b2 = solved_rates()
    fits = (counts.where(past > 0).withColumn("win_rate", F.col("past_wins") / past).groupBy("season")
            .agg(*rate_moments(), F.sum(past).alias("train_rows"), F.sum("past_wins").alias("train_wins"))
            .select("season", "train_rows", (F.col("train_wins") / F.col("train_rows")).alias("flat"),
                    b0.alias("b0"), b1.alias("b1"), b2.alias("b2")).where("b0 is not null"))
    predicted = F.col("b0") + F.col("b1") * F.col("rank") + F.col("b2") * F.sqrt(F.col("rank").cast("double"))
    wins, losses = F.col("wins"), F.col("losses")

    def error(p: Column) -> Column:
        return F.sum(wins * (1 - p) * (1 - p) + losses * p * p) / F.sum(wins + losses)

    keys = ["season", "train_rows", "b0", "b1", "b2"]
    return (counts.join(fits, "season").groupBy(*keys)
            .agg(F.sum(wins + losses).alias("test_rows"), error(predicted).alias("curve_error"),
                 error(F.col("flat")).alias("flat_error"),
                 (F.sum((wins + losses) * predicted - wins) / F.sum(wins + losses)).alias("bias"))
            .select(*BACKTEST_COLUMNS))


def backtest_win_curve(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the win-rate curve on each season after a fit to earlier seasons only."""
    return backtest(scored_table(spark, root))
