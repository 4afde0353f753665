"""Scoring: mirrored match sides, the win-rate curve fit, the points curve and
per-side points with round bonuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import round_bonus

RESULT_COLUMNS = ["tourney_id", "tourney_name", "date", "match_num", "player_id", "opp_id", "name",
                  "opp_name", "rank", "opp_rank", "round", "round_ord", "score", "result"]


def mirror(matches: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Two rows per match - the winner's and the loser's view - from one scan.

    ``carry`` names further match columns copied to both rows.
    """
    shared = ["tourney_id", "tourney_name", "date", "match_num", "round", "round_ord", "score",
              *(carry or [])]

    def side(me: str, opp: str, result: str):
        return F.struct(
            *[F.col(c).alias(c) for c in shared],
            F.col(f"{me}_id").alias("player_id"), F.col(f"{opp}_id").alias("opp_id"),
            F.col(f"{me}_name").alias("name"), F.col(f"{opp}_name").alias("opp_name"),
            F.col(f"{me}_rank").alias("rank"), F.col(f"{opp}_rank").alias("opp_rank"),
            F.lit(result).alias("result"))

    both = matches.select(F.inline(F.array(side("winner", "loser", "winner"),
                                           side("loser", "winner", "loser"))))
    return both.select(*RESULT_COLUMNS, *(carry or []))


def win_rates(results: DataFrame, max_rank: int = config.MAX_CURVE_RANK) -> DataFrame:
    """Wins, losses and win rate per own rank 1..max_rank present in the data."""
    return (results.where(F.col("rank").between(1, max_rank))
            .groupBy("rank")
            .agg(F.count_if(F.col("result") == "winner").alias("wins"),
                 F.count_if(F.col("result") == "loser").alias("losses"))
            .withColumn("win_rate", F.col("wins") / (F.col("wins") + F.col("losses")))
            .select(F.col("rank").cast("int").alias("rank"), "wins", "losses", "win_rate"))


def rate_moments() -> list[Column]:
    """Aggregates over rank and win_rate that the least-squares fit needs."""
    r = F.col("rank").cast("double")
    s = F.sqrt(r)
    y = F.col("win_rate")
    return [F.count(F.lit(1)).alias("n"),
            F.avg(r).alias("mr"), F.avg(s).alias("ms"), F.avg(y).alias("my"),
            F.var_pop(r).alias("srr"), F.var_pop(s).alias("sss"),
            F.covar_pop(r, s).alias("srs"), F.covar_pop(r, y).alias("sry"),
            F.covar_pop(s, y).alias("ssy")]


def solved_rates() -> tuple[Column, Column, Column]:
    """b0, b1 and b2 from the columns of ``rate_moments``; null with fewer than three points or a singular system."""
    det = F.col("srr") * F.col("sss") - F.col("srs") * F.col("srs")
    safe_det = F.when((F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("srr") * F.col("sss")), det)
    b1 = (F.col("sss") * F.col("sry") - F.col("srs") * F.col("ssy")) / safe_det
    b2 = (F.col("srr") * F.col("ssy") - F.col("srs") * F.col("sry")) / safe_det
    return F.col("my") - b1 * F.col("mr") - b2 * F.col("ms"), b1, b2


def fit(rates: DataFrame) -> DataFrame:
    """Least squares of win_rate on rank and sqrt(rank), with an intercept.

    One aggregate pass gives the means and (co)variances; the 2x2 normal
    equations of the centred problem are then solved in columns.  With fewer
    than three points, or a singular system, evaluating the row fails.
    """
    b0, b1, b2 = solved_rates()
    failure = F.raise_error(F.lit("win-rate fit needs at least three distinct ranks"))
    return rates.agg(*rate_moments()).select(
        F.coalesce(b0, failure).alias("b0"), b1.alias("b1"), b2.alias("b2"), F.col("n").cast("long").alias("n_ranks"))


def fitted_rate(coefficients: DataFrame, rank: Column) -> Column:
    """b0 + b1*rank + b2*sqrt(rank), the coefficients read as scalar subqueries of their one row."""
    b0, b1, b2 = (coefficients.select(c).scalar() for c in ("b0", "b1", "b2"))
    return b0 + b1 * rank + b2 * F.sqrt(rank.cast("double"))


def curve(rates: DataFrame, coefficients: DataFrame,
          max_rank: int = config.MAX_CURVE_RANK) -> DataFrame:
    """Win and loss points for every rank 1..max_rank.

    win_points rescales the fitted rate to [1, 100] over the ranks;
    lose_points = -rank/2.  A flat fit fails when evaluated.
    """
    spark = rates.sparkSession
    ranks = spark.range(1, max_rank + 1).select(F.col("id").cast("int").alias("rank"))
    fitted = ranks.withColumn("fitted", fitted_rate(coefficients, F.col("rank")))
    lo = fitted.select(F.min("fitted")).scalar()
    hi = fitted.select(F.max("fitted")).scalar()
    span = hi - lo
    win_points = F.when(span > 0, 1 + 99 * (F.col("fitted") - lo) / span).otherwise(
        F.raise_error(F.lit("flat win-rate fit: points curve undefined")))
    return (fitted.join(F.broadcast(rates), "rank", "left")
            .select("rank", "wins", "losses", "win_rate", "fitted",
                    win_points.alias("win_points"),
                    (-F.col("rank") / 2.0).alias("lose_points")))


def score(results: DataFrame, points: DataFrame,
          max_rank: int = config.MAX_CURVE_RANK) -> DataFrame:
    """Points by opponent strength plus the round bonus for wins.

    Walkovers score 0; an unranked or rank >= max_rank opponent gives +1 or
    -50; otherwise the curve at the opponent's rank.  The curve has exactly
    max_rank rows, so it is broadcast.
    """
    pc = points.select(F.col("rank").alias("__opp_rank"), "win_points", "lose_points")
    joined = results.join(F.broadcast(pc), results["opp_rank"] == pc["__opp_rank"], "left")
    winner = F.col("result") == "winner"
    unranked = F.col("opp_rank").isNull() | (F.col("opp_rank") >= max_rank)
    pts = (F.when(F.col("score") == "W/O", F.lit(0.0))
           .when(winner & unranked, F.lit(config.UNRANKED_WIN_POINTS))
           .when(~winner & unranked, F.lit(config.UNRANKED_LOSS_POINTS))
           .when(winner, F.col("win_points"))
           .otherwise(F.col("lose_points")))
    return (joined.withColumn("points", pts.cast("double"))
            .withColumn("bonus", round_bonus("round", "result"))
            .drop("__opp_rank", "win_points", "lose_points"))


# Jobs ---------------------------------------------------------------------------------------
# These read the build's stored tables, so each is a cheap scan once the build ran.

def player_results(spark: SparkSession, root: str) -> DataFrame:
    """Each canonical men's slam match as a winner row and a loser row."""
    from courtside.plans.build import scored_table
    return scored_table(spark, root).select(*RESULT_COLUMNS)


def win_rate_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and win rate of men's match sides by own rank 1-100."""
    from courtside.plans.build import stored
    return stored(spark, root, "win_rates").select("rank", "wins", "losses", "win_rate")


def fit_win_curve(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of win_rate ~ b0 + b1*rank + b2*sqrt(rank)."""
    from courtside.plans.build import stored
    return stored(spark, root, "win_curve_fit").select("b0", "b1", "b2", "n_ranks")


def points_curve(spark: SparkSession, root: str) -> DataFrame:
    """Win and loss points for every rank 1-100."""
    from courtside.plans.build import stored
    return stored(spark, root, "points_curve").select(
        "rank", "wins", "losses", "win_rate", "fitted", "win_points", "lose_points")


def score_results(spark: SparkSession, root: str) -> DataFrame:
    """Every men's slam match side with points and bonus."""
    from courtside.plans.build import scored_table
    return scored_table(spark, root).select(*RESULT_COLUMNS, "points", "bonus")


def win_curve_series(spark: SparkSession, root: str) -> DataFrame:
    """Observed and fitted win rate by rank, for the curve chart."""
    from courtside.plans.build import stored
    rates = stored(spark, root, "win_rates")
    coefficients = stored(spark, root, "win_curve_fit")
    return rates.select("rank", F.col("win_rate").alias("observed"),
                        fitted_rate(coefficients, F.col("rank")).alias("fitted"))


def points_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Win points and sign-flipped loss points per rank, in long form."""
    pc = points_curve(spark, root).select(
        "rank", F.col("win_points").alias("win"), (-F.col("lose_points")).alias("loss"))
    return pc.unpivot("rank", ["win", "loss"], "kind", "value")
