"""Ratings of all men from the results of one calendar year, at every tour level.

A player's chance to beat another follows a logistic curve over the difference of their strengths. The
strengths of a year make its results most likely, less half the sum of their squares, which keeps unbeaten
players finite. They are found by Newton's method: every step solves a linear system over the graph of
matches by conjugate gradients. A year with few pairs of players is solved in one task. For larger years each
pass of the method is a join and an aggregate over the graph, for all of them at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import parse_yyyymmdd
from courtside.operators.numbering import global_row_number
from courtside.plans import ingest
from courtside.plans.inputs import Inputs

MEAN_RATING = 1500.0
POINTS_PER_STRENGTH = 400 / math.log(10)
#: Largest error of a rating. Strengths are off by no more than the length of the gradient, as the
#: penalty alone bends the function by one.
PRECISION = 0.04
#: Share of the gradient that may be left when a Newton step is taken.
STEP_PRECISION = 0.03
MAX_STEPS, MAX_PASSES = 60, 60
#: Pairs of players, counted from both sides, up to which a year is solved in one task (about 100 MB).
PAIRS_IN_TASK = 1_000_000

KEY = ["year", "player_id"]


def tour_matches(primary: DataFrame, secondary: DataFrame, xwalk: DataFrame) -> DataFrame:
    """year, winner_id and loser_id of every match played, at all levels, once.

    The primary feed's row counts if both feeds have a match. Walkovers, impossible dates and matches of
    a player against himself are left out.
    """
    ids = xwalk.select("secondary_id", "player_id")
    winner = ids.select(F.col("secondary_id").alias("winner_id"), F.col("player_id").alias("__w"))
    loser = ids.select(F.col("secondary_id").alias("loser_id"), F.col("player_id").alias("__l"))
    rekeyed = (secondary.withColumns({c: F.col(c).cast("string") for c in ("winner_id", "loser_id")})
               .join(winner, "winner_id", "left").join(loser, "loser_id", "left")
               .withColumns({"winner_id": F.col("__w"), "loser_id": F.col("__l")}))
    columns = ["winner_id", "loser_id", "tourney_date", "score"]
    both = primary.select("tourney_id", "match_num", *columns, F.lit(0).alias("feed")).unionByName(
        rekeyed.select("tourney_id", "match_num", *columns, F.lit(1).alias("feed")))
    return (both.groupBy("tourney_id", "match_num")
            .agg(F.min_by(F.struct(*columns), "feed").alias("m")).select("m.*")
            .withColumn("year", F.year(parse_yyyymmdd("tourney_date")))
            .where("year IS NOT NULL AND winner_id <> loser_id AND coalesce(score, '') <> 'W/O'")
            .select("year", "winner_id", "loser_id"))


def meetings(matches: DataFrame) -> DataFrame:
    """Per year, player and rival: wins against the rival and games played."""
    counts = matches.groupBy("year", "winner_id", "loser_id").agg(F.count(F.lit(1)).alias("n"))
    sides = F.inline(F.array(
        F.struct(F.col("winner_id").alias("player_id"), F.col("loser_id").alias("rival_id"), F.col("n").alias("wins")),
        F.struct(F.col("loser_id").alias("player_id"), F.col("winner_id").alias("rival_id"), F.lit(0).cast("long").alias("wins"))))
    return (counts.select("year", "n", sides).groupBy("year", "player_id", "rival_id")
            .agg(F.sum("wins").alias("wins"), F.sum("n").alias("games")))


def _neighbour_sums(lines: DataFrame, values: DataFrame) -> DataFrame:
    """For each player the rivals' ``p``, weighted by how much the meetings say about the pair."""
    rivals = values.select("year", F.col("player_id").alias("rival_id"), "p")
    return (lines.join(rivals, ["year", "rival_id"]).groupBy(*KEY)
            .agg(F.sum(F.col("weight") * F.col("p")).alias("__near")))


def _newton_step(slopes: DataFrame, lines: DataFrame) -> DataFrame:
    """Solve the linear system of one step for all years: adds ``x``, the change of each strength.

    ``slopes`` has per player the gradient ``r`` and the diagonal ``m`` of the system.
    """
    spark = slopes.sparkSession
    now = slopes.withColumns({"x": F.lit(0.0), "p": F.col("r") / F.col("m")})
    first: dict[int, float] = {}
    for _ in range(MAX_PASSES):
        now = (now.join(_neighbour_sums(lines, now), KEY)
               .withColumn("q", F.col("m") * F.col("p") - F.col("__near")).drop("__near").checkpoint())
        r, q, m = F.col("r"), F.col("q"), F.col("m")
        # one row per calendar year
        sums = now.groupBy("year").agg(F.sum(r * r / m).alias("rr"), F.sum(r * q / m).alias("rq"),
                                       F.sum(q * q / m).alias("qq"), F.sum(F.col("p") * q).alias("pq")).collect()
        steps, busy = [], False
        for s in sums:
            a = s.rr / s.pq if s.pq > 0 else 0.0
            left = max(s.rr - 2 * a * s.rq + a * a * s.qq, 0.0)
            steps.append((s.year, a, left / s.rr if s.rr > 0 else 0.0))
            busy |= left > STEP_PRECISION**2 * first.setdefault(s.year, s.rr)
        now = now.join(F.broadcast(spark.createDataFrame(steps, "year int, __a double, __b double")), "year")
        now = (now.withColumns({"x": F.col("x") + F.col("__a") * F.col("p"), "r": r - F.col("__a") * q})
               .withColumn("p", F.col("r") / m + F.col("__b") * F.col("p")).drop("q", "__a", "__b"))
        if not busy:
            break
    return now


def _strengths_over_the_graph(pairs: DataFrame, precision: float) -> DataFrame:
    """Strengths of all players of the years in ``pairs``, by passes over the whole graph."""
    state = pairs.select(*KEY).distinct().withColumn("strength", F.lit(0.0))
    for _ in range(MAX_STEPS):
        state = state.checkpoint()
        rival = state.select("year", F.col("player_id").alias("rival_id"), F.col("strength").alias("__rival"))
        chance = 1 / (1 + F.exp(F.col("__rival") - F.col("strength")))
        lines = (pairs.join(rival, ["year", "rival_id"]).join(state, KEY)
                 .select(*KEY, "rival_id", (F.col("games") * chance * (1 - chance)).alias("weight"),
                         (F.col("wins") - F.col("games") * chance).alias("pull")).checkpoint())
        slopes = (lines.groupBy(*KEY).agg(F.sum("pull").alias("r"), (1 + F.sum("weight")).alias("m"))
                  .join(state, KEY).withColumn("r", F.col("r") - F.col("strength")).checkpoint())
        worst = slopes.groupBy("year").agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("g")).agg(F.max("g")).first()[0]
        if (worst or 0.0) * POINTS_PER_STRENGTH <= precision:
            return state
        state = _newton_step(slopes, lines).select(*KEY, (F.col("strength") + F.col("x")).alias("strength"))
    raise RuntimeError(f"ratings are still {worst * POINTS_PER_STRENGTH:.3f} points off after {MAX_STEPS} steps")


def _strengths_of_year(pairs: pa.Table, precision: float) -> pa.Table:
    """The same method within one task."""
    players, me = np.unique(pairs["player_id"].to_numpy(), return_inverse=True)
    rival = np.searchsorted(players, pairs["rival_id"].to_numpy())
    wins, games = pairs["wins"].to_numpy(), pairs["games"].to_numpy()

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(me, values, len(players))

    s = np.zeros(len(players))
    for _ in range(MAX_STEPS):
        chance = 1 / (1 + np.exp(s[rival] - s[me]))
        r, weight = total(wins - games * chance) - s, games * chance * (1 - chance)
        if np.sqrt(r @ r) * POINTS_PER_STRENGTH <= precision:
            break
        m = 1 + total(weight)
        x, p, start = np.zeros(len(s)), r / m, r @ (r / m)
        for _ in range(MAX_PASSES):
            q, rr = m * p - total(weight * p[rival]), r @ (r / m)
            a = rr / (p @ q)
            x, r = x + a * p, r - a * q
            left = r @ (r / m)
            if left <= STEP_PRECISION**2 * start:
                break
            p = r / m + left / rr * p
        s = s + x
    else:
        raise RuntimeError(f"no ratings after {MAX_STEPS} steps")
    years = pairs["year"].slice(0, 1).combine_chunks().take(pa.array(np.zeros(len(players), np.int64)))
    return pa.table({"year": years, "player_id": players, "strength": s})


def fit_strengths(pairs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """year, player_id and strength; ``pairs`` is what ``meetings`` gives."""
    sizes = pairs.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    large = [r.year for r in sizes.where(F.col("n") > PAIRS_IN_TASK).collect()]
    small = (pairs.where(~F.col("year").isin(large)).groupBy("year")
             .applyInArrow(lambda year: _strengths_of_year(year, precision), "year int, player_id long, strength double"))
    if not large:
        return small
    return small.unionByName(_strengths_over_the_graph(pairs.where(F.col("year").isin(large)).checkpoint(), precision))


def rate(matches: DataFrame) -> DataFrame:
    """Matches, wins, rating and position of every player in each year."""
    pairs = meetings(matches).checkpoint()
    counts = pairs.groupBy(*KEY).agg(F.sum("games").alias("matches"), F.sum("wins").alias("wins"))
    rated = (counts.join(fit_strengths(pairs), KEY)
             .withColumn("rating", MEAN_RATING + POINTS_PER_STRENGTH * F.col("strength")))
    placed = global_row_number(rated, [F.col("year"), F.col("rating").desc(), F.col("player_id")], "__place")
    before = placed.groupBy("year").agg((F.min("__place") - 1).alias("__before"))  # one row per calendar year
    return (placed.join(F.broadcast(before), "year")
            .select(*KEY, "matches", "wins", "rating", (F.col("__place") - F.col("__before")).alias("position")))


# Jobs ---------------------------------------------------------------------------------------

def rate_players_by_year(spark: SparkSession, root: str) -> DataFrame:
    """All men rated from each year's results at every tour level."""
    t = Inputs(spark, root)
    xwalk = ingest.crosswalk(t.secondary_feed, t.secondary_registry, t.player_registry)
    return rate(tour_matches(t.match_feed, t.secondary_feed, xwalk))
