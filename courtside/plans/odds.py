"""Chances of reaching the final and winning the title, given the draw and the players' ranks.

The results tell who could have met whom: each match sends its winner to the next round. From the
first round up, every match gets the players who might stand there, with their probabilities. A draw
has a few hundred pairs of possible opponents per player, so an event is one small task.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.plans.build import scored_table, stored
from courtside.plans.players import entry_ranks

FINAL = len(config.ROUNDS)
#: A draw with every place taken has this many matches.
MOST_MATCHES = 2 ** FINAL - 1
CHANCES = "tourney_id string, player_id long, final_chance double, title_chance double, champion boolean"
ODDS_COLUMNS = ["tourney_id", "player_id", "name", "date", "rank", "final_chance", "title_chance", "champion"]


def draw_holds(matches: list[tuple[int, int, int]]) -> bool:
    """Whether (round, winner, loser) in round order form a knockout draw that ends in one final.

    Each player must appear once per round, play on after a win before the final, and never after a defeat.
    """
    due: dict[int, int] = {}
    for round_, winner, loser in matches:
        if winner == loser or any(due.get(player, round_) != round_ for player in (winner, loser)):
            return False
        due[winner], due[loser] = round_ + 1, 0
    return [r for r, _, _ in matches].count(FINAL) == 1 and set(due.values()) <= {0, FINAL + 1}


def chances(matches: Iterable[tuple[int, int, int]], strength: dict[int, float]) -> tuple[dict[int, float], dict[int, float]]:
    """Each player's probability of playing the final and of winning it.

    ``matches`` are the (round, winner, loser) of a whole draw in round order. They only tell the draw:
    a player of strength s beats one of strength t with probability s / (s + t) in every match.
    """
    places = {player: (np.array([player]), np.ones(1)) for player in strength}
    finalists: dict[int, float] = {}
    for _, winner, loser in matches:
        (here, p), (there, q) = places[winner], places.pop(loser)
        s, t = (np.array([strength[i] for i in side.tolist()]) for side in (here, there))
        beats = s[:, None] / (s[:, None] + t)
        players = np.concatenate([here, there])
        finalists = dict(zip(players.tolist(), np.concatenate([p, q]).tolist(), strict=True))
        places[winner] = players, np.concatenate([p * (beats @ q), q * (p @ (1 - beats))])
    players, title = places[winner]
    return finalists, dict(zip(players.tolist(), title.tolist(), strict=True))


def event_chances(sides: pd.DataFrame) -> pd.DataFrame:
    """The chances of everyone in one event's match sides; no rows if they form no draw."""
    columns = ["tourney_id", "player_id", "final_chance", "title_chance", "champion"]
    won = sides[sides["result"] == "winner"].sort_values("round_ord")
    matches = list(zip(won["round_ord"].tolist(), won["player_id"].tolist(), won["opp_id"].tolist(), strict=True))
    if not draw_holds(matches):
        return pd.DataFrame(columns=columns)
    final, title = chances(matches, dict(zip(sides["player_id"].tolist(), sides["strength"].tolist(), strict=True)))
    event, champion = sides["tourney_id"].iloc[0], matches[-1][1]
    return pd.DataFrame([(event, i, final[i], title[i], i == champion) for i in title], columns=columns)


def odds(results: DataFrame, points: DataFrame) -> DataFrame:
    """One row per event and player with the rank on entry and both chances.

    A player's strength is f / (1 - f), where f is the fitted win rate at that rank. Events whose results
    don't form a whole draw are left out, also those with an unknown round or a player without an id.
    """
    entries = entry_ranks(results)
    rate = F.greatest(F.lit(0.01), F.least(F.lit(0.99), "fitted"))
    strength = points.select(F.col("rank").alias("curve_rank"), (rate / (1 - rate)).alias("strength"))
    worst = F.lit(config.MAX_CURVE_RANK)
    curve_rank = F.greatest(F.lit(1), F.least(worst, F.coalesce("rank", worst))).alias("curve_rank")
    rated = (entries.select("tourney_id", "player_id", curve_rank)
             .join(F.broadcast(strength), "curve_rank").drop("curve_rank"))
    unknown = F.col("round_ord").isNull() | F.col("player_id").isNull() | F.col("opp_id").isNull()
    whole = (results.groupBy("tourney_id").agg(F.count_if(unknown).alias("unknown"), F.count(F.lit(1)).alias("sides"))
             .where((F.col("unknown") == 0) & (F.col("sides") <= 2 * MOST_MATCHES)).select("tourney_id"))
    sides = (results.join(whole, "tourney_id", "left_semi").join(rated, ["tourney_id", "player_id"])
             .select("tourney_id", "round_ord", "player_id", "opp_id", "result", "strength"))
    found = sides.groupBy("tourney_id").applyInPandas(event_chances, CHANCES)
    return entries.join(found, ["tourney_id", "player_id"]).select(*ODDS_COLUMNS)


def title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Every man's chance of the final and the title at each slam."""
    return odds(scored_table(spark, root), stored(spark, root, "points_curve"))
