"""Player leaderboards and per-player summaries over the scored table.

A player is (name, dob, country), nulls included as values.  Ties on total
points (rounded to six decimals) go to the group keys ascending, nulls last,
so every list has one fixed order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import safe_ratio
from courtside.operators.topk import top_k, top_k_per_group, total_order
from courtside.plans.build import scored_table

PLAYER = ["name", "dob", "country"]
ROUND_COUNTS = [("finals", "F"), ("semis", "SF"), ("quarters", "QF"), ("r16", "R16"),
                ("r32", "R32"), ("r64", "R64"), ("r128", "R128")]


def points_measures() -> list[Column]:
    """Sums and counts behind a player's points line."""
    return [F.sum("points").alias("victory_points"),
            F.sum("bonus").cast("long").alias("bonus_points"),
            F.count_if(F.col("points") > 0).alias("victories"),
            F.count_if(F.col("points") < 0).alias("defeats")]


def title_measures(rounds: list[tuple[str, str]] = ROUND_COUNTS) -> list[Column]:
    """Titles (finals won) and appearances per round; a null round counts in none."""
    titles = F.count_if((F.col("round") == "F") & (F.col("result") == "winner")).alias("titles")
    return [titles, *[F.count_if(F.col("round") == r).alias(n) for n, r in rounds]]


def finish_points(df: DataFrame) -> DataFrame:
    """total_points and win_pct from the summed measures."""
    return (df.withColumn("total_points", F.col("victory_points") + F.col("bonus_points"))
            .withColumn("win_pct", safe_ratio("victories", F.col("victories") + F.col("defeats"))))


def player_points(scored: DataFrame, keys: list[str] = PLAYER,
                  extra: list[Column] | None = None) -> DataFrame:
    agg = scored.groupBy(*keys).agg(*points_measures(), *(extra or []))
    return finish_points(agg)


LEADER_COLUMNS = ["position", "name", "birth_year", "country", "total_points", "victory_points",
                  "bonus_points", "victories", "defeats", "win_pct"]


def leaderboard(scored: DataFrame, k: int = config.TOP_K, extra: list[Column] | None = None,
                keep: Column | None = None, extra_out: list[str] | None = None) -> DataFrame:
    """Top ``k`` players by total points; ``keep`` filters players before the cut."""
    pts = player_points(scored, extra=extra)
    if keep is not None:
        pts = pts.where(keep)
    top = top_k(pts, total_order("total_points", PLAYER), k)
    return top.withColumn("birth_year", F.year("dob")).select(*LEADER_COLUMNS, *(extra_out or []))


def active_board(scored: DataFrame, since: _dt.date, without_title: bool = False,
                 k: int = config.TOP_K) -> DataFrame:
    """Career leaderboard of players whose last match is strictly after ``since``."""
    extra = [*title_measures(ROUND_COUNTS[:1]), F.max("date").alias("last_date")]
    keep = F.col("last_date") > F.lit(since)
    if without_title:
        keep = keep & (F.col("titles") == 0)
    return leaderboard(scored, k, extra=extra, keep=keep,
                       extra_out=["titles", "finals", "last_date"])


def round_table(scored: DataFrame, k: int = config.TOP_K, keys: list[str] = PLAYER) -> DataFrame:
    """Top ``k`` players by titles, then finals, semifinals and each earlier round.

    ``keys`` is (name, dob, place): the place column (country, or the code
    where a tour has no names) is carried to the output.
    """
    counts = scored.groupBy(*keys).agg(*title_measures())
    names = ["titles", *[n for n, _ in ROUND_COUNTS]]
    order = [*[F.col(c).desc() for c in names], *[F.col(c).asc_nulls_last() for c in keys]]
    return (top_k(counts, order, k).withColumn("birth_year", F.year("dob"))
            .select("position", "name", "birth_year", keys[2], *names))


PROFILE = ["name", "dob", "country", "height", "hand"]
SUMMARY_COLUMNS = [*PROFILE, "total_points", "victory_points", "bonus_points", "victories",
                   "defeats", "win_pct"]


def profile_summary(scored: DataFrame) -> DataFrame:
    return player_points(scored, keys=PROFILE).select(*SUMMARY_COLUMNS)


def tournament_board(scored: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Per tournament name, its top ``k`` players by points earned there."""
    pts = player_points(scored, keys=["tourney_name", *PLAYER], extra=title_measures(ROUND_COUNTS[:1]))
    top = top_k_per_group(pts, ["tourney_name"], total_order("total_points", PLAYER), k)
    return top.withColumn("birth_year", F.year("dob")).select(
        "tourney_name", *LEADER_COLUMNS, "titles", "finals")


# Jobs ---------------------------------------------------------------------------------------

def player_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 men by total slam points (points from wins and losses plus bonuses)."""
    return leaderboard(scored_table(spark, root))


def player_round_table(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 men by titles, then finals, semifinals and each earlier round."""
    return round_table(scored_table(spark, root))


def players_without_title(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 men by total points among those who never won a slam final."""
    extra = title_measures(ROUND_COUNTS[:1])
    return leaderboard(scored_table(spark, root), extra=extra, keep=F.col("titles") == 0,
                       extra_out=["finals"])


def active_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 men by career points among those who played after 2026-01-01."""
    return active_board(scored_table(spark, root), config.ACTIVE_SINCE)


def active_without_title(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 titleless men by career points among those who played after 2024-01-01."""
    return active_board(scored_table(spark, root), config.ACTIVE_WITHOUT_TITLE_SINCE,
                        without_title=True)


def player_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Points of every man keyed by (name, dob, country, height, hand)."""
    return profile_summary(scored_table(spark, root))


def player_tournament_summary(spark: SparkSession, root: str) -> DataFrame:
    """Points of every man at each of the four tournaments."""
    pts = player_points(scored_table(spark, root), keys=[*PROFILE, "tourney_name"])
    return pts.select(*SUMMARY_COLUMNS, "tourney_name")


def player_profile_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Round counts of every man keyed by (name, dob, country, height, hand)."""
    return scored_table(spark, root).groupBy(*PROFILE).agg(*title_measures())


def player_event_points(spark: SparkSession, root: str) -> DataFrame:
    """Points plus bonus of each name at each slam event."""
    return (scored_table(spark, root).groupBy("name", "tourney_id")
            .agg(F.sum(F.col("points") + F.col("bonus")).alias("total")))


def tournament_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """For each slam, its top 25 men by points earned there, with titles and finals."""
    return tournament_board(scored_table(spark, root))


def entry_ranks(results: DataFrame) -> DataFrame:
    """Each player's rank on entering each event: that of the first match that has one.

    Matches count in the order of their rounds; ids keep namesakes apart, and sides without an id
    are left out.
    """
    order = F.struct(F.col("round_ord").isNull(), "round_ord", "match_num", F.col("result") != "winner")
    first = F.min_by(F.struct("name", "tourney_name", "date"), order)
    ranked = F.min_by("rank", F.when(F.col("rank").isNotNull(), order))
    found = (results.where(F.col("player_id").isNotNull()).groupBy("player_id", "tourney_id")
             .agg(first.alias("first"), ranked.alias("rank")))
    return found.select("player_id", "first.name", "tourney_id", "first.tourney_name", "first.date", "rank")


def player_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Each man's rank on entering each slam of the career."""
    return entry_ranks(scored_table(spark, root))
