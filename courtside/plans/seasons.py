"""Event runs, seasons, the finish grid and birth-year bests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import label_from, season_of
from courtside.operators.keys import join_null_safe
from courtside.operators.numbering import global_row_number
from courtside.operators.topk import top_k, total_order
from courtside.plans import players
from courtside.plans.build import scored_table

PLAYER = players.PLAYER
def won_final() -> Column:
    return (F.col("round") == "F") & (F.col("result") == "winner")


def grid_tournament(c: str = "tourney_name") -> Column:
    out = F.col(c)
    for full, short in config.GRID_NAMES.items():
        out = F.when(F.col(c) == full, F.lit(short)).otherwise(out)
    return out


def finish_cells(scored: DataFrame, min_titles: int = config.FINISH_GRID_MIN_TITLES) -> DataFrame:
    """(name, tournament, season) -> deepest finish per edition, joined with '/'."""
    champions = (scored.groupBy("name").agg(F.count_if(won_final()).alias("titles"))
                 .where(F.col("titles") >= min_titles).select("name"))
    rows = scored.join(champions, "name", "left_semi")
    events = (rows.groupBy("name", "tourney_id")
              .agg(F.min("tourney_name").alias("tourney_name"), F.min("date").alias("date"),
                   F.max(won_final().cast("int")).alias("won"), F.max("round_ord").alias("deepest")))
    finish = F.when(F.col("won") == 1, F.lit("W")).otherwise(
        label_from(config.GRID_FINISH_LABELS, "deepest"))
    events = events.select("name", "tourney_id", "date",
                           grid_tournament().alias("tournament"),
                           season_of("tourney_id").alias("season"), finish.alias("finish"))
    cells = (events.groupBy("name", "tournament", "season")
             .agg(F.array_sort(F.collect_list(F.struct("date", "tourney_id", "finish"))).alias("eds"))
             .select("name", "tournament", "season",
                     F.concat_ws("/", F.transform("eds", lambda e: e["finish"])).alias("cell")))
    debut = events.groupBy("name").agg(F.min("season").alias("debut"))
    return cells.join(debut, "name").select("name", "tournament", "season", "cell", "debut")


ROUND_OPP = [("opp_r128", "R128"), ("opp_r64", "R64"), ("opp_r32", "R32"), ("opp_r16", "R16"),
             ("opp_qf", "QF"), ("opp_sf", "SF"), ("opp_f", "F")]


def event_runs(scored: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Best (player, event) totals with the opponent met in each round.

    Only the ``k`` best runs, a broadcast of that many rows, look up their opponents.
    """
    event = [*PLAYER, "tourney_id"]
    runs = scored.groupBy(*event).agg(F.sum(F.col("points") + F.col("bonus")).alias("total"))
    top = F.broadcast(top_k(runs, total_order("total", event), k))
    matches = join_null_safe(scored.select(*event, "tourney_name", "round", "opp_name"), top, event)
    met = [F.min(F.when(F.col("round") == r, F.col("opp_name"))).alias(c) for c, r in ROUND_OPP]
    return matches.groupBy("position", *event, "total").agg(F.min("tourney_name").alias("tourney_name"), *met).select("position", "name", "country", "tourney_id", "tourney_name",
                      season_of("tourney_id").alias("season"), "total",
                      *[c for c, _ in ROUND_OPP])


def season_totals(scored: DataFrame, match_count: bool) -> DataFrame:
    """(player, season) totals with a finish label per slam."""
    rows = scored.withColumn("season", season_of("tourney_id"))
    aggs = [F.sum(F.col("points") + F.col("bonus")).alias("total")]
    for t, c in config.TOURNAMENT_COLUMNS.items():
        at = F.col("tourney_name") == t
        aggs += [F.max(F.when(at, F.col("round_ord"))).alias(f"__{c}_deep"),
                 F.max(F.when(at, won_final().cast("int"))).alias(f"__{c}_won"),
                 F.count_if(at).alias(f"__{c}_n")]
    return rows.groupBy(*PLAYER, "season").agg(*aggs)


def season_labels(df: DataFrame, match_count: bool) -> DataFrame:
    out = df
    for c in config.TOURNAMENT_COLUMNS.values():
        if match_count:
            n = F.col(f"__{c}_n") + F.coalesce(F.col(f"__{c}_won"), F.lit(0))
            label = label_from(config.MATCH_COUNT_LABELS, n, default=F.lit(""))
        else:
            label = F.when(F.col(f"__{c}_won") == 1, F.lit("Champion")).otherwise(
                label_from(config.SEASON_FINISH_LABELS, f"__{c}_deep"))
        out = out.withColumn(c, label)
    return out


def best_season_table(scored: DataFrame, match_count: bool, k: int = config.TOP_K) -> DataFrame:
    totals = season_totals(scored, match_count)
    top = top_k(totals, total_order("total", [*PLAYER, "season"]), k)
    return season_labels(top, match_count).select(
        "position", "name", "country", "season", "total", *config.TOURNAMENT_COLUMNS.values())


def birth_year_best(scored: DataFrame, after: int = config.BIRTH_YEAR_AFTER) -> DataFrame:
    """Best player of each birth year, with the position among all players."""
    pts = players.player_points(scored)
    numbered = global_row_number(pts, total_order("total_points", PLAYER), "overall_position")
    born = numbered.where(F.col("dob").isNotNull()).withColumn("birth_year", F.year("dob")) \
        .where(F.col("birth_year") > after)
    best = born.groupBy("birth_year").agg(
        F.min_by(F.struct("overall_position", "name", "country", "total_points"),
                 F.col("overall_position")).alias("b"))
    return best.select("birth_year", "b.overall_position", "b.name", "b.country", "b.total_points")


# Jobs ---------------------------------------------------------------------------------------

def finish_grid(spark: SparkSession, root: str) -> DataFrame:
    """Deepest round per tournament and season for men with at least three titles."""
    return finish_cells(scored_table(spark, root))


def best_event_runs(spark: SparkSession, root: str) -> DataFrame:
    """The 25 best single-event runs with the opponent in each round."""
    return event_runs(scored_table(spark, root))


def best_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The 25 best seasons with the deepest finish at each slam."""
    return best_season_table(scored_table(spark, root), match_count=False)


def best_seasons_match_count(spark: SparkSession, root: str) -> DataFrame:
    """The 25 best seasons with legacy labels from matches played plus one for a title."""
    return best_season_table(scored_table(spark, root), match_count=True)


def best_by_birth_year(spark: SparkSession, root: str) -> DataFrame:
    """The best man born in each year after 1933 and his overall position."""
    return birth_year_best(scored_table(spark, root))
