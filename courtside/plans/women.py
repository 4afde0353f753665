"""The women's tour: event-id repair, ranks from seeds, feed and official
issues, the tour's own win-rate curve, scores and leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import parse_yyyymmdd
from courtside.operators.topk import top_k, total_order
from courtside.plans import bio, countries, ingest, players, ranks, scoring
from courtside.plans.rivalries import rivalry_table
from courtside.plans.build import finished_tables, output_base
from courtside.plans.inputs import WOMEN_INPUTS, Inputs
from courtside.sources.tables import publish


def canonical_event_id(tourney_id: str = "tourney_id", tourney_date: str = "tourney_date") -> Column:
    """Country-code event ids to ``YYYY-<slam code>[-edition]``; others unchanged.

    FRA, GBR, AUS and USA map to 520, 540, 580 and 560 (checked in that
    order, case-sensitively); an AUS event starting in December is the second
    edition, 581.  An edition number after the id's second year is kept.
    """
    tid = F.col(tourney_id)
    month = (F.col(tourney_date) / 100).cast("int") % 100
    edition = F.regexp_extract(tid, r"^\d{4}-.*-\d{4}(-\d+)$", 1)
    out = tid
    for code in reversed(list(config.COUNTRY_EVENT_CODES)):
        num = F.lit(config.COUNTRY_EVENT_CODES[code])
        if code == "AUS":
            num = F.when(month == 12, F.lit(config.AUS_DECEMBER_CODE)).otherwise(num)
        out = F.when(tid.contains(code), F.concat(F.substring(tid, 1, 4), F.lit("-"), num, edition)) \
            .otherwise(out)
    return out


def women_slam_rows(feed: DataFrame) -> DataFrame:
    """Slam rows after the cutoff with the repaired id; the original id is kept."""
    rows = ingest.slam_rows(feed)
    return rows.select(*[c for c in ingest.MATCH_COLUMNS],
                       F.col("tourney_id").alias("orig_id"),
                       canonical_event_id().alias("new_id")) \
        .withColumn("tourney_id", F.col("new_id")).drop("new_id")


class WomenTour:
    def __init__(self, spark: SparkSession, root: str):
        t = Inputs(spark, root)
        self.t = t
        self.matches = women_slam_rows(t.women_feed)
        self.official = ranks.official_rankings(t.women_rankings, t.women_registry)
        self.events = ranks.event_dates(self.matches)
        self.date_ranks = ranks.date_ranks(self.official, None, self.events)

    def canonical(self, events: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
        """One row per (original id, match number), numbered under the repaired ids.

        ``events`` and ``lookup`` may be stored copies of ``self.events`` and
        ``self.date_ranks``.
        """
        events = events if events is not None else self.events
        lookup = lookup if lookup is not None else self.date_ranks
        one = ranks.one_per_match(self.matches, ["orig_id", "match_num"])
        resolved = ranks.resolve_by_event(one, ranks.listed_by_event(self.matches, events, lookup))
        return ranks.canonical(resolved, dedupe=False, played=self.matches)


def women_bio(scored: DataFrame, registry: DataFrame) -> DataFrame:
    reg = registry.select(F.col("player_id").alias("__pid"),
                          ingest.full_name("name_first", "name_last").alias("__pname"),
                          parse_yyyymmdd("dob").alias("dob"), "hand", "height", "ioc")
    cond = (scored["player_id"] == reg["__pid"]) & (scored["name"] == reg["__pname"])
    return scored.join(reg, cond, "left").drop("__pid", "__pname")


WOMEN_SCORED_COLUMNS = [*scoring.RESULT_COLUMNS, "points", "bonus", "dob", "hand", "height", "ioc"]


WOMEN_TABLES = ["events", "date_ranks", "canonical_matches", "win_rates", "points_curve", "scored"]


def women_build(spark: SparkSession, root: str) -> dict[str, str]:
    """Run (or reuse) the women's scored build; returns the stored table paths."""
    base = output_base(spark, root, tour="women", inputs=WOMEN_INPUTS)
    paths = finished_tables(spark, base, WOMEN_TABLES)
    if paths:
        return paths
    paths = {}

    def store(name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        paths[name] = publish(rows, f"{base}/{name}", partition_by)
        return spark.read.parquet(paths[name])

    tour = WomenTour(spark, root)
    events = store("events", tour.events)
    lookup = store("date_ranks", ranks.date_ranks(tour.official, None, events))
    canon = store("canonical_matches", tour.canonical(events, lookup)).select(*ranks.CANONICAL_COLUMNS)
    results = scoring.mirror(canon)
    rates = store("win_rates", scoring.win_rates(results).coalesce(1))
    points = store("points_curve", scoring.curve(rates, scoring.fit(rates)).coalesce(1))
    scored = women_bio(scoring.score(results, points), tour.t.women_registry)
    store("scored", scored.select(*WOMEN_SCORED_COLUMNS), partition_by=["tourney_name"])
    return paths


def women_scored(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(women_build(spark, root)["scored"]).select(*WOMEN_SCORED_COLUMNS)


# Jobs ---------------------------------------------------------------------------------------

def canonicalize_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Women's slam rows with country-code event ids rewritten to the numeric form."""
    feed = Inputs(spark, root).women_feed.where(F.col("tourney_level") == config.SLAM_LEVEL)
    return feed.select("tourney_id", "match_num", canonical_event_id().alias("new_id"))


def prepare_women_tour(spark: SparkSession, root: str) -> DataFrame:
    """The women's canonical slam matches (stored)."""
    path = women_build(spark, root)["canonical_matches"]
    return spark.read.parquet(path).select(*ranks.CANONICAL_COLUMNS)


def build_women_scored_results(spark: SparkSession, root: str) -> DataFrame:
    """Whole women's batch job; returns the stored scored table."""
    return women_scored(spark, root)


def women_player_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 women by slam points under the women's own curve."""
    scored = women_scored(spark, root)
    keys = ["name", "dob", "ioc"]
    pts = players.player_points(scored, keys=keys)
    top = top_k(pts, total_order("total_points", keys), config.TOP_K)
    return top.withColumn("birth_year", F.year("dob")).select(
        "position", "name", "birth_year", "ioc", "total_points", "victory_points", "bonus_points",
        "victories", "defeats", "win_pct")


WOMEN_PLAYER = ["name", "dob", "ioc"]


def women_round_table(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 women by slam titles, then finals, semifinals and each earlier round."""
    return players.round_table(women_scored(spark, root), keys=WOMEN_PLAYER)


def women_rivalries(spark: SparkSession, root: str) -> DataFrame:
    """Women's slam rivalries with at least six meetings, walkovers left out."""
    return rivalry_table(women_scored(spark, root), config.RIVALRY_MIN_MEETINGS)


def women_country_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 countries by women's slam points, with a column for each tournament."""
    named = bio.with_country(women_scored(spark, root), Inputs(spark, root).country_names)
    return countries.country_board(named)
