"""The men's build with a curator's inputs: spelling fixes, a hand-kept ranking calendar and Elo exclusions.

The build is the usual one; only the names of the secondary tables and the ranks from lists differ. List ranks
are looked up for the players of each event, so an issue isn't copied once for every event that it serves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import normalize_name, parse_yyyymmdd
from courtside.plans.build import SCORED_COLUMNS, build_tables, output_base
from courtside.plans.inputs import CURATED_INPUTS
from courtside.plans.ranks import MenRanks, legacy_rankings, ranking_history


def with_fixed_names(rows: DataFrame, columns: list[str], aliases: DataFrame) -> DataFrame:
    """Normalise the name ``columns`` and replace names that have an alias entry, the smallest if several.

    A replacement isn't looked up again. Rows are never multiplied or lost.
    """
    fixes = aliases.where("alias IS NOT NULL AND name IS NOT NULL").groupBy("alias").agg(F.min("name").alias("__fixed"))
    for c in columns:
        rows = (rows.withColumn(c, normalize_name(c))
                .join(fixes.withColumnRenamed("alias", c), c, "left")
                .withColumn(c, F.coalesce("__fixed", c)).drop("__fixed"))
    return rows


def served_events(calendar: DataFrame, source: str) -> DataFrame:
    """(event, issue date) pairs of one kind of list in the hand-kept calendar."""
    return (calendar.where(F.col("source") == source)
            .select("tourney_id", parse_yyyymmdd("issue_date").alias("ranking_date"))
            .where("tourney_id IS NOT NULL AND ranking_date IS NOT NULL").distinct())


class CuratedRanks(MenRanks):
    """Names and ranks as the curator's tables state them."""

    lookup_key = "tourney_id"
    spelling = staticmethod(F.col)

    @cached_property
    def secondary_feed(self) -> DataFrame:
        return with_fixed_names(self.t.secondary_feed, ["winner_name", "loser_name"], self.t.name_aliases)

    @cached_property
    def secondary_registry(self) -> DataFrame:
        return with_fixed_names(self.t.secondary_registry, ["player"], self.t.name_aliases)

    def lookup(self, events: DataFrame) -> DataFrame:
        """(event, name) -> best rank in the official and legacy issues, and in the Elo lists, that serve it."""
        sides = [self.merged.select("tourney_id", F.col(f"{side}_name").alias("name"), F.coalesce(f"{side}_seed", f"{side}_rank").alias("known"))
                 for side in ("winner", "loser")]
        asked = (sides[0].unionByName(sides[1]).where("known IS NULL AND name IS NOT NULL")
                 .select("tourney_id", "name").distinct())

        def best(rows: DataFrame, source: str) -> DataFrame:
            lists = asked.join(served_events(self.t.snapshot_calendar, source), "tourney_id")
            return lists.join(rows, ["ranking_date", "name"])

        history = ranking_history(self.official, self.t.name_rankings)
        official = best(history, "official").groupBy("tourney_id", "name").agg(F.min("rank").alias("snap_rank"))
        elo = legacy_rankings(self.t.name_rankings, "elo").select("ranking_date", "name", "rank", "country_name")
        elo = (best(elo, "elo").join(self.t.elo_exclusions, ["name", "country_name", "tourney_id"], "left_anti")
               .groupBy("tourney_id", "name").agg(F.min("rank").alias("elo_rank")))
        return official.join(elo, ["tourney_id", "name"], "full")


def curated_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Run (or reuse) the curated build; returns the stored table paths."""
    base = output_base(spark, root, "men-curated", CURATED_INPUTS)
    return build_tables(spark, base, CuratedRanks(spark, root))


# Jobs ---------------------------------------------------------------------------------------

def build_curated_scored_results(spark: SparkSession, root: str) -> DataFrame:
    """Whole men's batch job with the curator's inputs; returns the stored scored table."""
    return spark.read.parquet(curated_tables(spark, root)["scored"]).select(*SCORED_COLUMNS)
