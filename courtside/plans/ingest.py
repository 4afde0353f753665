"""Feed ingest and player identity: slam filtering, name cleanup, id crosswalk,
registry and feed merge."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import full_name, normalize_name, parse_yyyymmdd
from courtside.operators.numbering import global_row_number
from courtside.plans.inputs import Inputs

#: How a raw name of the secondary tables is read.
Spelling = Callable[[str], Column]

MATCH_COLUMNS = ["tourney_id", "tourney_name", "date", "match_num", "winner_id", "loser_id",
                 "winner_name", "loser_name", "winner_seed", "loser_seed", "winner_rank",
                 "loser_rank", "round", "score"]


def slam_rows(feed: DataFrame) -> DataFrame:
    """Slam rows (level 'G') whose start date parses and is after the cutoff, with ``date``."""
    return (feed.where(F.col("tourney_level") == config.SLAM_LEVEL)
            .withColumn("date", parse_yyyymmdd("tourney_date"))
            .where(F.col("date") > F.lit(config.CUTOFF_DATE)))


def slam_matches(feed: DataFrame) -> DataFrame:
    """Primary-layout feed to slam matches; every kept row stays, repeats included."""
    return slam_rows(feed).select(*MATCH_COLUMNS)


def secondary_slam_matches(feed: DataFrame, spelling: Spelling = normalize_name) -> DataFrame:
    """Secondary-layout feed to slam matches: names normalised, text seeds as integers."""
    rows = slam_rows(feed)
    return rows.select(
        "tourney_id", "tourney_name", "date", "match_num",
        F.col("winner_id").cast("string").alias("winner_id"),
        F.col("loser_id").cast("string").alias("loser_id"),
        spelling("winner_name").alias("winner_name"),
        spelling("loser_name").alias("loser_name"),
        F.col("winner_seed").try_cast("int").alias("winner_seed"),
        F.col("loser_seed").try_cast("int").alias("loser_seed"),
        "winner_rank", "loser_rank", "round", "score")


def secondary_names(registry: DataFrame) -> DataFrame:
    return registry.select("id", normalize_name("player").alias("name"))


def primary_names(registry: DataFrame) -> DataFrame:
    """(player_id, name) with name = first + ' ' + last."""
    return registry.select("player_id", full_name("name_first", "name_last").alias("name"))


def crosswalk(secondary_feed: DataFrame, secondary_registry: DataFrame,
              player_registry: DataFrame, spelling: Spelling = normalize_name) -> DataFrame:
    """Secondary id -> primary id.

    Candidates are the distinct non-null secondary ids of the feed (either
    side) and the registry, named by the feed's normalised name when it has
    one, else the registry's.  Of several ids sharing a name only the smallest
    may match; it matches when its name equals a primary full name exactly,
    and takes the smallest primary id of that name.  Every other id gets
    ``max(primary id) + p``, p being its 1-based position among all secondary
    ids in ascending order (so minted ids leave gaps where matched ids sit).
    The output also carries ``lost`` = the id would have matched but a smaller
    id holds the same name.
    """
    feed = secondary_side_ids(secondary_feed)
    from_feed = feed.select(F.col("winner_id").alias("secondary_id"),
                            spelling("winner_name").alias("name")) \
        .unionByName(feed.select(F.col("loser_id").alias("secondary_id"),
                                 spelling("loser_name").alias("name"))) \
        .where(F.col("secondary_id").isNotNull()) \
        .groupBy("secondary_id").agg(F.min("name").alias("feed_name"))
    from_reg = secondary_registry.select(F.col("id").alias("secondary_id"),
                                         spelling("player").alias("reg_name")) \
        .where(F.col("secondary_id").isNotNull())
    ids = from_feed.join(from_reg, "secondary_id", "full") \
        .select("secondary_id", F.coalesce("feed_name", "reg_name").alias("name"))

    primary = primary_names(player_registry).where(F.col("name").isNotNull()) \
        .groupBy("name").agg(F.min("player_id").alias("primary_id"))
    max_id = player_registry.select(F.max("player_id")).scalar()

    first_of_name = ids.where(F.col("name").isNotNull()).groupBy("name") \
        .agg(F.min("secondary_id").alias("first_id"))
    numbered = global_row_number(ids, [F.col("secondary_id").asc()], "p")
    out = (numbered.join(first_of_name, "name", "left")
           .join(primary, "name", "left"))
    is_first = F.col("secondary_id") == F.col("first_id")
    matched = F.coalesce(is_first & F.col("primary_id").isNotNull(), F.lit(False))
    return out.select(
        "secondary_id", "name",
        F.when(matched, F.col("primary_id")).otherwise(max_id + F.col("p")).alias("player_id"),
        matched.alias("matched"),
        F.coalesce(~is_first & F.col("primary_id").isNotNull(), F.lit(False)).alias("lost"))


def secondary_side_ids(feed: DataFrame) -> DataFrame:
    """Both sides of every secondary feed row (any level): every id the feed uses is crosswalked."""
    return feed.select(F.col("winner_id").cast("string").alias("winner_id"),
                       F.col("loser_id").cast("string").alias("loser_id"),
                       "winner_name", "loser_name")


def merged_registry(player_registry: DataFrame, secondary_registry: DataFrame,
                    xwalk: DataFrame, spelling: Spelling = normalize_name) -> DataFrame:
    """Primary registry plus the secondary players whose normalised name is new."""
    primary = player_registry.select(
        "player_id", full_name("name_first", "name_last").alias("name"), "dob", "hand", "ioc",
        "height", F.lit("primary").alias("source"))
    known = primary.select("name").where(F.col("name").isNotNull()).distinct()
    sec = secondary_registry.select(F.col("id").alias("secondary_id"),
                                    spelling("player").alias("name"),
                                    F.col("birthdate").alias("dob"), "hand", "ioc", "height")
    new = (sec.join(known, "name", "left_anti")
           .join(xwalk.select("secondary_id", "player_id"), "secondary_id", "left")
           .select("player_id", "name", "dob", "hand", "ioc", "height",
                   F.lit("secondary").alias("source")))
    return primary.unionByName(new)


def merged_matches(primary: DataFrame, secondary: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Primary slam matches plus secondary ones re-keyed to primary ids (no dedup)."""
    ids = xwalk.select("secondary_id", "player_id")
    w = ids.select(F.col("secondary_id").alias("winner_id"), F.col("player_id").alias("__w"))
    lo = ids.select(F.col("secondary_id").alias("loser_id"), F.col("player_id").alias("__l"))
    rekeyed = (secondary.join(w, "winner_id", "left").join(lo, "loser_id", "left")
               .withColumn("winner_id", F.col("__w")).withColumn("loser_id", F.col("__l"))
               .select(*MATCH_COLUMNS))
    return primary.select(*MATCH_COLUMNS).unionByName(rekeyed)


# Jobs ---------------------------------------------------------------------------------------

def load_slam_matches(spark: SparkSession, root: str) -> DataFrame:
    """Slam matches of the primary men's feed dated after the cutoff."""
    return slam_matches(Inputs(spark, root).match_feed)


def clean_secondary_feed(spark: SparkSession, root: str) -> DataFrame:
    """Slam matches of the secondary men's feed with normalised names and numeric seeds."""
    return secondary_slam_matches(Inputs(spark, root).secondary_feed)


def normalize_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Secondary registry ids with names in the primary spelling style."""
    return secondary_names(Inputs(spark, root).secondary_registry)


def build_player_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every secondary player id mapped to a primary id, matched or newly minted."""
    t = Inputs(spark, root)
    return crosswalk(t.secondary_feed, t.secondary_registry, t.player_registry) \
        .select("secondary_id", "name", "player_id", "matched")


def merge_player_registries(spark: SparkSession, root: str) -> DataFrame:
    """The men's registry with new secondary players appended under crosswalk ids."""
    t = Inputs(spark, root)
    xw = crosswalk(t.secondary_feed, t.secondary_registry, t.player_registry)
    return merged_registry(t.player_registry, t.secondary_registry, xw)


def merge_match_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Primary and re-keyed secondary slam matches in one table."""
    t = Inputs(spark, root)
    xw = crosswalk(t.secondary_feed, t.secondary_registry, t.player_registry)
    return merged_matches(slam_matches(t.match_feed), secondary_slam_matches(t.secondary_feed), xw)
