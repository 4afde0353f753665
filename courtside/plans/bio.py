"""Biography and country names for scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import parse_yyyymmdd
from courtside.plans import ingest
from courtside.plans.inputs import Inputs


def country_lookup(country_names: DataFrame) -> DataFrame:
    """ioc -> country: the curated override when there is one, else the standard name.

    The code list is a fixed lookup (one or two rows per code), so it is
    broadcast wherever it is joined.
    """
    return (country_names.groupBy("ioc")
            .agg(F.min(F.when(F.col("kind") == "override", F.col("country"))).alias("__o"),
                 F.min(F.when(F.col("kind") == "iso", F.col("country"))).alias("__i"))
            .select("ioc", F.coalesce("__o", "__i").alias("country")))


def with_country(df: DataFrame, country_names: DataFrame, ioc: str = "ioc") -> DataFrame:
    lk = country_lookup(country_names).withColumnRenamed("ioc", "__ioc")
    return (df.join(F.broadcast(lk), df[ioc] == lk["__ioc"], "left").drop("__ioc"))


def note_country(player_notes: DataFrame) -> DataFrame:
    """name -> the smallest non-null curated country code."""
    return (player_notes.where(F.col("ioc").isNotNull()).groupBy("name")
            .agg(F.min("ioc").alias("__note_ioc")))


def attach_bio(scored: DataFrame, registry: DataFrame, player_notes: DataFrame,
               country_names: DataFrame) -> DataFrame:
    """Add dob, hand, height, ioc and country to scored rows.

    The registry row must agree on both id and exact name.  A curated country
    code for the name overrides the registry's.  Rows are never multiplied:
    registry ids are unique and the notes are reduced to one code per name.
    """
    reg = registry.select(F.col("player_id").alias("__pid"), F.col("name").alias("__pname"),
                          parse_yyyymmdd("dob").alias("dob"), "hand", "height",
                          F.col("ioc").alias("__reg_ioc"))
    joined = scored.join(reg, (scored["player_id"] == reg["__pid"]) & (scored["name"] == reg["__pname"]),
                         "left").drop("__pid", "__pname")
    notes = note_country(player_notes).withColumnRenamed("name", "__nname")
    joined = (joined.join(notes, joined["name"] == notes["__nname"], "left")
              .withColumn("ioc", F.coalesce("__note_ioc", "__reg_ioc"))
              .drop("__nname", "__note_ioc", "__reg_ioc"))
    return with_country(joined, country_names)


# Jobs ---------------------------------------------------------------------------------------

def resolve_country(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct registry country code with its country name."""
    t = Inputs(spark, root)
    codes = t.player_registry.select("ioc").distinct()
    return with_country(codes, t.country_names).select("ioc", "country")


def attach_player_bio(spark: SparkSession, root: str) -> DataFrame:
    """Biography columns of every scored men's slam row."""
    from courtside.plans.build import scored_table
    return scored_table(spark, root).select(
        "tourney_id", "match_num", "result", "player_id", "name", "dob", "hand", "height", "ioc",
        "country")


def merged_registry_of(t: Inputs, xwalk: DataFrame | None = None) -> DataFrame:
    """The merged men's registry; pass ``xwalk`` to reuse a crosswalk already built."""
    if xwalk is None:
        xwalk = ingest.crosswalk(t.secondary_feed, t.secondary_registry, t.player_registry)
    return ingest.merged_registry(t.player_registry, t.secondary_registry, xwalk)
