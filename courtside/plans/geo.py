"""Birthplaces of the year-end top 100: curated coordinates, nearest gazetteer
place, labels, and coordinates filled from labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import config
from courtside.operators.geo import nearest_place
from courtside.plans.cohorts import year_end_of
from courtside.plans.inputs import Inputs

PLACE_COLUMNS = ["city", "state", "country"]


def known_coordinates(top: DataFrame, notes: DataFrame) -> DataFrame:
    """Curated coordinates and city per name, reduced to one row per name first."""
    both = F.col("birth_lat").isNotNull() & F.col("birth_long").isNotNull()
    per_name = (notes.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.min(F.when(both, F.struct("birth_lat", "birth_long"))).alias("__c"),
                     F.min("birth_city").alias("birth_city"))
                .withColumnRenamed("name", "__n"))
    out = top.join(per_name, top["name"] == per_name["__n"], "left")
    return out.select("rank_date", "rank", "player_id", "name",
                      F.col("__c.birth_lat").alias("birth_lat"),
                      F.col("__c.birth_long").alias("birth_long"), "birth_city")


def nearest_places(points: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return nearest_place(points, "birth_lat", "birth_long", gazetteer, PLACE_COLUMNS)


def place_label() -> F.Column:
    us = (F.col("country") == "United States") & F.col("state").isNotNull()
    return F.when(us, F.concat_ws(", ", "city", "state", "country")).otherwise(
        F.concat(F.col("city"), F.lit(", "), F.col("country")))


def labelled(known: DataFrame, gazetteer: DataFrame) -> DataFrame:
    places = nearest_places(known, gazetteer)
    has = F.col("birth_lat").isNotNull() & F.col("birth_long").isNotNull()
    out = known.join(places.select("birth_lat", "birth_long", "city", "state", "country"),
                     ["birth_lat", "birth_long"], "left")
    label = F.when(has, F.when(F.col("city").isNotNull(), place_label())).otherwise(F.col("birth_city"))
    return out.select("rank_date", "rank", "player_id", "name", "birth_lat", "birth_long",
                      label.alias("label"))


def filled(labels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates for rows that have a label but none, from the first matching place."""
    parts = F.split(F.col("label"), ",")
    need = labels.where(F.col("birth_lat").isNull() | F.col("birth_long").isNull()) \
        .where(F.col("label").isNotNull()).select("label").distinct() \
        .withColumn("__city", F.lower(F.trim(parts.getItem(0)))) \
        .withColumn("__country", F.when(F.size(parts) >= 2,
                                        F.lower(F.trim(F.element_at(parts, -1)))))
    gaz = gazetteer.select("place_id", F.lower(F.trim("city")).alias("__city"),
                           F.lower(F.trim("country")).alias("__gcountry"), "lat", "long")
    cand = need.join(gaz, "__city").where(
        F.col("__country").isNull() | (F.col("__country") == F.col("__gcountry")))
    best = cand.groupBy("label").agg(F.min_by(F.struct("lat", "long"), F.col("place_id")).alias("__p"))
    has = F.col("birth_lat").isNotNull() & F.col("birth_long").isNotNull()
    out = labels.join(best, "label", "left")
    use = ~has & F.col("__p").isNotNull()
    return out.select("rank_date", "rank", "player_id", "name",
                      F.when(use, F.col("__p.lat")).otherwise(F.col("birth_lat")).alias("birth_lat"),
                      F.when(use, F.col("__p.long")).otherwise(F.col("birth_long")).alias("birth_long"),
                      "label", F.coalesce(use, F.lit(False)).alias("filled"))


class Birthplaces:
    def __init__(self, spark: SparkSession, root: str):
        t = Inputs(spark, root)
        self.t = t
        self.known = known_coordinates(year_end_of(t), t.player_notes)

    def labels(self) -> DataFrame:
        return labelled(self.known, self.t.gazetteer)

    def filled(self) -> DataFrame:
        return filled(self.labels(), self.t.gazetteer)


# Jobs ---------------------------------------------------------------------------------------

def attach_known_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Year-end top-100 rows with the curated coordinates and city of the name."""
    return Birthplaces(spark, root).known


def reverse_geocode_birthplaces(spark: SparkSession, root: str) -> DataFrame:
    """Nearest gazetteer place within 100 km of each curated coordinate pair."""
    t = Inputs(spark, root)
    return nearest_places(t.player_notes, t.gazetteer)


def label_birthplaces(spark: SparkSession, root: str) -> DataFrame:
    """A birthplace label per year-end top-100 row, from the nearest place or the curated city."""
    return Birthplaces(spark, root).labels()


def geocode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing birth coordinates filled from the gazetteer by label."""
    return Birthplaces(spark, root).filled()


def birthplaces_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Birth coordinates of the year-end top 100 in the map years."""
    f = Birthplaces(spark, root).filled()
    return (f.withColumn("year", F.year("rank_date"))
            .where(F.col("year").isin(config.MAP_YEARS) & F.col("birth_lat").isNotNull()
                   & F.col("birth_long").isNotNull())
            .select("year", "rank", "name", "birth_lat", "birth_long", "label"))
