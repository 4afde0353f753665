"""Spelling fixes for players whom the secondary feed and the primary registry write differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.functions.columns import normalize_name, parse_yyyymmdd
from courtside.plans.ingest import primary_names
from courtside.plans.inputs import Inputs

#: Most insertions, deletions and replacements between two spellings of a name.
MAX_EDITS = 2


def _folded(text: str | None) -> str | None:
    if text is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") or None


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Lower-case letters and digits without accents; null if none are left. Spark has no call that decomposes characters."""
    return names.map(_folded, na_action="ignore")


def _one_less(texts: Column) -> Column:
    """The texts themselves and every text that one deletion makes of them."""
    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def remains(text: Column, edits: int = MAX_EDITS) -> Column:
    """Everything that up to ``edits`` deletions leave of a text, as hashes.

    Two texts within that distance have a remainder in common.
    """
    texts = F.array(text)
    for _ in range(edits):
        texts = _one_less(texts)
    return F.transform(texts, lambda t: F.xxhash64(t))


def close_names(left: DataFrame, right: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of rows with the same ``born`` and a distance of at most ``edits`` between their ``folded`` names.

    Rows meet on birth date and a shared remainder of the name, so players with a very common birth date are
    spread over many tasks instead of being compared with each other. The result has the columns of both
    sides, which must differ apart from these two, and ``distance``.
    """
    dates = left.select("born").distinct()
    right = right.join(dates, "born", "left_semi").withColumnRenamed("folded", "__other")
    near = (left.withColumn("__left", F.struct(*left.columns)).select("born", "__left", F.explode(remains(F.col("folded"), edits)).alias("__part"))
            .join(right.withColumn("__right", F.struct(*right.columns)).select("born", "__right", F.explode(remains(F.col("__other"), edits)).alias("__part")),
                  ["born", "__part"])
            .select("__left", "__right", F.levenshtein("__left.folded", "__right.__other", edits).alias("distance"))
            .where("distance >= 0").distinct())
    return near.select("__left.*", *[F.col(f"__right.{c}") for c in right.columns if c not in ("born", "__other")], "distance")


def alias_suggestions(secondary_registry: DataFrame, player_registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Secondary players without a primary namesake, each with the primary players of nearly the same name and
    the same birth date."""
    primary = primary_names(player_registry.where("name_first IS NOT NULL AND name_last IS NOT NULL"))
    known = primary.select("name").unionByName(aliases.select(F.col("alias").alias("name"))).where("name IS NOT NULL").distinct()
    asked = (secondary_registry.select(F.col("id").alias("secondary_id"), normalize_name("player").alias("alias"),
                                       parse_yyyymmdd("birthdate").alias("born"))
             .join(known, F.col("alias") == F.col("name"), "left_anti"))
    born = player_registry.select(F.col("player_id").alias("__id"), parse_yyyymmdd("dob").alias("born"))
    listed = primary.join(born, F.col("player_id") == F.col("__id")).drop("__id")

    def folded(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("born IS NOT NULL").withColumn("folded", fold_name(name)).where("folded IS NOT NULL")

    pairs = close_names(folded(asked, "alias"), folded(listed, "name"))
    return pairs.select("secondary_id", "alias", "player_id", "name", F.col("distance").cast("int").alias("distance"))


# Jobs ---------------------------------------------------------------------------------------

def suggest_name_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Likely spelling fixes that the curated list lacks, so that careers aren't split."""
    t = Inputs(spark, root)
    return alias_suggestions(t.secondary_registry, t.player_registry, t.name_aliases)
