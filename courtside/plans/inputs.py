"""Named access to the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.tables import read_table, table_path

MEN_INPUTS = ["match_feed", "secondary_feed", "player_registry", "secondary_registry",
              "ranking_feed", "name_rankings", "country_names", "player_notes"]
CURATED_INPUTS = [*MEN_INPUTS, "name_aliases", "snapshot_calendar", "elo_exclusions"]
WOMEN_INPUTS = ["women_feed", "women_registry", "women_rankings"]


class Inputs:
    """Lazily opened input tables under ``root``: ``<name>.parquet``, else CSV."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """The table's Parquet or CSV location (Parquet preferred)."""
        return table_path(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
