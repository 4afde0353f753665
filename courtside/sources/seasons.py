"""Match results that arrive as one CSV file or folder per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.sources import schemas
from courtside.sources.tables import read_csv_by_header


def load_season_files(spark: SparkSession, folder: str) -> DataFrame:
    """All matches in the season files under ``folder``, with the columns and types of the match feed.

    Seasons may order their columns differently or lack some. ``source_file`` tells where a row came from.
    """
    return read_csv_by_header(spark, folder, schemas.columns("match_feed"), glob="*.csv", standard=True)
