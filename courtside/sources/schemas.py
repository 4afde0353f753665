"""Declared schemas of the input tables.

Parquet inputs carry their own schema and bind columns by name.  CSV inputs
are read as text under their own header and cast to these types by column
name (see ``read_csv_by_header``), so files whose columns come in another
order, or lack some columns, still load correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns shared by the primary-layout match feeds (men's primary feed and the women's feed).
_MATCH_FEED = (
    "tourney_id string, tourney_name string, surface string, draw_size int, tourney_level string, "
    "tourney_date int, match_num int, winner_id bigint, winner_seed int, winner_entry string, "
    "winner_name string, winner_hand string, winner_ht int, winner_ioc string, winner_age double, "
    "loser_id bigint, loser_seed int, loser_entry string, loser_name string, loser_hand string, "
    "loser_ht int, loser_ioc string, loser_age double, winner_rank int, winner_rank_points int, "
    "loser_rank int, loser_rank_points int, score string, best_of int, round string, minutes int, "
    "source_file string, ingested_at timestamp_ntz")

_REGISTRY = ("player_id bigint, name_first string, name_last string, hand string, dob int, "
             "ioc string, height int, wikidata_id string")

_RANKINGS = "ranking_date int, rank int, player bigint, points int"

DDL = {
    "match_feed": _MATCH_FEED,
    "women_feed": _MATCH_FEED,
    "secondary_feed": (
        "tourney_id string, tourney_name string, surface string, draw_size int, tourney_level string, "
        "tourney_date int, match_num int, winner_id string, winner_seed string, winner_name string, "
        "loser_id string, loser_seed string, loser_name string, winner_rank int, "
        "winner_rank_points int, loser_rank int, loser_rank_points int, score string, best_of int, "
        "round string, minutes int, source_file string, ingested_at timestamp_ntz"),
    "player_registry": _REGISTRY,
    "women_registry": _REGISTRY,
    "secondary_registry": "id string, player string, birthdate int, hand string, ioc string, height int",
    "ranking_feed": _RANKINGS,
    "women_rankings": _RANKINGS,
    "name_rankings": "source string, rank int, name string, bestRankDate string, country_name string",
    "player_notes": "name string, ioc string, birth_lat double, birth_long double, birth_city string",
    "name_aliases": "alias string, name string",
    "snapshot_calendar": "source string, issue_date int, tourney_id string",
    "elo_exclusions": "name string, country_name string, tourney_id string",
    "country_names": "ioc string, country string, kind string",
    "gazetteer": "place_id bigint, city string, state string, country string, lat double, long double",
}


def schema(name: str) -> T.StructType:
    """The declared schema of input table ``name``."""
    return T.StructType.fromDDL(DDL[name])


def columns(name: str) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema(name).fields}
