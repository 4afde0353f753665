"""One refresh of all report tables, published together.

Every report is stored in a folder of its own, named by a fingerprint of the input files. A run then adds one
entry to an append-only log that names the whole set. Readers follow the newest entry, so they see all
reports of one run or all of the run before, also when a run stops halfway. If input files changed while the
reports were built, the run starts again instead of publishing reports of different readings.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import cohorts, countries, geo, players, rivalries, scoring, seasons, timelines
from courtside.plans.build import output_base, state_base
from courtside.plans.inputs import MEN_INPUTS
from courtside.sources.tables import append_log_entry, latest_log_entry, publish

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "win_curve_series": scoring.win_curve_series,
    "points_schedule": scoring.points_schedule,
    "player_leaderboard": players.player_leaderboard,
    "player_round_table": players.player_round_table,
    "players_without_title": players.players_without_title,
    "active_leaderboard": players.active_leaderboard,
    "active_timeline": timelines.active_timeline,
    "active_without_title": players.active_without_title,
    "career_timeline": timelines.career_timeline,
    "finish_grid": seasons.finish_grid,
    "tournament_leaderboard": players.tournament_leaderboard,
    "tournament_timeline": timelines.tournament_timeline,
    "tournament_rivalries": rivalries.tournament_rivalries,
    "tournament_country_leaderboard": countries.tournament_country_leaderboard,
    "tournament_country_timeline": timelines.tournament_country_timeline,
    "best_event_runs": seasons.best_event_runs,
    "best_seasons": seasons.best_seasons,
    "rivalries": rivalries.rivalries,
    "final_rivalries": rivalries.final_rivalries,
    "best_by_birth_year": seasons.best_by_birth_year,
    "mean_age_by_year": cohorts.mean_age_by_year,
    "country_leaderboard": countries.country_leaderboard,
    "country_round_table": countries.country_round_table,
    "country_timeline": timelines.country_timeline,
    "countries_without_title": countries.countries_without_title,
    "birthplaces_by_year": geo.birthplaces_by_year,
}
#: How often a run starts again because its input files changed.
ATTEMPTS = 3


def _log(spark: SparkSession, root: str) -> str:
    return f"{state_base(spark, root, 'reports')}/log"


def published_set(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Where the reports of the newest complete run over ``root`` lie; None before the first."""
    entry = latest_log_entry(spark, _log(spark, root))
    return json.loads(entry[1]) if entry else None


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One report of the newest complete run."""
    found = published_set(spark, root)
    if not found:
        raise LookupError(f"no reports of {root} have been published")
    return spark.read.parquet(found[name])


def refresh(spark: SparkSession, root: str, reports: dict[str, Callable[[SparkSession, str], DataFrame]] = REPORTS) -> dict[str, str]:
    """Build all ``reports`` from one reading of the inputs and publish them together; return their folders."""
    for _ in range(ATTEMPTS):
        base = output_base(spark, root, "reports", [*MEN_INPUTS, "gazetteer"])
        paths = {name: publish(report(spark, root), f"{base}/{name}") for name, report in reports.items()}
        if output_base(spark, root, "reports", [*MEN_INPUTS, "gazetteer"]) == base:
            break
    else:
        raise RuntimeError(f"the tables under {root} keep changing while the reports are built")
    text = json.dumps(paths, sort_keys=True)
    while True:  # another run may take the same place in the log
        entry = latest_log_entry(spark, _log(spark, root))
        if entry and entry[1] == text:
            return paths
        append_log_entry(spark, _log(spark, root), entry[0] + 1 if entry else 1, text)


# Jobs ---------------------------------------------------------------------------------------

def publish_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all report tables and publish them as one set; returns each report's number of rows."""
    paths = refresh(spark, root)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)
