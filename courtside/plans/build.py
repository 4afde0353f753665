"""The scored build: raw men's feeds to the stored table every report reads.

Steps: slam filter of both feeds, id crosswalk and merge, event dates and
rank lookups by event date (stored), rank resolution, canonical matches
(stored), mirrored sides, win-rate fit, points curve,
scores and biography (stored, partitioned by tournament name so that a
per-tournament report reads only its folder), and row counts per stage.

Outputs live under ``<work root>/courtside/men/<fingerprint>/`` where the
fingerprint covers the input files and the library version.  Each table counts
once it is finished, so a rerun over the same inputs reuses complete tables,
and a run stopped at any point leaves either nothing or a whole table.  New input files change the fingerprint, and the
whole build reruns, as it must: the fitted curve, and so every score,
depends on all matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import bio, ingest
from courtside.plans.inputs import MEN_INPUTS, Inputs
from courtside.plans.ranks import CANONICAL_COLUMNS, MenRanks
from courtside.plans.scoring import curve, fit, mirror, score, win_rates
from courtside.session import work_root
from courtside.sources.tables import (
    input_fingerprint, publish, published, stored_path,
)

SCORED_COLUMNS = ["tourney_id", "tourney_name", "date", "match_num", "player_id", "opp_id", "name",
                  "opp_name", "rank", "opp_rank", "round", "round_ord", "score", "result", "points",
                  "bonus", "dob", "ioc", "country", "height", "hand"]

#: Raise it when a job can no longer continue from the state that an earlier release stored.
STATE_LAYOUT = 2


def output_base(spark: SparkSession, root: str, tour: str = "men",
                inputs: list[str] = MEN_INPUTS) -> str:
    """Folder of the stored outputs built from the tables under ``root``.

    Named by a fingerprint of the input files, recomputed on every call, so
    new files lead to a new folder and a full rebuild.
    """
    t = Inputs(spark, root)
    fp = input_fingerprint(spark, [t.path(n) for n in inputs], salt=tour)
    return stored_path(f"{work_root(spark)}/courtside", tour, fp)


def state_base(spark: SparkSession, root: str, name: str) -> str:
    """Folder of long-lived state for the input folder ``root`` (stream checkpoints, upsert stores).

    Named by the folder and the layout of the state, not by the files in it
    or the library's code, so a job resumes after new files or a new release.
    """
    key = hashlib.sha256(f"{STATE_LAYOUT}|{name}|{root.rstrip('/')}".encode()).hexdigest()[:20]
    return stored_path(f"{work_root(spark)}/courtside", name, key)


def stage_counts(t: Inputs, xwalk: DataFrame, canonical: DataFrame, scored: DataFrame) -> DataFrame:
    primary = ingest.slam_matches(t.match_feed)
    secondary = ingest.secondary_slam_matches(t.secondary_feed)

    def n(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), "value")

    xw = xwalk.agg(F.count_if("matched").alias("crosswalk_matched"),
                   F.count_if(~F.col("matched")).alias("crosswalk_minted"),
                   F.count_if("lost").alias("lost_namesakes"))
    xw_long = xw.unpivot([], ["crosswalk_matched", "crosswalk_minted", "lost_namesakes"],
                         "metric", "value")
    parts = [n(primary, "primary_matches"), n(secondary, "secondary_matches"),
             n(ingest.merged_matches(primary, secondary, xwalk), "merged_matches"),
             n(canonical, "canonical_matches"), n(mirror(canonical), "player_results"),
             n(scored, "scored_rows"), xw_long]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("long").alias("value"))


MEN_TABLES = ["events", "date_ranks", "canonical_matches", "win_rates", "win_curve_fit",
              "points_curve", "scored", "stage_row_counts"]


def finished_tables(spark: SparkSession, base: str, names: list[str]) -> dict[str, str] | None:
    """Where the stored tables ``names`` of a build lie; None unless all are finished."""
    found = {name: published(spark, f"{base}/{name}") for name in names}
    return found if all(found.values()) else None


def build(spark: SparkSession, root: str, last: str = MEN_TABLES[-1]) -> dict[str, str]:
    """Run (or reuse) the men's scored build up to the table ``last``; returns the stored table paths."""
    return build_tables(spark, output_base(spark, root), MenRanks(spark, root), last)


def build_tables(spark: SparkSession, base: str, ranks: MenRanks, last: str = MEN_TABLES[-1]) -> dict[str, str]:
    """Store the build's tables under ``base`` unless they are there; ``ranks`` gives names and ranks.

    Tables are stored in the order of ``MEN_TABLES``, and none after ``last``: whoever needs only the points
    curve doesn't wait for the scored sides. A later call goes on from the tables that are there.
    """
    names = MEN_TABLES[:MEN_TABLES.index(last) + 1]
    paths = finished_tables(spark, base, names)
    if paths:
        return paths

    def table(name: str) -> DataFrame:
        return spark.read.parquet(paths[name])

    # The event dates and the (date, name) rank lookups are small and read
    # several times (each side of a match, the as-of inputs), so they are
    # stored once instead of being recomputed from the feeds each time.
    steps: dict[str, Callable[[], DataFrame]] = {
        "events": lambda: ranks.events,
        "date_ranks": lambda: ranks.lookup(table("events")),
        "canonical_matches": lambda: ranks.canonical(events=table("events"), lookup=table("date_ranks")),
        "win_rates": lambda: win_rates(mirror(table("canonical_matches"))).coalesce(1),
        "win_curve_fit": lambda: fit(table("win_rates")).coalesce(1),
        "points_curve": lambda: curve(table("win_rates"), table("win_curve_fit")).coalesce(1),
        # Sides are scored after they met their players, so points aren't shuffled.
        "scored": lambda: score(bio.attach_bio(
            mirror(table("canonical_matches")), ranks.registry, ranks.t.player_notes, ranks.t.country_names),
            table("points_curve")).select(*SCORED_COLUMNS),
        "stage_row_counts": lambda: stage_counts(
            ranks.t, ranks.xwalk, table("canonical_matches"), table("scored")).coalesce(1),
    }
    paths = {}
    for name in names:
        path = f"{base}/{name}"
        paths[name] = published(spark, path) or publish(
            steps[name](), path, ["tourney_name"] if name == "scored" else None)
    return paths


def scored_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored scored match sides built from ``root`` (built on first use)."""
    return stored(spark, root, "scored").select(*SCORED_COLUMNS)


def canonical_table(spark: SparkSession, root: str) -> DataFrame:
    return stored(spark, root, "canonical_matches").select(*CANONICAL_COLUMNS)


def stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the build's stored tables (``MEN_TABLES``); the build runs only as far as it."""
    return spark.read.parquet(build(spark, root, name)[name])


# Jobs ---------------------------------------------------------------------------------------

def build_scored_results(spark: SparkSession, root: str) -> DataFrame:
    """Whole men's batch job, row counts included; returns the stored scored table."""
    return spark.read.parquet(build(spark, root)["scored"]).select(*SCORED_COLUMNS)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per stage of the scored build, and crosswalk outcomes."""
    return stored(spark, root, "stage_row_counts")
