"""Plan shape: pushed-down filters, pruned columns, no Python UDFs, no Cartesian products."""

import datetime
import shutil

from pyspark.sql import functions as F

from conftest import data_dir
from courtside.plans import build, history, ingest, ranks, rivalries, scoring, streaks
from courtside.sources.tables import published


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slam_filter_reaches_the_scan(spark):
    p = plan(ingest.load_slam_matches(spark, str(data_dir() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(tourney_level), EqualTo(tourney_level,G)" in p
    assert "winner_ht" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_tournament_reports_prune_partitions(spark):
    root = str(data_dir() / "sf0.001")
    from courtside.plans.build import scored_table
    from pyspark.sql import functions as F
    p = plan(scored_table(spark, root).where(F.col("tourney_name") == "Wimbledon"))
    assert "PartitionFilters: [isnotnull(tourney_name" in p


def test_scalars_attach_without_cross_joins(spark):
    root = str(data_dir() / "sf0.001")
    from courtside.plans import scoring
    from courtside.plans.build import stored
    rates = stored(spark, root, "win_rates")
    for df in (ingest.build_player_crosswalk(spark, root),
               scoring.curve(rates, scoring.fit(rates)),
               scoring.win_curve_series(spark, root)):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_rank_lookups_are_keyed_by_event_date(spark):
    from courtside.plans.ranks import MenRanks
    p = plan(MenRanks(spark, str(data_dir() / "sf0.001")).canonical())
    assert "__event_date" in p and "rangepartitioning" in p


def test_lists_are_copied_to_their_events_last(spark):
    day = datetime.date(2020, 1, 20)
    official = spark.createDataFrame([(day, "p", 3), (day, "p", 2), (day, "q", 5), (day, None, 1)],
                                     "ranking_date date, name string, rank int")
    calendar = spark.createDataFrame([("a", day), ("b", day), ("c", None)], "tourney_id string, snapshot_date date")
    lists = spark.createDataFrame([("elo", 4, "p", "1/20/2020", "B"), ("elo", 7, "p", "1/20/2020", "A")],
                                  "source string, rank int, name string, bestRankDate string, country_name string")
    events = spark.createDataFrame([("a", day), ("b", day)], "tourney_id string, date date")
    snapshots, elo = ranks.snapshot_ranks(official, calendar), ranks.elo_ranks(lists, events)
    assert sorted(map(tuple, snapshots.collect())) == [("a", "p", 2), ("a", "q", 5), ("b", "p", 2), ("b", "q", 5)]
    assert sorted(map(tuple, elo.collect())) == [("a", "p", 4, "A"), ("b", "p", 4, "A")]
    for rows in (snapshots, elo):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join Inner") < plan.index("Aggregate")


def test_streaks_bring_the_matches_of_a_player_together_once(spark):
    days = [datetime.date(2020, 1, d) for d in (1, 2, 3, 4)]
    rows = [("p", None, None, "Open", day, 1, "winner" if points > 0 else "loser", "a", n, points)
            for n, (day, points) in enumerate(zip(days, (5.0, -1.0, 5.0, 5.0), strict=True))]
    scored = spark.createDataFrame(rows, "name string, dob date, country string, tourney_name string, date date, round_ord int, "
                                         "result string, tourney_id string, match_num int, points double")
    found = streaks.longest_streaks(scored)
    assert sorted((r["scope"], r["victories"], r["running"]) for r in found.collect()) == [
        ("All", 1, False), ("All", 2, True), ("Open", 1, False), ("Open", 2, True)]
    windows = found._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    assert windows == 2  # the count of defeats, and the places


def test_matches_are_numbered_in_order_with_one_shuffle_of_whole_rows(spark):
    """Made-up matches; one event lacks an id, and one match is repeated."""
    first, second = datetime.date(2020, 1, 20), datetime.date(2020, 5, 25)
    rows = [("b", second, 1, "R16", "p", "q", 4, None), ("b", second, 2, "F", "q", "r", None, None),
            ("a", second, 7, "R16", "r", "s", None, 9), ("a", second, 7, "R16", "r", "s", None, 9),
            (None, second, 1, "R16", "p", "r", None, 2), ("c", first, 3, "F", "q", "p", None, None), ("c", first, 1, None, "s", "p", 1, 1)]
    matches = spark.createDataFrame(rows, "tourney_id string, date date, match_num int, round string, winner_name string, "
                                          "loser_name string, winner_rank int, loser_rank int")
    for column, kind in (("tourney_name", "string"), ("score", "string"), ("winner_id", "long"), ("loser_id", "long"),
                         ("winner_seed", "int"), ("loser_seed", "int")):
        matches = matches.withColumn(column, F.lit(None).cast(kind))
    lookup = spark.createDataFrame([(second, "q", 11, 12), (first, "q", None, 5), (second, "r", 13, None)],
                                   "date date, name string, snap_rank int, elo_rank int")
    listed = ranks.listed_by_event(matches, ranks.event_dates(matches), lookup)
    found = ranks.canonical(ranks.resolve_by_event(ranks.one_per_match(matches), listed), dedupe=False, played=matches)
    got = [(r["tourney_id"], r["match_num"], r["winner_rank"], r["loser_rank"]) for r in found.orderBy("match_seq").collect()]
    assert got == [("c", 1, 1, 1), ("c", 3, 5, None), (None, 1, None, 2), ("a", 7, 13, 9), ("b", 1, 4, 11), ("b", 2, 11, 13)]
    wide = [line for line in plan(found).splitlines() if "Exchange" in line]
    assert sum("REPARTITION_BY_COL" in line and "__event" in line for line in wide) == 1
    assert not any("rangepartitioning" in line and "match_num" in line for line in wide)


def test_the_points_curve_does_not_wait_for_the_scored_sides(spark, scratch):
    root = f"{scratch}/tables"
    shutil.copytree(data_dir() / "sf0.001", root, copy_function=shutil.copyfile)
    assert scoring.points_curve(spark, root).count() == 100
    base = build.output_base(spark, root)
    assert published(spark, f"{base}/points_curve") and not published(spark, f"{base}/scored")
    assert build.scored_table(spark, root).count() == 2 * build.canonical_table(spark, root).count()


def test_women_matches_are_brought_together_by_event_only(spark):
    from courtside.plans.women import WomenTour
    p = plan(WomenTour(spark, str(data_dir() / "sf0.001")).canonical())
    assert not any("Exchange" in line and "orig_id" in line for line in p.splitlines())


def test_players_without_a_rank_are_shuffled_to_the_lists_only(spark):
    matches = spark.createDataFrame([("2000-540", datetime.date(2000, 6, 26), "Ann", "Bea")],
                                    "tourney_id string, date date, winner_name string, loser_name string").selectExpr(
        "*", "int(null) winner_seed", "int(null) loser_seed", "int(null) winner_rank", "int(null) loser_rank")
    lookup = spark.createDataFrame([(datetime.date(2000, 6, 26), "Bea", 7, None)],
                                   "date date, name string, snap_rank int, elo_rank int")
    events = spark.createDataFrame([("2000-540", datetime.date(2000, 6, 26))], "tourney_id string, date date")
    listed = ranks.listed_by_event(matches, events, lookup)
    assert "RepartitionByExpression" not in listed._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["__event"], r["__listed"]) for r in listed.collect()] == [("2000-540", {"Bea": 7})]


def test_points_gained_on_a_date_are_not_joined_to_the_board_again(spark):
    scored = build.scored_table(spark, str(data_dir() / "sf0.001"))
    tree = history.boards_by_date(scored)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Join" in line and "<=>" in line for line in tree.splitlines())


def test_rivalries_read_a_match_from_its_winner_only(spark):
    p = plan(rivalries.rivalry_table(build.scored_table(spark, str(data_dir() / "sf0.001")), 6))
    assert "EqualTo(result,winner)" in p
