"""Report rules on small scored tables built here (names are made up)."""

import datetime as dt

from courtside.plans import players, rivalries, seasons

SCORED = ("tourney_id string, tourney_name string, date date, match_num int, name string, "
          "opp_name string, round string, round_ord int, score string, result string, "
          "points double, bonus int, dob date, country string")

ORD = {"R128": 1, "R64": 2, "R32": 3, "R16": 4, "QF": 5, "SF": 6, "F": 7}


def side(tid, tname, date, num, name, opp, rnd, result, score="6-1 6-1", points=1.0, bonus=0,
         country="X"):
    return (tid, tname, date, num, name, opp, rnd, ORD.get(rnd), score, result, points, bonus,
            None, country)


def match(tid, tname, date, num, w, lo, rnd, score="6-1 6-1"):
    return [side(tid, tname, date, num, w, lo, rnd, "winner", score, 1.0),
            side(tid, tname, date, num, lo, w, rnd, "loser", score, -1.0)]


def test_tied_rivalry_is_listed_once_with_the_greater_name_first(spark):
    d = dt.date(2000, 1, 20)
    rows = []
    for k in range(3):
        rows += match(f"200{k}-580", "Australian Open", d.replace(year=2000 + k), 1, "Abe", "Zed", "F")
        rows += match(f"200{k}-520", "Roland Garros", d.replace(year=2000 + k, month=5), 1, "Zed", "Abe", "F")
    rows += match("2003-540", "Wimbledon", dt.date(2003, 6, 25), 1, "Zed", "Abe", "F", score="W/O")
    rows += match("2003-560", "US Open", dt.date(2003, 8, 28), 1, "Zed", "Abe", "F", score=None)
    df = spark.createDataFrame(rows, SCORED)
    got = rivalries.rivalry_table(df, 6).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["name"], r["opp_name"], r["meetings"], r["wins"], r["losses"]) == ("Zed", "Abe", 6, 3, 3)
    assert (r["rank"], r["first_year"], r["last_year"]) == (1, 2000, 2002)


def test_rivalry_ranks_share_ties(spark):
    rows = []
    for pair, n in [(("B", "A"), 8), (("D", "C"), 8), (("F", "E"), 6)]:
        for k in range(n):
            rows += match(f"19{70 + k}-540", "Wimbledon", dt.date(1970 + k, 6, 25), 1, pair[0], pair[1], "F")
    got = {r["name"]: r["rank"] for r in rivalries.rivalry_table(spark.createDataFrame(rows, SCORED), 6).collect()}
    assert got == {"B": 1, "D": 1, "F": 3}


def test_season_labels_deepest_round_and_legacy_count(spark):
    # A 64-draw champion: six wins, R64 to F.
    rows = []
    for k, rnd in enumerate(["R64", "R32", "R16", "QF", "SF", "F"]):
        rows += match("1990-580", "Australian Open", dt.date(1990, 1, 15), k + 1, "Ann", f"O{k}", rnd)
    df = spark.createDataFrame(rows, SCORED)
    deep = {r["name"]: r for r in seasons.best_season_table(df, match_count=False).collect()}
    legacy = {r["name"]: r for r in seasons.best_season_table(df, match_count=True).collect()}
    assert deep["Ann"]["australian"] == "Champion"
    assert deep["Ann"]["french"] is None
    assert legacy["Ann"]["australian"] == "Finalist"
    assert legacy["Ann"]["french"] == ""


def test_finish_grid_joins_two_editions_in_date_order(spark):
    rows = []
    for e, date in [("1977-580", dt.date(1977, 1, 15)), ("1977-581", dt.date(1977, 12, 19))]:
        rows += match(e, "Australian Open", date, 1, "Ann", "Bea", "F")
    rows += match("1978-580", "Australian Open", dt.date(1978, 1, 15), 1, "Ann", "Cid", "F")
    rows += match("1979-520", "Roland Garros", dt.date(1979, 5, 25), 1, "Dee", "Ann", "SF")
    rows += match("1979-520", "Roland Garros", dt.date(1979, 5, 25), 2, "Ann", "Eve", "QF")
    df = spark.createDataFrame(rows, SCORED)
    got = {(r["name"], r["tournament"], r["season"]): (r["cell"], r["debut"])
           for r in seasons.finish_cells(df).collect()}
    assert got[("Ann", "Australian", 1977)] == ("W/W", 1977)
    assert got[("Ann", "French", 1979)] == ("SF", 1977)
    assert ("Bea", "Australian", 1977) not in got


def test_active_cutoff_is_strict(spark):
    rows = match("2026-580", "Australian Open", dt.date(2026, 1, 1), 1, "Ann", "Bea", "R128")
    rows += match("2026-520", "Roland Garros", dt.date(2026, 5, 25), 1, "Cid", "Dee", "R128")
    df = spark.createDataFrame(rows, SCORED)
    names = {r["name"] for r in players.active_board(df, dt.date(2026, 1, 1)).collect()}
    assert names == {"Cid", "Dee"}


def test_leaderboard_ties_take_consecutive_positions_by_name(spark):
    rows = match("1990-540", "Wimbledon", dt.date(1990, 6, 25), 1, "Bo", "Zz", "R128")
    rows += match("1990-540", "Wimbledon", dt.date(1990, 6, 25), 2, "Al", "Yy", "R128")
    board = players.leaderboard(spark.createDataFrame(rows, SCORED)).orderBy("position").collect()
    assert [(r["position"], r["name"]) for r in board[:2]] == [(1, "Al"), (2, "Bo")]
