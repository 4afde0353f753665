"""The hand-worked example: one Wimbledon with four players (made-up names)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from courtside.plans import players, scoring, seasons

RESULT_SCHEMA = ("tourney_id string, tourney_name string, date date, match_num int, player_id long, "
                 "opp_id long, name string, opp_name string, rank int, opp_rank int, round string, "
                 "round_ord int, score string, result string")


@pytest.fixture()
def exact_curve(spark):
    rates = spark.createDataFrame([(r, 1 - 0.06 * math.sqrt(r)) for r in range(1, 101)],
                                  "rank int, win_rate double") \
        .withColumn("wins", F.lit(1).cast("long")).withColumn("losses", F.lit(1).cast("long"))
    return scoring.curve(rates, scoring.fit(rates))


def test_exact_fit_gives_known_points(exact_curve):
    got = {r["rank"]: r["win_points"] for r in exact_curve.collect()}
    assert len(got) == 100
    for r, expected in [(1, 100.0), (4, 89.0), (25, 56.0), (100, 1.0)]:
        assert got[r] == pytest.approx(expected, abs=1e-9)
    for r in range(1, 101):
        assert got[r] == pytest.approx(111 - 11 * math.sqrt(r), abs=1e-9)


@pytest.fixture()
def scored(spark, exact_curve):
    d = dt.date(1990, 6, 25)
    # A rank 1 (X), B rank 4 (Y), C rank 25 (X), D unranked (Y).
    matches = [
        ("SF", 6, 1, "A", 1, "D", None, "6-1 6-1 6-1"),
        ("SF", 6, 2, "C", 25, "B", 4, "W/O"),
        ("F", 7, 3, "C", 25, "A", 1, "6-4 6-4 6-4"),
    ]
    ids = {"A": 1, "B": 2, "C": 3, "D": 4}
    rows = []
    for rnd, ordn, num, w, wr, lo, lr, score in matches:
        rows.append(("1990-540", "Wimbledon", d, num, ids[w], ids[lo], w, lo, wr, lr, rnd, ordn, score, "winner"))
        rows.append(("1990-540", "Wimbledon", d, num, ids[lo], ids[w], lo, w, lr, wr, rnd, ordn, score, "loser"))
    results = spark.createDataFrame(rows, RESULT_SCHEMA)
    country = F.when(F.col("name").isin("A", "C"), "X").otherwise("Y")
    return (scoring.score(results, exact_curve).withColumn("country", country)
            .withColumn("dob", F.lit(None).cast("date")))


def test_points_and_bonus(scored):
    got = {(r["match_num"], r["result"]): (r["points"], r["bonus"]) for r in scored.collect()}
    assert got[(1, "winner")] == (1.0, 30)
    assert got[(1, "loser")][0] == pytest.approx(-0.5)
    assert got[(2, "winner")] == (0.0, 30)
    assert got[(2, "loser")] == (0.0, 0)
    assert got[(3, "winner")][0] == pytest.approx(100.0) and got[(3, "winner")][1] == 40
    assert got[(3, "loser")][0] == pytest.approx(-12.5)


def test_player_leaderboard(scored):
    rows = players.leaderboard(scored).orderBy("position").collect()
    assert [r["name"] for r in rows] == ["C", "A", "B", "D"]
    c, a, b, d = rows
    assert (c["total_points"], c["victory_points"], c["bonus_points"]) == pytest.approx((170, 100, 70))
    assert (c["victories"], c["defeats"], c["win_pct"]) == (1, 0, 1.0)
    assert (a["total_points"], a["victory_points"], a["bonus_points"]) == pytest.approx((18.5, -11.5, 30))
    assert a["win_pct"] == 0.5
    assert b["total_points"] == 0 and b["win_pct"] is None
    assert d["total_points"] == pytest.approx(-0.5) and d["win_pct"] == 0.0
    assert [r["position"] for r in rows] == [1, 2, 3, 4]


def test_flat_fit_is_an_error(spark):
    rates = spark.createDataFrame([(1, 0.5), (2, 0.5)], "rank int, win_rate double")
    with pytest.raises(Exception):
        scoring.fit(rates).collect()


def test_rank_on_entry_is_the_first_known_one_in_round_order(spark):
    d = dt.date(1990, 6, 25)

    def side(player, num, rnd, ordn, rank, result="winner", name="A", event="1990-540"):
        return (event, "Wimbledon", d, num, player, 9, name, "Z", rank, None, rnd, ordn, None, result)

    rows = [
        side(1, 1, "R128", 1, None), side(1, 90, "R64", 2, 12), side(1, 110, "R32", 3, 7),
        side(2, 2, "R128", 1, None), side(2, 1, "R128", 1, 40, "loser"),  # a namesake
        side(3, 5, "F", 7, None, name="C"),
        side(4, 6, None, None, 3, name="D"), side(4, 7, "R128", 1, 5, name="D"),
        side(None, 8, "R128", 1, 1, name="E"),
        side(1, 1, "R128", 1, 8, event="1991-540"),
    ]
    got = players.entry_ranks(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()
    assert {(r["player_id"], r["tourney_id"]): r["rank"] for r in got} == {
        (1, "1990-540"): 12, (2, "1990-540"): 40, (3, "1990-540"): None, (4, "1990-540"): 5, (1, "1991-540"): 8}
    assert len(got) == 5


def test_best_runs_name_the_opponent_of_each_round(spark, scored):
    best = seasons.event_runs(scored, k=2).orderBy("position").collect()
    assert [(r["name"], r["opp_sf"], r["opp_f"], r["opp_qf"]) for r in best] == [("C", "B", "A", None), ("A", "D", "C", None)]
    assert best[0]["total"] == pytest.approx(170) and best[0]["tourney_name"] == "Wimbledon"
