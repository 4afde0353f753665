"""Ratings against a dense solver, on small made-up years and on the smallest tables."""

import random
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from courtside.plans import ratings


def dense_ratings(matches):
    """Newton's method on full matrices, halving steps that don't help."""
    players = sorted({p for m in matches for p in m})
    place = {p: i for i, p in enumerate(players)}
    w, lo = (np.array([place[m[k]] for m in matches]) for k in (0, 1))

    def value(s):
        return -np.logaddexp(0, s[lo] - s[w]).sum() - s @ s / 2

    s = np.zeros(len(players))
    for _ in range(200):
        p = 1 / (1 + np.exp(s[lo] - s[w]))
        g, h = -s.copy(), np.eye(len(s))
        np.add.at(g, w, 1 - p)
        np.add.at(g, lo, p - 1)
        for a, b, sign in ((w, w, 1), (lo, lo, 1), (w, lo, -1), (lo, w, -1)):
            np.add.at(h, (a, b), sign * p * (1 - p))
        step = np.linalg.solve(h, g)
        if np.abs(step).max() < 1e-10:
            break
        while value(s + step) < value(s) - 1e-9:
            step = step / 2
        s = s + step
    return {p: 1500 + 400 * s[place[p]] / np.log(10) for p in players}


def check(rows, by_year):
    assert {(r.year, r.player_id) for r in rows} == {(y, p) for y, ms in by_year.items() for m in ms for p in m}
    for year, matches in by_year.items():
        want, own = dense_ratings(matches), sorted((r for r in rows if r.year == year), key=lambda r: r.position)
        wins, played = Counter(w for w, _ in matches), Counter(p for m in matches for p in m)
        for r in own:
            assert r.rating == pytest.approx(want[r.player_id], abs=0.05)
            assert (r.wins, r.matches) == (wins[r.player_id], played[r.player_id])
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert all(a.rating >= b.rating for a, b in zip(own, own[1:]))


@pytest.mark.parametrize("pairs_in_task", [10**6, 100])
def test_equals_a_dense_solver(spark, monkeypatch, pairs_in_task):
    monkeypatch.setattr(ratings, "PAIRS_IN_TASK", pairs_in_task)
    rng = random.Random(4)
    unbeaten = [(1, p) for p in range(2, 40) for _ in range(6)]  # one player wins all of 228 matches
    chain = [(p, p + 1) for p in range(1, 25)]
    mixed = [tuple(rng.sample(range(1, 20), 2)) for _ in range(90)]
    by_year = {1990: [(7, 8)], 1991: unbeaten, 1992: chain + [(70, 71)] * 3, 1993: mixed}
    rows = [(y, *m) for y, ms in by_year.items() for m in ms]
    check(ratings.rate(spark.createDataFrame(rows, "year int, winner_id long, loser_id long")).collect(), by_year)


def test_no_matches(spark):
    assert ratings.rate(spark.createDataFrame([], "year int, winner_id long, loser_id long")).count() == 0


def test_which_matches_count(spark):
    primary = spark.createDataFrame(
        [("a", 1, 1, 2, 19900101, None), ("a", 1, 1, 2, 19900101, None), ("a", 2, 1, 2, 19900101, "W/O"), ("a", 3, 1, 2, 19900000, "6-0"),
         ("a", 4, 3, 3, 19900101, "6-0"), ("b", 1, 1, 2, 19910101, "6-0")],
        "tourney_id string, match_num int, winner_id long, loser_id long, tourney_date int, score string")
    secondary = spark.createDataFrame(
        [("b", 1, "S1", "S2", 19910101, "6-0"), ("b", 2, "S1", "S2", 19910101, "6-0")],
        "tourney_id string, match_num int, winner_id string, loser_id string, tourney_date int, score string")
    xwalk = spark.createDataFrame([("S1", 2), ("S2", 9)], "secondary_id string, player_id long")
    got = sorted(map(tuple, ratings.tour_matches(primary, secondary, xwalk).collect()))
    assert got == [(1990, 1, 2), (1991, 1, 2), (1991, 2, 9)]


def test_smallest_tables(spark):
    root = str(data_dir() / "sf0.001")
    from courtside.plans import ingest
    from courtside.plans.inputs import Inputs
    t = Inputs(spark, root)
    xwalk = ingest.crosswalk(t.secondary_feed, t.secondary_registry, t.player_registry)
    by_year = {}
    for year, w, lo in ratings.tour_matches(t.match_feed, t.secondary_feed, xwalk).collect():
        by_year.setdefault(year, []).append((w, lo))
    check(ratings.rate_players_by_year(spark, root).collect(), by_year)
