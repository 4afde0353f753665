"""Chances in a draw against every way its matches can go."""

from itertools import product

import pytest

from courtside.plans.odds import chances, draw_holds, odds
from test_worked_example import RESULT_SCHEMA

# Rounds 5 to 7. Player 5 enters in the semifinal and player 6 in the quarterfinal.
DRAW = [(4, 1, 2), (5, 1, 6), (5, 3, 4), (6, 1, 5), (6, 3, 7), (7, 3, 1)]
STRENGTH = {1: 4.0, 2: 0.5, 3: 1.0, 4: 2.0, 5: 0.25, 6: 1.5, 7: 3.0}


def all_outcomes():
    """The same chances by playing every combination of results."""
    final, title = dict.fromkeys(STRENGTH, 0.0), dict.fromkeys(STRENGTH, 0.0)
    for upsets in product([False, True], repeat=len(DRAW)):
        stands, p = {i: i for i in STRENGTH}, 1.0
        for upset, (_, winner, loser) in zip(upsets, DRAW, strict=True):
            a, b = stands[winner], stands[loser]
            if upset:
                a, b = b, a
            p *= STRENGTH[a] / (STRENGTH[a] + STRENGTH[b])
            stands[winner] = a
        final[a] += p
        final[b] += p
        title[a] += p
    return final, title


def test_chances_equal_those_over_all_outcomes():
    for got, want in zip(chances(DRAW, STRENGTH), all_outcomes(), strict=True):
        assert got == pytest.approx(want)


@pytest.mark.parametrize("broken", [
    [], DRAW[:-1], DRAW + [(7, 8, 9)], DRAW[:4] + DRAW[5:], [(4, 8, 9)] + DRAW, [(4, 1, 8)] + DRAW, [(4, 8, 3), *DRAW],
    [(4, 3, 3), *DRAW]])
def test_results_that_are_no_draw(broken):
    assert not draw_holds(broken)


def test_events_without_a_whole_draw_get_no_rows(spark):
    rounds = {4: "R16", 5: "QF", 6: "SF", 7: "F"}

    def sides(event, matches):
        for n, (r, w, l) in enumerate(matches):
            for me, opp, result in ((w, l, "winner"), (l, w, "loser")):
                yield (event, "Wimbledon", None, n, me, opp, str(me), str(opp), me if me != 7 else None, None, rounds.get(r), r, None, result)

    rows = [*sides("1990-540", DRAW), *sides("1991-540", DRAW[1:] + [(None, 8, 9)]), *sides("1992-540", DRAW[:-1]),
            *sides("1993-540", [*DRAW[1:], (4, 6, None)])]
    points = spark.range(1, 101).selectExpr("cast(id as int) as rank", "1.2 - id / 50 as fitted")
    got = odds(spark.createDataFrame(rows, RESULT_SCHEMA), points).collect()
    assert {(r.tourney_id, r.player_id) for r in got} == {("1990-540", i) for i in STRENGTH}
    assert [r.player_id for r in got if r.champion] == [3]
    assert sum(r.title_chance for r in got) == pytest.approx(1) and sum(r.final_chance for r in got) == pytest.approx(2)
    unranked = next(r for r in got if r.player_id == 7)
    assert unranked.rank is None and unranked.title_chance < 0.02
