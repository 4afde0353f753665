"""Repair of conversations: every cheapest repair against a plain search, and whole conversations worked by hand.

All turns here are made up for the tests.
"""

import random
import re

import pytest

from courtside.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, position string, digest int"


def turns(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


def plain_search(codes):
    """Best cost and audit of each state after each turn, without any heap."""
    def with_insertions(best):
        for _ in range(4):
            for q, (cost, audit) in list(best.items()):
                for before, after, price, letter in c.INSERTIONS:
                    if before == q:
                        best[after] = min(best.get(after, (9**9, "")), (cost + price, audit + letter))
        return best

    best = with_insertions({c.START: (0, "")})
    for code in codes:
        onward = {}
        for before, after, price, letter in c._edits(code):
            if before in best:
                way = best[before][0] + price, best[before][1] + letter
                onward[after] = min(onward.get(after, (9**9, "")), way)
        best = with_insertions(onward)
    return min(best[q] for q in c.SOUND_ENDS if q in best)


@pytest.mark.parametrize("block", [512, 3])
def test_cheapest_edits_equal_a_plain_search(monkeypatch, block):
    monkeypatch.setattr(c, "BLOCK", block)
    rng = random.Random(block)
    for n in range(2000):
        codes = bytes(rng.choice([*range(16), 4, 8, 4, 8]) for _ in range(n % 12))
        assert c.cheapest_edits(codes) == plain_search(codes)


def test_long_conversation_is_solved_in_blocks():
    codes = bytes(random.Random(2).choice([4, 8, 4, 8, 5, 6, 12]) for _ in range(1500))
    assert c.cheapest_edits(codes) == plain_search(codes)


def test_faults_and_repairs_of_whole_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "Two. \n"), (2, 5, "user", " \t"),
        (3, None, "user", "What?"), (3, 7, "user", "cut off"), (3, 8, None, "So."),
        (4, 0, "assistant", ""),
        (None, 0, "user", "Null id."), (None, 1, "assistant", "Yes."),
    ]
    got = {r.conv_id: r for r in c.repair_report(turns(spark, rows)).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 1, 4, "KDKD"), 3: (0, 0, 0, 1, 2, 3, "KDR"),
        4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    data = turns(spark, rows)
    repaired = c.repair(data, c.audit(data)).collect()
    assert [(r.role, r.text) for r in repaired if r.conv_id == 3] == [("user", "What?"), ("assistant", "So.")]
    for conv_id in {r.conv_id for r in repaired}:
        own = [r for r in repaired if r.conv_id == conv_id]
        assert [r.position for r in own] == list(range(len(own)))
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own))


def test_no_turns(spark):
    assert c.repair_report(turns(spark, [(1, 0, "user", "x")]).where("false")).count() == 0


def test_very_long_turn_and_text_ids(spark):
    rows = spark.createDataFrame([("a", 1, "user", "long " * 400_000 + "."), ("a", 2, "assistant", "é.")], "conv_id string, turn int, role string, text string")
    assert c.repair_report(rows).first().audit == "KK"
