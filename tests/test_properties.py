"""Whole-table properties of the build and the reports on the small tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from courtside.plans import champions, players, rivalries
from courtside.plans.build import canonical_table, scored_table


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.001")


def test_every_canonical_match_has_one_winner_row_and_one_loser_row(spark, root):
    canon = canonical_table(spark, root)
    scored = scored_table(spark, root)
    assert scored.count() == 2 * canon.count()
    sides = scored.groupBy("tourney_id", "match_num").agg(
        F.count_if(F.col("result") == "winner").alias("w"),
        F.count_if(F.col("result") == "loser").alias("l"))
    assert sides.where((F.col("w") != 1) | (F.col("l") != 1)).count() == 0


def test_one_champion_per_event(spark, root):
    got = champions.event_champions(spark, root)
    assert got.count() == got.select("tourney_id").distinct().count() > 0
    finals = canonical_table(spark, root).where(F.col("round") == "F").select("tourney_id").distinct()
    assert got.count() == finals.count()


def test_match_seq_is_unique_and_follows_the_match_order(spark, root):
    canon = canonical_table(spark, root).select("date", "round_ord", "tourney_id", "match_num",
                                                "match_seq").collect()
    by_seq = sorted(canon, key=lambda r: r["match_seq"])
    assert len({r["match_seq"] for r in canon}) == len(canon)
    key = [(r["date"], r["round_ord"] is not None, r["round_ord"] or 0, r["tourney_id"], r["match_num"])
           for r in by_seq]
    assert key == sorted(key)


def test_each_rivalry_pair_appears_once(spark, root):
    got = rivalries.rivalries(spark, root).select("name", "opp_name").collect()
    pairs = [frozenset((r["name"], r["opp_name"])) for r in got]
    assert len(pairs) == len(set(pairs))


def test_repartitioning_the_scored_table_changes_nothing(spark, root):
    scored = scored_table(spark, root)

    def board(df):
        return [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                for r in players.leaderboard(df).orderBy("position").collect()]

    assert board(scored) == board(scored.repartition(5, "country")) == board(scored.coalesce(1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_date_keyed_rank_lookups_equal_the_per_event_ones(spark, folder):
    from courtside.plans.ranks import MenRanks
    r = MenRanks(spark, str(data_dir() / folder))
    via_date = r.events.join(r.date_ranks, "date")

    def triples(df, rank):
        return sorted((x["tourney_id"], x["name"], x[rank]) for x in
                      df.where(F.col(rank).isNotNull()).select("tourney_id", "name", rank).collect())

    assert triples(via_date, "snap_rank") == triples(r.snapshots, "rank")
    assert triples(via_date, "elo_rank") == triples(r.elo, "rank")
    assert triples(r.snapshots, "rank")
