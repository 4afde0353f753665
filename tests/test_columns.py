"""Column expressions: names, dates, rounds, event ids."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions.columns import (
    normalize_name, parse_mdy, parse_yyyymmdd, round_bonus, round_ordinal,
)
from courtside.plans.women import canonical_event_id


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_normalize_name(spark):
    assert one(spark, normalize_name("v"), "jean-luc o'hara") == "Jean Luc Ohara"
    assert one(spark, normalize_name("v"), "'t-hart") == "T Hart"
    assert one(spark, normalize_name("v"), "weñrio-valber") == "Weñrio Valber"
    assert one(spark, normalize_name("v"), None) is None
    once = one(spark, normalize_name("v"), "anna-maria d'arvel  x")
    assert once == "Anna Maria Darvel  X"
    assert one(spark, normalize_name("v"), once) == once


def test_feed_dates_are_not_read_by_a_pattern(spark):
    days = spark.range(1).select(parse_yyyymmdd(F.lit(19680302)).alias("day"), parse_yyyymmdd(F.col("id")).alias("none"))
    assert "yyyyMMdd" not in days._jdf.queryExecution().analyzed().toString()
    assert days.collect() == [(dt.date(1968, 3, 2), None)]


def test_parse_yyyymmdd(spark):
    assert one(spark, parse_yyyymmdd("v"), 19680302, "v int") == dt.date(1968, 3, 2)
    assert one(spark, parse_yyyymmdd("v"), 19500000, "v int") is None
    assert one(spark, parse_yyyymmdd("v"), 19680230, "v int") is None
    assert one(spark, parse_yyyymmdd("v"), None, "v int") is None


def test_parse_mdy(spark):
    assert one(spark, parse_mdy("v"), "4/1/68") == dt.date(1968, 4, 1)
    assert one(spark, parse_mdy("v"), "3/31/69") == dt.date(1969, 3, 31)
    assert one(spark, parse_mdy("v"), "3/31/1969") == dt.date(1969, 3, 31)
    assert one(spark, parse_mdy("v"), "1/1/50") == dt.date(2050, 1, 1)
    assert one(spark, parse_mdy("v"), "6/1/50") == dt.date(1950, 6, 1)
    assert one(spark, parse_mdy("v"), "13/1/70") is None
    assert one(spark, parse_mdy("v"), None) is None


def test_rounds_and_bonus(spark):
    df = spark.createDataFrame([(r, res) for r in ["R128", "R64", "R32", "R16", "QF", "SF", "F", "RR", None]
                                for res in ["winner", "loser"]], "round string, result string")
    got = {(r["round"], r["result"]): (r["o"], r["b"]) for r in
           df.select("round", "result", round_ordinal("round").alias("o"),
                     round_bonus("round", "result").alias("b")).collect()}
    assert got[("R128", "winner")] == (1, 0)
    assert got[("F", "winner")] == (7, 40)
    assert got[("F", "loser")] == (7, 0)
    assert got[("R16", "winner")] == (4, 10)
    assert got[("RR", "winner")] == (None, 0)
    assert got[(None, "winner")] == (None, 0)
    bonus = sum(got[(r, "winner")][1] for r in ["R128", "R64", "R32", "R16", "QF", "SF", "F"])
    assert bonus == 100


def test_canonical_event_id(spark):
    rows = [("1981-W-SL-FRA-01A-1981", 19810525), ("1981-W-SL-FRA-01A-1981-7", 19810525),
            ("1977-W-SL-AUS-01A-1977", 19770115), ("1977-W-SL-AUS-01A-1977-1", 19771219),
            ("1990-W-SL-GBR-01A-1990", 19900625), ("1990-W-SL-USA-01A-1990", 19900828),
            ("2005-520", 20050525), ("1990-W-SL-usa-01A-1990", 19900828)]
    df = spark.createDataFrame(rows, "tourney_id string, tourney_date int")
    got = dict(df.select("tourney_id", canonical_event_id().alias("n")).collect())
    assert got["1981-W-SL-FRA-01A-1981"] == "1981-520"
    assert got["1981-W-SL-FRA-01A-1981-7"] == "1981-520-7"
    assert got["1977-W-SL-AUS-01A-1977"] == "1977-580"
    assert got["1977-W-SL-AUS-01A-1977-1"] == "1977-581-1"
    assert got["1990-W-SL-GBR-01A-1990"] == "1990-540"
    assert got["1990-W-SL-USA-01A-1990"] == "1990-560"
    assert got["2005-520"] == "2005-520"
    assert got["1990-W-SL-usa-01A-1990"] == "1990-W-SL-usa-01A-1990"


def test_women_events_whose_ids_repair_alike_keep_their_own_matches(spark):
    from courtside.plans import ranks, women
    schema = ("tourney_id string, tourney_name string, tourney_level string, tourney_date int, "
              "match_num int, winner_id long, loser_id long, winner_name string, loser_name string, "
              "winner_seed int, loser_seed int, winner_rank int, loser_rank int, round string, "
              "score string")
    # Two made-up editions whose country-code ids both repair to 1981-520.
    rows = [("1981-W-SL-FRA-01A-1981", "Roland Garros", "G", 19810525, 1, 1, 2, "A B", "C D",
             None, None, 3, 4, "F", "6-1 6-1"),
            ("1981-W-SL-FRA-01B-1981", "Roland Garros", "G", 19810525, 1, 5, 6, "E F", "G H",
             None, None, 7, 8, "F", "6-2 6-2"),
            ("1981-W-SL-FRA-01B-1981", "Roland Garros", "G", 19810525, 1, 5, 6, "E F", "G H",
             None, None, 7, 8, "F", "6-2 6-2")]
    matches = women.women_slam_rows(spark.createDataFrame(rows, schema))
    one = ranks.one_per_match(matches, ["orig_id", "match_num"])
    lookup = spark.createDataFrame([], "date date, name string, snap_rank int, elo_rank int")
    got = ranks.canonical(ranks.resolve_ranks(one, ranks.event_dates(matches), lookup), dedupe=False)
    assert sorted(r["winner_name"] for r in got.collect()) == ["A B", "E F"]
    assert {r["tourney_id"] for r in got.collect()} == {"1981-520"}


NAME_TEXT = st.text(alphabet=st.sampled_from(list("abcxyzéñøß-' AZ")), max_size=20)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), NAME_TEXT), min_size=1, max_size=40))
def test_normalize_name_is_idempotent_and_drops_hyphens_and_apostrophes(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "v string")
    rows = df.select("v", normalize_name("v").alias("once")) \
        .select("v", "once", normalize_name("once").alias("twice")).collect()
    for r in rows:
        if r["v"] is None:
            assert r["once"] is None
            continue
        assert "-" not in r["once"] and "'" not in r["once"]
        assert r["once"] == r["twice"]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2049, 12, 31)),
                min_size=1, max_size=30))
def test_parse_mdy_reads_two_and_four_digit_years(spark, dates):
    rows = [(f"{d.month}/{d.day}/{d.year}", f"{d.month}/{d.day}/{d.year % 100:02d}", d) for d in dates]
    df = spark.createDataFrame(rows, "long string, short string, d date")
    for r in df.select("d", parse_mdy("long").alias("a"), parse_mdy("short").alias("b")).collect():
        assert r["a"] == r["d"]
        # A two-digit year reads as 20yy, moved back a century when that lands after 2050-01-01.
        expected = r["d"].replace(year=2000 + r["d"].year % 100)
        if expected > dt.date(2050, 1, 1):
            expected = expected.replace(year=expected.year - 100)
        assert r["b"] == expected
