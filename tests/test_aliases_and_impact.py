"""Name suggestions and the impact of a new slam, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from courtside.plans import aliases, impact
from courtside.plans.build import SCORED_COLUMNS, scored_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_all_pairs_on_one_common_birth_date(spark):
    rng = random.Random(8)
    names = sorted({"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(150)} | {"é1", "é2", "漢字"})
    born = [dt.date(1990, 1, 1) if i % 5 else dt.date(1991, 1, 1) for i in range(len(names))]
    rows = list(zip(names, born))
    left = spark.createDataFrame(rows[::2], "folded string, born date").withColumn("a", F.col("folded"))
    right = spark.createDataFrame(rows[1::2], "folded string, born date").withColumn("b", F.col("folded"))
    got = sorted((r.a, r.b, r.distance) for r in aliases.close_names(left, right).collect())
    assert got == sorted((a, b, edits(a, b)) for a, x in rows[::2] for b, y in rows[1::2] if x == y and edits(a, b) <= 2)


def test_suggestions_by_hand(spark):
    secondary = spark.createDataFrame(
        [("S1", "josé-luis o'brien", 19900101), ("S2", "exact-match", 19900102), ("S3", "listed-already", 19900103),
         ("S4", "no-date", 19900000), ("S5", "---", 19900101), ("S6", "josé-luis o'brien", 19990101)],
        "id string, player string, birthdate int")
    primary = spark.createDataFrame(
        [(1, "Jose Luis", "O'Brien", 19900101), (2, "Exact", "Match", 19900102), (3, "Listed", "Alredy", 19900103),
         (4, "No", "Date", 19900000), (5, None, "Jose Luis Obrien", 19900101), (6, "José", "Luiz Obryen", 19900101), (7, "-", "-", 19900101)],
        "player_id long, name_first string, name_last string, dob int")
    fixes = spark.createDataFrame([("Listed Already", "Listed Alredy"), ("Listed Already", "x")], "alias string, name string")
    got = sorted(map(tuple, aliases.alias_suggestions(secondary, primary, fixes).collect()))
    assert got == [("S1", "José Luis Obrien", 1, "Jose Luis O'Brien", 0), ("S1", "José Luis Obrien", 6, "José Luiz Obryen", 2)]


def test_impact_equals_two_builds(spark):
    """What a player had before is what a build without the newest slam gives."""
    from courtside.plans.scoring import curve, fit, score, win_rates
    scored = scored_table(spark, str(data_dir() / "sf0.001"))
    last = scored.agg(F.max("date")).first()[0]
    old = scored.where(F.col("date") < F.lit(last)).drop("points", "bonus")
    rates = win_rates(old)
    old = score(old, curve(rates, fit(rates))).groupBy("name", "dob", "country").agg(F.sum(F.col("points") + F.col("bonus")).alias("t"))
    want = {(r.name, r.dob, r.country): r.t for r in old.collect()}
    rows = impact.impact(scored).collect()
    assert {(r.name, r.dob, r.country) for r in rows if r.position_before} == set(want)
    for r in rows:
        assert r.total_before == pytest.approx(want.get((r.name, r.dob, r.country), 0))
    assert sorted(r.position_after for r in rows) == list(range(1, len(rows) + 1))


def test_first_slam_has_nothing_before_it(spark):
    scored = scored_table(spark, str(data_dir() / "sf0.001"))
    one = scored.where(F.col("date") == scored.agg(F.min("date")).first()[0]).select(*SCORED_COLUMNS)
    rows = impact.impact(one).collect()
    assert rows and all((r.position_before, r.total_before, r.rescored_before) == (None, 0, 0) for r in rows)
    assert impact.impact(one.where("false")).count() == 0
