"""Relational operators against brute-force versions on small built inputs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from courtside.operators.asof import first_on_or_after, latest_on_or_before
from courtside.operators.geo import nearest_place
from courtside.operators.numbering import competition_rank, global_row_number
from courtside.operators.topk import top_k, total_order


def test_global_row_number_matches_sorted_position(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"k{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = {r["b"]: r["n"] for r in
           global_row_number(df, [F.col("a").desc(), F.col("b").asc()], "n", num_partitions=5).collect()}
    expected = {b: i + 1 for i, (a, b) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])))}
    assert got == expected


def test_competition_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("p", 8), ("q", 8), ("r", 6), ("s", 1)], "k string, m int")
    got = dict(competition_rank(df, "m", "rank").select("k", "rank").collect())
    assert got == {"p": 1, "q": 1, "r": 3, "s": 4}


def test_as_of_lookups(spark):
    ev = spark.createDataFrame([("2020-01-10",), ("2020-02-01",), ("2019-12-01",)], "d string") \
        .select(F.to_date("d").alias("d"))
    pts = spark.createDataFrame([("2020-01-01",), ("2020-01-10",), ("2020-01-20",)], "p string") \
        .select(F.to_date("p").alias("p"))
    before = {str(r["d"]): (str(r["s"]) if r["s"] else None)
              for r in latest_on_or_before(ev, "d", pts, "p", "s").collect()}
    assert before == {"2020-01-10": "2020-01-10", "2020-02-01": "2020-01-20", "2019-12-01": None}
    after = {str(r["p"]): (str(r["e"]) if r["e"] else None)
             for r in first_on_or_after(pts, "p", ev, "d", "e").collect()}
    assert after == {"2020-01-01": "2020-01-10", "2020-01-10": "2020-01-10", "2020-01-20": "2020-02-01"}


def _haversine(lat1, lon1, lat2, lon2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_place_equals_brute_force(spark):
    rnd = random.Random(11)
    places = [(i, f"c{i}", None, "Land", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(1, 3000)]
    # places across the antimeridian and near a pole
    places += [(5001, "east", None, "Land", 10.0, 179.9), (5002, "west", None, "Land", 10.0, -179.95),
               (5003, "pole", None, "Land", 89.9, 0.0), (5004, "tie", None, "Land", -30.0, 20.5)]
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)]
    points += [(10.0, -179.99), (89.95, 120.0), (-30.0, 20.5), (0.0, 0.0)]
    pdf = spark.createDataFrame(places, "place_id long, city string, state string, country string, lat double, long double")
    qdf = spark.createDataFrame(points, "birth_lat double, birth_long double")
    got = {(r["birth_lat"], r["birth_long"]): (r["place_id"], r["distance_km"])
           for r in nearest_place(qdf, "birth_lat", "birth_long", pdf, ["city", "state", "country"]).collect()}
    assert len(got) == len(set(points))
    for lat, lon in set(points):
        best = min((_haversine(lat, lon, p[4], p[5]), p[0]) for p in places)
        pid, dist = got[(lat, lon)]
        if best[0] <= 100:
            assert pid == best[1]
            assert dist == pytest.approx(best[0], abs=1e-6)
        else:
            assert pid is None and dist is None


def test_top_k_breaks_ties_by_keys_nulls_last(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), (None, 1.0), ("c", 2.0)], "name string, t double")
    got = [(r["position"], r["name"]) for r in top_k(df, total_order("t", ["name"]), 3).orderBy("position").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
