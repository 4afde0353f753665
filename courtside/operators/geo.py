"""Nearest place within a radius, by a grid equi-join instead of all pairs.

Places are bucketed into 1-degree cells.  Each query point lists the cells
that a circle of the search radius around it can touch - the latitude bands
within reach and, per band, the longitude span of that circle, which widens
towards the poles and wraps at +-180 degrees.  Points and places then meet
through an equi-join on the cell, and only those candidate pairs get an exact
great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import config

CELL_DEG = 1.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    lat_cell = F.floor(F.least(F.greatest(lat, F.lit(-90.0)), F.lit(89.999999)) / CELL_DEG).cast("int")
    lon_wrapped = F.pmod(lon + 180.0, F.lit(360.0)) - 180.0
    lon_cell = F.floor(lon_wrapped / CELL_DEG).cast("int")
    return lat_cell, lon_cell


def nearest_place(points: DataFrame, lat: str, lon: str, places: DataFrame,
                  place_cols: list[str], place_id: str = "place_id",
                  place_lat: str = "lat", place_lon: str = "long",
                  max_km: float = config.GEOCODE_MAX_KM,
                  radius_km: float = config.EARTH_RADIUS_KM) -> DataFrame:
    """For each distinct (lat, lon) of ``points``: the nearest place within ``max_km``.

    Ties on distance go to the smallest ``place_id``.  Points with no place in
    range keep null place columns and a null ``distance_km``.
    """
    ang = max_km / radius_km
    reach_deg = math.degrees(ang) + CELL_DEG
    n_lon_cells = int(round(360 / CELL_DEG))

    pts = points.select(F.col(lat).alias("__lat"), F.col(lon).alias("__lon")) \
        .where("__lat IS NOT NULL AND __lon IS NOT NULL").distinct()
    lat_cell, lon_cell = _cell(F.col("__lat"), F.col("__lon"))
    pts = pts.withColumn("__lat_cell", lat_cell).withColumn("__lon_cell", lon_cell)
    lo = F.floor((F.greatest(F.col("__lat") - reach_deg, F.lit(-90.0))) / CELL_DEG).cast("int")
    hi = F.floor((F.least(F.col("__lat") + reach_deg, F.lit(89.999999))) / CELL_DEG).cast("int")
    # Longitude half-width of the search circle: asin(sin(d/R) / cos(lat)),
    # or every longitude once the circle reaches a pole.
    edge = F.greatest(F.abs(F.col("__lat")) + math.degrees(ang), F.lit(0.0))
    half = F.when(edge >= 90.0, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(edge))))))
    span = F.least(F.ceil(half / CELL_DEG).cast("int") + 1, F.lit(n_lon_cells // 2))
    probes = (pts
              .withColumn("__probe_lat", F.explode(F.sequence(lo, hi)))
              .withColumn("__dlon", F.explode(F.sequence(-span, span)))
              .withColumn("__probe_lon",
                          (F.pmod(F.col("__lon_cell") + F.col("__dlon") + n_lon_cells // 2, F.lit(n_lon_cells))
                           - n_lon_cells // 2).cast("int"))
              .select("__lat", "__lon", "__probe_lat", "__probe_lon").distinct())

    plat_cell, plon_cell = _cell(F.col(place_lat), F.col(place_lon))
    cells = places.select(place_id, *place_cols, F.col(place_lat).alias("__plat"),
                          F.col(place_lon).alias("__plon"),
                          plat_cell.alias("__probe_lat"), plon_cell.alias("__probe_lon"))
    cand = (probes.join(cells, ["__probe_lat", "__probe_lon"])
            .withColumn("distance_km", haversine_km(F.col("__lat"), F.col("__lon"),
                                                    F.col("__plat"), F.col("__plon"), radius_km))
            .where(F.col("distance_km") <= max_km))
    best = (cand.groupBy("__lat", "__lon")
            .agg(F.min_by(F.struct(place_id, *place_cols, "distance_km"),
                          F.struct("distance_km", place_id)).alias("__best")))
    out = pts.select("__lat", "__lon").join(best, ["__lat", "__lon"], "left")
    return out.select(F.col("__lat").alias(lat), F.col("__lon").alias(lon),
                      *[F.col(f"__best.{c}").alias(c) for c in [place_id, *place_cols, "distance_km"]])
