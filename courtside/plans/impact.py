"""How the newest slam changed every man's standing.

A new slam moves totals twice: by its own matches, and because all earlier matches are scored again with a
newly fitted curve. Both curves come from the stored scored rows, and one pass over them gives all totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.numbering import global_row_number
from courtside.operators.topk import total_order
from courtside.plans.build import scored_table
from courtside.plans.players import PLAYER
from courtside.plans.scoring import curve, fit, score, win_rates


def impact(scored: DataFrame) -> DataFrame:
    """Per player the totals and positions before and after the latest date of ``scored``.

    ``total_before`` is what the player had then, under the curve of that time; ``rescored_before`` counts
    the same matches under today's curve.
    """
    first, last = scored.agg(F.min("date"), F.max("date")).first()
    earlier = F.col("date") < F.lit(last)
    rows = scored.withColumnRenamed("points", "now").drop("bonus")
    if first is not None and first < last:
        rates = win_rates(scored.where(earlier)).checkpoint()  # one row per rank
        rows = score(rows, curve(rates, fit(rates)))
    else:
        rows = score(rows, scored.sparkSession.createDataFrame([], "rank int, win_points double, lose_points double"))

    def total(points: str, when=None):
        value = F.col(points) + F.col("bonus")
        return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0.0))

    players = rows.groupBy(*PLAYER).agg(
        total("points", earlier).alias("total_before"), total("now", earlier).alias("rescored_before"),
        total("now").alias("total_after"), F.coalesce(F.bool_or(earlier), F.lit(False)).alias("__known"))
    players = global_row_number(players, total_order("total_after", PLAYER), "position_after")
    players = global_row_number(players, [F.desc("__known"), *total_order("total_before", PLAYER)], "__place")
    return players.select(*PLAYER, F.when(F.col("__known"), F.col("__place")).alias("position_before"), "position_after",
                          "total_before", "rescored_before", "total_after")


# Jobs ---------------------------------------------------------------------------------------

def refresh_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every man's standing before and after the newest slam date."""
    return impact(scored_table(spark, root))
