"""Payees near a point, found through cells in space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0


def _in_space(points: DataFrame) -> DataFrame:
    """Adds ``x, y, z`` in metres from the earth's centre; impossible positions are dropped.

    In space nothing special happens at the 180th meridian or the poles.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).withColumns({
        "x": F.cos(lat) * F.cos(lon) * EARTH_METRES, "y": F.cos(lat) * F.sin(lon) * EARTH_METRES, "z": F.sin(lat) * EARTH_METRES,
    }).drop("latitude", "longitude")


def nearby_payees(asked: DataFrame, places: DataFrame, metres: float = 500.0) -> DataFrame:
    """Payees with a place within ``metres`` of each point asked about, nearest first.

    ``asked`` has ``(budget_id, request_id, latitude, longitude)``, ``places``
    ``(budget_id, payee, latitude, longitude)``.  Space is cut into cubes of
    that size, so a point meets only the places in its own and adjacent cubes.
    A payee counts with its nearest place; equal distances go by payee id.
    """
    def cell(axis: str) -> Column:
        return F.floor(F.col(axis) / metres)

    a, p = _in_space(asked), _in_space(places)
    for axis in "xyz":
        a = a.withColumn(f"_{axis}", F.explode(F.array(*[cell(axis) + i for i in (-1, 0, 1)])))
    p = p.select("budget_id", "payee", *[cell(c).alias(f"_{c}") for c in "xyz"], *[F.col(c).alias(f"p{c}") for c in "xyz"])
    straight = F.sqrt(sum(((F.col(c) - F.col(f"p{c}")) * (F.col(c) - F.col(f"p{c}")) for c in "xyz"), F.lit(0.0)))
    along = 2 * EARTH_METRES * F.asin(straight / (2 * EARTH_METRES))
    near = a.join(p, ["budget_id", "_x", "_y", "_z"]).withColumn("distance", along).where(F.col("distance") <= metres)
    near = near.groupBy("budget_id", "request_id", "payee").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("budget_id", "request_id").orderBy("distance", "payee")
    return near.select("budget_id", "request_id", F.row_number().over(order).alias("rank"), "payee",
                       F.round("distance").cast("int").alias("metres"))
