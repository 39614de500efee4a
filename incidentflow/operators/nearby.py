"""Incidents that others follow nearby: a join in space and time.

Places become points in space, in a grid of cubes, so neither the poles nor the 180th meridian
need care. Incidents at the same spot on the same day are compared as one. A cube with many
spots is dealt over several tasks, each of which compares all that search there with its part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Spots of one cell that a task takes.
CROWD = 5_000
SPOT = ["latitude", "longitude", "day"]
CELL = ["x", "y", "z", "t"]


def distance_km(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Great-circle distance on a sphere, exact for short distances too."""
    lat, other = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), 2)
    chord = F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other) * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def in_space() -> dict[str, Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM}


def near_repeats(incidents: DataFrame, km: float = 10.0, days: int = 14, crowd: int = CROWD) -> DataFrame:
    """(incident_id, repeats, nearest_km, first_days) of each incident that others follow within
    ``km`` and ``days``, those on the same day included.

    ``incidents`` has one row per incident_id, with ``day`` (a date), ``latitude`` and
    ``longitude``; rows that lack one of them, or lie outside the globe, take no part.
    """
    valid = incidents.where("day is not null and latitude between -90 and 90 and longitude between -180 and 180")
    place = F.when(F.col("longitude") == 180, F.lit(-180.0)).otherwise(F.col("longitude"))
    valid = valid.select("incident_id", F.col("latitude") + 0.0, place, F.unix_date("day")).toDF("incident_id", *SPOT)
    spots = valid.groupBy(SPOT).agg(F.count("*").alias("n"))

    # A straight line is no longer than the way along the surface, so a cube's neighbours suffice.
    side, span = 2 * km, 2 * (days + 1)
    held = spots.select("*", *[F.floor(v / side).alias(k) for k, v in in_space().items()], F.floor(F.col("day") / span).alias("t"))
    crowded = held.groupBy(CELL).agg(F.ceil(F.count("*") / crowd).alias("parts")).where("parts > 1")
    held = held.join(crowded, CELL, "left").withColumn("part", F.pmod(F.xxhash64(*SPOT), F.coalesce("parts", F.lit(1))))

    seeking = spots
    for name, at in in_space().items():
        seeking = seeking.withColumn(name, F.explode(F.sequence(F.floor((at - km - 1e-6) / side), F.floor((at + km + 1e-6) / side))))
    seeking = seeking.withColumn("t", F.explode(F.sequence(F.floor(F.col("day") / span), F.floor((F.col("day") + days) / span))))
    seeking = seeking.join(crowded, CELL, "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))

    keys = [*CELL, "part"]
    a, b = seeking.alias("a"), held.alias("b")
    same_cell = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    later = F.col("b.day") - F.col("a.day")
    apart = distance_km(_columns("a"), _columns("b"))
    pairs = a.join(b, [*same_cell, later.between(0, days), apart <= km])
    itself = (apart == 0) & (later == 0) & F.col("a.latitude").eqNullSafe(F.col("b.latitude")) & F.col("a.longitude").eqNullSafe(F.col("b.longitude"))
    alone = itself & (F.col("b.n") == 1)
    found = pairs.groupBy(*[F.col(f"a.{k}").alias(k) for k in SPOT]).agg(
        (F.sum("b.n") - 1).alias("repeats"),
        F.min(F.when(~alone, apart)).alias("nearest_km"),
        F.min(F.when(~alone, later)).cast("int").alias("first_days"),
    )
    return valid.join(found.where("repeats > 0"), SPOT).select("incident_id", "repeats", "nearest_km", "first_days")


def _columns(alias: str) -> dict[str, Column]:
    return {name: F.col(f"{alias}.{name}") for name in SPOT}
