"""Length and ascent of recorded GPS routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def route_summary(points: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distance, ascent and time range of each route, with its workout's type.

    A route is all usable points of one person and workout (``parent_key``) in time
    order: points without workout or time, or off the globe, are left out.  Ascent
    skips points without altitude and is null when none has one.  A workout's
    points are walked in one sorted task, which may spill.
    """
    usable = points.where(F.col("parent_key").isNotNull() & F.col("timestamp_millis").isNotNull()
                          & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    walk = (Window.partitionBy("subject_id", "parent_key")
            .orderBy("timestamp_millis", "longitude", "latitude", "altitude"))
    earlier = walk.rowsBetween(Window.unboundedPreceding, -1)
    steps = usable.select(
        "*", F.lag("latitude").over(walk).alias("_latitude"), F.lag("longitude").over(walk).alias("_longitude"),
        F.last("altitude", ignorenulls=True).over(earlier).alias("_altitude"))

    def half_sine_square(a: str, b: str):
        return F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)

    chord = (half_sine_square("latitude", "_latitude")
             + F.cos(F.radians("latitude")) * F.cos(F.radians("_latitude")) * half_sine_square("longitude", "_longitude"))
    # Rounding may lift the chord of opposite points above 1; a first point has none.
    distance = F.when(chord.isNotNull(), 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))
    rise = F.when(F.col("altitude").isNotNull(), F.greatest(F.col("altitude") - F.col("_altitude"), F.lit(0.0)))
    routes = steps.groupBy("subject_id", F.col("parent_key").alias("row_id")).agg(
        F.count("*").alias("points"), F.min("timestamp_millis").alias("first_ms"),
        F.max("timestamp_millis").alias("last_ms"), F.coalesce(F.sum(distance), F.lit(0.0)).alias("distance_m"),
        F.sum(rise).alias("ascent_m"))
    types = sessions.groupBy("subject_id", "row_id").agg(F.min("exercise_type").alias("exercise_type"))
    return routes.join(types, ["subject_id", "row_id"], "left").select(
        "subject_id", "row_id", "exercise_type", "points", "first_ms", "last_ms", "distance_m", "ascent_m")
