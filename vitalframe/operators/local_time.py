"""People's own local time, from the zone offsets that their records carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions import MS_PER_HOUR
from vitalframe.functions.time import MS_PER_DAY

# Earlier and later than any time that a record can hold as a date.
FIRST_MS, LAST_MS = -(2 ** 50), 2 ** 50


def offset_periods(records: DataFrame) -> DataFrame:
    """Periods ``valid_from`` to ``valid_until`` (both included) of one ``zone_offset`` in seconds.

    An offset holds from its record's start until another one is recorded; the first
    also holds for all time before.  Of records that start together, the one with the
    greatest row_id decides.  Repeats are dropped within each day first, so that only
    changes and one row a day are ever sorted per person.
    """
    at = (records.where("start_time IS NOT NULL AND start_zone_offset IS NOT NULL")
          .groupBy("subject_id", "start_time")
          .agg(F.max_by("start_zone_offset", "row_id").alias("zone_offset")))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("zone_offset").over(Window.partitionBy("subject_id", *group).orderBy("start_time"))
        return rows.withColumn("_before", before).where("NOT zone_offset <=> _before").drop("_before")

    daily = changes(at.withColumn("_day", F.floor(F.col("start_time") / MS_PER_DAY)), "_day").drop("_day")
    in_time = Window.partitionBy("subject_id").orderBy("start_time")
    return changes(daily).select(
        "subject_id", "zone_offset",
        F.when(F.row_number().over(in_time) == 1, F.lit(FIRST_MS)).otherwise(F.col("start_time")).alias("valid_from"),
        F.coalesce(F.lead("start_time").over(in_time) - 1, F.lit(LAST_MS)).alias("valid_until"))


def offsets_by_day(days: DataFrame, periods: DataFrame) -> DataFrame:
    """The ``periods`` of each person cut at the starts of the given UTC ``day`` numbers.

    A moment of a given day lies in exactly one row of its person and day.  People without
    periods get offset 0.  Only days and changes are sorted per person.
    """
    starts = (days.select("subject_id", (F.col("day") * MS_PER_DAY).alias("valid_from"), F.lit(None).alias("zone_offset"))
              .unionByName(periods.select("subject_id", "valid_from", "zone_offset")))
    in_time = Window.partitionBy("subject_id").orderBy("valid_from")
    return starts.select(
        "subject_id", F.floor(F.col("valid_from") / MS_PER_DAY).alias("day"), "valid_from",
        F.coalesce(F.lead("valid_from").over(in_time) - 1, F.lit(LAST_MS)).alias("valid_until"),
        F.coalesce(F.last("zone_offset", ignorenulls=True).over(in_time), F.lit(0)).alias("zone_offset"))


def week_profile(steps: DataFrame, records: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean steps and heart rate per person, local weekday (1 Monday to 7 Sunday) and hour.

    All inputs are current rows.  Steps count wholly where their record starts, and are
    averaged over the local dates of that weekday with any step record.  People whose
    records carry no offset keep UTC.  Rows without a time are left out; a measure
    without values is null.
    """
    nothing = F.lit(None).cast("long")
    points = (steps.select("subject_id", F.col("start_time").alias("at"), F.col("count").alias("steps"),
                           nothing.alias("bpm"), F.lit(True).alias("is_step"))
              .unionByName(samples.select("subject_id", F.col("epoch_millis").alias("at"), nothing.alias("steps"),
                                          F.col("beats_per_minute").alias("bpm"), F.lit(False).alias("is_step")))
              .where(F.col("at").between(FIRST_MS, LAST_MS)).withColumn("day", F.floor(F.col("at") / MS_PER_DAY))
              # The join asks for this too; said here, Spark reads and shuffles the rows once for both uses.
              .where("subject_id IS NOT NULL AND day IS NOT NULL"))
    offsets = offsets_by_day(points.select("subject_id", "day").distinct(), offset_periods(records))
    local = F.col("at") + F.col("zone_offset") * 1000
    # The offsets are the small side: hashing them spares sorting all points.
    hourly = (points.join(offsets.hint("shuffle_hash"), ["subject_id", "day"])
              .where("at BETWEEN valid_from AND valid_until").drop("day")
              .groupBy("subject_id", F.floor(local / MS_PER_DAY).alias("day"),
                       F.pmod(F.floor(local / MS_PER_HOUR), F.lit(24)).cast("int").alias("hour"))
              .agg(F.sum("steps").alias("steps"), F.sum("bpm").alias("bpm"), F.count("bpm").alias("n_bpm"),
                   F.max("is_step").alias("is_step")))
    # Each date with step records is counted at the first hour that has one.
    first_hour = F.min(F.when(F.col("is_step"), F.col("hour"))).over(Window.partitionBy("subject_id", "day"))
    weekly = (hourly.withColumn("date", F.when(F.col("hour") == first_hour, 1).otherwise(0))
              # Day 0 of Unix time was a Thursday.
              .groupBy("subject_id", (F.pmod(F.col("day") + 3, F.lit(7)) + 1).cast("int").alias("weekday"), "hour")
              .agg(*[F.sum(c).alias(c) for c in ("steps", "bpm", "n_bpm", "date")]))
    dates = F.sum("date").over(Window.partitionBy("subject_id", "weekday"))
    return weekly.select("subject_id", "weekday", "hour",
                         F.when(dates > 0, F.col("steps") / dates).alias("avg_steps"),
                         F.when(F.col("n_bpm") > 0, F.col("bpm") / F.col("n_bpm")).alias("avg_bpm"))
