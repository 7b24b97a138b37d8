"""Which daily measures of a person move together."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("active_kcal", "avg_bpm", "resting_bpm", "sleep_hours", "steps", "total_kcal")


def daily_correlations(summary: DataFrame, metrics: tuple[str, ...] = METRICS, min_pairs: int = 3) -> DataFrame:
    """Pearson's correlation of every two metrics on the same day and on successive days.

    ``summary`` has one row per person and ``day``.  On the same day each two different
    metrics are paired once, in alphabetical order; for the day after (``lag_days`` 1)
    all ordered pairs count, a metric with itself included.  Days on which either value
    is missing are skipped.  The result is null if one side never changes.
    """
    next_day = Window.partitionBy("subject_id").orderBy("day")
    values = F.struct(*metrics)
    days = summary.select("subject_id", values.alias("same"), F.when(
        F.lead("day").over(next_day) == F.date_add("day", 1), F.lead(values).over(next_day)).alias("after"))

    def pair(a: str, b: str, lag: int):
        other = F.col("after" if lag else "same")[b]
        return F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.lit(lag).alias("lag_days"),
                        F.col("same")[a].cast("double").alias("x"), other.cast("double").alias("y"))

    pairs = F.array(*[pair(a, b, 0) for a, b in combinations(sorted(metrics), 2)],
                    *[pair(a, b, 1) for a, b in product(sorted(metrics), repeat=2)])
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (days.select("subject_id", F.inline(pairs)).where("x IS NOT NULL AND y IS NOT NULL")
            .groupBy("subject_id", "metric_a", "metric_b", "lag_days")
            .agg(F.count("*").alias("n"), F.when(varied, correlation).alias("correlation"))
            .where(F.col("n") >= min_pairs))
