"""Object-store housekeeping over the storage audit log (``object_log``).

Nothing here deletes anything: the operators select expired objects, classify
load attempts, and reconcile landed archives with the log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Retention in days per storage zone; objects in other zones never expire.
RETENTION_DAYS = {"raw": 90, "parquet": 30, "dead_letter": 7}

# Load failures after which an archive is not offered again.
MAX_ATTEMPTS = 5

MICROS_PER_DAY = 86_400_000_000


def _as_of_micros(as_of_ts) -> int:
    if isinstance(as_of_ts, (int, float)):
        return int(as_of_ts) * 1000
    if isinstance(as_of_ts, str):
        as_of_ts = _dt.datetime.fromisoformat(as_of_ts.replace("Z", "+00:00"))
    if as_of_ts.tzinfo is None:
        as_of_ts = as_of_ts.replace(tzinfo=_dt.timezone.utc)
    return int(as_of_ts.timestamp()) * 1_000_000 + as_of_ts.microsecond


def expired_objects(log: DataFrame, as_of_ts, retention_days: dict[str, int] | None = None
                    ) -> DataFrame:
    """Created objects at least their zone's retention old at ``as_of_ts``.

    ``as_of_ts`` is Unix milliseconds or a datetime/ISO string.  The policy is a
    handful of literals folded into one CASE expression, so no join is needed.
    """
    policy = retention_days or RETENTION_DAYS
    keep = None
    for zone, days in policy.items():
        keep = (F.when(F.col("zone") == zone, F.lit(days)) if keep is None
                else keep.when(F.col("zone") == zone, F.lit(days)))
    age_us = F.lit(_as_of_micros(as_of_ts)) - F.unix_micros(F.col("at"))
    created = log.filter(F.col("action") == "created")
    return (created.select("log_id", "path", "zone", "at", keep.alias("_keep_days"),
                           age_us.alias("_age_us"))
            .filter(F.col("_keep_days").isNotNull()
                    & (F.col("_age_us") >= F.col("_keep_days").cast("long") * MICROS_PER_DAY))
            .select("log_id", "path", "zone", "at",
                    F.floor(F.col("_age_us") / F.lit(MICROS_PER_DAY)).alias("age_days")))


def dead_letter_states(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per archive path: ``done`` after any success, ``dead`` after
    ``max_attempts`` failures, else ``retry``; with the latest error."""
    attempts = log.filter(F.col("action").isin("load_ok", "load_failed"))
    failed = F.col("action") == "load_failed"
    last_failure = F.max(F.when(failed, F.struct("at", "log_id", "error")))
    per_path = attempts.groupBy("path").agg(
        F.count_if(failed).alias("failures"),
        F.bool_or(F.col("action") == "load_ok").alias("_ok"),
        last_failure.alias("_last"),
        F.max("at").alias("last_attempt"))
    state = (F.when(F.col("_ok"), F.lit("done"))
             .when(F.col("failures") >= max_attempts, F.lit("dead"))
             .otherwise(F.lit("retry")))
    return per_path.select("path", state.alias("state"), "failures",
                           F.col("_last.error").alias("last_error"), "last_attempt")


def reconcile_archives(archives: DataFrame, log: DataFrame) -> DataFrame:
    """Landed archives against the log: skipped, never logged or never loaded.

    Each side is reduced to one row per path (the log by a partial aggregate)
    before a single full outer join on the path.
    """
    landed = (archives.filter(F.col("path").endswith(".zip"))
              .select("path", F.lit(True).alias("landed"),
                      (F.col("length") == 0).alias("zero_bytes")))
    logged = log.groupBy("path").agg(
        F.bool_or((F.col("action") == "created") & (F.col("zone") == "raw")).alias("logged"),
        F.bool_or(F.col("action") == "load_ok").alias("loaded_ok"),
        F.bool_or((F.col("zone") == "raw") & F.col("path").endswith(".zip")).alias("_raw_zip"))
    both = landed.join(logged, "path", "full")
    both = both.filter(F.coalesce(F.col("landed"), F.lit(False))
                       | F.coalesce(F.col("_raw_zip"), F.lit(False)))
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in
             ("landed", "zero_bytes", "logged", "loaded_ok")}
    problem = (F.when(~flags["landed"], F.lit("not_landed"))
               .when(~flags["logged"], F.lit("not_logged"))
               .when(flags["zero_bytes"], F.lit("empty_file"))
               .when(~flags["loaded_ok"], F.lit("never_loaded")))
    return both.select("path", *[v.alias(k) for k, v in flags.items()], problem.alias("problem"))
