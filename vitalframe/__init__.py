"""vitalframe: Spark jobs for multi-person wearable-health exports.

People export their phone's health store as a ZIP holding one SQLite database.
This package turns those exports into conformed, versioned Parquet tables, keeps
each person's newest export published, reports freshness and failed loads, and
answers everyday health questions (steps, heart rate, sleep, workouts, calories)
with DataFrame operators and Spark SQL.

Layout:

* ``catalog``     - the table registry: allow-listed export tables, staged tables.
* ``functions``   - Column expressions (days, durations, labels, text cleaning).
* ``sources``     - readers for staged tables, landed archives and SQLite exports.
* ``operators``   - DataFrame-to-DataFrame building blocks.
* ``plans``       - complete jobs, each a function of ``(spark, data_dir)``.
* ``streaming``   - Structured Streaming versions of the ingest and triage jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (archive decoding, model calls) are
# shipped with the task by value, so executors need no installed copy of the
# package; shipping it with --py-files works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["catalog", "functions", "sources", "operators", "plans", "streaming"]
