"""Code-to-label mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sleep stage codes that carry a label; other codes are "unknown".
SLEEP_STAGE_LABELS = {1: "awake", 4: "light", 5: "deep", 6: "rem"}

# English weekday names in Spark's dayofweek order (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sleep_stage_label(code) -> Column:
    """Label of a sleep-stage code; other codes are ``unknown``, NULL stays NULL."""
    c = _col(code)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for value, label in SLEEP_STAGE_LABELS.items():
        expr = expr.when(c == value, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def weekday_name(dow) -> Column:
    """English weekday name for a Spark ``dayofweek`` number (1 = Sunday)."""
    c = _col(dow)
    expr = None
    for number, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = (F.when(c == number, F.lit(name)) if expr is None
                else expr.when(c == number, F.lit(name)))
    return expr
