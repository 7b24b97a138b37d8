"""Conforming rows from any source to the allow-listed export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.catalog import SPARK_TYPES, export_table
from vitalframe.functions import event_day

# Aggregates per kept value column of a daily summary: totals for amounts,
# minimum / mean / maximum for readings.
SUMMED = {"count", "distance", "active_calories_burned", "energy", "elevation"}


def conform_table(df: DataFrame, table: str, keep: tuple[str, ...] = ("subject_id", "snapshot_ms")
                  ) -> DataFrame:
    """The allow-listed columns of ``table`` in order, with their declared types.

    Values that do not fit the type become NULL (``try_cast``), absent columns
    are typed NULLs, an accepted source alias (active calories stored as
    ``energy``) stands in for a missing column, and every other column is
    dropped.  ``keep`` columns that exist are kept in front.
    """
    spec = export_table(table)
    names = set(df.columns)
    cols = [F.col(c) for c in keep if c in names]
    for col, kind in spec.columns:
        source = col if col in names else spec.aliases.get(col)
        target = SPARK_TYPES[kind]
        if source in names:
            cols.append(F.col(source).try_cast(target).alias(col))
        else:
            cols.append(F.lit(None).cast(target).alias(col))
    return df.select(*cols)


def daily_metric(df: DataFrame, table: str) -> DataFrame:
    """Per person and UTC day of the table's own time column: the row count and,
    per value column, a total (amounts) or min / mean / max (readings)."""
    spec = export_table(table)
    if spec.time_column is None:
        raise ValueError(f"{table} has no time column")
    ids = {"row_id", "parent_key", spec.time_column}
    values = [c for c, kind in spec.columns if c not in ids and kind != "string"
              and not c.endswith(("_time", "_millis", "_offset", "_type", "_index"))]
    aggs = [F.count("*").alias("n")]
    for c in values:
        if c in SUMMED:
            aggs.append(F.sum(c).alias(f"total_{c}"))
        else:
            aggs += [F.min(c).alias(f"min_{c}"), F.avg(c).alias(f"avg_{c}"),
                     F.max(c).alias(f"max_{c}")]
    return (df.filter(F.col(spec.time_column).isNotNull())
            .groupBy("subject_id", event_day(spec.time_column).alias("day")).agg(*aggs))


def limit_results(df: DataFrame, order_by, n: int = 100) -> DataFrame:
    """At most ``n`` rows in a repeatable order (Spark plans a top-k, not a full sort)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols).limit(n)
