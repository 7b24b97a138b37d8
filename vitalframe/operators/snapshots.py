"""Choosing which export of a person is current.

Each export is a full rewrite of a person's history, so the rows that count are
those of the person's newest export (greatest ``snapshot_ms``) in a table, with
exact duplicates from a redelivered export counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, by: Sequence[str] = ("subject_id",)) -> DataFrame:
    """One row per ``by`` group with its greatest ``snapshot_ms``.

    The aggregate is computed map-side first, so only one small row per group
    and task is shuffled, however skewed the groups are.
    """
    return df.groupBy(*by).agg(F.max("snapshot_ms").alias("snapshot_ms"))


def current_rows(df: DataFrame, by: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Distinct rows of each group's newest export.

    A left-semi join against :func:`latest_snapshot` keeps the rows of the
    newest export.  The right side holds one row per person, so adaptive
    execution turns the join into a broadcast when its measured size is small.
    Otherwise it splits the partition of a person with very many rows.  It can
    only do so because the rows are then shuffled by all columns: without that
    shuffle, ``dropDuplicates`` would rely on the join's own partitions.

    The number of partitions is given, so that adaptive execution does not merge
    them: it goes by their compressed size, and telling copies apart holds the
    distinct rows of a partition in memory at many times that size.
    """
    keys = [*by, "snapshot_ms"]
    newest = df.join(latest_snapshot(df, by), keys, "left_semi")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return newest.repartition(parts, *newest.columns).dropDuplicates()


def replace_snapshot(current: DataFrame, incoming: DataFrame,
                     by: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Truncate-and-load per person.

    People with incoming rows are replaced by them entirely, even when the new
    export holds fewer records; everybody else keeps their current rows.
    """
    arriving = incoming.select(*by).distinct()
    kept = current.join(arriving, list(by), "left_anti")
    return kept.unionByName(incoming)
