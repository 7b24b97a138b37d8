"""Telling which stored rows belong to a person who asks to be deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.operators.notices import UPLOAD_ENDPOINT, with_object_name

# Tables whose rows name a person by the folder of an archive, not by a column.
PATH_TABLES = ("export_archives", "object_log")
NOTICE_TABLE = "push_requests"


def names_person(path: Column, subject_id: int) -> Column:
    """Whether a directory of ``path`` is exactly ``subject_id=<id>`` (null paths: false)."""
    return F.coalesce(F.concat(F.lit("/"), path).contains(f"/subject_id={subject_id}/"), F.lit(False))


def without_person(table: str, rows: DataFrame, subject_id: int | None) -> DataFrame:
    """The rows of ``table`` that do not belong to the person.

    Archives and storage events belong to the person whose folder their path names.
    An upload notice belongs to the person whose folder its object name names, also
    when the notice was refused.  All other rows belong to their ``subject_id``.  No
    row belongs to a null ``subject_id``.
    """
    if table in PATH_TABLES:
        return rows.where(~names_person(F.col("path"), subject_id))
    if table == NOTICE_TABLE:
        named = with_object_name(rows, "_object")
        theirs = F.col("endpoint").eqNullSafe(UPLOAD_ENDPOINT) & names_person(F.col("_object"), subject_id)
        return named.where(~theirs).select(*rows.columns)
    return rows.where(~F.coalesce(F.col("subject_id") == F.lit(subject_id).cast("long"), F.lit(False)))
