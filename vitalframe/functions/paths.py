"""Ids carried in archive paths such as ``raw/subject_id=7/snapshot_ms=1700/export.zip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_long_value(path, key: str) -> Column:
    """The integer in a ``key=<digits>`` directory name of ``path``, else NULL."""
    digits = F.regexp_extract(_col(path), rf"(?:^|/){key}=(-?[0-9]+)/", 1)
    return F.when(digits != "", digits.try_cast("long"))


def subject_id_from_path(path) -> Column:
    return path_long_value(path, "subject_id")


def snapshot_ms_from_path(path) -> Column:
    return path_long_value(path, "snapshot_ms")
