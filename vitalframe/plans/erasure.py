"""Deleting a person: every stored table is written anew without their rows.

Nothing is changed in place.  New versions are committed together, and readers
switch to them; older versions keep the person's rows until the storage's own
retention removes them, and :meth:`VersionedStore.superseded` lists those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import STAGED_TABLES
from vitalframe.functions.paths import subject_id_from_path
from vitalframe.operators.erasure import NOTICE_TABLE, PATH_TABLES, without_person
from vitalframe.plans.publishing import published_rows
from vitalframe.session import new_work_dir
from vitalframe.sources.tables import read_table
from vitalframe.store import VersionedStore, new_version

STORED_TABLES = (*STAGED_TABLES, "health_questions", *PATH_TABLES, NOTICE_TABLE)


def erase_from(tables: dict[str, DataFrame], subject_id: int, kept: VersionedStore,
               published: VersionedStore) -> DataFrame:
    """Write ``tables`` to ``kept`` without the person, publish the current rows of what
    is left, and report rows erased and kept per table.

    Tables without a row of the person are written too and reported with 0.
    """
    version = new_version()
    paths = kept.write_many({t: without_person(t, rows, subject_id) for t, rows in tables.items()}, version)
    kept.commit(paths, version, register=False)
    left = {t: kept.spark.read.schema(tables[t].schema).parquet(p) for t, p in paths.items()}
    current = {}
    for name in tables.keys() & STAGED_TABLES.keys():
        current.update(published_rows(left[name], name))
    published.publish(current, version)

    def report(table: str) -> DataFrame:
        # Only row counts are read, which Parquet keeps in its footers.
        both = tables[table].select(F.lit(0).alias("kept")).unionAll(left[table].select(F.lit(1).alias("kept")))
        return both.agg(F.lit(table).alias("table_name"), (F.count_if(F.col("kept") == 0) - F.count_if(F.col("kept") == 1))
                        .alias("rows_erased"), F.count_if(F.col("kept") == 1).alias("rows_kept"))

    return reduce(DataFrame.unionAll, map(report, tables))


def erase_person(spark: SparkSession, data_dir: str, subject_id: int | None = None) -> DataFrame:
    """Delete everything of one person from the stored and the published tables.

    Without ``subject_id``, the person with the least id among the landed archives.
    """
    tables = {t: read_table(spark, data_dir, t) for t in STORED_TABLES}
    if subject_id is None:
        subject_id = tables["export_archives"].agg(F.min(subject_id_from_path("path"))).first()[0]
    root = new_work_dir(spark, "erase")
    return erase_from(tables, subject_id, VersionedStore(spark, f"{root}/kept"), VersionedStore(spark, f"{root}/published"))
