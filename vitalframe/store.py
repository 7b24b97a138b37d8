"""Versioned Parquet tables with an atomic switch for readers.

Plain Parquet has no transactions and a job cannot overwrite the files it is
reading, so every write goes to a new version folder
``<root>/<table>/v=<version>``.  Once the write has committed, one row per
table is appended to a commit log (``<root>/_commits``) and the catalog entry
is pointed at the new folder with ``ALTER TABLE ... SET LOCATION``.  Readers
therefore see the old or the new version of a table, never a mix, and a new
session re-registers the current versions from the log.

Version names sort in time order and may be given by the caller (a streaming
batch id, say) so that replaying the same step rewrites the same version.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_COLUMN = "subject_bucket"

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_ms", T.LongType()),
])


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there.

    Any other failure is raised: a storage fault must not pass for an empty table.
    """
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def laid_out_by(df: DataFrame, bucket_column: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Rows gathered by bucket and sorted within each file.

    Spark measures the buckets before it writes them: small ones share a task, and
    one that is larger than the advisory partition size, such as a very active
    person's, is split over several tasks and files.
    """
    return df.hint("rebalance", F.col(bucket_column)).sortWithinPartitions(bucket_column, *sort_by)


class VersionedStore:
    """Published tables under ``root``, registered in catalog ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "health"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # ------------------------------------------------------------ writing

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, table: str, df: DataFrame, version: str,
              sort_by: tuple[str, ...] = ()) -> str:
        """Write one table version as ZSTD Parquet (overwriting only that version).

        ``sort_by`` orders rows within each file (for example by person and
        time) so that row-group statistics let later filters skip data.
        """
        path = self.version_path(table, version)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    def write_many(self, tables: dict[str, DataFrame], version: str,
                   sort_by: dict[str, tuple[str, ...]] | None = None,
                   parallel: int = 8) -> dict[str, str]:
        """Write several tables of one version, ``parallel`` Spark jobs at a time.

        Each table is its own job; running them side by side keeps the
        cluster busy while small tables finish.
        """
        sort_by = sort_by or {}

        def one(item):
            name, df = item
            return name, self.write(name, df, version, sort_by.get(name, ()))

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            return dict(pool.map(one, tables.items()))

    def commit(self, paths: dict[str, str], version: str, register: bool = True) -> None:
        """Record new current versions (one log file, so all or none become
        visible), then switch the catalog to them unless ``register`` is off."""
        now = int(time.time() * 1000)
        rows = [(t, version, p, now) for t, p in paths.items()]
        log = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        if register:
            self.register_many(paths)

    def publish(self, tables: dict[str, DataFrame], version: str | None = None) -> dict[str, str]:
        """Write several tables as one version and switch readers to them."""
        version = version or new_version()
        paths = self.write_many(tables, version)
        self.commit(paths, version)
        return paths

    # ------------------------------------------------------------ bucketed tables

    def write_buckets(self, table: str, df: DataFrame, version: str, bucket_column: str,
                      sort_by: tuple[str, ...] = (),
                      buckets: list[int] | None = None) -> dict[str, str]:
        """Write the buckets present in ``df`` as one version; returns
        ``{"<table>/bucket=<b>": path}`` for :meth:`commit`.  Pass ``buckets``
        when the caller knows which buckets ``df`` holds, to skip finding out."""
        root = self.version_path(table, version)
        (laid_out_by(df, bucket_column, sort_by).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(bucket_column).parquet(root))
        if buckets is None:
            buckets = [r[0] for r in df.select(bucket_column).distinct().collect()]
        return {f"{table}/bucket={int(b):05d}": f"{root}/{bucket_column}={int(b)}" for b in buckets}

    def bucket_paths(self, table: str, before: str | None = None) -> dict[int, str]:
        """Newest committed path of every bucket of ``table`` (older than ``before``)."""
        log = read_if_present(self.spark.read.schema(COMMIT_SCHEMA), f"{self.root}/_commits")
        if log is None:
            return {}
        log = log.filter(F.col("table_name").startswith(f"{table}/bucket="))
        if before is not None:
            log = log.filter(F.col("version") < before)
        newest = log.groupBy("table_name").agg(F.max(F.struct("version", "path")).alias("v"))
        return {int(r["table_name"].rsplit("=", 1)[1]): r["v"]["path"] for r in newest.collect()}

    def read_buckets(self, table: str, before: str | None = None) -> DataFrame | None:
        """A bucketed table as of its newest commit (or the last one before
        ``before``); None when it has never been written."""
        paths = list(self.bucket_paths(table, before).values())
        return self.spark.read.parquet(*paths) if paths else None

    def register_buckets(self, table: str, schema: T.StructType, bucket_column: str,
                         paths: dict[int, str]) -> None:
        """Point the partitions of catalog table ``database.table`` (partitioned
        by ``bucket_column``) at the given bucket folders."""
        if not paths:
            return
        name = f"`{self.database}`.`{table}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        existing = self._partition_columns(table)
        if existing is not None and existing != [bucket_column]:
            self._drop_entry(table)
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                             if f.name != bucket_column)
            self.spark.sql(f"CREATE TABLE {name} ({cols}, `{bucket_column}` INT) USING parquet "
                           f"PARTITIONED BY (`{bucket_column}`) "
                           f"LOCATION '{self.root}/{table}/catalog'")
        adds = " ".join(f"PARTITION (`{bucket_column}` = {b}) LOCATION '{p}'"
                        for b, p in sorted(paths.items()))
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {adds}")
        for b, p in sorted(paths.items()):
            self.spark.sql(f"ALTER TABLE {name} PARTITION (`{bucket_column}` = {b}) "
                           f"SET LOCATION '{p}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    # ------------------------------------------------------------ reading

    def current_paths(self) -> dict[str, str]:
        """Newest committed version of every table (one small row per table)."""
        log = read_if_present(self.spark.read.schema(COMMIT_SCHEMA), f"{self.root}/_commits")
        if log is None:
            return {}
        newest = (log.groupBy("table_name")
                  .agg(F.max(F.struct("version", "committed_ms", "path")).alias("v")))
        return {r["table_name"]: r["v"]["path"] for r in newest.collect()}

    def superseded(self) -> DataFrame:
        """Committed folders that are no longer current: ``table_name``, ``version``,
        ``path`` and when they were replaced (``replaced_ms``).

        Readers that started before then may still use them.  Nothing is deleted.
        """
        log = read_if_present(self.spark.read.schema(COMMIT_SCHEMA), f"{self.root}/_commits")
        if log is None:
            log = self.spark.createDataFrame([], COMMIT_SCHEMA)
        # A version written again is one version, committed when that first happened.
        commits = log.groupBy("table_name", "version", "path").agg(F.min("committed_ms").alias("committed_ms"))
        in_time = Window.partitionBy("table_name").orderBy("version")
        return (commits.withColumn("replaced_ms", F.lead("committed_ms").over(in_time))
                .where("replaced_ms IS NOT NULL").select("table_name", "version", "path", "replaced_ms"))

    def read(self, table: str) -> DataFrame:
        """The newest committed version of a table, plain or bucketed."""
        path = self.current_paths().get(table)
        if path is not None:
            return self.spark.read.parquet(path)
        bucketed = self.read_buckets(table)
        if bucketed is None:
            raise KeyError(f"table {table!r} has not been published under {self.root}")
        return bucketed

    def register_many(self, paths: dict[str, str], parallel: int = 8) -> None:
        """Point several catalog tables at new paths, ``parallel`` at a time."""
        if not paths:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(lambda item: self.register(*item, create_database=False), paths.items()))

    def _partition_columns(self, table: str) -> list[str] | None:
        """Partition columns of a catalog table, or None when it does not exist."""
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return None
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}")
                if c.isPartition]

    def _drop_entry(self, table: str) -> None:
        """Drop a catalog entry of the other layout.  The tables are external
        (created with a LOCATION), so no data files are removed."""
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{table}`")

    def register(self, table: str, path: str, create_database: bool = True) -> None:
        """Point catalog table ``database.table`` at ``path``."""
        name = f"`{self.database}`.`{table}`"
        if create_database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if self._partition_columns(table):
            self._drop_entry(table)
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def register_all(self) -> dict[str, str]:
        """Register every current version, plain or bucketed, for a new session."""
        current = self.current_paths()
        plain = {t: p for t, p in current.items() if "/bucket=" not in t}
        self.register_many(plain)
        for table in sorted({t.split("/bucket=")[0] for t in current if "/bucket=" in t}):
            paths = self.bucket_paths(table)
            schema = self.spark.read.parquet(next(iter(paths.values()))).schema
            self.register_buckets(table, schema, BUCKET_COLUMN, paths)
            plain[table] = f"{self.root}/{table}"
        return plain
