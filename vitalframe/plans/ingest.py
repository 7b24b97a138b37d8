"""Export ingestion: landed archives to conformed, published per-person tables.

One run of :class:`ExportIngest`:

1. decodes every landed ``.zip`` archive once (all 19 allow-listed tables) and
   writes the result to a staging folder, partitioned by record kind and table;
2. adds this run's manifest to the manifests of earlier runs and picks, per
   person and table, the newest export whose table loaded
   (:func:`latest_snapshots`);
3. for each table where that choice now falls on an archive of this run,
   replaces those people's rows in the published table (everyone else keeps
   theirs).  Published tables are split into hash buckets of the person and
   every bucket is versioned on its own, so only the buckets holding those
   people are read and rewritten; one commit-log file switches them together
   for readers of the store, and the catalog table's partitions are pointed
   at the new bucket folders;
4. writes this run's manifest last, so a run that dies part-way is simply run
   again under the same version name.

Empty or missing tables never win, so a person's earlier rows stay published;
an archive that fails affects only itself; replaying an archive or landing an
older export later changes nothing that is published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.catalog import EXPORT_TABLES
from vitalframe.operators.snapshots import replace_snapshot
from vitalframe.session import shared_root
from vitalframe.sources.exports import (MANIFEST_COLUMNS, decode_exports, decoded_schema,
                                        manifest_of, rows_of)
from vitalframe.store import BUCKET_COLUMN, VersionedStore, new_version, read_if_present

# Hash buckets of the person in published tables: the unit that a run rewrites.
PUBLISHED_BUCKETS = 64


def subject_bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


MANIFEST_SCHEMA = T.StructType(
    [f for f in decoded_schema(()).fields if f.name in MANIFEST_COLUMNS]
    + [T.StructField("version", T.StringType())])


def latest_snapshots(manifest: DataFrame) -> DataFrame:
    """Per person and table, the loaded export with the greatest ``snapshot_ms``
    (ties to the smaller path).  Exports whose table is empty, missing or in
    error never win.  A ``min`` over ``(-snapshot_ms, path)`` picks the winner
    in one aggregate, whatever the arrival order."""
    best = F.min(F.struct((-F.col("snapshot_ms")).alias("neg"), F.col("path")))
    return (manifest.filter(F.col("status") == "loaded")
            .groupBy("subject_id", "table_name").agg(best.alias("b"))
            .select("subject_id", "table_name", (-F.col("b.neg")).alias("snapshot_ms"),
                    F.col("b.path").alias("path")))


def published_rows(decoded: DataFrame, latest: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` from each person's chosen export."""
    chosen = latest.filter(F.col("table_name") == table).select("subject_id", "path")
    return rows_of(decoded, table).join(chosen, ["subject_id", "path"], "left_semi").drop("path")


class ExportIngest:
    """Incremental ingestion into ``root`` (staging, manifests, published tables)."""

    def __init__(self, spark: SparkSession, root: str, database: str = "health",
                 min_partitions: int | None = None, buckets: int = PUBLISHED_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.store = VersionedStore(spark, f"{self.root}/published", database)
        self.min_partitions = min_partitions or spark.sparkContext.defaultParallelism

    # ------------------------------------------------------------ state

    def _manifests(self, before_version: str | None = None) -> DataFrame | None:
        reader = self.spark.read.option("recursiveFileLookup", "true").schema(MANIFEST_SCHEMA)
        df = read_if_present(reader, f"{self.root}/manifest")
        if df is not None and before_version is not None:
            df = df.filter(F.col("version") < before_version)
        return df

    def manifest(self) -> DataFrame:
        """Every archive's newest manifest rows."""
        df = self._manifests()
        if df is None:
            raise KeyError(f"nothing has been ingested under {self.root}")
        newest = df.groupBy("path").agg(F.max("version").alias("version"))
        return df.join(newest, ["path", "version"], "left_semi").select(*MANIFEST_COLUMNS)

    # ------------------------------------------------------------ one run

    def run(self, archives: DataFrame, version: str | None = None) -> DataFrame:
        """Ingest ``archives`` and return this run's manifest."""
        version = version or new_version()
        staging = f"{self.root}/staged/version={version}"
        decoded = decode_exports(archives, list(EXPORT_TABLES), self.min_partitions)
        decoded.write.mode("overwrite").partitionBy("kind", "table_name").parquet(staging)
        staged = self.spark.read.schema(decoded.schema).parquet(staging)

        batch_manifest = manifest_of(staged)
        earlier = self._manifests(before_version=version)
        every = batch_manifest if earlier is None else (
            earlier.select(*MANIFEST_COLUMNS).unionByName(batch_manifest))
        latest = latest_snapshots(every)
        batch_paths = batch_manifest.filter(F.col("status") == "loaded").select(
            "path", "table_name").distinct()
        # The choice is used once per table below: checkpoint it (to the shared
        # checkpoint folder) so the manifests are aggregated only once.
        shared_root(self.spark)
        changed = latest.join(batch_paths, ["path", "table_name"], "left_semi").checkpoint()
        changed_tables = sorted(r["table_name"] for r in
                                changed.select("table_name").distinct().collect())

        # Published tables are split into hash buckets of the person; only the
        # buckets holding people whose chosen export changed are rewritten.
        touched = (changed.select("table_name", subject_bucket("subject_id", self.buckets)
                                  .alias(BUCKET_COLUMN)).distinct().collect())
        buckets_of: dict[str, list[int]] = {}
        for r in touched:
            buckets_of.setdefault(r["table_name"], []).append(int(r[BUCKET_COLUMN]))

        def publish(table: str) -> tuple[str, dict[str, str], T.StructType]:
            incoming = published_rows(staged, changed, table).withColumn(
                BUCKET_COLUMN, subject_bucket("subject_id", self.buckets))
            before = self.store.bucket_paths(table, before=version)
            old = [before[b] for b in buckets_of[table] if b in before]
            if old:
                current = (self.spark.read.schema(incoming.drop(BUCKET_COLUMN).schema)
                           .parquet(*old).withColumn(BUCKET_COLUMN,
                                                     subject_bucket("subject_id", self.buckets)))
                rows = replace_snapshot(current, incoming)
            else:
                rows = incoming
            time_column = EXPORT_TABLES[table].time_column
            sort_by = ("subject_id", time_column) if time_column else ("subject_id",)
            paths = self.store.write_buckets(table, rows, version, BUCKET_COLUMN, sort_by,
                                             buckets=buckets_of[table])
            return table, paths, rows.schema

        with ThreadPoolExecutor(max_workers=8) as pool:
            results = list(pool.map(publish, changed_tables))
        paths = {k: v for _, written, _ in results for k, v in written.items()}
        if paths:
            self.store.commit(paths, version, register=False)

            def register(result):
                table, written, schema = result
                by_bucket = {int(k.rsplit("=", 1)[1]): v for k, v in written.items()}
                self.store.register_buckets(table, schema, BUCKET_COLUMN, by_bucket)

            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.store.database}`")
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(pool.map(register, results))

        out = f"{self.root}/manifest/{version}"
        batch_manifest = batch_manifest.withColumn("version", F.lit(version))
        batch_manifest.write.mode("overwrite").parquet(out)
        return self.spark.read.schema(batch_manifest.schema).parquet(out).select(*MANIFEST_COLUMNS)

    def erase(self, subject_id: int) -> dict[str, int]:
        """Remove a person from all published tables; returns the rows removed per table.

        Only the bucket that holds the person is rewritten, and only where it has rows of
        theirs.  An export of theirs that lands later is loaded like any other.
        """
        version = new_version()
        key = self.spark.range(1).select(F.lit(subject_id).cast("long").alias("subject_id"))
        bucket = int(key.select(subject_bucket("subject_id", self.buckets)).first()[0])
        removed, paths = {}, {}
        for table in EXPORT_TABLES:
            before = self.store.bucket_paths(table).get(bucket)
            if before is None:
                continue
            rows = self.spark.read.parquet(before)
            theirs = F.col("subject_id").eqNullSafe(F.lit(subject_id))
            count = rows.where(theirs).count()
            if count:
                path = f"{self.store.version_path(table, version)}/{BUCKET_COLUMN}={bucket}"
                rows.where(~theirs).write.mode("overwrite").option("compression", "zstd").parquet(path)
                removed[table], paths[table] = count, path
        if paths:
            self.store.commit({f"{t}/bucket={bucket:05d}": p for t, p in paths.items()}, version, register=False)
            for table, path in paths.items():
                self.store.register_buckets(table, self.spark.read.parquet(path).schema, BUCKET_COLUMN, {bucket: path})
        return removed

    def published(self, table: str) -> DataFrame:
        """The current published rows of an export table (without the bucket column)."""
        return self.store.read(table)

    def register(self) -> dict[str, str]:
        """Register the current version of every published table in this
        session's catalog (the catalog does not outlive a session)."""
        return self.store.register_all()
