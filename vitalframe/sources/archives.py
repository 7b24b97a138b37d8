"""Landed export archives.

An archive is a ZIP whose member ending in ``health_connect_export.db`` holds a
SQLite database.  Archives land under
``raw/subject_id=<id>/snapshot_ms=<ms>/export.zip``; the person and the export's
snapshot time come from those directory names.

Archives arrive either as a table with ``path, modification_time, length,
content`` or straight from storage through Spark's ``binaryFile`` source, which
:func:`read_landed_files` renames to the same columns.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.catalog import EXPORT_MEMBER_SUFFIX
from vitalframe.functions import snapshot_ms_from_path, subject_id_from_path
from vitalframe.sources.tables import ANY_AGE

ARCHIVE_SUFFIX = ".zip"

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def read_landed_files(spark: SparkSession, landing_root: str, strip_prefix: str = "") -> DataFrame:
    """Archives straight from storage, one row per ``.zip`` file (case-sensitive).

    ``strip_prefix`` removes a leading part of each path so that paths look like
    ``raw/subject_id=.../export.zip``.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", "*" + ARCHIVE_SUFFIX)
          .option("recursiveFileLookup", "true").load(landing_root))
    path = F.col("path")
    if strip_prefix:
        path = F.when(path.startswith(strip_prefix),
                      F.substring(path, len(strip_prefix) + 1, 1 << 30)).otherwise(path)
    return df.select(path.alias("path"), F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def stream_landed_files(spark: SparkSession, landing_root: str, strip_prefix: str = "",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives as a stream of files landing under ``landing_root``.

    Only ``.zip`` names count.  A file is offered once its write is complete
    (the file source lists committed files), however old its modification time.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*" + ARCHIVE_SUFFIX)
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(landing_root)
    path = F.col("path")
    if strip_prefix:
        path = F.when(path.startswith(strip_prefix),
                      F.substring(path, len(strip_prefix) + 1, 1 << 30)).otherwise(path)
    return df.select(path.alias("path"), F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def landed_archives(archives: DataFrame) -> DataFrame:
    """Archives whose name ends ``.zip`` exactly, with ids parsed from the path."""
    return (archives.filter(F.col("path").endswith(ARCHIVE_SUFFIX))
            .withColumns({"subject_id": subject_id_from_path("path"),
                          "snapshot_ms": snapshot_ms_from_path("path")}))


def list_archives(archives: DataFrame) -> DataFrame:
    """One row per landed ``.zip`` archive, zero-byte ones included."""
    return landed_archives(archives).select("path", "subject_id", "snapshot_ms", "length",
                                            "modification_time")


def spread(archives: DataFrame, min_partitions: int) -> DataFrame:
    """Give decoding at least ``min_partitions`` tasks.

    Decoding is CPU-bound per archive, so a table holding many small archives in
    one file is spread round-robin before it; input that already has enough
    partitions (such as a ``binaryFile`` scan) is left as it is.
    """
    if archives.rdd.getNumPartitions() >= min_partitions:
        return archives
    return archives.repartition(min_partitions)


MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_count", T.LongType()),
])


def find_member(content: bytes, suffix: str = EXPORT_MEMBER_SUFFIX):
    """(readable, first matching member name, number of matches) of one ZIP.

    Only the ZIP's central directory is read; names keep the archive's order.
    """
    try:
        names = zipfile.ZipFile(io.BytesIO(content)).namelist()
    except Exception:
        return False, None, None
    matches = [n for n in names if n.endswith(suffix)]
    return True, (matches[0] if matches else None), len(matches)


def _locate_batches(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        # One archive's bytes at a time, so a batch never sits in Python whole.
        found = [find_member(contents[i].as_py() or b"") for i in range(len(paths))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()),
             pa.array([f[0] for f in found], pa.bool_()),
             pa.array([f[1] for f in found], pa.string()),
             pa.array([f[2] for f in found], pa.int64())],
            names=["path", "readable", "member", "member_count"])


def locate_export_member(archives: DataFrame, min_partitions: int = 8) -> DataFrame:
    """The database member ingestion would read from each landed archive."""
    src = spread(landed_archives(archives).select("path", "content"), min_partitions)
    return src.mapInArrow(_locate_batches, MEMBER_SCHEMA)
