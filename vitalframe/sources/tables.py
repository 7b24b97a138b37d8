"""Reading tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's file source skips files much older than the newest one it has seen.
# Late files matter here, so the age it tolerates exceeds any real date.
ANY_AGE = "1000000d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, in any storage Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.exists(target) and storage.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as a stream.

    A table may be a folder of part files, whose new parts are new input, or a
    single file: then files in ``root`` matching ``glob`` (by default
    ``<name>.parquet``) are new input as they appear.  The schema is taken from
    the files already there.  Files with old modification times count too.
    """
    if glob is None and is_folder(spark, table_path(root, name)):
        root, pattern = table_path(root, name), "*"
    else:
        pattern = glob or f"{name}.parquet"
    schema = (spark.read.option("pathGlobFilter", pattern).parquet(root).schema)
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)
