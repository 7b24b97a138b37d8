"""Exports built by the test are ingested and read back exactly.

The archives, databases and rows below are made up for the test.
"""

import io
import os
import sqlite3
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.catalog import EXPORT_TABLES
from vitalframe.plans.ingest import ExportIngest, latest_snapshots

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def sqlite_bytes(build, wal=False):
    fd, path = tempfile.mkstemp(suffix=".db")
    os.close(fd)
    con = sqlite3.connect(path)
    build(con)
    con.commit()
    con.close()
    with open(path, "rb") as f:
        data = bytearray(f.read())
    if wal:
        data[18], data[19] = 2, 2
    return bytes(data)


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def steps_db(rows, extra_table=None, energy_alias=False, empty_steps=False, drop_count=False):
    def build(con):
        cols = "row_id INTEGER PRIMARY KEY, uuid BLOB, start_time INTEGER, end_time INTEGER"
        cols += "" if drop_count else ", count INTEGER"
        con.execute(f"CREATE TABLE steps_record_table ({cols}, app_info_id INTEGER)")
        if not empty_steps:
            for r in rows:
                vals = r if not drop_count else r[:3]
                con.execute(f"INSERT INTO steps_record_table (row_id, start_time, end_time"
                            f"{'' if drop_count else ', count'}) VALUES "
                            f"({', '.join('?' * len(vals))})", vals)
        value = "energy" if energy_alias else "active_calories_burned"
        con.execute(f"CREATE TABLE active_calories_burned_record_table (row_id INTEGER, "
                    f"start_time INTEGER, end_time INTEGER, {value} REAL)")
        con.execute("INSERT INTO active_calories_burned_record_table VALUES (1, 10, 20, 5.5)")
        if extra_table:
            con.execute(f"CREATE TABLE {extra_table} (x INTEGER)")
    return build


def path(subject, snapshot, name="export.zip"):
    return f"raw/subject_id={subject}/snapshot_ms={snapshot}/{name}"


@pytest.fixture(scope="module")
def archives(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    good_rows = [(1, 1000, 2000, 10), (2, 3000, 4000, "oops"), (3, None, 5000, None)]
    newer_rows = [(1, 1000, 2000, 11), (4, 6000, 7000, 40)]
    items = [
        (path(7, 100), zip_bytes([("health_connect_export.db", sqlite_bytes(steps_db(good_rows)))])),
        # Newer export of the same person, in WAL mode, in a subfolder, with the
        # active calories stored under "energy".
        (path(7, 200), zip_bytes([("Export/health_connect_export.db",
                                   sqlite_bytes(steps_db(newer_rows, energy_alias=True), wal=True))])),
        # Newest export has an empty steps table: earlier rows stay published.
        (path(7, 300), zip_bytes([("health_connect_export.db",
                                   sqlite_bytes(steps_db([], empty_steps=True)))])),
        # Another person without a count column.
        (path(8, 100), zip_bytes([("health_connect_export.db",
                                   sqlite_bytes(steps_db([(1, 5, 6, 1)], drop_count=True)))])),
        (path(9, 100), b""),
        (path(9, 200), b"not a zip at all"),
        (path(9, 300), zip_bytes([("readme.txt", b"hello")])),
        (path(9, 400), zip_bytes([("health_connect_export.db", b"PK not sqlite")])),
        (path(9, 500, "export.ZIP"), zip_bytes([("health_connect_export.db",
                                                 sqlite_bytes(steps_db(good_rows)))])),
    ]
    rows = [(p, t, len(c), c) for p, c in items]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_manifest(spark, archives):
    root = tempfile.mkdtemp(prefix="roundtrip-")
    manifest = {(r["path"], r["table_name"]): r for r in
                ExportIngest(spark, root).run(archives).collect()}
    steps7 = manifest[(path(7, 100), "steps_record_table")]
    assert (steps7["status"], steps7["row_count"], steps7["bad_cells"]) == ("loaded", 3, 1)
    assert manifest[(path(7, 300), "steps_record_table")]["status"] == "empty"
    assert manifest[(path(7, 100), "weight_record_table")]["status"] == "missing"
    assert manifest[(path(7, 100), "weight_record_table")]["row_count"] is None
    assert list(manifest[(path(7, 100), "weight_record_table")]["missing_columns"]) == \
        EXPORT_TABLES["weight_record_table"].column_names
    active = manifest[(path(7, 200), "active_calories_burned_record_table")]
    assert active["status"] == "loaded" and list(active["missing_columns"]) == []
    steps8 = manifest[(path(8, 100), "steps_record_table")]
    assert list(steps8["missing_columns"]) == ["count"]
    errors = {p: r["error"] for (p, t), r in manifest.items() if r["status"] == "error"}
    assert set(errors) == {path(9, 100), path(9, 200), path(9, 300), path(9, 400)}
    assert all(t is None for (p, t) in manifest if p in errors)
    assert not any(p.endswith(".ZIP") for p, _ in manifest)


def test_published_rows_and_replay(spark, archives):
    root = tempfile.mkdtemp(prefix="roundtrip-")
    ingest = ExportIngest(spark, root)
    ingest.run(archives)
    steps = sorted(tuple(r) for r in ingest.published("steps_record_table")
                   .select("subject_id", "snapshot_ms", "row_id", "start_time", "end_time", "count")
                   .collect())
    # Person 7: export 200 wins (export 300's steps table is empty); the bad cell is NULL.
    assert steps == [(7, 200, 1, 1000, 2000, 11), (7, 200, 4, 6000, 7000, 40),
                     (8, 100, 1, 5, 6, None)]
    active = ingest.published("active_calories_burned_record_table").collect()
    assert {(r["subject_id"], r["snapshot_ms"], r["active_calories_burned"]) for r in active} == \
        {(7, 300, 5.5), (8, 100, 5.5)}
    # Replaying the same archives, and an older export arriving again, changes nothing.
    ingest.run(archives.filter(F.col("path") == path(7, 100)))
    ingest.run(archives)
    again = sorted(tuple(r) for r in ingest.published("steps_record_table")
                   .select("subject_id", "snapshot_ms", "row_id", "start_time", "end_time", "count")
                   .collect())
    assert again == steps
    assert ingest.manifest().count() == ExportIngest(spark, root).manifest().count()


@pytest.mark.parametrize("newest_first", [True, False])
def test_incremental_equals_all_at_once(spark, archives, newest_first):
    one = ExportIngest(spark, tempfile.mkdtemp(prefix="roundtrip-"))
    one.run(archives)
    # Few buckets, so that people share buckets and replacing one keeps the other.
    inc = ExportIngest(spark, tempfile.mkdtemp(prefix="roundtrip-"), buckets=2)
    paths = sorted(r["path"] for r in archives.select("path").collect())
    # Archives land one at a time, newest or oldest first.
    for p in (reversed(paths) if newest_first else paths):
        inc.run(archives.filter(F.col("path") == p))
    for table in ("steps_record_table", "active_calories_burned_record_table"):
        a = sorted(tuple(r) for r in one.published(table).collect())
        b = sorted(tuple(r) for r in inc.published(table).collect())
        assert a == b
    key = ["subject_id", "table_name", "snapshot_ms", "path"]
    assert sorted(tuple(r) for r in latest_snapshots(one.manifest()).select(*key).collect()) == \
        sorted(tuple(r) for r in latest_snapshots(inc.manifest()).select(*key).collect())


def test_new_session_registers_published_tables(spark, archives):
    root = tempfile.mkdtemp(prefix="roundtrip-")
    ExportIngest(spark, root).run(archives)
    other = spark.newSession()
    paths = ExportIngest(other, root, database="health_again").register()
    assert "steps_record_table" in paths
    assert other.table("health_again.steps_record_table").count() == 3


def test_catalog_entries_change_layout(spark, archives):
    from pyspark.sql import functions as G

    from vitalframe.store import VersionedStore
    root = tempfile.mkdtemp(prefix="roundtrip-")
    plain = VersionedStore(spark, f"{root}/plain", database="layouts")
    plain.publish({"steps_record_table": spark.range(3).withColumn("subject_id", G.col("id"))})
    assert spark.table("layouts.steps_record_table").count() == 3
    ingest = ExportIngest(spark, f"{root}/ingest", database="layouts")
    ingest.run(archives)
    assert spark.table("layouts.steps_record_table").count() == 3
    assert ingest.published("steps_record_table").count() == 3
    plain.publish({"steps_record_table": spark.range(5).withColumn("subject_id", G.col("id"))})
    assert spark.table("layouts.steps_record_table").count() == 5
