"""Streaming jobs equal their batch results, also when input arrives in pieces
across a stop and a restart from the same checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq

from tests.compare import assert_same_rows, duckdb_frame, sql_text
from vitalframe.operators import notices as notice_ops
from vitalframe.plans import analytics, events, exports
from vitalframe.sources.tables import read_table, stream_table
from vitalframe.streaming import ingest, jobs, notices, steps
from vitalframe.streaming.common import run_to_end

PLAN_DIR = os.path.dirname(analytics.__file__)


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _pieces(data_dir, table, n, key):
    """Split a table into ``n`` files by ``key`` (whole groups per file), in a
    shuffled group order, plus a repeated copy of the first piece."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    keys = sorted(set(t.column(key).to_pylist()), key=lambda v: (hash(str(v)) % 97, str(v)))
    groups = [keys[i::n] for i in range(n)]
    out = []
    for g in groups:
        mask = [v in set(g) for v in t.column(key).to_pylist()]
        out.append(t.filter(mask))
    out.append(out[0])
    return out


def _write_pieces(folder, table, pieces, start, stop):
    for i in range(start, stop):
        pq.write_table(pieces[i], os.path.join(folder, f"{table}-{i:03d}.parquet"))


def test_stream_daily_steps_equals_batch(spark, sf001):
    expected = duckdb_frame(sql_text(os.path.join(PLAN_DIR, "daily_steps.sql")), sf001)
    assert_same_rows(jobs.stream_daily_steps(spark, sf001).toPandas(), expected)


def test_stream_daily_steps_restart_and_replays(spark, odd):
    pieces = _pieces(odd, "step_records", 5, "snapshot_ms")
    src, root = tempfile.mkdtemp(prefix="steps-src-"), tempfile.mkdtemp(prefix="steps-out-")
    _write_pieces(src, "step_records", pieces, 0, 3)
    stream = stream_table(spark, src, "step_records", glob="step_records-*.parquet",
                          max_files_per_trigger=1)
    steps.daily_steps_stream(stream, root)
    _write_pieces(src, "step_records", pieces, 3, len(pieces))
    stream = stream_table(spark, src, "step_records", glob="step_records-*.parquet",
                          max_files_per_trigger=2)
    steps.daily_steps_stream(stream, root)
    expected = duckdb_frame(sql_text(os.path.join(PLAN_DIR, "daily_steps.sql")), odd)
    assert_same_rows(steps.read_daily_steps(spark, root).toPandas(), expected)


def test_stream_drive_changes_restart(spark, sf001):
    pieces = _pieces(sf001, "push_requests", 3, "request_id")[:-1]
    src, root = tempfile.mkdtemp(prefix="push-src-"), tempfile.mkdtemp(prefix="push-out-")
    _write_pieces(src, "push_requests", pieces, 0, 1)
    notices.drive_changes_stream(
        stream_table(spark, src, "push_requests", glob="push_requests-*.parquet"), root)
    _write_pieces(src, "push_requests", pieces, 1, len(pieces))
    notices.drive_changes_stream(
        stream_table(spark, src, "push_requests", glob="push_requests-*.parquet"), root)
    got = notices.read_triage(spark, root).toPandas()
    expected = events.triage_drive_changes(spark, sf001).toPandas()
    assert got["request_id"].is_unique
    assert_same_rows(got[list(expected.columns)], expected)
    queue = spark.read.parquet(f"{root}/fetch_queue").select("request_id").toPandas()
    assert sorted(queue["request_id"]) == sorted(
        expected.loc[expected["action"] == "process", "request_id"])


def test_stream_upload_notices_restart(spark, sf001):
    pieces = _pieces(sf001, "push_requests", 3, "request_id")
    src, root = tempfile.mkdtemp(prefix="up-src-"), tempfile.mkdtemp(prefix="up-out-")
    _write_pieces(src, "push_requests", pieces, 0, 2)
    notices.upload_notices_stream(
        stream_table(spark, src, "push_requests", glob="push_requests-*.parquet"), root)
    _write_pieces(src, "push_requests", pieces, 2, 3)
    notices.upload_notices_stream(
        stream_table(spark, src, "push_requests", glob="push_requests-*.parquet"), root)
    requests = read_table(spark, sf001, "push_requests")
    decoded = notice_ops.process_upload_notices(requests).join(
        requests.select("request_id", "received_at"), "request_id")
    expected = notice_ops.accepted_objects(decoded).toPandas()
    assert_same_rows(notices.read_objects(spark, root).toPandas()[list(expected.columns)],
                     expected)
    queue = notices.read_ingest_queue(spark, root).toPandas()
    assert len(queue) == len(expected) and not queue.duplicated(["bucket", "name"]).any()


def test_stream_ingest_equals_batch(spark, sf001):
    streamed = jobs.stream_ingest_exports(spark, sf001).toPandas()
    batch = exports.ingest_exports(spark, sf001).toPandas()
    for frame in (streamed, batch):
        frame["missing_columns"] = frame["missing_columns"].map(
            lambda v: None if v is None else tuple(v))
        frame["error"] = frame["error"].notna()
    assert_same_rows(streamed, batch)


def test_stream_ingest_restart_keeps_newest_export(spark, sf001):
    archives = pq.read_table(os.path.join(sf001, "export_archives.parquet"))
    src, root = tempfile.mkdtemp(prefix="arch-src-"), tempfile.mkdtemp(prefix="arch-out-")
    # Newer exports land first, older ones after the restart.
    paths = archives.column("path").to_pylist()
    order = sorted(range(len(paths)), key=lambda i: paths[i].split("snapshot_ms=")[-1],
                   reverse=True)
    archives = archives.take(order)
    half = archives.num_rows // 2
    for i, part in enumerate([archives.slice(0, half), archives.slice(half)]):
        pq.write_table(part, os.path.join(src, f"export_archives-{i:03d}.parquet"))
        ingest.ingest_stream(stream_table(spark, src, "export_archives",
                                          glob="export_archives-*.parquet"), root)
    manifest = ingest.read_manifest(spark, root).toPandas()
    batch = exports.ingest_exports(spark, sf001).toPandas()
    key = ["path", "table_name"]
    assert not manifest.duplicated(key).any()
    assert len(manifest) == len(batch)
    published = ingest.ExportIngest(spark, root).published("steps_record_table")
    latest = exports.latest_snapshots(spark, sf001).filter("table_name = 'steps_record_table'")
    got = {r["subject_id"]: r["snapshot_ms"] for r in
           published.groupBy("subject_id").agg({"snapshot_ms": "max"})
           .withColumnRenamed("max(snapshot_ms)", "snapshot_ms").collect()}
    want = {r["subject_id"]: r["snapshot_ms"] for r in latest.collect()}
    assert got == want


def test_batch_runs_and_streams_take_turns_on_one_root(spark, sf001, tmp_path):
    archives = read_table(spark, sf001, "export_archives")
    snapshot = "CAST(regexp_extract(path, 'snapshot_ms=([0-9]+)', 1) AS LONG)"
    middle = archives.selectExpr(f"percentile_approx({snapshot}, 0.5)").first()[0]
    root, src = str(tmp_path / "root"), tmp_path / "export_archives.parquet"
    ingest.ExportIngest(spark, root).run(archives.where(f"{snapshot} <= {middle}"))
    archives.where(f"{snapshot} > {middle}").write.parquet(str(src))
    ingest.ingest_stream(stream_table(spark, str(tmp_path), "export_archives"), root)
    got = {(r[0], r[1]) for r in ingest.ExportIngest(spark, root).published("steps_record_table")
           .select("subject_id", "snapshot_ms").distinct().collect()}
    want = {(r.subject_id, r.snapshot_ms) for r in
            exports.latest_snapshots(spark, sf001).where("table_name = 'steps_record_table'").collect()}
    assert got == want


def test_stream_landed_files_reads_zip_archives(spark, sf001):
    import tempfile as tf

    from vitalframe.sources.archives import read_landed_files, stream_landed_files
    landing = tf.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(sf001, "export_archives.parquet")).to_pylist()
    for row in table:
        target = os.path.join(landing, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(row["content"])
    prefix = "file:" + landing.rstrip("/") + "/"
    batch = read_landed_files(spark, landing, strip_prefix=prefix)
    root = tf.mkdtemp(prefix="landing-out-")
    ingest.ingest_stream(stream_landed_files(spark, landing, strip_prefix=prefix), root)
    streamed = {r["path"] for r in ingest.read_manifest(spark, root).collect()}
    nonempty = {r["path"] for r in batch.collect()}
    # Zero-byte files yield no row in Spark's binary file source.
    assert streamed == nonempty
    assert all(p.startswith("raw/") and p.endswith(".zip") for p in streamed)


def test_stream_of_a_folder_takes_late_files_with_old_dates(spark, tmp_path):
    # Made-up notices: the second part is dated 1970 and lands after a restart.
    from vitalframe.sources.tables import stream_table
    folder, out = tmp_path / "push_requests.parquet", str(tmp_path / "out")

    def run():
        query = (stream_table(spark, str(tmp_path), "push_requests").writeStream.format("parquet")
                 .option("checkpointLocation", f"{out}-checkpoint").trigger(availableNow=True).start(out))
        query.awaitTermination()
        return sorted(r.id for r in spark.read.parquet(out).collect())

    spark.range(3).coalesce(1).write.parquet(str(folder))
    assert run() == [0, 1, 2]
    before = set(folder.glob("*.parquet"))
    spark.range(7, 8).coalesce(1).write.mode("append").parquet(str(folder))
    for new in set(folder.glob("*.parquet")) - before:
        os.utime(new, (0, 0))
    assert run() == [0, 1, 2, 7]


def test_accepted_notices_lead_to_one_load_each(spark, sf001, tmp_path, monkeypatch):
    """Also when the loads stop before their checkpoint, and when an archive lands late."""
    from vitalframe.plans import queue
    from vitalframe.plans.ingest import ExportIngest
    from vitalframe.streaming import uploads
    pieces = _pieces(sf001, "push_requests", 2, "request_id")
    log = read_table(spark, sf001, "object_log").limit(0)
    archives = read_table(spark, sf001, "export_archives")
    src, root = tmp_path / "notices", str(tmp_path / "queue")
    src.mkdir()
    ingest, loads = ExportIngest(spark, str(tmp_path / "store"), "uploads_test"), []
    load = ingest.run

    def counted(df, *rest):
        loads.extend(r.path for r in df.select("path").collect())
        return load(df, *rest)

    monkeypatch.setattr(ingest, "run", counted)

    def run(landed):
        notices.upload_notices_stream(stream_table(spark, str(src), "push_requests", glob="push_requests-*.parquet"), root)
        uploads.load_uploads(root, ingest, landed, log)
        return {r.path: r for r in uploads.read_reports(spark, ingest.root).collect()}

    _write_pieces(str(src), "push_requests", pieces, 0, 1)
    first = {r.path for r in queue.accepted_names(spark.read.parquet(str(src))).where("path LIKE '%.zip'").collect()}
    late = archives.where(archives.path.isin(*first)).orderBy("path").first().path
    seen = run(archives.where(archives.path != late))
    assert seen.keys() == first and seen[late].state == "retry" and late not in loads
    assert any(r.state == "done" for r in seen.values())

    # The queue's commits come again, as after a stop before the checkpoint was written.
    monkeypatch.setattr(uploads, "run_to_end", lambda writer, checkpoint: run_to_end(writer, f"{checkpoint}-again"))
    seen = run(archives)
    assert late in loads and seen[late].failures == 1 + (seen[late].state != "done")
    _write_pieces(str(src), "push_requests", pieces, 1, 3)
    seen = run(archives)
    assert seen.keys() == {r.path for r in queue.accepted_names(read_table(spark, sf001, "push_requests"))
                           .where("path LIKE '%.zip'").collect()}
    assert all(loads.count(p) == 1 for p, r in seen.items() if r.state == "done")


def test_failed_archives_are_tried_again_without_new_files(spark, sf001, tmp_path):
    archives = read_table(spark, sf001, "export_archives")
    archives.write.parquet(str(tmp_path / "export_archives.parquet"))

    def attempts():
        ingest.ingest_stream(stream_table(spark, str(tmp_path), "export_archives"), str(tmp_path / "root"), archives, 3)
        rows = ingest.ExportIngest(spark, str(tmp_path / "root"))._manifests()
        found = rows.groupBy("path").agg({"version": "count", "status": "max"})
        return {r.path for r in rows.where("status = 'error'").collect()}, rows.where("status = 'error'").count(), found.count()

    broken, n, total = attempts()
    assert broken and n == len(broken)
    assert attempts() == (broken, 2 * n, total)
    assert attempts() == attempts() == (broken, 3 * n, total)
