"""Archive jobs against plain-Python reading of the same archives."""

import os

import pytest

from tests import export_brute_force as ref
from vitalframe.plans import exports

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.fixture(scope="module", params=FOLDERS)
def expected(request):
    data_dir = _dir(request.param)
    m, rows = ref.manifest(data_dir)
    return data_dir, m, rows


def test_list_archives(spark, expected):
    data_dir, _, _ = expected
    got = sorted(tuple(r) for r in exports.list_archives(spark, data_dir)
                 .select("path", "subject_id", "snapshot_ms", "length").collect())
    want = sorted((p, *ref.ids(p), n) for p, n, _ in ref.load_archives(data_dir)
                  if p.endswith(".zip"))
    assert got == want


def test_locate_export_member(spark, expected):
    data_dir, _, _ = expected
    got = {r["path"]: (r["readable"], r["member"], r["member_count"])
           for r in exports.locate_export_member(spark, data_dir).collect()}
    want = {p: ref.member_info(c or b"") for p, _, c in ref.load_archives(data_dir)
            if p.endswith(".zip")}
    assert got == want


def test_failed_exports(spark, expected):
    data_dir, _, _ = expected
    got = {r["path"]: (r["subject_id"], r["snapshot_ms"], r["length"], r["error_kind"])
           for r in exports.failed_exports(spark, data_dir).collect()}
    want = {}
    for p, n, c in ref.load_archives(data_dir):
        if p.endswith(".zip"):
            con, err = ref.open_db(c or b"")
            if err:
                want[p] = (*ref.ids(p), n, err)
    assert got == want
    assert want, "the test data holds broken archives"


def test_ingest_manifest(spark, expected):
    data_dir, want, _ = expected
    got = {}
    for r in exports.ingest_exports(spark, data_dir).collect():
        assert r["subject_id"], r
        if r["status"] == "error":
            assert r["error"] and r["table_name"] is None and r["row_count"] is None
            got[(r["path"], None)] = ("error", None, None, None)
        else:
            got[(r["path"], r["table_name"])] = (r["status"], r["row_count"],
                                                 tuple(r["missing_columns"]), r["bad_cells"])
    assert got == want


def test_schema_drift(spark, expected):
    data_dir, _, _ = expected
    got = {(r["path"], r["table_name"]): (tuple(r["present_columns"]), tuple(r["missing_columns"]),
                                          tuple(r["extra_columns"]))
           for r in exports.export_schema_drift(spark, data_dir).collect()}
    want = {}
    for p, _, c in ref.load_archives(data_dir):
        if not p.endswith(".zip"):
            continue
        con, err = ref.open_db(c or b"")
        if err:
            continue
        tables = {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type='table'")}
        for t in ref.WANTED:
            if t in tables:
                _, _, present, missing, extra, _, _ = ref.read_table(con, t)
                want[(p, t)] = (tuple(present), tuple(missing), tuple(extra))
    assert got == want


@pytest.mark.parametrize("job,table", [("extract_step_rows", "steps_record_table"),
                                       ("extract_active_calories_rows",
                                        "active_calories_burned_record_table")])
def test_extracted_rows(spark, expected, job, table):
    data_dir, _, rows = expected
    got = sorted(tuple(r) for r in getattr(exports, job)(spark, data_dir).collect())
    want = sorted((*ref.ids(p), *row) for (p, t), data in rows.items() if t == table for row in data)
    assert got == want


def _latest(manifest):
    best = {}
    for (path, table), (status, *_rest) in manifest.items():
        if status != "loaded":
            continue
        s, snap = ref.ids(path)
        key = (s, table)
        if key not in best or (-snap, path) < (-best[key][0], best[key][1]):
            best[key] = (snap, path)
    return best


def test_latest_snapshots(spark, expected):
    data_dir, m, _ = expected
    got = {(r["subject_id"], r["table_name"]): (r["snapshot_ms"], r["path"])
           for r in exports.latest_snapshots(spark, data_dir).collect()}
    assert got == _latest(m)


def _published(m, rows, table):
    out = []
    for (s, t), (_, path) in _latest(m).items():
        if t == table:
            out += [(s, row) for row in rows[(path, t)]]
    return out


def test_daily_weight(spark, expected):
    data_dir, m, rows = expected
    import datetime as dt
    groups = {}
    for s, (_, time, weight) in _published(m, rows, "weight_record_table"):
        if time is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=time // 86_400_000)
        groups.setdefault((s, day), []).append(weight)
    want = {}
    for k, ws in groups.items():
        vals = [w for w in ws if w is not None]
        want[k] = (len(vals), min(vals) if vals else None,
                   sum(vals) / len(vals) if vals else None, max(vals) if vals else None)
    got = {(r["subject_id"], r["day"]): (r["n"], r["min_kg"], r["avg_kg"], r["max_kg"])
           for r in exports.daily_weight(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        for a, b in zip(got[k][1:], want[k][1:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_daily_distance(spark, expected):
    data_dir, m, rows = expected
    import datetime as dt
    want = {}
    for s, (_, start, _end, dist) in _published(m, rows, "distance_record_table"):
        if start is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=start // 86_400_000)
        n, total = want.get((s, day), (0, None))
        want[(s, day)] = (n + 1, total if dist is None else (total or 0.0) + dist)
    got = {(r["subject_id"], r["day"]): (r["n"], r["distance_m"])
           for r in exports.daily_distance(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        a, b = got[k][1], want[k][1]
        assert (a is None and b is None) or abs(a - b) < 1e-6


def test_routes_with_session(spark, expected):
    data_dir, m, rows = expected
    sessions = {}
    for s, (row_id, start, end, _type) in _published(m, rows, "exercise_session_record_table"):
        sessions[(s, row_id)] = (start, end)
    want = sorted((s, *pt, *sessions.get((s, pt[0]), (None, None)))
                  for s, pt in _published(m, rows, "exercise_route_table"))
    got = sorted(tuple(r) for r in exports.exercise_routes_with_session(spark, data_dir).collect())
    assert len(got) == len(want)
    assert got == want


def test_text_that_is_not_utf8_is_a_bad_cell(tmp_path):
    # A made-up export with one broken name next to a good one.
    import io
    import sqlite3
    import zipfile

    from vitalframe.catalog import EXPORT_TABLES
    from vitalframe.sources import exports
    table, column = next((t.name, c) for t in EXPORT_TABLES.values() for c, kind in t.columns
                         if kind not in (exports.LONG, exports.DOUBLE))
    con = sqlite3.connect(tmp_path / "export.db")
    con.execute(f'CREATE TABLE "{table}" ("{column}" TEXT)')
    con.execute(f"""INSERT INTO "{table}" VALUES (CAST(X'61ff62' AS TEXT)), ('good')""")
    con.commit()
    con.close()
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.write(tmp_path / "export.db", "health_connect_export.db")
    opened = exports.open_export(packed.getvalue())
    _, _, sources, _, _, rows, bad = exports._profile(opened, {table}, table)
    assert (rows, bad) == (2, 1)
    place = EXPORT_TABLES[table].column_names.index(column)
    assert [r[place] for r in opened.execute(exports._select_sql(table, sources))] == [None, "good"]


def test_damaged_database_yields_only_its_error(tmp_path):
    # A made-up export whose last step rows lie in a page that was overwritten.
    import io
    import sqlite3
    import zipfile

    from vitalframe.sources import exports
    con = sqlite3.connect(tmp_path / "export.db")
    con.execute("CREATE TABLE steps_record_table (row_id INTEGER, start_time INTEGER, end_time INTEGER, count INTEGER)")
    con.executemany("INSERT INTO steps_record_table VALUES (?, ?, ?, ?)", [(i, i, i, i) for i in range(60_000)])
    con.commit()
    con.close()
    data = bytearray((tmp_path / "export.db").read_bytes())
    ids = {"path": "a.zip", "subject_id": 1, "snapshot_ms": 2}

    def decoded():
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            z.writestr("health_connect_export.db", bytes(data))
        batcher = exports._Batcher(["steps_record_table"])
        return list(exports.decode_archive(batcher, ids, packed.getvalue()))

    assert [b.num_rows for b in decoded()[1:]] == [50_000, 10_000]
    data[-4096:] = b"\xff" * 4096
    only, = decoded()
    assert only.column("kind").to_pylist() == ["error"] and only.column("error_kind").to_pylist() == ["not_database"]


def test_daily_metric(spark, expected):
    data_dir, m, rows = expected
    import datetime as dt
    groups = {}
    for table, time_at, value_at in [("elevation_gained_record_table", 1, 3), ("speed_record_table", 2, 1),
                                     ("steps_cadence_record_table", 2, 1), ("vo2_max_record_table", 1, 2)]:
        for s, row in _published(m, rows, table):
            if row[time_at] is not None:
                day = dt.date(1970, 1, 1) + dt.timedelta(days=row[time_at] // 86_400_000)
                groups.setdefault((table, s, day), []).append(row[value_at])
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in exports.daily_metric(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        v = [x for x in values if x is not None]
        total = sum(v) if v and key[0].startswith("elevation") else None
        want = (len(v), min(v), sum(v) / len(v), max(v), total) if v else (0, None, None, None, None)
        assert got[key] == pytest.approx(want)


def test_workout_route_summary(spark, expected):
    import math
    data_dir, m, rows = expected
    kinds = {(s, row[0]): row[3] for s, row in _published(m, rows, "exercise_session_record_table")}
    routes = {}
    for s, (key, time, lon, lat, alt) in _published(m, rows, "exercise_route_table"):
        if None not in (key, time, lon, lat) and abs(lat) <= 90 and abs(lon) <= 180:
            routes.setdefault((s, key), []).append((time, lon, lat, alt))
    got = {(r[0], r[1]): tuple(r[2:]) for r in exports.workout_route_summary(spark, data_dir).collect()}
    assert got.keys() == routes.keys()

    def unit(p):
        lon, lat = math.radians(p[1]), math.radians(p[2])
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    for key, points in routes.items():
        points.sort(key=lambda p: (*p[:3], p[3] is not None, p[3] or 0))
        metres = sum(2 * 6_371_000 * math.asin(min(1, math.dist(unit(a), unit(b)) / 2)) for a, b in zip(points, points[1:]))
        heights = [p[3] for p in points if p[3] is not None]
        ascent = sum(max(0, b - a) for a, b in zip(heights, heights[1:])) if heights else None
        want = (kinds.get(key), len(points), points[0][0], points[-1][0], metres, ascent)
        assert got[key] == pytest.approx(want, rel=1e-6, abs=1e-3)


def test_queued_exports_are_loaded_and_counted(spark, expected, tmp_path):
    data_dir, m, _ = expected
    from pyspark.sql import functions as F

    from vitalframe.operators.notices import process_upload_notices
    from vitalframe.plans.ingest import ExportIngest
    from vitalframe.plans.queue import load_queue
    requests, log, archives = (spark.read.parquet(f"{data_dir}/{t}.parquet")
                               for t in ("push_requests", "object_log", "export_archives"))
    named = {r.name for r in process_upload_notices(requests).where("outcome = 'accepted'").collect()}
    tried = {}
    for r in log.where(F.col("action").isin("load_ok", "load_failed")).collect():
        tried.setdefault(r.path, []).append(r.action)
    ingest = ExportIngest(spark, str(tmp_path / "store"), "queue_test")
    for _ in range(2):
        queue = {p for p in named | tried.keys() if p.endswith(".zip")
                 and "load_ok" not in tried.get(p, []) and len(tried.get(p, [])) < 5}
        want = {}
        for p in queue:
            tables = [v[0] for (path, _), v in m.items() if path == p]
            ok = bool(tables) and "error" not in tables
            tried.setdefault(p, []).append("load_ok" if ok else "load_failed")
            failures = tried[p].count("load_failed")
            want[p] = (p in named, failures, "done" if ok else "dead" if failures >= 5 else "retry",
                       tables.count("loaded") if ok else None, not ok)
        got = {r.path: (r.notified, r.failures, r.state, r.tables_loaded, bool(r.error))
               for r in load_queue(ingest, requests, log, archives).collect()}
        assert got == want and want
    dead = {p for p, actions in tried.items() if "load_ok" not in actions and len(actions) >= 5}
    assert {r.path for r in ingest.store.read("quarantine").collect()} == dead
