"""Plain-Python reading of export archives, for checking the Spark jobs.

It follows the written rules directly (one archive at a time, temporary files,
Python type checks) and shares no code with the package.
"""

from __future__ import annotations

import io
import os
import re
import sqlite3
import tempfile
import zipfile

import duckdb

SUFFIX = "health_connect_export.db"

# Allow-listed tables and kept columns (l = long, d = double, s = string).
ALLOW = {
    "heart_rate_record_series_table": "parent_key:l beats_per_minute:l epoch_millis:l",
    "heart_rate_record_table": "row_id:l start_time:l end_time:l start_zone_offset:l",
    "steps_record_table": "row_id:l start_time:l end_time:l count:l",
    "distance_record_table": "row_id:l start_time:l end_time:l distance:d",
    "active_calories_burned_record_table": "row_id:l start_time:l end_time:l active_calories_burned:d",
    "exercise_session_record_table": "row_id:l start_time:l end_time:l exercise_type:l",
    "sleep_session_record_table": "row_id:l start_time:l end_time:l",
    "sleep_stages_table": "parent_key:l stage_type:l stage_start_time:l stage_end_time:l",
    "weight_record_table": "row_id:l time:l weight:d",
    "resting_heart_rate_record_table": "row_id:l time:l beats_per_minute:l",
    "vo2_max_record_table": "row_id:l start_time:l vo2_max_milliliters_per_minute_per_kilogram:d",
    "application_info_table": "row_id:l package_name:s app_name:s",
    "device_info_table": "row_id:l manufacturer:s model:s type:l",
    "steps_cadence_record_table": "parent_key:l rate:d epoch_millis:l",
    "speed_record_table": "parent_key:l speed:d epoch_millis:l",
    "total_calories_burned_record_table": "row_id:l start_time:l end_time:l energy:d",
    "exercise_route_table": "parent_key:l timestamp_millis:l longitude:d latitude:d altitude:d",
    "elevation_gained_record_table": "row_id:l start_time:l end_time:l elevation:d",
    "exercise_segments_table": "parent_key:l segment_start_time:l segment_end_time:l segment_type:l "
                               "repetitions_count:l weight_grams:d set_index:l",
}
WANTED = {t: [tuple(c.split(":")) for c in spec.split()] for t, spec in ALLOW.items()}


def load_archives(data_dir: str):
    con = duckdb.connect()
    path = os.path.join(data_dir, "export_archives.parquet")
    return con.execute(f"SELECT path, length, content FROM '{path}' ORDER BY path").fetchall()


def ids(path: str):
    s = re.search(r"(?:^|/)subject_id=(-?\d+)/", path)
    m = re.search(r"(?:^|/)snapshot_ms=(-?\d+)/", path)
    return (int(s.group(1)) if s else None, int(m.group(1)) if m else None)


def member_info(content: bytes):
    try:
        names = zipfile.ZipFile(io.BytesIO(content)).namelist()
    except Exception:
        return (False, None, None)
    hits = [n for n in names if n.endswith(SUFFIX)]
    return (True, hits[0] if hits else None, len(hits))


def open_db(content: bytes):
    """(connection, None) or (None, error_kind)."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = zf.namelist()
    except Exception:
        return None, "unreadable_zip"
    hits = [n for n in names if n.endswith(SUFFIX)]
    if not hits:
        return None, "no_member"
    data = zf.read(hits[0])
    fd, tmp = tempfile.mkstemp(suffix=".db")
    with os.fdopen(fd, "wb") as f:
        f.write(data)
    try:
        con = sqlite3.connect(f"file:{tmp}?immutable=1", uri=True)
        con.execute("SELECT * FROM sqlite_master").fetchall()
    except sqlite3.DatabaseError:
        return None, "not_database"
    return con, None


def _fits(kind, v):
    if v is None:
        return True
    if kind == "l":
        return isinstance(v, int)
    if kind == "d":
        return isinstance(v, (int, float))
    return isinstance(v, (str, int, float))


def _convert(kind, v):
    if not _fits(kind, v) or v is None:
        return None
    if kind == "d":
        return float(v)
    if kind == "s":
        return str(v)
    return v


def read_table(con, table):
    """(status, row_count, present, missing, extra, bad_cells, rows) of one table."""
    tables = {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type='table'")}
    wanted = WANTED[table]
    names = [c for c, _ in wanted]
    if table not in tables:
        return ("missing", None, [], names, None, 0, [])
    cols = [r[1] for r in con.execute(f'PRAGMA table_info("{table}")')]
    source = {}
    for c in names:
        if c in cols:
            source[c] = c
        elif table == "active_calories_burned_record_table" and c == "active_calories_burned" \
                and "energy" in cols:
            source[c] = "energy"
    present = [c for c in names if c in source]
    missing = [c for c in names if c not in source]
    extra = sorted(c for c in cols if c not in set(source.values()))
    if not present:
        return ("missing", None, present, missing, extra, 0, [])
    raw = con.execute(f'SELECT * FROM "{table}"').fetchall()
    pos = {c: i for i, c in enumerate(cols)}
    rows, bad = [], 0
    for r in raw:
        out = []
        for c, kind in wanted:
            if c in source:
                v = r[pos[source[c]]]
                if not _fits(kind, v):
                    bad += 1
                out.append(_convert(kind, v))
            else:
                out.append(None)
        rows.append(tuple(out))
    status = "empty" if not rows else "loaded"
    return (status, len(rows), present, missing, extra, bad, rows)


def manifest(data_dir: str):
    """{(path, table_name or None): (status, row_count, missing, bad_cells)} and rows."""
    out, rows = {}, {}
    for path, length, content in load_archives(data_dir):
        if not path.endswith(".zip"):
            continue
        con, err = open_db(content or b"")
        if err:
            out[(path, None)] = ("error", None, None, None)
            continue
        for table in WANTED:
            status, n, present, missing, extra, bad, data = read_table(con, table)
            out[(path, table)] = (status, n, tuple(missing), bad)
            if status == "loaded":
                rows[(path, table)] = data
    return out, rows
