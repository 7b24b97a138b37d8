"""Decoding export databases on the executors.

A SQLite file cannot be split, so one archive is one unit of work.  Each task
opens its archives in memory (the member is deserialised into an in-memory
SQLite connection; no local scratch files), profiles every allow-listed table
and streams the wanted rows out as Arrow batches.  All type checks and
conversions run inside SQLite's own SQL engine, so Python only moves finished
values.

One pass over an archive yields everything ingestion needs, tagged by ``kind``:

* ``error`` - one row for an archive that cannot be read, with ``error_kind``
  ``unreadable_zip``, ``no_member`` or ``not_database``;
* ``table`` - one manifest row per allow-listed table: status, row count,
  present, missing and extra columns, cells whose stored value does not fit;
* ``row``   - the conformed rows of the requested tables, one struct column
  per table (NULL outside that table's rows).

An archive that fails part-way contributes only its error row, never a part of
its rows.
"""

from __future__ import annotations

import io
import sqlite3
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.catalog import (DOUBLE, EXPORT_MEMBER_SUFFIX, EXPORT_TABLES, LONG, STRING,
                                export_table)
from vitalframe.sources.archives import landed_archives, spread

SQLITE_MAGIC = b"SQLite format 3\x00"
FETCH_ROWS = 50_000

UNREADABLE_ZIP, NO_MEMBER, NOT_DATABASE = "unreadable_zip", "no_member", "not_database"

_ARROW = {LONG: pa.int64(), DOUBLE: pa.float64(), STRING: pa.string()}
_SPARK = {LONG: T.LongType(), DOUBLE: T.DoubleType(), STRING: T.StringType()}

# SQLite storage classes each kept type accepts; anything else is a bad cell.
_FITS = {LONG: ("integer",), DOUBLE: ("integer", "real"), STRING: ("text", "integer", "real")}


class ArchiveError(Exception):
    def __init__(self, kind: str, detail: str):
        super().__init__(f"{kind}: {detail}")
        self.kind = kind


def _manifest_fields() -> list[T.StructField]:
    return [
        T.StructField("path", T.StringType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("snapshot_ms", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_present", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("present_columns", T.ArrayType(T.StringType())),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("extra_columns", T.ArrayType(T.StringType())),
        T.StructField("bad_cells", T.LongType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error", T.StringType()),
    ]


def decoded_schema(tables: Sequence[str]) -> T.StructType:
    """Schema of :func:`decode_exports` output for the requested tables."""
    fields = _manifest_fields()
    for name in tables:
        fields.append(T.StructField(name, T.StructType(
            [T.StructField(c, _SPARK[t]) for c, t in export_table(name).columns])))
    return T.StructType(fields)


def _arrow_schema(tables: Sequence[str]) -> pa.Schema:
    fields = [
        pa.field("path", pa.string()), pa.field("subject_id", pa.int64()),
        pa.field("snapshot_ms", pa.int64()), pa.field("kind", pa.string()),
        pa.field("table_name", pa.string()), pa.field("table_present", pa.bool_()),
        pa.field("status", pa.string()), pa.field("row_count", pa.int64()),
        pa.field("present_columns", pa.list_(pa.string())),
        pa.field("missing_columns", pa.list_(pa.string())),
        pa.field("extra_columns", pa.list_(pa.string())),
        pa.field("bad_cells", pa.int64()), pa.field("error_kind", pa.string()),
        pa.field("error", pa.string()),
    ]
    for name in tables:
        fields.append(pa.field(name, pa.struct(
            [pa.field(c, _ARROW[t]) for c, t in export_table(name).columns])))
    return pa.schema(fields)


# ------------------------------------------------------------------ one archive

def open_export(content: bytes | None, suffix: str = EXPORT_MEMBER_SUFFIX) -> sqlite3.Connection:
    """In-memory SQLite connection on the archive's first matching member."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content or b""))
        names = zf.namelist()
    except Exception as exc:
        raise ArchiveError(UNREADABLE_ZIP, str(exc) or type(exc).__name__) from None
    member = next((n for n in names if n.endswith(suffix)), None)
    if member is None:
        raise ArchiveError(NO_MEMBER, f"no member ending {suffix}")
    try:
        data = bytearray(zf.read(member))
    except Exception as exc:
        raise ArchiveError(UNREADABLE_ZIP, f"{member}: {exc}") from None
    if not data.startswith(SQLITE_MAGIC) or len(data) < 100:
        raise ArchiveError(NOT_DATABASE, f"{member} is not a SQLite database")
    # Bytes 18-19 name the journal mode; a WAL-mode file is read as a plain
    # rollback-journal file, which is equivalent for an immutable copy.
    if data[18] == 2 or data[19] == 2:
        data[18], data[19] = 1, 1
    con = sqlite3.connect(":memory:")
    con.text_factory = _text_or_none
    con.create_function("is_text", 1, lambda data: _text_or_none(data) is not None, deterministic=True)
    try:
        con.deserialize(bytes(data))
        con.execute("SELECT name FROM sqlite_master").fetchall()
    except sqlite3.Error as exc:
        con.close()
        raise ArchiveError(NOT_DATABASE, f"{member}: {exc}") from None
    return con


def _text_or_none(data: bytes) -> str | None:
    """A text cell, or None when its bytes are not UTF-8."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _profile(con: sqlite3.Connection, existing_tables: set[str], name: str):
    """(present, source names, missing, extra, row_count, bad_cells) of one table."""
    table = EXPORT_TABLES[name]
    if name not in existing_tables:
        return False, [], {}, table.column_names, [], None, 0
    columns = [r[1] for r in con.execute(f"PRAGMA table_info({_quote(name)})")]
    have = set(columns)
    sources = {}
    for col in table.column_names:
        if col in have:
            sources[col] = col
        elif table.aliases.get(col) in have:
            sources[col] = table.aliases[col]
    present = [c for c in table.column_names if c in sources]
    missing = [c for c in table.column_names if c not in sources]
    used = set(sources.values())
    extra = sorted(c for c in columns if c not in used)
    if not present:
        return True, present, sources, missing, extra, None, 0
    kinds = dict(table.columns)
    checks = [f"(typeof({_quote(src)}) NOT IN ('null', {', '.join(repr(k) for k in _FITS[kinds[col]])}))"
              for col, src in sources.items()]
    checks += [f"(typeof({_quote(src)}) = 'text' AND NOT is_text(CAST({_quote(src)} AS BLOB)))"
               for col, src in sources.items() if kinds[col] not in (LONG, DOUBLE)]
    # The greatest values are not used; finding them reads every cell.
    greatest = ", ".join(f"max({_quote(src)})" for src in sources.values())
    n, bad, *_ = con.execute(f"SELECT count(*), total({' + '.join(checks)}), {greatest} FROM {_quote(name)}"
                             ).fetchone()
    return True, present, sources, missing, extra, int(n), int(bad or 0)


def _select_sql(name: str, sources: dict[str, str]) -> str:
    exprs = []
    for col, kind in EXPORT_TABLES[name].columns:
        src = sources.get(col)
        if src is None:
            exprs.append("NULL")
            continue
        q = _quote(src)
        if kind == LONG:
            exprs.append(f"CASE WHEN typeof({q}) = 'integer' THEN {q} END")
        elif kind == DOUBLE:
            exprs.append(f"CASE WHEN typeof({q}) IN ('integer', 'real') THEN CAST({q} AS REAL) END")
        else:
            exprs.append(f"CASE WHEN typeof({q}) IN ('text', 'integer', 'real') "
                         f"THEN CAST({q} AS TEXT) END")
    return f"SELECT {', '.join(exprs)} FROM {_quote(name)}"


class _Batcher:
    """Builds Arrow batches of the decoded schema."""

    def __init__(self, tables: Sequence[str]):
        self.tables = list(tables)
        self.schema = _arrow_schema(tables)
        self._struct_types = {t: self.schema.field(t).type for t in self.tables}

    def manifest(self, rows: list[dict]) -> pa.RecordBatch:
        n = len(rows)
        cols = {f.name: [r.get(f.name) for r in rows] for f in self.schema
                if f.name not in self._struct_types}
        arrays = [pa.array(cols[f.name], f.type) if f.name in cols else pa.nulls(n, f.type)
                  for f in self.schema]
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)

    def rows(self, ids: dict, name: str, values: list[tuple]) -> pa.RecordBatch:
        n = len(values)
        struct_type = self._struct_types[name]
        columns = list(zip(*values)) if values else [[] for _ in struct_type]
        children = [pa.array(list(c), struct_type.field(i).type) for i, c in enumerate(columns)]
        data = pa.StructArray.from_arrays(children, fields=list(struct_type))
        arrays = []
        for f in self.schema:
            if f.name == name:
                arrays.append(data)
            elif f.name in ("path", "subject_id", "snapshot_ms"):
                arrays.append(pa.array([ids[f.name]] * n, f.type))
            elif f.name == "kind":
                arrays.append(pa.array(["row"] * n, f.type))
            elif f.name == "table_name":
                arrays.append(pa.array([name] * n, f.type))
            else:
                arrays.append(pa.nulls(n, f.type))
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def decode_archive(batcher: _Batcher, ids: dict, content: bytes | None) -> Iterator[pa.RecordBatch]:
    """The output batches of one archive as they are read, or just its error row.

    Profiling reads every wanted cell, so a damaged database shows before the
    first row is passed on.
    """
    def error(kind: str, text: str) -> pa.RecordBatch:
        return batcher.manifest([{**ids, "kind": "error", "status": "error", "error_kind": kind, "error": text}])

    try:
        con = open_export(content)
    except ArchiveError as exc:
        yield error(exc.kind, str(exc))
        return
    with closing(con):
        manifest, wanted = [], {}
        try:
            existing = {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}
            for name in EXPORT_TABLES:
                present_table, present, sources, missing, extra, n, bad = _profile(con, existing, name)
                status = "missing" if not present else ("empty" if n == 0 else "loaded")
                manifest.append({**ids, "kind": "table", "table_name": name,
                                 "table_present": present_table, "status": status,
                                 "row_count": n if present else None,
                                 "present_columns": present, "missing_columns": missing,
                                 "extra_columns": extra, "bad_cells": bad})
                if status == "loaded" and name in batcher.tables:
                    wanted[name] = sources
        except sqlite3.Error as exc:
            yield error(NOT_DATABASE, f"{NOT_DATABASE}: {exc}")
            return
        yield batcher.manifest(manifest)
        for name, sources in wanted.items():
            cur = con.execute(_select_sql(name, sources))
            while chunk := cur.fetchmany(FETCH_ROWS):
                yield batcher.rows(ids, name, chunk)


def _decode_batches(batches: Iterable[pa.RecordBatch], tables: Sequence[str]
                    ) -> Iterator[pa.RecordBatch]:
    batcher = _Batcher(tables)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        subjects = batch.column("subject_id").to_pylist()
        snapshots = batch.column("snapshot_ms").to_pylist()
        content = batch.column("content")
        for i, path in enumerate(paths):
            ids = {"path": path, "subject_id": subjects[i], "snapshot_ms": snapshots[i]}
            yield from decode_archive(batcher, ids, content[i].as_py())


# ------------------------------------------------------------------ Spark side

def decode_exports(archives: DataFrame, tables: Sequence[str] = (),
                   min_partitions: int = 8) -> DataFrame:
    """Decode every landed ``.zip`` archive once (see the module docstring).

    ``tables`` names the allow-listed tables whose rows are wanted; with none,
    only the manifest and error rows are produced.
    """
    tables = [export_table(t).name for t in tables]
    src = spread(landed_archives(archives).select("path", "subject_id", "snapshot_ms", "content"),
                 min_partitions)
    return src.mapInArrow(lambda it: _decode_batches(it, tables), decoded_schema(tables))


MANIFEST_COLUMNS = ["path", "subject_id", "snapshot_ms", "table_name", "status", "row_count",
                    "missing_columns", "bad_cells", "error"]


def manifest_of(decoded: DataFrame) -> DataFrame:
    """Load manifest: one row per archive and table, or one error row."""
    return decoded.filter(F.col("kind") != "row").select(*MANIFEST_COLUMNS)


def rows_of(decoded: DataFrame, table: str) -> DataFrame:
    """Conformed rows of one table with the archive they came from."""
    cols = export_table(table).column_names
    return (decoded.filter((F.col("kind") == "row") & (F.col("table_name") == table))
            .select("path", "subject_id", "snapshot_ms", *[F.col(f"{table}.{c}").alias(c)
                                                           for c in cols]))


def failed_exports(decoded: DataFrame, archives: DataFrame) -> DataFrame:
    """Landed archives that cannot be read, with the kind of failure."""
    errors = decoded.filter(F.col("kind") == "error").select("path", "subject_id",
                                                             "snapshot_ms", "error_kind")
    lengths = landed_archives(archives).select("path", "length")
    return errors.join(lengths, "path").select("path", "subject_id", "snapshot_ms", "length",
                                               "error_kind")


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Present, missing and extra columns per loadable archive and present table."""
    return decoded.filter((F.col("kind") == "table") & F.col("table_present")).select(
        "path", "table_name", "present_columns", "missing_columns", "extra_columns")
