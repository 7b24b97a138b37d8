"""Deleting a person from stored and published tables."""

import base64
import json
import os

import pytest

from tests.compare import duckdb_frame
from vitalframe.operators.erasure import without_person
from vitalframe.plans.erasure import STORED_TABLES, erase_from, erase_person
from vitalframe.plans.ingest import ExportIngest
from vitalframe.session import new_work_dir
from vitalframe.sources.tables import read_table
from vitalframe.store import VersionedStore


def theirs(table, row, person):
    """Plain statement of whom a row belongs to."""
    folder = f"subject_id={person}"
    if table in ("export_archives", "object_log"):
        return folder in row["path"].split("/")[:-1]
    if table != "push_requests":
        return row["subject_id"] == person
    try:
        name = json.loads(base64.b64decode(json.loads(row["body"])["message"]["data"]))["name"]
        return row["endpoint"] == "/" and folder in name.split("/")[:-1]
    except (ValueError, TypeError, KeyError, AttributeError):
        return False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_rows_of_one_person_go(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    person = min(int(p.split("subject_id=")[1].split("/")[0]) for p in
                 duckdb_frame("SELECT path FROM export_archives WHERE path LIKE '%subject_id=%'", data_dir)["path"])
    want = {}
    for table in STORED_TABLES:
        rows = [r.asDict() for r in read_table(spark, data_dir, table).collect()]
        gone = sum(theirs(table, r, person) for r in rows)
        want[table] = (gone, len(rows) - gone)
    got = {r.table_name: (r.rows_erased, r.rows_kept) for r in erase_person(spark, data_dir).collect()}
    assert got == want and sum(gone for gone, _ in want.values())


def test_second_run_erases_nothing_and_others_stay(spark, sf0001):
    person = read_table(spark, sf0001, "step_records").first().subject_id
    root = new_work_dir(spark, "test-erase")
    first, second, published = (VersionedStore(spark, f"{root}/{n}", "erased") for n in ("first", "second", "published"))
    tables = {t: read_table(spark, sf0001, t) for t in ("step_records", "calorie_records", "health_questions")}
    assert all(r.rows_erased for r in erase_from(tables, person, first, published).collect() if r.table_name != "health_questions")
    left = {t: first.read(t) for t in tables}
    for t, rows in tables.items():
        assert rows.where(f"subject_id <> {person}").exceptAll(left[t]).isEmpty()
    assert spark.table("erased.step_records").where(f"subject_id = {person}").isEmpty()
    assert not spark.table("erased.step_records").isEmpty()
    again = erase_from(left, person, second, published).collect()
    assert {r.table_name: (r.rows_erased, r.rows_kept) for r in again} == {t: (0, rows.count()) for t, rows in left.items()}


def test_longer_ids_and_refused_notices(spark):
    # Made-up notices and paths.
    def body(event):
        return json.dumps({"message": {"data": base64.b64encode(json.dumps(event).encode()).decode()}})

    rows = [(1, "/", body({"name": "raw/subject_id=7/x.txt"})), (2, "/", body({"name": "raw/subject_id=70/x.zip", "bucket": "b"})),
            (3, "/webhook", body({"name": "raw/subject_id=7/x.zip"})), (4, None, None), (5, "/", body({"name": "subject_id=7"})),
            (6, "/", body({"name": "subject_id=7/y", "bucket": 3}))]
    notices = spark.createDataFrame(rows, "request_id long, endpoint string, body string")
    assert [r.request_id for r in without_person("push_requests", notices, 7).collect()] == [2, 3, 4, 5]
    people = spark.createDataFrame([(7,), (None,), (70,)], "subject_id long")
    assert [r[0] for r in without_person("step_records", people, 7).collect()] == [None, 70]
    assert without_person("step_records", people, None).count() == 3


def test_erased_from_ingested_tables(spark, sf0001):
    ingest = ExportIngest(spark, new_work_dir(spark, "test-erase-ingest"), database="erased_ingest", buckets=2)
    ingest.run(read_table(spark, sf0001, "export_archives"))
    before = ingest.published("steps_record_table")
    person = before.first().subject_id
    others = before.where(f"subject_id <> {person}")
    assert ingest.store.superseded().isEmpty()
    removed = ingest.erase(person)
    assert removed["steps_record_table"] == before.where(f"subject_id = {person}").count()
    after = ingest.published("steps_record_table")
    assert after.where(f"subject_id = {person}").isEmpty()
    assert others.exceptAll(after.select(*others.columns)).isEmpty() and after.count() == others.count()
    assert spark.table("erased_ingest.steps_record_table").count() == after.count()
    assert {r.table_name.split("/")[0] for r in ingest.store.superseded().collect()} == set(removed)
    assert ingest.erase(person) == {}
