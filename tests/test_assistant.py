"""Question cleaning, reply fences, the statement gate and result packing."""

import json
import os
import uuid

import pytest

from tests.compare import duckdb_frame
from vitalframe.operators import assistant as qa
from vitalframe.plans import assistant
from vitalframe.session import shared_root

# Unicode White_Space code points.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def trim(text):
    return None if text is None else text.strip(WHITE_SPACE)


def expected_sql(reply):
    if reply is None:
        return None
    r = trim(reply)
    if "```" in r:
        piece = r.split("```")[1]
        if piece[:3].lower() == "sql":
            piece = piece[3:]
        return trim(piece)
    return r


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strip_code_fences_on_stored_replies(spark, folder):
    got = {r["question_id"]: r["sql"] for r in
           assistant.strip_code_fences(spark, _dir(folder)).collect()}
    rows = duckdb_frame("SELECT question_id, sql_reply FROM health_questions", _dir(folder))
    want = {int(r.question_id): expected_sql(None if r.sql_reply is None else str(r.sql_reply))
            for r in rows.itertuples()}
    assert got == want


def test_strip_code_fences_edge_replies(spark):
    # Made-up model replies.
    replies = [None, "", "   ", "SELECT 1", "sql\nSELECT 1", "```sql\nSELECT 1\n```",
               "```SQL\nSELECT 2;\n```", "Here:\n```sql\nSELECT 3\n```\nDone.", "```\nSELECT 4",
               "```sql SELECT 5``` and ```sql SELECT 6```", " ```Sql\tSELECT 7 ```\n",
               "```", "``` ```", "text only ``", "``sql``"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)],
                               "question_id long, sql_reply string")
    got = {r["question_id"]: r["sql"] for r in qa.strip_code_fences(df).collect()}
    assert got == {i: expected_sql(r) for i, r in enumerate(replies)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_questions(spark, folder):
    got = {r["question_id"]: (r["subject_id"], r["question"], r["accepted"]) for r in
           assistant.clean_questions(spark, _dir(folder)).collect()}
    rows = duckdb_frame("SELECT question_id, subject_id, question FROM health_questions",
                        _dir(folder))
    want = {}
    for r in rows.itertuples():
        q = trim(None if r.question is None else str(r.question))
        want[int(r.question_id)] = (int(r.subject_id), q, bool(q))
    assert got == want


GATE_CASES = {
    "SELECT 1": True,
    "SELECT 1;": True,
    "SELECT 1;  \n": True,
    "WITH a AS (SELECT 1 AS x) SELECT x FROM a": True,
    "VALUES (1), (2)": True,
    "SELECT * FROM table_that_does_not_exist": True,
    "select count(*) from steps_record_table -- trailing comment": True,
    "SELECT * FROM steps_record_table ORDER BY 1 LIMIT 2": True,
    "TABLE steps_record_table": False,
    "table steps_record_table ORDER BY 1 LIMIT 2;": False,
    "SELECT 1;;": False,
    "SELECT 1; SELECT 2": False,
    "sql\nSELECT 1": False,
    "DROP TABLE steps_record_table": False,
    "DELETE FROM steps_record_table": False,
    "INSERT INTO sleep_stages_table VALUES (1, 5, 0, 1)": False,
    "UPDATE t SET a = 1": False,
    "CREATE TABLE t (a INT)": False,
    "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a": False,
    "SELECT 1) UNION (SELECT 2": False,
    "": False,
    "   ": False,
    None: False,
}


def test_gate_cases(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(GATE_CASES)],
                               "question_id long, sql string")
    got = {r["question_id"]: r["allowed"] for r in qa.statement_gate(spark, df).collect()}
    assert got == {i: v for i, v in enumerate(GATE_CASES.values())}


def test_gate_refuses_writes_in_stored_replies(spark, sf001):
    gate = assistant.sql_statement_gate(spark, sf001)
    fenced = assistant.strip_code_fences(spark, sf001)
    rows = gate.join(fenced, "question_id").collect()
    for r in rows:
        text = (r["sql"] or "").lstrip().upper()
        if text.startswith(("DROP", "DELETE", "INSERT", "UPDATE", "CREATE")):
            assert not r["allowed"], r
    assert any(r["allowed"] for r in rows)


def test_run_sql_caps_rows_and_filters_person(spark, sf001):
    tables = assistant.health_tables(spark, sf001)
    everyone = qa.run_sql(spark, "SELECT subject_id, row_id FROM steps_record_table",
                          tables, limit=None)
    person = everyone.select("subject_id").first()["subject_id"]
    capped = qa.run_sql(spark, "SELECT subject_id, row_id FROM steps_record_table", tables)
    assert capped.count() == min(100, everyone.count())
    mine = qa.run_sql(spark, "SELECT DISTINCT subject_id FROM steps_record_table", tables,
                      subject_id=person)
    assert [r[0] for r in mine.collect()] == [person]
    with pytest.raises(ValueError):
        qa.run_sql(spark, "DROP TABLE steps_record_table", tables)


def test_pack_matches_direct_run(spark, sf001):
    packed = assistant.pack_question_results(spark, sf001).collect()
    tables = assistant.health_tables(spark, sf001)
    checked = 0
    for r in packed:
        if r["error"] is not None:
            assert r["row_count"] == 0 and r["rows_json"] == "[]"
            continue
        direct = qa.run_sql(spark, r["sql"], tables, subject_id=r["subject_id"], limit=None).collect()
        assert r["row_count"] == len(direct)
        assert len(json.loads(r["rows_json"])) == min(50, len(direct))
        checked += 1
        if checked >= 5:
            break
    assert checked > 0


def test_generate_and_narrate_fail_per_question(spark):
    # Made-up questions; the model fails for one of them.
    rows = [(1, 10, "how many steps?"), (2, 11, " how many steps?\n"), (3, 12, "fail me"),
            (4, 13, "   "), (5, 14, None)]
    questions = spark.createDataFrame(rows, "question_id long, subject_id long, question string")

    def factory():
        def model(request):
            if "fail me" in request["question"]:
                raise RuntimeError("model unavailable")
            return "```sql\nSELECT 1 AS one\n```"
        return model

    got = {r["question_id"]: (r["sql"], r["error"]) for r in
           qa.generate_sql(questions, factory).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == ("SELECT 1 AS one", None) and got[2] == got[1]
    assert got[3][0] is None and "model unavailable" in got[3][1]

    packed = spark.createDataFrame([(1, "q1", "[]"), (2, "fail me", "[]")],
                                   "question_id long, question string, rows_json string")
    answers = {r["question_id"]: (r["answer"], r["error"]) for r in
               qa.narrate_results(packed, factory).collect()}
    assert answers[1][1] is None and answers[1][0]
    assert answers[2][0] is None and "model unavailable" in answers[2][1]


def test_schema_context_names_every_table():
    text = qa.schema_context()
    from vitalframe.catalog import EXPORT_TABLES
    assert all(name in text for name in EXPORT_TABLES)


def test_packed_count_covers_the_whole_result(spark):
    # Made-up steps: 130 rows for one person, none for the other.
    rows = spark.range(130).selectExpr("1L AS subject_id", "id AS row_id", "id AS count")
    jobs = spark.createDataFrame([(s, "SELECT row_id FROM steps_record_table ORDER BY row_id DESC") for s in (1, 2)],
                                 "subject_id long, sql string")
    path = f"{shared_root(spark)}/packed-count-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    got = {r["subject_id"]: r for r in qa.run_and_pack(
        spark, jobs, lambda s: {"steps_record_table": s.read.parquet(path)}).collect()}
    assert got[1]["row_count"] == 130 and got[2]["row_count"] == 0
    assert [r["row_id"] for r in json.loads(got[1]["rows_json"])] == list(range(129, 79, -1))


@pytest.mark.parametrize("sql", [
    "SELECT * FROM health.step_records", "SELECT * FROM parquet.`/data/steps`", "SELECT * FROM other_table",
    "SELECT (SELECT max(count) FROM health.step_records) FROM steps_record_table",
    "WITH a AS (SELECT * FROM health.step_records) SELECT * FROM a", "SELECT * FROM identifier('health.step_records')",
    "SELECT 1 WHERE EXISTS (SELECT * FROM health.step_records)", "SELECT Reflect('java.lang.System', 'getenv', 'HOME')"])
def test_only_health_views_can_be_read(spark, sql):
    session = spark.newSession()
    session.sql("CREATE TABLE IF NOT EXISTS other_table (x INT) USING parquet")
    steps = {"steps_record_table": session.createDataFrame([(1, 5)], "subject_id long, count long")}
    with pytest.raises(ValueError):
        qa.run_sql(session, sql, steps)
    own = "WITH a AS (SELECT * FROM Steps_Record_Table) SELECT count FROM a JOIN range(2)"
    assert qa.run_sql(session, own, steps, subject_id=1).count() == 2


def test_narration_keeps_earlier_errors_and_uses_several_tasks(spark):
    packed = spark.createDataFrame([(i, "how far?", "[]", "refused" if i == 3 else None) for i in range(12)],
                                   "question_id long, question string, rows_json string, error string")

    def factory():
        from pyspark import TaskContext
        part = str(TaskContext.get().partitionId())
        return lambda request: part

    got = {r["question_id"]: r for r in qa.narrate_results(packed, factory, partitions=4).collect()}
    assert len(got) == 12 and got[3]["answer"] is None and got[3]["error"] == "refused"
    assert len({r["answer"] for r in got.values() if r["answer"]}) > 1
