"""One plan for all askers gives what separate runs give."""

import json
import re

import pytest
from pyspark.sql import functions as F

from vitalframe.operators import assistant as qa
from vitalframe.operators import everyone
from vitalframe.plans import assistant
from vitalframe.session import new_work_dir

# With ties left open by a statement, only the rows as a set are compared.
ORDERED = [
    "SELECT row_id, count FROM steps_record_table ORDER BY count DESC NULLS FIRST, row_id",
    "SELECT row_id AS r FROM steps_record_table ORDER BY start_time DESC, row_id LIMIT 7",
    "SELECT count AS start_time, row_id FROM steps_record_table ORDER BY start_time, 2",
    "SELECT count % 5 AS k, sum(count) FROM steps_record_table GROUP BY 1 ORDER BY max(start_time) DESC, 1",
    "SELECT 'é𝄞' AS mark, count % 7 AS k FROM steps_record_table GROUP BY 2 HAVING count(*) > 1 ORDER BY count(*) DESC, k",
    "WITH d AS (SELECT floor(start_time / 86400000) AS day, sum(count) AS n FROM steps_record_table GROUP BY 1) "
    "SELECT day, n FROM d ORDER BY n DESC, day LIMIT 3 -- busiest",
    "SELECT a.row_id, w.row_id FROM steps_record_table a JOIN weights w ON a.row_id = w.row_id ORDER BY a.row_id DESC",
    "SELECT row_id FROM steps_record_table WHERE count = (SELECT max(count) FROM steps_record_table) ORDER BY row_id",
]
UNORDERED = [
    "SELECT max(count) AS peak, count(*) FROM steps_record_table",
    "SELECT DISTINCT count % 3 FROM steps_record_table",
    "SELECT row_id FROM steps_record_table WHERE count > 40 UNION ALL SELECT weight FROM weights",
    "SELECT subject_id, row_number() OVER (ORDER BY row_id) FROM steps_record_table WHERE row_id < 9",
    "SELECT 1 AS one", "VALUES (1), (2)",
    "SELECT count(*) FROM weights x WHERE EXISTS (SELECT * FROM steps_record_table s WHERE s.row_id = x.row_id)",
]
PEOPLE = [1, 2, 3, 77]


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up records; nobody has the id 77, and 3 has weights only.
    steps = spark.range(400).selectExpr("IF(id % 3 = 0, 2L, 1L) AS subject_id", "id DIV 2 AS row_id",
                                        "(id * 37) % 1000 * 7200000 AS start_time", "IF(id % 50 = 9, NULL, id * 13 % 101) AS count")
    weights = spark.range(30).selectExpr("id % 3 + 1 AS subject_id", "id AS row_id", "60 + id AS weight")
    folder = new_work_dir(spark, "everyone-test")
    steps.write.parquet(f"{folder}/steps")
    weights.write.parquet(f"{folder}/weights")
    return lambda s: {"steps_record_table": s.read.parquet(f"{folder}/steps"), "weights": s.read.parquet(f"{folder}/weights")}


def test_plan_does_not_grow_with_the_askers(spark, tables):
    session = spark.newSession()
    qa.register_health_views(session, tables(session))

    def plan(people):
        askers = session.range(people).withColumnRenamed("id", "subject_id")
        df, order = everyone.results_of(session, ORDERED[3], ["steps_record_table"], askers)
        text = everyone.packed(df, order, 50)._jdf.queryExecution().optimizedPlan().toString()
        return re.sub(r"#\d+L?|\d+", "", text)

    assert plan(2) == plan(10_000)


def test_an_error_stays_with_the_people_whose_rows_cause_it(spark, tables):
    # Only the second person has the row that can't be read as a number.
    sql = "SELECT CAST(IF(subject_id = 2 AND row_id = 0, 'x', '5') AS INT) AS n FROM steps_record_table"
    nested = f"{sql} WHERE row_id <= (SELECT max(row_id) FROM steps_record_table)"
    bad = "SELECT missing FROM steps_record_table"
    jobs = spark.createDataFrame([(p, s) for s in (sql, nested, bad) for p in PEOPLE], "subject_id long, sql string")
    got = {(r.sql, r.subject_id): r.run_error for r in qa.run_and_pack(spark, jobs, tables).collect()}
    assert len(got) == 12
    assert {k for k, error in got.items() if error} == {(sql, 2), (nested, 2), *((bad, p) for p in PEOPLE)}


def test_all_export_tables_can_be_asked(spark, sf0001):
    weights = assistant.health_tables(spark, sf0001, ["weight_record_table"])["weight_record_table"]
    person = weights.first()["subject_id"]
    sql = "SELECT max(weight) AS kg FROM weight_record_table"
    jobs = spark.createDataFrame([(1, person, "How heavy?", True, sql, True)],
                                 "question_id int, subject_id long, question string, accepted boolean, sql string, allowed boolean")
    r = assistant.pack_results(spark, jobs, sf0001).first()
    assert r["error"] is None and r["row_count"] == 1
    most = weights.where(F.col("subject_id") == person).agg(F.max("weight")).first()[0]
    assert json.loads(r["rows_json"]) == [{"kg": most}]
