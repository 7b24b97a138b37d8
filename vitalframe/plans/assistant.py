"""Question-answering jobs over the stored questions and the health tables.

``answer_questions`` and ``generate_sql`` take a caller-supplied model factory
(see :mod:`vitalframe.operators.assistant`); the other jobs need no model and
work from the replies stored with each question.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import EXPORT_TABLES, STAGED_TABLES
from vitalframe.operators import assistant as qa
from vitalframe.plans import exports
from vitalframe.plans.publishing import published_rows
from vitalframe.session import new_work_dir, shared_root
from vitalframe.sources.tables import read_table

# Dashboard statement used by the ad-hoc SQL job: each person's daily steps.
DASHBOARD_SQL = """
WITH d AS (
  SELECT subject_id, date_from_unix_date(CAST(floor(start_time / 86400000) AS INT)) AS day,
         SUM(count) AS steps
  FROM steps_record_table
  WHERE start_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT subject_id, day, steps FROM d ORDER BY steps DESC, subject_id, day
"""

# Buckets of the per-person copy of the health tables used to run questions.
QUESTION_BUCKETS = 16


def health_tables(spark: SparkSession, data_dir: str, names: Collection[str] = tuple(EXPORT_TABLES)) -> dict[str, DataFrame]:
    """Current rows of export tables by name, ``subject_id`` first.

    Tables that are not staged, such as weight and distance, are read from the landed
    archives, once for all that ``names`` has of them.
    """
    out = {}
    for name, staged in STAGED_TABLES.items():
        for table, rows in published_rows(read_table(spark, data_dir, name), name).items():
            out[staged.published_as or table] = rows.drop("snapshot_ms", "source_table")
    archived = [n for n in names if n not in out]
    if archived:
        out |= {n: rows.drop("snapshot_ms", "path") for n, rows in exports.published(spark, data_dir, archived).items()}
    return {n: out[n] for n in names}


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_questions")


def strip_code_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL text inside each stored model reply."""
    return qa.strip_code_fences(_questions(spark, data_dir))


def clean_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed questions, with blank or absent ones rejected."""
    return qa.clean_questions(_questions(spark, data_dir))


def sql_statement_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored replies are single read-only queries that may run."""
    return qa.statement_gate(spark, qa.strip_code_fences(_questions(spark, data_dir)))


def run_sql(spark: SparkSession, data_dir: str, sql: str = DASHBOARD_SQL,
            subject_id: int | None = None, limit: int | None = qa.DEFAULT_LIMIT) -> DataFrame:
    """A read-only statement (by default the dashboard statement) over the
    current rows, optionally for one person, capped at ``limit`` rows.

    It runs in a separate session with UTC days, so the views it registers
    never replace tables or views of the caller's session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    tables = health_tables(session, data_dir, qa.referenced_tables(EXPORT_TABLES, [sql]))
    return qa.run_sql(session, sql, tables, subject_id, limit)


def question_jobs(spark: SparkSession, questions: DataFrame, sql: DataFrame) -> DataFrame:
    """Accepted questions with their SQL and whether it may run.

    ``sql`` has ``question_id, sql``.
    """
    cleaned = qa.clean_questions(questions)
    gate = qa.statement_gate(spark, sql)
    return (cleaned.join(sql, "question_id", "left").join(gate, "question_id", "left")
            .select("question_id", "subject_id", "question", "accepted", "sql",
                    F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed")))


def pack_results(spark: SparkSession, jobs: DataFrame, data_dir: str) -> DataFrame:
    """Run each accepted, allowed question's SQL for its asker and pack it.

    Output per question: ``row_count`` and ``rows_json`` (first 50 rows); a
    question that cannot run gets ``[]``, 0 and the reason in ``error``.
    """
    runnable = jobs.filter(F.col("accepted") & F.col("allowed"))
    named = runnable.agg(*[F.max(F.lower("sql").contains(t)).alias(t) for t in EXPORT_TABLES]).first()
    tables = health_tables(spark, data_dir, [t for t in EXPORT_TABLES if named[t]])
    paths = qa.stage_tables(tables, new_work_dir(spark, "questions"), QUESTION_BUCKETS)
    packed = qa.run_and_pack(spark, runnable,
                             lambda s: {name: s.read.parquet(p) for name, p in paths.items()},
                             buckets=QUESTION_BUCKETS)
    joined = jobs.join(packed, ["subject_id", "sql"], "left")
    reason = (F.when(~F.col("accepted"), F.lit("question rejected"))
              .when(~F.col("allowed"), F.lit("statement refused"))
              .otherwise(F.col("run_error")))
    ok = F.col("accepted") & F.col("allowed") & F.col("run_error").isNull()
    return joined.select("question_id", "subject_id", "question", "sql",
                         F.when(ok, F.col("row_count")).otherwise(F.lit(0)).alias("row_count"),
                         F.when(ok, F.col("rows_json")).otherwise(F.lit("[]")).alias("rows_json"),
                         reason.alias("error"))


def pack_question_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed results of every stored question, running its stored reply."""
    questions = _questions(spark, data_dir)
    jobs = question_jobs(spark, questions, qa.strip_code_fences(questions))
    return pack_results(spark, jobs, data_dir)


def answer_questions(spark: SparkSession, data_dir: str, model_factory: qa.ModelFactory,
                     context_columns: tuple[str, ...] = ()) -> DataFrame:
    """Answer every stored question end to end with the given model.

    Clean the question, ask the model for SQL (once per distinct question,
    with ``context_columns`` of its first asker in the request),
    gate and run it for the asker, pack the rows, then ask the model for a
    short answer.  Generated SQL is checkpointed before it is used, because
    a retried task would ask the model again and could get another reply.
    """
    shared_root(spark)
    questions = _questions(spark, data_dir)
    generated = qa.generate_sql(questions, model_factory, context_columns).checkpoint(eager=True)
    jobs = question_jobs(spark, questions, generated.select("question_id", "sql"))
    packed = pack_results(spark, jobs, data_dir)
    gen_errors = generated.select("question_id", F.col("error").alias("model_error"))
    packed = packed.join(gen_errors, "question_id", "left").withColumn(
        "error", F.coalesce("model_error", "error")).drop("model_error")
    return qa.narrate_results(packed, model_factory).select(
        "question_id", "subject_id", "question", "sql", "row_count", "rows_json", "answer", "error")
