"""Question answering over the published health tables.

The flow for a batch of stored questions is

    clean -> ask a model for SQL -> strip fences -> gate -> run -> pack -> narrate

The two model steps call a caller-supplied model, batched per partition with
``mapInPandas``; a failing call only marks its own question.  Only the driver can
submit Spark SQL, so each distinct statement becomes one Spark plan that serves
everybody who asks it, several of them in flight at once.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.catalog import EXPORT_TABLES
from vitalframe.functions import clean_question, question_accepted, strip_code_fence
from vitalframe.operators import everyone
from vitalframe.session import new_work_dir
from vitalframe.store import laid_out_by

# A model takes one request and returns the reply text.  A factory builds one
# model (one client) per partition, so connections are reused across rows.
Model = Callable[[dict], str]
ModelFactory = Callable[[], Model]

DEFAULT_LIMIT = 100
PACKED_ROWS = 50
GATED_AT_ONCE = 10_000
SQL_TEMPERATURE, SQL_MAX_TOKENS = 0.1, 500
ANSWER_TEMPERATURE, ANSWER_MAX_TOKENS = 0.7, 300


# ------------------------------------------------------------------ text steps

def clean_questions(questions: DataFrame) -> DataFrame:
    """Trim each question; a blank or absent question is not accepted."""
    q = clean_question(F.col("question"))
    return questions.select("question_id", "subject_id", q.alias("question"),
                            question_accepted(q).alias("accepted"))


def strip_code_fences(questions: DataFrame) -> DataFrame:
    """The SQL text inside each stored model reply."""
    return questions.select("question_id", strip_code_fence(F.col("sql_reply")).alias("sql"))


_TRAILING_SEMICOLON = re.compile(r";\s*\Z")
_AROUND_QUERY = ("UnresolvedWith", "GlobalLimit", "LocalLimit", "Offset", "Sort")


def is_read_only_query(spark: SparkSession, text: str | None) -> bool:
    """True when ``text`` is one statement that Spark parses as a query.

    SELECT, WITH ... SELECT and VALUES pass, optionally followed by one ``;``;
    ``TABLE name`` does not.
    The text is parsed twice with EXPLAIN, which plans but never runs a
    statement: once on its own (so it must be a single complete statement)
    and once wrapped as a subquery (where only a query parses).  Missing
    tables do not matter because only parse errors refuse.
    """
    if text is None or not text.strip():
        return False
    body = _TRAILING_SEMICOLON.sub("", text, count=1)
    if not body.strip():
        return False
    for candidate in (body, f"SELECT * FROM (\n{body}\n) AS gated_query"):
        try:
            spark.sql(f"EXPLAIN {candidate}")
        except ParseException:
            return False
        except Exception:
            continue
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(body)
    while plan.nodeName() in _AROUND_QUERY:
        plan = plan.children().apply(0)
    return plan.nodeName() != "UnresolvedRelation"


def statement_gate(spark: SparkSession, statements: DataFrame) -> DataFrame:
    """``allowed`` for each row of ``statements`` (columns ``question_id, sql``).

    Spark's parser runs on the driver, so the distinct statements (not the
    rows) are checked there, ``GATED_AT_ONCE`` at a time, and the verdicts
    written and joined back.
    """
    schema = "sql string, allowed boolean"
    path = new_work_dir(spark, "gate")
    distinct = (r["sql"] for r in statements.select("sql").where("sql IS NOT NULL").distinct().toLocalIterator())
    with ThreadPoolExecutor(max_workers=8) as pool:
        more = True
        while more:
            part = list(islice(distinct, GATED_AT_ONCE))
            verdicts = list(zip(part, pool.map(lambda s: is_read_only_query(spark, s), part)))
            spark.createDataFrame(verdicts, schema).write.mode("append").parquet(path)
            more = len(part) == GATED_AT_ONCE
    checked = spark.read.schema(schema).parquet(path)
    return (statements.join(checked, statements["sql"].eqNullSafe(checked["sql"]), "left")
            .select(statements["question_id"],
                    F.coalesce(checked["allowed"], F.lit(False)).alias("allowed")))


# ------------------------------------------------------------------ running SQL

BUCKET_COLUMN = "subject_bucket"


def subject_bucket(subject_id, buckets: int):
    """Bucket of a person in tables staged by :func:`stage_tables`."""
    value = F.col(subject_id) if isinstance(subject_id, str) else F.lit(subject_id).cast("long")
    return F.pmod(F.xxhash64(value), F.lit(buckets))


def stage_tables(tables: dict[str, DataFrame], root: str, buckets: int = 16,
                 parallel: int = 4) -> dict[str, str]:
    """Write each table once, partitioned by a hash bucket of the person.

    Per-person statements then read one bucket of each table instead of
    recomputing the current rows of every person.  Tables are written
    ``parallel`` at a time.  Returns table -> path.
    """
    def one(item):
        name, df = item
        path = f"{root.rstrip('/')}/{name}"
        bucketed = df.withColumn(BUCKET_COLUMN, subject_bucket("subject_id", buckets))
        (laid_out_by(bucketed, BUCKET_COLUMN).write.mode("overwrite").partitionBy(BUCKET_COLUMN)
         .option("compression", "zstd").parquet(path))
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(one, tables.items()))


def referenced_tables(tables, statements) -> list[str]:
    """Names of ``tables`` that occur in any of ``statements`` (any letter case).

    A statement can only read a view whose name it spells out, so registering
    just these views is enough; a name that only occurs in a comment merely
    registers one view too many.
    """
    texts = [s.lower() for s in statements if s]
    return [name for name in tables if any(name.lower() in t for t in texts)]


def register_health_views(spark: SparkSession, tables: dict[str, DataFrame],
                          subject_id: int | None = None, buckets: int | None = None) -> None:
    """Temporary views named like the export tables, optionally for one person.

    ``tables`` maps export-table names to current rows.  A filter on one
    person is pushed down to the scans; for tables staged by
    :func:`stage_tables` (pass their ``buckets``) it also prunes to the
    person's bucket.  The active calories view also offers its value as
    ``energy``.
    """
    for name, df in tables.items():
        view = df
        if subject_id is not None:
            if buckets and BUCKET_COLUMN in df.columns:
                view = view.filter(F.col(BUCKET_COLUMN) == subject_bucket(subject_id, buckets))
            view = view.filter(F.col("subject_id") == subject_id)
        view = view.drop(BUCKET_COLUMN)
        if name == "active_calories_burned_record_table" and "energy" not in view.columns:
            view = view.withColumn("energy", F.col("active_calories_burned"))
        view.createOrReplaceTempView(name)


_RELATION = re.compile(r"UnresolvedRelation \[([^\]]*)\]")
_CALLS_JAVA = re.compile(r"reflect|java_method", re.IGNORECASE)


def refuse_other_sources(spark: SparkSession, sql: str, tables) -> None:
    """Raise ValueError if ``sql`` reads anything but ``tables`` and its own WITH parts.

    Names in Spark's parsed plan decide: catalog and file paths have several
    parts, and a single name must not be a table of the current database.
    Functions that call Java classes are refused as well.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    if _CALLS_JAVA.search(sql) or "UnresolvedIdentifier" in plan:
        raise ValueError("only the health tables may be read")
    known = {t.lower() for t in tables}
    for name in set(_RELATION.findall(plan)):
        if name.lower() not in known and ("," in name or spark.catalog.tableExists(f"`{name}`")):
            raise ValueError(f"only the health tables may be read, not {name}")


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
            subject_id: int | None = None, limit: int | None = DEFAULT_LIMIT,
            checked: bool = False) -> DataFrame:
    """Run one read-only statement over the health views.

    ``tables`` are DataFrames of ``spark``'s session.  Statements that are not
    single queries are refused.  The result holds at most ``limit`` rows
    (``None`` for all of them).  The statement is analysed at once, so later
    changes to the views do not affect the returned DataFrame.  ``checked``
    skips the gate for statements that already passed :func:`statement_gate`.
    """
    if not checked and not is_read_only_query(spark, sql):
        raise ValueError("only a single read-only query may run")
    refuse_other_sources(spark, _TRAILING_SEMICOLON.sub("", sql, count=1), tables)
    needed = {t: tables[t] for t in referenced_tables(tables, [sql])}
    register_health_views(spark, needed, subject_id)
    df = spark.sql(_TRAILING_SEMICOLON.sub("", sql, count=1))
    return df.limit(limit) if limit is not None else df


PACKED_SCHEMA = "subject_id long, sql string, row_count long, rows_json string, run_error string"
BRANCHES = 50


def _pack_union(session: SparkSession, sql: str, tables: dict[str, DataFrame], buckets: int | None,
                subjects: list[int], n: int) -> DataFrame:
    """Packed results of a few people, each with a plan of their own."""
    children = []
    for subject_id in subjects:
        register_health_views(session, tables, subject_id, buckets)
        children.append(session.sql(sql).selectExpr(
            f"CAST({int(subject_id)} AS BIGINT) AS subject_id", "monotonically_increasing_id() AS _ord",
            f"to_json(struct(*), map('ignoreNullFields', 'false')) AS {everyone.ROW}"))
    people = session.createDataFrame([(s,) for s in subjects], "subject_id long")
    rows = people.join(reduce(DataFrame.unionByName, children), "subject_id", "left")
    return everyone.packed(rows, [F.col("_ord")], n)


class StatementRunner:
    """Runs statements for all their askers and adds the packed results to the folder ``path``."""

    def __init__(self, session: SparkSession, tables: dict[str, DataFrame], askers: DataFrame, path: str,
                 n: int, buckets: int | None):
        # Generated SQL buckets days with timestamp functions; days are UTC.
        session.conf.set("spark.sql.session.timeZone", "UTC")
        self.session, self.tables, self.askers, self.path = session, tables, askers, path
        self.n, self.buckets = n, buckets

    def _keep(self, sql: str, packed: DataFrame, error: str | None = None) -> None:
        if error is not None:
            packed = packed.selectExpr("subject_id", "CAST(NULL AS BIGINT) AS row_count", "CAST(NULL AS STRING) AS rows_json")
        (packed.select("subject_id", F.lit(sql).alias("sql"), "row_count", "rows_json",
                       F.lit(error).cast("string").alias("run_error"))
         .write.parquet(f"{self.path}/part={uuid.uuid4().hex}"))

    def run(self, sql: str) -> None:
        """Run ``sql`` for everybody in one plan.

        A statement that Spark can't plan fails for all.  If it fails on somebody's
        data, the askers are halved until only those with such data have the error.
        """
        askers = self.askers.where(F.col("sql") == sql).select("subject_id").distinct()
        text = _TRAILING_SEMICOLON.sub("", sql, count=1)
        try:
            needed = {t: self.tables[t] for t in referenced_tables(self.tables, [text])}
            refuse_other_sources(self.session, text, EXPORT_TABLES)
            register_health_views(self.session, needed)
            try:
                everyone.results_of(self.session, text, list(needed), askers)
            except everyone.NotForEveryone:
                self._run_one_by_one(sql, text, needed, askers)
                return
        except Exception as exc:
            self._keep(sql, askers, _error_text(exc))
            return
        waiting = [askers]
        while waiting:
            some = waiting.pop()
            try:
                results, order = everyone.results_of(self.session, text, list(needed), some)
                path = new_work_dir(self.session, "answers")
                results.write.mode("overwrite").parquet(path)
                self._keep(sql, everyone.packed(self.session.read.schema(results.schema).parquet(path), order, self.n))
            except Exception as exc:
                low, high = some.agg(F.min("subject_id"), F.max("subject_id")).first()
                if low == high:
                    self._keep(sql, some, _error_text(exc))
                else:
                    middle = (low + high) // 2
                    waiting += [some.where(F.col("subject_id") <= middle), some.where(F.col("subject_id") > middle)]

    def _run_one_by_one(self, sql: str, text: str, tables: dict[str, DataFrame], askers: DataFrame) -> None:
        """Run a statement that needs a plan for each person, ``BRANCHES`` of them at a time."""
        people = (r["subject_id"] for r in askers.toLocalIterator())
        while some := list(islice(people, BRANCHES)):
            waiting = [some]
            while waiting:
                part = waiting.pop()
                try:
                    self._keep(sql, _pack_union(self.session, text, tables, self.buckets, part, self.n))
                except Exception as exc:
                    if len(part) == 1:
                        self._keep(sql, self.session.createDataFrame([(part[0],)], "subject_id long"), _error_text(exc))
                    else:
                        waiting += [part[:len(part) // 2], part[len(part) // 2:]]


def _error_text(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def run_and_pack(spark: SparkSession, jobs: DataFrame,
                 tables_for: Callable[[SparkSession], dict[str, DataFrame]],
                 n: int = PACKED_ROWS,
                 parallel: int = 8, buckets: int | None = None) -> DataFrame:
    """Run each distinct ``(subject_id, sql)`` of ``jobs`` and pack it.

    ``jobs`` must hold only statements that passed :func:`statement_gate`.  Each
    distinct statement becomes one Spark plan for all who ask it (see
    :mod:`vitalframe.operators.everyone`), which counts everybody's rows and keeps
    the first ``n`` (in result order) as JSON.  Only statements with subqueries inside
    expressions need a plan for each person.  Statements run ``parallel`` at a time,
    each worker in its own session (``tables_for`` builds the health tables there), so
    views never clash and the caller's session is untouched.  Statements that read
    anything but the health views are refused.  No results pass through the driver.
    """
    path, asked = new_work_dir(spark, "packed"), new_work_dir(spark, "askers")
    jobs.select("subject_id", "sql").distinct().write.mode("overwrite").parquet(asked)
    spark.createDataFrame([], PACKED_SCHEMA).write.parquet(f"{path}/part=none")
    local = threading.local()

    def run(sql: str) -> None:
        if not hasattr(local, "runner"):
            session = spark.newSession()
            local.runner = StatementRunner(session, tables_for(session), session.read.parquet(asked), path, n, buckets)
        local.runner.run(sql)

    statements = (r["sql"] for r in spark.read.parquet(asked).select("sql").distinct().toLocalIterator())
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        while some := list(islice(statements, GATED_AT_ONCE)):
            list(pool.map(run, some))
    return spark.read.schema(PACKED_SCHEMA).parquet(path).drop("part")


# ------------------------------------------------------------------ model steps

def schema_context() -> str:
    """Description of the tables for the model, generated from the registry."""
    lines = ["You write Spark SQL over a person's health tables.",
             "Times are Unix milliseconds in UTC; use to_date(timestamp_millis(col)) for days.",
             "Answer with one SELECT statement only, no explanation.", "", "Tables:"]
    for t in EXPORT_TABLES.values():
        cols = ", ".join(f"{c} {k}" for c, k in t.columns)
        note = f" (time column {t.time_column})" if t.time_column else ""
        parent = f"; parent_key refers to {t.parent}.row_id" if t.parent else ""
        lines.append(f"- {t.name}({cols}){note}{parent}")
    lines += ["", "Sleep stage codes: 1 awake, 4 light, 5 deep, 6 REM.",
              f"Return at most {DEFAULT_LIMIT} rows unless the question asks for more."]
    return "\n".join(lines)


def _call_model(factory: ModelFactory, requests: Iterator[pd.DataFrame], reply_column: str
                ) -> Iterator[pd.DataFrame]:
    model = factory()
    for batch in requests:
        replies, errors = [], []
        for request in batch.to_dict("records"):
            try:
                replies.append(model(request))
                errors.append(None)
            except Exception as exc:
                replies.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        out = batch.copy()
        out[reply_column] = replies
        out["error"] = errors
        yield out


def _spread(requests: DataFrame, partitions: int | None) -> DataFrame:
    """Requests dealt to several tasks: a few rows would otherwise wait in one."""
    return requests.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)


def generate_sql(questions: DataFrame, model_factory: ModelFactory,
                 context_columns: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Ask the model for SQL once per distinct cleaned question.

    Each distinct question is represented by its first asker (smallest
    ``question_id``), whose ``context_columns`` travel with the request.  The
    reply's code fences are stripped, and the result is joined back to every
    question row.  Output: ``question_id, question, sql, error``.
    """
    cleaned = clean_questions(questions).filter("accepted").drop("accepted")
    extra = questions.select("question_id", *context_columns)
    rep = (cleaned.join(extra, "question_id")
           .groupBy("question")
           .agg(F.min(F.struct("question_id", *context_columns)).alias("_first"))
           .select("question", *[F.col(f"_first.{c}").alias(c) for c in context_columns]))
    rep = rep.select("*", F.lit(schema_context()).alias("system"),
                     F.concat(F.lit("Write SQL to answer: "), F.col("question")).alias("user"),
                     F.lit(SQL_TEMPERATURE).alias("temperature"),
                     F.lit(SQL_MAX_TOKENS).alias("max_tokens"))
    out_schema = T.StructType(rep.schema.fields + [T.StructField("reply", T.StringType()),
                                                   T.StructField("error", T.StringType())])
    replies = _spread(rep, partitions).mapInPandas(lambda it: _call_model(model_factory, it, "reply"), out_schema)
    replies = replies.select("question", strip_code_fence(F.col("reply")).alias("sql"), "error")
    return cleaned.join(replies, "question", "left").select("question_id", "question", "sql",
                                                            "error")


NARRATION_RULES = (
    "rows_json holds records of the person who asks, found for their question. "
    "Reply in the language of the question. State figures only if they stand in the records, with units. "
    "Do not diagnose or recommend treatment.")


def narrate_results(packed: DataFrame, model_factory: ModelFactory,
                    partitions: int | None = None) -> DataFrame:
    """Have the model turn each question and its packed rows into a short answer.

    ``packed`` needs ``question_id, question, rows_json``, which reach the model as
    separate fields of its request.  Output adds ``answer`` and ``error``; a failing
    call affects only its own question.  Questions that already have an ``error``
    keep it and are not sent.  Calls are spread over ``partitions`` tasks, by
    default one for each core.
    """
    req = packed.withColumn("rows_json", F.coalesce("rows_json", F.lit("[]")))
    req = req.select("*", F.lit(NARRATION_RULES).alias("system"),
                        F.lit(ANSWER_TEMPERATURE).alias("temperature"),
                        F.lit(ANSWER_MAX_TOKENS).alias("max_tokens"))
    fields = [f for f in req.schema.fields if f.name != "error"]
    out_schema = T.StructType(fields + [T.StructField("answer", T.StringType()),
                                        T.StructField("error", T.StringType())])
    failed = F.col("error") if "error" in req.columns else F.lit(None).cast("string")
    asked = req.where(failed.isNull()).drop("error")
    answered = (_spread(asked, partitions)
                .mapInPandas(lambda it: _call_model(model_factory, it, "answer"), out_schema))
    unasked = req.where(failed.isNotNull()).withColumns({"answer": F.lit(None).cast("string"), "error": failed})
    return answered.unionByName(unasked).drop("system", "temperature", "max_tokens")
