"""One plan that runs a statement for everybody who asks it.

A statement reads views that hold one person's rows.  Here it becomes a lateral
subquery behind the list of people, with views correlated to the person, so Spark
plans it once, however many ask:

    SELECT asker.subject_id, result.*
    FROM askers LEFT JOIN LATERAL (WITH <views of one person> <statement>) AS result

A lateral subquery gives up the order of its rows, so the keys of the statement's own
ORDER BY leave it as columns.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASKERS, ROW, KEY = "question_askers", "_row", "_key_"
#: Plan nodes above and below a statement's sort, and subqueries inside expressions.
_ABOVE_SORT = ("UnresolvedWith", "GlobalLimit", "LocalLimit", "Offset")
_SELECTS = {"Project": "projectList", "Aggregate": "aggregateExpressions"}
_NESTED = re.compile(r"\b(scalar-subquery|exists|list|lateral-subquery)#")


class NotForEveryone(Exception):
    """The statement has no plan that serves several people at once."""


def _text(sql: str, first: int, last: int) -> str:
    """Part of a statement by the parser's positions, which count UTF-16 units."""
    return sql.encode("utf-16-le")[2 * first:2 * last + 2].decode("utf-16-le")


def _sort(spark: SparkSession, sql: str) -> tuple[list[tuple[str, str]], int | None]:
    """Keys of the outer ORDER BY as (expression, direction), and where the select list ends."""
    node = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    if _NESTED.search(node.toString()):
        raise NotForEveryone("it has subqueries in expressions")
    while node.nodeName() in _ABOVE_SORT:
        node = node.children().apply(0)
    if node.nodeName() != "Sort":
        return [], None
    keys = []
    for i in range(node.order().size()):
        item = node.order().apply(i)
        origin = item.child().origin()
        keys.append((_text(sql, origin.startIndex().get(), origin.stopIndex().get()),
                     f"{item.direction().sql()} {item.nullOrdering().sql()}"))
    while node.nodeName() not in _SELECTS and node.children().size() == 1:
        node = node.children().apply(0)
    if node.nodeName() not in _SELECTS:
        return keys, None
    item = getattr(node, _SELECTS[node.nodeName()])().last()
    item = item.child() if item.nodeName() == "UnresolvedAlias" else item
    stop = item.origin().stopIndex()
    return keys, stop.get() if stop.isDefined() else None


def _with_keys(sql: str, columns: list[str], keys: list[str], list_end: int | None) -> list[str]:
    """Forms of the statement that return each row as JSON and its sort keys.

    Keys are looked up among the result's columns first, as ORDER BY does.  Keys
    that are no columns join the select list.
    """
    named = [f"s.`{columns[int(k) - 1]}`" if k.isdecimal() and 0 < int(k) <= len(columns) else k for k in keys]
    row = "to_json(struct({}), map('ignoreNullFields', 'false')) AS " + ROW
    forms = [f"SELECT {', '.join([row.format('s.*'), *[f'({k}) AS {KEY}{i}' for i, k in enumerate(named)]])} FROM (\n{sql}\n) AS s"]
    if keys and list_end is not None:
        own = [i for i, k in enumerate(keys) if not k.isdecimal()]
        more = "".join(f", ({keys[i]}) AS {KEY}{i}" for i in own)
        end = len(_text(sql, 0, list_end))
        outer = ", ".join(f"{KEY}{i}" if i in own else f"({named[i]}) AS {KEY}{i}" for i in range(len(keys)))
        hidden = ", ".join(f"{KEY}{i}" for i in own)
        if own:
            forms.append(f"SELECT {row.format(f's.* EXCEPT ({hidden})')}, {outer} FROM (\n{sql[:end]}{more}{sql[end:]}\n) AS s")
    return forms


def results_of(spark: SparkSession, sql: str, views: list[str], askers: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``(subject_id, _row, keys...)`` of all ``askers``, and the order of a person's rows.

    ``views`` are temporary views that hold everybody's rows under ``subject_id``.  A
    person without result rows has one row with a null ``_row``.  Raises
    ``NotForEveryone`` if Spark can't separate the people within one plan, and
    whatever Spark raises for a wrong statement.
    """
    keys, list_end = _sort(spark, sql)
    columns = spark.sql(sql).columns
    askers.select("subject_id").createOrReplaceTempView(ASKERS)
    own_rows = ", ".join(f"{v} AS (SELECT t.* FROM {v} AS t WHERE t.subject_id = asker.subject_id)" for v in views)
    problem = None
    for form in _with_keys(sql, columns, [k for k, _ in keys], list_end):
        try:
            found = spark.sql(f"SELECT asker.subject_id, result.* FROM {ASKERS} AS asker LEFT JOIN LATERAL "
                              f"({f'WITH {own_rows} ' if views else ''}{form}) AS result")
            found._jdf.queryExecution().optimizedPlan()
        except AnalysisException as exc:
            problem = exc
            continue
        order = [F.expr(f"{KEY}{i}") for i in range(len(keys))]
        order = [_directed(c, d) for c, (_, d) in zip(order, keys)]
        return found, [*order, F.col(ROW)]
    raise NotForEveryone(str(problem)) from problem


def _directed(key: Column, direction: str) -> Column:
    return {"ASC NULLS FIRST": key.asc_nulls_first, "ASC NULLS LAST": key.asc_nulls_last,
            "DESC NULLS FIRST": key.desc_nulls_first, "DESC NULLS LAST": key.desc_nulls_last}[direction]()


def packed(results: DataFrame, order: list[Column], n: int) -> DataFrame:
    """``(subject_id, row_count, rows_json)``: all rows counted, the first ``n`` as a JSON array.

    Spark drops all but the first ``n`` rows of a person before they are shuffled.
    """
    counts = results.groupBy("subject_id").agg(F.count(ROW).alias("row_count"))
    rank = F.row_number().over(Window.partitionBy("subject_id").orderBy(*order))
    first = (results.where(F.col(ROW).isNotNull()).withColumn("_rank", rank).where(F.col("_rank") <= n)
             .groupBy("subject_id").agg(F.array_sort(F.collect_list(F.struct("_rank", ROW))).alias("_first")))
    rows = F.concat(F.lit("["), F.array_join(F.col(f"_first.{ROW}"), ","), F.lit("]"))
    return (counts.join(first, "subject_id", "left")
            .select("subject_id", "row_count", F.coalesce(rows, F.lit("[]")).alias("rows_json")))
