"""Values in the raw inputs that the jobs cannot use, counted before or during a run.

:data:`RULES` says for every column that a job reads which stored values are of no use to it.
:func:`input_quality` counts them in one scan per table, :func:`observe` counts them while a job reads
its input anyway, and :func:`refuse_unusable` stops a job at the first one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.functions.cleaning import event_time, first_word, price_to_long
from tessera.operators.auth import TS_SQL, _first_word_sql
from tessera.operators.sales import PRICE_SQL

_EMPTY = lambda c: F.col(c) == ""
_NEVER = lambda c: F.lit(False)
#: Per table and column, the test for values that are there but unusable.
RULES = {
    "purchases": {"transaction_date": _NEVER, "price": lambda c: price_to_long(c).isNull(), "payment_type": _NEVER,
                  "country": _NEVER},
    "auth_log": {"ip": lambda c: first_word(c).isNull(), "action": lambda c: first_word(c).isNull(), "login": _NEVER,
                 "ts": lambda c: event_time(c).isNull()},
    "staff": {"user_name": _EMPTY, "dept_id": _EMPTY},
    "departments": {"dept_name": _EMPTY},
    "corpus_files": {"body": _NEVER},
}
#: Columns whose unusable values a strict run refuses.
STRICT = {"purchases": "price", "auth_log": "ts"}


def _unusable(table: str, column: str) -> Column:
    return F.col(column).isNotNull() & RULES[table][column](column)


def _metrics(table: str) -> list[Column]:
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for column in RULES[table]:
        counts += [F.count_if(F.col(column).isNull()).alias(f"{column}_null"),
                   F.count_if(_unusable(table, column)).alias(f"{column}_unusable")]
    return counts


def input_quality(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null, n_unusable)`` for each column of :data:`RULES`.

    With ``strict`` the job fails, naming the column, if a price or an event time is unusable.
    """
    def report(name: str, table: DataFrame) -> DataFrame:
        row = lambda column: F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "n_rows",
            F.col(f"{column}_null").alias("n_null"), F.col(f"{column}_unusable").alias("n_unusable"))
        rows = table.agg(*_metrics(name)).select(F.inline(F.array(*map(row, RULES[name]))))
        if strict and name in STRICT:
            stop = (F.col("column_name") == STRICT[name]) & (F.col("n_unusable") > 0)
            message = F.concat(F.lit(f"{name}.{STRICT[name]} has unusable values: "), F.col("n_unusable").cast("string"))
            rows = rows.withColumn("n_unusable", F.when(stop, F.raise_error(message).cast("bigint"))
                                   .otherwise(F.col("n_unusable")))
        return rows
    return reduce(DataFrame.union, [report(name, table) for name, table in tables.items()])


def observe(table: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``table``, and an observation that holds its counts once a job has read it.

    The counts are taken while the rows pass by, so they cost no second scan; the columns of
    :data:`RULES` are then read even if the job does without them.
    """
    seen = Observation(name)
    return table.observe(seen, *_metrics(name)), seen


def refuse_unusable(table: DataFrame, name: str) -> DataFrame:
    """``table``, but a job that reads an unusable price or event time fails and names the column."""
    if name not in STRICT:
        return table
    column = STRICT[name]
    message = F.concat(F.lit(f"{name}.{column} is unusable: "), F.col(column))
    return table.withColumn(column, F.when(_unusable(name, column), F.raise_error(message).cast("string"))
                            .otherwise(F.col(column)))


# The same results as DuckDB SQL over the tables' views; the tests compare the two.
_UNUSABLE_SQL = {("purchases", "price"): f"({PRICE_SQL}) IS NULL", ("auth_log", "ts"): f"({TS_SQL}) IS NULL"} \
    | {("auth_log", c): f"{_first_word_sql(c)} IS NULL" for c in ("ip", "action")} \
    | {(t, c): f"{c} = ''" for t, c in (("staff", "user_name"), ("staff", "dept_id"), ("departments", "dept_name"))}
INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER ({c} IS NULL)::BIGINT AS n_null, "
    f"count(*) FILTER ({c} IS NOT NULL AND {_UNUSABLE_SQL.get((t, c), 'false')})::BIGINT AS n_unusable FROM {t}"
    for t, columns in RULES.items() for c in columns)
