"""Report layouts of the seven headline jobs.

Each ``*_lines`` function turns a job's typed result into ``line`` text plus
the columns the report is ordered by, and returns ``(DataFrame, order)``.
The sink (:mod:`tessera.sinks.report`) sorts and writes or numbers them.
Values print as stored, without quoting or escaping; the tab is the only
separator between key and value.  Ordering is by code point, which is
Spark's byte order for UTF-8 strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.formatting import with_double_text
from tessera.operators import auth, sales, staff, text

TAB = "\t"


def _bracketed(*parts: Column) -> Column:
    return F.concat(F.lit("["), *parts, F.lit("]"))


def word_count_lines(counts: DataFrame) -> tuple[DataFrame, list]:
    """``term TAB n``, ordered by term."""
    lines = counts.select("term", F.concat("term", F.lit(TAB), F.col("n").cast("string"))
                          .alias("line"))
    return lines, [F.col("term")]


def tf_idf_lines(scores: DataFrame) -> tuple[DataFrame, list]:
    """``term:doc_id TAB score``, ordered by term then doc_id."""
    rendered = with_double_text(scores, "tf_idf", "score")
    lines = rendered.select("term", "doc_id", F.concat("term", F.lit(":"), "doc_id", F.lit(TAB),
                                                   "score").alias("line"))
    return lines, [F.col("term"), F.col("doc_id")]


def avg_price_lines(means: DataFrame) -> tuple[DataFrame, list]:
    """``country:day TAB mean``, ordered by the ``country:day`` text."""
    rendered = with_double_text(means, "avg_price", "mean")
    lines = rendered.select(F.concat("country", F.lit(":"), "day").alias("key"), "mean") \
        .select("key", F.concat("key", F.lit(TAB), "mean").alias("line"))
    return lines, [F.col("key")]


def top_payment_type_lines(top: DataFrame) -> tuple[DataFrame, list]:
    """``country TAB [type, n]``, ordered by country."""
    lines = top.select("country", F.concat(
        "country", F.lit(TAB),
        _bracketed(F.col("payment_type"), F.lit(", "), F.col("n").cast("string"))).alias("line"))
    return lines, [F.col("country")]


def logins_per_ip_lines(sets: DataFrame) -> tuple[DataFrame, list]:
    """``ip TAB [login, login]``, ordered by address."""
    lines = sets.select("ip", F.concat("ip", F.lit(TAB),
                                       _bracketed(F.array_join("logins", ", "))).alias("line"))
    return lines, [F.col("ip")]


SUSPICIOUS_MESSAGE = "difference between connections of different users: "


def suspicious_logins_lines(pairs: DataFrame) -> tuple[DataFrame, list]:
    """``ip LOGIN TAB message``; by address, newest first, then by gap."""
    lines = pairs.select("ip", "epoch_s", "gap_seconds", F.concat(
        "ip", F.lit(" LOGIN" + TAB + SUSPICIOUS_MESSAGE), F.col("gap_seconds").cast("string"),
        F.lit(" sec")).alias("line"))
    return lines, [F.col("ip"), F.desc("epoch_s"), F.col("gap_seconds")]


def department_roster_lines(roster: DataFrame) -> tuple[DataFrame, list]:
    """``name : TAB [members]``, ordered by department id (not printed)."""
    lines = roster.select("dept_id", F.concat(
        "dept_name", F.lit(" : " + TAB), _bracketed(F.array_join("members", ", "))).alias("line"))
    return lines, [F.col("dept_id")]


def _numbered_sql(inner: str, line: str, order: str) -> str:
    return (f"SELECT row_number() OVER (ORDER BY {order})::BIGINT AS line_no, {line} AS line "
            f"FROM ({inner}) r")


# The same reports as DuckDB SQL, for those whose values print without floats.
WORD_COUNT_REPORT_SQL = _numbered_sql(text.WORD_COUNT_SQL, "term || chr(9) || n::VARCHAR", "term")

TOP_PAYMENT_TYPE_REPORT_SQL = _numbered_sql(
    sales.TOP_PAYMENT_TYPE_SQL,
    "country || chr(9) || '[' || payment_type || ', ' || n::VARCHAR || ']'", "country")

LOGINS_PER_IP_REPORT_SQL = _numbered_sql(
    auth.LOGINS_PER_IP_SQL, "ip || chr(9) || '[' || array_to_string(logins, ', ') || ']'", "ip")

SUSPICIOUS_LOGINS_REPORT_SQL = _numbered_sql(
    auth.SUSPICIOUS_LOGINS_SQL,
    f"ip || ' LOGIN' || chr(9) || '{SUSPICIOUS_MESSAGE}' || gap_seconds::VARCHAR || ' sec'",
    "ip, epoch_s DESC, gap_seconds")

DEPARTMENT_ROSTER_REPORT_SQL = _numbered_sql(
    staff.DEPARTMENT_ROSTER_SQL,
    "dept_name || ' : ' || chr(9) || '[' || array_to_string(members, ', ') || ']'", "dept_id")
