"""Command-line entry points: the seven report jobs and the table jobs.

    python -m tessera.plans.jobs JOB --input IN --output OUT [--format parquet|csv|list|text] [--strict]

Report jobs write ``key TAB value`` text lines; table jobs (typed and
quarantined rows, deduplicated events) write a Parquet table.

``IN`` is a folder holding the job's tables (``<name>.parquet``; with
``--format csv`` a ``<name>.csv`` file or folder with a header line naming the
fields; with ``--format list`` the same without a header line, fields by position).  The corpus jobs also accept ``--format text``: ``IN`` is then a
folder of text files, one document per file, empty files included.  The
report replaces whatever ``OUT`` held before.

``--strict`` stops a job that reads an unusable price or event time, and names the column;
otherwise such values are left out.  ``input_quality_report`` counts them beforehand.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import auth, quality, reports, sales, staff, text
from tessera.session import build_session
from tessera.sinks.report import write_report
from tessera.sources.files import read_delimited, read_text_corpus


#: Fields of files without a header line, by position.
LIST_COLUMNS = {
    "purchases": ("transaction_date", "product", "price", "payment_type", "buyer_name", "city", "state", "country",
                  "account_created", "last_login", "latitude", "longitude"),
    "auth_log": ("event_id", "received_at", "ip", "action", "login", "ts"),
    "staff": ("user_id", "login", "email", "user_name", "dept_id"),
    "departments": ("dept_id", "dept_name", "phone"),
    "corpus_files": ("file_name", "added_at", "body"),
}
#: Fields that tables have and such files do not.
LIST_MISSING = {"purchases": ("line_id",), "staff": ("position",)}


class Format(NamedTuple):
    """How tables are stored, and whether a job stops at values it cannot use."""

    name: str = "parquet"
    strict: bool = False


def read_input(spark: SparkSession, folder: str, name: str, fmt: Format) -> DataFrame:
    """Table ``name`` of ``folder``."""
    if fmt.strict:
        return quality.refuse_unusable(read_input(spark, folder, name, Format(fmt.name)), name)
    base = folder.rstrip("/")
    if fmt.name == "csv":
        return spark.read.option("header", True).option("mode", "PERMISSIVE").option("multiLine", True) \
            .option("quote", '"').option("escape", '"').csv(f"{base}/{name}.csv")
    if fmt.name == "list":
        rows = read_delimited(spark, f"{base}/{name}.csv", LIST_COLUMNS[name])
        return rows.withColumns({c: F.lit(None).cast("string") for c in LIST_MISSING.get(name, ())})
    return spark.read.parquet(f"{base}/{name}.parquet")


def _docs(spark: SparkSession, folder: str, fmt: Format) -> DataFrame:
    if fmt.name == "text":
        return read_text_corpus(spark, folder)
    return text.corpus_documents(read_input(spark, folder, "corpus_files", fmt))


def _word_count(spark, folder, fmt):
    return reports.word_count_lines(text.word_count(_docs(spark, folder, fmt)))


def _tf_idf(spark, folder, fmt):
    return reports.tf_idf_lines(text.tf_idf(_docs(spark, folder, fmt)))


def _avg_price(spark, folder, fmt):
    return reports.avg_price_lines(
        sales.avg_price_by_country_day(read_input(spark, folder, "purchases", fmt)))


def _top_payment_type(spark, folder, fmt):
    return reports.top_payment_type_lines(
        sales.top_payment_type(read_input(spark, folder, "purchases", fmt)))


def _logins_per_ip(spark, folder, fmt):
    return reports.logins_per_ip_lines(auth.logins_per_ip(read_input(spark, folder, "auth_log", fmt)))


def _suspicious_logins(spark, folder, fmt):
    return reports.suspicious_logins_lines(
        auth.suspicious_logins(read_input(spark, folder, "auth_log", fmt)))


def _department_roster(spark, folder, fmt):
    return reports.department_roster_lines(staff.department_roster(
        read_input(spark, folder, "staff", fmt), read_input(spark, folder, "departments", fmt)))


JOBS: dict[str, Callable[[SparkSession, str, Format], tuple[DataFrame, list]]] = {
    "word_count": _word_count,
    "tf_idf": _tf_idf,
    "avg_price_by_country_day": _avg_price,
    "top_payment_type": _top_payment_type,
    "logins_per_ip": _logins_per_ip,
    "suspicious_logins": _suspicious_logins,
    "department_roster": _department_roster,
}


TABLE_JOBS: dict[str, Callable[[SparkSession, str, Format], DataFrame]] = {
    "clean_sales": lambda spark, folder, fmt:
        sales.clean_sales(read_input(spark, folder, "purchases", fmt)),
    "sales_rejects": lambda spark, folder, fmt:
        sales.sales_rejects(read_input(spark, folder, "purchases", fmt)),
    "clean_auth_log": lambda spark, folder, fmt:
        auth.clean_auth_log(read_input(spark, folder, "auth_log", fmt)),
    "auth_log_rejects": lambda spark, folder, fmt:
        auth.auth_log_rejects(read_input(spark, folder, "auth_log", fmt)),
    "dedup_auth_log": lambda spark, folder, fmt:
        auth.dedup_auth_log(read_input(spark, folder, "auth_log", fmt)),
    "clean_staff": lambda spark, folder, fmt:
        staff.clean_staff(read_input(spark, folder, "staff", fmt)),
    "clean_departments": lambda spark, folder, fmt:
        staff.clean_departments(read_input(spark, folder, "departments", fmt)),
    "input_quality_report": lambda spark, folder, fmt: quality.input_quality(
        {name: read_input(spark, folder, name, Format(fmt.name)) for name in quality.RULES}, fmt.strict),
}


def run_job(spark: SparkSession, job: str, input_folder: str, output_folder: str,
            fmt: Format = Format()) -> None:
    """Run ``job`` on ``input_folder``; write its report or table to ``output_folder``."""
    if job in TABLE_JOBS:
        TABLE_JOBS[job](spark, input_folder, fmt).write.mode("overwrite").parquet(output_folder)
        return
    lines, order = JOBS[job](spark, input_folder, fmt)
    write_report(lines, order, output_folder)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*JOBS, *TABLE_JOBS]))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "list", "text"])
    parser.add_argument("--strict", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(f"tessera-{args.job}")
    run_job(spark, args.job, args.input, args.output, Format(args.format, args.strict))


if __name__ == "__main__":
    main()
