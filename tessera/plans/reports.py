"""Report renderings of the seven headline jobs as numbered text lines.

Each function takes ``(spark, folder)`` and returns ``(line_no, line)``: the
lines exactly as :func:`tessera.sinks.report.write_report` writes them, with
their 1-based position in report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import reports
from tessera.plans import auth, corpus, sales, staff
from tessera.sinks.report import number_lines


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.word_count_lines(corpus.word_count(spark, folder)))


def tf_idf_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.tf_idf_lines(corpus.tf_idf(spark, folder)))


def avg_price_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.avg_price_lines(sales.avg_price_by_country_day(spark, folder)))


def top_payment_type_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.top_payment_type_lines(sales.top_payment_type(spark, folder)))


def logins_per_ip_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.logins_per_ip_lines(auth.logins_per_ip(spark, folder)))


def suspicious_logins_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.suspicious_logins_lines(auth.suspicious_logins(spark, folder)))


def department_roster_report(spark: SparkSession, folder: str) -> DataFrame:
    return number_lines(*reports.department_roster_lines(staff.department_roster(spark, folder)))
