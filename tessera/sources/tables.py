"""Readers for the Parquet tables the jobs consume.

Each reader returns the table as stored; Catalyst prunes the columns a job
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PURCHASES = "purchases"
AUTH_LOG = "auth_log"
STAFF = "staff"
DEPARTMENTS = "departments"
CORPUS_FILES = "corpus_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PURCHASES)


def read_auth_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUTH_LOG)


def read_staff(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAFF)


def read_departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DEPARTMENTS)


def read_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CORPUS_FILES)
