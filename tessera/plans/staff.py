"""Staff and department jobs over a folder holding the staff, department and log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import staff as ops
from tessera.sources.tables import read_auth_log, read_departments, read_staff


def clean_staff(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_staff(read_staff(spark, folder))


def clean_departments(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_departments(read_departments(spark, folder))


def user_departments(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_departments(read_staff(spark, folder), read_departments(spark, folder))


def department_roster(spark: SparkSession, folder: str) -> DataFrame:
    return ops.department_roster(read_staff(spark, folder), read_departments(spark, folder))


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return ops.department_headcount(read_staff(spark, folder), read_departments(spark, folder))


def orphan_staff(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orphan_staff(read_staff(spark, folder), read_departments(spark, folder))


def conflicting_department_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ops.conflicting_department_ids(read_departments(spark, folder))


def empty_departments(spark: SparkSession, folder: str) -> DataFrame:
    return ops.empty_departments(read_staff(spark, folder), read_departments(spark, folder))


def department_login_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.department_login_activity(read_auth_log(spark, folder), read_staff(spark, folder),
                                         read_departments(spark, folder))


def suspicious_logins_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return ops.suspicious_logins_by_department(read_auth_log(spark, folder),
                                               read_staff(spark, folder),
                                               read_departments(spark, folder))


def inactive_staff(spark: SparkSession, folder: str) -> DataFrame:
    return ops.inactive_staff(read_staff(spark, folder), read_auth_log(spark, folder))


def department_failed_logins(spark: SparkSession, folder: str) -> DataFrame:
    return ops.department_failed_logins(read_auth_log(spark, folder), read_staff(spark, folder),
                                        read_departments(spark, folder))
