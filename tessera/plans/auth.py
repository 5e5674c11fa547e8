"""Authentication-log jobs over a folder holding ``auth_log.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import accounts, auth, graph
from tessera.sources.tables import read_auth_log


def clean_auth_log(spark: SparkSession, folder: str) -> DataFrame:
    return auth.clean_auth_log(read_auth_log(spark, folder))


def dedup_auth_log(spark: SparkSession, folder: str) -> DataFrame:
    return auth.dedup_auth_log(read_auth_log(spark, folder))


def auth_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return auth.auth_log_rejects(read_auth_log(spark, folder))


def logins_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.logins_per_ip(read_auth_log(spark, folder))


def distinct_login_count_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.distinct_login_count_per_ip(read_auth_log(spark, folder))


def approx_logins_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.approx_logins_per_ip(read_auth_log(spark, folder))


def top_ips_by_logins(spark: SparkSession, folder: str) -> DataFrame:
    return auth.top_ips_by_logins(read_auth_log(spark, folder))


def ips_per_login(spark: SparkSession, folder: str) -> DataFrame:
    return auth.ips_per_login(read_auth_log(spark, folder))


def most_frequent_login_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.most_frequent_login_per_ip(read_auth_log(spark, folder))


def login_activity_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return auth.login_activity_by_account(read_auth_log(spark, folder))


def hourly_logins_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.hourly_logins_per_ip(read_auth_log(spark, folder))


def failed_logins_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.failed_logins_by_ip(read_auth_log(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return auth.late_arrivals(read_auth_log(spark, folder))


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return auth.event_gaps(read_auth_log(spark, folder))


def suspicious_logins(spark: SparkSession, folder: str) -> DataFrame:
    return auth.suspicious_logins(read_auth_log(spark, folder))


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return auth.gap_histogram(read_auth_log(spark, folder))


def suspicious_pairs_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return auth.suspicious_pairs_by_threshold(read_auth_log(spark, folder))


def login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return auth.login_bursts(read_auth_log(spark, folder))


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return auth.login_sessions(read_auth_log(spark, folder))


def ip_login_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.ip_login_components(read_auth_log(spark, folder))


def session_summary_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    return auth.session_summary_by_ip(read_auth_log(spark, folder))


def logins_after_failures(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.logins_after_failures(read_auth_log(spark, folder))


def new_address_logins(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.new_address_logins(read_auth_log(spark, folder))


def account_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_takeovers(read_auth_log(spark, folder))


def password_spraying(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.password_spraying(read_auth_log(spark, folder))
