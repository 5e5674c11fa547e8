"""Sales jobs over a folder holding ``purchases.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import sales
from tessera.sources.tables import read_purchases


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.clean_sales(read_purchases(spark, folder))


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_rejects(read_purchases(spark, folder))


def avg_price_by_country_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_price_by_country_day(read_purchases(spark, folder))


def top_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_payment_type(read_purchases(spark, folder))


def payment_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_type_counts(read_purchases(spark, folder))


def payment_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_type_share(read_purchases(spark, folder))


def most_frequent_product_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.most_frequent_product_by_country(read_purchases(spark, folder))


def avg_price_by_country_date(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_price_by_country_date(read_purchases(spark, folder))


def avg_price_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_price_by_country(read_purchases(spark, folder))


def avg_price_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_price_by_payment_type(read_purchases(spark, folder))


def price_summary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_summary_by_country(read_purchases(spark, folder))


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_by_country(read_purchases(spark, folder))


def top_countries_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_countries_by_revenue(read_purchases(spark, folder))


def approx_price_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_quantiles_by_country(read_purchases(spark, folder))


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.duplicate_sales(read_purchases(spark, folder))


def product_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_revenue_by_month(read_purchases(spark, folder))


def price_summary_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_summary_by_level(read_purchases(spark, folder))


def revenue_by_signup_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_signup_cohort(read_purchases(spark, folder))


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    return sales.unusual_sales_days(read_purchases(spark, folder))
