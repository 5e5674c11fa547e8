"""Checks of all raw inputs in a folder before the jobs run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import quality
from tessera.sources.tables import read_table


def input_quality_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Missing and unusable values of every column that the jobs read."""
    return quality.input_quality({name: read_table(spark, folder, name) for name in quality.RULES}, strict)
