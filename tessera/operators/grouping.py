"""Reusable grouped operators: frequency tables, modes, shares and top-k.

The mode of a group is found with an aggregate over ``struct(-n, value)``
rather than a ranking window: ``min`` of that struct is the largest count with
the smallest value on ties, and as an ordinary aggregate it is combined
map-side, so a key holding a third of all rows is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str, n_col: str = "n") -> DataFrame:
    """``(keys..., value, n)``: rows per value within each group, NULLs left out."""
    cols = [*keys, value]
    present = df.where(_all_not_null(cols))
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias(n_col))


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def most_frequent(counts: DataFrame, keys: Sequence[str], value: str,
                  n_col: str = "n") -> DataFrame:
    """From a frequency table, the value with the largest count per group.

    Ties go to the smallest value in code-point order.
    """
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col(n_col)).alias("neg"), F.col(value).alias("v"))).alias("best"))
    return best.select(*keys, F.col("best.v").alias(value), (-F.col("best.neg")).alias(n_col))


def share_within(counts: DataFrame, keys: Sequence[str], n_col: str = "n",
                 total_col: str = "total", share_col: str = "share") -> DataFrame:
    """Add each row's group total and its share of it.

    The totals are an aggregate joined back on the keys; the frequency table
    has one row per (group, value), so the join stays small.
    """
    totals = counts.groupBy(*keys).agg(F.sum(n_col).cast("bigint").alias(total_col))
    joined = counts.join(totals, list(keys))
    return joined.withColumn(share_col, F.col(n_col) / F.col(total_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit(k)`` runs as a per-partition top-k and a merge of at most
    ``k`` rows per partition; the rank window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
