"""Bounded-memory estimates over the corpus: vocabulary size and heavy hitters.

Vocabulary size uses Spark's HyperLogLog++ aggregate: a fixed-size register
array per task, merged map-side, so memory does not grow with the corpus.

Heavy hitters use Spark's frequent-items sketch, ``approx_top_k``.  Terms are dealt
to shards by hash, so all occurrences of a term meet in one sketch and no task
merges the summaries of the whole corpus.  A sketch of ``counters`` terms never
underestimates a term it reports and is off by a small share of its shard's tokens.
The terms it puts at the support or above -- fewer than ``2 / support``, a proven
bound -- are broadcast and counted exactly in a second pass, so the reported counts
are exact and no term below the support is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens


def approx_distinct_terms(docs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``n_terms_est``: HyperLogLog++ estimate of the number of distinct terms."""
    terms = docs.select(F.explode_outer(tokens("text")).alias("term")) \
        .where(F.col("term").isNotNull())
    return terms.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est"))


def heavy_hitters(docs: DataFrame, support: float = 0.001, counters: int = 8192,
                  shards: int = 16) -> DataFrame:
    """Terms with at least ``support`` of all tokens: ``(term, n_est)``.

    ``counters`` must be at least ``4 / support``; it bounds the memory of every sketch.
    """
    if counters < 4 / support:
        raise ValueError("counters must be at least 4 / support")
    terms = docs.select(F.explode_outer(tokens("text")).alias("term")) \
        .where(F.col("term").isNotNull())
    top = F.expr(f"approx_top_k(term, {int(2 / support)}, {counters})")
    sketched = terms.groupBy(F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard")) \
        .agg(top.alias("top"))
    total = terms.select(F.count(F.lit(1))).scalar()
    candidates = sketched.select(F.explode("top").alias("t")) \
        .where(F.col("t.count") >= F.lit(support) * total).select(F.col("t.item").alias("term"))
    exact = terms.join(F.broadcast(candidates), "term", "left_semi") \
        .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return exact.where(F.col("n") >= F.lit(support) * total) \
        .select("term", F.col("n").cast("double").alias("n_est"))
