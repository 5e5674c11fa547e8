"""A stored term index of the corpus and ranked searches over it.

:func:`write_index` stores the TF-IDF score of every term of every document, sorted by term within
its files, so a search reads only the row groups of its own terms.

:func:`search` keeps only documents that can still reach the best ``k``.  The ``k``-th best
score of a single term is a floor for the ``k``-th best total.  Terms whose largest scores
together stay below that floor cannot lift a document into the result on their own; these are mostly the
common words with the longest lists.  Their rows count only for documents that another
term has already brought up, and the others are dropped before anything is added up.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import TOKEN_PATTERN
from tessera.operators.text import TF_IDF_SQL, tf_idf

#: Parts that one term's rows are dealt to, so that a word of most documents fills no task.
TERM_PARTS = 32
ROW_GROUP_BYTES = 16 << 20


def write_index(docs: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store ``(term, doc_id, score)`` for every term with a score above 0, below the new folder ``path``."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(TERM_PARTS))
    (tf_idf(docs).where(F.col("tf_idf") > 0).select("term", "doc_id", F.col("tf_idf").alias("score"))
     .repartition("term", part).sortWithinPartitions("term", "doc_id")
     .write.option("parquet.block.size", row_group_bytes).parquet(path))


def _asked_terms(spark: SparkSession, queries: Sequence[str]) -> DataFrame:
    pairs = [(q, t) for q in dict.fromkeys(queries) for t in dict.fromkeys(re.findall(TOKEN_PATTERN, q))]
    return spark.createDataFrame(pairs, "query string, term string")


def term_reach(found: DataFrame, k: int) -> DataFrame:
    """``(query, term, decisive)`` for the scores of each query's terms ``(query, term, doc_id, score)``.

    A query's terms that are not decisive cannot bring a document into its best ``k`` by themselves.
    """
    best = Window.partitionBy("query", "term").orderBy(F.desc("score"))
    leaders = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    terms = leaders.groupBy("query", "term").agg(
        F.max("score").alias("most"), F.max(F.when(F.col("place") == k, F.col("score"))).alias("kth"))
    floor = F.coalesce(F.max("kth").over(Window.partitionBy("query")), F.lit(0.0))
    together = F.sum("most").over(Window.partitionBy("query").orderBy("most", "term"))
    # The margin keeps rounding from ruling out a tie.
    return terms.select("query", "term", (together > floor * (1 - 1e-6)).alias("decisive"))


def ten_digits(score: Column) -> Column:
    """``score`` to ten significant digits, so that the order of additions decides no rank."""
    return F.format_string("%.9e", score).cast("double")


def search(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for each query: ``(query, rank, doc_id, score)``.

    A document's score is the sum of its scores for the query's different terms.  Scores equal to ten
    significant digits are ties, which go by ``doc_id``.  Queries without a match give no rows.
    """
    asked = _asked_terms(spark, queries)
    terms = sorted({t for q in queries for t in re.findall(TOKEN_PATTERN, q)})
    # The literal terms reach the scan and skip row groups; the join gives each row its queries.
    found = spark.read.parquet(path).where(F.col("term").isin(terms)).join(F.broadcast(asked), "term")
    rated = found.join(F.broadcast(term_reach(found, k)), ["query", "term"])
    decisive = rated.where("decisive")
    others = rated.where(~F.col("decisive")).join(decisive.select("query", "doc_id"), ["query", "doc_id"], "left_semi")
    parts = F.sort_array(F.collect_list(F.struct("term", "score")))
    total = F.aggregate(parts, F.lit(0.0), lambda sum_, part: sum_ + part["score"])
    scores = decisive.unionByName(others).groupBy("query", "doc_id").agg(total.alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc(ten_digits(F.col("score"))), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query", "rank", "doc_id", "score")


# Four example searches as DuckDB SQL over a view ``corpus_files``; the tests compare the two.
SEARCH_DOCUMENTS_SQL = f"""
WITH asked AS (SELECT DISTINCT q AS query, unnest(string_split(q, ' ')) AS term
               FROM (SELECT unnest(['the and of', 'C# e-mail', 'ka KA', 'и не']) AS q) x),
     scores AS (SELECT query, doc_id, sum(tf_idf) AS score FROM asked JOIN ({TF_IDF_SQL}) t USING (term)
                GROUP BY query, doc_id HAVING sum(tf_idf) > 0)
SELECT query, rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY printf('%.9e', score)::DOUBLE DESC, doc_id)::INTEGER AS rank
  FROM scores) r
WHERE rank <= 10
"""
