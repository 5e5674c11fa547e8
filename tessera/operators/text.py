"""Corpus statistics: tokens, word counts, term and document frequencies, TF-IDF.

All operators take a documents DataFrame ``(doc_id, text)`` -- see
:func:`corpus_documents` -- and return unordered DataFrames.

Plan notes
----------
* A document is one row, so its token count (``doc_length``) is the size of
  its token array: no window or join is needed to attach it.
* Counting ``(doc_id, term)`` pairs uses a partial (map-side) aggregate, so the
  shuffle carries distinct pairs only.  Very common terms therefore cost no
  more than rare ones in the shuffle.
* Document frequency is an aggregate joined back on ``term``, not a window over
  ``term``: a window would put every row of a common word into one task,
  whereas the join lets AQE broadcast a small vocabulary or split a skewed
  join partition.
* Tokens are exploded with ``explode_outer`` and empty documents dropped by the
  NULL term it yields: a plain ``explode`` makes the optimizer add a
  ``size(tokens) > 0`` filter that runs the tokenizing regex a second time.
* The corpus size ``N`` is a scalar subquery over the documents (it counts
  empty documents too) and is inlined as a constant; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens


def corpus_documents(corpus_files: DataFrame, name_col: str = "file_name",
                     body_col: str = "body") -> DataFrame:
    """One row per file: ``doc_id`` is the file name, ``text`` the body ('' for NULL)."""
    return corpus_files.select(F.col(name_col).alias("doc_id"),
                               F.coalesce(F.col(body_col), F.lit("")).alias("text"))


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: ``(doc_id, pos, term)`` with a 1-based ``pos``."""
    exploded = docs.select("doc_id", F.posexplode_outer(tokens("text")).alias("pos0", "term"))
    return exploded.where(F.col("term").isNotNull()).select(
        "doc_id", (F.col("pos0") + 1).cast("bigint").alias("pos"), "term")


def word_count(docs: DataFrame) -> DataFrame:
    """Occurrences of every distinct token over all documents: ``(term, n)``."""
    terms = docs.select(F.explode_outer(tokens("text")).alias("term")) \
        .where(F.col("term").isNotNull())
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row ``n_docs``: every document counts, empty ones included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def _n_docs(docs: DataFrame):
    return docs.select(F.count(F.lit(1))).scalar()


def term_frequency(docs: DataFrame) -> DataFrame:
    """``(doc_id, term, n, doc_length, tf)`` for every term present in a document."""
    per_doc = docs.select("doc_id", tokens("text").alias("toks"))
    occurrences = per_doc.select("doc_id", F.size("toks").cast("bigint").alias("doc_length"),
                                 F.explode_outer("toks").alias("term")) \
        .where(F.col("term").isNotNull())
    counts = occurrences.groupBy("doc_id", "term", "doc_length") \
        .agg(F.count(F.lit(1)).alias("n"))
    return counts.select("doc_id", "term", "n", "doc_length",
                         (F.col("n") / F.col("doc_length")).alias("tf"))


def document_frequency(docs: DataFrame, tf: DataFrame | None = None) -> DataFrame:
    """``(term, df, n_docs, idf)`` with ``idf = log2(n_docs / df)``, unsmoothed."""
    tf = term_frequency(docs) if tf is None else tf
    # Summing sign(n) (always 1) rather than counting rows keeps ``n`` in use, so
    # the term-count aggregate below is the same plan as the one tf_idf joins
    # against and Spark reuses its shuffle instead of tokenizing twice.
    df_counts = tf.groupBy("term").agg(F.sum(F.signum("n")).cast("bigint").alias("df"))
    n_docs = _n_docs(docs)
    return df_counts.select(
        "term", "df", n_docs.cast("bigint").alias("n_docs"),
        F.log2(n_docs.cast("double") / F.col("df")).alias("idf"))


def tf_idf_detail(docs: DataFrame) -> DataFrame:
    """TF-IDF rows with their parts: ``(doc_id, term, n, doc_length, tf, df, idf, tf_idf)``."""
    tf = term_frequency(docs)
    dfreq = document_frequency(docs, tf).select("term", "df", "idf")
    joined = tf.join(dfreq, "term")
    return joined.select("doc_id", "term", "n", "doc_length", "tf", "df", "idf",
                         (F.col("tf") * F.col("idf")).alias("tf_idf"))


def tf_idf(docs: DataFrame) -> DataFrame:
    """``(doc_id, term, tf_idf)``: ``(n / len) * log2(N / df)``; zero scores kept."""
    return tf_idf_detail(docs).select("doc_id", "term", "tf_idf")


def top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms, ``(rank, term, n)``; ties by term.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition; the rank window then sees at
    most ``k`` rows.
    """
    order = [F.desc("n"), F.asc("term")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "n")


def top_terms_per_document(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored terms of each document: ``(doc_id, rank, term, tf_idf)``.

    Spark plans the rank filter as a window group limit, so each task keeps
    at most ``k`` rows per document before the final window.
    """
    w = Window.partitionBy("doc_id").orderBy(F.desc("tf_idf"), F.asc("term"))
    ranked = scores.select("doc_id", "term", "tf_idf", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("doc_id", "rank", "term", "tf_idf")


def duplicate_documents(corpus_files: DataFrame, name_col: str = "file_name",
                        body_col: str = "body") -> DataFrame:
    """Groups of files with exactly the same non-empty body.

    Files are grouped by the SHA-256 of their bodies: one scan, and no body moves.
    """
    files = corpus_files.where(F.col(body_col) != "")
    groups = files.groupBy(F.sha2(F.col(body_col), 256).alias("digest")).agg(
        F.sort_array(F.collect_list(name_col)).alias("doc_ids"), F.count(F.lit(1)).alias("n_docs"))
    return groups.where(F.col("n_docs") >= 2).select(
        F.col("doc_ids")[0].alias("first_doc_id"), "doc_ids", "n_docs")


def trending_terms(corpus_files: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` terms of each day whose share of its documents rose most against the ``days`` before.

    ``(day, rank, term, share, share_before)``.  Days without documents, or with none before, give no rows.
    Documents are counted per day and term first, so a word has at most one row a day in
    its window.  On one day all shares have the same denominators, so whole numbers decide the order.
    """
    dated = corpus_files.select(F.datediff(F.to_date("added_at"), F.lit("1970-01-01").cast("date")).alias("date"), "body")
    before = lambda *keys: Window.partitionBy(*keys).orderBy("date").rangeBetween(-days, -1)
    # One row per day.
    totals = dated.groupBy("date").agg(F.count(F.lit(1)).alias("n_all")) \
        .withColumn("all_before", F.sum("n_all").over(before())).where(F.col("all_before") > 0)
    counts = dated.select("date", F.explode(F.array_distinct(tokens("body"))).alias("term")) \
        .groupBy("date", "term").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("n_before", F.coalesce(F.sum("n").over(before("term")), F.lit(0)))
    risen = counts.join(totals, "date").withColumn(
        "rise", F.col("n") * F.col("all_before") - F.col("n_before") * F.col("n_all")).where(F.col("rise") > 0)
    order = Window.partitionBy("date").orderBy(F.desc("rise"), "term")
    return risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("date")).alias("day"), "rank", "term",
        (F.col("n") / F.col("n_all")).alias("share"), (F.col("n_before") / F.col("all_before")).alias("share_before"))


# The same results as DuckDB SQL over a view ``corpus_files``; the tests compare the two.
CORPUS_TOKENS_SQL = r"""
SELECT file_name AS doc_id,
       regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+') AS toks
FROM corpus_files
"""

READ_CORPUS_SQL = "SELECT file_name AS doc_id, coalesce(body, '') AS text FROM corpus_files"

CORPUS_SIZE_SQL = "SELECT count(*)::BIGINT AS n_docs FROM corpus_files"

TOKENIZE_SQL = f"""
SELECT doc_id, unnest(generate_series(1, len(toks)))::BIGINT AS pos, unnest(toks) AS term
FROM ({CORPUS_TOKENS_SQL}) t
"""

WORD_COUNT_SQL = f"""
SELECT term, count(*)::BIGINT AS n
FROM (SELECT unnest(toks) AS term FROM ({CORPUS_TOKENS_SQL}) t) u
GROUP BY term
"""

TERM_FREQUENCY_SQL = f"""
SELECT doc_id, term, count(*)::BIGINT AS n, any_value(doc_length)::BIGINT AS doc_length,
       count(*) / any_value(doc_length) AS tf
FROM (SELECT doc_id, len(toks) AS doc_length, unnest(toks) AS term
      FROM ({CORPUS_TOKENS_SQL}) t) u
GROUP BY doc_id, term
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*)::BIGINT AS df, (SELECT count(*) FROM corpus_files)::BIGINT AS n_docs,
       log2((SELECT count(*) FROM corpus_files) / count(*)) AS idf
FROM (SELECT DISTINCT doc_id, term FROM ({TERM_FREQUENCY_SQL}) x) y
GROUP BY term
"""

TF_IDF_SQL = f"""
SELECT tf.doc_id, tf.term, tf.tf * d.idf AS tf_idf
FROM ({TERM_FREQUENCY_SQL}) tf JOIN ({DOCUMENT_FREQUENCY_SQL}) d USING (term)
"""

TOP_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM ({WORD_COUNT_SQL}) w
ORDER BY n DESC, term
LIMIT 100
"""

TOP_TERMS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, rank, term, tf_idf FROM (
  SELECT doc_id, term, tf_idf,
         CAST(row_number() OVER (PARTITION BY doc_id ORDER BY tf_idf DESC, term) AS INTEGER) AS rank
  FROM ({TF_IDF_SQL}) s) r
WHERE rank <= 10
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT min(file_name) AS first_doc_id, list_sort(list(file_name)) AS doc_ids,
       count(*)::BIGINT AS n_docs
FROM corpus_files
WHERE body IS NOT NULL AND body <> ''
GROUP BY body
HAVING count(*) >= 2
"""

TRENDING_TERMS_SQL = r"""
WITH d AS (SELECT CAST(added_at AS DATE) AS day, list_distinct(
             regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS toks FROM corpus_files),
     a AS (SELECT day, count(*) AS n_all FROM d GROUP BY day),
     t AS (SELECT day, term, count(*) AS n FROM (SELECT day, unnest(toks) AS term FROM d) u GROUP BY day, term),
     b AS (SELECT x.day, any_value(x.n_all) AS n_all, sum(y.n_all) AS all_before
           FROM a x JOIN a y ON y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY x.day),
     p AS (SELECT x.day, x.term, any_value(x.n) AS n, coalesce(sum(y.n), 0) AS n_before
           FROM t x LEFT JOIN t y ON y.term = x.term AND y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY x.day, x.term)
SELECT day, rank, term, n / n_all AS share, n_before / all_before AS share_before FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n * all_before - n_before * n_all DESC, term)::INTEGER AS rank
  FROM p JOIN b USING (day) WHERE n * all_before > n_before * n_all) r
WHERE rank <= 10
"""
