"""Corpus jobs over a folder holding ``corpus_files.parquet``.

Each function takes ``(spark, folder)`` and returns the job's result as a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import phrases, search, similarity, sketches, text
from tessera.session import new_work_dir
from tessera.sources.tables import read_corpus_files

#: Searches of several kinds: common words, signs, words that differ in case, another script.
EXAMPLE_SEARCHES = ("the and of", "C# e-mail", "ka KA", "и не")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_documents(read_corpus_files(spark, folder))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(doc_id, text)`` row per corpus file, empty files included."""
    return _docs(spark, folder)


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_size(_docs(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_docs(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_docs(spark, folder))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_frequency(_docs(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return text.document_frequency(_docs(spark, folder))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return text.tf_idf(_docs(spark, folder))


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_terms(word_count(spark, folder), 100)


def top_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_terms_per_document(tf_idf(spark, folder), 10)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return text.duplicate_documents(read_corpus_files(spark, folder))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_terms(_docs(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_docs(spark, folder))


def document_similarity_topk(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_documents(tf_idf(spark, folder), 5)


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.document_clusters(tf_idf(spark, folder))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.frequent_phrases(_docs(spark, folder))


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text.trending_terms(read_corpus_files(spark, folder))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Index the corpus below the checkpoint folder and run the example searches."""
    index = new_work_dir(spark, "term-index")
    search.write_index(_docs(spark, folder), index)
    return search.search(spark, index, EXAMPLE_SEARCHES)
