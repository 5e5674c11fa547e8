"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one of each group of near duplicates stays, repeated passages are
cut out of the texts, personal data is replaced, and what is left is packed.  Every
stage reads all that its predecessor kept and is written as a table before the next
one begins, so a lost executor never costs more than one stage.

The first four stages return the columns of their input.  NULL texts are kept as
they are until packing, which treats them as empty; an empty table gives empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, packing, privacy, queries, repeats, simhash, toxicity
from tessera.session import materialize


def _with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the length of the changed text brought up to date."""
    if "n_chars" in like.columns:
        kind = like.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                               .otherwise(F.length("text")).cast(kind))
    return docs.select(*[f"`{c}`" for c in like.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the labels' model does not call toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.deduplicate(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; other texts stay as they are."""
    done = repeats.remove_repeats(docs, queries.REPEATED_WORDS)
    return _with_text(done.withColumn("text", F.when(F.col("deduplicated.n_removed") > 0, F.col("deduplicated.kept"))
                                      .otherwise(F.col("text"))), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace identifiers, and terms that reveal them, in the texts."""
    return _with_text(privacy.sanitise(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return packing.pack(docs, bpe.tokenizer_file("word_bpe_49k.json"), queries.SEQUENCE_END, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result is the last stage's."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
