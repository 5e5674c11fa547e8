"""One function of ``(spark, folder)`` per job over the tables in a folder.

Each applies its operator to the whole table and returns identifiers, counts and
digests of what the operator produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, near_embeddings, neighbours, packing, pages, privacy, ranking, repeats, simhash, token_files,
                         toxicity)
from tessera.session import new_work_dir

SEQUENCE_TOKENS = 4096
SEQUENCE_END = 2
TOKEN_LIMIT = 512
SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2
TOXIC_SCORE = 0.3
REPEATED_WORDS = 35
QUERY_STEP = 50
DOCUMENT_END = 0
BEST_DOCUMENTS = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of one length."""
    return packing.pack(_table(spark, folder, "documents"), bpe.tokenizer_file("word_bpe_49k.json"),
                        SEQUENCE_END, SEQUENCE_TOKENS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of their decoding."""
    ranks = bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    ids = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of every document in bytes and tokens, and how much of it fits the token limit."""
    counts = bpe.token_counts(F.col("text"), bpe.tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)
    return _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counts.alias("counted")).select(
        "doc_id", "n_bytes", "counted.n_tokens",
        (F.col("counted.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "counted.fit_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels took no part.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    table = _table(spark, folder, "pages")
    text = pages.main_text(F.col("html"), pages.train(table))
    return table.select("page_id", "url", text.alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = privacy.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda kinds: F.array_join(F.concat(*[
        F.expr(f"transform({kind}, x -> concat_ws(':', '{kind}', x.start, x.end))") for kind in kinds]), ",")
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in privacy.PATTERNS],
        F.sha2(listed(privacy.PATTERNS), 256).alias("base_sha256"),
        listed([*privacy.PATTERNS, "term"]).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the others."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), REPEATED_WORDS)
    return kept.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed",
                       F.sha2("deduplicated.kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly equal embeddings; the first of each group is kept."""
    found = near_embeddings.near_duplicates(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in token files, read back from them, and their checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), path, bpe.tokenizer_file("byte_bpe_50k.json"), DOCUMENT_END)
    return token_files.read(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.checksum(F.col("ids")).alias("ids_crc32"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to see where its text has leaked."""
    return ranking.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), BEST_DOCUMENTS)
