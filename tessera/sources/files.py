"""Readers for raw files: text lines, a folder of text documents, delimited rows.

These feed the same operators as the Parquet tables.  Every field of a
delimited file is read as text; the cleaning expressions add types, so a bad
value becomes NULL in one column instead of dropping or shifting the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``(text)``."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def _empty_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Base names of the zero-byte files in ``folder`` that match ``glob`` (metadata only)."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [f.getPath().getName() for f in found if f.isFile() and not f.getLen()]


def read_text_corpus(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One ``(doc_id, text)`` row per file of ``folder``; ``doc_id`` is the base name.

    Files are read whole by the tasks.  Spark's scans have no row for an empty file, so only the
    names of those are listed here and added with an empty text.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    texts = files.select(F.substring_index("path", "/", -1).alias("doc_id"), F.col("content").cast("string").alias("text"))
    empty = spark.createDataFrame([(name, "") for name in _empty_files(spark, folder, glob)], "doc_id string, text string")
    return texts.unionAll(empty)


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str],
                   header: bool = False, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Comma-separated rows read by position into text columns named ``columns``.

    Quoted fields may hold the separator (``"13,000"``), line breaks, and quotes written twice.
    Values keep their surrounding spaces, and empty fields are NULL.  Missing trailing fields are
    NULL; extra fields are ignored.  If a file's lines end in CR LF, quoted ones read as LF.  A byte-order mark at the start of a file is skipped.  With
    ``header=True`` the first line is skipped, never used for names.

    One task reads each file from end to end, since only that tells which line breaks are quoted.
    Pass ``multi_line=False`` for large files without quoted line breaks: many tasks then share a file.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("mode", "PERMISSIVE").option("encoding", "UTF-8").option("multiLine", multi_line)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    return rows.withColumns({columns[0]: F.regexp_replace(columns[0], "^\ufeff", "")})
