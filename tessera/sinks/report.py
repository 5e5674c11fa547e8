"""Text report sink: ordered ``key TAB value`` lines in an output folder.

:func:`write_report` sorts with a range-partitioned sort and writes the
partitions as text part files, so the part files read in name order give the
lines in order.  Earlier output in the folder is replaced (``overwrite``).

:func:`number_lines` gives every line its 1-based position without a global
single-partition window: after the distributed sort each partition's rows are
tagged with the partition index and a per-partition counter, the tagged rows
are written once as a table in the shared checkpoint folder (so the sort runs
once and every later read sees the same numbering), and a tiny table of
per-partition offsets -- one row per partition, a proven size bound -- is
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def write_report(lines: DataFrame, order: Sequence[Column | str], path: str,
                 line_col: str = "line") -> None:
    """Write ``line_col`` sorted by ``order`` as text files under ``path``, replacing it."""
    lines.orderBy(*order).select(line_col).write.mode("overwrite").text(path)


def number_lines(lines: DataFrame, order: Sequence[Column | str],
                 line_col: str = "line") -> DataFrame:
    """``(line_no, line)`` with ``line_no`` the 1-based position in ``order``."""
    spark = lines.sparkSession
    tagged = lines.orderBy(*order).select(
        F.col(line_col).alias("line"), F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"))
    table = new_work_dir(spark, "numbered-lines")
    tagged.write.parquet(table)
    fixed = spark.read.parquet(table)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return fixed.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + local + 1).cast("bigint").alias("line_no"), "line")
