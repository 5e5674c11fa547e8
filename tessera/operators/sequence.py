"""Neighbour and run operators over ordered event sequences, safe under key skew.

``lag`` over ``Window.partitionBy(key)`` sorts every event of a key in one
task, so a gateway address that carries a third of all events would become
one giant task.  These operators add a time bucket to the window partition
(``floor(time / bucket_width)``), which splits a hot key into many tasks, and
then repair the bucket boundaries exactly:

* the window pass also yields one summary row per ``(key, bucket)`` (its last
  event, first time, ...), taken from the window's own output, which is
  already partitioned on ``(key, bucket)``: no new shuffle is needed, and when
  the rows carry only the columns the window uses, Spark reuses the window's
  input exchange, so the source is scanned once;
* a window over the summaries -- one row per non-empty bucket, so a few
  thousand rows per key and month -- hands each bucket what it needs from the
  buckets before it;
* the summaries join back on ``(key, bucket)``.  The event side comes out of
  the window hash-partitioned and sorted on those columns, so only the small
  summary side moves (or AQE broadcasts it when it is small).

The result is the same as the unbucketed window for any bucket width; the
width only trades task size against summary size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_bucket"


def _bucketed(df: DataFrame, time_col: str, bucket_width: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(time_col) / F.lit(bucket_width)).cast("bigint"))


def with_previous(df: DataFrame, keys: Sequence[str], time_col: str,
                  tie_cols: Sequence[str], carry: Sequence[str],
                  bucket_width: int, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``(time_col, *tie_cols)`` within ``keys``; the first
    row of every key gets NULLs.  ``time_col`` must be an integer column and
    ``keys`` must be non-null.
    """
    keys, order = list(keys), [time_col, *tie_cols]
    b = _bucketed(df, time_col, bucket_width)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    x = b.select("*", F.row_number().over(w).alias("_seq_rn"),
                 F.count(F.lit(1)).over(Window.partitionBy(*keys, BUCKET)).alias("_seq_n"),
                 *[F.lag(c).over(w).alias(prefix + c) for c in carry])

    # Each bucket's last row, taken from the window output itself so that both
    # branches share the window's shuffle (and the source is scanned once).
    fields = [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    last = x.where(F.col("_seq_rn") == F.col("_seq_n")) \
        .select(*keys, BUCKET, F.struct(*fields).alias("_seq_last"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    before = last.select(*keys, BUCKET, F.lag("_seq_last").over(wb).alias("_seq_before"))

    joined = x.join(before, [*keys, BUCKET], "left")
    first = F.col("_seq_rn") == 1
    out = [F.col(c) for c in df.columns]
    out += [F.when(first, F.col("_seq_before")[f"c{i}"]).otherwise(F.col(prefix + c))
            .alias(prefix + c) for i, c in enumerate(carry)]
    return joined.select(*out)


def run_starts(df: DataFrame, keys: Sequence[str], time_col: str, tie_cols: Sequence[str],
               max_gap: int, bucket_width: int, start_col: str = "run_start") -> DataFrame:
    """Split each key's sequence into runs and tag every row with its run's start time.

    A run continues while each row's ``time_col`` is at most ``max_gap`` after
    the previous row's; a larger gap starts a new run.  Times never decrease
    along the order, so a row's run start is the largest start mark at or
    before it -- a running maximum.  One bucketed window pass computes the
    marks of all rows but each bucket's first (whose predecessor lies in an
    earlier bucket) and their running maximum; the per-bucket summaries
    (first time, last time, largest mark) then decide whether each bucket's
    first row starts a run and carry the latest start into later buckets.
    """
    keys, order = list(keys), [time_col, *tie_cols]
    t = F.col(time_col)
    b = _bucketed(df, time_col, bucket_width)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = b.select("*", F.row_number().over(w).alias("_seq_rn"),
                 F.lag(time_col).over(w).alias("_seq_prev"))
    x = x.withColumn("_seq_mark", F.when(t - F.col("_seq_prev") > max_gap, t))
    x = x.withColumn("_seq_inside", F.max("_seq_mark").over(upto))

    summary = x.groupBy(*keys, BUCKET).agg(
        F.min(time_col).alias("_seq_first"), F.max(time_col).alias("_seq_last"),
        F.max("_seq_mark").alias("_seq_marks"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    prev_last = F.lag("_seq_last").over(wb)
    summary = summary.withColumn(
        "_seq_first_starts",
        prev_last.isNull() | (F.col("_seq_first") - prev_last > max_gap))
    summary = summary.withColumn(
        "_seq_bucket_mark",
        F.greatest("_seq_marks", F.when(F.col("_seq_first_starts"), F.col("_seq_first"))))
    summary = summary.select(
        *keys, BUCKET, "_seq_first", "_seq_first_starts",
        F.max("_seq_bucket_mark").over(wb.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_seq_carry"))

    joined = x.join(summary, [*keys, BUCKET], "left")
    start = F.greatest("_seq_inside", F.when(F.col("_seq_first_starts"), F.col("_seq_first")),
                       "_seq_carry")
    return joined.select(*[F.col(c) for c in df.columns], start.alias(start_col))


def with_next(df: DataFrame, keys: Sequence[str], time_col: str, tie_cols: Sequence[str], mark: Column,
              carry: Sequence[str], bucket_width: int, name: str = "next") -> DataFrame:
    """Add the struct ``name``: time, ties and ``carry`` of the first marked row at or after each row.

    Rows are ordered by ``(time_col, *tie_cols)`` within ``keys``; ``name`` is NULL where no marked row
    follows.  Each bucket is read backwards, and the first mark of every bucket is handed to
    the buckets before it.
    """
    keys, order = list(keys), [time_col, *tie_cols]
    marked = _bucketed(df, time_col, bucket_width).withColumn("_seq_mark", F.when(mark, F.struct(*order, *carry)))
    backwards = Window.partitionBy(*keys, BUCKET).orderBy(*[F.desc(c) for c in order])
    x = marked.withColumn("_seq_inside", F.last("_seq_mark", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    later = Window.partitionBy(*keys).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    after = marked.groupBy(*keys, BUCKET).agg(F.min("_seq_mark").alias("_seq_first")) \
        .select(*keys, BUCKET, F.last("_seq_first", ignorenulls=True).over(later).alias("_seq_after"))
    return x.join(after, [*keys, BUCKET], "left") \
        .select(*df.columns, F.coalesce("_seq_inside", "_seq_after").alias(name))


def running_total(df: DataFrame, keys: Sequence[str], time_col: str, value: Column, bucket_width: int,
                  upto: int = 0, name: str = "total") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of ``keys`` up to each row's time plus ``upto``.

    Rows of equal time count together, so ``upto=-1`` sums over strictly earlier rows.
    """
    keys = list(keys)
    b = _bucketed(df, time_col, bucket_width).withColumn("_seq_value", value)
    inside = Window.partitionBy(*keys, BUCKET).orderBy(time_col).rangeBetween(Window.unboundedPreceding, upto)
    x = b.withColumn("_seq_inside", F.sum("_seq_value").over(inside))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = b.groupBy(*keys, BUCKET).agg(F.sum("_seq_value").alias("_seq_sum")) \
        .select(*keys, BUCKET, F.sum("_seq_sum").over(earlier).alias("_seq_before"))
    return x.join(before, [*keys, BUCKET], "left").select(*df.columns, (
        F.coalesce("_seq_inside", F.lit(0)) + F.coalesce("_seq_before", F.lit(0))).alias(name))
