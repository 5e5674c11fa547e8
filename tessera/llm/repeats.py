"""Passages that occur more than once in a corpus, found exactly and taken out.

A window is a fixed number of consecutive words.  A window repeats if its words
also begin anywhere else, in the same document or another one, and every word that
a repeated window covers is removed.

Windows with the same words share everything that is computed from them, such as
the smallest hash among their word groups.  That hash names the shard a window
goes to, so equal windows meet in one shard and shards need not see each other's
texts.  Neighbouring windows mostly have the same smallest hash and travel as one
segment.  Segments whose hash occurs nowhere else cannot hold a repeated window and
never leave the first count; equal segments are counted and travel once.

Each shard builds a compressed FM-index (:class:`FMIndex`) of its segments and
streams every segment through it from the right: a backward search extends a match
word by word for as long as the matched words occur at least twice, and reports the
windows inside matches that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import Memory
from tessera.session import materialize

GROUP_WORDS = 12
ODD = 0x9E3779B97F4A7C15


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.words, self.before, self.zeros = [], [], []
        order = symbols
        for bit in range(bits - 1, -1, -1):
            ones = (order >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            self.words.append(packed)
            self.before.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1])
            self.zeros.append(len(ones) - int(ones.sum()))
            order = np.concatenate((order[~ones], order[ones]))
        self.bits = bits

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` leads when the sequence is sorted level by level along ``symbol``."""
        for level in range(self.bits):
            words = self.words[level][at >> 6]
            ones = self.before[level][at >> 6] + np.bitwise_count(
                words & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> (self.bits - 1 - level) & 1, self.zeros[level] + ones, at - ones)
        return at


class FMIndex:
    """Counts how often words occur in a row within a set of segments."""

    def __init__(self, segments: list[np.ndarray]):
        lengths = np.array([len(s) for s in segments])
        self.ends = np.cumsum(lengths + 1) - 1  # where each segment's end mark stands
        joined = np.concatenate([np.append(s, np.uint64(0)) for s in segments])
        marks = np.zeros(len(joined), bool)
        marks[self.ends] = True
        self.text = np.empty(len(joined), np.int64)
        vocabulary, coded = np.unique(joined[~marks], return_inverse=True)
        self.text[~marks] = coded + 1
        self.text[marks] = 0
        # Sort all suffixes by doubling the length compared; each end mark differs from the others.
        rank = np.where(marks, np.cumsum(marks) - 1, self.text + len(segments))
        width, n = 1, len(joined)
        while True:
            follow = np.zeros(n, np.int64)
            follow[:-width or n] = rank[width:] + 1
            pair = rank * (n + len(vocabulary) + len(segments) + 2) + follow
            order = np.argsort(pair, kind="stable")
            step = np.append(0, np.cumsum(pair[order][1:] != pair[order][:-1]))
            rank = np.empty(n, np.int64)
            rank[order] = step
            width *= 2
            if step[-1] == n - 1 or width >= n:
                break
        bits = max(1, int(len(vocabulary)).bit_length())
        self.last = WaveletMatrix(self.text[order - 1], bits)
        counts = np.bincount(self.text, minlength=len(vocabulary) + 1)
        self.less = np.cumsum(counts) - counts
        # Where each symbol's occurrences begin once the wavelet matrix has sorted them.
        self.base = self.last.rank(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        self.size = n

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` followed by what ``[low, high)`` begin with."""
        shift = self.less[symbol] - self.base[symbol]
        return self.last.rank(symbol, low) + shift, self.last.rank(symbol, high) + shift


def repeated_windows(segments: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of window starts whose words occur twice: ``(segment, first, last)``, last included."""
    index = FMIndex(segments)
    begin = np.append(0, index.ends[:-1] + 1)
    segment = np.arange(len(segments))
    end = index.ends - 1  # last word of the match
    at = end.copy()  # next word to take in, leftwards
    low, high = np.zeros(len(segments), np.int64), np.full(len(segments), index.size)
    found = []
    while len(segment):
        inside = at >= begin[segment]
        new_low, new_high = index.extend(low, high, index.text[np.maximum(at, 0)])
        going = inside & (new_high - new_low >= 2)
        stop = ~going
        matched = stop & (end - at >= window)
        found.append((segment[matched], at[matched] + 1 - begin[segment[matched]],
                      end[matched] - window + 1 - begin[segment[matched]]))
        # What ended at a word goes on with the next window to the left.
        restart = np.where(matched, at + window - 1, end - 1)
        low, high = np.where(going, new_low, 0), np.where(going, new_high, index.size)
        end = np.where(going, end, restart)
        at = np.where(going, at - 1, restart)
        more = going | (inside & (end - begin[segment] >= window - 1))
        segment, end, at, low, high = (x[more] for x in (segment, end, at, low, high))
    return tuple(np.concatenate(part) for part in zip(*found))


def _word_hashes(memory: Memory, text: str) -> np.ndarray:
    words = text.encode().split()  # of bytes: splits at ASCII white space only
    return np.fromiter(map(memory.__getitem__, words), np.uint64, len(words))


def _mixed(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring values."""
    out = np.zeros(len(values) - length + 1, np.uint64)
    for i in range(length):
        out = out * np.uint64(ODD) + values[i:i + len(out)]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def _runs(window: int):
    """One row per run of windows with the same smallest hash.

    ``twice`` tells that the document has that hash at two places, so the run itself
    may hold a window twice.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(xxhash.xxh64_intdigest)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = _word_hashes(memory, text.as_py())
                if len(hashes) < window:
                    continue
                groups = _mixed(hashes, GROUP_WORDS)
                least = np.lib.stride_tricks.sliding_window_view(groups, window - GROUP_WORDS + 1).min(1)
                first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                size = np.diff(np.append(first, len(least)))
                sums = np.append(np.uint64(0), np.cumsum(_mixed(hashes, window), dtype=np.uint64))
                whole = (sums[first + size] - sums[first]) * np.uint64(ODD) + size.astype(np.uint64)
                groups.sort()
                twice = np.isin(least[first], groups[1:][groups[1:] == groups[:-1]])
                rows.append((least[first].view(np.int64), whole.view(np.int64), np.full(len(first), key),
                             first.astype(np.int32), size.astype(np.int32), twice))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                 names=["shard", "segment", "key", "start", "windows", "twice"])
    return runs


def _cut(window: int):
    """The words, as hashes, of the segments asked for in each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(xxhash.xxh64_intdigest)
        for batch in batches:
            names, words = [], []
            for text, asked in zip(batch.column(0), batch.column(1).to_pylist()):
                hashes = _word_hashes(memory, text.as_py())
                names += [(a["shard"], a["segment"]) for a in asked]
                words += [hashes[a["start"]:a["start"] + a["windows"] + window - 1].tobytes() for a in asked]
            if names:
                shard, segment = zip(*names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard, pa.int64()), pa.array(segment, pa.int64()), pa.array(words, pa.binary())],
                    names=["shard", "segment", "words"])
    return cut


def _search(window: int):
    """Repeated windows among the segments of one partition's shards."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for shard, segment, words in zip(*(c.to_pylist() for c in batch.columns)):
                held[shard, segment] = np.frombuffer(words, np.uint64)
        if not held:
            return
        names = np.array(list(held))
        which, first, last = repeated_windows(list(held.values()), window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[which, 0]), pa.array(names[which, 1]),
             pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
            names=["shard", "segment", "first", "last"])
    return search


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``(key, repeats)``: the ranges ``(first, last)`` of repeated windows' starts in each text.

    ``docs`` has ``key`` and ``text``; texts without a repeated window have no row.
    """
    runs = materialize(docs.mapInArrow(
        _runs(window), "shard long, segment long, key long, start int, windows int, twice boolean"), "repeats-runs")
    segments = runs.groupBy("shard", "segment").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("key", "start", "windows")).alias("one"))
    # A shard is worth a search if it has different segments or one that may repeat itself.
    shared = segments.groupBy("shard").agg((F.max("twice") | (F.count("*") > 1)).alias("search"),
                                           F.sum("copies").alias("n")).where("search OR n > 1")
    segments = materialize(segments.drop("twice").join(shared.drop("n"), "shard"), "repeats-segments")
    asked = segments.where("search").select("one.key", F.struct(
        "shard", "segment", "one.start", "one.windows").alias("asked")).groupBy("key").agg(
        F.collect_list("asked").alias("asked"))
    words = docs.join(asked, "key").select("text", "asked") \
        .mapInArrow(_cut(window), "shard long, segment long, words binary")
    found = words.repartition("shard").mapInArrow(
        _search(window), "shard long, segment long, first int, last int")
    copied = segments.where("copies > 1").select(
        "shard", "segment", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last"))
    return runs.join(found.unionByName(copied), ["shard", "segment"]) \
        .select("key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")) \
        .groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("repeats"))


def _without(text: Column, repeats: Column, window: int) -> Column:
    @F.arrow_udf("struct<kept: string, n_words: bigint, n_removed: bigint>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            kept, sizes, removed = [], [], []
            for text, found in zip(texts, ranges.to_pylist()):
                words = text.as_py().encode().split()
                sizes.append(len(words))
                if found:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["first"] for r in found], 1)
                    np.add.at(change, [r["last"] + window for r in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["kept", "n_words", "n_removed"])
    return keep(text, repeats)


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with ``kept``, ``n_words`` and ``n_removed`` in a struct column ``deduplicated``.

    ``kept`` has the words of ``text`` that no repeated window covers, joined by one
    space.  All rows and columns stay; a NULL text has no words, and texts shorter
    than a window lose none.  Repeated rows are copies of each other, so all their
    windows repeat.
    """
    keyed = docs.withColumn("__text", F.coalesce("text", F.lit(""))) \
        .withColumn("__key", F.xxhash64("doc_id", "__text"))
    repeats = find_repeats(keyed.select(F.col("__key").alias("key"), F.col("__text").alias("text")), window)
    return keyed.join(repeats.withColumnsRenamed({"key": "__key", "repeats": "__repeats"}), "__key", "left") \
        .withColumn("deduplicated", _without(F.col("__text"), F.col("__repeats"), window)) \
        .select(*[f"`{c}`" for c in docs.columns], "deduplicated")
