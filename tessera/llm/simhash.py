"""SimHash fingerprints of texts and the groups they form at a small bit distance.

Fingerprints link when at most ``max_bits`` of their 64 bits differ, and linked
fingerprints form groups.  Only distinct fingerprints are compared, so a text
copied a million times costs as much as one.

Cut into ``max_bits + 1`` blocks, two linked fingerprints agree on a whole block.
Every fingerprint is therefore sent once per block to the task that holds all
fingerprints with the same value there.  In the task a :class:`GrayIndex` finds
the linked ones: fingerprints sorted by Gray rank differ little from their
neighbours, so groups of neighbours share most bits.  An upper node keeps the
shared bits of its group, a lower node only what it adds to them, and a search
adds up the differences on its way down and drops a whole group as soon as they
exceed the limit.

A task reports no pairs but the links of a spanning forest, at most one per
fingerprint, and connected components join the tasks' forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import Groups
from tessera.operators.graph import component_roots
from tessera.session import materialize

FANOUT = 16
SEED = 42
#: Bits set in every byte value, most significant bit first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    joined = b" ".join(words)
    n = max(1, len(words) - words_per_shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in
                       zip([0, *ends], ends[min(words_per_shingle, len(words)) - 1:])], dtype=">u8")
    columns = hashes.view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """``bigint`` holding the 64 bits of a text's SimHash; a NULL text has no words."""
    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([text_fingerprint(t.as_py() or "", words_per_shingle) for t in batch],
                                    np.uint64).view(np.int64))
    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the binary-reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree over distinct 64-bit codes that finds links of codes within ``max_bits``."""

    def __init__(self, codes: np.ndarray, max_bits: int):
        self.codes = codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        self.max_bits = max_bits
        shared, ones = [np.full(len(codes), ~np.uint64(0))], [codes]
        while len(ones[-1]) > FANOUT:
            starts = np.arange(0, len(ones[-1]), FANOUT)
            low, high = (f.reduceat(ones[-1], starts) for f in (np.bitwise_and, np.bitwise_or))
            shared.append(np.bitwise_and.reduceat(shared[-1], starts) & ~(low ^ high))
            ones.append(low & shared[-1])
        for level in range(len(shared) - 1):  # a node keeps what its parent does not say
            shared[level] = shared[level] & ~np.repeat(shared[level + 1], FANOUT)[:len(shared[level])]
        self.shared, self.ones = shared, ones
        self.groups = Groups(len(codes))

    def _single(self) -> list[np.ndarray]:
        """For every node, the group all its codes are in already, or -1."""
        low = high = self.groups.settle()
        levels = [low]
        for _ in self.shared[1:]:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            levels.append(np.where(low == high, low, -1))
        return levels

    def _search(self, asked: np.ndarray, single: list[np.ndarray]) -> None:
        top = len(self.shared) - 1
        who = np.repeat(asked, len(self.ones[top]))
        node = np.tile(np.arange(len(self.ones[top])), len(asked))
        differ = np.zeros(len(who), np.int64)
        for level in range(top, -1, -1):
            keep = single[level][node] != single[0][who]  # nothing new in the own group
            who, node, differ = who[keep], node[keep], differ[keep]
            differ = differ + np.bitwise_count(
                (self.codes[who] ^ self.ones[level][node]) & self.shared[level][node])
            keep = differ <= self.max_bits
            who, node, differ = who[keep], node[keep], differ[keep]
            if level:
                children = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = children < len(self.ones[level - 1])
                who, differ = np.repeat(who, FANOUT)[inside], np.repeat(differ, FANOUT)[inside]
                node = children[inside]
        self.groups.join(who, node)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every code that is not the first of its group, with the first."""
        if len(self.codes) > 1:
            near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= self.max_bits
            self.groups.join(np.flatnonzero(near), np.flatnonzero(near) + 1)
            at, step = 0, 64
            while at < len(self.codes):  # short steps first: what they join, later ones skip
                self._search(np.arange(at, min(at + step, len(self.codes))), self._single())
                at, step = at + step, min(2 * step, 2048)
        root = self.groups.settle()
        others = np.flatnonzero(root != np.arange(len(root)))
        return self.codes[others], self.codes[root[others]]


def _block_links(max_bits: int):
    """Spanning links of each (block, value) group among a partition's rows."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not held:
            return
        block, codes = (np.concatenate(part) for part in zip(*held))
        for own in np.unique(block):
            mine = np.unique(codes[block == own]).view(np.uint64)
            a, b = GrayIndex(mine, max_bits).links()
            for i in range(0, len(a), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[i:i + 100_000].view(np.int64)) for x in (a, b)], names=["a", "b"])
    return linked


def fingerprint_groups(codes: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, group)`` of the fingerprints in ``codes`` that link to a smaller one.

    ``group`` is the smallest fingerprint of the group; a fingerprint that is not
    in the result is its own group.
    """
    widths = [64 // (max_bits + 1) + (i < 64 % (max_bits + 1)) for i in range(max_bits + 1)]
    shifts = [sum(widths[:i]) for i in range(max_bits + 1)]
    blocks = F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("fingerprint", s).bitwiseAND(F.lit((1 << w) - 1)).alias("value"))
        for i, (s, w) in enumerate(zip(shifts, widths))])
    dealt = codes.select("fingerprint").distinct().select("fingerprint", F.inline(blocks)) \
        .repartition("block", "value").select("block", "fingerprint")
    links = dealt.mapInArrow(_block_links(max_bits), "a long, b long")
    return component_roots(links).select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))


def near_duplicates(docs: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents that links
    reach.  Texts without words have fingerprint 0 and link like any other.
    Repeated rows stay; a NULL id is never a component's id unless all are NULL.
    """
    marked = materialize(docs.select(
        "doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")), "fingerprints")
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = codes.join(fingerprint_groups(codes, max_bits), "fingerprint", "left") \
        .withColumn("group", F.coalesce("group", "fingerprint"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicate(docs: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so NULL and repeated ids do no harm; of rows
    that agree in both, one stays.  All columns are kept.
    """
    keyed = docs.withColumn("__row", F.struct(F.col("doc_id"), F.xxhash64("text").alias("text")))
    groups = near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"), words_per_shingle, max_bits)
    first = groups.select(F.col("component_id").alias("__row")).distinct()
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
