"""Document similarity: exact cosine top-k neighbours and spherical k-means clusters.

Both start from TF-IDF rows, drop zero scores (they add nothing to a dot
product or a length) and scale every document to unit length, so cosine
similarity is a plain dot product.  Documents are dealt into blocks by a hash
of their id, and a block is one row, so a task multiplies whole blocks with numpy.
Terms are known by a 64-bit hash there.

Top-k neighbours (:func:`similar_documents`)
    Exact all-pairs similarity is quadratic by nature, but only in time.  The
    blocks are written once and joined with themselves without a key: a task reads
    two groups of blocks and multiplies every pair, so no vector is copied
    into a shuffle.  Only candidates for a document's best ``k`` leave a task, and a
    final window keeps the best.

Clusters (:func:`document_clusters`)
    Spherical k-means.  Every round is one pass over the blocks, which brings each
    document to its nearest centroid and adds up the vectors of each cluster;
    what a task holds of the centroids is one weight per cluster and term.
    Assignments and sums are written every round as a table below the shared
    checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

MIN_SIMILARITY = 1e-12
TIE_DECIMALS = 9
BLOCK_DOCS = 2048
#: Most non-zero scores of an average block, so that long documents make smaller blocks.
BLOCK_SCORES = 500_000
#: Terms in more than one of so many documents of a block are multiplied as dense columns.
DENSE_SHARE = 12
DENSE_COLUMNS = 1024


def document_vectors(scores: DataFrame) -> DataFrame:
    """``(doc_id, terms, weights)``: a document's non-zero scores, divided by their length as a vector.

    Scores without a document are left out by the aggregate, not by a filter on ``doc_id``: Spark
    would push that filter into one of the two uses of the term counts and then count the terms twice.
    """
    score = F.struct(F.xxhash64("term").alias("term"), "tf_idf")
    docs = scores.where("tf_idf != 0").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("doc_id").isNotNull(), score)).alias("scores"),
        F.sqrt(F.sum(F.col("tf_idf") ** 2)).alias("len")).where(F.size("scores") > 0)
    return docs.select("doc_id", F.col("scores.term").alias("terms"),
                       F.transform("scores.tf_idf", lambda score: score / F.col("len")).alias("weights"))


def _in_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    """``(block, docs)``: about ``block_size`` documents a row, sorted by id."""
    size = vectors.agg(F.count("*").alias("docs"), F.sum(F.size("terms")).alias("scores")).first()
    blocks = max(1, math.ceil(size.docs / block_size), math.ceil((size.scores or 0) / BLOCK_SCORES))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    return materialize(vectors.groupBy(block).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "terms", "weights"))).alias("docs")), "similarity-blocks")


class _Block:
    """The documents of a block: their ids, and the scores as (document, term, weight) arrays."""

    def __init__(self, docs: pa.StructArray) -> None:
        self.ids = docs.field("doc_id")
        self.size = len(docs)
        self.docs = np.repeat(np.arange(self.size), pc.list_value_length(docs.field("terms")).to_numpy())
        self.terms = docs.field("terms").flatten().to_numpy()
        self.weights = docs.field("weights").flatten().to_numpy()


class _Lookup:
    """A block whose scores can be found by term."""

    def __init__(self, block: _Block) -> None:
        self.block = block
        order = np.argsort(block.terms, kind="stable")
        self.docs, self.weights = block.docs[order], block.weights[order]
        self.terms, self.starts, self.held = np.unique(block.terms[order], return_index=True, return_counts=True)
        self.dense = self.held * DENSE_SHARE > block.size
        self.column = np.where(self.dense, np.cumsum(self.dense) - 1, -1)

    def products(self, other: _Block, most: int) -> np.ndarray:
        """Dot products of the documents of ``other``, one a row, with all own ones, ``most`` single products at a time."""
        place = np.minimum(np.searchsorted(self.terms, other.terms), len(self.terms) - 1)
        shared = self.terms[place] == other.terms
        place, docs, weights = place[shared], other.docs[shared], other.weights[shared]
        size = self.block.size
        sums = np.zeros((other.size, size))
        own_column, column = np.repeat(self.column, self.held), self.column[place]
        for first in range(0, int(self.dense.sum()), DENSE_COLUMNS):
            sides = []
            for rows, at, columns, values in ((other.size, docs, column, weights),
                                              (size, self.docs, own_column, self.weights)):
                side = np.zeros((rows, DENSE_COLUMNS if first else min(DENSE_COLUMNS, int(self.dense.sum()))))
                here = (columns >= first) & (columns < first + DENSE_COLUMNS)
                side[at[here], columns[here] - first] = values[here]
                sides.append(side)
            sums += sides[0] @ sides[1].T
        rare = column < 0
        place, docs, weights = place[rare], docs[rare], weights[rare]
        done = np.concatenate([[0], np.cumsum(self.held[place])])
        start = 0
        while start < len(place):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + most, side="right")) - 1)
            held = self.held[place[start:stop]]
            own = np.arange(done[stop] - done[start]) + np.repeat(
                self.starts[place[start:stop]] - done[start:stop] + done[start], held)
            # The scores of a block are in the order of its documents, so these touch only a few rows.
            low, high = docs[start], docs[stop - 1] + 1
            cells = self.docs[own] + np.repeat((docs[start:stop] - low) * size, held)
            sums[low:high] += np.bincount(cells, self.weights[own] * np.repeat(weights[start:stop], held),
                                          minlength=(high - low) * size).reshape(-1, size)
            start = stop
        return sums


def _best(sums: np.ndarray, k: int, floor: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest values, ties by column, and each row's new ``floor``.

    A row's floor is a value that ``k`` others are known to reach; smaller ones are left out.
    """
    if floor is None:
        # The largest values of k different parts of a row are k values that reach the smallest of them.
        parts = np.arange(0, sums.shape[1], max(1, sums.shape[1] // (16 * k)))
        floor = np.partition(np.maximum.reduceat(sums, parts, axis=1), -k, axis=1)[:, -k] if len(parts) > k else np.zeros(len(sums))
    tie = 2 * 10.0 ** -TIE_DECIMALS
    rows, columns = np.nonzero(sums > np.maximum(floor - tie, MIN_SIMILARITY)[:, None])
    values = sums[rows, columns]
    order = np.lexsort((columns, -np.round(values, TIE_DECIMALS), rows))
    rows, columns, values = rows[order], columns[order], values[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    last = rank == k - 1
    floor = floor.copy()
    floor[rows[last]] = np.maximum(floor[rows[last]], values[last])
    return rows[rank < k], columns[rank < k], floor


def _block_pair_top_k(k: int, pair_budget: int):
    def top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        number, lookup = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                one, two = batch.column("one")[i].as_py(), batch.column("two")[i].as_py()
                if one != number:
                    number, lookup = one, _Lookup(_Block(batch.column("docs")[i].values))
                own, other = lookup.block, _Block(batch.column("others")[i].values)
                sums = lookup.products(other, pair_budget)
                if one == two:
                    np.fill_diagonal(sums, 0)
                sides = [(two, other, own, sums)] + ([(one, own, other, sums.T)] if one != two else [])
                for block, docs, others, values in sides:
                    rows, columns, floors[block] = _best(values, k, floors.get(block))
                    yield pa.RecordBatch.from_arrays(
                        [docs.ids.take(pa.array(rows)), others.ids.take(pa.array(columns)),
                         pa.array(np.minimum(values[rows, columns], 1.0))], ["doc_id", "other_doc_id", "similarity"])
    return top_k


def similar_documents(scores: DataFrame, k: int = 5, block_size: int = BLOCK_DOCS,
                      pair_budget: int = 200_000) -> DataFrame:
    """For each document, its ``k`` most similar other documents.

    ``(doc_id, rank, other_doc_id, similarity)``; ranks break ties (within
    1e-9) by ``other_doc_id``.  Documents whose vector is all zero get no rows.
    """
    blocks = _in_blocks(materialize(document_vectors(scores), "similarity-vectors"), block_size)
    pairs = blocks.select(F.col("block").alias("one"), "docs").crossJoin(
        blocks.select(F.col("block").alias("two"), F.col("docs").alias("others"))).where("one <= two")
    partial = pairs.mapInArrow(_block_pair_top_k(k, pair_budget),
                               "doc_id string, other_doc_id string, similarity double")
    w = Window.partitionBy("doc_id").orderBy(
        F.desc(F.round("similarity", TIE_DECIMALS)), F.asc("other_doc_id"))
    ranked = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("doc_id", "rank", "other_doc_id", "similarity")


def _centroids(values: pa.StructArray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all centroids, sorted, and a row of ``k`` weights for each; every centroid has length 1."""
    clusters, terms, weights = (values.field(name).to_numpy(zero_copy_only=False) for name in ("cluster", "term", "value"))
    lengths = np.sqrt(np.bincount(clusters, weights ** 2, minlength=k))
    known, place = np.unique(terms, return_inverse=True)
    table = np.zeros((len(known), k))
    table[place, clusters] = weights / lengths[clusters]
    return known, table


def _nearest_centroid(k: int, with_sums: bool):
    """Bring documents to their nearest centroid and, ``with_sums``, add up each cluster's vectors.

    A document gives ``(doc_id, cluster, NULL, similarity)``, a sum ``(NULL, cluster, term, weight)``.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table = None
        for batch in batches:
            for i in range(batch.num_rows):
                if known is None:
                    known, table = _centroids(batch.column("centroids")[i].values, k)
                block = _Block(batch.column("docs")[i].values)
                terms, code = np.unique(block.terms, return_inverse=True)
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                weights = np.where((known[place] == terms)[:, None], table[place], 0.0)
                dots = np.stack([np.bincount(block.docs, block.weights * weights[code, c], minlength=block.size)
                                 for c in range(k)], axis=1)
                nearest = dots.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [block.ids, pa.array(nearest, pa.int32()), pa.nulls(block.size, pa.int64()), pa.array(dots.max(axis=1))],
                    ["doc_id", "cluster", "term", "value"])
                if with_sums:
                    sums = np.bincount(code * k + nearest[block.docs], block.weights, minlength=len(terms) * k)
                    cells = np.nonzero(sums)[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(len(cells), pa.string()), pa.array(cells % k, pa.int32()), pa.array(terms[cells // k]),
                         pa.array(sums[cells])], ["doc_id", "cluster", "term", "value"])
    return assign


def _assign(blocks: DataFrame, centroids: DataFrame, k: int, with_sums: bool) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, cluster, similarity)`` of every document, and the new ``centroids (cluster, term, value)``."""
    model = centroids.agg(F.collect_list(F.struct("cluster", "term", "value")).alias("centroids"))
    found = blocks.select("docs").crossJoin(F.broadcast(model)).mapInArrow(
        _nearest_centroid(k, with_sums), "doc_id string, cluster int, term long, value double")
    done = materialize(found.groupBy("doc_id", "cluster", "term").agg(F.sum("value").alias("value")), "cluster-round")
    return (done.where("doc_id IS NOT NULL").select("doc_id", "cluster", F.col("value").alias("similarity")),
            done.where("doc_id IS NULL").select("cluster", "term", "value"))


def _spread_seeds(vectors: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Farthest-first seeds as centroids: each next seed is the document least similar to all chosen.

    Deterministic (ties by id hash, then id).  Only the ``k`` chosen ids reach the driver.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    seeds = [row.doc_id for row in vectors.select("doc_id").orderBy(*order).limit(1).collect()]

    def centroids() -> DataFrame:
        number = F.array_position(F.lit(seeds), F.col("doc_id")).cast("int") - 1
        return vectors.where(F.col("doc_id").isin(seeds)).select(
            number.alias("cluster"), F.explode(F.arrays_zip("terms", "weights")).alias("at")) \
            .select("cluster", F.col("at.terms").alias("term"), F.col("at.weights").alias("value"))

    while seeds and len(seeds) < k:
        closest, _ = _assign(blocks, centroids(), k, with_sums=False)
        farthest = closest.where(~F.col("doc_id").isin(seeds)).orderBy("similarity", *order).limit(1).collect()
        if not farthest:
            break
        seeds.append(farthest[0].doc_id)
    return centroids() if seeds else vectors.sparkSession.createDataFrame([], "cluster int, term long, value double")


def document_clusters(scores: DataFrame, k: int = 8, max_rounds: int = 20) -> DataFrame:
    """Spherical k-means: ``(doc_id, cluster, similarity)`` for non-zero documents.

    Seeds are spread farthest-first from the document with the smallest id
    hash, so runs are repeatable.  Rounds stop when no document changes
    cluster.
    """
    vectors = materialize(document_vectors(scores), "cluster-vectors")
    blocks = _in_blocks(vectors, BLOCK_DOCS)
    centroids = _spread_seeds(vectors, blocks, k)
    assigned = None
    for _ in range(max_rounds):
        current, centroids = _assign(blocks, centroids, k, with_sums=True)
        settled = assigned is not None and current.join(
            assigned.select("doc_id", F.col("cluster").alias("old")), "doc_id").where("cluster <> old").isEmpty()
        assigned = current
        if settled:
            break
    return assigned
