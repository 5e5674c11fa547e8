"""Nearest neighbours by cosine from a forest of random-projection trees.

Every tree splits the vectors again and again at a random hyperplane between two of
them.  The trees are grown on a bounded sample, and every vector is then filed in
one leaf of each.  A query walks all trees at once: one priority queue holds the
branches not yet taken, the one whose hyperplanes lie least far behind the query
first.  The vectors of the leaves it visits are compared with it exactly.

How many leaves to visit is measured, not guessed.  For some of the queries the true
neighbours are found by comparing them with every vector, and the visits are set so
that the forest finds the wanted share of those.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import direction, unit
from tessera.session import materialize


class Tree:
    """Splits of the space: ``normals`` and ``offsets`` by inner node, ``children`` < 0 for leaves."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, random: np.random.Generator):
        self.normals, self.offsets, self.children, self.leaves = [], [], [], 0
        self._grow(sample, leaf_rows, random)
        self.normals, self.offsets = np.array(self.normals), np.array(self.offsets)
        self.children = np.array(self.children, dtype=np.int64).reshape(-1, 2)

    def _grow(self, rows: np.ndarray, leaf_rows: int, random: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            a, b = rows[random.choice(len(rows), 2, replace=False)]
            side = rows @ (a - b)
            offset = np.median(side)
            if 0 < (right := side > offset).sum() < len(rows):
                node = len(self.normals)
                self.normals.append(a - b)
                self.offsets.append(offset)
                self.children.append(None)
                self.children[node] = (self._grow(rows[~right], leaf_rows, random),
                                       self._grow(rows[right], leaf_rows, random))
                return node
        self.leaves += 1
        return -self.leaves

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf, from 0, that each row belongs to."""
        at = np.full(len(rows), 0 if len(self.normals) else -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            right = (rows[inner] * self.normals[node]).sum(1) > self.offsets[node]
            at[inner] = self.children[node, right.astype(int)]
        return -1 - at


class Forest:
    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.trees = [Tree(sample, leaf_rows, random) for _ in range(trees)]
        self.first = np.cumsum([0, *(t.leaves for t in self.trees)])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Each row's leaf in every tree, numbered through the forest."""
        return np.stack([t.leaf(rows) + first for t, first in zip(self.trees, self.first)], axis=1)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """All leaves of the forest, the most promising first."""
        margins = [t.normals @ query - t.offsets if len(t.normals) else () for t in self.trees]
        queue = [(-np.inf, k, 0 if len(t.normals) else -1) for k, t in enumerate(self.trees)]
        while queue:
            behind, k, node = heapq.heappop(queue)
            if node < 0:
                yield int(self.first[k]) - 1 - node
                continue
            margin = margins[k][node]
            left, right = self.trees[k].children[node]
            heapq.heappush(queue, (max(behind, margin), k, int(left)))
            heapq.heappush(queue, (max(behind, -margin), k, int(right)))


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query among these, ties to smaller ids."""
    a, b = unit(queries["embedding"]), unit(rows["embedding"])
    query_ids, ids, found = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), []
    for start in range(0, len(a), 256):
        near = a[start:start + 256] @ b.T
        near[query_ids[start:start + 256, None] == ids] = -np.inf
        # Products of equal vectors may differ in the last bits here, so all that come as near
        # as the k-th within rounding are measured again one by one.
        least = np.partition(near, -min(k, near.shape[1]), axis=1)[:, -min(k, near.shape[1])]
        for i in range(len(near)):
            chosen = np.flatnonzero((near[i] >= least[i] - 1e-12) & (near[i] > -np.inf))
            score = (b[chosen] * a[start + i]).sum(1)
            best = np.lexsort((ids[chosen], -score))[:k]
            found.append((np.full(len(best), query_ids[start + i]), ids[chosen][best], score[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


RESULT = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k)


def compare_all(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The true ``k`` nearest rows of a few queries, by comparing them with every row."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _closest(queries, batch, k)
    return _best(rows.select("vec_id", "embedding").mapInPandas(compared, RESULT), k)


def nearest(embeddings: DataFrame, is_query, k: int = 5, recall: float = 0.97, trees: int = 6,
            leaf_rows: int = 1000, sample_rows: int = 20_000, audit_queries: int = 100) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest ``k`` rows found for each query.

    ``is_query`` is a condition on ``vec_id``.  A query's own id is no candidate.  Rows
    without an id or a direction take no part; rows that share an id
    count once, by the nearest of their vectors.  With fewer than ``k`` candidates all are returned.
    ``recall`` is the share of true neighbours the search is set to find.
    """
    # Of many equal vectors only the first k, and a query among them, can be results.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = materialize(embeddings.select(F.col("vec_id").cast("long"), direction("embedding").alias("embedding"))
                       .dropna().dropDuplicates(), "neighbours-rows")
    queries = rows.where(is_query)
    rows = materialize(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                       .drop("copy"), "neighbours-candidates")
    order = F.xxhash64("vec_id")
    n = rows.count()
    # The hash decides where a row lies, so no task sends more than its share of the sample.
    share = F.pmod(order, F.lit(1 << 30)) < min(1.0, sample_rows / max(n, 1)) * (1 << 30)
    sample = rows.where(share).toPandas().sort_values("vec_id")
    if n < 2:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).limit(0)
    forest = Forest(unit(sample["embedding"]), trees, max(8, leaf_rows * len(sample) // n))

    audited = queries.orderBy(order, "vec_id").limit(audit_queries).toPandas()
    visits = len(forest.first)
    if len(audited):
        true = compare_all(rows, audited, k).join(rows.dropDuplicates(["vec_id"]), "vec_id").toPandas()
        ranks = {q: {leaf: i for i, leaf in enumerate(forest.search(v))}
                 for q, v in zip(audited["vec_id"], unit(audited["embedding"]))}
        needed = [min(ranks[q][leaf] for leaf in own) + 1 for q, own in
                  zip(true["query_id"], forest.leaves(unit(true["embedding"])))] if len(true) else [1]
        visits = int(np.quantile(needed, recall, method="higher"))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(unit(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves.tolist(), pa.list_(pa.int32()))],
                                                 names=["vec_id", "embedding", "leaves"])

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [[leaf for leaf, _ in zip(forest.search(v), range(visits))]
                          for v in unit(batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                                 names=["vec_id", "embedding", "leaves"])

    def in_leaf(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if len(asking) and len(held):
            return _closest(asking, held, k)
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    schema = "vec_id long, embedding array<double>, leaves array<int>"
    by_leaf = lambda frame, step: frame.select("vec_id", "embedding").mapInArrow(step, schema) \
        .select("vec_id", "embedding", F.explode("leaves").alias("leaf")).groupBy("leaf")
    found = by_leaf(queries, visited).cogroup(by_leaf(rows, filed)).applyInPandas(in_leaf, RESULT)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
