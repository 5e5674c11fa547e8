"""Groups of embeddings that nearly agree, from a flat graph with pruned edges.

Equal vectors count as one with a number of copies.  The others are dealt to shards
around centres, each vector to its nearest few, so shards overlap.  Every shard links
each vector to its nearest ones and prunes that list: an edge goes if a kept, closer
neighbour leads to the same place.  A vector's lists from all its shards are united.
Where many vectors crowd, a shard is cut into blocks of bounded size with a graph each.

Then every vector is looked up in each of its shards, and one task does so for one pair
of blocks.  The search starts from the block's medoid, from a few places spread over it
and from the vector's own place, always follows the best places not yet visited, and goes on as long as it keeps finding vectors in range.  For
some vectors the block is also searched in full; as long as the graph finds too few of
those links, the search is widened.  What it finds is measured exactly and counted, a pair
that shares several shards in the first of them, and reported as a spanning forest,
not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import Groups, direction, unit
from tessera.operators.graph import component_roots
from tessera.session import materialize

DEGREE = 16
CANDIDATES = 32
#: An edge is pruned if a kept neighbour is this much closer to its end than the start is.
SLACK = 1.2
AUDIT = 32
#: So many pairs of vectors are multiplied, or lists of edges followed, at a time.
PAIRS = 20_000


def pick_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` sample vectors of which no two point nearly the same way."""
    centres = np.empty((0, sample.shape[1]))
    for vector in sample:
        if len(centres) == most:
            break
        if not len(centres) or (centres @ vector).max() < 0.8:
            centres = np.vstack((centres, vector))
    return centres


def pruned_edges(vectors: np.ndarray) -> np.ndarray:
    """For each vector up to DEGREE neighbours, -1 where there are fewer."""
    n = len(vectors)
    size = min(CANDIDATES, n - 1)
    edges = np.full((n, DEGREE), -1)
    for start in range(0, n, 256):
        own = np.arange(start, min(start + 256, n))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        picked = np.argpartition(-near, size - 1, axis=1)[:, :size] if size < n else near.argsort(1)
        score = np.take_along_axis(near, picked, 1)
        order = np.argsort(-score, axis=1)
        picked, score = np.take_along_axis(picked, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("ijd,ikd->ijk", vectors[picked], vectors[picked], optimize=True)
        alive = np.ones(picked.shape, bool)
        for j in range(size):
            covered = SLACK * (1 - between[:, j]) <= 1 - score
            covered[:, :j + 1] = False
            alive &= ~(covered & alive[:, j, None])
        place = np.cumsum(alive, axis=1) - 1
        row, column = np.nonzero(alive & (place < DEGREE))
        edges[own[row], place[row, column]] = picked[row, column]
    return edges


class Edges:
    """Neighbour lists of nodes 0..n-1, one after the other."""

    def __init__(self, lists: list[np.ndarray]):
        self.size = np.array([len(e) for e in lists])
        self.begin = np.cumsum(self.size) - self.size
        self.ends = np.concatenate(lists).astype(np.int64)

    def follow(self, who: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every neighbour of every ``node``, with the ``who`` it is visited for."""
        size = self.size[node]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(who, size), self.ends[np.repeat(self.begin[node], size) + place]


def search(vectors: np.ndarray, edges: Edges, asked: np.ndarray, starts: np.ndarray, least: float,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(asked, found)`` with a cosine of at least ``least``, by greedy search along edges.

    A search visits the ``beam`` best places it knows and, beyond them, every one in range.  That
    bar only rises, so a place below it when it is reached need not be looked at again.
    """
    n, rows = len(vectors), np.arange(len(asked))
    known = np.zeros((len(asked), n), bool)
    best = np.full((len(asked), min(beam, n)), -np.inf)  # the smallest comes first
    reached = np.zeros_like(known)
    reached[:, starts] = True
    reached[rows, asked] = True
    found = []
    while reached.any():
        known |= reached
        who, node = np.divmod(np.flatnonzero(reached), n)
        score = np.concatenate([np.einsum("ij,ij->i", vectors[asked[who[part:part + PAIRS]]], vectors[node[part:part + PAIRS]])
                                for part in range(0, len(who), PAIRS)])
        score[node == asked[who]] = 1.0
        best = _keep_best(best, who, score)
        found.append((who[score >= least], node[score >= least]))
        visited = score >= np.minimum(best[:, 0], least)[who]
        who, node = who[visited], node[visited]
        reached[:] = False
        for part in range(0, len(who), PAIRS):
            reached[edges.follow(who[part:part + PAIRS], node[part:part + PAIRS])] = True
        reached &= ~known
    who, node = (np.concatenate(side) for side in zip(*found))
    return asked[who], node


def _keep_best(best: np.ndarray, who: np.ndarray, score: np.ndarray) -> np.ndarray:
    """``best`` with those of the new scores that are among their row's largest; ``who`` is sorted."""
    better = score > best[who, 0]
    who, score = who[better], score[better]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    both = np.full((len(best), best.shape[1] + place.max(initial=-1) + 1), -np.inf)
    both[:, :best.shape[1]] = best
    both[who, best.shape[1] + place] = score
    both.partition(both.shape[1] - best.shape[1], axis=1)
    return both[:, -best.shape[1]:]


def _edges_of_block(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["kind"].to_numpy()
    if len(ids) < 2:
        return pd.DataFrame({"kind": ids, "edges": [[] for _ in ids]})
    edges = pruned_edges(unit(shard["embedding"]))
    start, place = np.nonzero(edges >= 0)
    end = edges[start, place]
    # Both ways, so that every vector can be reached.
    both = np.unique(np.concatenate((start * len(ids) + end, end * len(ids) + start)))
    start, end = np.divmod(both, len(ids))
    return pd.DataFrame({"kind": ids, "edges": np.split(ids[end], np.searchsorted(start, np.arange(1, len(ids))))})


def cut_shards(shards: DataFrame, block_rows: int) -> DataFrame:
    """``shards`` with the ``block`` of each row and the number of ``blocks`` of its shard.

    A block has about ``block_rows`` rows at most, however many its shard has.
    """
    blocks = shards.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    return shards.join(F.broadcast(blocks), "shard").withColumn("block", F.expr("CAST(pmod(kind, blocks) AS int)"))


def _spread(places: np.ndarray, most: int) -> np.ndarray:
    return places[np.linspace(0, len(places) - 1, min(most, len(places))).astype(int)]


def _links_of_blocks(least: float, recall: float):
    def links(shard: pd.DataFrame) -> pd.DataFrame:
        """Links from the vectors of block ``low`` to those of block ``high``, which may be the same."""
        shard = shard.sort_values("kind", ignore_index=True)
        ids, copies = shard["kind"].to_numpy(), shard["copies"].to_numpy()
        vectors, n = unit(shard["embedding"]), len(shard)
        block, low, high = shard["block"].to_numpy(), shard["low"][0], shard["high"][0]
        inside = block == high
        asked, graph = np.flatnonzero(block == low), np.flatnonzero(inside)
        if not len(asked) or not len(graph):
            return pd.DataFrame({"kind": ids[:0], "first": ids[:0], "n_links": copies[:0]})
        lists = []
        for own in shard["edges"]:
            own = np.unique(np.asarray(own, np.int64))
            at = np.minimum(np.searchsorted(ids, own), n - 1)
            lists.append(at[(ids[at] == own) & inside[at]])  # the others live in other blocks
        edges = Edges(lists)
        own_shards, here = np.stack(shard["shards"]), shard["shard"][0]
        medoid = graph[(vectors[graph] @ vectors[graph].mean(0)).argmax()]

        def find(some: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
            starts = np.append(_spread(graph, beam), medoid)
            a, b = search(vectors, edges, some, starts, least, beam)
            return a[inside[b]], b[inside[b]]
        audited = _spread(asked, AUDIT)
        true = int((vectors[audited] @ vectors[graph].T >= least).sum())
        beam = 8
        while beam < n and len(find(audited, beam)[0]) < recall * true:
            beam *= 4
        groups, count = Groups(n), np.zeros(n, np.int64)
        step = max(1, min(256, 4_000_000 // n))
        for start in range(0, len(asked), step):
            a, b = find(asked[start:start + step], beam)
            groups.join(a, b)
            for part in range(0, len(a), 500_000):
                x, y = a[part:part + 500_000], b[part:part + 500_000]
                shared = (own_shards[x][:, :, None] == own_shards[y][:, None, :]).any(2)
                first = np.where(shared, own_shards[x], np.iinfo(np.int32).max).min(1) == here
                count += np.bincount(x[first], copies[y[first]], n).astype(np.int64)
                if low != high:
                    count += np.bincount(y[first], copies[x[first]], n).astype(np.int64)
        root = groups.settle()
        told = (count > 0) | (root != np.arange(n)) | (low == high)
        return pd.DataFrame({"kind": ids[told], "first": ids[root[told]], "n_links": count[told]})
    return links


def near_duplicates(embeddings: DataFrame, least: float = 0.95, recall: float = 0.98, shard_rows: int = 1000,
                    overlap: int = 4, sample_rows: int = 20_000, block_rows: int = 4000) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``embeddings (vec_id, embedding)``.

    ``n_links`` is the number of other rows found with a cosine of at least ``least``
    and ``component_id`` the smallest id that links reach.  Rows without a direction
    link with nothing; repeated rows link with each other.  The centres are chosen
    from at most ``sample_rows`` vectors, and no task compares more than two blocks of
    about ``block_rows`` vectors.
    """
    rows = materialize(
        embeddings.select(F.col("vec_id").cast("long"), direction("embedding").alias("embedding"))
        .withColumn("kind", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))), "near-embeddings-rows")
    kinds = materialize(rows.dropna(subset=["kind"]).groupBy("kind").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "near-embeddings-kinds")
    sample = kinds.select("embedding").orderBy("kind").limit(sample_rows).toPandas()
    if sample.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    centres = pick_centres(unit(sample["embedding"]), -(-kinds.count() // shard_rows))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(unit(batch["embedding"]) @ centres.T), axis=1)[:, :overlap]
                dealt = batch.loc[batch.index.repeat(near.shape[1])].reset_index(drop=True)
                yield dealt.assign(shard=near.ravel(), shards=[*np.repeat(near, near.shape[1], axis=0)])

    dealt = materialize(kinds.select("kind", "copies", "embedding").mapInPandas(
        deal, "kind long, copies long, embedding array<double>, shard int, shards array<int>"), "near-embeddings-shards")
    shards = cut_shards(dealt, block_rows)
    edges = shards.groupBy("shard", "block").applyInPandas(_edges_of_block, "kind long, edges array<long>") \
        .groupBy("kind").agg(F.flatten(F.collect_list("edges")).alias("edges"))
    pairs = shards.join(edges, "kind").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    found = materialize(pairs.groupBy("shard", "low", "high").applyInPandas(
        _links_of_blocks(least, recall), "kind long, first long, n_links long"), "near-embeddings-links")
    roots = component_roots(found.select(F.col("kind").alias("a"), F.col("first").alias("b")))
    grouped = kinds.select("kind", "first_id").join(roots.withColumnRenamed("node", "kind"), "kind", "left") \
        .withColumn("root", F.coalesce("root", "kind"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root") \
        .join(found.groupBy("kind").agg((F.sum("n_links") - 1).alias("n_links")), "kind").select("kind", "n_links", "component_id")
    return rows.join(named, "kind", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
