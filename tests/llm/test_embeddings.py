"""Operators over embeddings, against comparing all pairs of small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_embeddings, neighbours


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(5)
    spread = chance.normal(size=(600, 16))
    near = np.repeat(spread[:6], 20, axis=0) + 0.02 * chance.normal(size=(120, 16))
    return np.vstack((spread, near, spread[:3], 2 * spread[:1]))


@pytest.fixture(scope="module")
def frame(spark, vectors):
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [])]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                 "vec_id long, embedding array<double>").repartition(3)


def test_nearest_neighbours(frame, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, leaf_rows=50).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
    hits = 0
    for query, own in found.items():
        near = unit @ unit[query]
        near[query] = -2
        hits += len({*own} & {*np.lexsort((np.arange(len(near)), -near))[:5]})
        assert len(own) == 5 and query not in own
    assert len(found) == len(range(0, len(vectors), 20)) and hits >= 0.9 * 5 * len(found)


def test_ties_go_to_smaller_ids(spark):
    # Sixty different vectors at the same angle to the query, with ids in no order.
    chance = np.random.default_rng(6)
    ids = chance.permutation(np.arange(1, 61))
    ring = [[3.0, *(4.0 * (j == i % 30) * (1 if i < 30 else -1) for j in range(30))] for i in range(60)]
    rows = [(0, [1.0] + [0.0] * 30)] + [(int(i), v) for i, v in zip(ids, ring)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = neighbours.nearest(frame, F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(i, i) for i in range(1, 6)]


def test_rows_that_share_an_id_count_by_their_nearest_vector(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [1.0, 0.1]), (2, [1.0, 0.5]), (2, [1.0, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(neighbours.nearest(frame, F.col("vec_id") == 0).collect(), key=lambda r: r["rank"])
    assert [r.vec_id for r in found] == [1, 2] and found[0].score > 0.99


def test_near_duplicates(frame, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    while not np.array_equal(new := np.where(linked, label, len(unit)).min(1), label):
        label = new
    rows = {r.vec_id: r for r in near_embeddings.near_duplicates(frame, shard_rows=200).collect()}
    assert len(rows) == len(unit) + 5 and rows[9001].n_links == 0 and rows[9002].component_id == 9002
    found = np.array([rows[i].n_links for i in range(len(unit))])
    true = linked.sum(1) - 1
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert np.mean([rows[i].component_id == label[i] for i in range(len(unit))]) > 0.95


def test_crowded_vectors_are_compared_in_blocks(spark):
    chance = np.random.default_rng(8)
    vectors = np.eye(16)[0] + 0.06 * chance.normal(size=(900, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = near_embeddings.near_duplicates(frame, block_rows=200).collect()
    found = np.array([r.n_links for r in sorted(rows)])
    assert len(rows) == 900 and (found <= true).all() and found.sum() >= 0.98 * true.sum()
    assert {r.component_id for r in rows if true[r.vec_id]} == {0}
    shards = frame.select(F.xxhash64("vec_id").alias("kind"), F.lit(0).alias("shard"))
    sizes = near_embeddings.cut_shards(shards, 200).groupBy("shard", "block").count().collect()
    assert len(sizes) == 5 and max(r["count"] for r in sizes) < 260


def test_search_ranks_only_what_it_reaches(monkeypatch):
    chance = np.random.default_rng(9)
    vectors = np.repeat(chance.normal(size=(500, 16)), 3, axis=0) + 0.05 * chance.normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lists = [[int(e) for e in own if e >= 0] for own in near_embeddings.pruned_edges(vectors)]
    ranked, full = [], np.full
    monkeypatch.setattr(np, "full", lambda shape, *args: ranked.append(shape) or full(shape, *args))
    asked, starts, beam = np.arange(0, 1500, 10), np.array([0, 700, 700]), 4
    found = near_embeddings.search(vectors, near_embeddings.Edges([np.array(own) for own in lists]), asked, starts, 0.95, beam)
    assert ranked and max(columns for _, columns in ranked) < len(vectors) / 5
    # The same walk, one vector at a time.
    want = set()
    for one in asked:
        score = {int(node): vectors[one] @ vectors[node] for node in starts} | {int(one): 1.0}
        done = set()
        while True:
            bar = min(0.95, sorted(score.values())[-beam] if len(score) >= beam else -2)
            ahead = [node for node in score if node not in done and score[node] >= bar]
            if not ahead:
                break
            done |= {*ahead}
            score |= {node: vectors[one] @ vectors[node] for own in ahead for node in lists[own] if node not in score}
        want |= {(int(one), node) for node in score if score[node] >= 0.95}
    assert {*zip(*(side.tolist() for side in found))} == want and len(want) > len(asked)


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, F.col("vec_id") == 0).count() == near_embeddings.near_duplicates(none).count() == 0
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(two, F.col("vec_id") == 0).collect()] == [(0, 1)]
