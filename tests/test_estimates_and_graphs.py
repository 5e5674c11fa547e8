"""Queries without equivalent SQL, checked against brute force on the real tables."""

import collections
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators import similarity, text
from tessera.plans import auth, corpus

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, SCALE)


@pytest.fixture(scope="module")
def counts(spark, folder):
    return {r.term: r.n for r in corpus.word_count(spark, folder).collect()}


def test_vocabulary_estimate(spark, folder, counts):
    est = corpus.approx_distinct_terms(spark, folder).collect()[0].n_terms_est
    assert abs(est - len(counts)) <= 0.02 * len(counts)


def test_heavy_hitters(spark, folder, counts):
    total = sum(counts.values())
    got = {r.term: r.n_est for r in corpus.approx_top_terms(spark, folder).collect()}
    must = {t for t, n in counts.items() if n >= 0.001 * total}
    assert must <= set(got)
    assert all(counts[t] >= 0.0005 * total for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.01 * counts[t] for t in got)


def test_approx_logins_per_ip(spark, folder):
    exact = {r.ip: r.n_logins for r in auth.distinct_login_count_per_ip(spark, folder).collect()}
    est = {r.ip: r.n_logins_est for r in auth.approx_logins_per_ip(spark, folder).collect()}
    assert set(est) == set(exact)
    for ip, n in exact.items():
        assert est[ip] == n if n <= 100 else abs(est[ip] - n) <= 0.05 * n


def test_price_quantiles_rank_error(spark, folder):
    from tessera.operators.sales import clean_sales
    from tessera.sources.tables import read_purchases
    from tessera.plans import sales
    clean = clean_sales(read_purchases(spark, folder)).where("country is not null and price is not null")
    prices = collections.defaultdict(list)
    for r in clean.select("country", "price").collect():
        prices[r.country].append(r.price)
    for r in sales.approx_price_quantiles_by_country(spark, folder).collect():
        values = np.array(prices[r.country])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_components_match_union_find(spark, folder):
    got = {(r.node_type, r.node): r.component
           for r in auth.ip_login_components(spark, folder).collect()}
    raw = pd.read_parquet(os.path.join(folder, "auth_log.parquet"))
    ws = r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$"
    ips = raw.ip.str.replace(ws, "", regex=True).str.split(" ").str[0].replace("", None)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ip, login in zip(ips, raw.login):
        if login is not None:
            find(("login", login))
        if ip is not None and login is not None:
            a, b = find(("ip", ip)), find(("login", login))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        smallest = min(m[1] for m in members if m[0] == "login")
        want.update({m: smallest for m in members})
    assert got == want


def test_similarity_matches_dense_product(spark, folder):
    scores = corpus.tf_idf(spark, folder)
    got = sorted((r.doc_id, r.rank, r.other_doc_id)
                 for r in similarity.similar_documents(scores, 5, block_size=32).collect())
    pdf = scores.toPandas()
    docs = sorted(pdf.doc_id.unique())
    terms = {t: i for i, t in enumerate(pdf.term.unique())}
    m = np.zeros((len(docs), len(terms)))
    m[pdf.doc_id.map({d: i for i, d in enumerate(docs)}), pdf.term.map(terms)] = pdf.tf_idf
    norms = np.linalg.norm(m, axis=1)
    keep = norms > 0
    unit = m[keep] / norms[keep, None]
    names = [d for d, k in zip(docs, keep) if k]
    sims = unit @ unit.T
    want = []
    for a, name in enumerate(names):
        ranked = sorted((round(-sims[a, b], 9), names[b]) for b in range(len(names))
                        if b != a and sims[a, b] > 1e-12)
        want += [(name, r + 1, other) for r, (_, other) in enumerate(ranked[:5])]
    assert got == sorted(want)


def test_document_vectors_count_terms_once(spark):
    docs = spark.createDataFrame([("a", "x y y"), ("b", "x z"), (None, "x z z z"), (None, None), ("c", ""), ("b", "z w")],
                                 "doc_id string, text string").withColumn("text", F.coalesce("text", F.lit("")))
    vectors = similarity.document_vectors(text.tf_idf(docs))
    rows = vectors.collect()
    assert {r.doc_id for r in rows} == {"a", "b"} and len(rows) == 2
    assert all(abs(sum(w * w for w in r.weights) - 1) < 1e-12 and len(r.terms) == len(r.weights) for r in rows)
    assert "ReusedExchange" in vectors._jdf.queryExecution().executedPlan().toString()


def test_rare_terms_are_added_to_a_few_documents_at_a_time(monkeypatch):
    chance = np.random.default_rng(4)
    tables = [chance.random((size, 300)) * (chance.random((size, 300)) < 0.05) for size in (90, 70)]
    blocks = [similarity._Block(pa.array([{"doc_id": str(i), "terms": np.flatnonzero(row).tolist(), "weights": row[row > 0].tolist()}
                                          for i, row in enumerate(table)])) for table in tables]
    summed, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *args, minlength: summed.append(minlength) or bincount(*args, minlength=minlength))
    found = similarity._Lookup(blocks[0]).products(blocks[1], 500)
    true = tables[1] @ tables[0].T
    assert found.shape == true.shape and np.allclose(found, true)
    assert summed and max(summed) < true.size / 4
    for values in (found, found.T):
        rows, columns, floor = similarity._best(values, 2, None)
        for row, own in enumerate(values):
            order = [c for c in np.lexsort((np.arange(len(own)), -np.round(own, 9)))[:2] if own[c] > 1e-12]
            assert columns[rows == row].tolist() == order


def test_comparing_all_documents_shuffles_no_vectors(spark):
    scores = spark.createDataFrame([(f"d{i}", f"t{(i * j) % 7}", 1.0) for i in range(40) for j in (1, 2, 3)],
                                   "doc_id string, term string, tf_idf double").distinct()
    plan = similarity.similar_documents(scores, 5, block_size=8)._jdf.queryExecution().sparkPlan().toString()
    ranking, comparing = plan.split("MapInArrow")
    assert "Exchange" not in comparing and "Generate" not in comparing and "NestedLoopJoin" in comparing


def test_clusters_cover_non_zero_documents(spark, folder):
    scores = corpus.tf_idf(spark, folder)
    clusters = corpus.document_clusters(spark, folder).collect()
    non_zero = {r.doc_id for r in scores.where("tf_idf != 0").select("doc_id").distinct().collect()}
    assert {r.doc_id for r in clusters} == non_zero
    assert len({r.cluster for r in clusters}) > 1
    assert all(-1e-9 <= r.similarity <= 1 + 1e-9 for r in clusters)


def test_a_clustering_round_moves_sums_not_vectors(spark, folder, monkeypatch):
    plans, write = [], similarity.materialize

    def note(df, purpose):
        if purpose == "cluster-round":
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(similarity, "materialize", note)
    scores = corpus.tf_idf(spark, folder)
    got = {r.doc_id: (r.cluster, r.similarity) for r in similarity.document_clusters(scores, 3, max_rounds=1).collect()}
    assert len(plans) == 3  # two more seeds and one round
    for plan in plans:
        assert "NestedLoopJoin" in plan and "HashJoin" not in plan and "SortMergeJoin" not in plan
    # Every document is where its best seed is: the seeds are the documents that equal one.
    pdf = scores.where("tf_idf <> 0").toPandas().pivot(index="doc_id", columns="term", values="tf_idf").fillna(0.0)
    unit = pdf / np.linalg.norm(pdf, axis=1)[:, None]
    seeds = {c: next(d for d, (own, s) in sorted(got.items()) if own == c and s > 1 - 1e-9) for c in range(3)}
    sims = unit.to_numpy() @ unit.loc[[seeds[c] for c in range(3)]].to_numpy().T
    assert all(abs(got[d][1] - s.max()) < 1e-9 and s[got[d][0]] > s.max() - 1e-9 for d, s in zip(unit.index, sims))


def test_long_chain_is_one_component(spark):
    # Names rise from both ends towards the middle, so the smallest label has the
    # longest way to go and every step on it looks like a local minimum.
    size = 301
    name = lambda i: f"n{min(i, size - 1 - i) * 2 + (i > size // 2):05d}"
    links = spark.createDataFrame([(name(i), name(i + 1)) for i in range(size - 1)]
                                  + [("x2", "x1"), ("x1", "x2"), ("x3", "x3")], "a string, b string")
    nodes = spark.createDataFrame([(name(i),) for i in range(size)]
                                  + [("x1",), ("x2",), ("x3",), ("x3",)], "node string")
    got = {r.node: r.label for r in connected_components(links, nodes).collect()}
    assert got.pop("x1") == got.pop("x2") == "x1" and got.pop("x3") == "x3"
    assert len(got) == size and set(got.values()) == {name(0)}


def test_components_of_no_links(spark):
    empty = spark.createDataFrame([], "a long, b long")
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    assert {tuple(r) for r in connected_components(empty, nodes).collect()} == {(1, 1), (2, 2)}
