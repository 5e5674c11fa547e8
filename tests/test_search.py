"""Which terms of a search decide its result, and what the stored index reads."""

from tessera.operators import search, text


def test_common_words_decide_nothing_beside_rare_ones(spark):
    # Made-up scores: "the" is in every document, at best 0.1; "comet" reaches 2 in many.
    rows = [("q", "the", f"d{i}", 0.1) for i in range(50)] + [("q", "comet", f"d{i}", 2.0 - i / 100) for i in range(12)]
    rows += [("few", "comet", "d1", 1.0), ("few", "the", "d2", 0.1)]
    found = spark.createDataFrame(rows, "query string, term string, doc_id string, score double")
    reach = {(r["query"], r.term): r.decisive for r in search.term_reach(found, 10).collect()}
    assert reach == {("q", "the"): False, ("q", "comet"): True, ("few", "comet"): True, ("few", "the"): True}


def test_search_drops_no_match_and_breaks_ties_by_name(spark, scratch):
    bodies = {f"d{i:02}": "the " * (1 + i % 3) + ("comet " if i % 4 == 0 else "") + f"w{i}" for i in range(60)}
    bodies |= {"copy2": "comet comet tail", "copy1": "comet comet tail", "empty": None}
    docs = text.corpus_documents(spark.createDataFrame(list(bodies.items()), "file_name string, body string"))
    search.write_index(docs, f"{scratch}/index")
    got = search.search(spark, f"{scratch}/index", ["the comet the", "absent", "tail", "the comet the"]).collect()
    scores = {}
    for r in text.tf_idf(docs).where("term in ('the', 'comet')").collect():
        scores[r.doc_id] = scores.get(r.doc_id, 0) + r.tf_idf
    want = sorted(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))[:10]
    rows = sorted((r["query"], r["rank"], r.doc_id, round(r.score, 9)) for r in got)
    assert [r[2:] for r in rows if r[0] == "the comet the"] == [(d, round(s, 9)) for d, s in want]
    assert [r[1:3] for r in rows if r[0] == "tail"] == [(1, "copy1"), (2, "copy2")] and len(rows) == 12
