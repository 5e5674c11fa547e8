"""Every stage of the corpus pipeline on small made-up documents with odd rows, and on none."""

import random

import pytest

import corpus_pipeline
from tessera.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repeats string, term string, key string"
PASSAGE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chance, path = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    prose = lambda n: " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 9))) for _ in range(n))
    texts = {i: prose(50) for i in range(80)}
    texts |= {i: prose(30) + f" you vile grumbling nastard {i} " + prose(10) for i in range(80, 120)}
    texts |= {200: texts[0], 201: f"{prose(30)} {PASSAGE} {prose(30)}", 202: f"{prose(30)} {PASSAGE} {prose(30)}",
              203: "write to someone@example.org please", 204: None, 205: "", 206: None}
    rows = [(i, t, None, "web", len(t or ""), "mine", "mine", "mine") for i, t in texts.items()]
    spark.createDataFrame(rows + [(None, "no id", *rows[0][2:]), rows[3]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 80)) for i in range(120)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_keep_the_rest(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, folder), f"test-{name}")
        kept[name] = docs
        if name != "packing":
            assert docs.schema == before.schema
            assert {r.repeats for r in docs.select("repeats").collect()} == {"mine"}
    rows = {name: {r.doc_id: r for r in docs.collect()} for name, docs in kept.items()}
    clean = {*range(80), 200, 201, 202, 203, 204, 205, 206, None}
    assert rows["toxicity"].keys() == clean
    unique = clean - {200, 205, 206}  # one copy stays of each text, and one document without words
    assert rows["near_duplicates"].keys() == unique and kept["near_duplicates"].count() == len(unique)
    for i in (201, 202):
        text = rows["repeated_passages"][i].text
        assert "word30" not in text and len(text.split()) == 60 and rows["repeated_passages"][i].n_chars == len(text)
    assert rows["personal_data"][203].text == "write to [email] please" and rows["personal_data"][204].text is None
    untouched = unique - {201, 202, 203}
    first = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(rows["personal_data"][i].text == first[i] for i in untouched)
    assert {r.doc_id for r in kept["packing"].collect()} == unique


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
