"""Token files, against the tokenizer library and ORC's own metadata."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tessera.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up parts that meet in every order.
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "\x1c", " ", "é", "日本", "'ll", "12", "!", "😀", "<|endoftext|>", "\r\n"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_words_are_encoded_as_the_tokenizer_does(library):
    chance, encoder = random.Random(3), token_files.Encoder(VOCABULARY)
    for _ in range(3000):
        text = "".join(chance.choices(PARTS, k=chance.randint(0, 12)))
        assert np.frombuffer(encoder.ids(text), np.int32).tolist() == library(text)[:-1], repr(text)


def test_texts_are_encoded_together_as_one_by_one(library):
    chance, encoder = random.Random(4), token_files.Encoder(VOCABULARY)
    for size in (0, 1, 2000, 2000):
        texts = ["".join(chance.choices([*PARTS, token_files.CUT, "²", "\0", "ÿ"], k=chance.randint(0, 12))) for _ in range(size)]
        found = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert found == [library(text)[:-1] for text in texts]


def test_a_piece_is_encoded_once(monkeypatch):
    encoder, seen = token_files.Encoder(VOCABULARY), []
    merged = encoder._merged
    monkeypatch.setattr(encoder, "_merged", lambda pieces: seen.append(pieces.to_pylist()) or merged(pieces))
    encoder.encode(pa.array(["Some words, some", "more words.\nMore"]))
    encoder.encode(pa.array(["Other words, words."]))
    assert len(seen) == 2 and " words" in seen[0] and "Other" in seen[1]
    assert len(set(seen[0] + seen[1])) == len(seen[0] + seen[1])


def test_files_hold_every_id_in_document_order(spark, scratch, library):
    texts = {i: f"text {i} of the  corpus\n" * (i % 40) for i in range(-20, 400)}
    texts |= {7: None, 8: "", 9: "long words " * 30_000}
    rows = [(i, t, "other") for i, t in texts.items()]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows + [(11, texts[11], "again"), (None, "no id", None)],
                                 "doc_id long, text string, ids string").repartition(5)
    token_files.write(docs, f"{scratch}/ids", VOCABULARY, 0)
    found = sorted(token_files.read(spark, f"{scratch}/ids").withColumn("crc", token_files.checksum("ids")).collect(),
                   key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted([*texts, 11])]
    at = 0
    for r in found:
        ids = library("no id" if r.doc_id is None else texts[r.doc_id])
        assert (r.start, r.n_tokens, r.ids) == (at, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_many_ids_leave_a_task_in_parts(spark, scratch, monkeypatch):
    docs, tasks = spark.createDataFrame([(1, "a")], "doc_id long, text string"), []
    run = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, *a: tasks.append(task) or run(self, task, *a))
    token_files.write(docs, f"{scratch}/ids", VOCABULARY, 0)
    batch = pa.record_batch([pa.array(range(3000)), pa.array(["a b " * 500] * 3000), pa.array([0] * 3000, pa.int32())],
                            ["doc_id", "text", "file"])
    parts = list(tasks[0](iter([batch])))
    sizes = [n for part in parts for n in part.column(3).to_pylist()]
    assert max(part.nbytes for part in parts) < 5_000_000 < sum(part.nbytes for part in parts)
    assert [i for part in parts for i in part.column(0).to_pylist()] == list(range(3000))
    assert [n for part in parts for n in part.column(2).to_pylist()] == [sum(sizes[:i]) for i in range(3000)]


def test_lookups_skip_what_cannot_match(spark, scratch, library):
    path = f"{scratch}/ids"
    docs = spark.range(0, 40_000, 2).selectExpr("id AS doc_id", "concat('document ', id) AS text")
    token_files.write(docs, path, VOCABULARY, 0, stripe_bytes=100_000, index_rows=1000)
    stripes = [orc.ORCFile(os.path.join(path, f)).nstripes for f in os.listdir(path) if f.endswith(".orc")]
    assert sum(stripes) > 1
    found = token_files.find(spark, path, [4242, 31_000, 4243])
    assert sorted((r.doc_id, r.ids) for r in found.collect()) == [(i, library(f"document {i}")) for i in (4242, 31_000)]
    plan = found._jdf.queryExecution().executedPlan()
    scan = (plan.finalPhysicalPlan() if "Adaptive" in plan.nodeName() else plan).collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 2 * 1000


def test_no_documents(spark, scratch):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ids", VOCABULARY, 0)
    assert token_files.read(spark, f"{scratch}/ids").count() == 0
