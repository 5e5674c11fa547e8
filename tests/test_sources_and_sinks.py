"""File sources and the report sink, with round trips through real files."""

import csv
import os

from pyspark.sql import functions as F

from tessera.operators import text
from tessera.plans import jobs
from tessera.sinks.report import number_lines, write_report
from tessera.sources.files import read_delimited, read_lines, read_text_corpus


def test_text_corpus_keeps_empty_files_and_spaces(spark, scratch):
    corpus = os.path.join(scratch, "corpus")
    os.makedirs(corpus)
    for name, body in {"doc1.txt": "a a b", "doc 2+x.txt": "a\r\nb", "doc3.txt": ""}.items():
        with open(os.path.join(corpus, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    docs = {r.doc_id: r.text for r in read_text_corpus(spark, corpus).collect()}
    assert docs == {"doc1.txt": "a a b", "doc 2+x.txt": "a\r\nb", "doc3.txt": ""}
    n = text.corpus_size(read_text_corpus(spark, corpus)).collect()[0].n_docs
    assert n == 3


def test_delimited_rows(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿Date,c1,Price,Type\n1/2/09 6:17,x,\"13,000\",Visa\n1/3/09 6:17,x\n")
    rows = read_delimited(spark, path, ["transaction_date", "c1", "price", "payment_type"],
                          header=True).collect()
    assert [(r.transaction_date, r.price, r.payment_type) for r in rows] == \
        [("1/2/09 6:17", "13,000", "Visa"), ("1/3/09 6:17", None, None)]
    lines = read_lines(spark, path).collect()
    assert len(lines) == 3


def test_report_round_trip_and_numbering(spark, scratch):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000)
                                     .alias("line"))
    out = os.path.join(scratch, "report")
    write_report(df, [F.col("line")], out)
    write_report(df, [F.col("line")], out)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            written += fh.read().splitlines()
    assert written == sorted(written) and len(written) == 5000
    numbered = number_lines(df.repartition(7), [F.col("line")]).orderBy("line_no").collect()
    assert [r.line_no for r in numbered] == list(range(1, 5001))
    assert [r.line for r in numbered] == written


def test_command_line_jobs(spark, data_dir, scratch):
    from tessera.plans.jobs import run_job
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "wc")
    run_job(spark, "word_count", folder, out)
    lines = spark.read.text(out).collect()
    assert lines and all("\t" in r.value for r in lines)
    table = os.path.join(scratch, "rejects")
    run_job(spark, "sales_rejects", folder, table)
    run_job(spark, "sales_rejects", folder, table)
    assert spark.read.parquet(table).columns == ["line_id", "reason", "raw_price"]


def test_quoted_text_reads_back_unchanged(spark, scratch):
    # Made-up fields with everything that quoting protects.
    fields = ['a,b', 'say "hi"', "two\nlines\r\nthree", "  padded ", '"', "plain", "back\\slash", "end\\"]
    with open(os.path.join(scratch, "list.csv"), "w", encoding="utf-8-sig", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([[f"k{i}", f, ""] for i, f in enumerate(fields)])
    rows = read_delimited(spark, os.path.join(scratch, "list.csv"), ["key", "value", "none"]).collect()
    assert [tuple(r) for r in rows] == [(f"k{i}", f, None) for i, f in enumerate(fields)]


def test_list_jobs_keep_quoted_text(spark, scratch):
    with open(os.path.join(scratch, "corpus_files.csv"), "w", newline="") as out:
        csv.writer(out).writerow(["a.txt", "2025-01-01", 'one two\nthree "four" one'])
    jobs.run_job(spark, "word_count", scratch, os.path.join(scratch, "counts"), jobs.Format("list"))
    assert [r.value for r in spark.read.text(os.path.join(scratch, "counts")).collect()] == [
        '"four"\t1', "one\t2", "three\t1", "two\t1"]
