"""Small hand-built inputs with known answers for the seven headline jobs.

All rows here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.cleaning import epoch_seconds, event_time, price_to_long, sale_date
from tessera.operators import auth, reports, sales, staff, text
from tessera.sinks.report import number_lines

SALES_COLUMNS = ("line_id bigint, transaction_date string, product string, price string, "
                 "payment_type string, country string")


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES_COLUMNS)


def test_corpus_scores(spark):
    docs = spark.createDataFrame(
        [("doc1.txt", "a a b c"), ("doc2.txt", "a b"), ("doc3.txt", "a C#"), ("doc4.txt", None)],
        "file_name string, body string")
    d = text.corpus_documents(docs)
    counts = {r.term: r.n for r in text.word_count(d).collect()}
    assert counts == {"a": 4, "b": 2, "c": 1, "C#": 1}
    scores = {(r.doc_id, r.term): r.tf_idf for r in text.tf_idf(d).collect()}
    assert math.isclose(scores[("doc1.txt", "a")], 0.5 * math.log2(4 / 3))
    assert math.isclose(scores[("doc1.txt", "b")], 0.25)
    assert math.isclose(scores[("doc3.txt", "C#")], 1.0)
    assert not any(k[0] == "doc4.txt" for k in scores)
    assert text.corpus_size(d).collect()[0].n_docs == 4


def test_tokens_keep_vertical_tab_and_no_break_space(spark):
    body = "Ka\tKA\x0bka, x\r\ny\fz  w"
    docs = text.corpus_documents(spark.createDataFrame([("d", body)], "file_name string, body string"))
    terms = [r.term for r in text.tokenize(docs).orderBy("pos").collect()]
    assert terms == ["Ka", "KA\x0bka, x", "y", "z", "w"]


def test_avg_price_and_top_payment(spark):
    rows = [(1, "1/2/09 6:17", "Basic", "1200", "Visa", "France"),
            (2, "1/2/09 9:40", "Basic", "13,000", "Visa", "France"),
            (3, "1/2/10 8:00", "Basic", "200", "Amex", "France"),
            (4, "1/10/09 7:05", "Basic", "3600", "Visa", "Norway"),
            (5, "1/10/09 23:59", "Basic", "1201", "Amex", "Norway"),
            (6, "3/4/24 9:00 (resubmitted 1/5)", "Basic", "n/a", "Visa", "Norway")]
    df = _sales(spark, rows)
    means = {(r.country, r.day): r.avg_price for r in sales.avg_price_by_country_day(df).collect()}
    assert means == {("France", "1/2"): 4800.0, ("Norway", "1/10"): 2400.5}
    top = {r.country: (r.payment_type, r.n) for r in sales.top_payment_type(df).collect()}
    # The unpriced Norway row still counts for the payment mode.
    assert top == {"France": ("Visa", 2), "Norway": ("Visa", 2)}
    rejects = sales.sales_rejects(df).collect()
    assert [(r.line_id, r.reason, r.raw_price) for r in rejects] == [(6, "price", "n/a")]
    days = {r.line_id: r.day for r in sales.clean_sales(df).collect()}
    assert days[6] == "1/5"


def test_mode_ties_go_to_smallest_value(spark):
    rows = [(1, "1/1/24 1:00", "P", "1", "Visa", "X"), (2, "1/1/24 1:00", "P", "1", "Amex", "X")]
    top = sales.top_payment_type(_sales(spark, rows)).collect()
    assert [(r.country, r.payment_type, r.n) for r in top] == [("X", "Amex", 1)]


def test_prices(spark):
    rows = [(i, "1/1/24 1:00", "P", p, "Visa", "X") for i, p in enumerate(
        ["13,000", " 250 ", "1200.50", "1 200", "n/a", "", None, "-5", "+7",
         "99999999999999999999"])]
    prices = [r.price for r in sales.clean_sales(_sales(spark, rows)).orderBy("line_id").collect()]
    assert prices == [13000, 250, None, None, None, None, None, -5, 7, None]


def test_sale_dates(spark):
    rows = [(i, t, "P", "1", "Visa", "X") for i, t in enumerate(
        ["1/2/24 6:17", "2/30/24 1:00", "12/31/23 23:59", "1/2/24 24:00", "2024-03-05 14:22:00",
         "1/2/24 6:17 x"])]
    got = sales.avg_price_by_country_date(_sales(spark, rows)).collect()
    assert sorted(str(r.sale_date) for r in got) == ["2023-12-31", "2024-01-02"]


AUTH_ROWS = [
    ("10.0.0.1", "LOGIN", "ann", "2020-01-01 10:00:00"),
    ("10.0.0.1", "LOGOUT", "zoe", "2020-01-01 10:00:01"),
    ("10.0.0.1", "LOGIN", "bob", "2020-01-01 10:00:02"),
    ("10.0.0.1", "LOGIN", "cat", "2020-01-01 10:00:05"),
    ("10.0.0.2", "LOGIN", "ann", "2020-01-01 09:00:00"),
    ("10.0.0.2", "LOGIN", "ann", "2020-01-01 09:00:01"),
    ("10.0.0.2", "LOGIN", "bob", "2020-01-01 09:00:02"),
    ("10.0.0.3", "LOGIN", "bob", "2020-01-01 15:00:00"),
    ("10.0.0.3", "LOGIN", "ann", "2020-01-01 15:00:00"),
    ("10.0.0.4", "LOGIN", "ann", "2020-01-01 11:59:59"),
    ("10.0.0.4", "LOGIN", "bob", "2020-01-01 12:00:00"),
    ("10.0.0.5", "LOGIN", "ann", "2020-01-01 08:00:00.9"),
    ("10.0.0.5", "LOGIN", "bob", "2020-01-01 08:00:03.1"),
    ("10.0.0.6 proxy", "LOGIN", "ann", "not a time"),
]


def _auth(spark, rows=AUTH_ROWS):
    data = [(i, None, ip, action, login, ts) for i, (ip, action, login, ts) in enumerate(rows)]
    return spark.createDataFrame(
        data, "event_id bigint, received_at timestamp_ntz, ip string, action string, "
              "login string, ts string")


def test_logins_per_ip(spark):
    got = {r.ip: r.logins for r in auth.logins_per_ip(_auth(spark)).collect()}
    assert got["10.0.0.1"] == ["ann", "bob", "cat", "zoe"]
    assert got["10.0.0.6"] == ["ann"]


def test_suspicious_logins(spark):
    got = sorted((r.ip, r.prev_login, r.login, r.gap_seconds)
                 for r in auth.suspicious_logins(_auth(spark)).collect())
    assert got == [("10.0.0.1", "ann", "bob", 2), ("10.0.0.2", "ann", "bob", 1),
                   ("10.0.0.3", "ann", "bob", 0), ("10.0.0.4", "ann", "bob", 1)]


def test_suspicious_logins_do_not_depend_on_bucket_width(spark):
    df = _auth(spark)
    base = sorted(map(tuple, auth.suspicious_logins(df, 3600).collect()))
    for width in (1, 2, 7, 86_400):
        assert sorted(map(tuple, auth.suspicious_logins(df, 3600, width).collect())) == base


def test_department_roster(spark):
    departments = spark.createDataFrame(
        [("d1", "Finance", "100"), ("d2", "Finance", None), ("d3", "No staff", None),
         ("d4", "USER support", None), ("d5", "", "7")], "dept_id string, dept_name string, phone string")
    people = spark.createDataFrame(
        [(1, "Bob", "d1"), (2, "Ann", "d1"), (2, "Ann", "d1"), (3, "Cat", "d2"), (4, "Dan", "d4"),
         (5, "Eve", "d5"), (6, "Fay", "d9"), (7, "Gus", None), (8, None, None)],
        "user_id bigint, user_name string, dept_id string")
    people = people.withColumn("login", F.concat(F.lit("u"), F.col("user_id").cast("string")))
    got = {r.dept_id: (r.dept_name, r.members)
           for r in staff.department_roster(people, departments).collect()}
    assert got == {"d1": ("Finance", ["Ann", "Ann", "Bob"]), "d2": ("Finance", ["Cat"]),
                   "d4": ("USER support", ["Dan"])}
    lines, order = reports.department_roster_lines(staff.department_roster(people, departments))
    numbered = [r.line for r in number_lines(lines, order).orderBy("line_no").collect()]
    assert numbered[0] == "Finance : \t[Ann, Ann, Bob]"


def test_duplicate_sales_fold_signed_zero_and_nulls(spark):
    rows = [(1, "a", None, 0.0), (2, "a", None, -0.0), (3, "a", "x", 0.0), (4, "b", None, 1.5),
            (5, "b", None, 1.5), (6, "b", None, 1.5)]
    df = spark.createDataFrame(rows, "line_id bigint, country string, state string, latitude double")
    got = sorted((r.first_line_id, r.line_ids, r.n_rows)
                 for r in sales.duplicate_sales(df).collect())
    assert got == [(1, [1, 2], 2), (4, [4, 5, 6], 3)]


def test_event_time_edges(spark):
    cases = {"2025-09-01 00:00:00.123456789": "2025-09-01 00:00:00.123456",
             "2025-09-01 00:00:00.9": "2025-09-01 00:00:00.900000",
             " 2025-09-01 12:00:00 ": "2025-09-01 12:00:00", "2024-02-29 12:00:00": "2024-02-29 12:00:00",
             "2025-09-01 24:00:00": None, "2025-02-29 12:00:00": None, "2025-09-01 23:59:60": None,
             "2025-09-01T12:00:00Z": None, "1756684800": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    rows = df.select("ts", F.date_format(event_time("ts"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("t"),
                     epoch_seconds(event_time("ts")).alias("e")).collect()
    for r in rows:
        want = cases[r.ts]
        assert (r.t is None) == (want is None), r.ts
        if want:
            assert r.t.startswith(want[:19]) and r.e is not None
    noon = [r.e for r in rows if r.ts == " 2025-09-01 12:00:00 "][0]
    assert noon == 1756728000


def test_sale_date_edges(spark):
    cases = {"2/29/24 1:00": "2024-02-29", "2/29/23 1:00": None, "12/31/99 23:59": "2099-12-31",
             "01/02/24 06:17": "2024-01-02", "1/2/24 6:7": None, "13/1/24 1:00": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (str(r.d) if r.d else None) for r in df.select("s", sale_date("s").alias("d")).collect()}
    assert got == cases


def test_strict_parsing_fails_on_bad_values_only(spark):
    good = spark.createDataFrame([("13,000", "2025-09-01 10:00:00"), (None, None)], "price string, ts string")
    parse = lambda df: df.select(price_to_long("price", strict=True).alias("p"),
                                 event_time("ts", strict=True).cast("string").alias("t")).collect()
    assert [tuple(r) for r in parse(good)] == [(13000, "2025-09-01 10:00:00"), (None, None)]
    for row in (("12.50", None), (None, "yesterday")):
        with pytest.raises(Exception, match="not an (integer price|event time)"):
            parse(spark.createDataFrame([row], "price string, ts string"))
