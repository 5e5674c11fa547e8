"""Small made-up rows for plan revenue, address sessions, failed logins and headerless lists."""

import datetime as dt
import os

from tessera.operators import auth, sales, staff
from tessera.plans import jobs

LOG = "event_id long, received_at timestamp_ntz, ip string, action string, login string, ts string"


def _log(spark, rows):
    now = dt.datetime(2025, 9, 1)
    return spark.createDataFrame([(i, now, *r) for i, r in enumerate(rows)] + [(0, now, *rows[0])], LOG)


def test_product_revenue_by_month(spark):
    rows = [("Pro", "1/5/24 7:05", "1,200"), ("Pro", "1/31/24 7:75", "-200"), ("pro", "1/5/24 7:05", "5"),
            ("Pro", "1/5/23 7:05", "7"), (None, "1/5/24 7:05", "9"), ("Pro", "n/a", "9"), ("Pro", "1/5/24 7:05", "n/a")]
    got = sales.product_revenue_by_month(spark.createDataFrame(
        rows, "product string, transaction_date string, price string")).collect()
    assert {(r["product"], str(r.month), r.n_sales, r.revenue) for r in got} == {
        ("Pro", "2024-01-01", 2, 1000), ("pro", "2024-01-01", 1, 5), ("Pro", "2023-01-01", 1, 7)}


def test_session_summary_by_ip(spark):
    raw = _log(spark, [("10.0.0.1 proxy", "LOGIN", "a", "2025-09-01 10:00:00"), ("10.0.0.1", "LOGOUT", None, "2025-09-01 10:30:00"),
                       ("10.0.0.1", "LOGIN", "b", "2025-09-01 11:00:01"), (None, "LOGIN", "b", "2025-09-01 11:00:01"),
                       ("10.0.0.2", "LOGOUT", None, "2025-09-01 23:59:59"), ("10.0.0.2", "LOGIN", "c", "2025-09-02 00:10:00")])
    got = sorted((r.ip, str(r.session_start)[11:], r.n_events, r.n_logins) for r in auth.session_summary_by_ip(raw).collect())
    assert got == [("10.0.0.1", "10:00:00", 2, 1), ("10.0.0.1", "11:00:01", 1, 1), ("10.0.0.2", "23:59:59", 2, 1)]


def test_department_failed_logins(spark):
    raw = _log(spark, [("1.1.1.1", "failed_login", "a", "x"), (None, "FAILED_LOGIN", "a", None), (None, "FAILED_LOGIN", "b", None),
                       (None, "FAILED_LOGIN", "ghost", None), (None, "LOGIN", "b", None)])
    people = spark.createDataFrame([(1, "a", "A", "d1"), (1, "a", "A", "d1"), (2, "b", "B", "d1"), (2, "b", "B", "d2")],
                                   "user_id long, login string, user_name string, dept_id string")
    departments = spark.createDataFrame([("d1", "One", None), ("d2", None, None)], "dept_id string, dept_name string, phone string")
    got = [(r.dept_id, r.dept_name, r.n_failed, r.n_accounts)
           for r in staff.department_failed_logins(raw, people, departments).collect()]
    exact = sum(r.action == "FAILED_LOGIN" and r.login in "ab" for r in
                auth.dedup_events(auth.clean_auth_log(raw)).where("login is not null").collect())
    assert got == [("d1", "One", exact, 2)]


def test_approximate_logins_are_exact_for_few_and_close_for_many(spark):
    few = spark.range(100).selectExpr("'few' AS ip", "concat('u', id) AS login")
    many = spark.range(150_000).selectExpr("'many' AS ip", "concat('u', id) AS login")
    got = {r.ip: r.n_logins_est for r in auth.approx_logins_per_ip(few.union(many).union(few)).collect()}
    assert got["few"] == 100 and abs(got["many"] - 150_000) <= 0.05 * 150_000


def test_jobs_read_quoted_line_breaks_and_headerless_lists(spark, scratch):
    with open(os.path.join(scratch, "corpus_files.csv"), "w") as out:
        out.write('file_name,added_at,body\na.txt,2025-01-01,"one two\none ""quoted"""\nb.txt,2025-01-01,two\n')
    jobs.run_job(spark, "word_count", scratch, os.path.join(scratch, "counts"), jobs.Format("csv"))
    assert [r.value for r in spark.read.text(os.path.join(scratch, "counts")).collect()] == [
        '"quoted"\t1', "one\t2", "two\t2"]
    with open(os.path.join(scratch, "departments.csv"), "w", encoding="utf-8-sig") as out:
        out.write("d1,One,12\nd2,Two,\n")
    with open(os.path.join(scratch, "staff.csv"), "w") as out:
        out.write("1,ann,ann@example.org,Ann,d1\n2,bo,,Bo,d1\n")
    jobs.run_job(spark, "department_roster", scratch, os.path.join(scratch, "roster"), jobs.Format("list"))
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "roster")).collect()]
    assert len(lines) == 1 and "One" in lines[0] and "Ann" in lines[0] and "Bo" in lines[0]
