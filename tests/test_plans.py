"""Physical plans: filters and columns reach the scan, no Python in hot paths,
and no window runs without a partition key on unbounded data."""

import os

from tessera.plans import auth, corpus, sales, staff


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(sales.avg_price_by_country(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<price:string,country:string>" in plan
    assert "IsNotNull(country)" in plan


def test_no_python_in_core_queries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for query in (corpus.tf_idf, corpus.word_count, sales.top_payment_type, auth.logins_per_ip,
                  auth.suspicious_logins, auth.login_sessions, staff.department_roster):
        plan = _plan(query(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sequence_windows_are_split_by_time_bucket(spark, data_dir):
    plan = _plan(auth.suspicious_logins(spark, os.path.join(data_dir, "sf0.01")))
    assert "_seq_bucket" in plan


def test_mode_is_an_aggregate_not_a_window(spark, data_dir):
    plan = _plan(sales.top_payment_type(spark, os.path.join(data_dir, "sf0.01")))
    assert "Window" not in plan


def test_hour_start_stays_zone_free(spark, data_dir):
    schema = auth.hourly_logins_per_ip(spark, os.path.join(data_dir, "sf0.001")).schema
    assert schema["hour_start"].dataType.simpleString() == "timestamp_ntz"


def test_results_do_not_depend_on_the_session_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    queries = (auth.clean_auth_log, auth.late_arrivals, auth.suspicious_logins,
               auth.login_sessions, auth.hourly_logins_per_ip)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [sorted(map(repr, q(spark, folder).collect())) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"]
