"""Unusable inputs are counted, observed and refused.  All rows are made up."""

import pytest

from tessera.operators import quality, sales
from tessera.plans import jobs

SALES = "line_id long, transaction_date string, price string, payment_type string, country string"


@pytest.fixture()
def purchases(spark):
    return spark.createDataFrame([(1, "1/2/24 6:17", "12", "Visa", "Malta"), (2, "1/3/24 6:17", "n/a", None, "Malta"),
                                  (3, None, None, "Visa", "Malta")], SALES)


def test_strict_runs_stop_and_name_the_column(spark, purchases):
    rows = {r.column_name: tuple(r)[2:] for r in quality.input_quality({"purchases": purchases}).collect()}
    assert rows["price"] == (3, 1, 1) and rows["transaction_date"] == (3, 1, 0)
    with pytest.raises(Exception, match="purchases.price has unusable values: 1"):
        quality.input_quality({"purchases": purchases}, strict=True).collect()
    assert quality.input_quality({"purchases": purchases.where("line_id <> 2")}, strict=True).count() == 4
    log = spark.createDataFrame([("1.1.1.1", "LOGOUT", "a", "25:00")], "ip string, action string, login string, ts string")
    with pytest.raises(Exception, match="auth_log.ts is unusable: 25:00"):
        quality.refuse_unusable(log, "auth_log").collect()


def test_counts_are_taken_while_a_job_runs(purchases):
    watched, seen = quality.observe(purchases, "purchases")
    assert sales.avg_price_by_country(watched).collect()[0].avg_price == 12
    assert seen.get["n_rows"] == 3 and seen.get["price_unusable"] == 1 and seen.get["payment_type_null"] == 1


def test_strict_jobs_stop(spark, scratch, purchases):
    purchases.write.parquet(f"{scratch}/purchases.parquet")
    jobs.run_job(spark, "avg_price_by_country_day", scratch, f"{scratch}/loose")
    with pytest.raises(Exception, match="purchases.price is unusable: n/a"):
        jobs.run_job(spark, "avg_price_by_country_day", scratch, f"{scratch}/strict", jobs.Format(strict=True))
