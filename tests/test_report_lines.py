"""Lines of the reports that print decimal numbers, on rows made up for the test."""

from tessera.operators import reports
from tessera.sinks.report import number_lines


def lines(report):
    return [row.line for row in number_lines(*report).orderBy("line_no").collect()]


def test_score_lines_go_by_term_then_document(spark):
    scores = spark.createDataFrame([("b.txt", "zoo", 0.5), ("b.txt", "ant", 0.0), ("a.txt", "zoo", 1.25e-5)],
                                   "doc_id string, term string, tf_idf double")
    assert lines(reports.tf_idf_lines(scores)) == ["ant:b.txt\t0.0", "zoo:a.txt\t1.25E-5", "zoo:b.txt\t0.5"]


def test_mean_price_lines_go_by_country_and_day(spark):
    means = spark.createDataFrame([("Peru", "1/2", 1200.0), ("Chad", "1/10", 1e7), ("Chad", "1/1", 2.5)],
                                  "country string, day string, avg_price double")
    assert lines(reports.avg_price_lines(means)) == ["Chad:1/1\t2.5", "Chad:1/10\t1.0E7", "Peru:1/2\t1200.0"]
