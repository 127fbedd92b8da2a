"""Laws that tie jobs together, on the smallest tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tablecheck.plans import deliveries, validation
from tablecheck.plans.tables import RECORD_COLUMNS, load
from tablecheck.operators.verify import verify


def test_batch_date_and_delivery_counts_add_up(spark, sf0001):
    whole = {r["ordinal"]: (r["passed_rows"], r["scope_rows"])
             for r in validation.distributor_check_results(spark, sf0001).collect()}
    for df in (validation.validation_by_batch_date(spark, sf0001), validation.validate_deliveries(spark, sf0001)):
        summed = {r["ordinal"]: (r["p"], r["s"]) for r in df.groupBy("ordinal")
                  .agg(F.sum("passed_rows").alias("p"), F.sum("scope_rows").alias("s")).collect()}
        assert summed == whole


def test_anomalies_lie_beyond_the_threshold(spark, sf0001):
    rows = [r for r in deliveries.pass_rate_anomalies(spark, sf0001).collect() if r["finding"] == "anomaly"]
    assert rows and all(abs(r["z_score"]) > deliveries.ANOMALY_Z for r in rows)
    assert all(0.0 <= r["pass_rate"] <= 1.0 and 0.0 <= r["expected_rate"] <= 1.0 for r in rows)


def test_outlier_after_steady_deliveries_is_an_anomaly(spark):
    # Made-up results: twenty days with 90 to 92 of 100 rows passing, then one with half of them.
    days = [(f"f{d}", dt.datetime(2025, 3, d, 12), 0, 90 + d % 3, 100, "Failure") for d in range(1, 21)]
    days += [("bad", dt.datetime(2025, 3, 21, 12), 0, 50, 100, "Failure")]
    results = spark.createDataFrame(days, "src_file string, landed_at timestamp, ordinal int, passed_rows long, "
                                          "scope_rows long, status string")
    got = {r["src_file"]: r["finding"] for r in deliveries.pass_rate_anomalies_of(results).collect()}
    assert got == {"f1": "not enough history", "bad": "anomaly"}


def test_status_changes_between_first_and_latest_delivery(spark):
    # Made-up results of files delivered one to three times.
    at = lambda day: dt.datetime(2025, 3, day)
    rows = [("a", at(1), 0, "Failure"), ("a", at(2), 0, "Failure"), ("a", at(3), 0, "Success"),
            ("a", at(1), 1, "Success"), ("a", at(2), 1, "Failure"), ("a", at(3), 1, "Success"), ("b", at(1), 0, "Failure")]
    results = spark.createDataFrame(rows, "src_file string, landed_at timestamp, ordinal int, status string")
    got = [tuple(r) for r in deliveries.status_changes(results).collect()]
    assert got == [("a", 0, at(1), at(3), "Failure", "Success")]


def test_normalisation_laws(spark, odd):
    from tablecheck.operators import rules as R
    from tablecheck.operators.normalize import round_columns, trim_columns
    from tablecheck.plans import feed, rates
    from tablecheck.plans.tables import RATE_VALUES
    trimmed = feed.trim_columns(spark, odd)
    assert {r["status"] for r in verify(trimmed, R.numbered([R.is_trimmed(c) for c in RECORD_COLUMNS])).collect()} \
        == {"Success"}
    again = trim_columns(trimmed, RECORD_COLUMNS)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, trimmed.collect()))
    upper = feed.apply_to_columns(spark, odd)
    assert {r["status"] for r in verify(upper, R.numbered([R.is_uppercase("STATE"), R.is_uppercase("GENDER")]))
            .collect()} == {"Success"}
    rounded = rates.round_columns(spark, odd)
    twice = round_columns(rounded, RATE_VALUES)
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, rounded.collect()))
    assert rounded.count() == load(spark, odd, "rate_extract").count()


def test_quarantine_keeps_every_row_and_agrees_with_violations(spark, sf0001):
    split = validation.quarantine_failing_rows(spark, sf0001)
    feed = load(spark, sf0001, "distributor_feed")
    assert split.count() == feed.count()
    assert split.where("clean").count() + split.where("NOT clean").count() == feed.count()
    broken = Counter(o for r in split.select("failed").collect() for o in r["failed"])
    viol = Counter(r["ordinal"] for r in validation.row_rule_violations(spark, sf0001).select("ordinal").collect())
    assert broken == viol
    assert all((len(r["failed"]) == 0) == r["clean"] for r in split.select("failed", "clean").collect())
