"""Released tables, and what is set aside, on rows made up for the tests."""

import random

from pyspark.sql import functions as F

from tablecheck.operators.drift import value_drift
from tablecheck.plans import rates, releases, validation
from tablecheck.plans.tables import RATE_KEYS, RATE_VALUES, load

SCHEMA = ", ".join(f"{c} string" for c in [*RATE_KEYS, *RATE_VALUES])


def rows(spark, *given):
    """Rate rows of (line code, year, LM_ACPT); the other keys and values are the same in all."""
    return spark.createDataFrame([("commercial ", None, "INP", code, year, first, *["1.0"] * (len(RATE_VALUES) - 1))
                                  for code, year, first in given], SCHEMA)


def test_rate_release_accounts_for_every_row(spark, tmp_path):
    extract = rows(spark, ("same", "2020", "10.4"), ("same", " 2020.0", "10.40"), ("torn", "2020", "1"),
                   ("torn", "2020", "2"), ("undated", "n/a", "1"), ("fresh", "2021", None), ("moved", "2020", "5"),
                   ("zero", "2020", "-0"))
    published = rows(spark, ("same", "2020", "10"), ("moved", "2020", "7"), ("moved", "2020", "5"), ("torn", "2020", "1"),
                     ("gone", "2020", "1"), ("gone", "0", "1"), ("zero", "2020", "0.2"))
    folder = str(tmp_path / "release")
    release = releases.release_rates(extract, published, folder)
    assert {(r["MR_LINE_COM_BT"], r["LOB"], r["BENCH_YEAR"], r["LM_ACPT"], r["change"]) for r in release.collect()} == {
        ("same", "COMMERCIAL", 2020, 10.4, "same"), ("fresh", "COMMERCIAL", 2021, None, "new"),
        ("moved", "COMMERCIAL", 2020, 5.0, "changed"), ("zero", "COMMERCIAL", 2020, 0.0, "same")}
    aside = spark.read.parquet(f"{folder}/quarantine").select("table", "reason", "MR_LINE_COM_BT", "LM_ACPT")
    assert sorted(map(tuple, aside.collect())) == [
        ("extract", "contradicting rows", "torn", "1"), ("extract", "contradicting rows", "torn", "2"),
        ("extract", "no whole year", "undated", "1"), ("published", "no whole year", "gone", "1")]
    withdrawn = spark.read.parquet(f"{folder}/withdrawn")
    assert {r["MR_LINE_COM_BT"] for r in withdrawn.collect()} == {"torn", "gone"}


def test_restatements_of_very_large_values(spark, tmp_path):
    rows(spark, ("big", "2020", "1e25"), ("equal", "2020", "1e25")).write.parquet(str(tmp_path / "rate_extract.parquet"))
    rows(spark, ("big", "2020", "2e25"), ("equal", "2020", "10e24")).write.parquet(str(tmp_path / "rate_published.parquet"))
    found = rates.rate_restatements(spark, str(tmp_path)).collect()
    assert [(r["MR_LINE_COM_BT"], r["column_name"], r["kind"]) for r in found] == [("big", "LM_ACPT", "restated")]


def test_drift_is_symmetric_and_needs_numbers(spark):
    months = {"a": [("X", "1"), ("X", "2"), (None, "n/a")], "b": [("Y", "2"), (None, "3")], "c": [("Y", None)]}

    def drift(order):
        feed = spark.createDataFrame([(str(i), *row) for i, month in enumerate(order) for row in months[month]],
                                     "month string, word string, amount string")
        found = value_drift(feed, F.col("month"), ["word"], ["amount"])
        return {(r["period"], r["column_name"]): r["drift"] and round(r["drift"], 9) for r in found.collect()}

    assert drift("abc") == {("1", "word"): 0.666666667, ("1", "amount"): 0.5, ("2", "word"): 0.5, ("2", "amount"): None}
    assert drift("ba") == {("1", "word"): 0.666666667, ("1", "amount"): 0.5}
    assert drift("a") == {}


def test_rows_are_checked_once_for_both_tables(spark, sf0001, monkeypatch):
    # A result that differs each time it is computed, made up for the test.
    chance = F.udf(lambda: random.random() < 0.5, "boolean").asNondeterministic()
    checked = validation.quarantine_rows
    monkeypatch.setattr(validation, "quarantine_rows", lambda *a: checked(*a).withColumn("clean", chance()))
    found = validation.quarantine_failing_rows(spark, sf0001)
    feed = load(spark, sf0001, "distributor_feed")
    assert found.select("src_file", "line_no", "landed_at").exceptAll(feed.select("src_file", "line_no", "landed_at")).isEmpty()
    assert found.count() == feed.count()
