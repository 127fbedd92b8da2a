"""Approximate profiles against exact counts, and rule suggestions."""

import re

from pyspark.sql import functions as F

from tablecheck.operators.rules import Rule, numbered
from tablecheck.operators.suggest import MIN_SUPPORT
from tablecheck.operators.verify import verify
from tablecheck.plans import profiles


def test_distinct_ids_within_five_percent(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/distributor_feed.parquet")
    exact = {r[0]: r[1] for r in feed.groupBy(F.date_format("batch_date", "yyyy-MM"))
             .agg(F.count_distinct("DISTIBUTOR_ID")).collect()}
    est = {r["month"]: r["distinct_ids"] for r in profiles.approx_distinct_ids(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _number(v):
    if v is None:
        return None
    s = v.strip(" \t\n\r\x0b\x0c")
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) else None


def test_quantiles_meet_rank_error(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/distributor_feed.parquet").select("AGE", "SALARY").collect()
    out = profiles.approx_numeric_quantiles(spark, sf001).collect()
    for col in ("AGE", "SALARY"):
        xs = sorted(x for x in (_number(r[col]) for r in feed) if x is not None)
        n = len(xs)
        for r in (r for r in out if r["column_name"] == col):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
            assert ranks and min(abs(k / n - r["p"]) for k in ranks) <= 0.01, (col, r["p"])


def test_heavy_hitters(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/distributor_feed.parquet")
    total = feed.count()
    share = {r[0]: r[1] / total for r in feed.groupBy("DISTIBUTOR_ID").count().collect() if r[0] is not None}
    got = {r["DISTIBUTOR_ID"]: r["est_share"] for r in profiles.approx_top_ids(spark, sf001).collect()}
    assert all(i in got for i, s in share.items() if s >= 0.015)
    assert all(share[i] >= 0.005 and abs(got[i] - share[i]) <= 0.002 for i in got)


def test_suggested_rules_hold_on_their_data(spark, sf0001):
    out = profiles.suggest_rules(spark, sf0001).collect()
    assert {r["dataset"] for r in out} == {"DISTRIBUTOR", "RATE_TABLE"}
    for dataset, table in (("DISTRIBUTOR", "distributor_feed"), ("RATE_TABLE", "rate_extract")):
        proposed = [r for r in out if r["dataset"] == dataset]
        rules = numbered([Rule(r["kind"], r["column_name"], tuple(r["args"]), r["label"]) for r in proposed])
        for r in verify(spark.read.parquet(f"{sf0001}/{table}.parquet"), rules).collect():
            support = proposed[r["ordinal"]]["support"]
            assert support >= MIN_SUPPORT and abs(r["metric"] - support) < 1e-9, r["label"]
    kinds = {(r["column_name"], r["kind"]) for r in out}
    assert ("GENDER", "complete") in kinds and ("LOB", "contained_in") in kinds
