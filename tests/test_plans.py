"""Physical plans: one pruned scan per rule set, no Python evaluation, one
shuffle for a two-way comparison, filters pushed into the scan."""

import re

from pyspark.sql import functions as F

from tablecheck.operators import rules as R
from tablecheck.operators import verify as V
from tablecheck.plans import checks, profiles, rates, validation


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(text: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", text))


def test_rule_set_scans_the_feed_once(spark, sf001):
    text = plan(validation.distributor_check_results(spark, sf001))
    assert scans_of(text, "distributor_feed") == 1
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "partial_count" in text and "BroadcastHashJoin" in text
    feed_scan = [ln for ln in text.splitlines() if "distributor_feed.parquet" in ln][0]
    assert "ReadSchema: struct<DISTIBUTOR_ID:string,STATE:string,GENDER:string,AGE:string,SALARY:string>" in feed_scan


def test_single_rule_check_reads_only_its_column(spark, sf001):
    text = plan(checks.is_null(spark, sf001))
    feed_scan = [ln for ln in text.splitlines() if "distributor_feed.parquet" in ln][0]
    assert "ReadSchema: struct<AGE:string>" in feed_scan


def test_symmetric_difference_shuffles_once(spark, sf001):
    text = plan(rates.symmetric_difference(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert scans_of(text, "rate_extract") == 1 and scans_of(text, "rate_published") == 1


def test_rate_rows_cross_the_network_whole_and_once(spark, sf001):
    text = plan(rates.rate_cell_differences(spark, sf001))
    assert len(re.findall("Exchange", text)) == 1
    assert text.index("Generate inline") < text.index("Exchange hashpartitioning")  # parents come first


def test_large_registry_join_reads_only_rule_columns(spark, sf001):
    feed, _, registry = validation.distributor_inputs(spark, sf001)
    rules = [R.in_registry("DISTIBUTOR_ID"), R.is_complete("STATE")]
    text = plan(V.add_registry_flags(feed, rules, registry, broadcast_limit=0)
                .groupBy("STATE").agg(F.count_if(R.registry_flag("DISTIBUTOR_ID"))))
    feed_scan = [ln for ln in text.splitlines() if "distributor_feed.parquet" in ln][0]
    assert "ReadSchema: struct<DISTIBUTOR_ID:string,STATE:string>" in feed_scan


def test_grouped_validation_pre_aggregates(spark, sf001):
    text = plan(validation.validate_deliveries(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(src_file#\d+, landed_at#\d+", text)) == 1
    assert text.index("Exchange hashpartitioning(src_file") < text.rindex("partial_count")


def test_filters_reach_the_scan(spark, sf001):
    text = plan(profiles.unknown_distributor_ids(spark, sf001))
    feed_scan = [ln for ln in text.splitlines() if "distributor_feed.parquet" in ln][0]
    assert "PushedFilters: [IsNotNull(DISTIBUTOR_ID)]" in feed_scan
    assert "ReadSchema: struct<src_file:string,landed_at:timestamp,DISTIBUTOR_ID:string>" in feed_scan
