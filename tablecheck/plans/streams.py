"""Streaming jobs over the feed and landing tables.

Each job reads its table as a file stream from the folder, processes all
available data and returns the final state of its output table. Output and
checkpoints go to a new folder below the checkpoint root; restarting a job
on the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.operators.rules import load_rule_set
from tablecheck.plans.tables import RECORD_COLUMNS, load
from tablecheck.plans.validation import DISTRIBUTOR
from tablecheck.session import reading_small_parts, run_folder
from tablecheck.streaming import feeds as S
from tablecheck.streaming.corrections import overdue_corrections_stream


def stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a file stream, whether it is one file or a folder of parts:
    the path is a pattern, which Spark resolves to either."""
    schema = load(spark, data_dir, name).schema
    return S.read_stream(spark, f"{data_dir}/{name}.parque[t]", schema)


def _rules(spark: SparkSession, data_dir: str):
    return (load_rule_set(load(spark, data_dir, "check_rules"), DISTRIBUTOR),
            load(spark, data_dir, "distributor_registry"))


def stream_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, registry = _rules(spark, data_dir)
    base = run_folder(spark, "stream-validate-feed")
    return S.validate_feed_stream(stream_of(spark, data_dir, "distributor_feed"), rules, registry,
                                  f"{base}/out", f"{base}/checkpoint")


def stream_validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, registry = _rules(spark, data_dir)
    base = run_folder(spark, "stream-validate-deliveries")
    return S.validate_deliveries_stream(stream_of(spark, data_dir, "distributor_feed"), rules,
                                        registry, f"{base}/state", f"{base}/checkpoint")


def stream_parse_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_folder(spark, "stream-parse-landing")
    return S.parse_landing_stream(stream_of(spark, data_dir, "landing_lines"), RECORD_COLUMNS,
                                  f"{base}/out", f"{base}/checkpoint")


def stream_on_time_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_folder(spark, "stream-on-time-completeness")
    return S.on_time_completeness_stream(stream_of(spark, data_dir, "distributor_feed"),
                                         RECORD_COLUMNS, f"{base}/out", f"{base}/late",
                                         f"{base}/checkpoint")


def stream_drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_folder(spark, "stream-drop-repeats")
    return S.drop_repeats_stream(stream_of(spark, data_dir, "distributor_feed"),
                                 f"{base}/out", f"{base}/checkpoint")


def stream_latest_distributor_record(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_folder(spark, "stream-latest-record")
    return S.latest_record_stream(stream_of(reading_small_parts(spark), data_dir, "distributor_feed"),
                                  f"{base}/master", f"{base}/checkpoint", spark)


def stream_overdue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landings of archived files that no new landing followed within fourteen days."""
    rules, registry = _rules(spark, data_dir)
    base = run_folder(spark, "stream-overdue-corrections")
    return overdue_corrections_stream(stream_of(spark, data_dir, "landing_archive"), RECORD_COLUMNS, rules, registry,
                                      f"{base}/out", f"{base}/checkpoint")
