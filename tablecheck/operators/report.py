"""Turn verification results into reports.

`verify` gives one row per rule with counts; these projections shape it
into the tables people read: check results (check, constraint, status),
standard results (file, column, test case, result), the five-column report
with stable test-case ids, and tab-separated summary lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = ("FileName string, ColumnName string, TestCaseID string, "
                 "Result string, TestCase string")
STANDARD_SCHEMA = "FileName string, ColumnName string, TestCase string, Result string"


def status_of(ok: Column) -> Column:
    """'Success' where `ok` is TRUE, else 'Failure'."""
    return F.when(ok, "Success").otherwise("Failure")


def check_results(result: DataFrame) -> DataFrame:
    """check, ordinal, constraint, passed_rows, scope_rows, constraint_status."""
    return result.select("check", "ordinal", F.col("label").alias("constraint"),
                         "passed_rows", "scope_rows", F.col("status").alias("constraint_status"))


def column_of(result_label: str = "label") -> Column:
    """The checked column, or the label's first word for multi-column rules."""
    return F.coalesce(F.col("column_name"), F.substring_index(F.col(result_label), " ", 1))


def standardize_results(result: DataFrame, file_name: str, *, check: str | None = None) -> DataFrame:
    """ordinal, FileName, ColumnName, TestCase, Result; one row per rule.

    With `check`, only that check's rules are kept, as a report describes
    one check."""
    if check is not None:
        result = result.where(F.col("check") == check)
    return result.select("ordinal", F.lit(file_name).alias("FileName"),
                         column_of().alias("ColumnName"), F.col("label").alias("TestCase"),
                         F.col("status").alias("Result"))


def format_report(standard: DataFrame) -> DataFrame:
    """FileName, ColumnName, TestCaseID, Result, TestCase (commas as '|'),
    plus ordinal for ordering; TestCaseID is ``<FileName>_TC_<ordinal>``."""
    return standard.select(
        "ordinal", "FileName", "ColumnName",
        F.concat(F.col("FileName"), F.lit("_TC_"), F.col("ordinal").cast("string")).alias("TestCaseID"),
        "Result", F.regexp_replace("TestCase", ",", "|").alias("TestCase"))


def report_with_lines(standard: DataFrame) -> DataFrame:
    """The report columns plus each rule's summary line, in one projection."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("FileName", "ColumnName", "TestCase", "Result")]
    return standard.select(
        "ordinal", "FileName", "ColumnName",
        F.concat(F.col("FileName"), F.lit("_TC_"), F.col("ordinal").cast("string")).alias("TestCaseID"),
        "Result", F.regexp_replace("TestCase", ",", "|").alias("TestCase"),
        F.concat_ws("\t", *parts).alias("line"))


def summary_lines(standard: DataFrame) -> DataFrame:
    """ordinal, line: FileName, ColumnName, TestCase and Result joined by tabs."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("FileName", "ColumnName", "TestCase", "Result")]
    return standard.select("ordinal", F.concat_ws("\t", *parts).alias("line"))


def empty_report(spark: SparkSession) -> DataFrame:
    """A report with no rows."""
    return spark.createDataFrame([], REPORT_SCHEMA)
