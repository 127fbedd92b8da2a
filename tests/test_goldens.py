"""The distributor rule set on two hand-checked inputs.

1. A small landed file whose id column is named DISTRIBUTOR instead of
   DISTIBUTOR_ID (made up for the test): the id rules
   fail alone by default, or fail the whole check in fail-all mode.
2. A distributor-shaped view derived from `customer` with deterministic
   defects, whose passing-row counts were worked out independently.
"""

from pyspark.sql import functions as F

from tablecheck.operators import report as rpt
from tablecheck.operators import rules as R
from tablecheck.operators.verify import verify

IDS = [f"D{i}" for i in range(132)]


def distributor_rules(ids):
    """Seventeen rules of the distributor data set in declared order."""
    return R.numbered([
        R.is_contained_in("DISTIBUTOR_ID", ids),
        R.is_complete("DISTIBUTOR_ID"),
        R.is_contained_in("STATE", ["PARIS", "INDIA", "OKLAHOMA"]),
        R.is_complete("STATE"),
        R.is_uppercase("STATE"),
        R.is_trimmed("STATE"),
        R.is_contained_in("GENDER", ["M", "F"]),
        R.is_complete("GENDER"),
        R.is_uppercase("GENDER"),
        R.is_trimmed("GENDER"),
        R.in_range("AGE", 0, 100),
        R.is_non_negative("AGE"),
        R.is_complete("AGE"),
        R.is_trimmed("AGE"),
        R.is_complete("SALARY"),
        R.is_non_negative("SALARY"),
        R.equals_value("SALARY", 0).where("AGE < 15"),
    ], check="DISTRIBUTOR")


def dirty_file(spark):
    """Made-up records: no STATE, one lower-case GENDER, four adults, six children with a salary."""
    people = [("F", 34), ("M", 7), ("m", 52), ("F", 3), ("F", 14), ("M", 90), ("F", 9), ("M", 12), ("M", 15), ("F", 5)]
    rows = [(f"NEW-{i}", None, str(age), gender, str(100 + i)) for i, (gender, age) in enumerate(people)]
    return spark.createDataFrame(rows, "DISTRIBUTOR string, STATE string, AGE string, GENDER string, SALARY string")


def test_dirty_file_isolates_the_unresolved_rules(spark):
    result = {r["ordinal"]: r for r in verify(dirty_file(spark), distributor_rules(IDS)).collect()}
    for o in (0, 1):
        assert (result[o]["status"], result[o]["message"]) == ("Failure", "unresolved column DISTIBUTOR_ID")
    assert (result[3]["passed_rows"], result[3]["scope_rows"]) == (0, 10)
    assert (result[6]["passed_rows"], result[8]["passed_rows"]) == (9, 9)
    assert (result[16]["passed_rows"], result[16]["scope_rows"]) == (0, 6)
    for o in (2, 4, 5, 7, 9, 10, 11, 12, 13, 14, 15):
        assert (result[o]["passed_rows"], result[o]["status"]) == (10, "Success"), o


def test_dirty_file_fail_all_reports_every_rule_failed(spark):
    result = verify(dirty_file(spark), distributor_rules(IDS), on_error="fail_all")
    std = rpt.standardize_results(result, "DISTRIBUTOR").orderBy("ordinal").collect()
    assert len(std) == 17 and {r["Result"] for r in std} == {"Failure"}
    assert [r["ColumnName"] for r in std][:3] == ["DISTIBUTOR_ID", "DISTIBUTOR_ID", "STATE"]


DIRTY_VIEW = """
SELECT c_custkey AS row_id,
  CASE WHEN c_custkey % 97 = 0 THEN NULL
       ELSE 'D' || CAST(c_custkey % 140 AS STRING) END AS DISTIBUTOR_ID,
  CASE WHEN c_custkey % 53 = 0 THEN NULL
       WHEN c_custkey % 59 = 0 THEN 'paris'
       WHEN c_custkey % 61 = 0 THEN ' INDIA '
       WHEN c_custkey % 67 = 0 THEN ''
       WHEN c_nationkey % 3 = 0 THEN 'PARIS'
       WHEN c_nationkey % 3 = 1 THEN 'INDIA'
       ELSE 'OKLAHOMA' END AS STATE,
  CASE WHEN c_custkey % 71 = 0 THEN 'm'
       WHEN c_custkey % 2 = 0 THEN 'M' ELSE 'F' END AS GENDER,
  CASE WHEN c_custkey % 73 = 0 THEN NULL
       WHEN c_custkey % 79 = 0 THEN 'n/a'
       WHEN c_custkey % 83 = 0 THEN '100.9'
       ELSE CAST(c_custkey % 105 - 2 AS STRING) END AS AGE,
  CASE WHEN c_custkey % 105 < 16 THEN '0'
       ELSE CAST(CAST(floor(c_acctbal) AS BIGINT) AS STRING) END AS SALARY
FROM customer
"""

EXPECTED_PASSED = [1420, 1484, 1429, 1471, 1475, 1476, 1478, 1500, 1478, 1500, 1387, 1472, 1479,
                   1500, 1500, 1404, 230]


def dirty_view(spark, sf001):
    spark.read.parquet(f"{sf001}/customer.parquet").createOrReplaceTempView("customer")
    return spark.sql(DIRTY_VIEW)


def test_dirty_view_counts(spark, sf001):
    df = dirty_view(spark, sf001)
    got = {r["ordinal"]: (r["passed_rows"], r["scope_rows"]) for r in verify(df, distributor_rules(IDS)).collect()}
    assert [got[o][0] for o in range(17)] == EXPECTED_PASSED
    assert got[16][1] == 245 and all(got[o][1] == 1500 for o in range(16))


def test_dirty_view_other_kinds(spark, sf001):
    df = dirty_view(spark, sf001)
    rules = R.numbered([R.in_range_double("AGE", 0.5, 100.95), R.is_blank("STATE"), R.is_positive("AGE"),
                        R.all_null(["STATE", "AGE"]), R.is_null("AGE"), R.equals_value("SALARY", 0),
                        R.is_complete("GENDER").where("GENDER = 'X'")])
    got = {r["ordinal"]: (r["passed_rows"], r["scope_rows"]) for r in verify(df, rules).collect()}
    assert [got[o][0] for o in range(7)] == [1391, 51, 1440, 1, 21, 240, 0]
    assert got[6][1] == 0


def test_dirty_view_trim_difference(spark, sf001):
    from tablecheck.operators.compare import symmetric_difference
    df = dirty_view(spark, sf001)
    a = df.select("row_id", "STATE")
    b = df.where(F.col("row_id") % 100 != 0).select("row_id", F.trim("STATE").alias("STATE"))
    sides = {r["side"]: r["n"] for r in symmetric_difference(a, b, ["row_id", "STATE"])
             .groupBy("side").agg(F.count("*").alias("n")).collect()}
    assert sides == {"a": 39, "b": 24}


def test_report_ids_and_commas(spark):
    df = spark.createDataFrame([("x",)], "v string")
    rules = R.numbered([R.is_complete("v", label=f"v, rule {i}") for i in range(12)], check="C")
    report = rpt.format_report(rpt.standardize_results(verify(df, rules), "FILE")).orderBy("ordinal").collect()
    assert report[10]["TestCaseID"] == "FILE_TC_10" and report[0]["TestCase"] == "v| rule 0"
    assert rpt.empty_report(spark).columns == ["FileName", "ColumnName", "TestCaseID", "Result", "TestCase"]


def test_empty_input_writes_nothing(spark, tmp_path):
    import os
    from tablecheck.plans.validation import validate_dataset
    empty = spark.createDataFrame([], "DISTIBUTOR_ID string, STATE string, GENDER string, AGE string, SALARY string")
    folder = str(tmp_path / "report")
    out = validate_dataset(empty, distributor_rules(IDS), "DISTRIBUTOR", report_dir=folder)
    assert out.count() == 0 and not os.path.exists(folder)


def test_report_written_in_rule_order_with_padding_kept(spark, tmp_path):
    import os
    from tablecheck.plans.validation import validate_dataset
    # A single made-up record whose STATE carries outer spaces.
    df = spark.createDataFrame([("D1", " PARIS ", "M", "30", "0")],
                               "DISTIBUTOR_ID string, STATE string, GENDER string, AGE string, SALARY string")
    rules = R.numbered([R.is_complete("STATE", label=f" rule, {i} ") for i in range(12)], check="C")
    folder = str(tmp_path / "report")
    validate_dataset(df, rules, "DISTRIBUTOR", report_dir=folder)
    part = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, part[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "FileName,ColumnName,TestCaseID,Result,TestCase"
    assert [ln.split(",")[2] for ln in lines[1:]] == [f"DISTRIBUTOR_TC_{i}" for i in range(12)]
    assert lines[1] == "DISTRIBUTOR,STATE,DISTRIBUTOR_TC_0,Success, rule| 0 "


def test_summary_lines_written_headerless_and_tab_separated(spark, tmp_path):
    import os
    from tablecheck.plans.validation import validate_dataset
    # A made-up record; the labels carry commas, which the summary keeps.
    df = spark.createDataFrame([("D1", "PARIS", "M", "30", "0")],
                               "DISTIBUTOR_ID string, STATE string, GENDER string, AGE string, SALARY string")
    rules = R.numbered([R.is_complete("STATE", label=f"STATE, rule {i}") for i in range(11)], check="C")
    folder = str(tmp_path / "summary")
    validate_dataset(df, rules, "DISTRIBUTOR", summary_dir=folder)
    part = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(folder, part[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == [f"DISTRIBUTOR\tSTATE\tSTATE, rule {i}\tSuccess" for i in range(11)]
