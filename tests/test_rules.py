"""Rule semantics on small rows built here, odd values included."""

import pytest
from pyspark.sql import functions as F

from tablecheck.operators import rules as R
from tablecheck.operators.verify import failed_ordinals, verify, violations

VALUES = [None, "", "abc", " 42", "42 ", "0", "-0", "0.0", "1e2", "0x20", "NaN", "Infinity",
          "1,000", "٣", "100.9", "-0.5", "-99999999999", "paris", "PARIS", "\t7",
          "7 ", "  ", "M"]


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "v string")


def passed(spark, df, rule):
    row = verify(df, R.numbered([rule])).first()
    return row["passed_rows"], row["scope_rows"]


def number_of(v):
    """Brute-force reading of a plain decimal, as the rules define it."""
    import re
    if v is None:
        return None
    s = v.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


CASES = [
    (R.is_complete("v"), lambda v: v is not None),
    (R.is_contained_in("v", ["PARIS", "M"]), lambda v: v is None or v in ("PARIS", "M")),
    (R.is_non_negative("v"), lambda v: (number_of(v) or 0.0) >= 0),
    (R.is_positive("v"), lambda v: v is None or (number_of(v) is not None and number_of(v) > 0)),
    (R.in_range("v", 0, 100), lambda v: number_of(v) is not None and 0 <= number_of(v) <= 100),
    (R.in_range_double("v", 0.5, 100.95),
     lambda v: number_of(v) is not None and 0.5 <= number_of(v) <= 100.95),
    (R.is_uppercase("v"), lambda v: v is None or v == v.upper()),
    (R.is_trimmed("v"), lambda v: v is None or v == v.strip(" ")),
    (R.is_blank("v"), lambda v: v is None or v == ""),
    (R.is_null("v"), lambda v: v is None),
    (R.equals_value("v", 0), lambda v: number_of(v) == 0.0),
]


@pytest.mark.parametrize("rule,expected", CASES, ids=[c[0].kind for c in CASES])
def test_rule_matches_brute_force(spark, values, rule, expected):
    want = sum(1 for v in VALUES if expected(v))
    assert passed(spark, values, rule) == (want, len(VALUES))


def test_rules_hold_under_ansi_on_and_off(spark, values):
    rules = R.numbered([rule for rule, _ in CASES])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(sorted((r["ordinal"], r["passed_rows"]) for r in verify(values, rules).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_scope_filter_reads_numbers_and_never_throws(spark):
    df = spark.createDataFrame([("14.9", "0"), ("n/a", "5"), (None, "0"), ("15", "9"), (" 3 ", "1")],
                               "AGE string, SALARY string")
    rule = R.equals_value("SALARY", 0).where("AGE < 15")
    assert passed(spark, df, rule) == (1, 2)


def test_no_rows_in_scope_is_failure_with_message(spark):
    df = spark.createDataFrame([("M",), ("F",)], "GENDER string")
    row = verify(df, R.numbered([R.is_complete("GENDER").where("GENDER = 'X'")])).first()
    assert (row["passed_rows"], row["scope_rows"], row["metric"], row["status"], row["message"]) == \
        (0, 0, None, "Failure", "no rows in scope")


def test_all_null_and_typed_columns(spark):
    df = spark.createDataFrame([(None, None, 5), ("", None, -1), (None, "1", 0)], "a string, b string, n int")
    out = {r["ordinal"]: r["passed_rows"] for r in verify(df, R.numbered([
        R.all_null(["a", "b"]), R.is_non_negative("n"), R.is_contained_in("n", ["5", "0"]),
        R.is_uppercase("n")])).collect()}
    assert out == {0: 1, 1: 2, 2: 2, 3: 3}


def test_names_with_dots_and_spaces_and_empty_domain(spark):
    df = spark.createDataFrame([("x",), (None,)], "`odd.name x` string")
    out = [r["passed_rows"] for r in verify(df, R.numbered([
        R.is_complete("odd.name x"), R.is_contained_in("odd.name x", [])])).orderBy("ordinal").collect()]
    assert out == [1, 1]


def test_labels_with_quotes_and_backslashes_survive(spark):
    df = spark.createDataFrame([("a",)], "v string")
    label = "it's a \\ test, with 'quotes'"
    assert verify(df, R.numbered([R.is_complete("v", label=label)])).first()["label"] == label


def test_broken_rule_isolated_or_failing_all(spark):
    df = spark.createDataFrame([("M", "1")], "GENDER string, AGE string")
    rules = R.numbered([R.is_complete("GENDER"), R.is_complete("MISSING"),
                        R.satisfies("no_such_fn(AGE) > 1", label="bad sql")])
    iso = {r["ordinal"]: (r["status"], r["message"]) for r in verify(df, rules).collect()}
    assert iso[0] == ("Success", None)
    assert iso[1] == ("Failure", "unresolved column MISSING")
    assert iso[2][0] == "Failure" and iso[2][1].startswith("invalid rule")
    fail = verify(df, rules, on_error="fail_all").collect()
    assert {(r["status"], r["message"]) for r in fail} == {("Failure", "unresolved column MISSING")}


def test_results_ignore_partitioning(spark, values):
    rules = R.numbered([rule for rule, _ in CASES])
    a = sorted(tuple(r) for r in verify(values, rules).select("ordinal", "passed_rows").collect())
    b = sorted(tuple(r) for r in verify(values.repartition(7), rules).select("ordinal", "passed_rows").collect())
    assert a == b


def test_violations_and_failed_lists_agree_with_counts(spark):
    df = spark.createDataFrame([(1, "paris", None), (2, "PARIS", "5"), (3, " INDIA", "-1"), (3, " INDIA", "-1")],
                               "id int, STATE string, AGE string")
    rules = R.numbered([R.is_contained_in("STATE", ["PARIS", "INDIA"]), R.is_trimmed("STATE"),
                        R.is_non_negative("AGE"), R.is_complete("AGE")])
    counts = {r["ordinal"]: r["scope_rows"] - r["passed_rows"] for r in verify(df, rules).collect()}
    viol = violations(df, rules, keep=["id"])
    per = {r["ordinal"]: r["n"] for r in viol.groupBy("ordinal").agg(F.count("*").alias("n")).collect()}
    assert per == {k: v for k, v in counts.items() if v}
    failed = {r["id"]: r["failed"] for r in failed_ordinals(df, rules).collect()}
    assert failed == {1: [0, 3], 2: [], 3: [0, 1, 2]}
    values = {(r["id"], r["ordinal"]): r["value"] for r in viol.collect()}
    assert values[(1, 3)] is None and values[(3, 1)] == " INDIA"


def test_bind_numeric_comparisons_leaves_other_sql():
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField("AGE", StringType()), StructField("LOB", StringType())])
    out = R.bind_numeric_comparisons("AGE < 15 AND LOB = 'AGE < 15' OR 3 >= AGE", schema)
    assert out.count("regexp_extract") == 2 and "LOB = 'AGE < 15'" in out


def test_no_rules_gives_no_rows(spark, values):
    assert verify(values, []).count() == 0
    grouped = verify(values, [], by=["v"])
    assert grouped.count() == 0 and grouped.columns[0] == "v"


def test_package_exports(spark, values):
    import tablecheck as tc
    out = tc.verify(values, tc.numbered([tc.is_complete("v"), tc.in_range("v", 0, 100)])).count()
    assert out == 2 and set(tc.__all__) <= set(dir(tc))


def test_between_reads_numbers_from_text(spark):
    df = spark.createDataFrame([("5",), ("n/a",), (" 12 ",), (None,), ("30",)], "AGE string")
    rules = R.numbered([R.satisfies("AGE BETWEEN 0 AND 15", "young"), R.satisfies("age not between 0 and 15", "old"),
                        R.is_complete("AGE").where("AGE between 1 and 12.5")])
    got = {r["ordinal"]: (r["passed_rows"], r["scope_rows"]) for r in verify(df, rules).collect()}
    assert got == {0: (2, 5), 1: (1, 5), 2: (2, 2)}


def test_registry_rule_matches_column_names_in_any_case(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "Id string")
    registry = spark.createDataFrame([("a",)], "DISTIBUTOR_ID string")
    rules = R.numbered([R.in_registry("ID"), R.in_registry("id")])
    assert [r["passed_rows"] for r in verify(df, rules, registry=registry).collect()] == [2, 2]
