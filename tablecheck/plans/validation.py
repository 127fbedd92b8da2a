"""Validation jobs: rule sets from the rule catalog run on their datasets.

The DISTRIBUTOR rule set checks distributor records (the feed); the
RATE_TABLE rule set checks the extract rate table. Each job evaluates its
rules in one aggregation pass (see `tablecheck.operators.verify`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import report as rpt
from tablecheck.operators.changes import rule_changes
from tablecheck.operators.levels import count_levels, failure_hotspots
from tablecheck.operators.rules import Rule, load_rule_set
from tablecheck.operators.verify import failed_ordinals, verify, violations
from tablecheck.plans import sqltext as S
from tablecheck.plans.tables import RECORD_COLUMNS, load
from tablecheck.session import run_folder, stored
from tablecheck.sources.quoted import read_quoted_csv
from tablecheck.sources.writers import write_report_csv, write_summary_tsv

DISTRIBUTOR = "DISTRIBUTOR"
RATE_TABLE = "RATE_TABLE"


def distributor_inputs(spark: SparkSession, data_dir: str):
    """(feed, DISTRIBUTOR rules, registry)."""
    feed = load(spark, data_dir, "distributor_feed")
    rules = load_rule_set(load(spark, data_dir, "check_rules"), DISTRIBUTOR)
    registry = load(spark, data_dir, "distributor_registry")
    return feed, rules, registry


def verify_distributor(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    feed, rules, registry = distributor_inputs(spark, data_dir)
    return verify(feed, rules, by=by, registry=registry)


def first_check(rules: list[Rule]) -> str | None:
    return rules[0].check if rules else None


def validate_dataset(df: DataFrame, rules: list[Rule], file_name: str, *,
                     registry: DataFrame | None = None, report_dir: str | None = None,
                     summary_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Verify `df`, and write the report (and summary lines) when it has rows.

    Returns the report: FileName, ColumnName, TestCaseID, Result, TestCase
    in rule order. An empty input yields no rows and writes nothing. The
    table is scanned once; the report, one row per rule, is brought to the
    driver to decide whether to write it.
    """
    spark = df.sparkSession
    result = verify(df, rules, registry=registry)
    standard = rpt.standardize_results(result.where(F.col("table_rows") > 0), file_name,
                                       check=first_check(rules))
    rows = sorted(rpt.report_with_lines(standard).collect(), key=lambda r: r["ordinal"])
    report = spark.createDataFrame(
        [(r["ordinal"], r["FileName"], r["ColumnName"], r["TestCaseID"], r["Result"],
          r["TestCase"], r["line"]) for r in rows],
        "ordinal int, FileName string, ColumnName string, TestCaseID string, Result string, "
        "TestCase string, line string")
    if rows and report_dir:
        write_report_csv(report.drop("line"), report_dir, overwrite=overwrite)
    if rows and summary_dir:
        write_summary_tsv(report.select("ordinal", "line"), summary_dir, overwrite=overwrite)
    return report.drop("line")


def validate_csv(spark: SparkSession, path: str, rules: list[Rule], file_name: str, **options) -> DataFrame:
    """Validate a headed CSV file or folder of part files: records in, report out.

    Columns are found by the header and read as text, an empty field as NULL,
    so it counts as missing. `options` are those of `validate_dataset`."""
    return validate_dataset(read_quoted_csv(spark, path), rules, file_name, **options)


def validate_distributor_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DISTRIBUTOR report over all feed rows, also written as CSV."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    out = validate_dataset(feed.select(*RECORD_COLUMNS), rules, DISTRIBUTOR, registry=registry,
                           report_dir=run_folder(spark, "distributor-report"), overwrite=True)
    return out.drop("ordinal")


def validate_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RATE_TABLE report over all rows of the extract rate table."""
    rates = load(spark, data_dir, "rate_extract")
    rules = load_rule_set(load(spark, data_dir, "check_rules"), RATE_TABLE)
    result = verify(rates, rules)
    return rpt.format_report(rpt.standardize_results(result, RATE_TABLE, check=first_check(rules))) \
        .drop("ordinal")


def distributor_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """check, ordinal, constraint, counts and constraint_status per rule."""
    return rpt.check_results(verify_distributor(spark, data_dir))


def standardized_results(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, rules, registry = distributor_inputs(spark, data_dir)
    result = verify(feed, rules, registry=registry)
    return rpt.standardize_results(result, DISTRIBUTOR, check=first_check(rules))


def compliance_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_distributor(spark, data_dir).select(
        "ordinal", "label", F.col("metric").alias("compliance"))


def write_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated summary lines per rule, also written headerless."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    result = verify(feed, rules, registry=registry)
    standard = rpt.standardize_results(result, DISTRIBUTOR, check=first_check(rules))
    rows = rpt.summary_lines(standard).orderBy("ordinal").collect()
    lines = spark.createDataFrame([(r["ordinal"], r["line"]) for r in rows], "ordinal int, line string")
    write_summary_tsv(lines, run_folder(spark, "distributor-summary"), overwrite=True)
    return lines


def run_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule set of the catalog on its dataset, with full counts."""
    catalog = load(spark, data_dir, "check_rules")
    feed_rules = load_rule_set(catalog, DISTRIBUTOR)
    rate_rules = load_rule_set(catalog, RATE_TABLE)
    cols = ["rule_id", "dataset", "ordinal", "column_name", "label", "passed_rows",
            "scope_rows", "metric", "status", "message"]
    feed = verify(load(spark, data_dir, "distributor_feed").select(*RECORD_COLUMNS), feed_rules,
                  registry=load(spark, data_dir, "distributor_registry"))
    rates = verify(load(spark, data_dir, "rate_extract"), rate_rules)
    return feed.select(*cols).unionByName(rates.select(*cols))


def validation_by_batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_distributor(spark, data_dir, by=["batch_date"]).select(
        "batch_date", "ordinal", "passed_rows", "scope_rows", "status")


def _counts_by(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """DISTRIBUTOR rule counts for each batch month and value of `columns`."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    by = ["month", *columns]
    return verify(feed.withColumn("month", F.date_format("batch_date", "yyyy-MM")), rules, by=by, registry=registry).select(
        *by, "ordinal", "passed_rows", "scope_rows")


def rule_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each rule in total, by batch month, by STATE and by both, from one scan."""
    levels = {"total": [], "month": ["month"], "state": ["STATE"], "month_state": ["month", "STATE"]}
    status = F.when((F.col("scope_rows") > 0) & (F.col("passed_rows") == F.col("scope_rows")), "Success").otherwise("Failure")
    return count_levels(_counts_by(spark, data_dir, "STATE"), levels).withColumnRenamed("STATE", "state").withColumn("status", status)


def rule_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest combinations of batch month, STATE and GENDER whose rows break a rule far more often than the others."""
    counts = stored(_counts_by(spark, data_dir, "STATE", "GENDER"), "rule-counts")
    return failure_hotspots(counts, ["month", "STATE", "GENDER"]).withColumnsRenamed({"STATE": "state", "GENDER": "gender"})


def validate_deliveries_of(feed: DataFrame, rules: list[Rule], registry: DataFrame) -> DataFrame:
    """One row per delivery (src_file, landed_at) and rule."""
    return verify(feed, rules, by=["src_file", "landed_at"], registry=registry).select(
        "src_file", "landed_at", "ordinal", "passed_rows", "scope_rows", "status")


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, rules, registry = distributor_inputs(spark, data_dir)
    return validate_deliveries_of(feed, rules, registry)


#: Changes of DISTRIBUTOR rules under discussion, by ordinal: two more states are
#: served, ages end at 75, and whoever is under 18 has no salary.
PROPOSED_CHANGES = {2: {"args": ("PARIS", "INDIA", "OKLAHOMA", "TEXAS", "LYON")},
                    10: {"args": ("0", "75")},
                    16: {"filter_sql": "AGE < 18"}}


def rule_change_impact(spark: SparkSession, data_dir: str,
                       changes: dict[int, dict] = PROPOSED_CHANGES) -> DataFrame:
    """What each DISTRIBUTOR rule would alter on all past deliveries if `changes` were made to the rules in force."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    proposed = [replace(r, **changes.get(r.ordinal, {})) for r in rules]
    return rule_changes(feed, rules, proposed, deliveries=["src_file", "landed_at"], registry=registry)


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed row and DISTRIBUTOR rule it breaks."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    return violations(feed, rules, keep=["src_file", "line_no", "landed_at"], registry=registry)


def quarantine_rows(feed: DataFrame, rules: list[Rule], registry: DataFrame) -> DataFrame:
    """Feed rows with `failed` (ordinals of broken rules) and `clean`."""
    flagged = failed_ordinals(feed, rules, registry=registry)
    return flagged.select("src_file", "line_no", "landed_at", *RECORD_COLUMNS, "failed",
                          (F.size("failed") == 0).alias("clean"))


def quarantine_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into a validated table and a quarantine table.

    Both are written as Parquet below the checkpoint folder: `validated`
    holds the clean rows, `quarantine` the others with their failed rules.
    The union of the two written tables is returned. The rules are checked
    once for both."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    split = stored(quarantine_rows(feed, rules, registry), "checked-rows")
    base = run_folder(spark, "quarantine")
    split.where("clean").write.parquet(f"{base}/validated")
    split.where("NOT clean").write.parquet(f"{base}/quarantine")
    written = spark.read.schema(split.schema).parquet(f"{base}/validated", f"{base}/quarantine")
    cols = ["src_file", "line_no", "landed_at", *RECORD_COLUMNS, "failed", "clean"]
    return written.select(*cols)


# -- DuckDB restatements of the DISTRIBUTOR results, for tests ----------------

_COUNTS = S.with_labels(S.distributor_counts_sql())
DISTRIBUTOR_CHECK_RESULTS_SQL = (
    f"SELECT check_name AS \"check\", ordinal, label AS \"constraint\", passed_rows, scope_rows, "
    f"status AS constraint_status FROM ({_COUNTS})")
DISTRIBUTOR_REPORT_SQL = (
    f"SELECT 'DISTRIBUTOR' AS FileName, column_name AS ColumnName, "
    f"'DISTRIBUTOR_TC_' || ordinal AS TestCaseID, status AS Result, "
    f"replace(label, ',', '|') AS TestCase FROM ({_COUNTS})")
STANDARDIZED_RESULTS_SQL = (
    f"SELECT ordinal, 'DISTRIBUTOR' AS FileName, column_name AS ColumnName, label AS TestCase, "
    f"status AS Result FROM ({_COUNTS})")
COMPLIANCE_BY_RULE_SQL = (
    f"SELECT ordinal, label, CASE WHEN scope_rows = 0 THEN NULL "
    f"ELSE passed_rows::DOUBLE / scope_rows END AS compliance FROM ({_COUNTS})")
SUMMARY_LINES_SQL = (
    f"SELECT ordinal, 'DISTRIBUTOR' || chr(9) || column_name || chr(9) || label || chr(9) || status "
    f"AS line FROM ({_COUNTS})")
BATCH_DATE_RESULTS_SQL = (
    f"SELECT batch_date, ordinal, passed_rows, scope_rows, status "
    f"FROM ({S.distributor_counts_sql(['batch_date'])})")
DELIVERY_RESULTS_SQL = (
    f"SELECT src_file, landed_at, ordinal, passed_rows, scope_rows, status "
    f"FROM ({S.distributor_counts_sql(['src_file', 'landed_at'])})")


def rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DISTRIBUTOR rule set as the engine runs it: one row per rule with
    its kind, column, arguments, label, and the SQL its pass and scope
    conditions compile to against the feed's schema."""
    from tablecheck.operators.verify import compile_rules, number_columns
    feed, rules, _ = distributor_inputs(spark, data_dir)
    compiled = compile_rules(feed, rules, number_columns(rules, feed))
    rows = [(c.rule.rule_id, c.rule.ordinal, c.rule.kind, c.rule.column, list(c.rule.args), c.rule.text,
             c.rule.filter_sql, c.passes if isinstance(c.passes, str) else None,
             c.scope if isinstance(c.scope, str) else None, c.error) for c in compiled]
    return spark.createDataFrame(rows, "rule_id bigint, ordinal int, kind string, column_name string, "
                                       "args array<string>, label string, filter_sql string, "
                                       "pass_sql string, scope_sql string, error string")


_MONTHLY = "(SELECT *, strftime(batch_date, '%Y-%m') AS month FROM distributor_feed)"
_CELLS = S.distributor_counts_sql(["month", "STATE", "GENDER"], _MONTHLY)
LEVEL_COUNTS_SQL = (
    "SELECT CASE grouping(month, \"STATE\") WHEN 3 THEN 'total' WHEN 1 THEN 'month' WHEN 2 THEN 'state' ELSE 'month_state' END, "
    "month, \"STATE\", ordinal, sum(passed_rows)::BIGINT, sum(scope_rows)::BIGINT, "
    "CASE WHEN sum(scope_rows) > 0 AND sum(passed_rows) = sum(scope_rows) THEN 'Success' ELSE 'Failure' END "
    f"FROM ({_CELLS}) GROUP BY GROUPING SETS ((ordinal), (ordinal, month), (ordinal, \"STATE\"), (ordinal, month, \"STATE\"))")
FAILURE_HOTSPOTS_SQL = f"""
WITH cells AS ({_CELLS}),
sums AS (SELECT ordinal, grouping(month, "STATE", "GENDER") AS free, month, "STATE" AS state, "GENDER" AS gender,
                sum(scope_rows - passed_rows) AS failed, sum(scope_rows) AS scope
         FROM cells GROUP BY GROUPING SETS ((ordinal), (ordinal, month), (ordinal, "STATE"), (ordinal, "GENDER"), (ordinal, month, "STATE"),
                                            (ordinal, month, "GENDER"), (ordinal, "STATE", "GENDER"), (ordinal, month, "STATE", "GENDER"))),
hot AS (SELECT s.* FROM sums s JOIN sums t ON t.ordinal = s.ordinal AND t.free = 7 AND s.free < 7
        WHERE s.failed > 0 AND 100 * s.failed >= t.failed AND t.scope > s.scope
          AND s.failed * (t.scope - s.scope) >= 2 * (t.failed - s.failed) * s.scope)
SELECT ordinal, CASE free WHEN 0 THEN 'month,STATE,GENDER' WHEN 1 THEN 'month,STATE' WHEN 2 THEN 'month,GENDER' WHEN 3 THEN 'month'
                          WHEN 4 THEN 'STATE,GENDER' WHEN 5 THEN 'STATE' ELSE 'GENDER' END,
       month, state, gender, failed::BIGINT, scope::BIGINT
FROM hot h WHERE NOT EXISTS (
    SELECT 1 FROM hot g WHERE g.ordinal = h.ordinal AND g.free > h.free AND (g.free & h.free) = h.free
      AND (g.free & 4 > 0 OR g.month IS NOT DISTINCT FROM h.month) AND (g.free & 2 > 0 OR g.state IS NOT DISTINCT FROM h.state)
      AND (g.free & 1 > 0 OR g.gender IS NOT DISTINCT FROM h.gender))"""

_RATE_COUNTS = S.with_labels(S.rule_counts_sql(S.rate_rules(), "rate_extract"), dataset="RATE_TABLE")
RATE_REPORT_SQL = (
    f"SELECT 'RATE_TABLE' AS FileName, coalesce(column_name, split_part(label, ' ', 1)) AS ColumnName, "
    f"'RATE_TABLE_TC_' || ordinal AS TestCaseID, status AS Result, replace(label, ',', '|') AS TestCase "
    f"FROM ({_RATE_COUNTS})")
_CATALOG_COLUMNS = (
    "r.rule_id, r.dataset, c.ordinal, c.column_name, r.label, c.passed_rows, c.scope_rows, "
    "CASE WHEN c.scope_rows = 0 THEN NULL ELSE c.passed_rows::DOUBLE / c.scope_rows END AS metric, "
    "c.status, CASE WHEN c.scope_rows = 0 THEN 'no rows in scope' END AS message")
RULE_CATALOG_SQL = (
    f"SELECT {_CATALOG_COLUMNS} FROM ({S.distributor_counts_sql()}) c JOIN check_rules r "
    f"ON r.dataset = 'DISTRIBUTOR' AND r.ordinal = c.ordinal UNION ALL "
    f"SELECT {_CATALOG_COLUMNS} FROM ({S.rule_counts_sql(S.rate_rules(), 'rate_extract')}) c "
    f"JOIN check_rules r ON r.dataset = 'RATE_TABLE' AND r.ordinal = c.ordinal")
ROW_VIOLATIONS_SQL = S.violations_sql(S.distributor_rules(), "distributor_feed",
                                      ["src_file", "line_no", "landed_at"])

_PROPOSED = {2: ("(\"STATE\" IS NULL OR \"STATE\" IN ('PARIS', 'INDIA', 'OKLAHOMA', 'TEXAS', 'LYON'))", None),
             10: (f"({S.num('AGE')} BETWEEN 0 AND 75)", None),
             16: (f"({S.num('SALARY')} = 0)", f"({S.num('AGE')} < 18)")}
RULE_CHANGES_SQL = S.rule_changes_sql(S.distributor_rules(), [(o, c, *_PROPOSED.get(o, rule)) for o, c, *rule in S.distributor_rules()],
                                      "distributor_feed", ["src_file", "landed_at"])
