"""Single-rule checks on the distributor feed.

Each job evaluates one kind of rule over every feed row (repeats count) and
returns one row per checked column: column_name, passed_rows, scope_rows,
metric (passed / scope, NULL with no rows) and status (Success only when
something is in scope and all of it passes). They share the one-pass
aggregation of `verify`, so checking several columns costs one scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number
from tablecheck.operators import rules as R
from tablecheck.operators.normalize import apply_to_columns
from tablecheck.operators.verify import verify
from tablecheck.plans import sqltext as S
from tablecheck.plans.tables import RECORD_COLUMNS, load

CHECK_COLUMNS = ["column_name", "passed_rows", "scope_rows", "metric", "status"]

# Allowed values of the categorical distributor columns.
SERVED_STATES = ["PARIS", "INDIA", "OKLAHOMA"]
GENDERS = ["M", "F"]


def run_checks(df: DataFrame, rules: Sequence[R.Rule], names: Sequence[str] | None = None) -> DataFrame:
    """Verify `rules` on `df`; column_name is the rule's column, or the
    matching entry of `names` when given."""
    numbered = R.numbered(rules)
    result = verify(df, numbered)
    if names is not None:
        mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
        result = result.withColumn("column_name", mapping[F.col("ordinal")])
    return result.orderBy("ordinal").select(*CHECK_COLUMNS)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "distributor_feed")


def is_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_complete(c) for c in RECORD_COLUMNS])


def is_contained_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_contained_in("STATE", SERVED_STATES),
                                               R.is_contained_in("GENDER", GENDERS)])


def is_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_non_negative("AGE"), R.is_non_negative("SALARY")])


def is_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_positive("AGE"), R.is_positive("SALARY")])


def in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.in_range("AGE", 0, 100)])


def in_range_double(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.in_range_double("AGE", 0.5, 100.95)])


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_blank("DISTIBUTOR_ID"), R.is_blank("STATE")])


def is_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir),
                      [R.is_uppercase(c) for c in ("DISTIBUTOR_ID", "STATE", "GENDER")])


def is_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_trimmed(c) for c in RECORD_COLUMNS])


def is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.is_null("AGE")])


def all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.all_null(["STATE", "AGE"])], names=["STATE,AGE"])


def equals_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(_feed(spark, data_dir), [R.equals_value("SALARY", 0)])


def conditional_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """SALARY's number is 0 on rows whose AGE number is below 15."""
    return run_checks(_feed(spark, data_dir), [R.equals_value("SALARY", 0).where("AGE < 15")])


def satisfies_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's labelled SQL predicate over several columns."""
    rule = R.satisfies("GENDER = 'F' OR STATE = 'PARIS'", label="female or Paris")
    result = verify(_feed(spark, data_dir), R.numbered([rule]))
    return result.select("label", "passed_rows", "scope_rows", "metric", "status")


# -- the same checks restated in DuckDB SQL, for tests ------------------------

COMPLETENESS_SQL = S.check_sql([(c, f"{S.q(c)} IS NOT NULL", None) for c in RECORD_COLUMNS])
ALLOWED_VALUES_SQL = S.check_sql([
    ("STATE", "\"STATE\" IS NULL OR \"STATE\" IN ('PARIS', 'INDIA', 'OKLAHOMA')", None),
    ("GENDER", "\"GENDER\" IS NULL OR \"GENDER\" IN ('M', 'F')", None)])
NON_NEGATIVE_SQL = S.check_sql([(c, f"COALESCE({S.num(c)}, 0) >= 0", None) for c in ("AGE", "SALARY")])
POSITIVE_SQL = S.check_sql([(c, f"{S.q(c)} IS NULL OR {S.num(c)} > 0", None) for c in ("AGE", "SALARY")])
AGE_RANGE_SQL = S.check_sql([("AGE", f"{S.num('AGE')} BETWEEN 0 AND 100", None)])
AGE_FRACTIONAL_RANGE_SQL = S.check_sql([("AGE", f"{S.num('AGE')} BETWEEN 0.5 AND 100.95", None)])
BLANK_SQL = S.check_sql([(c, f"{S.q(c)} IS NULL OR {S.q(c)} = ''", None) for c in ("DISTIBUTOR_ID", "STATE")])
UPPERCASE_SQL = S.check_sql([(c, f"{S.q(c)} IS NULL OR {S.q(c)} = upper({S.q(c)})", None)
                             for c in ("DISTIBUTOR_ID", "STATE", "GENDER")])
TRIMMED_SQL = S.check_sql([(c, f"{S.q(c)} IS NULL OR {S.q(c)} = trim({S.q(c)}, ' ')", None)
                           for c in RECORD_COLUMNS])
AGE_NULL_SQL = S.check_sql([("AGE", '"AGE" IS NULL', None)])
STATE_AND_AGE_NULL_SQL = S.check_sql([("STATE,AGE", '"STATE" IS NULL AND "AGE" IS NULL', None)])
SALARY_ZERO_SQL = S.check_sql([("SALARY", f"{S.num('SALARY')} = 0", None)])
SALARY_ZERO_FOR_MINORS_SQL = S.check_sql([("SALARY", f"{S.num('SALARY')} = 0", f"{S.num('AGE')} < 15")])
FEMALE_OR_PARIS_SQL = S.with_metric(
    S.counts_select("'female or Paris' AS label", "\"GENDER\" = 'F' OR \"STATE\" = 'PARIS'", None,
                    "distributor_feed"), label_col="label")


# Rules as a caller writes them: (condition, scope), with AGE and SALARY meant as numbers.
NUMBER_RULES = [
    ("AGE BETWEEN 0 AND 100", None),
    ("SALARY BETWEEN 1 AND 1000000", "AGE BETWEEN 15 AND 100"),
    ("NOT (AGE BETWEEN 0 AND 14) OR SALARY = 0", None),
    ("SALARY >= AGE * 100", "STATE = 'PARIS'"),
]


def check_sql_rules(df: DataFrame, rules: Sequence[tuple[str, str | None]], numbers: Sequence[str]) -> DataFrame:
    """Counts of SQL rules in which the text columns `numbers` stand for the number they hold.

    A value without a number is NULL there, so a dirty one leaves its comparison
    unknown and never stops the run, whatever the SQL does with it."""
    typed = apply_to_columns(df, numbers, number)
    made = [R.satisfies(condition, label=condition) for condition, _ in rules]
    made = [rule if scope is None else rule.where(scope) for rule, (_, scope) in zip(made, rules)]
    return verify(typed, R.numbered(made)).select("ordinal", "passed_rows", "scope_rows", "status")


def sql_rules_on_text_columns(spark: SparkSession, data_dir: str, rules=NUMBER_RULES) -> DataFrame:
    """Range and comparison rules, given as SQL, on the feed's dirty number columns."""
    return check_sql_rules(_feed(spark, data_dir), rules, ["AGE", "SALARY"])


NUMBER_RULES_SQL = (
    f"WITH typed AS (SELECT \"STATE\", {S.num('AGE')} AS AGE, {S.num('SALARY')} AS SALARY FROM distributor_feed) "
    "SELECT *, CASE WHEN scope_rows > 0 AND passed_rows = scope_rows THEN 'Success' ELSE 'Failure' END AS status FROM ("
    + " UNION ALL ".join(S.counts_select(f"{i} AS ordinal", condition, scope, "typed")
                         for i, (condition, scope) in enumerate(NUMBER_RULES)) + ")")
