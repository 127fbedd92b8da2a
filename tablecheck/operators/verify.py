"""Evaluate a rule set in one aggregation pass.

Every rule becomes two counters, rows in scope and in-scope rows that pass,
and all counters of all rules go into a single `agg` (optionally grouped by
keys such as a delivery or a batch date). Spark computes them with a
partial aggregate per task and one small shuffle, so the table is scanned
once however many rules there are. The one-row (or one-row-per-group)
result is turned into one row per rule with `inline`.

Numbers read out of text columns are parsed once per row into helper
columns that all rules share. Rules compile to SQL text, so a rule set of
any size costs a handful of calls into the JVM to plan.

Rules are checked against the schema before anything runs. A rule naming a
missing column, or with SQL that does not analyse, is reported as a
`Failure` with a message while the other rules run (``on_error="isolate"``),
or fails every rule of the run (``on_error="fail_all"``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tablecheck.functions.numbers import numeric_sql
from tablecheck.operators.membership import flag_membership
from tablecheck.operators.rules import Rule, registry_flag, sql_string

RESULT_COLUMNS = ["rule_id", "dataset", "check", "ordinal", "column_name", "label",
                  "passed_rows", "scope_rows", "metric", "status", "message", "table_rows"]
RESULT_SCHEMA = ("rule_id bigint, dataset string, check string, ordinal int, column_name string, "
                 "label string, passed_rows bigint, scope_rows bigint, metric double, "
                 "status string, message string, table_rows bigint")

NO_ROWS_IN_SCOPE = "no rows in scope"
NUMBER_PREFIX = "__num__"


@dataclass(frozen=True)
class Compiled:
    """A rule with its pass and scope conditions (SQL text or Column)."""
    rule: Rule
    passes: str | Column | None
    scope: str | Column | None
    error: str | None


def _analysis_error(df: DataFrame, expr: str | Column) -> str | None:
    try:
        df.select(F.expr(expr) if isinstance(expr, str) else expr).schema
        return None
    except AnalysisException as exc:
        return f"invalid rule: {str(exc).splitlines()[0]}"


def number_columns(rules: Sequence[Rule], df: DataFrame) -> dict[str, str]:
    """Columns read as numbers by `rules`, mapped to their helper column."""
    present = set(df.columns)
    cols = sorted({c for r in rules for c in r.numeric_columns() if c in present})
    return {c: NUMBER_PREFIX + c for c in cols}


def compile_rules(df: DataFrame, rules: Sequence[Rule],
                  numbers: dict[str, str] | None = None) -> list[Compiled]:
    """Build each rule's pass and scope conditions against `df`'s schema.

    SQL given by the caller (satisfies predicates, scope filters) is
    analysed first so that a broken rule is reported instead of failing
    the whole run."""
    schema = df.schema
    present = {c.lower() for c in df.columns}
    out = []
    for rule in rules:
        missing = [c for c in rule.columns() if c.lower() not in present]
        if missing:
            out.append(Compiled(rule, None, None, f"unresolved column {missing[0]}"))
            continue
        error = None
        if rule.kind == "satisfies":
            check = rule.predicate_col if rule.predicate_col is not None else rule.predicate_sql(schema)
            error = _analysis_error(df, check)
        if error is None and (rule.filter_col is not None or rule.filter_sql):
            check = rule.filter_col if rule.filter_col is not None else rule.scope_sql(schema)
            error = _analysis_error(df, check)
        passes = rule.predicate_col if rule.predicate_col is not None else rule.predicate_sql(schema, numbers)
        scope = rule.filter_col if rule.filter_col is not None else rule.scope_sql(schema, numbers)
        out.append(Compiled(rule, passes, scope, error))
    return out


def add_registry_flags(df: DataFrame, rules: Sequence[Rule], registry: DataFrame | None,
                       registry_column: str = "DISTIBUTOR_ID", **join) -> DataFrame:
    """Add the membership flags that in_registry rules read; `join` sets limits of the lookup join.

    Column names match in any case. A large registry spreads hot ids by the
    columns that the rules read, so no others are scanned for it."""
    present = {c.lower(): c for c in df.columns}
    read = sorted({present[c.lower()] for r in rules for c in r.columns() if c.lower() in present})
    for c in sorted({r.column.lower() for r in rules if r.kind == "in_registry"} & present.keys()):
        if registry is None:
            raise ValueError("in_registry rules need a registry table")
        df = flag_membership(df, present[c], registry, registry_column, registry_flag(c), salt_columns=read, **join)
    return df


def prepare(df: DataFrame, rules: Sequence[Rule], registry: DataFrame | None,
            registry_column: str) -> tuple[DataFrame, list[Compiled]]:
    """The table with registry flags and number helper columns added, and
    the compiled rules that read them."""
    numbers = number_columns(rules, df)
    compiled = compile_rules(df, rules, numbers)
    good = [c.rule for c in compiled if not c.error]
    data = add_registry_flags(df, good, registry, registry_column)
    if numbers:
        types = {f.name: f.dataType for f in df.schema.fields}
        data = data.selectExpr("*", *[f"{numeric_sql(c, types[c])} AS `{n}`" for c, n in numbers.items()])
    return data, compiled


def _true(cond: str | Column | None) -> str | Column:
    """A condition with NULL read as FALSE (SQL text or Column)."""
    if cond is None:
        return "true"
    if isinstance(cond, str):
        return f"coalesce({cond}, false)"
    return F.coalesce(cond, F.lit(False))


def _and(a: str | Column, b: str | Column) -> str | Column:
    if isinstance(a, str) and isinstance(b, str):
        return f"({a} AND {b})"
    ac = F.expr(a) if isinstance(a, str) else a
    bc = F.expr(b) if isinstance(b, str) else b
    return ac & bc


def _not(a: str | Column) -> str | Column:
    return f"(NOT {a})" if isinstance(a, str) else ~a


def outcomes(c: Compiled) -> tuple[str | Column, str | Column]:
    """(in_scope, broken) as non-NULL conditions for one compiled rule."""
    in_scope = _true(c.scope)
    return in_scope, _and(in_scope, _not(_true(c.passes)))


def _count_if(cond: str | Column, alias: str) -> Column:
    if isinstance(cond, str):
        return F.expr(f"count_if({cond})").alias(alias)
    return F.count_if(cond).alias(alias)


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return sql_string(v)
    return repr(v)


def _meta_sql(rule: Rule) -> str:
    return (f"'rule_id', CAST({_lit(rule.rule_id)} AS BIGINT), "
            f"'dataset', CAST({_lit(rule.dataset)} AS STRING), "
            f"'check', CAST({_lit(rule.check)} AS STRING), "
            f"'ordinal', CAST({rule.ordinal} AS INT), "
            f"'column_name', CAST({_lit(rule.column)} AS STRING), "
            f"'label', CAST({_lit(rule.text)} AS STRING)")


def verify(df: DataFrame, rules: Sequence[Rule], *, by: Sequence[str] = (),
           registry: DataFrame | None = None, registry_column: str = "DISTIBUTOR_ID",
           on_error: str = "isolate") -> DataFrame:
    """One row per rule (and per group of `by`) with its counts and status.

    Columns: *by, rule_id, dataset, check, ordinal, column_name, label,
    passed_rows, scope_rows, metric, status, message, table_rows.
    metric is passed_rows / scope_rows (NULL when nothing is in scope);
    status is 'Success' only when scope_rows > 0 and every in-scope row
    passes. table_rows is the number of rows of the table (or group).
    """
    if on_error not in ("isolate", "fail_all"):
        raise ValueError("on_error must be 'isolate' or 'fail_all'")
    spark = df.sparkSession
    if not rules:
        keys = ", ".join(f"`{k}` {dict(df.dtypes)[k]}" for k in by)
        return spark.createDataFrame([], f"{keys + ', ' if keys else ''}{RESULT_SCHEMA}")
    data, compiled = prepare(df, rules, registry, registry_column)
    errors = [c.error for c in compiled if c.error]
    if errors and on_error == "fail_all":
        if by:
            raise ValueError("fail_all applies to a whole-table run")
        rows = [(c.rule.rule_id, c.rule.dataset, c.rule.check, c.rule.ordinal, c.rule.column,
                 c.rule.text, None, None, None, "Failure", errors[0], None) for c in compiled]
        return spark.createDataFrame(rows, RESULT_SCHEMA)

    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(compiled):
        if c.error:
            continue
        in_scope, broken = outcomes(c)
        aggs.append(_count_if(in_scope, f"__s{i}"))
        aggs.append(_count_if(_and(in_scope, _not(broken)), f"__p{i}"))
    grouped = data.groupBy(*by).agg(*aggs) if by else data.agg(*aggs)

    structs = []
    for i, c in enumerate(compiled):
        if c.error:
            counts = (f"'passed_rows', CAST(NULL AS BIGINT), 'scope_rows', CAST(NULL AS BIGINT), "
                      f"'error', {_lit(c.error)}")
        else:
            counts = f"'passed_rows', __p{i}, 'scope_rows', __s{i}, 'error', CAST(NULL AS STRING)"
        structs.append(f"named_struct({_meta_sql(c.rule)}, {counts})")
    keys = [f"`{k}`" for k in by]
    exploded = grouped.selectExpr(*keys, "__rows AS table_rows", f"inline(array({', '.join(structs)}))")
    ok = "scope_rows > 0 AND passed_rows = scope_rows"
    return exploded.selectExpr(
        *keys, "rule_id", "dataset", "check", "ordinal", "column_name", "label",
        "passed_rows", "scope_rows", "try_divide(CAST(passed_rows AS DOUBLE), scope_rows) AS metric",
        f"CASE WHEN {ok} THEN 'Success' ELSE 'Failure' END AS status",
        f"coalesce(error, CASE WHEN scope_rows = 0 THEN {_lit(NO_ROWS_IN_SCOPE)} END) AS message",
        "table_rows")


def _broken_items(c: Compiled) -> tuple[str | Column, str]:
    _, broken = outcomes(c)
    value = f"CAST(`{c.rule.column}` AS STRING)" if c.rule.column else "CAST(NULL AS STRING)"
    fields = (f"'ordinal', CAST({c.rule.ordinal} AS INT), "
              f"'column_name', CAST({_lit(c.rule.column)} AS STRING), 'value', {value}")
    return broken, fields


def _as_sql(cond: str | Column, data: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Conditions given as Columns are materialised as helper columns so
    that everything downstream is SQL text."""
    if isinstance(cond, str):
        return data, cond
    return data.withColumn(name, cond), f"`{name}`"


def violations(df: DataFrame, rules: Sequence[Rule], *, keep: Sequence[str],
               registry: DataFrame | None = None,
               registry_column: str = "DISTIBUTOR_ID") -> DataFrame:
    """One row per input row and rule it breaks: `keep` columns, ordinal,
    column_name and the row's value in that column.

    Each row yields an array with one entry per rule, NULL where the rule
    holds; `explode` and a filter keep the broken ones. Both run in
    generated code, so the cost is a few comparisons per rule and row."""
    data, compiled = prepare(df, rules, registry, registry_column)
    entries = []
    for i, c in enumerate(c for c in compiled if not c.error):
        broken, fields = _broken_items(c)
        data, cond = _as_sql(broken, data, f"__broken{i}")
        entries.append(f"CASE WHEN {cond} THEN named_struct({fields}) END")
    keys = [f"`{k}`" for k in keep]
    exploded = data.selectExpr(*keys, f"explode(array({', '.join(entries)})) AS __v")
    return exploded.where("__v IS NOT NULL").selectExpr(
        *keys, "__v.ordinal AS ordinal", "__v.column_name AS column_name", "__v.value AS value")


def failed_ordinals(df: DataFrame, rules: Sequence[Rule], *, registry: DataFrame | None = None,
                    registry_column: str = "DISTIBUTOR_ID") -> DataFrame:
    """`df` with ``failed``: ordinals of the rules each row breaks, ascending
    in rule order, empty when none (computed without lambda functions)."""
    data, compiled = prepare(df, rules, registry, registry_column)
    entries = []
    for i, c in enumerate(c for c in compiled if not c.error):
        _, broken = outcomes(c)
        data, cond = _as_sql(broken, data, f"__broken{i}")
        entries.append(f"CASE WHEN {cond} THEN CAST({c.rule.ordinal} AS INT) END")
    helpers = [c for c in data.columns if c not in df.columns]
    expr = f"array_except(array({', '.join(entries)}), array(CAST(NULL AS INT)))" if entries \
        else "CAST(array() AS array<int>)"
    return data.withColumn("failed", F.expr(expr)).drop(*helpers)
