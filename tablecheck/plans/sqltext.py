"""Builders for DuckDB SQL that states what a job returns.

The jobs themselves are Spark DataFrame plans; this SQL is an independent
restatement used to test them. It runs on DuckDB over views named after
the tables.
"""

from __future__ import annotations

from typing import Sequence

# ASCII whitespace as a DuckDB expression (space, tab, LF, CR, VT, FF).
ASCII_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
PLAIN_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def num(col: str) -> str:
    """The number held by a text column, or NULL."""
    t = f"trim({q(col)}, {ASCII_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def counts_select(name_sql: str, pred: str, scope: str | None, table: str,
                  keys: Sequence[str] = (), extra: str = "") -> str:
    """One SELECT of passed/scope counts of a predicate (per key group)."""
    scope_filter = f"FILTER (WHERE {scope})" if scope else ""
    both = f"({scope}) AND ({pred})" if scope else pred
    key_cols = "".join(f"{q(k)}, " for k in keys)
    group = f" GROUP BY {', '.join(q(k) for k in keys)}" if keys else ""
    return (f"SELECT {key_cols}{name_sql}{extra}, count(*) FILTER (WHERE {both}) AS passed_rows, "
            f"count(*) {scope_filter} AS scope_rows FROM {table}{group}")


def with_metric(inner: str, label_col: str = "column_name") -> str:
    """Add metric and status to rows of (label, passed_rows, scope_rows)."""
    return (f"SELECT {label_col}, passed_rows, scope_rows, "
            f"CASE WHEN scope_rows = 0 THEN NULL ELSE passed_rows::DOUBLE / scope_rows END AS metric, "
            f"CASE WHEN scope_rows > 0 AND passed_rows = scope_rows THEN 'Success' ELSE 'Failure' END "
            f"AS status FROM ({inner})")


def check_sql(checks: Sequence[tuple[str, str, str | None]], table: str = "distributor_feed") -> str:
    """Rows (column_name, passed_rows, scope_rows, metric, status), one per
    (name, predicate, scope) triple."""
    parts = [counts_select(f"{lit(n)} AS column_name", p, s, table) for n, p, s in checks]
    return with_metric(" UNION ALL ".join(parts))


# The DISTRIBUTOR rule set, restated: (ordinal, column, predicate, scope).
def distributor_rules() -> list[tuple[int, str, str, str | None]]:
    def upper(c): return f"({q(c)} IS NULL OR {q(c)} = upper({q(c)}))"
    def trimmed(c): return f"({q(c)} IS NULL OR {q(c)} = trim({q(c)}, ' '))"
    def complete(c): return f"({q(c)} IS NOT NULL)"
    return [
        (0, "DISTIBUTOR_ID", '("DISTIBUTOR_ID" IS NULL OR "DISTIBUTOR_ID" IN '
                             '(SELECT "DISTIBUTOR_ID" FROM distributor_registry))', None),
        (1, "DISTIBUTOR_ID", complete("DISTIBUTOR_ID"), None),
        (2, "STATE", "(\"STATE\" IS NULL OR \"STATE\" IN ('PARIS', 'INDIA', 'OKLAHOMA'))", None),
        (3, "STATE", complete("STATE"), None),
        (4, "STATE", upper("STATE"), None),
        (5, "STATE", trimmed("STATE"), None),
        (6, "GENDER", "(\"GENDER\" IS NULL OR \"GENDER\" IN ('M', 'F'))", None),
        (7, "GENDER", complete("GENDER"), None),
        (8, "GENDER", upper("GENDER"), None),
        (9, "GENDER", trimmed("GENDER"), None),
        (10, "AGE", f"({num('AGE')} BETWEEN 0 AND 100)", None),
        (11, "AGE", f"(COALESCE({num('AGE')}, 0) >= 0)", None),
        (12, "AGE", complete("AGE"), None),
        (13, "AGE", trimmed("AGE"), None),
        (14, "SALARY", complete("SALARY"), None),
        (15, "SALARY", f"(COALESCE({num('SALARY')}, 0) >= 0)", None),
        (16, "SALARY", f"({num('SALARY')} = 0)", f"({num('AGE')} < 15)"),
    ]


def distributor_counts_sql(keys: Sequence[str] = (), table: str = "distributor_feed") -> str:
    """(keys..., ordinal, column_name, passed_rows, scope_rows, status)."""
    parts = [counts_select(f"{o} AS ordinal, {lit(c)} AS column_name", p, s, table, keys)
             for o, c, p, s in distributor_rules()]
    key_cols = "".join(f"{q(k)}, " for k in keys)
    return (f"SELECT {key_cols}ordinal, column_name, passed_rows, scope_rows, "
            f"CASE WHEN scope_rows > 0 AND passed_rows = scope_rows THEN 'Success' ELSE 'Failure' END "
            f"AS status FROM ({' UNION ALL '.join(parts)})")


def with_labels(counts_sql: str, dataset: str = "DISTRIBUTOR") -> str:
    """Join rule counts with the catalog's labels and check names."""
    return (f"SELECT c.*, r.label, r.check_name FROM ({counts_sql}) c JOIN check_rules r "
            f"ON r.dataset = {lit(dataset)} AND r.ordinal = c.ordinal")


# The RATE_TABLE rule set, restated: (ordinal, column, predicate, scope).
def rate_rules() -> list[tuple[int, str | None, str, str | None]]:
    def upper(c): return f"({q(c)} IS NULL OR {q(c)} = upper({q(c)}))"
    def trimmed(c): return f"({q(c)} IS NULL OR {q(c)} = trim({q(c)}, ' '))"
    def positive(c): return f"({q(c)} IS NULL OR {num(c)} > 0)"
    def non_negative(c): return f"(COALESCE({num(c)}, 0) >= 0)"
    return [
        (0, "LOB", '("LOB" IS NOT NULL)', None),
        (1, "LOB", "(\"LOB\" IS NULL OR \"LOB\" IN ('COMMERCIAL', 'MEDICARE', 'MEDICAID'))", None),
        (2, "PAYER_TYPE", "(\"PAYER_TYPE\" IS NULL OR \"PAYER_TYPE\" = '')", "\"LOB\" = 'COMMERCIAL'"),
        (3, "BT_CAT", trimmed("BT_CAT"), None),
        (4, "BT_CAT", upper("BT_CAT"), None),
        (5, "MR_LINE_COM_BT", '("MR_LINE_COM_BT" IS NOT NULL)', None),
        (6, "BENCH_YEAR", f"({num('BENCH_YEAR')} BETWEEN 2010 AND 2030)", None),
        (7, "LM_ACPT", positive("LM_ACPT"), None),
        (8, "WM_ACPT", positive("WM_ACPT"), None),
        (9, "LM_AC", non_negative("LM_AC"), None),
        (10, "WM_AC", non_negative("WM_AC"), None),
        (11, "fCPTlm_TRD", f"({num('fCPTlm_TRD')} BETWEEN -5.0 AND 5.0)", None),
        (12, None, '(TRY_CAST("LM_AUPT" AS DOUBLE) >= TRY_CAST("LM_ACPT" AS DOUBLE))', None),
        (13, None, '("LM_ACPT" IS NULL AND "WM_ACPT" IS NULL)', '"LM_AC" IS NULL'),
        (14, "PAYER_TYPE", '("PAYER_TYPE" IS NULL)', "\"BT_CAT\" = 'PHAR'"),
    ]


def rule_counts_sql(rules, table: str, keys: Sequence[str] = ()) -> str:
    """(keys..., ordinal, column_name, passed_rows, scope_rows, status)."""
    parts = [counts_select(f"{o} AS ordinal, {lit(c) if c else 'CAST(NULL AS VARCHAR)'} AS column_name",
                           p, s, table, keys) for o, c, p, s in rules]
    key_cols = "".join(f"{q(k)}, " for k in keys)
    return (f"SELECT {key_cols}ordinal, column_name, passed_rows, scope_rows, "
            f"CASE WHEN scope_rows > 0 AND passed_rows = scope_rows THEN 'Success' ELSE 'Failure' END "
            f"AS status FROM ({' UNION ALL '.join(parts)})")


def violations_sql(rules, table: str, keep: Sequence[str]) -> str:
    """One row per row of `table` and rule it breaks: keep..., ordinal,
    column_name and the row's value in that column."""
    cols = ", ".join(q(k) for k in keep)
    parts = []
    for o, c, p, s in rules:
        scope = f"coalesce({s}, false) AND " if s else ""
        value = f"CAST({q(c)} AS VARCHAR)" if c else "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT {cols}, {o} AS ordinal, {lit(c) if c else 'CAST(NULL AS VARCHAR)'} AS column_name, "
                     f"{value} AS value FROM {table} WHERE {scope}NOT coalesce({p}, false)")
    return " UNION ALL ".join(parts)


def rule_changes_sql(current, proposed, table: str, keys: Sequence[str]) -> str:
    """Per rule: rows newly broken and mended, and groups of `keys` newly failed and passed."""
    def conditions(predicate, scope):
        scope = f"coalesce({scope}, false)" if scope else "true"
        return scope, f"({scope} AND NOT coalesce({predicate}, false))"

    parts = []
    for (o, _, *old), (_, _, *new) in zip(current, proposed):
        (old_scope, old_broken), (new_scope, new_broken) = conditions(*old), conditions(*new)
        parts.append(f"SELECT {o} AS ordinal, count(*) FILTER (WHERE {new_broken} AND NOT {old_broken}) AS broken, "
                     f"count(*) FILTER (WHERE {old_broken} AND NOT {new_broken}) AS mended, "
                     f"bool_or({old_scope}) AND NOT bool_or({old_broken}) AS passed, "
                     f"bool_or({new_scope}) AND NOT bool_or({new_broken}) AS passes "
                     f"FROM {table} GROUP BY {', '.join(q(k) for k in keys)}")
    return ("SELECT ordinal, sum(broken)::BIGINT, sum(mended)::BIGINT, count(*) FILTER (WHERE passed AND NOT passes), "
            f"count(*) FILTER (WHERE passes AND NOT passed) FROM ({' UNION ALL '.join(parts)}) GROUP BY ordinal")
