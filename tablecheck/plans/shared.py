"""Rule sets over the shared order tables.

`order_key_integrity` checks the keys that link these tables,
`customer_publish_check` asks whether the customer table is fit to
publish; `lineitem_rule_counts` checks the order lines, the largest table,
and doubles as a load test of the one-pass rule engine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablecheck.operators import rules as R
from tablecheck.operators.integrity import reference, unique_key
from tablecheck.operators.verify import verify
from tablecheck.plans import sqltext as S
from tablecheck.plans.tables import load

RESULT = ["ordinal", "column_name", "label", "passed_rows", "scope_rows", "metric", "status"]
# Market segments of the customer table.
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]


def customer_rules() -> list[R.Rule]:
    return R.numbered([
        R.is_contained_in("c_mktsegment", SEGMENTS, label="c_mktsegment is a known segment"),
        R.is_complete("c_name", label="c_name is present"),
        R.is_uppercase("c_name", label="c_name is upper case"),
        R.is_trimmed("c_name", label="c_name has no outer spaces"),
        R.in_range("c_nationkey", 0, 24, label="c_nationkey lies in 0..24"),
        R.is_non_negative("c_acctbal", label="c_acctbal is not negative"),
        R.is_positive("c_acctbal", label="c_acctbal is positive for building customers")
        .where("c_mktsegment = 'BUILDING'"),
    ], check="CUSTOMER")


def customer_publish_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify(load(spark, data_dir, "customer"), customer_rules()).select(*RESULT)


def lineitem_rules() -> list[R.Rule]:
    return R.numbered([
        R.is_complete("l_orderkey", label="l_orderkey is present"),
        R.is_complete("l_partkey", label="l_partkey is present"),
        R.is_complete("l_suppkey", label="l_suppkey is present"),
        R.in_range("l_linenumber", 1, 7, label="l_linenumber lies in 1..7"),
        R.in_range("l_quantity", 1, 50, label="l_quantity lies in 1..50"),
        R.is_positive("l_extendedprice", label="l_extendedprice is positive"),
        R.in_range_double("l_discount", 0.0, 0.1, label="l_discount lies in 0..0.1"),
        R.in_range_double("l_tax", 0.0, 0.08, label="l_tax lies in 0..0.08"),
        R.is_contained_in("l_returnflag", ["A", "N", "R"], label="l_returnflag is A, N or R"),
        R.is_contained_in("l_linestatus", ["F", "O"], label="l_linestatus is F or O"),
        R.is_complete("l_shipdate", label="l_shipdate is present"),
        R.satisfies("l_extendedprice * (1 - l_discount) * (1 + l_tax) >= 0", label="charge is not negative"),
        R.equals_value("l_discount", 0, label="l_discount equals 0")
        .where("l_returnflag = 'A' AND l_quantity > 49"),
    ], check="LINEITEM")


def lineitem_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify(load(spark, data_dir, "lineitem"), lineitem_rules()).select(*RESULT)


def _rows(checks, table):
    parts = [S.counts_select(f"{o} AS ordinal, {S.lit(n) if n else 'CAST(NULL AS VARCHAR)'} AS column_name, "
                             f"{S.lit(label)} AS label",
                             p, s, table) for o, n, label, p, s in checks]
    return (f"SELECT ordinal, column_name, label, passed_rows, scope_rows, "
            f"CASE WHEN scope_rows = 0 THEN NULL ELSE passed_rows::DOUBLE / scope_rows END AS metric, "
            f"CASE WHEN scope_rows > 0 AND passed_rows = scope_rows THEN 'Success' ELSE 'Failure' END "
            f"AS status FROM ({' UNION ALL '.join(parts)})")


CUSTOMER_CHECK_SQL = _rows([
    (0, "c_mktsegment", "c_mktsegment is a known segment",
     "c_mktsegment IS NULL OR c_mktsegment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY')", None),
    (1, "c_name", "c_name is present", "c_name IS NOT NULL", None),
    (2, "c_name", "c_name is upper case", "c_name IS NULL OR c_name = upper(c_name)", None),
    (3, "c_name", "c_name has no outer spaces", "c_name IS NULL OR c_name = trim(c_name, ' ')", None),
    (4, "c_nationkey", "c_nationkey lies in 0..24", "CAST(c_nationkey AS DOUBLE) BETWEEN 0 AND 24", None),
    (5, "c_acctbal", "c_acctbal is not negative", "COALESCE(c_acctbal, 0) >= 0", None),
    (6, "c_acctbal", "c_acctbal is positive for building customers", "c_acctbal IS NULL OR c_acctbal > 0",
     "c_mktsegment = 'BUILDING'"),
], "customer")

LINEITEM_CHECK_SQL = _rows([
    (0, "l_orderkey", "l_orderkey is present", "l_orderkey IS NOT NULL", None),
    (1, "l_partkey", "l_partkey is present", "l_partkey IS NOT NULL", None),
    (2, "l_suppkey", "l_suppkey is present", "l_suppkey IS NOT NULL", None),
    (3, "l_linenumber", "l_linenumber lies in 1..7", "l_linenumber BETWEEN 1 AND 7", None),
    (4, "l_quantity", "l_quantity lies in 1..50", "l_quantity BETWEEN 1 AND 50", None),
    (5, "l_extendedprice", "l_extendedprice is positive", "l_extendedprice IS NULL OR l_extendedprice > 0", None),
    (6, "l_discount", "l_discount lies in 0..0.1", "l_discount BETWEEN 0.0 AND 0.1", None),
    (7, "l_tax", "l_tax lies in 0..0.08", "l_tax BETWEEN 0.0 AND 0.08", None),
    (8, "l_returnflag", "l_returnflag is A, N or R", "l_returnflag IS NULL OR l_returnflag IN ('A', 'N', 'R')", None),
    (9, "l_linestatus", "l_linestatus is F or O", "l_linestatus IS NULL OR l_linestatus IN ('F', 'O')", None),
    (10, "l_shipdate", "l_shipdate is present", "l_shipdate IS NOT NULL", None),
    (11, None, "charge is not negative", "l_extendedprice * (1 - l_discount) * (1 + l_tax) >= 0", None),
    (12, "l_discount", "l_discount equals 0", "l_discount = 0", "l_returnflag = 'A' AND l_quantity > 49"),
], "lineitem")

# Keys of the order tables, and the columns that refer to them.
UNIQUE_KEYS = [("customer", ["c_custkey"]), ("supplier", ["s_suppkey"]), ("part", ["p_partkey"]),
               ("orders", ["o_orderkey"]), ("lineitem", ["l_orderkey", "l_linenumber"])]
REFERENCES = [("orders", "o_custkey", "customer", "c_custkey"), ("lineitem", "l_orderkey", "orders", "o_orderkey"),
              ("lineitem", "l_partkey", "part", "p_partkey"), ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
              ("customer", "c_nationkey", "nation", "n_nationkey"), ("supplier", "s_nationkey", "nation", "n_nationkey"),
              ("nation", "n_regionkey", "region", "r_regionkey")]


def order_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys and references without a target in the order tables, one row per check."""
    keys = [unique_key(load(spark, data_dir, t), t, columns) for t, columns in UNIQUE_KEYS]
    links = [reference(load(spark, data_dir, t), t, c, load(spark, data_dir, to), key) for t, c, to, key in REFERENCES]
    return reduce(DataFrame.unionByName, keys + links)


def _key_check_sql(table: str, columns: list[str], kind: str, broken: str) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in columns)
    return (f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS column_name, '{kind}' AS kind, count(*) AS rows, "
            f"count(*) FILTER (WHERE {missing}) AS null_rows, "
            f"count(*) FILTER (WHERE NOT ({missing}) AND {broken}) AS broken_rows FROM ")


ORDER_KEYS_SQL = (
    "SELECT *, CASE WHEN broken_rows = 0 THEN 'Success' ELSE 'Failure' END AS status FROM ("
    + " UNION ALL ".join(
        [_key_check_sql(t, c, "unique", "n > 1")
         + f"(SELECT *, count(*) OVER (PARTITION BY {', '.join(c)}) AS n FROM {t})" for t, c in UNIQUE_KEYS]
        + [_key_check_sql(t, [c], "reference", f"NOT EXISTS (SELECT 1 FROM {to} WHERE {key} = {c})") + t
           for t, c, to, key in REFERENCES]) + ")")
