"""Comparing two tables.

Set comparisons tag each side's rows (0 for the first table, 1 for the
second), union them and group by the compared columns: a tuple whose
smallest and largest tag agree is found on one side only. That is one
shuffle for both directions, where two EXCEPTs would need two anti joins.
Grouping treats NULL as equal to NULL, and repeated rows collapse into one
group, which gives set semantics. Many columns are compared in the same
pass by unpivoting them to (column_name, value) where their key's rows meet.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number
from tablecheck.operators.report import status_of

SIDE = "__side"


def _tagged(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = [F.col(f"`{c}`") for c in columns]
    return a.select(*cols, F.lit(0).alias(SIDE)).unionByName(b.select(*cols, F.lit(1).alias(SIDE)))


def tuple_sides(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of `columns` with in_a and in_b flags."""
    return _tagged(a, b, columns).groupBy(*columns).agg(
        (F.min(SIDE) == 0).alias("in_a"), (F.max(SIDE) == 1).alias("in_b"))


def symmetric_difference(a: DataFrame, b: DataFrame, columns: Sequence[str],
                         names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Distinct tuples of `columns` found in exactly one input, with `side`
    naming that input."""
    sides = tuple_sides(a, b, columns)
    return sides.where(F.col("in_a") != F.col("in_b")).select(
        *columns, F.when(F.col("in_a"), names[0]).otherwise(names[1]).alias("side"))


def is_column_equal(a: DataFrame, b: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """One row: column_name, equal (the two tables hold the same set of
    (keys, column) tuples) and status."""
    diff = symmetric_difference(a, b, [*keys, column])
    verdict = diff.agg((F.count(F.lit(1)) == 0).alias("equal"))
    return verdict.select(F.lit(column).alias("column_name"), "equal", status_of(F.col("equal")).alias("status"))


# Rows of one key beyond which its cells are spread over the cluster.
HEAVY_KEY_ROWS = 100_000

# Rows that one task unpivots, about; each becomes a cell for every value column.
TASK_ROWS = 10_000


def compared_cells(a: DataFrame, b: DataFrame, keys: Sequence[str], values: Sequence[str],
                   read: Callable[[str], Column] = F.col, heavy_rows: int = HEAVY_KEY_ROWS) -> DataFrame:
    """Distinct (keys, column_name, value) of both tables with in_a and in_b,
    where a column's value is what `read` makes of it.

    Whole rows are sent to the task of their key and unpivoted there, so each
    crosses the network once, not once per value column. Keys with more than
    `heavy_rows` rows, counted first, would make one task too large; their rows
    are unpivoted before the shuffle, which spreads them by column and value.
    The number of tasks grows with the rows, so the memory of one does not."""
    rows = _tagged(a, b, [*keys, *values])
    cell = F.inline(F.array(*[F.struct(F.lit(v).alias("column_name"), read(v).alias("value"))
                              for v in values]))

    def cells(df: DataFrame) -> DataFrame:
        return df.select(*keys, SIDE, cell).groupBy(*keys, "column_name", "value").agg(
            (F.min(SIDE) == 0).alias("in_a"), (F.max(SIDE) == 1).alias("in_b"))

    # Counted by hash: should two keys share one, both are treated as the larger group is.
    hashed = F.xxhash64(*[F.col(f"`{k}`") for k in keys]).alias("__key")
    per_key = rows.select(hashed).groupBy("__key").agg(F.count(F.lit(1)).alias("__n"))
    heavy = per_key.where(F.col("__n") > heavy_rows).select("__key")
    total, n_heavy = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)), F.count_if(F.col("__n") > heavy_rows)).first()
    tasks = max(a.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
    if not n_heavy:
        return cells(rows.repartition(tasks, *keys))
    keyed = rows.select("*", hashed)
    return cells(keyed.join(heavy, "__key", "left_anti").repartition(tasks, *keys)).unionByName(
        cells(keyed.join(heavy, "__key", "left_semi")))


def column_set_differences(a: DataFrame, b: DataFrame, keys: Sequence[str],
                           values: Sequence[str], **kw) -> DataFrame:
    """Per value column c: tuples of (keys, c) only in a and only in b.

    All columns are compared in one pass (see `compared_cells`). Returns
    column_name, only_a, only_b, equal, status, with a row for every value
    column."""
    per = compared_cells(a, b, keys, values, **kw).groupBy("column_name").agg(
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("only_a"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias("only_b"))
    names = F.explode(F.array(*[F.lit(v) for v in values])).alias("column_name")
    every = a.sparkSession.range(1).select(names)
    out = every.join(per, "column_name", "left")
    only_a = F.coalesce(F.col("only_a"), F.lit(0)).cast("bigint")
    only_b = F.coalesce(F.col("only_b"), F.lit(0)).cast("bigint")
    equal = (only_a == 0) & (only_b == 0)
    return out.select("column_name", only_a.alias("only_a"), only_b.alias("only_b"),
                      equal.alias("equal"), status_of(equal).alias("status"))


def key_presence(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Three rows: side 'both', 'extract_only', 'published_only' with the
    number of distinct keys of each kind."""
    sides = tuple_sides(a, b, keys)
    counts = sides.agg(
        F.count_if(F.col("in_a") & F.col("in_b")).alias("both"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("extract_only"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias("published_only"))
    return counts.unpivot([], ["both", "extract_only", "published_only"], "side", "keys") \
        .select("side", F.col("keys").cast("bigint").alias("keys"))


def cell_differences(a: DataFrame, b: DataFrame, keys: Sequence[str], values: Sequence[str], **kw) -> DataFrame:
    """For keys present in both tables and each value column, the sets of
    distinct numbers (NULL for text without one) over the key's rows in a
    and in b, where they differ: keys, column_name, a_values, b_values
    (ascending, NULL first).

    The distinct numbers of both sides come from `compared_cells`; only they
    are collected per key and column."""
    wrapped = F.struct(F.col("value").alias("v"))
    read = lambda v: number(v) + F.lit(0.0)  # -0 and 0 are one number
    per = compared_cells(a, b, keys, values, read, **kw).groupBy(*keys, "column_name").agg(
        F.collect_list(F.when(F.col("in_a"), wrapped)).alias("av"),
        F.collect_list(F.when(F.col("in_b"), wrapped)).alias("bv"),
        F.bool_or(F.col("in_a") != F.col("in_b")).alias("differs"))
    diff = per.where(F.col("differs") & (F.size("av") > 0) & (F.size("bv") > 0))
    return diff.select(*keys, "column_name", F.sort_array("av")["v"].alias("a_values"),
                       F.sort_array("bv")["v"].alias("b_values"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on two or more rows: rows, distinct full rows and conflict."""
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per = full.groupBy(*keys).agg(F.sum("__n").cast("bigint").alias("rows"),
                                  F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return per.where(F.col("rows") >= 2).withColumn("conflict", F.col("distinct_rows") > 1)


TWO_64 = 2 ** 64
TWO_63 = 2 ** 63


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row that tells NULL apart from any value and keeps
    column positions, so (NULL, 'a') and ('a', NULL) differ."""
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns])
    values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in columns]
    return F.xxhash64(nulls, *values)


def fingerprint(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows and an order-independent 64-bit fingerprint.

    The fingerprint is the sum of row hashes modulo 2^64: a commutative
    combination, so row order and partitioning never change it, and equal
    multisets of rows always agree. The sum is taken as a 38-digit decimal,
    which cannot overflow, and folded to a signed 64-bit value at the end."""
    h = row_hash(df.columns).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("__s"))
    folded = F.pmod(F.coalesce(F.col("__s"), F.lit(0).cast("decimal(38,0)")),
                    F.lit(str(TWO_64)).cast("decimal(38,0)"))
    signed = F.when(folded >= F.lit(str(TWO_63)).cast("decimal(38,0)"),
                    folded - F.lit(str(TWO_64)).cast("decimal(38,0)")).otherwise(folded)
    return agg.select(F.lit(name).alias("table_name"), "rows", signed.cast("bigint").alias("fingerprint"))
