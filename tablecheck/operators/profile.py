"""Profiles of text columns: missing values, distinct values, lengths,
numeric content, frequent values and heavy hitters.

Columns are unpivoted to (column_name, value) pairs and counted per pair
first; Spark pre-aggregates those counts in every task, so the following
per-column aggregates read one row per distinct value, never the raw rows,
and a column dominated by one value costs no more than any other.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every distinct value, NULL included."""
    pairs = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, empties, distinct non-NULL values, min and
    max length in code points, values holding a number, least and greatest
    number."""
    counts = value_counts(df, columns).withColumn("num", number("value"))
    present = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(~present, F.col("rows")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("rows")).otherwise(0)).cast("bigint").alias("empties"),
        F.count_if(present).cast("bigint").alias("distinct_values"),
        F.min(F.char_length("value")).cast("int").alias("min_length"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
        F.sum(F.when(F.col("num").isNotNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("numeric"),
        F.min("num").alias("min_number"), F.max("num").alias("max_number"))


def top_values(counts: DataFrame, k: int, *, nulls_last: bool = True) -> DataFrame:
    """The `k` most frequent values of one column's counts (value, rows),
    ranked by rows descending then value ascending; NULL sorts last.

    Spark takes the top rows of every partition and merges them, so no task
    sees more than k rows per partition."""
    value_order = F.col("value").asc_nulls_last() if nulls_last else F.col("value").asc_nulls_first()
    return counts.orderBy(F.col("rows").desc(), value_order).limit(k)


def ranked(top: DataFrame, *, nulls_last: bool = True) -> DataFrame:
    """Add rank 1..k to an already limited top list (a handful of rows)."""
    from pyspark.sql import Window
    value_order = F.col("value").asc_nulls_last() if nulls_last else F.col("value").asc_nulls_first()
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), value_order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def parse_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for non-NULL values that hold no number."""
    counts = value_counts(df, columns)
    return counts.where(F.col("value").isNotNull() & number("value").isNull())


def completeness_by(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: rows, non_null and completeness."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                              *[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
    long = agg.unpivot([*by, "rows"], list(columns), "column_name", "non_null")
    return long.select(*by, "column_name", "rows", "non_null",
                       (F.col("non_null") / F.col("rows")).cast("double").alias("completeness"))
