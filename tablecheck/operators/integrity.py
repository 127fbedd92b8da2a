"""Key checks across tables: keys that repeat and references that lead nowhere.

Rows are counted per key value before anything is compared, so a value that a
large share of the rows hold is one row in the join that follows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.report import status_of


def _checked(counts: DataFrame, columns: Sequence[str], broken: Column, table_name: str, kind: str) -> DataFrame:
    missing = reduce(or_, [F.col(c).isNull() for c in columns])
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    found = counts.agg(total(F.col("__rows")).alias("rows"), total(F.when(missing, F.col("__rows"))).alias("null_rows"),
                       total(F.when(~missing & broken, F.col("__rows"))).alias("broken_rows"))
    return found.select(F.lit(table_name).alias("table_name"), F.lit(",".join(columns)).alias("column_name"),
                        F.lit(kind).alias("kind"), "*", status_of(F.col("broken_rows") == 0).alias("status"))


def unique_key(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row: how many rows of `df` share their key with another row.

    Rows with a NULL in the key are counted apart and never broken."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
    return _checked(counts, columns, F.col("__rows") > 1, table_name, "unique")


def reference(df: DataFrame, table_name: str, column: str, referenced: DataFrame, key: str) -> DataFrame:
    """One row: how many rows of `df` hold a value that is no `key` of `referenced`.

    NULLs are counted apart and never broken."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    keys = referenced.select(F.col(key).alias("__key")).where("__key IS NOT NULL").distinct()
    met = counts.join(keys, F.col(column) == F.col("__key"), "left")
    return _checked(met, [column], F.col("__key").isNull(), table_name, "reference")
