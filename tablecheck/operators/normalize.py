"""Column normalisation before tables are compared or published.

All functions keep every row and return lazy projections, so they compose
with `DataFrame.transform` and collapse into the scan's projection.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.numbers import numeric_sql


def apply_to_columns(df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Replace each listed column by ``fn(column)``; other columns and the
    column order stay."""
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in columns})


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove leading and trailing U+0020 spaces from the listed columns."""
    return apply_to_columns(df, columns, F.trim)


def round_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns as numbers rounded to whole units (doubles);
    values without a number become NULL. Other columns keep their place."""
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = set(columns)
    return df.selectExpr(*[f"round({numeric_sql(c, types.get(c))}, 0) + 0.0D AS {_q(c)}"
                           if c in chosen else _q(c) for c in df.columns])


def trim_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns without outer U+0020 spaces; others unchanged."""
    chosen = set(columns)
    return df.selectExpr(*[f"trim({_q(c)}) AS {_q(c)}" if c in chosen else _q(c) for c in df.columns])


def select_normalized(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Key columns with outer spaces trimmed, then the value columns as
    they are. Nothing is grouped or rounded."""
    return df.selectExpr(*[f"trim({_q(k)}) AS {_q(k)}" for k in keys], *[_q(v) for v in values])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
