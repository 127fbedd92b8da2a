"""Finding where two tables differ by comparing digests of key ranges, from wide to narrow.

The ranges form a tree: the first level column divides the keys into wide ranges, each
further one divides those. A range's digest is the number of its rows and the sum of
their hashes, so it can be built in any order, and a parent's digest is the sum of its
children's. Only the ranges below a differing one are looked at, and only rows of the
narrowest differing ranges are moved.
"""

from __future__ import annotations

import functools
import operator
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.compare import row_hash, symmetric_difference
from tablecheck.session import stored

_SUMS = ["n", "h", "g"]


def same(left: Sequence[str], right: Sequence[str]) -> Column:
    """Whether two lists of columns hold equal values, NULL equal to NULL."""
    return functools.reduce(operator.and_, [F.col(f"`{a}`").eqNullSafe(F.col(f"`{b}`")) for a, b in zip(left, right)])


def range_digests(df: DataFrame, levels: Sequence[str], columns: Sequence[str], sign: int = 1) -> DataFrame:
    """Rows and hash sums of the narrowest ranges of `df`, negative with a `sign` of -1.

    Two independent hashes of a row make equal sums of different rows unlikely."""
    first = row_hash(columns)
    second = F.xxhash64(F.lit(1), first, *[F.col(f"`{c}`") for c in columns])
    rows = df.select(*levels, F.lit(sign).cast("decimal(38,0)").alias("n"),
                     *[(h.cast("decimal(20,0)") * sign).cast("decimal(38,0)").alias(name) for h, name in ((first, "h"), (second, "g"))])
    return rows.groupBy(*levels).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _SUMS])


def differing_ranges(a: DataFrame, b: DataFrame, levels: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The narrowest ranges (values of `levels`) in which the rows of the two tables differ."""
    digests = stored(range_digests(a, levels, columns).unionByName(range_digests(b, levels, columns, -1)), "range-digests")
    suspects = None
    for depth in range(1, len(levels) + 1):
        known = levels[:depth]
        below = digests
        if suspects is not None:  # only what lies below differing ranges
            parents = suspects.select(*[F.col(f"`{c}`").alias(f"__{c}") for c in levels[:depth - 1]])
            below = digests.join(parents, same(levels[:depth - 1], parents.columns), "left_semi")
        sums = below.groupBy(*known).agg(*[F.sum(c).alias(c) for c in _SUMS])
        suspects = sums.where(" OR ".join(f"{c} != 0" for c in _SUMS)).select(*known)
    return suspects


def rows_in(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of `df` in the given ranges; the ranges go to the rows where they are few."""
    names = ranges.columns
    other = ranges.select(*[F.col(f"`{c}`").alias(f"__{c}") for c in names])
    return df.join(other, same(names, other.columns), "left_semi")


def tree_difference(a: DataFrame, b: DataFrame, columns: Sequence[str], levels: dict[str, Column],
                    names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """`symmetric_difference` of two tables that are mostly equal, moving only rows of differing ranges.

    `levels` gives the ranges, from wide to narrow, as expressions over `columns`."""
    a, b = (df.select(*columns).withColumns(levels) for df in (a, b))
    ranges = stored(differing_ranges(a, b, list(levels), columns), "differing-ranges")
    return symmetric_difference(rows_in(a, ranges), rows_in(b, ranges), columns, names)


def keyed_changes(copy: DataFrame, source: DataFrame, keys: Sequence[str], value: str, levels: dict[str, Column]) -> DataFrame:
    """What turns `copy` into `source`, both unique on `keys`: keys, `action` (insert, delete, update) and `value`,
    the source's, NULL for a delete. Only rows of differing ranges of keys are moved."""
    columns = [*keys, value]
    copy, source = (df.select(*columns).withColumns(levels) for df in (copy, source))
    ranges = stored(differing_ranges(copy, source, list(levels), columns), "differing-ranges")
    held = F.struct(F.col(value).alias("value"))
    sides = (rows_in(copy, ranges).select(*keys, held.alias("old"), F.lit(None).cast(f"struct<value:{dict(copy.dtypes)[value]}>").alias("new"))
             .unionByName(rows_in(source, ranges).select(*keys, held.alias("new")), allowMissingColumns=True))
    both = sides.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, action.alias("action"), F.col("new.value").alias(value))


def apply_changes(copy: DataFrame, changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """`copy` with the changes that `keyed_changes` found."""
    changed = changes.select(*[F.col(f"`{k}`").alias(f"__{k}") for k in keys])
    kept = copy.select(*keys, value).join(changed, same(keys, changed.columns), "left_anti")
    return kept.unionByName(changes.where("action != 'delete'").select(*keys, value))


def sync(copy: DataFrame, source: DataFrame, keys: Sequence[str], value: str, levels: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Bring `copy` up to date with `source`; returns the changes and the new copy, each stored.

    The new copy's digests are compared with the source's before it is handed out."""
    changes = stored(keyed_changes(copy, source, keys, value, levels), "changes")
    updated = stored(apply_changes(copy, changes, keys, value), "synced-copy")
    left = differing_ranges(updated.withColumns(levels), source.select(*keys, value).withColumns(levels), list(levels), [*keys, value])
    if not left.isEmpty():
        raise RuntimeError("the tables changed during the sync; run it again")
    return changes, updated
