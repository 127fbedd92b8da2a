"""Rule suggestions from column profiles.

Profiles are computed with the distributed aggregates of
`tablecheck.operators.profile`; only their per-column summaries (a few
numbers and the frequent values, at most 1 / MIN_VALUE_SHARE per column)
reach the driver, where they are turned into candidate rules with the share
of rows that already satisfy them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number
from tablecheck.operators.profile import column_profile, value_counts

SUGGESTION_SCHEMA = ("dataset string, column_name string, kind string, args array<string>, "
                     "label string, support double")

# A rule is proposed when at least this share of rows already satisfies it.
MIN_SUPPORT = 0.95
# An allowed-values rule lists the values that each cover at least this share
# of the non-NULL rows; it is proposed when they reach MIN_SUPPORT together.
MIN_VALUE_SHARE = 0.005
# Range rules take bounds from these quantiles of the column's numbers.
RANGE_QUANTILES = (0.001, 0.999)


def suggest_rules(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Candidate rules (complete, contained_in, in_range, uppercase,
    trimmed) for `columns` of `df`, with their support."""
    spark = df.sparkSession
    profile = {r["column_name"]: r for r in column_profile(df, columns).collect()}
    if not profile:
        return spark.createDataFrame([], SUGGESTION_SCHEMA)
    counts = value_counts(df, columns)
    frequent: dict[str, list] = {c: [] for c in columns}
    share = F.create_map(*[F.lit(x) for c in columns for x in
                           (c, MIN_VALUE_SHARE * max(1, profile[c]["rows"] - profile[c]["nulls"]))])
    for r in counts.where(F.col("value").isNotNull() & (F.col("rows") >= share[F.col("column_name")])).collect():
        frequent[r["column_name"]].append((r["value"], r["rows"]))
    numeric = [c for c in columns if profile[c]["numeric"] >= MIN_SUPPORT * (profile[c]["rows"] - profile[c]["nulls"]) > 0]
    bounds = {}
    if numeric:
        pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), number(c).alias("x"))
                                              for c in numeric])).alias("p")).select("p.*")
        q = pairs.where(F.col("x").isNotNull()).groupBy("c").agg(
            F.percentile_approx("x", list(RANGE_QUANTILES), 10_000).alias("q"))
        bounds = {r["c"]: r["q"] for r in q.collect()}
    def within(c: str) -> Column:
        return number(c).between(*bounds[c]) if bounds.get(c) else F.lit(False)

    shape = df.agg(*[F.count_if(within(c)).alias(f"r_{i}") for i, c in enumerate(columns)],
                   *[F.count_if(F.col(c).isNull() | (F.col(c) == F.upper(F.col(c)))).alias(f"u_{i}")
                     for i, c in enumerate(columns)],
                   *[F.count_if(F.col(c).isNull() | (F.col(c) == F.trim(F.col(c)))).alias(f"t_{i}")
                     for i, c in enumerate(columns)]).first()

    rows = []
    for i, c in enumerate(columns):
        p = profile[c]
        total = p["rows"] or 0
        if total == 0:
            continue
        complete = 1 - p["nulls"] / total
        if complete >= MIN_SUPPORT:
            rows.append((dataset, c, "complete", [], f"{c} is present", complete))
        allowed = sorted(v for v, _ in frequent[c])
        if allowed:
            support = (p["nulls"] + sum(n for _, n in frequent[c])) / total
            if support >= MIN_SUPPORT:
                rows.append((dataset, c, "contained_in", allowed, f"{c} is one of {', '.join(allowed)}", support))
        if shape[f"r_{i}"] >= MIN_SUPPORT * total:
            lo, hi = bounds[c]
            rows.append((dataset, c, "in_range_double", [repr(float(lo)), repr(float(hi))],
                         f"{c} lies in {lo:g}..{hi:g}", shape[f"r_{i}"] / total))
        for kind, key, label in (("uppercase", "u", "is upper case"), ("trimmed", "t", "has no outer spaces")):
            support = shape[f"{key}_{i}"] / total
            if support >= MIN_SUPPORT:
                rows.append((dataset, c, kind, [], f"{c} {label}", support))
    return spark.createDataFrame(rows, SUGGESTION_SCHEMA)
