"""What a changed rule set would alter on rows that have already been validated.

Both rule sets run side by side in one scan: counts per delivery first, which each task
adds up before the only shuffle of any size, then one row per rule. Rules that compile
to the same conditions in both sets change nothing and cost nothing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.rules import Rule
from tablecheck.operators.verify import Compiled, outcomes, prepare

CHANGES = ["newly_broken_rows", "mended_rows", "newly_failed", "newly_passed"]


def _conditions(rule: Compiled | None) -> tuple[str | Column, str | Column]:
    """(in scope, broken): a rule that a set lacks holds for every row, one that cannot run has no rows in scope."""
    if rule is None:
        return "true", "false"
    return ("false", "false") if rule.error else outcomes(rule)


def rule_changes(df: DataFrame, current: Sequence[Rule], proposed: Sequence[Rule], *, deliveries: Sequence[str],
                 registry: DataFrame | None = None, registry_column: str = "DISTIBUTOR_ID") -> DataFrame:
    """One row per ordinal of either rule set: ordinal, newly_broken_rows, mended_rows, newly_failed, newly_passed.

    The first two count rows that break the rule in the proposed set only, or in the current
    one only. The others count deliveries, the groups of `deliveries`, whose status for the
    rule would turn from Success to Failure, or back. Exchanging the sets exchanges the
    columns of each pair. Neither rule set is altered.
    """
    data, compiled = prepare(df, [*current, *proposed], registry, registry_column)
    before, after = ({c.rule.ordinal: c for c in part} for part in (compiled[:len(current)], compiled[len(current):]))
    ordinals = sorted(before.keys() | after.keys())
    schema = f"ordinal int, {', '.join(f'{c} bigint' for c in CHANGES)}"
    per_delivery, totals, rows = [], [], []
    for o in ordinals:
        old, new = _conditions(before.get(o)), _conditions(after.get(o))
        if all(isinstance(c, str) for c in (*old, *new)) and old == new:
            rows.append(f"named_struct('ordinal', {o}, {', '.join(f'{c!r}, 0L' for c in CHANGES)})")
            continue
        (old_scope, old_broken), (new_scope, new_broken) = (
            [F.expr(c) if isinstance(c, str) else c for c in pair] for pair in (old, new))
        per_delivery += [F.count_if(new_broken & ~old_broken).alias(f"broken{o}"),
                         F.count_if(old_broken & ~new_broken).alias(f"mended{o}"),
                         (F.bool_or(old_scope) & ~F.bool_or(old_broken)).alias(f"passed{o}"),
                         (F.bool_or(new_scope) & ~F.bool_or(new_broken)).alias(f"passes{o}")]
        sums = [f"coalesce(sum(broken{o}), 0L)", f"coalesce(sum(mended{o}), 0L)",
                f"count_if(passed{o} AND NOT passes{o})", f"count_if(passes{o} AND NOT passed{o})"]
        totals += [F.expr(s).alias(f"{c}{o}") for c, s in zip(CHANGES, sums)]
        rows.append(f"named_struct('ordinal', {o}, {', '.join(f'{c!r}, {c}{o}' for c in CHANGES)})")
    if not totals:
        return df.sparkSession.createDataFrame([(o, 0, 0, 0, 0) for o in ordinals], schema)
    return data.groupBy(*deliveries).agg(*per_delivery).agg(*totals).selectExpr(f"inline(array({', '.join(rows)}))")
