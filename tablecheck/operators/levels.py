"""Rule counts at several levels of detail, and where in them a rule fails."""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subsets(names: Sequence[str]) -> list[tuple[str, ...]]:
    """All sets of one or more names, small ones first, in the given order."""
    return [s for n in range(1, len(names) + 1) for s in combinations(names, n)]


def count_levels(counts: DataFrame, levels: dict[str, Sequence[str]]) -> DataFrame:
    """Add up rule counts (ordinal, attributes, passed_rows, scope_rows) to each of `levels`, named sets of attributes.

    Returns level, the attributes (NULL where a level doesn't use them), ordinal and the
    counts. The rows behind the counts are not read again, and every level adds up to the others."""
    attributes = [c for c in counts.columns if c not in ("ordinal", "passed_rows", "scope_rows")]
    sets = [["ordinal", *used] for used in levels.values()]
    used = F.grouping_id("ordinal", *attributes)
    name = F
    for level, own in levels.items():
        absent = sum(1 << i for i, a in enumerate(reversed(attributes)) if a not in own)
        name = name.when(used == absent, F.lit(level))
    return (counts.groupingSets(sets, "ordinal", *attributes)
            .agg(name.alias("level"), F.sum("passed_rows").alias("passed_rows"), F.sum("scope_rows").alias("scope_rows"))
            .select("level", *attributes, "ordinal", "passed_rows", "scope_rows"))


def failure_hotspots(counts: DataFrame, attributes: Sequence[str], min_share: float = 0.01, times: int = 2) -> DataFrame:
    """The smallest combinations of attribute values where a rule fails far more often than elsewhere.

    `counts` has ordinal, the attributes, passed_rows and scope_rows. A combination is hot if
    it holds `min_share` of the rule's failed rows and fails at least `times` as often as the
    rest, of which there must be some. Of hot combinations only those are returned of which
    no part is hot: ordinal, `attributes` (their names), the values (NULL where not fixed),
    failed_rows and scope_rows.

    The counts are added up once for all combinations; at most 1 / `min_share` values of each
    set of attributes can be hot, so all that follows is small."""
    def fixed(row: str, used: Sequence[str]) -> list[Column]:
        return [F.when(F.lit(a in used), F.col(f"{row}{a}")).alias(a) for a in attributes]

    lattice = F.inline(F.array(*[F.struct(F.lit(",".join(s)).alias("attributes"), *fixed("", s)) for s in subsets(attributes)]))
    failed = (F.sum("scope_rows") - F.sum("passed_rows")).alias("failed_rows")
    per = (counts.where("scope_rows > 0").select("ordinal", "passed_rows", "scope_rows", lattice)
           .groupBy("ordinal", "attributes", *attributes).agg(failed, F.sum("scope_rows").alias("scope_rows")))
    totals = counts.groupBy("ordinal").agg(failed.alias("all_failed"), F.sum("scope_rows").alias("all_scope"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")  # products of counts
    elsewhere = wide("all_scope") - wide("scope_rows")
    hot = per.join(totals, "ordinal").where(
        (F.col("failed_rows") > 0) & (F.col("failed_rows") >= F.col("all_failed") * F.lit(min_share)) & (elsewhere > 0)
        & (wide("failed_rows") * elsewhere >= (wide("all_failed") - wide("failed_rows")) * wide("scope_rows") * times))
    hot = hot.select("ordinal", "attributes", *attributes, "failed_rows", "scope_rows")
    parts = [F.when(F.col("attributes") == ",".join(s), F.array(*[
        F.struct(F.lit(",".join(p)).alias("part"), F.struct(*fixed("", p)).alias("part_values")) for p in subsets(s)[:-1]]))
        for s in subsets(attributes) if len(s) > 1]
    key = F.struct("attributes", *attributes).alias("key")
    larger = hot.select("ordinal", key, F.inline(F.coalesce(*parts)))
    smaller = hot.select(F.col("ordinal").alias("o"), F.col("attributes").alias("a"), F.struct(*attributes).alias("v"))
    covered = larger.join(smaller, (F.col("ordinal") == F.col("o")) & (F.col("part") == F.col("a"))
                          & F.col("part_values").eqNullSafe(F.col("v"))).select(F.col("ordinal").alias("o"), F.col("key").alias("k"))
    return hot.join(covered, (F.col("ordinal") == F.col("o")) & F.struct("attributes", *attributes).eqNullSafe(F.col("k")), "left_anti")
