"""Which columns determine which others, found level by level."""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.compare import row_hash


# Rows that one task counts, about; each becomes a cell for every candidate.
TASK_ROWS = 5_000

Candidate = tuple[tuple[str, ...], str]


def _errors(hashed: DataFrame, candidates: Sequence[Candidate], within: Sequence[str] = ()) -> dict[Candidate, float]:
    """For each candidate the share of rows to remove so that it holds among the rows that agree in `within`."""
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("candidate"), F.xxhash64(F.lit(0), *left).alias("left"), F.col(right).alias("right"))
                               for i, (left, right) in enumerate(candidates)]))
    counts = hashed.select(*within, cells).groupBy(*within, "candidate", "left", "right").agg(F.count(F.lit(1)).alias("n"))
    kept = (counts.groupBy(*within, "candidate", "left").agg(F.sum("n").alias("rows"), F.max("n").alias("kept"))
            .groupBy("candidate").agg(F.sum("rows").alias("rows"), F.sum("kept").alias("kept")))
    return {candidates[r["candidate"]]: (r["rows"] - r["kept"]) / r["rows"] for r in kept.collect()}


def _home(df: DataFrame, keys: Sequence[str]) -> tuple[int, str | None]:
    """The number of rows, and the key whose most frequent value has the fewest; None if these are too many for a task."""
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("key"), row_hash([k]).alias("value")) for i, k in enumerate(keys)]))
    counts = df.select(values).groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("key").agg(F.max("n").alias("largest"), F.sum("n").alias("rows")).orderBy("largest", "key").first()
    if largest is None:
        return 0, None
    return largest["rows"], keys[largest["key"]] if largest["largest"] <= TASK_ROWS else None


def dependency_errors(df: DataFrame, candidates: Sequence[Candidate], max_error: float, rows: int,
                      home: str | None) -> dict[Candidate, float]:
    """For each (determinants, column) the least share of rows to remove so that the one determines the other.

    Candidates above `max_error` may be left out. Values are compared as hashes. Rows are dealt
    into parts by `home`, a key column, or else by all columns, and each part counts all
    candidates by itself. That gives the error where `home` is a determinant, since no group
    of equal determinants is torn apart. For the others it gives the least that the error can
    be; only where that is within `max_error` are they counted over all parts."""
    used = sorted({c for left, right in candidates for c in (*left, right)} | ({home} if home else set()))
    hashed = df.select(*[row_hash([c]).alias(c) for c in used])
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    part = F.pmod(F.xxhash64(*([home] if home else used)), F.lit(tasks)).cast("int").alias("__part")
    found = _errors(hashed.select("*", part).repartitionById(tasks, F.col("__part")), candidates, ["__part"])
    found = {pair: error for pair, error in found.items() if error <= max_error}
    torn = [pair for pair in found if home not in pair[0]]
    return found | (_errors(hashed, torn) if torn else {})


def dependencies(df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_error: float) -> DataFrame:
    """The smallest sets of `keys` that determine each of `columns` up to `max_error`: determinants, column_name, error.

    A larger set never determines less. So the search starts from all keys and goes on
    only to sets whose every extension by one key still determines the column."""
    found: dict[Candidate, float] = {}
    rows, home = _home(df, keys)
    level = [(tuple(k for k in keys if k != c), c) for c in columns] if rows else []
    while level:
        good = {pair: error for pair, error in dependency_errors(df, level, max_error, rows, home).items() if error <= max_error}
        found |= good
        level = [(left, c) for c in columns for size in {len(x) - 1 for x, right in good if right == c} if size >= 0
                 for left in combinations([k for k in keys if k != c], size)
                 if all((tuple(k for k in keys if k in left or k == more), c) in good for more in keys if more != c and more not in left)]
    smallest = [(list(left), c, error) for (left, c), error in found.items()
                if not any((tuple(k for k in left if k != less), c) in found for less in left)]
    return df.sparkSession.createDataFrame(smallest, "determinants array<string>, column_name string, error double")
