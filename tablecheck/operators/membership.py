"""Joins against reference tables, sized before they are planned.

A feed row often needs one fact from a dimension table (is its id
registered, when was it retired). The dimension is broadcast only after its
distinct key count has been measured and found under a limit; above it the
join is a shuffle join whose keys are salted, so a single id holding a large
share of the feed is spread over many tasks instead of one.

The salt is a hash of columns of the row, not a random number, so a
recomputed partition after an executor loss sends every row to the same
task as before. Callers that use few columns name them, so that the others
are not read for the salt's sake.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of keys, and of bytes of their rows as text, that are
# broadcast to every executor.
BROADCAST_KEY_LIMIT = 2_000_000
BROADCAST_BYTES = 128 << 20
# Number of tasks a hot key is spread over in the salted shuffle join.
SALT_BUCKETS = 32


def _salt(df: DataFrame, buckets: int, columns: Sequence[str] | None = None) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns or df.columns]), F.lit(buckets))


def fits_broadcast(ref: DataFrame, key_limit: int = BROADCAST_KEY_LIMIT, byte_limit: int = BROADCAST_BYTES) -> bool:
    """Whether `ref` has at most `key_limit` rows and `byte_limit` bytes (one small job)."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in ref.columns])))
    rows, held = ref.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= key_limit and (held or 0) <= byte_limit


def lookup_join(df: DataFrame, df_key: str, ref: DataFrame, ref_key: str,
                *, broadcast_limit: int = BROADCAST_KEY_LIMIT,
                salt_buckets: int = SALT_BUCKETS, salt_columns: Sequence[str] | None = None,
                how: str = "left", measure: bool = True) -> DataFrame:
    """Join `ref` (unique on `ref_key`) onto `df` by ``df[df_key] == ref[ref_key]``.

    `ref`'s columns other than its key are appended; `how` is "left" or
    "inner". Keys compare exactly; NULL keys never match.

    With `measure`, `ref`'s keys and bytes are counted first (one cheap job over
    a dimension table), which decides between a broadcast and a salted shuffle
    join. The salt depends on `salt_columns` (all columns by default). Without it, as for a `ref` that is itself an aggregate of `df`,
    the join is left to adaptive execution, which broadcasts the side whose
    shuffle output turns out small and splits skewed partitions.
    """
    ref = ref.where(F.col(ref_key).isNotNull())
    payload = [c for c in ref.columns if c != ref_key]
    right = ref.withColumnRenamed(ref_key, "__ref_key")
    if not measure:
        joined = df.join(right, F.col(f"`{df_key}`") == F.col("__ref_key"), how)
        return joined.drop("__ref_key")
    if fits_broadcast(right, broadcast_limit):
        joined = df.join(F.broadcast(right), F.col(f"`{df_key}`") == F.col("__ref_key"), how)
        return joined.drop("__ref_key")
    salted = df.withColumn("__salt", _salt(df, salt_buckets, salt_columns))
    right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (F.col(f"`{df_key}`") == F.col("__ref_key")) & (salted["__salt"] == right["__salt"])
    joined = salted.join(right, cond, how)
    return joined.drop("__ref_key", "__salt").select(*df.columns, *payload)


def flag_membership(df: DataFrame, column: str, ref: DataFrame, ref_column: str,
                    flag: str, **kw) -> DataFrame:
    """Add boolean `flag`: TRUE where ``df[column]`` is exactly a value of
    ``ref[ref_column]``, FALSE otherwise (NULL included)."""
    keys = ref.select(F.col(f"`{ref_column}`").alias("__member")).distinct() \
        .withColumn(flag, F.lit(True))
    joined = lookup_join(df, column, keys, "__member", **kw)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
