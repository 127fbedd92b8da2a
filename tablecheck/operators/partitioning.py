"""Spreading costly per-row work over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """`df` redistributed over `partitions` tasks (the cluster's default
    parallelism) when it has fewer splits than that, else unchanged.

    A table stored as a few large row groups is read by a few tasks; when
    the work per row is heavy (regular expressions over every line) a
    round-robin shuffle lets every core take part. Large inputs already
    have more splits than cores and are left alone, so the extra shuffle
    only ever moves small inputs."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
