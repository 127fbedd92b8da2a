"""Tables that are updated in place by committing new versions.

A job that updates a table it also reads (a master table, a history) writes
the changed part as a new version and then appends its number to a small
log, itself a Parquet table. Readers take what is logged, so a run that
stops half-way leaves the previous version in force, and a rerun simply
writes its version again.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


class KeyedTable:
    """A table of rows with a key, updated in batches that touch few of its buckets.

    A row's bucket is the hash of its key, or what `bucket`, a text expression over
    key columns, gives; one that keeps together what changes together makes updates
    cheaper. The bucketing must stay the same for a table's life.

    Version n of a bucket lies in ``data/v=<n>/bucket=<b>``; ``log`` lists (version,
    bucket) and is written last. Readers take the newest version of each bucket.
    Repeating an update under its version number starts from the older versions and
    gives the same table. Folders that this object wrote are removed once neither
    readers nor a repeated update need them."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16,
                 bucket: Column | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.bucket = (F.pmod(F.xxhash64(*keys), F.lit(buckets)) if bucket is None else bucket).cast("string")
        self._made: set[tuple[int, str]] = set()

    def _versions(self, before: int | None = None) -> dict[str, int]:
        """The newest version of each bucket, as of version `before`."""
        try:
            log = self.spark.read.schema("version int, bucket string").parquet(f"{self.path}/log")
        except AnalysisException:
            return {}
        if before is not None:
            log = log.where(F.col("version") < before)
        return {r["bucket"]: r["version"] for r in log.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[str, int]) -> DataFrame | None:
        folders = [f"{self.path}/data/v={v}/bucket={b}" for b, v in sorted(versions.items())]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        """The whole table, or None before the first update."""
        return self._read(self._versions())

    def update(self, changes: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               version: int | None = None) -> None:
        """Replace the buckets of `changes` by ``merge(old rows of these buckets, changes)``."""
        old = self._versions(before=version)
        if version is None:
            version = max(old.values(), default=-1) + 1
        staged = f"{self.path}/changes/v={version}"  # computed once, also if executors are lost
        changes.write.mode("overwrite").parquet(staged)
        new = self.spark.read.schema(changes.schema).parquet(staged)
        touched = [r[0] for r in new.select(self.bucket).distinct().collect()]
        if not touched:
            return self._remove(staged)
        merged = merge(self._read({b: old[b] for b in touched if b in old}), new)
        (merged.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/v={version}"))
        (self.spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), F.explode(F.lit(touched)).alias("bucket"))
         .write.mode("append").parquet(f"{self.path}/log"))
        self._remove(staged)
        self._made |= {(version, b) for b in touched}
        for v, b in [(v, b) for v, b in self._made if v < old.get(b, -1)]:
            self._remove(f"{self.path}/data/v={v}/bucket={b}")
            self._made.remove((v, b))

    def _remove(self, folder: str) -> None:
        """Delete a folder that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
