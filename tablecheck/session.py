"""Session helpers: the shared folder that jobs write state and outputs to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their durable state (watermarks, streaming checkpoints,
    master tables) below it. When it is unset and Spark runs in local mode a
    fresh folder is made and registered; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tablecheck-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of job `name`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder below the checkpoint root and read back.

    Later steps read it instead of computing it again, also after losing executors."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _session_with(spark: SparkSession, setting: str, value: str) -> SparkSession:
    """A session with the settings of `spark` but for one. The settings of `spark` stay as they are."""
    session = spark.newSession()
    for key, old in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, old)
    session.conf.set(setting, value)
    return session


def reading_small_parts(spark: SparkSession, size: str = "4m") -> SparkSession:
    """A session with the settings of `spark` whose tasks read at most `size` of a file each, or one row group.

    For work that keeps the rows of a task in memory, such as sorting them: a well compressed
    file of the usual 128 MB may hold many millions."""
    return _session_with(spark, "spark.sql.files.maxPartitionBytes", size)


def reading_many_files(spark: SparkSession) -> SparkSession:
    """A session with the settings of `spark` whose tasks read hundreds of small files each.

    Spark counts a file as 4 MB at least, so a task gets some 30 small ones, and starting tasks
    and their output files takes longer than reading. Large files are split as before."""
    return _session_with(spark, "spark.sql.files.openCostInBytes", "256k")


def open_storage(uri: str):
    """(Arrow file system, path) of a folder or file that every executor can reach."""
    from pyarrow import fs
    if re.match("file:/", uri) or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
