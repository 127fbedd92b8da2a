"""Shared storage for intermediate tables and files of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table in the cluster's shared folder, read back.

    Cuts the lineage: a lost executor later costs a reread, not a recomputation.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def id_remainder(id_col: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo `modulus`; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % modulus


def hash_share(*cols: str) -> Column:
    """A number in [0, 1) that depends only on the values of `cols`; used for repeatable samples."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)
