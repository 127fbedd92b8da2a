"""Contiguous shards of equal byte size by a distributed prefix sum.

The table's stored order is kept: every Spark partition gets the byte total of
the partitions before it, every row the bytes before it in its partition, and
the line from 0 to the corpus size is cut at equal targets. No value of the data
is a shuffle key, so repeated ids or texts cannot make one task heavier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.storage import written

#: Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, n_shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 length plus `RECORD_OVERHEAD`; a missing text has
    length 0 and the checksum of an empty one. Shards are contiguous in stored
    order, and their byte totals differ by less than the two documents at their
    borders. `slot` counts rows within a shard from 0 without gaps. Repeated rows
    and ids are separate documents; an empty table gives an empty result; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("position")), "shard-sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = (rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
             .select("part",
                     F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("part_bytes").over(everything).alias("corpus_bytes")))

    in_part = Window.partitionBy("part").orderBy("position")
    placed = (rows.join(parts, "part")
              .withColumn("start", F.col("bytes_before") + F.sum("size").over(in_part) - F.col("size"))
              .withColumn("row", F.col("rows_before") + F.row_number().over(in_part) - 1)
              .withColumn("shard", F.expr(f"cast(start * {n_shards} div corpus_bytes as int)")))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("row") - F.col("first_row")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents laid out over 40 shards of near equal byte size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return shard_by_bytes(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
