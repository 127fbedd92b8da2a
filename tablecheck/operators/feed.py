"""Operators on landed distributor feeds.

A feed row belongs to a file (src_file) and a delivery of that file
(landed_at); files can be delivered again later, with changes. These
operators keep the latest delivery, describe deliveries, compare the first
and latest delivery of a file, and maintain a current record per id.
Everything is expressed as grouped aggregates, which Spark pre-aggregates in
each task before shuffling, so a hot id or a large file never lands whole
in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.operators.membership import fits_broadcast, lookup_join
from tablecheck.session import stored

RECORD_COLUMNS = ["DISTIBUTOR_ID", "STATE", "GENDER", "AGE", "SALARY"]
MICROS_PER_DAY = 86_400_000_000


def without_repeats(feed: DataFrame) -> DataFrame:
    """`feed` with one row of each set of equal rows.

    Repeats are rare, so a hash of each row is counted first, and only rows whose hash
    occurs again are moved and compared; all others stay where they were read. If the
    repeated hashes are too many to broadcast, all rows are moved."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in feed.columns]).alias("__row")
    again = stored(feed.select(row).groupBy("__row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__row"), "repeated-rows")
    if not fits_broadcast(again):
        return feed.dropDuplicates()
    hashed = feed.select("*", row)
    once = hashed.join(F.broadcast(again), "__row", "left_anti").select(*feed.columns)
    return once.unionByName(hashed.join(F.broadcast(again), "__row", "left_semi").select(*feed.columns).dropDuplicates())


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, exact repeats removed.

    Rows are joined with their file's latest landing first, so older
    deliveries are gone before repeats are looked for. The per-file side is broadcast if its measured size allows;
    else the join is salted, which spreads one huge file over many tasks."""
    latest = feed.groupBy("src_file").agg(F.max("landed_at").alias("__latest"))
    kept = lookup_join(feed, "src_file", latest, "src_file", how="inner").where(F.col("landed_at") == F.col("__latest"))
    return without_repeats(kept.select(*feed.columns))


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery (src_file, landed_at) with its size, repeated
    rows, lateness in whole days and its number among the file's
    deliveries."""
    per = feed.groupBy("src_file", "landed_at").agg(
        F.min("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"))
    late = F.floor((F.unix_micros("landed_at") - F.unix_date("batch_date").cast("long") * MICROS_PER_DAY)
                   / MICROS_PER_DAY).cast("int")
    order = Window.partitionBy("src_file").orderBy("landed_at")
    return per.select("src_file", "landed_at", "batch_date", "rows", "distinct_lines",
                      (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
                      late.alias("late_days"),
                      F.row_number().over(order).cast("int").alias("delivery_no"))


def redelivered_files(feed: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Files delivered more than once: how many lines changed, appeared or
    vanished between the first and the latest delivery.

    A line changed when the sets of its record tuples differ between the two
    deliveries (NULL equal to NULL, repeats ignored). Only rows of files with
    two or more deliveries, and of their first and latest delivery, reach
    the line comparison."""
    landings = feed.select("src_file", "landed_at").distinct()
    files = (landings.groupBy("src_file")
             .agg(F.count(F.lit(1)).alias("deliveries"),
                  F.min("landed_at").alias("first_landed_at"),
                  F.max("landed_at").alias("last_landed_at"))
             .where(F.col("deliveries") >= 2))
    # One row per first or latest delivery of a redelivered file: joined on
    # (file, landing), so the feed side needs no shuffle by file alone and
    # a file holding many rows is not sent to one task.
    ends = (landings.join(files, "src_file")
            .where((F.col("landed_at") == F.col("first_landed_at")) | (F.col("landed_at") == F.col("last_landed_at")))
            .select(F.col("src_file").alias("__file"), F.col("landed_at").alias("__landed"),
                    "first_landed_at", "last_landed_at"))
    rows = feed.select("src_file", "line_no", "landed_at", *columns).join(
        ends, (F.col("src_file") == F.col("__file")) & (F.col("landed_at") == F.col("__landed")))
    tuples = rows.groupBy("src_file", "line_no", *columns).agg(
        F.max((F.col("landed_at") == F.col("first_landed_at")).cast("int")).alias("in_first"),
        F.max((F.col("landed_at") == F.col("last_landed_at")).cast("int")).alias("in_last"))
    lines = tuples.groupBy("src_file", "line_no").agg(
        F.max("in_first").alias("in_first"), F.max("in_last").alias("in_last"),
        F.max((F.col("in_first") != F.col("in_last")).cast("int")).alias("differs"))
    per_file = lines.groupBy("src_file").agg(
        F.count_if((F.col("in_first") == 1) & (F.col("in_last") == 1) & (F.col("differs") == 1))
        .alias("changed_lines"),
        F.count_if((F.col("in_first") == 0) & (F.col("in_last") == 1)).alias("added_lines"),
        F.count_if((F.col("in_first") == 1) & (F.col("in_last") == 0)).alias("dropped_lines"))
    return files.join(per_file, "src_file", "left").select(
        "src_file", F.col("deliveries").cast("int").alias("deliveries"),
        "first_landed_at", "last_landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("changed_lines", "added_lines", "dropped_lines")])


# -- current record per distributor id ---------------------------------------

WINNER_ORDER = ["landed_at", "line_no", "src_file"]
MASTER_COLUMNS = ["DISTIBUTOR_ID", "STATE", "GENDER", "AGE", "SALARY", "src_file", "line_no",
                  "landed_at", "records"]


def _winner_struct() -> F.Column:
    # Struct comparison is field by field, so the greatest struct is the row
    # with the greatest landed_at, then line_no, then src_file.
    return F.struct(*WINNER_ORDER, "STATE", "GENDER", "AGE", "SALARY")


def latest_records(feed: DataFrame) -> DataFrame:
    """One current record per non-NULL id: the latest landed row wins;
    records counts every row of the id."""
    agg = (feed.where(F.col("DISTIBUTOR_ID").isNotNull())
           .groupBy("DISTIBUTOR_ID")
           .agg(F.max(_winner_struct()).alias("w"), F.count(F.lit(1)).alias("records")))
    return _unpack(agg)


def _unpack(agg: DataFrame) -> DataFrame:
    return agg.select("DISTIBUTOR_ID", "w.STATE", "w.GENDER", "w.AGE", "w.SALARY",
                      "w.src_file", "w.line_no", "w.landed_at", "records")


def upsert_records(master: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge a batch of current records into a master table keyed by id.

    Both sides have MASTER_COLUMNS; the later landing wins and record counts
    add up, so merging batches in any split gives the same table."""
    if master is None:
        return updates.select(*MASTER_COLUMNS)
    both = master.select(*MASTER_COLUMNS).unionByName(updates.select(*MASTER_COLUMNS))
    agg = both.groupBy("DISTIBUTOR_ID").agg(F.max(_winner_struct()).alias("w"),
                                            F.sum("records").alias("records"))
    return _unpack(agg)


def retired_rows(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed rows naming an id retired before the row's batch date."""
    retired = registry.where(F.col("retired_on").isNotNull()).select("DISTIBUTOR_ID", "retired_on") \
        .withColumnRenamed("DISTIBUTOR_ID", "__rid")
    joined = lookup_join(feed.select("src_file", "line_no", "landed_at", "DISTIBUTOR_ID", "batch_date"),
                         "DISTIBUTOR_ID", retired, "__rid", how="inner")
    return joined.where(F.col("batch_date") > F.col("retired_on")).select(
        "src_file", "line_no", "landed_at", "DISTIBUTOR_ID", "batch_date", "retired_on")
