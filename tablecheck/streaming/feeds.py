"""Structured Streaming versions of the feed jobs.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder and writes to a sink that tolerates a replayed
micro-batch: a `foreachBatch` writer whose output folder is named by the batch
id and is overwritten when the batch runs again. A stopped job restarted on
the same checkpoint folder resumes from the last committed batch.

`run_to_end` drives a query with ``availableNow`` so that all data present
is processed, which is how the jobs are run as batch catch-ups; on a live
feed the same queries run with a processing-time trigger.
"""

from __future__ import annotations

import functools
import operator
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from tablecheck.functions.time import utc_midnight
from tablecheck.operators.feed import MASTER_COLUMNS, _winner_struct, without_repeats
from tablecheck.operators.rules import Rule
from tablecheck.operators.verify import verify
from tablecheck.sources.versioned import KeyedTable
from tablecheck.sources.landing import (data_lines, header_names, header_text, map_fields,
                                        with_field_arrays)


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over `folder` (files matching `glob`)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop; re-raise a query failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _previous(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    """The newest committed version of the table at `base` written by a
    batch before `batch_id`."""
    commits = _read_or_none(spark, f"{base}/_commits")
    if commits is None:
        return None
    v = commits.where(F.col("v") < batch_id).agg(F.max("v")).first()[0]
    return None if v is None else spark.read.parquet(f"{base}/v={v}")


def _before(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    """The rows below `base` that batches before `batch_id` wrote."""
    written = _read_or_none(spark, base)
    return None if written is None else written.where(F.col("batch") < batch_id).drop("batch")


def _commit(spark: SparkSession, base: str, df: DataFrame, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{base}/v={batch_id}")
    spark.createDataFrame([(batch_id,)], "v long").write.mode("append").parquet(f"{base}/_commits")


def _latest(spark: SparkSession, base: str) -> DataFrame | None:
    commits = _read_or_none(spark, f"{base}/_commits")
    v = None if commits is None else commits.agg(F.max("v")).first()[0]
    return None if v is None else spark.read.parquet(f"{base}/v={v}")


# -- running rule counts -------------------------------------------------------

def validate_feed_stream(stream: DataFrame, rules: Sequence[Rule], registry: DataFrame,
                         out_dir: str, checkpoint: str) -> DataFrame:
    """Running per-rule counts over every row received.

    The rule counters are one streaming aggregation whose state Spark keeps
    in the checkpoint; each micro-batch rewrites the complete result table.
    Returns the final table: ordinal, passed_rows, scope_rows, status."""
    spark = stream.sparkSession
    counts = verify(stream, rules, registry=registry).select(
        "ordinal", "passed_rows", "scope_rows", "status")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(out_dir)


# -- repeated rows ---------------------------------------------------------------

def drop_repeats_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Rows passed through once each; exact repeats of earlier rows dropped.

    Repeats share their landed_at, so each micro-batch is compared with the
    rows written before whose landed_at lies within its own range. Rows may
    arrive in any order and nothing is ever too late. A replayed batch
    overwrites its own folder and is compared with older batches only."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = without_repeats(batch)
        written = _before(spark, out_dir, batch_id)
        first, last = batch.agg(F.min("landed_at"), F.max("landed_at")).first()
        if written is not None:
            near = written.where(F.col("landed_at").isNull() | F.col("landed_at").between(F.lit(first), F.lit(last)))
            seen = near.select(*[F.col(c).alias(f"__{c}") for c in batch.columns])
            same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in batch.columns]
            fresh = fresh.join(seen, functools.reduce(operator.and_, same), "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
         .trigger(availableNow=True).start())
    run_to_end(q)
    written = _read_or_none(spark, out_dir)
    return spark.createDataFrame([], stream.schema) if written is None else written.select(*stream.columns)


# -- current record per id -----------------------------------------------------

def latest_record_stream(stream: DataFrame, master_dir: str, checkpoint: str, spark: SparkSession | None = None) -> DataFrame:
    """Keep a master table of the current record per id up to date.

    Spark keeps, per id, the greatest (landed_at, line_no, src_file) row and
    the row count as streaming state; each micro-batch's updated ids replace
    their rows in the master table. Only the buckets of these ids are written,
    as version <batch id>, so a replayed batch writes the same version. The table is
    read in session `spark`, by default that of the stream."""
    spark = spark or stream.sparkSession
    agg = (stream.where(F.col("DISTIBUTOR_ID").isNotNull()).groupBy("DISTIBUTOR_ID")
           .agg(F.max(_winner_struct()).alias("w"), F.count(F.lit(1)).alias("records")))
    updates = agg.select("DISTIBUTOR_ID", "w.STATE", "w.GENDER", "w.AGE", "w.SALARY", "w.src_file",
                         "w.line_no", "w.landed_at", "records")

    master = KeyedTable(spark, master_dir, ["DISTIBUTOR_ID"])

    def replace(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else new.unionByName(old.join(new, "DISTIBUTOR_ID", "left_anti"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        master.update(batch.select(*MASTER_COLUMNS), replace, batch_id)

    q = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert).trigger(availableNow=True).start())
    run_to_end(q)
    current = master.read()
    if current is None:
        return spark.createDataFrame([], updates.schema)
    return current.select(*MASTER_COLUMNS)


# -- completeness of on-time rows ------------------------------------------------

def on_time_completeness_stream(stream: DataFrame, columns: Sequence[str], out_dir: str,
                                late_dir: str, checkpoint: str,
                                allowed_lateness: str = "2 days") -> DataFrame:
    """Per batch date and column: rows, non_null, completeness of rows that
    landed at most `allowed_lateness` after the batch date's midnight (UTC).

    Late rows go to their own table. The counts of on-time rows are kept in a
    result table of one row per batch date, to which each micro-batch adds.
    `final` marks a date once a delivery has landed after its last on-time
    moment; should files arrive out of landing order, their on-time rows are
    still added. Versions are named by batch, so a replayed batch rewrites its own."""
    spark = stream.sparkSession
    deadline = utc_midnight("batch_date") + F.expr(f"INTERVAL {allowed_lateness}")
    sums = ["rows", *columns]

    def add(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("late", F.coalesce(F.col("landed_at") > deadline, F.lit(False)))
        tagged.where("late").drop("late").write.mode("overwrite").parquet(f"{late_dir}/batch={batch_id}")
        counts = tagged.groupBy("batch_date").agg(
            F.count_if(~F.col("late")).alias("rows"),
            *[F.count_if(~F.col("late") & F.col(c).isNotNull()).alias(c) for c in columns],
            F.max("landed_at").alias("newest"))
        previous = _previous(spark, out_dir, batch_id)
        if previous is not None:
            counts = previous.drop("final").unionByName(counts)
        merged = counts.groupBy("batch_date").agg(*[F.sum(c).alias(c) for c in sums], F.max("newest").alias("newest"))
        newest = merged.agg(F.max("newest")).first()[0]
        _commit(spark, out_dir, merged.withColumn("final", deadline < F.lit(newest)), batch_id)

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
         .trigger(availableNow=True).start())
    run_to_end(q)
    schema = "batch_date date, column_name string, rows bigint, non_null bigint, completeness double"
    wide = _latest(spark, out_dir)
    if wide is None:
        return spark.createDataFrame([], schema)
    long = wide.where("rows > 0").unpivot(["batch_date", "rows"], list(columns), "column_name", "non_null")
    return long.select("batch_date", "column_name", "rows", "non_null",
                       (F.col("non_null") / F.col("rows")).cast("double").alias("completeness"))


# -- parsing landed lines --------------------------------------------------------

def parse_landing_stream(lines: DataFrame, columns: Sequence[str], out_dir: str, checkpoint: str) -> DataFrame:
    """Records of landed CSV lines, parsed as soon as their file's header
    has arrived.

    Headers are kept in one table and the lines that still wait for theirs in
    another. Each micro-batch joins its lines and the waiting ones with all
    headers so far; a line leaves the waiting table once it is parsed, however
    long that takes. All tables are named by batch, so a replayed batch
    rewrites its own."""
    spark = lines.sparkSession
    records_dir, heads_dir, waiting_dir = (f"{out_dir}/{name}" for name in ("records", "headers", "waiting"))

    def parse(batch: DataFrame, batch_id: int) -> None:
        heads = (batch.where(F.col("line_no") == 1)
                 .select(F.col("file_path").alias("__file"), header_names(header_text(F.col("line"))).alias("__names")))
        heads.write.mode("overwrite").parquet(f"{heads_dir}/batch={batch_id}")
        known = spark.read.schema(heads.schema).parquet(f"{heads_dir}/batch={batch_id}")
        older = _before(spark, heads_dir, batch_id)
        if older is not None:
            known = known.unionByName(older)
        data, waiting = data_lines(batch), _previous(spark, waiting_dir, batch_id)
        if waiting is not None:
            data = data.unionByName(waiting)
        joined = data.join(known, F.col("file_path") == F.col("__file"), "left")
        records = with_field_arrays(joined.where("__file IS NOT NULL"), "__line").select(
            "file_path", "line_no", *map_fields(F.col("__names"), columns))
        records.write.mode("overwrite").parquet(f"{records_dir}/batch={batch_id}")
        _commit(spark, waiting_dir, joined.where("__file IS NULL").select(*data.columns), batch_id)

    q = (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(parse)
         .trigger(availableNow=True).start())
    run_to_end(q)
    records = _read_or_none(spark, records_dir)
    if records is None:
        fields = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], f"file_path string, line_no bigint, {fields}")
    return records.select("file_path", "line_no", *columns)


# -- per-delivery results ----------------------------------------------------------

class DeliveryEmitter:
    """Emit each delivery's per-rule results once the delivery is complete.

    A delivery (src_file, landed_at) is complete when a row with a later
    landed_at has arrived, or when the input ends (`finish`). Each
    micro-batch adds its rows' counts to the open deliveries (state table
    version <batch id - 1>), writes the deliveries that became complete to
    ``emitted/batch=<batch id>`` and keeps the rest as state version
    <batch id>. Replaying a batch rewrites the same folders."""

    def __init__(self, spark: SparkSession, rules: Sequence[Rule], registry: DataFrame, base: str):
        self.spark, self.rules, self.registry, self.base = spark, list(rules), registry, base.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = verify(batch, self.rules, by=["src_file", "landed_at"], registry=self.registry) \
            .select("src_file", "landed_at", "ordinal", "passed_rows", "scope_rows")
        previous = _previous(self.spark, f"{self.base}/open", batch_id)
        if previous is not None:
            counts = previous.select(*counts.columns).unionByName(counts)
        merged = counts.groupBy("src_file", "landed_at", "ordinal").agg(
            F.sum("passed_rows").cast("bigint").alias("passed_rows"),
            F.sum("scope_rows").cast("bigint").alias("scope_rows"))
        staged = f"{self.base}/staged/batch={batch_id}"
        merged.write.mode("overwrite").parquet(staged)
        merged = self.spark.read.parquet(staged)
        latest = merged.agg(F.max("landed_at")).first()[0]
        if latest is None:
            return
        done = merged.where(F.col("landed_at") < F.lit(latest))
        done.write.mode("overwrite").parquet(f"{self.base}/emitted/batch={batch_id}")
        _commit(self.spark, f"{self.base}/open", merged.where(F.col("landed_at") >= F.lit(latest)), batch_id)

    def finish(self) -> None:
        """The input has ended: every open delivery is complete."""
        open_ = _latest(self.spark, f"{self.base}/open")
        if open_ is not None:
            open_.write.mode("overwrite").parquet(f"{self.base}/emitted/batch=final")

    def results(self) -> DataFrame:
        rows = _read_or_none(self.spark, f"{self.base}/emitted")
        if rows is None:
            return self.spark.createDataFrame([], "src_file string, landed_at timestamp, ordinal int, "
                                                  "passed_rows bigint, scope_rows bigint, status string")
        ok = (F.col("scope_rows") > 0) & (F.col("passed_rows") == F.col("scope_rows"))
        return rows.select("src_file", "landed_at", "ordinal", "passed_rows", "scope_rows",
                           F.when(ok, "Success").otherwise("Failure").alias("status"))


def validate_deliveries_stream(stream: DataFrame, rules: Sequence[Rule], registry: DataFrame,
                               base: str, checkpoint: str) -> DataFrame:
    emitter = DeliveryEmitter(stream.sparkSession, rules, registry, base)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(emitter.process).trigger(availableNow=True).start())
    run_to_end(q)
    emitter.finish()
    return emitter.results()
