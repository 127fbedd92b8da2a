"""Watching for landings that were rejected and not corrected in time."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators.landings import judged_records, landing_quality
from tablecheck.operators.rules import Rule
from tablecheck.streaming.feeds import _commit, _previous, _read_or_none, run_to_end

DAYS_TO_CORRECT = 14

_CALL = ["file_path", "landed_at", "deadline", "records", "faulty_records"]


class CorrectionWatch:
    """Report each rejected landing that no new landing of its file follows by the deadline.

    Lines must arrive in landing order. A landing is judged once a later one has arrived, so
    the lines of the latest landing time are held back. A rejected landing stays an open
    call until it is answered or a landing later than its deadline shows that it won't be.
    Held lines and open calls are kept as table versions named by the micro-batch, like the
    reports, so a batch that runs again replaces its own work."""

    def __init__(self, spark: SparkSession, columns: Sequence[str], rules: Sequence[Rule], registry: DataFrame, base: str):
        self.spark, self.columns, self.rules, self.registry, self.base = spark, columns, list(rules), registry, base.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        held = _previous(self.spark, f"{self.base}/held", batch_id)
        staged = f"{self.base}/staged/batch={batch_id}"
        (batch if held is None else batch.unionByName(held)).write.mode("overwrite").parquet(staged)
        lines = self.spark.read.schema(batch.schema).parquet(staged)
        latest = lines.agg(F.max("landed_at")).first()[0]
        if latest is None:
            return
        complete = lines.where(F.col("landed_at") < F.lit(latest))
        judged = landing_quality(complete, judged_records(complete, self.columns, self.rules, self.registry))
        deadline = F.timestamp_micros(F.unix_micros("landed_at") + DAYS_TO_CORRECT * 86_400_000_000)
        calls = judged.where("NOT accepted").withColumn("deadline", deadline).select(*_CALL)
        earlier = _previous(self.spark, f"{self.base}/calls", batch_id)
        if earlier is not None:
            calls = calls.unionByName(earlier)
        landed = lines.select(F.col("file_path").alias("__file"), F.col("landed_at").alias("__landed")).distinct()
        answers = ((F.col("file_path") == F.col("__file")) & (F.col("__landed") > F.col("landed_at"))
                   & (F.col("__landed") <= F.col("deadline")))
        unanswered = f"{self.base}/unanswered/batch={batch_id}"
        calls.join(landed, answers, "left_anti").write.mode("overwrite").parquet(unanswered)
        calls = self.spark.read.parquet(unanswered)
        calls.where(F.col("deadline") < F.lit(latest)).write.mode("overwrite").parquet(f"{self.base}/overdue/batch={batch_id}")
        _commit(self.spark, f"{self.base}/calls", calls.where(F.col("deadline") >= F.lit(latest)), batch_id)
        _commit(self.spark, f"{self.base}/held", lines.where(F.col("landed_at") == F.lit(latest)), batch_id)

    def results(self) -> DataFrame:
        found = _read_or_none(self.spark, f"{self.base}/overdue")
        if found is None:
            return self.spark.createDataFrame([], "file_path string, landed_at timestamp, deadline timestamp, "
                                                  "records bigint, faulty_records bigint")
        return found.select(*_CALL)


def overdue_corrections_stream(stream: DataFrame, columns: Sequence[str], rules: Sequence[Rule], registry: DataFrame,
                               base: str, checkpoint: str) -> DataFrame:
    """All overdue corrections once the stream's present data is processed."""
    watch = CorrectionWatch(stream.sparkSession, columns, rules, registry, base)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(watch.process).trigger(availableNow=True).start())
    return watch.results()
