"""Per-delivery validation over time: incremental runs, resumable runs,
a report history and changes between deliveries.

A delivery is one (src_file, landed_at) pair of the feed. Validating each
delivery on its own is one grouped aggregation (see `verify`); these jobs
decide which deliveries a run covers and keep durable state between runs in
Parquet tables below the checkpoint folder. State is always written after
the results it describes, and results are written to folders named by what
they cover, so a rerun replaces rather than duplicates them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tablecheck.functions.time import utc_date
from tablecheck.operators.rules import Rule
from tablecheck.plans.validation import distributor_inputs, validate_deliveries_of
from tablecheck.session import run_folder
from tablecheck.sources.versioned import KeyedTable

DELIVERY_COLUMNS = ["src_file", "landed_at", "ordinal", "passed_rows", "scope_rows", "status"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# -- incremental runs --------------------------------------------------------

class IncrementalValidation:
    """Validate deliveries that landed after the stored watermark.

    Layout below `state_dir`: ``results/run=<n>/`` holds the rows of the
    n-th finished run (rewritten if that run is repeated), and
    ``watermarks/`` logs (run, from_ts, to_ts) of finished runs. A run's
    watermark is logged only after its results are written, so a failed run
    is simply repeated from the same watermark into the same folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.log_path = f"{self.state_dir}/watermarks"

    def _log(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.log_path)

    def watermark(self) -> dt.datetime | None:
        log = self._log()
        return None if log is None else log.agg(F.max("to_ts")).first()[0]

    def run(self, feed: DataFrame, rules: list[Rule], registry: DataFrame,
            watermark: dt.datetime | None = None) -> DataFrame:
        """Validate deliveries with landed_at > watermark (the stored one
        when not given) and return this run's rows."""
        log = self._log()
        run_no = 0 if log is None else log.count()
        start = watermark or self.watermark() or EPOCH
        new = feed.where(F.col("landed_at") > F.lit(start))
        target = f"{self.state_dir}/results/run={run_no}"
        validate_deliveries_of(new, rules, registry).write.mode("overwrite").parquet(target)
        written = self.spark.read.parquet(target)
        end = written.agg(F.max("landed_at")).first()[0] or start
        self.spark.createDataFrame([(run_no, start, end)], "run int, from_ts timestamp, to_ts timestamp") \
            .write.mode("append").parquet(self.log_path)
        return written.select(*DELIVERY_COLUMNS)

    def all_results(self) -> DataFrame | None:
        """Rows of every finished run."""
        log = self._log()
        if log is None:
            return None
        finished = [r[0] for r in log.select("run").distinct().collect()]
        rows = self.spark.read.parquet(f"{self.state_dir}/results")
        return rows.where(F.col("run").isin(finished)).select(*DELIVERY_COLUMNS)


def incremental_validation(spark: SparkSession, data_dir: str,
                           watermark: dt.datetime | None = None) -> DataFrame:
    """One incremental run from `watermark` (all deliveries by default)
    with fresh state below the checkpoint folder."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    job = IncrementalValidation(spark, run_folder(spark, "incremental-validation"))
    return job.run(feed, rules, registry, watermark)


# -- resumable runs ------------------------------------------------------------

def landing_day():
    """UTC landing date of a row, as 'YYYY-MM-DD'."""
    return utc_date("landed_at").cast("string")


class ResumableValidation:
    """Validate all deliveries in runs that may stop and restart.

    A run validates the open deliveries of the earliest landing days in one
    Spark job, writes them to ``results/run=<number>`` and then adds them to
    the ``completed/`` log. An interrupted run leaves no log entry, so the next
    one takes its number and overwrites its output. A delivery that turns up
    on a day validated before is open like any other."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def completed(self) -> DataFrame | None:
        """run, src_file and landed_at of every completed delivery."""
        return _read_or_none(self.spark, f"{self.state_dir}/completed")

    def run(self, feed: DataFrame, rules: list[Rule], registry: DataFrame,
            max_days: int | None = None) -> bool:
        """Validate deliveries of the next days; return True when nothing is left."""
        log, number = self.completed(), 0
        deliveries = feed.select("src_file", "landed_at").distinct()
        if log is not None:
            number = (log.agg(F.max("run")).first()[0] or 0) + 1
            deliveries = deliveries.join(log, ["src_file", "landed_at"], "left_anti")
        days = deliveries.groupBy(landing_day().alias("day")).agg(
            F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).orderBy("day").collect()
        if not days:
            return True
        chosen = days if max_days is None else days[:max_days]
        # The range reaches the scan; the join leaves out deliveries that are done.
        within = F.col("landed_at").between(F.lit(chosen[0]["first"]), F.lit(chosen[-1]["last"]))
        rows = feed.where(within)
        if log is not None:
            rows = rows.join(log.where(within), ["src_file", "landed_at"], "left_anti")
        target = f"{self.state_dir}/results/run={number}"
        validate_deliveries_of(rows, rules, registry).write.mode("overwrite").parquet(target)
        (self.spark.read.parquet(target).select(F.lit(number).alias("run"), "src_file", "landed_at").distinct()
         .write.mode("append").parquet(f"{self.state_dir}/completed"))
        return len(chosen) == len(days)

    def results(self) -> DataFrame:
        """The results of completed runs; output of an interrupted one is not seen."""
        runs = self.completed().select("run").distinct()
        return (self.spark.read.parquet(f"{self.state_dir}/results").join(runs, "run", "left_semi")
                .select(*DELIVERY_COLUMNS))


def restart_after_stop(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Validate all deliveries in several bounded runs, each resuming where
    the previous one stopped, and return the combined results."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    job = ResumableValidation(spark, run_folder(spark, "resumable-validation"))
    days = feed.select(landing_day()).distinct().count()
    per_run = max(1, -(-days // runs))
    while not job.run(feed, rules, registry, max_days=per_run):
        pass
    return job.results()


# -- report history ------------------------------------------------------------

HISTORY_COLUMNS = ["src_file", "ordinal", "landed_at", "passed_rows", "scope_rows", "status",
                   "deliveries"]


def upsert_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge per-delivery results into a history keyed by (src_file,
    ordinal): the later landed_at wins and deliveries add up."""
    rows = batch.select("src_file", "ordinal", "landed_at", "passed_rows", "scope_rows", "status",
                        F.lit(1).alias("deliveries"))
    if history is not None:
        rows = history.select(*HISTORY_COLUMNS).unionByName(rows)
    merged = rows.groupBy("src_file", "ordinal").agg(
        F.max(F.struct("landed_at", "passed_rows", "scope_rows", "status")).alias("w"),
        F.sum("deliveries").cast("int").alias("deliveries"))
    return merged.select("src_file", "ordinal", "w.landed_at", "w.passed_rows", "w.scope_rows",
                         "w.status", "deliveries")


def merge_report_history(spark: SparkSession, data_dir: str, unit: str = "month") -> DataFrame:
    """Per-delivery results merged into a history table batch by batch,
    oldest landing first (batches by landing month by default; the final
    history is the same for any split). Each batch rewrites only the buckets
    of the history that hold its files."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    base = run_folder(spark, "report-history")
    day = utc_date("landed_at").cast("string")
    batch = {"day": day, "month": F.substring(day, 1, 7)}[unit]
    results = validate_deliveries_of(feed, rules, registry).withColumn("batch", batch)
    results.write.mode("overwrite").partitionBy("batch").parquet(f"{base}/deliveries")
    staged = spark.read.parquet(f"{base}/deliveries")
    batches = sorted(r[0] for r in staged.select("batch").distinct().collect())
    # A landing month brings mostly files of that month, which their folders name.
    month = F.concat(F.lit("m"), F.regexp_extract("src_file", "[0-9]{4}-?[0-9]{2}", 0))
    history = KeyedTable(spark, f"{base}/history", ["src_file", "ordinal"], bucket=month)
    for b in batches:
        history.update(staged.where(F.col("batch") == b).drop("batch"), upsert_history)
    current = history.read()
    if current is None:
        return spark.createDataFrame([], "src_file string, ordinal int, landed_at timestamp, "
                                         "passed_rows bigint, scope_rows bigint, status string, "
                                         "deliveries int")
    return current.select(*HISTORY_COLUMNS)


# -- changes between deliveries ------------------------------------------------

def status_changes(results: DataFrame) -> DataFrame:
    """Rules whose status differs between a file's first and latest
    delivery, for files delivered more than once."""
    per = results.groupBy("src_file", "ordinal").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.min_by("status", "landed_at").alias("first_status"),
        F.max_by("status", "landed_at").alias("last_status"))
    return per.where((F.col("n") >= 2) & (F.col("first_status") != F.col("last_status"))).select(
        "src_file", "ordinal", "first_landed_at", "last_landed_at", "first_status", "last_status")


def status_changes_between_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, rules, registry = distributor_inputs(spark, data_dir)
    return status_changes(validate_deliveries_of(feed, rules, registry))


# -- pass-rate anomalies --------------------------------------------------------

# A delivery is flagged when its pass rate lies more than this many binomial
# standard errors from the pooled pass rate of deliveries landed on earlier
# days. With fewer than MIN_HISTORY earlier in-scope rows there is no such
# verdict; these deliveries are listed as having not enough history.
ANOMALY_Z = 4.0
MIN_HISTORY = 100


def pass_rate_anomalies_of(results: DataFrame) -> DataFrame:
    """Deliveries whose per-rule pass rate departs from the history (finding
    'anomaly'), and those with too little of it to tell ('not enough history').

    The history of a rule is summarised per landing day (passed and scope
    totals), accumulated over days, and joined back on (rule, day); no task
    ever holds more than one rule's daily totals."""
    day = utc_date("landed_at")
    daily = results.groupBy("ordinal", day.alias("day")).agg(
        F.sum("passed_rows").alias("p"), F.sum("scope_rows").alias("s"))
    w = Window.partitionBy("ordinal").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select("ordinal", "day", F.coalesce(F.sum("p").over(w), F.lit(0)).alias("hist_p"),
                         F.coalesce(F.sum("s").over(w), F.lit(0)).alias("hist_s"))
    joined = results.withColumn("day", day).join(prior, ["ordinal", "day"])
    expected = F.try_divide("hist_p", "hist_s")
    rate = F.col("passed_rows") / F.col("scope_rows")
    se = F.sqrt(expected * (1 - expected) / F.col("scope_rows"))
    z = F.when(se > 0, (rate - expected) / se).when(rate != expected, F.lit(float("inf")) * F.signum(rate - expected))
    enough = F.col("hist_s") >= MIN_HISTORY
    finding = F.when(~enough, "not enough history").when(F.abs("z_score") > ANOMALY_Z, "anomaly")
    scored = joined.where(F.col("scope_rows") > 0).withColumn("z_score", F.when(enough, z))
    return scored.select(
        "src_file", "landed_at", "ordinal", "passed_rows", "scope_rows", rate.alias("pass_rate"),
        F.when(enough, expected).alias("expected_rate"), "z_score", finding.alias("finding")).where("finding IS NOT NULL")


def pass_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, rules, registry = distributor_inputs(spark, data_dir)
    return pass_rate_anomalies_of(validate_deliveries_of(feed, rules, registry))
