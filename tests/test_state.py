"""Laws of the stateful jobs: incremental runs, resumable runs, history
upserts and the streaming versions of batch jobs."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.feed import latest_records
from tablecheck.plans import deliveries as DL
from tablecheck.plans import streams
from tablecheck.plans.tables import RECORD_COLUMNS
from tablecheck.plans.validation import distributor_inputs, validate_deliveries_of
from tablecheck.streaming import feeds as S
from tablecheck.operators.verify import verify
from tablecheck.operators.profile import completeness_by
from tablecheck.functions.time import utc_midnight
from tablecheck.sources.landing import parse_lines
from tablecheck.sources.versioned import KeyedTable


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return distributor_inputs(spark, sf0001)


@pytest.fixture(scope="module")
def expected_deliveries(inputs):
    feed, rules, registry = inputs
    return rows(validate_deliveries_of(feed, rules, registry))


def cut_time(feed):
    times = sorted(r[0] for r in feed.select("landed_at").distinct().collect())
    return times[len(times) // 2]


def test_incremental_runs_add_up_to_one_run(spark, inputs, expected_deliveries):
    feed, rules, registry = inputs
    cut = cut_time(feed)
    job = DL.IncrementalValidation(spark, tempfile.mkdtemp(prefix="incr-"))
    first = job.run(feed.where(F.col("landed_at") <= F.lit(cut)), rules, registry)
    assert job.watermark() == cut
    second = job.run(feed, rules, registry)
    assert rows(first) + rows(second) == expected_deliveries
    assert rows(job.all_results()) == expected_deliveries
    assert job.run(feed, rules, registry).count() == 0


def test_resumable_validation_survives_stops(spark, inputs, expected_deliveries):
    feed, rules, registry = inputs
    state = tempfile.mkdtemp(prefix="resume-")
    # One delivery of the earliest day turns up only after that day was validated.
    late = feed.orderBy("landed_at", "src_file").select("src_file", "landed_at").first()
    is_late = (F.col("src_file") == late["src_file"]) & (F.col("landed_at") == F.lit(late["landed_at"]))
    job = DL.ResumableValidation(spark, state)
    assert not job.run(feed.where(~is_late), rules, registry, max_days=3)
    # An attempt that stopped half-way left output but no log entry.
    validate_deliveries_of(feed, rules, registry).limit(5).write.parquet(f"{state}/results/run=1")
    assert rows(job.results()) != expected_deliveries
    restarted = DL.ResumableValidation(spark, state)
    while not restarted.run(feed, rules, registry, max_days=40):
        pass
    assert rows(restarted.results()) == expected_deliveries


def test_history_does_not_depend_on_batch_split(spark, inputs):
    feed, rules, registry = inputs
    results = validate_deliveries_of(feed, rules, registry).checkpoint()
    month = F.substring(DL.landing_day(), 1, 7)
    quarter = F.concat(F.substring(DL.landing_day(), 1, 4), F.ceil(F.substring(DL.landing_day(), 6, 2) / 3))
    split = {}
    for unit, col in (("month", month), ("quarter", quarter)):
        keyed = results.withColumn("b", col)
        history = None
        for b in sorted(r[0] for r in keyed.select("b").distinct().collect()):
            # Each merged version is checkpointed, as the job commits it, to cut lineage.
            history = DL.upsert_history(history, keyed.where(F.col("b") == b)).checkpoint()
        split[unit] = rows(history)
    assert split["month"] == split["quarter"] == rows(DL.upsert_history(None, results))


def test_history_job_equals_one_merge(spark, inputs, sf0001):
    results = validate_deliveries_of(*inputs)
    assert rows(DL.merge_report_history(spark, sf0001)) == rows(DL.upsert_history(None, results))


def test_keyed_table_rewrites_touched_buckets_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], bucket=F.substring("k", 1, 1))
    batch = lambda *pairs: spark.createDataFrame(list(pairs), "k string, n long")

    def add(old, new):
        both = new if old is None else old.select("k", "n").unionByName(new)
        return both.groupBy("k").agg(F.sum("n").alias("n"))

    table.update(batch(("a1", 1), ("b1", 1), ("c1", 1)), add)
    table.update(batch(("a1", 2), ("a2", 5)), add)
    want = {("a1", 3): 1, ("a2", 5): 1, ("b1", 1): 1, ("c1", 1): 1}
    assert rows(table.read(), ["k", "n"]) == want
    # A repeated update changes nothing, also when another process repeats it.
    table.update(batch(("a1", 2), ("a2", 5)), add, version=1)
    KeyedTable(spark, str(tmp_path), ["k"], bucket=F.substring("k", 1, 1)).update(batch(("a1", 2), ("a2", 5)), add, version=1)
    assert rows(table.read(), ["k", "n"]) == want
    table.update(batch(("a2", 1)), add)
    folders = {f"{p.parent.name}/{p.name}" for p in tmp_path.glob("data/v=*/bucket=*")}
    assert folders == {"v=0/bucket=b", "v=0/bucket=c", "v=1/bucket=a", "v=2/bucket=a"}
    table.update(batch(), add)
    assert rows(table.read(), ["k", "n"]) == {("a1", 3): 1, ("a2", 6): 1, ("b1", 1): 1, ("c1", 1): 1}


def stream_folder(spark, feed, cut):
    """The feed split at `cut` into two Parquet files of one folder."""
    folder = tempfile.mkdtemp(prefix="feed-stream-")
    early, late = feed.where(F.col("landed_at") <= F.lit(cut)), feed.where(F.col("landed_at") > F.lit(cut))
    early.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part1")
    return folder, late


def run_twice(spark, feed, make_query):
    """Run a streaming job on the first half of the feed, add the second
    half, and restart it on the same checkpoint."""
    cut = cut_time(feed)
    folder, late = stream_folder(spark, feed, cut)
    base = tempfile.mkdtemp(prefix="stream-out-")
    make_query(S.read_stream(spark, f"{folder}/part*", feed.schema), base)
    late.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part2")
    return make_query(S.read_stream(spark, f"{folder}/part*", feed.schema), base)


def test_stream_validation_equals_batch_after_restart(spark, inputs):
    feed, rules, registry = inputs
    out = run_twice(spark, feed, lambda s, b: S.validate_feed_stream(s, rules, registry, f"{b}/out", f"{b}/ck"))
    batch = verify(feed, rules, registry=registry)
    assert rows(out, ["ordinal", "passed_rows", "scope_rows", "status"]) == \
        rows(batch, ["ordinal", "passed_rows", "scope_rows", "status"])


def test_stream_deliveries_equal_batch(spark, inputs, expected_deliveries):
    feed, rules, registry = inputs
    base = tempfile.mkdtemp(prefix="stream-deliveries-")
    stream = S.read_stream(spark, feed.inputFiles()[0].rsplit("/", 1)[0], feed.schema,
                           glob="distributor_feed.parquet")
    out = S.validate_deliveries_stream(stream, rules, registry, f"{base}/state", f"{base}/ck")
    assert rows(out) == expected_deliveries


def test_stream_dedupe_and_latest_records(spark, inputs):
    feed, _, _ = inputs
    out = run_twice(spark, feed, lambda s, b: S.drop_repeats_stream(s, f"{b}/out", f"{b}/ck"))
    assert rows(out) == rows(feed.distinct())
    latest = run_twice(spark, feed, lambda s, b: S.latest_record_stream(s, f"{b}/master", f"{b}/ck"))
    assert rows(latest) == rows(latest_records(feed))


def test_stream_on_time_completeness(spark, inputs):
    feed, _, _ = inputs
    out = run_twice(spark, feed, lambda s, b: S.on_time_completeness_stream(
        s, RECORD_COLUMNS, f"{b}/out", f"{b}/late", f"{b}/ck"))
    on_time = feed.where(F.col("landed_at") <= utc_midnight("batch_date") + F.expr("INTERVAL 2 DAYS"))
    assert rows(out) == rows(completeness_by(on_time, ["batch_date"], RECORD_COLUMNS))


def newest_first(spark, source, name, parts=4):
    """A folder with the table as part files, the newest landing first."""
    folder = tempfile.mkdtemp(prefix="newest-first-")
    table = spark.read.parquet(f"{source}/{name}.parquet")
    (table.repartitionByRange(parts, F.desc("landed_at")).sortWithinPartitions(F.desc("landed_at"))
     .write.parquet(f"{folder}/{name}.parquet"))
    return folder, table


def backwards(spark, source, name, job):
    """The result of a streaming job that reads one part at a time, newest first."""
    folder, table = newest_first(spark, source, name)
    base = tempfile.mkdtemp(prefix="backwards-")
    stream = S.read_stream(spark, f"{folder}/{name}.parque[t]", table.schema, max_files=1)
    return job(stream, base), table


def test_streams_lose_nothing_when_files_arrive_newest_first(spark, sf0001):
    out, feed = backwards(spark, sf0001, "distributor_feed",
                          lambda s, b: S.drop_repeats_stream(s, f"{b}/out", f"{b}/ck"))
    assert rows(out) == rows(feed.distinct())
    out, feed = backwards(spark, sf0001, "distributor_feed", lambda s, b: S.on_time_completeness_stream(
        s, RECORD_COLUMNS, f"{b}/out", f"{b}/late", f"{b}/ck"))
    on_time = feed.where(F.col("landed_at") <= utc_midnight("batch_date") + F.expr("INTERVAL 2 DAYS"))
    assert rows(out) == rows(completeness_by(on_time, ["batch_date"], RECORD_COLUMNS))
    out, lines = backwards(spark, sf0001, "landing_lines",
                           lambda s, b: S.parse_landing_stream(s, RECORD_COLUMNS, f"{b}/out", f"{b}/ck"))
    assert rows(out) == rows(parse_lines(lines, RECORD_COLUMNS))


def test_registered_streams_read_tables_stored_as_folders(spark, sf0001, expected_deliveries):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name, parts in (("distributor_feed", 3), ("landing_lines", 3), ("check_rules", 1), ("distributor_registry", 1)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    feed = spark.read.parquet(f"{sf0001}/distributor_feed.parquet")
    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    assert rows(streams.stream_drop_repeated_rows(spark, folder)) == rows(feed.distinct())
    assert rows(streams.stream_parse_landing(spark, folder)) == rows(parse_lines(lines, RECORD_COLUMNS))
    assert rows(streams.stream_latest_distributor_record(spark, folder)) == rows(latest_records(feed))
    assert rows(streams.stream_validate_deliveries(spark, folder)) == expected_deliveries
    for job in (streams.stream_validate_feed, streams.stream_on_time_completeness):
        assert rows(job(spark, folder)) == rows(job(spark, sf0001)) != Counter()


def test_stream_parse_landing_waits_for_headers(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    base = tempfile.mkdtemp(prefix="stream-landing-")
    shuffled = tempfile.mkdtemp(prefix="landing-shuffled-")
    # Data lines land before their headers: the first file holds no header.
    lines.where("line_no > 1").coalesce(1).write.mode("overwrite").parquet(f"{shuffled}/part1")
    lines.where("line_no = 1").coalesce(1).write.mode("overwrite").parquet(f"{shuffled}/part2")
    stream = S.read_stream(spark, f"{shuffled}/part*", lines.schema, max_files=1)
    out = S.parse_landing_stream(stream, RECORD_COLUMNS, f"{base}/out", f"{base}/ck")
    assert rows(out) == rows(parse_lines(lines, RECORD_COLUMNS))
