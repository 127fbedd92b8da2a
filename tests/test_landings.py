"""Accepted landings and overdue corrections against the stored landing history."""

import tempfile
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablecheck.plans import streams
from tablecheck.plans.tables import RECORD_COLUMNS, load
from tablecheck.plans.validation import distributor_inputs, quarantine_rows
from tablecheck.sources.landing import parse_lines
from tablecheck.streaming import feeds
from tablecheck.streaming.corrections import overdue_corrections_stream


@pytest.fixture(scope="module")
def history(spark, sf0001):
    """(archive, rules, registry, judged): for each landing its numbers of records and faulty ones, found landing by landing number."""
    archive = load(spark, sf0001, "landing_archive")
    _, rules, registry = distributor_inputs(spark, sf0001)
    judged = {tuple(r): [0, 0] for r in archive.select("file_path", "landed_at").distinct().collect()}
    times = defaultdict(list)
    for path, landed in sorted(judged):
        times[path].append(landed)
    numbered = spark.createDataFrame([(p, t, i) for p, ts in times.items() for i, t in enumerate(ts)], "file_path string, landed_at timestamp, no int")
    for no in range(max(map(len, times.values()))):
        lines = archive.join(numbered.where(F.col("no") == no), ["file_path", "landed_at"])
        records = parse_lines(lines, RECORD_COLUMNS).withColumnRenamed("file_path", "src_file").withColumn("landed_at", F.lit(None))
        for r in quarantine_rows(records, rules, registry).groupBy("src_file").agg(F.count("*"), F.count_if(~F.col("clean"))).collect():
            judged[r[0], times[r[0]][no]] = [r[1], r[2]]
    return archive, rules, registry, judged


def accepted(counts):
    return counts[0] > 0 and 20 * counts[1] <= counts[0]


def test_overdue_corrections_are_reported_once_also_after_a_restart(spark, history):
    archive, rules, registry, judged = history
    last, wait = max(landed for _, landed in judged), timedelta(days=14)
    want = Counter((path, landed, landed + wait, *counts) for (path, landed), counts in judged.items()
                   if not accepted(counts) and landed + wait < last
                   and not any(p == path and landed < t <= landed + wait for p, t in judged))
    folder, base = tempfile.mkdtemp(prefix="archive-stream-"), tempfile.mkdtemp(prefix="corrections-")
    middle = sorted(landed for _, landed in judged)[len(judged) // 2]
    # The middle landing is torn: its first lines arrive before the restart, the others after it.
    first = (F.col("landed_at") < F.lit(middle)) | ((F.col("landed_at") == F.lit(middle)) & (F.col("line_no") < 4))
    for part, rows in (("part1", archive.where(first)), ("part2", archive.where(~first))):
        rows.coalesce(1).write.parquet(f"{folder}/{part}")
        stream = feeds.read_stream(spark, f"{folder}/part*", archive.schema)
        got = overdue_corrections_stream(stream, RECORD_COLUMNS, rules, registry, f"{base}/out", f"{base}/checkpoint")
    assert want and Counter(map(tuple, got.collect())) == want


def test_overdue_corrections_of_a_folder(spark, sf0001):
    assert streams.stream_overdue_corrections(spark, sf0001).columns == ["file_path", "landed_at", "deadline", "records", "faulty_records"]
