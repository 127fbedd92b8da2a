"""Job folders live below the session's checkpoint folder, one per run."""

from tablecheck.plans import feed, streams
from tablecheck.session import checkpoint_root, reading_many_files, reading_small_parts, run_folder


def test_run_folders_are_new_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "report"), run_folder(spark, "report")
    assert a != b and a.startswith(root + "/report-") and b.startswith(root + "/report-")


def test_small_parts_leave_other_settings_alone(spark):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    small = reading_small_parts(spark, "1m")
    assert small.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert small.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def test_many_files_leave_other_settings_alone(spark):
    usual = spark.conf.get("spark.sql.files.openCostInBytes")
    many = reading_many_files(spark)
    assert many.conf.get("spark.sql.files.openCostInBytes") == "256k"
    assert many.conf.get("spark.sql.files.maxPartitionBytes") == spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert spark.conf.get("spark.sql.files.openCostInBytes") == usual


def test_current_records_are_sorted_in_small_parts(spark, sf0001, monkeypatch):
    seen, latest = [], feed.FD.latest_records
    monkeypatch.setattr(feed.FD, "latest_records", lambda df: seen.append(df.sparkSession) or latest(df))
    feed.latest_distributor_record(spark, sf0001).createOrReplaceTempView("current_records")
    assert spark.table("current_records").count() > 0
    assert [s.conf.get("spark.sql.files.maxPartitionBytes") for s in seen] == ["4m"]


def test_streamed_current_records_are_sorted_in_small_parts(spark, sf0001, monkeypatch):
    seen, latest = [], streams.S.latest_record_stream
    monkeypatch.setattr(streams.S, "latest_record_stream", lambda stream, *args: seen.append(stream.sparkSession) or latest(stream, *args))
    streams.stream_latest_distributor_record(spark, sf0001).createOrReplaceTempView("streamed_records")
    assert spark.table("streamed_records").count() > 0
    assert [s.conf.get("spark.sql.files.maxPartitionBytes") for s in seen] == ["4m"]
