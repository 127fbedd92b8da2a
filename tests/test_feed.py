"""Feed operators on a small feed built here: two deliveries of one file."""

import datetime as dt

from pyspark.sql import functions as F

from tablecheck.operators import feed as FD

D1 = dt.datetime(2025, 3, 1, 8, 0)
D2 = dt.datetime(2025, 3, 5, 9, 30)
SCHEMA = ("src_file string, line_no bigint, batch_date date, landed_at timestamp, DISTIBUTOR_ID string, "
          "STATE string, GENDER string, AGE string, SALARY string")
DAY = dt.date(2025, 3, 1)
# Feed rows made up for the test: a repeated row, a redelivery with a change,
# an added and a dropped line, and a NULL id.
ROWS = [
    ("f1", 2, DAY, D1, "DST-1", "PARIS", "M", "30", "10"),
    ("f1", 2, DAY, D1, "DST-1", "PARIS", "M", "30", "10"),
    ("f1", 3, DAY, D1, "DST-2", "INDIA", "F", "40", "20"),
    ("f1", 4, DAY, D1, None, None, "F", "50", "30"),
    ("f1", 2, DAY, D2, "DST-1", "PARIS", "M", "30", "10"),
    ("f1", 3, DAY, D2, "DST-2", "INDIA", "F", "40", "25"),
    ("f1", 5, DAY, D2, "DST-3", "PARIS", "M", "20", "0"),
    ("f2", 2, DAY, D1, "DST-1", "OKLAHOMA", "F", "35", "11"),
]


def feed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_latest_deliveries_and_idempotence(spark):
    once = FD.latest_deliveries(feed(spark))
    keys = sorted((r["src_file"], r["line_no"], r["landed_at"]) for r in once.collect())
    assert keys == [("f1", 2, D2), ("f1", 3, D2), ("f1", 5, D2), ("f2", 2, D1)]
    twice = FD.latest_deliveries(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_deliveries(spark):
    out = {(r["src_file"], r["landed_at"]): r for r in FD.deliveries(feed(spark)).collect()}
    first = out[("f1", D1)]
    assert (first["rows"], first["distinct_lines"], first["repeated_rows"], first["late_days"],
            first["delivery_no"]) == (4, 3, 1, 0, 1)
    assert (out[("f1", D2)]["late_days"], out[("f1", D2)]["delivery_no"]) == (4, 2)


def test_redelivered_files(spark):
    rows = FD.redelivered_files(feed(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["src_file"], r["deliveries"], r["changed_lines"], r["added_lines"], r["dropped_lines"]) == \
        ("f1", 2, 1, 1, 1)


def test_latest_records_and_batch_upserts_agree(spark):
    df = feed(spark)
    whole = sorted(map(tuple, FD.latest_records(df).collect()))
    master = None
    for cut in (D1, D2):
        batch = FD.latest_records(df.where(F.col("landed_at") == F.lit(cut)))
        master = FD.upsert_records(master, batch)
    assert sorted(map(tuple, master.collect())) == whole
    by_id = {r[0]: r for r in whole}
    assert by_id["DST-1"][-1] == 4 and by_id["DST-2"][4] == "25" and None not in by_id


def test_retired_rows(spark):
    registry = spark.createDataFrame(
        [("DST-1", "RETAIL", "PARIS", dt.date(2020, 1, 1), dt.date(2025, 2, 1)),
         ("DST-2", "WEB", "INDIA", dt.date(2020, 1, 1), None)],
        "DISTIBUTOR_ID string, channel string, home_state string, registered_on date, retired_on date")
    out = FD.retired_rows(feed(spark), registry).collect()
    assert len(out) == 4 and {r["DISTIBUTOR_ID"] for r in out} == {"DST-1"}


def test_rows_that_do_not_repeat_stay_where_they_are(spark):
    latest = FD.latest_deliveries(feed(spark))
    once = latest._jdf.queryExecution().sparkPlan().children().head().toString()
    assert "LeftAnti" in once and "Aggregate" not in once.split("LeftAnti")[0]
    assert FD.without_repeats(feed(spark)).count() == len(set(ROWS))
