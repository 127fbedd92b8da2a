"""Landed CSV lines, run-request payloads and report files."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablecheck.operators.rules import is_complete, is_trimmed, numbered
from tablecheck.operators.verify import verify
from tablecheck.sources import landing
from tablecheck.sources.landing import header_drift, parse_lines

COLS = ["DISTIBUTOR_ID", "STATE", "GENDER", "AGE", "SALARY"]
TS = "2025-01-01 00:00:00"


def lines_df(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return (spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
            .withColumn("landed_at", F.to_timestamp(F.lit(TS))))


# Landed files made up for the test, one per quirk of real deliveries.
FILES = {
    "a.csv": ["DISTIBUTOR_ID,STATE,GENDER,AGE,SALARY",
              'DST-1,"PARIS, FR",M,42,100',
              '"DST-2","say ""hi"""  ,F, 7 ,',
              'DST-3,"",,12,5,EXTRA',
              "DST-4,INDIA",
              "",
              "DST-5,PARIS,F,30,10   "],
    "b.csv": ["\ufeffdistibutor_id,state,age,gender,salary,REMARK\r",
              "DST-6,OKLAHOMA,55,M,9,note\r",
              "\r"],
    "c.csv": ["DISTRIBUTOR,STATE,GENDER,AGE,SALARY", "DST-7,PARIS,M,1,0"],
    "d.csv": ["DISTIBUTOR_ID,STATE,GENDER,AGE,SALARY"],
}


def test_parse_lines_follows_csv_quoting_and_headers(spark):
    out = {(r["file_path"], r["line_no"]): tuple(r[c] for c in COLS)
           for r in parse_lines(lines_df(spark, FILES), COLS).collect()}
    assert out == {
        ("a.csv", 2): ("DST-1", "PARIS, FR", "M", "42", "100"),
        ("a.csv", 3): ("DST-2", 'say "hi"', "F", " 7 ", None),
        ("a.csv", 4): ("DST-3", None, None, "12", "5"),
        ("a.csv", 5): ("DST-4", "INDIA", None, None, None),
        ("a.csv", 7): ("DST-5", "PARIS", "F", "30", "10   "),
        ("b.csv", 2): ("DST-6", "OKLAHOMA", "M", "55", "9"),
        ("c.csv", 2): (None, "PARIS", "M", "1", "0"),
    }


def test_header_drift(spark):
    out = {r["file_path"]: r for r in header_drift(lines_df(spark, FILES), COLS).collect()}
    assert out["a.csv"]["missing"] == [] and out["a.csv"]["extra"] == [] and not out["a.csv"]["reordered"]
    assert out["a.csv"]["data_lines"] == 5
    assert out["b.csv"]["header"] == "distibutor_id,state,age,gender,salary,REMARK"
    assert out["b.csv"]["extra"] == ["REMARK"] and out["b.csv"]["reordered"] and out["b.csv"]["data_lines"] == 1
    assert out["c.csv"]["missing"] == ["DISTIBUTOR_ID"] and out["c.csv"]["extra"] == ["DISTRIBUTOR"]
    assert not out["c.csv"]["reordered"]
    assert out["d.csv"]["data_lines"] == 0


# Payloads made up for the test.
PAYLOADS = [
    (1, '{"storageAccount": "acct", "storageAccountContainer": "c", "fileName": "DISTRIBUTOR", "runMode": "local"}'),
    (2, '{\n  "storageAccount": "a\\u00e9",\n  "storageAccountContainer": "c",\n  "fileName": "DISTRIBUTOR",\n'
        '  "runMode": "CLUSTER", "extra": {"x": [1, 2]}\n}'),
    (3, "{'storageAccount': 'a', 'storageAccountContainer': 'c', 'fileName': 'DISTRIBUTOR', 'runMode': 'LOCAL'}"),
    (4, '{"storageAccount": "a", "storageAccountContainer": "c", "fileName": "DISTRI'),
    (5, ""),
    (6, '{"storageAccount": null, "storageAccountContainer": "c", "fileName": "DISTRIBUTOR", "runMode": "LOCAL"}'),
    (7, '{"storageAccountContainer": "c", "fileName": "DISTRIBUTOR", "runMode": "LOCAL"}'),
    (8, '{"storageAccount": "a", "storageAccountContainer": "c", "fileName": "distributor", "runMode": "LOCAL"}'),
    (9, '{"storageAccount": "a", "storageAccountContainer": "c", "fileName": "DISTRIBUTOR ", "runMode": "LOCAL"}'),
    (10, '{"storageAccount": "a", "storageAccountContainer": "c", "fileName": "DISTRIBUTOR", "runMode": "batch"}'),
    (11, '{"storageAccount": "a", "storageAccountContainer": "c", "fileName": "DISTRIBUTOR", "runMode": " LOCAL"}'),
    (12, '[1, 2]'),
]


def test_lines_of_uneven_files_are_stored_evenly(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"small-{i}.csv").write_text(f"a,b\n{i},x\n")
    (tmp_path / "large.csv").write_text("a,b\n" + "1,y\n" * 25_000)
    lines = landing.file_lines(spark, str(tmp_path))
    assert (lines.count(), lines.where("line_no = 1 AND line = 'a,b'").count()) == (25_801, 401)
    stored = [pq.read_metadata(f.removeprefix("file:").replace("///", "/")).num_rows for f in lines.inputFiles()]
    assert max(stored) <= landing.STORED_LINES and len(stored) < 10
