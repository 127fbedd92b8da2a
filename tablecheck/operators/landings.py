"""Judging whole landings of files that land again and again.

A landing is one (file_path, landed_at) of archived lines, parsed by its own header. A
record is faulty if it breaks a rule, and a landing is accepted if it has records and
few of them are faulty.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.rules import Rule
from tablecheck.operators.verify import failed_ordinals
from tablecheck.sources.landing import parse_lines

# Largest share of faulty records in an accepted landing, in percent.
FAULTY_PERCENT = 5

LANDING = ["file_path", "landed_at"]


def judged_records(lines: DataFrame, columns: Sequence[str], rules: Sequence[Rule], registry: DataFrame) -> DataFrame:
    """The records of every landing: file_path, line_no, landed_at, `columns` and `faulty`."""
    landing = F.concat_ws("|", F.unix_micros("landed_at"), "file_path")
    records = parse_lines(lines.withColumn("file_path", landing), columns)
    flagged = failed_ordinals(records, rules, registry=registry)
    time = F.substring_index("file_path", "|", 1)
    return flagged.select(F.expr("substr(file_path, instr(file_path, '|') + 1)").alias("file_path"), "line_no",
                          F.timestamp_micros(time.cast("long")).alias("landed_at"), *columns, (F.size("failed") > 0).alias("faulty"))


def landing_quality(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Each landing of `lines` with its `records`, its `faulty_records` and whether it is `accepted`."""
    counts = records.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("records"), F.count_if("faulty").alias("faulty_records"))
    every = lines.select(*LANDING).distinct().join(counts, LANDING, "left").na.fill(0, ["records", "faulty_records"])
    return every.withColumn("accepted", (F.col("records") > 0) & (F.col("faulty_records") * 100 <= F.col("records") * FAULTY_PERCENT))
