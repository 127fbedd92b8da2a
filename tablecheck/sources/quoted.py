"""Reading large CSV files whose quoted values hold line breaks, many tasks to a file.

Whether a line break ends a record depends on the quotes before it, back to the start of
the file. So each task splits its own part of the file at line feeds and counts quotes;
the counts of all parts, a row for each, are added up in file order and tell which parts
begin inside a quoted value. Only the lines of records that hold line breaks are moved
to be joined; all others are complete where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.session import stored
from tablecheck.sources.landing import field_at, header_text, split_fields, with_field_arrays

_PART = ["file", "part"]

# Bytes of lines that one task stores, at most, unless a single part is larger.
STORED_BYTES = 128 << 20


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in file order, with the parity of the quotes before each in its part, and where the part's latest
    lines with an even and an odd number of quotes before them stand."""
    part, first, base, total, latest = None, 0, 0, 0, [-1, -1]
    for batch in batches:
        if not batch.num_rows:
            continue
        parts, position, quotes = (batch.column(name).to_numpy() for name in ("part_id", "position", "quotes"))
        new = np.append(parts[0] != part, parts[1:] != parts[:-1])
        counted = total + np.cumsum(quotes)
        begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))  # -1: the part began in an earlier batch
        bases = np.where(begin >= 0, (counted - quotes)[begin], base)
        firsts = np.where(begin >= 0, position[begin], first)
        before = (counted - quotes - bases) % 2
        columns = []
        for parity in (0, 1):
            at = np.maximum.accumulate(np.append(latest[parity], np.where(before == parity, position, -1)))[1:]
            columns.append(pa.array(at, mask=at < firsts))
            latest[parity] = at[-1]
        part, first, base, total = parts[-1], firsts[-1], bases[-1], counted[-1]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in (*_PART, "position", "line", "quotes")), pa.array(before), *columns],
                                         names=[*_PART, "position", "line", "quotes", "before", "even", "odd"])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files as `_placed` gives them; `quotes` is 1 for an odd number of quotes in a line.

    A part is what one task reads, in order, so no line has to be moved to count the quotes before it."""
    file, part = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    raw = spark.read.option("lineSep", "\n").text(path).select(
        file.alias("file"), part.alias("part"), F.xxhash64(file, part).alias("part_id"),
        F.monotonically_increasing_id().alias("position"), F.col("value").alias("line"), (quotes % 2).cast("long").alias("quotes"))
    placed = raw.mapInArrow(_placed, "file string, part long, position long, line string, quotes long, before long, even long, odd long")
    # Where files are set to be read in tiny parts, a task stores many of them.
    most = raw.rdd.getNumPartitions() * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return stored(placed.coalesce(max(spark.sparkContext.defaultParallelism, -(-most // STORED_BYTES))), "csv-lines")


def _parts(lines: DataFrame) -> DataFrame:
    """For each part its first line, whether it begins inside a quoted value, and the record that is open there."""
    order = Window.partitionBy("file").orderBy("part")
    parts = (lines.groupBy(*_PART).agg(F.sum("quotes").alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"),
                                       F.min("position").alias("first"))
             .withColumn("inside", (F.sum("quotes").over(order) - F.col("quotes")) % 2 == 1))
    last_start = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    open_record = F.last(last_start, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Stored, its size is known, and a small table is sent to the lines, not the lines to it.
    return stored(parts.select(*_PART, "first", "inside", open_record.alias("open_record")), "csv-parts")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record of the CSV files at `path`: file, header and record.

    `header` marks the first record of each file. The result doesn't depend on how the
    files were split. Quotes must stand around whole values, with quotes inside doubled."""
    lines = _lines(spark, path)
    placed = lines.join(_parts(lines), _PART)
    start = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    inside = F.when(F.col("inside"), 1).otherwise(0)
    whole = ((F.col("before") + inside) % 2 == 0) & (F.col("quotes") % 2 == 0)
    placed = placed.select(*_PART, "position", "line", whole.alias("whole"), F.coalesce(start, "open_record").alias("start"),
                           ((F.col("part") == 0) & (F.col("position") == F.col("first"))).alias("header"))
    pieces = F.array_sort(F.collect_list(F.struct("part", "position", "line")))
    joined = placed.where("NOT whole").groupBy("file", "start").agg(
        F.bool_or("header").alias("header"), pieces.alias("pieces")).select(
        "file", "header", F.array_join(F.col("pieces")["line"], "\n").alias("record"))
    return placed.where("whole").select("file", "header", F.col("line").alias("record")).unionByName(joined)


def _without_line_end(record: Column) -> Column:
    """A record without the carriage return that ends lines in some files."""
    return F.regexp_replace(record, "\r\\z", "")


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files, all columns as strings; values may hold line breaks.

    The first record of each file is its header; the first file's names the columns.
    An empty value, quoted or not, is NULL; missing trailing values are NULL, surplus ones
    are dropped, and empty lines give no record."""
    records = csv_records(spark, path)
    head = (records.where("header").orderBy("file")
            .select(split_fields(header_text(F.col("record"))).alias("names")).first())
    if head is None:
        return spark.createDataFrame([], "value string").select()
    data = records.where("NOT header").select(_without_line_end(F.col("record")).alias("record")).where("record != ''")
    return with_field_arrays(data, "record").select(
        *[field_at(F.lit(i + 1)).alias(name or f"_c{i}") for i, name in enumerate(head["names"])])
