"""Parsing landed CSV files kept as raw lines.

Landed files arrive as (file_path, line_no, line) rows; line 1 of each file
is its header, which says where each field sits. Parsing happens in the JVM
with regular expressions, so it is vectorised and splits over any number of
tasks. Data lines meet their file's header in a join whose header side
(one row per file) is counted first: broadcast when small, else salted, so
one very large file is still spread over many tasks.

CSV rules: a field is either quoted (commas inside belong to it, a doubled
quote is one quote, spaces after the closing quote are ignored) or runs to
the next comma. An empty field, quoted or not, is NULL; other spaces are
kept. A trailing carriage return and a byte-order mark before the header are
ignored. Short lines leave missing trailing fields NULL, surplus fields are
dropped and blank lines give no record. Header names map fields to the
expected columns ignoring case; names that are not expected are dropped and
expected names absent from the header give NULL.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators.membership import lookup_join
from tablecheck.operators.partitioning import spread
from tablecheck.session import reading_many_files, run_folder

BYTE_ORDER_MARK = "\ufeff"
# Lines in one stored file. Tasks read whole small files, the largest ones together, so
# files of very different sizes would leave most lines to one task.
STORED_LINES = 10_000
# One CSV field, preceded by its separating comma (a comma is prepended to
# each line so that every field, the first included, has one).
# Written as an unrolled loop so long fields never recurse in the matcher.
FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)" *|([^,]*))'


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _field_arrays(line: Column) -> tuple[Column, Column]:
    """(quoted, plain): per field, its quoted content or its plain text;
    the other is '' (both '' for an empty field)."""
    padded = F.concat(F.lit(","), line)
    return (F.regexp_extract_all(padded, F.lit(FIELD_PATTERN), 1),
            F.regexp_extract_all(padded, F.lit(FIELD_PATTERN), 2))


def _field(quoted: Column, plain: Column, pos: Column) -> Column:
    q = F.try_element_at(quoted, pos)
    return F.when(q != "", F.replace(q, F.lit('""'), F.lit('"'))).otherwise(
        F.nullif(F.try_element_at(plain, pos), F.lit("")))


def split_fields(line: Column) -> Column:
    """array<string> of the line's CSV fields; empty fields are NULL."""
    quoted, plain = _field_arrays(line)
    pairs = F.arrays_zip(quoted.alias("q"), plain.alias("p"))
    return F.transform(pairs, lambda x: F.when(x["q"] != "", F.replace(x["q"], F.lit('""'), F.lit('"')))
                       .otherwise(F.nullif(x["p"], F.lit(""))))


def header_text(line: Column) -> Column:
    """A header line without its byte-order mark and carriage return."""
    return F.regexp_replace(clean_line(line), "^" + BYTE_ORDER_MARK, "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_path, header (BOM and CR removed) and names
    (the header split on commas)."""
    head = lines.where(F.col("line_no") == 1).select("file_path", header_text(F.col("line")).alias("header"))
    return head.withColumn("names", F.split("header", ",", -1))


def header_names(header: Column) -> Column:
    """Upper-cased field names of a header line (BOM and CR removed)."""
    return F.transform(split_fields(header), lambda n: F.upper(n))


def with_field_arrays(df: DataFrame, line: str) -> DataFrame:
    """Add the line's field arrays (__quoted, __plain) as columns, so that
    the regular expressions run once per line however many fields are
    read (Spark keeps a projection of costly expressions that are
    referenced several times instead of inlining them)."""
    quoted, plain = _field_arrays(F.col(line))
    return df.withColumns({"__quoted": quoted, "__plain": plain})


def field_at(position: Column) -> Column:
    """The field at a 1-based position, read from the arrays added by `with_field_arrays`; NULL beyond the last."""
    return _field(F.col("__quoted"), F.col("__plain"), position)


def map_fields(names: Column, columns: Sequence[str]) -> list[Column]:
    """One Column per expected column, read from the field arrays added by
    `with_field_arrays`: the field under that header name, or NULL when
    the header lacks it or the line is short."""
    out = []
    for c in columns:
        pos = F.array_position(names, F.lit(c.upper())).cast("int")
        out.append(F.when(pos > 0, field_at(pos)).alias(c))
    return out


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header: file_path, line_no, landed_at and
    __line (without its trailing carriage return)."""
    return (lines.where(F.col("line_no") > 1)
            .select("file_path", "line_no", "landed_at", clean_line(F.col("line")).alias("__line"))
            .where(F.col("__line") != ""))


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records of every non-blank data line: file_path, line_no and
    `columns` mapped by the file's own header."""
    head = headers(lines).select(F.col("file_path").alias("__file"),
                                 header_names(F.col("header")).alias("__names"))
    joined = lookup_join(spread(data_lines(lines)), "file_path", head, "__file", how="inner")
    return with_field_arrays(joined, "__line").select(
        "file_path", "line_no", *map_fields(F.col("__names"), columns))


def header_gaps(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Files whose header lacks an expected column: file_path, header and
    the missing names. Reads header lines only."""
    head = headers(lines)
    exp = F.array(*[F.lit(e) for e in expected])
    upper_names = F.transform("names", lambda n: F.upper(n))
    missing = F.filter(exp, lambda e: ~F.array_contains(upper_names, e))
    return head.select("file_path", "header", missing.alias("missing")).where(F.size("missing") > 0)


def header_drift(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per file: header, missing and extra names, reordered and data_lines."""
    head = headers(lines)
    exp = F.array(*[F.lit(e) for e in expected])
    upper_names = F.transform("names", lambda n: F.upper(n))
    missing = F.filter(exp, lambda e: ~F.array_contains(upper_names, e))
    extra = F.filter("names", lambda n: ~F.array_contains(exp, F.upper(n)))
    in_order = F.filter(upper_names, lambda n: F.array_contains(exp, n))
    counts = (lines.where(F.col("line_no") > 1)
              .groupBy(F.col("file_path").alias("__file"))
              .agg(F.count_if(clean_line(F.col("line")) != "").alias("data_lines")))
    joined = head.join(counts, head["file_path"] == counts["__file"], "left")
    return joined.select(
        "file_path", "header", missing.alias("missing"), extra.alias("extra"),
        ((F.size(missing) == 0) & (in_order != exp)).alias("reordered"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"))


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of all text files below `folder`, in the form that `parse_lines` takes.

    line_no is 1 for a file's first line; the others have larger numbers with gaps.
    Large files are read in several tasks, many small ones in one. The lines are stored once
    in the shared folder, since their positions depend on how the scan was split."""
    lines = reading_many_files(spark).read.options(recursiveFileLookup="true", lineSep="\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("position"))
    stored = run_folder(spark, "file-lines")
    lines.write.option("maxRecordsPerFile", STORED_LINES).parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    first = lines.where("block_start = 0").groupBy("file_path").agg(F.min("position").alias("position"))
    marked = lines.join(first.select("position", F.lit(True).alias("is_first")), "position", "left")
    return marked.select("file_path", F.when(F.col("is_first"), 1).otherwise(F.col("position") + 2).alias("line_no"),
                         "line", "landed_at")
