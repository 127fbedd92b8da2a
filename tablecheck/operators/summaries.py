"""Profiles of any span of deliveries from small stored summaries.

A summary holds, for one delivery, month and column, counts and two mergeable sketches:
one of the distinct values, one of the distribution of numbers. Summaries of many
deliveries merge into that of their span, so a profile never reads the rows again.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number

# Sizes of the sketches: distinct counts have a standard error of 0.8%, ranks one of about 0.2%.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1600


def _sums() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
            F.hll_union_agg("distinct", F.lit(False)).alias("distinct"), F.kll_merge_agg_double("numbers").alias("numbers")]


def summarize(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """One summary per group of `keys` and column: *keys, column_name, rows, nulls, distinct, numbers.

    Values count as distinct when they differ exactly; `numbers` is kept for the columns
    `numeric` and covers the values that hold a number."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                        (number(c) if c in numeric else F.lit(None).cast("double")).alias("number"))
                               for c in columns]))
    return rows.select(*keys, cells).groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.hll_sketch_agg(F.concat(F.lit("="), "value"), DISTINCT_BITS).alias("distinct"),  # a sketch skips empty text
        F.kll_sketch_agg_double("number", QUANTILE_SIZE).alias("numbers"))


class SummaryTable:
    """Summaries of deliveries in a folder; each delivery is added once and then never read again.

    A delivery is known by its landing time: `add` takes the rows that landed after all
    those already held. The folder of a batch is named by its number and written before
    the log entry that makes it count, so a repeated or broken run adds nothing twice."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], numeric: Sequence[str]):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.columns, self.numeric = list(keys), list(columns), list(numeric)

    def _log(self) -> list:
        """(batch, latest landing) of the batches that count; one short row for each."""
        try:
            return self.spark.read.parquet(f"{self.path}/log").orderBy("batch").collect()
        except AnalysisException:
            return []

    def add(self, feed: DataFrame) -> None:
        """Add the rows of `feed` that landed after those held."""
        log = self._log()
        new = feed.where(F.col("landed_at") > F.lit(log[-1]["landed_at"])) if log else feed
        batch = log[-1]["batch"] + 1 if log else 0
        folder = f"{self.path}/summaries/batch={batch}"
        summarize(new, ["landed_at", *self.keys], self.columns, self.numeric).write.mode("overwrite").parquet(folder)
        landed = self.spark.read.parquet(folder).agg(F.max("landed_at").alias("landed_at"))
        (landed.where("landed_at IS NOT NULL").select(F.lit(batch).alias("batch"), "landed_at")
         .write.mode("append").parquet(f"{self.path}/log"))

    def read(self) -> DataFrame:
        """All summaries that count; needs one call of `add`, with or without rows."""
        folders = [f"{self.path}/summaries/batch={row['batch']}" for row in self._log()]
        return self.spark.read.parquet(*folders or [f"{self.path}/summaries/batch=0"])


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per group of `keys` and column in place of many."""
    return summaries.groupBy(*keys, "column_name").agg(*_sums())


def month_spans(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Profile of each span of `lengths` calendar months that ends with a month in `summaries`.

    `month` counts months from year 0. Returns month, months, column_name, rows, nulls,
    distinct_values (an estimate) and median (one of the numbers near the middle; NULL
    without any)."""
    monthly = merged(summaries, "month")
    ends = F.inline(F.array(*[F.struct((F.col("month") + back).alias("end"), F.lit(n).alias("months"))
                              for n in lengths for back in range(n)]))
    spans = monthly.select("*", ends).join(monthly.select(F.col("month").alias("end")).distinct(), "end")
    found = spans.groupBy("end", "months", "column_name").agg(*_sums())
    some = F.kll_sketch_get_n_double("numbers") > 0
    return found.select(F.col("end").alias("month"), "months", "column_name", "rows", "nulls",
                        F.hll_sketch_estimate("distinct").cast("double").alias("distinct_values"),
                        F.when(some, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5))).alias("median"))
