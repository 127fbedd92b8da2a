"""How far the values of a table's columns shift from one period to the next.

Text columns are compared by the shares of their values (total variation
distance), number columns by their distribution functions (Kolmogorov-Smirnov
distance). Both lie between 0, no change, and 1, nothing in common.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number
from tablecheck.session import run_folder

#: Ranges that a column's numbers are cut into, so that running totals are taken in parallel.
SLICES = 64


def _value_counts(df: DataFrame, period: Column, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """period, column_name, value or x, and the rows that hold it."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(None).cast("double").alias("x"))
             for c in texts]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), number(c).alias("x"))
              for c in numbers]
    return (df.select(period.alias("period"), F.explode(F.array(*cells)).alias("cell")).select("period", "cell.*")
            .groupBy("period", "column_name", "value", "x").agg(F.count(F.lit(1)).alias("rows")))


def _slice(counts: DataFrame) -> Column:
    """The range that x lies in; ranges ascend and hold about equally many distinct numbers."""
    borders = counts.where("x IS NOT NULL").groupBy("column_name").agg(
        F.percentile_approx("x", [i / SLICES for i in range(1, SLICES)], 100 * SLICES).alias("borders"))
    place = F.lit(0)
    for row in borders.collect():  # one short row per column
        below = F.size(F.filter(F.array(*map(F.lit, row["borders"])), lambda b: b < F.col("x")))
        place = F.when(F.col("column_name") == row["column_name"], below).otherwise(place)
    return place


def value_drift(df: DataFrame, period: Column, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """period, previous_period, column_name and drift, for each period but the first.

    Periods are compared with the latest earlier one that has rows. In `texts`,
    values compare exactly and NULL is a value. In `numbers`, only rows with a
    number count, and drift is NULL if either period has none."""
    spark = df.sparkSession
    counts = _value_counts(df, period, texts, numbers)
    folder = run_folder(spark, "value-counts")
    counts.write.parquet(folder)
    counts = spark.read.schema(counts.schema).parquet(folder)

    earlier = F.lag("period").over(Window.orderBy("period"))  # one row per period
    pairs = (counts.select("period").distinct().withColumn("previous_period", earlier)
             .where("previous_period IS NOT NULL"))
    usable = counts.where(F.col("x").isNotNull() | F.col("column_name").isin(*texts))
    none = F.lit(0).cast("bigint")
    now = usable.join(pairs, "period").withColumns({"own": F.col("rows"), "before": none})
    then = (usable.withColumnRenamed("period", "previous_period").join(pairs, "previous_period")
            .withColumns({"own": none, "before": F.col("rows")}))
    cell = ["period", "column_name", "value", "x"]
    both = (now.unionByName(then).groupBy(*cell).agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
            .withColumn("slice", _slice(counts)))

    group = ["period", "column_name"]
    totals = both.groupBy(*group).agg(F.sum("own").alias("own_rows"), F.sum("before").alias("before_rows"))
    apart = lambda own, before: F.abs(F.try_divide(own, F.col("own_rows")) - F.try_divide(before, F.col("before_rows")))
    text_drift = (both.where(F.col("column_name").isin(*texts)).join(totals, group).groupBy(*group)
                  .agg((F.sum(apart(F.col("own"), F.col("before"))) / 2).alias("drift")))

    below = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*group, "slice").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = both.where(F.col("column_name").isin(*numbers))
    starts = (ranged.groupBy(*group, "slice").agg(F.sum("own").alias("o"), F.sum("before").alias("b"))
              .select(*group, "slice", F.coalesce(F.sum("o").over(below), none).alias("own_below"),
                      F.coalesce(F.sum("b").over(below), none).alias("before_below")))
    number_drift = (ranged.withColumns({"own": F.sum("own").over(up_to), "before": F.sum("before").over(up_to)})
                    .join(starts, [*group, "slice"]).join(totals, group).groupBy(*group)
                    .agg(F.max(apart(F.col("own") + F.col("own_below"), F.col("before") + F.col("before_below")))
                         .alias("drift")))

    columns = F.explode(F.array(*[F.lit(c) for c in [*texts, *numbers]])).alias("column_name")
    return (pairs.select("period", "previous_period", columns)
            .join(text_drift.unionByName(number_drift), group, "left")
            .select("period", "previous_period", "column_name", "drift"))
