"""Rules that span rows: comparing the points of a series with each other, and a row with what was current before it."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.operators.hashtree import same

# Landing times that one task looks through for an id, as a length of time.
PERIOD_MICROS = 30 * 86_400_000_000


def reversals(points: DataFrame, keys: Sequence[str], at: str, value: str) -> DataFrame:
    """Pairs of points of one series in which the later has the lower value.

    `points` is distinct on keys, `at` (a whole number) and `value`. Returns the keys,
    earlier, later, earlier_value and later_value.

    Each earlier point is joined with the least values at later places, so only places that
    hold a pair are opened; a series that never falls costs one comparison for each pair
    of places at most, and no series is ever in one task as a whole."""
    places = points.groupBy(*keys, at).agg(F.min(value).alias("least"), F.max(value).alias("most"))
    order = Window.partitionBy(*keys).orderBy(at)  # as many rows as places, not points
    behind = F.max("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min("least").over(order.rowsBetween(1, Window.unboundedFollowing))
    placed = places.select(*keys, at, "least", (F.col("least") < behind).alias("falls"), ahead.alias("ahead"))
    right = [f"__{k}" for k in keys]

    def renamed(df: DataFrame, *more) -> DataFrame:
        return df.select(*[F.col(f"`{k}`").alias(f"__{k}") for k in keys], *more)

    first = (points.join(renamed(placed, F.col(at).alias("__at"), "ahead"), same([*keys, at], [*right, "__at"]))
             .where(F.col(value) > F.col("ahead")).select(*keys, F.col(at).alias("earlier"), F.col(value).alias("earlier_value")))
    falls = renamed(placed.where("falls"), F.col(at).alias("later"), "least")
    opened = (first.join(falls, same(keys, right) & (F.col("later") > F.col("earlier")) & (F.col("least") < F.col("earlier_value")))
              .select(*keys, "earlier", "earlier_value", "later"))
    second = renamed(points, F.col(at).alias("__at"), F.col(value).alias("later_value"))
    return (opened.join(second, same([*keys, "later"], [*right, "__at"]) & (F.col("later_value") < F.col("earlier_value")))
            .select(*keys, "earlier", "later", "earlier_value", "later_value"))


def with_current(rows: DataFrame, key: str, landed: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """`rows` with `current`: the record (landed, *order, *values) of the same key that was the latest before the row landed.

    Of records that landed together the greatest by `order` counts. Rows without a key
    are left out; rows of one landing time don't see each other.

    Whole rows move once, to the task of their key and a period of 30 days, so a key with a
    large share of the rows is spread over tasks. What was current when a period began comes
    from one record for each key and period."""
    known = (rows.where(F.col(key).isNotNull() & F.col(landed).isNotNull())
             .withColumn("__period", F.floor(F.unix_micros(landed) / PERIOD_MICROS)))
    record = F.struct(landed, *order, *values)
    periods = known.groupBy(key, "__period").agg(F.max(record).alias("__last"))
    before = periods.select(key, "__period", F.lag("__last").over(Window.partitionBy(key).orderBy("__period")).alias("__before"))
    earlier = Window.partitionBy(key, "__period").orderBy(F.unix_micros(landed)).rangeBetween(Window.unboundedPreceding, -1)
    return (known.withColumn("__earlier", F.max(record).over(earlier)).join(before, [key, "__period"])
            .withColumn("current", F.coalesce("__earlier", "__before")).drop("__period", "__earlier", "__before"))
