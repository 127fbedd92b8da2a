"""Nearest entries of a reference list, by an index of texts with letters left out.

Two texts are at most two edits apart only if leaving out up to two letters of each can
make them equal. So both sides are joined on such shortened texts, which finds all near
pairs without comparing every value with every entry; the true distance is checked after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shorter(text: str) -> str:
    """SQL: an array of `text` with each one of its letters left out."""
    return f"transform(sequence(1, length({text})), i -> concat(left({text}, i - 1), substr({text}, i + 1)))"


def _shortened(text: str, letters: int) -> str:
    """SQL: the distinct texts that leaving out up to `letters` letters makes of `text`."""
    forms = f"array({text})"
    for _ in range(letters):
        forms = f"array_union({forms}, flatten(transform({forms}, t -> if(t = '', array(''), {_shorter('t')}))))"
    return forms


def _pairs(values: DataFrame, entries: DataFrame, distance: int) -> DataFrame:
    """(text, entry) exactly `distance` edits apart."""
    left = values.select("text", F.explode(F.expr(_shortened("text", distance))).alias("form"))
    right = entries.select("entry", F.explode(F.expr(_shortened("entry", distance))).alias("form"))
    near = F.abs(F.length("text") - F.length("entry")) <= distance
    return (left.join(right, "form").where(near).select("text", "entry").distinct()
            .where(F.levenshtein("text", "entry", distance) == distance))


def nearest_entries(values: DataFrame, entries: DataFrame) -> DataFrame:
    """For each distinct `text` the entries at the least distance, if that is 0, 1 or 2: text, distance, entries.

    The distance counts inserted, deleted and replaced code points. `entries` has the column
    `entry`; the results are in code-point order. Texts further away from all entries have
    no row. Larger distances are only looked for where smaller ones found nothing."""
    entries = entries.select("entry").where("entry IS NOT NULL").distinct()
    lengths = entries.agg(F.min(F.length("entry")).alias("least"), F.max(F.length("entry")).alias("most"))
    least, most = lengths.first()
    open_texts = values.select("text").distinct().where(F.length("text").between((least or 0) - 2, (most or -3) + 2))
    found = None
    for distance in range(3):
        near = _pairs(open_texts, entries, distance).groupBy("text").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
        near = near.select("text", F.lit(distance).alias("distance"), "entries")
        open_texts = open_texts.join(near, "text", "left_anti")
        found = near if found is None else found.unionByName(near)
    return found
