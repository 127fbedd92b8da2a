"""Training documents that contain benchmark items, found by spaced seeds.

A seed is a fixed mask over neighbouring words that looks at some of them and ignores
the rest, so a changed word leaves other seeds around it intact. Seeds of benchmark
items and documents are joined by hash. Every hit says where the item would lie in the
document; there it is laid over the document and the equal words are counted.

The masks depend on the length of the item. Of items that differ from the text in as many
randomly chosen words as a leak may, they find more than 95 in 100; short items have a seed
for each choice of words that suffices for a leak, so all are found.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.storage import written

#: Which neighbouring words a seed looks at, by the least number of words of the items it is for.
MASKS = {8: ("111", "1101", "1011"), 12: ("11101", "100111", "1010011", "11000101")}

#: Share of an item's words that must stand in their places for a leak.
MIN_OVERLAP = 0.6

#: Seeds of benchmark items (some 60 bytes each) that are broadcast; more are joined by a shuffle.
BROADCAST_SEEDS = 1 << 20

#: Places to verify that are broadcast to the documents; more are joined by a shuffle.
BROADCAST_PLACES = 1 << 20


def _words(text: str) -> Column:
    """Hashes of the words between ASCII white space, in lower case."""
    words = F.split(F.trim(F.translate(F.lower(text), "\t\n\x0b\f\r", "     ")), " +")
    return F.transform(words, lambda word: F.xxhash64(word))


def _least(length: int) -> int:
    """Words of a short item that suffice for a leak."""
    return next(n for n in range(length + 1) if n / length >= MIN_OVERLAP)


def _masks(kind: int) -> tuple[str, ...]:
    """The masks for items of a kind: their length if short, else a key of `MASKS`."""
    return MASKS.get(kind) or tuple("".join("01"[k in chosen] for k in range(kind))
                                    for chosen in itertools.combinations(range(kind), _least(kind)))


def _by_kind(kinds: list[int], value: Callable[[int], Column]) -> Column:
    """`value` of the row's kind."""
    return functools.reduce(lambda cases, kind: cases.when(F.col("kind") == kind, value(kind)), kinds, F)


def _seeds(texts: DataFrame, kinds: list[int], *keys: str) -> DataFrame:
    """keys, at and seed: every mask of the row's kind at every place of its `words`.

    A short item may begin before a text or end after it."""
    def starts(kind: int) -> Column:
        before = 0 if kind in MASKS else kind - _least(kind)
        return F.expr(f"if(size(words) > 0, sequence({-before}, size(words) - 1), array())")

    def seed(kind: int, number: int, mask: str) -> Column:
        seen = [F.expr(f"get(words, at + {k})") for k, bit in enumerate(mask) if bit == "1"]
        return F.when(seen[0].isNotNull() & seen[-1].isNotNull(), F.xxhash64(F.lit(kind), F.lit(number), *seen))

    return (texts.select(*keys, "kind", "words", F.explode(_by_kind(kinds, starts)).alias("at"))
            .select(*keys, "at", F.explode(_by_kind(kinds, lambda kind: F.array(*[
                seed(kind, number, mask) for number, mask in enumerate(_masks(kind))]))).alias("seed"))
            .filter("seed is not null"))


def _leaks_by_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best place of each item in each document: doc_id, text_key, item_id and best (overlap, back)."""
    size = F.size("words")
    kind = functools.reduce(lambda cases, least: cases.when(size >= least, least), sorted(MASKS, reverse=True), F)
    items = (benchmark.filter(r"text rlike '[^ \\t\\n\\x0B\\f\\r]'").groupBy("text").agg(F.min("item_id").alias("item_id"))
             .select("item_id", F.xxhash64("text").alias("item_key"), _words("text").alias("words"))
             .withColumn("kind", kind.otherwise(size)))
    kinds = sorted(row["kind"] for row in items.select("kind").distinct().collect()) or [min(MASKS)]
    item_seeds = written(_seeds(items, kinds, "item_key").withColumnRenamed("at", "item_at"), "benchmark-seeds")
    seeds_join = "broadcast" if item_seeds.count() <= BROADCAST_SEEDS else "merge"

    texts = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    doc_seeds = _seeds(texts.select("doc_id", "text_key", _words("text").alias("words"),
                                    F.explode(F.array(*map(F.lit, kinds))).alias("kind")), kinds, "doc_id", "text_key")
    places = written(doc_seeds.join(item_seeds.hint(seeds_join), "seed")
                     .groupBy(F.col("doc_id").alias("in_id"), F.col("text_key").alias("in_text"), "item_key")
                     .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("starts")), "possible-leaks")
    held = places.agg(F.coalesce(F.sum(F.size("starts")), F.lit(0))).first()[0]
    places = places.hint("broadcast" if held <= BROADCAST_PLACES else "merge")

    equal = F.expr("""size(filter(zip_with(slice(words, greatest(start, 0) + 1, size(item)),
                                           slice(item, greatest(-start, 0) + 1, size(item)), (a, b) -> a = b), x -> x))""")
    best = F.max(F.struct("overlap", (-F.col("start")).alias("back"))).alias("best")
    return (texts.join(places, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_key") == F.col("in_text")))
            .join(items.select("item_key", "item_id", F.col("words").alias("item")), "item_key")
            .select("doc_id", "text_key", "item_id", "item", _words("text").alias("words"), F.explode("starts").alias("start"))
            .withColumn("overlap", equal / F.size("item"))
            .filter(F.col("overlap") >= MIN_OVERLAP).groupBy("doc_id", "text_key", "item_id").agg(best))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start and overlap for every document that contains a benchmark item.

    `docs` has doc_id and text, `benchmark` has item_id and text. An item is in a
    document if at least `MIN_OVERLAP` of its words are there in their places. `start` is
    the index of the item's first word in the document (of its best place, the first on
    a tie), `overlap` the share of equal words. Missing and blank texts on either side
    never match. Of items with equal text the smallest id is reported. Rows of one
    doc_id give one row for each item; other columns are ignored.
    """
    return (_leaks_by_text(docs, benchmark).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.overlap").alias("overlap")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` without a benchmark item in their text.

    Rows that only share a leaking document's id, or lack one like it, stay."""
    leaking = (_leaks_by_text(docs, benchmark)
               .select(F.col("doc_id").alias("__leaking"), F.col("text_key").alias("__text")).distinct())
    same = docs["doc_id"].eqNullSafe(F.col("__leaking")) & (F.xxhash64(docs["text"]) == F.col("__text"))
    return docs.join(leaking, same, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
