"""Classes of near-equal documents: an exact Jaccard join of shingle sets.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of 0.8 or more. The join runs in three steps.

1. Equal sets are one set from here on.
2. Sets that can link are brought together. If the overlap of two sets must be at
   least T, then their first n - T + m shingles, in the order of the hashes, have m in
   common. Of the shingles that a set shares with others there, the m - 1 most common
   ones can be left out, so a passage that very many documents repeat brings few of
   them together. The lists of the others name the blocks in which a set is searched.
3. Within a block, a T-occurrence search over inverted lists finds the links. Two sets
   that meet in several blocks are compared in the first of them only, so each link is
   found, and counted, once.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.components import connected_components
from tablecheck.llm.shingles import shingle_set
from tablecheck.llm.storage import written

#: Least similarity of a link, in percent.
SIMILAR_PERCENT = 80

#: Sets in one search task; larger blocks are searched part against part.
BLOCK_SETS = 4096

#: Bits of a shingle's hash that name its list; a clash only brings more sets together.
LIST_BITS = 48


def least_partner(n: int) -> int:
    """Fewest shingles that a set linked to one of n shingles can have; also their least overlap."""
    return -(-SIMILAR_PERCENT * n // 100)


def spare(n: int) -> int:
    """How many shingles more than needed to meet once a set of n has in its prefix, plus one."""
    return max(1, n // 10)


def prefix(shingles: np.ndarray) -> np.ndarray:
    """The shingles, smallest hashes first, among which linked sets x and y meet `min(spare(x), spare(y))` times."""
    n = len(shingles)
    return shingles[:n - least_partner(n) + spare(n)]


def _sketches(docs: DataFrame) -> DataFrame:
    """One row per document: its set's size n and digest set_id, the lists of its prefix, and how many of
    them it has in common with any linked set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column(2)]
            lists = [(prefix(s) >> np.uint64(64 - LIST_BITS)).astype(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.binary()),
                 pa.array([spare(least_partner(len(s))) for s in sets], pa.int32()),
                 pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *lists]))],
                names=["doc_id", "text_key", "n", "set_id", "common", "lists"])

    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(sketch, "doc_id long, text_key long, n long, set_id binary, common int, lists array<long>")
            .withColumn("row", F.monotonically_increasing_id()))


def _set_id(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _blocks(sketches: DataFrame) -> DataFrame:
    """block and set_id: the blocks in which each set is to be searched, if others are there."""
    entries = sketches.select("row", "common", F.explode("lists").alias("list"))
    shared = (entries.groupBy("list").agg(F.count(F.lit(1)).alias("length"), F.min("row").alias("block"))
              .filter("length > 1"))
    met = (entries.join(shared, "list").groupBy("row", "common")
           .agg(F.sort_array(F.collect_list(F.struct("length", "list", "block"))).alias("lists"))
           .filter("size(lists) >= common")
           .select("row", F.explode(F.expr(
               "array_distinct(transform(slice(lists, 1, size(lists) - common + 1), x -> x.block))")).alias("block")))
    return met.join(sketches.select("row", "set_id"), "row").select("block", "set_id").distinct()


def occurrence_search(sets: list[np.ndarray], copies: np.ndarray,
                      labels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each set, a number that it shares with exactly the sets it is linked to, directly or through
    others, and how many copies the sets have that it is linked to directly.

    Each set is a query for the sets after it, but for those with a label in common. The query's
    longest inverted lists are set aside, as many as still leave one occurrence in the others.
    Those are merged by a heap, and each set that turns up is looked up in the long lists by
    binary search. It is linked if the overlap reaches what the similarity asks for.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    by_list, ends, lengths, entry = _inverted(sets)
    by_label, label_ends, label_lengths, label = _inverted(labels)
    group, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    first, first_label = np.cumsum(sizes) - sizes, np.cumsum([0, *map(len, labels)])
    for query in range(len(sets)):
        apart = np.ones(len(sets), bool)
        for i in label[first_label[query]:first_label[query + 1]].tolist():
            apart[by_label[label_ends[i] - label_lengths[i]:label_ends[i]]] = False
        if not apart[query + 1:].any():
            continue
        mine = entry[first[query]:first[query] + sizes[query]]
        mine = mine[np.argsort(lengths[mine], kind="stable")]
        needed = least_partner(int(sizes[query]))
        lists = [later for i in mine.tolist() if lengths[i] > 1
                 and len(later := _after(by_list[ends[i] - lengths[i]:ends[i]], query))]
        if len(lists) < needed:
            continue
        lists.sort(key=len)
        short, long = lists[:len(lists) - needed + 1], lists[len(lists) - needed + 1:]
        merged = heapq.merge(*(x[apart[x]].tolist() for x in short))
        found = [(i, sum(1 for _ in same)) for i, same in itertools.groupby(merged)]
        ids, overlap = np.array(found, np.int64).reshape(-1, 2).T
        fits = 100 * np.minimum(sizes[ids], sizes[query]) >= SIMILAR_PERCENT * np.maximum(sizes[ids], sizes[query])
        ids, overlap = ids[fits], overlap[fits]
        for left, x in zip(range(len(long), 0, -1), long):
            possible = overlap + left >= needed
            if not possible.all():
                ids, overlap = ids[possible], overlap[possible]
            if not len(ids):
                break
            at = np.searchsorted(x, ids)
            overlap = overlap + (x[np.minimum(at, len(x) - 1)] == ids)
        linked = ids[100 * overlap >= SIMILAR_PERCENT * (sizes[ids] + sizes[query] - overlap)]
        links[query] += copies[linked].sum()
        links[linked] += copies[query]
        if (group[linked] != group[query]).any():
            joined = np.unique(np.append(group[linked], group[query]))
            group[np.isin(group, joined)] = joined[0]
    return group, links


def _inverted(sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The numbers of the sets that hold each value, value after value; where each value's end and how many
    they are; and the place of each set's values among these, set after set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, entry = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.bincount(entry)
    return owner[np.argsort(entry, kind="stable")], np.cumsum(lengths), lengths, entry  # numbers ascend within a value


def _after(ids: np.ndarray, query: int) -> np.ndarray:
    return ids[np.searchsorted(ids, query, "right"):]


def _links(docs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """a, b and links: edges between set_ids that connect every class of linked, different sets, and
    parts of the number of documents with other sets that those of set `a` are linked to."""
    members = written(_blocks(sketches), "search-blocks")
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    members = members.join(sizes, "block")
    tasks = (members.withColumn("parts", F.ceil(F.col("sets") / BLOCK_SETS).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("set_id", "block", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))

    # Only the texts of sets with company travel, one for each set.
    chosen = (members.groupBy("set_id").agg(F.collect_list("block").alias("blocks")).join(sets, "set_id")
              .select("set_id", "blocks", "copies", F.col("first.doc_id").alias("of_id"), F.col("first.text_key").alias("of_key")))
    texts = (docs.select("doc_id", "text").join(
        chosen, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_key")))
        .select("set_id", "blocks", "copies", "text").dropDuplicates(["set_id"]))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, block = rows["set_id"].to_numpy(), rows["block"].iat[0]
        # Sets that also meet in an earlier block, or within a part, are compared there.
        labels = [np.asarray(b, np.int64) for b in rows["blocks"]]
        labels = [b[b < block] for b in labels]
        if rows["low"].iat[0] < rows["high"].iat[0]:
            labels = [np.append(b, -1 - part) for b, part in zip(labels, rows["part"])]
        group, links = occurrence_search([shingle_set(t) for t in rows["text"]], rows["copies"].to_numpy(), labels)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]], "links": links[linked]})

    return (tasks.join(texts, "set_id").groupBy("block", "low", "high")
            .applyInPandas(search, "a binary, b binary, links long"))


def _classes(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """One row per different set: set_id, its class, its first document, and how many documents each of its
    documents is linked to."""
    sets = written(sketches.filter("set_id is not null").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")), "shingle-sets")
    links = written(_links(docs, sketches, sets), "links")
    others = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("others"))
    component = connected_components(links).withColumnRenamed("node", "set_id")
    return (sets.join(others, "set_id", "left").join(component, "set_id", "left")
            .select("set_id", F.coalesce("component", "set_id").alias("class"), "first",
                    (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every document.

    `component_id` is the smallest doc_id that links lead to, the document's own
    included; `n_links` counts the other documents that it is linked to directly, copies
    included. Texts that are missing or without words have no shingles and link with
    nothing. Repeated rows and ids stay; a document without an id takes the class's
    id; other columns are ignored.
    """
    sketches = written(_sketches(docs), "shingle-sketches")
    sets = written(_classes(docs, sketches), "classes")
    smallest = sets.groupBy("class").agg(F.min("first.doc_id").alias("smallest"))
    of_set = sets.join(smallest, "class").select("set_id", "smallest", "n_links")
    return sketches.join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without all but one document of each class: the one with the smallest doc_id.

    Documents without words all stay. Rows that repeat both id and text count as one.
    """
    sketches = written(_sketches(docs), "shingle-sketches")
    kept = (_classes(docs, sketches).groupBy("class").agg(F.min("first").alias("first"))
            .select("first.doc_id", "first.text_key")
            .unionByName(sketches.filter("set_id is null").select("doc_id", "text_key")))
    of = [F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), F.xxhash64("text")]
    keys = ["__id", "__no_id", "__text"]
    kept = kept.select(of[0].alias(keys[0]), of[1].alias(keys[1]), F.col("text_key").alias(keys[2]))
    return (docs.withColumns(dict(zip(keys, of))).join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
