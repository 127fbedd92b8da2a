"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of each source are the leaves of a tree of digests, and the trees' tops are the
leaves of one more tree. A tree is cut into blocks of 4,096 neighbouring nodes. Going
up, each block is reduced to one node; going down, each block is cogrouped with the nodes
outside it that its proofs need, so no task holds more than a block, however large a
source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.storage import written

#: Neighbouring nodes that share a parent, and levels of the tree inside a block.
FAN_IN, BLOCK_LEVELS = 16, 3
BLOCK = FAN_IN ** BLOCK_LEVELS

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

_NODE = "tree string, place long, size long, node string"
_PATH = "path array<struct<before:string,after:string>>"

Siblings = tuple[str, str]  # digests before and after a node in its run, joined


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the values, each with its length in front, so that no two rows read alike; a missing one is a dash."""
    parts = [F.when(F.col(c).isNull(), "-").otherwise(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"),
                                                              F.lit(":"), F.col(c).cast("string"))) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes and those above them, up to the block's top, or the tree's if it lies in one block."""
    levels = [nodes]
    while len(levels) <= BLOCK_LEVELS and (size > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN_IN])) for i in range(0, len(below), FAN_IN)])
    return levels


def _paths(levels: list[list[str]], outer: list[Siblings]) -> Iterator[list[Siblings]]:
    """The siblings of each lowest node and of all nodes above it, up to the root."""
    above = [outer]
    for level in reversed(levels[:-1]):
        above = [[("".join(level[i - i % FAN_IN:i]), "".join(level[i + 1:i - i % FAN_IN + FAN_IN])), *above[i // FAN_IN]]
                 for i in range(len(level))]
    yield from above


def fold(node: str, path: list[Siblings]) -> str:
    """The root that a node and its siblings lead to."""
    for before, after in path:
        node = digest(before + node + after)
    return node


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with their place in their tree, from 0 in the given order, and the tree's size.

    Sorted partitions are counted by tree and the counts added up, so a large tree is
    never in one task."""
    ranked = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumns({"part": F.spark_partition_id(), "position": F.monotonically_increasing_id()}), "merkle-order")
    parts = Window.partitionBy("tree").orderBy("part")
    whole = Window.partitionBy("tree")
    counts = (ranked.groupBy("tree", "part").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "part", "first", F.sum("n").over(whole).alias("size"),
                      (F.sum("n").over(parts) - F.col("n")).alias("earlier")))
    return (ranked.join(counts, ["tree", "part"])
            .withColumn("place", F.col("position") - F.col("first") + F.col("earlier")).drop("part", "position", "first", "earlier"))


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long").alias("block")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The block tops of `nodes`, the tops of those, and so on to one node for each tree."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _levels(block.sort_values("place")["node"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // BLOCK)], "node": [top]})

    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        lower = tiers[-1].select("tree", "place", "size", "node")
        tiers.append(written(lower.groupBy("tree", _block()).applyInPandas(reduce, _NODE), "merkle-nodes"))
    return tiers[1:]


def _with_outer(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """`finish(block, levels, outer)` of each block of `nodes` next to its row of `outer`."""
    def both(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return finish(block, _levels(block["node"].tolist(), int(block["size"].iloc[0])), above.iloc[0])

    return (nodes.withColumn("block", _block()).groupBy("tree", "block")
            .cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(both, schema))


def _siblings(path) -> list[Siblings]:
    return [(step["before"], step["after"]) for step in path]


def _descended(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Path to the root of each node of the lowest tier, from the paths of the highest one's."""
    def finish(block: pd.DataFrame, levels: list[list[str]], above: pd.Series) -> pd.DataFrame:
        paths = [[{"before": b, "after": a} for b, a in path] for path in _paths(levels, _siblings(above["path"]))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "path": paths})

    for tier in reversed(tiers[:-1]):
        outer = _with_outer(tier, outer, finish, f"tree string, place long, {_PATH}")
    return outer


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Manifest and proof of each row of `leaves`: doc_id, source, leaf and present, the digest that the row has now.

    Within a source, leaves stand by doc_id, equal ids by digest; sources stand in byte
    order, a missing one first. Every 16 neighbours, or fewer at the end, have the digest
    of their joined digests above them, until one is left: `subroot`, and over all sources
    `root`. `proof_sha256` is the digest of all siblings from the leaf to the root,
    `folded_root` the root that `present` and these siblings lead to, and `verified` tells
    whether it is the true one. Repeated rows are separate leaves; an empty table gives an
    empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = written(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "present"), "merkle-leaves")
    nodes = written(_placed(rows, "doc_id", "node"), "merkle-places")
    tiers = _tiers(nodes)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    sources = written(_placed(subroots, "source"), "merkle-sources")
    tops = _tiers(sources)
    root = tops[-1].select("tree", "place", F.array().cast(_PATH.removeprefix("path ")).alias("path"))
    paths = _descended([sources.select("tree", "place", "size", "node"), *tops], root)
    outer = (sources.select("place", "node", "source").join(paths.select("place", "path"), "place")
             .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path"))
    known = (sources.select("tree", "source", F.col("node").alias("subroot"))
             .join(tops[-1].select("tree", F.col("node").alias("root")), "tree")
             .select(F.col("source").alias("tree"), "subroot", "root"))
    outer = _descended(tiers, outer).join(known, "tree")

    def finish(block: pd.DataFrame, levels: list[list[str]], above: pd.Series) -> pd.DataFrame:
        proofs, folded = [], []
        for present, path in zip(block["present"], _paths(levels, _siblings(above["path"]))):
            proofs.append(digest("".join(side for step in path for side in step)))
            folded.append(fold(present, path))
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == above["root"] for f in folded]})

    return _with_outer(nodes, outer, finish, f"doc_id {dict(leaves.dtypes)['doc_id']}, leaf string, subroot string, root string, "
                                             "proof_sha256 string, folded_root string, verified boolean")


def document_manifest(docs: DataFrame, present_text: Column | None = None) -> DataFrame:
    """`prove_rows` for documents, whose text may have become `present_text` since the manifest was made."""
    leaf = row_digest(LEAF_COLUMNS)
    if present_text is None:
        return prove_rows(docs.select("doc_id", "source", leaf.alias("leaf")).withColumn("present", F.col("leaf")))
    changed = docs.select(*LEAF_COLUMNS, present_text.alias("now"))
    now = row_digest([*LEAF_COLUMNS[:-1], "now"])
    return prove_rows(changed.select("doc_id", "source", leaf.alias("leaf"),
                                     F.when(F.col("now").eqNullSafe(F.col("text")), leaf).otherwise(now).alias("present")))
