"""Exact top-k search by inner product with one KD-tree per shard of the vectors.

Each tree splits at medians and keeps the tight bounding box of every node. A
query walks the tree best box first and stops when the best remaining box cannot
reach its kth score. That kth score travels: every query first searches one home
shard, and its kth score there bounds the walk through all other shards.

Trees compute in doubles. Vectors with components too large for exact sums are kept out of
them: doubles only narrow down which of these can be among the best, whole numbers decide.
"""

from __future__ import annotations

import heapq
import math
import operator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.storage import written

#: Vectors in one tree.
SHARD_ROWS = 8192

#: Queries that meet one tree in one task.
BLOCK_QUERIES = 4096

LEAF_ROWS = 128

#: Whole numbers up to here are exact as doubles.
EXACT = 1 << 53

#: Range of a score.
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

#: Stands for a missing id within tasks; it sorts after all others.
NO_ID = np.iinfo(np.int64).max


class KdTree:
    """Median-split tree over integer vectors, held in flat arrays."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.low, self.high, self.span, self.children = [], [], [], []
        stack = [(0, len(points), -1)]
        while stack:
            start, end, parent = stack.pop()
            rows = self.order[start:end]
            low, high = points[rows].min(axis=0), points[rows].max(axis=0)
            node = len(self.span)
            self.low.append(low)
            self.high.append(high)
            self.span.append((start, end))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            axis = int(np.argmax(high - low))
            if end - start > LEAF_ROWS and high[axis] > low[axis]:
                middle = (end - start) // 2
                self.order[start:end] = rows[np.argpartition(points[rows, axis], middle)]
                stack += [(start, start + middle, node), (start + middle, end, node)]
        self.points = points[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that a point of each node's box can have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bound: np.ndarray, ids: np.ndarray, rows: np.ndarray, own_row: int,
               k: int, floor: float) -> list[tuple[float, int]]:
        """The best k of (score, -id), without the query's own row and nothing below `floor`.

        `ids` and `rows` are in tree order.
        """
        best: list[tuple[float, int]] = []
        frontier = [(-bound[0], 0)]
        while frontier and -frontier[0][0] >= floor:
            _, node = heapq.heappop(frontier)
            if self.children[node]:
                for child in self.children[node]:
                    if bound[child] >= floor:
                        heapq.heappush(frontier, (-bound[child], child))
                continue
            start, end = self.span[node]
            scores = self.points[start:end] @ query
            for i in np.flatnonzero(scores >= floor).tolist():
                if rows[start + i] == own_row or scores[i] < floor:
                    continue
                found = (float(scores[i]), -int(ids[start + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
                if len(best) == k:
                    floor = max(floor, best[0][0])
        return best


def _search_large(points: np.ndarray, query: np.ndarray, ids: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
    """The best k of (score, -id) and none below `floor`, for components of any size."""
    inexact, asked = points.astype(np.float64), query.astype(np.float64)
    scores = inexact @ asked
    error = (np.abs(inexact) @ np.abs(asked)) * (len(query) + 4) * 2.0 ** -52
    if len(scores) > k:
        floor = max(floor, np.partition(scores - error, -k)[-k])
    floor = min(floor, float(HIGHEST)) * (1 - np.sign(floor) * 2.0 ** -50) if np.isfinite(floor) else floor
    numbers = query.tolist()
    # All scores below the range are equal, so none of them can be ruled out by its size.
    possible = np.flatnonzero(scores + error >= floor) if floor > LOWEST else range(len(scores))
    found = [(max(LOWEST, min(HIGHEST, sum(map(operator.mul, points[i].tolist(), numbers)))), -int(ids[i])) for i in possible]
    return heapq.nlargest(k, found)


def _search_shard(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found: list[tuple[int, int, int]] = []
    if len(points) and len(queries):
        vectors, asked = np.stack(points["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
        most = math.isqrt(EXACT // vectors.shape[1])
        large, asks_large = (((x > most) | (x < -most)).any(axis=1) for x in (vectors, asked))
        ids, rows = points["vec_id"].to_numpy(), points["row"].to_numpy()
        if not large.all():
            found += _search_tree(vectors[~large], ids[~large], rows[~large], asked[~asks_large], queries[~asks_large], k)
        for query, row, floor, all_points in zip(asked, queries["row"], queries["floor"], asks_large):
            if all_points or large.any():
                these = (large | all_points) & (rows != row)
                found += [(row, -vec_id, score) for score, vec_id in _search_large(vectors[these], query, ids[these], k, floor)]
    return pd.DataFrame(found, columns=["row", "vec_id", "score"]).astype("int64")


def _search_tree(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, asked: np.ndarray, queries: pd.DataFrame,
                 k: int) -> list[tuple[int, int, int]]:
    found: list[tuple[int, int, int]] = []
    tree = KdTree(points.astype(np.float64))
    ids, rows = ids[tree.order], rows[tree.order]
    for start in range(0, len(queries), 256):
        block, vectors = queries.iloc[start:start + 256], asked[start:start + 256].astype(np.float64)
        for query, bound, row, floor in zip(vectors, tree.bounds(vectors), block["row"], block["floor"]):
            found += [(row, -vec_id, int(score))
                      for score, vec_id in tree.search(query, bound, ids, rows, row, k, floor)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the k largest inner products of each query row.

    `vectors` has vec_id and vector (array<long>). Every row but the query's own is
    a candidate; ties go to the smaller id, missing ids last. Vectors are compared
    with those of their own length. Missing vectors and those with missing components
    take no part. Scores beyond the range of a long count as its limit. Repeated rows are
    candidates, and queries, of their own; a query with fewer than k candidates returns them all.
    """
    usable = vectors.filter("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    rows = written(usable.select(F.coalesce("vec_id", F.lit(int(NO_ID))).alias("vec_id"), "vector",
                                 F.coalesce(is_query, F.lit(False)).alias("is_query"),
                                 F.size("vector").alias("length"),
                                 F.monotonically_increasing_id().alias("row")), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(asked / BLOCK_QUERIES))

    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    queries = (rows.filter("is_query").drop("is_query")
               .withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int")))
    place = ["length", "shard", "block"]
    points = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asking: DataFrame) -> DataFrame:
        def one(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return _search_shard(left, right, k)
        asked_columns, point_columns = [*place, "row", "vector", "floor"], [*place, "vec_id", "row", "vector"]
        return (points.select(*point_columns).toDF(*point_columns).groupBy(*place)
                .cogroup(asking.select(*asked_columns).toDF(*asked_columns).groupBy(*place))
                .applyInPandas(one, "row long, vec_id long, score long"))

    home = written(search(queries.withColumn("floor", F.lit(float("-inf")))), "home-shard-scores")
    floors = home.groupBy("row").agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("floor"))
    elsewhere = (queries.join(floors, "row", "left").withColumn("home", F.col("shard"))
                 .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                 .filter("shard != home"))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(search(elsewhere))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(queries.select("row", F.col("vec_id").alias("query_id")), "row")
            .select("query_id", "rank", F.expr(f"nullif(vec_id, {NO_ID})").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding, on components in steps of 1/256."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    steps = F.expr("""if(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')),
                         transform(embedding, x -> floor(256 * double(x))), null)""")
    return top_k(embeddings.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)
