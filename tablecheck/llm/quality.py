"""Document quality by histogram gradient-boosted trees over document statistics.

Spark computes the statistics of each document; the trees are fitted on a bounded
sample of labelled documents, flattened into arrays, and walked for whole batches
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.llm.storage import hash_share, id_remainder

#: Labelled documents that the trees are fitted on, about.
SAMPLE_DOCUMENTS = 20_000

#: Sizes of the model: trees, their depth, histogram bins of a statistic.
TREES, DEPTH, BINS = 60, 4, 64

LEARNING_RATE, LEAF_PENALTY, MIN_LEAF_WEIGHT = 0.2, 1.0, 1.0

STATISTICS = ["log_bytes", "log_words", "word_bytes", "distinct_words", "log_lines", "distinct_lines", "upper", "digits",
              "spaces", "stops", "other_signs", "non_ascii", "commonest_byte", "entropy", "words_ending_in_signs",
              "capital_words"]

_BYTES = np.arange(256)
_STOPS = np.isin(_BYTES, list(b".,;:'\"-()?"))
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b" \t\n\r\x0b\x0c")), _STOPS,
    (_BYTES > 32) & (_BYTES < 127) & ~np.char.isalnum(np.array([chr(b) for b in _BYTES])) & ~_STOPS,
    _BYTES >= 128]).astype(np.float64)


def statistics(text: str | None) -> list[float]:
    """The numbers in `STATISTICS` for one text; all are 0 for a missing or empty one."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts[counts > 0] / len(data)
    words, lines = data.split(), data.split(b"\n")
    n_words = max(1, len(words))
    distinct = set(words)
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words, len(distinct) / n_words, np.log1p(len(lines)),
            len(set(lines)) / len(lines), *(_CLASSES @ counts / len(data)), shares.max(), -(shares @ np.log(shares)),
            sum(not w[-1:].isalnum() and w[-1] < 128 for w in distinct) / max(1, len(distinct)),
            sum(map(bytes.isupper, distinct)) / max(1, len(distinct))]


class BoostedTrees:
    """Binary classifier of complete trees, stored level by level in flat arrays."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray, base: float) -> None:
        self.feature, self.threshold, self.leaf, self.base = feature, threshold, leaf, base

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        margin = self.base + self.leaf[trees, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit the trees to rows `x` with labels `y` (0 or 1) by second-order boosting.

    Without rows, or with one label only, the trees are flat and give the label's
    smoothed share.
    """
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, leaves))
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(feature, threshold, leaf, float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    n_features = x.shape[1]
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T  # (feature, border)
    binned = np.stack([np.searchsorted(edges[f], x[:, f], "left") for f in range(n_features)], axis=1)
    offsets = binned + np.arange(n_features) * BINS
    margin = np.full(len(y), model.base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)  # within its level
        for level in range(DEPTH):
            width = 2 ** level
            cells = (node[:, None] * (n_features * BINS) + offsets).ravel()
            shape = (width, n_features, BINS)
            g = np.bincount(cells, np.repeat(slope, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(cells, np.repeat(weight, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + LEAF_PENALTY) + (total_g - g) ** 2 / (total_h - h + LEAF_PENALTY)
                    - total_g ** 2 / (total_h + LEAF_PENALTY))
            gain[(h < MIN_LEAF_WEIGHT) | (total_h - h < MIN_LEAF_WEIGHT)] = 0
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            split_feature, border = np.divmod(best, BINS - 1)
            useful = gain[np.arange(width), split_feature, border] > 1e-9
            at = width - 1 + np.arange(width)
            feature[tree, at] = split_feature
            threshold[tree, at] = np.where(useful, edges[split_feature, border], np.inf)
            right = useful[node] & (binned[np.arange(len(y)), split_feature[node]] > border[node])
            node = 2 * node + right
        leaf[tree] = (LEARNING_RATE * np.bincount(node, slope, leaves)
                      / (np.bincount(node, weight, leaves) + LEAF_PENALTY))
        margin += leaf[tree, node]
    return model


def document_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns `keep` and each document's statistics as array<double> `x`."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(0)], np.float64).reshape(-1, len(STATISTICS))
            ends = np.arange(0, x.size + 1, len(STATISTICS), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(ends, x.ravel())],
                                             names=[*keep, "x"])

    rows = docs.select("text", *keep)
    x = T.StructField("x", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(compute, T.StructType([*rows.schema.fields[1:], x]))


def learn_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit the classifier to documents with labels (doc_id, quality).

    Uses a sample of about `SAMPLE_DOCUMENTS` labelled ids, chosen by hash. An id with
    contradicting labels counts by their majority (1 on a tie); rows without an id or
    label teach nothing; equal documents of one id count once.
    """
    labels = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg((F.avg("quality") >= 0.5).cast("double").alias("label")))
    share = SAMPLE_DOCUMENTS / max(1, labels.count())
    sample = labels.filter(hash_share("doc_id") < share)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by the sample's size
    rows = document_statistics(labelled, "doc_id", "label").distinct().toPandas().sort_values(["doc_id", "label"])
    x = np.array([*map(list, rows["x"])], np.float64).reshape(-1, len(STATISTICS))
    return fit(x, rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: BoostedTrees, *keep: str) -> DataFrame:
    """The columns `keep` and `score`, from 0 to 1, of every document.

    Only the text is looked at; a missing text is scored like an empty one. Repeated
    rows stay; an empty table gives an empty result.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers
    rows = docs.select("text", *keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(0)], np.float64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(trees.value.predict(x))],
                                             names=[*keep, "score"])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields[1:], T.StructField("score", T.DoubleType())]))


def good_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """The rows of `docs` that the model finds good (score of 0.5 or more), with all their columns."""
    whole = docs.select("text", F.struct("*").alias("document"))
    return score_quality(whole, model, "document").filter("score >= 0.5").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(id_remainder("doc_id", 3) != 1)
    return score_quality(docs, learn_quality(docs, labels), "doc_id").select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
