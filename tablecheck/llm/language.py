"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent letter sequences of one
to three characters. A document gets the language whose profile is nearest by the
out-of-place distance: how far each of the document's own most frequent sequences
is from its place in the profile.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.storage import hash_share, id_remainder

#: Sequences in a profile; the same number is taken from a document.
PROFILE_SIZE = 300

#: Documents of each language that its profile is learned from, about.
SAMPLE_PER_LANGUAGE = 4000

#: Prediction for texts without a letter.
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def ngram_codes(text: str) -> np.ndarray:
    """All sequences of one to three characters of the text's words, as numbers of 21 bits a character.

    Letters are in lower case, and everything between two words is one space.
    """
    words = _NO_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, words)):  # signs such as ² are left in words, but are no letters
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]])


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(starts, append=len(codes))


def most_frequent(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent sequences in order; ties go to the smaller code."""
    distinct, counts = _counted(codes)
    if len(distinct) > size:
        keep = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        distinct, counts = distinct[keep], counts[keep]
    return distinct[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranks of each language's sequences, looked up for all languages at once."""

    def __init__(self, ranked: dict[str, list[int]]) -> None:
        self.languages = sorted(ranked)
        self.codes = np.unique(np.concatenate([np.empty(0, np.int64), *map(np.array, ranked.values())]).astype(np.int64))
        self.ranks = np.full((len(self.codes) + 1, len(ranked)), -1, np.int32)  # the last row: in no profile
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.codes, ranked[language]), column] = np.arange(len(ranked[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and closeness from 0 to 1; ties go to the first in alphabetical order."""
        codes = ngram_codes(text or "")
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        top = most_frequent(codes)
        at = np.searchsorted(self.codes, top)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != top] = len(self.codes)
        ranks = self.ranks[at]
        moved = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        nearest = int(np.argmin(moved))
        return self.languages[nearest], 1 - float(moved[nearest]) / (PROFILE_SIZE * len(top))


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles from rows of doc_id, text and lang; rows without text or lang teach nothing.

    About `SAMPLE_PER_LANGUAGE` documents of each language are used, chosen by a hash
    of id and text.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    rows = dict(labelled.groupBy("lang").count().collect())  # one row for each language
    if not rows:
        return Profiles({})
    share = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    sample = labelled.filter(hash_share("doc_id", "text") < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language = defaultdict(list)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                by_language[lang].append(ngram_codes(text))
            for lang, codes in by_language.items():
                distinct, counts = _counted(np.concatenate(codes)) if any(map(len, codes)) else (np.empty(0, int),) * 2
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(distinct), pa.string()),
                                                  "code": pa.array(distinct, pa.int64()),
                                                  "n": pa.array(counts, pa.int64())})

    totals = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    ranked: dict[str, list[int]] = defaultdict(list)
    for row in totals.withColumn("place", place).filter(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect():
        ranked[row["lang"]].append(row["code"])
    return Profiles(ranked)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone.

    Texts that are missing or without a letter, and all texts if no language was
    learned, are `UNDETERMINED` with score 0. Repeated rows stay; other columns are
    ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(profiles)  # PROFILE_SIZE numbers for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.predict(t.as_py()) for t in batch.column(1)]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn_profiles(docs.filter(id_remainder("doc_id", 5) != 0))
    return identify_languages(docs, profiles).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
