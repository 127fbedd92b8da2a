"""Toxicity by a convolutional text classifier: word embeddings, filters and max pooling.

Words are hashed into a table of embeddings. Filters over one, two and three
neighbouring words slide over the whole text, and the strongest answer of each filter
decides, so a single insult counts in a text of any length. The network learns from all
labelled documents: tasks train it on a part each, and their changes are averaged. A fifth
of the labelled documents is kept back to calibrate scores and thresholds by language.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.llm.shingles import word_hashes
from tablecheck.llm.storage import id_remainder, written
from tablecheck.operators.membership import fits_broadcast

#: Texts that one task trains the network on, about, and tasks that add up what the others changed.
PART_TEXTS, SUMS = 8_000, 2

#: Hashed words, size of an embedding, words that a filter looks at, filters of each width.
BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 15, 16, (1, 2, 3), 16

#: Passes over the first part and least steps on it; texts in a step, step length, pull towards 0.
EPOCHS, MIN_STEPS, BATCH, LEARNING_RATE, DECAY = 4, 300, 32, 0.05, 5e-3

#: Labelled documents that every task may be given; each takes some 20 bytes.
LABEL_LIMIT = 1 << 22

#: Share of the words that a training step doesn't see, so that no single one is relied on.
HIDDEN_SHARE = 0.5

#: One in so many labelled texts is kept back to calibrate scores and thresholds; toxic ones among
#: them that a language needs for a threshold of its own; log odds are counted in such steps.
KEPT_BACK, MIN_TOXIC, MARGIN_STEP = 5, 20, 0.01

#: Score from which a text counts as toxic where its language has no threshold.
THRESHOLD = 0.3

#: Words that are looked at in one step; bounds the memory that a long text takes.
STEP_WORDS = 1 << 15

_PAD = BUCKETS  # the empty place after a text's last word
_SIGNS_TO_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of each word, ASCII signs removed and A-Z in lower case."""
    plain = (text or "").encode("utf-8", "replace").translate(_SIGNS_TO_SPACES).decode("utf-8", "replace")
    return (word_hashes(plain) % np.uint64(BUCKETS)).astype(np.int32)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each followed by empty places; where each begins; and places whose view reaches the next text."""
    gap = np.full(max(WIDTHS), _PAD, np.int32)
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts)])
    crossing = (starts[1:, None] - np.arange(1, max(WIDTHS))).ravel()
    return np.concatenate([part for t in texts for part in (t, gap)]), starts[:-1], np.sort(crossing)


class TextNetwork:
    """Embeddings, filters over neighbouring words, max pooling and a logistic output."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.embedding[_PAD] = 0
        self.filters = [random.normal(0, (DIMENSIONS * width) ** -0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32)
                        for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = random.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.base = 0.0

    def answers(self, words: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
        """What each filter answers at every place but the last few, which have too few words after them."""
        if table is None:
            distinct, words = np.unique(words, return_inverse=True)
            table = self.word_table(distinct)
        places = len(words) - max(WIDTHS) + 1
        looked_up = table[words]
        out = np.zeros((places, len(WIDTHS) * FILTERS), np.float32)
        column = 0
        for i, width in enumerate(WIDTHS):
            for k in range(width):
                out[:, i * FILTERS:(i + 1) * FILTERS] += looked_up[k:k + places, column:column + FILTERS]
                column += FILTERS
        return out

    def word_table(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        """What each word adds to the answers of each filter at each of its places."""
        return self.embedding[buckets] @ np.concatenate([f for width in self.filters for f in width], axis=1)

    def strongest(self, texts: list[np.ndarray], table: np.ndarray | None = None) -> np.ndarray:
        """The strongest answer of each filter in each text; `table` is `word_table()` if it is at hand."""
        if not texts:
            return np.zeros((0, len(self.bias)), np.float32)
        words, starts, crossing = _joined(texts)
        pooled = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        places = len(words) - max(WIDTHS) + 1
        for begin in range(0, places, STEP_WORDS):
            end = min(places, begin + STEP_WORDS)
            answers = self.answers(words[begin:end + max(WIDTHS) - 1], table)
            answers[crossing[np.searchsorted(crossing, begin):np.searchsorted(crossing, end)] - begin] = -np.inf
            first, last = np.searchsorted(starts, [begin, end - 1], "right") - 1
            inside = np.maximum(starts[first:last + 1] - begin, 0)
            pooled[first:last + 1] = np.maximum(pooled[first:last + 1], np.maximum.reduceat(answers, inside, axis=0))
        return np.maximum(pooled + self.bias, 0)

    def margins(self, texts: list[np.ndarray], table: np.ndarray | None = None) -> np.ndarray:
        """Log odds that each text is toxic."""
        return self.strongest(texts, table).astype(np.float64) @ self.output + self.base

    def predict(self, texts: list[np.ndarray], table: np.ndarray | None = None) -> np.ndarray:
        """Probability that each text is toxic."""
        return _probability(self.margins(texts, table))

    def best_places(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter answers strongest in each text, and what it answers there."""
        distinct, words = np.unique(words, return_inverse=True)
        table, filters = self.word_table(distinct), np.arange(len(self.bias))
        best = np.zeros((len(starts), len(filters)), np.int64)
        strongest = np.full(best.shape, -np.inf, np.float32)
        for i, (start, end) in enumerate(zip(starts, ends)):
            for begin in range(start, end, STEP_WORDS):
                answers = self.answers(words[begin:min(end, begin + STEP_WORDS) + max(WIDTHS) - 1], table)
                at = answers.argmax(axis=0)
                better = answers[at, filters] > strongest[i]
                best[i, better], strongest[i, better] = begin + at[better], answers[at, filters][better]
        return best, strongest

    def calibrate(self, margins: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Stretch and shift the log odds so that they fit texts that the network hasn't seen; the new log odds.

        `clean` and `toxic` are the numbers of such texts with each of `margins`."""
        if not clean.sum() or not toxic.sum():
            return margins
        x = np.stack([margins, np.ones(len(margins))], axis=1)
        start = scale = np.array([1.0, 0.0])

        def loss(scale: np.ndarray) -> float:
            return (clean + toxic) @ np.logaddexp(0, x @ scale) - toxic @ (x @ scale) + ((scale - start) ** 2).sum() / 2

        for _ in range(20):  # Newton's method, held near the present scale where the texts say little
            p = _probability(x @ scale)
            slope = x.T @ (toxic - (clean + toxic) * p) + start - scale
            step = np.linalg.solve((x * ((clean + toxic) * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
            scale = min((scale + step * 0.5 ** i for i in range(20)), key=loss)  # a whole step can go too far
        stretch = max(float(scale[0]), 0.01)
        self.output, self.base = (self.output * stretch).astype(np.float32), self.base * stretch + float(scale[1])
        return margins * stretch + float(scale[1])


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


class _Steps:
    """Steps against a slope, each number with its own rate, which falls with its past slopes."""

    def __init__(self, values: np.ndarray) -> None:
        self.values, self.past = values, np.full_like(values, 1e-6)

    def take(self, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.past[rows] += slope ** 2
        self.values[rows] -= LEARNING_RATE * (slope / np.sqrt(self.past[rows]) + DECAY * self.values[rows])


class Training:
    """A network in training, with the past slopes of its numbers."""

    def __init__(self) -> None:
        self.model = model = TextNetwork()
        self.base = _Steps(np.zeros(1, np.float32))
        self.embedding, self.output, self.bias = _Steps(model.embedding), _Steps(model.output), _Steps(model.bias)
        self.filters = [_Steps(f) for f in model.filters]

    def _arrays(self) -> list[np.ndarray]:
        return [a for s in (self.base, self.embedding, self.output, self.bias, *self.filters) for a in (s.values, s.past)]

    def numbers(self) -> np.ndarray:
        """All weights and past slopes in one array."""
        return np.concatenate([a.ravel() for a in self._arrays()])

    def set_numbers(self, numbers: np.ndarray) -> None:
        arrays = self._arrays()
        for a, new in zip(arrays, np.split(numbers, np.cumsum([a.size for a in arrays])[:-1])):
            a[:] = new.reshape(a.shape)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, passes: int, seed: int) -> None:
        """Go `passes` times over texts (word buckets) and their labels (0 or 1)."""
        model, random = self.model, np.random.default_rng(seed)
        for _ in range(passes):
            order = random.permutation(len(texts))
            for batch in np.array_split(order, max(1, len(order) // BATCH)):
                words, starts, _ = _joined([texts[i] for i in batch])
                words = np.where(random.random(len(words)) < HIDDEN_SHARE, _PAD, words)
                best, answers = model.best_places(words, starts, np.append(starts[1:], len(words)) - max(WIDTHS) + 1)
                pooled = np.maximum(answers + model.bias, 0)
                error = (_probability(pooled @ model.output + self.base.values) - labels[batch]).astype(np.float32)
                slope = error[:, None] * model.output * (pooled > 0)
                self.output.take(error @ pooled / len(batch))
                self.bias.take(slope.mean(axis=0))
                self.base.values -= LEARNING_RATE * error.mean()
                touched, changes = [], []
                for i, steps in enumerate(self.filters):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    seen = words[best[:, own][None] + np.arange(WIDTHS[i])[:, None, None]]  # (place, text, filter)
                    touched.append(seen.ravel())
                    changes.append(np.einsum("bf,kdf->kbfd", slope[:, own], steps.values).reshape(-1, DIMENSIONS))
                    steps.take(np.einsum("bf,kbfd->kdf", slope[:, own], model.embedding[seen]) / len(batch))
                rows, where = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(rows), DIMENSIONS), np.float32)
                np.add.at(total, where, np.concatenate(changes) / len(batch))
                self.embedding.take(total[rows != _PAD], rows[rows != _PAD])
        model.base = float(self.base.values[0])


def language_thresholds(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray, langs: np.ndarray) -> dict[str, float]:
    """For each language with enough toxic texts, the score that tells the labels apart best (by F1).

    `clean` and `toxic` are the numbers of texts of the language with the score."""
    thresholds = {}
    for lang in sorted(set(langs[toxic > 0])):
        own = langs == lang
        if toxic[own].sum() < MIN_TOXIC:
            continue
        order = np.argsort(-scores[own], kind="stable")
        score, found = scores[own][order], np.cumsum(toxic[own][order])
        f1 = 2 * found / (np.cumsum((clean + toxic)[own][order]) + found[-1])
        f1[:-1][score[:-1] == score[1:]] = 0  # equal scores fall on one side
        thresholds[lang] = float(score[f1.argmax()])
    return thresholds


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """words (the word buckets of a text, two bytes each), place (their hash), lang and label of all labelled documents.

    An id with contradicting labels counts by their majority (1 on a tie); rows without
    an id or label teach nothing; equal texts count once, with the smallest id's label."""
    labels = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg((F.avg("toxic") >= 0.5).cast("int").alias("label")))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([word_buckets(t.as_py()).astype(np.uint16).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], names=["words", "lang", "doc_id"])

    # Labels move to the texts. Where they are too many for that, the buckets move, which take a third of the text's bytes.
    if fits_broadcast(labels, LABEL_LIMIT):
        labels = F.broadcast(labels)
    words = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang"), "doc_id").mapInArrow(
        buckets, "words binary, lang string, doc_id " + dict(docs.dtypes)["doc_id"])
    return (words.join(labels, "doc_id").groupBy("words").agg(F.min(F.struct("doc_id", "lang", "label")).alias("first"))
            .select("words", F.xxhash64("words").alias("place"), "first.lang", "first.label"))


def _words(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w.as_py(), np.uint16).astype(np.int32) for w in column]


def train_network(texts: DataFrame) -> TextNetwork:
    """A network that has learned from all `texts` (words, place and label).

    The first round has one part of the texts, and each later one twice as many as the
    one before, so the number of rounds grows with the logarithm of their number. Without
    both labels all texts get the same score, the label's smoothed share."""
    training = Training()
    n, toxic = texts.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        training.model.output[:], training.model.base = 0, float(np.log((toxic + 1) / (n - toxic + 1)))
        return training.model
    total, first = max(1, round(n / PART_TEXTS)), 0
    parts = texts.select(F.pmod("place", F.lit(total)).cast("int").alias("part"), "place", "words", "label")
    while first < total:
        count = min(first + 1, total - first)
        chosen = parts.filter(F.col("part").between(first, first + count - 1))
        _train_round(chosen.repartitionById(count, F.col("part") - first).sortWithinPartitions("part", "place", "words"),
                     training, first == 0)
        first += count
    return training.model


def _train_round(parts: DataFrame, training: Training, fresh: bool) -> None:
    """Train on each part and change every number by the mean change of the parts that changed it."""
    start = parts.sparkSession.sparkContext.broadcast(training.numbers())  # size fixed by `BUCKETS`

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(part, words, label) for b in batches for part, words, label in
                zip(b.column("part").to_pylist(), _words(b.column("words")), b.column("label").to_pylist())]
        for part, group in itertools.groupby(rows, key=lambda r: r[0]):
            _, texts, labels = zip(*group)
            own = Training()
            own.set_numbers(start.value)
            own.learn(texts, np.array(labels), max(EPOCHS, MIN_STEPS * BATCH // len(texts)) if fresh else 1, part)
            change = own.numbers() - start.value
            yield row(part, change, change != 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, changed = np.zeros(len(start.value)), np.zeros(len(start.value), np.int32)
        for batch in batches:
            for change, n in zip(batch.column(1), batch.column(2)):
                total += np.frombuffer(change.as_py(), np.float32)
                changed += np.frombuffer(n.as_py(), np.int32)
        yield row(0, total, changed)

    def row(part: int, change: np.ndarray, changed: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([change.astype(np.float32).tobytes()], pa.binary()),
             pa.array([changed.astype(np.int32).tobytes()], pa.binary())], names=["part", "change", "changed"])

    schema = "part int, change binary, changed binary"
    sums = parts.mapInArrow(learn, schema).repartitionById(SUMS, F.col("part") % SUMS).mapInArrow(add, schema).toArrow()
    total = sum(np.frombuffer(c.as_py(), np.float32) for c in sums["change"])
    changed = sum(np.frombuffer(c.as_py(), np.int32) for c in sums["changed"])
    training.set_numbers(start.value + total / np.maximum(changed, 1))
    training.model.base = float(training.base.values[0])
    start.unpersist()


def margin_counts(texts: DataFrame, model: TextNetwork) -> DataFrame:
    """lang, step (of the log odds), clean and toxic: how many of `texts` have which log odds."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.word_table()
        for batch in batches:
            margins = np.concatenate([shared.value.margins(_words(batch.column(0)[i:i + 64]), table)
                                      for i in range(0, batch.num_rows, 64)] or [np.zeros(0)])
            steps = np.floor(np.clip(margins, -50, 50) / MARGIN_STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(steps), *batch.columns[1:]], names=["step", "lang", "label"])

    return (texts.select("words", "lang", "label").mapInArrow(measure, "step int, lang string, label int")
            .groupBy("lang", "step").agg(F.count_if(F.col("label") == 0).alias("clean"), F.sum("label").alias("toxic")))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[TextNetwork, dict[str, float]]:
    """The network and the thresholds by language, learned from all labels (doc_id, toxic).

    `docs` has doc_id, text and lang. See `labelled_texts` for repeated labels and texts."""
    texts = written(labelled_texts(docs, labels), "labelled-texts")
    kept_back = F.pmod(F.xxhash64("place"), F.lit(KEPT_BACK)) == 0
    model = train_network(texts.filter(~kept_back))
    seen = margin_counts(texts.filter(kept_back), model).toPandas().sort_values(["lang", "step"])  # languages times steps
    clean, toxic = seen["clean"].to_numpy(np.float64), seen["toxic"].to_numpy(np.float64)
    margins = model.calibrate(seen["step"].to_numpy(np.float64) * MARGIN_STEP, clean, toxic)
    return model, language_thresholds(_probability(margins), clean, toxic, seen["lang"].to_numpy(str))


def score_toxicity(docs: DataFrame, model: TextNetwork, *keep: str) -> DataFrame:
    """The columns `keep` and `score`, the probability that the text is toxic, of every document.

    Only the text is looked at, all of it; a missing text is scored like an empty one.
    Repeated rows stay; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.word_table()))  # size fixed by `BUCKETS`
    rows = docs.select("text", *keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, table = shared.value
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(
                network.predict([word_buckets(t.as_py()) for t in batch.column(0)[i:i + 64]], table)
                for i in range(0, batch.num_rows, 64))])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], names=[*keep, "score"])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields[1:], T.StructField("score", T.DoubleType())]))


def flag_toxic(scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """`scored`, with lang and score, and `toxic`: whether the score reaches the threshold of the language."""
    own = F.when(F.lit(False), THRESHOLD)
    for lang, threshold in thresholds.items():
        own = own.when(F.col("lang") == lang, threshold)
    return scored.withColumn("toxic", F.col("score") >= own.otherwise(THRESHOLD))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(id_remainder("doc_id", 4) != 2)
    model, thresholds = learn_toxicity(docs, labels)
    return flag_toxic(score_toxicity(docs, model, "doc_id", "lang"), thresholds).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic")
