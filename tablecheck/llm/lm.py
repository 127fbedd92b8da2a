"""Log-likelihood of whole documents under a gated recurrent language model.

The network reads a document word by word and keeps its state from window to
window, so the score of a text of any length is that of the complete text. The
output is factored: first the class of the next word, then the word within its
class. The weights are fitted on all training documents: tasks go on from the same
weights with a part of the documents each, and the average of what they find is where
the next round starts. The last class holds all words that are too rare for weights of their own;
within it a word has its share of the corpus counts, which Spark takes over all
training documents.
"""

from __future__ import annotations

import copy
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.storage import id_remainder, written

#: Words with weights of their own: classes times words in a class.
CLASSES, CLASS_WORDS = 64, 64

#: Units of the recurrent state.
HIDDEN = 32

#: Words, about, that one task fits the weights on before they are averaged.
PART_TOKENS = 500_000

#: Passes over the first part, which starts from random weights; the others are read once.
EPOCHS = 2

#: Steps of truncated backpropagation, texts side by side, and step size.
WINDOW, STREAMS, STEP = 16, 64, 0.004

#: Texts side by side from the second round on, where averages allow larger steps of more words.
LATER_STREAMS = 256

#: Tasks that add up the weights of a round.
SUMS = 8

#: Frequent words whose counts every task knows; the counts of others are joined.
LEXICON_WORDS, LEXICON_WORD_BYTES = 1 << 18, 64

#: Added to every count, as for one more word that was never seen.
SMOOTHING = 0.1

#: The end of a text. No word can be empty.
END = b""


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def words_of_all(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, as `words_of` gives them, one text after another, and their numbers."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().cast(pa.binary())
    # White space at the start or end of a text leaves an empty string there.
    full = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    return words.filter(full), np.diff(before[ends])


# ---- network ---------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray, at: np.ndarray, errors: bool) -> np.ndarray:
    """ln p at one place of each row. With `errors`, `x` turns into p, less 1 at that place."""
    rows = np.arange(len(x))
    x -= x.max(axis=1, keepdims=True)
    found = x[rows, at]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    if errors:
        x /= total[:, None]
        x[rows, at] -= 1
    return found - np.log(total)


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of `table` whose number is given."""
    order = np.argsort(at, kind="stable")
    numbers, starts = np.unique(at[order], return_index=True)
    table[numbers] += np.add.reduceat(rows[order], starts)


class GatedNetwork:
    """Gated recurrent network over word ids 0..n; id 0 ends a text and id n stands for all rare words."""

    def __init__(self, counts: np.ndarray) -> None:
        """`counts`: training counts of the ids, which set the first guess of the output layer."""
        self.n = len(counts) - 1
        classes = -(-self.n // CLASS_WORDS)
        random = np.random.default_rng(0)
        share = np.zeros(classes * CLASS_WORDS)
        share[:self.n] = counts[:-1] + 0.5
        by_class = share.reshape(classes, CLASS_WORDS)

        def weights(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)

        with np.errstate(divide="ignore"):
            word_bias = np.maximum(np.log(by_class / by_class.sum(axis=1, keepdims=True)), -1e4)
        class_bias = np.log(np.append(by_class.sum(axis=1), counts[-1] + 0.5))
        self.w = {"embed": weights(self.n + 1, HIDDEN), "input": weights(HIDDEN, 3 * HIDDEN),
                  "state": weights(HIDDEN, 3 * HIDDEN), "bias": np.zeros(3 * HIDDEN, np.float32),
                  "class": 0.1 * weights(HIDDEN, classes + 1), "class_bias": class_bias.astype(np.float32),
                  "word": 0.1 * weights(classes, HIDDEN, CLASS_WORDS), "word_bias": word_bias.astype(np.float32)}

    def inputs(self) -> np.ndarray:
        """What each id adds to the gates; a table for scoring."""
        return self.w["embed"] @ self.w["input"] + self.w["bias"]

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state, then the update gate, reset gate, candidate and its recurrent part."""
        inner = state @ self.w["state"]
        gates = _sigmoid(x[:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
        keep, reset, recurrent = gates[:, :HIDDEN], gates[:, HIDDEN:], inner[:, 2 * HIDDEN:]
        candidate = np.tanh(x[:, 2 * HIDDEN:] + reset * recurrent)
        return candidate + keep * (state - candidate), keep, reset, candidate, recurrent

    def output(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple:
        """ln p of each target, and with `grads` the gradient by state; weights' gradients are added to it."""
        w, of_class = self.w, np.minimum(targets // CLASS_WORDS, len(self.w["word"]))
        of_class[targets == self.n] = len(w["word"])
        back, scores = None, states @ w["class"] + w["class_bias"]
        found = _softmax(scores, of_class, grads is not None)
        if grads is not None:
            back = scores @ w["class"].T
            grads["class"] += states.T @ scores
            grads["class_bias"] += scores.sum(axis=0)

        # One product for each class of words; all else works on the words of all classes at once.
        order = np.argsort(of_class.astype(np.int16), kind="stable")
        borders = np.searchsorted(of_class[order], np.arange(len(w["word"]) + 1)).tolist()
        order = order[:borders[-1]]
        spans = [(c, slice(i, j)) for c, (i, j) in enumerate(itertools.pairwise(borders)) if i < j]
        if not spans:
            return found, back
        inner, scores = states[order], w["word_bias"][of_class[order]]
        for c, span in spans:
            scores[span] += inner[span] @ w["word"][c]
        found[order] += _softmax(scores, targets[order] % CLASS_WORDS, grads is not None)
        if grads is not None:
            to_inner = np.empty_like(inner)
            for c, span in spans:
                np.matmul(scores[span], w["word"][c].T, out=to_inner[span])
                grads["word"][c] += inner[span].T @ scores[span]
            back[order] += to_inner
            grads["word_bias"][[c for c, _ in spans]] += np.add.reduceat(scores, [span.start for _, span in spans])
        return found, back

    def train(self, tokens: np.ndarray, streams: int = STREAMS, epochs: int = EPOCHS) -> None:
        """Fit the weights to a run of texts, each closed by id 0, by truncated backpropagation."""
        if len(tokens) < 2:
            return
        streams = min(streams, max(1, (len(tokens) - 1) // WINDOW))
        length = -(-(len(tokens) - 1) // streams)
        # The last stream is filled up with words from the start.
        inputs = np.resize(tokens[:-1], (streams, length)).T
        targets = np.resize(tokens[1:], (streams, length)).T
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        windows = [(epoch, t) for epoch in range(epochs) for t in range(0, length, WINDOW)]
        state = np.zeros((streams, HIDDEN), np.float32)
        for i, (_, t) in enumerate(windows):
            state, grads = self._window(inputs[t:t + WINDOW], targets[t:t + WINDOW], state)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            rate = STEP * (1 - 0.9 * i / len(windows)) * np.sqrt(1 - 0.999 ** (i + 1)) / (1 - 0.9 ** (i + 1))
            for k, g in grads.items():
                g *= min(1.0, 1.0 / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.w[k] -= np.float32(rate) * mean[k] / (np.sqrt(square[k]) + 1e-6)

    def _window(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict]:
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        embedded = self.w["embed"][inputs]
        x = embedded @ self.w["input"] + self.w["bias"]
        steps = []
        for t in range(len(inputs)):
            before = state * (inputs[t] != 0)[:, None]  # a text starts with an empty state
            state, *inner = self.step(x[t], before)
            steps.append((before, state, *inner))
        outputs = np.concatenate([s[1] for s in steps])
        _, back = self.output(outputs, targets.ravel(), grads)
        back = back.reshape(len(inputs), -1, HIDDEN) / targets.size
        for k in ("class", "class_bias", "word", "word_bias"):
            grads[k] /= targets.size
        to_gates, to_state, later = np.empty_like(x), np.empty_like(x), np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            before, _, keep, reset, candidate, recurrent = steps[t]
            d = back[t] + later
            d_candidate = d * (1 - keep) * (1 - candidate * candidate)
            to_gates[t, :, :HIDDEN] = d * (before - candidate) * keep * (1 - keep)
            to_gates[t, :, HIDDEN:2 * HIDDEN] = d_candidate * recurrent * reset * (1 - reset)
            to_gates[t, :, 2 * HIDDEN:] = d_candidate
            to_state[t, :, :2 * HIDDEN] = to_gates[t, :, :2 * HIDDEN]
            to_state[t, :, 2 * HIDDEN:] = d_candidate * reset
            later = (d * keep + to_state[t] @ self.w["state"].T) * (inputs[t] != 0)[:, None]
        flat = to_gates.reshape(-1, 3 * HIDDEN)
        grads["state"] += np.concatenate([s[0] for s in steps]).T @ to_state.reshape(-1, 3 * HIDDEN)
        grads["bias"] += flat.sum(axis=0)
        grads["input"] += embedded.reshape(-1, HIDDEN).T @ flat
        _add_rows(grads["embed"], inputs.ravel(), flat @ self.w["input"].T)
        return state, grads

    def score(self, texts: list[np.ndarray], side_by_side: int = 512, window: int = 32) -> np.ndarray:
        """ln p of each text (ids that end with 0); a rare word counts with the probability of its class."""
        table, total = self.inputs(), np.zeros(len(texts))
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(texts), side_by_side):
            group = order[start:start + side_by_side]
            size = lengths[group]
            flat = np.concatenate([*(texts[i] for i in group), np.zeros(window, np.int32)])
            offset = np.cumsum(size) - size
            state = np.zeros((len(group), HIDDEN), np.float32)
            last = np.zeros(len(group), np.int32)
            for t in range(0, int(size[0]), window):
                live = int(np.searchsorted(-size, -t, "left"))  # texts that go on beyond t
                state, last = state[:live], last[:live]
                width = min(window, int(size[0]) - t)
                ids = flat[np.minimum(offset[:live, None] + t + np.arange(width), len(flat) - 1)].T
                states = np.empty((width, live, HIDDEN), np.float32)
                for k in range(width):
                    state = self.step(table[last], state)[0]
                    states[k] = state
                    last = ids[k]
                inside = t + np.arange(width)[:, None] < size[:live]
                found, _ = self.output(states[inside], ids[inside])
                total[group[:live]] += np.bincount(np.nonzero(inside)[1], found, live)
        return total


# ---- corpus ----------------------------------------------------------------

def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and its count n over all texts, with one `END` for each text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(words_of_all(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([found.field("values"), pa.array([END], pa.binary())]),
                                              pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows], pa.int64())])],
                                             names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """Frequent words in order of their counts; the first have weights in the network."""

    def __init__(self, words: list[bytes], counts: np.ndarray, n_tokens: int, n_words: int) -> None:
        self.words = pa.array(words, pa.binary())
        self.counts, self.n_tokens, self.n_words = counts, n_tokens, n_words
        self.modelled = min(len(words), CLASSES * CLASS_WORDS)
        self.rare_tokens = n_tokens - int(counts[:self.modelled].sum())
        self.rare_words = n_words - self.modelled

    def ranks(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Rank of every word of the text and its end, -1 if it is not in the lexicon, and the words that are not."""
        rank, _, others = self.ranks_of_all(pa.array([text], pa.string()))
        return rank, others[0].as_py()

    def ranks_of_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """The ranks of each text, one text after another, where each text's begin and end, and each text's other words."""
        words, sizes = words_of_all(texts)
        rank = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        borders = np.append(0, np.cumsum(sizes))
        other = rank < 0
        others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(other))[borders], pa.int32()), words.filter(pa.array(other)))
        return np.insert(rank, borders[1:], 0), borders + np.arange(len(borders)), others

    def ids(self, rank: np.ndarray) -> np.ndarray:
        """Network ids of ranks."""
        return np.where((rank < 0) | (rank >= self.modelled), self.modelled, rank).astype(np.int32)


def build_lexicon(counts: DataFrame) -> Lexicon:
    """The most frequent words, up to `LEXICON_WORDS` of them; all words of one count are in or out."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    short = counts.filter(F.octet_length("word") <= LEXICON_WORD_BYTES)
    by_count = short.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(LEXICON_WORDS).collect()
    least, held = float("inf"), 0
    for row in by_count:
        held += row["words"]
        if held > LEXICON_WORDS:
            break
        least = row["n"]
    frequent = short.filter((F.col("n") >= least) & (F.col("word") != F.lit(END))).toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")])
    end = counts.filter(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return Lexicon([END, *frequent["word"].to_pylist()], np.append(end, frequent["n"].to_numpy()), n_tokens,
                   max(n_words, 1))


def training_parts(training: DataFrame, lexicon: Lexicon) -> DataFrame:
    """part and tokens: the network ids of all training texts, dealt by hash into parts of about `PART_TOKENS`."""
    known = training.sparkSession.sparkContext.broadcast(lexicon)  # bounded by LEXICON_WORDS short words

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = known.value
        for batch in batches:
            rank, borders, _ = lexicon.ranks_of_all(batch.column(2))
            ids = lexicon.ids(rank).astype(np.uint16)
            texts = [ids[i:j].tobytes() for i, j in itertools.pairwise(borders.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())],
                                             names=["part", "place", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p.as_py(), i.as_py()) for b in batches for p, i in zip(b.column(0), b.column(1)))
        for part, texts in itertools.groupby(rows, key=lambda r: r[0]):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([b"".join(t for _, t in texts)], pa.binary())],
                                             names=["part", "tokens"])

    place = F.xxhash64("doc_id", "text")
    return (training.select(F.pmod(place, F.lit(n_parts(lexicon))).cast("int").alias("part"), place.alias("place"), "text")
            .mapInArrow(encode, "part int, place long, ids binary").repartition("part")
            .sortWithinPartitions("part", "place", "ids").select("part", "ids").mapInArrow(join, "part int, tokens binary"))


def n_parts(lexicon: Lexicon) -> int:
    return max(1, round(lexicon.n_tokens / PART_TOKENS))


def train_network(training: DataFrame, lexicon: Lexicon) -> GatedNetwork:
    """Fit a network on all training texts.

    The first round has one part, and each later one twice as many as the one before,
    so the number of rounds grows with the logarithm of the corpus.
    """
    network = GatedNetwork(np.append(lexicon.counts[:lexicon.modelled], lexicon.rare_tokens))
    parts, total, first = written(training_parts(training, lexicon), "training-parts"), n_parts(lexicon), 0
    while first < total:
        n = min(first + 1, total - first)
        chosen = parts.filter(F.col("part").between(first, first + n - 1))
        network.w = _fitted(chosen.repartitionById(n, F.col("part") - first), network, first == 0)
        first += n
    return network


def _fitted(parts: DataFrame, network: GatedNetwork, fresh: bool) -> dict[str, np.ndarray]:
    """The average of the weights that training on each part leads to, by the words of the parts."""
    start = parts.sparkSession.sparkContext.broadcast(network)
    shapes = {k: v.shape for k, v in network.w.items()}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens in ((p.as_py(), t.as_py()) for b in batches for p, t in zip(b.column(0), b.column(1))):
            network = copy.deepcopy(start.value)
            ids = np.frombuffer(tokens, np.uint16).astype(np.int32)
            network.train(np.append(np.int32(0), ids), *((STREAMS, EPOCHS) if fresh else (LATER_STREAMS, 1)))
            flat = np.concatenate([w.ravel() for w in network.w.values()]).astype(np.float64) * len(ids)
            yield row(part, len(ids), flat)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = 0, 0.0
        for batch in batches:
            for n, sums in zip(batch.column(1), batch.column(2)):
                words, total = words + n.as_py(), total + np.frombuffer(sums.as_py())
        if words:
            yield row(0, words, total)

    def row(part: int, words: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([words], pa.int64()),
                                           pa.array([sums.tobytes()], pa.binary())], names=["part", "words", "sums"])

    schema = "part int, words long, sums binary"
    sums = parts.mapInArrow(fit, schema).repartitionById(SUMS, F.col("part") % SUMS).mapInArrow(add, schema).toArrow()
    start.unpersist()
    if not sums.num_rows:
        return network.w
    flat = sum(np.frombuffer(s.as_py()) for s in sums["sums"]) / sum(sums["words"].to_pylist())
    ends = np.cumsum([np.prod(s) for s in shapes.values()])[:-1]
    return {k: w.reshape(shapes[k]).astype(np.float32) for k, w in zip(shapes, np.split(flat, ends))}


def score_texts(docs: DataFrame, counts: DataFrame, lexicon: Lexicon, network: GatedNetwork) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document.

    Scores are log10 probabilities of the words and the end of the text; `base_score`
    takes every word by its smoothed share of `counts` alone. A missing text counts as
    empty; repeated rows stay; other columns are ignored.
    """
    # Bounded by LEXICON_WORDS short words and the network's weights.
    known = docs.sparkSession.sparkContext.broadcast((lexicon, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, network = known.value
        log_count = np.log10(lexicon.counts + SMOOTHING)
        for whole in batches:
            for batch in (whole.slice(at, 2048) for at in range(0, whole.num_rows, 2048)):
                rank, borders, others = lexicon.ranks_of_all(batch.column(1))
                starts, held, rare = borders[:-1], rank >= 0, (rank < 0) | (rank >= lexicon.modelled)
                logs = np.where(held, log_count[rank], 0.0)
                # Every text has at least its end, so no sum is empty.
                columns = [np.diff(borders), np.add.reduceat(held & (lexicon.counts[rank] > 0), starts, dtype=np.int64),
                           np.add.reduceat(logs, starts),
                           network.score(np.split(lexicon.ids(rank), starts[1:])) / np.log(10),
                           np.add.reduceat(np.where(rare, logs, 0.0), starts), np.add.reduceat(rare, starts, dtype=np.int64)]
                columns = [*map(pa.array, columns), others]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = ["doc_id", "n_tokens", "held_known", "held_log", "network_log", "rare_log", "n_rare", "others"]
    scored = written(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, held_known long, held_log double, network_log double, rare_log double, "
               "n_rare long, others array<binary>").withColumn("row", F.monotonically_increasing_id()), "text-scores")

    # Words outside the lexicon are rare, so no key of this join is hot.
    others = (scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("other_log"),
                   F.count("n").alias("other_known")))
    base_total = np.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_words + 1))
    rare_total = np.log10(lexicon.rare_tokens + SMOOTHING * (lexicon.rare_words + 1))
    other_log = F.coalesce("other_log", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        (F.col("held_log") + other_log - F.col("n_tokens") * float(base_total)).alias("base_score"),
        (F.col("network_log") + F.col("rare_log") + other_log - F.col("n_rare") * float(rare_total)).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    training = docs.filter(id_remainder("doc_id", 10) != 0)
    counts = written(word_counts(training), "word-counts")
    lexicon = build_lexicon(counts)
    return score_texts(docs, counts, lexicon, train_network(training, lexicon)).select(
        "doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
