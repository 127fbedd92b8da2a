"""Cheapest repair of conversations whose messages were lost, repeated or damaged.

A sound conversation begins with at most one system message and then alternates
between user and assistant. Each message is one symbol, its role and its fault, and a
run of equal symbols is one step of a min-plus dynamic program: the transition matrix
of the symbol, raised to the run's length through cached binary powers. The edits are
then unrolled from the costs and reported as an audit string.

Messages of a conversation pass through one task in order, first as symbols and then
with their texts, so memory doesn't grow with the texts. One task is unavoidable: the
digest of the repaired text depends on every byte before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of a truncated message that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: What stands before a place of the repaired conversation.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

_ROLES = {USER: "user", ASSISTANT: "assistant"}
_FOLLOWING = (USER, USER, ASSISTANT, USER)  # the role that a new or changed message gets after each state
_KEEP = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_LEGAL = ("su", "ua", "au")
#: Cost of ending the conversation after each state, by inserting what is missing.
_END = (0, 2 * INSERT, INSERT, 0)

_WHITE = " \t\n\x0b\f\r"

Symbol = tuple[str, str]  # the role's first letter and the fault: b(lank), d(uplicate), t(runcated) or none
Costs = tuple[int, ...]


@cache
def _edits(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of each way to deal with a message, in the order of the letters."""
    role, fault = symbol
    edits = [("D", DELETE, state)]
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        if (state, role) in _KEEP:
            edits.append(("K", extra, _KEEP[state, role]))
        edits.append(("R", REROLE + extra, _FOLLOWING[state]))
    return edits


@cache
def _power(symbol: Symbol, k: int) -> tuple[Costs, ...]:
    """Least costs from each state to each over 2**k messages with this symbol, insertions before them included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][j] for m in range(4)) for j in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state, inserted = [1 << 60] * 4, start, 0
        for _ in range(3):  # more insertions only repeat a state
            for _, cost, then in _edits(symbol, state):
                row[then] = min(row[then], inserted + cost)
            state, inserted = _FOLLOWING[state], inserted + INSERT
        rows.append(tuple(row))
    return tuple(rows)


@lru_cache(1 << 16)
def _before(symbol: Symbol, n: int, after: Costs) -> Costs:
    """Least cost to the end from each state before a run, given those after it."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(map(int.__add__, row, after)) for row in _power(symbol, k))
    return after


def _unrolled(symbol: Symbol, n: int, after: Costs, state: int) -> Iterator[tuple[str, int]]:
    """(letter, state after it) of the cheapest edits over a run; of equal costs the first letter wins."""
    if n > 1:
        half = n // 2
        for letter, state in _unrolled(symbol, half, _before(symbol, n - half, after), state):
            yield letter, state
        yield from _unrolled(symbol, n - half, after, state)
        return
    here = _before(symbol, 1, after)
    while True:
        then = _FOLLOWING[state]
        ways = [(letter, cost + after[to], to) for letter, cost, to in _edits(symbol, state)]
        letter, _, state = min(way for way in [*ways, ("I", INSERT + here[then], then)] if way[1] == here[state])
        yield letter, state
        if letter != "I":
            return


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, Iterator[tuple[Symbol | None, str, int]]]:
    """The least cost of repairing runs of (symbol, length), and its edits: symbol, letter, state after it.

    An inserted message has no symbol. Of equally cheap repairs the one whose letters come first is taken."""
    costs = [_END]
    for symbol, n in reversed(runs):
        costs.append(_before(symbol, n, costs[-1]))

    def edits() -> Iterator[tuple[Symbol | None, str, int]]:
        state = NOTHING
        for i, (symbol, n) in enumerate(runs):
            for letter, state in _unrolled(symbol, n, costs[len(runs) - i - 1], state):
                yield None if letter == "I" else symbol, letter, state
        while _END[state]:
            state = _FOLLOWING[state]
            yield None, "I", state

    return costs[-1][NOTHING], edits()


class _Conversation:
    """One conversation: first takes the symbols of all its messages, then the texts that may stay."""

    def __init__(self) -> None:
        self.runs: list[list] = []
        self.faults = dict.fromkeys("bdt", 0)
        self.illegal = self.turns = self.cost = 0
        self.first = self.last = self.role = self.edits = None
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def see(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.illegal += self.role is not None and self.role + role not in _LEGAL
        self.role = role
        if fault:
            self.faults[fault] += 1
        if self.runs and self.runs[-1][0] == (role, fault):
            self.runs[-1][1] += 1
        else:
            self.runs.append([(role, fault), 1])

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "replace"))
        self.lines += 1

    def read(self, role: str | None = None, text: str | None = None) -> None:
        """Edit the conversation up to this message, or to its end."""
        if self.edits is None:
            self.cost, self.edits = cheapest_edits([(symbol, n) for symbol, n in self.runs])
        for symbol, letter, state in self.edits:
            self.audit.append(letter)
            if letter == "I":
                self._write(_ROLES[state], "")
            elif symbol[1] not in ("b", "d"):  # the others come without a text
                if letter != "D":
                    self._write(role if letter == "K" else _ROLES[state], text)
                return

    def result(self) -> tuple:
        self.read()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations whose messages arrive in order: conv_id, turn, initial, fault, role, text."""
    names = ["conv_id", *(field.split()[0] for field in _RESULT.split(", "))]
    types = [pa.int64()] * 6 + [pa.string()] * 2
    conversation = current = None
    for batch in batches:
        done = []
        for conv_id, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[0]):
            if conversation is None or conv_id != current:
                if conversation is not None:
                    done.append((current, *conversation.result()))
                conversation, current = _Conversation(), conv_id
            for _, turn, initial, fault, role, text in rows:
                if text is not None:
                    conversation.read(role, text)
                elif initial is not None:
                    conversation.see(turn, initial, fault)
        if done:
            ids, *columns = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), *map(pa.array, columns, types)], names)
    if conversation is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip((current, *conversation.result()), [batch.column(0).type, *types])], names)


def repair_conversations(messages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of `messages` (conv_id, turn, role, text): its faults and cheapest repair.

    Messages are taken by turn, those without one first; equal turns by role and the text's
    digest. A missing role or text counts as one space. A message is `blank`, else
    `duplicate` if role and text occurred before, else `truncated` if its text doesn't end
    in a full stop, question or exclamation mark. `gaps` counts turns missing between the
    first and the last, `illegal` neighbours whose roles can't follow each other.

    `audit` has a letter for each edit in order: K(eep), R(erole), D(elete), I(nsert an empty
    message); `cost` is their cost, and `repaired_sha256` the digest of the repaired lines
    ``role:text``. Blank and duplicate messages always go. Conversations of `known` (conv_id)
    without messages have zeros, no edits and the digest of no text. A missing conv_id is a
    conversation of its own; other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                           F.lit(True).alias("real"))
    if known is not None:
        rows = rows.unionByName(known.select("conv_id").distinct().withColumn("real", F.lit(False)), allowMissingColumns=True)
    # All that follows keeps this distribution, so texts are moved once.
    rows = rows.repartition("conv_id").withColumn("digest", F.md5("text"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    fault = (F.when(last == "", "b").when(F.col("copy") > 1, "d").when(~last.isin(*".!?"), "t").otherwise(""))
    judged = rows.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", F.when(F.col("real"), fault))
    nothing = F.lit(None).cast("string")
    symbol = F.struct(F.lit(0).alias("step"), F.when(F.col("real"), F.left("role", F.lit(1))).alias("initial"), nothing.alias("text"))
    whole = F.struct(F.lit(1).alias("step"), nothing.alias("initial"), F.col("text").alias("text"))
    steps = F.when(F.col("fault").isin("", "t"), F.array(symbol, whole)).otherwise(F.array(symbol))
    ordered = (judged.select("conv_id", "turn", "role", "digest", "fault", F.inline(steps))
               .sortWithinPartitions("conv_id", "step", "turn", "role", "digest"))
    return (ordered.select("conv_id", "turn", "initial", "fault", "role", "text")
            .mapInArrow(_repaired, f"conv_id {dict(messages.dtypes)['conv_id']}, {_RESULT}"))
