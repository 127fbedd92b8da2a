"""Exact byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has one encoding, so it has one last token. An automaton
over the vocabulary reports the tokens that are suffixes of each prefix; the last
token is the one that is compatible with the last token of the shorter prefix,
which means that byte-pair merging would leave the two side by side. Following the
stored last tokens back from the end gives the ids, without running any merges.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    spare = iter(range(256, 512))
    return [chr(b if plain else next(spare)) for b, plain in enumerate(printable)]


_CLASSES: np.ndarray | None = None


def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    global _CLASSES
    if _CLASSES is None:
        kinds = {"L": LETTER, "N": NUMBER}
        _CLASSES = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                               np.uint8, sys.maxunicode + 1)
        _CLASSES[[ord(c) for c in "\t\n\x0b\x0c\r \x85\xa0     　"]] = SPACE
        _CLASSES[0x2000:0x200B] = SPACE
    return _CLASSES


def split_words(text: str) -> list[str]:
    """Cut text into the words that merges never cross.

    A word is a run of letters, of numbers or of other signs, with one space before
    it if there is one. White space before a word keeps its other characters to
    itself. An English contraction ('s 't 're 've 'm 'll 'd) after a letter, number
    or line break is a word of its own.
    """
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[codes]
    new = np.empty(len(kind), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    # The last white space before a word starts its own piece; a space then takes the word along.
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    new[last_space] = True
    new[last_space[codes[last_space] == 32] + 1] = False
    starts = np.flatnonzero(new)
    quotes = starts[codes[starts] == 39]
    if len(quotes):
        cuts = set()
        for at in quotes.tolist():
            for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
                if text.startswith(ending, at + 1):
                    new[at + 1] = False
                    if at + 1 + len(ending) < len(text):
                        cuts.add(at + 1 + len(ending))
                    break
        new[list(cuts)] = True
        starts = np.flatnonzero(new)
    edges = [*starts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


class BpeCodec:
    """Encoder and decoder of one byte-level vocabulary (the text of a tokenizer's JSON file)."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        symbols = byte_symbols()
        self._to_symbols = dict(enumerate(symbols))
        as_byte = {s: b for b, s in enumerate(symbols)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True))
                                   or "(?!)")
        self.merge_rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for rank, (a, b) in enumerate(merges):
            token = vocab[a + b]
            if token not in self.parts:
                self.parts[token], self.made_at[token] = (vocab[a], vocab[b]), rank
        self.token_bytes = {i: bytes(as_byte[c] for c in t) for t, i in vocab.items() if all(c in as_byte for c in t)}
        self.token_bytes |= {i: s.encode() for s, i in self.special.items()}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._suffixes = ahocorasick.Automaton()
        for token, i in vocab.items():
            if len(token) == 1 or i in self.parts and self.compatible(*self.parts[i], ignore=self.made_at[i]):
                self._suffixes.add_word(token, (len(token), i))
        self._suffixes.make_automaton()

    def compatible(self, left: int, right: int, ignore: int | None = None) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two tokens.

        Follows the tokens that touch the border as they grow, in the order of the
        merges, and looks for a merge across the border that would come first.
        `ignore` is the rank of a merge of the whole pair, to test a token's own parts.
        """
        never = len(self.merge_rank)
        lefts, rights = [left], [right]
        while lefts[-1] in self.parts:
            lefts.append(self.parts[lefts[-1]][1])
        while rights[-1] in self.parts:
            rights.append(self.parts[rights[-1]][0])
        while True:
            grow_left = self.made_at[lefts[-2]] if len(lefts) > 1 else never
            grow_right = self.made_at[rights[-2]] if len(rights) > 1 else never
            across = self.merge_rank.get((lefts[-1], rights[-1]), never)
            if across < never and across != ignore and across < grow_left and across <= grow_right:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                lefts.pop()
            else:
                rights.pop()

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode("utf-8", "replace").decode("latin-1").translate(self._to_symbols)
        last = [-1] * (len(symbols) + 1)
        known = self._compatible
        for end, (length, token) in self._suffixes.iter(symbols):
            if last[end + 1] >= 0:
                continue
            before = end + 1 - length
            if before:
                pair = (last[before], token)
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.compatible(*pair)
                if not fits:
                    continue
            last[end + 1] = token
        ids, end = [], len(symbols)
        while end:
            ids.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the vocabulary's special tokens in it become their own ids."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
            self._compatible.clear()
        known, out = self._words, []
        for piece in self._special.split(text) if self.special else [text]:
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                words = split_words(piece)
                for word in set(words).difference(known):
                    known[word] = self._encode_word(word)
                out.extend(map(known.__getitem__, words))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_CODECS: dict[str, BpeCodec] = {}


def _codec(definition: str) -> BpeCodec:
    """The worker's codec of this vocabulary; it is kept between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BpeCodec(definition)
    return _CODECS[key]


def _vocabulary(spark: SparkSession, tokenizer_file: str):
    """The vocabulary file for all executors; its size is that of one vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and token ids of every document. A missing text has no ids.

    Repeated rows stay repeated, an empty table gives an empty result, and other
    columns are ignored.
    """
    vocabulary = _vocabulary(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for part in _slices(batch):
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, flat)],
                                                 names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and text for rows of doc_id and ids; missing ids give an empty text."""
    vocabulary = _vocabulary(tokens.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for part in _slices(batch):
                texts = [codec.decode(np.array(ids or [], np.int64)) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())],
                                                 names=["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of ids and text.

    Ids are digested as little-endian unsigned 32-bit integers. Missing texts count
    as empty ones.
    """
    vocabulary = _vocabulary(docs.sparkSession, tokenizer_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            rows: list[tuple[int, str, str]] = []
            for part in _slices(batch):
                for text in part.column(1).to_pylist():
                    ids = codec.encode(text or "")
                    rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                 hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            counts, id_digests, text_digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
