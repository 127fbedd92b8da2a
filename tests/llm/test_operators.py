"""Each corpus operator on small made-up rows, against brute force, round trips or held-out accuracy."""

import hashlib
import io
import random
import tempfile
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecheck.llm import (bpe, components, decontamination, jaccard, language, lm, pseudonyms, quality, sharding,
                            shingles, topk, toxicity, warc)

DOCS = "doc_id long, text string, size int, score string"  # the last two clash with result names


def table(spark, texts, first=0):
    """Documents with ids from `first` on, and columns that clash with names of the results."""
    return spark.createDataFrame([(first + i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


def made_up_words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD_TEXTS = [None, "", " \t\n", "One", "a b c", "a b c", "é ß 漢字 😀", "x" * 50_000, "same " * 3000]


# ---- shards ----

def test_shards_are_contiguous_gapless_and_balanced(spark):
    docs = table(spark, [*ODD_TEXTS[:7], *("é" * (i % 50) for i in range(2000))]).repartition(5)
    rows = sharding.shard_by_bytes(docs, 8).toPandas()
    assert len(rows) == 2007 and set(rows["shard"]) == set(range(8))
    sums = rows.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 2 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert rows.set_index("doc_id").loc[0, ["size", "text_crc32"]].tolist() == [16, 0]
    assert sharding.shard_by_bytes(docs.limit(0), 8).count() == 0


# ---- web archives ----

def test_records_carry_the_headers_that_the_format_requires():
    head = warc.warc_record(1, "u", b"x", "d", None).split(b"\r\n\r\n")[0].decode()
    names = {line.split(":")[0] for line in head.split("\r\n")[1:]}
    assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= names


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "u1", long, 0), (5, "u5", long, 0), (3, "u\r\n3", long, 0), (5, "u5", long, 0),
                                   (2, None, "short", 0), (4, "u4", "short", 0), (6, "u6", None, 0), (None, "n", long, 0)],
                                  "page_id long, url string, html string, digest int")
    back = warc.read_packages(warc.archive_pages(pages, tempfile.mkdtemp(prefix="warc-"))).collect()
    digest = hashlib.sha1(long.encode()).hexdigest()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in back) == Counter(
        [(1, "revisit", 5), (3, "revisit", 5), (None, "revisit", 5), (5, "response", None), (5, "response", None),
         (2, "response", None), (4, "response", None), (6, "response", None)])
    for r in back:
        full = long if r["payload_digest"] == digest else {6: ""}.get(r["page_id"], "short")
        assert r["payload_bytes"] == len(full.encode())
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == full.encode()
    assert warc.read_packages(warc.archive_pages(pages.limit(0), tempfile.mkdtemp(prefix="warc-"))).count() == 0


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_members_are_located_without_unpacking(zip64):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("stored", "w", force_zip64=zip64) as f:
            f.write(b"0123456789")
        z.writestr("packed", b"a" * 99, zipfile.ZIP_DEFLATED)
        for i in range(70_000 if zip64 else 0):  # more members than the plain directory can count
            z.writestr(f"{i}", b"")
    members = warc.zip_members(out, len(out.getvalue()))
    offset, length = members["stored"]
    assert out.getvalue()[offset:offset + length] == b"0123456789" and "packed" not in members
    with pytest.raises(ValueError):
        warc.zip_members(io.BytesIO(b"no archive"), 10)


# ---- tokens ----

def test_tokens_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer()
    library, rng = Tokenizer.from_file(path), random.Random(0)
    signs = "aabcdeést  \n\t'''srevml dl'll12٣½²漢ñÑ!?.;-_ 　\x85\x1c​😀"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += [t or "" for t in ODD_TEXTS] + ["a<|endoftext|>b <|endoftext|>"]
    encoded = bpe.encode_documents(table(spark, texts), path)
    got = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert [got[i] for i in range(len(texts))] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert dict(bpe.decode_documents(encoded, path).collect()) == dict(enumerate(texts))
    digests = bpe.round_trip_digests(table(spark, [None, "a b"]), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in digests] == [0, 2]
    assert digests[1]["decoded_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert bpe.round_trip_digests(table(spark, ["a"]).limit(0), path).count() == 0


# ---- nearest vectors ----

def test_top_k_is_exact_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 100)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(0)
    vectors = [v.tolist() for v in rng.integers(-3, 4, (700, 4))]  # few values, so many ties
    odd = [(700, None), (701, [1, None, 2, 3]), (702, [9, 9]), (703, [])]
    rows = [*enumerate(vectors), (7, vectors[7]), (7, vectors[7]), *odd]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, vector array<long>, rank int")
    got = topk.top_k(df, F.col("vec_id") % 50 == 0, 5).collect()
    usable = [(i, v) for i, v in rows if v and None not in v]
    for query in range(0, 700, 50):
        want = sorted((-int(np.dot(v, vectors[query])), i) for i, v in usable if i != query and len(v) == 4)[:5]
        mine = sorted((r["rank"], -r["score"], r["vec_id"]) for r in got if r["query_id"] == query)
        assert [(s, i) for _, s, i in mine] == want and [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
    assert topk.top_k(df.limit(0), F.col("vec_id") % 50 == 0, 5).count() == 0


# ---- languages ----

def test_top_k_scores_large_components_exactly(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    rng = random.Random(3)
    most, least = (1 << 63) - 1, -(1 << 63)
    vectors = [[rng.randrange(-top, top) for _ in range(5)] for i in range(300)
               for top in [(1 << 8, 1 << 26, 1 << 30, 1 << 31, 1 << 61)[i % 5]]]
    vectors += [[(1 << 28) + 1, (1 << 28) - i, 1, 0, 0] for i in range(4)] + [[most] * 5, [least] * 5, [0] * 5]
    got = topk.top_k(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>"),
                     F.col("vec_id") % 7 == 0, 4).collect()
    wanted = set()
    for q in range(0, len(vectors), 7):
        scores = sorted((-max(least, min(most, sum(a * b for a, b in zip(vectors[q], v)))), i)
                        for i, v in enumerate(vectors) if i != q)
        wanted |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:4])}
    assert {tuple(r) for r in got} == wanted


def test_languages_are_told_apart(spark):
    samples = {"xx": "kalo menu tiris ", "yy": "wesh zorg blint ", "zz": "ouai éuè çaux "}  # made-up languages
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(samples[lang].split(), k=30)), lang) for i, lang in enumerate([*samples] * 20)]
    labelled = spark.createDataFrame([*rows, (99, None, "xx"), (98, "kalo", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(labelled)
    texts = ["TIRIS kalo, menu!", "blint 12 zorg", "çaux éuè", None, "", "12 !?", "½ ² ¾"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(table(spark, texts), profiles).collect()}
    assert [got[i][0] for i in range(7)] == ["xx", "yy", "zz", "und", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = language.learn_profiles(labelled.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(table(spark, texts), nothing).collect()} == {"und"}


# ---- quality ----

def test_quality_is_learned_and_holds_for_new_texts(spark):
    def text(i):  # made-up prose, and the same shouted with signs
        words = made_up_words(i, 80)
        return " ".join(words) if i % 3 else "!! ".join(words).upper()
    docs = table(spark, [text(i) for i in range(400)])
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(200)), (None, 1), (3, None), (4, 1)],
                                   "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scores = dict(quality.score_quality(docs.filter("doc_id >= 200"), model, "doc_id").collect())
    assert np.mean([(s >= 0.5) == (i % 3 > 0) for i, s in scores.items()]) > 0.97
    kept = quality.good_documents(docs, model)
    assert kept.columns == docs.columns and 250 < kept.count() < 280
    flat = quality.learn_quality(docs, labels.limit(0))
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(table(spark, ODD_TEXTS), flat, "doc_id").collect())


# ---- language model ----

def test_network_gradients_match_differences():
    network = lm.GatedNetwork(np.arange(71, 0, -1))
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    rng = np.random.default_rng(0)
    inputs, targets = rng.integers(0, 71, (2, 4, 3))
    state = np.zeros((3, lm.HIDDEN))
    _, grads = network._window(inputs, targets, state)

    def loss():
        x, h, total = network.inputs()[inputs], state, 0
        for t in range(4):
            h = network.step(x[t], h * (inputs[t] != 0)[:, None])[0]
            total -= network.output(h, targets[t])[0].sum()
        return total / 12

    for name in ("embed", "input", "state", "bias", "class", "word"):
        at = np.unravel_index(np.argmax(np.abs(grads[name])), grads[name].shape)
        old = network.w[name][at]
        sides = []
        for step in (1e-5, -1e-5):
            network.w[name][at] = old + step
            sides.append(loss())
        network.w[name][at] = old
        assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-3)


def test_words_of_many_texts_are_those_of_each():
    texts = [*ODD_TEXTS, " a\x0b\x0cb\x1cC\x85  É\n", "\t", "", None, "Never seen"]
    lexicon = lm.Lexicon([lm.END, b"a", b"seen"], np.array([3, 2, 1]), 6, 3)
    words, sizes = lm.words_of_all(pa.array(texts, pa.string()))
    assert words.to_pylist() == [w for t in texts for w in lm.words_of(t)]
    assert sizes.tolist() == [len(lm.words_of(t)) for t in texts]
    rank, borders, others = lexicon.ranks_of_all(pa.array(texts, pa.string()))
    known = {lm.END: 0, b"a": 1, b"seen": 2}
    assert [r.tolist() for r in np.split(rank, borders[1:-1])] == [[*(known.get(w, -1) for w in lm.words_of(t)), 0] for t in texts]
    assert others.to_pylist() == [[w for w in lm.words_of(t) if w not in known] for t in texts]


def test_scores_of_complete_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "LEXICON_WORDS", 60)
    docs = table(spark, [*ODD_TEXTS, *(" ".join(made_up_words(i, 200, 90)) for i in range(60))])
    counts = lm.word_counts(docs)
    known = {bytes(r["word"]): r["n"] for r in counts.collect()}
    want = Counter(w for r in docs.collect() for w in [*lm.words_of(r["text"]), lm.END])
    assert known == want
    lexicon = lm.build_lexicon(counts)
    network = lm.train_network(docs, lexicon)
    fresh = table(spark, [None, "w1 W2 never-seen", "w3 " * 500], 100)
    got = {r["doc_id"]: r for r in lm.score_texts(fresh, counts, lexicon, network).collect()}
    total = np.log10(sum(want.values()) + 0.1 * (len(want) + 1))
    words = [b"w1", b"w2", b"never-seen", lm.END]
    assert got[101]["base_score"] == pytest.approx(sum(np.log10(want[w] + 0.1) - total for w in words))
    assert (got[101]["n_tokens"], got[101]["n_known"], got[100]["n_tokens"]) == (4, 3, 1)
    assert all(r["score"] < 0 for r in got.values())
    # The state is carried on: windows of any length give the same score.
    ids = [lexicon.ids(lexicon.ranks("w3 w4 " * 70)[0])]
    assert network.score(ids, window=7) == pytest.approx(network.score(ids, window=500), rel=1e-4)
    # All next words together have probability 1 within the first word's distribution.
    choices = [np.array([i, 0]) for i in range(network.n + 1)]
    first = [network.output(network.step(network.inputs()[[0]], np.zeros((1, lm.HIDDEN)))[0], c[:1])[0][0] for c in choices]
    assert np.exp(first).sum() == pytest.approx(1, abs=1e-3)


# ---- near duplicates ----

def brute_force_classes(texts):
    def words(t):
        return (t or "").lower().split()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                links.update([i, j])
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g, links[i]) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 20)  # blocks are searched part against part
    rng, texts = random.Random(5), [*ODD_TEXTS]
    passage = made_up_words("shared", 40)
    for family in range(12):
        base = made_up_words(family, rng.choice([4, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"])
           for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    want = brute_force_classes(texts)
    assert got == want
    kept = jaccard.without_near_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "size", "score"]
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g, _ in want.values()}
    assert jaccard.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_shingle_sets_depend_on_words_alone():
    assert len(shingles.shingle_set(None)) == len(shingles.shingle_set(" \n")) == 0
    assert shingles.shingle_set("A b\tc").tolist() == shingles.shingle_set(" a  B c ").tolist()
    assert len(shingles.shingle_set("a b c d e f a b c d e")) == 6


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(0).shuffle(edges)
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("n", [5, 300])
def test_network_learns_from_short_texts(n):
    text = np.append(np.arange(n) % 2 + 1, 0).astype(np.int32)
    network = lm.GatedNetwork(np.bincount(text, minlength=71))
    before = network.score([text])[0]
    network.train(np.append(np.int32(0), text))
    assert network.score([text])[0] > before


def test_network_is_trained_on_every_text(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_TOKENS", 3000)
    docs = table(spark, [*ODD_TEXTS, *(" ".join(made_up_words(i, 300)) for i in range(60))])
    lexicon = lm.build_lexicon(lm.word_counts(docs).cache())
    parts = lm.training_parts(docs, lexicon).collect()
    assert len({r["part"] for r in parts}) == len(parts) > 3
    found = Counter(i for r in parts for i in np.frombuffer(r["tokens"], np.uint16).tolist())
    assert found == Counter(dict(enumerate([*lexicon.counts[:lexicon.modelled].tolist(), lexicon.rare_tokens])))
    # The weights do not depend on how the rows are dealt to tasks.
    one, other = (lm.train_network(d, lexicon).w for d in (docs, docs.repartition(5)))
    assert all(np.allclose(one[k], other[k], atol=1e-5) for k in one)


# ---- benchmark leaks ----

def test_leaks_are_found_despite_changed_words(spark):
    item = made_up_words("item", 30)
    changed = [w if i % 7 else "changed" for i, w in enumerate(item)]
    around = [made_up_words(i, 50) for i in range(4)]
    texts = [" ".join(around[0] + item + around[1]), " ".join(changed + around[2]), " ".join(around[3]).upper(),
             " ".join(around[1] + item[:8]), " ".join(item[3:]).upper(), *ODD_TEXTS]
    benchmark = spark.createDataFrame([(1, " ".join(item), 0), (2, " ".join(item), 0), (3, None, 0), (4, " ", 0)],
                                      "item_id long, text string, doc_id int")
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in got} == {(0, 1, 50), (1, 1, 0), (4, 1, -3)}
    kept = {r["doc_id"] for r in decontamination.without_leaks(table(spark, texts), benchmark).collect()}
    assert kept == set(range(len(texts))) - {0, 1, 4}
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_within_long_texts(spark):
    a, b = made_up_words(1, 40), made_up_words(2, 40)
    texts = [[*a, *"one two three four five".split(), *b], [*a, *"one 2 three 4 five".split(), *b], [*"three four five".split(), *a],
             [*a, *"one 2 3 four 5".split(), *b], [*b, "single", *a], ["four", "five"], [*a, "one", "two", "three"]]
    benchmark = spark.createDataFrame([(1, "One two three four five"), (2, "single")], "item_id long, text string")
    got = decontamination.find_leaks(table(spark, map(" ".join, texts)), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["overlap"]) for r in got} == {
        (0, 1, 40, 1.0), (1, 1, 40, 0.6), (2, 1, -2, 0.6), (4, 2, 40, 1.0), (6, 1, 40, 0.6)}


@pytest.mark.parametrize("length", [8, 10, 12, 15, 25])
def test_items_are_found_with_as_few_equal_words_as_a_leak_needs(spark, length):
    rng = random.Random(length)
    items = [[f"i{i}w{k}" for k in range(length)] for i in range(300)]
    texts = []
    for i, item in enumerate(items):
        changed = set(rng.sample(range(length), length * 4 // 10))
        texts.append(" ".join(made_up_words(i, 20) + ["other" if k in changed else w for k, w in enumerate(item)]
                              + made_up_words(-i, 20)))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert all((r["doc_id"], r["start"]) == (r["item_id"], 20) for r in got)
    assert len(got) >= 0.9 * len(items)


def test_leaks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    items = [made_up_words(i, rng.randrange(1, 12), 6) for i in range(12)]
    texts = [made_up_words(100 + i, rng.randrange(0, 30), 6) for i in range(60)]

    def overlap(item, text):
        return max((sum(0 <= s + k < len(text) and text[s + k] == w for k, w in enumerate(item)) / len(item)
                    for s in range(-len(item), len(text) + 1)), default=0)

    first = {" ".join(item): i for i, item in reversed(list(enumerate(items)))}
    wanted = {(d, i): overlap(items[i], text) for d, text in enumerate(texts) for i in first.values()}
    wanted = {pair: share for pair, share in wanted.items() if share >= decontamination.MIN_OVERLAP}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for most in (decontamination.BROADCAST_SEEDS, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", most)
        monkeypatch.setattr(decontamination, "BROADCAST_PLACES", most)
        got = {(r["doc_id"], r["item_id"]): r["overlap"]
               for r in decontamination.find_leaks(table(spark, map(" ".join, texts)), benchmark).collect()}
        assert got.items() <= wanted.items()
        short = {pair for pair in wanted if len(items[pair[1]]) < min(decontamination.MASKS)}
        assert short <= got.keys() and len(got) >= 0.9 * len(wanted)


def test_very_long_items_fit_in_memory(spark):
    item = [f"w{i}" for i in range(50_000)]
    texts = [" ".join(["before", *item[:40_000]]), " ".join(item[:20_000])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.8)]


def test_clean_texts_stay_beside_leaks_of_the_same_id(spark):
    item, clean = " ".join(made_up_words("item", 30)), " ".join(made_up_words("clean", 30))
    docs = spark.createDataFrame([(1, item), (1, clean), (None, item), (None, clean), (None, None), (2, clean), (2, clean)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.without_leaks(docs, benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, clean), (None, clean), (None, None), (2, clean), (2, clean)], key=str)


# ---- pseudonyms ----

def luhn_valid(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[0::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[1::2]) % 10


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up; the card number is a well-known test number.
    texts = ["Call +1 (017) 555-7713 now", "again +1 (017) 555-7713, card 4111 1111 1111 1111.", "card 4111111111111111!!",
             "joe.b@mail7.example.com", "at 97.51.17.173, born 1987-02-28", "1987-02-30 4111111111111112 300.1.1.1 v2.0",
             None, "", "plain words"]
    got = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(table(spark, texts), "k").collect()}
    assert [got[i] for i in range(5, 9)] == texts[5:]
    phone = got[0].removeprefix("Call ").removesuffix(" now")
    assert phone != "+1 (017) 555-7713" and phone in got[1]
    assert [c.isdigit() for c in phone] == [c.isdigit() for c in "+1 (017) 555-7713"]
    card = got[2].removeprefix("card ").removesuffix("!!")
    assert card != "4111111111111111" and luhn_valid(card) and card in got[1].replace(" ", "")
    assert "joe" not in got[3] and "97.51.17.173" not in got[4] and "1987-02-28" not in got[4]
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(table(spark, texts), "it's")


def test_phones_and_cards_in_any_grouping(spark):
    # All numbers are made up or well-known test numbers.
    phones = ["+15551234567", "+1 555 123 4567", "+33 6 12 34 56 78", "+49 30 12345678", "+34 612 345 678", "+44 (0)20 7946 0958"]
    cards = ["3782 822463 10005", "3782-822463-10005", "378282246310005", "411111 1111111111", "6304 0000 0000 0001 008"]
    texts = [f"call {p}, or not" for p in phones] + [f"card {c}, or not" for c in cards]
    kept = ["1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", "3782 822463 10006", "+1234567", "+1 2 3"]
    got = [r["text"] for r in pseudonyms.pseudonymise(table(spark, texts + kept), "k").orderBy("doc_id").collect()]
    assert got[len(texts):] == kept
    digits = ["".join(c for c in t if c.isdigit()) for t in got]
    for old, new in zip(texts, got):
        assert old != new and [c for c in old if not c.isdigit()] == [c for c in new if not c.isdigit()]
    assert digits[0] == digits[1] and [d[:2] for d in digits[2:6]] == ["33", "49", "34", "44"]
    assert digits[6] == digits[7] == digits[8] and all(map(luhn_valid, digits[6:11]))


def test_tables_of_numbers_stay_and_cost_little(spark):
    # Made-up tables, and well-known test card numbers.
    kept = ["Sales 1995 1996 1997 1998 1999 2000", "1995 1996 1997 1998", " ".join(str(1000 + i % 9000) for i in range(100_000)),
            "a" + "." * 20_000 + "b", "45 12 33 41 27 19 88 64 23 51 17 42"]
    cards = ["41 11 11 11 11 11 11 11", "4111 1111 1111 1111 123", "4111-1111-1111-1111 2024-05-01", "99 4111111111111111 99"]
    dates = ["1799-02-28", "2200-01-01", "x@a" + ".b" * 20_000]
    got = [r["text"] for r in pseudonyms.pseudonymise(table(spark, kept + cards + dates), "k").orderBy("doc_id").collect()]
    assert got[:len(kept)] == kept
    for old, new in zip(cards + dates, got[len(kept):]):
        assert old != new and (len(old) == len(new) or "@" in old)
    assert got[6].endswith(" 123") and got[8].startswith("99 ") and got[8].endswith(" 99")


def test_dates_are_permuted_without_collisions(spark):
    days = spark.range(0, 146097, 29).select("id", F.expr("cast(date_add(date'1800-01-01', cast(id as int)) as string)").alias("text"))
    changed = pseudonyms.pseudonymise(days, "k").select("text").distinct()
    assert changed.count() == days.count() and changed.filter("try_to_timestamp(text) is null").count() == 0


def test_labels_are_sent_to_the_texts(spark):
    docs = spark.createDataFrame([(1, "one", "en"), (2, "two", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for labels above Spark's own limit
    try:
        texts = toxicity.labelled_texts(docs, labels)
        assert "BroadcastHashJoin" in texts._jdf.queryExecution().sparkPlan().toString()
        assert [r["label"] for r in texts.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
