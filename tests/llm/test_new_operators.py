"""Toxicity, conversation repair and manifest on small made-up rows."""

import hashlib
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tablecheck.llm import conversations, manifest, toxicity

# ---- toxicity ----


def made_up_documents(n, seed):
    """Texts of random words, of which every third holds an insult, the label."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 80))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Idiot,", "scum!", "moron"]))
        rows.append((i, " ".join(words), ["en", "de", None][i % 2], int(i % 3 == 0), "x"))
    return rows


def test_toxicity_finds_insults_in_unseen_texts(spark):
    schema = "doc_id long, text string, lang string, toxic int, score string"
    docs = spark.createDataFrame(made_up_documents(900, 1), schema)
    labels = docs.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    model, thresholds = toxicity.learn_toxicity(docs.drop("toxic"), labels)
    assert set(thresholds) <= {"en", "de"}
    unseen = made_up_documents(300, 2)
    unseen[1:1] = [(1000, None, None, 0, "x"), (1001, "", None, 0, "x"), (1002, " ".join(["w1"] * 200_000 + ["scum"]), None, 1, "x")]
    scored = toxicity.score_toxicity(spark.createDataFrame(unseen, schema), model, "doc_id", "lang", "toxic")
    rows = toxicity.flag_toxic(scored.withColumnRenamed("toxic", "label"), thresholds).collect()
    assert len(rows) == len(unseen) and all(0 <= r["score"] <= 1 for r in rows)
    assert sum((r["score"] >= 0.3) == bool(r["label"]) for r in rows) >= 0.95 * len(rows)
    by_id = {r["doc_id"]: r["score"] for r in rows}
    assert by_id[1000] == by_id[1001] < 0.3 <= by_id[1002]


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame(made_up_documents(4, 1), "doc_id long, text string, lang string, toxic int, score string")
    model, thresholds = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic").limit(0))
    assert thresholds == {} and {r[0] for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model, "doc_id").count() == 0


def test_toxicity_learns_from_long_texts_and_in_many_parts(spark, monkeypatch):
    # Made-up texts; the ones with insults are all long.
    rows = [(i, text + (" w301" * 12_000 if toxic else ""), lang, toxic, x)
            for i, text, lang, toxic, x in made_up_documents(45, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string")
    model, _ = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    assert len({r[0] for r in toxicity.score_toxicity(docs, model).collect()}) > 1

    monkeypatch.setattr(toxicity, "PART_TEXTS", 250)
    docs = spark.createDataFrame(made_up_documents(1500, 1), docs.schema)
    model, _ = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    unseen = spark.createDataFrame(made_up_documents(300, 2), docs.schema).drop("score")
    rows = toxicity.score_toxicity(unseen, model, "toxic").collect()
    assert sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in rows) >= 0.95 * len(rows)


def test_calibration_of_few_confident_errors_stays_moderate():
    model = toxicity.TextNetwork()
    margins = model.calibrate(np.array([-40.0, -30.0, 20.0]), np.array([100.0, 0, 1]), np.array([0, 3.0, 4]))
    assert np.abs(margins).max() < 20 and (np.diff(margins) > 0).all()


# ---- conversations ----

def all_repairs(symbols, most_inserted):
    """(cost, audit) of every way to repair a short conversation, by trying all strings of edits."""
    for n in range(len(symbols), len(symbols) + most_inserted + 1):
        for audit in product("DIKR", repeat=n):
            if n - audit.count("I") != len(symbols):
                continue
            rest, before, cost = iter(symbols), "", 0
            for letter in audit:
                role, fault = (None, "") if letter == "I" else next(rest)
                cost += {"K": 0, "R": 1, "D": 2, "I": 5}[letter] + 5 * (fault == "t" and letter != "D")
                if letter == "D":
                    continue
                wanted = "a" if before == "u" else "u"
                ok = role == wanted or (before == "" and role == "s") if letter == "K" else True
                if fault in ("b", "d") or not ok:
                    break
                before = role if letter == "K" else wanted
            else:
                if before in ("", "a"):
                    yield cost, "".join(audit)


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        symbols = [(rng.choice("suat"), rng.choice(["", "", "b", "d", "t"])) for _ in range(rng.randrange(0, 5))]
        runs = []
        for s in symbols:
            if runs and runs[-1][0] == s:
                runs[-1] = (s, runs[-1][1] + 1)
            else:
                runs.append((s, 1))
        cost, edits = conversations.cheapest_edits(runs)
        assert (cost, "".join(letter for _, letter, _ in edits)) == min(all_repairs(symbols, 2))


def test_long_runs_cost_what_single_steps_cost():
    symbol = ("u", "")
    after = conversations._END
    for _ in range(1000):
        after = conversations._before(symbol, 1, after)
    assert conversations._before(symbol, 1000, conversations._END) == after


def test_conversations_are_repaired(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 4, "user", "Hi."), (1, 5, "assistant", " \t"),
            (2, None, "user", None), (None, 3, "tool", "x" * 100_000 + "."), (None, 3, "assistant", "Fine!")]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, gaps int, audit string")
    known = spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")
    got = {r["conv_id"]: r for r in conversations.repair_conversations(turns, known).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, 7, None}
    assert tuple(got[1])[1:] == (2, 1, 1, 0, 0, 4, "KKDD", sha("user:Hi.\nassistant:Yes?"))
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert got[None]["audit"] in ("DD", "KR", "RR") or got[None]["cost"] <= 4
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


# ---- manifest ----

def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([manifest.digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, s, None, i, f"Text {i}") for s, n in ((None, 1), ("a", 17), ("é", 4100)) for i in range(n)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, root string")
    changed = F.when((F.col("doc_id") == 3) & (F.col("source") == "é"), "text 3").otherwise(F.col("text"))
    got = manifest.document_manifest(docs.repartition(5), changed).collect()
    leaf = lambda r: manifest.digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    trees = [plain_tree([leaf(r) for r in rows if r[1] == s]) for s in (None, "a", "é")]
    root = plain_tree([t[-1][0] for t in trees])[-1][0]
    assert {r["root"] for r in got} == {root} and len(got) == len(rows)
    assert sorted(r["subroot"] for r in got) == sorted(t[-1][0] for t in trees for _ in t[0])
    assert [r["leaf"] for r in got if not r["verified"]] == [leaf((3, "é", None, 3, "Text 3"))]
    assert all((r["folded_root"] == root) == r["verified"] for r in got)
    assert manifest.document_manifest(docs.limit(0)).count() == 0


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(None, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string")
    row = manifest.document_manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == manifest.digest("-----") and row["proof_sha256"] == manifest.digest("")
