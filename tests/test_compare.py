"""Table comparison operators against brute-force versions on small rows."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tablecheck.operators import compare as C

SCHEMA = "k1 string, k2 string, v string"
# Rows made up for the test: NULL keys, repeats, a conflicting repeat.
A = [("x", None, "1"), ("x", None, "1"), ("y", "p", "2"), ("z", "q", None), ("w", "r", "5")]
B = [("x", None, "1"), ("y", "p", "3"), ("z", "q", None), ("u", "s", "7")]


def dfs(spark):
    return spark.createDataFrame(A, SCHEMA), spark.createDataFrame(B, SCHEMA)


def test_symmetric_difference_equals_two_subtracts(spark):
    a, b = dfs(spark)
    cols = ["k1", "k2", "v"]
    got = Counter((r["k1"], r["k2"], r["v"], r["side"]) for r in C.symmetric_difference(a, b, cols).collect())
    want = Counter([(*r, "a") for r in a.subtract(b).collect()] + [(*r, "b") for r in b.subtract(a).collect()])
    assert got == want
    swapped = Counter((r["k1"], r["k2"], r["v"], r["side"]) for r in C.symmetric_difference(b, a, cols).collect())
    assert swapped == Counter((k1, k2, v, "b" if s == "a" else "a") for k1, k2, v, s in got)


def test_is_column_equal_laws(spark):
    a, b = dfs(spark)
    assert not C.is_column_equal(a, b, ["k1", "k2"], "v").first()["equal"]
    assert C.is_column_equal(a, a.union(a), ["k1", "k2"], "v").first()["equal"]
    row = C.is_column_equal(b, b, ["k1", "k2"], "v").first()
    assert (row["equal"], row["status"]) == (True, "Success")


def test_column_set_differences_and_key_presence(spark):
    a, b = dfs(spark)
    out = {r["column_name"]: (r["only_a"], r["only_b"]) for r in
           C.column_set_differences(a, b, ["k1", "k2"], ["v"]).collect()}
    assert out == {"v": (2, 2)}
    keys = {r["side"]: r["keys"] for r in C.key_presence(a, b, ["k1", "k2"]).collect()}
    assert keys == {"both": 3, "extract_only": 1, "published_only": 1}


def test_duplicate_keys(spark):
    a = spark.createDataFrame(A + [("y", "p", "9")], SCHEMA)
    out = {(r["k1"], r["k2"]): (r["rows"], r["distinct_rows"], r["conflict"])
           for r in C.duplicate_keys(a, ["k1", "k2"]).collect()}
    assert out == {("x", None): (2, 1, False), ("y", "p"): (2, 2, True)}


def test_cell_differences_brute_force(spark):
    a = spark.createDataFrame([("x", None, "1.50"), ("x", None, "n/a"), ("y", "p", "2"), ("z", "q", "3")], SCHEMA)
    b = spark.createDataFrame([("x", None, "1.5"), ("y", "p", "2.0"), ("y", "p", "4"), ("w", "r", "1")], SCHEMA)
    out = {(r["k1"], r["k2"]): (r["a_values"], r["b_values"])
           for r in C.cell_differences(a, b, ["k1", "k2"], ["v"]).collect()}
    assert out == {("x", None): ([None, 1.5], [1.5]), ("y", "p"): ([2.0], [2.0, 4.0])}


def test_fingerprint_ignores_order_and_tells_tables_apart(spark):
    a, b = dfs(spark)
    fa = C.fingerprint(a, "a").first()["fingerprint"]
    shuffled = C.fingerprint(a.repartition(3).orderBy(F.rand(7)), "a").first()["fingerprint"]
    assert fa == shuffled
    assert fa != C.fingerprint(b, "b").first()["fingerprint"]
    swapped = spark.createDataFrame([(None, "x", "1")], SCHEMA)
    same_values = spark.createDataFrame([("x", None, "1")], SCHEMA)
    assert C.fingerprint(swapped, "s").first()[2] != C.fingerprint(same_values, "t").first()[2]
    empty = C.fingerprint(a.limit(0), "e").first()
    assert (empty["rows"], empty["fingerprint"]) == (0, 0)


def test_heavy_keys_give_the_same_cells(spark):
    # Made-up rows in which one key, with a NULL part, holds most of both tables.
    a = spark.createDataFrame([("hot", None, str(i % 7)) for i in range(90)] + A, SCHEMA)
    b = spark.createDataFrame([("hot", None, str(i % 5)) for i in range(70)] + B, SCHEMA)
    usual, split = ({tuple(r) for r in C.compared_cells(a, b, ["k1", "k2"], ["v"], heavy_rows=n).collect()}
                    for n in (1000, 20))
    assert usual == split and ("hot", None, "v", "6", True, False) in split


def test_cells_are_compared_by_more_tasks_when_there_are_more_rows(spark, monkeypatch):
    monkeypatch.setattr(C, "TASK_ROWS", 16)
    rows = spark.range(1000).selectExpr("id AS k", "'1' AS v")
    cells = C.compared_cells(rows, rows, ["k"], ["v"])
    assert re.search(r"hashpartitioning\(k#\d+L?, 125\)", cells._jdf.queryExecution().toString())
    assert cells.where("in_a AND in_b").count() == 1000


def test_a_task_compares_the_cells_of_few_rows(spark):
    rows = spark.range(200_000).selectExpr("id AS k", "'1' AS v")
    plan = C.compared_cells(rows, rows, ["k"], ["v"])._jdf.queryExecution().toString()
    assert int(re.search(r"hashpartitioning\(k#\d+L?, (\d+)\)", plan)[1]) >= 40
