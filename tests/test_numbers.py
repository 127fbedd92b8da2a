"""The number reader against Python on random strings."""

import random
import re

from pyspark.sql import functions as F

from tablecheck.functions.numbers import number, number_sql

ALPHABET = list("0123456789") * 3 + ["+", "-", ".", "e", "E", " ", "\t", "\n", " ", "x", ",", "٣", "N", "a"]
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\x0b\x0c")
    return float(t) if PLAIN.fullmatch(t) else None


def test_number_matches_python_on_random_text(spark):
    rng = random.Random(20250101)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    values += [None, "", " 1e2 ", "-0", ".5", "5.", "1.5e-3", "+7", "1e400", "007"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", number("v").alias("a"), F.expr(number_sql("v")).alias("b")).collect()
    for r in got:
        want = python_number(r["v"])
        assert r["a"] == want and r["b"] == want, (r["v"], r["a"], r["b"], want)


def test_only_ascii_white_space_may_follow_a_number(spark):
    values = ["42", "42 \n", "42\u0085", "42\u2028", "42\u2029"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(number("v")).collect()] == [42.0, 42.0, None, None, None]


def test_one_carriage_return_is_removed_from_a_line(spark):
    from tablecheck.sources.landing import clean_line
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "v string")
    assert [r[0] for r in df.select(clean_line(df["v"])).collect()] == ["a\r", "a", "a"]


def test_negative_zero_is_no_other_number(spark):
    from tablecheck.operators.compare import cell_differences
    a = spark.createDataFrame([("k", "0"), ("k", "-0")], "k string, v string")
    b = spark.createDataFrame([("k", "0.0")], "k string, v string")
    assert cell_differences(a, b, ["k"], ["v"]).count() == 0
