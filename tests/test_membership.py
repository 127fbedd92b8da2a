"""Lookup joins: the salted shuffle path gives the broadcast path's rows."""

from collections import Counter

from pyspark.sql import functions as F

from tablecheck.operators.membership import flag_membership, lookup_join


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_equals_broadcast_join(spark):
    # A made-up feed where one id holds most rows, plus NULL and unknown ids.
    feed = spark.createDataFrame([("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
                                 "id string, n int")
    ref = spark.createDataFrame([("hot", "x"), ("a", "y"), ("b", None)], "rid string, v string")
    for how in ("left", "inner"):
        small = lookup_join(feed, "id", ref, "rid", how=how)
        salted = lookup_join(feed, "id", ref, "rid", how=how, broadcast_limit=0, salt_buckets=7)
        assert rows(small) == rows(salted)
        assert small.columns == salted.columns == ["id", "n", "v"]


def test_flag_membership_both_paths(spark):
    feed = spark.createDataFrame([("hot",)] * 50 + [("cold",), (None,)], "id string")
    ref = spark.createDataFrame([("hot",), ("hot",)], "id string")
    for limit in (10, 0):
        flagged = flag_membership(feed, "id", ref, "id", "known", broadcast_limit=limit)
        got = Counter((r["id"], r["known"]) for r in flagged.collect())
        assert got == Counter({("hot", True): 50, ("cold", False): 1, (None, False): 1})


def test_salted_plan_spreads_the_hot_key(spark):
    from tablecheck.operators.membership import _salt
    feed = spark.createDataFrame([("hot", i) for i in range(64)], "id string, n int")
    ref = spark.createDataFrame([("hot", "x")], "rid string, v string")
    salted = lookup_join(feed, "id", ref, "rid", how="inner", broadcast_limit=0, salt_buckets=8)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "__salt" in plan
    salts = {r[0] for r in feed.select(_salt(feed, 8)).collect()}
    assert len(salts) == 8
    again = {r[0] for r in feed.repartition(3).select(_salt(feed, 8)).collect()}
    assert again == salts


def test_wide_references_are_not_broadcast(spark):
    from tablecheck.operators.membership import fits_broadcast
    ref = spark.createDataFrame([("a", "x" * 1000), ("b", None)], "rid string, v string")
    assert fits_broadcast(ref) and not fits_broadcast(ref, byte_limit=1000) and not fits_broadcast(ref, key_limit=1)
    assert fits_broadcast(ref.limit(0), byte_limit=0)
