"""Jobs that compare rows, ranges, levels and spans, on made-up rows against brute force."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecheck.operators import dependencies, hashtree, misspelt, series, summaries
from tablecheck.operators import rules as R
from tablecheck.operators.verify import verify
from tablecheck.plans import profiles, rates
from tablecheck.plans.tables import RATE_KEYS, load
from tablecheck.sources import quoted
from tablecheck.sources.quoted import read_quoted_csv


@pytest.mark.parametrize("split", [7, 100, 1_000_000])
def test_records_do_not_depend_on_file_splits(spark, tmp_path, split):
    rng = random.Random(split)
    text = lambda: "".join(rng.choice(['"', "\n", "\r\n", "\\", ",", "é", "漢", " ", "a" * 30]) for _ in range(rng.randrange(12)))
    rows = [(str(i), text(), text()) for i in range(150)]
    quoted = lambda v: '"' + v.replace('"', '""') + '"'
    lines = ["a,b,c", *(",".join(map(quoted, r)) for r in rows)]
    (tmp_path / "one.csv").write_bytes("\n".join(lines).encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df = read_quoted_csv(spark, str(tmp_path))
        assert df.columns == ["a", "b", "c"]
        assert Counter(map(tuple, df.collect())) == Counter((a, b or None, c or None) for a, b, c in rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_quotes_are_counted_where_lines_are_read():
    rng = random.Random(3)
    parts = sorted(rng.randrange(6) for _ in range(60))
    lines = [{"file": "f", "part": p, "part_id": p, "position": i, "line": "", "quotes": rng.randrange(2)} for i, p in enumerate(parts)]
    cuts = [0, 1, 9, 9, 30, 60]
    found = [r for b in quoted._placed(pa.RecordBatch.from_pylist(lines[i:j], schema=pa.schema(
        {"file": pa.string(), "part": pa.int64(), "part_id": pa.int64(), "position": pa.int64(), "line": pa.string(), "quotes": pa.int64()}))
        for i, j in zip(cuts, cuts[1:])) for r in b.to_pylist()]
    for i, (r, line) in enumerate(zip(found, lines, strict=True)):
        before = {j: sum(x["quotes"] for x in lines[:j] if x["part"] == line["part"]) % 2 for j in range(i + 1) if parts[j] == parts[i]}
        latest = [max((j for j, odd in before.items() if odd == parity), default=None) for parity in (0, 1)]
        assert (r["position"], r["before"], r["even"], r["odd"]) == (i, before[i], *latest)


def test_tree_difference_equals_symmetric_difference(spark, sf001):
    a, b = load(spark, sf001, "rate_extract"), load(spark, sf001, "rate_published")
    h = F.xxhash64(*RATE_KEYS)
    found = hashtree.tree_difference(a, b, [*RATE_KEYS, "LM_ACPT"], {"wide": F.pmod(h, F.lit(64)), "narrow": F.pmod(h, F.lit(1 << 20))},
                                     ("extract", "published"))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, rates.symmetric_difference(spark, sf001).collect()))


def test_reversals_equal_all_pairs(spark):
    rng = random.Random(5)
    points = {(rng.choice(["a", None]), rng.randrange(12), float(rng.randrange(9))) for _ in range(120)}
    got = series.reversals(spark.createDataFrame(list(points), "k string, y int, v double"), ["k"], "y", "v")
    want = [(p[0], p[1], q[1], p[2], q[2]) for p in points for q in points if p[0] == q[0] and p[1] < q[1] and p[2] > q[2]]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_dependencies_equal_trying_all_sets(spark):
    rng = random.Random(6)
    rows = [(a, b, c, f"{a}{b}" if rng.random() > 0.01 else "?", "same") for a, b, c in
            ((rng.randrange(4), rng.randrange(5), rng.choice([None, 1])) for _ in range(400))]
    names = ["a", "b", "c", "ab", "one"]
    got = dependencies.dependencies(spark.createDataFrame(rows, "a int, b int, c int, ab string, one string"), names[:3], names, 0.02)
    want = {}
    for size in range(4):
        for left in combinations(range(3), size):
            for right in range(5):
                if right in left or any(set(x) < set(left) and y == right for x, y in want):
                    continue
                groups = {}
                for r in rows:
                    groups.setdefault(tuple(r[i] for i in left), Counter())[r[right]] += 1
                error = 1 - sum(max(g.values()) for g in groups.values()) / len(rows)
                if error <= 0.02:
                    want[left, right] = round(error, 9)
    assert {(tuple(r[0]), r[1]): round(r[2], 9) for r in got.collect()} == {
        (tuple(names[i] for i in left), names[right]): e for (left, right), e in want.items()}


@pytest.mark.parametrize("task_rows", [20, 300])
def test_dependencies_ruled_out_by_parts_are_not_counted_over_all_rows(spark, monkeypatch, task_rows):
    df = spark.createDataFrame([(i % 200, i % 3, i, i % 200 // 2) for i in range(3000)], "id int, few int, row int, half int").repartition(2)
    usual = {tuple(map(str, r)) for r in dependencies.dependencies(df, ["id", "few"], df.columns, 0.02).collect()}
    assert usual == {("['id']", "half", "0.0")}
    monkeypatch.setattr(dependencies, "TASK_ROWS", task_rows)
    errors, counted = dependencies._errors, []

    def recorded(hashed, candidates, within=()):
        counted.extend([] if within else candidates)
        return errors(hashed, candidates, within)

    monkeypatch.setattr(dependencies, "_errors", recorded)
    assert usual == {tuple(map(str, r)) for r in dependencies.dependencies(df, ["id", "few"], df.columns, 0.02).collect()}
    assert (("id", "few"), "row") not in counted and (("few",), "half") not in counted


def test_nearest_entries_equal_comparing_all(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(7)
    word = lambda: "".join(rng.choice("ab😀") for _ in range(rng.randrange(7)))
    entries, texts = {word() for _ in range(12)}, {word() for _ in range(80)} | {"a" * 50}
    got = misspelt.nearest_entries(spark.createDataFrame([(t,) for t in texts], "text string"),
                                   spark.createDataFrame([(e,) for e in entries], "entry string"))
    want = {}
    for t in texts:
        least = min(distance(t, e) for e in entries)
        if least <= 2:
            want[t] = (least, sorted(e for e in entries if distance(t, e) == least))
    assert {r["text"]: (r["distance"], r["entries"]) for r in got.collect()} == want


def test_summaries_grow_without_rereading(spark, tmp_path, sf0001):
    feed = load(spark, sf0001, "distributor_feed").withColumn("month", F.month("batch_date"))
    middle = feed.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    table = summaries.SummaryTable(spark, str(tmp_path / "s"), ["month"], ["STATE", "AGE"], ["AGE"])
    table.add(feed.where(F.col("landed_at") <= middle))
    held = table.read().count()
    table.add(feed)
    table.add(feed)  # nothing new
    whole = summaries.merged(table.read(), "month").groupBy("column_name").agg(F.sum("rows").alias("rows")).collect()
    assert {r["column_name"]: r["rows"] for r in whole} == dict.fromkeys(["STATE", "AGE"], feed.count())
    assert 0 < held < table.read().count()


def test_month_spans_stay_within_their_error(spark, sf001):
    feed = load(spark, sf001, "distributor_feed")
    last = feed.agg(F.max(F.date_format("batch_date", "yyyy-MM"))).first()[0]
    got = {r["column_name"]: r for r in profiles.profile_month_spans(spark, sf001)
           .where((F.col("last_month") == last) & (F.col("months") == 12)).collect()}
    year = feed.where(F.add_months(F.trunc("batch_date", "month"), 12) > F.lit(f"{last}-01").cast("date"))
    for c in ("DISTIBUTOR_ID", "STATE", "GENDER", "AGE", "SALARY"):
        rows, nulls, distinct = year.agg(F.count("*"), F.count_if(F.col(c).isNull()), F.count_distinct(c)).first()
        assert (got[c]["rows"], got[c]["nulls"]) == (rows, nulls) and abs(got[c]["distinct_values"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("sql", ["AGE IN (0, 1, 2)", "AGE + 1 < 15", "abs(AGE) <= 100", "SALARY > AGE", "`AGE` > 3 AND STATE != 'AGE'"])
def test_sql_rules_read_named_columns_as_numbers(spark, sf001, sql):
    feed = load(spark, sf001, "distributor_feed")
    rule = R.satisfies(sql, sql, numbers=["AGE", "SALARY"]).where("AGE * 1 < 90")
    typed = feed.withColumns({c: rates.number(c) for c in ("AGE", "SALARY")}).where("AGE < 90")
    result = verify(feed, R.numbered([rule, R.is_complete("STATE")])).orderBy("ordinal").collect()
    assert (result[0]["passed_rows"], result[0]["scope_rows"]) == (typed.where(sql).count(), typed.count())
    assert result[1]["scope_rows"] == feed.count()


def test_current_record_moves_whole_rows_once(spark):
    # Rows made up for the test.
    rows = [("a", 1, 1, "x"), ("a", 1, 2, "y"), ("a", 3, 1, "z"), ("a", 90 * 86_400, 1, "w"), ("b", 5, 1, "v"), (None, 5, 1, "u")]
    df = spark.createDataFrame(rows, "id string, s long, line long, v string").withColumn("landed", F.timestamp_seconds("s"))
    found = series.with_current(df, "id", "landed", ["line"], ["v"])
    assert sorted((r["id"], r["s"], r["line"], r["current"] and r["current"]["v"]) for r in found.collect()) == [
        ("a", 1, 1, None), ("a", 1, 2, None), ("a", 3, 1, "y"), ("a", 90 * 86_400, 1, "z"), ("b", 5, 1, None)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1 and plan.count("Scan") == 2
