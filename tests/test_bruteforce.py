"""Jobs without a SQL restatement, checked against plain-Python versions on
the sf0.01 and odd tables."""

import re
from collections import defaultdict

import pandas as pd
import pytest

from tablecheck.plans import rates
from tablecheck.plans.tables import RATE_KEYS, RATE_VALUES, RECORD_COLUMNS
from tablecheck.plans.validation import distributor_inputs

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(v):
    if v is None:
        return None
    s = v.strip(" \t\n\r\x0b\x0c")
    return float(s) if NUMBER.fullmatch(s) else None


def csv_fields(line):
    """CSV fields of one line: quoted fields may hold commas and doubled
    quotes, spaces after the closing quote are skipped, empty is None."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed:
                k = line.find(",", j)
                out.append("".join(buf) or None)
                if k < 0:
                    return out
                i = k + 1
                continue
        k = line.find(",", i)
        out.append((line[i:] if k < 0 else line[i:k]) or None)
        if k < 0:
            return out
        i = k + 1


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def _trimmed_key(r, keys):
    return tuple(None if r[k] is None else r[k].strip(" ") for k in keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cell_differences_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sets = []
    for table in ("rate_extract", "rate_published"):
        per = defaultdict(set)
        for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect():
            key = _trimmed_key(r, RATE_KEYS)
            for c in RATE_VALUES:
                per[(key, c)].add(number(r[c]))
        sets.append(per)
    a, b = sets
    keys_a = {k for k, _ in a}
    keys_b = {k for k, _ in b}
    order = lambda s: sorted(s, key=lambda x: (x is not None, x if x is not None else 0.0))
    want = {(*k, c): (order(a[(k, c)]), order(b[(k, c)]))
            for k in keys_a & keys_b for c in RATE_VALUES if a[(k, c)] != b[(k, c)]}
    got = {tuple(r[:6]): (list(r["a_values"]), list(r["b_values"]))
           for r in rates.rate_cell_differences(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_year_gaps_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    years = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/rate_extract.parquet").collect():
        y = number(r["BENCH_YEAR"])
        if y is not None and y == int(y):
            years[_trimmed_key(r, RATE_KEYS[:4])].add(int(y))
    want = {k: (min(v), max(v), len(v), sorted(set(range(min(v), max(v) + 1)) - v)) for k, v in years.items()}
    got = {tuple(r[:4]): (r["first_year"], r["last_year"], r["years"], list(r["missing"]))
           for r in rates.rate_year_gaps(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restatements_match_python(spark, request, folder):
    from decimal import ROUND_HALF_UP, Decimal
    data_dir = request.getfixturevalue(folder)
    pattern = re.compile(r"^[ \t\n\r\x0b\x0c]*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)"
                         r"[ \t\n\r\x0b\x0c]*$")
    sides = []
    for table in ("rate_extract", "rate_published"):
        per = defaultdict(list)
        for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect():
            key = _trimmed_key(r, RATE_KEYS)
            for c in RATE_VALUES:
                m = pattern.match(r[c]) if r[c] is not None else None
                per[(key, c)].append(m.group(1) if m else None)
        sides.append(per)
    a, b = sides

    def places(t):
        return len(t.split(".", 1)[1].split("e")[0].split("E")[0]) if "." in t else 0

    want = {}
    for k in a.keys() & b.keys():
        ta, tb = a[k], b[k]
        if None in ta or None in tb or len({Decimal(t) for t in ta}) != 1 or len({Decimal(t) for t in tb}) != 1:
            continue
        xa, xb = Decimal(min(ta)), Decimal(min(tb))
        if xa == xb:
            continue
        pa, pb = places(min(ta)), places(min(tb))
        if pa > pb:
            prec = xa.quantize(Decimal(1).scaleb(-pb), rounding=ROUND_HALF_UP) == xb
        elif pb > pa:
            prec = xb.quantize(Decimal(1).scaleb(-pa), rounding=ROUND_HALF_UP) == xa
        else:
            prec = False
        want[(*k[0], k[1])] = "precision" if prec else "restated"
    got = {tuple(r[:6]): r["kind"] for r in rates.rate_restatements(spark, data_dir).collect()}
    assert got == want


def test_field_splitter_matches_python_on_random_lines(spark):
    import random
    from pyspark.sql import functions as F
    from tablecheck.sources.landing import split_fields
    rng = random.Random(7)
    alphabet = ["a", "b", " ", ",", '"', '"', "x", "1"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = {r["line"]: list(r["f"]) for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()}
    for ln in lines:
        assert got[ln] == csv_fields(ln), ln


def _landed_records(lines):
    """Records of raw lines (file, line_no, line), by each file's own header."""
    headers = {r[0]: [(f or "").upper() for f in csv_fields(strip_cr(r[2]).lstrip("\ufeff"))] for r in lines if r[1] == 1}
    for file, line_no, line in lines:
        text = strip_cr(line)
        if line_no > 1 and text and file in headers:
            fields, names = csv_fields(text), headers[file]
            yield (file, *(fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                           for c in RECORD_COLUMNS))
