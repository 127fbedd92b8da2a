"""Reconciliation jobs between the extract and the published rate table.

Both tables hold one benchmark rate table as text: five key columns and
twenty measure and trend columns. Keys are compared after removing outer
spaces (case kept, NULL equal to NULL); values as given, or as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.numbers import PADDED_DECIMAL, number
from tablecheck.operators import compare as C
from tablecheck.operators.dependencies import dependencies
from tablecheck.operators.partitioning import spread
from tablecheck.operators.normalize import round_columns as round_fn, select_normalized as select_fn, trim_keys
from tablecheck.operators.series import reversals
from tablecheck.plans import sqltext as S
from tablecheck.plans.tables import RATE_KEYS, RATE_MEASURES, RATE_VALUES, load

EXTRACT, PUBLISHED = "rate_extract", "rate_published"
SERIES_KEYS = RATE_KEYS[:4]
LAST_YEAR = 9999


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, EXTRACT), load(spark, data_dir, PUBLISHED)


def trimmed_keys(df: DataFrame, keys=RATE_KEYS) -> DataFrame:
    return trim_keys(df, keys)


def rate_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure and trend column: (trimmed keys, rounded value) tuples
    only in the extract and only in the published table."""
    a, b = _pair(spark, data_dir)
    rounded = lambda c: F.round(number(c), 0) + F.lit(0.0)  # -0 and 0 are one number
    return C.column_set_differences(trimmed_keys(a), trimmed_keys(b), RATE_KEYS, RATE_VALUES, read=rounded)


def symmetric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _pair(spark, data_dir)
    return C.symmetric_difference(a, b, [*RATE_KEYS, "LM_ACPT"], ("extract", "published"))


def is_column_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _pair(spark, data_dir)
    return C.is_column_equal(a, b, RATE_KEYS, "LM_AC")


def rate_key_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _pair(spark, data_dir)
    return C.key_presence(trimmed_keys(a), trimmed_keys(b), RATE_KEYS)


def rate_cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _pair(spark, data_dir)
    return C.cell_differences(trimmed_keys(a), trimmed_keys(b), RATE_KEYS, RATE_VALUES)


def rate_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_keys(load(spark, data_dir, EXTRACT), RATE_KEYS)


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _pair(spark, data_dir)
    return C.fingerprint(a, EXTRACT).unionByName(C.fingerprint(b, PUBLISHED))


def round_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_fn(load(spark, data_dir, EXTRACT), RATE_VALUES)


def select_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_fn(load(spark, data_dir, PUBLISHED), RATE_KEYS, RATE_MEASURES)


def rate_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing whole benchmark years inside each series of the extract.

    A year has at most four digits; larger numbers are no years and are ignored."""
    df = trimmed_keys(load(spark, data_dir, EXTRACT), SERIES_KEYS)
    year = number("BENCH_YEAR")
    years = (df.select(*SERIES_KEYS, year.alias("y"))
             .where(F.col("y").between(-LAST_YEAR, LAST_YEAR) & (F.col("y") == F.floor("y")))
             .select(*SERIES_KEYS, F.col("y").cast("int").alias("y"))
             .distinct())
    per = years.groupBy(*SERIES_KEYS).agg(F.min("y").alias("first_year"), F.max("y").alias("last_year"),
                                          F.count(F.lit(1)).cast("int").alias("years"),
                                          F.collect_list("y").alias("present"))
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("present")))
    return per.select(*SERIES_KEYS, "first_year", "last_year", "years", missing.alias("missing"))


def rate_year_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of points of one rate series in which the later year has the lower LM_ACPT."""
    df = trimmed_keys(load(spark, data_dir, EXTRACT), SERIES_KEYS)
    year, value = number("BENCH_YEAR"), number("LM_ACPT") + F.lit(0.0)
    points = (df.select(*SERIES_KEYS, year.alias("year"), value.alias("value"))
              .where(F.col("year").between(-LAST_YEAR, LAST_YEAR) & (F.col("year") == F.floor("year")) & F.col("value").isNotNull())
              .withColumn("year", F.col("year").cast("int")).distinct())
    return reversals(points, SERIES_KEYS, "year", "value").withColumnsRenamed({"earlier": "earlier_year", "later": "later_year"})


# Largest share of rows that may contradict a dependency between columns.
DEPENDENCY_ERROR = 0.02


def rate_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rate table the smallest sets of key columns that determine its other columns, with their error."""
    out = None
    for name in (EXTRACT, PUBLISHED):
        df = trimmed_keys(load(spark, data_dir, name)).withColumn("LOB", F.upper("LOB")).withColumn(
            "BENCH_YEAR", number("BENCH_YEAR") + F.lit(0.0))
        found = dependencies(df, RATE_KEYS, [*RATE_KEYS, *RATE_VALUES], DEPENDENCY_ERROR).select(F.lit(name).alias("table_name"), "*")
        out = found if out is None else out.unionByName(found)
    return out


# -- DuckDB restatements, for tests --------------------------------------------

def _keys(trim: bool = False) -> str:
    return ", ".join(f"trim({S.q(k)}, ' ') AS {S.q(k)}" if trim else S.q(k) for k in RATE_KEYS)


SYMMETRIC_DIFFERENCE_SQL = (
    f"WITH a AS (SELECT DISTINCT {_keys()}, \"LM_ACPT\" FROM rate_extract), "
    f"b AS (SELECT DISTINCT {_keys()}, \"LM_ACPT\" FROM rate_published) "
    f"SELECT *, 'extract' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b) "
    f"UNION ALL SELECT *, 'published' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)")
LM_AC_EQUAL_SQL = (
    f"WITH a AS (SELECT DISTINCT {_keys()}, \"LM_AC\" FROM rate_extract), "
    f"b AS (SELECT DISTINCT {_keys()}, \"LM_AC\" FROM rate_published), "
    f"d AS (SELECT * FROM (SELECT * FROM a EXCEPT SELECT * FROM b) "
    f"UNION ALL SELECT * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) "
    f"SELECT 'LM_AC' AS column_name, count(*) = 0 AS equal, "
    f"CASE WHEN count(*) = 0 THEN 'Success' ELSE 'Failure' END AS status FROM d")
KEY_PRESENCE_SQL = (
    f"WITH a AS (SELECT DISTINCT {_keys(True)} FROM rate_extract), "
    f"b AS (SELECT DISTINCT {_keys(True)} FROM rate_published) "
    f"SELECT 'both' AS side, (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS keys "
    f"UNION ALL SELECT 'extract_only', (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) "
    f"UNION ALL SELECT 'published_only', (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a))")
DUPLICATE_KEYS_SQL = (
    f"WITH full_rows AS (SELECT *, count(*) AS n FROM rate_extract GROUP BY ALL) "
    f"SELECT {_keys()}, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflict "
    f"FROM full_rows GROUP BY {_keys()} HAVING sum(n) >= 2")
ROUNDED_EXTRACT_SQL = (
    f"SELECT {_keys()}, "
    + ", ".join(f"round({S.num(v)}) + 0.0 AS {S.q(v)}" for v in RATE_VALUES)
    + " FROM rate_extract")
NORMALIZED_PUBLISHED_SQL = (
    f"SELECT {_keys(True)}, " + ", ".join(S.q(v) for v in RATE_MEASURES) + " FROM rate_published")


def _reconcile_one(v: str) -> str:
    side = f"SELECT DISTINCT {_keys(True)}, round({S.num(v)}) + 0.0 AS v FROM"
    return (f"SELECT '{v}' AS column_name, "
            f"(SELECT count(*) FROM ({side} rate_extract EXCEPT {side} rate_published)) AS only_a, "
            f"(SELECT count(*) FROM ({side} rate_published EXCEPT {side} rate_extract)) AS only_b")


RATE_RECONCILE_SQL = (
    "SELECT column_name, only_a, only_b, only_a = 0 AND only_b = 0 AS equal, "
    "CASE WHEN only_a = 0 AND only_b = 0 THEN 'Success' ELSE 'Failure' END AS status FROM ("
    + " UNION ALL ".join(_reconcile_one(v) for v in RATE_VALUES) + ")")


# Most decimals a value may carry and still be compared exactly.
MAX_DECIMALS = 18


def _rounded_to(x: F.Column, places: F.Column) -> F.Column:
    """`x` (a decimal) rounded half away from zero to `places` decimals;
    `round` needs a constant scale, so each possible scale is a branch."""
    out = F.when(places == 0, F.round(x, 0))
    for d in range(1, MAX_DECIMALS + 1):
        out = out.when(places == d, F.round(x, d))
    return out


def _value(text: str) -> F.Column:
    """The number written in `text`: exact below 1e20, and as a double at any size."""
    return F.struct(F.col(text).try_cast("decimal(38,18)").alias("exact"), F.col(text).try_cast("double").alias("near"))


def rate_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed rate cells, told apart as real restatements or precision only.

    For each key (trimmed key columns) present in both tables and each
    measure and trend column holding exactly one number on each side, the
    two numbers are compared as exact decimals: 'precision' when the one
    with more decimals, rounded half away from zero to the other's number
    of decimals, equals the other; 'restated' otherwise. Numbers of 1e20 and
    more are compared as doubles. Cells with several
    values, or text without a number, are left to rate_cell_differences.
    Output: keys, column_name, a_value, b_value (as written, trimmed),
    a_decimals, b_decimals, kind."""
    a, b = _pair(spark, data_dir)
    group = [*RATE_KEYS, "column_name"]

    def cells(df: DataFrame, side: str) -> DataFrame:
        long = trimmed_keys(spread(df)).select(*RATE_KEYS, *RATE_VALUES).unpivot(
            RATE_KEYS, RATE_VALUES, "column_name", "text")
        digits = F.regexp_extract("text", PADDED_DECIMAL, 1)
        valued = long.select(*group, F.nullif(digits, F.lit("")).alias("t"))
        return valued.groupBy(*group).agg(
            F.count(F.lit(1)).alias("rows"), F.count("t").alias("numbers"),
            F.count_distinct(_value("t")).alias("distinct"),
            F.min("t").alias("t")) \
            .select(*[F.col(c).alias(f"{side}_{c}" if c not in group else c) for c in
                      [*group, "rows", "numbers", "distinct", "t"]])

    ca, cb = cells(a, "a"), cells(b, "b").select(*[F.col(c).alias(f"__{c}") if c in group else F.col(c)
                                                   for c in [*group, "b_rows", "b_numbers", "b_distinct", "b_t"]])
    joined = ca.join(cb, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in group])
    single = ((F.col("a_numbers") == F.col("a_rows")) & (F.col("b_numbers") == F.col("b_rows"))
              & (F.col("a_distinct") == 1) & (F.col("b_distinct") == 1))
    da, db = F.col("a_t").try_cast("decimal(38,18)"), F.col("b_t").try_cast("decimal(38,18)")
    places = lambda t: F.length(F.regexp_extract(t, r"[.]([0-9]*)", 1))
    pa, pb = places(F.col("a_t")), places(F.col("b_t"))
    changed = joined.where(single & ~_value("a_t").eqNullSafe(_value("b_t")))
    precision = (F.when((pa > pb) & (pa <= MAX_DECIMALS), _rounded_to(da, pb) == db)
                 .when((pb > pa) & (pb <= MAX_DECIMALS), _rounded_to(db, pa) == da)
                 .otherwise(F.lit(False)))
    return changed.select(*RATE_KEYS, "column_name", F.col("a_t").alias("a_value"),
                          F.col("b_t").alias("b_value"), pa.cast("int").alias("a_decimals"),
                          pb.cast("int").alias("b_decimals"),
                          F.when(precision, "precision").otherwise("restated").alias("kind"))


_POINTS = (
    f"SELECT DISTINCT {', '.join(f'trim({S.q(k)}, chr(32)) AS {S.q(k)}' for k in SERIES_KEYS)}, "
    f"{S.num('BENCH_YEAR')} AS y, {S.num('LM_ACPT')} + 0.0 AS v FROM rate_extract")
YEAR_REVERSALS_SQL = (
    f"WITH points AS (SELECT * FROM ({_POINTS}) WHERE y = floor(y) AND abs(y) <= 9999 AND v IS NOT NULL) "
    f"SELECT {', '.join(f'a.{S.q(k)}' for k in SERIES_KEYS)}, a.y::INT AS earlier_year, b.y::INT AS later_year, "
    f"a.v AS earlier_value, b.v AS later_value FROM points a JOIN points b ON a.y < b.y AND a.v > b.v AND "
    + " AND ".join(f"a.{S.q(k)} IS NOT DISTINCT FROM b.{S.q(k)}" for k in SERIES_KEYS))
