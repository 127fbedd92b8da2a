"""Jobs that release clean tables and set the other rows aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number
from tablecheck.functions.text import canonical_id, clean_word
from tablecheck.operators.feed import latest_deliveries
from tablecheck.operators.membership import flag_membership
from tablecheck.operators.verify import failed_ordinals
from tablecheck.plans import sqltext as S
from tablecheck.plans.feed import LATEST_DELIVERY_ROWS_SQL
from tablecheck.plans.tables import FEED_COLUMNS, RATE_KEYS, RATE_VALUES, RECORD_COLUMNS, load
from tablecheck.plans.validation import distributor_inputs
from tablecheck.session import run_folder

LAST_YEAR = 9999


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# -- rate table ------------------------------------------------------------------

def clean_rates(rates: DataFrame) -> DataFrame:
    """Typed rate rows: trimmed text keys, LOB in upper case, a whole year (NULL
    without one), numbers, and the row as `given`."""
    year = number("BENCH_YEAR")
    whole = year.between(1, LAST_YEAR) & (year == F.floor(year))
    texts = [F.trim(k).alias(k) for k in RATE_KEYS[1:4]]
    return rates.select(F.upper(F.trim("LOB")).alias("LOB"), *texts,
                        F.when(whole, year.try_cast("int")).alias("BENCH_YEAR"),
                        *[(number(v) + F.lit(0.0)).alias(v) for v in RATE_VALUES], F.struct("*").alias("given"))


def _rounded(value: str) -> Column:
    return F.round(value, 0) + F.lit(0.0)  # -0 and 0 are one number


def release_rates(extract: DataFrame, published: DataFrame, folder: str) -> DataFrame:
    """The next release: one clean row per key of `extract`, and what `change` it brings.

    `change` is 'new' for keys that `published` lacks, 'same' if all its clean rows
    of the key equal the released one in whole units, else 'changed'. Below `folder`
    are written: `release`; `quarantine`, the given rows without a whole year and
    those of keys with contradicting rows, each with its reason; `withdrawn`,
    published keys that the release lacks.

    Both tables meet in one shuffle on the key. A key keeps only its least and its
    greatest row, which are equal if all are."""
    new, old = clean_rates(extract), clean_rates(published)
    dated = F.col("BENCH_YEAR").isNotNull()
    sides = (new.where(dated).select(*RATE_KEYS, F.struct(*RATE_VALUES).alias("row"))
             .unionByName(old.where(dated).select(
                 *RATE_KEYS, F.struct(*[_rounded(v).alias(v) for v in RATE_VALUES]).alias("current")),
                 allowMissingColumns=True))
    keys = _stored(sides.groupBy(*RATE_KEYS).agg(
        F.min("row").alias("row"), F.max("row").alias("other_row"),
        F.min("current").alias("current"), F.max("current").alias("other_current")), f"{folder}/keys")

    agreed = F.col("row").isNotNull() & F.col("row").eqNullSafe(F.col("other_row"))
    rounded = F.struct(*[_rounded(f"row.{v}").alias(v) for v in RATE_VALUES])
    same = F.col("current").eqNullSafe(rounded) & F.col("other_current").eqNullSafe(rounded)
    change = F.when(F.col("current").isNull(), "new").when(same, "same").otherwise("changed")
    release = _stored(keys.where(agreed).select(*RATE_KEYS, "row.*", change.alias("change")), f"{folder}/release")

    keys.where(F.col("current").isNotNull() & ~agreed).select(*RATE_KEYS).write.parquet(f"{folder}/withdrawn")
    torn = keys.where(F.col("row").isNotNull() & ~agreed).select(*[F.col(k).alias(f"__{k}") for k in RATE_KEYS])
    on = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in RATE_KEYS]
    aside = lambda df, table, reason: df.select(F.lit(table).alias("table"), F.lit(reason).alias("reason"), "given.*")
    (aside(new.where(~dated), "extract", "no whole year")
     .unionByName(aside(old.where(~dated), "published", "no whole year"))
     .unionByName(aside(new.where(dated).join(torn, on, "left_semi"), "extract", "contradicting rows"))
     .write.parquet(f"{folder}/quarantine"))
    return release


def release_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next release of the published rate table, made from the extract."""
    return release_rates(load(spark, data_dir, "rate_extract"), load(spark, data_dir, "rate_published"),
                         run_folder(spark, "rate-release"))


# -- distributor records -----------------------------------------------------------

def repair_records(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """`feed` with repaired record columns, and the record as `delivered`.

    Ids that are not registered as written take their canonical spelling, STATE and
    GENDER lose padding and become upper case, AGE and SALARY become numbers."""
    known = flag_membership(feed, "DISTIBUTOR_ID", registry, "DISTIBUTOR_ID", "__known")
    return known.withColumns({
        "delivered": F.struct(*RECORD_COLUMNS),
        "DISTIBUTOR_ID": F.when(F.col("__known"), F.col("DISTIBUTOR_ID")).otherwise(canonical_id("DISTIBUTOR_ID")),
        "STATE": clean_word("STATE"), "GENDER": clean_word("GENDER"),
        "AGE": number("AGE"), "SALARY": number("SALARY")}).drop("__known")


def publish_distributor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each file's latest delivery that break no rule once repaired.

    They are written to the table `published`; the others go as delivered to
    `quarantine`, with the ordinals of the rules they still break."""
    feed, rules, registry = distributor_inputs(spark, data_dir)
    folder = run_folder(spark, "distributor-release")
    repaired = repair_records(latest_deliveries(feed), registry)
    clean = F.size("failed") == 0
    # Only quarantined rows are wanted as delivered.
    checked = _stored(failed_ordinals(repaired, rules, registry=registry)
                      .withColumn("delivered", F.when(~clean, F.col("delivered"))), f"{folder}/checked")
    where_from = [c for c in FEED_COLUMNS if c not in RECORD_COLUMNS]
    checked.where(~clean).select(*where_from, "delivered.*", "failed").write.parquet(f"{folder}/quarantine")
    return _stored(checked.where(clean).select(*FEED_COLUMNS), f"{folder}/published")


# -- DuckDB restatements, for tests --------------------------------------------------

def _clean_rates_sql(table: str) -> str:
    keys = ", ".join(f"trim({S.q(k)}, ' ') AS {S.q(k)}" for k in RATE_KEYS[1:4])
    year = S.num("BENCH_YEAR")
    values = ", ".join(f"{S.num(v)} + 0.0 AS {S.q(v)}" for v in RATE_VALUES)
    return (f"SELECT DISTINCT upper(trim(\"LOB\", ' ')) AS \"LOB\", {keys}, CAST({year} AS INTEGER) AS \"BENCH_YEAR\", "
            f"{values} FROM {table} WHERE {year} BETWEEN 1 AND {LAST_YEAR} AND {year} = floor({year})")


_KEY_LIST = ", ".join(S.q(k) for k in RATE_KEYS)
_SAME_KEY = " AND ".join(f"p.{S.q(k)} IS NOT DISTINCT FROM e.{S.q(k)}" for k in RATE_KEYS)
_SAME_VALUES = " AND ".join(f"round(p.{S.q(v)}) IS NOT DISTINCT FROM round(e.{S.q(v)})" for v in RATE_VALUES)
RATE_RELEASE_SQL = (
    f"WITH e AS (SELECT * FROM ({_clean_rates_sql('rate_extract')}) "
    f"QUALIFY count(*) OVER (PARTITION BY {_KEY_LIST}) = 1), p AS ({_clean_rates_sql('rate_published')}) "
    f"SELECT e.*, CASE WHEN NOT EXISTS (SELECT 1 FROM p WHERE {_SAME_KEY}) THEN 'new' "
    f"WHEN EXISTS (SELECT 1 FROM p WHERE {_SAME_KEY} AND NOT ({_SAME_VALUES})) THEN 'changed' ELSE 'same' END AS change "
    f"FROM e")

_PADDING = "' ' || chr(9) || chr(160)"
_RULES_HOLD = " AND ".join(f"coalesce({p}, false)" if s is None else f"(NOT coalesce({s}, false) OR coalesce({p}, false))"
                           for _, _, p, s in S.distributor_rules())
PUBLISHED_RECORDS_SQL = (
    f"WITH latest AS ({LATEST_DELIVERY_ROWS_SQL}), repaired AS (SELECT src_file, line_no, batch_date, landed_at, "
    f"CASE WHEN DISTIBUTOR_ID IN (SELECT DISTIBUTOR_ID FROM distributor_registry) THEN DISTIBUTOR_ID ELSE "
    f"upper(replace(trim(DISTIBUTOR_ID, {S.ASCII_WS} || chr(160)), chr(8209), '-')) END AS DISTIBUTOR_ID, "
    f"upper(trim(STATE, {_PADDING})) AS STATE, upper(trim(GENDER, {_PADDING})) AS GENDER, "
    f"CASE WHEN {S.num('AGE')} IS NOT NULL THEN trim(AGE, {S.ASCII_WS}) END AS AGE, "
    f"CASE WHEN {S.num('SALARY')} IS NOT NULL THEN trim(SALARY, {S.ASCII_WS}) END AS SALARY FROM latest) "
    f"SELECT * REPLACE (CAST(AGE AS DOUBLE) AS AGE, CAST(SALARY AS DOUBLE) AS SALARY) FROM repaired WHERE {_RULES_HOLD}")
