"""Profiling jobs on the distributor feed and its registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.numbers import number
from tablecheck.functions.text import canonical_id
from tablecheck.operators import profile as P
from tablecheck.operators.drift import value_drift
from tablecheck.operators.summaries import SummaryTable, month_spans
from tablecheck.operators.membership import flag_membership, lookup_join
from tablecheck.operators.misspelt import nearest_entries
from tablecheck.plans import sqltext as S
from tablecheck.plans.tables import RECORD_COLUMNS, load
from tablecheck.session import run_folder, stored

QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]
# percentile_approx accuracy; its rank error is at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
HEAVY_HITTER_SHARE = 0.01


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "distributor_feed")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_profile(_feed(spark, data_dir), RECORD_COLUMNS)


def value_frequencies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent STATE and GENDER values, NULL counted as a value."""
    feed = _feed(spark, data_dir)
    total = feed.count()
    counts = P.value_counts(feed, ["STATE", "GENDER"])
    tops = [P.top_values(counts.where(F.col("column_name") == c), k) for c in ("STATE", "GENDER")]
    top = P.ranked(reduce(DataFrame.unionByName, tops))
    return top.select("column_name", "rank", "value", "rows",
                      (F.col("rows") / F.lit(total)).cast("double").alias("share"))


def profile_month_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record columns over the 1, 3 and 12 months up to each batch month, from stored summaries of deliveries.

    The feed is added in two steps, as by a nightly job: first what landed before the
    latest calendar month of landings, then the rest, which alone is read."""
    feed = _feed(spark, data_dir)
    month = (F.year("batch_date") * 12 + F.month("batch_date") - 1).alias("month")
    rows = feed.select("src_file", "landed_at", month, *RECORD_COLUMNS)
    table = SummaryTable(spark, run_folder(spark, "feed-summaries"), ["src_file", "month"], RECORD_COLUMNS, ["AGE", "SALARY"])
    table.add(rows.where(F.col("landed_at") < feed.agg(F.date_trunc("month", F.max("landed_at"))).first()[0]))
    table.add(rows)
    spans = month_spans(table.read(), [1, 3, 12])
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return spans.select(name.alias("last_month"), "months", "column_name", "rows", "nulls", "distinct_values", "median")


def nearest_registered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unregistered id of the feed the registered ids that it most likely misspells, at most two letters off."""
    registry = load(spark, data_dir, "distributor_registry").select(F.col("DISTIBUTOR_ID").alias("entry"))
    given = _feed(spark, data_dir).where("DISTIBUTOR_ID IS NOT NULL").groupBy("DISTIBUTOR_ID").agg(F.count(F.lit(1)).alias("rows"))
    unknown = stored(given.join(registry, F.col("DISTIBUTOR_ID") == F.col("entry"), "left_anti")
                     .withColumn("text", canonical_id("DISTIBUTOR_ID")), "unknown-ids")
    near = nearest_entries(unknown, registry)
    return unknown.join(near, "text", "left").select(
        "DISTIBUTOR_ID", "rows", "distance", F.coalesce("entries", F.array().cast("array<string>")).alias("registry_ids"))


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_failures(_feed(spark, data_dir), ["AGE", "SALARY"]).select(
        "column_name", "value", "rows")


def top_distributor_ids(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten ids with most rows; share is of all rows, NULL ids included."""
    feed = _feed(spark, data_dir)
    total = feed.count()
    counts = (feed.where(F.col("DISTIBUTOR_ID").isNotNull()).groupBy("DISTIBUTOR_ID")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("DISTIBUTOR_ID").alias("column_name"),
                      F.col("DISTIBUTOR_ID").alias("value"), "rows"))
    top = P.ranked(P.top_values(counts, k))
    return top.select("rank", F.col("value").alias("DISTIBUTOR_ID"), "rows",
                      (F.col("rows") / F.lit(total)).cast("double").alias("share"))


def completeness_by_batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.completeness_by(_feed(spark, data_dir), ["batch_date"], RECORD_COLUMNS)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per batch month, estimated with HyperLogLog++ (about 1%
    standard error; sketches merge independently of row order)."""
    feed = _feed(spark, data_dir)
    return (feed.groupBy(F.date_format("batch_date", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("DISTIBUTOR_ID", DISTINCT_RSD).cast("double")
                 .alias("distinct_ids")))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of AGE and SALARY numbers with rank error below 1/10000."""
    feed = _feed(spark, data_dir)
    pairs = feed.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("column_name"), number(c).alias("x")) for c in ("AGE", "SALARY")]))
        .alias("p")).select("p.*").where(F.col("x").isNotNull())
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    q = pairs.groupBy("column_name").agg(
        F.percentile_approx("x", probs, QUANTILE_ACCURACY).alias("values"))
    return q.select("column_name", F.inline(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))))


def approx_top_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids holding at least one percent of all feed rows, with their share.

    Counts per id are pre-aggregated in each task, so the hot id is summed
    from partial counts; the shares are exact, well within the stated
    error."""
    feed = _feed(spark, data_dir)
    counts = feed.groupBy("DISTIBUTOR_ID").agg(F.count(F.lit(1)).alias("rows"))
    total = feed.count()
    return (counts.where(F.col("DISTIBUTOR_ID").isNotNull()
                         & (F.col("rows") >= F.lit(HEAVY_HITTER_SHARE * total)))
            .select("DISTIBUTOR_ID", (F.col("rows") / F.lit(total)).cast("double").alias("est_share")))


def unknown_distributor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id values not exactly in the registry: rows, files and first landing."""
    feed = _feed(spark, data_dir).where(F.col("DISTIBUTOR_ID").isNotNull())
    registry = load(spark, data_dir, "distributor_registry")
    per_file = (feed.groupBy("DISTIBUTOR_ID", "src_file")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed_at")))
    flagged = flag_membership(per_file, "DISTIBUTOR_ID", registry, "DISTIBUTOR_ID", "__known")
    return (flagged.where(~F.col("__known")).groupBy("DISTIBUTOR_ID")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.min("first_landed_at").alias("first_landed_at")))


def fixable_distributor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered id spellings whose canonical form is a registered id."""
    feed = _feed(spark, data_dir).where(F.col("DISTIBUTOR_ID").isNotNull())
    registry = load(spark, data_dir, "distributor_registry").select("DISTIBUTOR_ID")
    counts = feed.groupBy("DISTIBUTOR_ID").agg(F.count(F.lit(1)).alias("rows"))
    unknown = flag_membership(counts, "DISTIBUTOR_ID", registry, "DISTIBUTOR_ID", "__known") \
        .where(~F.col("__known")).withColumn("__canonical", canonical_id("DISTIBUTOR_ID"))
    ids = registry.select(F.col("DISTIBUTOR_ID").alias("__rid"),
                          F.col("DISTIBUTOR_ID").alias("registry_id"))
    matched = lookup_join(unknown, "__canonical", ids, "__rid", how="inner")
    return matched.select("DISTIBUTOR_ID", "registry_id", F.col("rows").cast("bigint").alias("rows"))


def retired_distributor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablecheck.operators.feed import retired_rows
    return retired_rows(_feed(spark, data_dir), load(spark, data_dir, "distributor_registry"))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rules for the distributor record and rate table columns."""
    from tablecheck.operators.suggest import suggest_rules as suggest
    from tablecheck.plans.tables import RATE_KEYS, RATE_VALUES
    feed = suggest(_feed(spark, data_dir), "DISTRIBUTOR", RECORD_COLUMNS)
    rates = suggest(load(spark, data_dir, "rate_extract"), "RATE_TABLE", RATE_KEYS + RATE_VALUES)
    return feed.unionByName(rates)


# -- DuckDB restatements, for tests --------------------------------------------

def _profile_one(c: str) -> str:
    qc = S.q(c)
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {qc} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {qc} = '') AS empties, count(DISTINCT {qc}) AS distinct_values, "
            f"CAST(min(length({qc})) AS INTEGER) AS min_length, CAST(max(length({qc})) AS INTEGER) AS max_length, "
            f"count({S.num(c)}) AS numeric, min({S.num(c)}) AS min_number, max({S.num(c)}) AS max_number "
            f"FROM distributor_feed")


COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_one(c) for c in RECORD_COLUMNS)
PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {S.q(c)} AS value, count(*) AS rows FROM distributor_feed "
    f"WHERE {S.q(c)} IS NOT NULL AND {S.num(c)} IS NULL GROUP BY {S.q(c)}" for c in ("AGE", "SALARY"))
TOP_IDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rows DESC, DISTIBUTOR_ID) AS INTEGER) AS rank, DISTIBUTOR_ID, "
    "rows, rows / (SELECT count(*) FROM distributor_feed)::DOUBLE AS share FROM ("
    "SELECT DISTIBUTOR_ID, count(*) AS rows FROM distributor_feed WHERE DISTIBUTOR_ID IS NOT NULL "
    "GROUP BY DISTIBUTOR_ID) QUALIFY rank <= 10")
VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, "
    f"{S.q(c)} ASC NULLS LAST) AS INTEGER) AS rank, {S.q(c)} AS value, count(*) AS rows, "
    f"count(*) / (SELECT count(*) FROM distributor_feed)::DOUBLE AS share FROM distributor_feed "
    f"GROUP BY {S.q(c)} QUALIFY rank <= 10)" for c in ("STATE", "GENDER"))
COMPLETENESS_BY_DATE_SQL = " UNION ALL ".join(
    f"SELECT batch_date, '{c}' AS column_name, count(*) AS rows, count({S.q(c)}) AS non_null, "
    f"count({S.q(c)}) / count(*)::DOUBLE AS completeness FROM distributor_feed GROUP BY batch_date"
    for c in RECORD_COLUMNS)
UNKNOWN_IDS_SQL = (
    "SELECT DISTIBUTOR_ID, count(*) AS rows, count(DISTINCT src_file) AS files, "
    "min(landed_at) AS first_landed_at FROM distributor_feed WHERE DISTIBUTOR_ID IS NOT NULL "
    "AND DISTIBUTOR_ID NOT IN (SELECT DISTIBUTOR_ID FROM distributor_registry) GROUP BY DISTIBUTOR_ID")
_CANONICAL = f"upper(replace(trim(f.DISTIBUTOR_ID, {S.ASCII_WS} || chr(160)), chr(8209), '-'))"
FIXABLE_IDS_SQL = (
    f"SELECT f.DISTIBUTOR_ID, r.DISTIBUTOR_ID AS registry_id, count(*) AS rows FROM distributor_feed f "
    f"JOIN distributor_registry r ON {_CANONICAL} = r.DISTIBUTOR_ID "
    f"WHERE f.DISTIBUTOR_ID NOT IN (SELECT DISTIBUTOR_ID FROM distributor_registry) "
    f"GROUP BY f.DISTIBUTOR_ID, r.DISTIBUTOR_ID")
RETIRED_ROWS_SQL = (
    "SELECT f.src_file, f.line_no, f.landed_at, f.DISTIBUTOR_ID, f.batch_date, r.retired_on "
    "FROM distributor_feed f JOIN distributor_registry r ON f.DISTIBUTOR_ID = r.DISTIBUTOR_ID "
    "WHERE r.retired_on IS NOT NULL AND f.batch_date > r.retired_on")


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch month of the feed: registered distributors active that
    month, how many of them appear in the month's feed rows (ids exactly),
    and the share.

    A registration is active in a month when it was registered by the
    month's last day and not retired before its first day. Each
    registration is expanded to the months it is active (bounded by the
    feed's last month), so no registration is paired with every month."""
    feed = _feed(spark, data_dir)
    registry = load(spark, data_dir, "distributor_registry")
    month_start = F.trunc("batch_date", "month")
    seen = (feed.where(F.col("DISTIBUTOR_ID").isNotNull())
            .select(month_start.alias("month_start"), "DISTIBUTOR_ID").distinct())
    last = feed.agg(F.max(month_start)).first()[0]
    if last is None:
        return spark.createDataFrame([], "month string, active_registered bigint, seen bigint, coverage double")
    end = F.least(F.coalesce(F.trunc("retired_on", "month"), F.lit(last)), F.lit(last))
    active = (registry.where(F.trunc("registered_on", "month") <= F.lit(last))
              .select("DISTIBUTOR_ID", F.explode(F.sequence(F.trunc("registered_on", "month"), end,
                                                            F.expr("INTERVAL 1 MONTH"))).alias("month_start")))
    months = feed.select(month_start.alias("month_start")).distinct()
    per_month = active.groupBy("month_start").agg(F.count(F.lit(1)).alias("active_registered"))
    hits = (seen.join(active, ["month_start", "DISTIBUTOR_ID"])
            .groupBy("month_start").agg(F.count(F.lit(1)).alias("seen")))
    out = months.join(per_month, "month_start", "left").join(hits, "month_start", "left")
    act = F.coalesce(F.col("active_registered"), F.lit(0)).cast("bigint")
    hit = F.coalesce(F.col("seen"), F.lit(0)).cast("bigint")
    return out.select(F.date_format("month_start", "yyyy-MM").alias("month"), act.alias("active_registered"),
                      hit.alias("seen"), F.try_divide(hit.cast("double"), act).alias("coverage"))


REGISTRY_COVERAGE_SQL = (
    "WITH months AS (SELECT DISTINCT date_trunc('month', batch_date) AS m FROM distributor_feed), "
    "active AS (SELECT m.m, r.DISTIBUTOR_ID FROM months m JOIN distributor_registry r "
    "ON r.registered_on < m.m + INTERVAL 1 MONTH AND (r.retired_on IS NULL OR r.retired_on >= m.m)), "
    "seen AS (SELECT DISTINCT date_trunc('month', batch_date) AS m, DISTIBUTOR_ID FROM distributor_feed "
    "WHERE DISTIBUTOR_ID IS NOT NULL) "
    "SELECT strftime(months.m, '%Y-%m') AS month, "
    "(SELECT count(*) FROM active a WHERE a.m = months.m) AS active_registered, "
    "(SELECT count(*) FROM active a JOIN seen s ON a.m = s.m AND a.DISTIBUTOR_ID = s.DISTIBUTOR_ID "
    "WHERE a.m = months.m) AS seen, "
    "CASE WHEN (SELECT count(*) FROM active a WHERE a.m = months.m) = 0 THEN NULL ELSE "
    "(SELECT count(*) FROM active a JOIN seen s ON a.m = s.m AND a.DISTIBUTOR_ID = s.DISTIBUTOR_ID "
    "WHERE a.m = months.m)::DOUBLE / (SELECT count(*) FROM active a WHERE a.m = months.m) END AS coverage "
    "FROM months")


def dormant_distributors(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Registered distributors, active at the feed's latest batch date,
    whose last feed row (ids exactly) is more than `months` months older
    than that date, or that never appear: DISTIBUTOR_ID, channel,
    registered_on, last_batch_date (NULL when never seen), months_silent
    (whole months from last_batch_date, or from registered_on when never
    seen, to the feed's latest batch date)."""
    feed = _feed(spark, data_dir)
    latest = feed.agg(F.max("batch_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "DISTIBUTOR_ID string, channel string, registered_on date, "
                                         "last_batch_date date, months_silent int")
    last_seen = (feed.where(F.col("DISTIBUTOR_ID").isNotNull()).groupBy("DISTIBUTOR_ID")
                 .agg(F.max("batch_date").alias("last_batch_date"))
                 .withColumnRenamed("DISTIBUTOR_ID", "__seen_id"))
    registry = load(spark, data_dir, "distributor_registry").where(
        (F.col("registered_on") <= F.lit(latest))
        & (F.col("retired_on").isNull() | (F.col("retired_on") >= F.lit(latest))))
    joined = lookup_join(registry.select("DISTIBUTOR_ID", "channel", "registered_on"), "DISTIBUTOR_ID",
                         last_seen, "__seen_id", measure=False)
    since = F.coalesce(F.col("last_batch_date"), F.col("registered_on"))
    end = F.lit(latest)
    # Whole calendar months from `since` to `end`, less one when `end`'s day
    # of month has not yet reached `since`'s.
    silent = ((F.year(end) * 12 + F.month(end)) - (F.year(since) * 12 + F.month(since))
              - F.when(F.dayofmonth(end) < F.dayofmonth(since), 1).otherwise(0)).cast("int")
    return joined.where(silent > months).select("DISTIBUTOR_ID", "channel", "registered_on",
                                               "last_batch_date", silent.alias("months_silent"))


def dormant_distributors_sql(months: int = 3) -> str:
    """DuckDB restatement of `dormant_distributors`."""
    latest = "(SELECT max(batch_date) FROM distributor_feed)"
    since = "coalesce(s.last_batch_date, r.registered_on)"
    silent = (f"CAST((year({latest}) * 12 + month({latest})) - (year({since}) * 12 + month({since})) - "
              f"CASE WHEN day({latest}) < day({since}) THEN 1 ELSE 0 END AS INTEGER)")
    return (f"WITH s AS (SELECT DISTIBUTOR_ID, max(batch_date) AS last_batch_date FROM distributor_feed "
            f"WHERE DISTIBUTOR_ID IS NOT NULL GROUP BY DISTIBUTOR_ID) "
            f"SELECT r.DISTIBUTOR_ID, r.channel, r.registered_on, s.last_batch_date, {silent} AS months_silent "
            f"FROM distributor_registry r LEFT JOIN s ON r.DISTIBUTOR_ID = s.DISTIBUTOR_ID "
            f"WHERE r.registered_on <= {latest} AND (r.retired_on IS NULL OR r.retired_on >= {latest}) "
            f"AND {silent} > {months}")


DORMANT_DISTRIBUTORS_SQL = dormant_distributors_sql()


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far STATE, GENDER, AGE and SALARY shift from one batch month to the next.

    Shows a source that changed although its values still pass the rules."""
    return value_drift(_feed(spark, data_dir), F.date_format("batch_date", "yyyy-MM"), ["STATE", "GENDER"],
                       ["AGE", "SALARY"]).select(
        F.col("period").alias("month"), F.col("previous_period").alias("previous_month"), "column_name", "drift")


def _month_cells_sql(c: str, numeric: bool) -> str:
    value, x = ("NULL", S.num(c)) if numeric else (S.q(c), "CAST(NULL AS DOUBLE)")
    return (f"SELECT strftime(batch_date, '%Y-%m') AS month, '{c}' AS column_name, CAST({value} AS VARCHAR) AS value, "
            f"{x} AS x FROM distributor_feed" + (f" WHERE {x} IS NOT NULL" if numeric else ""))


VALUE_DRIFT_SQL = (
    "WITH months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM "
    "(SELECT DISTINCT strftime(batch_date, '%Y-%m') AS month FROM distributor_feed)), "
    "cells AS (" + " UNION ALL ".join([_month_cells_sql(c, False) for c in ("STATE", "GENDER")]
                                      + [_month_cells_sql(c, True) for c in ("AGE", "SALARY")]) + "), "
    "shares AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY month, column_name) AS w FROM cells), "
    "moved AS (SELECT m.month, column_name, value, x, sum(if(s.month = m.month, w, -w)) AS w, "
    "bool_or(s.month = m.month) AS here, bool_or(s.month <> m.month) AS there "
    "FROM months m JOIN shares s ON s.month = m.month OR s.month = m.previous_month GROUP BY ALL), "
    "risen AS (SELECT *, sum(w) OVER (PARTITION BY month, column_name ORDER BY x) AS up_to FROM moved), "
    "drifts AS (SELECT month, column_name, CASE WHEN column_name IN ('STATE', 'GENDER') THEN sum(abs(w)) / 2 "
    "WHEN bool_or(here) AND bool_or(there) THEN max(abs(up_to)) END AS drift FROM risen GROUP BY month, column_name) "
    "SELECT m.month, m.previous_month, c.column_name, d.drift FROM months m "
    "CROSS JOIN (SELECT unnest(['STATE', 'GENDER', 'AGE', 'SALARY']) AS column_name) c "
    "LEFT JOIN drifts d ON d.month = m.month AND d.column_name = c.column_name WHERE m.previous_month IS NOT NULL")
