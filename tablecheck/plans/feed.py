"""Feed management jobs: deliveries, redeliveries, deduplication, the
current record per distributor, and column clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import feed as FD
from tablecheck.operators.normalize import apply_to_columns as apply_fn, trim_columns as trim_fn
from tablecheck.operators.series import with_current
from tablecheck.plans.tables import RECORD_COLUMNS, load
from tablecheck.session import reading_small_parts, run_folder
from tablecheck.sources.versioned import KeyedTable


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "distributor_feed")


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.latest_deliveries(_feed(spark, data_dir))


def delivery_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.deliveries(_feed(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.redelivered_files(_feed(spark, data_dir))


def upsert_master(master: KeyedTable, updates: DataFrame) -> DataFrame:
    """Merge current records into the master table and return it."""
    master.update(updates, FD.upsert_records)
    current = master.read()
    return updates if current is None else current.select(*updates.columns)


def latest_distributor_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's current records into a distributor master table
    (a new table below the checkpoint folder) and return the table."""
    master = KeyedTable(spark, run_folder(spark, "distributor-master"), ["DISTIBUTOR_ID"])
    return upsert_master(master, FD.latest_records(_feed(reading_small_parts(spark), data_dir)))


def check_against_current_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landed record, when the distributor's record then in force had landed, and the values that differ from it."""
    values = RECORD_COLUMNS[1:]
    rows = with_current(_feed(spark, data_dir), "DISTIBUTOR_ID", "landed_at", ["line_no", "src_file"], values)
    known = F.col("current").isNotNull()
    changed = F.array_compact(F.array(*[F.when(known & ~F.col(c).eqNullSafe(F.col(f"current.{c}")), c) for c in values]))
    return rows.select("src_file", "line_no", "landed_at", "DISTIBUTOR_ID", F.col("current.landed_at").alias("current_landed_at"),
                       changed.alias("changed"))


def apply_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """STATE and GENDER in full Unicode upper case, other columns unchanged."""
    return apply_fn(_feed(spark, data_dir), ["STATE", "GENDER"], F.upper)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_fn(_feed(spark, data_dir), RECORD_COLUMNS)


# -- DuckDB restatements, for tests --------------------------------------------

LATEST_DELIVERY_ROWS_SQL = (
    "SELECT DISTINCT f.* FROM distributor_feed f JOIN "
    "(SELECT src_file, max(landed_at) AS m FROM distributor_feed GROUP BY src_file) l "
    "ON f.src_file = l.src_file AND f.landed_at = l.m")
DELIVERIES_SQL = (
    "SELECT src_file, landed_at, min(batch_date) AS batch_date, count(*) AS rows, "
    "count(DISTINCT line_no) AS distinct_lines, count(*) - count(DISTINCT line_no) AS repeated_rows, "
    "CAST(floor((epoch_us(landed_at) - epoch_us(CAST(min(batch_date) AS TIMESTAMP))) / 86400000000.0) "
    "AS INTEGER) AS late_days, "
    "CAST(row_number() OVER (PARTITION BY src_file ORDER BY landed_at) AS INTEGER) AS delivery_no "
    "FROM distributor_feed GROUP BY src_file, landed_at")
LATEST_RECORDS_SQL = (
    "SELECT DISTIBUTOR_ID, STATE, GENDER, AGE, SALARY, src_file, line_no, landed_at, records FROM ("
    "SELECT *, row_number() OVER (PARTITION BY DISTIBUTOR_ID ORDER BY landed_at DESC, line_no DESC, "
    "src_file DESC) AS rn, count(*) OVER (PARTITION BY DISTIBUTOR_ID) AS records "
    "FROM distributor_feed WHERE DISTIBUTOR_ID IS NOT NULL) WHERE rn = 1")
TRIMMED_FEED_SQL = (
    "SELECT src_file, line_no, batch_date, landed_at, "
    + ", ".join(f"trim({c}, ' ') AS {c}" for c in RECORD_COLUMNS) + " FROM distributor_feed")


CURRENT_RECORD_CHECK_SQL = (
    "WITH landings AS (SELECT \"DISTIBUTOR_ID\" AS id, landed_at AS landed, "
    "max({'line_no': line_no, 'src_file': src_file, 'STATE': \"STATE\", 'GENDER': \"GENDER\", 'AGE': \"AGE\", 'SALARY': \"SALARY\"}) AS r "
    "FROM distributor_feed WHERE \"DISTIBUTOR_ID\" IS NOT NULL GROUP BY ALL), "
    "known AS (SELECT id, landed, lag(landed) OVER w AS previous, lag(r) OVER w AS r FROM landings WINDOW w AS (PARTITION BY id ORDER BY landed)) "
    "SELECT f.src_file, f.line_no, f.landed_at, f.\"DISTIBUTOR_ID\", p.previous, list_filter(["
    + ", ".join(f"CASE WHEN p.previous IS NOT NULL AND f.\"{c}\" IS DISTINCT FROM p.r.{c} THEN '{c}' END" for c in RECORD_COLUMNS[1:])
    + "], lambda x: x IS NOT NULL) FROM distributor_feed f JOIN known p ON f.\"DISTIBUTOR_ID\" = p.id AND f.landed_at = p.landed")
