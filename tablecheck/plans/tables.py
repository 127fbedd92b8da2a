"""Reading the tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_COLUMNS = ["DISTIBUTOR_ID", "STATE", "GENDER", "AGE", "SALARY"]
FEED_COLUMNS = ["src_file", "line_no", "batch_date", "landed_at", *RECORD_COLUMNS]
RATE_KEYS = ["LOB", "PAYER_TYPE", "BT_CAT", "MR_LINE_COM_BT", "BENCH_YEAR"]
RATE_MEASURES = ["LM_ACPT", "LM_AUPT", "LM_AC", "LM_ACPMPM",
                 "WM_ACPT", "WM_AUPT", "WM_AC", "WM_ACPMPM"]
RATE_TRENDS = ["fCPTlm_TRD", "bCPTlm_TRD", "fUPTlm_TRD", "bUPTlm_TRD",
               "fCPTwm_TRD", "bCPTwm_TRD", "fUPTwm_TRD", "bUPTwm_TRD",
               "fAClm_TRD", "bAClm_TRD", "fACwm_TRD", "bACwm_TRD"]
RATE_VALUES = RATE_MEASURES + RATE_TRENDS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
