"""Input tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "ledger_transactions", "accounts", "payees", "categories", "budget_months", "rules", "schedules",
    "statement_lines", "change_messages", "survey_households", "labelled_transactions", "feedback",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table ``<base>/<name>.parquet``.

    Column pruning and filters of the jobs reach the Parquet scan, so a job
    reads only the columns and row groups it needs.
    """
    return spark.read.parquet(table_path(base, name))
