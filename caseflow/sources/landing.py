"""Reading landed tables.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs, so the scan's ReadSchema stays
narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(landing_dir, table))
