"""Batch readers for the raw tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.schemas import TABLES
from forgepulse.session import ensure_utc, table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    read is a plain ``spark.read.parquet``.
    """
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
