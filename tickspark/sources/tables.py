"""Scans of the stored tables.

Tables are Parquet datasets named ``<base>/<name>.parquet``.  Only the
columns a job selects are read, and filters reach the scan, so callers
should filter and project before anything wide happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.session import use_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under folder ``base``."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def read_jdbc_ticks(spark: SparkSession, url: str, table: str, lower, upper,
                    partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Scan a tick table kept in a database, split into ranges of ``time``."""
    use_utc(spark)
    return spark.read.jdbc(url, table, column="time", lowerBound=str(lower), upperBound=str(upper),
                           numPartitions=partitions, properties=properties or {})
