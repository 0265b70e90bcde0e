"""Read the input tables from a folder of Parquet tables.

A table ``name`` under ``root`` is either one file or folder
``root/name.parquet`` or a folder ``root/name`` (for example partitioned by
``pdate`` and ``pnum``).  Either way it is one scan: filters on ``pdate``,
``pnum`` and ``rtype`` reach the scan as partition filters or Parquet
row-group predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.schemas import TABLES, conform
from trafficrank.session import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    base = root.rstrip("/")
    single = f"{base}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared columns and types."""
    df = spark.read.parquet(table_path(spark, root, name))
    return conform(df, TABLES[name], name)


def record_type(rtype: int | None) -> Column:
    """Predicate keeping one record type; no filter when ``rtype`` is None."""
    return F.lit(True) if rtype is None else (F.col("rtype") == F.lit(rtype))


def read_day(
    spark: SparkSession, root: str, table: str, day: int, rtype: int | None = 1
) -> DataFrame:
    """One day of a daily rollup table, optionally one record type.

    ``day`` is ``yyyyMMdd``.  Rows are returned unchanged, repeats and NULLs
    included.  The day predicate prunes partitions of a partitioned table and
    is pushed to the Parquet reader otherwise.
    """
    df = spark.read.parquet(table_path(spark, root, table))
    df = df.where(F.col("pdate") == F.lit(int(day)))
    df = conform(df, TABLES[table], table)
    return df.where(record_type(rtype))
