"""Keep the daily access table current as request-log batches arrive.

A batch is every log row received within one UTC hour.  Under the store:

    rows/run=<run>/pdate=yyyyMMdd      the distinct clean rows that a run added
    access/run=<run>/pdate=yyyyMMdd    the days it touched, with its counts merged in
    _merged/<run>                      an empty file, made once both are complete
    _applied/hour=<hour>               an empty file for each batch applied

A day's access table is that of the newest complete run that touched it.  So a run that
stops half-way changes nothing, and its batches are merged when they are sent again; a
re-sent batch adds no row twice.  Runs on the same store must follow one another.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.functions.time import MICROS_PER_HOUR, utc_pdate
from trafficrank.operators.rollups import LOG_COLUMNS
from trafficrank.schemas import DNS_REQUESTS
from trafficrank.session import list_names, write_marker

ACCESS_COLUMNS = "pdate int, rtype int, fqdn string, sld string, client_ip string, request_cnt bigint"


def batch_hour(received_at: str = "received_at"):
    """Hours since the epoch of the arrival time: the batch a row belongs to."""
    return F.floor(F.unix_micros(F.col(received_at)) / F.lit(MICROS_PER_HOUR)).cast("long")


def applied_batches(spark: SparkSession, store: str) -> set[int]:
    """Batch hours recorded as applied in the store."""
    names = list_names(spark, f"{store.rstrip('/')}/_applied")
    return {int(n.split("=", 1)[1]) for n in names if n.startswith("hour=")}


def apply_batches(spark: SparkSession, log: DataFrame, store: str, hours: Sequence[int]) -> list[int]:
    """Merge the log rows received in ``hours`` into the store; hours already
    applied are skipped.  Several hours are merged in one pass (the result
    equals applying them one by one).  Returns the hours applied."""
    root = store.rstrip("/")
    pending = sorted(set(int(h) for h in hours) - applied_batches(spark, root))
    if not pending:
        return []
    # the range prunes row groups, as the log is stored in order of arrival
    first, last = (F.timestamp_micros(F.lit(h * MICROS_PER_HOUR)) for h in (pending[0], pending[-1] + 1))
    arrived = log.where((F.col("received_at") >= first) & (F.col("received_at") < last))
    kept = arrived.where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
    rows = kept.where(batch_hour().isin(pending)).select(*LOG_COLUMNS, F.lit(False).alias("stored"))
    runs = list_names(spark, f"{root}/_merged")
    if runs:
        # copies of a row carry its arrival time, so only that range can hold them
        stored = spark.read.schema(DNS_REQUESTS).option("basePath", f"{root}/rows")
        seen = stored.parquet(*[f"{root}/rows/run={run}" for run in runs])
        seen = seen.where((F.col("received_at") >= first) & (F.col("received_at") < last))
        rows = rows.union(seen.select(*LOG_COLUMNS, F.lit(True)))
    fresh = rows.groupBy(*LOG_COLUMNS).agg(F.max("stored").alias("stored")).where(~F.col("stored"))
    run = f"{len(runs):08d}-{uuid.uuid4().hex}"
    added = f"{root}/rows/run={run}"
    fresh.select(*LOG_COLUMNS, utc_pdate("ts").alias("pdate")).write.partitionBy("pdate").parquet(added)
    days = _days(spark, added)
    if days:
        batch = spark.read.schema(DNS_REQUESTS).parquet(added)
        counts = batch.select(utc_pdate("ts").alias("pdate"), "rtype", "fqdn", "sld", "client_ip", "request_cnt")
        merged = counts.union(_access(spark, root, days)).groupBy("pdate", "rtype", "fqdn", "client_ip")
        merged = merged.agg(F.max("sld").alias("sld"), F.sum("request_cnt").alias("request_cnt"))
        merged.write.partitionBy("pdate").parquet(f"{root}/access/run={run}")
        write_marker(spark, f"{root}/_merged/{run}")
    for hour in pending:
        write_marker(spark, f"{root}/_applied/hour={hour}")
    return pending


def batch_hours(log: DataFrame) -> list[int]:
    """Arrival hours present in ``log``, in order."""
    return [r.h for r in log.select(batch_hour().alias("h")).distinct().orderBy("h").collect()]


def _days(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.split("=", 1)[1]) for name in list_names(spark, folder) if name.startswith("pdate=")]


def _access(spark: SparkSession, root: str, days: Sequence[int] | None = None) -> DataFrame:
    """The current access rows of ``days`` (default: of every day)."""
    newest = {day: run for run in list_names(spark, f"{root}/_merged") for day in _days(spark, f"{root}/access/run={run}")}
    paths = [f"{root}/access/run={run}/pdate={day}" for day, run in newest.items() if days is None or day in days]
    if not paths:
        return spark.createDataFrame([], ACCESS_COLUMNS)
    stored = spark.read.schema(ACCESS_COLUMNS).option("basePath", f"{root}/access").parquet(*paths)
    return stored.select("pdate", "rtype", "fqdn", "sld", "client_ip", "request_cnt")


def stored_access(spark: SparkSession, store: str) -> DataFrame:
    """The access table of the store: pdate, rtype, fqdn, sld, client_ip,
    request_cnt."""
    return _access(spark, store.rstrip("/"))
