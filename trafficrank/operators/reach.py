"""Distinct clients of every name over any range of days, from small summaries.

A summary holds the ``SIZE`` smallest distinct hashes of a name's clients on one day.
Summaries of several days merge into that of all of them, so a client active on
several days counts once.  With fewer than ``SIZE`` clients the count is exact;
beyond that, the largest hash kept tells how densely clients lie, with a standard
error of 3%.  Neither the order of rows nor repeats matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficrank.functions.time import utc_pdate

SIZE = 1024

#: Exact counts for every range of days: DuckDB statement over dns_requests.
REACH_SQL = """
WITH seen AS (
    SELECT DISTINCT CAST(strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS INT) AS pdate, fqdn, client_ip
    FROM dns_requests WHERE client_ip IS NOT NULL
), days AS (SELECT DISTINCT pdate FROM seen)
SELECT a.pdate AS from_pdate, b.pdate AS to_pdate, fqdn, count(DISTINCT client_ip) AS clients
FROM days a JOIN days b ON a.pdate <= b.pdate JOIN seen s ON s.pdate BETWEEN a.pdate AND b.pdate
GROUP BY ALL
"""


def client_summaries(log: DataFrame) -> DataFrame:
    """``pdate``, ``fqdn`` and ``smallest``, the summary of its clients.

    Clients are made distinct first, on their own shuffle; then every task passes on
    at most ``SIZE`` hashes of a name, so a name that all clients request is no
    larger than others.  Rows without a client are left out.
    """
    seen = log.where(F.col("client_ip").isNotNull()).select(
        utc_pdate("ts").alias("pdate"), "fqdn", F.xxhash64("client_ip").alias("hash")
    )
    order = Window.partitionBy("pdate", "fqdn").orderBy("hash")
    few = seen.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= SIZE)
    return few.groupBy("pdate", "fqdn").agg(F.array_sort(F.collect_list("hash")).alias("smallest"))


def reach_by_range(summaries: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Estimated distinct clients of each name requested within each range.

    ``ranges`` has ``from_pdate`` and ``to_pdate``, both included; by default, all
    ranges between days that have summaries.  Columns: from_pdate, to_pdate, fqdn,
    clients_est.
    """
    if ranges is None:
        days = summaries.select("pdate").distinct()
        first, last = days.withColumnRenamed("pdate", "from_pdate"), days.withColumnRenamed("pdate", "to_pdate")
        ranges = first.join(last, F.col("from_pdate") <= F.col("to_pdate"))
    inside = F.col("pdate").between(F.col("from_pdate"), F.col("to_pdate"))
    merged = (
        summaries.join(F.broadcast(ranges), inside)
        .groupBy("from_pdate", "to_pdate", "fqdn")
        .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("smallest")))), 1, SIZE).alias("smallest"))
    )
    share = (F.element_at("smallest", -1).cast("double") + 2.0**63) / 2.0**64
    estimate = F.when(F.size("smallest") < SIZE, F.size("smallest")).otherwise(F.round((SIZE - 1) / share))
    return merged.select("from_pdate", "to_pdate", "fqdn", estimate.cast("long").alias("clients_est"))
