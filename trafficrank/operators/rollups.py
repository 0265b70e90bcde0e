"""Roll the raw request log up into the daily tables the ranking reads.

The log holds re-delivered copies and late rows.  Every rollup counts an
exact repeat once and dates a row by the UTC day of its ``ts`` (not by when
it arrived), so results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.time import utc_pdate, utc_slot
from trafficrank.operators.preference import by_name

LOG_COLUMNS = ["ts", "received_at", "collector_id", "client_ip", "fqdn", "sld", "rtype", "request_cnt"]


def clean_requests(log: DataFrame) -> DataFrame:
    """Distinct log rows with a client and a count, dated by UTC day (pdate)."""
    return (
        log.select(*LOG_COLUMNS)
        .where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
        .distinct()
        .withColumn("pdate", utc_pdate("ts"))
    )


def daily_access(log: DataFrame) -> DataFrame:
    """Requests per day, record type, name and client.

    sld is the largest non-NULL logged sld of the group (binary order).
    Columns: pdate, rtype, fqdn, sld, client_ip, request_cnt."""
    return (
        clean_requests(log)
        .groupBy("pdate", "rtype", "fqdn", "client_ip")
        .agg(F.max("sld").alias("sld"), F.sum("request_cnt").alias("request_cnt"))
        .select("pdate", "rtype", "fqdn", "sld", "client_ip", "request_cnt")
    )


def daily_trends(log: DataFrame) -> DataFrame:
    """Requests and distinct clients per day, collector, record type and name.
    Columns: pdate, collector_id, rtype, fqdn, request_cnt, client_cnt."""
    return (
        clean_requests(log)
        .groupBy("pdate", "collector_id", "rtype", "fqdn")
        .agg(
            F.sum("request_cnt").alias("request_cnt"),
            F.count_distinct("client_ip").alias("client_cnt"),
        )
    )


def interval_activity(log: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per client, name and ten-minute slot of the UTC day in which
    the client requested the name.  Columns: pdate, pnum, rtype, fqdn,
    client_ip."""
    # Repeated rows project to the same activity row, so one distinct suffices.
    rows = log.where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
    return rows.select(
        utc_pdate("ts").alias("pdate"), utc_slot("ts", minutes).alias("pnum"), "rtype", "fqdn", "client_ip"
    ).distinct()


def client_activity(log: DataFrame, minutes: int = 10) -> DataFrame:
    """All that the three daily rollups need, aggregated from the log once.

    One row per day, record type, name and client.  Columns: pdate, rtype, fqdn,
    client_ip, sld (the largest), request_cnt, collectors (with the requests that each
    logged), slots (the day's ten-minute slots with a request)."""
    pair = ["pdate", "rtype", "fqdn", "client_ip"]
    # One shuffle by pair serves the removal of repeats and both aggregations.
    rows = (
        log.select(*LOG_COLUMNS, utc_pdate("ts").alias("pdate"))
        .where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
        .repartition("pdate", "fqdn", "client_ip")
        .distinct()
    )
    logged = rows.groupBy(*pair, "collector_id").agg(
        F.max("sld").alias("sld"),
        F.sum("request_cnt").alias("request_cnt"),
        F.collect_set(utc_slot("ts", minutes)).alias("slots"),
    )
    return logged.groupBy(*pair).agg(
        F.max("sld").alias("sld"),
        F.sum("request_cnt").alias("request_cnt"),
        F.collect_list(F.struct("collector_id", "request_cnt")).alias("collectors"),
        F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
    )


def activity_rollups(activity: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``daily_trends``, ``daily_access`` and ``interval_activity`` of the log behind
    a ``client_activity`` table, which is read three times: store it first."""
    trends = (
        activity.select("pdate", "rtype", "fqdn", F.inline("collectors"))
        .groupBy("pdate", "collector_id", "rtype", "fqdn")
        .agg(F.sum("request_cnt").alias("request_cnt"), F.count(F.lit(1)).alias("client_cnt"))
    )
    access = activity.select("pdate", "rtype", "fqdn", "sld", "client_ip", "request_cnt")
    slots = activity.select("pdate", F.explode("slots").alias("pnum"), "rtype", "fqdn", "client_ip")
    return trends, access, slots


def merge_collectors(trends: DataFrame) -> DataFrame:
    """One trends row per day, record type and name: counts summed over the
    collectors (exact repeats once), with the number of collectors.
    Columns: pdate, rtype, fqdn, request_cnt, client_cnt, collectors."""
    return (
        by_name(trends)
        .distinct()
        .groupBy("pdate", "rtype", "fqdn")
        .agg(
            F.sum("request_cnt").alias("request_cnt"),
            F.sum("client_cnt").alias("client_cnt"),
            F.count_distinct("collector_id").alias("collectors"),
        )
    )


def dedupe_requests(log: DataFrame) -> DataFrame:
    """Distinct log rows (NULL equal to NULL) with how often each arrived."""
    return log.select(*LOG_COLUMNS).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# DuckDB statements of the rollups, used by the tests.
CLEAN_LOG_CTE = """
clean_log AS (
  SELECT *, CAST(strftime(DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER), '%Y%m%d') AS INTEGER) AS pdate
  FROM (SELECT DISTINCT ts, received_at, collector_id, client_ip, fqdn, sld, rtype, request_cnt
        FROM dns_requests WHERE client_ip IS NOT NULL AND request_cnt IS NOT NULL)
)"""

DAILY_ACCESS_SQL = "WITH " + CLEAN_LOG_CTE + """
SELECT pdate, rtype, fqdn, max(sld) AS sld, client_ip, CAST(sum(request_cnt) AS BIGINT) AS request_cnt
FROM clean_log GROUP BY pdate, rtype, fqdn, client_ip"""

DAILY_TRENDS_SQL = "WITH " + CLEAN_LOG_CTE + """
SELECT pdate, collector_id, rtype, fqdn, CAST(sum(request_cnt) AS BIGINT) AS request_cnt,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS client_cnt
FROM clean_log GROUP BY pdate, collector_id, rtype, fqdn"""

INTERVAL_ACCESS_SQL = "WITH " + CLEAN_LOG_CTE + """
SELECT DISTINCT pdate, CAST((epoch_us(ts) % 86400000000) // 600000000 AS INTEGER) AS pnum, rtype, fqdn, client_ip
FROM clean_log"""

MERGED_TRENDS_CTE = """
merged_trends AS (
  SELECT pdate, rtype, fqdn, CAST(sum(request_cnt) AS BIGINT) AS request_cnt,
         CAST(sum(client_cnt) AS BIGINT) AS client_cnt, CAST(count(DISTINCT collector_id) AS BIGINT) AS collectors
  FROM (SELECT DISTINCT pdate, collector_id, rtype, fqdn, request_cnt, client_cnt FROM trends)
  GROUP BY pdate, rtype, fqdn
)"""

TRENDS_MERGE_COLLECTORS_SQL = "WITH " + MERGED_TRENDS_CTE + """
SELECT pdate, rtype, fqdn, request_cnt, client_cnt, collectors FROM merged_trends"""

DEDUPE_REQUESTS_SQL = """
SELECT ts, received_at, collector_id, client_ip, fqdn, sld, rtype, request_cnt, CAST(count(*) AS BIGINT) AS copies
FROM dns_requests GROUP BY ALL"""
