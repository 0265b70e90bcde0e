"""Reports over the raw request log: arrival lateness, per-site volume,
hourly profile, reverse-DNS share, per-client activity and name lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.names import is_valid_name, normal_name, sql_normal_name, sql_valid_name
from trafficrank.functions.time import (
    arrived_after_day,
    sql_late,
    sql_pdate,
    sql_slot,
    utc_day_number,
    utc_hour,
    utc_pdate,
    utc_slot,
)
from trafficrank.operators.rollups import LOG_COLUMNS

REVERSE_ZONES = (".in-addr.arpa", ".ip6.arpa")


def _distinct_log(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS).distinct()


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0)).cast("long")


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per UTC day of ts (repeats kept): rows, rows that arrived at or after
    the next UTC midnight, their requests, and the latest arrival.
    Columns: pdate, rows_total, late_rows, late_requests, last_received."""
    late = arrived_after_day("ts", "received_at")
    return log.groupBy(utc_pdate("ts").alias("pdate")).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count(F.when(late, 1)).alias("late_rows"),
        _zero_if_null(F.sum(F.when(late, F.col("request_cnt")))).alias("late_requests"),
        F.max("received_at").alias("last_received"),
    )


def collector_volume(log: DataFrame) -> DataFrame:
    """Per UTC day and collector over distinct rows: rows, requests, distinct
    clients and late rows.  Columns: pdate, collector_id, row_count,
    requests, clients, late_rows."""
    late = arrived_after_day("ts", "received_at")
    return _distinct_log(log).groupBy(utc_pdate("ts").alias("pdate"), "collector_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("request_cnt").alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def hourly_profile(log: DataFrame) -> DataFrame:
    """Per UTC day, hour and record type over distinct rows: requests, rows
    and distinct clients.  Columns: pdate, hour, rtype, requests, row_count,
    clients."""
    return _distinct_log(log).groupBy(
        utc_pdate("ts").alias("pdate"), utc_hour("ts").alias("hour"), "rtype"
    ).agg(
        _zero_if_null(F.sum("request_cnt")).alias("requests"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("client_ip").alias("clients"),
    )


def arpa_share(log: DataFrame, exclude: str = ".arpa") -> DataFrame:
    """Per UTC day over distinct rows: total requests, requests of names the
    case-sensitive ``exclude`` substring test drops, and requests of true
    reverse-DNS names (by normal form).  Columns: pdate, requests,
    arpa_requests, reverse_requests, arpa_share."""
    cnt = F.coalesce(F.col("request_cnt"), F.lit(0))
    norm = normal_name("fqdn")
    reverse = F.lit(False)
    for zone in REVERSE_ZONES:
        reverse = reverse | norm.endswith(zone)
    daily = _distinct_log(log).groupBy(utc_pdate("ts").alias("pdate")).agg(
        _zero_if_null(F.sum(cnt)).alias("requests"),
        _zero_if_null(F.sum(F.when(F.col("fqdn").contains(exclude), cnt).otherwise(0))).alias("arpa_requests"),
        _zero_if_null(F.sum(F.when(reverse, cnt).otherwise(0))).alias("reverse_requests"),
    )
    return daily.withColumn("arpa_share", F.try_divide(F.col("arpa_requests"), F.col("requests")))


def client_activity(log: DataFrame, minutes: int = 10) -> DataFrame:
    """Per UTC day and client over distinct rows: requests, distinct names,
    distinct ten-minute slots, first and last request time.
    Columns: pdate, client_ip, requests, names, slots, first_ts, last_ts."""
    rows = _distinct_log(log).where(F.col("client_ip").isNotNull())
    return rows.groupBy(utc_pdate("ts").alias("pdate"), "client_ip").agg(
        _zero_if_null(F.sum("request_cnt")).alias("requests"),
        F.count_distinct("fqdn").alias("names"),
        F.count_distinct(utc_slot("ts", minutes)).alias("slots"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def valid_named_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows whose name is valid, with its normal form (domain)."""
    return (
        _distinct_log(log)
        .withColumn("domain", normal_name("fqdn"))
        .where(is_valid_name("domain"))
    )


def name_lifetimes(log: DataFrame) -> DataFrame:
    """For every valid normal name: first and last request time, days seen,
    requests and distinct raw spellings.  Columns: domain, first_seen,
    last_seen, days, requests, spellings."""
    return valid_named_rows(log).groupBy("domain").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct(utc_day_number("ts")).alias("days"),
        _zero_if_null(F.sum("request_cnt")).alias("requests"),
        F.count_distinct("fqdn").alias("spellings"),
    )


def new_names_daily(log: DataFrame) -> DataFrame:
    """Valid names first seen after the log's first UTC day, with the
    clients and requests of their first day.  Columns: pdate, domain,
    clients, requests."""
    first_day = log.select(F.min(utc_day_number("ts"))).scalar()
    rows = valid_named_rows(log).withColumn("day", utc_day_number("ts"))
    firsts = (
        rows.groupBy("domain")
        .agg(F.min("day").alias("day"))
        .where(F.col("day") > first_day)
    )
    return (
        rows.join(firsts, on=["domain", "day"], how="left_semi")
        .groupBy("domain", utc_pdate("ts").alias("pdate"))
        .agg(
            F.count_distinct("client_ip").alias("clients"),
            F.sum("request_cnt").alias("requests"),
        )
        .select("pdate", "domain", "clients", "requests")
    )


# DuckDB statements of the reports, used by the tests.

_PD = sql_pdate("ts")
_LATE = sql_late()
_DISTINCT_LOG = "(SELECT DISTINCT ts, received_at, collector_id, client_ip, fqdn, sld, rtype, request_cnt FROM dns_requests)"

LATE_ARRIVALS_SQL = f"""
SELECT {_PD} AS pdate, count(*) AS rows_total, count(*) FILTER (WHERE {_LATE}) AS late_rows,
       CAST(coalesce(sum(request_cnt) FILTER (WHERE {_LATE}), 0) AS BIGINT) AS late_requests,
       max(received_at) AS last_received
FROM dns_requests GROUP BY 1"""

COLLECTOR_VOLUME_SQL = f"""
SELECT {_PD} AS pdate, collector_id, count(*) AS row_count, CAST(sum(request_cnt) AS BIGINT) AS requests,
       count(DISTINCT client_ip) AS clients, count(*) FILTER (WHERE {_LATE}) AS late_rows
FROM {_DISTINCT_LOG} GROUP BY 1, 2"""

HOURLY_PROFILE_SQL = f"""
SELECT {_PD} AS pdate, CAST((epoch_us(ts) % 86400000000) // 3600000000 AS INTEGER) AS hour, rtype,
       CAST(coalesce(sum(request_cnt), 0) AS BIGINT) AS requests, count(*) AS row_count,
       count(DISTINCT client_ip) AS clients
FROM {_DISTINCT_LOG} GROUP BY 1, 2, 3"""

_NORM = sql_normal_name("fqdn")
ARPA_SHARE_SQL = f"""
SELECT pdate, requests, arpa_requests, reverse_requests,
       CASE WHEN requests = 0 THEN NULL ELSE arpa_requests / requests END AS arpa_share
FROM (
  SELECT {_PD} AS pdate, CAST(sum(coalesce(request_cnt, 0)) AS BIGINT) AS requests,
         CAST(sum(CASE WHEN contains(fqdn, '.arpa') THEN coalesce(request_cnt, 0) ELSE 0 END) AS BIGINT) AS arpa_requests,
         CAST(sum(CASE WHEN ends_with({_NORM}, '.in-addr.arpa') OR ends_with({_NORM}, '.ip6.arpa')
                       THEN coalesce(request_cnt, 0) ELSE 0 END) AS BIGINT) AS reverse_requests
  FROM {_DISTINCT_LOG} GROUP BY 1
)"""

CLIENT_ACTIVITY_SQL = f"""
SELECT {_PD} AS pdate, client_ip, CAST(coalesce(sum(request_cnt), 0) AS BIGINT) AS requests,
       count(DISTINCT fqdn) AS names, count(DISTINCT {sql_slot()}) AS slots, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_DISTINCT_LOG} WHERE client_ip IS NOT NULL GROUP BY 1, 2"""

_VALID_ROWS = f"""
valid_rows AS (
  SELECT *, epoch_us(ts) // 86400000000 AS day FROM (SELECT *, {_NORM} AS domain FROM {_DISTINCT_LOG})
  WHERE {sql_valid_name('domain')}
)"""

NAME_LIFETIMES_SQL = f"""WITH {_VALID_ROWS}
SELECT domain, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT day) AS days,
       CAST(coalesce(sum(request_cnt), 0) AS BIGINT) AS requests, count(DISTINCT fqdn) AS spellings
FROM valid_rows GROUP BY domain"""

NEW_NAMES_SQL = f"""WITH {_VALID_ROWS},
firsts AS (SELECT domain, min(day) AS day FROM valid_rows GROUP BY domain)
SELECT {_PD} AS pdate, v.domain, count(DISTINCT client_ip) AS clients, CAST(sum(request_cnt) AS BIGINT) AS requests
FROM valid_rows v JOIN firsts f ON f.domain = v.domain AND f.day = v.day
WHERE f.day > (SELECT min(epoch_us(ts) // 86400000000) FROM dns_requests)
GROUP BY 1, 2"""
