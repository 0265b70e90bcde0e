"""Data-quality checks: name normal forms, request validation, rollup
integrity and reconciliation of trends against access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.addresses import is_valid_ip
from trafficrank.functions.names import is_valid_name, normal_name
from trafficrank.functions.time import utc_pdate
from trafficrank.operators.rollups import LOG_COLUMNS, merge_collectors


def normalize_names(*tables: DataFrame) -> DataFrame:
    """Every distinct raw ``fqdn`` of the given tables with its normal form
    and validity.  Columns: raw, norm, valid."""
    raw = reduce(
        lambda a, b: a.unionByName(b),
        [t.select(F.col("fqdn").alias("raw")).distinct() for t in tables],
    ).distinct()
    return raw.select("raw", normal_name("raw").alias("norm")).withColumn("valid", is_valid_name("norm"))


def failure_reason():
    """The first failing check of a log row, or NULL when it passes."""
    name_ok = is_valid_name(normal_name("fqdn"))
    return (
        F.when(F.col("client_ip").isNull(), "null_client")
        .when(~is_valid_ip("client_ip"), "bad_client")
        .when(F.col("request_cnt").isNull(), "null_count")
        .when(F.col("request_cnt") < 0, "negative_count")
        .when(~name_ok, "bad_name")
        .when(F.col("ts") > F.col("received_at"), "late_clock")
    )


def check_requests(log: DataFrame) -> DataFrame:
    """Log rows with ``reason``: the first failing check, NULL for rows that
    pass.  Repeats are kept; passing plus failing rows are the input."""
    return log.select(*LOG_COLUMNS).withColumn("reason", failure_reason())


def quarantined(checked: DataFrame) -> DataFrame:
    """Rows of ``check_requests`` that failed a check."""
    return checked.where(F.col("reason").isNotNull())


def passed(checked: DataFrame) -> DataFrame:
    """Rows of ``check_requests`` that passed every check, without reason."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per UTC day and reason ('ok' for passing rows)."""
    return checked.groupBy(
        utc_pdate("ts").alias("pdate"), F.coalesce(F.col("reason"), F.lit("ok")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("rows"))


def _repeat_rows(df: DataFrame, table: str) -> DataFrame:
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("pdate").agg(F.sum(F.col("n") - 1).alias("n")).select(
        F.lit(table).alias("tbl"), F.lit("repeat_row").alias("check_name"), "pdate", "n"
    )


def _count_where(df: DataFrame, table: str, check: str, cond) -> DataFrame:
    return df.where(cond).groupBy("pdate").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("tbl"), F.lit(check).alias("check_name"), "pdate", "n"
    )


def _unmatched_keys(left: DataFrame, right: DataFrame, table: str, check: str) -> DataFrame:
    keys = ["pdate", "rtype", "fqdn", "client_ip"]
    missing = left.select(*keys).distinct().join(right.select(*keys), keys, "left_anti")
    return missing.groupBy("pdate").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("tbl"), F.lit(check).alias("check_name"), "pdate", "n"
    )


def rollup_checks(access: DataFrame, intervals: DataFrame, trends: DataFrame, slots: int = 144) -> DataFrame:
    """Integrity problems per table, check and day (only counts of 1 or more).
    Columns: tbl, check_name, pdate, n."""
    parts = [
        _repeat_rows(access, "access"),
        _count_where(access, "access", "null_client", F.col("client_ip").isNull()),
        _count_where(access, "access", "null_count", F.col("request_cnt").isNull()),
        _unmatched_keys(access, intervals, "access", "no_slots"),
        _repeat_rows(intervals, "interval_access"),
        _count_where(intervals, "interval_access", "bad_slot", ~F.col("pnum").between(0, slots - 1)),
        _unmatched_keys(intervals, access, "interval_access", "orphan"),
        _repeat_rows(trends, "trends"),
        _count_where(
            trends, "trends", "null_count", F.col("request_cnt").isNull() | F.col("client_cnt").isNull()
        ),
        _count_where(trends, "trends", "clients_exceed_requests", F.col("client_cnt") > F.col("request_cnt")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("n") >= 1).select(
        "tbl", "check_name", "pdate", F.col("n").cast("long").alias("n")
    )


def reconcile_trends_access(trends: DataFrame, access: DataFrame) -> DataFrame:
    """Per day, record type and name in either table: upstream totals from
    trends against what access holds, with a status.  Columns: pdate,
    rtype, fqdn, trend_requests, trend_clients, access_requests,
    access_clients, status."""
    upstream = merge_collectors(trends).select(
        "pdate", "rtype", "fqdn",
        F.col("request_cnt").alias("trend_requests"), F.col("client_cnt").alias("trend_clients"),
        F.lit(True).alias("in_trends"),
    )
    held = access.distinct().groupBy("pdate", "rtype", "fqdn").agg(
        F.coalesce(F.sum("request_cnt"), F.lit(0)).cast("long").alias("access_requests"),
        F.count_distinct("client_ip").alias("access_clients"),
        F.lit(True).alias("in_access"),
    )
    both = upstream.join(held, ["pdate", "rtype", "fqdn"], "full_outer")
    status = (
        F.when(F.col("in_access").isNull(), "trends_only")
        .when(F.col("in_trends").isNull(), "access_only")
        .when(
            (F.col("access_requests") > F.col("trend_requests"))
            | (F.col("access_clients") > F.col("trend_clients")),
            "access_exceeds",
        )
        .otherwise("ok")
    )
    return both.select(
        "pdate", "rtype", "fqdn", "trend_requests", "trend_clients",
        F.coalesce("access_requests", F.lit(0)).cast("long").alias("access_requests"),
        F.coalesce("access_clients", F.lit(0)).cast("long").alias("access_clients"),
        status.alias("status"),
    )


# DuckDB statements of the checks, used by the tests.
def _sql():
    from trafficrank.functions.addresses import sql_valid_ip
    from trafficrank.functions.names import sql_normal_name, sql_valid_name
    from trafficrank.operators.rollups import MERGED_TRENDS_CTE

    return sql_valid_ip, sql_normal_name, sql_valid_name, MERGED_TRENDS_CTE


_IP, _NORM, _VALID, _MERGED = _sql()

NORMALIZE_NAMES_SQL = f"""
SELECT raw, norm, {_VALID('norm')} AS valid FROM (
  SELECT raw, {_NORM('raw')} AS norm FROM (
    SELECT fqdn AS raw FROM dns_requests UNION SELECT fqdn FROM access
    UNION SELECT fqdn FROM interval_access UNION SELECT fqdn FROM trends))"""

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT ts, received_at, collector_id, client_ip, fqdn, sld, rtype, request_cnt,
         CASE WHEN client_ip IS NULL THEN 'null_client'
              WHEN NOT {_IP('client_ip')} THEN 'bad_client'
              WHEN request_cnt IS NULL THEN 'null_count'
              WHEN request_cnt < 0 THEN 'negative_count'
              WHEN NOT {_VALID(_NORM('fqdn'))} THEN 'bad_name'
              WHEN ts > received_at THEN 'late_clock' END AS reason
  FROM dns_requests)
WHERE reason IS NOT NULL"""

_REPEATS = """
SELECT '{t}' AS tbl, 'repeat_row' AS check_name, pdate, CAST(sum(n - 1) AS BIGINT) AS n
FROM (SELECT *, count(*) AS n FROM (SELECT {cols} FROM {t}) GROUP BY ALL) GROUP BY pdate"""

ROLLUP_CHECKS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [
        _REPEATS.format(t="access", cols="pdate, rtype, fqdn, sld, client_ip, request_cnt"),
        "SELECT 'access', 'null_client', pdate, count(*) FROM access WHERE client_ip IS NULL GROUP BY pdate",
        "SELECT 'access', 'null_count', pdate, count(*) FROM access WHERE request_cnt IS NULL GROUP BY pdate",
        """SELECT 'access', 'no_slots', pdate, count(*) FROM (
             SELECT DISTINCT pdate, rtype, fqdn, client_ip FROM access a WHERE NOT EXISTS (
               SELECT 1 FROM interval_access i WHERE i.pdate = a.pdate AND i.rtype = a.rtype
                 AND i.fqdn = a.fqdn AND i.client_ip = a.client_ip)) GROUP BY pdate""",
        _REPEATS.format(t="interval_access", cols="pdate, pnum, rtype, fqdn, client_ip"),
        "SELECT 'interval_access', 'bad_slot', pdate, count(*) FROM interval_access WHERE pnum NOT BETWEEN 0 AND 143 GROUP BY pdate",
        """SELECT 'interval_access', 'orphan', pdate, count(*) FROM (
             SELECT DISTINCT pdate, rtype, fqdn, client_ip FROM interval_access i WHERE NOT EXISTS (
               SELECT 1 FROM access a WHERE i.pdate = a.pdate AND i.rtype = a.rtype
                 AND i.fqdn = a.fqdn AND i.client_ip = a.client_ip)) GROUP BY pdate""",
        _REPEATS.format(t="trends", cols="pdate, collector_id, rtype, fqdn, request_cnt, client_cnt"),
        "SELECT 'trends', 'null_count', pdate, count(*) FROM trends WHERE request_cnt IS NULL OR client_cnt IS NULL GROUP BY pdate",
        "SELECT 'trends', 'clients_exceed_requests', pdate, count(*) FROM trends WHERE client_cnt > request_cnt GROUP BY pdate",
    ]
) + ") WHERE n >= 1"

RECONCILIATION_SQL = "WITH " + _MERGED + """,
held AS (
  SELECT pdate, rtype, fqdn, CAST(coalesce(sum(request_cnt), 0) AS BIGINT) AS access_requests,
         count(DISTINCT client_ip) AS access_clients
  FROM (SELECT DISTINCT pdate, rtype, fqdn, sld, client_ip, request_cnt FROM access) GROUP BY ALL
)
SELECT coalesce(t.pdate, h.pdate) AS pdate, coalesce(t.rtype, h.rtype) AS rtype, coalesce(t.fqdn, h.fqdn) AS fqdn,
       t.request_cnt AS trend_requests, t.client_cnt AS trend_clients,
       coalesce(h.access_requests, 0) AS access_requests, coalesce(h.access_clients, 0) AS access_clients,
       CASE WHEN h.fqdn IS NULL THEN 'trends_only' WHEN t.fqdn IS NULL THEN 'access_only'
            WHEN h.access_requests > t.request_cnt OR h.access_clients > t.client_cnt THEN 'access_exceeds'
            ELSE 'ok' END AS status
FROM merged_trends t FULL OUTER JOIN held h ON h.pdate = t.pdate AND h.rtype = t.rtype AND h.fqdn = t.fqdn"""
