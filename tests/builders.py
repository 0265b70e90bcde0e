"""Small hand-built inputs for the tests.  All names and addresses are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trafficrank.schemas import ACCESS, DNS_REQUESTS, INTERVAL_ACCESS, TRENDS

UTC = dt.timezone.utc


def at(day: str, clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=UTC)


def log_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (ts, client_ip, fqdn, sld, rtype, request_cnt); arrival = ts,
    collector 1."""
    data = [(ts, ts, 1, ip, fqdn, sld, rtype, cnt) for ts, ip, fqdn, sld, rtype, cnt in rows]
    return spark.createDataFrame(data, DNS_REQUESTS)


def access_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ACCESS)


def interval_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, INTERVAL_ACCESS)


def trends_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TRENDS)


def golden_log(spark: SparkSession) -> DataFrame:
    """Requests of five clients 10.0.0.n covering slot edges, ties, the
    reverse-DNS exclusion, another record type and dropped clients."""
    d1, d2 = "2024-01-01", "2024-01-02"
    return log_rows(
        spark,
        [
            (at(d1, "00:00:00"), "10.0.0.1", "www.a.example", "a.example", 1, 1),
            (at(d1, "00:09:59"), "10.0.0.1", "www.a.example", "a.example", 1, 1),
            (at(d1, "00:10:00"), "10.0.0.1", "www.a.example", "a.example", 1, 1),
            (at(d1, "23:59:59"), "10.0.0.1", "www.a.example", "a.example", 1, 1),
            (at(d1, "01:00:00"), "10.0.0.1", "www.b.example", "b.example", 1, 20),
            (at(d1, "02:00:00"), "10.0.0.1", "api.a.example", "a.example", 1, 2),
            (at(d1, "03:00:00"), "10.0.0.1", "rare.c.example", "c.example", 1, 100),
            (at(d1, "04:00:00"), "10.0.0.1", "1.0.0.10.in-addr.arpa", "in-addr.arpa", 1, 50),
            (at(d1, "05:00:00"), "10.0.0.2", "www.a.example", "a.example", 1, 2),
            (at(d1, "05:00:00"), "10.0.0.2", "api.a.example", "a.example", 1, 2),
            (at(d1, "06:00:00"), "10.0.0.2", "www.b.example", "b.example", 28, 99),
            (at(d1, "07:00:00"), "10.0.0.2", "www.arpanet.example", "arpanet.example", 1, 5),
            (at(d1, "08:00:00"), "10.0.0.3", "www.b.example", "b.example", 1, 1),
            (at(d1, "09:00:00"), "10.0.0.4", "www.arpanet.example", "arpanet.example", 1, 5),
            (at(d1, "10:00:00"), "10.0.0.5", "www.a.example", None, 1, 7),
            (at(d2, "00:00:00"), "10.0.0.1", "www.b.example", "b.example", 1, 1000),
        ],
    )
