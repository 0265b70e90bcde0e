"""Approximate statistics stay within their stated bounds of the exact ones."""

import math

from pyspark.sql import functions as F

from samples import sample
from trafficrank import jobs
from trafficrank.functions.time import utc_pdate
from trafficrank.operators.rollups import LOG_COLUMNS
from trafficrank.operators.sketches import approx_heavy_hitters
from trafficrank.sources.tables import read_table


def test_distinct_clients_within_error(spark):
    root = sample("sf0.1")
    log = read_table(spark, root, "dns_requests").where(F.col("client_ip").isNotNull())
    exact = log.groupBy(utc_pdate("ts").alias("pdate"), "fqdn").agg(F.count_distinct("client_ip").alias("c"))
    est = jobs.approx_distinct_clients_per_domain(spark, root)
    rows = exact.join(est, ["pdate", "fqdn"], "full_outer").collect()
    assert all(r.c is not None and r.clients_est is not None for r in rows)
    errors = [abs(r.clients_est - r.c) / r.c for r in rows]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert min(r.clients_est for r in rows) >= 1


def _check_heavy_hitters(spark, log, result):
    rows = log.where("rtype = 1").select(utc_pdate("ts").alias("pdate"), "fqdn", F.coalesce("request_cnt", F.lit(0)).alias("w"))
    exact = rows.groupBy("pdate", "fqdn").agg(F.sum("w").alias("r"))
    totals = {r.pdate: r.n for r in rows.groupBy("pdate").agg(F.sum("w").alias("n")).collect()}
    got = {(r.pdate, r.fqdn): r.requests_est for r in result.collect()}
    for r in exact.collect():
        n = totals[r.pdate]
        key = (r.pdate, r.fqdn)
        if r.r >= 0.001 * n:
            assert key in got, key
        if r.r < 0.0005 * n:
            assert key not in got, key
        if key in got:
            assert abs(got[key] - r.r) <= 0.0005 * n


def test_heavy_hitters_bounds(spark):
    root = sample("sf0.1")
    log = read_table(spark, root, "dns_requests")
    _check_heavy_hitters(spark, log, jobs.approx_heavy_hitter_domains(spark, root))


def test_heavy_hitters_bounds_with_tiny_summaries(spark):
    # With 11 counters per partition and day the pruning step runs often.
    root = sample("sf0.01")
    log = read_table(spark, root, "dns_requests").repartition(16)
    result = approx_heavy_hitters(log, share=0.2, error=0.1)
    rows = log.where("rtype = 1").select(utc_pdate("ts").alias("pdate"), "fqdn", F.coalesce("request_cnt", F.lit(0)).alias("w"))
    exact = {(r.pdate, r.fqdn): r.r for r in rows.groupBy("pdate", "fqdn").agg(F.sum("w").alias("r")).collect()}
    totals = {r.pdate: r.n for r in rows.groupBy("pdate").agg(F.sum("w").alias("n")).collect()}
    got = {(r.pdate, r.fqdn): r.requests_est for r in result.collect()}
    for key, r in exact.items():
        n = totals[key[0]]
        if r >= 0.2 * n:
            assert key in got
        if key in got:
            assert r - 0.1 * n <= got[key] <= r
        if r < 0.1 * n:
            assert key not in got


def test_client_quantiles_within_rank_error(spark):
    root = sample("sf0.1")
    log = read_table(spark, root, "dns_requests").select(*LOG_COLUMNS).where(F.col("client_ip").isNotNull()).distinct()
    totals = log.groupBy(utc_pdate("ts").alias("pdate"), "client_ip").agg(
        F.sum(F.coalesce("request_cnt", F.lit(0))).alias("t")
    )
    per_day = {}
    for r in totals.collect():
        per_day.setdefault(r.pdate, []).append(r.t)
    got = jobs.approx_client_request_quantiles(spark, root).collect()
    assert len(got) == 3 * len(per_day)
    for r in got:
        values = sorted(per_day[r.pdate])
        n = len(values)
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
