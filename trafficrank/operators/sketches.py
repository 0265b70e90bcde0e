"""Approximate per-day statistics of the request log in bounded memory."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficrank.functions.time import utc_pdate
from trafficrank.operators.rollups import LOG_COLUMNS
from trafficrank.session import materialize

CLIENT_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_clients(log: DataFrame, bits: int = 12) -> DataFrame:
    """Per UTC day and name, an estimate of its distinct clients.

    One HyperLogLog sketch per name, of at most 2 ** ``bits`` bytes, is filled
    inside every partition; only sketches are shuffled and merged.  The relative
    standard error is about 1.6% at 12 bits, and small counts are exact.
    Repeated rows cannot change it.  Columns: pdate, fqdn, clients_est."""
    sketch = F.hll_sketch_agg("client_ip", F.lit(bits))
    return (
        log.where(F.col("client_ip").isNotNull())
        .groupBy(utc_pdate("ts").alias("pdate"), "fqdn")
        .agg(F.hll_sketch_estimate(sketch).cast("long").alias("clients_est"))
    )


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summaries, one per day.

    Arrow batches are folded into at most ``counters`` counters per day;
    when a day holds more, the (counters + 1)-th largest count is
    subtracted from all and non-positive counters are dropped.  Each
    counter then underestimates the partition's true count by at most
    partition_total / (counters + 1); summaries of all partitions add up to
    a summary of the whole day with the same bound on the day's total.  The
    partition's total itself comes with a NULL name."""

    def prune(summary: pd.Series) -> pd.Series:
        if len(summary) <= counters:
            return summary
        cut = summary.nlargest(counters + 1).iloc[-1]
        summary = summary - cut
        return summary[summary > 0]

    def run(batches):
        summaries: dict[int, pd.Series] = {}
        totals = pd.Series(dtype="int64")
        for batch in batches:
            totals = totals.add(batch.groupby("pdate")["w"].sum(), fill_value=0)
            sums = batch.groupby(["pdate", "fqdn"], sort=False)["w"].sum()
            for day, part in sums.groupby(level=0, sort=False):
                part = part.droplevel(0)
                prev = summaries.get(day)
                merged = part if prev is None else prev.add(part, fill_value=0)
                summaries[day] = prune(merged)
        for day, summary in summaries.items():
            if len(summary):
                yield pd.DataFrame({"pdate": day, "fqdn": summary.index, "est": summary.values.astype("int64")})
        if len(totals):
            yield pd.DataFrame({"pdate": totals.index, "fqdn": None, "est": totals.values.astype("int64")})

    return run


def approx_heavy_hitters(
    log: DataFrame, share: float = 0.001, error: float = 0.0005, rtype: int | None = 1
) -> DataFrame:
    """Per UTC day, the names carrying at least ``share`` of all requests,
    from one pass of mergeable Misra-Gries summaries.

    Estimates are within ``error`` times the day's total below the true
    count; every name at or above ``share`` is returned and none below
    ``share - error``.  Only the summaries (at most 1/error counters per day
    and partition) are shuffled.  Columns: pdate, fqdn, requests_est."""
    counters = int(1 / error) + 1
    rows = log if rtype is None else log.where(F.col("rtype") == rtype)
    weighted = rows.select(
        utc_pdate("ts").alias("pdate"),
        "fqdn",
        F.coalesce(F.col("request_cnt"), F.lit(0)).alias("w"),
    )
    summary_schema = T.StructType(
        [
            T.StructField("pdate", T.IntegerType()),
            T.StructField("fqdn", T.StringType()),
            T.StructField("est", T.LongType()),
        ]
    )
    summaries = materialize(weighted.where("fqdn IS NOT NULL").mapInPandas(_misra_gries(counters), summary_schema))
    estimates = summaries.where("fqdn IS NOT NULL").groupBy("pdate", "fqdn").agg(F.sum("est").alias("requests_est"))
    totals = summaries.where("fqdn IS NULL").groupBy("pdate").agg(F.sum("est").alias("total"))
    return (
        estimates.join(F.broadcast(totals), "pdate")
        .where(F.col("requests_est") >= F.col("total") * F.lit(share - error))
        .where(F.col("requests_est") > 0)
        .select("pdate", "fqdn", "requests_est")
    )


def approx_client_quantiles(
    log: DataFrame, quantiles=CLIENT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Per UTC day, approximate quantiles of clients' total requests.

    Client totals are exact (one aggregation); the per-day quantiles use
    Spark's mergeable quantile sketch, whose rank error is at most
    1/accuracy of the day's clients.  Columns: pdate, q, value."""
    rows = log.select(*LOG_COLUMNS).where(F.col("client_ip").isNotNull()).distinct()
    totals = rows.groupBy(utc_pdate("ts").alias("pdate"), "client_ip").agg(
        F.sum(F.coalesce(F.col("request_cnt"), F.lit(0))).alias("total")
    )
    qs = list(quantiles)
    per_day = totals.groupBy("pdate").agg(
        F.percentile_approx("total", qs, accuracy).alias("values")
    )
    return per_day.select(
        "pdate",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))).alias("x"),
    ).select("pdate", F.col("x.q").alias("q"), F.col("x.value").cast("long").alias("value"))
