"""Step 1 of the ranking: which names each client prefers, and how much.

A name becomes a candidate when its daily totals reach both thresholds.
A client's preference for a candidate is the geometric mean of how long it
was active on the name (ten-minute slots / 144) and how much it requested
it (log-normalised by the day's largest request count of any candidate
pair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.scoring import geometric_mean, log_share
from trafficrank.params import RankingParams
from trafficrank.sources.tables import record_type

DEFAULT = RankingParams()


def by_name(trends: DataFrame) -> DataFrame:
    """Hash-partition trends rows by day and name.

    A name has one row per collector and record type, so the partitions are
    balanced, and both the removal of repeated rows and the per-name sums
    then run without another shuffle."""
    return trends.repartition("pdate", "fqdn")


def select_candidates(trends: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Per day, names popular enough to be ranked, with their totals.

    Exact repeated trends rows count once; collector rows of a name add up
    (each client uses one collector).  Names containing ``params.exclude``
    (reverse DNS) are dropped.  Columns: pdate, domain, req, client_cnt.
    """
    rows = by_name(trends.where(record_type(params.rtype)).where(~F.col("fqdn").contains(params.exclude))).distinct()
    totals = rows.groupBy("pdate", "fqdn").agg(
        F.sum("request_cnt").alias("req"), F.sum("client_cnt").alias("client_cnt")
    )
    return totals.where(
        (F.col("req") >= params.min_requests) & (F.col("client_cnt") >= params.min_clients)
    ).select("pdate", F.col("fqdn").alias("domain"), "req", "client_cnt")


def clean_access(access: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Access rows of one record type with a client and a count; exact
    repeats count once.

    Partitioned by day, name and client like ``active_duration``, so that joining
    the two needs no further shuffle."""
    return (
        access.where(record_type(params.rtype))
        .where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
        .repartition("pdate", "fqdn", "client_ip")
        .distinct()
    )


def candidate_access(
    access: DataFrame,
    candidates: DataFrame,
    params: RankingParams = DEFAULT,
) -> DataFrame:
    """Client-name rows restricted to the day's candidates.

    A semi join, so a candidate listed twice never duplicates votes.
    Adaptive execution broadcasts a short candidate list and splits the
    partitions of very popular names otherwise.
    Columns: pdate, domain, sld, ip, req.
    """
    names = candidates.select("pdate", F.col("domain").alias("fqdn"))
    voted = access.join(names, on=["pdate", "fqdn"], how="left_semi")
    kept = clean_access(voted.select(access.columns), params)
    return kept.select(
        "pdate",
        F.col("fqdn").alias("domain"),
        "sld",
        F.col("client_ip").alias("ip"),
        F.col("request_cnt").alias("req"),
    )


def candidate_slots(intervals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Slot rows of the day's candidate names, the only ones that can count."""
    names = candidates.select("pdate", F.col("domain").alias("fqdn"))
    return intervals.join(names, ["pdate", "fqdn"], "left_semi")


def max_request_volume(pairs: DataFrame) -> DataFrame:
    """Per day, the largest request count of any candidate pair (max_cnt)."""
    return pairs.groupBy("pdate").agg(F.max("req").alias("max_cnt"))


def active_duration(intervals: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Per day, name and client, the number of distinct active slots (ad).

    Slot numbers outside 0..slots-1 are ignored; repeated slot rows do not
    count twice.  Columns: pdate, domain, ip, ad.
    """
    # One shuffle by pair: a pair has at most ``slots`` rows per day, so the
    # partitions cannot be skewed, and removing repeated slots and counting
    # then need no second exchange.
    slots = (
        intervals.where(record_type(params.rtype))
        .where(F.col("pnum").between(0, params.slots - 1))
        .select("pdate", "fqdn", "client_ip", "pnum")
        .repartition("pdate", "fqdn", "client_ip")
        .distinct()
    )
    return slots.groupBy("pdate", "fqdn", "client_ip").agg(F.count(F.lit(1)).alias("ad")).select(
        "pdate", F.col("fqdn").alias("domain"), F.col("client_ip").alias("ip"), "ad"
    )


def preference_scores(
    pairs: DataFrame,
    durations: DataFrame,
    maxima: DataFrame,
    params: RankingParams = DEFAULT,
) -> DataFrame:
    """Each client's preference for each candidate it was active on.

    nor_ad = ad / slots, nor_cnt = ln(req + 1) / ln(max_cnt + 1), and
    mean = sqrt(nor_ad * nor_cnt).  Pairs without slot rows drop out here
    but still counted towards max_cnt.  ``maxima`` has one row per day and
    is broadcast.  Columns: pdate, domain, ip, req, nor_ad, nor_cnt, mean.
    """
    scored = pairs.join(durations, on=["pdate", "domain", "ip"], how="inner").join(
        F.broadcast(maxima), on="pdate", how="inner"
    )
    nor_ad = F.col("ad") / F.lit(float(params.slots))
    nor_cnt = log_share("req", "max_cnt")
    return scored.select(
        "pdate",
        "domain",
        "ip",
        "req",
        nor_ad.alias("nor_ad"),
        nor_cnt.alias("nor_cnt"),
        geometric_mean(nor_ad, nor_cnt).alias("mean"),
    )


# DuckDB statements stating what each step returns, used by the tests as an
# independent check.  Input tables are views named after the tables.
CANDIDATES_CTE = """
candidates AS (
  SELECT pdate, fqdn AS domain, CAST(sum(request_cnt) AS BIGINT) AS req,
         CAST(sum(client_cnt) AS BIGINT) AS client_cnt
  FROM (SELECT DISTINCT pdate, collector_id, rtype, fqdn, request_cnt, client_cnt
        FROM trends WHERE rtype = 1 AND NOT contains(fqdn, '.arpa'))
  GROUP BY pdate, fqdn
  HAVING sum(request_cnt) >= 15 AND sum(client_cnt) >= 15
)"""

PAIRS_CTE = """
clean_access AS (
  SELECT DISTINCT pdate, rtype, fqdn, sld, client_ip, request_cnt FROM access
  WHERE rtype = 1 AND client_ip IS NOT NULL AND request_cnt IS NOT NULL
),
pairs AS (
  SELECT a.pdate, a.fqdn AS domain, a.sld, a.client_ip AS ip, a.request_cnt AS req
  FROM clean_access a
  WHERE EXISTS (SELECT 1 FROM candidates c WHERE c.pdate = a.pdate AND c.domain = a.fqdn)
)"""

MAX_VOLUME_CTE = """
max_volume AS (SELECT pdate, max(req) AS max_cnt FROM pairs GROUP BY pdate)"""

DURATIONS_CTE = """
durations AS (
  SELECT pdate, fqdn AS domain, client_ip AS ip, CAST(count(DISTINCT pnum) AS BIGINT) AS ad
  FROM interval_access WHERE rtype = 1 AND pnum BETWEEN 0 AND 143
  GROUP BY pdate, fqdn, client_ip
)"""

PREFERENCES_CTE = """
preferences AS (
  SELECT pdate, domain, ip, req, nor_ad, nor_cnt, sqrt(nor_ad * nor_cnt) AS mean
  FROM (
    SELECT p.pdate, p.domain, p.ip, p.req, CAST(d.ad AS DOUBLE) / 144 AS nor_ad,
           CASE WHEN m.max_cnt = 0 THEN NULL
                ELSE ln(CAST(p.req AS DOUBLE) + 1) / ln(CAST(m.max_cnt AS DOUBLE) + 1) END AS nor_cnt
    FROM pairs p
    JOIN durations d ON d.pdate = p.pdate AND d.domain = p.domain AND d.ip = p.ip
    JOIN max_volume m ON m.pdate = p.pdate
  )
)"""


def with_ctes(*ctes: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",".join(ctes) + "\n"


CANDIDATES_SQL = with_ctes(CANDIDATES_CTE) + "SELECT pdate, domain, req, client_cnt FROM candidates"
CANDIDATE_ACCESS_SQL = (
    with_ctes(CANDIDATES_CTE, PAIRS_CTE) + "SELECT pdate, domain, sld, ip, req FROM pairs"
)
MAX_REQUEST_VOLUME_SQL = (
    with_ctes(CANDIDATES_CTE, PAIRS_CTE, MAX_VOLUME_CTE) + "SELECT pdate, max_cnt FROM max_volume"
)
ACTIVE_DURATION_SQL = with_ctes(DURATIONS_CTE) + "SELECT pdate, domain, ip, ad FROM durations"
PREFERENCE_SCORES_SQL = (
    with_ctes(CANDIDATES_CTE, PAIRS_CTE, MAX_VOLUME_CTE, DURATIONS_CTE, PREFERENCES_CTE)
    + "SELECT pdate, domain, ip, req, nor_ad, nor_cnt, mean FROM preferences"
)
