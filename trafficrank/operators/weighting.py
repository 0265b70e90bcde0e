"""Step 2 of the ranking: how much each client's ballot counts.

A client's weight is the geometric mean of its log-normalised total request
volume and its log-normalised domain diversity (distinct second-level
domains), each normalised by the day's largest value over all clients.
Weights use all non-reverse-DNS traffic, not only candidate names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.scoring import geometric_mean, log_share
from trafficrank.operators.preference import clean_access
from trafficrank.params import RankingParams

DEFAULT = RankingParams()


def client_fqdn_stats(access: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Per day and client over names without ``params.exclude``: the largest
    request count, number of rows and total requests.
    Columns: pdate, ip, max_cnt, fqdn_cnt, sum_cnt."""
    rows = clean_access(access.where(~F.col("fqdn").contains(params.exclude)), params)
    return rows.groupBy("pdate", F.col("client_ip").alias("ip")).agg(
        F.max("request_cnt").alias("max_cnt"),
        F.count(F.lit(1)).alias("fqdn_cnt"),
        F.sum("request_cnt").alias("sum_cnt"),
    )


def client_sld_stats(access: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Per day and client, the number of distinct second-level domains.

    The exclusion is tested on ``sld`` (not the name).  Columns: pdate, ip,
    sld_cnt."""
    rows = (
        access.where(
            F.col("client_ip").isNotNull()
            & F.col("request_cnt").isNotNull()
            & F.col("sld").isNotNull()
            & ~F.col("sld").contains(params.exclude)
        )
        .where(
            F.lit(True) if params.rtype is None else (F.col("rtype") == F.lit(params.rtype))
        )
        .select("pdate", F.col("client_ip").alias("ip"), "sld")
        .distinct()
    )
    return rows.groupBy("pdate", "ip").agg(F.count(F.lit(1)).alias("sld_cnt"))


def client_weights(fqdn_stats: DataFrame, sld_stats: DataFrame) -> DataFrame:
    """Voting weight per day and client present in both statistics.

    Each maximum is taken per day over its own table before the join, and
    joined back as a broadcast one-row-per-day table.  Columns: pdate, ip,
    sld_cnt, nor_sld, sum_cnt, nor_sum, weight."""
    max_sum = fqdn_stats.groupBy("pdate").agg(F.max("sum_cnt").alias("max_sum"))
    max_sld = sld_stats.groupBy("pdate").agg(F.max("sld_cnt").alias("max_sld"))
    volume = fqdn_stats.join(F.broadcast(max_sum), "pdate").select(
        "pdate", "ip", "sum_cnt", log_share("sum_cnt", "max_sum").alias("nor_sum")
    )
    diversity = sld_stats.join(F.broadcast(max_sld), "pdate").select(
        "pdate", "ip", "sld_cnt", log_share("sld_cnt", "max_sld").alias("nor_sld")
    )
    joined = diversity.join(volume, on=["pdate", "ip"], how="inner")
    return joined.select(
        "pdate",
        "ip",
        "sld_cnt",
        "nor_sld",
        "sum_cnt",
        "nor_sum",
        geometric_mean("nor_sld", "nor_sum").alias("weight"),
    )


# DuckDB statements of the weighting steps, used by the tests.
FQDN_STATS_CTE = """
fqdn_stats AS (
  SELECT pdate, client_ip AS ip, max(request_cnt) AS max_cnt, CAST(count(*) AS BIGINT) AS fqdn_cnt,
         CAST(sum(request_cnt) AS BIGINT) AS sum_cnt
  FROM (SELECT DISTINCT pdate, rtype, fqdn, sld, client_ip, request_cnt FROM access
        WHERE rtype = 1 AND client_ip IS NOT NULL AND request_cnt IS NOT NULL
          AND NOT contains(fqdn, '.arpa'))
  GROUP BY pdate, client_ip
)"""

SLD_STATS_CTE = """
sld_stats AS (
  SELECT pdate, client_ip AS ip, CAST(count(DISTINCT sld) AS BIGINT) AS sld_cnt
  FROM access
  WHERE rtype = 1 AND client_ip IS NOT NULL AND request_cnt IS NOT NULL
    AND sld IS NOT NULL AND NOT contains(sld, '.arpa')
  GROUP BY pdate, client_ip
)"""

WEIGHTS_CTE = """
weights AS (
  SELECT pdate, ip, sld_cnt, nor_sld, sum_cnt, nor_sum, sqrt(nor_sld * nor_sum) AS weight
  FROM (
    SELECT s.pdate, s.ip, s.sld_cnt,
           CASE WHEN ms.m = 0 THEN NULL ELSE ln(CAST(s.sld_cnt AS DOUBLE) + 1) / ln(CAST(ms.m AS DOUBLE) + 1) END AS nor_sld,
           f.sum_cnt,
           CASE WHEN mf.m = 0 THEN NULL ELSE ln(CAST(f.sum_cnt AS DOUBLE) + 1) / ln(CAST(mf.m AS DOUBLE) + 1) END AS nor_sum
    FROM sld_stats s
    JOIN fqdn_stats f ON f.pdate = s.pdate AND f.ip = s.ip
    JOIN (SELECT pdate, max(sld_cnt) AS m FROM sld_stats GROUP BY pdate) ms ON ms.pdate = s.pdate
    JOIN (SELECT pdate, max(sum_cnt) AS m FROM fqdn_stats GROUP BY pdate) mf ON mf.pdate = s.pdate
  )
)"""

_WITH = "WITH "
CLIENT_FQDN_STATS_SQL = _WITH + FQDN_STATS_CTE + "\nSELECT pdate, ip, max_cnt, fqdn_cnt, sum_cnt FROM fqdn_stats"
CLIENT_SLD_STATS_SQL = _WITH + SLD_STATS_CTE + "\nSELECT pdate, ip, sld_cnt FROM sld_stats"
CLIENT_WEIGHTS_SQL = (
    _WITH + ",".join([FQDN_STATS_CTE, SLD_STATS_CTE, WEIGHTS_CTE])
    + "\nSELECT pdate, ip, sld_cnt, nor_sld, sum_cnt, nor_sum, weight FROM weights"
)
