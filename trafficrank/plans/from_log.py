"""End to end from the raw request log: build the daily rollups, then rank.

The rollups are written like the upstream tables: access and trends
partitioned by pdate, interval_access by pdate and pnum.  The ranking job
then reads them exactly as it reads upstream tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.operators.rollups import activity_rollups, client_activity
from trafficrank.params import RankingParams
from trafficrank.plans.daily import rank_tables
from trafficrank.plans.outputs import check_free, write_and_read_days
from trafficrank.session import materialize

DEFAULT = RankingParams()


def build_rollups(spark: SparkSession, log: DataFrame, rollup_root: str, mode: str = "errorifexists"):
    """Write access, trends and interval_access for every UTC day of ``log``
    under ``rollup_root``, after reading the log once.  Returns the days written and the three written
    tables (trends, access, interval_access)."""
    root = rollup_root.rstrip("/")
    activity = materialize(client_activity(log))
    days = [r.pdate for r in activity.select("pdate").distinct().orderBy("pdate").collect()]
    check_free(spark, [f"{root}/access", f"{root}/trends", f"{root}/interval_access"], days, mode)
    trends, access, intervals = activity_rollups(activity)
    access = write_and_read_days(access, f"{root}/access", mode, days=days)
    trends = write_and_read_days(trends, f"{root}/trends", mode, days=days)
    intervals = write_and_read_days(intervals, f"{root}/interval_access", mode, ("pnum",), days)
    return days, (trends, access, intervals)


def rank_from_log(
    spark: SparkSession,
    log: DataFrame,
    out_root: str,
    params: RankingParams = DEFAULT,
    mode: str = "errorifexists",
) -> DataFrame:
    """Roll ``log`` up under ``out_root/rollups`` and rank every day it
    holds under ``out_root/ranking``.  Returns pdate, domain, score, rank."""
    root = out_root.rstrip("/")
    days, (trends, access, intervals) = build_rollups(spark, log, f"{root}/rollups", mode)
    if not days:
        return spark.createDataFrame([], "pdate int, domain string, score double, rank bigint")
    ranking = rank_tables(spark, trends, access, intervals, f"{root}/ranking", days, params, mode)
    return ranking.select(F.col("pdate").cast("int").alias("pdate"), "domain", "score", "rank")
