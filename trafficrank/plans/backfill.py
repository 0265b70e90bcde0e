"""Rank a range of past days one after another, resumable after a stop.

A day counts as finished only when a marker ``_finished/pdate=D`` exists,
written after all of the day's outputs.  A rerun skips finished days and
replaces every output of an unfinished day as a whole, so a stop mid-day never leaves half a day in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.params import RankingParams
from trafficrank.plans.daily import days_in, rank_days
from trafficrank.session import list_names, path_exists, write_marker
from trafficrank.sources.tsv import RANKING_LINE, read_tsv

DEFAULT = RankingParams()


def finished_days(spark: SparkSession, out_root: str) -> list[int]:
    """Days recorded as finished under ``out_root``."""
    names = list_names(spark, f"{out_root.rstrip('/')}/_finished")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("pdate="))


def backfill(
    spark: SparkSession,
    in_root: str,
    out_root: str,
    days: Sequence[int] | None = None,
    params: RankingParams = DEFAULT,
    stop_after: int | None = None,
) -> list[int]:
    """Rank every unfinished day of ``days`` (default: every day of access)
    in order and record each as finished.  ``stop_after`` ends the run after
    that many days (a planned stop).  Returns the days ranked in this run."""
    out = out_root.rstrip("/")
    todo = sorted(days) if days is not None else days_in(spark, in_root)
    done = set(finished_days(spark, out))
    ran = []
    for day in todo:
        if day in done:
            continue
        if stop_after is not None and len(ran) >= stop_after:
            break
        rank_days(spark, in_root, out, [day], params, mode="overwrite")
        write_marker(spark, f"{out}/_finished/pdate={day}")
        ran.append(day)
    return ran


def backfilled_ranking(spark: SparkSession, out_root: str, days: Sequence[int] | None = None) -> DataFrame:
    """The published ranking of the finished days (pdate, domain, score, rank)."""
    out = out_root.rstrip("/")
    finished = finished_days(spark, out)
    if days is not None:
        finished = [d for d in finished if d in set(days)]
    if not finished or not path_exists(spark, f"{out}/ranking"):
        return spark.createDataFrame([], "pdate int, domain string, score double, rank bigint")
    ranking = read_tsv(spark, f"{out}/ranking", RANKING_LINE)
    return ranking.where(F.col("pdate").isin(finished)).select(
        F.col("pdate").cast("int").alias("pdate"), "domain", "score", "rank"
    )
