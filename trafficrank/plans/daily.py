"""The daily ranking job: read a day's rollups, rank, publish every stage.

For each day the job writes, under ``out_root``:

    candidates/        tab-separated: domain, req, client_cnt
    pairs/             parquet: domain, sld, ip, req
    max_volume/        parquet: max_cnt
    preferences/       parquet: domain, ip, req, nor_ad, nor_cnt, mean
    fqdn_stats/        parquet: ip, max_cnt, fqdn_cnt, sum_cnt
    sld_stats/         parquet: ip, sld_cnt
    weights/           parquet: ip, sld_cnt, nor_sld, sum_cnt, nor_sum, weight
    weighted_ballots/  parquet: ip, index, domain, mean, weight
    ranking/           tab-separated: domain, score, rank (every ranked domain)
    top/               one tab-separated file in rank order: the first top_n

each in a ``pdate=yyyyMMdd`` folder.  Stage tables are written and read
back before the next step, which cuts the plan's lineage at stable points (a
lost executor recomputes from the last written stage, not from the raw
tables).  An existing day is never replaced unless ``mode='overwrite'``, and then
only once all outputs of the new run are complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.operators.preference import (
    active_duration,
    candidate_access,
    candidate_slots,
    max_request_volume,
    preference_scores,
    select_candidates,
)
from trafficrank.operators.ranking import global_rank
from trafficrank.operators.voting import borda_scores, rank_ballots, weighted_ballots
from trafficrank.operators.weighting import client_fqdn_stats, client_sld_stats, client_weights
from trafficrank.params import RankingParams
from trafficrank.plans.outputs import (
    check_free,
    finish_publishing,
    publish,
    run_folder,
    write_and_read_days,
    write_tsv_days,
)
from trafficrank.sources.tables import read_table
from trafficrank.sources.tsv import RANKING_LINE, read_lines, read_tsv

DEFAULT = RankingParams()

STAGE_TABLES = (
    "pairs", "max_volume", "preferences", "fqdn_stats", "sld_stats", "weights", "weighted_ballots",
)
TEXT_OUTPUTS = ("candidates", "ranking", "top")


def day_number(year: int, month: int, day: int) -> int:
    """yyyyMMdd of a calendar date (validated)."""
    d = dt.date(year, month, day)
    return d.year * 10000 + d.month * 100 + d.day


def rank_days(
    spark: SparkSession,
    in_root: str,
    out_root: str,
    days: Sequence[int],
    params: RankingParams = DEFAULT,
    mode: str = "errorifexists",
) -> DataFrame:
    """Rank ``days`` from the rollups under ``in_root``, publish every output
    under ``out_root`` and return the published ranking (pdate, domain,
    score, rank) read back from its text files."""
    trends, access, intervals = (read_table(spark, in_root, n) for n in ("trends", "access", "interval_access"))
    return rank_tables(spark, trends, access, intervals, out_root, days, params, mode)


def rank_tables(
    spark: SparkSession,
    trends: DataFrame,
    access: DataFrame,
    intervals: DataFrame,
    out_root: str,
    days: Sequence[int],
    params: RankingParams = DEFAULT,
    mode: str = "errorifexists",
) -> DataFrame:
    """``rank_days`` over rollup DataFrames; only rows of ``days`` are read
    (partition filters when the tables are partitioned by pdate)."""
    days = sorted({int(d) for d in days})
    out = out_root.rstrip("/")
    finish_publishing(spark, out)
    check_free(spark, [f"{out}/{name}" for name in STAGE_TABLES + TEXT_OUTPUTS], days, mode)
    run = uuid.uuid4().hex
    work = run_folder(out, run)

    def only_days(df: DataFrame) -> DataFrame:
        return df.where(F.col("pdate").isin(days))

    trends, access, intervals = only_days(trends), only_days(access), only_days(intervals)

    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_and_read_days(df, f"{work}/{name}", "errorifexists")

    write_tsv_days(
        select_candidates(trends, params), f"{work}/candidates", ["domain", "req", "client_cnt"], "errorifexists"
    )
    candidates = read_lines(spark, f"{work}/candidates", ("pdate",)).select(
        "pdate", F.split("value", "\t").getItem(0).alias("domain")
    )

    pairs = stage(candidate_access(access, candidates, params), "pairs")
    max_volume = stage(max_request_volume(pairs), "max_volume")
    slots = candidate_slots(intervals, candidates)
    preferences = stage(
        preference_scores(pairs, active_duration(slots, params), max_volume, params), "preferences"
    )
    fqdn_stats = stage(client_fqdn_stats(access, params), "fqdn_stats")
    sld_stats = stage(client_sld_stats(access, params), "sld_stats")
    weights = stage(client_weights(fqdn_stats, sld_stats), "weights")
    weighted = stage(weighted_ballots(rank_ballots(preferences, params), weights), "weighted_ballots")

    ranking = global_rank(borda_scores(weighted, params.depth), params.score_digits)
    write_tsv_days(ranking, f"{work}/ranking", ["domain", "score", "rank"], "errorifexists")
    # One file per day in rank order: all of a day's top rows go to one task.
    top = (
        read_tsv(spark, f"{work}/ranking", RANKING_LINE)
        .where(F.col("rank") <= params.top_n)
        .repartition("pdate")
        .sortWithinPartitions("pdate", "rank")
    )
    write_tsv_days(top, f"{work}/top", ["domain", "score", "rank"], "errorifexists")
    publish(spark, out, run, STAGE_TABLES + TEXT_OUTPUTS, days)
    ranking = read_tsv(spark, f"{out}/ranking", RANKING_LINE).where(F.col("pdate").isin(days))
    return ranking.select("pdate", "domain", "score", "rank")


def run_daily(
    spark: SparkSession,
    year: int,
    month: int,
    day: int,
    in_root: str,
    out_root: str,
    params: RankingParams = DEFAULT,
    mode: str = "errorifexists",
) -> DataFrame:
    """Rank one calendar day; only that day's partitions are read."""
    return rank_days(spark, in_root, out_root, [day_number(year, month, day)], params, mode)


def days_in(spark: SparkSession, root: str, table: str = "access") -> list[int]:
    """The days a rollup table holds (one small aggregate)."""
    rows = read_table(spark, root, table).select("pdate").distinct().orderBy("pdate").collect()
    return [r.pdate for r in rows if r.pdate is not None]
