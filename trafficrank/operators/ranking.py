"""Step 4: turn scores into gapless per-day ranks, top lists and custom lists."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.names import normal_name
from trafficrank.operators.numbering import number_rows
from trafficrank.operators.preference import (
    active_duration,
    candidate_access,
    candidate_slots,
    clean_access,
    max_request_volume,
    preference_scores,
    select_candidates,
)
from trafficrank.operators.voting import borda_scores, rank_ballots, weighted_ballots
from trafficrank.operators.weighting import client_fqdn_stats, client_sld_stats, client_weights
from trafficrank.params import RankingParams
from trafficrank.session import materialize

DEFAULT = RankingParams()


def score_order(column: str = "score", digits: int | None = DEFAULT.score_digits) -> list[Column]:
    """Score descending (rounded so exact ties tie), NULL last, then domain."""
    score = F.col(column) if digits is None else F.round(column, digits)
    return [score.desc_nulls_last(), F.col("domain").asc()]


def global_rank(
    scores: DataFrame, digits: int | None = DEFAULT.score_digits, column: str = "score"
) -> DataFrame:
    """Rank every domain of each day 1..N, gapless, by ``column`` descending
    then domain.  Range-partitioned, so a day is ranked by many tasks.
    Adds ``rank`` (bigint) to the input columns."""
    return number_rows(scores, ["pdate"], score_order(column, digits), "rank")


def top_list(ranking: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """The first ``n`` ranks of each day, ordered by day then rank."""
    return ranking.where(F.col("rank") <= n).orderBy("pdate", "rank")


def blocked_names(blocklist: DataFrame, categories=("cdn", "api")) -> DataFrame:
    """Normal forms of the blocklist names listed under ``categories``."""
    return (
        blocklist.where(F.col("category").isin(*categories) & F.col("domain").isNotNull())
        .select(normal_name("domain").alias("norm"))
        .distinct()
    )


def filtered_ranking(
    ranking: DataFrame,
    blocklist: DataFrame | None = None,
    prefixes: tuple[str, ...] = ("cdn.", "api."),
    categories: tuple[str, ...] = ("cdn", "api"),
    patterns: tuple[str, ...] = (),
    rerank: bool = True,
    digits: int | None = DEFAULT.score_digits,
) -> DataFrame:
    """A custom list: drop names whose normal form starts with one of
    ``prefixes``, matches one of the regular expressions ``patterns``, or is
    listed in ``blocklist`` under ``categories``.  Scores stay; with
    ``rerank`` the kept names are renumbered without gaps (their relative
    order is unchanged), otherwise they keep their original ranks."""
    kept = ranking.withColumn("__norm", normal_name("domain"))
    dropped = F.lit(False)
    for p in prefixes:
        dropped = dropped | F.col("__norm").startswith(p)
    for pattern in patterns:
        dropped = dropped | F.col("__norm").rlike(pattern)
    kept = kept.where(~dropped)
    if blocklist is not None:
        kept = kept.join(
            blocked_names(blocklist, categories).withColumnRenamed("norm", "__norm"),
            on="__norm",
            how="left_anti",
        )
    if not rerank:
        return kept.select("pdate", "domain", "score", "rank")
    return global_rank(kept.select("pdate", "domain", "score"), digits)


class DailyStages:
    """Every intermediate of the daily ranking, all keyed by pdate.

    Steps that run Spark jobs while being built (materialising the
    candidates and the preference table, finding very long ballots, numbering the ranks) run
    only when their stage is first asked for, so a caller that needs only
    the ballots or the scores never pays for the ranking.
    """

    def __init__(self, trends, access, intervals, params: RankingParams, weights: DataFrame | None):
        self.params = params
        self.tables = trends, access, intervals
        self.fqdn_stats = client_fqdn_stats(access, params)
        self.sld_stats = client_sld_stats(access, params)
        self.weights = weights if weights is not None else client_weights(self.fqdn_stats, self.sld_stats)

    @cached_property
    def candidates(self) -> DataFrame:
        # Stored, so that its size is known before traffic is joined with it.  A short
        # list is then broadcast, and rows of other names are never shuffled.
        return materialize(select_candidates(self.tables[0], self.params))

    @cached_property
    def pairs(self) -> DataFrame:
        return candidate_access(self.tables[1], self.candidates, self.params)

    @cached_property
    def max_volume(self) -> DataFrame:
        return max_request_volume(self.pairs)

    @cached_property
    def durations(self) -> DataFrame:
        return active_duration(candidate_slots(self.tables[2], self.candidates), self.params)

    @cached_property
    def preferences(self) -> DataFrame:
        return materialize(preference_scores(self.pairs, self.durations, self.max_volume, self.params))

    @cached_property
    def ballots(self) -> DataFrame:
        return rank_ballots(self.preferences, self.params)

    @cached_property
    def weighted(self) -> DataFrame:
        return weighted_ballots(self.ballots, self.weights)

    @cached_property
    def scores(self) -> DataFrame:
        return borda_scores(self.weighted, self.params.depth)

    @cached_property
    def ranking(self) -> DataFrame:
        return global_rank(self.scores, self.params.score_digits).select("pdate", "domain", "score", "rank")


def daily_stages(
    trends: DataFrame,
    access: DataFrame,
    intervals: DataFrame,
    params: RankingParams = DEFAULT,
    weights: DataFrame | None = None,
) -> DailyStages:
    """Build the weighted Borda ranking of every day in the inputs.

    Client and slot rows are reduced to candidate names before they are
    shuffled when the stored candidate list is small enough to broadcast.
    The preference table
    is materialised in the shared checkpoint folder: the ballot step reads
    it twice (ballot lengths, then numbering), and a lost executor then
    recomputes from it rather than from the raw tables.  ``weights``
    replaces the client weights computed from ``access`` (used when the
    voters stay the same but the voted items change).
    """
    return DailyStages(trends, access, intervals, params, weights)


def organisation_tables(access: DataFrame, intervals: DataFrame, params: RankingParams = DEFAULT):
    """Rollups with every name replaced by its second-level domain.

    Each (day, name) maps to its largest logged sld; names without one are
    left out.  Per day, sld and client the requests add up; slot rows keep
    one row per sld, client and slot; the trends-like totals count distinct
    clients per sld exactly (client counts of names cannot be added).
    Returns (trends, access, intervals) with ``fqdn`` holding the sld."""
    rows = clean_access(access, params).where(F.col("sld").isNotNull())
    names = rows.groupBy("pdate", "fqdn").agg(F.max("sld").alias("org"))
    org_access = (
        rows.join(names, ["pdate", "fqdn"])
        .groupBy("pdate", "rtype", "org", "client_ip")
        .agg(F.sum("request_cnt").alias("request_cnt"))
        .select("pdate", "rtype", F.col("org").alias("fqdn"), F.col("org").alias("sld"), "client_ip", "request_cnt")
    )
    org_intervals = intervals.join(names, ["pdate", "fqdn"]).select(
        "pdate", "pnum", "rtype", F.col("org").alias("fqdn"), "client_ip"
    )
    org_trends = org_access.groupBy("pdate", "rtype", "fqdn").agg(
        F.lit(0).alias("collector_id"),
        F.sum("request_cnt").alias("request_cnt"),
        F.count(F.lit(1)).alias("client_cnt"),
    )
    return org_trends, org_access, org_intervals


def sld_ranking(
    access: DataFrame,
    intervals: DataFrame,
    params: RankingParams = DEFAULT,
) -> DataFrame:
    """The weighted vote over organisations: ballots list second-level
    domains, voters keep the weights of the name-level vote.
    Columns: pdate, sld, score, rank."""
    weights = client_weights(client_fqdn_stats(access, params), client_sld_stats(access, params))
    org_trends, org_access, org_intervals = organisation_tables(access, intervals, params)
    st = daily_stages(org_trends, org_access, org_intervals, params, weights=weights)
    return st.ranking.select("pdate", F.col("domain").alias("sld"), "score", "rank")


def daily_ranking(
    trends: DataFrame,
    access: DataFrame,
    intervals: DataFrame,
    params: RankingParams = DEFAULT,
) -> DataFrame:
    """Per day, every voted domain with its score and gapless rank.
    Columns: pdate, domain, score, rank."""
    return daily_stages(trends, access, intervals, params).ranking


# DuckDB statements of the whole ranking chain, used by the tests.
def _chain_sql() -> str:
    from trafficrank.operators import preference as p
    from trafficrank.operators import voting as v
    from trafficrank.operators import weighting as w

    return p.with_ctes(
        p.CANDIDATES_CTE, p.PAIRS_CTE, p.MAX_VOLUME_CTE, p.DURATIONS_CTE, p.PREFERENCES_CTE,
        w.FQDN_STATS_CTE, w.SLD_STATS_CTE, w.WEIGHTS_CTE, v.BALLOTS_CTE, v.WEIGHTED_CTE,
        v.SCORES_CTE, RANKING_CTE,
    )


RANKING_CTE = """
ranking AS (
  SELECT pdate, domain, score,
         row_number() OVER (PARTITION BY pdate ORDER BY round(score, 6) DESC NULLS LAST, domain) AS rank
  FROM scores
)"""

RANKING_CHAIN_SQL = _chain_sql()
BALLOTS_SQL = RANKING_CHAIN_SQL + 'SELECT pdate, ip, "index", domain, mean FROM ballots'
WEIGHTED_BALLOTS_SQL = RANKING_CHAIN_SQL + 'SELECT pdate, ip, "index", domain, mean, weight FROM weighted'
BORDA_SCORES_SQL = RANKING_CHAIN_SQL + "SELECT pdate, domain, score FROM scores"
DAILY_RANKING_SQL = RANKING_CHAIN_SQL + "SELECT pdate, domain, score, rank FROM ranking"
DAILY_TOP_LIST_SQL = RANKING_CHAIN_SQL + "SELECT pdate, domain, score, rank FROM ranking WHERE rank <= 1000000"


def _from_log_sql() -> str:
    from trafficrank.operators.rollups import CLEAN_LOG_CTE

    rollups = [
        CLEAN_LOG_CTE,
        """
access AS (
  SELECT pdate, rtype, fqdn, max(sld) AS sld, client_ip, CAST(sum(request_cnt) AS BIGINT) AS request_cnt
  FROM clean_log GROUP BY pdate, rtype, fqdn, client_ip
)""",
        """
trends AS (
  SELECT pdate, collector_id, rtype, fqdn, CAST(sum(request_cnt) AS BIGINT) AS request_cnt,
         CAST(count(DISTINCT client_ip) AS BIGINT) AS client_cnt
  FROM clean_log GROUP BY pdate, collector_id, rtype, fqdn
)""",
        """
interval_access AS (
  SELECT DISTINCT pdate, CAST((epoch_us(ts) % 86400000000) // 600000000 AS INTEGER) AS pnum, rtype, fqdn, client_ip
  FROM clean_log
)""",
    ]
    return "WITH " + ",".join(rollups) + "," + RANKING_CHAIN_SQL[len("WITH "):]


# The ranking built end to end from the request log: the rollups defined
# over dns_requests, then the same chain.
RANKING_FROM_LOG_SQL = _from_log_sql() + "SELECT pdate, domain, score, rank FROM ranking"
