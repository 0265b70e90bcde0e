"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every function here reads the tables it needs from ``root`` (see
``trafficrank.sources.tables``), runs the operators over every day the
tables hold and returns the result as a DataFrame.  Jobs that publish files
write them to a fresh folder under the session's shared checkpoint folder
unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.operators import comparison, conduct, insights, models, quality, reach, robustness, rollups, sketches, suffixes, traffic
from trafficrank.operators.preference import (
    active_duration as _active_duration,
    candidate_access as _candidate_access,
    max_request_volume as _max_request_volume,
    preference_scores as _preference_scores,
    select_candidates,
)
from trafficrank.operators.ranking import daily_stages, filtered_ranking as _filtered_ranking, global_rank, sld_ranking
from trafficrank.operators.voting import (
    borda_scores as _borda_scores,
    rank_ballots,
    unweighted_scores,
    weighted_ballots as _weighted_ballots,
)
from trafficrank.operators.weighting import (
    client_fqdn_stats as _client_fqdn_stats,
    client_sld_stats as _client_sld_stats,
    client_weights as _client_weights,
)
from trafficrank.params import RankingParams
from trafficrank.plans.backfill import backfill, backfilled_ranking
from trafficrank.plans.daily import days_in, rank_days
from trafficrank.plans.from_log import rank_from_log
from trafficrank.plans.outputs import write_and_read_days
from trafficrank.plans.revisions import publish_revisions, revisions
from trafficrank.plans.upsert import apply_batches, batch_hours, stored_access
from trafficrank.session import fresh_folder
from trafficrank.sources.tables import read_day as _read_day
from trafficrank.sources.tables import read_table
from trafficrank.sources.tsv import RANKING_LINE, read_tsv, write_tsv

DEFAULT = RankingParams()


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _stages(spark: SparkSession, root: str, params: RankingParams = DEFAULT):
    trends, access, intervals = _t(spark, root, "trends", "access", "interval_access")
    return daily_stages(trends, access, intervals, params)


# --- the ranking, step by step -------------------------------------------

def read_access_day(spark: SparkSession, root: str, day: int = 20260227, rtype: int | None = 1) -> DataFrame:
    """One day of the access rollup, one record type."""
    return _read_day(spark, root, "access", day, rtype)


def candidates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day, candidate names with their totals; also published as text."""
    (trends,) = _t(spark, root, "trends")
    result = select_candidates(trends)
    write_tsv(result, out or fresh_folder(spark, "candidates"), ["domain", "req", "client_cnt"], ("pdate",))
    return result


def candidate_access(spark: SparkSession, root: str) -> DataFrame:
    """Per day, access rows of candidate names."""
    trends, access = _t(spark, root, "trends", "access")
    return _candidate_access(access, select_candidates(trends))


def max_request_volume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day, the largest candidate pair request count; also written."""
    result = _max_request_volume(candidate_access(spark, root))
    path = out or fresh_folder(spark, "max-volume")
    return write_and_read_days(result, path, "errorifexists").select(F.col("pdate").cast("int").alias("pdate"), "max_cnt")


def active_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per day, client and name, distinct active slots."""
    (intervals,) = _t(spark, root, "interval_access")
    return _active_duration(intervals)


def preference_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day, client preferences for candidate names; also written."""
    trends, access, intervals = _t(spark, root, "trends", "access", "interval_access")
    pairs = _candidate_access(access, select_candidates(trends))
    result = _preference_scores(pairs, _active_duration(intervals), _max_request_volume(pairs))
    path = out or fresh_folder(spark, "preferences")
    return write_and_read_days(result, path, "errorifexists").select(
        F.col("pdate").cast("int").alias("pdate"), "domain", "ip", "req", "nor_ad", "nor_cnt", "mean"
    )


def client_fqdn_stats(spark: SparkSession, root: str) -> DataFrame:
    (access,) = _t(spark, root, "access")
    return _client_fqdn_stats(access)


def client_sld_stats(spark: SparkSession, root: str) -> DataFrame:
    (access,) = _t(spark, root, "access")
    return _client_sld_stats(access)


def client_weights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day, client voting weights; both statistics and the weights are
    written."""
    (access,) = _t(spark, root, "access")
    base = (out or fresh_folder(spark, "weights")).rstrip("/")
    fstats = write_and_read_days(_client_fqdn_stats(access), f"{base}/fqdn_stats", "errorifexists")
    sstats = write_and_read_days(_client_sld_stats(access), f"{base}/sld_stats", "errorifexists")
    weights = write_and_read_days(_client_weights(fstats, sstats), f"{base}/weights", "errorifexists")
    return weights.select(
        F.col("pdate").cast("int").alias("pdate"), "ip", "sld_cnt", "nor_sld", "sum_cnt", "nor_sum", "weight"
    )


def ballots(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).ballots


def weighted_ballots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day, ballot entries with client weights; also written."""
    result = _stages(spark, root).weighted
    path = out or fresh_folder(spark, "weighted-ballots")
    return write_and_read_days(result, path, "errorifexists").select(
        F.col("pdate").cast("int").alias("pdate"), "ip", "index", "domain", "mean", "weight"
    )


def borda_scores(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).scores


def daily_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The weighted Borda ranking of every day, computed without publishing."""
    return _stages(spark, root).ranking


def daily_ranking_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily job over every day of access, publishing all outputs."""
    days = days_in(spark, root)
    return rank_days(spark, root, out or fresh_folder(spark, "daily-ranking"), days)


def daily_top_list(spark: SparkSession, root: str, n: int = DEFAULT.top_n, out: str | None = None) -> DataFrame:
    """Each day's first n ranks as one ordered text file per day."""
    ranking = daily_ranking(spark, root).where(F.col("rank") <= n)
    path = out or fresh_folder(spark, "top-list")
    ordered = ranking.repartition("pdate").sortWithinPartitions("pdate", "rank")
    write_tsv(ordered, path, ["domain", "score", "rank"], ("pdate",))
    published = read_tsv(spark, path, RANKING_LINE)
    return published.select(F.col("pdate").cast("int").alias("pdate"), "domain", "score", "rank").orderBy(
        "pdate", "rank"
    )


def ranking_tsv_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the ranking as tab-separated lines and read them back."""
    ranking = daily_ranking(spark, root)
    path = out or fresh_folder(spark, "ranking-text")
    write_tsv(ranking, path, ["domain", "score", "rank"], ("pdate",))
    back = read_tsv(spark, path, RANKING_LINE, keep_line=True)
    return back.select(F.col("pdate").cast("int").alias("pdate"), "domain", "line")


def backfill_rankings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank every day of access one after another, resumable."""
    path = out or fresh_folder(spark, "backfill")
    backfill(spark, root, path)
    return backfilled_ranking(spark, path)


def ranking_from_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll the request log up into daily tables, then rank every day."""
    (log,) = _t(spark, root, "dns_requests")
    return rank_from_log(spark, log, out or fresh_folder(spark, "from-log"))


def filtered_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ranking without CDN and API names, renumbered."""
    (blocklist,) = _t(spark, root, "blocklist")
    return _filtered_ranking(daily_ranking(spark, root), blocklist)


def unweighted_borda_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ranking with every voting client weighted 1."""
    st = _stages(spark, root)
    return global_rank(unweighted_scores(st.ballots), None).select("pdate", "domain", "score", "rank")


# --- rollups from the request log -----------------------------------------

def daily_access(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll the log up into the access table (written by day)."""
    (log,) = _t(spark, root, "dns_requests")
    path = out or fresh_folder(spark, "access")
    return write_and_read_days(rollups.daily_access(log), path, "overwrite").select(
        F.col("pdate").cast("int").alias("pdate"), "rtype", "fqdn", "sld", "client_ip", "request_cnt"
    )


def daily_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll the log up into the trends table (written by day)."""
    (log,) = _t(spark, root, "dns_requests")
    path = out or fresh_folder(spark, "trends")
    return write_and_read_days(rollups.daily_trends(log), path, "overwrite").select(
        F.col("pdate").cast("int").alias("pdate"), "collector_id", "rtype", "fqdn", "request_cnt", "client_cnt"
    )


def interval_access_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll the log up into ten-minute activity rows (written by day, slot)."""
    (log,) = _t(spark, root, "dns_requests")
    path = out or fresh_folder(spark, "interval-access")
    return write_and_read_days(rollups.interval_activity(log), path, "overwrite", ("pnum",)).select(
        F.col("pdate").cast("int").alias("pdate"), F.col("pnum").cast("int").alias("pnum"),
        "rtype", "fqdn", "client_ip",
    )


def trends_merge_collectors(spark: SparkSession, root: str) -> DataFrame:
    (trends,) = _t(spark, root, "trends")
    return rollups.merge_collectors(trends)


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _t(spark, root, "dns_requests")
    return rollups.dedupe_requests(log)


def upsert_daily_access(spark: SparkSession, root: str, store: str | None = None, hours_per_run: int = 24) -> DataFrame:
    """Merge the log into an access store hour batch by hour batch, in runs
    of ``hours_per_run`` batches, and return the stored table."""
    (log,) = _t(spark, root, "dns_requests")
    path = store or fresh_folder(spark, "access-store")
    hours = batch_hours(log)
    for i in range(0, len(hours), hours_per_run):
        apply_batches(spark, log, path, hours[i : i + hours_per_run])
    return stored_access(spark, path)


# --- quality ---------------------------------------------------------------

def normalize_fqdn(spark: SparkSession, root: str) -> DataFrame:
    tables = _t(spark, root, "dns_requests", "access", "interval_access", "trends")
    return quality.normalize_names(*tables)


def validate_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check log rows; write clean rows, quarantined rows and counts per
    reason and day; return the quarantined rows."""
    (log,) = _t(spark, root, "dns_requests")
    base = (out or fresh_folder(spark, "validated")).rstrip("/")
    checked = quality.check_requests(log)
    checked.write.mode("errorifexists").parquet(f"{base}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{base}/checked")
    quality.passed(stored).write.mode("errorifexists").parquet(f"{base}/clean")
    quality.quarantined(stored).write.mode("errorifexists").parquet(f"{base}/quarantine")
    quality.reason_counts(stored).write.mode("errorifexists").parquet(f"{base}/report")
    return spark.read.schema(checked.schema).parquet(f"{base}/quarantine")


def rollup_validation(spark: SparkSession, root: str) -> DataFrame:
    access, intervals, trends = _t(spark, root, "access", "interval_access", "trends")
    return quality.rollup_checks(access, intervals, trends)


def trends_access_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    trends, access = _t(spark, root, "trends", "access")
    return quality.reconcile_trends_access(trends, access)


# --- suffix rules ------------------------------------------------------------

def parse_suffix_rules(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = _t(spark, root, "suffix_rules")
    return suffixes.parse_suffix_rules(lines)


def with_sld(spark: SparkSession, root: str) -> DataFrame:
    log, lines = _t(spark, root, "dns_requests", "suffix_rules")
    return suffixes.second_level_domains(log, suffixes.parse_suffix_rules(lines))


def sld_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    log, lines = _t(spark, root, "dns_requests", "suffix_rules")
    derived = suffixes.second_level_domains(log, suffixes.parse_suffix_rules(lines))
    return suffixes.sld_mismatches(log, derived)


# --- request-log reports -------------------------------------------------------

def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.late_arrivals(*_t(spark, root, "dns_requests"))


def collector_volume_report(spark: SparkSession, root: str) -> DataFrame:
    return traffic.collector_volume(*_t(spark, root, "dns_requests"))


def hourly_request_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hourly_profile(*_t(spark, root, "dns_requests"))


def arpa_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    return traffic.arpa_share(*_t(spark, root, "dns_requests"))


def client_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.client_activity(*_t(spark, root, "dns_requests"))


def domain_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return traffic.name_lifetimes(*_t(spark, root, "dns_requests"))


def new_domains_daily(spark: SparkSession, root: str) -> DataFrame:
    return traffic.new_names_daily(*_t(spark, root, "dns_requests"))


def approx_distinct_clients_per_domain(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_clients(*_t(spark, root, "dns_requests"))


def approx_heavy_hitter_domains(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_hitters(*_t(spark, root, "dns_requests"))


def approx_client_request_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_client_quantiles(*_t(spark, root, "dns_requests"))


# --- ranking insights and comparisons -----------------------------------------

def ballot_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return insights.ballot_lengths(_stages(spark, root).ballots)


def client_weight_deciles(spark: SparkSession, root: str) -> DataFrame:
    (access,) = _t(spark, root, "access")
    weights = _client_weights(_client_fqdn_stats(access), _client_sld_stats(access))
    return insights.weight_deciles(weights)


def zero_score_domains(spark: SparkSession, root: str) -> DataFrame:
    return insights.zero_score_domains(daily_ranking(spark, root))


def candidate_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return insights.candidate_threshold_sweep(*_t(spark, root, "trends"))


def slot_activity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return insights.slot_histogram(active_duration(spark, root))


def top_names_per_sld(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_names_per_sld(*_t(spark, root, "access"))


def rtype_mix_per_domain(spark: SparkSession, root: str) -> DataFrame:
    return insights.rtype_mix(*_t(spark, root, "trends"))


def domain_vote_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return insights.vote_breakdown(_stages(spark, root).weighted)


def rank_change_daily(spark: SparkSession, root: str) -> DataFrame:
    return comparison.rank_changes(daily_ranking(spark, root))


def top_list_churn(spark: SparkSession, root: str) -> DataFrame:
    return comparison.top_list_churn(comparison.rank_changes(daily_ranking(spark, root)))


def rank_stability_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    return comparison.rank_stability(comparison.rank_changes(daily_ranking(spark, root)))


def external_list_overlap(spark: SparkSession, root: str) -> DataFrame:
    (external,) = _t(spark, root, "external_lists")
    return comparison.list_overlap(daily_ranking(spark, root), external)


def external_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    (external,) = _t(spark, root, "external_lists")
    return comparison.rank_correlation(daily_ranking(spark, root), external)


def external_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    external, access = _t(spark, root, "external_lists", "access")
    return comparison.list_coverage(external, access)


def blocklist_share_of_top(spark: SparkSession, root: str) -> DataFrame:
    (blocklist,) = _t(spark, root, "blocklist")
    return comparison.blocklist_share(daily_ranking(spark, root), blocklist)


def weighting_effect(spark: SparkSession, root: str) -> DataFrame:
    st = _stages(spark, root)
    unweighted = global_rank(unweighted_scores(st.ballots), None)
    return comparison.weighting_effect(st.ranking, unweighted)


def request_volume_ranking(spark: SparkSession, root: str) -> DataFrame:
    return comparison.volume_ranking(*_t(spark, root, "trends"))


def client_count_ranking(spark: SparkSession, root: str) -> DataFrame:
    return comparison.client_count_ranking(*_t(spark, root, "trends"))


def manipulation_resistance(spark: SparkSession, root: str) -> DataFrame:
    """How far attackers lift a name by voting, by requests and by clients."""
    return robustness.lifted_name(*_t(spark, root, "trends", "access", "interval_access"))


def publication_delay_effect(spark: SparkSession, root: str) -> DataFrame:
    """What rankings made soon after midnight miss."""
    return robustness.delay_effect(*_t(spark, root, "dns_requests"))


def ranking_revisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every day's ranking as of each midnight that brought new rows for it."""
    (log,) = _t(spark, root, "dns_requests")
    path = out or fresh_folder(spark, "revisions")
    publish_revisions(spark, log, path)
    return revisions(spark, path)


def client_reach_by_range(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct clients of each name over every range of days, from stored summaries."""
    (log,) = _t(spark, root, "dns_requests")
    stored = write_and_read_days(reach.client_summaries(log), out or fresh_folder(spark, "reach"), "append")
    return reach.reach_by_range(stored)


def _ranks_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of all days; those without traffic tables by their stored scores."""
    access, history = _t(spark, root, "access", "score_history")
    earlier = history.join(access.select("pdate").distinct(), "pdate", "left_anti")
    ranks = daily_ranking(spark, root).select("pdate", "domain", "rank")
    return ranks.unionByName(robustness.history_ranks(earlier))


def ranking_stability_window(spark: SparkSession, root: str) -> DataFrame:
    """Domains by their average rank over 30 days."""
    return robustness.smoothed_ranking(_ranks_with_history(spark, root))


# --- organisation ranking and models ---------------------------------------------

def sld_daily_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The weighted vote over second-level domains (organisations)."""
    access, intervals = _t(spark, root, "access", "interval_access")
    return sld_ranking(access, intervals)


def domain_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Label candidate names cdn, api, ads, tracker or other from traffic
    features, learnt from blocklist categories."""
    trends, access, intervals, blocklist = _t(spark, root, "trends", "access", "interval_access", "blocklist")
    features = models.name_traffic_features(trends, access, intervals)
    labels = models.listed_categories(blocklist)
    model = models.category_model(features, labels)
    return models.label_names(model, features, labels)


def manipulated_client_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per day and client, automation and concentration scores with flags."""
    access, intervals = _t(spark, root, "access", "interval_access")
    return models.flag_clients(models.client_traffic_features(access, intervals), conduct.client_conduct(intervals))


def regular_requests(spark: SparkSession, root: str) -> DataFrame:
    """Client-name pairs whose requests come at nearly constant intervals."""
    (intervals,) = _t(spark, root, "interval_access")
    return conduct.regular_requests(conduct.pair_slots(intervals))


def client_conduct_review(spark: SparkSession, root: str) -> DataFrame:
    """What the reviewed clients of the panel look like by their traffic."""
    panel, labels = _t(spark, root, "panel_requests", "client_labels")
    return conduct.conduct_review(conduct.client_conduct(rollups.interval_activity(panel)), labels)


def rank_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each domain's rank from the days before and mark unusual jumps."""
    return models.forecast_ranks(_ranks_with_history(spark, root))
