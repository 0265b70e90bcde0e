"""How robust a published list is: smoothed ranks, late traffic and attackers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.time import utc_pdate
from trafficrank.operators.comparison import client_count_ranking, volume_ranking
from trafficrank.operators.numbering import number_rows
from trafficrank.operators.ranking import daily_stages, global_rank
from trafficrank.operators.rollups import activity_rollups, client_activity
from trafficrank.params import RankingParams
from trafficrank.session import materialize
from trafficrank.sources.tables import record_type

SLOTS = 144


def history_ranks(history: DataFrame) -> DataFrame:
    """``pdate``, ``domain`` and ``rank`` of stored daily scores; repeated rows count once."""
    return global_rank(history.distinct(), digits=None).select("pdate", "domain", "rank")


def smoothed_ranking(ranks: DataFrame, days: int = 30) -> DataFrame:
    """Rank domains by their average rank over the last ``days`` calendar days.

    ``ranks`` holds ``pdate``, ``domain`` and ``rank``.  Only days with ranks
    count; one that doesn't rank a domain gives it the rank after its last.
    """
    ranks = materialize(ranks)
    day = F.to_date(F.col("pdate").cast("string"), "yyyyMMdd")
    sizes = ranks.groupBy("pdate").agg((F.count("*") + 1).alias("absent")).withColumn("day", day)
    within = F.datediff("target.day", "past.day").between(0, days - 1)
    spans = sizes.alias("target").join(sizes.alias("past"), within).select(
        F.col("target.pdate").alias("target"), F.col("past.pdate").alias("pdate"), F.col("past.absent").alias("absent")
    )
    totals = spans.groupBy("target").agg(F.count("*").alias("window"), F.sum("absent").alias("all_absent"))
    # at most ``days`` rows a calendar day, so small enough for every task; the
    # rows of a domain stay where they are and need no second shuffle
    spans = F.broadcast(spans.join(totals, "target"))
    found = ranks.repartition("domain").join(spans, "pdate").groupBy("domain", "target", "window", "all_absent").agg(
        F.count("*").alias("days_ranked"), F.sum(F.col("rank") - F.col("absent")).alias("gain")
    )
    found = found.select(
        F.col("target").alias("pdate"),
        "domain",
        "days_ranked",
        ((F.col("all_absent") + F.col("gain")) / F.col("window")).alias("mean_rank"),
    )
    return number_rows(found, ["pdate"], [F.col("mean_rank").asc(), F.col("domain").asc()], "rank")


def _ranking_of(log: DataFrame) -> DataFrame:
    # only record types that are ranked; access and slots are read off the stored activity
    ranked = log.where(record_type(RankingParams().rtype))
    trends, access, intervals = activity_rollups(materialize(client_activity(ranked)))
    return daily_stages(materialize(trends), access, intervals).ranking.select("pdate", "domain", "rank")


def delay_effect(log: DataFrame, wait_hours: tuple[int, ...] = (0, 6, 24), top: int = 1000) -> DataFrame:
    """Compare each day's final ranking with those made some hours after midnight.

    One row per UTC day of the log and wait: the domains each ranks, those in
    both, how many of these moved and how far, and how many are in both top lists.
    """
    days = log.select(utc_pdate("ts").alias("pdate")).where("pdate IS NOT NULL").distinct()
    final = materialize(_ranking_of(log)).withColumnRenamed("rank", "final")
    midnight = (F.floor(F.unix_micros("ts") / 86_400_000_000) + 1) * 86_400_000_000
    results = []
    for hours in wait_hours:
        in_time = log.where(F.unix_micros("received_at") < midnight + hours * 3_600_000_000)
        both = final.join(_ranking_of(in_time), ["pdate", "domain"], "full")
        shift = F.abs(F.col("final") - F.col("rank"))
        counts = both.groupBy("pdate").agg(
            F.count("final").alias("final_domains"),
            F.count("rank").alias("provisional_domains"),
            F.count(shift).alias("common"),
            F.count_if(shift > 0).alias("moved"),
            F.max(shift).alias("max_shift"),
            F.count_if((F.col("final") <= top) & (F.col("rank") <= top)).alias("top_kept"),
        )
        counted = ["final_domains", "provisional_domains", "common", "moved", "top_kept"]
        row = days.join(counts, "pdate", "left").fillna(0, counted).withColumn("wait_hours", F.lit(hours))
        results.append(row.select("pdate", "wait_hours", *counted[:4], "max_shift", "top_kept"))
    return reduce(DataFrame.unionByName, results)


def lifted_name(
    trends: DataFrame,
    access: DataFrame,
    intervals: DataFrame,
    clients: tuple[int, ...] = (15, 100, 1000),
    requests: int = 1000,
    name: str = "lifted.invalid",
) -> DataFrame:
    """How far a name rises when some new clients request it all day long.

    Every day of ``access`` is attacked by each number of clients in turn, and
    ranked by voting, by requests and by clients.
    """
    trends, access, intervals = (t.where(~F.col("fqdn").eqNullSafe(name)) for t in (trends, access, intervals))
    days = access.select("pdate").where("pdate IS NOT NULL").distinct()
    collector = (trends.agg(F.max("collector_id")).first()[0] or 0) + 1
    common = {"rtype": F.lit(1), "fqdn": F.lit(name)}
    results = []
    for n in clients:
        total = {"collector_id": F.lit(collector), "request_cnt": F.lit(requests * n), "client_cnt": F.lit(n)}
        # no address looks like these names
        names = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.format_string("client-%d.invalid", k))
        pushing = days.withColumns(common).withColumn("client_ip", F.explode(names))
        seen = pushing.withColumns({"sld": F.lit(name), "request_cnt": F.lit(requests)})
        active = pushing.withColumn("pnum", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
        attacked = [
            table.unionByName(added.select([F.col(f.name).cast(f.dataType) for f in table.schema]))
            for table, added in ((trends, days.withColumns(common | total)), (access, seen), (intervals, active))
        ]
        voted = daily_stages(*attacked).ranking.select(
            "pdate", "domain", F.col("score").alias("voting_score"), F.col("rank").alias("voting_rank")
        )
        row = days.withColumn("n", F.lit(n))
        by_volume = volume_ranking(attacked[0]).select("pdate", "domain", F.col("rank").alias("volume_rank"))
        by_clients = client_count_ranking(attacked[0]).select("pdate", "domain", F.col("rank").alias("client_rank"))
        for ranking in (voted, by_volume, by_clients):
            row = row.join(ranking.where(F.col("domain") == name).drop("domain"), "pdate", "left")
        results.append(row)
    return reduce(DataFrame.unionByName, results)
