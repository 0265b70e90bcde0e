"""Clients run by programs, and groups of clients that lift names together.

Both show in the ten-minute slots in which a client requests a name.  A program
asks at nearly constant intervals.  A group keeps the same few names busy, which
hardly anybody else requests as persistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.params import RankingParams
from trafficrank.session import materialize

PAIR = ["pdate", "ip", "domain"]

#: Regular pairs: DuckDB statement over interval_access, with the default limits.
REGULAR_REQUESTS_SQL = """
WITH slots AS (
    SELECT DISTINCT pdate, client_ip AS ip, fqdn AS domain, pnum
    FROM interval_access WHERE rtype = 1 AND pnum BETWEEN 0 AND 143
), steps AS (
    SELECT *, pnum - lag(pnum, 8) OVER (PARTITION BY pdate, ip, domain ORDER BY pnum) AS step FROM slots
), pairs AS (
    SELECT pdate, ip, domain, count(*) AS active_slots, avg(step) / 8 AS gap, var_pop(step) AS spread
    FROM steps GROUP BY ALL
)
SELECT pdate, ip, domain, active_slots, gap, spread / (8 * gap * (gap - 1)) AS irregularity
FROM pairs WHERE active_slots >= 20 AND gap > 1 AND spread / (8 * gap * (gap - 1)) <= 0.3
"""


def pair_slots(intervals: DataFrame, params: RankingParams = RankingParams()) -> DataFrame:
    """Per day, client and name: ``slots``, the sorted slots with a request.

    A list has at most one entry for each slot of the day.  Repeated rows count once.
    """
    rows = intervals.where(F.col("pnum").between(0, params.slots - 1))
    if params.rtype is not None:
        rows = rows.where(F.col("rtype") == params.rtype)
    return rows.groupBy("pdate", F.col("client_ip").alias("ip"), F.col("fqdn").alias("domain")).agg(
        F.array_sort(F.collect_set("pnum")).alias("slots")
    )


def regular_requests(pairs: DataFrame, least_slots: int = 20, limit: float = 0.3, steps: int = 8) -> DataFrame:
    """Pairs whose requests come at nearly constant intervals.

    For requests at random times, the time that ``steps`` further active slots take
    varies by steps * gap * (gap - 1), ``gap`` being the mean distance of two.
    ``irregularity`` is the measured variance as a share of that: near 1 for people,
    near 0 for programs, also when their interval is no whole number of slots.
    Pairs above ``limit``, with fewer than ``least_slots`` or without any pause are
    left out.  Columns: pdate, ip, domain, active_slots, gap, irregularity.
    """
    n = F.size("slots")
    later = F.slice("slots", F.lit(steps + 1), F.greatest(n - steps, F.lit(0)))
    earlier = F.slice("slots", F.lit(1), F.greatest(n - steps, F.lit(0)))
    total = lambda column: F.aggregate(column, F.lit(0), lambda a, b: a + b)
    busy = pairs.where(n >= max(least_slots, steps + 2)).withColumn("taken", F.zip_with(later, earlier, lambda a, b: a - b))
    mean = F.try_divide(total(F.col("taken")), F.size("taken"))
    squares = F.try_divide(total(F.transform("taken", lambda x: x * x)), F.size("taken"))
    measured = busy.select(*PAIR, n.cast("long").alias("active_slots"), (mean / steps).alias("gap"), (squares - mean * mean).alias("spread"))
    share = F.try_divide("spread", steps * F.col("gap") * (F.col("gap") - 1))
    return (
        measured.where("gap > 1").withColumn("irregularity", share).where(F.col("irregularity") <= limit).drop("spread")
    )


def colluding_groups(
    pairs: DataFrame, least_slots: int = 8, least_clients: int = 3, least_names: int = 2, devoted_share: float = 0.15
) -> DataFrame:
    """Groups of clients that keep the same names busy which few others care for.

    A client is devoted to a name it requests in ``least_slots`` slots of the day or
    more.  The graph of devoted clients and names is peeled: a name stays while at
    least ``least_clients`` of the clients left, and ``devoted_share`` of all that
    request it, are devoted to it; a client stays while devoted to ``least_names``
    of the names left.  What no pass can peel any further are the dense groups.

    Columns: pdate, ip, ``group_name`` (the group's first name in binary order),
    ``group_clients``, ``names`` (how many of the names this client is devoted to).
    """
    rows = pairs.select(*PAIR, (F.size("slots") >= least_slots).alias("devoted"))
    audience = rows.groupBy("pdate", "domain").agg(F.count("*").alias("audience"), F.count_if("devoted").alias("n"))
    wanted = audience.where((F.col("n") >= least_clients) & (F.col("n") >= devoted_share * F.col("audience")))
    edges = materialize(rows.where("devoted").join(wanted.drop("n"), ["pdate", "domain"]).drop("devoted"))
    left, before = edges.count(), None
    while left != before:
        clients = edges.groupBy("pdate", "ip").agg(F.count("*").alias("n")).where(F.col("n") >= least_names)
        edges = edges.join(clients.drop("n"), ["pdate", "ip"], "left_semi")
        names = edges.groupBy("pdate", "domain").agg(F.count("*").alias("n"), F.first("audience").alias("of"))
        names = names.where((F.col("n") >= least_clients) & (F.col("n") >= devoted_share * F.col("of")))
        edges = materialize(edges.join(names.select("pdate", "domain"), ["pdate", "domain"], "left_semi"))
        left, before = edges.count(), left
    grouped = _labelled(edges)
    size = grouped.groupBy("pdate", "group_name").agg(F.count_distinct("ip").alias("group_clients"))
    members = grouped.groupBy("pdate", "ip", "group_name").agg(F.count("*").alias("names"))
    return members.join(size, ["pdate", "group_name"]).select("pdate", "ip", "group_name", "group_clients", "names")


def _labelled(edges: DataFrame) -> DataFrame:
    """Give connected clients and names the smallest name among them.

    Dense groups are a few steps wide, so labels settle after a few passes.
    """
    labelled, changed = edges.select(*PAIR, F.col("domain").alias("group_name")), 1
    while changed:
        lowest = labelled.groupBy("pdate", "ip").agg(F.min("group_name").alias("low"))
        reached = labelled.join(lowest, ["pdate", "ip"]).groupBy("pdate", "domain").agg(F.min("low").alias("new"))
        labelled = materialize(
            labelled.join(reached, ["pdate", "domain"]).select(
                *PAIR, F.col("new").alias("group_name"), (F.col("new") != F.col("group_name")).alias("changed")
            )
        )
        changed = labelled.where("changed").count()
        labelled = labelled.drop("changed")
    return labelled


def client_conduct(intervals: DataFrame, params: RankingParams = RankingParams()) -> DataFrame:
    """Clients that look automated or colluding, per day.

    Columns: pdate, ip, ``regular_names`` (names requested at constant intervals, 0
    or more), ``group_name`` and ``group_clients`` (NULL outside a group).
    """
    pairs = materialize(pair_slots(intervals, params).where(F.size("slots") >= 1))
    regular = regular_requests(pairs).groupBy("pdate", "ip").agg(F.count("*").alias("regular_names"))
    groups = colluding_groups(pairs).drop("names")
    return regular.join(groups, ["pdate", "ip"], "full").select(
        "pdate", "ip", F.coalesce("regular_names", F.lit(0)).alias("regular_names"), "group_name", "group_clients"
    )


def conduct_review(found: DataFrame, labels: DataFrame) -> DataFrame:
    """How clients found by ``client_conduct`` compare with reviewed verdicts.

    One row per reviewed client: client_ip, verdict, ``days_regular`` and
    ``days_in_group`` (days on which it looked automated or colluding), and
    ``found``: colluding if it was ever in a group, else automated if ever regular,
    else normal.
    """
    days = found.groupBy(F.col("ip").alias("client_ip")).agg(
        F.count_if(F.col("regular_names") > 0).alias("days_regular"), F.count("group_name").alias("days_in_group")
    )
    seen = labels.select("client_ip", "verdict").join(days, "client_ip", "left").fillna(0, ["days_regular", "days_in_group"])
    named = F.when(F.col("days_in_group") > 0, "colluding").when(F.col("days_regular") > 0, "automated").otherwise("normal")
    return seen.withColumn("found", named)
