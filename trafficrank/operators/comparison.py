"""Compare rankings: day over day, against third-party lists, against
baseline lists and the unweighted vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficrank.functions.names import normal_name
from trafficrank.operators.numbering import number_rows
from trafficrank.operators.rollups import merge_collectors
from trafficrank.params import RankingParams

DEFAULT = RankingParams()

CHURN_SIZES = (10, 100, 1000)
OVERLAP_SIZES = (100, 1000, 10000)
RANK_BANDS = ((1, 10, "1-10"), (11, 100, "11-100"), (101, 1000, "101-1000"))


def previous_days(ranking: DataFrame) -> DataFrame:
    """Map each day of the ranking to the nearest earlier day present.

    One row per day, so the window over all days is tiny.  Columns:
    pdate, prev_pdate (NULL for the first day)."""
    days = ranking.select("pdate").distinct()
    return days.withColumn("prev_pdate", F.lag("pdate").over(Window.orderBy("pdate")))


def rank_changes(ranking: DataFrame) -> DataFrame:
    """For every day but the first, each domain ranked that day or the day
    before, with both ranks and prev_rank - rank.  Columns: pdate, domain,
    rank, prev_rank, change."""
    links = F.broadcast(previous_days(ranking).where(F.col("prev_pdate").isNotNull()))
    today = ranking.join(links.select("pdate"), "pdate", "left_semi").select("pdate", "domain", "rank")
    before = ranking.select(F.col("pdate").alias("prev_pdate"), "domain", F.col("rank").alias("prev_rank")).join(
        links, "prev_pdate", "inner"
    ).select("pdate", "domain", "prev_rank")
    both = today.join(before, on=["pdate", "domain"], how="full_outer")
    return both.select(
        "pdate", "domain", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("change")
    )


def top_list_churn(changes: DataFrame, sizes=CHURN_SIZES) -> DataFrame:
    """Per day and list size k: domains kept in, entering and leaving the
    top k compared with the previous day.  Columns: pdate, k, kept,
    entered, dropped."""
    aggs = []
    for k in sizes:
        now = F.coalesce(F.col("rank") <= k, F.lit(False))
        was = F.coalesce(F.col("prev_rank") <= k, F.lit(False))
        aggs += [
            F.count(F.when(now & was, 1)).alias(f"kept{k}"),
            F.count(F.when(now & ~was, 1)).alias(f"entered{k}"),
            F.count(F.when(was & ~now, 1)).alias(f"dropped{k}"),
        ]
    wide = changes.groupBy("pdate").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.col(f"kept{k}").alias("kept"),
                F.col(f"entered{k}").alias("entered"),
                F.col(f"dropped{k}").alias("dropped"),
            )
            for k in sizes
        ]
    )
    return wide.select("pdate", F.explode(rows).alias("x")).select("pdate", "x.*")


def rank_stability(changes: DataFrame) -> DataFrame:
    """Per day and band of the previous rank: domains, mean and largest
    absolute rank change.  Columns: pdate, band, domains, mean_abs_change,
    max_abs_change."""
    band = F.lit("1001+")
    for lo, hi, label in reversed(RANK_BANDS):
        band = F.when(F.col("prev_rank").between(lo, hi), F.lit(label)).otherwise(band)
    moved = changes.where(F.col("change").isNotNull()).withColumn("band", band)
    return moved.groupBy("pdate", "band").agg(
        F.count(F.lit(1)).alias("domains"),
        F.avg(F.abs("change")).alias("mean_abs_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
    )


def _their_ranks(external: DataFrame, limit: int | None = None) -> DataFrame:
    """Third-party list entries: best rank of each name per list and day."""
    rows = external if limit is None else external.where(F.col("rank") <= limit)
    return rows.groupBy("list_name", F.col("list_date").alias("pdate"), "domain").agg(
        F.min("rank").alias("their_rank")
    )


def list_overlap(ranking: DataFrame, external: DataFrame, sizes=OVERLAP_SIZES) -> DataFrame:
    """Per list, day and k: names in both top-k lists, in either, and their
    Jaccard index, on days present in both.  Columns: list_name, pdate, k,
    common, union_size, jaccard."""
    top = max(sizes)
    ours = ranking.where(F.col("rank") <= top).select("pdate", "domain", F.col("rank").alias("our_rank"))
    theirs = _their_ranks(external, top)
    lists_by_day = theirs.select("list_name", "pdate").distinct().join(
        ranking.select("pdate").distinct(), "pdate", "left_semi"
    )
    ours_per_list = ours.join(F.broadcast(lists_by_day), "pdate", "inner")
    both = ours_per_list.join(
        theirs.join(F.broadcast(lists_by_day), ["list_name", "pdate"], "left_semi"),
        on=["list_name", "pdate", "domain"],
        how="full_outer",
    )
    aggs = []
    for k in sizes:
        a = F.coalesce(F.col("our_rank") <= k, F.lit(False))
        b = F.coalesce(F.col("their_rank") <= k, F.lit(False))
        aggs += [F.count(F.when(a & b, 1)).alias(f"c{k}"), F.count(F.when(a | b, 1)).alias(f"u{k}")]
    wide = both.groupBy("list_name", "pdate").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.col(f"c{k}").alias("common"),
                F.col(f"u{k}").alias("union_size"),
                F.try_divide(F.col(f"c{k}"), F.col(f"u{k}")).alias("jaccard"),
            )
            for k in sizes
        ]
    )
    return wide.select("list_name", "pdate", F.explode(rows).alias("x")).select("list_name", "pdate", "x.*")


def rank_correlation(ranking: DataFrame, external: DataFrame) -> DataFrame:
    """Per list and day, Spearman's rho between our ranks and the list's on
    the names both contain, after renumbering each side 1..n.  Columns:
    list_name, pdate, common, rho."""
    theirs = _their_ranks(external)
    both = theirs.join(ranking.select("pdate", "domain", F.col("rank").alias("our_rank")), ["pdate", "domain"], "inner")
    by = ["list_name", "pdate"]
    numbered = number_rows(both, by, [F.col("our_rank").asc()], "our_pos")
    numbered = number_rows(numbered, by, [F.col("their_rank").asc()], "their_pos")
    d2 = F.pow(F.col("our_pos") - F.col("their_pos"), 2)
    agg = numbered.groupBy(*by).agg(F.count(F.lit(1)).alias("common"), F.sum(d2).alias("d2"))
    n = F.col("common").cast("double")
    rho = F.when(F.col("common") >= 2, F.lit(1.0) - F.lit(6.0) * F.col("d2") / (n * (n * n - 1)))
    return agg.select("list_name", "pdate", "common", rho.alias("rho"))


def list_coverage(external: DataFrame, access: DataFrame) -> DataFrame:
    """Per list and day that access covers: listed rows, rows whose name
    occurs in that day's access traffic (any record type) and their share.
    Columns: list_name, list_date, listed, seen, share."""
    names = access.select("pdate", "fqdn").distinct()
    days = access.select("pdate").distinct()
    rows = external.join(days.withColumnRenamed("pdate", "list_date"), "list_date", "left_semi")
    seen = rows.join(
        names.select(F.col("pdate").alias("list_date"), F.col("fqdn").alias("domain")),
        ["list_date", "domain"],
        "left_semi",
    )
    listed = rows.groupBy("list_name", "list_date").agg(F.count(F.lit(1)).alias("listed"))
    seen_n = seen.groupBy("list_name", "list_date").agg(F.count(F.lit(1)).alias("seen"))
    out = listed.join(seen_n, ["list_name", "list_date"], "left").fillna(0, subset=["seen"])
    return out.select(
        "list_name", "list_date", "listed", "seen", (F.col("seen") / F.col("listed")).alias("share")
    )


def blocklist_share(ranking: DataFrame, blocklist: DataFrame, top: int = 1000) -> DataFrame:
    """Per day and blocklist category, distinct top-``top`` domains listed
    under it (names compared in normal form).  Columns: pdate, category,
    domains."""
    listed = (
        blocklist.where(F.col("domain").isNotNull())
        .select(normal_name("domain").alias("norm"), "category")
        .distinct()
    )
    head = ranking.where(F.col("rank") <= top).select("pdate", "domain", normal_name("domain").alias("norm"))
    return (
        head.join(listed, "norm", "inner")
        .groupBy("pdate", "category")
        .agg(F.count_distinct("domain").alias("domains"))
    )


def weighting_effect(weighted_rank: DataFrame, unweighted_rank: DataFrame) -> DataFrame:
    """Per day and domain ranked by either vote: both ranks and
    unweighted_rank - weighted_rank.  Columns: pdate, domain, weighted_rank,
    unweighted_rank, shift."""
    w = weighted_rank.select("pdate", "domain", F.col("rank").alias("weighted_rank"))
    u = unweighted_rank.select("pdate", "domain", F.col("rank").alias("unweighted_rank"))
    both = w.join(u, ["pdate", "domain"], "full_outer")
    return both.select(
        "pdate", "domain", "weighted_rank", "unweighted_rank",
        (F.col("unweighted_rank") - F.col("weighted_rank")).alias("shift"),
    )


def volume_ranking(trends: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Baseline list: names per day by total requests alone.  Columns:
    pdate, domain, requests, rank."""
    merged = merge_collectors(trends).where(F.col("rtype") == params.rtype if params.rtype is not None else F.lit(True))
    rows = merged.where(F.col("request_cnt").isNotNull()).select(
        "pdate", F.col("fqdn").alias("domain"), F.col("request_cnt").alias("requests")
    )
    return number_rows(rows, ["pdate"], [F.col("requests").desc(), F.col("domain").asc()], "rank")


def client_count_ranking(trends: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Baseline list: names per day by distinct clients alone.  Columns:
    pdate, domain, clients, rank."""
    merged = merge_collectors(trends).where(F.col("rtype") == params.rtype if params.rtype is not None else F.lit(True))
    rows = merged.where(F.col("client_cnt").isNotNull()).select(
        "pdate", F.col("fqdn").alias("domain"), F.col("client_cnt").alias("clients")
    )
    return number_rows(rows, ["pdate"], [F.col("clients").desc(), F.col("domain").asc()], "rank")


# DuckDB statements of the comparisons, used by the tests.
def _chain() -> str:
    from trafficrank.operators.ranking import RANKING_CHAIN_SQL

    return RANKING_CHAIN_SQL


_CHANGES = """,
days AS (SELECT pdate, lag(pdate) OVER (ORDER BY pdate) AS prev FROM (SELECT DISTINCT pdate FROM ranking)),
today AS (SELECT r.pdate, r.domain, r.rank FROM ranking r JOIN days d ON d.pdate = r.pdate WHERE d.prev IS NOT NULL),
before AS (SELECT d.pdate, r.domain, r.rank AS prev_rank FROM ranking r JOIN days d ON d.prev = r.pdate),
changes AS (
  SELECT coalesce(t.pdate, b.pdate) AS pdate, coalesce(t.domain, b.domain) AS domain, t.rank, b.prev_rank,
         b.prev_rank - t.rank AS change
  FROM today t FULL OUTER JOIN before b ON t.pdate = b.pdate AND t.domain = b.domain
)
"""

RANK_CHANGES_SQL = _chain()[:-1] + _CHANGES + "SELECT pdate, domain, rank, prev_rank, change FROM changes"

CHURN_SQL = _chain()[:-1] + _CHANGES + """
SELECT pdate, k, count(*) FILTER (WHERE rank <= k AND prev_rank <= k) AS kept,
       count(*) FILTER (WHERE rank <= k AND coalesce(prev_rank > k, true)) AS entered,
       count(*) FILTER (WHERE prev_rank <= k AND coalesce(rank > k, true)) AS dropped
FROM changes, (VALUES (10), (100), (1000)) v(k) GROUP BY pdate, k"""

STABILITY_SQL = _chain()[:-1] + _CHANGES + """
SELECT pdate, band, count(*) AS domains, avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM (SELECT *, CASE WHEN prev_rank <= 10 THEN '1-10' WHEN prev_rank <= 100 THEN '11-100'
                     WHEN prev_rank <= 1000 THEN '101-1000' ELSE '1001+' END AS band
      FROM changes WHERE change IS NOT NULL)
GROUP BY pdate, band"""

_THEIRS = """,
theirs AS (SELECT list_name, list_date AS pdate, domain, min(rank) AS rank FROM external_lists GROUP BY ALL),
list_days AS (SELECT DISTINCT list_name, pdate FROM theirs WHERE pdate IN (SELECT pdate FROM ranking))
"""

OVERLAP_SQL = _chain()[:-1] + _THEIRS + """,
ks AS (SELECT * FROM (VALUES (100), (1000), (10000)) v(k)),
a AS (SELECT d.list_name, d.pdate, ks.k, r.domain FROM list_days d JOIN ranking r ON r.pdate = d.pdate JOIN ks ON r.rank <= ks.k),
b AS (SELECT d.list_name, d.pdate, ks.k, t.domain FROM list_days d JOIN theirs t ON t.pdate = d.pdate AND t.list_name = d.list_name JOIN ks ON t.rank <= ks.k),
c AS (SELECT list_name, pdate, k, count(*) AS common FROM a JOIN b USING (list_name, pdate, k, domain) GROUP BY ALL),
u AS (SELECT list_name, pdate, k, count(*) AS union_size FROM (SELECT * FROM a UNION SELECT * FROM b) GROUP BY ALL)
SELECT d.list_name, d.pdate, ks.k, coalesce(c.common, 0) AS common, coalesce(u.union_size, 0) AS union_size,
       CASE WHEN coalesce(u.union_size, 0) = 0 THEN NULL ELSE coalesce(c.common, 0) / u.union_size END AS jaccard
FROM list_days d CROSS JOIN ks
LEFT JOIN c ON c.list_name = d.list_name AND c.pdate = d.pdate AND c.k = ks.k
LEFT JOIN u ON u.list_name = d.list_name AND u.pdate = d.pdate AND u.k = ks.k"""

CORRELATION_SQL = _chain()[:-1] + _THEIRS + """,
both_lists AS (
  SELECT t.list_name, t.pdate, r.rank AS our_rank, t.rank AS their_rank
  FROM theirs t JOIN ranking r ON r.pdate = t.pdate AND r.domain = t.domain
),
numbered AS (
  SELECT list_name, pdate,
         row_number() OVER (PARTITION BY list_name, pdate ORDER BY our_rank) AS a,
         row_number() OVER (PARTITION BY list_name, pdate ORDER BY their_rank) AS b
  FROM both_lists
)
SELECT list_name, pdate, count(*) AS common,
       CASE WHEN count(*) < 2 THEN NULL
            ELSE 1 - 6 * sum(CAST((a - b) * (a - b) AS DOUBLE))
                 / (CAST(count(*) AS DOUBLE) * (CAST(count(*) AS DOUBLE) * count(*) - 1)) END AS rho
FROM numbered GROUP BY list_name, pdate"""

COVERAGE_SQL = """
SELECT list_name, list_date, count(*) AS listed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM access a WHERE a.pdate = l.list_date AND a.fqdn = l.domain)) AS seen,
       seen / listed AS share
FROM external_lists l WHERE list_date IN (SELECT pdate FROM access)
GROUP BY list_name, list_date"""


def _norm(col: str) -> str:
    from trafficrank.functions.names import sql_normal_name

    return sql_normal_name(col)


BLOCKLIST_SHARE_SQL = _chain() + f"""
SELECT r.pdate, b.category, count(DISTINCT r.domain) AS domains
FROM ranking r
JOIN (SELECT DISTINCT {_norm('domain')} AS norm, category FROM blocklist WHERE domain IS NOT NULL) b
  ON b.norm = {_norm('r.domain')}
WHERE r.rank <= 1000 GROUP BY r.pdate, b.category"""

_UNWEIGHTED = """,
unweighted AS (
  SELECT pdate, domain, score, row_number() OVER (PARTITION BY pdate ORDER BY score DESC, domain) AS rank
  FROM (SELECT pdate, domain, CAST(sum(greatest(1001 - "index", 0)) AS BIGINT) AS score FROM ballots GROUP BY ALL)
)
"""

UNWEIGHTED_RANKING_SQL = _chain()[:-1] + _UNWEIGHTED + "SELECT pdate, domain, score, rank FROM unweighted"

WEIGHTING_EFFECT_SQL = _chain()[:-1] + _UNWEIGHTED + """
SELECT coalesce(w.pdate, u.pdate) AS pdate, coalesce(w.domain, u.domain) AS domain,
       w.rank AS weighted_rank, u.rank AS unweighted_rank, u.rank - w.rank AS shift
FROM ranking w FULL OUTER JOIN unweighted u ON u.pdate = w.pdate AND u.domain = w.domain"""

FILTERED_RANKING_SQL = _chain()[:-1] + f""",
blocked AS (SELECT DISTINCT {_norm('domain')} AS norm FROM blocklist WHERE domain IS NOT NULL AND category IN ('cdn', 'api')),
kept AS (
  SELECT * FROM ranking
  WHERE NOT (starts_with({_norm('domain')}, 'cdn.') OR starts_with({_norm('domain')}, 'api.'))
    AND {_norm('domain')} NOT IN (SELECT norm FROM blocked)
)
SELECT pdate, domain, score, row_number() OVER (PARTITION BY pdate ORDER BY round(score, 6) DESC NULLS LAST, domain) AS rank
FROM kept"""


def _merged() -> str:
    from trafficrank.operators.rollups import MERGED_TRENDS_CTE

    return MERGED_TRENDS_CTE


VOLUME_RANKING_SQL = "WITH " + _merged() + """
SELECT pdate, fqdn AS domain, request_cnt AS requests,
       row_number() OVER (PARTITION BY pdate ORDER BY request_cnt DESC, fqdn) AS rank
FROM merged_trends WHERE rtype = 1 AND request_cnt IS NOT NULL"""

CLIENT_COUNT_RANKING_SQL = "WITH " + _merged() + """
SELECT pdate, fqdn AS domain, client_cnt AS clients,
       row_number() OVER (PARTITION BY pdate ORDER BY client_cnt DESC, fqdn) AS rank
FROM merged_trends WHERE rtype = 1 AND client_cnt IS NOT NULL"""
