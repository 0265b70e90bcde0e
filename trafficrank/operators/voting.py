"""Step 3 of the ranking: ballots and the weighted Borda count.

Each client's ballot lists its candidate names by preference.  Position i
earns max(depth + 1 - i, 0) points times the client's weight; a name's score
is the sum over all ballots.  Names that only appear past the counted depth
still get a (zero) score, so they are still ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.operators.numbering import number_rows, window_number
from trafficrank.params import RankingParams

DEFAULT = RankingParams()

def ballot_order(digits: int | None) -> list:
    """Preference order: mean descending (rounded so exact ties tie), NULL
    last, then domain ascending."""
    mean = F.col("mean") if digits is None else F.round("mean", digits)
    return [mean.desc_nulls_last(), F.col("domain").asc()]


def rank_ballots(prefs: DataFrame, params: RankingParams = DEFAULT) -> DataFrame:
    """Number each client's candidate names 1..n by preference.

    Most ballots are short and are numbered with a window per client.  A
    client whose ballot is longer than ``params.hot_ballot_rows`` (a large
    NAT or resolver can hold a big share of all rows) is numbered with range
    partitioning instead, so no single task sorts it whole.
    Columns: pdate, ip, index, domain, mean.
    """
    order = ballot_order(params.mean_digits)
    rows = prefs.select("pdate", "ip", "domain", "mean")
    hot = (
        rows.groupBy("pdate", "ip")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > params.hot_ballot_rows)
        .select("pdate", "ip")
    )
    if hot.isEmpty():
        numbered = window_number(rows, ["pdate", "ip"], order, "index")
    else:
        cold = rows.join(hot, ["pdate", "ip"], "left_anti")
        warm = rows.join(hot, ["pdate", "ip"], "left_semi")
        numbered = window_number(cold, ["pdate", "ip"], order, "index").unionByName(
            number_rows(warm, ["pdate", "ip"], order, "index")
        )
    return numbered.select("pdate", "ip", F.col("index").cast("int").alias("index"), "domain", "mean")


def weighted_ballots(ballots: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each client's weight; clients without a weight row do not vote.
    Columns: pdate, ip, index, domain, mean, weight."""
    return ballots.join(weights.select("pdate", "ip", "weight"), on=["pdate", "ip"], how="inner").select(
        "pdate", "ip", "index", "domain", "mean", "weight"
    )


def borda_points(depth: int):
    """Points of a ballot position: max(depth + 1 - index, 0)."""
    return F.greatest(F.lit(depth + 1) - F.col("index"), F.lit(0))


def borda_scores(weighted: DataFrame, depth: int = DEFAULT.depth) -> DataFrame:
    """Per day and name, the sum of weighted Borda points.

    The aggregation is partial per partition before the shuffle, so a name on
    millions of ballots costs one row per partition.  Columns: pdate, domain,
    score."""
    return weighted.groupBy("pdate", "domain").agg(
        F.sum(borda_points(depth).cast("double") * F.col("weight")).alias("score")
    )


def unweighted_scores(ballots: DataFrame, depth: int = DEFAULT.depth) -> DataFrame:
    """Per day and name, Borda points with every client weighted 1.
    Columns: pdate, domain, score (bigint)."""
    return ballots.groupBy("pdate", "domain").agg(
        F.sum(borda_points(depth).cast("long")).alias("score")
    )


# DuckDB statements of the voting steps, used by the tests.
BALLOTS_CTE = """
ballots AS (
  SELECT pdate, ip, CAST(row_number() OVER (PARTITION BY pdate, ip
           ORDER BY round(mean, 12) DESC NULLS LAST, domain ASC) AS INTEGER) AS "index",
         domain, mean
  FROM preferences
)"""

WEIGHTED_CTE = """
weighted AS (
  SELECT b.pdate, b.ip, b."index", b.domain, b.mean, w.weight
  FROM ballots b JOIN weights w ON w.pdate = b.pdate AND w.ip = b.ip
)"""

SCORES_CTE = """
scores AS (
  SELECT pdate, domain, sum(CAST(greatest(1001 - "index", 0) AS DOUBLE) * weight) AS score
  FROM weighted GROUP BY pdate, domain
)"""
