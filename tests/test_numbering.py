"""Distributed gapless numbering equals a plain window, at any partition
count, and the hot-ballot path equals the window path."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import access_rows, interval_rows, trends_rows
from trafficrank.operators.numbering import number_rows
from trafficrank.operators.ranking import daily_stages
from trafficrank.params import RankingParams


@pytest.mark.parametrize("partitions", [1, 4, 64])
def test_number_rows_matches_row_number(spark, partitions):
    rnd = random.Random(7)
    rows = [(d, f"n{i:05d}", float(rnd.randint(0, 40))) for d in (1, 2, 3) for i in range(700)]
    rows += [(4, "only", 1.0)]
    df = spark.createDataFrame(rows, "pdate int, domain string, score double")
    order = [F.col("score").desc(), F.col("domain").asc()]
    got = number_rows(df, ["pdate"], order, "rank", partitions=partitions)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("pdate").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_hot_ballots_match_window_ballots(spark):
    names = [f"h{i:03d}.example" for i in range(40)]
    access = access_rows(
        spark,
        [(20240101, 1, n, n, ip, 1 + (i * 7 + k) % 13) for k, ip in enumerate(["10.0.0.1", "10.0.0.2", "10.0.0.3"])
         for i, n in enumerate(names[: 10 + 10 * k])],
    )
    slots = interval_rows(
        spark,
        [(20240101, p, 1, n, ip) for k, ip in enumerate(["10.0.0.1", "10.0.0.2", "10.0.0.3"])
         for i, n in enumerate(names[: 10 + 10 * k]) for p in range(1 + i % 5)],
    )
    trends = trends_rows(spark, [(20240101, 1, 1, n, 100, 100) for n in names])
    cold = daily_stages(trends, access, slots, RankingParams(min_requests=1, min_clients=1))
    hot = daily_stages(trends, access, slots, RankingParams(min_requests=1, min_clients=1, hot_ballot_rows=15))
    assert sorted(cold.ballots.collect()) == sorted(hot.ballots.collect())
    assert sorted(cold.ranking.collect()) == sorted(hot.ranking.collect())


def test_ranking_does_not_depend_on_partitioning(spark):
    from samples import sample
    from trafficrank import jobs

    root = sample("sf0.01")
    base = sorted((r.pdate, r.domain, r.rank) for r in jobs.daily_ranking(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted((r.pdate, r.domain, r.rank) for r in jobs.daily_ranking(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
    per_day = {}
    for day, _, rank in base:
        per_day.setdefault(day, []).append(rank)
    assert all(sorted(r) == list(range(1, len(r) + 1)) for r in per_day.values())


def test_ranking_ignores_repeated_rows_and_row_order(spark):
    from samples import sample
    from trafficrank.operators.ranking import daily_ranking
    from trafficrank.sources.tables import read_table

    root = sample("sf0.01")
    trends, access, intervals = (read_table(spark, root, n) for n in ("trends", "access", "interval_access"))
    base = sorted(daily_ranking(trends, access, intervals).collect())
    doubled = [df.unionByName(df).repartition(5, F.rand(11)) for df in (trends, access, intervals)]
    again = sorted(daily_ranking(*doubled).collect())
    assert [(r.pdate, r.domain, r.rank) for r in again] == [(r.pdate, r.domain, r.rank) for r in base]
    assert all(abs(a.score - b.score) <= 1e-9 * max(1.0, abs(b.score)) for a, b in zip(again, base))


def test_number_rows_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(
        st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-3, 3))), min_size=0, max_size=60
    )

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=rows_strategy, partitions=st.integers(1, 9))
    def check(rows, partitions):
        data = [(g, v, i) for i, (g, v) in enumerate(rows)]
        df = spark.createDataFrame(data, "g int, v int, id int")
        order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
        got = {(r.g, r.id): r.n for r in number_rows(df, ["g"], order, "n", partitions=partitions).collect()}
        want = {}
        for g in {g for g, _, _ in data}:
            members = sorted(
                (d for d in data if d[0] == g),
                key=lambda d: (d[1] is None, -(d[1] or 0), d[2]),
            )
            for pos, d in enumerate(members, start=1):
                want[(g, d[2])] = pos
        assert got == want

    check()


def test_busy_clients_of_the_sample_number_the_same_either_way(spark):
    from samples import sample
    from trafficrank.operators.ranking import daily_stages
    from trafficrank.sources.tables import read_table

    root = sample("sf0.01")
    tables = [read_table(spark, root, n) for n in ("trends", "access", "interval_access")]
    plain = daily_stages(*tables)
    split = daily_stages(*tables, params=RankingParams(hot_ballot_rows=20))
    assert sorted(plain.ballots.collect()) == sorted(split.ballots.collect())
    assert sorted((r.pdate, r.domain, r.rank) for r in plain.ranking.collect()) == sorted(
        (r.pdate, r.domain, r.rank) for r in split.ranking.collect()
    )
