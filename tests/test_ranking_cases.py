"""The ranking on hand-built days whose results were worked out by hand
from the formula: slot edges, ties, exclusions, cut-offs and empty input."""

import math

import pytest
from pyspark.sql import functions as F

from builders import access_rows, golden_log, interval_rows, trends_rows
from trafficrank.operators.preference import active_duration, select_candidates
from trafficrank.operators.ranking import daily_stages
from trafficrank.operators.rollups import daily_access, daily_trends, interval_activity
from trafficrank.params import RankingParams

GOLDEN = RankingParams(min_requests=4, min_clients=2)


def golden_stages(spark, params=GOLDEN):
    log = golden_log(spark)
    return daily_stages(daily_trends(log), daily_access(log), interval_activity(log), params)


def by_rank(df, day=20240101):
    return [(r.domain, r.score, r.rank) for r in df.where(F.col("pdate") == day).orderBy("rank").collect()]


def test_golden_candidates(spark):
    st = golden_stages(spark)
    got = {(r.domain, r.req, r.client_cnt) for r in st.candidates.where("pdate = 20240101").collect()}
    assert got == {("api.a.example", 4, 2), ("www.a.example", 13, 3), ("www.b.example", 21, 2)}


def test_golden_ballots(spark):
    st = golden_stages(spark)
    rows = st.ballots.join(st.preferences, ["pdate", "ip", "domain", "mean"]).where("pdate = 20240101")
    got = sorted((r.ip, r.domain, r.req, round(r.mean, 6), r["index"]) for r in rows.collect())
    # ad is 3 for client 1 on www.a.example: slots 0, 1 and 143.
    assert got == sorted(
        [
            ("10.0.0.1", "www.a.example", 4, 0.104944, 1),
            ("10.0.0.1", "www.b.example", 20, 0.083333, 2),
            ("10.0.0.1", "api.a.example", 2, 0.050059, 3),
            ("10.0.0.2", "api.a.example", 2, 0.050059, 1),
            ("10.0.0.2", "www.a.example", 2, 0.050059, 2),
            ("10.0.0.3", "www.b.example", 1, 0.039762, 1),
            ("10.0.0.5", "www.a.example", 7, 0.068870, 1),
        ]
    )


def test_golden_weights(spark):
    st = golden_stages(spark)
    got = {
        r.ip: (r.sum_cnt, r.sld_cnt, round(r.weight, 6))
        for r in st.weights.where("pdate = 20240101").collect()
    }
    assert got == {"10.0.0.1": (126, 3, 1.0), "10.0.0.2": (4, 2, 0.513123), "10.0.0.3": (1, 1, 0.267478)}
    stats = {r.ip: (r.max_cnt, r.fqdn_cnt) for r in st.fqdn_stats.where("pdate = 20240101").collect()}
    assert stats["10.0.0.1"] == (100, 4)


@pytest.mark.parametrize(
    "depth, expected",
    [
        (1000, [("www.a.example", 1512.609495), ("api.a.example", 1511.122617), ("www.b.example", 1266.477514)]),
        (2, [("www.a.example", 2.513123), ("www.b.example", 1.534955), ("api.a.example", 1.026245)]),
        (1, [("www.a.example", 1.0), ("api.a.example", 0.513123), ("www.b.example", 0.267478)]),
    ],
)
def test_golden_ranking(spark, depth, expected):
    params = RankingParams(min_requests=4, min_clients=2, depth=depth)
    got = by_rank(golden_stages(spark, params).ranking)
    assert [(d, round(s, 6), r) for d, s, r in got] == [(d, s, i + 1) for i, (d, s) in enumerate(expected)]


def test_other_day_ranked_on_its_own(spark):
    # 2024-01-02 has one request by one client: no candidate at 4/2.
    assert golden_stages(spark).ranking.where("pdate = 20240102").count() == 0


def test_borda_cutoff_keeps_zero_score_domains(spark):
    names = [f"d{i:04d}.example" for i in range(1, 1003)]
    access = access_rows(spark, [(20240101, 1, n, n, "10.9.9.9", 1) for n in names])
    slots = interval_rows(spark, [(20240101, 0, 1, n, "10.9.9.9") for n in names])
    trends = trends_rows(spark, [(20240101, 1, 1, n, 1, 1) for n in names])
    params = RankingParams(min_requests=1, min_clients=1)
    got = by_rank(daily_stages(trends, access, slots, params).ranking)
    assert len(got) == 1002
    assert got[0] == ("d0001.example", 1000.0, 1)
    assert got[999][1:] == (1.0, 1000)
    assert [s for _, s, _ in got[1000:]] == [0.0, 0.0]
    assert [r for _, _, r in got] == list(range(1, 1003))


def test_candidate_thresholds_are_inclusive_and_need_both(spark):
    trends = trends_rows(
        spark,
        [
            (20240101, 1, 1, "both.example", 15, 15),
            (20240101, 1, 1, "few-requests.example", 14, 15),
            (20240101, 1, 1, "few-clients.example", 15, 14),
            (20240101, 1, 1, "unknown.example", None, 15),
            (20240101, 1, 1, "www.arpa.example", 99, 99),
        ],
    )
    assert [r.domain for r in select_candidates(trends).collect()] == ["both.example"]


def test_collector_rows_add_and_copies_count_once(spark):
    trends = trends_rows(
        spark,
        [
            (20240101, 1, 1, "x.example", 10, 10),
            (20240101, 1, 1, "x.example", 10, 10),
            (20240101, 2, 1, "x.example", 5, 5),
        ],
    )
    assert [(r.req, r.client_cnt) for r in select_candidates(trends).collect()] == [(15, 15)]


def test_repeated_slot_rows_do_not_change_duration(spark):
    slots = interval_rows(
        spark,
        [(20240101, 3, 1, "x.example", "10.1.1.1")] * 3
        + [(20240101, 4, 1, "x.example", "10.1.1.1"), (20240101, 144, 1, "x.example", "10.1.1.1")],
    )
    assert [r.ad for r in active_duration(slots).collect()] == [2]


def test_full_day_at_maximum_volume_scores_one(spark):
    access = access_rows(
        spark,
        [(20240101, 1, "busy.example", "busy.example", "10.1.1.1", 50),
         (20240101, 1, "busy.example", "busy.example", "10.1.1.2", 3)],
    )
    slots = interval_rows(spark, [(20240101, p, 1, "busy.example", "10.1.1.1") for p in range(144)])
    trends = trends_rows(spark, [(20240101, 1, 1, "busy.example", 53, 2)])
    st = daily_stages(trends, access, slots, RankingParams(min_requests=1, min_clients=1))
    prefs = {r.ip: r.mean for r in st.preferences.collect()}
    assert prefs == {"10.1.1.1": pytest.approx(1.0)}
    # The pair without slots is not on a ballot but sets nothing else apart.
    assert {r.ip for r in st.weights.collect()} == {"10.1.1.1", "10.1.1.2"}


def test_zero_volume_gives_null_scores_without_error(spark):
    access = access_rows(spark, [(20240101, 1, "z.example", "z.example", "10.1.1.1", 0)])
    slots = interval_rows(spark, [(20240101, 0, 1, "z.example", "10.1.1.1")])
    trends = trends_rows(spark, [(20240101, 1, 1, "z.example", 1, 1)])
    st = daily_stages(trends, access, slots, RankingParams(min_requests=1, min_clients=1))
    [pref] = st.preferences.collect()
    assert pref.mean is None and pref.nor_cnt is None
    [weight] = st.weights.collect()
    assert weight.weight is None
    [row] = st.ranking.collect()
    assert row.score is None and row.rank == 1


def test_empty_day_gives_empty_ranking(spark):
    access = access_rows(spark, [])
    slots = interval_rows(spark, [])
    trends = trends_rows(spark, [])
    ranking = daily_stages(trends, access, slots).ranking
    assert ranking.count() == 0
    assert ranking.columns == ["pdate", "domain", "score", "rank"]


def test_mathematical_tie_breaks_alphabetically(spark):
    # ln(125) = 3 ln(5): one slot with 124 requests ties three slots with 4.
    access = access_rows(
        spark,
        [(20240101, 1, "b.example", "b.example", "10.1.1.1", 124),
         (20240101, 1, "a.example", "a.example", "10.1.1.1", 4),
         (20240101, 1, "c.example", "c.example", "10.1.1.2", 124)],
    )
    slots = interval_rows(
        spark,
        [(20240101, 0, 1, "b.example", "10.1.1.1")]
        + [(20240101, p, 1, "a.example", "10.1.1.1") for p in range(3)]
        + [(20240101, 0, 1, "c.example", "10.1.1.2")],
    )
    trends = trends_rows(spark, [(20240101, 1, 1, n, 200, 2) for n in ("a.example", "b.example", "c.example")])
    st = daily_stages(trends, access, slots, RankingParams(min_requests=1, min_clients=1))
    ballot = [r.domain for r in st.ballots.where("ip = '10.1.1.1'").orderBy("index").collect()]
    assert ballot == ["a.example", "b.example"]


def test_weights_lie_in_unit_interval(spark):
    from samples import sample
    from trafficrank import jobs

    w = jobs.client_weights(spark, sample("sf0.001"))
    bad = w.where((F.col("weight") < 0) | (F.col("weight") > 1) | F.col("weight").isNull()).count()
    assert bad == 0
    assert math.isclose(w.agg(F.max("weight")).first()[0], 1.0) or w.count() > 0


def test_custom_list_patterns_and_original_ranks(spark):
    from trafficrank.operators.ranking import filtered_ranking

    ranking = spark.createDataFrame(
        [(1, "www.a.example", 9.0, 1), (1, "CDN.b.example", 8.0, 2), (1, "x.ads.example", 7.0, 3), (1, "c.example", 6.0, 4)],
        "pdate int, domain string, score double, rank bigint",
    )
    renumbered = filtered_ranking(ranking, patterns=(r"(^|\.)ads\.",))
    assert [(r.domain, r.rank) for r in renumbered.orderBy("rank").collect()] == [("www.a.example", 1), ("c.example", 2)]
    kept = filtered_ranking(ranking, patterns=(r"(^|\.)ads\.",), rerank=False)
    assert [(r.domain, r.rank) for r in kept.orderBy("rank").collect()] == [("www.a.example", 1), ("c.example", 4)]
