"""Smoothed ranks, rankings made before late traffic arrives, and attackers."""

from __future__ import annotations

import datetime as dt

from tests.builders import access_rows, at, interval_rows, trends_rows
from trafficrank.operators.robustness import delay_effect, lifted_name, smoothed_ranking
from trafficrank.schemas import DNS_REQUESTS


def test_smoothed_ranks_count_missing_days_as_last(spark):
    rows = [(20240131, "a", 1), (20240131, "b", 2), (20240301, "b", 1), (20240302, "a", 1), (20240302, "b", 2)]
    found = smoothed_ranking(spark.createDataFrame(rows, "pdate int, domain string, rank bigint"))
    assert sorted(map(tuple, found.collect())) == [
        (20240131, "a", 1, 1.0, 1),
        (20240131, "b", 1, 2.0, 2),
        (20240301, "b", 1, 1.0, 1),  # 31 January is 30 days back, just outside
        (20240302, "a", 1, 1.5, 1),
        (20240302, "b", 2, 1.5, 2),
    ]


def test_late_rows_are_missing_until_they_arrive(spark):
    start = at("2024-01-01", "12:00:00")
    rows = []
    for client in range(20):
        ip = f"10.0.0.{client}"
        rows.append((start, start, 1, ip, "early.example", "early.example", 1, 1))
        rows.append((start, start + dt.timedelta(hours=15), 1, ip, "late.example", "late.example", 1, 9))
    found = delay_effect(spark.createDataFrame(rows + rows[:3], DNS_REQUESTS)).orderBy("wait_hours").collect()
    assert [tuple(r) for r in found] == [
        (20240101, 0, 2, 1, 1, 1, 1, 1),
        (20240101, 6, 2, 2, 2, 0, 0, 2),
        (20240101, 24, 2, 2, 2, 0, 0, 2),
    ]


def test_more_attackers_never_lower_a_name(spark):
    clients = [f"10.0.0.{k}" for k in range(40)]
    access = access_rows(spark, [(20240101, 1, "a.example", "a.example", ip, 5000) for ip in clients])
    intervals = interval_rows(spark, [(20240101, 3, 1, "a.example", ip) for ip in clients])
    trends = trends_rows(spark, [(20240101, 1, 1, "a.example", 200_000, 40)])
    found = lifted_name(trends, access, intervals, clients=(15, 60)).orderBy("n").collect()
    assert [(r.n, r.volume_rank, r.client_rank) for r in found] == [(15, 2, 2), (60, 2, 1)]
    assert found[0].voting_rank >= found[1].voting_rank and found[0].voting_score < found[1].voting_score
