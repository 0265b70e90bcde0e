"""The organisation ranking and the learned reports on hand-built days.
All names and addresses are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import access_rows, interval_rows
from samples import sample
from trafficrank import jobs
from trafficrank.operators.conduct import client_conduct
from trafficrank.operators.ranking import daily_stages, sld_ranking
from trafficrank.params import RankingParams


def test_sld_ranking_merges_names_of_one_organisation(spark):
    rows, slots = [], []
    for c in range(20):
        ip = f"10.2.0.{c}"
        for name, sld in (("www.big.example", "big.example"), ("img.big.example", "big.example"),
                          ("www.small.example", "small.example")):
            if name == "img.big.example" and c >= 10:
                continue
            rows.append((20240101, 1, name, sld, ip, 2))
            slots.append((20240101, c % 144, 1, name, ip))
    access, intervals = access_rows(spark, rows), interval_rows(spark, slots)
    got = [(r.sld, r.rank) for r in sld_ranking(access, intervals).orderBy("rank").collect()]
    assert got == [("big.example", 1), ("small.example", 2)]


def test_sld_ranking_ranks_are_gapless(spark):
    got = jobs.sld_daily_ranking(spark, sample("sf0.01"))
    per_day = got.groupBy("pdate").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"), F.min("rank").alias("a"))
    assert all(r.n == r.m and r.a == 1 for r in per_day.collect())
