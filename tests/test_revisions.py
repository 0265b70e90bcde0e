"""Revised rankings against rankings of the rows received by each midnight.  The small
log is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficrank.operators.ranking import daily_stages
from trafficrank.operators.rollups import daily_access, daily_trends, interval_activity
from trafficrank.params import RankingParams
from trafficrank.plans import revisions as plan
from trafficrank.schemas import DNS_REQUESTS

FEW = RankingParams(min_requests=1, min_clients=1)


def when(day, hour):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    rows = [(when(1, h), when(1, h), 1, f"10.0.0.{h}", f"n{h % 3}", f"n{h % 3}", 1, h + 1) for h in range(9)]
    rows += [(when(1, 20), when(2, 5), 1, "10.0.0.50", "late", "late", 1, 90), (when(1, 21), when(3, 0), 1, "10.0.0.51", "n1", "n1", 1, 50)]
    rows += [(when(2, 1), when(2, 1), 1, "10.0.0.1", "n1", "n1", 1, 5), (when(3, 1), when(4, 1), 1, "10.0.0.1", "n2", "n2", 1, 5)]
    rows += [(when(2, 2), when(3, 2), 1, None, "no client", None, 1, 5)]
    return spark.createDataFrame(rows + rows[:4], DNS_REQUESTS)


def test_each_revision_ranks_what_was_received_by_then(spark, log, scratch):
    assert plan.publish_revisions(spark, log, scratch, FEW) == 5
    found = plan.revisions(spark, scratch).collect()
    versions = {(r.pdate, r.revision, r.made_at.replace(tzinfo=None), r.latest) for r in found}
    day = lambda d: dt.datetime(2024, 1, d)
    assert versions == {
        (20240101, 1, day(2), False), (20240101, 2, day(3), False), (20240101, 3, day(4), True),
        (20240102, 1, day(3), True), (20240103, 1, day(5), True),
    }
    for pdate, revision, made_at, _ in versions:
        received = log.where(F.col("received_at") < F.lit(made_at)).where(F.date_format("ts", "yyyyMMdd") == str(pdate))
        want = daily_stages(*[build(received) for build in (daily_trends, daily_access, interval_activity)], FEW).ranking
        got = {(r.domain, r.score, r["rank"]) for r in found if (r.pdate, r.revision) == (pdate, revision)}
        assert got == {(r.domain, r.score, r["rank"]) for r in want.collect()}


def test_a_stopped_run_leaves_the_published_revisions(spark, log, scratch, monkeypatch):
    assert plan.publish_revisions(spark, log, scratch, FEW, stop_after=1) == 1
    before = plan.revisions(spark, scratch).collect()

    def stop(*_):
        raise RuntimeError("stopped before it was published")

    with monkeypatch.context() as patch:
        patch.setattr(plan, "write_marker", stop)
        with pytest.raises(RuntimeError):
            plan.publish_revisions(spark, log, scratch, FEW)
    assert sorted(plan.revisions(spark, scratch).collect()) == sorted(before)
    assert plan.publish_revisions(spark, log, scratch, FEW) == 4
    assert plan.publish_revisions(spark, log, scratch, FEW) == 0


def test_nothing_published(spark, log, scratch):
    assert plan.publish_revisions(spark, log.limit(0), scratch) == 0
    assert plan.revisions(spark, scratch).count() == 0
