"""Distinct clients over ranges of days against exact counts.  The small log is made
up for the test."""

import pytest
from builders import at, log_rows
from compare import duck
from samples import sample

from trafficrank import jobs
from trafficrank.operators.reach import REACH_SQL, client_summaries, reach_by_range

KEY = ["from_pdate", "to_pdate", "fqdn"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, folder):
    got = jobs.client_reach_by_range(spark, sample(folder)).toPandas()
    want = duck(sample(folder)).execute(REACH_SQL).df()
    both = got.merge(want, on=KEY, how="outer", indicator=True)
    assert (both["_merge"] == "both").all() and not got.duplicated(KEY).any()
    off = (both.clients_est - both.clients).abs() / both.clients
    assert (off <= 0.10).mean() >= 0.95 and off.max() <= 0.25


def test_many_clients_over_two_days(spark):
    ips = spark.range(30_000).selectExpr("concat('10.', id div 65536, '.', id div 256 % 256, '.', id % 256) AS ip", "id")
    rows = ips.selectExpr(
        "explode(array(timestamp '2024-01-01 10:00:00', timestamp '2024-01-02 10:00:00')) AS ts", "ip AS client_ip", "'n' AS fqdn", "id"
    )
    day_two_only = rows.where("id < 10000 OR ts >= timestamp '2024-01-02'")
    found = {tuple(r)[:2]: r.clients_est for r in reach_by_range(client_summaries(day_two_only)).collect()}
    again = {tuple(r)[:2]: r.clients_est for r in reach_by_range(client_summaries(day_two_only.union(rows.where("id < 500")).orderBy("client_ip"))).collect()}
    assert found == again and len(found) == 3
    for days, exact in {(20240101, 20240101): 10_000, (20240102, 20240102): 30_000, (20240101, 20240102): 30_000}.items():
        assert abs(found[days] - exact) <= 0.1 * exact


def test_rows_without_a_client(spark):
    log = log_rows(spark, [(at("2024-01-01", "00:00:00"), None, "a", None, 1, 1)])
    assert reach_by_range(client_summaries(log)).count() == 0
