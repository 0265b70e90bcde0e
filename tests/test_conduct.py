"""Clients run by programs and colluding groups.  The small days are made up for
the tests."""

import random
from collections import Counter

import pytest
from builders import interval_rows
from compare import differences, duck
from samples import sample

from trafficrank import jobs
from trafficrank.operators.conduct import REGULAR_REQUESTS_SQL, client_conduct, colluding_groups, pair_slots, regular_requests

DAY = 20240101


def rows(ip, name, slots, rtype=1):
    return [(DAY, int(s), rtype, name, ip) for s in slots]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regular_pairs_equal_the_statement(spark, folder):
    got = jobs.regular_requests(spark, sample(folder)).toPandas()
    assert differences(got, duck(sample(folder)).execute(REGULAR_REQUESTS_SQL).df()) == []


def test_intervals_that_are_no_whole_number_of_slots(spark):
    draw = random.Random(2)
    day = rows("1.1.1.1", "steady", [k * 2.55 for k in range(56)]) + rows("1.1.1.1", "steady", [0, 144], 1)
    day += rows("2.2.2.2", "people", draw.sample(range(144), 56)) + rows("3.3.3.3", "always", range(144))
    day += rows("4.4.4.4", "seldom", range(0, 144, 12)) + rows("5.5.5.5", "other type", range(0, 144, 3), 28)
    found = regular_requests(pair_slots(interval_rows(spark, day + day[:30]))).collect()
    assert [(r.ip, r.active_slots) for r in found] == [("1.1.1.1", 56)]
    assert 2.5 < found[0].gap < 2.6 and found[0].irregularity < 0.05


def test_groups_stay_and_crowds_go(spark):
    busy, once = range(0, 40, 4), [3]
    day = []
    for k in range(4):
        day += rows(f"10.0.0.{k}", "lifted-a", busy) + rows(f"10.0.0.{k}", "lifted-b", busy)
        day += rows(f"10.0.1.{k}", "other-a", busy) + rows(f"10.0.1.{k}", "other-b", busy)
    # devoted to one name of a group, to a popular name, and to a name that only goes in a second pass
    day += rows("10.0.0.9", "lifted-a", busy) + rows("10.0.0.9", "weak", busy) + rows("10.0.0.8", "weak", busy) + rows("10.0.0.7", "weak", busy)
    for k in range(100):
        day += rows(f"10.1.0.{k}", "popular", busy if k < 12 else once) + rows(f"10.1.0.{k}", "popular-too", busy if k < 12 else once)
    found = colluding_groups(pair_slots(interval_rows(spark, day))).collect()
    assert Counter((r.group_name, r.group_clients, r.names) for r in found) == {("lifted-a", 4, 2): 4, ("other-a", 4, 2): 4}
    assert {r.ip[:6] for r in found} == {"10.0.0", "10.0.1"}


def test_no_activity(spark):
    assert client_conduct(interval_rows(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_most_marked_clients_of_the_panel_are_found(spark, folder):
    seen = Counter((r.verdict, r.found) for r in jobs.client_conduct_review(spark, sample(folder)).collect())
    total = Counter(verdict for verdict, _ in seen.elements())
    assert seen["colluding", "colluding"] >= 0.7 * total["colluding"]
    assert seen["automated", "automated"] >= 0.7 * total["automated"]
    assert seen["normal", "normal"] >= 0.98 * total["normal"]
    print(seen)
