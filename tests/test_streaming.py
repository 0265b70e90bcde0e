"""Streaming jobs on a hand-built log fed in several files: repeats are
dropped, late rows count for their day, restarts resume, compaction keeps
results.  All names and addresses are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import at
from trafficrank.schemas import DNS_REQUESTS
from trafficrank.streaming import requests as S


def _row(ts, received, ip, fqdn, rtype=1, cnt=1, collector=1, sld=None):
    return (ts, received, collector, ip, fqdn, sld, rtype, cnt)


def _feed(spark, folder, rows):
    spark.createDataFrame(rows, DNS_REQUESTS).coalesce(1).write.mode("append").parquet(folder)


HOUR = dt.timedelta(hours=1)
D1, D2 = "2024-03-01", "2024-03-02"
PART_ONE = [
    _row(at(D1, "00:05:00"), at(D1, "00:05:01"), "10.0.0.1", "www.a.example", cnt=3),
    _row(at(D1, "00:05:00"), at(D1, "00:05:01"), "10.0.0.1", "www.a.example", cnt=3),
    _row(at(D1, "00:15:00"), at(D1, "00:15:02"), "10.0.0.2", "WWW.A.example.", cnt=2),
    _row(at(D1, "23:59:00"), at(D1, "23:59:30"), None, "www.b.example", cnt=5),
]
PART_TWO = [
    # Late: requested on day 1, received on day 2.
    _row(at(D1, "12:00:00"), at(D2, "06:00:00"), "10.0.0.3", "www.a.example", cnt=4),
    _row(at(D2, "01:00:00"), at(D2, "06:00:01"), "10.0.0.1", "www.b.example", cnt=None),
    _row(at(D2, "01:00:00"), at(D2, "06:00:02"), "10.0.0.4", "bad..name", cnt=1),
]


def _two_parts(spark, scratch, start, between=None):
    feed = f"{scratch}/feed"
    _feed(spark, feed, PART_ONE)
    start(S.requests_stream(spark, feed))
    if between:
        between()
    _feed(spark, feed, PART_TWO)
    start(S.requests_stream(spark, feed))


def test_ingest_drops_copies_and_resumes(spark, scratch):
    _two_parts(spark, scratch, lambda st: S.ingest_requests(st, f"{scratch}/out", f"{scratch}/ck"))
    got = S.ingested(spark, f"{scratch}/out")
    assert got.count() == len(PART_ONE) - 1 + len(PART_TWO)
    days = {r.pdate for r in spark.read.parquet(f"{scratch}/out").select("pdate").distinct().collect()}
    assert days == {20240301, 20240302}


def test_daily_counts_with_late_rows_and_compaction(spark, scratch):
    store = f"{scratch}/store"
    _two_parts(
        spark, scratch,
        lambda st: S.daily_counts(st, store, f"{scratch}/ck"),
        lambda: S.compact_daily_counts(spark, store),
    )
    got = {(r.pdate, r.fqdn): (r.requests, r.clients) for r in S.current_daily_counts(spark, store).collect()}
    assert got == {
        (20240301, "www.a.example"): (7, 2),
        (20240301, "WWW.A.example."): (2, 1),
        (20240302, "bad..name"): (1, 1),
    }
    assert S.compact_daily_counts(spark, store) is not None
    again = {(r.pdate, r.fqdn): (r.requests, r.clients) for r in S.current_daily_counts(spark, store).collect()}
    assert again == got


def test_first_seen_names(spark, scratch):
    store = f"{scratch}/store"
    _two_parts(
        spark, scratch,
        lambda st: S.first_seen(st, store, f"{scratch}/ck"),
        lambda: S.compact_first_seen(spark, store),
    )
    got = {r.domain: (r.first_seen, r.first_client) for r in S.current_first_seen(spark, store).collect()}
    assert set(got) == {"www.a.example", "www.b.example"}
    assert got["www.a.example"][1] == "10.0.0.1"
    # www.b.example was first requested by a row without a client.
    assert got["www.b.example"][1] is None


def test_request_rate_windows(spark, scratch):
    store = f"{scratch}/store"
    _two_parts(spark, scratch, lambda st: S.request_rate(st, store, f"{scratch}/ck"))
    got = {(r.window_start.strftime("%H:%M"), r.rtype): (r.requests, r.row_count, r.clients)
           for r in S.current_request_rate(spark, store).where(F.col("window_start") < at(D2, "00:00:00")).collect()}
    assert got[("00:00", 1)] == (3, 1, 1)
    assert got[("00:10", 1)] == (2, 1, 1)
    assert got[("23:50", 1)] == (5, 1, 0)
    assert got[("12:00", 1)] == (4, 1, 1)


def test_a_late_file_loses_only_its_copies(spark, scratch):
    # The second file arrives after one from five hours later, and repeats a row.
    early = _row(at(D1, "01:00:00"), at(D1, "01:00:01"), "10.0.0.9", "www.late.example", cnt=2)
    _feed(spark, f"{scratch}/feed", [*PART_ONE, _row(at(D1, "06:00:00"), at(D1, "06:00:01"), "10.0.0.1", "www.b.example")])
    S.ingest_requests(S.requests_stream(spark, f"{scratch}/feed"), f"{scratch}/out", f"{scratch}/ck")
    _feed(spark, f"{scratch}/feed", [early, PART_ONE[0]])
    S.ingest_requests(S.requests_stream(spark, f"{scratch}/feed"), f"{scratch}/out", f"{scratch}/ck")
    names = sorted(r.fqdn for r in S.ingested(spark, f"{scratch}/out").collect())
    assert names == ["WWW.A.example.", "www.a.example", "www.b.example", "www.b.example", "www.late.example"]


def test_files_that_arrived_together_are_one_batch(spark, scratch):
    for row in PART_ONE:
        _feed(spark, f"{scratch}/feed", [row])
    S.ingest_requests(S.requests_stream(spark, f"{scratch}/feed"), f"{scratch}/out", f"{scratch}/ck")
    assert [n for n in os.listdir(f"{scratch}/out") if n.startswith("batch=")] == ["batch=0"]
    assert S.ingested(spark, f"{scratch}/out").count() == len(PART_ONE) - 1


def test_all_slots_close_at_the_end(spark, scratch):
    feed = f"{scratch}/feed"
    _feed(spark, feed, PART_ONE + PART_TWO)
    S.slot_activity(S.requests_stream(spark, feed), f"{scratch}/out", f"{scratch}/ck")
    assert S.closed_slots(spark, f"{scratch}/out").count() == 0
    S.end_stream(spark, feed)
    S.slot_activity(S.requests_stream(spark, feed), f"{scratch}/out", f"{scratch}/ck")
    got = sorted((r.pdate, r.pnum, r.client_ip) for r in S.closed_slots(spark, f"{scratch}/out").collect())
    assert got == [(20240301, 0, "10.0.0.1"), (20240301, 1, "10.0.0.2"), (20240301, 72, "10.0.0.3"), (20240302, 6, "10.0.0.4")]


def test_a_slot_closes_once_its_lateness_has_passed(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    late = _row(at(D1, "00:05:00"), at("2024-03-05", "00:00:01"), "10.0.0.8", "www.late.example")
    closed = []
    for rows in (PART_ONE, [_row(at("2024-03-03", "00:12:00"), at("2024-03-03", "00:12:01"), "10.0.0.1", "www.c.example")], [late]):
        _feed(spark, feed, rows)
        S.slot_activity(S.requests_stream(spark, feed), out, f"{scratch}/ck")
        closed.append(sorted((r.pnum, r.client_ip) for r in S.closed_slots(spark, out).collect()))
    # only the first slot ended 48 hours before the newest request; its last row comes too late
    assert closed == [[], [(0, "10.0.0.1")], [(0, "10.0.0.1")]]
    # open slots wait in files, not in the memory of the executors
    assert not os.path.exists(f"{scratch}/ck/state")


def test_seen_names_are_kept_in_the_store(spark, scratch):
    store = f"{scratch}/store"
    _two_parts(spark, scratch, lambda st: S.first_seen(st, store, f"{scratch}/ck"))
    second = {r.domain for r in spark.read.parquet(f"{store}/batch=1").collect()}
    # www.a.example came again, but not earlier
    assert second == set()
    assert not os.path.exists(f"{scratch}/ck/state")
