"""Published outputs: text format, reruns, resumable backfill and the
batch-merged access store."""

import os
import subprocess

import pyspark
import pytest
from pyspark.sql import functions as F

from compare import differences, duck
from samples import ROOT, sample
from trafficrank import jobs
from trafficrank.daily_job import arguments
from trafficrank.operators import rollups
from trafficrank.operators.ranking import RANKING_CHAIN_SQL
from trafficrank.operators.rollups import DAILY_ACCESS_SQL
from trafficrank.plans import daily, outputs
from trafficrank.plans.backfill import backfill, backfilled_ranking, finished_days
from trafficrank.plans.daily import rank_days, rank_tables, run_daily
from trafficrank.plans.outputs import write_and_read_days
from trafficrank.plans import upsert
from trafficrank.plans.upsert import apply_batches, batch_hours, stored_access
from trafficrank.sources.tables import read_table
from trafficrank.sources.tsv import RANKING_LINE, read_tsv, write_tsv


def _text_files(path):
    return [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.startswith("part-")]


def test_tsv_line_format(spark, scratch):
    # A made-up name with a quote, a large score and a NULL score.
    df = spark.createDataFrame([(1, 'a"1', 10000000.0, 1), (1, "b", None, 2)], "pdate int, domain string, score double, rank bigint")
    write_tsv(df, f"{scratch}/t", ["domain", "score", "rank"], ("pdate",))
    lines = sorted(line for f in _text_files(f"{scratch}/t") for line in open(f).read().splitlines())
    assert lines == ['a"1\t1.0E7\t1', "b\tnull\t2"]
    back = read_tsv(spark, f"{scratch}/t", RANKING_LINE).orderBy("rank").collect()
    assert [(r.domain, r.score, r.rank) for r in back] == [('a"1', 10000000.0, 1), ("b", None, 2)]


def test_tsv_refuses_line_breaks(spark, scratch):
    df = spark.createDataFrame([(1, "bad\tname", 1.0, 1)], "pdate int, domain string, score double, rank bigint")
    with pytest.raises(Exception):
        write_tsv(df, f"{scratch}/t", ["domain", "score", "rank"], ("pdate",))


def test_tsv_keeps_the_name_null(spark, scratch):
    # Made-up rows: a name spelt null, an empty name and a NULL score.
    rows = [(1, "null", 2.0, 1), (1, "", None, 2)]
    schema = "pdate int, domain string, score double, rank bigint"
    write_tsv(spark.createDataFrame(rows, schema), f"{scratch}/t", ["domain", "score", "rank"], ("pdate",))
    back = read_tsv(spark, f"{scratch}/t", RANKING_LINE).orderBy("rank").collect()
    assert [(r.domain, r.score, r.rank) for r in back] == [("null", 2.0, 1), ("", None, 2)]
    with pytest.raises(Exception):
        write_tsv(spark.createDataFrame([(1, None, 1.0, 1)], schema), f"{scratch}/u", ["domain"], ("pdate",))


def test_text_round_trip_is_exact(spark):
    root = sample("sf0.01")
    lines = jobs.ranking_tsv_text(spark, root)
    parts = F.split("line", "\t")
    parsed = lines.select(
        "pdate", F.get(parts, 0).alias("domain"), F.get(parts, 1).cast("double").alias("score"),
        F.get(parts, 2).cast("long").alias("rank"),
    )
    ranking = jobs.daily_ranking(spark, root)
    assert sorted(parsed.collect()) == sorted(ranking.collect())


def test_daily_job_writes_every_output_and_refuses_rerun(spark, scratch):
    root = sample("sf0.01")
    out = f"{scratch}/out"
    first = run_daily(spark, 2026, 2, 26, root, out).collect()
    for name in ("candidates", "pairs", "max_volume", "preferences", "fqdn_stats", "sld_stats", "weights",
                 "weighted_ballots", "ranking", "top"):
        assert os.path.isdir(f"{out}/{name}/pdate=20260226"), name
    top_files = _text_files(f"{out}/top/pdate=20260226")
    assert len(top_files) == 1
    ranks = [int(line.split("\t")[2]) for line in open(top_files[0]).read().splitlines()]
    assert ranks == list(range(1, len(first) + 1))
    with pytest.raises(FileExistsError):
        run_daily(spark, 2026, 2, 26, root, out)
    again = run_daily(spark, 2026, 2, 26, root, out, mode="overwrite").collect()
    assert sorted(again) == sorted(first)
    assert spark.read.parquet(f"{out}/preferences").where("pdate = 20260226").count() > 0


def test_missing_slot_folders_mean_no_activity(spark, scratch):
    root = sample("sf0.01")
    copy = f"{scratch}/in"
    for name in ("access", "trends"):
        read_table(spark, root, name).write.parquet(f"{copy}/{name}")
    read_table(spark, root, "interval_access").where("pnum = 0").write.partitionBy("pdate", "pnum").parquet(
        f"{copy}/interval_access"
    )
    ranking = rank_days(spark, copy, f"{scratch}/out", [20260225])
    prefs = spark.read.parquet(f"{scratch}/out/preferences")
    assert prefs.where(F.col("nor_ad") != 1 / 144).count() == 0
    assert ranking.count() > 0


def test_backfill_resumes_after_a_stop(spark, scratch):
    root = sample("sf0.01")
    out = f"{scratch}/bf"
    assert backfill(spark, root, out, stop_after=2) == [20260225, 20260226]
    assert finished_days(spark, out) == [20260225, 20260226]
    partial = backfilled_ranking(spark, out)
    assert {r.pdate for r in partial.select("pdate").distinct().collect()} == {20260225, 20260226}
    assert backfill(spark, root, out) == [20260227, 20260228]
    want = duck(root).execute(RANKING_CHAIN_SQL + "SELECT pdate, domain, score, rank FROM ranking").df()
    assert differences(backfilled_ranking(spark, out).toPandas(), want) == []


def test_an_unfinished_merge_changes_nothing(spark, scratch, monkeypatch):
    log = read_table(spark, sample("sf0.01"), "dns_requests")
    hours = batch_hours(log)[:6]
    apply_batches(spark, log, scratch, hours[:1])
    apply_batches(spark, log, scratch, hours[1:3])
    before = stored_access(spark, scratch).toPandas()

    def stop(*_):
        raise RuntimeError("stopped before the merge was complete")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "write_marker", stop)
        with pytest.raises(RuntimeError):
            apply_batches(spark, log, scratch, hours[3:])
    assert differences(stored_access(spark, scratch).toPandas(), before) == []
    assert apply_batches(spark, log, scratch, hours[3:]) == hours[3:]
    received = log.where(upsert.batch_hour().isin(hours))
    assert differences(stored_access(spark, scratch).toPandas(), rollups.daily_access(received).toPandas()) == []


def test_upsert_equals_rollup_and_ignores_resent_batches(spark, scratch):
    root = sample("sf0.01")
    log = read_table(spark, root, "dns_requests")
    store = f"{scratch}/store"
    hours = batch_hours(log)
    half = len(hours) // 2
    apply_batches(spark, log, store, hours[:half])
    assert apply_batches(spark, log, store, hours[:half]) == []
    # A re-sent batch whose marker was lost must not count rows twice.
    for h in hours[half - 3 : half]:
        os.remove(f"{store}/_applied/hour={h}")
    assert apply_batches(spark, log, store, hours[half - 3 : half]) == hours[half - 3 : half]
    apply_batches(spark, log, store, hours[half:])
    want = duck(root).execute(DAILY_ACCESS_SQL).df()
    assert differences(stored_access(spark, store).toPandas(), want) == []


def test_top_list_is_a_prefix_of_the_ranking(spark):
    root = sample("sf0.01")
    full = jobs.daily_ranking(spark, root)
    top = jobs.daily_top_list(spark, root, n=10)
    rows = top.collect()
    assert [(r.pdate, r.rank) for r in rows] == sorted((r.pdate, r.rank) for r in rows)
    want = full.where("rank <= 10").collect()
    assert sorted((r.pdate, r.domain, r.rank) for r in rows) == sorted((r.pdate, r.domain, r.rank) for r in want)


def test_day_without_candidates_publishes_an_empty_ranking(spark, scratch):
    root = sample("sf0.01")
    got = rank_days(spark, root, f"{scratch}/out", [19990101])
    assert got.count() == 0
    assert got.columns == ["pdate", "domain", "score", "rank"]


def test_overwrite_replaces_a_day_that_has_no_candidates_now(spark, scratch):
    root = sample("sf0.01")
    trends, access, slots = (read_table(spark, root, n) for n in ("trends", "access", "interval_access"))
    days = [20260225, 20260226]
    assert rank_tables(spark, trends, access, slots, f"{scratch}/out", days).where("pdate = 20260225").count() > 0
    later = trends.where("pdate != 20260225")
    again = rank_tables(spark, later, access, slots, f"{scratch}/out", days, mode="overwrite")
    fresh = rank_tables(spark, later, access, slots, f"{scratch}/fresh", days)
    assert again.where("pdate = 20260225").count() == 0
    assert sorted(again.collect()) == sorted(fresh.collect())


def test_overwrite_leaves_no_slot_of_an_earlier_run(spark, scratch):
    rows = [(20240101, n, 1, "www.a.example", "10.0.0.1") for n in (3, 4, 5)] + [(20240102, 7, 1, "www.a.example", "10.0.0.1")]
    schema = "pdate int, pnum int, rtype int, fqdn string, client_ip string"
    write_and_read_days(spark.createDataFrame(rows, schema), f"{scratch}/t", "overwrite", ("pnum",))
    got = write_and_read_days(spark.createDataFrame(rows[:1], schema), f"{scratch}/t", "overwrite", ("pnum",))
    assert sorted((r.pdate, r.pnum) for r in got.collect()) == [(20240101, 3), (20240102, 7)]


def test_command_arguments():
    found = arguments(["2026", "2", "27", "in", "out", "--overwrite"])
    assert (found.year, found.month, found.day, found.in_root, found.out_root) == (2026, 2, 27, "in", "out")
    assert found.overwrite
    with pytest.raises(SystemExit):
        arguments(["2026", "2", "30", "in", "out"])


def test_the_command_ranks_a_day(scratch):
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    start = [submit, "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=4"]
    day = ["2026", "2", "26", sample("sf0.001"), f"{scratch}/out"]
    subprocess.run([*start, os.path.join(ROOT, "rank_day.py"), *day], cwd=scratch, check=True)
    assert _text_files(f"{scratch}/out/ranking/pdate=20260226")


def _ranked(spark, out):
    return sorted(read_tsv(spark, f"{out}/ranking", RANKING_LINE).select("domain", "score", "rank").collect())


def test_a_failed_overwrite_keeps_the_day(spark, scratch, monkeypatch):
    root, out = sample("sf0.001"), f"{scratch}/out"
    run_daily(spark, 2026, 2, 26, root, out)
    before = _ranked(spark, out)

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily, "global_rank", fail)
    with pytest.raises(RuntimeError):
        run_daily(spark, 2026, 2, 26, root, out, mode="overwrite")
    assert before and _ranked(spark, out) == before


def test_a_stop_while_publishing_is_made_good(spark, scratch, monkeypatch):
    out = f"{scratch}/out"
    schema = "pdate int, domain string, score double, rank long"

    def run(name, domain):
        rows = spark.createDataFrame([(1, domain, 1.0, 1)], schema)
        for output in ("ranking", "top"):
            write_tsv(rows, f"{outputs.run_folder(out, name)}/{output}", ["domain", "score", "rank"], ("pdate",))
        outputs.publish(spark, out, name, ["ranking", "top"], [1, 2])

    def shown():
        return [read_tsv(spark, f"{out}/{name}", RANKING_LINE).first().domain for name in ("ranking", "top")]

    run("first", "a.example")
    assert shown() == ["a.example", "a.example"]
    moves, move = [], outputs.move

    def stopping(*args):
        # Stops when the old day is away and the new one not there yet.
        if len(moves) == 5:
            raise RuntimeError("stopped")
        moves.append(args)
        move(*args)

    monkeypatch.setattr(outputs, "move", stopping)
    with pytest.raises(RuntimeError):
        run("second", "b.example")
    monkeypatch.setattr(outputs, "move", move)
    outputs.finish_publishing(spark, out)
    assert shown() == ["b.example", "b.example"]
    assert os.listdir(f"{out}/_replaced/second/top") and not [n for n in os.listdir(f"{out}/_pending") if n[0] != "."]


def test_rollups_of_one_aggregation_equal_those_of_the_log(spark):
    log = read_table(spark, sample("odd"), "dns_requests").cache()
    got = rollups.activity_rollups(rollups.client_activity(log))
    want = rollups.daily_trends(log), rollups.daily_access(log), rollups.interval_activity(log)
    for one, other in zip(got, want):
        other = other.select(one.columns)
        assert one.count() and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_days_are_written_without_another_shuffle(spark, scratch):
    rows = spark.range(400).selectExpr("CAST(20240101 + id % 2 AS INT) AS pdate", "id").repartition(4)
    outputs.write_parquet_days(rows, f"{scratch}/days", "errorifexists")
    for day in (20240101, 20240102):
        assert len([n for n in os.listdir(f"{scratch}/days/pdate={day}") if n.endswith(".parquet")]) == 4
