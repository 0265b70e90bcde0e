"""Publish each day's ranking at midnight and revise it while late rows arrive.

Under ``out_root``:

    runs/run=<id>/                   Parquet, by pdate: what one midnight ranked
    published/<pdate>.<revision>.<midnight>.<id>    an empty file

A revision is visible once its file in ``published`` exists, which is made after its
run is complete.  So a stop at any step leaves all earlier revisions as they were, and
a half-written run is never read.  Nothing is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficrank.functions.time import MICROS_PER_DAY, utc_day_number, utc_pdate
from trafficrank.operators.ranking import daily_stages
from trafficrank.operators.rollups import activity_rollups, client_activity
from trafficrank.params import RankingParams
from trafficrank.schemas import RANKING
from trafficrank.session import list_names, materialize, write_marker
from trafficrank.sources.tables import record_type


def due_revisions(log: DataFrame) -> DataFrame:
    """The revisions that the rows of ``log`` call for: ``pdate``, ``revision`` from 1
    in time order, and ``midnight``, in days since 1970.

    A row counts at the first midnight after both its day and its arrival.
    """
    counted = log.where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
    midnight = F.greatest(utc_day_number("ts"), utc_day_number("received_at")) + 1
    due = counted.select(utc_pdate("ts").alias("pdate"), midnight.alias("midnight")).distinct()
    return due.withColumn("revision", F.row_number().over(Window.partitionBy("pdate").orderBy("midnight")))


def _published(spark: SparkSession, out: str) -> dict[tuple[int, int], tuple[int, str]]:
    """For each day and revision: its midnight and its run."""
    found = (name.split(".") for name in list_names(spark, f"{out}/published"))
    return {(int(day), int(revision)): (int(midnight), run) for day, revision, midnight, run in found}


def publish_revisions(
    spark: SparkSession, log: DataFrame, out_root: str, params: RankingParams = RankingParams(), stop_after: int | None = None
) -> int:
    """Rank every revision that is due and not published yet, midnight by midnight.

    Each midnight ranks only the days with rows received since their last revision,
    from the rows received by then.  ``stop_after`` ends the run after so many
    midnights.  Returns the number of revisions published.
    """
    out = out_root.rstrip("/")
    done = _published(spark, out)
    due: dict[int, list] = {}
    # a few rows for every day of the log
    for row in due_revisions(log).collect():
        if (row.pdate, row.revision) not in done:
            due.setdefault(row.midnight, []).append(row)
    published = 0
    for midnight in sorted(due)[:stop_after]:
        days = [row.pdate for row in due[midnight]]
        received = log.where(utc_pdate("ts").isin(days) & (F.unix_micros("received_at") < midnight * MICROS_PER_DAY))
        # only record types that are ranked
        activity = materialize(client_activity(received.where(record_type(params.rtype))))
        trends, access, intervals = activity_rollups(activity)
        run = uuid.uuid4().hex
        ranking = daily_stages(materialize(trends), access, intervals, params).ranking.select("pdate", "domain", "score", "rank")
        ranking.write.partitionBy("pdate").parquet(f"{out}/runs/run={run}")
        for row in due[midnight]:
            write_marker(spark, f"{out}/published/{row.pdate}.{row.revision}.{midnight}.{run}")
            published += 1
    return published


def revisions(spark: SparkSession, out_root: str) -> DataFrame:
    """All published revisions: pdate, revision, made_at (the midnight), domain, score,
    rank, and latest (whether the day has no later revision)."""
    out = out_root.rstrip("/")
    found = _published(spark, out)
    last = {day: revision for day, revision in sorted(found)}
    rows = [(day, revision, midnight, run, last[day] == revision) for (day, revision), (midnight, run) in found.items()]
    known = spark.createDataFrame(rows, "pdate int, revision int, midnight long, run string, latest boolean")
    schema = f"run string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RANKING)}"
    stored = spark.read.schema(schema).parquet(f"{out}/runs") if rows else spark.createDataFrame([], schema)
    made_at = F.timestamp_micros(F.col("midnight") * MICROS_PER_DAY)
    return stored.join(F.broadcast(known), ["pdate", "run"]).select(
        "pdate", "revision", made_at.alias("made_at"), "domain", "score", "rank", "latest"
    )
