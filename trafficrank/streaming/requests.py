"""Streaming ingestion and running aggregates of the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficrank.functions.names import is_valid_name, normal_name
from trafficrank.functions.time import MICROS_PER_SLOT, utc_pdate, utc_slot
from trafficrank.operators.rollups import LOG_COLUMNS
from trafficrank.schemas import DNS_REQUESTS
from trafficrank.session import list_names, path_exists, write_marker

SLOT_LATENESS = "48 hours"
# Record type of the row that ends a finite log; no real record has it.
END_RTYPE = -1


def requests_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Log rows of the Parquet files arriving in ``source``.

    A batch takes all files that have arrived since the last one, so the number of
    batches depends on how often a job runs and not on how many files a busy day has.
    ``files_per_batch`` bounds it, oldest files first."""
    reader = spark.readStream.schema(DNS_REQUESTS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def end_stream(spark: SparkSession, source: str) -> None:
    """Add a last row to ``source``, dated far ahead, once a log is complete.

    It moves the event-time watermark past every open slot, so that
    ``slot_activity`` emits them all.  Requests added later come too late."""
    end = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
    row = (end, end, 0, "", "", None, END_RTYPE, 0)
    spark.createDataFrame([row], DNS_REQUESTS).write.mode("append").parquet(source)


def new_rows(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Store the log rows of a batch that no earlier batch held, and return them.

    Copies of a row carry its arrival time, so the batch is compared with the
    stored rows of its own range of arrival times only; late files lose nothing
    but copies.  Rows are stored under ``batch=<id>/pdate=<day>``; a batch
    replayed after a failure replaces its own folder."""
    spark, root = batch.sparkSession, store.rstrip("/")
    rows = batch.select(*LOG_COLUMNS, F.lit(False).alias("stored")).where(F.col("rtype") != END_RTYPE)
    if any(n.startswith("batch=") and int(n.split("=", 1)[1]) < batch_id for n in list_names(spark, root)):
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        seen = spark.read.schema(_STORED).parquet(root).where(F.col("batch") < batch_id)
        seen = seen.where(F.col("received_at").between(first, last))
        rows = rows.union(seen.select(*LOG_COLUMNS, F.lit(True)))
    # Copies in the batch and stored ones go in the same shuffle.  Few rows have copies, so
    # counting them before it would only fill the memory.
    rows = rows.repartition(*LOG_COLUMNS)
    rows = rows.groupBy(*LOG_COLUMNS).agg(F.max("stored").alias("stored")).where(~F.col("stored")).drop("stored")
    rows = rows.withColumn("pdate", utc_pdate("ts"))
    folder = f"{root}/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy("pdate").parquet(folder)
    return spark.read.schema(T.StructType(_STORED.fields[:-1])).parquet(folder).select(*LOG_COLUMNS)


_STORED = T.StructType(
    DNS_REQUESTS.fields + [T.StructField("pdate", T.IntegerType()), T.StructField("batch", T.LongType())]
)


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
    return query


def ingest_requests(stream: DataFrame, out: str, checkpoint: str, wait: bool = True):
    """Add the distinct log rows to a Parquet table in folders of batches and
    UTC days of ``ts``.  A restart from ``checkpoint`` neither loses nor
    repeats rows."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: new_rows(batch, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """The rows written by ``ingest_requests``, with the log's columns."""
    return spark.read.schema(_STORED).parquet(out).select(*LOG_COLUMNS)


def slot_activity(
    stream: DataFrame, out: str, checkpoint: str, lateness: str = SLOT_LATENESS, wait: bool = True
):
    """Ten-minute activity rows, each emitted once the event-time watermark
    passes the slot's end plus ``lateness``; rows of closed slots come too late.

    Most rows of the last days belong to open slots, too many for the memory of
    the executors, so they wait in files.  Under ``out``:

        open/batch=<id>/          the rows of a batch
        closed/batch=<id>/        the slots that ended with it
        watermark/<id>.<micros>   an empty file: slots before this time are closed
    """
    root = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")
        marks = [tuple(map(int, name.split("."))) for name in list_names(spark, f"{root}/watermark")]
        start = max((micros for earlier, micros in marks if earlier < batch_id), default=None)
        rows = spark.read.schema(_OPEN_SCHEMA).parquet(f"{root}/open")
        latest = F.unix_micros(F.max("ts") - F.expr(f"INTERVAL '{lateness}'"))
        (passed,) = rows.where(F.col("batch") == batch_id).agg(latest).first()
        if passed is None:
            return
        end = passed // MICROS_PER_SLOT * MICROS_PER_SLOT
        if start is not None:
            end = max(start, end)
            rows = rows.where(F.col("ts") >= F.timestamp_micros(F.lit(start)))
        ended = rows.where((F.col("batch") <= batch_id) & (F.col("ts") < F.timestamp_micros(F.lit(end))))
        slots = ended.select(utc_pdate("ts").alias("pdate"), utc_slot("ts").alias("pnum"), "rtype", "fqdn", "client_ip")
        slots = slots.repartition("pdate", "fqdn", "client_ip").distinct()
        slots.write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
        write_marker(spark, f"{root}/watermark/{batch_id}.{end}")

    rows = stream.where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
    query = (
        rows.select("ts", "rtype", "fqdn", "client_ip")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


_OPEN_SCHEMA = "ts timestamp, rtype int, fqdn string, client_ip string, batch long"
_SLOTS_SCHEMA = "pdate int, pnum int, rtype int, fqdn string, client_ip string"


def closed_slots(spark: SparkSession, out: str) -> DataFrame:
    """Slots the stream has emitted so far; all of them after ``end_stream``.
    Columns: pdate, pnum, rtype, fqdn, client_ip."""
    closed = f"{out.rstrip('/')}/closed"
    if not path_exists(spark, closed):
        return spark.createDataFrame([], _SLOTS_SCHEMA)
    found = spark.read.schema(_SLOTS_SCHEMA).parquet(closed).where(F.col("rtype") != END_RTYPE)
    return found.select("pdate", "pnum", "rtype", "fqdn", "client_ip")


def _store_state(spark: SparkSession, store: str) -> tuple[list[int], int | None]:
    """Batch ids written so far and the newest complete compacted base."""
    names = list_names(spark, store)
    batches = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))
    bases = sorted(
        (int(n.split("=", 1)[1]) for n in names if n.startswith("base=")),
        reverse=True,
    )
    base = next((b for b in bases if path_exists(spark, f"{store.rstrip('/')}/base={b}/_SUCCESS")), None)
    return batches, base


def _partials(spark: SparkSession, store: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest compacted base plus every later per-batch partial, those of the
    batches ``before`` one if given."""
    batches, base = _store_state(spark, store)
    batches = [b for b in batches if before is None or b < before]
    root = store.rstrip("/")
    paths = [f"{root}/base={base}"] if base is not None else []
    paths += [f"{root}/batch={b}" for b in batches if base is None or b > base]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def _compact(spark: SparkSession, store: str, schema: str, fold) -> int | None:
    """Fold the current partials into a new base named after the newest
    batch.  Nothing is deleted: readers switch to the new base once its
    write has committed (its _SUCCESS marker exists), and ignore the
    batches it covers.  Returns the new base id, or None when there was
    nothing new."""
    batches, base = _store_state(spark, store)
    newer = [b for b in batches if base is None or b > base]
    if not newer:
        return None
    partials = _partials(spark, store, schema)
    fold(partials).write.mode("overwrite").parquet(f"{store.rstrip('/')}/base={max(newer)}")
    return max(newer)


def _per_batch(store: str, build, distinct: bool = False):
    """foreachBatch writer: the batch's partial result goes to its own
    folder, replaced whole if the batch is replayed after a failure.  With
    ``distinct``, only rows that no earlier batch held are counted; these are
    kept under ``<store>/rows``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if distinct:
            batch = new_rows(batch, batch_id, f"{store.rstrip('/')}/rows")
        build(batch).write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch_id}")

    return write


def daily_counts(stream: DataFrame, store: str, checkpoint: str, rtype: int | None = 1, wait: bool = True):
    """Running requests per day, name and client, kept as per-batch partial
    sums; ``current_daily_counts`` folds them into per-name totals."""
    rows = stream.where(F.col("client_ip").isNotNull() & F.col("request_cnt").isNotNull())
    if rtype is not None:
        rows = rows.where(F.col("rtype") == rtype)
    def build(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_pdate("ts").alias("pdate"), "fqdn", "client_ip").agg(
            F.sum("request_cnt").alias("requests")
        )

    query = (
        rows.writeStream.foreachBatch(_per_batch(store, build, distinct=True))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


_COUNTS_SCHEMA = "pdate int, fqdn string, client_ip string, requests bigint"


def _fold_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("pdate", "fqdn", "client_ip").agg(F.sum("requests").alias("requests"))


def compact_daily_counts(spark: SparkSession, store: str) -> int | None:
    """Fold the per-batch partial sums of ``daily_counts`` into one base."""
    return _compact(spark, store, _COUNTS_SCHEMA, _fold_counts)


def current_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per day and name: requests and distinct clients so far.
    Columns: pdate, fqdn, requests, clients."""
    partials = _partials(spark, store, _COUNTS_SCHEMA)
    if partials is None:
        return spark.createDataFrame([], "pdate int, fqdn string, requests bigint, clients bigint")
    per_client = _fold_counts(partials)
    return per_client.groupBy("pdate", "fqdn").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients")
    )


def first_seen(stream: DataFrame, store: str, checkpoint: str, wait: bool = True):
    """Track, per valid normal name, its earliest request, arrival and
    client.  ``store`` is the set of seen names and survives restarts; each
    batch is compared with it and adds the names that are new or have an
    earlier request or arrival."""
    named = stream.withColumn("domain", normal_name("fqdn")).where(is_valid_name("domain"))
    rows = named.select(
        "domain",
        F.col("ts").alias("first_seen"),
        F.col("received_at").alias("first_received"),
        F.struct("ts", F.col("client_ip").isNull().alias("no_client"), "client_ip").alias("first"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        found = _fold_firsts(batch)
        seen = _partials(batch.sparkSession, store, _FIRSTS_SCHEMA, before=batch_id)
        if seen is not None:
            seen = _fold_firsts(seen).select("domain", *[F.col(c).alias(f"seen_{c}") for c in _FIRSTS])
            earlier = [F.col(c) < F.col(f"seen_{c}") for c in _FIRSTS]
            news = F.col("seen_first").isNull() | earlier[0] | earlier[1] | earlier[2]
            found = found.join(seen, "domain", "left").where(news).select("domain", *_FIRSTS)
        found.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch_id}")

    query = (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


_FIRSTS = ["first_seen", "first_received", "first"]
_FIRSTS_SCHEMA = (
    "domain string, first_seen timestamp, first_received timestamp, "
    "first struct<ts: timestamp, no_client: boolean, client_ip: string>"
)


def _fold_firsts(updates: DataFrame) -> DataFrame:
    return updates.groupBy("domain").agg(
        F.min("first_seen").alias("first_seen"),
        F.min("first_received").alias("first_received"),
        F.min("first").alias("first"),
    )


def compact_first_seen(spark: SparkSession, store: str) -> int | None:
    """Fold the per-batch updates of ``first_seen`` into one base."""
    return _compact(spark, store, _FIRSTS_SCHEMA, _fold_firsts)


def current_first_seen(spark: SparkSession, store: str) -> DataFrame:
    """Columns: domain, first_seen, first_received, first_client."""
    updates = _partials(spark, store, _FIRSTS_SCHEMA)
    if updates is None:
        return spark.createDataFrame(
            [], "domain string, first_seen timestamp, first_received timestamp, first_client string"
        )
    best = _fold_firsts(updates)
    return best.select("domain", "first_seen", "first_received", F.col("first.client_ip").alias("first_client"))


def request_rate(stream: DataFrame, store: str, checkpoint: str, wait: bool = True):
    """Requests per ten-minute window (aligned to UTC midnight) and record
    type, kept as per-batch partial sums per client."""
    def build(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("ts", "10 minutes").start.alias("window_start"), "rtype", "client_ip").agg(
            F.sum("request_cnt").alias("requests"), F.count(F.lit(1)).alias("rows")
        )

    query = (
        stream.writeStream.foreachBatch(_per_batch(store, build, distinct=True))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


_RATE_SCHEMA = "window_start timestamp, rtype int, client_ip string, requests bigint, rows bigint"


def _fold_rate(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "rtype", "client_ip").agg(
        F.sum("requests").alias("requests"), F.sum("rows").alias("rows")
    )


def compact_request_rate(spark: SparkSession, store: str) -> int | None:
    """Fold the per-batch partials of ``request_rate`` into one base."""
    return _compact(spark, store, _RATE_SCHEMA, _fold_rate)


def current_request_rate(spark: SparkSession, store: str) -> DataFrame:
    """Columns: window_start, rtype, requests, row_count, clients."""
    partials = _partials(spark, store, _RATE_SCHEMA)
    if partials is None:
        return spark.createDataFrame(
            [], "window_start timestamp, rtype int, requests bigint, row_count bigint, clients bigint"
        )
    return partials.groupBy("window_start", "rtype").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests"),
        F.sum("rows").cast("long").alias("row_count"),
        F.count_distinct("client_ip").alias("clients"),
    )
