"""Day-partitioned outputs: refuse to replace a day unless asked to, and
replace exactly the days a run writes.

A job with several outputs writes them to a folder of its own run and publishes them
together once all are complete:

    _runs/<run>/<output>/pdate=yyyyMMdd        while the run works
    <output>/pdate=yyyyMMdd                    once it is published
    _replaced/<run>/<output>/pdate=yyyyMMdd    what stood there before

A run that fails leaves the published days as they were.  One that stops while its
folders are moved is named in ``_pending``, and the next run moves the rest first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trafficrank.session import list_names, make_folder, move, path_exists, write_marker
from trafficrank.sources.tsv import write_tsv

OVERWRITE = "overwrite"


def day_folder(path: str, day: int) -> str:
    return f"{path.rstrip('/')}/pdate={int(day)}"


def existing_days(spark: SparkSession, path: str, days: Iterable[int]) -> list[int]:
    """Days among ``days`` that already have a folder under ``path``."""
    return [d for d in days if path_exists(spark, day_folder(path, d))]


def check_free(spark: SparkSession, paths: Iterable[str], days: Iterable[int], mode: str) -> None:
    """Fail before any work when a day's output exists and ``mode`` is not
    overwrite."""
    if mode == OVERWRITE:
        return
    days = list(days)
    for path in paths:
        taken = existing_days(spark, path, days)
        if taken:
            raise FileExistsError(f"output {path} already holds days {taken}; pass mode='overwrite'")


def run_folder(out: str, run: str) -> str:
    return f"{out}/_runs/{run}"


def publish(spark: SparkSession, out: str, run: str, names: Iterable[str], days: Iterable[int]) -> None:
    """Put the finished outputs ``names`` of a run in place of those of ``days``.

    A day without rows gets an empty folder, so that it replaces rows of an earlier run.
    """
    days = list(days)
    for name in names:
        for day in days:
            make_folder(spark, day_folder(f"{run_folder(out, run)}/{name}", day))
    write_marker(spark, f"{out}/_pending/{run}")
    finish_publishing(spark, out)


def finish_publishing(spark: SparkSession, out: str) -> None:
    """Move what complete runs have not moved yet to its place.

    Runs that publish to the same folder must follow one another.
    """
    for run in list_names(spark, f"{out}/_pending"):
        source = run_folder(out, run)
        for name in list_names(spark, source):
            for day in list_names(spark, f"{source}/{name}"):
                if not day.startswith("pdate="):
                    continue
                if path_exists(spark, f"{out}/{name}/{day}"):
                    move(spark, f"{out}/{name}/{day}", f"{out}/_replaced/{run}/{name}/{day}")
                move(spark, f"{source}/{name}/{day}", f"{out}/{name}/{day}")
        move(spark, f"{out}/_pending/{run}", f"{out}/_published/{run}")


def _replace_days(
    df: DataFrame, path: str, days: Iterable[int] | None, extra_partitions: tuple[str, ...] = (), text: bool = False
) -> None:
    """Empty the stored days that an overwriting run stands for, so that no
    partition of an earlier run stays, even where the new one has no rows.

    ``days`` are the days of the run; by default, those present in ``df``."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        return
    if days is None:
        days = [r.pdate for r in df.select("pdate").distinct().collect() if r.pdate is not None]
    rows = df.limit(0).drop("pdate") if not text else spark.createDataFrame([], "value string")
    for day in existing_days(spark, path, days):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if extra_partitions:
            writer = writer.partitionBy(*extra_partitions)
        writer.format("text" if text else "parquet").save(day_folder(path, day))


def write_parquet_days(
    df: DataFrame, path: str, mode: str, extra_partitions: tuple[str, ...] = (), days: Iterable[int] | None = None
) -> None:
    """Write ``df`` partitioned by pdate (and ``extra_partitions``).  With
    overwrite, each of ``days`` (default: the days in ``df``) is replaced as a
    whole; other modes add to the folder.

    With ``extra_partitions``, the rebalance hint lets adaptive execution merge
    small folders, so each gets a few files instead of one per task.  Days are
    few and large: every task writes its part of them, without another shuffle."""
    if mode == OVERWRITE:
        _replace_days(df, path, days, extra_partitions)
    cols = ("pdate", *extra_partitions)
    rows = df.hint("rebalance", *cols) if extra_partitions else df
    rows.write.mode("append").partitionBy(*cols).parquet(path)


def write_tsv_days(df: DataFrame, path: str, columns: list[str], mode: str, days: Iterable[int] | None = None) -> None:
    """Write ``columns`` as tab-separated lines, one folder per day; ``mode``
    and ``days`` as in ``write_parquet_days``."""
    if mode == OVERWRITE:
        _replace_days(df, path, days, text=True)
    write_tsv(df, path, columns, ("pdate",), "append")


def write_and_read_days(
    df: DataFrame, path: str, mode: str, extra_partitions: tuple[str, ...] = (), days: Iterable[int] | None = None
) -> DataFrame:
    """Write ``df`` by day and return the written table, read back with the
    known schema (no footer scan to infer it)."""
    write_parquet_days(df, path, mode, extra_partitions, days)
    return df.sparkSession.read.schema(df.schema).parquet(path)
