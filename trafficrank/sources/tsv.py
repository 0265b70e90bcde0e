"""Headerless tab-separated text lists: the published ranking format.

Fields are joined with single tabs, with no quoting or escaping; a NULL
number prints as ``null`` and a double in Java's shortest round-trip form (for
example ``1.0E7``).  Text that is NULL or contains a tab, carriage return or
line feed cannot be written and fails the job instead; the text ``null`` is a
name like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficrank.session import list_names

_BREAKS = "[\t\r\n]"


def _field(df: DataFrame, name: str) -> Column:
    text = F.col(name).cast("string")
    if isinstance(df.schema[name].dataType, T.StringType):
        text = F.when(F.col(name).isNull(), F.raise_error(F.lit(f"NULL in text column {name}"))).when(
            F.col(name).rlike(_BREAKS),
            F.raise_error(F.concat(F.lit(f"tab or line break in column {name}: "), F.col(name))),
        ).otherwise(F.col(name))
    return F.coalesce(text, F.lit("null"))


def tsv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """One text line of ``columns`` joined by tabs."""
    return F.concat_ws("\t", *[_field(df, c) for c in columns])


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``columns`` as tab-separated lines under ``path``, one folder per
    value of ``partition_by``.  Rows keep the order they have within each
    task."""
    out = df.select(*partition_by, tsv_line(df, columns).alias("value"))
    writer = out.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_lines(spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Text lines (``value``) of a folder written by ``write_tsv``.  When a
    partitioned folder holds no partition yet (nothing was written), the
    result is empty but still has the partition columns (as integers)."""
    if not partition_by:
        return spark.read.text(path)
    if any(n.startswith(f"{partition_by[0]}=") for n in list_names(spark, path)):
        lines = spark.read.text(path)
        # Folders without files don't count as partitions.
        if set(partition_by) <= set(lines.columns):
            return lines
    return spark.createDataFrame([], ", ".join(["value string"] + [f"{c} int" for c in partition_by]))


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keep_line: bool = False,
    partition_by: tuple[str, ...] = ("pdate",),
) -> DataFrame:
    """Read tab-separated lines into the declared columns (by position).
    Partition folders such as ``pdate=...`` come back as columns; with
    ``keep_line`` the raw text is kept as ``line``."""
    return parse_tsv(read_lines(spark, path, partition_by), schema, keep_line)


def parse_tsv(lines: DataFrame, schema: T.StructType, keep_line: bool = False) -> DataFrame:
    """Split text lines into the declared columns (by position)."""
    parts = F.split(F.col("value"), "\t", -1)
    fields = [
        F.get(parts, i).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.when(F.get(parts, i) != "null", F.get(parts, i)).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    extra = [c for c in lines.columns if c != "value"]
    kept = [F.col("value").alias("line")] if keep_line else []
    return lines.select(*extra, *fields, *kept)


RANKING_LINE = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.LongType()),
    ]
)
