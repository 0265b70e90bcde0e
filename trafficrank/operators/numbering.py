"""Gapless 1-based positions within groups, for groups of any size.

A window ``row_number().over(partitionBy(g).orderBy(o))`` sorts each group
in one task, so one huge group (one day of a ranking, or a client holding a
third of all rows) lands on a single executor.  ``number_rows`` instead
range-partitions on (group, order) so a large group spreads over many tasks,
materialises the sorted rows with their partition and in-partition offsets,
and adds to each row the number of rows of its group in earlier partitions.
The per-(partition, group) table of offsets has at most
``partitions + groups`` rows and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficrank.session import materialize

_PART = "__part"
_ROW = "__row"
_N = "__n"
_FIRST = "__first"
_SHIFT = "__shift"


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: position 1..n of each row within its ``by`` group,
    following ``order`` (sort expressions).  The order must be total within
    a group for the result to be deterministic."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in by] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.select(
            "*",
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_ROW),
        )
    )
    runs = tagged.groupBy(_PART, *by).agg(
        F.count(F.lit(1)).alias(_N), F.min(_ROW).alias(_FIRST)
    )
    earlier = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        _PART,
        *by,
        (F.coalesce(F.sum(_N).over(earlier), F.lit(0)) - F.col(_FIRST) + 1).alias(_SHIFT),
    )
    joined = tagged.join(F.broadcast(runs), on=[_PART, *by], how="inner")
    return joined.select(*df.columns, (F.col(_ROW) + F.col(_SHIFT)).alias(name))


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Append ``name``: the sum of ``amount`` over the rows of a ``by`` group up to and
    including each row, following ``order``, which must be total within a group.

    Sums run inside range partitions; what earlier partitions hold is added."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *[F.col(c).asc() for c in by], *order)
    tagged = materialize(ranged.withColumn(_PART, F.spark_partition_id()))
    sums = tagged.groupBy(_PART, *by).agg(F.sum(amount).alias(_N))
    earlier = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(_PART, *by, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_SHIFT))
    inside = Window.partitionBy(_PART, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = tagged.withColumn(_FIRST, F.sum(amount).over(inside)).join(F.broadcast(sums), [_PART, *by])
    return joined.select(*df.columns, (F.col(_FIRST) + F.col(_SHIFT)).alias(name))


def window_number(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``row_number`` per group with a window: one task per group, for groups
    known to be small."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
