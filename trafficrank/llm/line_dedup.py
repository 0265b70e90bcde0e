"""Remove lines that many sites share: menus, notices, licence lines.

How far a line spreads is the number of distinct sites that carry it.  One
HyperLogLog sketch per line counts them; sketches merge in the aggregation, so
a line on every site costs no more than a rare one.  Where the estimate lies
near the limit, the sites are counted exactly.

A page that was copied to many sites takes its own lines there.  So a line must
also be part of as many different texts, counted in the same way.  Texts are told
apart by one of their other lines, drawn by a hash so that long lines are likelier:
copies agree on it, also if each has a line of its own; pages that share no more than
a notice don't.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from hashlib import blake2b
from heapq import nsmallest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trafficrank.session import materialize

SKETCH_BITS = 12
_BLANKS = str.maketrans("\t\r\x0b\f", "    ")


def _hash(line: str) -> int:
    return int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "little", signed=True)


def _chance(line: tuple[str, int]) -> tuple[float, int]:
    """Where a line and its hash come in a draw weighted by length."""
    return -math.log(((line[1] & 0x3FFFFFFF) + 1) / (1 << 30)) / len(line[0]), line[1]


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, around, places, hashes = (array(kind) for kind in "lqiq")
        for k in range(batch.num_rows):
            text = batch["text"][k].as_py() or ""
            lines = [line.strip(" ") for line in text.lower().translate(_BLANKS).split("\n")]
            known = {line: _hash(line) for line in lines if line}
            first, second = (*(h for _, h in nsmallest(2, known.items(), key=_chance)), 0, 0)[:2]
            for place, line in enumerate(lines):
                if line:
                    owners.append(k)
                    places.append(place)
                    hashes.append(known[line])
                    around.append(second if known[line] == first else first)
        rows = pa.array(np.asarray(owners))
        columns = [batch["doc_id"].take(rows), batch["site"].take(rows), *(pa.array(np.asarray(x)) for x in (around, places, hashes))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "site", "text", "place", "line"])


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """A row for each line with more than blanks: where it is, its hash, and the hash
    of the line that stands for the text around it (0 if there is no other)."""
    rows = docs.select(
        "doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.col("text").cast("string").alias("text")
    )
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_line_rows, f"doc_id {doc_id}, site string, text long, place int, line long")


def _estimate(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS)))


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, margin: float = 0.1) -> DataFrame:
    """``line`` (hash), ``sites`` and ``texts`` of the lines on at least
    ``min_sites`` sites; ``texts`` is how many different texts hold the line.

    Estimates within the share ``margin`` of the limit, more than five standard
    errors of the sketch, are replaced by exact counts.
    """
    return _spread(materialize(_lines(docs, site)), min_sites, margin)


def _spread(lines: DataFrame, min_sites: int, margin: float = 0.1) -> DataFrame:
    edge = max(1.0, margin * min_sites)
    estimated = lines.groupBy("line").agg(_estimate("site").alias("sites"), _estimate("text").alias("texts"))
    estimated = estimated.filter(F.col("sites") >= min_sites - edge)
    near = F.least(F.abs(F.col("sites") - min_sites), F.abs(F.col("texts") - min_sites)) <= edge
    exact = lines.join(estimated.filter(near).select("line"), "line").groupBy("line")
    exact = exact.agg(F.count_distinct("site").alias("sites"), F.count_distinct("text").alias("texts"))
    return estimated.filter(~near).unionByName(exact.filter(F.col("sites") >= min_sites))


@F.pandas_udf(StringType())
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts without the lines at the given places; as they are without places."""
    for texts, places in batches:
        kept = []
        for text, place in zip(texts, places):
            if place is not None:
                gone = set(place)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            kept.append(text)
        yield pd.Series(kept, dtype=object)


def remove_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    Lines are compared trimmed and in lower case; blank lines stay.  Adds
    ``removed_lines``, a count.  A line goes from every document, however much
    of it that is, if at least ``min_sites`` different texts hold it.  Copies of
    a page are one text, so they keep what only they share; copies that were
    changed are different texts.

    Null and empty texts stay as they are; documents without a site count as
    those of one more site.  Every row gives one row.  Rows are told apart by
    ``doc_id``; those without one stay unchanged.
    """
    # Cutting texts into lines costs the most, and the lines are read three times.
    lines = materialize(_lines(docs, site))
    found = (
        lines.join(_spread(lines, min_sites).filter(F.col("texts") >= min_sites).select("line"), "line")
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("__places"))
    )
    kept: list[Column] = [F.col(c) for c in docs.columns if c not in ("text", "removed_lines")]
    return docs.join(found, "doc_id", "left").select(
        *kept,
        _without("text", "__places").alias("text"),
        F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("removed_lines"),
    )
