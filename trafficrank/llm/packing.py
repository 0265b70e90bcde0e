"""Training sequences without padding and without borders inside them.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then the binary digits of the rest.  Each
piece is a sequence, and sequences of one length form a bucket from which
batches are drawn.  No sequence holds tokens of two documents, and none needs
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficrank.llm.tokens import END_ID, encoded

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def piece_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The piece lengths of each document, longest first, and their owners."""
    full = tokens // longest
    owners, lengths = [np.repeat(np.arange(len(tokens)), full)], [np.full(full.sum(), longest)]
    size = longest // 2
    while size:
        has = np.flatnonzero(tokens % longest & size)
        owners.append(has)
        lengths.append(np.full(len(has), size))
        size //= 2
    owners, lengths = np.concatenate(owners), np.concatenate(lengths)
    order = np.argsort(owners, kind="stable")
    return lengths[order], owners[order]


def pack(
    docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Cut all documents into sequences of power-of-two lengths.

    Returns a row for each piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (with ``end_id``, which follows each
    text), ``sequence_id``, ``offset`` (always 0, as a piece fills its
    sequence) and, if asked for, ``ids``.  ``length`` is the bucket: write with
    ``partitionBy("length")`` to get one folder for each.

    A null or empty text gives one sequence with the end id.  Repeated rows
    give sequences each.  ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    wanted = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    added = StructType.fromDDL(PIECES + ", ids array<int>" * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, bounds in encoded(batches, tokenizer, end_id):
            tokens = np.diff(bounds)
            lengths, owners = piece_lengths(tokens, longest)
            edges = np.concatenate([[0], np.cumsum(lengths)])
            raw = memoryview(ids.tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
            columns = [
                part["doc_id"].take(pa.array(owners)),
                pa.array(edges[:-1] - bounds[owners]),
                pa.array(lengths.astype(np.int64)),
                pa.array(sums, pa.int64()),
                pa.array(tokens[owners]),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *added.names])

    pieces = wanted.mapInArrow(run, StructType([wanted.schema["doc_id"], *added.fields]))
    return pieces.select(
        *[c for c in pieces.columns if c != "ids"],
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )
