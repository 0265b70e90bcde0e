"""Token ids of a corpus in compressed files that decode in parallel.

Ids are coded with a range asymmetric numeral system (rANS).  One table of id
frequencies, counted over the whole corpus, serves all blocks.  A block holds
the ids of whole documents; its ids are dealt to interleaved lanes, each with a
coder state of its own, so that a block is coded lane by lane side by side.

A folder of token files holds two Parquet tables:

* ``frequencies``: ``id``, ``share`` - the table; shares are out of 2 ** 20.
* ``blocks``: ``part`` and ``block`` give the order; ``doc_ids`` and
  ``lengths`` say which ids belong to whom; ``words`` is the code;
  ``checkpoints`` are the places (step and word) and lane states from which
  decoding can start; ``crc32`` is that of the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficrank.llm.tokens import END_ID, encoded
from trafficrank.session import materialize, small_batches

SHARE_BITS = 20
LOWEST = np.uint64(1 << 31)
BLOCK_IDS = 1 << 20
LANE_IDS = 512
CHECKPOINT_STEPS = 256

BLOCKS = (
    "part int, block int, doc_ids array<long>, lengths array<long>, words binary, "
    "checkpoints array<struct<step: int, word: long, states: binary>>, crc32 long"
)


class Table:
    """The shares of all ids, and the ranges they take in 0 .. 2 ** 20."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.share = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.uint64)
        self.share[ids] = shares
        self.before = np.cumsum(self.share) - self.share

    @cached_property
    def id_at(self) -> np.ndarray:
        """The id whose range holds each slot."""
        return np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def shares(counts: np.ndarray) -> np.ndarray:
    """Scale counts to whole shares of at least 1 that add up to 2 ** 20."""
    total = 1 << SHARE_BITS
    if len(counts) > total:
        raise ValueError("more different ids than shares")
    found = np.maximum(1, (counts / counts.sum() * (total - len(counts))).astype(np.int64))
    found[np.argmax(counts)] += total - found.sum()
    return found


def encode(ids: np.ndarray, table: Table) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
    """The code words of some ids, and checkpoints in ascending order."""
    lanes = max(1, -(-len(ids) // LANE_IDS))
    states = np.full(lanes, LOWEST, dtype=np.uint64)
    bits = np.uint64(SHARE_BITS)
    written: list[np.ndarray] = []
    marks = []
    for step in range(-(-len(ids) // lanes) - 1, -1, -1):
        now = ids[step * lanes : (step + 1) * lanes]
        share, x = table.share[now], states[: len(now)]
        full = x >= share << np.uint64(63 - SHARE_BITS)
        written.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        turns, rest = np.divmod(x, share)
        states[: len(now)] = (turns << bits) + rest + table.before[now]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, sum(map(len, written)), states.copy()))
    words = np.concatenate([np.zeros(0, "<u4"), *written[::-1]])
    return words, [(step, len(words) - behind, x) for step, behind, x in marks[::-1]]


def decode(
    words: np.ndarray, count: int, checkpoint: tuple[int, int, np.ndarray], table: Table, until: int | None = None
) -> np.ndarray:
    """The ids of a block of ``count`` from a checkpoint up to step ``until``."""
    step, at, states = checkpoint
    states, lanes = states.copy(), len(states)
    last = -(-count // lanes) if until is None else until
    low, bits = np.uint64((1 << SHARE_BITS) - 1), np.uint64(SHARE_BITS)
    found = np.empty(min(last * lanes, count) - step * lanes, dtype="<u4")
    for k in range(last - step):
        x = states[: min(lanes, count - (step + k) * lanes)]
        slots = x & low
        ids = table.id_at[slots]
        found[k * lanes : k * lanes + len(x)] = ids
        x = table.share[ids] * (x >> bits) + slots - table.before[ids]
        empty = np.flatnonzero(x < LOWEST)
        x[empty] = (x[empty] << np.uint64(32)) | words[at : at + len(empty)]
        at += len(empty)
        states[: len(x)] = x
    return found


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents to a new folder, in order of ``doc_id``.

    ``end_id`` follows each document; a null or empty text has it alone.
    Repeated rows are all written.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        nth = 0
        for rows, ids, bounds in encoded(batches, tokenizer, end_id):
            cuts = [0, *(np.flatnonzero(np.diff(bounds[1:] // BLOCK_IDS)) + 1).tolist(), len(bounds) - 1]
            for a, b in zip(cuts, cuts[1:]):
                own = ids[bounds[a] : bounds[b]]
                counts = np.bincount(own)
                values = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "block": pa.array([nth], pa.int32()),
                    "doc_ids": pa.array([rows["doc_id"][a : b].to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(bounds[a : b + 1])], pa.list_(pa.int64())),
                    "ids": pa.array([_planes(own)], pa.binary()),
                    "seen": pa.array([values.astype(np.int32)], pa.list_(pa.int32())),
                    "counts": pa.array([counts[values]], pa.list_(pa.int64())),
                })
                nth += 1

    staged = materialize(ordered.mapInArrow(
        tokenize,
        "part int, block int, doc_ids array<long>, lengths array<long>, ids binary, seen array<int>, counts array<long>",
    ))
    counted = (
        staged.select(F.explode(F.arrays_zip("seen", "counts")).alias("x"))
        .groupBy(F.col("x.seen").alias("id"))
        .agg(F.sum("x.counts").alias("n"))
        .toPandas()
        .sort_values("id")
    )
    ids, share = counted["id"].to_numpy(), shares(counted["n"].to_numpy()) if len(counted) else counted["n"].to_numpy()
    rows = list(zip(ids.tolist(), share.tolist()))
    spark.createDataFrame(rows, "id int, share long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast((ids, share))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(*shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                own = _joined(batch["ids"][k].as_py())
                words, marks = encode(own, table)
                rows = batch.slice(k, 1)
                yield pa.RecordBatch.from_arrays([
                    rows["part"], rows["block"], rows["doc_ids"], rows["lengths"],
                    pa.array([words.tobytes()], pa.binary()),
                    pa.array(
                        [[{"step": s, "word": w, "states": x.astype("<u8").tobytes()} for s, w, x in marks]],
                        pa.list_(pa.struct({"step": pa.int32(), "word": pa.int64(), "states": pa.binary()})),
                    ),
                    pa.array([zlib.crc32(own.tobytes())], pa.int64()),
                ], ["part", "block", "doc_ids", "lengths", "words", "checkpoints", "crc32"])

    with small_batches(spark):
        staged.drop("seen", "counts").mapInArrow(code, BLOCKS).write.parquet(f"{path}/blocks")


def _planes(ids: np.ndarray) -> bytes:
    """Ids with their low bytes first, then their next ones: these pack well."""
    return np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T).tobytes()


def _joined(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode token files, a row for each document written.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.  A block whose ids
    don't have the stored checksum raises an error.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    table = spark.read.schema("id int, share long").parquet(f"{path}/frequencies").toPandas()
    shared = spark.sparkContext.broadcast((table["id"].to_numpy(), table["share"].to_numpy()))

    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("ahead"))
    inside = F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))
    places = sizes.select("part", "block", inside.alias("inside")).join(parts, "part")
    places = places.select("part", "block", (F.col("ahead") + F.col("inside")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(*shared.value)
        for batch in batches:
            for row in (batch.slice(k, 1) for k in range(batch.num_rows)):
                lengths = np.array(row["lengths"][0].as_py(), dtype=np.int64)
                mark = row["checkpoints"][0][0].as_py()
                first = (mark["step"], mark["word"], np.frombuffer(mark["states"], "<u8"))
                words = np.frombuffer(row["words"][0].as_buffer(), "<u4")
                ids = decode(words, int(lengths.sum()), first, table)
                if zlib.crc32(ids.tobytes()) != row["crc32"][0].as_py():
                    raise ValueError(f"block {row['block'][0]} of part {row['part'][0]} is damaged")
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                raw, edges = memoryview(ids.tobytes()), (4 * bounds).tolist()
                columns = {
                    "part": pa.array(np.full(len(lengths), row["part"][0].as_py(), dtype=np.int32)),
                    "block": pa.array(np.full(len(lengths), row["block"][0].as_py(), dtype=np.int32)),
                    "doc_id": row["doc_ids"].flatten(),
                    "inside": pa.array(bounds[:-1]),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(edges, edges[1:])], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = blocks.mapInArrow(run, schema).join(places, ["part", "block"])
    return found.select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
