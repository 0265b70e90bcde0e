"""Phrases whose words keep together, found by dynamic itemset counting.

The documents are dealt into a few shards, which are scanned in a circle.  All
single words count from the first scan on.  A longer phrase joins in once both
phrases that lack its first or its last word are known to be frequent, and counts
for exactly one full circle, wherever it began.  So several lengths are counted in
the same scan, and long phrases made of rare words are never counted.

Tasks learn what is frequent from ``reached``, a table of fixed size that gives
the scan after which a slot of phrase hashes was frequent.  Phrases that share a
slot join in together; that costs counting, never a result.  A last scan counts the
phrases that may be frequent once more, now by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficrank.llm.texts import LOWER, Texts, hash_spans, mixed, ranges, slices, word_spans
from trafficrank.session import fresh_folder, materialize

NEVER = 10_000
SLICE_BYTES = 8 << 20
FINER = 4  # more bits for the slots of the last scan, so that few other phrases share them
NO_LANGUAGE = "und"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True
_FACTOR = np.uint64(0x5851F42D4C957F2D)


class Phrases:
    """The phrases of some documents: keys by length, and which words they span."""

    def __init__(self, texts: Texts, languages: pa.Array):
        self.data = LOWER[texts.data]
        self.starts, self.ends = word_spans(texts, _SEPARATORS)
        documents = np.searchsorted(texts.offsets, self.starts, side="right") - 1
        names = languages.dictionary_encode()
        self.names = names.dictionary.to_pylist()
        self.language = names.indices.to_numpy(zero_copy_only=False)[documents]
        coded = np.array([int.from_bytes(name.encode(), "little") % ((1 << 61) - 1) for name in self.names], dtype=np.uint64)
        self.words = hash_spans(self.data, self.starts, self.ends)
        if len(self.words):
            self.words = mixed(self.words ^ mixed(coded)[self.language])
        pieces = np.cumsum(_BREAKS[texts.data[: texts.size]], dtype=np.int32)
        piece = pieces[self.starts] if len(self.starts) else np.zeros(0, np.int32)
        self.joined = (piece[1:] == piece[:-1]) & (documents[1:] == documents[:-1])

    def lengths(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: keys by first word, and whether a phrase stands there."""
        keys, stands = self.words, np.ones(len(self.words), dtype=bool)
        for length in range(1, most + 1):
            yield length, keys, stands
            count = max(len(keys) - 1, 0)
            stands = stands[:count] & self.joined[length - 1 :][:count]
            keys = mixed(keys[:count] * _FACTOR + self.words[length:])

    def written(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases from the given words on, with one blank between words."""
        words = (first[:, None] + np.arange(length)).ravel()
        sizes = self.ends[words] - self.starts[words] + 1
        data = self.data[ranges(self.starts[words], sizes)]
        ends = np.cumsum(sizes)
        data[ends - 1] = 0x20
        # the blank after the last word belongs to no phrase
        kept = np.ones(len(data), dtype=bool)
        kept[ends[length - 1 :: length] - 1] = False
        offsets = np.concatenate([[0], np.cumsum(sizes.reshape(-1, length).sum(axis=1) - 1)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data[kept]))


def _over_phrases(docs: DataFrame, schema: str, make: Callable[[Phrases], Iterator[pa.RecordBatch]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text", SLICE_BYTES):
            yield from make(Phrases(texts, part["lang"]))
        pa.default_memory_pool().release_unused()

    return docs.select("lang", "text").mapInArrow(run, schema)


def _count(docs: DataFrame, reached: np.ndarray, scan: int, shards: int, most_words: int) -> DataFrame:
    """Occurrences of every phrase that counts in this scan.

    ``began`` is the scan with which the phrase joined in.
    """
    shift = np.uint64(64 - (len(reached).bit_length() - 1))
    shared = docs.sparkSession.sparkContext.broadcast(reached)

    def make(phrases: Phrases) -> Iterator[pa.RecordBatch]:
        table, known = shared.value, None
        for length, keys, stands in phrases.lengths(most_words):
            if length == 1:
                began = np.zeros(len(keys), dtype=np.int16)
            else:
                began = np.maximum(known[1:], known[:-1]) + np.int16(1)
            if length < most_words:
                known = table[(keys >> shift).astype(np.int64)]
            at = np.flatnonzero(stands & (began <= scan) & (scan < began + shards))
            found, first, n = np.unique(keys[at], return_index=True, return_counts=True)
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.view(np.int64)),
                        pa.array(np.full(len(found), length, dtype=np.int8)),
                        pa.array(began[at[first]]),
                        pa.array(n.astype(np.int64)),
                    ],
                    ["key", "length", "began", "n"],
                )

    counted = _over_phrases(docs, "key long, length byte, began short, n long", make)
    return counted.groupBy("key", "length", "began").agg(F.sum("n").alias("n"))


def _slots(phrases: DataFrame, bits: int, skipped: int = 0) -> np.ndarray:
    """Which of the 2^bits slots hold the keys; at most 2^bits / 8 bytes arrive.

    A slot is ``bits`` bits of the key, after the first ``skipped`` ones.
    """
    slot = F.shiftrightunsigned(F.shiftleft("key", skipped), 64 - bits)
    rows = (
        phrases.select(F.bitmap_bucket_number(slot + 1).alias("bucket"), F.bitmap_bit_position(slot + 1).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        .collect()
    )
    size = 4096 * 8
    marked = np.zeros(max(1 << bits, size), dtype=bool)
    for row in rows:
        marked[(row.bucket - 1) * size :][:size] = np.unpackbits(np.frombuffer(row.bitmap, np.uint8), bitorder="little")
    return marked[: 1 << bits]


def frequent_phrases(
    docs: DataFrame, most_words: int = 4, least: int = 30, shards: int = 4, slot_bits: int = 22
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that occur ``least`` times or more
    within one language, and the number of words of each language.

    The first table has ``lang``, ``phrase`` (words joined by one blank),
    ``length`` in words and ``f``, how often it occurs, overlaps included; the
    second ``lang`` and ``n``.  ``docs`` needs ``text`` and ``lang``; other columns
    aren't read.  A-Z count as a-z.  Phrases don't cross ``. , ; : ! ?`` or line
    breaks.  A null text is empty, and a null language is ``und``.  More ``shards`` start long phrases
    earlier, with more and smaller scans.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "phrases")
    wanted = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    dealt = wanted.withColumn("shard", F.monotonically_increasing_id() % shards)
    dealt.write.option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/shards")
    stored = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")

    # what is frequent in all shards has its fair share in one at least
    share = -(-least // shards)
    reached = np.full(1 << slot_bits, NEVER, dtype=np.int16)
    counts: list[DataFrame] = []
    scan, last = 0, 0
    while scan < last + shards:
        shard = stored.filter(F.col("shard") == scan % shards)
        counts.append(materialize(_count(shard, reached, scan, shards, most_words).filter(F.col("n") >= share)))
        so_far = _sums(counts[-shards:], share, shards)
        ended = (F.col("began") == scan - shards + 1) & (F.col("at_most") >= least)
        frequent = so_far.filter((F.col("at_least") >= least) | ended).filter(F.col("length") < most_words)
        new = _slots(frequent, slot_bits) & (reached == NEVER)
        scan += 1
        if new.any():
            reached[new] = scan - 1
            last = scan
    possible = _sums(counts, share, shards).filter(F.col("at_most") >= least)
    return _exact(stored, possible, slot_bits + FINER, most_words, least)


def _sums(counts: list[DataFrame], share: int, shards: int) -> DataFrame:
    """Bounds of how often each phrase occurs, from the shards where it has a share."""
    rows = reduce(DataFrame.union, counts)
    unseen = (share - 1) * (shards - F.count("*"))
    return rows.groupBy("key", "length", "began").agg(
        F.sum("n").alias("at_least"), (F.sum("n") + unseen).alias("at_most")
    )


def _exact(
    stored: DataFrame, possible: DataFrame, bits: int, most_words: int, least: int
) -> tuple[DataFrame, DataFrame]:
    """Texts and exact counts of the possible phrases, and the words of each language."""
    possible = materialize(possible.select("key"))
    marks = [np.packbits(_slots(possible, bits, skipped), bitorder="little") for skipped in (0, bits)]
    shared = stored.sparkSession.sparkContext.broadcast(marks)

    def make(phrases: Phrases) -> Iterator[pa.RecordBatch]:
        names = pa.array(phrases.names, pa.string())
        fields = ["lang", "phrase", "length", "f"]
        for length, keys, stands in phrases.lengths(most_words):
            at = np.flatnonzero(stands)
            for marked, skipped in zip(shared.value, (0, bits)):
                slot = keys[at] << np.uint64(skipped) >> np.uint64(64 - bits)
                at = at[marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
            found, first, n = np.unique(keys[at], return_index=True, return_counts=True)
            first = at[first]
            if len(first):
                language = names.take(pa.array(phrases.language[first]))
                sizes = pa.array(np.full(len(first), length, dtype=np.int32))
                columns = [language, phrases.written(first, length), sizes, pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, fields)
        n = np.bincount(phrases.language, minlength=len(names)).astype(np.int64)
        columns = [names, pa.nulls(len(n), pa.string()), pa.array(np.zeros(len(n), dtype=np.int32)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, fields)

    seen = _over_phrases(stored, "lang string, phrase string, length int, f long", make)
    seen = seen.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))
    seen = materialize(seen.filter((F.col("f") >= least) | ((F.col("length") == 0) & (F.col("f") > 0))))
    return seen.filter("length > 0"), seen.filter("length = 0").select("lang", F.col("f").alias("n"))


def _part(first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, most: int = 2000, least: int = 30, inside: int = 80, **options) -> DataFrame:
    """The ``most`` phrases of two to four words that keep together best, by language.

    A phrase that occurs ``a`` times can be cut after any word into parts that
    occur ``l`` and ``r`` times; its ``score`` is floor(2000000 a / (l + r)) of the
    lowest-scoring cut, the first of equals.  Phrases that lie inside a longer one
    which occurs ``inside`` percent as often or more are left out.  Returns
    ``lang``, ``rank`` from 1 by score, ``a`` and phrase, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.  Languages without such
    a phrase have no row.  Texts, nulls and ``options``: see ``frequent_phrases``.
    """
    frequent, sizes = frequent_phrases(docs, least=least, **options)
    candidates = frequent.filter("length > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns(
        {"head": _part(1, F.col("cut")), "tail": _part(F.col("cut") + 1, F.col("length") - F.col("cut"))}
    )
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    shorter = candidates.filter("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    shorter = shorter.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    longer = shorter.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    covered = F.expr(f"cast(around as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {inside}")
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )
