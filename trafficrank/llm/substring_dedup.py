"""Remove passages that also stand earlier in the corpus, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.
Sorting the suffixes of the corpus would show these strings, but holding or
shuffling every suffix would take many times the corpus.  Only equality matters
here, not order.  So no suffix is sorted and none gets a rank: strings are grouped
by 64-bit hashes, around a sample of positions that covers all of them:

* The cover sample is chosen by content: of the ``GRAM``-byte grams inside a
  string, the one with the smallest hash is its *anchor*.  Equal strings have
  equal anchors at the same distance, so each falls into the group of its anchor,
  and one position in about 35 is sampled.
* Neighbouring strings with one anchor form a *run*.  A run is named by the hash
  of all its bytes: equal names settle the ties of all its strings at once.
* Anchors with several different runs are left.  Their runs are cut into pieces of
  ``PIECE`` strings and settled in the same way: pieces whose common bytes no other
  piece has are done.  What still stays open is settled string by string.

Of equal names, the earliest place stays and all others are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.texts import Texts, hash_spans, mixed, ranges, slices
from trafficrank.session import materialize

GRAM = 32
PIECE = 8
#: Positions handled at once; a longer document is cut into blocks of this size.
BLOCK = 4 << 20
_PLACE_BITS = 23
#: What tells texts apart: ``version`` is 0, or a hash of the text where others share its id.
ID = ["doc_id", "version"]


def _anchors(data: np.ndarray, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string at each of ``count`` positions, and all gram hashes."""
    grams = count + length - GRAM
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    hashes = eights[:grams] * np.uint64(0x9E3779B97F4A7C15)
    hashes += eights[8 : 8 + grams] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes += eights[16 : 16 + grams] * np.uint64(0x165667B19E3779F9)
    hashes += eights[24 : 24 + grams] * np.uint64(0x27D4EB2F165667C5)
    hashes = mixed(hashes)
    # the smallest hash wins, of equal ones the leftmost
    places = np.uint64((1 << _PLACE_BITS) - 1)
    lowest = hashes & ~places | np.arange(grams, dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return (lowest & places).astype(np.int64), hashes


def _place(start: np.ndarray, anchor: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` strings from ``start`` on, with the anchor so far behind it."""
    return start << 14 | anchor << 7 | count


def _runs(texts: Texts, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, place, anchor and name of every run."""
    for block in range(0, texts.size, BLOCK):
        last = min(block + BLOCK, texts.size - length + 1)
        if last <= block:
            break
        data = np.concatenate([texts.data[block : last + length + 8], np.zeros(8, np.uint8)])
        places, hashes = _anchors(data, last - block, length)
        begin = np.clip(texts.offsets[:-1], block, last)
        end = np.clip(texts.offsets[1:] - length + 1, begin, last)
        strings = ranges(begin - block, end - begin)
        owners = np.repeat(np.arange(len(texts)), end - begin)
        at = places[strings]
        heads = np.flatnonzero(np.diff(at, prepend=-1))
        count = np.diff(np.append(heads, len(at)))
        start = strings[heads]
        name = hash_spans(data, start, start + count + length - 1)
        inside = start + block - texts.offsets[owners[heads]]
        yield owners[heads], _place(inside, at[heads] - start, count), hashes[at[heads]], name


def _pieces(texts: Texts, places: pa.ListArray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Cut runs into pieces of up to ``width`` strings, aligned to the anchor.

    Returns what ``_runs`` does, with the bytes that all strings of a full piece
    have in common in place of the anchor.
    """
    flat = places.flatten().to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy(zero_copy_only=False))
    start, count = texts.offsets[owners] + (flat >> 14), flat & 127
    anchor = np.repeat(start + (flat >> 7 & 127), count)
    strings, run = ranges(start, count), np.repeat(np.arange(len(flat)), count)
    step = (anchor - strings) // width
    heads = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 0))
    begin, anchor, owners = strings[heads], anchor[heads], owners[run[heads]]
    count = np.diff(np.append(heads, len(strings)))
    common = anchor - width * step[heads]
    return (
        owners,
        _place(begin - texts.offsets[owners], anchor - begin, count),
        hash_spans(texts.data, common, common + length - width + 1),
        hash_spans(texts.data, begin, begin + count + length - 1),
    )


def _with_versions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``text``."""
    hashed = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.min(hashed).alias("low"), F.max(hashed).alias("high")).filter("low != high")
    # Stored, so that its size is known and the texts need no shuffle to meet a short list.
    several = materialize(several.select("doc_id", F.lit(True).alias("shared")))
    version = F.when(F.col("shared"), hashed).otherwise(0).alias("version")
    return docs.select("doc_id", "text").join(several, "doc_id", "left").select("doc_id", version, "text")


def _rows(docs: DataFrame, length: int, width: int | None, only_common: bool = False) -> DataFrame:
    """``common``, ``name``, ``doc_id`` and ``place`` of all runs, or of the pieces
    of ``width`` strings of the runs in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = [_pieces(texts, part["places"], length, width)] if width else _runs(texts, length)
            for owners, place, common, name in found:
                made = {"common": pa.array(common.view(np.int64))}
                if not only_common:
                    made["name"] = pa.array(name.view(np.int64))
                    made["doc_id"] = part["doc_id"].take(pa.array(owners)).cast(pa.int64())
                    made["version"] = part["version"].take(pa.array(owners))
                    made["place"] = pa.array(place)
                yield pa.RecordBatch.from_pydict(made)

    columns = [*ID, "text", *["places"] * bool(width)]
    made = "common long" + ", name long, doc_id long, version long, place long" * (not only_common)
    return docs.select(columns).mapInArrow(run, made)


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places with the name of an earlier one, and places that are still open:
    the first of each name, where others share only the common bytes."""
    first = rows.groupBy("common", "name").agg(F.min(F.struct(*ID, "place")).alias("first"), F.count("*").alias("n"))
    later = rows.join(first.filter("n > 1").select("common", "name", "first"), ["common", "name"])
    later = later.filter(F.struct(*ID, "place") > F.col("first")).select(*ID, "place")
    several = first.groupBy("common").count().filter("count > 1").select("common")
    return later, first.join(several, "common").select("first.*")


def _by_document(places: DataFrame) -> DataFrame:
    """The places of each document, stored, so that what was shuffled to find them is
    gone before the next step."""
    return materialize(places.groupBy(*ID).agg(F.collect_list("place").alias("places")))


def repeated_places(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``version`` and ``places`` of the strings that also start earlier.

    A place holds a start in bytes (from bit 14 on) and how many strings from there
    on are meant (the lowest 7 bits).  "Earlier" means a smaller ``doc_id``, or a
    smaller start in the same document.
    """
    anchors = _rows(docs, length, None, only_common=True).groupBy("common").count().filter("count > 1")
    runs = materialize(_rows(docs, length, None).join(anchors.select("common"), "common"))
    later, open_runs = _settle(runs)
    found = [_by_document(later)]
    texts = materialize(docs.select(*ID, "text").join(_by_document(open_runs), ID))
    later, open_pieces = _settle(materialize(_rows(texts, length, PIECE)))
    found.append(_by_document(later))
    strings = _rows(texts.drop("places").join(_by_document(open_pieces), ID), length, 1)
    later, _ = _settle(materialize(strings))
    found.append(_by_document(later))
    parts = found[0].unionByName(found[1]).unionByName(found[2])
    return materialize(parts.groupBy(*ID).agg(F.flatten(F.collect_list("places")).alias("places")))


def remove_repeats(docs: DataFrame, length: int = 100, with_text: bool = True) -> DataFrame:
    """Cut from every text what ``length``-byte strings repeat from earlier ones.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` (of the remaining UTF-8 bytes) and, if asked for,
    ``kept``, the bytes themselves: a cut may fall inside a character.

    All strings are judged on the input, not on what is left, and never reach
    into the next document.  A null text counts as empty.  ``doc_id`` must be an
    integer.  Different texts that share one count as documents of their own, in
    the order of their hashes; repeated rows are treated alike, as one document.
    """
    if not GRAM <= length < GRAM + 127:
        raise ValueError(f"length must be from {GRAM} to {GRAM + 126} bytes")
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            lists = part["places"].fill_null([])
            places = lists.flatten().to_numpy(zero_copy_only=False)
            owners = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
            start = texts.offsets[owners] + (places >> 14)
            cover = np.zeros(texts.size + 1, dtype=np.int32)
            np.add.at(cover, start, 1)
            np.subtract.at(cover, start + (places & 127) + length - 1, 1)
            gone = np.cumsum(cover[:-1]) > 0
            opens = gone & ~np.concatenate([[False], gone[:-1]])
            edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[edges] = gone[edges]
            removed = texts.sums(gone)
            at = np.concatenate([[0], np.cumsum(np.diff(texts.offsets) - removed)]).tolist()
            rest = memoryview(texts.data[: texts.size][~gone].tobytes())
            kept = [rest[a:b] for a, b in zip(at, at[1:])]
            made = {
                "doc_id": part["doc_id"].cast(pa.int64()),
                "n_bytes": pa.array(np.diff(texts.offsets)),
                "n_removed": pa.array(removed),
                "n_spans": pa.array(texts.sums(opens)),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
            }
            if with_text:
                made["kept"] = pa.array([bytes(x) for x in kept], pa.binary())
            yield pa.RecordBatch.from_pydict(made)

    docs = _with_versions(docs)
    found = docs.join(repeated_places(docs, length), ID, "left")
    return found.select("doc_id", "text", "places").mapInArrow(run, columns)
