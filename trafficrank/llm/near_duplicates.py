"""Near duplicates: documents whose sets of word shingles overlap enough.

A document's sketch is a row of words (64 bits each).  Every shingle is dealt to
one word by its hash and XORed into it.  Shingles that two documents share
cancel out, so the words that differ are at most as many as the shingles in
which the documents differ.  Similar documents differ in few shingles; with
enough words, some must be equal (the pigeonhole principle).  Documents with an
equal word in the same place are compared, first by a small sketch of parities
whose Hamming distance also bounds the difference, then in full.

A word without shingles says nothing and gives no key.  In a small set, shingles
may fall into so few words that those with shingles can all differ.  Such a set
also gives its first shingles, in the order of their hashes, as keys: similar sets
have one of these in common.

How many words a sketch needs depends on the size of the set, so sizes are cut
into bands.  Documents that can be similar lie in the same or neighbouring bands;
each is sketched for its own band and the next.

Copies have the same set and count as one.  Each document is first compared at its
smallest keys only, which links most members of a large group; after that, only keys
with members of several components matter.  Inside a group with an equal word,
documents are compared with one leader.  What is linked by then needs no more
comparisons.  A line that many documents share may still leave many in one group, too
many for all pairs.  So the rest is compared only where sets of different components
have one of their rarest shingles in common, as all similar ones do.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.components import components
from trafficrank.llm.texts import BLANKS, LOWER, Texts, hash_spans, mixed, ranges, windows, with_text_columns, word_spans
from trafficrank.session import materialize

SHINGLE = 5
SIMILAR = 75
#: Shingles per sketch word, and how many equal words similar documents must be
#: expected to have, before those with few shingles are left out.  For large sets
#: only: about one pair in 10 ** 5 at the limit is missed.
PER_WORD = 4
EXPECTED = 16
#: From this many words on, words with fewer than ``TELLING`` shingles are left
#: out: a line that many documents share would make them equal.
LARGE, TELLING = 60, 3
#: Bits of a second, fixed-size sketch that rules out pairs before they are compared.
PARITY_BITS = 512
PARITIES = [f"parity{k}" for k in range(PARITY_BITS // 64)]
#: At how many of its keys a document is compared first, and how many it carries along
#: to tell where else a pair meets.
LOWEST = 8
#: Bytes of text sketched at once: every word takes some 100 bytes meanwhile.
SLICE = 1 << 20


def shingle_sets(texts: Texts, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, document after document, and their bounds.

    A text with fewer words than a shingle has all of them as one.
    """
    starts, ends = word_spans(texts, BLANKS)
    words = hash_spans(LOWER[texts.data], starts, ends)
    counts = texts.counts(starts)
    first = np.concatenate([[0], np.cumsum(counts)])
    found = windows(words, width)
    owners = np.repeat(np.arange(len(texts)), counts)[: len(found)]
    inside = np.arange(len(found)) + width <= first[owners + 1]
    found, owners = found[inside], owners[inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [windows(words[first[k] : first[k + 1]], int(counts[k]))[0] for k in short]
        found, owners = np.concatenate([found, np.array(whole, np.uint64)]), np.concatenate([owners, short])
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[fresh], np.searchsorted(owners[fresh], np.arange(len(texts) + 1))


def plan(band: int) -> tuple[int, int, int]:
    """The largest size of a band of sizes, its words and the words kept.

    Sets of the band have at most ``size`` shingles, and similar ones differ in
    at most ``apart``.  With a quarter more words than that, few sets have
    shingles in so few words that all of these can differ.  Large sets get fewer
    words, and no more are kept than needed.
    """
    size = math.floor((100 / SIMILAR) ** (band + 1))
    apart = 2 * size * (100 - SIMILAR) // (100 + SIMILAR)
    words = math.ceil(1.25 * apart) + 1
    if apart >= LARGE:
        words = round(size / PER_WORD)
        return size, words, min(words, math.ceil(EXPECTED / math.exp(-apart / words)))
    return size, words, words


def _first_shingles(found: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hashes of the chosen sets, and whose they are.

    One more than a set can have outside of a similar one, so that the smallest
    hash that both have is among them.
    """
    counts = np.diff(bounds)[chosen] * (100 - SIMILAR) // 100 + 1
    return found[ranges(bounds[:-1][chosen], counts)], np.repeat(chosen, counts)


def sketch_columns(texts: Texts) -> list[pa.Array]:
    """Size, two sums that identify the set, its parities, and the keys of its
    sketch words."""
    found, bounds = shingle_sets(texts)
    sizes = np.diff(bounds)
    owners = np.repeat(np.arange(len(texts)), sizes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found)])
    other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found))])
    bits = (mixed(found ^ np.uint64(PARITY_BITS)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(owners * PARITY_BITS + bits, minlength=len(texts) * PARITY_BITS) & 1
    parities = np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8").reshape(len(texts), -1)
    bands = np.zeros(len(texts), dtype=np.int64)
    bands[sizes > 0] = np.floor(np.log(sizes[sizes > 0]) / np.log(100 / SIMILAR) + 1e-9)
    keys, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in np.unique(np.concatenate([bands[sizes > 0], bands[sizes > 0] + 1])):
        size, words, kept = plan(int(band))
        members = (sizes > 0) & ((bands == band) | (bands + 1 == band))
        rows = np.flatnonzero(members[owners])
        place = ((found[rows] >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64)
        used = np.flatnonzero(place < kept)
        slot = owners[rows[used]] * kept + place[used]
        order = np.argsort(slot, kind="stable")
        slot, values = slot[order], mixed(found[rows[used]][order])
        heads = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else slot
        if not len(heads):
            continue
        sketch = np.bitwise_xor.reduceat(values, heads)
        owner, place = np.divmod(slot[heads], kept)
        telling = np.diff(np.append(heads, len(slot))) >= (TELLING if kept < words else 1)
        name = np.uint64(int(band) << 33) + place.astype(np.uint64)
        keys.append(mixed(sketch ^ mixed(name))[telling])
        holders.append(owner[telling])
        if words == kept:
            # The most that a similar set of the band can differ in.
            apart = (sizes + np.minimum(size, sizes * 100 // SIMILAR)) * (100 - SIMILAR) // (100 + SIMILAR)
            loose = np.flatnonzero(members & (np.bincount(owner, minlength=len(texts)) <= apart))
            first, owner = _first_shingles(found, bounds, loose)
            keys.append(mixed(mixed(first) ^ mixed(np.array([(int(band) << 33) + (1 << 32)], np.uint64))))
            holders.append(owner)
    keys, holders = np.concatenate(keys), np.concatenate(holders)
    keys = keys[np.argsort(holders, kind="stable")]
    edges = np.concatenate([[0], np.cumsum(np.bincount(holders, minlength=len(texts)))])
    return [
        pa.array(sizes.astype(np.int64)),
        pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
        pa.array((other[bounds[1:]] - other[bounds[:-1]]).view(np.int64)),
        *[pa.array(column) for column in parities.T.copy()],
        pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(keys.view(np.int64))),
    ]


def _shingles(texts: Texts) -> list[pa.Array]:
    found, bounds = shingle_sets(texts)
    return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.view(np.int64)))]


def _may_be_similar(size, l_size, parities, l_parities):
    """Whether sizes and parities leave room for the similarity asked for.

    At most a seventh of both sets may differ, and each difference changes one parity.
    """
    changed = sum(F.bit_count(a.bitwiseXOR(b)) for a, b in zip(parities, l_parities))
    return (100 * F.least(size, l_size) >= SIMILAR * F.greatest(size, l_size)) & (
        (100 + SIMILAR) * changed <= (100 - SIMILAR) * (size + l_size)
    )


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    for end in "ab":
        small = [F.col(c).alias(f"{end}_{c}") for c in ("size", *PARITIES)]
        pairs = pairs.join(sketches.select(F.col("id").alias(end), *small), end)
    parities = [[F.col(f"{end}_{c}") for c in PARITIES] for end in "ab"]
    pairs = pairs.filter(_may_be_similar(F.col("a_size"), F.col("b_size"), *parities)).select("a", "b")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= SIMILAR * either).select("a", "b")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """The shingles at which similar sets of different components can first meet:
    ``key``, ``id``, ``component`` and ``early``.

    ``sets`` has ``id``, ``component`` and ``shingles``.  All sets are put in one order:
    first the shingles that no other component has, then the rarest; keys sort in this
    order.  The first one that two similar sets have in common leaves room for all others,
    so it is in the first quarter of both, or the next.  In the smaller set it comes
    before a seventh is over: there it is ``early``.
    """
    held = sets.select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    ends = [F.min("component").alias("low"), F.max("component").alias("high")]
    spread = held.groupBy("key").agg(F.count("*").alias("n"), *ends).filter("low != high").select("key", "n")
    found = held.join(spread, "key").groupBy("id", "component", "size")
    found = found.agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("keys"))
    found = found.select("id", "component", "size", F.size("keys").alias("shared"), F.posexplode("keys").alias("at", "found"))
    left = F.col("shared") - F.col("at")
    found = found.select("found", "id", "component", "size", left.alias("left"))
    found = found.filter(F.col("size") - F.col("left") <= F.floor(F.col("size") * (100 - SIMILAR) / 100))
    early = (100 + SIMILAR) * F.col("left") >= 2 * SIMILAR * F.col("size")
    return found.select(F.col("found").alias("key"), "id", "component", early.alias("early"))


def _lead(rows: DataFrame) -> DataFrame:
    """Mark the leaders among the ``id``s of each key that has several components.

    Every similar pair of different components needs one.  Those outside of the key's
    largest component will do, and so will the early ones; the fewer of them lead.
    """
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"), F.count_if("early").alias("early"))
    top = F.max(F.struct("n", "component")).alias("top")
    keys = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("early").alias("n_early"), top)
    keys = keys.filter("n > top.n AND n_early > 0").select("key", F.col("top.component").alias("top"), F.expr("n_early < n - top.n").alias("few"))
    leads = F.when(F.col("few"), F.col("early")).otherwise(F.col("component") != F.col("top"))
    return rows.join(keys, "key").select("key", "id", "component", leads.alias("leads"))


def _with_leaders(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of an id and a leader of one of its keys that may be similar.

    Similar sets share many keys.  A pair is left to the smallest key that is among
    the ``LOWEST`` of both, so that it is met once and not at every key.
    """
    # sketches are met once for each id, not at each of its keys
    found = rows.groupBy("id", "component").agg(F.collect_list(F.struct("key", "leads")).alias("keys"))
    found = found.withColumn("lowest", F.slice(F.array_sort("keys.key"), 1, LOWEST))
    found = materialize(found.join(sketches, "id"))
    rows = found.select("id", "component", "size", "lowest", *PARITIES, F.inline("keys"))
    columns = ("id", "component", "size", "lowest", *PARITIES)
    leaders = rows.filter("leads").select("key", *[F.col(c).alias(f"l_{c}") for c in columns])
    parities = [[F.col(f"{prefix}{c}") for c in PARITIES] for prefix in ("", "l_")]
    pairs = rows.join(leaders, "key").filter(
        (F.col("component") != F.col("l_component"))
        & _may_be_similar(F.col("size"), F.col("l_size"), *parities)
        & (F.coalesce(F.array_min(F.array_intersect("lowest", "l_lowest")), "key") >= F.col("key"))
    )
    return pairs.select(F.greatest("id", "l_id").alias("a"), F.least("id", "l_id").alias("b")).distinct()


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the documents with these ids."""
    texts = docs.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    sets = with_text_columns(texts, "shingles array<long>", _shingles, most=SLICE)
    return sets.withColumnRenamed("doc_id", "id").dropDuplicates(["id"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of lower-case five-word shingles
    have at least 75 hundredths of their union in common; ``component_id`` is
    the smallest ``doc_id`` that links reach.  Null texts and texts without a
    word have no shingles and no links.  Repeated rows each give a row.
    """
    columns = ["n_shingles long", "sum1 long", "sum2 long", *[f"{c} long" for c in PARITIES], "keys array<long>"]
    sketched = materialize(with_text_columns(docs, ", ".join(columns), sketch_columns, most=SLICE))
    same = ["n_shingles", "sum1", "sum2"]
    first = sketched.filter("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"))

    def members(keys: Column) -> DataFrame:
        """``key`` and ``id`` for some keys of one row of each set."""
        rows = sketched.filter("n_shingles > 0").select(F.col("doc_id").alias("id"), keys.alias("keys"))
        single = rows.join(first.select("id"), "id", "left_semi").dropDuplicates(["id"])
        return single.select(F.explode("keys").alias("key"), "id")

    sketches = sketched.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), *PARITIES)
    rows = members(F.slice(F.array_sort("keys"), 1, LOWEST))
    shared = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last")
    rows = rows.join(shared.select("key", "first"), "key").filter("id != first")
    early = materialize(rows.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    # Stored, so that its size is known and the texts need no shuffle to meet a short list.
    met = materialize(_ids(early))
    early_sets = materialize(_sets(docs, met))
    links = materialize(_similar(early, materialize(sketches.join(met, "id").dropDuplicates(["id"])), early_sets))
    group = components(links).select(F.col("node").alias("id"), "component")

    keyed = sketched.filter("n_shingles > 0").select(F.col("doc_id").alias("id"), "keys")
    single = keyed.join(first.select("id"), "id", "left_semi").join(group, "id", "left").dropDuplicates(["id"])
    rows = single.select(F.explode("keys").alias("key"), "id", F.coalesce("component", "id").alias("component"))
    ends = [f(F.struct("component", "id")).alias(name) for f, name in ((F.min, "first"), (F.max, "last"))]
    shared = rows.groupBy("key").agg(*ends).filter("first.component != last.component")
    shared = shared.select("key", F.col("first.id").alias("first"), F.col("first.component").alias("home"))
    rows = materialize(rows.join(shared, "key"))

    away = rows.filter("component != home")
    pairs = materialize(away.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    met = materialize(_ids(rows.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    sketches = materialize(sketches.join(met, "id").dropDuplicates(["id"]))
    known = early_sets.join(met, "id", "left_semi")
    more = _sets(docs, materialize(met.join(early_sets.select("id"), "id", "left_anti")))
    sets = materialize(known.unionByName(more))

    links = materialize(links.unionByName(_similar(pairs, sketches, sets)))
    group = materialize(components(links).select(F.col("node").alias("id"), "component"))
    rows = rows.select("key", "id").join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    ends = [F.min("component").alias("low"), F.max("component").alias("high")]
    apart = rows.groupBy("key").agg(*ends).filter("low != high").select("key")
    open_ids = rows.join(apart, "key", "left_semi").select("id", "component").distinct()
    pairs = _with_leaders(materialize(_lead(materialize(_rare_shingles(sets.join(open_ids, "id"))))), sketches)
    links = materialize(links.unionByName(_similar(pairs, sketches, sets)))
    group = components(links).select(F.col("node").alias("id"), "component")

    joined = sketched.join(first, same, "left").withColumn("id", F.coalesce("id", "doc_id"))
    return joined.join(group, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
