"""Ranked search for words in documents, over an index of K2-treaps.

The index cuts the documents into blocks.  A block is a grid with a row for every
term, frequent ones first, and a column for every document; a term in a document
has an impact, which grows with its share of the document.  A quadtree covers the
grid: each cell knows which of its four quarters hold anything, and the largest
impact below it.

A search follows the row paths of all its terms down the tree together.  Cells give
an upper bound of any score within a range of documents, so the ranges that promise
most come first, and those that can't reach the best scores found so far are never
opened.  Scores are whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficrank.llm.texts import LOWER, PUNCTUATION, Texts, as_texts, hash_spans, ranges, slices, with_text_columns, word_spans
from trafficrank.session import materialize, shuffles_freed

BLOCK_BYTES = 12 << 20
STEP = 4096  # impacts of larger cells are rounded up to multiples of this
RANGES = 128
BLOCK = (
    "doc_ids binary, terms binary, frequencies binary, impacts binary, quarters array<binary>,"
    " largest array<binary>, n_docs long, n_terms long"
)

#: For a cell with these quarters: how many of them come before a given one.
_BEFORE = np.array([[bin(held & ((1 << q) - 1)).count("1") for q in range(5)] for held in range(16)], dtype=np.uint8)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the document of each."""
    starts, ends = word_spans(texts, PUNCTUATION)
    documents = np.searchsorted(texts.offsets, starts, side="right") - 1
    return hash_spans(LOWER[texts.data], starts, ends), documents


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit values."""
    values = values.astype(np.uint64)
    for shift in (16, 8, 4, 2, 1):
        kept = sum(((1 << shift) - 1) << at for at in range(0, 64, 2 * shift))
        values = (values | (values << np.uint64(shift))) & np.uint64(kept)
    return values


def _block(part: pa.RecordBatch, texts: Texts, n_docs: int, n_terms: int) -> list:
    """The grid of some documents, as a row of the index."""
    hashes, documents = _terms(texts)
    terms, term = np.unique(hashes, return_inverse=True)
    sizes = np.bincount(documents, minlength=len(texts))
    cells, tf = np.unique(term * len(texts) + documents, return_counts=True)
    term, document = np.divmod(cells, len(texts))
    frequencies = np.bincount(term, minlength=len(terms))
    order = np.argsort(-frequencies, kind="stable")
    row = np.empty(len(terms), dtype=np.int64)
    row[order] = np.arange(len(terms))

    m = np.array([75 + 25 * int(n) * n_docs // n_terms for n in sizes], dtype=np.int64)
    impact = 1_000_000_000 * tf // (1000 * tf + 12 * m[document])
    code = _spread(row[term]) << np.uint64(1) | _spread(document)
    order_of_cells = np.argsort(code)
    code, impact = code[order_of_cells], impact[order_of_cells]
    quarters, largest, most = [], [], -(-impact // STEP)
    for _ in range(max(len(terms) - 1, len(texts) - 1).bit_length()):
        above = code >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
        held = np.left_shift(1, (code & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
        quarters.append(np.bitwise_or.reduceat(held, first).tobytes())
        most = np.maximum.reduceat(most, first)
        largest.append(most.astype(np.uint8).tobytes())
        code = above[first]
    ids = part["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
    return [
        ids.tobytes(), terms[order].tobytes(), frequencies[order].astype(np.int32).tobytes(),
        impact.astype(np.int32).tobytes(), quarters, largest, n_docs, n_terms,
    ]


def build_index(docs: DataFrame, path: str) -> None:
    """Index the column ``text`` of all documents, in a new folder.

    Terms are runs of letters and digits, as are all characters beyond ASCII; A-Z
    count as a-z, and terms are told apart by 64-bit hashes.  ``doc_id`` is a whole
    number.  Rows without it can't be named in a result, so they are left out, as
    are texts without a term; repeated rows are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.filter("doc_id is not null and text is not null")

    def sizes(texts: Texts) -> list[pa.Array]:
        return [pa.array(np.bincount(_terms(texts)[1], minlength=len(texts)).astype(np.int64))]

    counted = with_text_columns(docs, "n long", sizes, keep=())
    n_docs, n_terms = counted.filter("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    schema = pa.schema(
        [(name, pa.binary()) for name in ("doc_ids", "terms", "frequencies", "impacts")]
        + [("quarters", pa.list_(pa.binary())), ("largest", pa.list_(pa.binary())), ("n_docs", pa.int64()), ("n_terms", pa.int64())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text", BLOCK_BYTES):
            if not PUNCTUATION[texts.data[: texts.size]].all():
                values = _block(part, texts, n_docs, n_terms)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)
        pa.default_memory_pool().release_unused()

    docs.mapInArrow(run, BLOCK).write.option("compression", "zstd").parquet(path)


@dataclass
class Queries:
    """The terms of some items: hashes in ascending order, and each item's choice."""

    items: list
    terms: np.ndarray
    chosen: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: list[np.ndarray]


def _queries(rows: list) -> Queries:
    hashes, item = _terms(as_texts(pa.array([row.text for row in rows], pa.string())))
    terms, term = np.unique(hashes, return_inverse=True)
    counts = [Counter(term[item == k].tolist()) for k in range(len(rows))]
    chosen = [np.array(sorted(c), dtype=np.int64) for c in counts]
    repeats = [np.array([c[t] for t in sorted(c)], dtype=np.int64) for c in counts]
    return Queries([row.item_id for row in rows], terms, chosen, repeats, [])


class Grid:
    """A block of the index, ready to follow the rows of some terms."""

    def __init__(self, row: dict, terms: np.ndarray):
        self.doc_ids = np.frombuffer(row["doc_ids"], dtype=np.int64)
        self.impacts = np.frombuffer(row["impacts"], dtype=np.int32)
        self.quarters = [np.frombuffer(x, dtype=np.uint8) for x in row["quarters"]]
        self.largest = [np.frombuffer(x, dtype=np.uint8) for x in row["largest"]]
        counts = [_BEFORE[x, 4] for x in self.quarters]
        self.below = [np.cumsum(n, dtype=np.int32) - n for n in counts]
        held = np.frombuffer(row["terms"], dtype=np.uint64)
        order = np.argsort(held)
        at = np.minimum(np.searchsorted(held, terms, sorter=order), len(held) - 1)
        self.rows = order[at]
        found = np.flatnonzero(held[self.rows] == terms)
        self.height = len(self.quarters)
        #: The level at which cells are as wide as a range of documents.
        self.wide = min(max((len(self.doc_ids) - 1).bit_length() - RANGES.bit_length() + 1, 0), self.height)
        nothing = np.zeros(len(found), dtype=np.int64)
        self.paths = self._down((found, nothing, nothing), self.height, self.wide)

    def _down(self, paths: tuple[np.ndarray, ...], level: int, to: int) -> tuple[np.ndarray, ...]:
        """Follow row paths: terms, their cells, and the columns of these."""
        term, cell, column = paths
        while level > to:
            level -= 1
            held, first = self.quarters[level][cell], self.below[level][cell]
            quarter = (self.rows[term] >> level & 1) * 2
            parts = []
            for side in (0, 1):
                there = np.flatnonzero(held >> (quarter + side) & 1)
                down = first[there] + _BEFORE[held[there], quarter[there] + side]
                parts.append((term[there], down, column[there] * 2 + side))
            term, cell, column = (np.concatenate(x) for x in zip(*parts))
        return term, cell, column

    def bounds(self, terms: int) -> np.ndarray:
        """For each term and range, no impact is above this."""
        term, cell, column = self.paths
        most = np.zeros((terms, (len(self.doc_ids) - 1 >> self.wide) + 1))
        most[term, column] = self.impacts[cell] if self.wide == 0 else self.largest[self.wide - 1][cell] * float(STEP)
        return most

    def open(self, wanted: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and impacts of all terms in some ranges, and each term's place."""
        inside = wanted[self.paths[2]]
        term, cell, column = self._down(tuple(x[inside] for x in self.paths), self.wide, 0)
        order = np.argsort(term, kind="stable")
        place = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=terms))])
        return column[order], self.impacts[cell[order]].astype(np.float64), place


class Best:
    """The ``most`` best documents of every item so far."""

    def __init__(self, queries: Queries, most: int):
        self.queries, self.most = queries, most
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]
        self.least = np.ones(len(queries.items))

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.least[item])
        ids = np.concatenate([self.found[item][0], ids[good]])
        scores = np.concatenate([self.found[item][1], scores[good].astype(np.int64)])
        first = np.lexsort((ids, -scores))[: self.most]
        self.found[item] = ids[first], scores[first]
        if len(first) == self.most:
            self.least[item] = scores[first[-1]]

    def search(self, grid: Grid) -> None:
        """Open ranges of documents, best bounds first, until none can matter."""
        queries, terms = self.queries, len(self.queries.terms)
        bounds = grid.bounds(terms)
        bounds = np.array([w @ bounds[c] for c, w in zip(queries.chosen, queries.weights)])
        wave = 2
        while True:
            open_for = bounds >= self.least[:, None]
            if not open_for.any():
                return
            promising = np.argsort(np.where(open_for, -bounds, np.inf), axis=1)[:, :wave]
            wanted = np.zeros(bounds.shape[1], dtype=bool)
            wanted[promising[np.take_along_axis(open_for, promising, axis=1)]] = True
            documents, impacts, place = grid.open(wanted, terms)
            for item in np.flatnonzero(open_for[:, wanted].any(axis=1)):
                chosen = queries.chosen[item]
                counts = place[chosen + 1] - place[chosen]
                at = ranges(place[chosen], counts)
                # whole numbers below 2^53, so sums of doubles are exact
                scores = np.bincount(documents[at], impacts[at] * np.repeat(queries.weights[item], counts), len(grid.doc_ids))
                self.add(item, grid.doc_ids, scores)
            bounds[:, wanted] = -1
            wave *= 8


def _search(index: DataFrame, queries: Queries, most: int) -> DataFrame:
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value.terms
        for batch in batches:
            for terms, counts in zip(batch["terms"], batch["frequencies"]):
                held = np.frombuffer(terms.as_buffer(), dtype=np.uint64)
                at = np.flatnonzero(np.isin(held, wanted))
                term, df = np.searchsorted(wanted, held[at]), np.frombuffer(counts.as_buffer(), dtype=np.int32)[at]
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(df.astype(np.int64))], ["term", "df"])

    counted = index.select("terms", "frequencies").mapInArrow(frequencies, "term long, df long")
    df = np.zeros(len(queries.terms), dtype=np.int64)
    for term, n in counted.groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    n_docs = index.select("n_docs").first()[0]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], dtype=np.float64)
    queries.weights = [weights[c] * r for c, r in zip(queries.chosen, queries.repeats)]
    ready = spark.sparkContext.broadcast(queries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(ready.value, most)
        for batch in batches:
            for k in range(batch.num_rows):
                best.search(Grid({name: batch[name][k].as_py() for name in batch.schema.names}, best.queries.terms))
        for item, (ids, scores) in enumerate(best.found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"]
            )

    grids = index.drop("frequencies", "n_docs", "n_terms")
    return grids.mapInArrow(run, "item long, doc_id long, score long")


def search(spark: SparkSession, path: str, items: DataFrame, most: int = 20, at_once: int = 500) -> DataFrame:
    """The ``most`` best documents of the index for the words of every item.

    ``items`` has ``item_id`` and ``text`` and is a set of questions, not a corpus:
    it is taken ``at_once`` rows at a time, each time reading the index.  Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, a whole number above 0;
    equal scores follow by ``doc_id``.  Repeated words of an item count repeatedly.
    Items without a word or a match have no row; repeated items have rows each.
    """
    index = spark.read.schema(BLOCK).parquet(path)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    name = items.schema["item_id"].dataType
    results = [spark.createDataFrame([], "rank int, doc_id long, score long").withColumn("item_id", F.lit(None).cast(name))]
    rows = [] if index.isEmpty() else items.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator()
    group: list = []
    for row in (*rows, None):
        if row is not None:
            group.append(row)
        if group and (row is None or len(group) == at_once):
            queries, group = _queries(group), []
            names = spark.createDataFrame(list(enumerate(queries.items)), "item long, item_id " + name.simpleString())
            with shuffles_freed(spark):
                found = _search(index, queries, most).withColumn("rank", F.row_number().over(order))
                results.append(materialize(found.filter(F.col("rank") <= most).join(names, "item").drop("item")))
    return reduce(DataFrame.unionByName, results).select("item_id", "rank", "doc_id", "score")
