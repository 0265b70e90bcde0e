"""Find the texts of a test set inside training documents.

Each task builds suffix arrays over its share of the training text: the
positions of words, sorted by the words that follow.  Every suffix of every
test item, cut to ``window`` words, is then looked up by binary search in each
of them.  Neighbouring finds of one item join to its longest verbatim matches.

Only the test set travels to the tasks.  Words it doesn't hold can't be part
of a match, so positions from which no window of known words starts are left
out of the suffix arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.texts import LOWER, PUNCTUATION, Texts, as_texts, hash_spans, ranges, with_text_columns, word_spans

#: The most bytes of test items that are sent to every task.
MAX_ITEM_BYTES = 256 << 20

MATCHES = "n_words long, n_hit long, matches array<struct<item_id: string, start: long, length: long>>"


class ItemWindows:
    """All windows of the test items, as keys that sort like their words."""

    def __init__(self, ids: list[str], texts: Texts, window: int):
        self.ids, self.width = ids, window
        data = LOWER[texts.data]
        starts, ends = word_spans(texts, PUNCTUATION)
        hashes = hash_spans(data, starts, ends)
        self.vocabulary = np.unique(hashes)
        words = np.searchsorted(self.vocabulary, hashes) + 1
        counts = texts.counts(starts)
        first = np.concatenate([[0], np.cumsum(counts)])
        owners = np.repeat(np.arange(len(texts)), counts)
        at = np.arange(len(words))
        # an item shorter than a window is one window of its own
        ends_of = np.minimum(at + window, first[owners + 1]) if len(at) else at
        whole = (at + window <= first[owners + 1]) | (at == first[owners]) if len(at) else np.zeros(0, bool)
        at, lengths, owners = at[whole], (ends_of - at)[whole], owners[whole]
        keys = self.keys(words, at, lengths)
        self.lows, back = np.unique(keys, return_inverse=True)
        order = np.argsort(back, kind="stable")
        self.bounds = np.searchsorted(back[order], np.arange(len(self.lows) + 1))
        self.items, self.offsets = owners[order], (at - first[owners])[order]
        self.lengths = np.zeros(len(self.lows), dtype=np.int64)
        self.lengths[back] = lengths
        self.openers = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        self.openers[words[at]] = True
        self.shortest = int(lengths.min()) if len(lengths) else window
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def keys(self, words: np.ndarray, at: np.ndarray, lengths: np.ndarray, fill: int = 0) -> np.ndarray:
        """The words from each position on, as byte strings in word order."""
        steps = np.arange(self.width)
        table = np.concatenate([words, np.zeros(self.width, dtype=words.dtype)])[at[:, None] + steps]
        table = np.where(steps < lengths[:, None], table, fill).astype(">u4")
        return np.ascontiguousarray(table).view(f"S{4 * self.width}").ravel()

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, 0 for other words."""
        numbers = np.zeros(len(hashes), dtype=np.int64)
        likely = np.flatnonzero(self.filter[(hashes >> np.uint64(44)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), max(len(self.vocabulary) - 1, 0))
        right = self.vocabulary[found] == hashes[likely] if len(likely) else likely
        numbers[likely[right]] = found[right] + 1
        return numbers

    def find(self, texts: Texts) -> list[pa.Array]:
        """The columns of ``MATCHES`` for some documents."""
        starts, ends = word_spans(texts, PUNCTUATION)
        counts = texts.counts(starts)
        first = np.concatenate([[0], np.cumsum(counts)])
        words = self.known(hash_spans(LOWER[texts.data], starts, ends))

        # How many known words follow one another from each position on.
        breaks = np.union1d(np.flatnonzero(words == 0), first[1:])
        at = np.flatnonzero(self.openers[words])
        runs = breaks[np.searchsorted(breaks, at, side="right")] - at if len(at) else at
        at, runs = at[runs >= self.shortest], runs[runs >= self.shortest]

        # The suffix array of this share, and the range of each test suffix.
        suffixes = self.keys(words, at, runs)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        steps = np.arange(self.width)
        highs = np.frombuffer(self.lows.tobytes(), dtype=">u4").reshape(-1, self.width)
        highs = np.where(steps < self.lengths[:, None], highs, 0xFFFFFFFF).astype(">u4")
        highs = np.ascontiguousarray(highs).view(f"S{4 * self.width}").ravel()
        low = np.searchsorted(suffixes, self.lows, side="left")
        high = np.searchsorted(suffixes, highs, side="right")

        # Every find with every item and place that holds the same window.
        finds = high - low
        window = np.repeat(np.arange(len(self.lows)), finds)
        place = at[order[ranges(low, finds)]]
        holders = np.diff(self.bounds)[window]
        entry = ranges(self.bounds[:-1][window], holders)
        place, window = np.repeat(place, holders), np.repeat(window, holders)
        return self._matches(first, place, self.items[entry], self.offsets[entry], self.lengths[window])

    def _matches(self, first, place, item, offset, length) -> list[pa.Array]:
        """Join finds that continue each other, and mark the words they cover."""
        shift = place - offset
        order = np.lexsort((place, shift, item))
        place, item, shift, length = place[order], item[order], shift[order], length[order]
        opens = np.ones(len(place), dtype=bool)
        opens[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
        begin = np.flatnonzero(opens)
        last = np.append(begin[1:], len(place))[: len(begin)] - 1
        start, end, item = place[begin], (place + length)[last], item[begin]

        cover = np.zeros(first[-1] + 1, dtype=np.int64)
        np.add.at(cover, start, 1)
        np.subtract.at(cover, end, 1)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
        owner = np.searchsorted(first, start, side="right") - 1
        order = np.lexsort((item, start, owner))
        start, end, item, owner = start[order], end[order], item[order], owner[order]
        rows = pa.StructArray.from_arrays(
            [pa.array(self.ids, pa.string()).take(pa.array(item)), pa.array(start - first[owner]), pa.array(end - start)],
            ["item_id", "start", "length"],
        )
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(first) - 1))])
        return [
            pa.array(np.diff(first).astype(np.int64)),
            pa.array(np.diff(hit[first])),
            pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), rows),
        ]


def verbatim_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The longest verbatim matches of test items in every document.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a match) and ``matches``, an array of ``item_id`` (as text),
    ``start`` and ``length`` in words of the document.  Words are runs of
    letters, digits and non-ASCII characters; A-Z count as a-z.  A match has
    at least ``window`` words in a row, or all words of a shorter item.

    Null and empty texts have no words and no matches; items without an id or
    without words match nothing.  Repeated rows each give a row.  The items
    are sent to all tasks: up to ``MAX_ITEM_BYTES`` of text, else an error
    asks for several calls with a part of the items each.
    """
    named = items.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"{size} bytes of test items are too many for one call; pass them in parts")
    rows = named.select(F.col("item_id").cast("string"), F.col("text").cast("string")).collect()
    index = docs.sparkSession.sparkContext.broadcast(
        ItemWindows([r[0] for r in rows], as_texts(pa.array([r[1] for r in rows], pa.string())), window)
    )
    return with_text_columns(docs, MATCHES, lambda texts: index.value.find(texts))


def without_test_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a match of a test item.

    Documents without a ``doc_id`` are kept.
    """
    found = verbatim_matches(docs, items, window).filter("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
