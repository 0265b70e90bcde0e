"""Byte-level access to columns of text inside Spark tasks.

The operators of this package that look at every word of every document do so
over Arrow batches, many documents at a time.  ``slices`` cuts the batches into
runs of documents of bounded size, ``word_spans`` finds their words and
``hash_spans`` hashes words or lines without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text looked at at once; their words and lines take many times that meanwhile.
SLICE_BYTES = 1 << 20
_TEXT = "__text"

_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xD6E8FEB86659FD93)

#: The bytes that separate words split at white space.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: The ASCII bytes that are neither letters nor digits.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@dataclass
class Texts:
    """The UTF-8 bytes of some documents, one after the other.

    ``data`` ends in eight spare zero bytes, so that eight bytes can be read
    from any position of a text.  Document i lies from ``offsets[i]`` to
    ``offsets[i + 1]``.  A null text has no bytes.
    """

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending ``positions`` lie in each document."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each document are marked."""
        total = np.zeros(self.size + 1, dtype=np.int64)
        np.cumsum(marks[: self.size], out=total[1:])
        return np.diff(total[self.offsets])


def as_texts(column: pa.Array) -> Texts:
    """The bytes of an Arrow column of strings."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.zeros(offsets[-1] - offsets[0] + 8, dtype=np.uint8)
    if len(data) > 8:
        data[:-8] = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows whose texts hold about ``most`` bytes.

    A single longer text makes a run of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        first, before = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = batch.slice(first, last - first)
            yield part, as_texts(part[column])
            first, before = last, int(ends[last - 1])


def with_text_columns(
    docs: DataFrame,
    columns: str,
    make: Callable[[Texts], Sequence[pa.Array]],
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    most: int = SLICE_BYTES,
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and new ones made from whole texts.

    ``columns`` declares the new ones as in SQL; ``make`` returns their values
    for some documents at once, of about ``most`` bytes.  Every row gives one row, in one pass and
    without a shuffle; other columns of ``docs`` aren't read.
    """
    wanted = docs.select(*keep, F.col(text).cast("string").alias(_TEXT))
    added = StructType.fromDDL(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, _TEXT, most):
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *make(texts)], [*part.schema.names[:-1], *added.names]
            )
        pa.default_memory_pool().release_unused()

    return wanted.mapInArrow(run, StructType([*wanted.schema.fields[:-1], *added.fields]))


def word_spans(texts: Texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that don't separate.

    No word crosses from one document to the next.
    """
    inside = np.zeros(texts.size + 2, dtype=bool)
    np.logical_not(separators[texts.data[: texts.size]], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < texts.size)]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def line_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and documents of all lines, empty ones included."""
    breaks = np.flatnonzero(texts.data[: texts.size] == 0x0A)
    before = np.searchsorted(breaks, texts.offsets)
    documents = np.repeat(np.arange(len(texts)), np.diff(before) + 1)
    starts = np.insert(breaks + 1, before[:-1], texts.offsets[:-1])
    ends = np.insert(breaks, before[1:], texts.offsets[1:])
    return starts, ends, documents


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * _K2
    values = (values ^ (values >> np.uint64(29))) * _K1
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, the same in every process.

    ``data`` must be readable for eight bytes beyond every range.
    """
    eights = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))
    left = (ends - starts).astype(np.int64)
    hashes = (left.astype(np.uint64) + np.uint64(1)) * _K1
    active, at = None, starts
    while len(left):
        part = eights[at] & _MASKS[np.minimum(left, 8)]
        if active is None:
            hashes = mixed(hashes ^ part)
        else:
            hashes[active] = mixed(hashes[active] ^ part)
        more = np.flatnonzero(left > 8)
        active = more if active is None else active[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0x5851F42D4C957F2D % (1 << 64)
        total += hashes[k : k + count] * np.uint64(factor)
    return mixed(total)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, end to end."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - counts), counts)
