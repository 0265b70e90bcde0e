"""Quality rules for web text: repetition inside a document, and lines that
many documents of one host share.

A line such as a menu or a notice says little about the page it stands on.
Lines are hashed after trimming and lower-casing; a line is *common* on a host
once enough different documents there carry it.  Common lines are removed, and
a document with little else is rejected.

Copies of one document aren't different documents: documents with the same set
of lines count once.  So a page that was crawled many times isn't taken for a
menu; finding copies is the task of deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficrank.llm.texts import (
    BLANKS,
    LOWER,
    Texts,
    hash_spans,
    line_spans,
    mixed,
    slices,
    windows,
    with_text_columns,
    word_spans,
)
from trafficrank.session import materialize

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
REPEAT_WINDOW = 8

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "content long, lines array<struct<line: long, words: long>>"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    order = np.argsort(keys)
    equal = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    marks = np.empty(len(keys), dtype=bool)
    marks[order] = equal[1:] | equal[:-1]
    return marks


def _groups(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys of an owner together, and where each
    group begins in it."""
    order = np.lexsort((keys, owner))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (owner[order][1:] != owner[order][:-1]) | (keys[order][1:] != keys[order][:-1])
    return order, np.flatnonzero(fresh)


def _salts(count: int) -> np.ndarray:
    """Values that tell the keys of one document from those of others."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64))


def _plain_lines(texts: Texts) -> tuple[np.ndarray, ...]:
    """The lines with a word: their starts, ends and documents, how many words
    each has, and its hash when trimmed and in lower case."""
    starts, ends = word_spans(texts, BLANKS)
    begin, end, owner = line_spans(texts)
    word_from, word_to = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    filled = np.flatnonzero(word_to > word_from)
    begin, end, owner, word_from, word_to = (x[filled] for x in (begin, end, owner, word_from, word_to))
    return begin, end, owner, word_to - word_from, hash_spans(LOWER[texts.data], starts[word_from], ends[word_to - 1])


def _measure(texts: Texts) -> list[pa.Array]:
    """The columns of ``MEASURES`` for some documents."""
    count = len(texts)
    salts = _salts(count)
    starts, ends = word_spans(texts, BLANKS)
    per_document = texts.counts(starts)
    first = np.concatenate([[0], np.cumsum(per_document)])

    # Words in windows that occur again in the same document.
    keys = windows(hash_spans(texts.data, starts, ends), REPEAT_WINDOW)
    owners = np.repeat(np.arange(count), per_document)[: len(keys)]
    fits = np.flatnonzero(np.arange(len(keys)) + REPEAT_WINDOW <= first[owners + 1])
    again = fits[_repeated(keys[fits] ^ salts[owners[fits]])]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + REPEAT_WINDOW, 1)
    repeats = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])

    # Lines with a word: how many repeat an earlier one as it stands.
    begin, end, owner, _, _ = _plain_lines(texts)
    order, heads = _groups(owner, hash_spans(texts.data, begin, end))
    repeated_lines = np.bincount(owner, minlength=count) - np.bincount(owner[order[heads]], minlength=count)

    inside = ~BLANKS[texts.data]
    return [
        pa.array(per_document.astype(np.int64)),
        pa.array(texts.sums(inside & ((texts.data & 0xC0) != 0x80))),
        pa.array(texts.sums(SYMBOLS[texts.data])),
        pa.array(repeated_lines.astype(np.int64)),
        pa.array(np.diff(repeats[first])),
    ]


def _lines(texts: Texts) -> list[pa.Array]:
    """The columns of ``LINES``: each line once with all its words, and a value
    that is equal for documents with the same set of lines."""
    _, _, owner, words, plain = _plain_lines(texts)
    order, heads = _groups(owner, plain)
    words = np.add.reduceat(words[order], heads) if len(heads) else heads
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[order[heads]], minlength=len(texts)))])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(plain[order[heads]]))])
    content = total[bounds[1:]] - total[bounds[:-1]]
    lines = pa.StructArray.from_arrays(
        [pa.array(plain.view(np.int64)[order[heads]]), pa.array(words.astype(np.int64))], ["line", "words"]
    )
    return [pa.array(content.view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), lines)]


def _without(texts: Texts, common: pa.Array, nulls: pa.Array) -> pa.Array:
    """The texts without the lines whose hashes ``common`` lists for each."""
    salts = _salts(len(texts))
    begin, end, owner, _, plain = _plain_lines(texts)
    listed = common.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = common.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    gone = np.isin(plain ^ salts[owner], listed ^ np.repeat(salts, sizes))

    # A line goes with the break after it.
    change = np.zeros(texts.size + 1, dtype=np.int64)
    np.add.at(change, begin[gone], 1)
    np.subtract.at(change, np.minimum(end[gone] + 1, texts.offsets[owner[gone] + 1]), 1)
    kept = np.cumsum(change)[:-1] == 0
    # Where the last line is gone, so is the break before it.
    last = gone & (end == texts.offsets[owner + 1])
    for document in owner[last]:
        first, after = texts.offsets[document], texts.offsets[document + 1]
        left = np.flatnonzero(kept[first:after])
        if len(left):
            kept[first + left[-1]] = False
    offsets = np.concatenate([[0], np.cumsum(texts.sums(kept))]).astype(np.int32)
    data = texts.data[: texts.size][kept].tobytes()
    made = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data))
    return pc.if_else(nulls, pa.scalar(None, pa.string()), made)


def _cleaned(docs: DataFrame) -> DataFrame:
    """Measure whole texts, then remove the lines that ``common`` lists."""
    rows = docs.select("doc_id", F.coalesce("common_words", F.lit(0)).alias("common_words"), "common", "text")
    fields = [rows.schema["doc_id"], rows.schema["common_words"], *StructType.fromDDL(f"{MEASURES}, text string")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            text = _without(texts, part["common"], part["text"].is_null())
            columns = [part["doc_id"], part["common_words"], *_measure(texts), text]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, StructType(fields))


def judge_lines(
    docs: DataFrame,
    host: str = "source",
    min_documents: int = 20,
    min_words: int = 20,
    max_repeated: float = 0.3,
    max_common: float = 0.7,
) -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``common_words`` (words on lines that
    are common on the host), ``base_failed``, ``kept`` and ``text``, which is the
    text without its common lines.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``max_repeated`` of them in eight-word runs that occur again in the text.
    A line is common when at least ``min_documents`` different documents of
    the host carry it, however many copies they have.  A document with more
    than the share ``max_common`` of its words on common lines is depleted and
    not kept.

    Null and empty texts have no words and fail.  Documents without a host
    count as those of one more host.  Rows are expected to have their own
    ``doc_id``; repeated rows each give a row.  An empty table gives none.
    """
    source = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    found = materialize(with_text_columns(docs.select("doc_id", source, "text"), LINES, _lines, ["doc_id", "host"]))
    lines = found.select("doc_id", "host", "content", F.inline("lines"))
    common = (
        lines.select("host", "line", "content")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("host", "line")
    )
    # stored, so that the shuffled lines are gone before whole texts move
    depleted = materialize(
        lines.join(common, ["host", "line"])
        .groupBy("doc_id", "line")
        .agg(F.max("words").alias("words"))
        .groupBy("doc_id")
        .agg(F.sum("words").alias("common_words"), F.collect_list("line").alias("common"))
    )
    # one list for each document: it grows with the corpus, so it is never broadcast
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(depleted.hint("merge"), "doc_id", "left")
    repeated = F.col("n_repeat_words") > max_repeated * F.col("n_words")
    failed = (F.col("n_words") < min_words) | repeated
    return (
        _cleaned(texts)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "common_words",
            failed.alias("base_failed"),
            (~failed & (F.col("common_words") <= max_common * F.col("n_words"))).alias("kept"),
            "text",
        )
    )
