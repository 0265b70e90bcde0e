"""Token ids of whole texts, from a vocabulary file of the tokenizers library.

Vocabularies that ignore case and white space give a word the same ids wherever
it stands.  For these, texts are cut into words, every distinct word is encoded
once, and its ids are copied to all its places.  For any other vocabulary,
whole texts are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from trafficrank.llm.texts import BLANKS, LOWER, Texts, as_texts, hash_spans, ranges, slices, word_spans

END_ID = 1
SLICE_BYTES = 2 << 20
RECENT_BITS = 19

#: Kinds of bytes.  Words end between letters, digits and marks, but not next
#: to a byte of kind 0: an apostrophe, part of a special token, or non-ASCII.
_KINDS = np.array(
    [
        0 if b >= 0x80 or chr(b) in "'<|>" else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
        for b in range(256)
    ],
    dtype=np.uint8,
)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of parts of words that are encoded on their own."""
    starts, ends = word_spans(texts, BLANKS)
    kinds = _KINDS[texts.data[: texts.size]]
    cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) & (kinds[1:] != 0) & (kinds[:-1] != 0)) + 1
    inside = ~BLANKS[texts.data[cuts]] & ~BLANKS[texts.data[cuts - 1]]
    cuts = np.setdiff1d(cuts[inside], texts.offsets, assume_unique=True)
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


class TextEncoder:
    """Encodes texts, remembering up to about ``most_words`` distinct words."""

    def __init__(self, path: str, most_words: int = 3_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self._forget()
        probe = ["One, tWo\n\n(three's  4x5) won't!", "é <|endoftext|>.a", "thing"]
        whole = [self._encode([t])[0].tolist() for t in probe]
        found, bounds = self._by_word(as_texts(pa.array(probe)))
        self.by_word = whole == [found[a:b].tolist() for a, b in zip(bounds, bounds[1:])]

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)
        # the words met last, by the leading bits of their hash
        self.recent = np.zeros(1 << RECENT_BITS, dtype=np.uint64)
        self.recent_places = np.zeros(1 << RECENT_BITS, dtype=np.int64)
        self.recent_lengths = np.zeros(1 << RECENT_BITS, dtype=np.int64)

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _learn(self, words: list[bytes], keys: np.ndarray) -> None:
        """Encode new words; ``keys`` are their hashes, in ascending order."""
        # lower-case letters pass the vocabulary's normalising steps unchanged
        plain, model = b"abcdefghijklmnopqrstuvwxyz", self.tokenizer.model
        found: list[list[int]] = [[]] * len(words)
        other = []
        for k, word in enumerate(words):
            if word.translate(None, plain):
                other.append(k)
            else:
                found[k] = [t.id for t in model.tokenize(word.decode())]
        for k, x in zip(other, self._encode([words[k].decode() for k in other])):
            found[k] = x.tolist()
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(lengths.sum()))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def _by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = _pieces(texts)
        # special tokens are the only words whose case matters
        data = texts.data if b"<|" in texts.data.tobytes() else LOWER[texts.data]
        hashes = hash_spans(data, starts, ends)
        slots = (hashes >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        rest = np.flatnonzero(self.recent[slots] != hashes)
        places, lengths = self.recent_places[slots], self.recent_lengths[slots]
        keys, first, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
        if len(self.keys) and len(self.keys) + len(keys) > self.most_words:
            self._forget()
            return self._by_word(texts)
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw, first = data.tobytes(), rest[first[new]]
            spans = zip(starts[first].tolist(), ends[first].tolist())
            self._learn([raw[a:b] for a, b in spans], keys[new])
        at = np.searchsorted(self.keys, keys)
        places[rest], lengths[rest] = self.places[at][back], self.lengths[at][back]
        slots = (keys >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        self.recent[slots], self.recent_places[slots], self.recent_lengths[slots] = keys, self.places[at], self.lengths[at]
        ids = self.ids[ranges(places, lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, total[np.searchsorted(starts, texts.offsets)]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin."""
        if self.by_word:
            return self._by_word(texts)
        raw, at = texts.data.tobytes(), texts.offsets.tolist()
        found = self._encode([raw[a:b].decode() for a, b in zip(at, at[1:])])
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
        return np.concatenate([np.zeros(0, np.uint32), *found]), bounds


def encoded(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows, the ids of their texts end to end, and the bounds of each.

    ``end_id`` follows every text; a null text has it alone.
    """
    encoder = TextEncoder(path)
    for part, texts in slices(batches, text, SLICE_BYTES):
        ids, bounds = encoder.encode(texts)
        yield part, np.insert(ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(len(bounds))
