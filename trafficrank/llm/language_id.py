"""Language identification by cross-parsing.

For every language, a suffix automaton of some labelled text recognises all
strings that occur in it.  A document is read from left to right and cut into
phrases, each the longest one that the language's text holds.  Text in the same
language has long phrases, so few are needed.  A phrase costs the bits that name its
place in the language's text and the byte after it; the language with the lowest
cost wins (a cross-entropy estimate).  A language with little text names places
cheaply, but needs a phrase for almost every byte.

All languages read many documents side by side, one byte of each at a time.
Long documents are read in blocks of ``BLOCK`` bytes.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.texts import Texts, with_text_columns

UNKNOWN = "und"
BLOCK = 256
BYTE_BITS = 8


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, depth, last = [-1], [0], 0
    for byte in text:
        state = len(moves)
        moves.append({})
        link.append(0)
        depth.append(depth[last] + 1)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = link[at]
        if at >= 0:
            there = moves[at][byte]
            if depth[there] != depth[at] + 1:
                twin = len(moves)
                moves.append(dict(moves[there]))
                link.append(link[there])
                depth.append(depth[at] + 1)
                link[there] = twin
                while at >= 0 and moves[at].get(byte) == there:
                    moves[at][byte] = twin
                    at = link[at]
                there = twin
            link[state] = there
        last = state
    return moves


class LanguageModel:
    """Automata of all languages in one numbering of states.

    Most states know a single next byte; ``only`` and ``then`` hold it and the state
    after it.  The others come first and have a row in ``table``: entry ``state *
    width + symbol`` is twice the next state, plus 1 if the phrase had to end before
    this byte.  A table of all states would take several times the memory of every task.
    """

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [plain(" ".join(samples[x]).encode()) for x in self.languages]
        used = sorted(set().union(*texts))
        self.width = len(used) + 1
        self.symbols = np.full(256, len(used), dtype=np.uint8)
        self.symbols[used] = np.arange(len(used))
        automata = [suffix_automaton(text) for text in texts]
        # a start always has a row, since phrases begin anew from it
        forks = [np.array([k == 0 or len(m) != 1 for k, m in enumerate(moves)]) for moves in automata]
        self.forks = sum(int(fork.sum()) for fork in forks)
        self.only = np.full(sum(map(len, automata)), 255, dtype=np.uint8)
        self.then = np.zeros(len(self.only), dtype=np.int32)
        tables, self.starts, row, lone = [], [], 0, self.forks
        for moves, fork in zip(automata, forks):
            names = np.where(fork, row + np.cumsum(fork) - 1, lone + np.cumsum(~fork) - 1)
            states = np.repeat(names, [len(m) for m in moves])
            read = self.symbols[np.fromiter((b for m in moves for b in m), dtype=np.int64, count=len(states))]
            after = names[np.fromiter((s for m in moves for s in m.values()), np.int64, len(states))]
            single = states >= self.forks
            self.only[states[single]], self.then[states[single]] = read[single], after[single]
            table = np.full((int(fork.sum()), self.width), -1, dtype=np.int32)
            table[states[~single] - row, read[~single]] = after[~single]
            again = np.where(table[0] >= 0, table[0], row)
            tables.append(np.where(table >= 0, 2 * table, 2 * again + 1).astype(np.int32))
            self.starts.append(row)
            row, lone = row + len(table), lone + len(moves) - len(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.bits = np.array([math.log2(len(t) + 2) + BYTE_BITS for t in texts])

    def costs(self, texts: Texts) -> np.ndarray:
        """Bits per language and document: phrases by the size of a phrase's name."""
        lengths = np.diff(texts.offsets)
        blocks = -(-lengths // BLOCK)
        owners = np.repeat(np.arange(len(texts)), blocks)
        begin = texts.offsets[:-1][owners] + BLOCK * (np.arange(len(owners)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        size = np.minimum(texts.offsets[1:][owners] - begin, BLOCK)
        order = np.argsort(-size, kind="stable")
        owners, begin, size = owners[order], begin[order], size[order]
        symbols = self.symbols[PLAIN[texts.data]]
        lanes = np.searchsorted(-size, -np.arange(BLOCK), side="left")
        starts = np.array(self.starts, dtype=np.int32)[:, None]
        states = np.repeat(starts, len(owners), axis=1)
        phrases = np.ones(states.shape, dtype=np.int32)
        for step in range(BLOCK):
            n = lanes[step]
            if not n:
                break
            state, symbol = states[:, :n], symbols[begin[:n] + step]
            lone = state >= self.forks
            # a state with a single next byte ends the phrase at any other one
            found = self.table[np.where(lone, starts, state) * self.width + symbol] | lone
            found = np.where(self.only[state] == symbol, 2 * self.then[state], found)
            phrases[:, :n] += found & 1
            states[:, :n] = found >> 1
        total = np.stack([np.bincount(owners, p, minlength=len(texts)) for p in phrases])
        return total * self.bits[:, None]


#: Lower-case letters stay, as do non-ASCII bytes; all else is a blank.
PLAIN = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint8)


def plain(text: bytes) -> bytes:
    return text.lower().translate(PLAIN.tobytes())


def learn_languages(
    labelled: DataFrame, most_rows: int = 100, most_chars: int = 60_000, language: str = "lang"
) -> LanguageModel:
    """Fit a model on a bounded sample of rows with a language.

    Of each language, about ``most_rows`` rows are drawn by a hash of their id.
    Their whole texts are learnt as long as ``most_chars`` characters in total have
    room for them; if none fits, the shortest text of the language is learnt
    alone.  Rows with a null text or language are passed over.
    """
    rows = labelled.select("doc_id", F.col(language).cast("string").alias("lang"), F.lower("text").alias("text"))
    rows = rows.filter("lang IS NOT NULL AND text IS NOT NULL")
    shortest = F.min(F.struct(F.length("text"), "doc_id")).alias("shortest")
    sizes = {r.lang: r for r in rows.groupBy("lang").agg(F.count("*").alias("n"), shortest).collect()}
    if not sizes:
        return LanguageModel({})
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for k, r in sizes.items() for x in (k, most_rows / r.n)])
    drawn = rows.filter((draw < shares[F.col("lang")]) & (F.length("text") <= most_chars))
    samples: dict[str, list[str]] = {}
    room = dict.fromkeys(sizes, most_chars)
    for r in sorted(drawn.collect(), key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.text)):
        if len(r.text) <= room[r.lang]:
            samples.setdefault(r.lang, []).append(r.text)
            room[r.lang] -= len(r.text)
    missed = [(F.col("lang") == k) & F.col("doc_id").eqNullSafe(r.shortest.doc_id) for k, r in sizes.items() if k not in samples]
    for condition in missed:
        r = rows.filter(condition).orderBy(F.length("text"), "text").first()
        samples[r.lang] = [r.text]
    return LanguageModel(samples)


def identify(docs: DataFrame, model: LanguageModel, keep: str = "doc_id") -> DataFrame:
    """``doc_id``, or the column that ``keep`` names, ``lang_pred`` and ``score`` of every document.

    ``score`` is how much cheaper the best language is than the next one, from
    0 (no difference) to 1; with a single known language it is 1.  Null texts,
    texts without a letter, and all texts if the model knows no language, get
    ``und`` with score 0.  Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Texts) -> list[pa.Array]:
        model = shared.value
        if not model.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        costs = model.costs(texts)
        best = costs.argmin(axis=0)
        ranked = np.sort(costs, axis=0)
        next_best = ranked[1] if len(ranked) > 1 else np.full(len(texts), np.inf)
        score = 1 - ranked[0] / np.maximum(next_best, 1e-9)
        return [pa.array(model.languages).take(pa.array(best)), pa.array(np.clip(score, 0, 1))]

    known = docs.select(keep, F.lower("text").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    found = with_text_columns(known, "lang_pred string, score double", judge, [keep, "has_letter"])
    return found.select(
        keep,
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )
