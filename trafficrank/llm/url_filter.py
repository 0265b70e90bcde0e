"""URL rules matched by one bit-parallel automaton for all patterns.

Every rule names a host, all of whose subdomains it covers, and the start of a
path.  A rule becomes one glob pattern over ``host + path``; the literals of
all patterns lie end to end in a row of 64-bit words, one bit for each state.
Reading one byte of a url then moves the states of all patterns at once with a
shift and a mask (Shift-And), and a column of urls is read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.texts import as_texts

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
AT_ONCE = 8192


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` for a host, its subdomains, and a path start."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


#: Block one top-level domain but keep the English part of example.net; block
#: the German part of example.com; allow the French part of all org hosts.
DEFAULT_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


class Automaton:
    """Shift-And masks of globs of the form ``host/path*`` and ``*.host/path*``.

    A pattern of n bytes takes n + 1 states: the one before its first byte and
    one behind each byte.  The first state of a subdomain pattern stays alive
    until the host ends; the last state of every pattern stays alive for good.
    """

    def __init__(self, patterns: Sequence[tuple[bytes, bool]]):
        size = sum(len(text) + 1 for text, _ in patterns)
        words = (size + 63) // 64
        moves = np.zeros((256, words), dtype=np.uint64)
        stays = np.zeros((256, words), dtype=np.uint64)
        self.start = np.zeros(words, dtype=np.uint64)
        self.last: list[tuple[int, np.uint64]] = []
        at = 0
        for text, floating in patterns:
            word, bit = divmod(at, 64)
            self.start[word] |= np.uint64(1 << bit)
            if floating:
                stays[[b for b in range(256) if b != 0x2F], word] |= np.uint64(1 << bit)
            for k, byte in enumerate(text, at + 1):
                moves[byte, k // 64] |= np.uint64(1 << (k % 64))
            at += len(text)
            word, bit = divmod(at, 64)
            stays[:, word] |= np.uint64(1 << bit)
            self.last.append((word, np.uint64(1 << bit)))
            at += 1
        self.moves, self.stays = moves, stays
        self.final = np.zeros(words, dtype=np.uint64)
        for word, bit in self.last:
            self.final[word] |= bit

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row for each byte range: which patterns match it."""
        states = np.tile(self.start, (len(starts), 1))
        rows, at = np.flatnonzero(starts < ends), starts.copy()
        while len(rows):
            now, byte = states[rows], data[at[rows]]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (moved & self.moves[byte]) | (now & self.stays[byte])
            states[rows] = now
            at[rows] += 1
            # what only rests in last states can't change any more
            rows = rows[(at[rows] < ends[rows]) & (now & ~self.final).any(axis=1)]
        return np.stack([(states[:, word] & bit) != 0 for word, bit in self.last], axis=1) if self.last else np.zeros((len(starts), 0), bool)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case;
    empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a url without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a url.

    Of the rules that fit, the longest decides; of two equally long ones, a
    blocking one.  Where none fits, ``rule`` is null and the verdict is
    ``otherwise``.  Existing columns of these four names are replaced.  The
    rules are a fixed list in the program, so every task holds them all.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.text), r.verdict != "block", r.text))
    automaton = Automaton(
        [p for r in ranked for p in ((r.text.encode(), False), (f".{r.text}".encode(), True))]
    )

    @F.pandas_udf("int")
    def deciding(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            found = [np.empty(0, dtype=np.int32)]
            for k in range(0, len(urls), AT_ONCE):
                texts = as_texts(pa.array(urls.iloc[k : k + AT_ONCE], type=pa.string()))
                hits = automaton.matches(texts.data, texts.offsets[:-1], texts.offsets[1:])
                hits = hits.reshape(len(texts), len(ranked), 2).any(axis=2)
                hits = np.concatenate([hits, np.ones((len(texts), 1), bool)], axis=1)
                found.append(hits.argmax(axis=1).astype(np.int32))
            yield pd.Series(np.concatenate(found))

    names = F.array(*[F.lit(r.text) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit(otherwise))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("rule", deciding(F.concat("host", "path")))
    return judged.withColumn("verdict", F.get(verdicts, "rule")).withColumn("rule", F.get(names, "rule"))
