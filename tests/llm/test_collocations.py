"""Phrases against a plain count over made-up texts."""

import random
import re
from collections import Counter

import pytest

from trafficrank.llm.collocations import collocations, frequent_phrases

BREAKS, BLANKS = re.compile("[.,;:!?\n\x0b\x0c\r]"), re.compile("[ \t]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def counts(rows):
    """How often each phrase of up to four words occurs, by language."""
    found, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in BREAKS.split(lower(text)):
            words = [w for w in BLANKS.split(piece) if w]
            sizes[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return found, sizes


def best(rows, least, most):
    found, sizes = counts(rows)
    candidates = {x: f for x, f in found.items() if len(x[1]) > 1 and f >= least}
    result = {}
    for (lang, words), a in candidates.items():
        around = [
            f for (other, longer), f in candidates.items()
            if other == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if any(100 * f >= 80 * a for f in around):
            continue
        cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, k + 1, p.decode(), -a, l, r, sizes[lang], -score)
        for lang, rows in result.items() for k, (score, a, p, l, r) in enumerate(sorted(rows)[:most])
    }


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["new", "york", "City", "of", "the", "é", "東京", "a$b", "x"]
    texts = [
        "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randint(0, 60)))
        for _ in range(150)
    ]
    rows = [(draw.choice(["aa", "bb", None]), t) for t in texts]
    rows += [("aa", "United States of America")] * 40 + [("aa", None), ("bb", ""), ("bb", " . "), ("cc", "once only")]
    return rows + [("aa", "so so so so so so " * 9), ("dd", "far " * 40_000)]


@pytest.mark.parametrize("shards", [1, 3, 4])
def test_every_frequent_phrase_is_counted_once(spark, rows, shards):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    frequent, sizes = frequent_phrases(docs, least=12, shards=shards, slot_bits=16)
    want, n = counts(rows)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.f for r in frequent.collect()} == {x: f for x, f in want.items() if f >= 12}
    assert {r.lang: r.n for r in sizes.collect()} == {lang: k for lang, k in n.items() if k}


def test_phrases_are_ranked_as_in_a_plain_version(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    found = collocations(docs, most=25, least=10)
    assert {tuple(r) for r in found.collect()} == best(rows, 10, 25)


def test_a_crowded_table_of_slots_changes_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in collocations(docs, least=10, slot_bits=3).collect()} == best(rows, 10, 2000)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
