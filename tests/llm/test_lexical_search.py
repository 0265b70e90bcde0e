"""Ranked search against a plain version over made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from trafficrank.llm.lexical_search import build_index, search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def best(docs, items, most):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    held = [(doc_id, c) for doc_id, c in held if c]
    N, L = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    result = set()
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            m = 75 + 25 * sum(c.values()) * N // L
            score = sum(
                math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            scored += [(-score, doc_id)] if score > 0 else []
        result |= {(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scored)[:most])}
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["The", "straße", "東京", "a_b", "x-9"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(draw.choices(words, weights, k=draw.randint(0, 80)))) for k in range(900)]
    docs += [(900, None), (901, ""), (902, "... !"), (None, "w1 w2"), (903, "w7 " * 60_000), (5, docs[5][1]), (904, docs[6][1])]
    items = [(k, " ".join(draw.choices(words, k=draw.randint(1, 25)))) for k in range(30)]
    return docs, items + [(30, None), (31, "nowhere"), (32, "w0 W0 w0"), (33, docs[7][1]), (34, "")]


@pytest.mark.parametrize("parts, most", [(1, 20), (7, 3), (2, 2000)])
def test_the_best_documents_of_every_item(spark, rows, scratch, parts, most):
    docs, items = rows
    build_index(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(parts), scratch + "/index")
    found = search(spark, scratch + "/index", spark.createDataFrame(items, "item_id int, text string"), most, at_once=20)
    assert sorted(tuple(r) for r in found.collect()) == sorted(best(docs, items, most))


def test_no_documents_or_no_items(spark, rows, scratch):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string")
    items = spark.createDataFrame(rows[1], "item_id int, text string")
    build_index(docs.limit(0), scratch + "/none")
    assert search(spark, scratch + "/none", items).count() == 0
    build_index(docs, scratch + "/some")
    assert search(spark, scratch + "/some", items.limit(0)).count() == 0
