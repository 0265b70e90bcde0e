"""Operators on texts against plain versions, on small rows with odd cases."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trafficrank.llm.components import components
from trafficrank.llm.decontamination import verbatim_matches, without_test_items
from trafficrank.llm.line_dedup import remove_spread_lines, spread_lines
from trafficrank.llm.line_frequency import judge_lines
from trafficrank.llm.near_duplicates import near_duplicates, sketch_columns
from trafficrank.llm.packing import pack
from trafficrank.llm.substring_dedup import remove_repeats
from trafficrank.llm.texts import BLANKS, as_texts, hash_spans, word_spans
from trafficrank.llm.token_files import Table, decode, encode, read_token_files, shares, write_token_files
from trafficrank.llm.tokens import TextEncoder, default_tokenizer
from trafficrank.llm.url_filter import Rule, judge_urls

from .conftest import text


def _lower(text):
    return text.encode().lower().decode()


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_words_and_hashes():
    texts = as_texts(pa.array(["ab c", None, "c ab", "é\tab", "a" * 40 + "b", "a" * 40 + "c"]))
    starts, ends = word_spans(texts, BLANKS)
    assert [bytes(texts.data[a:b]).decode() for a, b in zip(starts, ends)][:6] == ["ab", "c", "c", "ab", "é", "ab"]
    found = hash_spans(texts.data, starts, ends)
    assert found[0] == found[3] == found[5] and found[1] == found[2] and len(set(found.tolist())) == 5


def test_matches_of_test_items(spark, docs, nothing):
    texts = _texts(docs)
    first, other = texts[0].split(), texts[10].split()
    items = [(1, " ".join(first[5:30])), (2, " ".join(other[:12]).upper()), (10, "one"), (3, None), (4, " , "), (5, "no such words " * 5), (None, texts[0])]
    items = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    sought = {}
    for row in items.collect():
        found = pattern.findall(_lower(row.text or "")) if row.item_id else []
        for k in range(max(1, len(found) - 9)) if found else []:
            sought.setdefault(tuple(found[k : k + 10]), set()).add(str(row.item_id))
    rows = verbatim_matches(docs, items).collect()
    assert len(rows) == docs.count()
    for row in rows:
        own, hit, ids = pattern.findall(_lower(texts[row.doc_id])), set(), set()
        for window, holders in sought.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= holders
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(own), len(hit), ids)
    longest = [m for r in rows if r.doc_id == 0 for m in r.matches]
    assert [(m.item_id, m.start, m.length) for m in longest] == [("1", 5, 25)]
    kept = without_test_items(docs, items)
    assert kept.columns == docs.columns and {0, 7, 10}.isdisjoint(_texts(kept)) and {4, 5, 17} <= set(_texts(kept))
    assert verbatim_matches(nothing, items).count() == 0
    assert verbatim_matches(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages(docs, nothing):
    docs = docs.dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for doc_id, text in sorted(_texts(docs).items()):
        data = text.encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = True
            seen.add(part)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for g, _ in itertools.groupby(gone.tolist()) if g)
        expected[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest(), rest)
    found = remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found} == expected
    assert remove_repeats(nothing).count() == 0


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    shared, long_text, short_text = text(51, 30), text(52, 400), text(53, 20)
    rows = [(7, long_text + shared), (7, shared + short_text), (7, shared + short_text), (9, shared), (9, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_size = {}
    for row in found:
        by_size.setdefault((row.doc_id, row.n_bytes), []).append(row.n_removed)
    assert by_size[9, len(shared)] == [len(shared)] and by_size[9, 0] == [0]
    long_gone, short_gone = by_size[7, len(long_text + shared)], by_size[7, len(shared + short_text)]
    assert sorted([long_gone[0], short_gone[0]]) == [0, len(shared)] and short_gone[0] == short_gone[1]


def test_near_duplicates(docs, nothing):
    sets = {}
    for doc_id, text in _texts(docs).items():
        own = _lower(text).encode().split()
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert len(set(group.values())) < len(group) - 3
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("size, fewer", [(4, 1), (5, 1), (8, 2), (12, 3), (16, 4), (40, 10), (100, 25)])
def test_similar_short_texts_always_share_a_key(size, fewer):
    # Made-up texts, and each without its last words: exactly 75% similar, or just above.
    count = 200_000 // size
    longer = [" ".join(f"{k}x{j}" for j in range(size + 4)) for k in range(count)]
    shorter = [" ".join(x.split()[:-fewer]) for x in longer]
    left, right = (sketch_columns(as_texts(pa.array(x)))[-1].to_pylist() for x in (longer, shorter))
    assert sum(set(a).isdisjoint(b) for a, b in zip(left, right)) == 0


def test_components(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 101), (7, 7), (None, 3), (55, 55)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {k: 1 for k in range(2, 41)} | {101: 100}


def test_line_quality(docs, nothing):
    texts = _texts(docs)
    rows = judge_lines(docs, min_documents=2).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id]
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        count = Counter(runs)
        again = {j for k, x in enumerate(runs) if count[x] > 1 for j in range(k, k + 8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(again))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(own) < 20 or 100 * len(again) > 30 * len(own))
        assert not (row.base_failed and row.kept)
    assert judge_lines(nothing).count() == 0


def test_pages_of_common_lines_are_rejected(spark):
    menu = "home news sport weather travel culture opinion video contact about help terms"
    rows = [(k, f"{menu}\n{menu} more\nstory {k} has {k} own words", "host") for k in range(30)]
    rows += [(100 + k, f"{menu}\n" + " ".join(f"w{k}x{j}" for j in range(50)), "host") for k in range(30)]
    rows += [(200 + k, " ".join(f"copy{j}" for j in range(50)), "host") for k in range(30)]
    found = judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("NOT kept").collect()} == set(range(30))


def test_a_shared_line_is_common_whatever_its_length_and_copies(spark):
    # Made-up pages: a notice longer than their own text, and a menu that copies carry too.
    notice, menu = text(50, 60), text(51, 12)
    rows = [(k, f"{notice}\n{text(1000 + k, 5)}", "a") for k in range(25)]
    rows += [(100 + k, f"{menu}\n{text(2000 + k, 40)}", "b") for k in range(25)]
    rows += [(200 + k, f"{menu}\n{text(52, 40)}", "b") for k in range(80)]
    found = judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(25))
    assert {r.common_words for r in found if r.doc_id < 100} == {60}
    assert {r.common_words for r in found if r.doc_id >= 100} == {12}


def test_common_lines_are_removed(spark):
    # Made-up pages with a menu at the top, in the middle or at the end.
    menu, page = text(70, 12), {}
    for k in range(24):
        own = [text(3000 + k, 15), text(4000 + k, 15)]
        own.insert(k % 3, "")
        page[k] = "\n".join(own)
        own.insert(k % 4, f" {menu.upper()} ")
        page[k] = page[k], "\n".join(own)
    rows = [(k, whole, "a") for k, (_, whole) in page.items()]
    rows += [(100, menu, "a"), (101, f"{menu}\n{menu}", "a"), (102, None, "a"), (103, "", "a"), (104, menu, "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in judge_lines(table).collect()}
    assert found == {k: own for k, (own, _) in page.items()} | {100: "", 101: "", 102: None, 103: "", 104: menu}


def test_lines_on_many_sites_go(spark, docs, nothing):
    notice, rows = "All rights reserved.", []
    for k in range(40):
        rows.append((k, f"own line {k} with some words\n {notice.upper()} \n\nanother one {k} here", f"site{k % 12}"))
    rows += [(100 + k, "a whole page\nthat was copied", f"site{k}") for k in range(12)]
    rows += [(200, None, None), (201, "", "site1"), (202, "on nine sites", "site1")] + [(300 + k, "on nine sites\n" + "w " * 40 + str(k), f"site{k % 9}") for k in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert spread_lines(table).where("sites = 12").count() == 3
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_spread_lines(table).collect()}
    assert found[3] == ("own line 3 with some words\n\nanother one 3 here", 1)
    assert found[105] == ("a whole page\nthat was copied", 0)
    assert found[200] == (None, 0) and found[201] == ("", 0) and found[305][1] == 0
    assert remove_spread_lines(docs).count() == docs.count() and remove_spread_lines(nothing).count() == 0


def test_shared_lines_go_from_pages_with_little_else(spark):
    # Made-up pages: a long notice with a few words of their own, and one page copied to all sites.
    notice, page = text(60, 30), f"{text(61, 20)}\n{text(62, 20)}"
    rows = [(k, f"{notice}\nown {k}", f"site{k}") for k in range(12)]
    rows += [(100 + k, f"{notice}\n{page}", f"site{k}") for k in range(12)]
    found = remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {k: f"own {k}" for k in range(12)} | {100 + k: page for k in range(12)}
    assert {r.removed_lines for r in found} == {1}


def test_an_article_on_many_sites_stays_whole(spark):
    # A made-up article on 12 sites: each copy ends in a line of its own, under a notice that all pages have.
    notice, article = "notice of all sites", "\n".join(text(k, 20) for k in range(70, 80))
    rows = [(k, f"{notice}\n{article}\nseen on site {k}", f"site{k}") for k in range(12)]
    rows += [(100 + k, f"{notice}\n{text(200 + k, 30)}", f"site{k % 12}") for k in range(24)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in remove_spread_lines(table).collect()}
    assert found == {k: text.removeprefix(notice + "\n") for k, text, _ in rows}


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(docs, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [*_texts(docs).values(), "don't STOP <|endoftext|>.a <|ENDOFTEXT|>", "a\u0338=\u0338 e\u0301,\u0301 12ab_c--d\x1cx\u00a0y"]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = TextEncoder(path, most_words=50)
    for _ in range(2):
        ids, bounds = encoder.encode(as_texts(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected


def _ids(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {k: tokenizer.encode(t, add_special_tokens=False).ids + [1] for k, t in _texts(docs).items()}


def test_packed_pieces_hold_every_token_once(docs, nothing):
    docs = docs.dropDuplicates(["doc_id"])
    ids, pieces = _ids(docs), pack(docs, default_tokenizer(), longest=64, with_ids=True).collect()
    joined = {k: [] for k in ids}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(joined[row.doc_id]) and row.length == len(row.ids) <= 64
        assert row.length & (row.length - 1) == 0 and row.offset == 0
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        joined[row.doc_id] += row.ids
    assert joined == ids and len({r.sequence_id for r in pieces}) == len(pieces)
    assert pack(nothing, default_tokenizer()).count() == 0
    with pytest.raises(ValueError):
        pack(docs, default_tokenizer(), longest=100)


def test_token_files_round_trip(spark, docs, nothing, scratch):
    write_token_files(docs, f"{scratch}/t", default_tokenizer())
    ids, at = _ids(docs), 0
    for row in read_token_files(spark, f"{scratch}/t").orderBy("start").collect():
        assert (row.start, row.ids, row.n_tokens) == (at, ids[row.doc_id], len(ids[row.doc_id]))
        at += row.n_tokens
    assert at == sum(map(len, ids.values())) + len(ids[10])
    write_token_files(nothing, f"{scratch}/none", default_tokenizer())
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_blocks_decode_from_every_checkpoint():
    draw = np.random.default_rng(5)
    ids = np.minimum(draw.geometric(0.01, 300_001), 60_000).astype("<u4")
    values, counts = np.unique(ids, return_counts=True)
    table = Table(values, shares(counts))
    words, marks = encode(ids, table)
    lanes = len(marks[0][2])
    assert len(marks) > 1 and words.nbytes < 1.3 * len(ids)
    for mark, until in zip(marks, [*[m[0] for m in marks[1:]], None]):
        part = decode(words, len(ids), mark, table, until)
        assert (part == ids[mark[0] * lanes :][: len(part)]).all() and len(part)


def test_urls(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "a.example", "/x"), Rule("allow", "a.example", "/x")]
    cases = {
        "http://Example.NET/en/a?b#c": ("example.net", "/en/a", "example.net/en/", "allow"),
        "http://m.example.net/EN/": ("m.example.net", "/EN/", "net/", "block"),
        "x://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.example/x.example.net/en/": ("a.example", "/x.example.net/en/", "a.example/x", "block"),
        "http://other.example/.example.net/en/": ("other.example", "/.example.net/en/", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://h.example/" + "p" * 5000: ("h.example", "/" + "p" * 5000, None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases] * 2, "url string, rule string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)
    assert judge_urls(pages.limit(0)).count() == 0
