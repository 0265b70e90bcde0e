"""What steps on whole texts store, shuffle and hold in memory."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import label_language
from trafficrank.llm.language_id import LanguageModel, plain
from trafficrank.llm.line_dedup import remove_spread_lines
from trafficrank.llm.line_frequency import judge_lines
from trafficrank.llm.near_duplicates import PARITIES, _lead, _rare_shingles, _with_leaders
from trafficrank.llm.substring_dedup import remove_repeats
from trafficrank.llm.texts import as_texts
from trafficrank.session import materialize


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_cut_into_lines_once(docs):
    assert "MapInArrow" not in plan(remove_spread_lines(docs))


def test_lists_of_common_lines_are_not_broadcast(docs):
    assert "Broadcast" not in plan(judge_lines(docs))


def test_repeated_places_are_stored_before_texts_move(docs):
    text = plan(remove_repeats(docs))
    assert text.count("MapInArrow") == 1 and text.count("Join") <= 2


def test_languages_are_found_without_a_shuffle(spark, docs):
    text = plan(label_language(spark, docs, ""))
    assert "Join" not in text and "Aggregate" not in text


def test_long_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = materialize(rows.mapInArrow(sizes, "size long")).agg(F.max("size"), F.sum("size")).first()
    assert found[0] < 8 << 20 and found[1] >= 2000 * 10_000


def test_sketches_are_met_once_for_each_id(spark):
    rows = spark.createDataFrame([(k, i, i, i == 1) for k in range(50) for i in (1, 2)], "key long, id long, component long, leads boolean")
    sketches = spark.createDataFrame([(i, 9, *[0] * len(PARITIES)) for i in (1, 2)], ", ".join(["id long", "size long", *[f"{c} long" for c in PARITIES]]))
    pairs = _with_leaders(rows, sketches)
    assert [tuple(r) for r in pairs.collect()] == [(2, 1)]
    assert sum("Join" in line for line in pairs._jdf.queryExecution().optimizedPlan().toString().split("\n")) == 1


def test_language_models_are_small_and_count_phrases():
    # Made-up texts of random letters.
    draw = random.Random(1)
    samples = {x: ["".join(draw.choices(letters, k=20_000))] for x, letters in (("a", "abcdefghijkl "), ("b", "ghijklmnopqrstuvwxyz "))}
    model = LanguageModel(samples)
    assert sum(x.nbytes for x in vars(model).values() if hasattr(x, "nbytes")) < 60 * 40_000
    texts = ["", "a", "bad cab 7 jihg", "zzz\u00e9 hijk", samples["a"][0][500:700], "".join(draw.choices("abghyz ", k=250))]
    costs = model.costs(as_texts(pa.array(texts)))
    for k, language in enumerate(model.languages):
        learnt = plain(samples[language][0].encode())
        for text, cost in zip(texts, costs[k]):
            phrases, phrase = int(text != ""), b""
            for byte in plain(text.encode()):
                phrase += bytes([byte])
                if phrase not in learnt:
                    phrases, phrase = phrases + 1, phrase[-1:] if phrase[-1:] in learnt else b""
            assert cost == pytest.approx(phrases * model.bits[k])


def test_sets_with_many_common_shingles_are_not_all_paired(spark):
    sets = [(k, k, [*range(40), *range(1000 * k, 1000 * k + 20)]) for k in range(1, 200)]
    rows = _rare_shingles(spark.createDataFrame(sets, "id long, component long, shingles array<long>"))
    assert _lead(rows).count() == 0


def test_similar_sets_meet_at_rare_shingles(spark):
    draw = random.Random(2)
    base = [draw.sample(range(60), 40) for _ in range(4)]
    found = [set(x[: draw.randint(28, 40)]) | set(draw.sample(range(60, 90), draw.randint(0, 6))) for x in base * 15]
    sets = spark.createDataFrame([(k, k // 4 * 4, sorted(x)) for k, x in enumerate(found)], "id long, component long, shingles array<long>")
    sketches = sets.select("id", F.size("shingles").alias("size"), *[F.lit(0).cast("long").alias(c) for c in PARITIES])
    pairs = {(r.a, r.b) for r in _with_leaders(_lead(_rare_shingles(sets)), sketches).collect()}
    similar = {
        (b, a) for a, b in itertools.combinations(range(len(found)), 2)
        if a // 4 != b // 4 and 100 * len(found[a] & found[b]) >= 75 * len(found[a] | found[b])
    }
    assert similar and similar <= pairs
