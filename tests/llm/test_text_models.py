"""Learnt models on made-up languages and labels, judged on held-out rows; and
the corpus pipeline."""

import random

import corpus_pipeline
from samples import sample
from trafficrank.llm.language_id import identify, learn_languages
from trafficrank.llm.toxicity import learn_toxicity, score_toxicity

SYLLABLES = {"xx": ["the", "ing", "tion", "er", "an"], "yy": ["der", "sch", "ung", "ein", "ü"], "zz": ["que", "eau", "ñ", "os", "la"]}


def _sentence(draw, syllables, count):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(count)).capitalize()


def test_languages_of_held_out_texts(spark, nothing):
    draw = random.Random(3)
    rows = [(k, _sentence(draw, SYLLABLES[x], draw.randint(5, 200)), x) for k, x in enumerate(list(SYLLABLES) * 100)]
    rows += [(900, None, "xx"), (901, "12 !?", "xx"), (902, "", None), (903, "ThE tHiNg", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in identify(table, model).collect()}
    held_out = [r for r in rows if r[0] % 2 and r[0] < 900]
    assert sum(found[k].lang_pred == x for k, _, x in held_out) >= 0.98 * len(held_out)
    assert [found[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify(nothing, model).count() == 0
    assert identify(table, learn_languages(nothing)).where("lang_pred != 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark, nothing):
    draw = random.Random(4)
    rows, labels = [], []
    for k in range(600):
        own = _sentence(draw, SYLLABLES["xx"], 60).split()
        if k % 5 == 0:
            for _ in range(4):
                own.insert(draw.randint(0, 50), draw.choice(["Fiend,", "vermin", "wretch.", "lout"]))
        rows.append((k, " ".join(own)))
        labels.append((k, int(k % 5 == 0)))
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (5000, 1), (7, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table, learn_toxicity(table, marks.where("doc_id % 3 != 1"))).collect()}
    held_out = [x for x in labels if x[0] % 3 == 1]
    assert sum(found[k].predicted == x for k, x in held_out) >= 0.97 * len(held_out)
    assert found[900].score == found[901].score and all(0 <= r.score <= 1 for r in found.values())
    blank = learn_toxicity(table, marks.where("toxic = 0"))
    assert score_toxicity(table, blank).where("predicted = 1").count() == 0
    assert score_toxicity(nothing, blank).count() == 0


def test_pipeline_stages(spark):
    folder = sample("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.5 * before < docs.count() <= before, name
    sequences = corpus_pipeline.run(spark, folder)
    assert sequences.select("doc_id").distinct().count() == docs.count()
    assert sequences.where("length != size(ids)").count() == 0


def test_a_language_with_little_text_changes_no_other_prediction(spark):
    draw = random.Random(4)
    vocabulary = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(200)]
                  for lang, letters in (("aa", "abcdefghij"), ("bb", "hijklmnopq"))}
    rows = [(k, " ".join(draw.choices(vocabulary[lang], k=80)), lang) for k in range(60) for lang in vocabulary]
    rows = [(k, text, lang) for k, (_, text, lang) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rare = docs.union(spark.createDataFrame([(900, "hi", "cc"), (901, "q" * 70_000, "dd")], docs.schema))
    found = identify(docs, learn_languages(rare))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {k: lang for k, _, lang in rows}
