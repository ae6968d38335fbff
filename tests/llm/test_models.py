"""Classifiers on small made-up texts: held-out accuracy and defined results for odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import language, quality, toxicity

SYLLABLES = {"aa": "ka lo mi ra su ten".split(), "bb": "sch ung ver zw ich ß".split()}
ODD = [None, "", "123 !?", "\0", "é" * 5]


def words(kind, r, n):
    return [" ".join("".join(r.choices(SYLLABLES[kind], k=r.randint(1, 3))) for _ in range(n))][0]


def test_languages_are_told_apart(spark, make_docs):
    r = random.Random(1)
    made = [(i, words("aa" if i % 2 else "bb", r, r.randint(8, 200))) for i in range(240)]
    docs = make_docs(made).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    model = language.train_language_model(docs, docs.filter("doc_id < 160").select("doc_id", "lang"))
    held = language.identify_language(docs.filter("doc_id >= 160"), model).filter("language.lang = lang").count()
    assert held >= 78
    odd = language.identify_language(make_docs(ODD), model).orderBy("doc_id").collect()
    assert [r.language.lang for r in odd[:4]] == ["und"] * 4 and all(0 <= r.language.score <= 1 for r in odd)
    long = language.identify_language(make_docs([words("bb", r, 60_000)]), model).first()
    assert long.language.lang == "bb"


def test_language_without_labels_is_unknown(make_docs):
    docs = make_docs(["some words"])
    assert language.train_language_model(docs, docs.select("doc_id", F.lit(None).cast("string").alias("lang"))) is None
    assert language.identify_language(docs, None).first().language.lang == "und"


@pytest.fixture(scope="module")
def toxic_rows():
    """Made-up texts; an invented word family, ``grobl...``, marks the toxic ones."""
    r, rows = random.Random(2), []
    for i in range(400):
        text = words("aa", r, 60).split()
        if i % 4 == 0:
            text.insert(r.randint(0, 60), "grobl" + r.choice("a e i o u ar en is ot um".split()))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_toxic_stems_are_learned_with_their_endings(spark, make_docs, toxic_rows):
    docs = make_docs([(i, t) for i, t, _ in toxic_rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in toxic_rows], "doc_id long, toxic int")
    odd = spark.createDataFrame([(None, 1), (3, None), (0, 1), (0, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_grammar(docs, labels.filter("doc_id < 300").union(odd))
    assert [*model.stems] == ["grobl"]
    held = toxicity.score_toxicity(docs.filter("doc_id >= 300"), model)
    assert held.filter("(toxicity.score >= 0.5) != (doc_id % 4 = 0)").count() == 0
    scores = [r.toxicity.score for r in toxicity.score_toxicity(make_docs(ODD), model).collect()]
    assert len(set(scores)) == 1 and 0 <= scores[0] < 0.5


def test_long_clean_texts_stay_clean(make_docs, spark, toxic_rows):
    """A few chance matches in a very long text do not make it toxic; the usual rate of them does."""
    docs = make_docs([(i, t) for i, t, _ in toxic_rows])
    model = toxicity.train_toxicity_grammar(docs, spark.createDataFrame([(i, y) for i, _, y in toxic_rows],
                                                                        "doc_id long, toxic int"))
    r = random.Random(11)
    filler = [words("aa", r, 60) for _ in range(500)]
    clean = " ".join(t + " groblen." * (i % 100 == 0) for i, t in enumerate(filler))
    toxic = " ".join(t + " groblen." for t in filler)
    scores, clauses = model.judge([clean, toxic, filler[0] + " groblen."])
    assert scores[0] < 0.5 < min(scores[1:]) and clauses == [5, 500, 1]


def test_stems_of_rare_languages_are_learned(spark, make_docs):
    """Made-up texts: one language has 600 toxic texts, the other 12, with an insult of its own."""
    r, rows = random.Random(12), []
    for i in range(1500):
        rows.append((i, "aa", words("aa", r, 40) + " groblen" * (i < 600), int(i < 600)))
    for i in range(1500, 1600):
        rows.append((i, "bb", words("bb", r, 40) + " fnarpig" * (i < 1512), int(i < 1512)))
    docs = make_docs([(i, t) for i, _, t, _ in rows]).withColumn("lang", F.when(F.col("doc_id") < 1500, "aa").otherwise("bb"))
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity_grammar(docs, labels, per_class=300)
    assert {s[:3] for s in model.stems} == {"gro", "fna"}
    assert min(model.judge(["ung fnarpig ver", "ka groblen lo"])[0]) > 0.5 > model.judge(["ung ver ka lo"])[0][0]


def test_stems_are_found_inside_scripts_without_spaces(spark, make_docs):
    """Made-up rows of random characters; an invented insult of two characters stands somewhere inside the toxic ones."""
    r, rows = random.Random(13), []
    for i in range(600):
        text = [r.choice("天地山水火木金土日月人口手足田石竹米") for _ in range(60)]
        for k in (14, 29, 44):
            text[k] = "。"
        rows.append((i, "".join(text[:20] + ["龘龖"] * (i % 4 == 0) + text[20:]), int(i % 4 == 0)))
    docs = make_docs([(i, t) for i, t, _ in rows], "cc")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity_grammar(docs, labels.filter("doc_id < 400"))
    assert "龘龖" in model.stems and all("龖" in s for s in model.stems)
    scores, clauses = model.judge([t for i, t, _ in rows if i >= 400])
    assert [s >= 0.5 for s in scores] == [i % 4 == 0 for i in range(400, 600)] and max(clauses) == 1


def test_clauses_weigh_targets_negation_and_reports():
    model = toxicity.ClauseGrammar({"grobl": 4.0})
    plain, addressed, denied, reported = (model.clause(c.split()) for c in (
        "a groblen", "you groblen", "not a groblen", "they called him groblen"))
    assert denied < reported < plain < addressed
    assert model.clause("kill time".split()) < 1 < model.clause("you i will kill".split()) + 1
    assert model.clause("kill you groblen".split()) > addressed
    assert model.matches("Fine. What a GROBLEN day! Fine.") == [("what a groblen day", 4.0)]
    assert model.matches("angrobl") == []


def test_no_labels_leave_a_usable_grammar(spark, make_docs):
    docs = make_docs(["some words"])
    model = toxicity.train_toxicity_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().toxicity.score < 0.5


def test_quality_is_learned_from_shapes_and_repeats(spark, make_docs):
    r, rows = random.Random(3), []
    for i in range(600):
        text = words("aa", r, r.randint(20, 80))
        bad = i % 3 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join(w for w in text.split() for _ in range(6))
        rows.append((i, text, int(not bad)))
    docs = make_docs([(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels.filter("doc_id < 400"))
    held = quality.score_quality(docs.filter("doc_id >= 400"), model)
    assert held.filter("(quality >= 0.5) != (doc_id % 3 != 0)").count() <= 4
    odd = quality.score_quality(make_docs([*ODD, "word"]), model).orderBy("doc_id").collect()
    assert odd[0].quality == odd[1].quality and all(0 <= r.quality <= 1 for r in odd)
    blank = quality.train_quality_model(docs, labels.limit(0))
    assert quality.score_quality(docs, blank).first().quality == 0.5


@pytest.mark.parametrize("pairs, gap", [((("ka", "lo"), ("mi", "ra")), " "), ((("天", "地"), ("山", "水")), "")])
def test_quality_sees_the_order_of_words(pairs, gap):
    """Made-up texts of equal words: good ones have them in one order, poor ones in the other. The second
    script has no spaces, so each character is a word."""
    r, texts, labels = random.Random(4), [], []
    for i in range(400):
        chosen = [p if i % 2 else p[::-1] for p in r.choices(pairs, k=r.randint(5, 30))]
        texts.append((gap + "。" + gap).join(gap.join(p) for p in chosen))
        labels.append(i % 2)
    model = quality.FollowTheLeader()
    model.learn(texts[:300], labels[:300])
    assert [int(s >= 0.5) for s in model.score(texts[300:])[0]] == labels[300:]


def test_quality_has_one_feature_of_each_kind_for_every_word():
    for text, n in [(None, 0), (" 　\n", 0), ("Hello world", 2), ("Héllo wörld", 2), ("很好很好", 4), ("ok 很好", 3)]:
        assert quality.features(text).shape == (quality.KINDS, n)
    assert (quality.features("plain words")[2:] == quality.features("pläin wörds")[2:]).all()
