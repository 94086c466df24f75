import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardhouse.llm.language import codewords, fit_languages, predict_language

# Syllables of three made-up languages.
SYLLABLES = {"xa": "the and ing er th on", "xb": "der und ein sch ge en", "xc": "el la ción que ado os"}


def say(lang, n, rng):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = [(i, say(lang, rng.randint(4, 60), rng), lang) for i in range(600) for lang in [rng.choice("xa xa xa xa xb xc".split())]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_language(docs.where("doc_id >= 300").withColumn("score", F.lit("x")), fit_languages(docs.where("doc_id < 300"))).collect()
    assert len(found) == 300
    assert sum(r.lang == r.lang_pred for r in found) >= 297
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, docs_of):
    rng = random.Random(1)
    train = docs_of([say("xa", 50, rng), None, ""]).unionAll(docs_of([say("xb", 50, rng)]).withColumn("lang", F.lit("xb")))
    texts = [None, "", "12 34 !?", "the " * 300_000, "é", "t"]
    found = {r.doc_id: r for r in predict_language(docs_of(texts), fit_languages(train)).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert found[3].score > 0.9 and found[4].lang_pred in ("en", "xb")
    assert {r.lang_pred for r in predict_language(docs_of(texts), fit_languages(docs_of([]))).collect()} == {"und"}


def test_texts_do_not_depend_on_their_neighbours(spark, docs_of):
    rng = random.Random(2)
    model = fit_languages(docs_of([say("xa", 80, rng)]).unionAll(docs_of([say("xb", 80, rng)]).withColumn("lang", F.lit("xb"))))
    texts = [say("xa", 3, rng), say("xb", 3, rng), "x"]
    alone = [predict_language(docs_of([t]), model).first().score for t in texts]
    assert [r.score for r in predict_language(docs_of(texts).coalesce(1), model).orderBy("doc_id").collect()] == pytest.approx(alone)


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 7, 40])
def test_codewords_differ(languages):
    code = codewords(languages)
    assert code.shape[0] == languages and len(np.unique(code, axis=0)) == languages
