import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wardhouse.llm.toxicity import fit_ordinal, fit_severity, score_severity, stems


def made_up(n, seed):
    """Texts of made-up words; in toxic ones a few begin with the invented stem "grubz"."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeilnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(10, 200))]
        toxic.append(int(i % 5 == 0))
        for at in range(0, len(text), 15) if toxic[-1] else ():
            text[at] = "Grubz" + rng.choice(words)
        texts.append(" ".join(text))
    return texts, toxic


def test_held_out_documents(spark, docs_of):
    texts, toxic = made_up(600, 1)
    docs = docs_of(texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = score_severity(docs.withColumn("severity", F.lit("x")).withColumn("toxic", F.lit(1)), fit_severity(docs, labels)).collect()
    assert len(rows) == 600
    held_out = [(r.toxic, toxic[r.doc_id]) for r in rows if r.doc_id >= 300]
    assert sum(found == real for found, real in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.severity <= 2 for r in rows)


def test_odd_rows_and_no_labels(spark, docs_of):
    docs = docs_of([None, "", "...", "a " * 300_000, "é"])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = score_severity(docs, fit_severity(docs, none)).collect()
    assert len(rows) == 5 and not any(r.toxic for r in rows)
    texts, toxic = made_up(100, 2)
    model = fit_severity(docs_of(texts), spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    assert not any(r.toxic for r in score_severity(docs, model).collect())
    assert score_severity(docs_of([]), model).count() == 0


def test_text_keys_that_repeat(spark):
    texts, toxic = made_up(200, 3)
    docs = spark.createDataFrame([(f"d{i}", text) for i, text in enumerate(texts)] * 2 + [(None, "x")], "name string, text string")
    labels = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(toxic)], "name string, toxic int")
    rows = score_severity(docs, fit_severity(docs, labels, key="name")).where("name is not null").collect()
    assert sum(r.toxic == toxic[int(r.name[1:])] for r in rows) >= 0.98 * 400


def test_stems_end_with_their_word():
    row, key, share = stems(pa.array(["abcdef abc", None, "abcd", "efgh"]))
    names = [int(k).to_bytes(8, "big")[1:].lstrip(b"\0")[: int(k) >> 56] for k in key]
    assert sorted(zip(row.tolist(), names, share.tolist())) == [(0, b"abcd", 0.5), (0, b"abcde", 0.5), (0, b"abcdef", 0.5), (2, b"abcd", 1.0), (3, b"efgh", 1.0)]


def test_thresholds_are_ordered_and_grades_recovered():
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1, 900)
    grades = np.digitize(x, [0.4, 0.7])
    weights, thresholds = fit_ordinal(np.arange(900), np.zeros(900, int), x, grades, 1)
    assert thresholds[0] < thresholds[1]
    assert np.mean(np.digitize(x * weights[0], thresholds) == grades) > 0.97
