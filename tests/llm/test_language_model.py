import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardhouse.llm.language_model import STEPS, Successors, elias_fano, from_elias_fano, score_texts


def cut(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def made_up():
    """Sentences of a small made-up vocabulary in which some words like to follow others."""
    rng = random.Random(9)
    words = [f"W{i}é" for i in range(50)]
    texts = [None, "", " \n", "new words only"]
    for _ in range(300):
        at, text = rng.randrange(50), []
        for _ in range(rng.randrange(40)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, 30])) % 50
            text.append(words[at])
        texts.append(rng.choice([" ", "\t"]).join(text))
    return texts


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_scores(spark, docs_of, block_bytes):
    texts = made_up()
    rows = score_texts(docs_of(texts).withColumn("block", F.lit("x")), F.col("doc_id") % 5 == 2, block_bytes=block_bytes, strength=(20, 5)).collect()
    train = Counter(t for i, text in enumerate(texts) if i % 5 != 2 for t in cut(text))
    pairs = Counter(p for i, text in enumerate(texts) if i % 5 != 2 for p in zip([None, *cut(text)], cut(text)))
    triples = Counter(t for i, text in enumerate(texts) if i % 5 != 2 for t in zip([None, *cut(text)], cut(text), cut(text)[1:]))
    total, kinds = sum(train.values()), len(train)
    step = lambda n: STEPS[STEPS <= n].max()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        words = cut(texts[row.doc_id])
        base = [(train[w] + 1) / (total + kinds + 1) for w in words]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(train[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(map(math.log10, base)))
        exact, path = 0, [None, *words]
        for i, (word, p) in enumerate(zip(words, base)):
            p = (step(pairs[path[i], word]) + 20 * p) / (train[path[i]] + 20)
            if i:
                p = (step(triples[path[i - 1], path[i], word]) + 5 * p) / (step(pairs[path[i - 1], path[i]]) + 5)
            exact += math.log10(p)
        assert row.score == pytest.approx(exact)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_no_documents(spark, docs_of):
    assert score_texts(docs_of([]), F.lit(False)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 6], [2**64 - 1], list(range(0, 10**6, 7)), [0, 2**40, 2**63]])
def test_elias_fano_round_trip(values):
    assert from_elias_fano(elias_fano(np.array(values, np.uint64))).tolist() == values


def test_search_in_a_level():
    """A context with very many successors, some with one, and n-grams that the level lacks."""
    rng = np.random.default_rng(4)
    keys = np.unique(np.concatenate([(7 << 28) + rng.integers(0, 1 << 28, 50_000), rng.integers(0, 1 << 48, 5_000)]).astype(np.uint64))
    level = Successors(keys[::2])
    assert (level.find(keys[::2]) == np.arange(len(keys[::2]))).all()
    assert (level.find(keys[1::2]) == len(keys[::2])).all()
    assert Successors(keys[:0]).find(keys).max() == 0


def test_odd_rows(spark):
    """Null and repeated keys, repeated rows and one very long text."""
    long = "a b c " * 200_000
    rows = [(None, "a b"), (None, "a b"), ("x", "a b"), ("x", long), ("y", None)]
    found = score_texts(spark.createDataFrame(rows, "doc_id string, text string"), F.col("doc_id") == "y").collect()
    assert sorted((r.doc_id or "", r.n_tokens) for r in found) == [("", 3), ("", 3), ("x", 3), ("x", 600_001), ("y", 1)]
    assert all(r.train_tokens == 600_004 and r.score <= 0 for r in found)  # a null key teaches nothing
