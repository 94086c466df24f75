import random
import re

import numpy as np
from pyspark.sql import functions as F

from wardhouse.llm.near_dedup import SKETCH, choose_bands, compare_similar, drop_near_duplicates, mark_near_duplicates, similar_texts, sketch_limit


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Classes by comparing every pair."""
    sets, home = [shingles(t) for t in texts], list(range(len(texts)))
    find = lambda i: i if home[i] == i else find(home[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((find(i), find(j)))
                home[y] = x
    return [find(i) for i in range(len(texts))]


def made_up(seed=6):
    """Random words; many texts repeat an earlier one with a few words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", "!?", "one two", "One, two!", "one two three"]
    for _ in range(250):
        text = [word() for _ in range(rng.choice([5, 40, 200]))]
        if rng.random() < 0.6 and len(texts) > 8:
            text = (rng.choice(texts[6:]) or "x").split()
            for _ in range(rng.choice([0, 1, 1, 2, 9])):
                text[rng.randrange(len(text))] = word()
        texts.append(" ".join(text))
    return texts


def test_classes_equal_comparing_every_pair(spark, docs_of):
    texts = made_up()
    rows = mark_near_duplicates(docs_of(texts).withColumn("class_id", F.lit("x")).withColumn("keys", F.lit(1))).collect()
    want = brute_force(texts)
    assert len(rows) == len(texts)
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(want))
    assert all(r.class_size == want.count(want[r.doc_id]) and r.kept == (want[r.doc_id] == r.doc_id) for r in rows)


def test_links_count_every_similar_text(spark, docs_of):
    """Also where hundreds of texts are all similar, and copies count once."""
    rng = random.Random(8)
    original = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = [*made_up()[:150], " ".join(original)]
    for i in range(600):
        edited = list(original)
        edited[rng.randrange(200)] = f"new{i}"
        texts += [" ".join(edited)] * (1 + i % 2)
    sets = [frozenset(shingles(t)) for t in texts]
    different = set(sets) - {frozenset()}
    want = {a: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in different) for a in different}
    rows = mark_near_duplicates(docs_of(texts)).collect()
    assert max(want.values()) == 600
    assert {r.doc_id: r.n_links for r in rows} == {i: want.get(s, 0) for i, s in enumerate(sets)}


def test_links_between_classes_grow_with_the_texts(spark, docs_of):
    """Not with their pairs, of which hundreds of similar texts have many."""
    rng = random.Random(10)
    original = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = [" ".join([*original[:i], f"new{i}", *original[i + 1 :]]) for i in range(200)] * 2 + ["no other text is like this one"]
    _, _, shared, held, near = similar_texts(docs_of(texts), join_classes=False)
    alone = spark.createDataFrame([], "node binary, component binary")
    counts, links = compare_similar(shared, held, near, alone, 0.8)
    assert {r.n_links for r in counts.collect()} == {199} and counts.count() == 200
    found = [(bytes(r.a), bytes(r.b)) for r in links.collect()]
    assert 199 <= len(found) <= 2000
    home = {x: x for pair in found for x in pair}
    for _ in home:
        for a, b in found:
            home[a] = home[b] = min(home[a], home[b])
    assert len(home) == 200 and len(set(home.values())) == 1


def test_one_row_of_each_class_stays(spark, docs_of):
    texts = ["a b c d e f g"] * 50 + [None, "", "z"]
    docs = docs_of(texts).unionAll(docs_of(texts)).withColumn("doc_id", F.when(F.col("doc_id") < 52, F.col("doc_id")))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "", "", "", "a b c d e f g", "z"]
    assert drop_near_duplicates(docs_of([])).count() == 0


def test_bands_reach_the_recall():
    for recall in (0.9, 0.999):
        bands, rows = choose_bands(0.8, recall)
        assert 1 - (1 - 0.8**rows) ** bands >= recall and bands * rows <= 128


def test_sketches_lose_no_more_than_their_share():
    rng = np.random.default_rng(9)
    for similarity, loss in ((0.8, 0.01), (0.8, 0.001), (0.5, 0.01)):
        differing = rng.binomial(SKETCH, (1 - similarity) / 2, 1_000_000)
        limit = sketch_limit(similarity, loss)
        assert (differing > limit).mean() <= 1.2 * loss < 1.5 * (differing > limit - 3).mean()
    assert sketch_limit(1.0, 0.001) == 0
