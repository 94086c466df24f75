import random
import re
from collections import Counter

from wardhouse.llm.spelling import count_words, group_variants


def near(a, b):
    """One character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] if len(a) < len(b) else a[same + 1 :] == b[same + 1 :]) and len(b) - len(a) < 2


def brute_force(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    close = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) if vs else None for w, vs in close.items()}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(close[w]), words.get(form[w])) for w, n in words.items()}


def made_up(seed=13):
    """Words of few letters and edited ones, so that many are near each other, with counts up to a million."""
    rng = random.Random(seed)
    counts = Counter({"eeeeeee": 5, "eeeeeeee": 60, "eeeeeeeee": 700, "eeeeeeeeee": 8000, "ééééééé": 3, "short": 900, "onceonly": 1})
    for _ in range(700):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 13)))
        for _ in range(3):
            counts[word] += int(10 ** (rng.random() * 6))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ÿ", word[at] + "b"]) + word[at + 1 :]
    return counts


def test_equals_comparing_every_pair(spark):
    counts = made_up()
    rows = [*counts.items(), (None, 5), ("nocount", None), ("eeeeeee", 0)]
    found = group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert len(found) == len({r.word for r in found})
    want = brute_force(counts)
    assert {tuple(r) for r in found} == want
    assert ("eeeeeee", "eeeeeeee", "eeeeeeeeee", 5, 1, 60) in want


def test_words_of_texts(spark, docs_of):
    texts = [None, "", "Don't SHOUT, Ärger! ÄRGER x2y_z", "the the\nThe — ÿ÷×"]
    want = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in count_words(docs_of(texts)).collect()} == want
    assert group_variants(count_words(docs_of([None]))).count() == 0
