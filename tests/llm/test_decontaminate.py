import random
import re

from wardhouse.llm.decontaminate import PassageIndex, benchmark_overlap


def brute_force(text, items):
    """Every window of every item compared with every position of the text."""
    cut = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        item_words = cut(item)
        n = min(13, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def made_up():
    # Random words from a small vocabulary: made up for the test, so that partial matches are common.
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("Ab cd éf g7 hi jk lm".split()) for _ in range(n))
    items = [(i, say(rng.choice([3, 12, 13, 14, 30]) + 0)) for i in range(20)] + [(20, ""), (21, None), (22, "solo"), (1, "solo")]
    texts = [None, "", "...", "solo", "SOLO!solo"]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        cut = item.split()[rng.randrange(3) :]
        texts.append(say(rng.randrange(40)) + ", " + "-".join(cut) + "\n" + say(rng.randrange(300)))
    return texts, items


def check(rows, texts, items):
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, found = brute_force(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"], row.n_items) == (words, hit, found, len(found))
        assert row.contaminated == (hit > 0 and 20 * hit >= words)


def test_equals_comparing_every_window(spark, docs_of):
    texts, items = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check(benchmark_overlap(docs_of(texts), benchmark).collect(), texts, items)


def test_large_benchmark_is_joined_in_blocks(spark, docs_of):
    texts, items = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check(benchmark_overlap(docs_of(texts), benchmark, block_bytes=250).collect(), texts, items)


def test_blocks_are_bounded_in_every_script(spark, docs_of, monkeypatch):
    sizes, build = [], PassageIndex.__init__

    def measured(self, ids, texts, *rest):
        sizes.append(sum(len(t.as_py().encode()) for t in texts))
        build(self, ids, texts, *rest)

    monkeypatch.setattr(PassageIndex, "__init__", measured)
    items = [(i, " ".join(f"слово{chr(1072 + (i + k) % 32)}" for k in range(20))) for i in range(40)]
    texts = [items[3][1], "другой текст"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check(benchmark_overlap(docs_of(texts), benchmark, block_bytes=2000).collect(), texts, items)
    assert len(sizes) > 5 and max(sizes) < sum(sizes) / 3


def test_empty_tables_and_clashing_columns(spark, docs_of):
    from pyspark.sql import functions as F

    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = benchmark_overlap(docs_of(["a b"]).withColumn("spans", F.lit(1)).withColumn("id", F.lit(2)), benchmark).collect()
    assert [(r.n_words, r.n_hit, r.id, r.contaminated) for r in rows] == [(2, 0, 2, False)]
    assert benchmark_overlap(docs_of([]), benchmark).count() == 0
