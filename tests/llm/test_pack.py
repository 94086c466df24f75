import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from wardhouse.llm.pack import fit, pack_documents


def test_every_id_is_packed_once_and_windows_are_full(spark, docs_of):
    rng = random.Random(3)
    # Random letters and spaces, made up for the test.
    say = lambda n: "".join(rng.choice(["a", "The", " ", "  ", "\n", "é", "日", "12", "'s", "<|endoftext|>", "?"]) for _ in range(n))
    texts = [None, "", " ", " " * 500_000, *(say(rng.choice([1, 30, 400, 2500, 9000])) for _ in range(300))]
    rows = pack_documents(docs_of(texts).coalesce(1), block_windows=32).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, windows = defaultdict(dict), defaultdict(dict)
    for row in rows:
        assert row.length == len(row["ids"]) // 4 > 0
        pieces[row.doc_id][row.start] = np.frombuffer(row["ids"], "<u4").tolist()
        windows[row.sequence_id][row.offset] = row.length
    for i, text in enumerate(texts):
        got = [x for _, part in sorted(pieces[i].items()) for x in part]
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for window in windows.values():
        at = 0
        for offset, length in sorted(window.items()):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.length for r in rows) > 0.97 * 2048 * len(windows)


def test_windows_are_near_equal():
    lengths = np.random.default_rng(1).integers(1, 513, 2000)
    windows = fit(lengths)
    sums = np.bincount(windows, lengths)
    assert len(windows) == len(lengths) and sums.max() <= 2048 and sums.max() - sums.min() < 60


def test_no_documents(spark, docs_of):
    assert pack_documents(docs_of([])).count() == 0


def test_repeated_and_missing_keys_stay_apart(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(None, "a b"), (7, "c"), (7, "c")], "doc_id long, text string").withColumn("ids", F.lit(1))
    rows = pack_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 3), (7, 2), (7, 2)]
