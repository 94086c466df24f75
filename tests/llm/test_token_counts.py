import os
import random
import re

from pyspark.sql import functions as F

from wardhouse.llm.token_counts import SPACE, count_tokens, piece_scores, with_token_counts


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return piece_scores(file.read())


def best_of_all(word, scores, byte):
    """(score, tokens) of the best of all segmentations, by trying every one."""
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    found = [(size * byte + s, size + n) for s, n in [best_of_all(word[1:], scores, byte)]]
    found += [(scores[word[:i]] + s, 1 + n) for i in range(1, len(word) + 1) if word[:i] in scores for s, n in [best_of_all(word[i:], scores, byte)]]
    return max(found, key=lambda x: x[0])


def test_equals_trying_every_segmentation():
    scores, longest, byte = vocabulary()
    rng = random.Random(2)
    words = sorted({SPACE + "".join(rng.choice("theinédr☃") for _ in range(rng.randrange(9))) for _ in range(300)})
    assert count_tokens(words, scores, longest, byte) == [best_of_all(w, scores, byte)[1] for w in words]


def test_documents(spark, docs_of):
    texts = [None, "", " \n ", "a\n\n\nb", "\tif x:\n\t\t    return  y ", "a\x1eb \x1f\x00", "\n" * 5000 + " " * 5000, "the", " The  quick\tfox\n", "x" * 100_000, "the " * 50_000, "日本 ☃"]
    rows = with_token_counts(docs_of(texts).withColumn("n_tokens", F.lit("x"))).collect()
    model = vocabulary()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        parts = re.findall(r" ?[^\x20\x09-\x0D]+(?:(?! ?[^\x20\x09-\x0D])[\x20\x09-\x0D])*|[\x20\x09-\x0D]+?(?= ?[^\x20\x09-\x0D]|\Z)", " " + text if text else "")
        assert "".join(parts) == (" " + text if text else "")
        assert (row.n_words, row.n_tokens) == (len(words), sum(count_tokens([p.replace(" ", SPACE)], *model)[0] for p in parts))
    assert len(rows) == len(texts) and with_token_counts(docs_of([])).count() == 0
