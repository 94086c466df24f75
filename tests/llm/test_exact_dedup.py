import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from wardhouse.llm.exact_dedup import mark_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    return {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}


def check(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("kept", F.lit("x")).withColumn("id", F.lit(3))
    found = mark_duplicates(docs, **options).collect()
    assert len(found) == len(rows)
    want = expected(rows)
    for row in found:
        assert (row.keep_id, row.group_size) == want[row.text_sha256] and row.id == 3
        assert row.text_sha256 == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", row.text or "").encode()).hexdigest()
    kept = [r for r in found if r.kept]
    assert len(kept) == len(want) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_copies_up_to_white_space(spark):
    texts = ["a b", "ab", "a\tb\n", "a b", None, "", " \x0b\x0c\r", "é 日", "é日 ", "A B", "x" * 200_000]
    check(spark, [(i, texts[i * 7 % len(texts)]) for i in range(60)] + [(3, "ab"), (3, "ab"), (None, "ab"), (None, "only null")])


def test_frequent_texts_are_settled_by_broadcast(spark):
    rows = [(i, "the same" + " " * (i % 3)) for i in range(300)] + [(299, "the same  ")] * 4 + [(1000 + i, f"text {i // 2}") for i in range(300)]
    check(spark, rows, share=0.2)


def test_no_documents(spark, docs_of):
    assert mark_duplicates(docs_of([])).count() == 0
