import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardhouse.llm import align
from wardhouse.llm.align import MEASURES, align_tokens, document_alignment


def brute_force(texts):
    """The measures of each text from the tokenizers' own libraries, byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        # Offsets count characters, so bytes are taken from the byte-level letters of the tokens.
        sizes = [len(t) for t in a.tokens]
        b = second.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.id_to_piece(b))]
        found = []
        if text and b"".join(pieces) == data and sum(sizes) == len(data):
            i = j = at_a = at_b = 0
            own = ([], [])
            while i < len(sizes) or j < len(pieces):
                if at_a <= at_b:
                    own[0].append(a.ids[i])
                    at_a, i = at_a + sizes[i], i + 1
                else:
                    own[1].append(b[j])
                    at_b, j = at_b + len(pieces[j]), j + 1
                if at_a == at_b:
                    found.append(own)
                    own = ([], [])
        groups.append(found)
    links = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    for found in groups:
        counts = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        yield (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), sum(n == m for n, m in counts), sum(n for n, _ in counts), written)


def made_up(count=150):
    rng = random.Random(12)
    words = ["The", "alignment", "of ", "tökens", "  ", "\n", "\t", "日本", "☃", "<|endoftext|>", "</s>", "3.14", "isn't", "\0", "\U0001f600", "é", "qzx"]
    return [None, "", " ", "▁ marked", *(" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(count)), *["copied text"] * 70]


@pytest.mark.parametrize("block", [1 << 23, 500])
def test_equals_aligning_byte_by_byte(spark, docs_of, monkeypatch, block):
    monkeypatch.setattr(align, "BLOCK_BYTES", block)
    texts = made_up()
    rows = align_tokens(docs_of(texts).withColumn("n_a", F.lit("x")).withColumn("id", F.lit(1)).repartition(3)).collect()
    want = list(brute_force(texts))
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[m] for m in MEASURES) == want[row.doc_id], texts[row.doc_id]
        assert row.text == texts[row.doc_id]


def test_document_digests(spark, docs_of, tmp_path):
    texts = made_up(40) + ["word " * 30_000]
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    want = list(brute_force(texts))
    for row in document_alignment(spark, str(tmp_path)).collect():
        *numbers, written = want[row.doc_id]
        assert row[1:] == (*numbers, hashlib.sha256(written.encode()).hexdigest() if written else "")
    assert align_tokens(docs_of([])).count() == 0
