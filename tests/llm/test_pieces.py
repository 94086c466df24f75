import hashlib
import os
import random
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wardhouse.llm.pieces import PieceEncoder, decode_pieces, document_pieces, encode_pieces


def model(rule=None, **rules):
    """The public pieces, optionally with another character map and other rules for white space."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        spec = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if rule:
        found = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        spec.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(found).normalizer_spec.precompiled_charsmap
    for name, value in rules.items():
        setattr(spec.normalizer_spec, name, value)
    return spec.SerializeToString()


def made_up_texts(seed=3, count=400):
    rng = random.Random(seed)
    letters = ["a", "the ", "é", "é", "ﬁ", "㌢", "Ａ", "½", " ", "  ", "\t", "\n", "▁", "☃", "日本", "\0", "　", "가", "ﷺ", "ing", "<s>", "\U0001f600"]
    return ["", " ", "   ", "a ", *("".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(count))]


@pytest.mark.parametrize("rule, spaces", [(None, {}), ("nmt_nfkc", {}), ("nmt_nfkc", {"remove_extra_whitespaces": True}), ("nfkc_cf", {"add_dummy_prefix": False})])
def test_ids_and_texts_equal_the_library(rule, spaces):
    proto = model(rule, **spaces)
    own, library = PieceEncoder(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    for text in made_up_texts():
        ids, starts, ends = own.encode(text)
        want = library.encode(text)
        assert ids.tolist() == want, text
        assert own.decode(want) == library.decode(want)
        # The library reports where pieces begin, but for the bytes of a character without a piece.
        begins = [(p.begin, i) for i, p in enumerate(library.encode(text, return_type="proto").pieces) if not library.is_byte(p.id)]
        if not spaces.get("remove_extra_whitespaces"):
            assert [(starts[i], i) for _, i in begins] == begins, text
        assert all(a <= b for a, b in zip(starts, starts[1:])) and all(a <= b for a, b in zip(starts, ends))


def test_spans_hold_the_source_of_each_piece():
    own = PieceEncoder(model("nfkc"))
    text = "ﬁnd  ½ ☃₿"
    ids, starts, ends = own.encode(text)
    data = text.encode()
    spans = [data[a:b].decode(errors="replace") for a, b in zip(starts, ends)]
    assert "".join(own.inner.id_to_piece(ids.tolist())).startswith("▁find")
    assert spans[0].startswith("ﬁ") and "½" in spans and "☃" in "".join(spans)
    plain = PieceEncoder(model())
    ids, starts, ends = plain.encode(text)
    assert b"".join(data[a:b] for a, b in zip(starts, ends)) == data


def test_long_texts_in_linear_time():
    own = PieceEncoder(model())
    text = "some words, and  more \n" * 100_000
    began = time.time()
    ids, starts, ends = own.encode(text)
    assert time.time() - began < 30
    assert ids.tolist() == own.whole.encode(text) and ends[-1] == len(text)


def test_documents(spark, docs_of):
    texts = [*made_up_texts(count=60), None, "same", "same", "long " * 30_000]
    docs = docs_of(texts).withColumns({"ids": F.lit("x"), "decoded": F.lit(1)})
    library = sentencepiece.SentencePieceProcessor(model_proto=model())
    encoded = encode_pieces(docs)
    rows = decode_pieces(encoded).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids) and row.text == texts[row.doc_id]
        assert len(row.starts) == len(row.ends) == len(ids)
    assert encode_pieces(docs_of([])).count() == 0
    assert encode_pieces(docs_of([None]), end=False).first().ids == []


def test_document_digests(spark, docs_of, tmp_path):
    texts = ["one  two", None, "", "☃ \0"]
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model())
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    for row in document_pieces(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
