"""Token counts of whole texts under a unigram model, computed once for each shared word prefix.

The distinct words of a batch form a trie. It is walked in depth-first order, which is the order of
the sorted words, and each node's best forward score and its number of tokens follow from those of
its ancestors. So a prefix that many words share is scored once, and only the path to the current
word is held in memory.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import slices

SPACE = "▁"
#: A word with the space before it; a mark before each cuts a text into words.
WORD, MARK = r" ?[^\x20\x09-\x0D]+", "\x1e"


@functools.lru_cache(maxsize=1)
def piece_scores(model: bytes) -> tuple[dict[str, float], int, float]:
    """Log-probabilities of the vocabulary's pieces, their greatest length, and that of one byte.

    The public vocabulary lists its pieces from frequent to rare; by Zipf's law the chance of a
    piece falls with its place in that list.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    order = sorted((-pieces.get_score(i), i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)))
    total = math.log(sum(1 / (at + 3) for at in range(len(order))))
    scores = {pieces.id_to_piece(i): -math.log(at + 3) - total for at, (_, i) in enumerate(order)}
    return scores, max(map(len, scores)), -2 * math.log(len(order) + 3)


def count_tokens(words: list[str], scores: dict[str, float], longest: int, byte: float) -> list[int]:
    """Tokens in the best segmentation of each of the sorted words.

    A character that no piece covers counts as its UTF-8 bytes. Of equal scores the one whose last
    token is shortest wins.
    """
    out, last = [], ""
    best, tokens = [0.0], [0]  # for each prefix of the current word
    for word in words:
        at = len(os.path.commonprefix((last, word)))
        del best[at + 1 :], tokens[at + 1 :]
        for end in range(at + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top, count = best[end - 1] + size * byte, tokens[end - 1] + size
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        out.append(tokens[-1])
        last = word
    return out


def with_token_counts(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to each document.

    Words are what ASCII white space separates. A text is segmented word by word, each with the space
    before it and any other white space up to the next word, so the tokens cover the whole text. As
    the vocabulary wants it, one more space comes first. Null and empty texts have none. ``model`` is a
    vocabulary file, by default the 32,000 pieces in ``TOKENIZER_DIR``. Input columns with the new
    names are replaced, all others are passed on; every input row gives one output row.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("n_words", "n_tokens").withColumns({"n_words": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long")})

    space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            texts = batch.column(text).cast(pa.large_string()).fill_null("")
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, none))
            texts = pc.replace_substring(texts, MARK, "\x1f")  # both are one byte that no piece covers
            parts = pc.split_pattern(pc.replace_substring_regex(texts, WORD, MARK + r"\0"), MARK)
            words, splits = parts.flatten().dictionary_encode(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
            distinct = pc.replace_substring(words.dictionary, " ", SPACE).to_pylist()
            order = sorted(range(len(distinct)), key=distinct.__getitem__)
            each = np.zeros(len(distinct), np.int64)
            each[order] = count_tokens([distinct[i] for i in order], *piece_scores(sent.value))
            until = np.concatenate([[0], np.cumsum(each[words.indices.to_numpy()])])
            # What stands before the first mark is white space or nothing, not a word.
            columns = [*batch.columns[:-2], pa.array(np.diff(splits) - 1, pa.int64()), pa.array(np.diff(until[splits]), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(count, docs.schema)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return with_token_counts(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")).drop("text")
