"""Language identification by error-correcting output codes over letter trigrams.

Each language has a codeword of bits, and each bit a binary classifier that tells the languages with
a 1 from those with a 0 by the log odds of their trigrams. A text gets the language whose codeword
its classifiers' margins contradict least, each weighted by how well its classifier separates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import fold_table, slices, utf8

#: Trigrams are hashed into so many counters.
COUNTERS = 1 << 15
STEP = 1 << 18
#: Everything but letters reads as a gap between words.
FOLD = fold_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def trigrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, counters) of the trigrams of all texts, a stretch at a time; none spans two texts."""
    for at in range(0, len(data), STEP):
        part = FOLD[data[at : at + STEP + 2]].astype(np.uint32)
        code = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35) & 0xFFFFFFFF
        code = ((code ^ (code >> 15)) * 0x2C1B3C6D & 0xFFFFFFFF) >> 17
        place = np.arange(at, at + len(code))
        row = np.searchsorted(offsets, place, side="right") - 1
        inside = (place + 2 < offsets[row + 1]) & ((part[:-2] > 0) | (part[1:-1] > 0) | (part[2:] > 0))
        yield row[inside], code[inside].astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: every way to split up to six, else random splits."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return 1 - 2 * ((splits >> np.arange(languages)[:, None]) & 1)
    bits = 10 * int(np.ceil(np.log2(languages)))
    order = np.random.Generator(np.random.PCG64(7)).permuted(np.tile(np.arange(languages), (bits, 1)), axis=1)
    return np.where(order.T < languages // 2, 1, -1)


@dataclass
class LanguageModel:
    """Languages with their codewords, and the trigram weights of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """``counts`` has a row of trigram counts for each language; all languages weigh the same."""
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        code = codewords(len(languages))
        ones = np.array([share[code[:, b] > 0].mean(axis=0) for b in range(code.shape[1])])
        zeros = np.array([share[code[:, b] < 0].mean(axis=0) for b in range(code.shape[1])])
        odds = np.log(ones / zeros) if len(ones) else np.zeros((0, COUNTERS))
        trust = ((ones - zeros) * odds).sum(axis=1) if len(ones) else np.zeros(0)
        return cls(languages, code, odds.T.astype(np.float32), trust / trust.mean() if len(trust) else trust)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """For each text the share of belief in each language; rows sum to 1."""
        data, offsets = utf8(texts)
        margins, seen = np.zeros((len(texts), self.code.shape[1])), np.zeros(len(texts))
        for row, code in trigrams(data, offsets):
            if len(row):
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                margins[row[first]] += np.add.reduceat(self.weights[code], first, axis=0)
                seen += np.bincount(row, minlength=len(texts))
        margins /= np.sqrt(seen + 1)[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.code) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return belief / belief.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language, by trigram counts summed over all tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            data, offsets = utf8(batch.column(0))
            named = batch.column(1).dictionary_encode()
            index, names = named.indices.to_numpy(), named.dictionary.to_pylist()
            for row, code in trigrams(data, offsets):
                both = np.bincount(index[row] * COUNTERS + code, minlength=len(names) * COUNTERS).reshape(-1, COUNTERS)
                for name, own in zip(names, both):
                    totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(held), pa.string()), "gram": held.astype(np.int32), "n": own[held].astype(np.int64)})

    source = docs.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    found = source.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), COUNTERS))
    counts[np.searchsorted(languages, found["lang"]) if len(found) else [], found["gram"].astype(int)] = found["n"]
    return LanguageModel.from_counts(languages, counts)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous``.

    ``lang_pred`` is one of the learned languages, or ``und`` with score 0 where the text is null or
    has no letter, or where nothing was learned. A prediction is ambiguous when its score is below
    0.8. Input columns with the new names are replaced, all others are passed on.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "ambiguous").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(text)
            chances = sent.value.chances(texts)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names = [sent.value.languages[i] if k else "und" for i, k in zip(chances.argmax(axis=1), known)]
            columns = [*batch.columns[:-2], pa.array(names, pa.string()), pa.array(np.where(known, chances.max(axis=1), 0.0))]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    found = docs.mapInArrow(predict, docs.schema) if model.languages else docs
    return found.withColumn("ambiguous", F.col("score") < 0.8)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_languages(docs.where(fold != 2))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")
