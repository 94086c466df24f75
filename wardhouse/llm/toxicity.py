"""Severity of toxic language by cumulative-link ordinal regression over word stems.

One set of weights serves every threshold between severity grades: P(grade > k) is the logistic of
the document's score less the k-th threshold, and thresholds are kept in order. The features are
stems, the first 4 to 6 bytes of a word, so inflected forms that no labelled text holds count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import LETTERS, slices, tokens, utf8

STEM_BYTES = (4, 5, 6)
#: A document counts as toxic when the chance that its grade is above 0 reaches this.
LIKELY = 0.2


def stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, stem, share of the row's words), one entry for each stem that a row holds."""
    found = tokens(texts, LETTERS)
    data, _ = utf8(texts)
    padded = np.concatenate([data, np.zeros(max(STEM_BYTES), np.uint8)])
    ends = np.append(found.starts[1:], len(data))  # a row's last word may touch the next row's first
    packed, inside, keys = np.zeros(len(found.starts), np.uint64), np.ones(len(found.starts), bool), []
    for k in range(max(STEM_BYTES)):
        letter = LETTERS[padded[found.starts + k]]
        inside &= (letter > 0) & (found.starts + k < ends)
        packed = (packed << np.uint64(8)) | np.where(inside, letter, 0).astype(np.uint64)
        if k + 1 in STEM_BYTES:
            keys.append(np.where(inside, packed | np.uint64((k + 1) << 56), np.uint64(0)))
    row = np.tile(found.rows, len(STEM_BYTES))
    key = np.concatenate(keys)
    row, key = row[key > 0], key[key > 0]
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))) if len(row) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(row)))
    return row[first], key[first].astype(np.int64), times / found.counts[row[first]]


@dataclass
class SeverityModel:
    """Stems with their weights, and the thresholds between grades."""

    stems: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        row, key, share = stems(texts)
        score = np.zeros(len(texts))
        if len(self.stems):
            at = np.minimum(np.searchsorted(self.stems, key), len(self.stems) - 1)
            known = self.stems[at] == key
            score = np.bincount(row[known], self.weights[at[known]] * np.sqrt(share[known]), len(texts))
        return logistic(score[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, features: int, rounds: int = 400, decay: float = 1e-4, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades (Adam, full batch)."""
    steps = int(grades.max())
    at = np.concatenate([np.zeros(features), [2.0], np.zeros(steps - 1)])  # weights, first threshold, log gaps
    mean, square = np.zeros_like(at), np.zeros_like(at)
    above = grades[:, None] > np.arange(steps)
    for turn in range(1, rounds + 1):
        gaps = np.exp(at[features + 1 :])
        thresholds = at[features] + np.append(0, np.cumsum(gaps))
        score = np.bincount(row, at[column] * value, len(grades))
        over = logistic(score[:, None] - thresholds)
        # P(grade) is a difference of two neighbouring cumulative probabilities.
        edge = np.concatenate([np.ones((len(grades), 1)), over, np.zeros((len(grades), 1))], axis=1)
        slope = edge * (1 - edge)
        each = np.arange(len(grades))
        likely = np.maximum(edge[each, grades] - edge[each, grades + 1], 1e-12)
        pull = (slope[each, grades] - slope[each, grades + 1]) / likely
        by_threshold = np.zeros((len(grades), steps + 2))
        by_threshold[each, grades] -= slope[each, grades] / likely
        by_threshold[each, grades + 1] += slope[each, grades + 1] / likely
        push = by_threshold[:, 1:-1].sum(axis=0)
        tail = np.cumsum(push[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, pull[row] * value, features), [tail[0]], tail[1:] * gaps]) / len(grades)
        gradient[:features] -= decay * at[:features]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        at += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-9)
    return at[:features], at[features] + np.append(0, np.cumsum(np.exp(at[features + 1 :])))


def fit_severity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 10_000, features: int = 4096) -> SeverityModel:
    """Learn from at most ``sample`` labelled documents and ``features`` stems.

    A stem has to occur in more than two of these documents. Keys may be of any type; of documents
    with the same key, the text that sorts first is learned from.
    ``labels`` has the key and ``toxic`` (0 or 1). Toxic documents are graded 1, or 2 where the stems
    that set toxic documents apart are denser than in half of them; all others are graded 0.
    """
    chosen = labels.where(f"{key} is not null and toxic is not null").select(F.col(key).alias("k"), F.col("toxic").cast("int").alias("toxic")).distinct().orderBy(F.xxhash64("k"), "k", "toxic").limit(sample)
    labelled = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null").join(F.broadcast(chosen), "k").groupBy("k", "toxic").agg(F.min("t").alias("t"))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            row, stem, share = stems(batch.column("t"))
            pick = pa.array(row)
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").take(pick), "stem": stem, "share": share})

    rows = labelled.select("toxic", "t").mapInArrow(held, "toxic int, stem long, share double")
    total = labelled.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in total}
    if not n.get(1) or not n.get(0):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(2, 40.0))
    odds = F.log((F.col("bad") + 0.5) / (n[1] + 1)) - F.log((F.col("good") + 0.5) / (n[0] + 1))
    apart = rows.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).withColumn("odds", odds)
    best = apart.where("bad + good > 2").orderBy(F.desc(F.abs("odds") * F.sqrt(F.greatest("bad", F.col("good") * n[1] / n[0]))), "stem").limit(features).toPandas().sort_values("stem")
    names, odds_of = best["stem"].to_numpy(), best["odds"].to_numpy()

    def chosen_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            row, stem, share = stems(batch.column("t"))
            at = np.minimum(np.searchsorted(names, stem), len(names) - 1)
            pick = np.flatnonzero(names[at] == stem) if len(names) else np.zeros(0, np.int64)
            cuts = np.searchsorted(row[pick], np.arange(batch.num_rows + 1))
            pack = lambda values, kind: [values[pick[i:j]].astype(kind).tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "at": pa.array(pack(at, "<i4"), pa.binary()), "share": pa.array(pack(share, "<f4"), pa.binary())})

    # A document is one compact row, so the driver holds eight bytes for each stem of the sample.
    found = labelled.select("toxic", "t").mapInArrow(chosen_stems, "toxic int, at binary, share binary").toArrow()
    toxic = found["toxic"].to_numpy().astype(np.int64)
    each = [len(x) // 4 for x in found["at"].to_pylist()]
    row = np.repeat(np.arange(len(each)), each)
    column = np.frombuffer(b"".join(found["at"].to_pylist()), "<i4")
    value = np.frombuffer(b"".join(found["share"].to_pylist()), "<f4")
    dense = np.bincount(row, value * (odds_of[column] > 3), len(toxic))
    grades = toxic + ((toxic == 1) & (dense > np.median(dense[toxic == 1])))
    weights, thresholds = fit_ordinal(row, column, np.sqrt(value), grades, len(best))
    return SeverityModel(names, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade from 0 to 2, and ``toxic``, whether a grade above 0 is likely enough.

    Null and empty texts get the severity of a text without known stems. Input columns with the new
    names are replaced, all others are passed on; every input row gives one output row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("severity", "toxic").withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            over = sent.value.exceed(batch.column(text))
            columns = [*batch.columns[:-2], pa.array(over.sum(axis=1)), pa.array(over[:, 0] >= LIKELY)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(score, docs.schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = fit_severity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_severity(docs, model).select("doc_id", "severity", "toxic")
