"""Remove runs of lines that an earlier document already holds, found by winnowed line hashes.

A repeated run of ``min_words`` words or more is covered by the shortest runs of that many words
that start or end at its lines, and each of those is repeated too. The line with the smallest hash
in a shortest run is its fingerprint. Where a fingerprint occurs once in all documents, its runs do
too and are passed over. All others are keyed by all of their lines, and a run goes when its key has
an earlier place. Places with the same key hold the same lines, so comparing each with the first one
misses none, however often a single line occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import LINES, SPACED, mix, slices, tokens
from wardhouse.session import work_dir

MIN_WORDS = 50
_BASE = 0x9E3779B97F4A7C15


def line_table(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its lines that are not empty, and their word counts."""
    lines, words = tokens(texts, LINES), tokens(texts, SPACED)
    ends = np.append(lines.starts[1:], words.starts[-1] + 1 if len(words.starts) else 0)
    counts = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, lines.starts)
    return [(lines.row(i), counts[lines.splits[i] : lines.splits[i + 1]]) for i in range(len(texts))]


def shortest_runs(hashes: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint line of the shortest runs of enough words from and up to each line."""
    until = np.concatenate([[0], np.cumsum(words)])
    ahead = np.searchsorted(until, until[:-1] + min_words)
    behind = np.searchsorted(until, until[1:] - min_words, side="right") - 1
    at, size = np.arange(len(hashes)), len(until)
    starts, ends = np.divmod(np.unique(np.concatenate([(at * size + ahead)[ahead < size], (behind * size + at + 1)[behind >= 0]])), size)
    return starts, ends, np.array([i + hashes[i:end].argmin() for i, end in zip(starts.tolist(), ends.tolist())], np.int64)


def run_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of lines, equal where all lines are."""
    power, inverse = np.full((2, len(hashes) + 1), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    power[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(power)[:-1])])
    return mix((sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts] + (ends - starts).astype(np.uint64))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete runs of whole lines, of ``min_words`` words or more, that occurred before.

    Documents count in the order of their keys, nulls last, then as they are read; a run may also
    repeat within a document. The text loses the repeated lines; new columns are ``n_lines`` (lines
    that are not empty) and ``n_removed``. A null text stays null. Input columns with the new names
    are replaced, all others are passed on; every input row gives one output row.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lines")
    stored = lambda table, name: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = stored(docs.select(F.struct(*names).alias("row"), F.monotonically_increasing_id().alias("id")), "documents")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = line_table(batch.column("t"))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "hashes": pa.array([h.tobytes() for h, _ in found], pa.binary()),
                "words": pa.array([w.astype("<i8").tobytes() for _, w in found], pa.binary()),
                "prints": pa.array([h[np.unique(shortest_runs(h, w, min_words)[2])].view(np.int64) for h, w in found], pa.list_(pa.int64())),
            })

    def key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for own, counts, again in zip(*(batch.column(n) for n in ("hashes", "words", "again"))):
                hashes, words = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(counts.as_py(), "<i8")
                starts, ends, prints = shortest_runs(hashes, words, min_words)
                held = np.isin(hashes[prints], again.values.to_numpy().view(np.uint64))
                out.append((run_keys(hashes, starts[held], ends[held]).view(np.int64), starts[held], ends[held]))
            ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k, _, _ in out])
            yield pa.RecordBatch.from_pydict({"id": ids, **{n: np.concatenate([o[i] for o in out]) for i, n in enumerate(("k", "line", "until"))}})

    read_rows = rows.select("id", F.col(f"row.{text}").alias("t")).mapInArrow(read, "id long, hashes binary, words binary, prints array<long>")
    lines = stored(read_rows, "lines")
    prints = lines.select("id", F.explode("prints").alias("p"))
    again = prints.join(prints.groupBy("p").agg(F.count("*").alias("n")).where("n > 1"), "p").groupBy("id").agg(F.collect_set("p").alias("again"))
    runs = stored(lines.drop("prints").join(again, "id").mapInArrow(key_runs, "id long, k long, line long, until long"), "runs")
    order = rows.select("id", F.col(f"row.{key}").isNull().alias("missing"), F.col(f"row.{key}").alias("key"))
    places = runs.join(order, "id").select("k", F.struct("missing", "key", "id", "line").alias("place"), "until")
    first = places.groupBy("k").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = places.join(first, "k").where("place > first").groupBy(F.col("place.id").alias("id")).agg(F.collect_list(F.struct("place.line", "until")).alias("runs"))
    counted = lines.select("id", (F.octet_length("hashes") / 8).cast("long").alias("n_lines"))
    cut = rows.join(counted, "id").join(later, "id", "left").select(
        F.struct(*[F.col(f"row.{c}").alias(c) for c in names if c != text]).alias("rest"),
        F.col(f"row.{text}").alias("t"),
        "n_lines",
        F.col("runs.line").alias("starts"),
        F.col("runs.until").alias("ends"),
        F.lit(0).cast("long").alias("n_removed"),
    )
    cleaned = cut.mapInArrow(without_runs, cut.schema)
    return cleaned.select(*[F.col("t").alias(c) if c == text else F.col(f"rest.{c}").alias(c) for c in names], "n_lines", "n_removed")


def without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete from each text ``t`` the lines from ``starts`` up to ``ends``, in one pass over them.

    Lines are counted without the empty ones, which stay.
    """
    for batch in slices(batches, 200):
        texts, removed = batch.column("t"), [0] * batch.num_rows
        runs = [batch.column(n) for n in ("starts", "ends")]
        some = np.flatnonzero(runs[0].is_valid().to_numpy(zero_copy_only=False))
        if len(some):
            texts = texts.to_pylist()
            for row in some.tolist():
                starts, ends = (column[row].values.to_numpy() for column in runs)
                open_runs = np.zeros(ends.max() + 1, np.int64)
                np.add.at(open_runs, starts, 1)
                np.add.at(open_runs, ends, -1)
                gone = set(np.flatnonzero(np.cumsum(open_runs)).tolist())
                number, kept = 0, []
                for line in texts[row].split("\n"):
                    if not line or number not in gone:
                        kept.append(line)
                    number += line != ""
                texts[row], removed[row] = "\n".join(kept), len(gone)
        new = {"t": pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "n_removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays([new[f.name].cast(f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
