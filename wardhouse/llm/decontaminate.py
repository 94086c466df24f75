"""Find documents that hold passages of benchmark items, by winnowed word n-grams.

Every run of ``window`` words (13) that a document shares with an item is found: of each
``window - gram + 1`` consecutive grams the one with the smallest hash is a fingerprint, so such a
run always holds one on both sides. Shared fingerprints are joined and each hit is extended word by
word in both directions; runs shorter than the window are dropped.

The benchmark is joined on the map side, so documents are read once and never shuffled. Its size is
measured first: one of more than ``block_bytes`` bytes of text is joined block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import LETTERS, Tokens, grams, slices, tokens, winnow

WINDOW = 13
GRAM = 5


class PassageIndex:
    """Fingerprints of benchmark items, sorted by hash, with the items' own word hashes."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int = WINDOW, gram: int = GRAM):
        found = tokens(texts, LETTERS)
        self.window, self.gram, self.ids = window, gram, ids
        self.items = [found.row(i).copy() for i in range(len(ids))]
        by_size: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
        for i, words in enumerate(self.items):
            if len(words) >= window:
                hashes = grams(words, gram)
                at = winnow(hashes, window - gram + 1)
                by_size.setdefault(gram, []).append((hashes[at], i, at))
            elif len(words):  # a short item is one gram of its own length
                by_size.setdefault(-len(words), []).append((grams(words, len(words)), i, np.zeros(1, np.int64)))
        self.tables = {}
        for size, rows in by_size.items():
            hashes = np.concatenate([h for h, _, _ in rows])
            item = np.concatenate([np.full(len(h), i) for h, i, _ in rows])
            at = np.concatenate([p for _, _, p in rows])
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = (hashes[order], item[order], at[order])

    def hits(self, docs: Tokens) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, first word, end) of every maximal shared run and every whole short item."""
        for size, (keys, item, at) in self.tables.items():
            n = abs(size)
            hashes = grams(docs.hashes, n)
            if size > 0:
                chosen = winnow(hashes, self.window - size + 1)
            else:
                chosen = np.arange(len(hashes))
            place = np.minimum(np.searchsorted(keys, hashes[chosen]), len(keys) - 1)
            shared = keys[place] == hashes[chosen]
            for p, k in zip(chosen[shared].tolist(), place[shared].tolist()):
                row = int(np.searchsorted(docs.splits, p, side="right")) - 1
                low, high = int(docs.splits[row]), int(docs.splits[row + 1])
                if p + n > high:
                    continue
                while k < len(keys) and keys[k] == hashes[p]:
                    if size < 0:
                        yield row, int(item[k]), p - low, p - low + n
                    else:
                        start, end = extend(docs.hashes, low, high, p, self.items[item[k]], int(at[k]))
                        if end - start >= self.window:
                            yield row, int(item[k]), start - low, end - low
                    k += 1


def extend(doc: np.ndarray, low: int, high: int, p: int, item: np.ndarray, q: int) -> tuple[int, int]:
    """The longest run around doc[p] = item[q] on which both agree, within doc[low:high]."""
    back = min(p - low, q)
    differ = np.flatnonzero(doc[p - back : p] != item[q - back : q])
    start = p - back + (int(differ[-1]) + 1 if len(differ) else 0)
    ahead = min(high - p, len(item) - q)
    differ = np.flatnonzero(doc[p : p + ahead] != item[q : q + ahead])
    return start, p + (int(differ[0]) if len(differ) else ahead)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    one_in: int = 20,
    block_bytes: int = 12_000_000,
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window`` consecutive words of an item, or a whole shorter item. New columns:

    * ``n_words``, ``n_hit``: words of the document, and those inside any occurring window;
    * ``spans``: the shared runs as (start, end) word positions, ``items``: ids of items with an
      occurring window, sorted as strings;
    * ``contaminated``: some word is hit, and at least one word in ``one_in`` is.

    Null and empty texts have no words and are never contaminated. Items without words or without
    an id match nothing; repeated items count once. An input column that has the name of a new one
    is replaced; all other columns are passed on. Every input row gives one output row.
    """
    new = ["n_words", "n_hit", "n_items", "spans", "items", "contaminated"]
    known = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("t")).where("id is not null and t is not null")
    size = known.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = docs.drop(*new).withColumns({"spans": F.expr("cast(array() as array<struct<start:int,end:int>>)"), "items": F.expr("cast(array() as array<string>)"), "n_words": F.lit(0).cast("long")})
    schema = out.schema
    sent = docs.sparkSession.sparkContext
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block).distinct().orderBy("id", "t").toPandas()
        index = sent.broadcast(PassageIndex(rows["id"].tolist(), pa.array(rows["t"], pa.string()), window))

        def mark(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = tokens(batch.column(text), LETTERS)
                spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for row, item, start, end in index.value.hits(found):
                    spans[row].append({"start": start, "end": end})
                    items[row].append(index.value.ids[item])
                columns = {name: batch.column(name) for name in batch.schema.names if name != "n_words"}
                columns["spans"] = pa.array([merged(x) for x in spans], batch.schema.field("spans").type)
                columns["items"] = pa.array([sorted(set(x)) for x in items], batch.schema.field("items").type)
                yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(found.counts, pa.int64())})

        out = out.mapInArrow(mark, schema)
        if blocks > 1:
            out = out.checkpoint()
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return out.withColumns({"n_hit": hit, "n_items": F.size("items").cast("long")}).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """The same positions as disjoint spans in order."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold benchmark passages: word counts, hit words and the items found."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
