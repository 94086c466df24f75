"""How two tokenizers cut the same texts, and how firmly their tokens correspond over a corpus.

Copies of a text are tokenized and aligned once: rows meet by their full text, and what a text links
counts as often as the text occurs. The distinct texts are dealt in blocks. A block keeps each pair
of tokens once, so what is added up over the corpus grows with the blocks' vocabularies, and each
block later gets back the totals of just its own pairs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.encode import default_tokenizer, encoding, patient_encoder
from wardhouse.llm.hashing import slices
from wardhouse.llm.pieces import MARK, default_model, piece_encoder
from wardhouse.session import work_dir

BLOCK_BYTES = 1 << 23
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
ALIGNED = "block long, id binary, copies long, n_a long, n_b long, groups string, links array<int>, pairs array<long>, counts array<long>"


class Aligner:
    """Aligns the tokens of a byte-level BPE (a) and of a SentencePiece model (b)."""

    def __init__(self, spec: str, model: bytes):
        self.spec, self.bytes, self.pieces = spec, encoding(spec), piece_encoder(model)
        self.size_a = np.array([len(self.bytes.decode_bytes([i])) for i in range(self.bytes.n_vocab)])
        self.surfaces = [s.replace(MARK.encode(), b" ") for s in self.pieces.surfaces]
        self.size_b = np.array([len(s) for s in self.surfaces])
        self.most = max(len(self.size_a), len(self.size_b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids for a text after a space; none where they do not spell that text."""
        spaced = " " + text
        try:
            a = self.bytes.encode_ordinary(spaced)
        except ValueError:  # the split pattern ran out of stack on one very long run
            patient = patient_encoder(self.spec)
            patient.encode_special_tokens = True
            a = patient.encode(spaced, add_special_tokens=False).ids
        b = self.pieces.encode(text)[0]
        data = spaced.encode()
        if not text or self.bytes.decode_bytes(a) != data or b"".join(map(self.surfaces.__getitem__, b.tolist())) != data:
            a = b = []
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, str]:
        """The pairs of tokens that end together, and the groups between such ends, as text."""
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        out = np.empty(len(a) + len(b), np.int64)
        # Tokens of a come before those of b in each group, so each moves by those of the other.
        mark = np.zeros(len(a), np.int64)
        mark[last_a] = self.most
        out[np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(ends, ends_a)]] = a + mark
        mark = np.zeros(len(b), np.int64)
        mark[last_b] = 2 * self.most
        out[np.arange(len(b)) + (last_a + 1)[np.searchsorted(ends, ends_b)]] = b + mark
        return a[last_a] << 32 | b[last_b], "".join(map(self.written.__getitem__, out.tolist()))[:-1]


@functools.lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept by a worker process between tasks."""
    return Aligner(spec, model)


def aligned_block(block: int, texts: list[tuple], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row per text, with its links as numbers of the block's pairs, and a row of these pairs."""
    sizes = np.array([len(x) for x in links])
    pairs, at = np.unique(np.concatenate(links), return_inverse=True)
    copies = np.array([t[1] for t in texts])
    counts = np.bincount(at, np.repeat(copies, sizes), len(pairs)).astype(np.int64)
    order = np.argsort(-counts, kind="stable")  # frequent pairs get small numbers, which store well
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    splits = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    ids, copies, n_a, n_b, groups = map(list, zip(*texts))
    rows = pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block] * len(texts), pa.int64()), "id": pa.array(ids, pa.binary()), "copies": pa.array(copies, pa.int64()),
            "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(splits, pa.array(number[at])),
            "pairs": pa.nulls(len(texts), pa.list_(pa.int64())), "counts": pa.nulls(len(texts), pa.list_(pa.int64())),
        }
    )
    for start in range(0, len(texts), 500):
        yield rows.slice(start, 500)
    own = {"block": pa.array([block], pa.int64()), "pairs": pa.array([pairs[order]], pa.list_(pa.int64())), "counts": pa.array([counts[order]], pa.list_(pa.int64()))}
    yield pa.RecordBatch.from_arrays([own.get(f.name, pa.nulls(1, f.type)) for f in rows.schema], schema=rows.schema)


def align_tokens(docs: DataFrame, tokenizer: str | None = None, model: str | None = None, text: str = "text", digest: bool = False) -> DataFrame:
    """Align two tokenizers' tokens in each whole text, and say how usual each alignment is.

    ``tokenizer`` is a byte-level BPE file (a) and ``model`` a SentencePiece file (b), by default
    those in ``TOKENIZER_DIR``; both read the text after one space, special tokens as plain text.
    Where a token of each ends at the same byte, a group ends and the two are linked. New columns:
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``count_sum``, over the links, of how often the
    corpus links the same two ids; ``n_best``, the links than which the id of b has no more frequent
    one; and ``groups``, such as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that text.
    Texts that are null, empty, or not spelled by both (those holding the mark for spaces) have zeros
    and empty groups. Every copy of a text counts. Input columns with the new names are replaced, all
    others are passed on; each row gives one row.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "token-alignment")
    stored = lambda table, name: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    docs = docs.drop(*MEASURES)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as a, open(model or default_model(), "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block = aligner(*files.value), TaskContext.get().partitionId() << 32
        texts, links, held = [], [], 0
        for batch in slices(batches, 200):
            for value, copies in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = both.tokens(value)
                found, groups = both.align(a, b) if len(a) else (a, "")
                if digest and groups:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
                texts.append((hashlib.sha256(value.encode()).digest(), copies, len(a), len(b), groups))
                links.append(found)
                held += len(value)
                if held >= BLOCK_BYTES:
                    yield from aligned_block(block, texts, links)
                    texts, links, held, block = [], [], 0, block + 1
        if texts:
            yield from aligned_block(block, texts, links)

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        total, best = np.zeros((2, len(totals)), np.int64)
        at = totals.column("at").to_numpy()
        total[at], best[at] = totals.column("total").to_numpy(), totals.column("best").to_numpy()
        links = texts.column("links").combine_chunks()
        splits, links = links.offsets.to_numpy(), links.values.to_numpy()
        sums = {n: np.diff(np.append(0, np.cumsum(x[links]))[splits]) for n, x in (("n_best", best), ("count_sum", total))}
        size = np.diff(splits).astype(np.int64)
        columns = {"n_groups": size, "n_links": size, **sums}
        return pa.table({n: columns[n] if n in columns else texts.column(n) for n in ("id", "copies", *MEASURES)})

    whole = F.coalesce(text, F.lit(""))
    # Tasks take a whole block each, so how finely a shuffle deals the texts doesn't multiply the pairs.
    blocks = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES + 1
    texts = docs.select(whole.alias("text")).groupBy("text").count().coalesce(max(blocks, spark.sparkContext.defaultParallelism))
    aligned = stored(texts.mapInArrow(align, ALIGNED), "aligned")
    held = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "e")).select("block", "at", F.col("e.pairs").alias("pair"), F.col("e.counts").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    totals = stored(totals, "totals")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    ranked = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    own = held.drop("n").join(ranked, "pair").select(F.col("block").alias("of"), F.col("at").cast("long").alias("at"), "total", "best")
    texts = aligned.where("pairs is null").drop("pairs", "counts")
    schema = "id binary, copies long, " + ", ".join(f"{n} {'string' if n == 'groups' else 'long'}" for n in MEASURES)
    scored = stored(texts.groupBy("block").cogroup(own.groupBy("of")).applyInArrow(score, schema), "scored")

    # A text that makes up a thousandth of all rows is looked up in place; there are at most a thousand.
    rows = scored.agg(F.sum("copies")).first()[0] or 0
    frequent = F.broadcast(scored.where(F.col("copies") * 1000 >= rows).drop("copies"))
    others = scored.where(F.col("copies") * 1000 < rows).drop("copies")
    keyed = docs.withColumn("id_of_text", F.unhex(F.sha2(whole, 256)))
    match = F.col("id_of_text") == F.col("id_of_match")
    frequent, others = (t.withColumnRenamed("id", "id_of_match") for t in (frequent, others))
    found = keyed.join(frequent, match).unionAll(keyed.join(frequent.select("id_of_match"), match, "left_anti").join(others, match))
    return found.select(*docs.columns, *MEASURES)


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the two public tokenizers align in every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return align_tokens(docs, digest=True).select("doc_id", *MEASURES[:-1], F.col("groups").alias("groups_sha256"))
