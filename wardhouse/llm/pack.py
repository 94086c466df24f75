"""Pack tokenized documents into training windows of fixed capacity.

Long documents first fill whole windows of their own; what is left of each is balanced over windows
by Karmarkar-Karp differencing: every piece starts as a partition of its own, and the two partitions
with the largest imbalance are merged, fullest windows of one onto emptiest of the other, until one
is left. If its fullest window exceeds the capacity, the number of windows rises and the block is
packed again. Each task packs blocks of the documents that it reads, so nothing is shuffled and a
lost task can be run again with the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.llm.encode import default_tokenizer, encode
from wardhouse.llm.hashing import slices

CAPACITY = 2048


def balance(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing, with near-equal sums."""
    heap, parts = [], {}
    for i, length in enumerate(lengths.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[-1] = length
        parts[i] = (sums, None)
        heap.append((-length, i))
    heapq.heapify(heap)
    made = len(lengths)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = parts[a][0] + parts[b][0][::-1]
        order = np.argsort(joined, kind="stable")
        sums = joined[order]
        parts[a], parts[b] = (None, parts[a][1]), (None, parts[b][1])
        parts[made] = (sums, (a, b, order))
        heapq.heappush(heap, (int(sums[0] - sums[-1]), made))
        made += 1
    # From the last partition down, hand each half the windows its slots ended up in.
    slots = {heap[0][1]: np.arange(windows)}
    out = np.empty(len(lengths), np.int64)
    for part in range(made - 1, len(lengths) - 1, -1):
        a, b, order = parts[part][1]
        own = np.empty(windows, np.int64)
        own[order] = slots.pop(part)
        slots[a], slots[b] = own, own[::-1]
    for i in range(len(lengths)):
        out[i] = slots[i][-1]
    return out


def fit(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each piece; as many windows as it takes for none to exceed the capacity."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        found = balance(lengths, windows)
        over = int(np.bincount(found, lengths, windows).max()) - capacity
        if over <= 0:
            return found
        windows += max(1, windows * over // (2 * capacity))


class Block:
    """Documents waiting to be packed together: their ids and the pieces cut from them."""

    def __init__(self, capacity: int, piece: int):
        self.capacity, self.piece = capacity, piece
        self.rows, self.tokens = [], 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.rows.append((key, ids))
        self.tokens += len(ids)

    def pack(self, first: int) -> tuple[dict[str, list], int]:
        """The pieces with their windows, numbered from ``first``; and the next free number."""
        out = {name: [] for name in ("key", "start", "ids", "doc_tokens", "sequence_id", "offset")}
        rest = []

        def put(row: int, start: int, end: int, window: int, offset: int) -> None:
            key, ids = self.rows[row]
            for name, value in zip(out, (key, start, ids[start:end].astype("<u4").tobytes(), len(ids), window, offset)):
                out[name].append(value)

        for row, (_, ids) in enumerate(self.rows):
            whole = len(ids) // self.capacity * self.capacity
            for start in range(0, whole, self.capacity):
                put(row, start, start + self.capacity, first, 0)
                first += 1
            rest += [(row, start, min(start + self.piece, len(ids))) for start in range(whole, len(ids), self.piece)]
        if rest:
            windows = fit(np.array([end - start for _, start, end in rest]), self.capacity)
            filled = np.zeros(int(windows.max()) + 1, np.int64)
            for (row, start, end), window in zip(rest, windows.tolist()):
                put(row, start, end, first + window, int(filled[window]))
                filled[window] += end - start
            first += len(filled)
        self.rows, self.tokens = [], 0
        return out, first


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    capacity: int = CAPACITY,
    piece: int = 512,
    block_windows: int = 256,
) -> DataFrame:
    """Tokenize whole documents and pack their ids into windows of at most ``capacity`` tokens.

    Each document is its ids followed by ``end_id``; a null or empty text is that id alone. Whole
    windows are cut from its front, the rest into pieces of at most ``piece`` ids, and about
    ``block_windows`` windows are balanced at a time. Returns one row per piece: the document's
    key, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence, where pieces
    follow each other without gaps. Every id is in exactly one piece. Keys may be null or repeat:
    each row is a document of its own. Other columns are not read. ``tokenizer`` is the path of a
    byte-level BPE file, by default the one in ``TOKENIZER_DIR``.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(key, text)
    schema = T.StructType([source.schema[0], *(T.StructField(n, t) for n, t in (("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 36  # sequences are numbered within tasks
        block = Block(capacity, piece)

        def packed(following: int) -> tuple[pa.RecordBatch, int]:
            out, following = block.pack(following)
            columns = {key: pa.array(out.pop("key"), kind), "start": out["start"], "length": [len(x) // 4 for x in out["ids"]]}
            return pa.RecordBatch.from_pydict(columns | out), following

        kind = None
        for batch in slices(batches):
            kind = batch.schema.field(0).type
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(row, np.append(encode(spec.value, value.as_py()), np.uint32(end_id)))
                if block.tokens >= 2 * block_windows * capacity:
                    done, following = packed(following)
                    yield done
        if block.rows:
            yield packed(following)[0]

    return source.mapInArrow(pack, schema)


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum per piece."""
    packed = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
