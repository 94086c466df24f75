"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A text is normalised by the model's compiled character map: at each place the longest prefix that
the map holds is replaced. While that happens, every normalised byte keeps the span it came from, so
pieces found in the normalised text lead back to the original, whatever the map changed.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wardhouse.llm.hashing import slices

SPACE, MARK = 0x20, "▁"
PART = 1 << 16


def default_model() -> str:
    """The file of 32,000 pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class CharacterMap:
    """A model's compiled map from character sequences to their normal form.

    The compiled form is the size of a double-array trie, the trie, and the replacements, each ended
    by a zero byte. A unit of the trie holds its label in the low byte, a leaf flag in bit 8 and the
    distance to its children above that; a leaf's value is the place of its replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4)
        self.replacements = compiled[4 + size :]

    @staticmethod
    def children(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)

    def longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a sequence of the map starts, and the length and value of the longest one there.

        All places of the text walk down the trie together; most leave it after a step or two.
        """
        at = np.flatnonzero((data & 0xC0) != 0x80)  # characters start here
        node = np.full(len(at), self.children(self.trie[:1])[0], np.uint32)
        length, value = np.zeros((2, len(data)), np.int64)
        depth = 0
        while len(at):
            byte = data[at + depth].astype(np.uint32)
            node = node ^ byte
            unit = self.trie[node]
            on = (unit & 0x800000FF) == byte
            at, node, unit = at[on], (node ^ self.children(unit))[on], unit[on]
            depth += 1
            leaf = (unit & 0x100) != 0
            length[at[leaf]] = depth
            value[at[leaf]] = self.trie[node[leaf]] & 0x7FFFFFFF
            more = at + depth < len(data)
            at, node = at[more], node[more]
        found = np.flatnonzero(length)
        return found, length[found], value[found]

    def apply(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The normalised bytes, and where the source of each one starts and ends."""
        start, end, out = [], [], []
        done = 0

        def copy(until: int) -> None:
            out.append(data[done:until])
            start.append(np.arange(done, until))
            end.append(start[-1] + 1)

        for at, length, value in zip(*(x.tolist() for x in self.longest(data))):
            if at < done:  # inside a sequence that is already replaced
                continue
            copy(at)
            done = at + length
            new = self.replacements[value : self.replacements.index(b"\0", value)]
            out.append(np.frombuffer(new, np.uint8))
            start.append(np.full(len(new), at))
            end.append(np.full(len(new), done))
        copy(len(data))
        return np.concatenate(out), np.concatenate(start), np.concatenate(end)


class PieceEncoder:
    """Encodes and decodes texts as the model's own library does, and aligns pieces with bytes."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.prefix, self.squeeze, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        if spec.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in spec.pieces):
            raise ValueError("models that mark the ends of words or define symbols of their own are not supported")
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Texts arrive here normalised, so the inner model changes nothing more.
        rules.Clear()
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.inner = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.surfaces = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.encode() for p in spec.pieces]
        self.sizes = np.array([len(s) for s in self.surfaces])
        self.unknown, self.end = self.inner.unk_id(), self.inner.eos_id()
        # Without pieces that go on after a word's end, words can be encoded apart.
        self.apart = not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces)

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and where the source of each of its UTF-8 bytes starts and ends."""
        data = np.frombuffer(text.encode(), np.uint8)
        start = np.arange(len(data))
        end = start + 1
        if self.map and len(data):
            data, start, end = self.map.apply(data)
        if self.squeeze and len(data):
            space = data == SPACE
            keep = ~(space & np.append(True, space[:-1]))
            if space[-1]:  # the run at the end goes whole
                keep[np.append(-1, np.flatnonzero(~space))[-1] + 1 :] = False
            data, start, end = data[keep], start[keep], end[keep]
        if self.prefix and len(data):
            data, start, end = np.append(np.uint8(SPACE), data), np.append(start[0], start), np.append(start[0], end)
        new = data.tobytes().decode()
        if self.escape:
            new = new.replace(" ", MARK)
            width = np.where(data == SPACE, len(MARK.encode()), 1)
            start, end = np.repeat(start, width), np.repeat(end, width)
        return new, start, end

    def parts(self, text: str) -> list[str]:
        """A long normalised text, cut between words, to bound what the encoder holds at a time."""
        out, at = [], 0
        while self.apart and len(text) - at > PART:
            cut = text.find(MARK, at + PART)
            while cut > 0 and text[cut - 1] == MARK:
                cut = text.find(MARK, cut + 1)
            if cut < 0:
                break
            out.append(text[at:cut])
            at = cut
        return [*out, text[at:]]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text's pieces, and the first and the next byte of each in the text."""
        new, start, end = self.normalise(text)
        parts = self.parts(new)
        ids = np.array([i for part in parts for i in self.inner.encode(part)], np.int32)
        if not len(ids):
            return ids, ids, ids
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():  # these are as long as what they replace
            sizes = np.array([len(p.encode()) if i == self.unknown else n for i, n, p in zip(ids, sizes, (p for part in parts for p in self.inner.encode(part, out_type=str)))])
        until = np.cumsum(sizes)
        return ids, start[until - sizes].astype(np.int32), end[until - 1].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.whole.decode(ids)


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept by a worker process between tasks."""
    return PieceEncoder(model)


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with its last columns replaced by new ones."""
    return pa.RecordBatch.from_arrays([*batch.columns[: -len(new)], *new.values()], schema=batch.schema)


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text", end: bool = True) -> DataFrame:
    """Add ``ids``, the pieces of each whole text, and ``starts`` and ``ends``, their bytes in it.

    Piece i stands for the UTF-8 bytes ``starts[i]`` up to, not including, ``ends[i]`` of the original
    text. A space that the model puts before a text has an empty span, pieces made from parts of one
    replaced character share its span, and a fallback byte has its own byte. With ``end`` the
    model's end id follows, with an empty span after the text. A null or empty text has no other
    ids. ``model`` is a SentencePiece model file, by default the one in ``TOKENIZER_DIR``. Input
    columns with the new names are replaced, all others are passed on; each row gives one row.
    """
    with open(model or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ("ids", "starts", "ends")
    docs = docs.drop(*names).withColumns({n: F.lit(None).cast("array<int>") for n in names})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in slices(batches, 200):
            found = []
            for value in batch.column(text).to_pylist():
                columns = encoder.encode(value or "")
                if end:
                    size = len((value or "").encode())
                    columns = tuple(np.append(c, np.int32(x)) for c, x in zip(columns, (encoder.end, size, size)))
                found.append(columns)
            splits = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            lists = {n: pa.ListArray.from_arrays(splits, pa.array(np.concatenate([f[i] for f in found]), pa.int32()), type=batch.schema.field(n).type) for i, n in enumerate(names)}
            yield with_columns(batch, lists)

    return docs.mapInArrow(encode, docs.schema)


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the model's library makes of the ids; no ids give an empty text.

    Null stays null. An input column of that name is replaced, all others are passed on.
    """
    with open(model or default_model(), "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    encoded = encoded.drop("decoded").withColumn("decoded", F.lit(None).cast("string"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in slices(batches, 200):
            texts = [None if x is None else encoder.decode(x) for x in batch.column(ids).to_pylist()]
            yield with_columns(batch, {"decoded": pa.array(texts, pa.string())})

    return encoded.mapInArrow(decode, encoded.schema)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    encoded = encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    decoded = decode_pieces(encoded.select("doc_id", "ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
