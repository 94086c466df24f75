"""Log-probability of whole texts under a word trigram model learned from the corpus itself.

Neither the vocabulary nor the n-grams are ever held in one place. Documents are dealt into blocks;
each block asks for the distinct words, word pairs and triples that it holds. The answers come from
shards of a trie, in which a context (one word or two) points to its successors. A context and its
successor choose the shard together, so the successors of a frequent word are spread over all shards
and none grows with the corpus. A shard adds up what all blocks have seen and answers each of them in
the order in which it asked. What moves between tasks are sorted numbers in Elias-Fano form and
answers of a byte per n-gram, so it grows with the distinct n-grams of each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import SPACED, mix, tokens
from wardhouse.session import work_dir

#: The token that ends each document, and stands before the first word of the next.
END = np.uint64(0x5851F42D4C957F2D)
#: How many occurrences of a context the next lower order weighs, for pairs and for triples.
STRENGTH = (300.0, 5.0)
BLOCK_BYTES = 12 << 20
BLOCKS_PER_SHARD = 2
CONTEXT_BITS, SUCCESSOR_BITS = 20, 28


def elias_fano(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers in few more bytes than their entropy: low bytes as they are, and the
    rest as one bit per number among the gaps between them."""
    n = len(values)
    if not n:
        return b""
    low = min(7, -(-max(0, int(values[-1]).bit_length() - n.bit_length()) // 8))
    high = (values >> np.uint64(8 * low)).astype(np.int64)
    ones = np.zeros(int(high[-1]) + n, np.uint8)
    ones[high + np.arange(n)] = 1
    rest = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :low]
    return np.array([n, low], "<u8").tobytes() + rest.tobytes() + np.packbits(ones).tobytes()


def from_elias_fano(data: bytes) -> np.ndarray:
    """The numbers that ``elias_fano`` stored."""
    if not data:
        return np.zeros(0, np.uint64)
    n, low = (int(x) for x in np.frombuffer(data, "<u8", 2))
    out = np.zeros((n, 8), np.uint8)
    out[:, :low] = np.frombuffer(data, np.uint8, n * low, 16).reshape(n, low)
    high = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=16 + n * low)))[:n] - np.arange(n)
    return out.view("<u8").ravel() | (high.astype(np.uint64) << np.uint64(8 * low))


#: A count is kept as the greatest of these 256 steps that it reaches: exact to 17, then a tenth apart.
STEPS = np.append(np.arange(16), np.floor(16 * 2 ** (np.arange(240) / 7)))


def quantise(counts: np.ndarray) -> np.ndarray:
    return (np.searchsorted(STEPS, counts, side="right") - 1).astype(np.uint8)


class Successors:
    """A level of the trie: n-grams in order of their context, then of their last word.

    As in an Elias-Fano list, the leading bits of an n-gram are not stored but lead to a pointer, and
    pointers only rise. Leading bits belong to the context, so a search looks at the few successors
    between two pointers.
    """

    def __init__(self, keys: np.ndarray):
        self.low = max(SUCCESSOR_BITS, CONTEXT_BITS + SUCCESSOR_BITS - len(keys).bit_length())
        self.pointers = np.zeros((1 << (CONTEXT_BITS + SUCCESSOR_BITS - self.low)) + 1, np.uint32)
        self.pointers[1:] = np.cumsum(np.bincount((keys >> np.uint64(self.low)).astype(np.int64), minlength=len(self.pointers) - 1))
        self.rest = self.trailing(keys)

    def trailing(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64((1 << self.low) - 1)).astype(np.uint32 if self.low <= 32 else np.uint64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each n-gram in the level; its length where it is not there."""
        bucket, rest = (keys >> np.uint64(self.low)).astype(np.int64), self.trailing(keys)
        first, last = self.pointers[bucket], self.pointers[bucket + 1]
        end, left = last.copy(), np.flatnonzero(first < last)
        while len(left):
            low, high = first[left], last[left]
            middle = low + (high - low) // 2
            less = self.rest[middle] < rest[left]
            first[left], last[left] = low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            left = left[low < high]
        there = first < end
        there[there] = self.rest[first[there]] == rest[there]
        return np.where(there, first, len(self.rest))


class BlockGrams:
    """The tokens of a block of texts, and its distinct words, pairs and triples in order."""

    def __init__(self, texts: pa.ChunkedArray, shards: int):
        found = tokens(texts, SPACED)
        self.counts = found.counts + 1
        self.ends = np.cumsum(self.counts)
        self.first = self.ends - self.counts
        stream = np.full(self.ends[-1], END)
        stream[np.arange(len(found.hashes)) + found.rows] = found.hashes
        self.words, self.word = np.unique(stream, return_inverse=True)
        before = np.roll(stream, 1)
        self.before = np.roll(self.word, 1)  # the last token of the block is an end, as is each one before a first word
        two_before = mix(np.roll(before, 1) * np.uint64(3) + before)
        # A document's first word has no triple; its pair stands in and is not looked at.
        two_before[self.first] = before[self.first]
        self.pairs, self.pair = np.unique(gram_keys(before, stream, shards), return_inverse=True)
        self.triples, self.triple = np.unique(gram_keys(two_before, stream, shards), return_inverse=True)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes, so a block's sorted words fall into them in order."""
    return (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def key_bits(shards: int) -> int:
    return min(CONTEXT_BITS + SUCCESSOR_BITS, 64 - int(shards - 1).bit_length())


def gram_keys(context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    """N-grams as numbers: the shard, bits of the context's hash, then bits that tell its successors apart.

    The last depend on the context too, so that a word which follows many contexts has another
    number after each.
    """
    shard = (shard_of(context, shards) + shard_of(word, shards)) % np.uint64(shards)
    kept = np.uint64(key_bits(shards) - SUCCESSOR_BITS)
    successor = mix(context * np.uint64(3) + word) >> np.uint64(64 - SUCCESSOR_BITS)
    return (((shard << kept) | (context & ((np.uint64(1) << kept) - np.uint64(1)))) << np.uint64(SUCCESSOR_BITS)) | successor


def planes(counts: np.ndarray) -> bytes:
    """Counts with their first bytes first, then all second bytes: nearly all zeros, which compress away."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


KINDS = ("words", "pairs", "triples")
ASKED = "block long, shard long, " + ", ".join(f"{kind} binary, {kind}_seen binary" for kind in KINDS)
ANSWERED = "block int, shard long, words binary, pairs binary, triples binary, total long, kinds long"


def ask(shards: int):
    """Per block: what each shard has to know and to answer. Shards without a question get no row."""

    def run(block: pa.Table) -> pa.Table:
        grams = BlockGrams(block["text"], shards)
        train = np.repeat(block["learn"].to_numpy(), grams.counts)
        bits, edges = np.uint64(key_bits(shards)), np.arange(shards + 1, dtype=np.uint64)
        columns = {}
        for kind, level, place in zip(KINDS, (grams.words, grams.pairs, grams.triples), (grams.word, grams.pair, grams.triple)):
            owner = shard_of(level, shards) if kind == "words" else level >> bits
            own = level if kind == "words" else level & ((np.uint64(1) << bits) - np.uint64(1))
            columns[kind] = own, np.bincount(place[train], minlength=len(level)), np.searchsorted(owner, edges)
        asked = [s for s in range(shards) if any(cuts[s] < cuts[s + 1] for _, _, cuts in columns.values())]
        rows = {"block": pa.array([block["block"][0].as_py()] * len(asked), pa.int64()), "shard": pa.array(asked, pa.int64())}
        for kind, (own, seen, cuts) in columns.items():
            rows[kind] = pa.array([elias_fano(own[cuts[s] : cuts[s + 1]]) for s in asked], pa.binary())
            rows[f"{kind}_seen"] = pa.array([planes(seen[cuts[s] : cuts[s + 1]]) for s in asked], pa.binary())
        return pa.table(rows)

    return run


def answer(asked: pa.Table) -> pa.Table:
    """One shard of the model: add up what all blocks have seen, then answer each of them."""
    out = {"block": asked["block"].cast(pa.int32()), "shard": asked["shard"]}
    words = [from_elias_fano(x) for x in asked["words"].to_pylist()]
    level = np.unique(np.concatenate(words))
    counts = np.zeros(len(level), np.int64)
    places = [np.searchsorted(level, w) for w in words]
    for place, seen in zip(places, asked["words_seen"].to_pylist()):
        counts[place] += from_planes(seen)
    out["words"] = [counts[place].astype("<i8").tobytes() for place in places]
    for kind in KINDS[1:]:
        keys = [from_elias_fano(x) for x in asked[kind].to_pylist()]
        seen = [from_planes(x) for x in asked[f"{kind}_seen"].to_pylist()]
        trie = Successors(np.unique(np.concatenate([k[n > 0] for k, n in zip(keys, seen)])))
        times = np.zeros(len(trie.rest) + 1, np.int64)  # the last place stands for n-grams never seen
        places = []
        while keys:
            places.append(trie.find(keys.pop(0)).astype(np.uint32))
            times[places[-1]] += seen[len(places) - 1]
        steps = quantise(times)
        out[kind] = [steps[place].tobytes() for place in places]
    out["total"] = pa.array([int(counts.sum())] * len(words), pa.int64())
    out["kinds"] = pa.array([int((counts > 0).sum())] * len(words), pa.int64())
    return pa.table(out)


def scorer(shards: int, total: int, kinds: int, strength: tuple[float, float]):
    """Scores of a block's documents, from the answers of the shards and the size of the model."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, answers = BlockGrams(block["text"], shards), answers.sort_by("shard")
        joined = lambda name, kind: np.frombuffer(b"".join(answers[name].to_pylist()), kind)
        seen = joined("words", "<i8")
        base = (seen + 1) / (total + kinds + 1)
        pair = STEPS[joined("pairs", np.uint8)][grams.pair]
        chance = (pair + strength[0] * base[grams.word]) / (seen[grams.before] + strength[0])
        triple, context = STEPS[joined("triples", np.uint8)][grams.triple], np.roll(pair, 1)
        triple[grams.first] = context[grams.first] = 0
        chance = (triple + strength[1] * chance) / (context + strength[1])
        added = lambda values: np.add.reduceat(values, grams.first)
        return pa.table({
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": grams.counts.astype(np.int64),
            "n_known": added((seen > 0)[grams.word].astype(np.int64)),
            "train_tokens": pa.array([total] * block.num_rows, pa.int64()),
            "base_score": added(np.log10(base)[grams.word]),
            "score": added(np.log10(chance)),
        })

    return run


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id", block_bytes: int = BLOCK_BYTES, strength: tuple[float, float] = STRENGTH) -> DataFrame:
    """Score every text, learning from the rows that are not held out.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and an end; a null
    text is only an end. Returns a row per document: its key, ``held_out`` (a null counts as false,
    but teaches nothing), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram model) and ``score`` (triples, backed by pairs, backed by that
    model, with Dirichlet smoothing of the given ``strength``), both log10 of the text's
    probability. Keys may be null or repeat.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(~held_out, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int").alias("block"),
    )
    shards = blocks // BLOCKS_PER_SHARD + 1
    asked = dealt.groupBy("block").applyInArrow(ask(shards), ASKED)
    # The answers are stored, as the size of the whole model has to be known before any text is scored.
    folder = work_dir(docs.sparkSession, "text-scores")
    asked.groupBy("shard").applyInArrow(answer, ANSWERED).write.option("compression", "zstd").parquet(folder)
    answers = docs.sparkSession.read.parquet(folder)
    each = answers.groupBy("shard").agg(F.first("total").alias("total"), F.first("kinds").alias("kinds"))
    total, kinds = (x or 0 for x in each.agg(F.sum("total"), F.sum("kinds")).first())
    kind = dealt.schema["doc_id"].dataType.simpleString()
    scored = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scorer(shards, total, kinds, strength), scored)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
