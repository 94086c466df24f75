"""Near-duplicate texts: an n-gram Jaccard join by MinHash banding.

Texts are compared by their sets of five-word shingles. Texts whose signatures agree in a whole band
meet in a bucket; band and row counts follow from the wanted recall. Every candidate pair is then
verified on the full shingle sets. Copies are one text throughout, however many there are.

Classes do not need all pairs of a bucket. Each text is first compared with one other, the leader that
it shares most buckets with, then with the leaders of buckets that this left apart. Texts found similar
form a class. Pairs of a bucket that are still in different classes are compared after that, so no
link that would join two classes is lost.

The number of texts similar to each one does need all pairs. Large buckets are dealt in blocks, and
each two blocks are compared in one place by matrix products, so that pairs never become rows. This also
finds the links that join classes. A text travels there as its difference from its leader, which goes along
once for all its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.hashing import LETTERS, grams, mix, slices, tokens
from wardhouse.operators.graph import connected_components
from wardhouse.session import work_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
SKETCH = 1024
BLOCK = 256
SLOTS = 1 << 25


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most rows per band with which pairs at the threshold reach the recall."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def sketch_limit(similarity: float, loss: float) -> int:
    """The fewest differing sketch bits that pairs at the threshold exceed with at most this chance."""
    chance, limit = (1 - similarity) / 2, SKETCH  # of two bits to differ
    beyond = 0.0
    while limit and (beyond := beyond + math.comb(SKETCH, limit) * chance**limit * (1 - chance) ** (SKETCH - limit)) <= loss:
        limit -= 1
    return limit


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and where each text's start; a shorter text is one shingle."""
    found = tokens(texts, LETTERS)
    count = found.counts
    each = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    splits = np.concatenate([[0], np.cumsum(each)])
    # Padding with zeros lets short texts hash like any other.
    padded = np.zeros(len(found.hashes) + len(count) * (words - 1), np.uint64)
    padded[np.arange(len(found.hashes)) + found.rows * (words - 1)] = found.hashes
    first = found.splits[:-1] + np.arange(len(count)) * (words - 1)
    place = np.repeat(first - splits[:-1], each) + np.arange(splits[-1])
    return grams(padded, words)[place], splits


def signatures(texts: pa.Array, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text with words: its row, a 128-bit digest of its shingles, and a key per band."""
    hashes, splits = shingles(texts)
    held = np.flatnonzero(np.diff(splits))
    if not len(held):
        return held, np.zeros((0, 2), np.uint64), np.zeros((0, bands), np.uint64)
    first = splits[held]
    digest = np.stack([np.add.reduceat(mix(hashes + np.uint64(salt)), first) for salt in (1, 2)], axis=1)
    factors = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (bands, rows, 2), dtype=np.uint64)
    keys = np.zeros((len(held), bands), np.uint64)
    for band in range(bands):
        for flip, factor in factors[band]:
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat((hashes ^ flip) * (factor * np.uint64(2) + np.uint64(1)), first))
        keys[:, band] = mix(keys[:, band] + np.uint64(band))
    return held, digest, keys


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit from each of ``SKETCH`` minimum hashes per shingle set: two bits differ half as often
    as their minima do, so a count of differing bits tells similarity from far fewer bytes."""
    flip, factor = np.random.Generator(np.random.PCG64(12)).integers(0, 2**32, (2, SKETCH), dtype=np.uint32)
    for batch in batches:
        bits = np.zeros((batch.num_rows, SKETCH), np.uint8)
        for i, grams_of in enumerate(batch.column(1)):
            own = grams_of.values.to_numpy().view(np.uint32)[:, None]
            least = np.min([((own[at : at + 256] ^ flip) * (factor | np.uint32(1))).min(axis=0) for at in range(0, len(own), 256)], axis=0)
            bits[i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
        packed = np.packbits(bits, axis=1).view(np.int64)
        yield pa.RecordBatch.from_pydict({"d": batch.column(0), "bits": pa.array(list(packed), pa.list_(pa.int64()))})


def digests(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_digest`` to each document: equal for texts with the same shingles, null without words."""
    docs = docs.withColumn("_digest", F.lit(None).cast("binary"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held, found, _ = signatures(batch.column(text), 0, 0)
            out: list[bytes | None] = [None] * batch.num_rows
            for row, value in zip(held.tolist(), found):
                out[row] = value.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())], schema=batch.schema)

    return docs.mapInArrow(digest, docs.schema)


def similar_texts(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL, join_classes: bool = True) -> tuple[DataFrame, DataFrame | None, DataFrame, DataFrame, DataFrame]:
    """The classes that verified links between different texts form, and what they were found from.

    Returns the class of each text linked within a bucket (node, component); the classes that later
    links joined, in the same form; the texts of each bucket that holds several (bucket, d, n);
    their shingles (d, grams); and each text that is similar to its leader, with the shingles that only
    one of them has (d, lead, more, less). Classes are followed once: the second pass sees classes, not
    texts. Without ``join_classes`` it is left to the caller, and its place in the result is None.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    stored = lambda table, name: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    # A tenth of the pairs that may be missed is left to the sketches.
    missed = (1 - recall) / 10
    bands, rows = choose_bands(similarity, recall + missed)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held, digest, keys = signatures(batch.column(0), bands, rows)
            yield pa.RecordBatch.from_pydict({"d": pa.array([x.tobytes() for x in digest], pa.binary()), "keys": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))})

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            held, digest, _ = signatures(batch.column(0), 0, 0)
            hashes, splits = shingles(batch.column(0))
            each = [np.unique((hashes[splits[i] : splits[i + 1]] >> np.uint64(32)).astype(np.uint32)).view(np.int32) for i in held]
            yield pa.RecordBatch.from_pydict({"d": pa.array([x.tobytes() for x in digest], pa.binary()), "grams": pa.array(each, pa.list_(pa.int32()))})

    texts = docs.select(text)
    signed = texts.mapInArrow(sign, "d binary, keys array<long>").groupBy("d").agg(F.first("keys").alias("keys"))
    keyed = stored(signed.select("d", F.explode("keys").alias("bucket")), "keys")
    # The text that meets most others leads its buckets: copies edited in different places are all
    # closer to their original than to each other.
    shared = stored(keyed.join(keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "shared")
    ranked = shared.join(shared.groupBy("d").agg(F.sum("n").alias("met")), "d")
    members = stored(ranked.select("bucket", "d").join(ranked.groupBy("bucket").agg(F.max(F.struct("met", "d"))["d"].alias("lead")), "bucket"), "members")
    wanted = members.select("d").distinct()
    # Most texts share no bucket. A bit for each wanted one, in a table of bounded size, keeps nearly all
    # shingles of the others out of the shuffle.
    slot = F.pmod(F.xxhash64("d"), F.lit(SLOTS))
    word, bit = F.floor(slot / 64).alias("word"), (slot % 64).cast("int").alias("bit")
    marks = wanted.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    marked = texts.mapInArrow(sets, "d binary, grams array<int>").select("*", word, bit).join(F.broadcast(marks), "word").where(F.getbit("bits", F.col("bit")) == 1)
    held = stored(marked.select("d", "grams").join(wanted, "d").dropDuplicates(["d"]), "shingles")

    def verified(pairs: DataFrame, *more: Column) -> DataFrame:
        sides = [held.select(F.col("d").alias(side), F.col("grams").alias(f"{side}_grams"), F.size("grams").alias(f"{side}_n")) for side in "ab"]
        sizes = [side.select(side.columns[0], side.columns[2]) for side in sides]
        alike = pairs.join(sizes[0], "a").join(sizes[1], "b").where(F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n")).select("a", "b")
        both = F.size(F.array_intersect("a_grams", "b_grams"))
        return alike.join(sides[0], "a").join(sides[1], "b").where(both >= similarity * (F.col("a_n") + F.col("b_n") - both)).select("a", "b", *more)

    led = members.where("d <> lead")
    closest = led.groupBy("d", "lead").count().groupBy("d").agg(F.max_by("lead", F.struct("count", "lead")).alias("lead"))
    less = [F.array_except(f"{x}_grams", f"{y}_grams").alias(name) for x, y, name in (("a", "b", "more"), ("b", "a", "less"))]
    near = stored(verified(closest.select(F.col("d").alias("a"), F.col("lead").alias("b")), *less).withColumnsRenamed({"a": "d", "b": "lead"}), "near")
    # Where leaders have leaders of their own, a text belongs to the upper one.
    above = near.select(F.col("d").alias("lead"), F.col("lead").alias("upper"))
    top = near.select("d", "lead").join(above, "lead", "left").select("d", F.coalesce("upper", "lead").alias("top"))
    apart = led.join(top, "d", "left").join(top.select(F.col("d").alias("lead"), F.col("top").alias("lead_top")), "lead", "left")
    apart = apart.where(F.coalesce("top", "d") != F.coalesce("lead_top", "lead")).select(F.least("lead", "d").alias("a"), F.greatest("lead", "d").alias("b")).distinct()
    links = stored(near.select(F.col("d").alias("a"), F.col("lead").alias("b")).unionAll(verified(apart)), "links")
    classes = connected_components(links)
    if not join_classes:
        return classes, None, shared, held, near
    placed = members.join(classes, F.col("d") == F.col("node"), "left").select("bucket", "d", F.coalesce("component", "d").alias("c"))
    sizes = placed.groupBy("bucket", "c").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max_by("c", F.struct("n", "c")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    apart = stored(placed.join(main.drop("classes"), "bucket"), "apart")
    sketched = stored(held.join(apart.select("d").distinct(), "d").select("d", "grams").mapInArrow(sketches, "d binary, bits array<long>"), "sketches")
    met = apart.groupBy("d").agg(F.collect_set("bucket").alias("met"))
    compared = apart.join(sketched.join(met, "d"), "d")
    strays = compared.where("c <> main").select("bucket", F.col("d").alias("x"), F.col("c").alias("own"), F.col("bits").alias("own_bits"), F.col("met").alias("own_met"))
    unlike = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("own_bits")[i])) for i in range(SKETCH // 64))
    once = F.array_min(F.array_intersect("met", "own_met")) == F.col("bucket")  # a pair is formed in one bucket only
    crossing = strays.join(compared, "bucket").where((F.col("c") != F.col("own")) & (unlike <= sketch_limit(similarity, missed)) & once).select(F.least("x", "d").alias("a"), F.greatest("x", "d").alias("b")).distinct()
    crossing = stored(verified(crossing), "crossing")
    ends = crossing
    for side in "ab":
        ends = ends.join(classes.select(F.col("node").alias(side), F.col("component").alias(f"{side}_class")), side, "left")
    merged = connected_components(ends.select(F.coalesce("a_class", "a").alias("a"), F.coalesce("b_class", "b").alias("b")))
    return classes, merged, shared, held, near


def common(values: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each row of ``left`` has in common with each of ``right``; a row has a value once."""
    _, at, held = np.unique(values, return_inverse=True, return_counts=True)
    several = held > 1
    keep = np.flatnonzero(several[at])
    at, total = (np.cumsum(several) - 1)[at[keep]], int(several.sum())
    order = np.argsort(at, kind="stable")
    at, rows = at[order], rows[keep][order]
    out, count = np.zeros((len(left), len(right)), np.float32), int(max(left.max(), right.max())) + 1
    for first in range(0, total, 4096):
        part = slice(*np.searchsorted(at, [first, first + 4096]))
        table = np.zeros((count, min(4096, total - first)), np.float32)
        table[rows[part], at[part] - first] = 1
        out += table[left] @ table[right].T
    return out


def least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one that links ``a[i]`` - ``b[i]`` connect it to."""
    least = np.arange(size)
    while True:
        found, low = least.copy(), np.minimum(least[a], least[b])
        np.minimum.at(found, a, low)
        np.minimum.at(found, b, low)
        found = found[found]
        if (found == least).all():
            return least
        least = found


def compare_similar(shared: DataFrame, held: DataFrame, near: DataFrame, classes: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Compare all pairs of texts that share a bucket.

    Returns for each text the number of different texts similar to it (d, n_links), and which of the
    given classes these pairs join (a, b). A comparison gives each class at most one link, so that these
    grow with the texts, not with their pairs.
    """
    spark, folder = shared.sparkSession, work_dir(shared.sparkSession, "similar-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in chain(batches, [None]):
            tables = [t for t in (rest, batch and pa.Table.from_batches([batch])) if t]
            if not tables:
                continue
            rows = pa.concat_tables(tables).combine_chunks()
            places = np.stack([rows.column(n).to_numpy() for n in ("bucket", "i", "j")])
            edges = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1).tolist(), len(rows)]
            if batch:  # the last comparison may go on in the next batch
                rest = rows.slice(edges[-2])
                edges.pop()
            found = np.zeros(edges[-1], np.int64)
            lists = {n: (c.values.to_numpy(), c.offsets.to_numpy()) for n in ("met", "more", "less") for c in [rows.column(n).combine_chunks()]}
            met, met_at = lists["met"]
            of = lambda name, row: lists[name][0][lists[name][1][row] : lists[name][1][row + 1]]
            own, ids, leads = rows.column("own").to_numpy(), rows.column("d"), rows.column("lead")
            kinds = rows.column("class").combine_chunks().dictionary_encode()
            kind, joined = kinds.indices.fill_null(-1).to_numpy(), [np.zeros((2, 0), np.int64)]
            for start, end in zip(edges, edges[1:]):
                bucket, i, j = places[:, start]
                left, right = (np.flatnonzero(own[start:end] == block) for block in (i, j))
                if not len(left) or not len(right):
                    continue
                buckets, at = met[met_at[start] : met_at[end]], np.repeat(np.arange(end - start), np.diff(met_at[start : end + 1]))
                before = buckets < bucket  # a pair counts in the first bucket that it shares
                pairs = common(buckets[before], at[before], left, right) == 0
                if i == j:
                    np.fill_diagonal(pairs, False)
                if pairs.any():
                    whole = {ids[row].as_py(): of("more", row) for row in range(start, end) if own[row] < 0}
                    sets = [np.append(np.setdiff1d(whole[leads[row].as_py()], of("less", row), True), of("more", row)) if own[row] >= 0 else whole[ids[row].as_py()][:0] for row in range(start, end)]
                    sizes = np.array([len(x) for x in sets])
                    both = common(np.concatenate(sets), np.repeat(np.arange(end - start), sizes), left, right).astype(np.float64)
                    pairs &= both >= similarity * (sizes[left][:, None] + sizes[right] - both)
                    found[start + left] += pairs.sum(axis=1)
                    if i != j:
                        found[start + right] += pairs.sum(axis=0)
                    x, y = np.nonzero(pairs & (kind[start + left][:, None] != kind[start + right]))
                    if len(x):
                        joined.append(np.unique(np.stack([kind[start + left[x]], kind[start + right[y]]]), axis=1))
            some, names = np.flatnonzero(found), kinds.dictionary
            least = least_linked(len(names), *np.concatenate(joined, axis=1))
            linked = np.flatnonzero(least != np.arange(len(names)))
            yield pa.RecordBatch.from_pydict({"d": ids.combine_chunks().take(pa.array(some)), "n": pa.array(found[some]), "other": pa.nulls(len(some), pa.binary())})
            yield pa.RecordBatch.from_pydict({"d": names.take(pa.array(linked)), "n": pa.nulls(len(linked), pa.int64()), "other": names.take(pa.array(least[linked]))})

    # Buckets that hold the same texts are compared once.
    alike = shared.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("d")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "d")).alias("y"))
    buckets = alike.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    inside = shared.select("bucket", "d").join(buckets, "bucket").select("bucket", "d", "blocks", F.pmod(F.xxhash64("d"), "blocks").alias("own"))
    inside.write.parquet(f"{folder}/inside")
    inside = spark.read.parquet(f"{folder}/inside")
    none = F.array().cast("array<int>")
    texts = inside.groupBy("d").agg(F.collect_list("bucket").alias("met")).join(near, "d", "left").join(classes.withColumnRenamed("node", "d"), "d", "left")
    texts = texts.select("d", F.coalesce("component", "d").alias("class"), "met", F.coalesce("lead", "d").alias("lead"), F.coalesce("more", none).alias("more"), F.coalesce("less", none).alias("less"))
    spread = inside.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    place = ["bucket", "i", "j", "own"]
    spread = spread.select("d", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own").join(texts, "d")
    leaders = spread.select("bucket", "i", "j", F.lit(-1).cast("long").alias("own"), F.col("lead").alias("d")).distinct().join(held, "d")
    leaders = leaders.select(*place, "d", F.lit(None).cast("binary").alias("class"), F.array().cast("array<long>").alias("met"), F.col("d").alias("lead"), F.col("grams").alias("more"), none.alias("less"))
    dealt = spread.select(*leaders.columns).unionAll(leaders).repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    dealt.mapInArrow(count, "d binary, n long, other binary").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    links = found.where("other is not null").select(F.col("d").alias("a"), F.col("other").alias("b"))
    return found.where("other is null").groupBy("d").agg(F.sum("n").alias("n_links")), links


def mark_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """Give each document its class of near-duplicates.

    Words are runs of letters, digits and non-ASCII characters in lower case. Two texts are linked
    when their sets of five-word shingles have a Jaccard similarity of at least ``similarity``; a
    text of fewer words is one shingle. Classes follow chains of links. New columns: ``class_key``,
    equal for all of a class and null for texts without words, which have no duplicates;
    ``class_id``, the smallest key in the class; ``class_size``; ``n_links``, the number of
    different texts linked to this one, where texts with the same shingles are one; and ``kept``, true
    where the row has its class's smallest key. Without ``count_links``, ``n_links`` is null.
    Input columns with the new names are replaced, all others are passed on; a null key comes last.
    """
    docs = docs.drop("class_key", "class_id", "class_size", "n_links", "kept")
    classes, merged, shared, held, near = similar_texts(docs, text, similarity, recall, join_classes=not count_links)
    if count_links:  # this compares all pairs, those between classes too
        counts, links = compare_similar(shared, held, near, classes, similarity)
        merged = connected_components(links)
    classes = classes.select(F.col("node").alias("_digest"), F.col("component").alias("first_class"))
    merged = merged.select(F.col("node").alias("first_class"), "component")
    rank = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("id"))
    copies = digests(docs.select(key, text), text).where("_digest is not null").groupBy("_digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
    if count_links:
        copies = copies.join(counts.withColumnRenamed("d", "_digest"), "_digest", "left").fillna(0, ["n_links"])
    else:
        copies = copies.withColumn("n_links", F.lit(None).cast("long"))
    linked = copies.join(classes, "_digest", "left").withColumn("first_class", F.coalesce("first_class", "_digest"))
    placed = linked.join(merged, "first_class", "left").withColumn("class_key", F.coalesce("component", "first_class"))
    whole = placed.groupBy("class_key").agg(F.min("first").alias("first"), F.sum("n").alias("class_size"))
    table = placed.select("_digest", "class_key", "n_links").join(whole, "class_key")
    found = digests(docs, text).join(table, "_digest", "left")
    return found.select(
        *docs.columns,
        "class_key",
        F.when(F.col("class_key").isNull(), F.col(key)).otherwise(F.col("first.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links") if count_links else F.col("n_links"),
        (F.col("class_key").isNull() | F.col(key).eqNullSafe(F.col("first.id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each class of near-duplicates, and every text without words."""
    kept = mark_near_duplicates(docs, text, key, count_links=False).where("kept")
    return kept.where("class_key is null").unionAll(kept.where("class_key is not null").dropDuplicates(["class_key"])).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return mark_near_duplicates(docs).select("doc_id", "class_id", "class_size", "n_links", "kept")
