"""Spelling variants: words one edit apart, each led to the form that is far more usual.

Pairs come from asymmetric chunks. The shorter word of a pair contributes its two disjoint halves,
the longer one the grams of that length at the places where a half can lie: an edit leaves one half
whole and moves it by at most one. The other half holds the edit, so one of its two parts is whole
as well; this part joins the key. Keys therefore leave few characters open, and even among very many
words only few share one. What meets is verified by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.session import work_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 7
USUAL = 10


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """How often each word occurs in all texts (word, n): runs of letters, with A-Z in lower case."""
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(letters), F.lit(0))).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return found.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.count("*").alias("n"))


def chunk_keys(moved: int) -> Column:
    """Keys of ``word`` for pairs whose shorter word has ``moved`` characters less.

    With 0 and as the shorter word, a word gives its own chunks. The chunk before an edit keeps its
    place and the one behind it lies ``moved`` places further on.
    """
    size = F.length("word") - moved
    half = F.floor(size / 2)
    behind = size - half

    def part(start: Column, length: Column) -> Column:
        return F.substring("word", start.cast("int") + 1, length.cast("int"))

    keys = []
    # (whole half, then where the half with the edit starts and its size in the shorter word)
    for side, whole, start, rest in ((0, part(F.lit(0), half), half, behind), (1, part(half + moved, behind), F.lit(0), half)):
        cut = F.floor(rest / 2)
        keys.append(F.xxhash64(size, F.lit(2 * side), whole, part(start, cut)))
        keys.append(F.xxhash64(size, F.lit(2 * side + 1), whole, part(start + cut + moved, rest - cut)))
    return F.array(*keys)


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every two words that differ by one inserted, deleted or replaced character, once each.

    ``words`` holds (word, n), each word once. Returns (a, a_n, b, b_n), where a is the shorter word
    or, of equal lengths, the first. Only words of ``shortest`` characters or more take part.
    """
    words = words.select("word", "n").where(F.length("word") >= shortest)
    long = words.where(F.length("word") > shortest)
    chunks = words.select(F.explode(chunk_keys(0)).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))

    def met(grams: DataFrame, order: Column) -> DataFrame:
        grams = grams.withColumnsRenamed({"word": "b", "n": "b_n"})
        return chunks.join(grams, (chunks.key == grams.key) & order & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")

    same = met(words.select(F.explode(chunk_keys(0)).alias("key"), "word", "n"), F.col("a") < F.col("b"))
    longer = met(long.select(F.explode(chunk_keys(1)).alias("key"), "word", "n"), F.length("a") < F.length("b"))
    return same.unionAll(longer).distinct()


def group_variants(words: DataFrame, shortest: int = SHORTEST, least: int = 2, usual: int = USUAL) -> DataFrame:
    """Lead each word to the usual spelling that it is a variant of.

    ``words`` holds (word, n); rows of the same word are added up, null words and counts are left out,
    and so are words of fewer than ``shortest`` characters or ``least`` occurrences. Returns for each
    other word: ``form``, its near word with the most occurrences (of equals the first), if these are at
    least ``usual`` times its own; ``root``, the last word that forms lead to, or the word itself;
    ``n``; ``n_near``, the number of near words; and ``form_n``, the occurrences of ``form``.
    """
    spark, folder = words.sparkSession, work_dir(words.sparkSession, "spelling")
    stored = lambda table, name: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    words = words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = stored(words, "words")
    pairs = stored(near_words(words, shortest), "pairs")
    near = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    near = near.unionAll(pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("led", -F.col("best.less") >= usual * F.col("n"))
    found = stored(
        found.select(
            "word",
            F.when(F.col("led"), F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("led"), -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each round doubles the steps that a root is away. Forms are ever more frequent, so chains are
    # no longer than the digits of the largest count.
    roots, turn = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        roots, turn = further.drop("moved"), turn + 1
        if not further.where("moved").take(1):
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
