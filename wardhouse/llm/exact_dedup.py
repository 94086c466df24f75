"""Exact duplicates with frequent texts split off: DataFrame functions only.

Texts are compared by the SHA-256 digest of what remains without white space. A Misra-Gries summary
(``freqItems``) names every digest that may hold a large share of all rows; an exact count confirms
them and finds the row that stays for each. These few winners are broadcast, so copies of frequent
texts are settled where they are read. Only the other digests are shuffled, and none of them can
fill a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_root

#: Digests with at least this share of all rows are settled by broadcast: at most 1 / SHARE of them.
SHARE = 0.001
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def mark_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", share: float = SHARE) -> DataFrame:
    """Say for each document whether it stays, and which document stays for its text.

    Of equal texts the row with the most characters in the original text stays, then the one with
    the smallest key (a null key comes last); of rows that agree in both, one stays. New columns:
    ``keep_id`` (key of the row that stays), ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256``. An input column that has the name of a new one is replaced; all others are
    passed on. Every input row gives one output row.
    """
    checkpoint_root(docs.sparkSession)
    new = ["keep_id", "group_size", "kept", "text_sha256"]
    rank = F.struct(-F.length(F.coalesce(F.col(text), F.lit(""))).alias("shorter"), F.col(key).isNull().alias("no_key"), F.col(key).alias("id"))
    marked = docs.drop(*new).withColumns({"text_sha256": F.sha2(normalised(text), 256), "_rank": rank})
    digests = marked.select("text_sha256", "_rank").checkpoint()
    frequent = digests.stat.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min("_rank").alias("_best"), F.count("*").alias("_copies"))
        .where(F.col("_copies") >= F.lit(share) * digests.count())
        .checkpoint()
    )
    settled = marked.join(F.broadcast(winners), "text_sha256", "left")
    # Copies that lose to a winner are done. The winning rows join the rest, where rows that agree
    # in length and key are told apart.
    lost = F.col("_best").isNotNull() & ~F.col("_rank").eqNullSafe(F.col("_best"))
    same = Window.partitionBy("text_sha256")
    rest = settled.where(~lost).withColumns({
        "_place": F.row_number().over(same.orderBy("_rank")),
        "_first": F.min("_rank").over(same),
        "_rows": F.count("*").over(same),
    })
    columns = [c for c in marked.columns if c not in ("_rank", "text_sha256")]
    result = lambda best, rows, kept: [*columns, best["id"].alias("keep_id"), rows.alias("group_size"), kept.alias("kept"), "text_sha256"]
    return settled.where(lost).select(*result(F.col("_best"), F.col("_copies"), F.lit(False))).unionAll(
        rest.select(*result(F.col("_first"), F.coalesce("_copies", "_rows"), F.col("_place") == 1))
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one up to white space, and which copy stays."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
