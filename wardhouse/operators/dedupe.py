"""Row-level cleaning: repeated rows, conflicting business keys and "the last line wins"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.conform import packed_key, unpacked_key

FILE_ORDER = ("source_file", "line_no")


def trim_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Trim spaces from business-key columns (tabs and other characters stay)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def key_status(df: DataFrame, key: str) -> DataFrame:
    """Per trimmed non-NULL key: raw rows, distinct row contents and a status.

    ``single`` is one row, ``repeated`` several identical rows, ``conflict`` rows that differ.
    Rows are compared through their 128-bit fingerprint (see :func:`row_fingerprint`), so only
    the key and two longs cross the shuffles. Both steps are aggregates that combine map-side, so
    a key holding a large share of all rows reaches each reducer as one partial row per task.
    """
    trimmed = trim_keys(df, key).where(F.col(key).isNotNull())
    fp1, fp2 = row_fingerprint(trimmed.columns)
    per_row = trimmed.groupBy(key, fp1.alias("_fp1"), fp2.alias("_fp2")).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn(
            "status",
            F.when(F.col("distinct_rows") > 1, "conflict").when(F.col("raw_rows") > 1, "repeated").otherwise("single"),
        )
    )


def row_fingerprint(cols: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of whole rows: a 128-bit fingerprint of their contents.

    Spark's hash skips NULL values, so each column also contributes its NULL flag; otherwise rows
    that differ only in which column is NULL would hash alike.
    """
    values = [v for c in cols for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values), F.xxhash64(F.lit("wardhouse"), *values)]


def clean_rows(df: DataFrame, key: str, carry: list[str] | None = None, pack: tuple[str, ...] = ()) -> DataFrame:
    """One row per clean key: key trimmed, identical rows once, keys whose rows differ left out.

    A single aggregate on the key keeps, per key, the smallest and the largest row: the key is
    clean exactly when the two are equal, and then either one is its row. The aggregate combines
    map-side, so each task sends one partial row per key through the one shuffle, and a key
    holding a large share of all rows costs no more than any other.

    With ``carry``, only those columns travel through the shuffle: rows are compared through a
    128-bit fingerprint of all their columns (two independent 64-bit hashes) instead of in full,
    so wide text a query does not use is never shuffled. Two different rows of one key would have
    to collide in both hashes to be taken as copies. Text keys named in ``pack`` travel packed (see
    ``packed_key``); they come back as text, except ``key`` itself, by which the result is partitioned.
    """
    trimmed = trim_keys(df, key).where(F.col(key).isNotNull())
    if carry is None:
        values = [c for c in trimmed.columns if c != key]
        row = F.struct(*[F.col(c) for c in values])
        per_key = trimmed.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        same = F.col("_lo").eqNullSafe(F.col("_hi"))
        return per_key.where(same).select(key, *[F.col(f"_lo.{c}").alias(c) for c in values])
    values = [c for c in carry if c != key]
    fp1, fp2 = row_fingerprint(trimmed.columns)
    narrow = trimmed.select(*[packed_key(c).alias(c) if c in pack else c for c in [key, *values]], fp1.alias("_fp1"), fp2.alias("_fp2"))
    per_key = narrow.groupBy(key).agg(
        F.min("_fp1").alias("_lo1"),
        F.max("_fp1").alias("_hi1"),
        F.min("_fp2").alias("_lo2"),
        F.max("_fp2").alias("_hi2"),
        F.min(F.struct(*[F.col(c) for c in values])).alias("_row"),
    )
    same = (F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))
    found = {c: F.col(f"_row.{c}") for c in values}
    return per_key.where(same).select(key, *[(unpacked_key(v) if c in pack else v).alias(c) for c, v in found.items()])


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Trimmed keys whose rows differ: the ids a load quarantines.

    One aggregate compares the smallest and the largest fingerprint of each key, so rows are shuffled once.
    """
    trimmed = trim_keys(df, key).where(F.col(key).isNotNull())
    fp1, fp2 = row_fingerprint(trimmed.columns)
    prints = trimmed.select(packed_key(key).alias(key), fp1.alias("_fp1"), fp2.alias("_fp2"))
    bounds = prints.groupBy(key).agg(*[pick(c).alias(f"{c}_{name}") for c in ("_fp1", "_fp2") for name, pick in (("lo", F.min), ("hi", F.max))])
    return bounds.where("_fp1_lo <> _fp1_hi or _fp2_lo <> _fp2_hi").select(unpacked_key(key).alias(key))


def distinct_lines(df: DataFrame, position: tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """File lines identical except for their position count once."""
    return df.drop(*position).dropDuplicates()


def last_row_wins(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    values: list[str] | tuple[str, ...],
    order: list[str | Column] | tuple[str | Column, ...] = FILE_ORDER,
) -> DataFrame:
    """One row per key holding the values of its last row in ``order`` (file name, then line).

    An aggregate, so rows are combined map-side before the shuffle: a hot key (one medication code
    holds a tenth of all lines) reaches the reducer as one partial row per task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("_last")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows of each key at its greatest ``order`` value (for example a patient's latest extract).

    The maximum per key is a map-side combined aggregate; a join on (key, maximum) then picks the
    rows, so no key's rows are ever gathered into one window partition.
    """
    top = df.groupBy(key).agg(F.max(order).alias(order))
    return df.join(top, [key, order], "left_semi")
