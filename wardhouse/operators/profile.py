"""Generic profiling and integrity operators over any DataFrame.

Every operator is one aggregate (or a union of one-row aggregates) that Spark combines map-side,
so profiling a table costs one scan of the columns it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.conform import text_length
from wardhouse.operators.dedupe import row_fingerprint


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats included: one count per table, unioned."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )


def percent_of_total(df: DataFrame, value: str, name: str = "percentage") -> DataFrame:
    """value * 100 / total over all rows, as decimal(5,2) rounded half up.

    Meant for grouped rows (one per payer, gender, ...): the total is a window over those few
    rows, so the grouped input is computed once. NULL when the total is 0 or NULL.
    """
    total = F.sum(value).over(Window.partitionBy())
    pct = F.try_divide(F.col(value).cast("decimal(38,6)") * 100, total)
    return df.withColumn(name, F.when(total != 0, F.round(pct, 2).cast("decimal(5,2)")))


def value_frequency(df: DataFrame, col: str) -> DataFrame:
    """Rows per value as stored; NULL is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def sort_by_frequency(freq: DataFrame, col: str) -> DataFrame:
    """Most frequent first, then the value ascending with NULL last."""
    return freq.orderBy(F.desc("count"), F.asc_nulls_last(col))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of one column, as one row."""
    return df.agg(F.count_distinct(col).alias("distinct_values"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values (non-NULL, as stored) on more than one row, with their occurrences."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key"), "occurrences")
    )


def text_length_profile(df: DataFrame, col: str, label: str) -> DataFrame:
    """Maximum and mean length of a text column (trailing spaces dropped; mean truncated)."""
    n = text_length(col)
    return df.agg(
        F.max(n).cast("int").alias("max_description_length"),
        (F.sum(n) / F.count(col)).cast("int").alias("avg_length"),
    ).select(F.lit(label).alias("table_name"), "max_description_length", "avg_length")


def numeric_profile(df: DataFrame, col: str) -> DataFrame:
    """Minimum, maximum and mean of a numeric column, NULL ignored."""
    return df.agg(
        F.min(col).alias("min_cost"), F.max(col).alias("max_cost"), F.avg(col).alias("avg_cost")
    )


def key_profile(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Rows, NULL keys, distinct keys, keys on several rows and keys whose rows differ.

    Keys are trimmed. Two map-side combined aggregates: row fingerprints with their copy counts,
    then contents and rows per key; the totals are one more aggregate over that per-key table.
    Rows are compared through 128-bit fingerprints, so wide text never crosses a shuffle.
    """
    trimmed = df.withColumns({k: F.trim(k) for k in keys if dict(df.dtypes)[k] == "string"})
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    fp1, fp2 = row_fingerprint(trimmed.columns)
    rows = trimmed.groupBy(*keys, fp1.alias("_fp1"), fp2.alias("_fp2")).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (
        rows.withColumn("_null", has_null)
        .groupBy(*keys, "_null")
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_contents"))
    )
    keyed = ~F.col("_null")
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(keyed).alias("distinct_keys"),
        F.count_if(keyed & (F.col("_rows") >= 2)).alias("shared_keys"),
        F.count_if(keyed & (F.col("_contents") >= 2)).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), "row_count", "null_keys", "distinct_keys", "shared_keys", "conflicting_keys"
    )


def orphan_profile(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Child references (trimmed, non-NULL, non-empty) that match no parent key.

    The child side is first reduced to one row per value with its row count, so a hot value (an
    organization with a tenth of all encounters) crosses the shuffle once per task.
    """
    refs = (
        child.select(F.trim(child_col).alias("_k"))
        .where(F.col("_k").isNotNull() & (F.col("_k") != ""))
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = parent.select(F.trim(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    flagged = refs.join(parents.withColumn("_hit", F.lit(True)), "_k", "left")
    orphan = F.col("_hit").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    ).select(F.lit(name).alias("relationship"), "checked_rows", "orphan_rows", "orphan_keys")


def multi_parent_members(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Members found under more than one parent: breaks a hierarchy keyed by the member alone."""
    pairs = df.select(child, parent).where(F.col(child).isNotNull() & F.col(parent).isNotNull()).distinct()
    return (
        pairs.groupBy(child)
        .agg(F.count(F.lit(1)).alias("parent_count"))
        .where(F.col("parent_count") > 1)
    )
