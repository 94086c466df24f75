"""Dimension maintenance: the Type 1 merge and schema evolution of stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.operators.keys import assign_surrogate_keys, current_max_key


def as_of_literal(as_of: datetime) -> Column:
    """A wall-clock time, passed on as text so that no time zone can shift it."""
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def type1_merge(
    current: DataFrame | None,
    incoming: DataFrame,
    key: str,
    sk: str,
    attrs: list[str],
    as_of: datetime,
) -> DataFrame:
    """Merge ``incoming`` (one row per business key) into a Type 1 dimension.

    A new key gets the next surrogate key and ``InsertDate = as_of``. A known key keeps its
    surrogate key and InsertDate and has every attribute overwritten, NULL included: the side is
    chosen by a presence marker, never by ``coalesce``, which would drop NULL updates. Keys absent
    from ``incoming`` stay as they are. Merging the same input twice gives the same dimension.
    """
    spark = incoming.sparkSession
    if current is None:
        fields = [T.StructField(sk, T.LongType()), T.StructField(key, T.StringType())]
        fields += [f for f in incoming.schema.fields if f.name in attrs]
        fields += [T.StructField("InsertDate", T.TimestampNTZType())]
        current = spark.createDataFrame([], T.StructType(fields))
    start = current_max_key(current, sk)
    fresh = incoming.select(key).join(current.select(key), key, "left_anti")
    new_keys = assign_surrogate_keys(fresh, [key], "_new_sk", start)
    inc = incoming.select(key, *attrs).withColumn("_in", F.lit(True))
    cur = current.select(sk, key, *[F.col(a).alias(f"_old_{a}") for a in attrs], "InsertDate")
    merged = cur.join(inc, key, "full").join(new_keys, key, "left")
    present = F.coalesce(F.col("_in"), F.lit(False))
    return merged.select(
        F.coalesce(F.col(sk), F.col("_new_sk")).cast("long").alias(sk),
        key,
        *[F.when(present, F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a) for a in attrs],
        F.coalesce(F.col("InsertDate"), as_of_literal(as_of)).alias("InsertDate"),
    )


def delete_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is not true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def evolve_columns(df: DataFrame, drop: list[str] = (), add: dict[str, str] | None = None) -> DataFrame:
    """Drop columns and add nullable ones; retyping is a drop and an add, so its values are lost."""
    out = df.drop(*drop)
    for name, dtype in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(dtype))
    return out
