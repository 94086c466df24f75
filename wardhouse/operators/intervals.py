"""Joins of time intervals that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = 86_400
# Widths of the time buckets in seconds: a day, 16 days, 256 days, 11 years and 179 years.
WIDTHS = [DAY * 16**level for level in range(5)]


def overlapping_pairs(rows: DataFrame, group: str, key: str, start: str, stop: str, apart: str) -> DataFrame:
    """Pairs of rows of one ``group`` whose times overlap and whose ``apart`` values differ, each pair once.

    Touching ends are no overlap, and rows whose stop isn't after their start have none. Returns the
    structs ``first`` (the earlier start, then the lower key) and ``second``.

    A row is placed in the time buckets that it covers, of the smallest width that is no shorter than
    the row itself, so in two as a rule. It then meets the rows that start in these buckets. A group
    of very many rows is spread over its buckets, and rows far apart in time never meet.
    """
    seconds = lambda c: F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))
    bucket = lambda second, width: F.floor(second / width)
    rows = rows.where(F.col(stop) > F.col(start)).where(F.col(group).isNotNull() & F.col(apart).isNotNull())
    rows = rows.select(F.struct(*rows.columns).alias("row"), seconds(start).alias("s"), seconds(stop).alias("e"))
    level = sum((F.col("e") - F.col("s") > width).cast("int") for width in WIDTHS[:-1])
    width = F.element_at(F.array(*map(F.lit, WIDTHS)), level + 1)
    first = rows.select(
        F.col("row").alias("first"),
        F.col(f"row.{group}").alias("g"),
        level.alias("level"),
        F.explode(F.sequence(bucket(F.col("s"), width), bucket(F.col("e"), width))).alias("bucket"),
    )
    starts = F.array(*[F.struct(F.lit(i).alias("level"), bucket(F.col("s"), w).alias("bucket")) for i, w in enumerate(WIDTHS)])
    second = rows.select(F.col("row").alias("second"), F.col(f"row.{group}").alias("g"), F.inline(starts))
    a, b = (lambda c: F.col(f"first.{c}")), (lambda c: F.col(f"second.{c}"))
    after = (a(start) < b(start)) | ((a(start) == b(start)) & (a(key) < b(key)))
    return first.join(
        second, (first.g == second.g) & (first.level == second.level) & (first.bucket == second.bucket) & after & (b(start) < a(stop)) & (a(apart) != b(apart))
    ).select("first", "second")
