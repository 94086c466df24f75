"""Surrogate keys and business-key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_root


def current_max_key(dim: DataFrame | None, sk: str) -> int:
    """The largest surrogate key in use, 0 for a missing or empty dimension (one scalar)."""
    if dim is None:
        return 0
    found = dim.agg(F.max(sk)).first()[0]
    return int(found or 0)


def assign_surrogate_keys(
    rows: DataFrame,
    keys: list[str] | tuple[str, ...],
    sk: str,
    start: int = 0,
    num_partitions: int | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Number the distinct ``keys`` of ``rows`` start+1 .. start+n in ascending key order.

    Distributed and independent of the input partitioning: the keys are range-partitioned and
    sorted, each partition numbers its rows locally, and a running total of the partition sizes
    (one small row per partition, broadcast) gives every partition its offset. The ranged rows are
    checkpointed first, because range bounds come from a sample and must not be drawn twice.

    Returns (keys, sk). With ``whole_rows`` the rows, which must already be unique on ``keys``,
    travel through the range partitioning themselves and come back with ``sk`` added, which
    saves joining the keys back to them.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_id = F.spark_partition_id()
    # Copies of a repeated key are merged before keys are dealt into ranges.
    ranged = rows if whole_rows else rows.select(*keys).distinct()
    ranged = ranged.repartitionByRange(parts, *keys)
    ranged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_part", part_id)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part_id.cast("long"), 33))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        sk, (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("long")
    )
    if whole_rows:
        return numbered.drop("_part", "_pos", "_offset")
    return numbered.select(*keys, sk)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left_on: str | Column,
    right_on: str,
    take: dict[str, str],
) -> DataFrame:
    """Left-join ``dim`` (unique on ``right_on``) and add its columns ``take`` {dim_col: new_name}.

    A miss gives NULL and the join never adds rows. Catalyst chooses the join; AQE switches it to
    a broadcast once it has measured the dimension side as small.
    """
    left_key = F.col(left_on) if isinstance(left_on, str) else left_on
    right = dim.select(F.col(right_on).alias("_rk"), *[F.col(c).alias(n) for c, n in take.items()])
    return df.join(right, left_key == F.col("_rk"), "left").drop("_rk")


def existing_keys(source: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Source rows whose key is already in the dimension (EXISTS, a left-semi join)."""
    dim_key = dim_key or key
    return source.join(dim.select(F.col(dim_key).alias("_dk")), F.col(key) == F.col("_dk"), "left_semi")


def new_keys(source: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Source rows whose key is not yet in the dimension (NOT EXISTS, a left-anti join)."""
    dim_key = dim_key or key
    return source.join(dim.select(F.col(dim_key).alias("_dk")), F.col(key) == F.col("_dk"), "left_anti")
