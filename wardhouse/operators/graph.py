"""Connected components as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node that it is connected to.

    ``edges`` has the columns ``a`` and ``b``; order and repeats do not matter. Returns
    (``node``, ``component``) for every node that has an edge to another.

    Rounds alternate between linking the larger neighbours of each node, and then its smaller ones,
    to the smallest neighbour. Their number grows with the logarithm of the longest chain. They end
    when no edge changes. A node with very many neighbours is reduced before the shuffle and joined
    back in splittable joins. Each round's edges are stored and read again, which cuts the lineage
    and gives the next round's joins real sizes.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    stored = lambda table, name: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    print_of = lambda table: table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    # Every edge points from its larger node to its smaller one.
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "start")
    before, turn = print_of(current), 0
    while before[0]:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = stored(smaller.select("e.a", "e.b").where("a <> b").distinct(), f"round-{turn}")
        after, turn = print_of(current), turn + 1
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def components_by_shared_values(membership: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``membership`` holds (node, value) pairs; two nodes are linked when they hold a common value,
    and components follow chains of links of any length. Each value links its nodes to the smallest
    of them, so no pair of nodes is formed. Returns (node, component).
    """
    pairs = membership.select(F.col(node).alias("b"), F.col(value).alias("v"))
    edges = pairs.join(pairs.groupBy("v").agg(F.min("b").alias("a")), "v").select("a", "b")
    found = connected_components(edges)
    nodes = pairs.select(F.col("b").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
