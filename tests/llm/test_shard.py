from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardhouse.llm.shard import balanced_shards


def spread(spark, links, shards):
    docs = spark.createDataFrame(list(enumerate(links)), "doc_id long, same string").withColumn("shard", F.lit("x")).withColumn("link", F.lit(5))
    rows = balanced_shards(docs.repartition(4), "same", shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(links)))
    slots, homes = defaultdict(list), defaultdict(Counter)
    for row in rows:
        assert row.same == links[row.doc_id] and row.link == 5
        slots[row.shard].append(row.slot)
        homes[row.same][row.shard] += 1
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return homes


def test_linked_documents_share_a_shard(spark):
    links = [None, None] + [f"group {i}" for i in range(60) for _ in range(i % 5 + 1)] + [f"alone {i}" for i in range(300)]
    homes = spread(spark, links, 7)
    assert all(len(shards) == 1 for link, shards in homes.items() if link)


def test_group_with_a_third_of_all_rows_fills_few_shards(spark):
    homes = spread(spark, ["hot"] * 300 + [f"pair {i // 2}" for i in range(200)] + [f"alone {i}" for i in range(400)], 10)
    assert sum(n for _, n in homes["hot"].most_common(5)) >= 280  # four shards would hold 360
    assert sum(len(s) == 1 for link, s in homes.items() if link.startswith("pair")) >= 90


def test_everything_linked(spark):
    homes = spread(spark, [f"pair {i // 2}" for i in range(800)], 8)
    assert sum(len(s) == 1 for s in homes.values()) >= 320


@pytest.mark.parametrize("links", [[], ["a"], ["a", "a", "a"]])
def test_fewer_documents_than_shards(spark, links):
    spread(spark, links, 5)
