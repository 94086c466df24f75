from collections import Counter

from wardhouse.plans.encounters import preview_rows
from wardhouse.sources import Sources


def test_preview_shows_rows_of_the_source(spark, smoke_dir):
    source = Counter(map(tuple, Sources(spark, smoke_dir).encounters.select("id", "start", "patient", "total_claim_cost").collect()))
    for n in (0, 7, 10**6):
        rows = Counter(map(tuple, preview_rows(spark, smoke_dir, n).collect()))
        assert rows.total() == min(n, source.total()) and rows <= source
