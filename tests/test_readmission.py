"""Readmissions of a few made-up stays, worked out by hand."""

from wardhouse.plans.reports import readmission_within_30_days
from wardhouse.sources import SOURCE_SCHEMAS


def test_readmissions_by_hand(spark, tmp_path):
    stays = [
        ("a1", "p1", "A", "2020-01-01T00:00:00Z", "2020-01-05T00:00:00Z"),  # p1 is back after exactly 30 days
        ("a2", "p1", "B", "2020-02-04T00:00:00Z", "2020-02-05T00:00:00Z"),  # and a second too late after this one
        ("a3", "p1", "A", "2020-03-06T00:00:01Z", None),  # no stop: a return, but no stay
        ("b1", "p2", "A", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"),  # the next start is this stop: not after it
        ("b2", "p2", "A", "2020-01-02T00:00:00Z", "2020-01-02T00:00:00Z"),
        ("c1", None, None, "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"),  # unknown patients follow nobody
        ("c2", None, None, "2020-01-03T00:00:00Z", "2020-01-04T00:00:00Z"),
    ]
    schema = SOURCE_SCHEMAS["encounters"]
    names = ("id", "patient", "organization", "start", "stop")
    rows = [{**dict.fromkeys(schema.fieldNames()), **dict(zip(names, s)), "encounterclass": " Inpatient"} for s in stays]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/encounters.parquet")
    got = {tuple(r) for r in readmission_within_30_days(spark, str(tmp_path)).collect()}
    assert got == {("A", 3, 1, 1 / 3), ("B", 1, 0, 0.0), (None, 2, 0, 0.0)}
