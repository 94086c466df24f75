"""End-to-end loads over the smallest scale of the sources."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.plans import loads, mart
from wardhouse.plans import warehouse as W
from wardhouse.session import checkpoint_root
from wardhouse.sources import Sources, TableStore


def test_warehouse_load_is_complete_and_rerunnable(spark, smoke_dir, warehouse_dir):
    counts = {r.table_name: r.row_count for r in loads.load_warehouse(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()}
    clean = M.clean_encounters(Sources(spark, smoke_dir).encounters).count()
    assert counts["FactEncounter"] == clean
    assert counts["DimDate"] == 47847
    again = {r.table_name: r.row_count for r in loads.load_warehouse(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()}
    assert again == counts
    checks = {r.check_name: r.violations for r in loads.warehouse_checks(loads._store(spark, warehouse_dir)).collect()}
    assert all(v == 0 for k, v in checks.items() if k != "hier_city_state")


def test_fact_money_reconciles(spark, smoke_dir, warehouse_dir):
    fact = loads.load_encounter_fact(spark, smoke_dir, warehouse_dir=warehouse_dir)
    r = fact.where("TotalClaimCost IS NOT NULL AND PayerCoverage IS NOT NULL").agg(
        F.sum("TotalClaimCost").alias("claim"), F.sum("PayerCoverage").alias("cov"), F.sum("PatientResponsibility").alias("resp")
    ).first()
    assert r.claim == r.cov + r.resp
    assert fact.select("EncounterID").distinct().count() == fact.count()


def test_dimension_reload_is_idempotent(spark, smoke_dir, warehouse_dir):
    first = loads.load_medication_dimension(spark, smoke_dir, warehouse_dir=warehouse_dir)
    rows = sorted(map(tuple, first.collect()))
    second = loads.load_medication_dimension(spark, smoke_dir, warehouse_dir=warehouse_dir)
    assert sorted(map(tuple, second.collect())) == rows
    assert all(r.BaseCost is None or r.BaseCost == r.BaseCost.quantize(Decimal("0.01")) for r in first.collect())


def test_reports_on_a_loaded_warehouse_read_its_stored_fact(spark, smoke_dir, warehouse_dir):
    fresh = {tuple(r) for r in loads.completion_latency_buckets(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()}
    store = loads._store(spark, warehouse_dir)
    versions = store.complete_versions("FactEncounter")
    again = {tuple(r) for r in loads.completion_latency_buckets(spark, "no such folder", warehouse_dir=warehouse_dir).collect()}
    assert again == fresh
    summary = loads.build_cube_summary(spark, "no such folder", warehouse_dir=warehouse_dir)
    assert summary.agg(F.sum("encounters")).first()[0] == store.read("FactEncounter").count()
    assert store.complete_versions("FactEncounter") == versions


def _files(folder):
    """The data files of a stored table, by start year."""
    found = {}
    for path, _, names in os.walk(folder):
        year = [part for part in path.split(os.sep) if part.startswith("EncounterYear=")]
        found.setdefault(year[0] if year else "", set()).update(os.path.join(path, n) for n in names if n.endswith(".parquet"))
    return found


def test_a_feed_writes_only_the_years_it_changes(spark, smoke_dir, warehouse_dir):
    store = loads._store(spark, warehouse_dir)
    load = W.Warehouse.at(spark, smoke_dir, warehouse_dir)
    load.load()
    rows = lambda: {r.EncounterID: tuple(r) for r in store.read("FactEncounter").select(*sorted(W.FACT_COLUMNS)).collect()}
    before, files = rows(), _files(f"{warehouse_dir}/FactEncounter")
    ids = store.read("FactEncounter").where("EncounterYear = 2019").select("EncounterID").limit(3)
    feed = ids.select(F.col("EncounterID").alias("txn_id"), F.lit("2020-01-02 03:04:05.000").alias("accm_txn_complete_time"), F.lit("made-up").alias("source_file"), F.monotonically_increasing_id().alias("line_no"))
    load.complete(feed)
    after, now = rows(), _files(f"{warehouse_dir}/FactEncounter")
    assert [year for year in now if now[year] != files[year]] == ["EncounterYear=2019"]
    assert len(after) == len(before) and len([i for i in after if after[i] != before[i]]) == 3
    versions = store.complete_versions("FactEncounter")
    load.complete(feed)
    load.load()
    assert rows() == after and store.complete_versions("FactEncounter") == versions


def test_a_load_stores_its_wide_rows_once(spark, smoke_dir, warehouse_dir):
    size = lambda: sum(os.path.getsize(os.path.join(path, n)) for path, _, names in os.walk(checkpoint_root(spark).removeprefix("file:")) for n in names)
    load = W.Warehouse.at(spark, smoke_dir, warehouse_dir)
    load.load_dimensions()
    before = size()
    fact = W.load_fact(load.store, load.sources, W.DEFAULT_AS_OF)
    # Apart from the fact itself, only numbered ids are kept: less than 150 bytes for each.
    assert 0 < size() - before < 150 * fact.count()
    assert all("zstd" in name for names in _files(f"{warehouse_dir}/FactEncounter").values() for name in names)


def test_partitions_without_rows_are_gone(spark, warehouse_dir):
    store = TableStore(spark, warehouse_dir)
    store.write("t", spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "x string, y int"), ["y"])
    rows = lambda: sorted((r.x, r.y) for r in store.read("t").collect())
    store.replace_partitions("t", lambda t: t.withColumn("x", F.upper("x")), "y", [None, 1])
    assert rows() == [("A", 1), ("C", None), ("b", 2)]
    store.replace_partitions("t", lambda t: t.where("x <> 'b'"), "y", [2])
    assert rows() == [("A", 1), ("C", None)]
    store.replace_partitions("t", lambda t: t.unionAll(spark.createDataFrame([("d", 9)], "x string, y int")), "y", [9])
    assert rows() == [("A", 1), ("C", None), ("d", 9)]


def test_visits_outside_the_calendar_are_reported(spark, smoke_dir, warehouse_dir):
    load = W.Warehouse.at(spark, smoke_dir, warehouse_dir)
    old = load.sources["encounters"].limit(1).withColumns({"id": F.lit("old"), "start": F.lit("1850-03-01T00:00:00Z")})
    load.sources["encounters"] = load.sources["encounters"].unionByName(old)
    fact = load.load()
    assert [tuple(r) for r in load.store.read("quarantine_dates").collect()] == [("old", 18500301)]
    assert fact.where("CalendarKey is null and DateKey is not null").count() == 1
    loads.assert_keys(loads.warehouse_checks(load.store))


def test_a_key_without_its_member_stops_the_validation(spark, smoke_dir, warehouse_dir):
    load = W.Warehouse.at(spark, smoke_dir, warehouse_dir)
    load.load()
    load.store.write("DimPayer", load.table("DimPayer").where("PayerSK > 1"))
    with pytest.raises(loads.KeyCheckFailed, match="fk_PayerKey"):
        loads.assert_keys(loads.warehouse_checks(load.store))


def test_published_tables_come_from_the_store_and_add_up(spark, smoke_dir, warehouse_dir):
    first = sorted(map(tuple, mart.publish_reports(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()))
    assert sorted(map(tuple, mart.publish_reports(spark, "no such folder", warehouse_dir=warehouse_dir).collect())) == first
    published = mart.publish_encounter_mart(spark, "no such folder", warehouse_dir=warehouse_dir)
    store = TableStore(spark, warehouse_dir)
    assert published.count() == store.read("FactEncounter").count()
    org = store.read("DimOrganization")
    store.write("DimOrganization", org.unionAll(org))
    with pytest.raises(mart.TotalsDiffer):
        mart.publish_encounter_mart(spark, "no such folder", warehouse_dir=warehouse_dir)
