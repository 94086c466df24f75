"""Merged persons and declared widths on a few made-up rows, worked out by hand."""

from datetime import datetime
from decimal import Decimal

from wardhouse.plans.patients import merge_duplicate_patients, patient_at_visit
from wardhouse.plans.quality import enforce_declared_schema, quarantine_invalid_rows
from wardhouse.sources import SOURCE_SCHEMAS, STAGING_ORDER, TableStore


def write(spark, folder, table, rows):
    schema = SOURCE_SCHEMAS[table]
    full = [{**dict.fromkeys(schema.fieldNames()), **row} for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")


def test_ids_that_share_a_number_become_one_person(spark, tmp_path):
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    write(spark, tmp_path, "patients", [
        {"id": "b", "ssn": "1", "last": "Old", "address": "x", "extracted_at": old},
        {"id": "a ", "ssn": "1", "passport": "P", "last": "Older", "address": "y", "extracted_at": old},
        {"id": "c", "ssn": " ", "passport": "P ", "last": "New", "address": "z", "extracted_at": new},
        {"id": "d", "ssn": "", "passport": "", "last": "Alone", "extracted_at": old},
    ])
    write(spark, tmp_path, "encounters", [
        {"id": "1", "patient": "c", "total_claim_cost": 10.005},
        {"id": "1", "patient": "c", "total_claim_cost": 10.005},
        {"id": "2", "patient": " b", "total_claim_cost": None},
        {"id": "3", "patient": "nobody", "total_claim_cost": 5.0},
    ])
    got = {tuple(r) for r in merge_duplicate_patients(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert got == {("a", 3, "New", "z", 2, Decimal("10.01")), ("d", 1, "Alone", None, 0, None)}
    stored = TableStore(spark, str(tmp_path / "out")).read("PersonEncounters")
    assert sorted((r.id, r.patient) for r in stored.collect()) == [("1", "a"), ("2", "a")]


def test_only_rows_that_fit_are_staged(spark, tmp_path):
    rows = {
        "medications": [{"code": "c" * 51, "base_cost": "1,5", "description": "d" * 500}, {"code": "c" * 50, "base_cost": ""}, {"description": "d" * 499 + "  "}],
        "payers": [{"id": "p" * 100, "revenue": "-1.5"}, {"id": " " * 101, "revenue": "N/A"}],
    }
    for table in STAGING_ORDER:
        write(spark, tmp_path, table, rows.get(table, []))
    got = enforce_declared_schema(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {(r.table_name, r.column_name, r.declared_width, r.bad_rows) for r in got if r.bad_rows} == {
        ("medications", "code", 50, 1), ("medications", "base_cost", None, 1), ("medications", "description", 500, 1),
        ("payers", "id", 100, 1), ("payers", "revenue", None, 1),
    }
    assert not {"drivers", "zip", "lat", "source_file"} & {r.column_name for r in got if r.table_name == "patients"}
    store = TableStore(spark, str(tmp_path / "out"))
    assert (store.read("stage_medications").count(), store.read("rejected_medications").count()) == (1, 2)
    assert [len(r.errors) for r in store.read("rejected_payers").collect()] == [2]


def test_quarantine_stages_valid_rows_of_every_source(spark, tmp_path):
    write(spark, tmp_path, "encounters", [{"id": "1", "start": "2020-01-01T00:00:00Z"}, {"id": "2", "start": "soon"}, {"id": "3", "description": "d" * 1001}])
    write(spark, tmp_path, "medications", [{"base_cost": "1"}, {"base_cost": "1", "description": "d" * 1001}])
    write(spark, tmp_path, "procedures", [{"base_cost": "x"}])
    write(spark, tmp_path, "completions", [{"accm_txn_complete_time": "2020-01-01 00:00:00.000"}, {"accm_txn_complete_time": "never"}])
    assert quarantine_invalid_rows(spark, str(tmp_path), str(tmp_path / "out")).count() == 5
    store = TableStore(spark, str(tmp_path / "out"))
    assert {t: store.read(f"valid_{t}").count() for t in ("encounters", "medications", "procedures", "completions")} == {"encounters": 1, "medications": 1, "procedures": 0, "completions": 1}


def test_address_valid_at_each_visit(spark, tmp_path):
    times = [datetime(2020, month, 1) for month in (1, 2, 3)]
    write(spark, tmp_path, "patients", [{"id": "a", "address": address, "extracted_at": at} for address, at in zip(("x", "y", "x"), times)])
    starts = {"1": "2019-05-01T00:00:00Z", "2": "2020-01-31T23:59:59Z", "3": "2020-02-01T00:00:00Z", "4": "2021-01-01T00:00:00Z", "5": "soon"}
    visits = [{"id": i, "patient": " a", "start": start} for i, start in starts.items()]
    write(spark, tmp_path, "encounters", visits + [{"id": "6", "patient": "b", "start": starts["4"]}, {"id": "7", "start": starts["4"]}])
    rows = patient_at_visit(spark, str(tmp_path)).collect()
    found = {r.EncounterID: (r.Address, r.BeforeHistory) for r in rows}
    assert len(rows) == 7
    assert found == {"1": ("x", True), "2": ("x", False), "3": ("y", False), "4": ("x", False)} | dict.fromkeys("567", (None, None))
