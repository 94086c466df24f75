"""Debt alerts on made-up encounters that arrive late, twice and in conflict, worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from wardhouse.sources import SOURCE_SCHEMAS
from wardhouse.streaming.alerts import stream_debt_alerts


def arrive(spark, folder, *visits):
    blank = dict.fromkeys(SOURCE_SCHEMAS["encounters"].fieldNames())
    rows = [{**blank, "id": i, "patient": p, "start": f"{day}T08:00:00Z", "total_claim_cost": cost, "payer_coverage": paid} for i, p, day, cost, paid in visits]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["encounters"]).coalesce(1).write.mode("append").parquet(f"{folder}/encounters.parquet")


def alerts(spark, folder):
    found = stream_debt_alerts(spark, str(folder), warehouse_dir=f"{folder}/out", max_files_per_trigger=1).collect()
    assert len(found) == len({(r.patient, r.year) for r in found})
    return {(r.patient, r.year): (r.EncounterID, r.crossed_at, r.debt) for r in found}


def at(day, encounter, debt):
    return encounter, datetime.fromisoformat(f"{day}T08:00:00"), Decimal(debt)


def test_late_rows_and_conflicts_correct_earlier_alerts(spark, tmp_path):
    first = ("3", "a ", "2020-03-01", 600.0, 0.0)
    arrive(spark, tmp_path, ("1", "a", "2020-01-01", 500.005, 0.0), first, ("4", "b", "2020-01-01", 1000.0, 0.0), ("5", "c", "2019-12-31", 2000.0, 0.0))
    assert alerts(spark, tmp_path) == {("a", 2020): at("2020-03-01", "3", "1100.01"), ("c", 2019): at("2019-12-31", "5", "2000.00")}
    # A late visit moves a's alert to an earlier one, a repeated row changes nothing, and b passes the limit by a cent.
    arrive(spark, tmp_path, (" 2", "a", "2020-02-01", 700.0, 100.0), first, ("6", "b", "2020-01-02", 0.01, 0.0), ("7", "b", "2020-01-03", None, 5.0))
    assert alerts(spark, tmp_path) == {
        ("a", 2020): at("2020-02-01", "2", "1100.01"), ("b", 2020): at("2020-01-02", "6", "1000.01"), ("c", 2019): at("2019-12-31", "5", "2000.00"),
    }
    # The same id under another patient and year counts for neither, and both stay so when it comes again.
    arrive(spark, tmp_path, ("5", "d", "2020-12-31", 3000.0, 0.0), ("2", "a", "2020-02-01", 700.0, 99.0))
    arrive(spark, tmp_path, ("5", "c", "2019-12-31", 2000.0, 0.0))
    assert alerts(spark, tmp_path) == {("a", 2020): at("2020-03-01", "3", "1100.01"), ("b", 2020): at("2020-01-02", "6", "1000.01")}


@pytest.mark.parametrize("table", ["encounter_changes", "debt_alerts"])
def test_a_stop_inside_a_batch_changes_nothing(spark, tmp_path, monkeypatch, table):
    arrive(spark, tmp_path, ("1", "a", "2020-01-01", 900.0, 0.0), ("2", "a", "2020-01-02", 900.0, 0.0))
    write = DataFrameWriter.parquet

    def write_and_stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.endswith(table):
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", write_and_stop)
        with pytest.raises(Exception, match="stopped for the test"):
            alerts(spark, tmp_path)
    assert alerts(spark, tmp_path) == {("a", 2020): at("2020-01-02", "2", "1800.00")}
