"""Estimated distinct patients against the exact numbers, at every level of place and time."""

import os

import duckdb
import pytest

from wardhouse.plans.patient_counts import PATIENTS_ROLLUP_SQL, approx_patients_rollup, roll_up_patients
from wardhouse.sources import Sources, TableStore


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_estimates_at_every_level(spark, data_root, tmp_path, size):
    folder = os.path.join(data_root, size)
    con = duckdb.connect()
    for name in ("encounters", "organizations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    exact = {row[:7]: row[7] for row in con.execute(PATIENTS_ROLLUP_SQL).fetchall()}
    rows = [tuple(r) for r in approx_patients_rollup(spark, folder, str(tmp_path)).collect()]
    found = {row[:7]: row[7] for row in rows}
    assert len(rows) == len(found) and found.keys() == exact.keys()
    near = [abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact]
    assert sum(near) >= 0.95 * len(near)
    total = ("all", None, None, "all", None, None, None)
    assert abs(found[total] - exact[total]) <= 0.05 * exact[total]
    again = roll_up_patients(TableStore(spark, str(tmp_path)).read("PatientSketches"), Sources(spark, folder).organizations)
    assert {tuple(r) for r in again.collect()} == set(rows)
