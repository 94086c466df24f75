import os
import statistics

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wardhouse.plans.prediction import predict_patient_cost


@pytest.mark.parametrize("year", [2019, 2020])
def test_predictions_beat_the_median(spark, data_root, year):
    rows = predict_patient_cost(spark, os.path.join(data_root, "sf0.01"), year).collect()
    costs = [float(r.actual_cost) for r in rows]
    middle = statistics.median(costs)
    error = sum(abs(r.predicted_cost - c) for r, c in zip(rows, costs))
    assert len(rows) == len({r.patient for r in rows}) >= 200 and min(r.predicted_cost for r in rows) >= 0
    assert error <= 0.9 * sum(abs(c - middle) for c in costs)


def test_later_costs_change_no_prediction(spark, smoke_dir, tmp_path):
    before = {r.patient: r.predicted_cost for r in predict_patient_cost(spark, smoke_dir, warehouse_dir=str(tmp_path / "a")).collect()}
    encounters = spark.read.parquet(f"{smoke_dir}/encounters.parquet")
    later = F.coalesce(F.col("start").contains("2020"), F.lit(False))
    changed = encounters.withColumn("total_claim_cost", F.when(later, F.lit(1e6)).otherwise(F.col("total_claim_cost")))
    changed.write.parquet(str(tmp_path / "encounters.parquet"))
    spark.read.parquet(f"{smoke_dir}/patients.parquet").write.parquet(str(tmp_path / "patients.parquet"))
    after = predict_patient_cost(spark, str(tmp_path), warehouse_dir=str(tmp_path / "b")).collect()
    assert {r.patient for r in after} == set(before)
    assert all(r.predicted_cost == pytest.approx(before[r.patient], rel=1e-6, abs=1e-6) for r in after)
    stored = next((tmp_path / "b" / "PatientCostModel").iterdir())
    assert PipelineModel.load(str(stored)).stages[-1].numFeatures == 5


def test_no_history_gives_no_rows(spark, smoke_dir):
    assert predict_patient_cost(spark, smoke_dir, 1900).count() == 0
