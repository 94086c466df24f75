"""Predictions for budgets and care management, learnt from the visits before the year in question."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.session import work_dir
from wardhouse.sources import Sources

# Half-years of visits that a prediction looks back on.
HALVES = 3


def patient_halves(visits: DataFrame, patients: DataFrame, year: int) -> DataFrame:
    """Per patient seen before ``year``: visits and their cost in each of the last half-years, age and gender.

    ``visits`` are conformed encounters. Half-year 0 ends where ``year`` starts. One aggregate that
    combines before the shuffle, however many visits a patient has.
    """
    half = F.floor((year * 12 - 1 - (F.year("start_time") * 12 + F.month("start_time") - 1)) / 6)
    measures = []
    for i in range(HALVES + 1):
        measures.append(F.count_if(half == i).cast("double").alias(f"visits_{i}"))
        measures.append(F.coalesce(F.sum(F.when(half == i, F.col("TotalClaimCost"))), F.lit(0)).cast("double").alias(f"cost_{i}"))
    seen = visits.where(F.col("patient").isNotNull() & (F.year("start_time") < year)).groupBy("patient").agg(*measures, F.max(half).alias("oldest"))
    people = patients.groupBy(F.trim("id").alias("patient")).agg(F.min("birthdate").alias("born"), F.max("gender").alias("gender"))
    age = F.least(F.greatest(F.lit(year) - F.year("born"), F.lit(0)), F.lit(120))
    return seen.join(people, "patient", "left").withColumns(
        {"age": F.coalesce(age, F.lit(0)).cast("double"), "aged": age.isNotNull().cast("double"), "male": F.coalesce(F.col("gender") == "M", F.lit(False)).cast("double")}
    ).drop("born", "gender")


def features(halves: DataFrame, back: int = 0) -> DataFrame:
    """What a model reads, as of ``back`` half-years before the year: age, gender, and mean visits and cost.

    The means are over the half-years in which at least one patient in twenty had a visit, so that
    the time before the records began counts for nothing.
    """
    known = halves.where(F.col("oldest") >= back)
    share = known.agg(*[F.avg((F.col(f"visits_{i + back}") > 0).cast("double")) for i in range(HALVES)]).first()
    held = [i + back for i in range(HALVES) if (share[i] or 0) >= 0.05] or [back]
    means = [(sum(F.col(f"{name}_{i}") for i in held) / len(held)).alias(name) for name in ("visits", "cost")]
    return known.select("patient", "age", "aged", "male", *means, (2 * F.col("cost_0")).alias("next_cost"))


def fit_patient_cost(halves: DataFrame) -> PipelineModel:
    """A linear model of a patient's yearly cost, by least squares in one pass over the patients.

    It learns to tell the last half-year before the year, as a yearly rate, from the ones before it,
    over the patients known by then; where there are none, over all.
    """
    rows = features(halves, 1)
    rows = rows if rows.take(1) else features(halves)
    read = VectorAssembler(inputCols=["age", "aged", "male", "visits", "cost"], outputCol="features")
    return Pipeline(stages=[read, LinearRegression(labelCol="next_cost", regParam=0.001, solver="normal")]).fit(rows)


def predict_patient_cost(spark: SparkSession, root: str, year: int = 2020, warehouse_dir: str | None = None) -> DataFrame:
    """Each known patient's predicted claim cost for a year, beside what the year did cost.

    Nothing that starts in the year or later reaches the model or its features. The model is stored
    under ``PatientCostModel`` in the warehouse folder; ``PipelineModel.load`` reads it again.
    """
    src, folder = Sources(spark, root), warehouse_dir or work_dir(spark, "patient-cost")
    run = uuid.uuid4().hex[:12]
    visits = M.encounter_model(src.encounters)
    patient_halves(visits, src.patients, year).write.parquet(f"{folder}/PatientHalves/{year}-{run}")
    halves = spark.read.parquet(f"{folder}/PatientHalves/{year}-{run}")
    cost = visits.where(F.year("start_time") == year).groupBy("patient").agg(F.sum("TotalClaimCost").alias("actual"))
    if halves.take(1):
        model = fit_patient_cost(halves)
        model.write().save(f"{folder}/PatientCostModel/{year}-{run}")
        predicted = model.transform(features(halves)).select("patient", F.greatest("prediction", F.lit(0.0)).alias("predicted_cost"))
    else:
        predicted = halves.select("patient", F.lit(0.0).alias("predicted_cost"))
    return predicted.join(cost, "patient", "left").select(
        "patient", "predicted_cost", F.coalesce("actual", F.lit(0)).cast("decimal(28,2)").alias("actual_cost")
    )
