"""Encounter-grain jobs: parsing, derived measures, de-duplication and per-class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import key_status
from wardhouse.session import work_dir
from wardhouse.sources import Sources, TableStore


def parse_encounter_times(spark: SparkSession, root: str) -> DataFrame:
    """Start and stop text as timestamps, with flags for non-NULL text that did not convert."""
    enc = M.clean_encounters(Sources(spark, root).encounters, ["id", "start", "stop"])
    start, stop = C.event_time("start"), C.event_time("stop")
    return enc.select(
        F.col("id").alias("EncounterID"),
        start.alias("start_time"),
        stop.alias("stop_time"),
        (F.col("start").isNull() | start.isNotNull()).alias("start_valid"),
        (F.col("stop").isNull() | stop.isNotNull()).alias("stop_valid"),
    )


def encounter_duration(spark: SparkSession, root: str) -> DataFrame:
    """Enc_Duration_Hours: hour boundaries crossed from start to stop, NULL if either is unreadable."""
    enc = M.encounter_model(Sources(spark, root).encounters)
    return enc.select(F.col("id").alias("EncounterID"), "Enc_Duration_Hours")


def patient_responsibility(spark: SparkSession, root: str) -> DataFrame:
    """Claim minus coverage per encounter in exact cents; may be negative; NULL if either is NULL."""
    enc = M.encounter_model(Sources(spark, root).encounters)
    return enc.select(F.col("id").alias("EncounterID"), "PatientResponsibility")


def derive_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Calendar key yyyyMMdd of each encounter's start; NULL if the start is unreadable."""
    enc = M.encounter_model(Sources(spark, root).encounters)
    return enc.select(F.col("id").alias("EncounterID"), "DateKey")


def encounter_detail(spark: SparkSession, root: str) -> DataFrame:
    """The degenerate encounter dimension: the money measures of single encounters."""
    enc = M.encounter_model(Sources(spark, root).encounters)
    return enc.select(
        F.col("id").alias("EncounterID"),
        "BaseEncounterCost",
        "TotalClaimCost",
        "PayerCoverage",
        "PatientResponsibility",
    )


def dedupe_encounters(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every trimmed encounter id; ids whose rows conflict are written to quarantine."""
    status = key_status(Sources(spark, root).encounters, "id")
    store = TableStore(spark, quarantine_dir or work_dir(spark, "quarantine"))
    stored = store.write("encounter_conflicts", status.where(F.col("status") == "conflict").select("id"))
    del stored
    return status.select("id", "raw_rows", "distinct_rows", "status")


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A handful of staged encounter rows; which rows is open."""
    return Sources(spark, root).encounters.select("id", "start", "patient", "total_claim_cost").limit(n)


def length_of_stay_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest exact stay in hours per encounter class, over readable, ordered times."""
    enc = M.encounter_model(Sources(spark, root).encounters)
    stays = enc.where(F.col("stop_time") >= F.col("start_time")).withColumn(
        "_hours", C.hours_between("start_time", "stop_time")
    )
    return stays.groupBy("EncounterClass").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.avg("_hours").alias("avg_hours"),
        F.max("_hours").alias("max_hours"),
    )


def approx_claim_cost_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim cost per encounter class.

    ``percentile_approx`` keeps a bounded quantile sketch per class and merges sketches map-side,
    so a class holding most encounters costs no more than the others; its rank error is at most
    1/accuracy of the class size.
    """
    enc = M.clean_encounters(Sources(spark, root).encounters, ["id", "encounterclass", "total_claim_cost"])
    claims = enc.select(C.encounter_class("encounterclass").alias("EncounterClass"), "total_claim_cost").where(
        F.col("total_claim_cost").isNotNull()
    )
    q = F.percentile_approx("total_claim_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        claims.groupBy("EncounterClass")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "EncounterClass",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

_ENC = M.with_ctes(M.ENCOUNTER_MODEL_SQL)

PARSE_ENCOUNTER_TIMES_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)}
SELECT c.id AS EncounterID, e.start_time, e.stop_time,
       (c.start IS NULL OR e.start_time IS NOT NULL) AS start_valid,
       (c.stop IS NULL OR e.stop_time IS NOT NULL) AS stop_valid
FROM clean c JOIN enc e USING (id)"""

ENCOUNTER_DURATION_SQL = f"""{_ENC}
SELECT id AS EncounterID, Enc_Duration_Hours FROM enc"""

PATIENT_RESPONSIBILITY_SQL = f"""{_ENC}
SELECT id AS EncounterID, PatientResponsibility FROM enc"""

DERIVE_DATE_KEY_SQL = f"""{_ENC}
SELECT id AS EncounterID, DateKey FROM enc"""

ENCOUNTER_DETAIL_SQL = f"""{_ENC}
SELECT id AS EncounterID, BaseEncounterCost, TotalClaimCost, PayerCoverage, PatientResponsibility FROM enc"""

DEDUPE_ENCOUNTERS_SQL = """
WITH t AS (
    SELECT trim(id, ' ') AS id, start, stop, patient, organization, provider, payer, encounterclass, code,
           description, base_encounter_cost, total_claim_cost, payer_coverage, reasoncode, reasondescription
    FROM encounters WHERE id IS NOT NULL),
per_row AS (SELECT *, count(*) AS copies FROM t GROUP BY ALL)
SELECT id, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
       CASE WHEN count(*) > 1 THEN 'conflict' WHEN sum(copies) > 1 THEN 'repeated' ELSE 'single' END AS status
FROM per_row GROUP BY id"""

LENGTH_OF_STAY_BY_CLASS_SQL = f"""{_ENC}
SELECT EncounterClass, count(*) AS encounters,
       avg(epoch_us(stop_time) - epoch_us(start_time)) / 3600000000.0 AS avg_hours,
       max(epoch_us(stop_time) - epoch_us(start_time)) / 3600000000.0 AS max_hours
FROM enc WHERE stop_time >= start_time GROUP BY EncounterClass"""
