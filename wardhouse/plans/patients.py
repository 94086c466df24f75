"""Jobs about persons and their stays: identities, changes between extracts, overlaps, COVID costs, the census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.intervals import overlapping_pairs
from wardhouse.operators.merge import as_of_literal
from wardhouse.plans.analytics import identity_labels
from wardhouse.plans.warehouse import load_patient_dim
from wardhouse.session import work_dir
from wardhouse.sources import Sources, TableStore


def merge_duplicate_patients(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge patient ids that share an identity number and count encounters and cost per person.

    Stores the map from patient id to person (``PatientPerson``) and the clean encounters with the
    person's id as their patient (``PersonEncounters``; encounters of unknown patients are left
    out). A person has the smallest of its ids, and name and address of its latest extract.
    """
    src, store = Sources(spark, root), TableStore(spark, warehouse_dir or work_dir(spark, "persons"))
    persons = store.write("PatientPerson", identity_labels(src.patients).select(F.col("node").alias("patient_id"), F.col("component").alias("person_id")))
    moved = M.clean_encounters(src.encounters).withColumn("patient_id", F.trim("patient")).join(persons, "patient_id")
    encounters = store.write("PersonEncounters", moved.withColumn("patient", F.col("person_id")).drop("patient_id", "person_id"))
    age = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.lit("2100-01-01").cast("timestamp_ntz"))
    latest = F.min(F.struct(age.isNull().alias("undated"), age.alias("age"), "patient_id", "last", "address"))
    people = src.patients.withColumn("patient_id", F.trim("id")).join(persons, "patient_id").groupBy("person_id").agg(latest.alias("row"))
    ids = persons.groupBy("person_id").agg(F.count("*").alias("patient_ids"))
    costs = encounters.groupBy(F.col("patient").alias("person_id")).agg(F.count("*").alias("encounters"), F.sum(C.money("total_claim_cost")).alias("claim_cost"))
    return people.join(ids, "person_id").join(costs, "person_id", "left").select(
        "person_id",
        "patient_ids",
        F.col("row.last").alias("LastName"),
        F.col("row.address").alias("Address"),
        F.coalesce("encounters", F.lit(0)).alias("encounters"),
        "claim_cost",
    )


def patient_at_visit(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each clean encounter with the patient version, and so the address, valid when it started.

    A version holds from its start until just before its end. Visits before the first extract take
    the patient's first known version and have ``BeforeHistory`` set. Unknown patients and unreadable
    start times give no version. A patient has a version per change of address at most, so each visit
    is compared with a few rows, however many visits the patient has.
    """
    src = Sources(spark, root)
    dim = load_patient_dim(TableStore(spark, warehouse_dir or work_dir(spark, "patient-at-visit")), src.patients)
    earlier = F.lag("StartDate").over(Window.partitionBy("PatientID").orderBy("StartDate"))
    versions = dim.select("PatientSK", "PatientID", "Address", "City", "State", "StartDate", "EndDate", earlier.isNull().alias("_first"))
    visits = M.clean_encounters(src.encounters, ["id", "patient", "start"]).select(
        F.col("id").alias("EncounterID"), F.trim("patient").alias("_patient"), C.event_time("start").alias("VisitStart")
    )
    begun = F.col("_first") | (F.col("VisitStart") >= F.col("StartDate"))
    open_still = F.col("EndDate").isNull() | (F.col("VisitStart") < F.col("EndDate"))
    valid = (F.col("_patient") == F.col("PatientID")) & F.col("VisitStart").isNotNull() & begun & open_still
    return visits.join(versions, valid, "left").select(
        "EncounterID", "VisitStart", "PatientID", "PatientSK", "Address", "City", "State", (F.col("VisitStart") < F.col("StartDate")).alias("BeforeHistory")
    )


def covid_cost_before_after(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Claim cost of each COVID patient in the days before the first diagnosis and from it on."""
    src = Sources(spark, root)
    first = src.conditions.where(C.is_covid("description")).groupBy(F.trim("patient").alias("patient")).agg(
        F.min(C.parse_time("start", C.ISO_DATE).cast("date")).alias("first_covid")
    )
    first = first.where("patient is not null and first_covid is not null")
    visits = M.clean_encounters(src.encounters, ["id", "patient", "start", "total_claim_cost"]).select(
        F.trim("patient").alias("patient"), C.event_time("start").cast("date").alias("day"), C.money("total_claim_cost").alias("cost")
    )
    after = F.datediff("day", "first_covid")
    spans = {"before": after.between(-days, -1), "after": after.between(0, days - 1)}
    totals = []
    for name, inside in spans.items():
        totals += [F.count_if(inside).alias(f"encounters_{name}"), F.coalesce(F.sum(F.when(inside, F.col("cost"))), F.lit(0)).cast("decimal(28,2)").alias(f"cost_{name}")]
    return first.join(visits, "patient", "left").groupBy("patient", "first_covid").agg(*totals)


def daily_inpatient_census(spark: SparkSession, root: str) -> DataFrame:
    """Distinct inpatients present per organization and day, first and last day included."""
    stays = M.clean_encounters(Sources(spark, root).encounters, ["id", "start", "stop", "patient", "organization", "encounterclass"]).select(
        F.trim("organization").alias("organization"),
        F.trim("patient").alias("patient"),
        C.encounter_class("encounterclass").alias("class"),
        C.event_time("start").alias("start"),
        C.event_time("stop").alias("stop"),
    )
    days = F.explode(F.sequence(F.to_date("start"), F.to_date("stop"))).alias("day")
    present = stays.where("class = 'inpatient' and stop >= start").select("organization", "patient", days)
    return present.groupBy("organization", "day").agg(F.count_distinct("patient").alias("inpatients"))


def overlapping_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of encounters that put one patient in two organizations at the same time, for claims audits."""
    stays = M.clean_encounters(Sources(spark, root).encounters, ["id", "start", "stop", "patient", "organization", "total_claim_cost"]).select(
        "id",
        F.trim("patient").alias("patient"),
        F.trim("organization").alias("organization"),
        C.event_time("start").alias("start"),
        C.event_time("stop").alias("stop"),
        C.money("total_claim_cost").alias("claim"),
    )
    pairs = overlapping_pairs(stays, "patient", "id", "start", "stop", "organization")
    return pairs.select(
        F.col("first.patient").alias("patient"),
        F.col("first.id").alias("first_id"),
        F.col("second.id").alias("second_id"),
        F.timestamp_diff("SECOND", F.col("second.start"), F.least("first.stop", "second.stop")).alias("overlap_seconds"),
        F.col("second.claim").alias("second_claim"),
    )


# -- changes between extracts --------------------------------------------------------------------


def patient_changes(extracts: DataFrame) -> DataFrame:
    """What changed between each extract and the one before it, column by column.

    One row per joined or left patient and per changed value. Copies of a row count once; should an id
    have several rows in one extract, the smallest counts. All of a patient's extracts are compared
    in one window, which holds a row per extract.
    """
    columns = [c for c in extracts.columns if c not in ("id", "extracted_at")]
    rows = extracts.where("id is not null and extracted_at is not null").groupBy(F.trim("id").alias("PatientID"), "extracted_at")
    rows = rows.agg(F.min(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])).alias("new"))
    times = extracts.select("extracted_at").where("extracted_at is not null").distinct()
    order = Window.orderBy("extracted_at")  # of the extracts themselves, a row for each
    times = times.select("extracted_at", F.lag("extracted_at").over(order).alias("before"), F.lead("extracted_at").over(order).alias("next"))
    own = Window.partitionBy("PatientID").orderBy("extracted_at")
    seen = rows.join(times, "extracted_at").withColumns(
        {"old": F.lag("new").over(own), "seen": F.lag("extracted_at").over(own), "again": F.lead("extracted_at").over(own)}
    )
    entry = lambda change, at, column=None, old=None, new=None: F.struct(
        at.alias("extracted_at"),
        F.lit(change).alias("change"),
        *[(F.lit(None) if v is None else v).cast("string").alias(n) for n, v in (("column_name", column), ("old_value", old), ("new_value", new))],
    )
    at, stayed = F.col("extracted_at"), F.col("seen").eqNullSafe(F.col("before"))
    entries = [F.when(~stayed & F.col("before").isNotNull(), entry("joined", at))]
    entries.append(F.when(F.col("next").isNotNull() & ~F.col("again").eqNullSafe(F.col("next")), entry("left", F.col("next"))))
    for c in columns:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        entries.append(F.when(stayed & F.col("before").isNotNull() & ~old.eqNullSafe(new), entry("changed", at, F.lit(c), old, new)))
    return seen.select("PatientID", F.inline(F.array_compact(F.array(*entries))))


def append_patient_changes(store: TableStore, extracts: DataFrame) -> DataFrame:
    """Append the changes that the stored log doesn't hold yet, and return the log.

    Extracts arrive in time order. Only those from the one before the last logged extract on are
    compared, so a run's work depends on what is new. Entries already stored are not added again, also
    after a run that stopped while it was writing.
    """
    log = store.read("PatientChangeLog")
    if log is None:
        return store.write("PatientChangeLog", patient_changes(extracts))
    last = log.agg(F.max("extracted_at")).first()[0]
    base = last and extracts.where(F.col("extracted_at") < as_of_literal(last)).agg(F.max("extracted_at")).first()[0]
    recent = extracts.where(F.col("extracted_at") >= as_of_literal(base)) if base else extracts
    keys = ["PatientID", "extracted_at", "change", "column_name"]
    found, held = patient_changes(recent).alias("found"), log.select(*keys).alias("held")
    same = [F.col(f"found.{k}").eqNullSafe(F.col(f"held.{k}")) for k in keys]
    missing = found.join(held, same, "left_anti").checkpoint()
    return store.append("PatientChangeLog", missing) if missing.take(1) else log


def patient_change_log(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """The log of all changes between consecutive patient extracts, brought up to date."""
    store = TableStore(spark, warehouse_dir or work_dir(spark, "patient-changes"))
    return append_patient_changes(store, Sources(spark, root).patients)


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

COVID_COST_BEFORE_AFTER_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
firsts AS (
    SELECT trim(patient, ' ') AS patient, min(CAST(try_strptime(start, '%Y-%m-%d') AS DATE)) AS first_covid
    FROM conditions WHERE contains(lower(description), 'covid') AND patient IS NOT NULL GROUP BY 1),
near AS (
    SELECT f.patient, first_covid, TotalClaimCost AS cost, CAST(start_time AS DATE) - first_covid AS d
    FROM firsts f LEFT JOIN enc ON enc.patient = f.patient WHERE first_covid IS NOT NULL)
SELECT patient, first_covid, count(*) FILTER (WHERE d BETWEEN -90 AND -1) AS encounters_before,
       coalesce(sum(cost) FILTER (WHERE d BETWEEN -90 AND -1), 0) AS cost_before,
       count(*) FILTER (WHERE d BETWEEN 0 AND 89) AS encounters_after,
       coalesce(sum(cost) FILTER (WHERE d BETWEEN 0 AND 89), 0) AS cost_after
FROM near GROUP BY patient, first_covid"""

DAILY_INPATIENT_CENSUS_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
present AS (
    SELECT organization, patient,
           unnest(generate_series(date_trunc('day', start_time), date_trunc('day', stop_time), INTERVAL 1 DAY)) AS day
    FROM enc WHERE EncounterClass = 'inpatient' AND stop_time >= start_time)
SELECT organization, CAST(day AS DATE) AS day, count(DISTINCT patient) AS inpatients FROM present GROUP BY 1, 2"""

OVERLAPPING_ENCOUNTERS_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
stays AS (SELECT * FROM enc WHERE stop_time > start_time AND organization IS NOT NULL)
SELECT a.patient, a.id AS first_id, b.id AS second_id,
       date_diff('second', b.start_time, least(a.stop_time, b.stop_time)) AS overlap_seconds, b.TotalClaimCost AS second_claim
FROM stays a JOIN stays b ON a.patient = b.patient AND a.organization <> b.organization
 AND (a.start_time, a.id) < (b.start_time, b.id) AND b.start_time < a.stop_time"""
