"""Warehouse jobs: staging, dimension loads, the fact, completions and checks on the result.

Each job takes the source folder and, optionally, a warehouse folder. Without one, a fresh folder
under the cluster's checkpoint root is used, so every run is self-contained.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.operators import profile as P
from wardhouse.operators.keys import assign_surrogate_keys as number_keys
from wardhouse.operators.keys import existing_keys, new_keys
from wardhouse.operators.merge import delete_rows, evolve_columns
from wardhouse.plans import warehouse as W
from wardhouse.session import work_dir
from wardhouse.sources import Sources, TableStore

AS_OF = W.DEFAULT_AS_OF


def _store(spark: SparkSession, warehouse_dir: str | None, name: str = "warehouse") -> TableStore:
    return TableStore(spark, warehouse_dir or work_dir(spark, name))


def stage_sources(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Reload the eight staging tables from the sources; report rows loaded and load order."""
    return W.stage(spark, root, _store(spark, warehouse_dir, "staging"))


def load_condition_dimension(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 load of the condition dimension, with a COVID flag per code."""
    return W.load_condition_dim(_store(spark, warehouse_dir), Sources(spark, root).conditions, as_of)


def load_medication_dimension(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 load of the medication dimension: latest base cost per code, bad costs quarantined."""
    return W.load_medication_dim(_store(spark, warehouse_dir), Sources(spark, root).medications, as_of)


def load_procedure_dimension(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 load of the procedure dimension, bad costs quarantined."""
    return W.load_procedure_dim(_store(spark, warehouse_dir), Sources(spark, root).procedures, as_of)


def load_payer_dimension(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 load of the payer dimension from the payers file."""
    return W.load_payer_dim(_store(spark, warehouse_dir), Sources(spark, root).payers, as_of)


def load_organization_dimension(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 load of the organization dimension."""
    return W.load_organization_dim(_store(spark, warehouse_dir), Sources(spark, root).organizations, as_of)


def load_provider_dimension(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 load of the provider dimension; organizations are loaded first to resolve OrgKey."""
    src, store = Sources(spark, root), _store(spark, warehouse_dir)
    if not store.exists("DimOrganization"):
        W.load_organization_dim(store, src.organizations, as_of)
    return W.load_provider_dim(store, src.providers, as_of)


def load_patient_dimension(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type 2 patient dimension over the monthly extracts, applied in time order."""
    return W.load_patient_dim(_store(spark, warehouse_dir), Sources(spark, root).patients)


def _loaded(spark: SparkSession, root: str, warehouse_dir: str | None, as_of: datetime) -> W.Warehouse:
    wh = W.Warehouse.at(spark, root, warehouse_dir)
    wh.load(as_of)
    return wh


def _completed(spark: SparkSession, root: str, warehouse_dir: str | None, as_of: datetime) -> W.Warehouse:
    wh = _loaded(spark, root, warehouse_dir, as_of)
    wh.complete()
    return wh


def _stored_fact(spark: SparkSession, root: str, warehouse_dir: str | None, as_of: datetime) -> DataFrame:
    """The fact of a loaded warehouse as it is stored; without one, loaded and completed first."""
    stored = TableStore(spark, warehouse_dir).read("FactEncounter") if warehouse_dir else None
    return _completed(spark, root, warehouse_dir, as_of).table("FactEncounter") if stored is None else stored


FACT_OUTPUT = [
    "EncounterID",
    "PatientID",
    "PayerID",
    "ProviderID",
    "OrgID",
    "ConditionCode",
    "MedicationID",
    "ProcedureCode",
    "DateKey",
    "EncounterClass",
    "BaseEncounterCost",
    "TotalClaimCost",
    "PayerCoverage",
    "PatientResponsibility",
    "Enc_Duration_Hours",
    "accm_txn_create_time",
    "accm_txn_complete_time",
    "txn_process_time_hours",
]


def load_encounter_fact(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Load dimensions and the accumulating encounter fact; show the fact with business keys."""
    return _loaded(spark, root, warehouse_dir, as_of).table("FactEncounter").select(*FACT_OUTPUT)


def apply_encounter_completions(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Apply the completion feed to the stored fact: completion time and hours since creation."""
    fact = _completed(spark, root, warehouse_dir, as_of).table("FactEncounter")
    return fact.select("EncounterID", "accm_txn_create_time", "accm_txn_complete_time", "txn_process_time_hours")


def derive_completion_feed(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """A ten-row test feed from the fact, completed two days after creation; stored as a table."""
    wh = _loaded(spark, root, warehouse_dir, as_of)
    return wh.store.write("EncounterCompletions", W.derive_feed(wh.table("FactEncounter")))


def evolve_fact_columns(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Evolve the stored fact's schema: retype process hours by drop and add, re-add milestones."""
    wh = _loaded(spark, root, warehouse_dir, as_of)
    fact = wh.table("FactEncounter")
    milestones = ["accm_txn_create_time", "accm_txn_complete_time", "txn_process_time_hours"]
    evolved = evolve_columns(
        fact,
        drop=milestones,
        add={"accm_txn_create_time": "timestamp_ntz", "accm_txn_complete_time": "timestamp_ntz", "txn_process_time_hours": "int"},
    )
    stored = wh.store.write("FactEncounter", evolved, partition_by=["EncounterYear"])
    return stored.select("EncounterID", *milestones)


def computed_process_hours(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Process hours computed from the two milestones of the completed fact."""
    fact = _stored_fact(spark, root, warehouse_dir, as_of)
    return W.computed_hours(fact).select("EncounterID", "txn_process_time_hours")


def open_encounters(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Fact rows still waiting for their completion milestone."""
    fact = _stored_fact(spark, root, warehouse_dir, as_of)
    return fact.where(F.col("accm_txn_complete_time").isNull()).select("EncounterID", "EncounterClass", "DateKey")


LATENCY_BUCKETS = ((0, 24, "0-24"), (25, 72, "25-72"), (73, 720, "73-720"))


def completion_latency_buckets(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Distribution of completion process hours over buckets."""
    fact = _stored_fact(spark, root, warehouse_dir, as_of)
    h = F.col("txn_process_time_hours")
    bucket = F.when(h < 0, "negative")
    for low, high, name in LATENCY_BUCKETS:
        bucket = bucket.when(h.between(low, high), name)
    bucket = bucket.otherwise("over 720")
    return (
        fact.where(h.isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("encounters"), F.avg(h).cast("double").alias("avg_hours"))
    )


CUBE_GRAIN = ["DateKey", "PayerID", "OrgID", "EncounterClass"]


def cube_summary(fact: DataFrame) -> DataFrame:
    """The stored cube: all six additive measures at day, payer, organization and class grain."""
    return fact.groupBy(*CUBE_GRAIN).agg(
        F.sum("BaseEncounterCost").alias("BaseEncounterCost"),
        F.sum("TotalClaimCost").alias("TotalClaimCost"),
        F.sum("PayerCoverage").alias("PayerCoverage"),
        F.sum("PatientResponsibility").alias("PatientResponsibility"),
        F.sum("txn_process_time_hours").cast("long").alias("txn_process_time_hours"),
        F.count(F.lit(1)).alias("encounters"),
    )


def build_cube_summary(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Materialise the cube summary table from the completed fact."""
    return _store(spark, warehouse_dir).write("CubeSummary", cube_summary(_stored_fact(spark, root, warehouse_dir, as_of)))


PRIMARY = {
    "FactEncounter": "EncounterSK",
    "DimDate": "DateKey",
    "DimPatient": "PatientSK",
    "DimPayer": "PayerSK",
    "DimProvider": "ProviderSK",
    "DimOrganization": "OrgSK",
    "DimCondition": "ConditionSK",
    "DimMedication": "MedicationSK",
    "DimProcedures": "ProcedureSK",
}
FOREIGN = {
    "PatientKey": ("DimPatient", "PatientSK"),
    "PayerKey": ("DimPayer", "PayerSK"),
    "ProviderKey": ("DimProvider", "ProviderSK"),
    "OrgKey": ("DimOrganization", "OrgSK"),
    "ConditionKey": ("DimCondition", "ConditionSK"),
    "MedicationKey": ("DimMedication", "MedicationSK"),
    "ProcedureKey": ("DimProcedures", "ProcedureSK"),
    "CalendarKey": ("DimDate", "DateKey"),
}


def warehouse_checks(store: TableStore) -> DataFrame:
    """Violations per check: primary keys, fact foreign keys and the two hierarchies."""
    read = store.read
    parts = []
    for table, pk in PRIMARY.items():
        df = read(table)
        per = df.groupBy(pk).agg(F.count(F.lit(1)).alias("_n"))
        v = per.agg(
            F.coalesce(F.sum(F.when(F.col(pk).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)), F.lit(0)).alias("violations")
        )
        parts.append(v.select(F.lit(f"pk_{table}").alias("check_name"), F.col("violations").cast("long")))
    fact = read("FactEncounter")
    for fk, (dim, pk) in FOREIGN.items():
        refs = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
        orphans = refs.join(read(dim).select(F.col(pk).alias(fk)), fk, "left_anti")
        v = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
        parts.append(v.select(F.lit("fk_DateKey" if fk == "CalendarKey" else f"fk_{fk}").alias("check_name"), "violations"))
    months = P.multi_parent_members(read("DimDate").withColumn("_ym", F.col("Year") * 100 + F.col("Month")), "_ym", "Quarter")
    parts.append(months.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("hier_month_quarter").alias("check_name"), "violations"))
    cities = P.multi_parent_members(read("DimOrganization"), "City", "State")
    parts.append(cities.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("hier_city_state").alias("check_name"), "violations"))
    return P.union_all(parts)


class KeyCheckFailed(RuntimeError):
    pass


def assert_keys(checks: DataFrame) -> DataFrame:
    """Stop processing when any primary or foreign key check fails (hierarchy checks only report)."""
    failed = checks.where(F.col("check_name").rlike("^(pk|fk)_") & (F.col("violations") > 0)).collect()
    if failed:
        raise KeyCheckFailed(", ".join(f"{r.check_name}={r.violations}" for r in failed))
    return checks


def validate_warehouse(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse and check its keys and hierarchies; fails if a key check fails."""
    wh = _loaded(spark, root, warehouse_dir, as_of)
    checks = wh.store.write("warehouse_checks", warehouse_checks(wh.store).coalesce(1))
    return assert_keys(checks)


def load_warehouse(spark: SparkSession, root: str, as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Stage all sources, load seven dimensions, the calendar and the fact; rows per table.

    The load reads its own staging tables, so a restart repeats the same input. Every step is
    idempotent, so running again (or again after a stop) yields the same tables and counts.
    """
    store = _store(spark, warehouse_dir)
    W.stage(spark, root, store).collect()
    staged = {name: store.read(f"stage_{name}") for name in W.STAGING_ORDER}
    staged["completions"] = Sources(spark, root).completions
    wh = W.Warehouse(spark, store, staged)
    wh.load(as_of)
    assert_keys(warehouse_checks(store))
    return W.row_counts(store)


def delete_organization_rows(spark: SparkSession, root: str, ids: tuple[str, ...] = (), as_of: datetime = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Delete organizations by id from the stored dimension; a NULL predicate keeps the row."""
    store = _store(spark, warehouse_dir)
    dim = store.read("DimOrganization")
    if dim is None:
        dim = W.load_organization_dim(store, Sources(spark, root).organizations, as_of)
    kept = store.write("DimOrganization", delete_rows(dim, F.col("OrgID").isin(list(ids))))
    return kept.select("OrgID", "OrgName", "City", "State")


def lookup_current_patient(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each clean encounter's patient resolved to the current Type 2 version."""
    src = Sources(spark, root)
    dim = W.load_patient_dim(_store(spark, warehouse_dir), src.patients).where(F.col("IsCurrent"))
    enc = M.clean_encounters(src.encounters, ["id", "patient"]).select(
        F.col("id").alias("EncounterID"), F.trim("patient").alias("_p")
    )
    cur = dim.select(
        F.col("PatientID"), F.col("Address").alias("CurrentAddress"), F.col("LastName").alias("CurrentLastName")
    )
    return enc.join(cur, F.col("_p") == F.col("PatientID"), "left").select(
        "EncounterID", "PatientID", "CurrentAddress", "CurrentLastName"
    )


def version_audit(dim: DataFrame) -> DataFrame:
    """Versions, current versions and overlapping validity per patient.

    Overlaps are counted between consecutive versions in start order (a version starting before
    the previous one ends, or while it is still open), so no pairs of versions are formed.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("PatientID").orderBy("StartDate", "PatientSK")
    prev_end = F.lag("EndDate").over(w)
    prev_exists = F.lag("PatientSK").over(w).isNotNull()
    overlap = prev_exists & (prev_end.isNull() | (F.col("StartDate") < prev_end))
    flagged = dim.withColumn("_overlap", overlap)
    return flagged.groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("IsCurrent").alias("current_versions"),
        F.count_if("_overlap").alias("overlaps"),
        F.max_by("Address", F.struct(F.col("IsCurrent"), F.col("StartDate"))).alias("current_address"),
    )


def patient_version_audit(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Audit the Type 2 patient history built from the monthly extracts."""
    dim = W.load_patient_dim(_store(spark, warehouse_dir), Sources(spark, root).patients)
    return version_audit(dim)


def attach_clinical_keys(spark: SparkSession, root: str) -> DataFrame:
    """One condition, medication and procedure code per clean encounter."""
    src = Sources(spark, root)
    ids = M.clean_encounters(src.encounters, ["id"]).select(F.col("id").alias("EncounterID"))
    return W.clinical_keys(ids, src.conditions, src.medications, src.procedures)


def assign_surrogate_keys(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Keys start+1 .. start+n for the distinct trimmed encounter ids, in ascending id order."""
    ids = Sources(spark, root).encounters.select(F.trim("id").alias("id")).where(F.col("id").isNotNull())
    return number_keys(ids, ["id"], "EncounterSK", start)


def _extract_ids(patients: DataFrame, pick) -> DataFrame:
    bounds = patients.agg(pick("extracted_at").alias("_t"))
    chosen = patients.join(F.broadcast(bounds), patients["extracted_at"] == bounds["_t"], "left_semi")
    return chosen.select(F.trim("id").alias("id")).where(F.col("id").isNotNull()).distinct()


def new_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Patients of the latest extract that were not in the first extract."""
    patients = Sources(spark, root).patients
    return new_keys(_extract_ids(patients, F.max), _extract_ids(patients, F.min), "id")


def existing_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Patients of the latest extract already present in the first extract."""
    patients = Sources(spark, root).patients
    return existing_keys(_extract_ids(patients, F.max), _extract_ids(patients, F.min), "id")




# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------


def _first_line_sql(table: str, date_col: str, value: str) -> str:
    when = f"coalesce({M.event_time_sql(date_col)}, try_strptime({date_col}, '%Y-%m-%d'))"
    return f"""SELECT encounter, {value} FROM (
        SELECT trim(encounter, ' ') AS encounter, trim(code, ' ') AS {value},
               row_number() OVER (PARTITION BY trim(encounter, ' ') ORDER BY {when} IS NULL, {when}, trim(code, ' ')) AS rn
        FROM {table} WHERE encounter IS NOT NULL) WHERE rn = 1"""


ATTACH_CLINICAL_KEYS_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
cond AS ({_first_line_sql("conditions", "start", "ConditionCode")}),
med AS ({_first_line_sql("medications", "start", "MedicationID")}),
proc AS ({_first_line_sql("procedures", "date", "ProcedureCode")})
SELECT clean.id AS EncounterID, ConditionCode, MedicationID, ProcedureCode
FROM clean LEFT JOIN cond ON clean.id = cond.encounter LEFT JOIN med ON clean.id = med.encounter
LEFT JOIN proc ON clean.id = proc.encounter"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS EncounterSK
FROM (SELECT DISTINCT trim(id, ' ') AS id FROM encounters WHERE id IS NOT NULL)"""

_EXTRACT_IDS_SQL = """(SELECT DISTINCT trim(id, ' ') AS id FROM patients
     WHERE id IS NOT NULL AND extracted_at = (SELECT {pick}(extracted_at) FROM patients))"""

NEW_DIMENSION_KEYS_SQL = f"""
SELECT id FROM {_EXTRACT_IDS_SQL.format(pick="max")}
EXCEPT SELECT id FROM {_EXTRACT_IDS_SQL.format(pick="min")}"""

EXISTING_DIMENSION_KEYS_SQL = f"""
SELECT id FROM {_EXTRACT_IDS_SQL.format(pick="max")}
INTERSECT SELECT id FROM {_EXTRACT_IDS_SQL.format(pick="min")}"""

_LATEST_PATIENT_SQL = """latest AS (
    SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS pid, address, last FROM patients
    WHERE id IS NOT NULL ORDER BY trim(id, ' '), extracted_at DESC)"""

LOOKUP_CURRENT_PATIENT_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL, _LATEST_PATIENT_SQL)}
SELECT enc.id AS EncounterID, l.pid AS PatientID, l.address AS CurrentAddress, l.last AS CurrentLastName
FROM enc LEFT JOIN latest l ON enc.patient = l.pid"""

PATIENT_VERSION_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT trim(id, ' ') AS pid, extracted_at, address FROM patients WHERE id IS NOT NULL),
l AS (SELECT *, lag(address) OVER (PARTITION BY pid ORDER BY extracted_at) AS prev,
             row_number() OVER (PARTITION BY pid ORDER BY extracted_at) AS rn FROM p)
SELECT pid AS PatientID,
       1 + count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM address) AS versions,
       CAST(1 AS BIGINT) AS current_versions, CAST(0 AS BIGINT) AS overlaps,
       arg_max(address, extracted_at) AS current_address
FROM l GROUP BY pid"""

_AS_OF_SQL = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"
_FEED_SQL = "coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S.%g'), try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'))"

# The loaded fact with business keys (``fact``) and the winning completion per id (``win``).
FACT_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
pats AS (SELECT DISTINCT trim(id, ' ') AS k FROM patients WHERE id IS NOT NULL),
pays AS (SELECT DISTINCT trim(id, ' ') AS k FROM payers WHERE id IS NOT NULL),
provs AS (SELECT DISTINCT trim(id, ' ') AS k FROM providers WHERE id IS NOT NULL),
orgs AS (SELECT DISTINCT trim(id, ' ') AS k FROM organizations WHERE id IS NOT NULL),
cond AS ({_first_line_sql("conditions", "start", "ConditionCode")}),
med AS ({_first_line_sql("medications", "start", "MedicationID")}),
proc AS ({_first_line_sql("procedures", "date", "ProcedureCode")}),
fact AS (
    SELECT enc.id AS EncounterID, pats.k AS PatientID, pays.k AS PayerID, provs.k AS ProviderID, orgs.k AS OrgID,
           ConditionCode, MedicationID, ProcedureCode, DateKey, EncounterClass, BaseEncounterCost, TotalClaimCost,
           PayerCoverage, PatientResponsibility, Enc_Duration_Hours, {_AS_OF_SQL} AS accm_txn_create_time
    FROM enc LEFT JOIN pats ON enc.patient = pats.k LEFT JOIN pays ON enc.payer = pays.k
    LEFT JOIN provs ON enc.provider = provs.k LEFT JOIN orgs ON enc.organization = orgs.k
    LEFT JOIN cond ON enc.id = cond.encounter LEFT JOIN med ON enc.id = med.encounter
    LEFT JOIN proc ON enc.id = proc.encounter),
feed AS (
    SELECT trim(txn_id, ' ') AS txn_id, {_FEED_SQL.format(c="accm_txn_complete_time")} AS t, source_file, line_no
    FROM completions WHERE txn_id IS NOT NULL),
win AS (
    SELECT txn_id, t FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY source_file DESC, line_no DESC) AS rn
        FROM feed WHERE t IS NOT NULL) WHERE rn = 1),
done AS (
    SELECT fact.*, win.t AS accm_txn_complete_time,
           CAST(date_diff('hour', fact.accm_txn_create_time, win.t) AS INTEGER) AS txn_process_time_hours
    FROM fact LEFT JOIN win ON fact.EncounterID = win.txn_id)"""

LOAD_ENCOUNTER_FACT_SQL = f"""{FACT_SQL}
SELECT *, CAST(NULL AS TIMESTAMP) AS accm_txn_complete_time, CAST(NULL AS INTEGER) AS txn_process_time_hours
FROM fact"""

APPLY_ENCOUNTER_COMPLETIONS_SQL = f"""{FACT_SQL}
SELECT EncounterID, accm_txn_create_time, accm_txn_complete_time, txn_process_time_hours FROM done"""

COMPUTED_PROCESS_HOURS_SQL = f"""{FACT_SQL}
SELECT EncounterID, txn_process_time_hours FROM done"""

OPEN_ENCOUNTERS_SQL = f"""{FACT_SQL}
SELECT EncounterID, EncounterClass, DateKey FROM done WHERE accm_txn_complete_time IS NULL"""

COMPLETION_LATENCY_BUCKETS_SQL = f"""{FACT_SQL}
SELECT CASE WHEN txn_process_time_hours < 0 THEN 'negative' WHEN txn_process_time_hours <= 24 THEN '0-24'
            WHEN txn_process_time_hours <= 72 THEN '25-72' WHEN txn_process_time_hours <= 720 THEN '73-720'
            ELSE 'over 720' END AS bucket,
       count(*) AS encounters, avg(txn_process_time_hours) AS avg_hours
FROM done WHERE txn_process_time_hours IS NOT NULL GROUP BY 1"""

BUILD_CUBE_SUMMARY_SQL = f"""{FACT_SQL}
SELECT DateKey, PayerID, OrgID, EncounterClass, sum(BaseEncounterCost) AS BaseEncounterCost,
       sum(TotalClaimCost) AS TotalClaimCost, sum(PayerCoverage) AS PayerCoverage,
       sum(PatientResponsibility) AS PatientResponsibility,
       CAST(sum(txn_process_time_hours) AS BIGINT) AS txn_process_time_hours, count(*) AS encounters
FROM done GROUP BY DateKey, PayerID, OrgID, EncounterClass"""

EVOLVE_FACT_COLUMNS_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)}
SELECT id AS EncounterID, CAST(NULL AS TIMESTAMP) AS accm_txn_create_time,
       CAST(NULL AS TIMESTAMP) AS accm_txn_complete_time, CAST(NULL AS INTEGER) AS txn_process_time_hours
FROM clean"""

_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _last_line_sql(table: str, key: str, cols: str, where: str = "TRUE") -> str:
    return f"""SELECT * FROM (
        SELECT trim({key}, ' ') AS k, {cols},
               row_number() OVER (PARTITION BY trim({key}, ' ') ORDER BY source_file DESC, line_no DESC) AS rn
        FROM {table} WHERE {where}) WHERE rn = 1 AND k IS NOT NULL"""


LOAD_CONDITION_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS ConditionSK, k AS ConditionCode, description AS Description,
       CASE WHEN contains(lower(description), 'covid') THEN 'Yes' ELSE 'No' END AS IsCovidFlag,
       {_AS_OF_SQL} AS InsertDate
FROM ({_last_line_sql("conditions", "code", "description")})"""


def _priced_dimension_sql(table: str, sk: str, key: str) -> str:
    valid = f"base_cost = '' OR regexp_full_match(base_cost, {_DECIMAL_SQL})"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS {sk}, k AS {key}, description AS Description,
       CASE WHEN base_cost = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(base_cost AS DECIMAL(18,2)) END AS BaseCost,
       {_AS_OF_SQL} AS InsertDate
FROM ({_last_line_sql(table, "code", "description, base_cost", valid)})"""


LOAD_MEDICATION_DIMENSION_SQL = _priced_dimension_sql("medications", "MedicationSK", "MedicationID")
LOAD_PROCEDURE_DIMENSION_SQL = _priced_dimension_sql("procedures", "ProcedureSK", "ProcedureCode")

LOAD_PAYER_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS PayerSK, k AS PayerID, name AS PayerName,
       address AS Address, city AS City, state_headquartered AS State, zip AS Zip, phone AS Phone,
       {_AS_OF_SQL} AS InsertDate
FROM ({_last_line_sql("payers", "id", "name, address, city, state_headquartered, zip, phone")})"""

_ORG_DIM_SQL = f"""org_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS OrgSK, k AS OrgID, name AS OrgName, address AS Address,
           city AS City, state AS State, zip AS Zip, phone AS Phone, {_AS_OF_SQL} AS InsertDate
    FROM (SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS k, name, address, city, state, zip, phone
          FROM organizations WHERE id IS NOT NULL
          ORDER BY trim(id, ' '), name NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                   zip NULLS FIRST, phone NULLS FIRST))"""

LOAD_ORGANIZATION_DIMENSION_SQL = f"""WITH {_ORG_DIM_SQL}
SELECT * FROM org_dim"""

DELETE_ORGANIZATION_ROWS_SQL = f"""WITH {_ORG_DIM_SQL}
SELECT OrgID, OrgName, City, State FROM org_dim"""

LOAD_PROVIDER_DIMENSION_SQL = f"""WITH {_ORG_DIM_SQL},
provs AS (
    SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS k, name, gender, speciality, trim(organization, ' ') AS org
    FROM providers WHERE id IS NOT NULL
    ORDER BY trim(id, ' '), name NULLS FIRST, gender NULLS FIRST, speciality NULLS FIRST, trim(organization, ' ') NULLS FIRST)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS ProviderSK, k AS ProviderID, name AS ProviderName,
       gender AS Gender, speciality AS Specialty, org_dim.OrgID, org_dim.OrgSK AS OrgKey, {_AS_OF_SQL} AS InsertDate
FROM provs LEFT JOIN org_dim ON provs.org = org_dim.OrgID"""
