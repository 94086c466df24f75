"""The clinical model: conformed views of the sources that every query and load shares.

Each function takes DataFrames and returns a DataFrame; nothing here reads or writes storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import clean_rows, last_row_wins, trim_keys
from wardhouse.operators.olap import UNKNOWN, measure_columns

# Raw encounter columns the conformed model uses; the long free-text columns are left behind.
MODEL_COLUMNS = [
    "id",
    "start",
    "stop",
    "patient",
    "organization",
    "provider",
    "payer",
    "encounterclass",
    "base_encounter_cost",
    "total_claim_cost",
    "payer_coverage",
]


# Text keys among them, which the widest loads shuffle packed.
MODEL_KEYS = ("id", "patient", "organization", "provider", "payer")


def clean_encounters(encounters: DataFrame, carry: list[str] | None = None, pack: tuple[str, ...] = ()) -> DataFrame:
    """Encounters with trimmed ids, identical rows once, and ids whose rows differ left out.

    With ``carry`` only those columns are kept (rows are still compared on all columns). With
    ``pack`` these keys are shuffled packed, and the id stays so (see ``clean_rows``).
    """
    return clean_rows(encounters, "id", carry, pack)


def conform_encounters(clean: DataFrame) -> DataFrame:
    """Typed encounter columns on top of the raw ones.

    Adds start_time and stop_time (ISO or US text, else NULL), the calendar parts of the start,
    DateKey, EncounterClass (trimmed, lower case), the three costs as decimal(18,2) and
    PatientResponsibility (claim minus coverage, NULL if either is NULL, no floor at zero).
    Business keys are trimmed.
    """
    start = C.event_time("start")
    df = trim_keys(clean, "patient", "organization", "provider", "payer").withColumns(
        {
            "start_time": start,
            "stop_time": C.event_time("stop"),
            "EncounterClass": C.encounter_class("encounterclass"),
            "BaseEncounterCost": C.money("base_encounter_cost"),
            "TotalClaimCost": C.money("total_claim_cost"),
            "PayerCoverage": C.money("payer_coverage"),
        }
    )
    return df.withColumns(
        {
            "Year": F.year("start_time"),
            "Quarter": F.quarter("start_time"),
            "Month": F.month("start_time"),
            "Day": F.dayofmonth("start_time"),
            "DateKey": C.date_key("start_time"),
            "PatientResponsibility": (F.col("TotalClaimCost") - F.col("PayerCoverage")).cast(C.MONEY),
            "Enc_Duration_Hours": C.hour_boundaries("start_time", "stop_time"),
        }
    )


def encounter_model(encounters: DataFrame, pack: tuple[str, ...] = ()) -> DataFrame:
    """Clean and conformed encounters: the base of every cube and report query.

    Only the columns the model needs cross the de-duplication shuffles (see ``clean_rows``).
    """
    return conform_encounters(clean_encounters(encounters, MODEL_COLUMNS, pack))


def payer_names(payers: DataFrame) -> DataFrame:
    """One row per trimmed payer id with its name (the last file line wins)."""
    return last_row_wins(trim_keys(payers, "id"), ["id"], ["name"]).select(
        F.col("id").alias("_payer_id"), F.col("name").alias("PayerName")
    )


def with_payer_name(enc: DataFrame, payers: DataFrame) -> DataFrame:
    """Add PayerName: the trimmed payer matched to payers.id; NULL or no match gives 'Unknown'."""
    joined = enc.join(payer_names(payers), enc["payer"] == F.col("_payer_id"), "left").drop("_payer_id")
    return joined.withColumn("PayerName", F.coalesce("PayerName", F.lit(UNKNOWN)))


def organization_attributes(organizations: DataFrame) -> DataFrame:
    """One row per trimmed organization id with OrgName, City and State.

    Repeated rows collapse; should an id carry differing rows, the smallest row by (name,
    address, city, state, zip, phone) is taken, the same row the organization dimension keeps,
    so the result never depends on row order.
    """
    orgs = trim_keys(organizations, "id").where(F.col("id").isNotNull())
    row = F.struct("name", "address", "city", "state", "zip", "phone")
    picked = orgs.groupBy("id").agg(F.min(row).alias("_o"))
    return picked.select(
        F.col("id").alias("OrgID"),
        F.col("_o.name").alias("OrgName"),
        F.col("_o.city").alias("City"),
        F.col("_o.state").alias("State"),
    )


def with_organization(enc: DataFrame, organizations: DataFrame) -> DataFrame:
    """Add OrgID, OrgName, City and State; NULL or unknown organization gives 'Unknown' names.

    OrgID stays NULL for the Unknown member so that namesakes and Unknown never merge.
    """
    orgs = organization_attributes(organizations)
    joined = enc.join(orgs, enc["organization"] == orgs["OrgID"], "left")
    return joined.withColumns({c: F.coalesce(c, F.lit(UNKNOWN)) for c in ("OrgName", "City", "State")})


def measures() -> list[Column]:
    """The three report measures: base cost (Total Cost), claim cost and encounter count."""
    return measure_columns()


def patient_ids(patients: DataFrame) -> DataFrame:
    """Distinct trimmed patient ids across all extracts."""
    return patients.select(F.trim("id").alias("id")).where(F.col("id").isNotNull()).distinct()


def latest_patient_rows(patients: DataFrame) -> DataFrame:
    """Each trimmed patient's rows from its latest extract, copies collapsed."""
    trimmed = trim_keys(patients, "id").where(F.col("id").isNotNull())
    top = trimmed.groupBy("id").agg(F.max("extracted_at").alias("extracted_at"))
    return trimmed.join(top, ["id", "extracted_at"], "left_semi").dropDuplicates(["id"])


def first_clinical_line(lines: DataFrame, date_col: str, take: list[str], pack: bool = False) -> DataFrame:
    """Per trimmed encounter, the line with the earliest date, then the lowest trimmed code.

    Dates compare as dates or times; empty or unreadable dates sort after readable ones.
    Returns ``encounter``, packed with ``pack``, plus the ``take`` columns of the chosen line (code is trimmed).
    """
    encounter = F.trim("encounter")
    when = C.event_time(date_col)
    when = F.coalesce(when, F.try_to_timestamp(F.col(date_col), F.lit(C.ISO_DATE)).cast("timestamp_ntz"))
    ranked = lines.select(
        (C.packed_key(encounter) if pack else encounter).alias("encounter"),
        F.struct(
            when.isNull().alias("_undated"),
            when.alias("_when"),
            F.trim("code").alias("code"),
            *[F.col(c) for c in take if c != "code"],
        ).alias("_line"),
    ).where(F.col("encounter").isNotNull())
    best = ranked.groupBy("encounter").agg(F.min("_line").alias("_line"))
    return best.select("encounter", *[F.col(f"_line.{c}").alias(c) for c in take])


# -- Reference SQL ---------------------------------------------------------------------------
# The same model written as DuckDB SQL over tables registered under their source names. Tests
# run each query's SQL next to its DataFrame plan and compare the results.

_ISO = "'%Y-%m-%dT%H:%M:%SZ'"
_US = "'%m/%d/%Y %I:%M:%S %p'"


def event_time_sql(col: str) -> str:
    return f"coalesce(try_strptime({col}, {_ISO}), try_strptime({col}, {_US}))"


def money_sql(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(18,2))"


# Common table expressions: clean encounters (``clean``) and the conformed model (``enc``).
ENCOUNTER_MODEL_SQL = f"""
raw_enc AS (
    SELECT trim(id, ' ') AS id, start, stop, patient, organization, provider, payer, encounterclass,
           code, description, base_encounter_cost, total_claim_cost, payer_coverage, reasoncode,
           reasondescription
    FROM encounters WHERE id IS NOT NULL),
uniq_enc AS (SELECT DISTINCT * FROM raw_enc),
clean AS (
    SELECT * FROM uniq_enc
    WHERE id IN (SELECT id FROM uniq_enc GROUP BY id HAVING count(*) = 1)),
typed_enc AS (
    SELECT id, trim(patient, ' ') AS patient, trim(organization, ' ') AS organization,
           trim(provider, ' ') AS provider, trim(payer, ' ') AS payer,
           lower(trim(encounterclass, ' ')) AS EncounterClass,
           {event_time_sql('start')} AS start_time,
           {event_time_sql('stop')} AS stop_time,
           {money_sql('base_encounter_cost')} AS BaseEncounterCost,
           {money_sql('total_claim_cost')} AS TotalClaimCost,
           {money_sql('payer_coverage')} AS PayerCoverage
    FROM clean),
enc AS (
    SELECT *,
           CAST(year(start_time) AS INTEGER) AS Year,
           CAST(quarter(start_time) AS INTEGER) AS Quarter,
           CAST(month(start_time) AS INTEGER) AS Month,
           CAST(day(start_time) AS INTEGER) AS Day,
           CAST(strftime(start_time, '%Y%m%d') AS INTEGER) AS DateKey,
           CAST(TotalClaimCost - PayerCoverage AS DECIMAL(18,2)) AS PatientResponsibility,
           CAST(date_diff('hour', start_time, stop_time) AS INTEGER) AS Enc_Duration_Hours
    FROM typed_enc)"""

# Payer names by trimmed id (the last file line wins).
PAYER_NAMES_SQL = """
payer_names AS (
    SELECT pid, name AS PayerName FROM (
        SELECT trim(id, ' ') AS pid, name,
               row_number() OVER (PARTITION BY trim(id, ' ') ORDER BY source_file DESC, line_no DESC) AS rn
        FROM payers) WHERE rn = 1)"""

# Encounters with their payer name ('Unknown' when NULL or unmatched).
PAYER_NAME_SQL = PAYER_NAMES_SQL + """,
enc_payer AS (
    SELECT enc.*, coalesce(p.PayerName, 'Unknown') AS PayerName
    FROM enc LEFT JOIN payer_names p ON enc.payer = p.pid)"""

# Organization attributes by trimmed id and encounters with their organization (Unknown if none).
ORGANIZATION_SQL = """
org_attrs AS (
    SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS OrgID, name AS OrgName, city AS City, state AS State
    FROM organizations WHERE id IS NOT NULL
    ORDER BY trim(id, ' '), name NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
             zip NULLS FIRST, phone NULLS FIRST),
enc_org AS (
    SELECT enc.*, o.OrgID, coalesce(o.OrgName, 'Unknown') AS OrgName,
           coalesce(o.City, 'Unknown') AS City, coalesce(o.State, 'Unknown') AS State
    FROM enc LEFT JOIN org_attrs o ON enc.organization = o.OrgID)"""


def with_ctes(*parts: str) -> str:
    """A WITH clause joining CTE fragments."""
    return "WITH " + ",".join(parts)
