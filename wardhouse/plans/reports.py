"""The report layer: the tables behind the dashboard visuals and the business questions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import last_row_wins, trim_keys
from wardhouse.operators.profile import percent_of_total
from wardhouse.sources import Sources


def _encounters(spark: SparkSession, root: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, root)
    return src, M.encounter_model(src.encounters)


def total_cost(spark: SparkSession, root: str) -> DataFrame:
    """Total Cost: the sum of base encounter cost (not the claim) over all clean encounters."""
    _, enc = _encounters(spark, root)
    return enc.agg(F.sum("BaseEncounterCost").alias("total_cost"))


def report_cost_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Total cost by organization State and City against Year, with row and column subtotals."""
    src, enc = _encounters(spark, root)
    enc = M.with_organization(enc, src.organizations)
    cols = ["State", "City", "Year"]
    sets = [cols, ["State", "Year"], ["Year"], ["State", "City"], ["State"], []]
    return enc.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.grouping_id(*cols).cast("int").alias("grouping_id"),
        F.sum("BaseEncounterCost").alias("total_cost"),
    ).select("grouping_id", *cols, "total_cost")


def report_payer_share(
    spark: SparkSession, root: str, states: list[str] | None = None, cities: list[str] | None = None
) -> DataFrame:
    """Cost per payer and its share of the slice total, under optional State and City slicers."""
    src, enc = _encounters(spark, root)
    enc = M.with_payer_name(M.with_organization(enc, src.organizations), src.payers)
    if states:
        enc = enc.where(F.col("State").isin(list(states)))
    if cities:
        enc = enc.where(F.col("City").isin(list(cities)))
    per_payer = enc.groupBy("PayerName").agg(F.sum("BaseEncounterCost").alias("total_cost"))
    return percent_of_total(per_payer, "total_cost", "share").select("PayerName", "total_cost", "share")


def cascading_city_slicer(spark: SparkSession, root: str, states: list[str] | None = None) -> DataFrame:
    """Cities the City slicer offers once some States are chosen (an empty choice offers none)."""
    orgs = Sources(spark, root).organizations
    chosen = list(states) if states is not None else ["Massachusetts"]
    if not chosen:
        return orgs.select(F.col("state").alias("State"), F.col("city").alias("City")).limit(0)
    return (
        orgs.where(F.col("state").isin(chosen) & F.col("city").isNotNull())
        .select(F.col("state").alias("State"), F.col("city").alias("City"))
        .distinct()
    )


def report_time_drill(spark: SparkSession, root: str) -> DataFrame:
    """Total cost by year, by quarter and by month across all members, for a column chart drill."""
    _, enc = _encounters(spark, root)
    cols = ["Year", "Quarter", "Month"]
    sets = [["Year"], ["Year", "Quarter"], cols]
    rolled = enc.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.grouping_id(*cols).alias("_gid"), F.sum("BaseEncounterCost").alias("total_cost")
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter").otherwise("year")
    return rolled.withColumn("level", level).select("level", *cols, "total_cost")


def report_drill_through(spark: SparkSession, root: str, payer_name: str = "Medicaid") -> DataFrame:
    """Patient-level detail behind one payer: name, chosen condition and medication, and cost."""
    src, enc = _encounters(spark, root)
    enc = M.with_payer_name(enc, src.payers).where(F.col("PayerName") == payer_name)
    names = M.latest_patient_rows(src.patients).select(
        F.col("id").alias("_pid"), F.col("first").alias("FirstName"), F.col("last").alias("LastName")
    )
    cond = M.first_clinical_line(src.conditions, "start", ["code", "description"]).select(
        F.col("encounter").alias("_ce"), F.col("description").alias("Condition")
    )
    meds = M.first_clinical_line(src.medications, "start", ["code", "description"]).select(
        F.col("encounter").alias("_me"), F.col("description").alias("Medication")
    )
    out = (
        enc.join(names, enc["patient"] == names["_pid"], "left")
        .join(cond, enc["id"] == cond["_ce"], "left")
        .join(meds, enc["id"] == meds["_me"], "left")
    )
    return out.select(
        F.col("id").alias("EncounterID"),
        "FirstName",
        "LastName",
        "Condition",
        "Medication",
        F.col("BaseEncounterCost").alias("cost"),
    )


def cost_by_encounter_class(
    spark: SparkSession,
    root: str,
    start: datetime = datetime(2020, 3, 1),
    end: datetime = datetime(2021, 1, 1),
) -> DataFrame:
    """Claim and base cost per encounter class for encounters starting in [start, end)."""
    _, enc = _encounters(spark, root)
    window = (F.col("start_time") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("start_time") < F.lit(end).cast("timestamp_ntz")
    )
    return (
        enc.where(window)
        .groupBy("EncounterClass")
        .agg(
            F.sum("TotalClaimCost").alias("claim_cost"),
            F.sum("BaseEncounterCost").alias("total_cost"),
            F.count(F.lit(1)).alias("encounters"),
        )
        .orderBy(F.desc_nulls_last("claim_cost"), "EncounterClass")
    )


def payer_coverage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Covered and uncovered cost per payer: who paid most and who left patients with debt."""
    src, enc = _encounters(spark, root)
    enc = M.with_payer_name(enc, src.payers)
    per_payer = enc.groupBy("PayerName").agg(
        F.sum("TotalClaimCost").alias("claim_cost"),
        F.sum("PayerCoverage").alias("covered"),
        F.sum("PatientResponsibility").alias("uncovered"),
    )
    share = F.when(
        F.col("claim_cost") != 0, (F.col("uncovered").cast("double") / F.col("claim_cost").cast("double"))
    )
    return per_payer.withColumn("uncovered_share", share)


def _top_by_patients(enc: DataFrame, key: str, names: DataFrame, name_col: str, k: int) -> DataFrame:
    """Rank members by distinct patients, then encounters, then key; keep the first k.

    Distinct patients per member are counted by de-duplicating (member, patient) pairs first, a
    map-side combined aggregate, so a member holding a tenth of all encounters stays cheap. The
    ranking window then runs over one row per member, a small table.
    """
    pairs = enc.where(F.col(key).isNotNull()).groupBy(key, "patient").agg(F.count(F.lit(1)).alias("_n"))
    per = pairs.groupBy(key).agg(
        F.count("patient").alias("patients"), F.sum("_n").alias("encounters")
    )
    per = per.join(names, key, "inner")
    # Top-k is planned as a per-partition top-k and a merge of k rows per task; only the final
    # k rows are numbered in one place.
    order = [F.desc("patients"), F.desc("encounters"), F.asc(key)]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, name_col, "patients", "encounters")


def top_organizations_by_patients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The organizations that handled the most patients, with their encounter counts."""
    src, enc = _encounters(spark, root)
    orgs = src.organizations.select(F.trim("id").alias("OrgID"), "name").where(F.col("OrgID").isNotNull())
    names = orgs.groupBy("OrgID").agg(F.min("name").alias("OrgName"))
    return _top_by_patients(enc.withColumn("OrgID", F.col("organization")), "OrgID", names, "OrgName", k)


def top_providers_by_patients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The providers that handled the most patients, with their encounter counts."""
    src, enc = _encounters(spark, root)
    provs = src.providers.select(F.trim("id").alias("ProviderID"), "name").where(F.col("ProviderID").isNotNull())
    names = provs.groupBy("ProviderID").agg(F.min("name").alias("ProviderName"))
    return _top_by_patients(enc.withColumn("ProviderID", F.col("provider")), "ProviderID", names, "ProviderName", k)


def readmission_within_30_days(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Share of inpatient stays followed by another inpatient start of the patient within ``days``.

    Starts and stops of a patient are read in one pass from the latest back, so the start seen last
    before a stop is the next one after it; no pairs of stays are formed. A stay needs a readable
    start and stop in order, and counts at its own organization.
    """
    _, enc = _encounters(spark, root)
    start, stop = F.col("start_time"), F.col("stop_time")
    events = F.array(
        F.struct(start.alias("at"), F.lit(False).alias("ends")),
        F.struct(F.when(stop >= start, stop).alias("at"), F.lit(True).alias("ends")),
    )
    inpatient = enc.where("EncounterClass = 'inpatient'").select("id", "patient", "organization", F.inline(events)).where("at is not null")
    # Encounters without a patient follow nobody, so each stands alone instead of sharing one group.
    alone = F.when(F.col("patient").isNull(), F.col("id"))
    latest_first = Window.partitionBy("patient", alone).orderBy(F.desc("at"), F.desc("ends"))
    following = F.last(F.when(~F.col("ends"), F.col("at")), ignorenulls=True).over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stays = inpatient.withColumn("_next", following).where("ends")
    back = F.coalesce(F.col("_next") <= F.col("at") + F.make_dt_interval(F.lit(days)), F.lit(False)).cast("long")
    return stays.groupBy(F.col("organization").alias("OrgID")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum(back).alias("readmitted"), F.avg(back).alias("readmission_share")
    )


def condition_cost_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Claim cost and encounters per chosen condition and year, flagged COVID-related or not.

    Encounters without a condition count under a NULL code, so the rows add up to all encounters.
    """
    src, enc = _encounters(spark, root)
    chosen = M.first_clinical_line(src.conditions, "start", ["code"]).withColumnsRenamed({"encounter": "id", "code": "ConditionCode"})
    costs = enc.join(chosen, "id", "left").groupBy("ConditionCode", "Year").agg(
        F.sum("TotalClaimCost").cast("decimal(28,2)").alias("claim_cost"), F.count(F.lit(1)).alias("encounters")
    )
    last = last_row_wins(trim_keys(src.conditions, "code"), ["code"], ["description"])
    flags = last.select(F.col("code").alias("ConditionCode"), C.covid_flag("description").alias("IsCovidFlag"))
    return costs.join(flags, "ConditionCode", "left").select("ConditionCode", "Year", "IsCovidFlag", "claim_cost", "encounters")


def payer_member_months_check(spark: SparkSession, root: str) -> DataFrame:
    """Each payer's published member months and customers against the patients seen in encounters.

    Distinct patients and months are counted by grouping in steps, so a payer with a large share of
    all encounters is combined before each shuffle.
    """
    src, enc = _encounters(spark, root)
    monthly = enc.groupBy("payer", "patient", F.trunc("start_time", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    per_patient = monthly.groupBy("payer", "patient").agg(F.count("month").alias("months"), F.sum("n").alias("n"))
    seen = per_patient.groupBy(F.col("payer").alias("PayerID")).agg(
        F.count("patient").alias("patients"),
        F.sum(F.when(F.col("patient").isNotNull(), F.col("months"))).alias("patient_months"),
        F.sum("n").alias("encounters"),
    )
    whole = lambda c: F.when(F.col(c).rlike("^[+-]?[0-9]+$"), F.col(c).try_cast("long"))
    published = src.payers.select(
        F.trim("id").alias("PayerID"),
        F.col("name").alias("PayerName"),
        whole("member_months").alias("published_member_months"),
        whole("unique_customers").alias("published_customers"),
    )
    both = published.join(seen, "PayerID", "left").fillna(0, ["patients", "patient_months", "encounters"])
    return both.withColumns(
        {
            "months_difference": F.col("patient_months") - F.col("published_member_months"),
            "customers_difference": F.col("patients") - F.col("published_customers"),
        }
    )


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

_ENC = M.with_ctes(M.ENCOUNTER_MODEL_SQL)
_ENC_PAYER = M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.PAYER_NAME_SQL)
_ENC_ORG = M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.ORGANIZATION_SQL)

TOTAL_COST_SQL = f"""{_ENC}
SELECT sum(BaseEncounterCost) AS total_cost FROM enc"""

REPORT_COST_MATRIX_SQL = f"""{_ENC_ORG}
SELECT CAST(grouping(State, City, Year) AS INTEGER) AS grouping_id, State, City, Year,
       sum(BaseEncounterCost) AS total_cost
FROM enc_org GROUP BY GROUPING SETS ((State, City, Year), (State, Year), (Year), (State, City), (State), ())"""

REPORT_PAYER_SHARE_SQL = f"""{_ENC_PAYER},
per AS (SELECT PayerName, sum(BaseEncounterCost) AS total_cost FROM enc_payer GROUP BY PayerName)
SELECT PayerName, total_cost,
       CAST(round(CAST(total_cost AS DECIMAL(38,6)) * 100 / nullif(sum(total_cost) OVER (), 0), 2) AS DECIMAL(5,2)) AS share
FROM per"""

CASCADING_CITY_SLICER_SQL = """
SELECT DISTINCT state AS State, city AS City FROM organizations
WHERE state IN ('Massachusetts') AND city IS NOT NULL"""

REPORT_TIME_DRILL_SQL = f"""{_ENC}
SELECT CASE grouping(Year, Quarter, Month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' ELSE 'year' END AS level,
       Year, Quarter, Month, sum(BaseEncounterCost) AS total_cost
FROM enc GROUP BY GROUPING SETS ((Year), (Year, Quarter), (Year, Quarter, Month))"""

REPORT_DRILL_THROUGH_SQL = f"""{_ENC_PAYER},
latest AS (
    SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS pid, first, last FROM patients
    WHERE id IS NOT NULL ORDER BY trim(id, ' '), extracted_at DESC),
cond AS (
    SELECT encounter, description FROM (
        SELECT trim(encounter, ' ') AS encounter, description,
               row_number() OVER (PARTITION BY trim(encounter, ' ')
                   ORDER BY try_strptime(start, '%Y-%m-%d') IS NULL, try_strptime(start, '%Y-%m-%d'),
                            trim(code, ' '), description) AS rn
        FROM conditions WHERE encounter IS NOT NULL) WHERE rn = 1),
med AS (
    SELECT encounter, description FROM (
        SELECT trim(encounter, ' ') AS encounter, description,
               row_number() OVER (PARTITION BY trim(encounter, ' ')
                   ORDER BY {M.event_time_sql('start')} IS NULL, {M.event_time_sql('start')},
                            trim(code, ' '), description) AS rn
        FROM medications WHERE encounter IS NOT NULL) WHERE rn = 1)
SELECT e.id AS EncounterID, l.first AS FirstName, l.last AS LastName, c.description AS Condition,
       m.description AS Medication, e.BaseEncounterCost AS cost
FROM enc_payer e LEFT JOIN latest l ON e.patient = l.pid
LEFT JOIN cond c ON e.id = c.encounter LEFT JOIN med m ON e.id = m.encounter
WHERE e.PayerName = 'Medicaid'"""

COST_BY_ENCOUNTER_CLASS_SQL = f"""{_ENC}
SELECT EncounterClass, sum(TotalClaimCost) AS claim_cost, sum(BaseEncounterCost) AS total_cost,
       count(*) AS encounters
FROM enc WHERE start_time >= TIMESTAMP '2020-03-01' AND start_time < TIMESTAMP '2021-01-01'
GROUP BY EncounterClass"""

PAYER_COVERAGE_GAP_SQL = f"""{_ENC_PAYER}
SELECT PayerName, sum(TotalClaimCost) AS claim_cost, sum(PayerCoverage) AS covered,
       sum(PatientResponsibility) AS uncovered,
       CASE WHEN sum(TotalClaimCost) <> 0 THEN CAST(sum(PatientResponsibility) AS DOUBLE) / CAST(sum(TotalClaimCost) AS DOUBLE) END
           AS uncovered_share
FROM enc_payer GROUP BY PayerName"""

TOP_ORGANIZATIONS_BY_PATIENTS_SQL = f"""{_ENC},
names AS (SELECT trim(id, ' ') AS OrgID, min(name) AS OrgName FROM organizations WHERE id IS NOT NULL GROUP BY 1),
per AS (
    SELECT organization AS OrgID, count(DISTINCT patient) AS patients, count(*) AS encounters
    FROM enc WHERE organization IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, encounters DESC, per.OrgID) AS INTEGER) AS rank,
       per.OrgID, OrgName, patients, encounters
FROM per JOIN names USING (OrgID)
ORDER BY patients DESC, encounters DESC, per.OrgID LIMIT 10"""

TOP_PROVIDERS_BY_PATIENTS_SQL = f"""{_ENC},
names AS (SELECT trim(id, ' ') AS ProviderID, min(name) AS ProviderName FROM providers WHERE id IS NOT NULL GROUP BY 1),
per AS (
    SELECT provider AS ProviderID, count(DISTINCT patient) AS patients, count(*) AS encounters
    FROM enc WHERE provider IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, encounters DESC, per.ProviderID) AS INTEGER) AS rank,
       per.ProviderID, ProviderName, patients, encounters
FROM per JOIN names USING (ProviderID)
ORDER BY patients DESC, encounters DESC, per.ProviderID LIMIT 10"""


def provider_specialty_cost(spark: SparkSession, root: str) -> DataFrame:
    """Claim cost, encounters and distinct patients per provider specialty.

    Specialty is the provider's speciality trimmed and upper-cased (it arrives mostly upper case,
    sometimes mixed); encounters whose provider is NULL or unknown, or has no specialty, fall under
    'Unknown'. Distinct patients are counted from de-duplicated (specialty, patient) pairs, so a
    specialty holding most encounters costs one partial row per patient and task.
    """
    src = Sources(spark, root)
    enc = M.encounter_model(src.encounters)
    provs = src.providers.select(F.trim("id").alias("_pid"), F.upper(F.trim("speciality")).alias("_spec"))
    specs = provs.where(F.col("_pid").isNotNull()).groupBy("_pid").agg(F.min("_spec").alias("Specialty"))
    joined = enc.join(specs, enc["provider"] == specs["_pid"], "left").withColumn(
        "Specialty", F.coalesce(F.col("Specialty"), F.lit(M.UNKNOWN))
    )
    pairs = joined.groupBy("Specialty", "patient").agg(
        F.sum("TotalClaimCost").alias("_claim"), F.count(F.lit(1)).alias("_n")
    )
    return pairs.groupBy("Specialty").agg(
        F.sum("_claim").alias("claim_cost"),
        F.sum("_n").alias("encounters"),
        F.count("patient").alias("patients"),
    )


PROVIDER_SPECIALTY_COST_SQL = f"""{_ENC},
specs AS (SELECT trim(id, ' ') AS pid, min(upper(trim(speciality, ' '))) AS Specialty
          FROM providers WHERE id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.Specialty, 'Unknown') AS Specialty, sum(TotalClaimCost) AS claim_cost, count(*) AS encounters,
       count(DISTINCT patient) AS patients
FROM enc LEFT JOIN specs s ON enc.provider = s.pid GROUP BY 1"""

READMISSION_WITHIN_30_DAYS_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
inpatient AS (SELECT * FROM enc WHERE EncounterClass = 'inpatient'),
stays AS (
    SELECT organization, EXISTS (
        SELECT 1 FROM inpatient n WHERE n.patient = s.patient AND n.start_time > s.stop_time
        AND n.start_time <= s.stop_time + INTERVAL 720 HOUR) AS back
    FROM inpatient s WHERE stop_time >= start_time)
SELECT organization AS OrgID, count(*) AS stays, count(*) FILTER (WHERE back) AS readmitted,
       count(*) FILTER (WHERE back) / count(*) AS readmission_share
FROM stays GROUP BY 1"""

CONDITION_COST_ATTRIBUTION_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
chosen AS (
    SELECT DISTINCT ON (trim(encounter, ' ')) trim(encounter, ' ') AS eid, trim(code, ' ') AS code FROM conditions
    ORDER BY trim(encounter, ' '), coalesce({M.event_time_sql('start')}, try_strptime(start, '%Y-%m-%d')) NULLS LAST, trim(code, ' ')),
flags AS (
    SELECT DISTINCT ON (trim(code, ' ')) trim(code, ' ') AS code,
           CASE WHEN lower(description) LIKE '%covid%' THEN 'Yes' ELSE 'No' END AS flag
    FROM conditions ORDER BY trim(code, ' '), source_file DESC, line_no DESC)
SELECT c.code AS ConditionCode, Year, any_value(flag) AS IsCovidFlag, sum(TotalClaimCost) AS claim_cost, count(*) AS encounters
FROM enc LEFT JOIN chosen c ON enc.id = c.eid LEFT JOIN flags f ON c.code = f.code GROUP BY 1, 2"""

PAYER_MEMBER_MONTHS_CHECK_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
seen AS (
    SELECT payer, count(DISTINCT patient) AS patients, count(*) AS encounters,
           count(DISTINCT patient || strftime(start_time, '%Y%m')) AS patient_months
    FROM enc GROUP BY 1),
published AS (
    SELECT trim(id, ' ') AS pid, name, TRY_CAST(member_months AS BIGINT) AS months, TRY_CAST(unique_customers AS BIGINT) AS customers
    FROM payers)
SELECT pid AS PayerID, name AS PayerName, months AS published_member_months, customers AS published_customers,
       coalesce(patients, 0) AS patients, coalesce(patient_months, 0) AS patient_months, coalesce(encounters, 0) AS encounters,
       coalesce(patient_months, 0) - months AS months_difference, coalesce(patients, 0) - customers AS customers_difference
FROM published LEFT JOIN seen ON pid = payer"""
