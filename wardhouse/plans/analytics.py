"""Business analytics over the sources: debt, prescription and procedure cost, reconciliation,
age bands, trends, the pandemic's cost, approximate statistics, forecasts and patient identity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import distinct_lines, trim_keys
from wardhouse.operators.graph import components_by_shared_values
from wardhouse.sources import Sources

MEDICATION_MONEY = ("base_cost", "payer_coverage", "totalcost")


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows in ``order`` with their rank: a distributed top-k, then numbering of k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def patient_uncovered_debt_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Patients left with the most uncovered cost (claim minus coverage, in cents)."""
    enc = M.encounter_model(Sources(spark, root).encounters).where(F.col("patient").isNotNull())
    per = enc.groupBy("patient").agg(
        F.sum("PatientResponsibility").alias("uncovered"), F.count(F.lit(1)).alias("encounters")
    )
    ranked = _ranked_top(per.where(F.col("uncovered").isNotNull()), [F.desc("uncovered"), F.asc("patient")], k)
    return ranked.select("rank", "patient", "uncovered", "encounters")


def valid_medication_lines(medications: DataFrame) -> DataFrame:
    """Distinct prescription lines whose money fields all convert, with decimal amounts."""
    lines = distinct_lines(medications)
    ok = F.lit(True)
    for c in MEDICATION_MONEY:
        ok = ok & C.is_decimal_text(c)
    return lines.where(ok).withColumns({f"{c}_amount": C.money_text(c) for c in MEDICATION_MONEY})


def medication_cost_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Prescription cost, coverage and uncovered remainder per payer."""
    src = Sources(spark, root)
    meds = trim_keys(valid_medication_lines(src.medications), "payer")
    named = M.with_payer_name(meds, src.payers)
    per = named.groupBy("PayerName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalcost_amount").alias("total_cost"),
        F.sum("payer_coverage_amount").alias("covered"),
    )
    return per.withColumn("uncovered", F.col("total_cost") - F.col("covered"))


def procedure_volume_by_organization(spark: SparkSession, root: str) -> DataFrame:
    """Procedures and their base cost per organization, through each procedure's encounter."""
    src = Sources(spark, root)
    procs = distinct_lines(src.procedures).where(C.is_decimal_text("base_cost"))
    procs = procs.select(
        F.trim("encounter").alias("_enc"), F.trim("patient").alias("_patient"), C.money_text("base_cost").alias("_cost")
    )
    enc = M.clean_encounters(src.encounters, ["id", "organization"]).select(
        F.col("id").alias("_enc"), F.trim("organization").alias("_org")
    )
    orgs = src.organizations.select(F.trim("id").alias("OrgID")).distinct()
    placed = procs.join(enc, "_enc", "left").join(orgs, F.col("_org") == F.col("OrgID"), "left")
    return placed.groupBy("OrgID").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.sum("_cost").alias("base_cost"),
        F.count_distinct("_patient").alias("patients"),
    )


def payer_statistics_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each payer's published covered and uncovered amounts against what encounters show."""
    src = Sources(spark, root)
    enc = M.encounter_model(src.encounters)
    computed = enc.where(F.col("payer").isNotNull()).groupBy(F.col("payer").alias("PayerID")).agg(
        F.sum("PayerCoverage").alias("computed_covered"),
        F.sum("PatientResponsibility").alias("computed_uncovered"),
    )
    published = src.payers.select(
        F.trim("id").alias("PayerID"),
        F.col("name").alias("PayerName"),
        C.money_text_strict("amount_covered").alias("published_covered"),
        C.money_text_strict("amount_uncovered").alias("published_uncovered"),
    )
    return published.join(computed, "PayerID", "left").select(
        "PayerID", "PayerName", "published_covered", "published_uncovered", "computed_covered", "computed_uncovered"
    )


def organization_utilization_check(spark: SparkSession, root: str) -> DataFrame:
    """Each organization's reported utilization against its count of clean encounters."""
    src = Sources(spark, root)
    orgs = src.organizations.select(F.trim("id").alias("OrgID"), "utilization").where(F.col("OrgID").isNotNull())
    reported = orgs.groupBy("OrgID").agg(F.max("utilization").alias("reported"))
    enc = M.clean_encounters(src.encounters, ["id", "organization"]).select(F.trim("organization").alias("OrgID"))
    counts = enc.where(F.col("OrgID").isNotNull()).groupBy("OrgID").agg(F.count(F.lit(1)).alias("encounters"))
    out = reported.join(counts, "OrgID", "left").withColumn("encounters", F.coalesce("encounters", F.lit(0)).cast("long"))
    return out.withColumn("difference", F.col("encounters") - F.col("reported")).select(
        "OrgID", "reported", "encounters", "difference"
    )


AGE_BANDS = ((0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64"))


def age_band(age) -> object:
    band = F.when(age.isNull() | (age < 0), "Unknown")
    for low, high, name in AGE_BANDS:
        band = band.when(age.between(low, high), name)
    return band.otherwise("65+")


def completed_years(birth, on) -> object:
    """Whole years completed between a birth date and a date."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def cost_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Encounter claim cost by the patient's age band at the visit."""
    src = Sources(spark, root)
    enc = M.encounter_model(src.encounters)
    births = M.latest_patient_rows(src.patients).select(F.col("id").alias("_pid"), "birthdate")
    aged = enc.join(births, enc["patient"] == births["_pid"], "left").withColumn(
        "age_band", age_band(completed_years(F.col("birthdate"), F.to_date("start_time")))
    )
    return aged.groupBy("age_band").agg(
        F.sum("TotalClaimCost").alias("claim_cost"),
        F.count_distinct("patient").alias("patients"),
        F.count(F.lit(1)).alias("encounters"),
    )


def cost_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of total claim cost per organization state."""
    src = Sources(spark, root)
    enc = M.with_organization(M.encounter_model(src.encounters), src.organizations)
    per = enc.where(F.col("Year").isNotNull()).groupBy("State", "Year").agg(F.sum("TotalClaimCost").alias("claim_cost"))
    # A window over the aggregated rows (a few years per state) finds the year before, if present.
    by_state = Window.partitionBy("State").orderBy("Year")
    previous_year = F.lag("Year").over(by_state)
    prev = F.when(previous_year == F.col("Year") - 1, F.lag("claim_cost").over(by_state))
    return (
        per.withColumn("prev_claim_cost", prev)
        .withColumn("change", F.col("claim_cost") - F.col("prev_claim_cost"))
        .select("State", F.col("Year").cast("int"), "claim_cost", "prev_claim_cost", "change")
    )


def covid_encounter_ids(conditions: DataFrame) -> DataFrame:
    """Trimmed encounter ids with at least one COVID-related condition line."""
    return (
        conditions.where(C.is_covid("description"))
        .select(F.trim("encounter").alias("_covid_enc"))
        .where(F.col("_covid_enc").isNotNull())
        .distinct()
    )


def covid_monthly_cost_impact(spark: SparkSession, root: str) -> DataFrame:
    """Monthly claim cost of COVID-related encounters against all others."""
    src = Sources(spark, root)
    enc = M.encounter_model(src.encounters).where(F.col("start_time").isNotNull())
    ids = covid_encounter_ids(src.conditions)
    flagged = enc.join(ids, enc["id"] == ids["_covid_enc"], "left").withColumn("_covid", F.col("_covid_enc").isNotNull())
    covid, other = F.col("_covid"), ~F.col("_covid")
    return flagged.groupBy(C.month_text("start_time").alias("month")).agg(
        F.count_if(covid).alias("covid_encounters"),
        F.sum(F.when(covid, F.col("TotalClaimCost"))).alias("covid_claim_cost"),
        F.count_if(other).alias("other_encounters"),
        F.sum(F.when(other, F.col("TotalClaimCost"))).alias("other_claim_cost"),
    )


def approx_distinct_patients_by_org(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per organization and start month (HyperLogLog sketches).

    A sketch grows with the patients it has seen up to a fixed size, so the many small organizations
    cost little and a hot one costs a sketch, not its patient list. ``rsd`` is the relative standard
    error of the estimates.
    """
    bits = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    enc = M.encounter_model(Sources(spark, root).encounters).where(F.col("start_time").isNotNull())
    # Sketches leave out empty text, so the patients' hashes are counted.
    patient = F.when(F.col("patient").isNotNull(), F.xxhash64("patient"))
    return enc.groupBy(F.col("organization"), C.month_text("start_time").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(patient, bits)).cast("double").alias("approx_patients")
    )


def approx_top_medications(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Medication codes holding at least ``min_share`` of all prescription lines.

    Counting per code is one map-side combined aggregate: each task emits one partial count per
    code it saw, so even the code holding a tenth of all lines costs one row per task. The
    counts are therefore exact, well within the tolerance a heavy-hitter report needs.
    """
    lines = Sources(spark, root).medications.select(F.trim("code").alias("code"))
    counts = lines.groupBy("code").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    # The total is the sum of the per-code counts: one aggregate row, broadcast back.
    total = counts.agg(F.sum("approx_lines").alias("_total")).withColumn("_one", F.lit(1))
    shares = (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .withColumn("share", F.col("approx_lines") / F.col("_total"))
    )
    return shares.where(F.col("share") >= min_share).select("code", "approx_lines", "share")


def monthly_cost_forecast(spark: SparkSession, root: str, horizon: int = 3, history_months: int | None = None) -> DataFrame:
    """Forecast each payer's monthly claim cost for the next ``horizon`` months.

    A least-squares trend per payer (``regr_slope`` and ``regr_intercept`` over months and their
    claim cost), projected past the latest month of all encounters and floored at zero. It is
    fitted to every month since the payer's first, or to the last ``history_months``; months
    without encounters count as 0. Output: PayerName, month (yyyy-MM), months_ahead,
    forecast_claim_cost, and the fit's slope, intercept and history length.
    """
    src = Sources(spark, root)
    enc = M.with_payer_name(M.encounter_model(src.encounters), src.payers).where(F.col("start_time").isNotNull())
    month_index = F.col("Year") * 12 + F.col("Month") - 1
    monthly = enc.groupBy("PayerName", month_index.alias("_m")).agg(
        F.sum("TotalClaimCost").cast("double").alias("_cost")
    )
    last = monthly.agg(F.max("_m").alias("_last"), F.lit(1).alias("_one"))
    since = monthly.groupBy("PayerName").agg(F.min("_m").alias("_first"), F.lit(1).alias("_one"))
    months = since.join(F.broadcast(last), "_one").select("PayerName", "_last", F.explode(F.sequence("_first", "_last")).alias("_m"))
    # Months are counted back from the latest one, which keeps the fit well scaled.
    recent = months.join(monthly, ["PayerName", "_m"], "left").withColumns(
        {"_cost": F.coalesce("_cost", F.lit(0.0)), "_x": (F.col("_m") - F.col("_last")).cast("double")}
    )
    if history_months is not None:
        recent = recent.where(F.col("_x") > -history_months)
    fit = recent.groupBy("PayerName", "_last").agg(
        F.regr_slope("_cost", "_x").alias("slope"),
        F.regr_intercept("_cost", "_x").alias("intercept"),
        F.avg("_cost").alias("_mean"),
        F.count(F.lit(1)).alias("history"),
    )
    ahead = fit.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("_last") + F.col("months_ahead")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("months_ahead"), F.col("_mean"))
    month = F.format_string("%04d-%02d", F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int"))
    return ahead.select(
        "PayerName",
        month.alias("month"),
        F.col("months_ahead").cast("int"),
        F.greatest(trend, F.lit(0.0)).cast("decimal(28,2)").alias("forecast_claim_cost"),
        "slope",
        "intercept",
        F.col("history").cast("int").alias("history_months"),
    )


IDENTITY_COLUMNS = ("ssn", "drivers", "passport")


def identity_labels(patients: DataFrame) -> DataFrame:
    """Each trimmed patient id (node) with the smallest id of the same person (component)."""
    patients = patients.withColumn("id", F.trim("id")).where(F.col("id").isNotNull())
    values = F.array(
        *[
            F.when(F.trim(c) != "", F.concat(F.lit(f"{c}:"), F.trim(c)))
            for c in IDENTITY_COLUMNS
        ]
    )
    membership = (
        patients.select(F.col("id").alias("node"), F.explode(values).alias("value"))
        .where(F.col("value").isNotNull())
    )
    # Every id takes part, even one without any identity number: it links to itself only.
    self_links = patients.select(F.col("id").alias("node"), F.concat(F.lit("id:"), F.col("id")).alias("value"))
    return components_by_shared_values(membership.unionByName(self_links))


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids that are the same person, linked through shared identity numbers."""
    labels = identity_labels(Sources(spark, root).patients)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )




# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

_ENC = M.with_ctes(M.ENCOUNTER_MODEL_SQL)
_ENC_PAYER = M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.PAYER_NAME_SQL)
_ENC_ORG = M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.ORGANIZATION_SQL)
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _money_text_sql(col: str) -> str:
    return f"CASE WHEN {col} = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST({col} AS DECIMAL(18,2)) END"


def _valid_sql(col: str) -> str:
    return f"({col} = '' OR regexp_full_match({col}, {_DECIMAL}))"


PATIENT_UNCOVERED_DEBT_TOP_SQL = f"""{_ENC},
per AS (SELECT patient, sum(PatientResponsibility) AS uncovered, count(*) AS encounters
        FROM enc WHERE patient IS NOT NULL GROUP BY patient)
SELECT CAST(row_number() OVER (ORDER BY uncovered DESC, patient) AS INTEGER) AS rank, patient, uncovered, encounters
FROM per WHERE uncovered IS NOT NULL ORDER BY uncovered DESC, patient LIMIT 20"""

MEDICATION_COST_BY_PAYER_SQL = f"""{M.with_ctes(M.PAYER_NAMES_SQL)},
lines AS (
    SELECT DISTINCT start, stop, patient, payer, encounter, code, description, base_cost, payer_coverage,
           dispenses, totalcost, reasoncode, reasondescription FROM medications),
valid AS (
    SELECT trim(payer, ' ') AS payer, {_money_text_sql('totalcost')} AS total, {_money_text_sql('payer_coverage')} AS cov
    FROM lines
    WHERE {_valid_sql('base_cost')} AND {_valid_sql('payer_coverage')} AND {_valid_sql('totalcost')})
SELECT coalesce(p.PayerName, 'Unknown') AS PayerName, count(*) AS lines, sum(total) AS total_cost,
       sum(cov) AS covered, sum(total) - sum(cov) AS uncovered
FROM valid LEFT JOIN payer_names p ON valid.payer = p.pid GROUP BY 1"""

PROCEDURE_VOLUME_BY_ORGANIZATION_SQL = f"""{_ENC},
lines AS (SELECT DISTINCT date, patient, encounter, code, description, base_cost, reasoncode, reasondescription
          FROM procedures),
valid AS (SELECT trim(encounter, ' ') AS enc_id, trim(patient, ' ') AS patient, {_money_text_sql('base_cost')} AS cost
          FROM lines WHERE {_valid_sql('base_cost')}),
orgs AS (SELECT DISTINCT trim(id, ' ') AS OrgID FROM organizations)
SELECT o.OrgID, count(*) AS procedures, sum(cost) AS base_cost, count(DISTINCT v.patient) AS patients
FROM valid v LEFT JOIN enc e ON v.enc_id = e.id LEFT JOIN orgs o ON e.organization = o.OrgID
GROUP BY o.OrgID"""

PAYER_STATISTICS_RECONCILIATION_SQL = f"""{_ENC},
computed AS (SELECT payer AS PayerID, sum(PayerCoverage) AS computed_covered,
                    sum(PatientResponsibility) AS computed_uncovered FROM enc WHERE payer IS NOT NULL GROUP BY 1)
SELECT trim(id, ' ') AS PayerID, name AS PayerName,
       CASE WHEN regexp_full_match(amount_covered, {_DECIMAL}) THEN CAST(amount_covered AS DECIMAL(18,2)) END AS published_covered,
       CASE WHEN regexp_full_match(amount_uncovered, {_DECIMAL}) THEN CAST(amount_uncovered AS DECIMAL(18,2)) END AS published_uncovered,
       computed_covered, computed_uncovered
FROM payers LEFT JOIN computed ON trim(payers.id, ' ') = computed.PayerID"""

ORGANIZATION_UTILIZATION_CHECK_SQL = f"""{_ENC},
reported AS (SELECT trim(id, ' ') AS OrgID, max(utilization) AS reported FROM organizations WHERE id IS NOT NULL GROUP BY 1),
counts AS (SELECT organization AS OrgID, count(*) AS encounters FROM enc WHERE organization IS NOT NULL GROUP BY 1)
SELECT r.OrgID, reported, coalesce(encounters, 0) AS encounters, coalesce(encounters, 0) - reported AS difference
FROM reported r LEFT JOIN counts USING (OrgID)"""

COST_BY_AGE_BAND_SQL = f"""{_ENC},
births AS (SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS pid, birthdate FROM patients
           WHERE id IS NOT NULL ORDER BY trim(id, ' '), extracted_at DESC),
aged AS (
    SELECT e.*, year(start_time) - year(birthdate)
               - CASE WHEN month(start_time) < month(birthdate)
                        OR (month(start_time) = month(birthdate) AND day(start_time) < day(birthdate)) THEN 1 ELSE 0 END AS age
    FROM enc e LEFT JOIN births b ON e.patient = b.pid)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
            WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       sum(TotalClaimCost) AS claim_cost, count(DISTINCT patient) AS patients, count(*) AS encounters
FROM aged GROUP BY 1"""

COST_YEAR_OVER_YEAR_SQL = f"""{_ENC_ORG},
per AS (SELECT State, Year, sum(TotalClaimCost) AS claim_cost FROM enc_org WHERE Year IS NOT NULL GROUP BY 1, 2)
SELECT a.State, a.Year, a.claim_cost, b.claim_cost AS prev_claim_cost, a.claim_cost - b.claim_cost AS change
FROM per a LEFT JOIN per b ON a.State = b.State AND a.Year = b.Year + 1"""

COVID_MONTHLY_COST_IMPACT_SQL = f"""{_ENC},
covid AS (SELECT DISTINCT trim(encounter, ' ') AS enc_id FROM conditions WHERE contains(lower(description), 'covid'))
SELECT strftime(start_time, '%Y-%m') AS month,
       count(*) FILTER (WHERE c.enc_id IS NOT NULL) AS covid_encounters,
       sum(TotalClaimCost) FILTER (WHERE c.enc_id IS NOT NULL) AS covid_claim_cost,
       count(*) FILTER (WHERE c.enc_id IS NULL) AS other_encounters,
       sum(TotalClaimCost) FILTER (WHERE c.enc_id IS NULL) AS other_claim_cost
FROM enc LEFT JOIN covid c ON enc.id = c.enc_id WHERE start_time IS NOT NULL GROUP BY 1"""

APPROX_TOP_MEDICATIONS_SQL = """
WITH c AS (SELECT trim(code, ' ') AS code, CAST(count(*) AS DOUBLE) AS n FROM medications GROUP BY 1),
t AS (SELECT CAST(count(*) AS DOUBLE) AS total FROM medications)
SELECT code, n AS approx_lines, n / total AS share FROM c, t WHERE n / total >= 0.01"""
