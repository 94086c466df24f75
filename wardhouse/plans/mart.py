"""Tables published from the stored warehouse: the flat encounter mart and the report tables.

Nothing here reads a source. The fact is joined with its dimensions, the result is stored, and its
rows and sums are held against the fact's before anyone is told that it is there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.olap import star_join
from wardhouse.plans import warehouse as W
from wardhouse.plans.loads import FACT_SQL
from wardhouse.session import work_dir
from wardhouse.sources import TableStore

MEASURES = ["BaseEncounterCost", "TotalClaimCost", "PayerCoverage", "PatientResponsibility"]


class TotalsDiffer(RuntimeError):
    """A published table does not add up to the fact."""


def _dimensions(store: TableStore) -> dict[str, tuple[DataFrame, str, str]]:
    """The dimensions around the fact, with the fact's key and their own.

    A fact row names the patient version of its load; its business key leads to the current one.
    """
    keys = {
        "DimPatient": ("PatientID", "PatientID"),
        "DimPayer": ("PayerKey", "PayerSK"),
        "DimProvider": ("ProviderKey", "ProviderSK"),
        "DimOrganization": ("OrgKey", "OrgSK"),
        "DimCondition": ("ConditionKey", "ConditionSK"),
        "DimMedication": ("MedicationKey", "MedicationSK"),
        "DimProcedures": ("ProcedureKey", "ProcedureSK"),
    }
    found = {name: (store.read(name), *pair) for name, pair in keys.items()}
    patients, *pair = found["DimPatient"]
    return found | {"DimPatient": (patients.where("IsCurrent"), *pair)}


def _reconcile(name: str, table: DataFrame, fact: DataFrame, sums: dict[str, str], rows: bool = True) -> tuple[int, list]:
    """Rows and sums of a stored table, once they equal the fact's; ``sums`` maps its columns to the fact's."""
    found = table.agg(F.count("*"), *[F.sum(c) for c in sums]).first()
    want = fact.agg(F.count("*"), *[F.sum(c) for c in sums.values()]).first()
    if tuple(found)[not rows :] != tuple(want)[not rows :]:
        raise TotalsDiffer(f"{name}: {tuple(found)} instead of the fact's {tuple(want)}")
    return found[0], list(found)[1:]


def publish_mart(store: TableStore) -> DataFrame:
    """Store the fact with the attributes of its dimensions as ``EncounterMart``, one row per fact row.

    Attributes of a missing or unknown member are 'Unknown'. The table is partitioned by the start
    year, like the fact.
    """
    fact = store.read("FactEncounter")
    attributes = {
        "DimPatient": ["LastName", "Gender"],
        "DimPayer": ["PayerName"],
        "DimProvider": ["ProviderName", "Specialty"],
        "DimOrganization": ["OrgName", "City", "State"],
        "DimCondition": {"Description": "Condition", "IsCovidFlag": "IsCovidFlag"},
        "DimMedication": {"Description": "Medication"},
        "DimProcedures": {"Description": "Procedure"},
    }
    day = F.try_to_timestamp(F.col("DateKey").cast("string"), F.lit("yyyyMMdd")).cast("date")
    names = [new for cols in attributes.values() for new in (cols.values() if isinstance(cols, dict) else cols)]
    # Lookups in large dimensions move all rows, and so ids travel packed.
    flat = star_join(W.by_packed_id(fact), _dimensions(store), attributes).select(C.unpacked_key("EncounterID").alias("EncounterID"), day.alias("FullDate"), "EncounterClass", *names, *MEASURES, "EncounterYear")
    mart = store.write("EncounterMart", flat, partition_by=["EncounterYear"])
    _reconcile("EncounterMart", mart, fact, {m: m for m in MEASURES})
    return mart.drop("EncounterYear")


def publish_report_tables(store: TableStore) -> DataFrame:
    """Store the tables behind the four reports and list each with its rows and its total cost.

    The encounter detail is joined once; cost by place and year, by payer and by period are summed
    from the stored detail. Stops with :class:`TotalsDiffer` if a table's cost is not the fact's.
    """
    fact = store.read("FactEncounter")
    attributes = {
        "DimPatient": ["FirstName", "LastName"],
        "DimPayer": ["PayerName"],
        "DimOrganization": ["State", "City"],
        "DimCondition": {"Description": "Condition"},
        "DimMedication": {"Description": "Medication"},
    }
    month = F.floor(F.col("DateKey") / 100) % 100
    periods = {"Year": F.floor(F.col("DateKey") / 10000), "Quarter": F.ceil(month / 3), "Month": month}
    detail = star_join(fact, _dimensions(store), attributes).select(
        "EncounterID", "FirstName", "LastName", "Condition", "Medication", "PayerName", "State", "City",
        *[part.cast("int").alias(name) for name, part in periods.items()],
        F.col("BaseEncounterCost").alias("cost"),
    )
    detail = store.write("ReportDetail", detail)
    cost_by = lambda *by: detail.groupBy(*by).agg(F.sum("cost").alias("cost"))
    tables = {
        "cost_matrix": store.write("ReportCostMatrix", cost_by("State", "City", "Year")),
        "payer_share": store.write("ReportPayerShare", cost_by("State", "City", "PayerName")),
        "time_drill": store.write("ReportTimeDrill", cost_by("Year", "Quarter", "Month")),
        "detail": detail,
    }
    found = []
    for name, table in tables.items():
        rows, (total,) = _reconcile(name, table, fact, {"cost": "BaseEncounterCost"}, rows=table is detail)
        found.append((name, rows, total))
    return store.spark.createDataFrame(found, "report string, row_count long, total_cost decimal(28,2)")


def _loaded_store(spark: SparkSession, root: str, warehouse_dir: str | None, as_of: datetime) -> TableStore:
    """The given warehouse, loaded first if it holds no fact."""
    store = TableStore(spark, warehouse_dir or work_dir(spark, "warehouse"))
    if not store.exists("FactEncounter"):
        W.Warehouse.at(spark, root, store.root).load(as_of)
    return store


def publish_encounter_mart(spark: SparkSession, root: str, as_of: datetime = W.DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """One flat table of encounters for dashboards, from the stored fact and dimensions."""
    return publish_mart(_loaded_store(spark, root, warehouse_dir, as_of))


def publish_reports(spark: SparkSession, root: str, as_of: datetime = W.DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the four report tables from the stored warehouse, each reconciled with the fact."""
    return publish_report_tables(_loaded_store(spark, root, warehouse_dir, as_of))


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------


_VALID_COST = "base_cost = '' OR regexp_full_match(base_cost, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"


def _described_sql(table: str, valid: str = "TRUE") -> str:
    return f"""(SELECT * FROM (
        SELECT trim(code, ' ') AS k, description,
               row_number() OVER (PARTITION BY trim(code, ' ') ORDER BY source_file DESC, line_no DESC) AS rn
        FROM {table} WHERE {valid}) WHERE rn = 1)"""


def _member_sql(alias: str, column: str) -> str:
    """An attribute of a joined dimension row, 'Unknown' where none was found."""
    return f"CASE WHEN {alias}.k IS NULL THEN 'Unknown' ELSE {alias}.{column} END"


# The fact joined with one row of each dimension, under short names.
_STAR_SQL = f"""{FACT_SQL},
extracts AS (
    SELECT *, lag(address) OVER (PARTITION BY k ORDER BY extracted_at) IS DISTINCT FROM address AS moved
    FROM (SELECT DISTINCT ON (trim(id, ' '), extracted_at) trim(id, ' ') AS k, * FROM patients WHERE id IS NOT NULL)),
star_patient AS (  -- a version has the attributes of its first extract, but the latest last name
    SELECT v.k, v.first, v.gender, l.last FROM
        (SELECT DISTINCT ON (k) * FROM extracts WHERE moved ORDER BY k, extracted_at DESC) v
        JOIN (SELECT DISTINCT ON (k) * FROM extracts ORDER BY k, extracted_at DESC) l ON v.k = l.k),
star_provider AS (
    SELECT DISTINCT ON (trim(id, ' ')) trim(id, ' ') AS k, name, speciality FROM providers WHERE id IS NOT NULL
    ORDER BY trim(id, ' '), name NULLS FIRST, gender NULLS FIRST, speciality NULLS FIRST, trim(organization, ' ') NULLS FIRST),
{M.ORGANIZATION_SQL},
{M.PAYER_NAMES_SQL},
star AS (
    SELECT fact.*, {_member_sql("p", "first")} AS FirstName, {_member_sql("p", "last")} AS LastName, {_member_sql("p", "gender")} AS Gender,
           CASE WHEN y.pid IS NULL THEN 'Unknown' ELSE y.PayerName END AS PayerName,
           {_member_sql("v", "name")} AS ProviderName, {_member_sql("v", "speciality")} AS Specialty,
           CASE WHEN o.OrgID IS NULL THEN 'Unknown' ELSE o.OrgName END AS OrgName,
           CASE WHEN o.OrgID IS NULL THEN 'Unknown' ELSE o.City END AS City,
           CASE WHEN o.OrgID IS NULL THEN 'Unknown' ELSE o.State END AS State,
           {_member_sql("c", "description")} AS Condition,
           CASE WHEN c.k IS NULL THEN 'Unknown' WHEN contains(lower(c.description), 'covid') THEN 'Yes' ELSE 'No' END AS IsCovidFlag,
           {_member_sql("m", "description")} AS Medication, {_member_sql("r", "description")} AS Procedure
    FROM fact LEFT JOIN star_patient p ON fact.PatientID = p.k LEFT JOIN payer_names y ON fact.PayerID = y.pid
    LEFT JOIN star_provider v ON fact.ProviderID = v.k LEFT JOIN org_attrs o ON fact.OrgID = o.OrgID
    LEFT JOIN {_described_sql("conditions")} c ON fact.ConditionCode = c.k
    LEFT JOIN {_described_sql("medications", _VALID_COST)} m ON fact.MedicationID = m.k
    LEFT JOIN {_described_sql("procedures", _VALID_COST)} r ON fact.ProcedureCode = r.k)"""

PUBLISH_ENCOUNTER_MART_SQL = f"""{_STAR_SQL}
SELECT EncounterID, CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS FullDate, EncounterClass, LastName, Gender,
       PayerName, ProviderName, Specialty, OrgName, City, State, Condition, IsCovidFlag, Medication, Procedure,
       BaseEncounterCost, TotalClaimCost, PayerCoverage, PatientResponsibility
FROM star"""

PUBLISH_REPORTS_SQL = f"""{_STAR_SQL},
tables AS (
    SELECT 'cost_matrix' AS report, sum(BaseEncounterCost) AS cost FROM star GROUP BY State, City, DateKey // 10000
    UNION ALL SELECT 'payer_share', sum(BaseEncounterCost) FROM star GROUP BY State, City, PayerName
    UNION ALL SELECT 'time_drill', sum(BaseEncounterCost) FROM star GROUP BY DateKey // 100
    UNION ALL SELECT 'detail', BaseEncounterCost FROM star)
SELECT report, count(*) AS row_count, sum(cost) AS total_cost FROM tables GROUP BY report"""
