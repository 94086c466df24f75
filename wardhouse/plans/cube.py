"""Cube operations over the encounter model: roll-up, drill-down, slice, dice, pivot and full cube.

Every query aggregates clean, conformed encounters. Grouping sets expand rows only after the
partial aggregate has combined them map-side, so a hot member costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators import olap as O
from wardhouse.operators.profile import union_all
from wardhouse.plans.warehouse import CALENDAR_BACKFILL_FROM, CALENDAR_END, date_rows
from wardhouse.sources import Sources


def _encounters(spark: SparkSession, root: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, root)
    return src, M.encounter_model(src.encounters)


def rollup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Day, month, quarter, year and grand totals down the calendar hierarchy."""
    _, enc = _encounters(spark, root)
    cols = ["Year", "Quarter", "Month", "Day"]
    levels = [("day", cols), ("month", cols[:3]), ("quarter", cols[:2]), ("year", cols[:1]), ("all", [])]
    return O.hierarchy_levels(enc, levels).select("level", *cols, "total_cost", "claim_cost", "encounters")


def rollup_location(spark: SparkSession, root: str) -> DataFrame:
    """Organization, city, state and grand totals; cities keyed by (State, City), orgs by OrgID."""
    src, enc = _encounters(spark, root)
    enc = M.with_organization(enc, src.organizations)
    cols = ["State", "City", "OrgID", "OrgName"]
    levels = [("org", cols), ("city", ["State", "City"]), ("state", ["State"]), ("all", [])]
    return O.hierarchy_levels(enc, levels).select("level", *cols, "total_cost", "claim_cost", "encounters")


def drill_down_month(spark: SparkSession, root: str, year: int = 2018, quarter: int = 1, month: int = 1) -> DataFrame:
    """Drill from one month of one year to its days; days without encounters are absent."""
    _, enc = _encounters(spark, root)
    return O.drill_down(enc, {"Year": year, "Quarter": quarter, "Month": month}, ["Day"])


def slice_payer(spark: SparkSession, root: str, payer_name: str = "Medicaid") -> DataFrame:
    """Slice the cube to one payer (exact name) and show its measures by start year."""
    src, enc = _encounters(spark, root)
    return O.slice_cube(M.with_payer_name(enc, src.payers), "PayerName", payer_name, ["Year"])


def encounter_covid_flags(conditions: DataFrame) -> DataFrame:
    """Flag of each encounter's chosen condition (earliest start, then lowest code)."""
    chosen = M.first_clinical_line(conditions, "start", ["code", "description"])
    return chosen.select("encounter", C.covid_flag("description").alias("IsCovidFlag"))


def dice_payer_covid(spark: SparkSession, root: str, payer_name: str = "Medicaid", flag: str = "Yes") -> DataFrame:
    """Dice by payer and COVID flag of the chosen condition: one row of measures."""
    src, enc = _encounters(spark, root)
    enc = M.with_payer_name(enc, src.payers)
    flags = encounter_covid_flags(src.conditions)
    flagged = enc.join(flags, enc["id"] == flags["encounter"], "left")
    return O.dice_cube(flagged, {"PayerName": [payer_name], "IsCovidFlag": [flag]}, [])


def pivot_payer_year(spark: SparkSession, root: str, years: tuple[int, ...] = (2018, 2019, 2020)) -> DataFrame:
    """Total cost with payers on rows and start years as columns (earlier years and unknown apart).

    The year buckets are fixed up front, so the pivot needs no extra job to find its columns.
    """
    src, enc = _encounters(spark, root)
    enc = M.with_payer_name(enc, src.payers)
    bucket = F.when(F.col("Year").isNull(), "unknown").when(F.col("Year") < min(years), "earlier")
    for y in years:
        bucket = bucket.when(F.col("Year") == y, f"y{y}")
    names = ["earlier", *[f"y{y}" for y in years], "unknown"]
    return O.pivot_cube(enc, ["PayerName"], bucket, names, lambda: F.sum("BaseEncounterCost"))


def cube_payer_class_year(spark: SparkSession, root: str) -> DataFrame:
    """Full cube over payer, encounter class and year: every combination of levels and All."""
    src, enc = _encounters(spark, root)
    cols = ["PayerName", "EncounterClass", "Year"]
    out = O.cube_attributes(M.with_payer_name(enc, src.payers), cols)
    return out.select("grouping_id", *cols, "total_cost", "claim_cost", "encounters")


def member_key(parts: list[str]) -> Column:
    """The parts joined with '|'; NULL when one is NULL or there are none."""
    text = [F.col(part).cast("string") for part in parts] or [F.lit(None).cast("string")]
    return reduce(lambda key, part: F.concat(key, F.lit("|"), part), text)


def dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of the calendar, location and payer attributes with key, name and parent.

    Keys join their parts with '|'. Every attribute also has the member Unknown, without keys.
    """
    src = Sources(spark, root)
    days = date_rows(spark, CALENDAR_BACKFILL_FROM, CALENDAR_END)
    places = src.organizations.where("state is not null")
    organizations = M.organization_attributes(src.organizations)
    levels = [
        ("Year", days, ["Year"], "Year", []),
        ("Quarter", days, ["Year", "Quarter"], "Quarter", ["Year"]),
        ("Month", days, ["Year", "Quarter", "Month"], "Month", ["Year", "Quarter"]),
        ("Day", days, ["Year", "Month", "Day"], "Day", ["Year", "Quarter", "Month"]),
        ("State", places, ["state"], "state", []),
        ("City", places.where("city is not null"), ["state", "city"], "city", ["state"]),
        ("Org Name", organizations, ["OrgID"], "OrgName", ["State", "City"]),
        ("Payer Name", M.payer_names(src.payers).where("_payer_id is not null"), ["_payer_id"], "PayerName", []),
    ]
    members = []
    for attribute, dim, keys, name, parent in levels:
        named = dim.select(member_key(keys).alias("member_key"), F.col(name).cast("string").alias("member_name"), member_key(parent).alias("parent_key"))
        members.append(O.dimension_members(named, named.columns).select(F.lit(attribute).alias("attribute"), "*"))
    unknown = spark.createDataFrame([(level[0], None, O.UNKNOWN, None) for level in levels], "attribute string, member_key string, member_name string, parent_key string")
    return union_all([*members, unknown])


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

_ENC = M.with_ctes(M.ENCOUNTER_MODEL_SQL)
_ENC_PAYER = M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.PAYER_NAME_SQL)
_ENC_ORG = M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.ORGANIZATION_SQL)
_MEASURES_SQL = "sum(BaseEncounterCost) AS total_cost, sum(TotalClaimCost) AS claim_cost, count(*) AS encounters"

ROLLUP_CALENDAR_SQL = f"""{_ENC}
SELECT CASE grouping(Year, Quarter, Month, Day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter'
            WHEN 7 THEN 'year' ELSE 'all' END AS level,
       Year, Quarter, Month, Day, {_MEASURES_SQL}
FROM enc GROUP BY ROLLUP (Year, Quarter, Month, Day)"""

ROLLUP_LOCATION_SQL = f"""{_ENC_ORG}
SELECT CASE grouping(State, City, OrgID, OrgName) WHEN 0 THEN 'org' WHEN 3 THEN 'city' WHEN 7 THEN 'state'
            ELSE 'all' END AS level,
       State, City, OrgID, OrgName, {_MEASURES_SQL}
FROM enc_org GROUP BY GROUPING SETS ((State, City, OrgID, OrgName), (State, City), (State), ())"""

DRILL_DOWN_MONTH_SQL = f"""{_ENC}
SELECT Day, {_MEASURES_SQL} FROM enc WHERE Year = 2018 AND Quarter = 1 AND Month = 1 GROUP BY Day"""

SLICE_PAYER_SQL = f"""{_ENC_PAYER}
SELECT Year, {_MEASURES_SQL} FROM enc_payer WHERE PayerName = 'Medicaid' GROUP BY Year"""

DICE_PAYER_COVID_SQL = f"""{_ENC_PAYER},
chosen AS (
    SELECT encounter, description FROM (
        SELECT trim(encounter, ' ') AS encounter, description,
               row_number() OVER (
                   PARTITION BY trim(encounter, ' ')
                   ORDER BY try_strptime(start, '%Y-%m-%d') IS NULL, try_strptime(start, '%Y-%m-%d'),
                            trim(code, ' '), description) AS rn
        FROM conditions WHERE encounter IS NOT NULL) WHERE rn = 1)
SELECT {_MEASURES_SQL}
FROM enc_payer JOIN chosen ON enc_payer.id = chosen.encounter
WHERE PayerName = 'Medicaid' AND contains(lower(chosen.description), 'covid')"""

PIVOT_PAYER_YEAR_SQL = f"""{_ENC_PAYER}
SELECT PayerName,
       sum(BaseEncounterCost) FILTER (WHERE Year < 2018) AS earlier,
       sum(BaseEncounterCost) FILTER (WHERE Year = 2018) AS y2018,
       sum(BaseEncounterCost) FILTER (WHERE Year = 2019) AS y2019,
       sum(BaseEncounterCost) FILTER (WHERE Year = 2020) AS y2020,
       sum(BaseEncounterCost) FILTER (WHERE Year IS NULL) AS unknown
FROM enc_payer GROUP BY PayerName"""

CUBE_PAYER_CLASS_YEAR_SQL = f"""{_ENC_PAYER}
SELECT CAST(grouping(PayerName, EncounterClass, Year) AS INTEGER) AS grouping_id,
       PayerName, EncounterClass, Year, {_MEASURES_SQL}
FROM enc_payer GROUP BY CUBE (PayerName, EncounterClass, Year)"""

DIMENSION_MEMBERS_SQL = f"""{M.with_ctes(M.PAYER_NAMES_SQL)},
d AS (SELECT unnest(generate_series(TIMESTAMP '1900-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY)) AS t),
days AS (SELECT CAST(year(t) AS VARCHAR) AS y, CAST(quarter(t) AS VARCHAR) AS q, CAST(month(t) AS VARCHAR) AS m,
                CAST(day(t) AS VARCHAR) AS d FROM d),
members AS (
    SELECT 'Year' AS attribute, y AS member_key, y AS member_name, NULL AS parent_key FROM days
    UNION SELECT 'Quarter', y || '|' || q, q, y FROM days
    UNION SELECT 'Month', y || '|' || q || '|' || m, m, y || '|' || q FROM days
    UNION SELECT 'Day', y || '|' || m || '|' || d, d, y || '|' || q || '|' || m FROM days
    UNION SELECT 'State', state, state, NULL FROM organizations WHERE state IS NOT NULL
    UNION SELECT 'City', state || '|' || city, city, state FROM organizations WHERE state IS NOT NULL AND city IS NOT NULL
    UNION SELECT 'Org Name', trim(id, ' '), name, state || '|' || city FROM organizations WHERE id IS NOT NULL
    UNION SELECT 'Payer Name', pid, PayerName, NULL FROM payer_names WHERE pid IS NOT NULL)
SELECT * FROM members UNION ALL SELECT DISTINCT attribute, NULL, 'Unknown', NULL FROM members"""
