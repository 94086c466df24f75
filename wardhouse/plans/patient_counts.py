"""Distinct patients at every level of place and time, from stored sketches.

Distinct counts can't be added up: a patient seen in two months, or in two hospitals of a city, counts once
in the total. A sketch can: it estimates the number of distinct patients it has seen, and the union of two
sketches counts those that both have seen once. So a small summary answers every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.session import work_dir
from wardhouse.sources import Sources, TableStore

SKETCH_BITS = 13  # 8,192 registers: a standard error of 1.2%, and 8 KB at most
PLACES = {"city": ["State", "City"], "state": ["State"], "all": []}
TIMES = {"month": ["Year", "Quarter", "Month"], "quarter": ["Year", "Quarter"], "year": ["Year"], "all": []}


def patient_sketches(encounters: DataFrame) -> DataFrame:
    """A sketch of the patients of each organization and start month, over clean encounters.

    Encounters without a readable start have a sketch with NULL date parts. Tasks sketch their own rows,
    so an organization of any size costs one sketch per task and month.
    """
    seen = F.hll_sketch_agg("patient", SKETCH_BITS).alias("patients")
    return M.encounter_model(encounters).groupBy("organization", *TIMES["month"]).agg(seen)


def roll_up_patients(sketches: DataFrame, organizations: DataFrame) -> DataFrame:
    """Estimated distinct patients of every place level combined with every time level.

    Sketches are merged to one per city and month first; only these are copied to the higher levels.
    """
    place, time = PLACES["city"], TIMES["month"]
    merged = F.hll_union_agg("patients").alias("patients")
    cities = M.with_organization(sketches, organizations).groupBy(*place, *time).agg(merged)
    levels = [[F.col(c) for c in p + t] for p in PLACES.values() for t in TIMES.values()]
    left_out = lambda c: F.grouping(c) == 1
    place_level = F.when(left_out("State"), "all").when(left_out("City"), "state").otherwise("city")
    time_level = F.when(left_out("Year"), "all").when(left_out("Quarter"), "year").when(left_out("Month"), "quarter").otherwise("month")
    found = cities.groupingSets(levels, *place, *time).agg(merged, place_level.alias("place_level"), time_level.alias("time_level"))
    patients = F.hll_sketch_estimate("patients").cast("double").alias("approx_patients")
    return found.select("place_level", *place, "time_level", *time, patients)


def approx_patients_rollup(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the sketches per organization and month, and answer all levels from what is stored."""
    src, store = Sources(spark, root), TableStore(spark, warehouse_dir or work_dir(spark, "patient-counts"))
    return roll_up_patients(store.write("PatientSketches", patient_sketches(src.encounters)), src.organizations)


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

# The exact numbers, which the estimates are held against.
PATIENTS_ROLLUP_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL, M.ORGANIZATION_SQL)}
SELECT CASE WHEN grouping(State) = 1 THEN 'all' WHEN grouping(City) = 1 THEN 'state' ELSE 'city' END AS place_level, State, City,
       CASE WHEN grouping(Year) = 1 THEN 'all' WHEN grouping(Quarter) = 1 THEN 'year'
            WHEN grouping(Month) = 1 THEN 'quarter' ELSE 'month' END AS time_level, Year, Quarter, Month,
       count(DISTINCT patient) AS patients
FROM enc_org GROUP BY ROLLUP (State, City), ROLLUP (Year, Quarter, Month)"""
