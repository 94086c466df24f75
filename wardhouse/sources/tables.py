"""Source tables: declared schemas and readers.

Sources arrive as Parquet tables named after the source (``<root>/<name>.parquet``), a file or a
folder of part files. Database extracts keep SQL NULLs; file-born tables hold every field as text
(an empty field is ``""``) plus ``source_file`` and ``line_no``, which fix the order in which the
last line wins: files in name order, then line order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()


def _fields(spec: str) -> T.StructType:
    kinds = {
        "s": _S,
        "d": _D,
        "i": T.IntegerType(),
        "l": T.LongType(),
        "date": T.DateType(),
        "ts": T.TimestampNTZType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.strip().split(":")
        out.append(T.StructField(name, kinds[kind], True))
    return T.StructType(out)


_FILE_POSITION = "source_file:s, line_no:l"

# Declared schemas of the eight sources and the completion feed, column for column.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "organizations": _fields(
        "id:s, name:s, address:s, city:s, state:s, zip:s, lat:d, lon:d, phone:s, revenue:d, utilization:i"
    ),
    "providers": _fields(
        "id:s, organization:s, name:s, gender:s, speciality:s, address:s, city:s, state:s, zip:s,"
        " lat:d, lon:d, utilization:i"
    ),
    "patients": _fields(
        "id:s, birthdate:date, deathdate:date, ssn:s, drivers:s, passport:s, prefix:s, first:s, last:s,"
        " suffix:s, maiden:s, marital:s, race:s, ethnicity:s, gender:s, birthplace:s, address:s, city:s,"
        " state:s, county:s, zip:s, lat:d, lon:d, healthcare_expenses:d, healthcare_coverage:d,"
        " extracted_at:ts"
    ),
    "payers": _fields(
        "id:s, name:s, address:s, city:s, state_headquartered:s, zip:s, phone:s, amount_covered:s,"
        " amount_uncovered:s, revenue:s, covered_encounters:s, uncovered_encounters:s,"
        " covered_medications:s, uncovered_medications:s, covered_procedures:s, uncovered_procedures:s,"
        " covered_immunizations:s, uncovered_immunizations:s, unique_customers:s, qols_avg:s,"
        " member_months:s, " + _FILE_POSITION
    ),
    "conditions": _fields("start:s, stop:s, patient:s, encounter:s, code:s, description:s, " + _FILE_POSITION),
    "encounters": _fields(
        "id:s, start:s, stop:s, patient:s, organization:s, provider:s, payer:s, encounterclass:s, code:s,"
        " description:s, base_encounter_cost:d, total_claim_cost:d, payer_coverage:d, reasoncode:s,"
        " reasondescription:s"
    ),
    "medications": _fields(
        "start:s, stop:s, patient:s, payer:s, encounter:s, code:s, description:s, base_cost:s,"
        " payer_coverage:s, dispenses:s, totalcost:s, reasoncode:s, reasondescription:s, " + _FILE_POSITION
    ),
    "procedures": _fields(
        "date:s, patient:s, encounter:s, code:s, description:s, base_cost:s, reasoncode:s,"
        " reasondescription:s, " + _FILE_POSITION
    ),
    "completions": _fields("txn_id:s, accm_txn_complete_time:s, " + _FILE_POSITION),
}

# Staging load order: database extracts and files, as the nightly load runs them.
STAGING_ORDER = (
    "organizations",
    "providers",
    "patients",
    "payers",
    "conditions",
    "encounters",
    "medications",
    "procedures",
)

SOURCE_TABLES = STAGING_ORDER + ("completions",)

# Tables whose rows come from delimited files and carry their position.
FILE_TABLES = ("payers", "conditions", "medications", "procedures", "completions")


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one source table; with ``declared`` the fixed schema is imposed (nothing inferred)."""
    reader = spark.read
    if declared and name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(source_path(root, name))


@dataclass
class Sources:
    """Lazy handle on the source tables under one folder; each table is read on first use."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
