"""Type 2 maintenance of the patient dimension: address changes add versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.operators.keys import assign_surrogate_keys, current_max_key
from wardhouse.operators.merge import as_of_literal

# Source column of each dimension attribute.
PATIENT_ATTRIBUTES = {
    "SSN": "ssn",
    "FirstName": "first",
    "LastName": "last",
    "Gender": "gender",
    "Race": "race",
    "Ethnicity": "ethnicity",
    "BirthPlace": "birthplace",
    "Address": "address",
    "City": "city",
    "State": "state",
    "Zip": "zip",
}

PATIENT_SCHEMA = T.StructType(
    [T.StructField("PatientSK", T.LongType()), T.StructField("PatientID", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in PATIENT_ATTRIBUTES]
    + [
        T.StructField("StartDate", T.TimestampNTZType()),
        T.StructField("EndDate", T.TimestampNTZType()),
        T.StructField("IsCurrent", T.BooleanType()),
    ]
)

ATTRS = list(PATIENT_ATTRIBUTES)
COLUMNS = [f.name for f in PATIENT_SCHEMA.fields]


def extract_rows(extract: DataFrame) -> DataFrame:
    """One row per trimmed patient id of one extract, as dimension attributes (copies collapse)."""
    rows = extract.select(
        F.trim("id").alias("PatientID"), *[F.col(src).alias(attr) for attr, src in PATIENT_ATTRIBUTES.items()]
    ).where(F.col("PatientID").isNotNull())
    return rows.dropDuplicates(["PatientID"])


def apply_patient_extract(dim: DataFrame | None, extract: DataFrame, as_of: datetime) -> DataFrame:
    """Apply one full patient extract, taken at ``as_of``, to the Type 2 dimension.

    * A new patient opens a version [as_of, NULL) with the extract's attributes.
    * A current version whose Address differs (NULL-safe, exact text) is closed at as_of and a new
      version opens with the extract's attributes; the closed version keeps its old LastName.
    * A changed LastName alone overwrites the current version, with no new version.
    * Other changes alone are ignored, and patients missing from the extract stay current.
    """
    spark = extract.sparkSession
    if dim is None:
        dim = spark.createDataFrame([], PATIENT_SCHEMA)
    src = extract_rows(extract).select("PatientID", *[F.col(a).alias(f"_new_{a}") for a in ATTRS])
    current = dim.where(F.col("IsCurrent"))
    history = dim.where(~F.col("IsCurrent"))
    return _apply(dim, history, current, src, as_of)


def _apply(dim: DataFrame, history: DataFrame, current: DataFrame, src: DataFrame, as_of: datetime) -> DataFrame:
    marked = src.withColumn("_present", F.lit(True))
    joined = current.join(marked, "PatientID", "full")
    present = F.coalesce(F.col("_present"), F.lit(False))
    has_current = F.col("PatientSK").isNotNull()
    moved = has_current & present & ~F.col("Address").eqNullSafe(F.col("_new_Address"))
    stay = has_current & ~moved
    when = as_of_literal(as_of)

    # Current versions that stay current: LastName follows the extract when the patient is in it.
    kept = joined.where(stay).select(
        "PatientSK",
        "PatientID",
        *[
            (F.when(present, F.col("_new_LastName")).otherwise(F.col("LastName")) if a == "LastName" else F.col(a)).alias(a)
            for a in ATTRS
        ],
        "StartDate",
        "EndDate",
        "IsCurrent",
    )
    closed = joined.where(moved).select(
        "PatientSK", "PatientID", *ATTRS, "StartDate", when.alias("EndDate"), F.lit(False).alias("IsCurrent")
    )
    opened = joined.where(moved | (~has_current & present)).select(
        "PatientID",
        *[F.col(f"_new_{a}").alias(a) for a in ATTRS],
        when.alias("StartDate"),
        F.lit(None).cast("timestamp_ntz").alias("EndDate"),
        F.lit(True).alias("IsCurrent"),
    )
    keys = assign_surrogate_keys(opened, ["PatientID"], "PatientSK", current_max_key(dim, "PatientSK"))
    opened = opened.join(keys, "PatientID").select(*COLUMNS)
    return history.select(*COLUMNS).unionByName(kept).unionByName(closed).unionByName(opened)


def build_patient_history(extracts: DataFrame) -> DataFrame:
    """The whole Type 2 history from a set of extracts at once, for an empty dimension.

    Gives the same versions as applying the extracts one by one in time order: each patient's
    rows (one per extract, copies collapsed) are ordered by extract time, a new version starts at
    the first row and wherever the address differs from the previous row, a version takes its
    attributes from its first row and its last name from its last row, and ends where the next
    version starts. The windows are per patient and hold one row per extract, so no group grows
    with the data.
    """
    rows = extract_rows_by_time(extracts)
    by_time = Window.partitionBy("PatientID").orderBy("extracted_at")
    previous = F.lag("Address").over(by_time)
    first = F.row_number().over(by_time) == 1
    starts = rows.withColumn("_new", first | ~F.col("Address").eqNullSafe(previous))
    numbered = starts.withColumn("_version", F.sum(F.col("_new").cast("int")).over(by_time))
    opened = F.min_by(F.struct(*[F.col(a) for a in ATTRS if a != "LastName"]), "extracted_at")
    versions = numbered.groupBy("PatientID", "_version").agg(
        F.min("extracted_at").alias("StartDate"),
        opened.alias("_first"),
        F.max_by("LastName", "extracted_at").alias("LastName"),
    )
    by_version = Window.partitionBy("PatientID").orderBy("_version")
    history = versions.withColumn("EndDate", F.lead("StartDate").over(by_version)).withColumn(
        "IsCurrent", F.col("EndDate").isNull()
    )
    history = history.select(
        "PatientID",
        *[(F.col("LastName") if a == "LastName" else F.col(f"_first.{a}")).alias(a) for a in ATTRS],
        "StartDate",
        "EndDate",
        "IsCurrent",
    ).checkpoint()
    keys = assign_surrogate_keys(history, ["PatientID", "StartDate"], "PatientSK", 0)
    return history.join(keys, ["PatientID", "StartDate"]).select(*COLUMNS)


def extract_rows_by_time(extracts: DataFrame) -> DataFrame:
    """One row per trimmed patient id and extract time, as dimension attributes."""
    rows = extracts.select(
        F.trim("id").alias("PatientID"),
        F.col("extracted_at"),
        *[F.col(src).alias(attr) for attr, src in PATIENT_ATTRIBUTES.items()],
    ).where(F.col("PatientID").isNotNull() & F.col("extracted_at").isNotNull())
    return rows.dropDuplicates(["PatientID", "extracted_at"])
