"""Loading the warehouse: staging, seven dimensions, the calendar and the accumulating fact.

Every table lives in a :class:`TableStore` folder and each step writes a new version, so a load
that stops half way can simply be run again: dimension merges, the patient history, the calendar
and the fact are all idempotent, and a rerun reproduces the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import conflicting_keys, last_row_wins, trim_keys
from wardhouse.operators.keys import assign_surrogate_keys, current_max_key
from wardhouse.operators.merge import as_of_literal, type1_merge
from wardhouse.operators.scd2 import apply_patient_extract, build_patient_history
from wardhouse.session import work_dir
from wardhouse.sources import SOURCE_SCHEMAS, STAGING_ORDER, Sources, TableStore

DEFAULT_AS_OF = datetime(2018, 1, 1, 0, 0)

DIMENSIONS = (
    "DimCondition",
    "DimMedication",
    "DimProcedures",
    "DimPayer",
    "DimOrganization",
    "DimProvider",
    "DimPatient",
    "DimDate",
)
WAREHOUSE_TABLES = ("FactEncounter",) + tuple(sorted(DIMENSIONS, key=lambda t: (t != "DimDate", t)))

# Calendar bounds: the base range and the backfill that reaches back to 1900.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)
CALENDAR_BACKFILL_FROM = date(1900, 1, 1)


# -- dimensions -------------------------------------------------------------------------------


def condition_rows(conditions: DataFrame) -> DataFrame:
    """One row per trimmed code from the last line: description as given and its COVID flag."""
    last = last_row_wins(conditions.withColumn("code", F.trim("code")), ["code"], ["description"])
    return last.where(F.col("code").isNotNull()).select(
        F.col("code").alias("ConditionCode"),
        F.col("description").alias("Description"),
        C.covid_flag("description").alias("IsCovidFlag"),
    )


def priced_rows(lines: DataFrame, key_name: str) -> tuple[DataFrame, DataFrame]:
    """Last valid line per trimmed code with its base cost; lines with a bad base_cost apart.

    Returns (rows, quarantined lines). Empty base_cost reads as 0.
    """
    valid = C.is_decimal_text("base_cost")
    quarantined = lines.where(~valid)
    good = lines.where(valid).withColumn("code", F.trim("code"))
    last = last_row_wins(good, ["code"], ["description", "base_cost"])
    rows = last.where(F.col("code").isNotNull()).select(
        F.col("code").alias(key_name),
        F.col("description").alias("Description"),
        C.money_text("base_cost").alias("BaseCost"),
    )
    return rows, quarantined


def payer_rows(payers: DataFrame) -> DataFrame:
    last = last_row_wins(
        trim_keys(payers, "id"), ["id"], ["name", "address", "city", "state_headquartered", "zip", "phone"]
    )
    return last.where(F.col("id").isNotNull()).select(
        F.col("id").alias("PayerID"),
        F.col("name").alias("PayerName"),
        F.col("address").alias("Address"),
        F.col("city").alias("City"),
        F.col("state_headquartered").alias("State"),
        F.col("zip").alias("Zip"),
        F.col("phone").alias("Phone"),
    )


def organization_rows(organizations: DataFrame) -> DataFrame:
    """One row per trimmed id; repeated rows collapse (the smallest row wins if they differ)."""
    orgs = trim_keys(organizations, "id").where(F.col("id").isNotNull())
    picked = orgs.groupBy("id").agg(F.min(F.struct("name", "address", "city", "state", "zip", "phone")).alias("_o"))
    return picked.select(
        F.col("id").alias("OrgID"),
        F.col("_o.name").alias("OrgName"),
        F.col("_o.address").alias("Address"),
        F.col("_o.city").alias("City"),
        F.col("_o.state").alias("State"),
        F.col("_o.zip").alias("Zip"),
        F.col("_o.phone").alias("Phone"),
    )


def provider_rows(providers: DataFrame, org_dim: DataFrame) -> DataFrame:
    """One row per trimmed id, with the organization resolved to its OrgID and OrgKey."""
    provs = trim_keys(providers, "id", "organization").where(F.col("id").isNotNull())
    picked = provs.groupBy("id").agg(F.min(F.struct("name", "gender", "speciality", "organization")).alias("_p"))
    orgs = org_dim.select(F.col("OrgID").alias("_org"), F.col("OrgSK").alias("OrgKey"))
    return picked.join(orgs, F.col("_p.organization") == F.col("_org"), "left").select(
        F.col("id").alias("ProviderID"),
        F.col("_p.name").alias("ProviderName"),
        F.col("_p.gender").alias("Gender"),
        F.col("_p.speciality").alias("Specialty"),
        F.col("_org").alias("OrgID"),
        F.col("OrgKey").cast("long"),
    )


def _merge(store: TableStore, table: str, rows: DataFrame, key: str, sk: str, as_of: datetime) -> DataFrame:
    attrs = [c for c in rows.columns if c != key]
    merged = type1_merge(store.read(table), rows, key, sk, attrs, as_of)
    return store.write(table, merged)


def load_condition_dim(store: TableStore, conditions: DataFrame, as_of: datetime) -> DataFrame:
    return _merge(store, "DimCondition", condition_rows(conditions), "ConditionCode", "ConditionSK", as_of)


def load_medication_dim(store: TableStore, medications: DataFrame, as_of: datetime) -> DataFrame:
    rows, bad = priced_rows(medications, "MedicationID")
    store.write("quarantine_medications", bad)
    return _merge(store, "DimMedication", rows, "MedicationID", "MedicationSK", as_of)


def load_procedure_dim(store: TableStore, procedures: DataFrame, as_of: datetime) -> DataFrame:
    rows, bad = priced_rows(procedures, "ProcedureCode")
    store.write("quarantine_procedures", bad)
    return _merge(store, "DimProcedures", rows, "ProcedureCode", "ProcedureSK", as_of)


def load_payer_dim(store: TableStore, payers: DataFrame, as_of: datetime) -> DataFrame:
    return _merge(store, "DimPayer", payer_rows(payers), "PayerID", "PayerSK", as_of)


def load_organization_dim(store: TableStore, organizations: DataFrame, as_of: datetime) -> DataFrame:
    return _merge(store, "DimOrganization", organization_rows(organizations), "OrgID", "OrgSK", as_of)


def load_provider_dim(store: TableStore, providers: DataFrame, as_of: datetime) -> DataFrame:
    org_dim = store.read("DimOrganization")
    if org_dim is None:
        raise RuntimeError("load the organization dimension before the provider dimension")
    return _merge(store, "DimProvider", provider_rows(providers, org_dim), "ProviderID", "ProviderSK", as_of)


def load_patient_dim(store: TableStore, patients: DataFrame) -> DataFrame:
    """Apply each monthly extract in extracted_at order, each as one load at that time.

    An empty dimension takes the whole history in one set-based pass. Otherwise extracts at or
    before the newest version start already in the dimension were applied before and are
    skipped, so a rerun or a restart adds nothing, and later extracts are applied one by one (the
    extract times are a handful of values, one per monthly extract); each step is checkpointed
    to keep the lineage short.
    """
    dim = store.read("DimPatient")
    if dim is None or not dim.take(1):
        # An empty dimension takes the whole history in one set-based pass.
        return store.write("DimPatient", build_patient_history(patients))
    applied = dim.agg(F.max("StartDate")).first()[0]
    times = [r[0] for r in patients.select("extracted_at").distinct().orderBy("extracted_at").collect() if r[0] is not None]
    pending = [t for t in times if t > applied]
    for t in pending:
        dim = apply_patient_extract(dim, patients.where(F.col("extracted_at") == as_of_literal(t)), t)
        # Versions of one patient stay together; the union of kept, closed and new versions is
        # re-partitioned so partition counts do not grow with every extract.
        dim = dim.repartition("PatientID").checkpoint()
    return store.write("DimPatient", dim)


def date_rows(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One calendar row per day from start to end inclusive (DateKey yyyyMMdd)."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("FullDate")).select(
        C.date_key("FullDate").alias("DateKey"),
        "FullDate",
        F.year("FullDate").alias("Year"),
        F.quarter("FullDate").alias("Quarter"),
        F.month("FullDate").alias("Month"),
        F.date_format("FullDate", "MMMM").alias("MonthName"),
        F.dayofmonth("FullDate").alias("Day"),
        F.date_format("FullDate", "EEEE").alias("DayName"),
        F.dayofweek("FullDate").isin(1, 7).alias("IsWeekend"),
    )


def load_date_dim(store: TableStore, spark: SparkSession) -> DataFrame:
    """The calendar: 2010-2030, backfilled to 1900; days already present are not added again."""
    current = store.read("DimDate")
    wanted = date_rows(spark, CALENDAR_START, CALENDAR_END).unionByName(
        date_rows(spark, CALENDAR_BACKFILL_FROM, date(CALENDAR_START.year - 1, 12, 31))
    )
    if current is None:
        return store.write("DimDate", wanted)
    missing = wanted.join(current.select("DateKey"), "DateKey", "left_anti")
    return store.write("DimDate", current.unionByName(missing))


# -- the encounter fact -----------------------------------------------------------------------

FACT_COLUMNS = [
    "EncounterSK",
    "EncounterID",
    "PatientKey",
    "PayerKey",
    "ProviderKey",
    "OrgKey",
    "ConditionKey",
    "MedicationKey",
    "ProcedureKey",
    "CalendarKey",
    "DateKey",
    "PatientID",
    "PayerID",
    "ProviderID",
    "OrgID",
    "ConditionCode",
    "MedicationID",
    "ProcedureCode",
    "EncounterClass",
    "BaseEncounterCost",
    "TotalClaimCost",
    "PayerCoverage",
    "PatientResponsibility",
    "Enc_Duration_Hours",
    "accm_txn_create_time",
    "accm_txn_complete_time",
    "txn_process_time_hours",
    "EncounterYear",
]

# Its keys that are text.
TEXT_KEYS = ("EncounterID", "PatientID", "PayerID", "ProviderID", "OrgID")


def clinical_lines(conditions: DataFrame, medications: DataFrame, procedures: DataFrame, pack: bool = False) -> list[DataFrame]:
    """Per encounter, the chosen condition, medication and procedure code (earliest, then lowest).

    Each is one map-side combined aggregate per clinical table, keyed by encounter, packed with ``pack``.
    """
    return [
        M.first_clinical_line(conditions, "start", ["code"], pack).withColumnRenamed("code", "ConditionCode"),
        M.first_clinical_line(medications, "start", ["code"], pack).withColumnRenamed("code", "MedicationID"),
        M.first_clinical_line(procedures, "date", ["code"], pack).withColumnRenamed("code", "ProcedureCode"),
    ]


def attach_lines(enc: DataFrame, lines: list[DataFrame]) -> DataFrame:
    """Left-join the chosen clinical codes onto encounters by EncounterID; never adds rows."""
    for part in lines:
        enc = enc.join(part.withColumnRenamed("encounter", "EncounterID"), "EncounterID", "left")
    return enc


def clinical_keys(encounter_ids: DataFrame, conditions: DataFrame, medications: DataFrame, procedures: DataFrame) -> DataFrame:
    """One condition, medication and procedure code per encounter id (earliest date, lowest code)."""
    return attach_lines(encounter_ids, clinical_lines(conditions, medications, procedures))


def _lookup(
    df: DataFrame, dim: DataFrame, left: str, right: str, sk: str, sk_name: str, bk_name: str | None = None
) -> DataFrame:
    """Resolve a business key through a dimension: its surrogate key and, if named, the matched key.

    A left join on a key the dimension holds once, so it never adds rows; AQE broadcasts the
    dimension once it has measured it as small, and splits the hot organization's partition.
    """
    d = dim.select(F.col(right).alias("_bk"), F.col(sk).alias(sk_name))
    joined = df.join(d, F.col(left) == F.col("_bk"), "left")
    if bk_name:
        joined = joined.withColumn(bk_name, F.col("_bk"))
    return joined.drop("_bk")


# Dimensions that grow with the encounters: the encounter's column, the dimension's key and surrogate
# key, and the names that the fact gives to both.
MEMBERS = {
    "DimPatient": ("patient", "PatientID", "PatientSK", "PatientKey"),
    "DimProvider": ("provider", "ProviderID", "ProviderSK", "ProviderKey"),
    "DimOrganization": ("organization", "OrgID", "OrgSK", "OrgKey"),
}


def member_keys(encounters: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The surrogate keys of each encounter's patient, provider and organization, by packed EncounterID.

    These dimensions can be too large to copy to every task, and then each lookup moves all rows. So only
    packed keys are looked up here, and the rest of an encounter stays where it is. Rows that repeat an id
    are merged; what an id with conflicting rows gets means nothing.
    """
    rows = encounters.select(*[C.packed_key(F.trim(c)).alias(c) for c in ("id", *[column for column, *_ in MEMBERS.values()])]).where("id is not null")
    for name, (column, key, sk, sk_name) in MEMBERS.items():
        dim = dims[name].where("IsCurrent") if name == "DimPatient" else dims[name]
        rows = _lookup(rows, dim.withColumn(key, C.packed_key(key)), column, key, sk, sk_name).drop(column)
    names = [sk_name for *_, sk_name in MEMBERS.values()]
    return rows.withColumnRenamed("id", "EncounterID").groupBy("EncounterID").agg(*[F.min(n).alias(n) for n in names])


def fact_rows(src: dict[str, DataFrame], dims: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """Fact rows for every clean encounter, keyed through all eight dimensions (no EncounterSK).

    Cleaning leaves the encounters hash-partitioned by packed id. What is joined on that id, the chosen
    clinical codes and the keys of large dimensions, needs no further shuffle of the encounters, and so
    EncounterID stays packed for what the caller joins; :func:`readable` ends that. The other dimensions
    are small, and so is the calendar, whose size is fixed.
    """
    enc = M.encounter_model(src["encounters"], M.MODEL_KEYS).withColumnRenamed("id", "EncounterID")
    enc = attach_lines(enc, clinical_lines(src["conditions"], src["medications"], src["procedures"], pack=True))
    enc = enc.join(member_keys(src["encounters"], dims), "EncounterID", "left")
    enc = enc.withColumns({key: F.when(F.col(sk_name).isNotNull(), F.col(column)) for column, key, _, sk_name in MEMBERS.values()})
    enc = _lookup(enc, dims["DimPayer"], "payer", "PayerID", "PayerSK", "PayerKey", "PayerID")
    enc = _lookup(enc, dims["DimCondition"], "ConditionCode", "ConditionCode", "ConditionSK", "ConditionKey")
    enc = _lookup(enc, dims["DimMedication"], "MedicationID", "MedicationID", "MedicationSK", "MedicationKey")
    enc = _lookup(enc, dims["DimProcedures"], "ProcedureCode", "ProcedureCode", "ProcedureSK", "ProcedureKey")
    enc = _lookup(enc, F.broadcast(dims["DimDate"]), "DateKey", "DateKey", "DateKey", "CalendarKey")
    return enc.withColumns(
        {
            "accm_txn_create_time": as_of_literal(as_of),
            "accm_txn_complete_time": F.lit(None).cast("timestamp_ntz"),
            "txn_process_time_hours": F.lit(None).cast("int"),
            "EncounterYear": F.year("start_time"),
        }
    )


def by_packed_id(table: DataFrame) -> DataFrame:
    """The table with its EncounterID packed, to be joined with :func:`fact_rows`."""
    return table.withColumn("EncounterID", C.packed_key("EncounterID"))


def readable(rows: DataFrame) -> DataFrame:
    """Finished fact rows: EncounterID as text, and the columns in the fact's order."""
    return rows.withColumn("EncounterID", C.unpacked_key("EncounterID")).select(*FACT_COLUMNS)


def load_fact(store: TableStore, src: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """Append new clean encounters to the fact; ids already loaded are skipped, so reruns add none.

    Conflicting ids are written to quarantine, and so are visits on days outside the calendar, which
    stay in the fact without a ``CalendarKey``. New rows get EncounterSK after the current maximum in
    ascending id order. The fact is partitioned by the encounter's start year, and only years that
    get new rows are written.
    """
    dims = {name: store.read(name) for name in DIMENSIONS}
    missing = [name for name, df in dims.items() if df is None]
    if missing:
        raise RuntimeError(f"load the dimensions first: {', '.join(missing)}")
    store.write("quarantine_encounters", conflicting_keys(src["encounters"], "id"))
    current = store.read("FactEncounter")
    # New ids are numbered on their own, with no more than their day: the wide rows are then built and written in one pass.
    start = C.event_time("start")
    ids = M.clean_encounters(src["encounters"], ["id", "start"], ("id",)).select(
        F.col("id").alias("EncounterID"), C.date_key(start).alias("DateKey"), F.year(start).alias("EncounterYear")
    )
    if current is not None:
        ids = ids.join(by_packed_id(current.select("EncounterID")), "EncounterID", "left_anti")
    ids = ids.withColumn("EncounterID", C.unpacked_key("EncounterID"))  # keys follow the order of the text
    keys = assign_surrogate_keys(ids, ["EncounterID"], "EncounterSK", current_max_key(current, "EncounterSK"), whole_rows=True)
    outside = keys.where("DateKey is not null").join(F.broadcast(dims["DimDate"].select("DateKey")), "DateKey", "left_anti")
    store.write("quarantine_dates", outside.select("EncounterID", "DateKey"))
    new = readable(fact_rows(src, dims, as_of).join(by_packed_id(keys.select("EncounterID", "EncounterSK")), "EncounterID"))
    if current is None:
        return store.write("FactEncounter", new, partition_by=["EncounterYear"])
    return store.replace_partitions("FactEncounter", lambda stored: stored.select(*FACT_COLUMNS).unionByName(new), "EncounterYear", partition_values(keys), keeps_rows=True)


def partition_values(fact: DataFrame) -> list[int | None]:
    """The start years that occur in fact rows, a handful of values."""
    return [r[0] for r in fact.select("EncounterYear").distinct().collect()]


# -- completions ------------------------------------------------------------------------------


def completion_winners(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per trimmed txn_id the last valid feed line (file name, then line), and the bad lines.

    Returns (winners with txn_id and complete_time, quarantined lines).
    """
    parsed = feed.withColumn("_time", C.feed_time("accm_txn_complete_time"))
    bad = parsed.where(F.col("_time").isNull()).drop("_time")
    good = parsed.where(F.col("_time").isNotNull()).withColumn("txn_id", F.trim("txn_id"))
    winners = last_row_wins(good, ["txn_id"], ["_time"]).withColumnRenamed("_time", "complete_time")
    return winners, bad


def apply_completions(fact: DataFrame, winners: DataFrame) -> DataFrame:
    """Set completion time and process hours on matched fact rows; other rows stay as they are.

    The fact's text keys are shuffled packed. An EncounterID that is packed already stays so.
    """
    keys = [c for c, kind in fact.dtypes if c in TEXT_KEYS and kind == "string"] if dict(fact.dtypes)["EncounterID"] == "string" else []
    w = winners.select(C.packed_key("txn_id").alias("EncounterID"), "complete_time")
    joined = fact.withColumns({c: C.packed_key(c) for c in keys}).join(w, "EncounterID", "left")
    hit = F.col("complete_time").isNotNull()
    return joined.withColumns(
        {
            "accm_txn_complete_time": F.when(hit, F.col("complete_time")).otherwise(F.col("accm_txn_complete_time")),
            "txn_process_time_hours": F.when(
                hit, C.hour_boundaries("accm_txn_create_time", "complete_time")
            ).otherwise(F.col("txn_process_time_hours")),
            **{c: C.unpacked_key(c) for c in keys},
        }
    ).select(*fact.columns)


def update_fact_with_feed(store: TableStore, feed: DataFrame) -> DataFrame:
    """Apply a completion feed to the stored fact, writing only the years in which it changes a row."""
    winners, bad = completion_winners(feed)
    store.write("quarantine_completions", bad)
    return complete_fact(store, winners)


def complete_fact(store: TableStore, winners: DataFrame) -> DataFrame:
    """Set completions (txn_id, complete_time) in the stored fact; years that they don't change stay as they are."""
    winners = winners.select("txn_id", "complete_time").checkpoint()
    fact = by_packed_id(store.read("FactEncounter").select("EncounterID", "accm_txn_complete_time", "EncounterYear"))
    changed = fact.join(winners, F.col("EncounterID") == C.packed_key("txn_id")).where(~F.col("complete_time").eqNullSafe(F.col("accm_txn_complete_time")))
    return store.replace_partitions("FactEncounter", lambda rows: apply_completions(rows, winners), "EncounterYear", partition_values(changed), keeps_rows=True)


def derive_feed(fact: DataFrame, days: int = 2, limit: int = 10) -> DataFrame:
    """A small test feed: ``limit`` fact rows with a create time, completed ``days`` days later."""
    return (
        fact.where(F.col("accm_txn_create_time").isNotNull())
        .orderBy("EncounterID")
        .limit(limit)
        .select(
            F.col("EncounterID").alias("txn_id"),
            (F.col("accm_txn_create_time") + F.make_dt_interval(F.lit(days))).alias("accm_txn_complete_time"),
        )
    )


def computed_hours(fact: DataFrame) -> DataFrame:
    """Process hours from the two milestones; NULL while either is missing."""
    return fact.withColumn(
        "txn_process_time_hours", C.hour_boundaries("accm_txn_create_time", "accm_txn_complete_time")
    )


# -- whole loads ------------------------------------------------------------------------------


@dataclass
class Warehouse:
    """A warehouse folder and the sources it loads from."""

    spark: SparkSession
    store: TableStore
    sources: dict[str, DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, root: str, warehouse_dir: str | None = None) -> "Warehouse":
        src = Sources(spark, root)
        tables = {name: src.table(name) for name in SOURCE_SCHEMAS}
        return cls(spark, TableStore(spark, warehouse_dir or work_dir(spark, "warehouse")), tables)

    def load_dimensions(self, as_of: datetime = DEFAULT_AS_OF) -> None:
        s, src = self.store, self.sources
        load_condition_dim(s, src["conditions"], as_of)
        load_medication_dim(s, src["medications"], as_of)
        load_procedure_dim(s, src["procedures"], as_of)
        load_payer_dim(s, src["payers"], as_of)
        load_organization_dim(s, src["organizations"], as_of)
        load_provider_dim(s, src["providers"], as_of)
        load_patient_dim(s, src["patients"])
        load_date_dim(s, self.spark)

    def load(self, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
        self.load_dimensions(as_of)
        return load_fact(self.store, self.sources, as_of)

    def complete(self, feed: DataFrame | None = None) -> DataFrame:
        return update_fact_with_feed(self.store, self.sources["completions"] if feed is None else feed)

    def table(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise RuntimeError(f"{name} has not been loaded")
        return df


def stage(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Replace every staging table by a column-for-column copy of its source (declared schema).

    Rows loaded are counted while each table is written (an observed metric of the write), so
    reporting them costs no second pass over the data.
    """
    from pyspark.sql import Observation

    src = Sources(spark, root)
    loaded = []
    for order, name in enumerate(STAGING_ORDER, start=1):
        seen = Observation(f"stage_{name}")
        store.write(f"stage_{name}", src.table(name).observe(seen, F.count(F.lit(1)).alias("rows")))
        loaded.append((name, int(seen.get["rows"]), order))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded long, load_order int")


def row_counts(store: TableStore) -> DataFrame:
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reset_tables(store: TableStore, tables: tuple[str, ...] = WAREHOUSE_TABLES) -> None:
    """Empty the fact, then the dimensions, keeping their schemas: the next load starts keys at 1.

    Each table gets a new, empty version; earlier versions stay on storage untouched.
    """
    ordered = sorted(tables, key=lambda t: t != "FactEncounter")
    for name in ordered:
        current = store.read(name)
        if current is not None:
            store.write(name, current.limit(0))
