"""Profiling and integrity checks over the staged sources.

These are the checks a data team runs after every staging load: row counts, completeness, text
lengths, value distributions, business-key uniqueness, references that point nowhere, broken
hierarchies, and values that do not convert.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions import conform as C
from wardhouse.operators import profile as P
from wardhouse.operators.validate import ColumnRule
from wardhouse.session import work_dir
from wardhouse.sources import SOURCE_SCHEMAS, SOURCE_TABLES, STAGING_ORDER, Sources, TableStore

# Staging-table labels used by the description-length profile.
TEXT_PROFILE_TABLES = (
    ("procedures", "Stage_Procedures"),
    ("medications", "Stage_Medications"),
    ("conditions", "Stage_Conditions"),
)

MAX_DESCRIPTION = 1000


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every source table as stored, repeats included."""
    src = Sources(spark, root)
    return P.row_counts({name: src.table(name) for name in SOURCE_TABLES})


def completeness(patients: DataFrame) -> DataFrame:
    """Rows, non-NULL ids, distinct ids and missing first names, last names and birth dates."""
    return patients.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("id").alias("non_null_ids"),
        F.count_distinct("id").alias("unique_patients"),
        F.count_if(F.col("first").isNull()).alias("missing_first_names"),
        F.count_if(F.col("last").isNull()).alias("missing_last_names"),
        F.count_if(F.col("birthdate").isNull()).alias("missing_birthdays"),
    )


def profile_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness profile of staged patients."""
    return completeness(Sources(spark, root).patients)


def profile_text_length(spark: SparkSession, root: str) -> DataFrame:
    """Maximum and mean description length of staged procedures, medications and conditions."""
    src = Sources(spark, root)
    return P.union_all([P.text_length_profile(src.table(t), "description", label) for t, label in TEXT_PROFILE_TABLES])


def birthdate_range(patients: DataFrame, as_of: date) -> DataFrame:
    return patients.agg(
        F.min("birthdate").alias("oldest_patient"),
        F.max("birthdate").alias("youngest_patient"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("birthdate") > F.lit(as_of)).alias("future_count"),
    )


def profile_birthdate_range(spark: SparkSession, root: str, as_of: date = date(2021, 3, 1)) -> DataFrame:
    """Earliest and latest birth dates, row count and birth dates after ``as_of``."""
    return birthdate_range(Sources(spark, root).patients, as_of)


def profile_encounter_cost(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean base encounter cost over all staged rows."""
    return P.numeric_profile(Sources(spark, root).encounters, "base_encounter_cost")


def gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Patient rows per gender and each gender's percentage of all rows."""
    freq = P.value_frequency(Sources(spark, root).patients, "gender")
    return P.percent_of_total(freq, "count").select("gender", "count", "percentage")


def race_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Patient rows per race, most frequent first."""
    return P.sort_by_frequency(P.value_frequency(Sources(spark, root).patients, "race"), "race")


def distinct_providers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct provider values referenced by staged encounters, exactly as stored."""
    return Sources(spark, root).encounters.agg(F.count_distinct("provider").alias("providers"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys on more than one row in staged encounters and organizations."""
    src = Sources(spark, root)
    dupes = P.duplicate_keys(src.encounters, "id", "encounters").unionByName(
        P.duplicate_keys(src.organizations, "id", "organizations")
    )
    return dupes.orderBy(F.desc("occurrences"), "table_name", "key")


def profile_staged_sources(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """All staging profiles as one long report (check, subject, value), written to storage."""
    src = Sources(spark, root)

    def long(df: DataFrame, subject: str, checks: dict[str, str]) -> list[DataFrame]:
        return [
            df.select(F.lit(check).alias("check_name"), F.lit(subject).alias("subject"), F.col(c).cast("double").alias("value"))
            for check, c in checks.items()
        ]

    parts = long(
        completeness(src.patients),
        "patients",
        {
            "rows": "total_records",
            "non_null_ids": "non_null_ids",
            "distinct_ids": "unique_patients",
            "missing_first": "missing_first_names",
            "missing_last": "missing_last_names",
            "missing_birthdate": "missing_birthdays",
        },
    )
    for table, _label in TEXT_PROFILE_TABLES:
        prof = P.text_length_profile(src.table(table), "description", table)
        parts += long(prof, table, {"max_description_length": "max_description_length", "avg_description_length": "avg_length"})
    cost = P.numeric_profile(src.encounters, "base_encounter_cost")
    parts += long(cost, "encounters", {"min_base_cost": "min_cost", "max_base_cost": "max_cost", "avg_base_cost": "avg_cost"})
    genders = P.value_frequency(src.patients, "gender").select(
        F.lit("gender_rows").alias("check_name"),
        F.coalesce("gender", F.lit("NULL")).alias("subject"),
        F.col("count").cast("double").alias("value"),
    )
    report = P.union_all(parts + [genders])
    store = TableStore(spark, report_dir or work_dir(spark, "profile"))
    return store.write("staging_profile", report.coalesce(1))


# -- integrity ---------------------------------------------------------------------------------

PRIMARY_KEYS = {
    "encounters": ["id"],
    "patients": ["id", "extracted_at"],
    "organizations": ["id"],
    "providers": ["id"],
    "payers": ["id"],
}

FOREIGN_KEYS = (
    ("encounters", "patient", "patients", "id"),
    ("encounters", "organization", "organizations", "id"),
    ("encounters", "provider", "providers", "id"),
    ("encounters", "payer", "payers", "id"),
    ("providers", "organization", "organizations", "id"),
    ("conditions", "encounter", "encounters", "id"),
    ("medications", "encounter", "encounters", "id"),
    ("procedures", "encounter", "encounters", "id"),
    ("completions", "txn_id", "encounters", "id"),
    ("medications", "payer", "payers", "id"),
)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business-key health per source: rows, NULL keys, distinct, shared and conflicting keys."""
    src = Sources(spark, root)
    return P.union_all([P.key_profile(src.table(t), keys, t) for t, keys in PRIMARY_KEYS.items()])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References between source tables that point at no existing row."""
    src = Sources(spark, root)
    return P.union_all(
        [
            P.orphan_profile(src.table(ct), cc, src.table(pt), pc, f"{ct}.{cc}")
            for ct, cc, pt, pc in FOREIGN_KEYS
        ]
    )


def check_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """City names under more than one state, which break a City-keyed location hierarchy."""
    found = P.multi_parent_members(Sources(spark, root).organizations, "city", "state")
    return found.select("city", F.col("parent_count").alias("state_count"))


def provider_key_match(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored encounter provider values that match a provider id once both are trimmed."""
    src = Sources(spark, root)
    staged = src.encounters.select("provider").where(F.col("provider").isNotNull()).distinct()
    ids = src.providers.select(F.trim("id").alias("_pid")).distinct()
    matched = staged.join(ids, F.trim("provider") == F.col("_pid"), "left_semi")
    return matched.agg(F.count(F.lit(1)).alias("matched_providers"))


def _bad_values(df: DataFrame, table: str, record, checks: list[tuple[str, str, object]], positioned: bool) -> DataFrame:
    """Unpivot failed checks into one row per bad value, in a single pass over the table."""
    cells = F.array(
        *[
            F.when(failed, F.struct(F.lit(col).alias("column_name"), F.lit(reason).alias("reason"), F.col(col).alias("bad_value")))
            for col, reason, failed in checks
        ]
    )
    position = (
        [F.col("source_file"), F.col("line_no")]
        if positioned
        else [F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no")]
    )
    return (
        df.select(F.lit(table).alias("table_name"), record.alias("record"), *position, F.explode(cells).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("table_name", "record", "source_file", "line_no", "_c.column_name", "_c.reason", "_c.bad_value")
    )


def _bad_time(col: str, parse) -> object:
    return F.col(col).isNotNull() & parse(col).isNull()


def _bad_money(col: str) -> object:
    return F.col(col).isNotNull() & ~C.is_decimal_text(col)


def _too_long(col: str) -> object:
    return F.length(col) > MAX_DESCRIPTION


def value_checks() -> dict[str, list[tuple[str, str, Column]]]:
    """Checked columns per source: (column, reason, whether the value is bad)."""
    long_text = ("description", "too_long", _too_long("description"))
    money = lambda *cols: [(c, "bad_money", _bad_money(c)) for c in cols]
    return {
        "encounters": [*[(c, "bad_time", _bad_time(c, C.event_time)) for c in ("start", "stop")], long_text],
        "medications": [*money("base_cost", "payer_coverage", "totalcost"), long_text],
        "procedures": [*money("base_cost"), long_text],
        "completions": [("accm_txn_complete_time", "bad_time", _bad_time("accm_txn_complete_time", C.feed_time))],
    }


def invalid_values(src: Sources) -> DataFrame:
    """Every bad value of the staged sources: unreadable times, non-numeric money, over-long text."""
    parts = []
    for name, checks in value_checks().items():
        keyed = name == "encounters"
        record = F.trim("id") if keyed else F.lit(None).cast("string")
        bad = _bad_values(src.table(name), name, record, checks, positioned=not keyed)
        # Repeated encounters report once; only the few bad values are compared.
        parts.append(bad.dropDuplicates() if keyed else bad)
    return P.union_all(parts)


def quarantine_invalid_rows(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Report every bad value instead of failing the load, and keep only valid rows staged.

    Writes the quarantine table and, for each checked source, ``valid_<source>`` with the rows that
    pass all of its checks; returns the stored quarantine table.
    """
    src = Sources(spark, root)
    store = TableStore(spark, quarantine_dir or work_dir(spark, "quarantine"))
    quarantine = store.write("quarantine", invalid_values(src))
    for name, checks in value_checks().items():
        bad = F.array_contains(F.array(*[F.coalesce(failed, F.lit(False)) for _, _, failed in checks]), True)
        store.write(f"valid_{name}", src.table(name).where(~bad))
    return quarantine


# Declared widths in characters: 50 unless listed here.
CLINICAL_TABLES = ("conditions", "medications", "procedures")
WIDE_CLINICAL = ("patient", "payer", "encounter", "code", "reasoncode", "reasondescription")
WIDTHS = {
    **{(table, column): 100 for table in CLINICAL_TABLES for column in WIDE_CLINICAL},
    ("medications", "code"): 50,
    ("medications", "description"): 500,
    ("procedures", "description"): 1000,
    ("conditions", "description"): 100,
    ("payers", "id"): 100,
    ("organizations", "name"): 100,
    ("patients", "birthplace"): 100,
}
MONEY_TEXT = {
    "medications": ("base_cost", "payer_coverage", "totalcost"),
    "procedures": ("base_cost",),
    "payers": ("amount_covered", "amount_uncovered", "revenue"),
}
UNDECLARED = {"patients": ("drivers", "zip"), "encounters": ("description", "reasondescription")}


def declared_rules(table: str) -> dict[str, ColumnRule]:
    """The width or money rule of each declared text column of a source."""
    rules = {}
    for field in SOURCE_SCHEMAS[table].fields:
        if field.dataType.typeName() != "string" or field.name in ("source_file", *UNDECLARED.get(table, ())):
            continue
        if field.name in MONEY_TEXT.get(table, ()):
            rules[field.name] = ColumnRule(convert=lambda c: F.when(C.is_decimal_text(c), c), reason="bad_money")
        else:
            rules[field.name] = ColumnRule(width=WIDTHS.get((table, field.name), 50), reason="too_long")
    return rules


def enforce_declared_schema(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """Stage only rows that fit the declared widths and money types; count misfits per column.

    Each source's fitting rows go to ``stage_<source>``, the others to ``rejected_<source>`` with
    their ``errors``, one (column_name, reason) for each value that does not fit.
    """
    src, store = Sources(spark, root), TableStore(spark, staging_dir or work_dir(spark, "declared"))
    declared, found = [], []
    for table in STAGING_ORDER:
        rules = declared_rules(table)
        declared += [(table, column, rule.width) for column, rule in rules.items()]
        errors = [F.when(rule.failed(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.lit(rule.reason).alias("reason"))) for c, rule in rules.items()]
        checked = src.table(table).withColumn("errors", F.array_compact(F.array(*errors)))
        store.write(f"stage_{table}", checked.where(F.size("errors") == 0).drop("errors"))
        rejected = store.write(f"rejected_{table}", checked.where(F.size("errors") > 0))
        found.append(rejected.select(F.lit(table).alias("table_name"), F.explode("errors.column_name").alias("column_name")))
    counts = P.union_all(found).groupBy("table_name", "column_name").agg(F.count("*").alias("bad_rows"))
    columns = spark.createDataFrame(declared, "table_name string, column_name string, declared_width int")
    return columns.join(counts, ["table_name", "column_name"], "left").withColumn("bad_rows", F.coalesce("bad_rows", F.lit(0)))


# -- clinical code profiles ---------------------------------------------------------------------


def covid_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct condition description as stored, flagged COVID-related or not."""
    desc = Sources(spark, root).conditions.select("description").where(F.col("description").isNotNull()).distinct()
    return desc.select("description", C.covid_flag("description").alias("IsCovidFlag"))


def condition_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Patients, distinct lines and first start per diagnosis code, with its latest description.

    One pass: lines identical except for their position collapse to one row that keeps its last
    position, then one aggregate per trimmed code takes the description of the last line, the
    distinct patients, the line count and the earliest readable start.
    """
    cond = Sources(spark, root).conditions
    content = [c for c in cond.columns if c not in ("source_file", "line_no")]
    lines = cond.groupBy(*content).agg(F.max(F.struct("source_file", "line_no")).alias("_pos"))
    lines = lines.withColumns({"_code": F.trim("code"), "_patient": F.trim("patient")})
    return lines.groupBy(F.col("_code").alias("code")).agg(
        F.max_by("description", "_pos").alias("description"),
        F.count_distinct("_patient").alias("patients"),
        F.count(F.lit(1)).alias("lines"),
        F.min(C.clinical_date("start")).alias("first_start"),
    )


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
)

PROFILE_COMPLETENESS_SQL = """
SELECT count(*) AS total_records, count(id) AS non_null_ids, count(DISTINCT id) AS unique_patients,
       count(*) FILTER (WHERE first IS NULL) AS missing_first_names,
       count(*) FILTER (WHERE last IS NULL) AS missing_last_names,
       count(*) FILTER (WHERE birthdate IS NULL) AS missing_birthdays
FROM patients"""

PROFILE_TEXT_LENGTH_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS table_name, CAST(max(length(rtrim(description, ' '))) AS INTEGER) AS max_description_length,
       CAST(trunc(sum(length(rtrim(description, ' '))) / count(description)) AS INTEGER) AS avg_length FROM {t}"""
    for t, label in TEXT_PROFILE_TABLES
)

PROFILE_BIRTHDATE_RANGE_SQL = """
SELECT min(birthdate) AS oldest_patient, max(birthdate) AS youngest_patient, count(*) AS row_count,
       count(*) FILTER (WHERE birthdate > DATE '2021-03-01') AS future_count
FROM patients"""

PROFILE_ENCOUNTER_COST_SQL = """
SELECT min(base_encounter_cost) AS min_cost, max(base_encounter_cost) AS max_cost,
       avg(base_encounter_cost) AS avg_cost
FROM encounters"""

GENDER_SHARE_SQL = """
SELECT gender, count(*) AS count,
       CAST(round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS DECIMAL(5,2)) AS percentage
FROM patients GROUP BY gender"""

RACE_FREQUENCY_SQL = """
SELECT race, count(*) AS count FROM patients GROUP BY race ORDER BY count DESC, race ASC NULLS LAST"""

DISTINCT_PROVIDERS_SQL = "SELECT count(DISTINCT provider) AS providers FROM encounters"

DUPLICATE_KEYS_SQL = """
SELECT * FROM (
    SELECT 'encounters' AS table_name, id AS key, count(*) AS occurrences FROM encounters
    WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'organizations', id, count(*) FROM organizations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
ORDER BY occurrences DESC, table_name, key"""

CHECK_HIERARCHY_SQL = """
SELECT city, count(*) AS state_count FROM (
    SELECT DISTINCT city, state FROM organizations WHERE city IS NOT NULL AND state IS NOT NULL)
GROUP BY city HAVING count(*) > 1"""

PROVIDER_KEY_MATCH_SQL = """
SELECT count(*) AS matched_providers FROM (SELECT DISTINCT provider FROM encounters WHERE provider IS NOT NULL) e
WHERE EXISTS (SELECT 1 FROM providers p WHERE trim(p.id, ' ') = trim(e.provider, ' '))"""

COVID_FLAG_SQL = """
SELECT description, CASE WHEN contains(lower(description), 'covid') THEN 'Yes' ELSE 'No' END AS IsCovidFlag
FROM (SELECT DISTINCT description FROM conditions WHERE description IS NOT NULL)"""

CONDITION_PREVALENCE_SQL = """
WITH lines AS (SELECT DISTINCT start, stop, patient, encounter, code, description FROM conditions),
last AS (
    SELECT code, description FROM (
        SELECT trim(code, ' ') AS code, description,
               row_number() OVER (PARTITION BY trim(code, ' ') ORDER BY source_file DESC, line_no DESC) AS rn
        FROM conditions) WHERE rn = 1),
stats AS (
    SELECT trim(code, ' ') AS code, count(DISTINCT trim(patient, ' ')) AS patients, count(*) AS lines,
           min(coalesce(CAST(try_strptime(start, '%Y-%m-%d') AS DATE),
                        CAST(coalesce(try_strptime(start, '%Y-%m-%dT%H:%M:%SZ'),
                                      try_strptime(start, '%m/%d/%Y %I:%M:%S %p')) AS DATE))) AS first_start
    FROM lines GROUP BY 1)
SELECT last.code, last.description, patients, lines, first_start FROM last JOIN stats USING (code)"""

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{ct}.{cc}' AS relationship, count(*) AS checked_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.k) FILTER (WHERE p.k IS NULL) AS orphan_keys
FROM (SELECT trim({cc}, ' ') AS k FROM {ct} WHERE trim({cc}, ' ') <> '') c
LEFT JOIN (SELECT DISTINCT trim({pc}, ' ') AS k FROM {pt}) p ON c.k = p.k"""
    for ct, cc, pt, pc in FOREIGN_KEYS
)


def _key_profile_sql(table: str, keys: list[str]) -> str:
    from wardhouse.sources import SOURCE_SCHEMAS

    fields = SOURCE_SCHEMAS[table].fields
    key_exprs = [f"trim({k}, ' ') AS k_{k}" if dict((f.name, f.dataType.simpleString()) for f in fields)[k] == "string" else f"{k} AS k_{k}" for k in keys]
    others = [f.name for f in fields if f.name not in keys]
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    key_names = ", ".join(f"k_{k}" for k in keys)
    return f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE {null_test}) AS null_keys,
       count(*) AS distinct_keys,
       count(*) FILTER (WHERE n_rows >= 2) AS shared_keys,
       count(*) FILTER (WHERE n_contents >= 2) AS conflicting_keys
FROM (SELECT {key_names}, sum(copies) AS n_rows, count(*) AS n_contents FROM (
        SELECT {", ".join(key_exprs)}, {", ".join(others)}, count(*) AS copies
        FROM {table} WHERE NOT ({null_test}) GROUP BY ALL) GROUP BY {key_names})"""


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(_key_profile_sql(t, k) for t, k in PRIMARY_KEYS.items())

_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_FEED_TIME_SQL = (
    "coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S.%g'), try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'))"
)


def _bad_sql(table: str, record: str, positioned: bool, column: str, reason: str, failed: str, distinct: bool = False) -> str:
    position = "source_file, line_no" if positioned else "CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS line_no"
    return (
        f"SELECT {'DISTINCT ' if distinct else ''}'{table}' AS table_name, {record} AS record, {position}, "
        f"'{column}' AS column_name, '{reason}' AS reason, {column} AS bad_value FROM {table} WHERE {failed}"
    )


def _bad_money_sql(col: str) -> str:
    return f"{col} IS NOT NULL AND NOT ({col} = '' OR regexp_full_match({col}, {_DECIMAL_SQL}))"


def _enc_time_bad_sql(col: str) -> str:
    from wardhouse.model import event_time_sql

    return f"{col} IS NOT NULL AND {event_time_sql(col)} IS NULL"


QUARANTINE_INVALID_ROWS_SQL = " UNION ALL ".join(
    [
        _bad_sql("encounters", "trim(id, ' ')", False, "start", "bad_time", _enc_time_bad_sql("start"), True),
        _bad_sql("encounters", "trim(id, ' ')", False, "stop", "bad_time", _enc_time_bad_sql("stop"), True),
        _bad_sql("encounters", "trim(id, ' ')", False, "description", "too_long", "length(description) > 1000", True),
        *[
            _bad_sql("medications", "CAST(NULL AS VARCHAR)", True, c, "bad_money", _bad_money_sql(c))
            for c in ("base_cost", "payer_coverage", "totalcost")
        ],
        _bad_sql("medications", "CAST(NULL AS VARCHAR)", True, "description", "too_long", "length(description) > 1000"),
        _bad_sql("procedures", "CAST(NULL AS VARCHAR)", True, "base_cost", "bad_money", _bad_money_sql("base_cost")),
        _bad_sql("procedures", "CAST(NULL AS VARCHAR)", True, "description", "too_long", "length(description) > 1000"),
        _bad_sql(
            "completions",
            "CAST(NULL AS VARCHAR)",
            True,
            "accm_txn_complete_time",
            "bad_time",
            "accm_txn_complete_time IS NOT NULL AND " + _FEED_TIME_SQL.format(c="accm_txn_complete_time") + " IS NULL",
        ),
    ]
)

PROFILE_STAGED_SOURCES_SQL = " UNION ALL ".join(
    [
        f"SELECT '{check}' AS check_name, 'patients' AS subject, CAST({expr} AS DOUBLE) AS value FROM patients"
        for check, expr in (
            ("rows", "count(*)"),
            ("non_null_ids", "count(id)"),
            ("distinct_ids", "count(DISTINCT id)"),
            ("missing_first", "count(*) FILTER (WHERE first IS NULL)"),
            ("missing_last", "count(*) FILTER (WHERE last IS NULL)"),
            ("missing_birthdate", "count(*) FILTER (WHERE birthdate IS NULL)"),
        )
    ]
    + [
        f"SELECT '{check}', '{t}', CAST({expr} AS DOUBLE) FROM {t}"
        for t, _label in TEXT_PROFILE_TABLES
        for check, expr in (
            ("max_description_length", "max(length(rtrim(description, ' ')))"),
            ("avg_description_length", "trunc(sum(length(rtrim(description, ' '))) / count(description))"),
        )
    ]
    + [
        f"SELECT '{check}', 'encounters', CAST({expr}(base_encounter_cost) AS DOUBLE) FROM encounters"
        for check, expr in (("min_base_cost", "min"), ("max_base_cost", "max"), ("avg_base_cost", "avg"))
    ]
    + ["SELECT 'gender_rows', coalesce(gender, 'NULL'), CAST(count(*) AS DOUBLE) FROM patients GROUP BY gender"]
)
