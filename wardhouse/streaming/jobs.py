"""Streaming loads: sources read as streams of files, applied to the warehouse exactly once.

Every job is a Structured Streaming query with a checkpoint, whose micro-batches are applied by
``foreachBatch``. Each batch first lands its raw rows as an attempt under a folder named after
the batch id, and readers take one complete attempt per batch, so a batch replayed after a stop
adds no copy; every table the batch then updates is rebuilt from that landed data by idempotent
steps. Stopping and restarting a job at any point therefore gives the same final tables as one
uninterrupted run, and the same tables as the batch jobs.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import clean_rows, conflicting_keys
from wardhouse.operators.keys import assign_surrogate_keys, current_max_key
from wardhouse.plans import warehouse as W
from wardhouse.plans.loads import FACT_SQL
from wardhouse.session import work_dir
from wardhouse.sources import SOURCE_SCHEMAS, Sources, TableStore, source_path
from wardhouse.sources.store import CODEC

# -- stream sources and landing ----------------------------------------------------------------


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream of Parquet files, with its declared schema.

    The table may be a folder of files that keep arriving, or a single file in the source folder.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory())


def _is_complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def land_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch as a new attempt under its batch folder.

    A batch replayed after a stop writes another attempt of the same rows; readers take one
    complete attempt per batch, so nothing is counted twice and nothing is overwritten.
    """
    target = f"{folder}/b{batch_id:012d}/a{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").option("compression", CODEC).parquet(target)


def landed(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything landed so far: the first complete attempt of every batch, as one table."""
    chosen = []
    for batch_dir in _list_dirs(spark, folder):
        complete = [a for a in _list_dirs(spark, batch_dir) if _is_complete(spark, a)]
        if complete:
            chosen.append(complete[0])
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen)


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Start a foreachBatch query over ``stream``; with ``available_now`` process what exists and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- encounter fact, appended as encounter rows arrive ---------------------------------------


# Columns a loaded encounter keeps when its row arrives again.
MILESTONES = ("accm_txn_create_time", "accm_txn_complete_time", "txn_process_time_hours")


class EncounterFactStream:
    """Keeps FactEncounter equal to the batch load while encounter rows arrive.

    Per micro-batch: land the raw rows; take the trimmed ids the batch touches; recompute those
    ids from all their landed rows (identical rows once, ids whose rows differ left out, so an id
    that turns out to conflict later is removed); and replace exactly those ids in the fact. New
    ids get surrogate keys after the current maximum, and completions that came before them. Ids
    already loaded keep their milestones. Conflicting ids are landed in quarantine.
    """

    def __init__(self, spark: SparkSession, root: str, store: TableStore, as_of: datetime = W.DEFAULT_AS_OF):
        self.spark, self.root, self.store, self.as_of = spark, root, store, as_of
        self.raw_dir = f"{store.root}/stream_encounters_raw"
        self.quarantine_dir = f"{store.root}/stream_encounters_quarantine"

    def prepare(self) -> None:
        """Load the dimensions the fact is keyed by (the other sources are batch inputs)."""
        if not self.store.exists("DimDate"):
            W.Warehouse.at(self.spark, self.root, self.store.root).load_dimensions(self.as_of)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, self.raw_dir, batch_id)
        touched = batch.select(F.trim("id").alias("EncounterID")).where(F.col("EncounterID").isNotNull()).distinct()
        raw = landed(self.spark, self.raw_dir, SOURCE_SCHEMAS["encounters"])
        current = self.store.read("FactEncounter")
        # Without a fact yet, all landed rows are due.
        rows = raw if current is None else raw.join(touched, F.trim("id") == F.col("EncounterID"), "left_semi")
        land_batch(conflicting_keys(rows, "id"), self.quarantine_dir, batch_id)
        src = Sources(self.spark, self.root)
        sources = {name: src.table(name) for name in ("conditions", "medications", "procedures")}
        sources["encounters"] = rows
        dims = {name: self.store.read(name) for name in W.DIMENSIONS}
        fresh = W.fact_rows(sources, dims, self.as_of)
        done = self.store.read("completion_state")
        if done is not None:
            fresh = W.apply_completions(fresh, done)
        ids = M.clean_encounters(rows, ["id"], ("id",)).select(F.col("id").alias("EncounterID"))
        if current is None:
            kept = None
            fresh = fresh.withColumn("EncounterSK", F.lit(None).cast("long"))
        else:
            ids = ids.join(W.by_packed_id(current.select("EncounterID")), "EncounterID", "left_anti")
            kept = current.join(touched, "EncounterID", "left_anti").select(*W.FACT_COLUMNS)
            known = current.join(touched, "EncounterID", "left_semi").select(
                "EncounterID", "EncounterSK", F.struct(*MILESTONES).alias("_stored")
            )
            fresh = fresh.join(W.by_packed_id(known), "EncounterID", "left").withColumns(
                {c: F.when(F.col("_stored").isNotNull(), F.col(f"_stored.{c}")).otherwise(F.col(c)) for c in MILESTONES}
            )
        # Only ids are numbered apart, so the wide rows are built and written in one pass.
        ids = ids.withColumn("EncounterID", C.unpacked_key("EncounterID"))
        new_keys = assign_surrogate_keys(ids, ["EncounterID"], "_sk", current_max_key(current, "EncounterSK"), whole_rows=True)
        fresh = W.readable(
            fresh.join(W.by_packed_id(new_keys), "EncounterID", "left").withColumn("EncounterSK", F.coalesce("EncounterSK", "_sk"))
        )
        table = fresh if kept is None else kept.unionByName(fresh)
        self.store.write("FactEncounter", table, partition_by=["EncounterYear"])


def stream_encounter_fact_append(
    spark: SparkSession,
    root: str,
    as_of: datetime = W.DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the encounter fact incrementally from the encounter stream, exactly once."""
    folder = warehouse_dir or work_dir(spark, "stream-fact")
    job = EncounterFactStream(spark, root, TableStore(spark, folder), as_of)
    job.prepare()
    run_stream(read_stream(spark, root, "encounters", max_files_per_trigger), job.handle, f"{folder}/_checkpoints/fact")
    return job.store.read("FactEncounter").select("EncounterID", "DateKey", "TotalClaimCost", "Enc_Duration_Hours")


# -- completions, applied to the fact as feed files arrive -----------------------------------


class CompletionStream:
    """Applies the completion feed to the stored fact continuously.

    The winning line per trimmed txn_id (the greatest file name, then line number, among lines
    with a readable time) is kept in a small state table, so the result does not depend on the
    order in which files arrive. Each batch merges its winners into that state and re-applies the
    state to the fact; unreadable lines are landed in quarantine.
    """

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store
        self.quarantine_dir = f"{store.root}/stream_completions_quarantine"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("_time", C.feed_time("accm_txn_complete_time"))
        land_batch(parsed.where(F.col("_time").isNull()).drop("_time"), self.quarantine_dir, batch_id)
        good = parsed.where(F.col("_time").isNotNull()).select(
            F.trim("txn_id").alias("txn_id"), "_time", "source_file", "line_no"
        )
        state = self.store.read("completion_state")
        if state is not None:
            good = good.unionByName(state.select("txn_id", F.col("complete_time").alias("_time"), "source_file", "line_no"))
        winners = good.groupBy("txn_id").agg(
            F.max_by(F.struct("_time", "source_file", "line_no"), F.struct("source_file", "line_no")).alias("_w")
        ).select(
            "txn_id",
            F.col("_w._time").alias("complete_time"),
            F.col("_w.source_file").alias("source_file"),
            F.col("_w.line_no").alias("line_no"),
        )
        state = self.store.write("completion_state", winners)
        W.complete_fact(self.store, state)


def stream_completions_into_fact(
    spark: SparkSession,
    root: str,
    as_of: datetime = W.DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the fact, then apply the completion feed to it as a stream of feed files."""
    folder = warehouse_dir or work_dir(spark, "stream-completions")
    store = TableStore(spark, folder)
    if not store.exists("FactEncounter"):
        W.Warehouse.at(spark, root, folder).load(as_of)
    job = CompletionStream(spark, store)
    run_stream(read_stream(spark, root, "completions", max_files_per_trigger), job.handle, f"{folder}/_checkpoints/completions")
    return store.read("FactEncounter").select("EncounterID", "accm_txn_complete_time", "txn_process_time_hours")


# -- running daily claim cost per organization -------------------------------------------------

_INDEX_SCHEMA = "id string, organization string, day date, claim decimal(18,2)"


class DailyOrgCostStream:
    """Maintains the daily claim cost of each organization over the encounter stream.

    An index holds the contribution (organization, day, claim) of every clean encounter so far.
    Each batch recomputes the ids it touches from all their landed rows and replaces their
    contributions, so late rows and ids that later turn out to conflict are both accounted for.
    The index is the only table a batch updates, and the totals are summed from it: a batch
    stopped at any point and replayed cannot leave the two apart.
    """

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store
        self.raw_dir = f"{store.root}/stream_daily_raw"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, self.raw_dir, batch_id)
        touched = batch.select(F.trim("id").alias("id")).where(F.col("id").isNotNull()).distinct()
        raw = landed(self.spark, self.raw_dir, SOURCE_SCHEMAS["encounters"])
        rows = raw.join(touched, F.trim(raw["id"]) == touched["id"], "left_semi")
        clean = clean_rows(rows, "id")
        start = C.event_time("start")
        new_part = clean.where(start.isNotNull()).select(
            "id",
            F.trim("organization").alias("organization"),
            F.to_date(start).alias("day"),
            C.money("total_claim_cost").alias("claim"),
        )
        index = self.store.read("daily_index")
        if index is not None:
            new_part = index.join(touched, "id", "left_anti").unionByName(new_part)
        self.store.write("daily_index", new_part)

    def totals(self) -> DataFrame:
        """Claim cost and encounters per organization and day over everything that arrived."""
        index = self.store.read("daily_index")
        if index is None:
            index = self.spark.createDataFrame([], _INDEX_SCHEMA)
        return index.groupBy("organization", "day").agg(
            F.sum("claim").cast("decimal(28,2)").alias("claim_cost"), F.count(F.lit(1)).alias("encounters")
        )


def stream_daily_org_cost(
    spark: SparkSession, root: str, warehouse_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running daily claim cost per organization over the encounter stream, late rows included."""
    folder = warehouse_dir or work_dir(spark, "stream-daily")
    job = DailyOrgCostStream(spark, TableStore(spark, folder))
    run_stream(read_stream(spark, root, "encounters", max_files_per_trigger), job.handle, f"{folder}/_checkpoints/daily")
    return job.totals()


# -- staging clinical files as they land -------------------------------------------------------

CLINICAL_TABLES = ("conditions", "medications", "procedures")
MONEY_CHECKS = {"conditions": (), "medications": ("base_cost", "payer_coverage", "totalcost"), "procedures": ("base_cost",)}


class ClinicalIngestStream:
    """Stages one clinical file table as its files land, quarantining lines with bad money."""

    def __init__(self, store: TableStore, table: str):
        self.store, self.table = store, table
        self.stage_dir = f"{store.root}/stage_{table}_stream"
        self.quarantine_dir = f"{store.root}/quarantine_{table}_stream"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, self.stage_dir, batch_id)
        bad = F.lit(False)
        for col in MONEY_CHECKS[self.table]:
            bad = bad | ~C.is_decimal_text(col)
        land_batch(batch.where(bad), self.quarantine_dir, batch_id)


def ingest_clinical_files_stream(
    spark: SparkSession, root: str, warehouse_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stage condition, medication and procedure files as they land; one summary row per table."""
    folder = warehouse_dir or work_dir(spark, "stream-ingest")
    store = TableStore(spark, folder)
    summaries = []
    for table in CLINICAL_TABLES:
        job = ClinicalIngestStream(store, table)
        run_stream(read_stream(spark, root, table, max_files_per_trigger), job.handle, f"{folder}/_checkpoints/{table}")
        staged = landed(spark, job.stage_dir, SOURCE_SCHEMAS[table])
        quarantined = landed(spark, job.quarantine_dir, SOURCE_SCHEMAS[table])
        counts = staged.agg(
            F.count(F.lit(1)).alias("staged_lines"), F.count_distinct("source_file").alias("files")
        ).withColumn("_one", F.lit(1))
        bad = quarantined.agg(F.count(F.lit(1)).alias("bad_lines")).withColumn("_one", F.lit(1))
        summaries.append(
            counts.join(bad, "_one").select(F.lit(table).alias("table_name"), "staged_lines", "bad_lines", "files")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


__all__ = [
    "ClinicalIngestStream",
    "CompletionStream",
    "DailyOrgCostStream",
    "EncounterFactStream",
    "ingest_clinical_files_stream",
    "read_stream",
    "stream_completions_into_fact",
    "stream_daily_org_cost",
    "stream_encounter_fact_append",
]


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------
# A stream's final result equals the batch result over everything that arrived.

STREAM_DAILY_ORG_COST_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)}
SELECT organization, CAST(start_time AS DATE) AS day, sum(TotalClaimCost) AS claim_cost, count(*) AS encounters
FROM enc WHERE start_time IS NOT NULL GROUP BY 1, 2"""

STREAM_ENCOUNTER_FACT_APPEND_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)}
SELECT id AS EncounterID, DateKey, TotalClaimCost, Enc_Duration_Hours FROM enc"""

STREAM_COMPLETIONS_INTO_FACT_SQL = f"""{FACT_SQL}
SELECT EncounterID, accm_txn_complete_time, txn_process_time_hours FROM done"""

_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _bad_line_sql(cols: tuple[str, ...]) -> str:
    if not cols:
        return "FALSE"
    return " OR ".join(f"NOT ({c} = '' OR regexp_full_match({c}, {_DECIMAL_SQL}))" for c in cols)


INGEST_CLINICAL_FILES_STREAM_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS staged_lines, count(*) FILTER (WHERE {_bad_line_sql(MONEY_CHECKS[t])}) AS bad_lines,
       count(DISTINCT source_file) AS files FROM {t}"""
    for t in CLINICAL_TABLES
)
