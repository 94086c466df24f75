"""Streaming jobs over sources that arrive in several files, stopped and restarted part way."""

import os

import pytest
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.plans import loads
from wardhouse.sources import SOURCE_TABLES, TableStore
from wardhouse.streaming import jobs


@pytest.fixture
def split_source(spark, smoke_dir, tmp_path):
    """A source folder whose ``table`` arrives as parts; the other tables are copied whole."""

    def build(table, parts=3):
        root = str(tmp_path / "src")
        for name in SOURCE_TABLES:
            if name != table:
                spark.read.parquet(f"{smoke_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
        df = spark.read.parquet(f"{smoke_dir}/{table}.parquet")
        chunks = df.randomSplit([1.0] * parts, seed=7)

        def arrive(i, extra=None):
            chunk = chunks[i] if extra is None else chunks[i].unionByName(extra)
            chunk.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")

        return root, df, arrive

    return build


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_daily_org_cost_survives_restart_and_late_conflicts(spark, split_source, tmp_path):
    root, encounters, arrive = split_source("encounters")
    wh = str(tmp_path / "wh")
    arrive(0)
    arrive(1)
    jobs.stream_daily_org_cost(spark, root, warehouse_dir=wh, max_files_per_trigger=1)
    # Made up for the test: a late row that reuses an existing id with a different claim.
    victim = encounters.where("start LIKE '20%T%'").orderBy("id").limit(1)
    conflict = victim.withColumn("total_claim_cost", F.col("total_claim_cost") + 1)
    arrive(2, conflict)
    got = jobs.stream_daily_org_cost(spark, root, warehouse_dir=wh, max_files_per_trigger=1)
    everything = spark.read.parquet(f"{root}/encounters.parquet")
    clean = M.clean_encounters(everything)
    start = C.event_time("start")
    want = (
        clean.where(start.isNotNull())
        .groupBy(F.trim("organization").alias("organization"), F.to_date(start).alias("day"))
        .agg(F.sum(C.money("total_claim_cost")).alias("claim_cost"), F.count(F.lit(1)).alias("encounters"))
    )
    cols = ["organization", "day", "claim_cost", "encounters"]
    assert _rows(got, cols) == _rows(want, cols)
    victim_id = victim.first().id.strip()
    assert clean.where(F.col("id") == victim_id).count() == 0


def test_fact_stream_equals_batch_load(spark, split_source, tmp_path):
    root, _, arrive = split_source("encounters")
    wh = str(tmp_path / "wh")
    arrive(0)
    jobs.stream_encounter_fact_append(spark, root, warehouse_dir=wh, max_files_per_trigger=1)
    arrive(1)
    arrive(2)
    got = jobs.stream_encounter_fact_append(spark, root, warehouse_dir=wh, max_files_per_trigger=1)
    want = loads.load_encounter_fact(spark, root, warehouse_dir=str(tmp_path / "batch"))
    cols = ["EncounterID", "DateKey", "TotalClaimCost", "Enc_Duration_Hours"]
    assert _rows(got, cols) == _rows(want, cols)
    keys = [r.EncounterSK for r in loads._store(spark, wh).read("FactEncounter").collect()]
    assert len(keys) == len(set(keys))


def test_completion_stream_equals_batch_update(spark, split_source, tmp_path):
    root, _, arrive = split_source("completions")
    wh = str(tmp_path / "wh")
    arrive(2)  # files may arrive out of order: the state keeps the last line by file and line
    jobs.stream_completions_into_fact(spark, root, warehouse_dir=wh, max_files_per_trigger=1)
    arrive(0)
    arrive(1)
    got = jobs.stream_completions_into_fact(spark, root, warehouse_dir=wh, max_files_per_trigger=1)
    want = loads.apply_encounter_completions(spark, root, warehouse_dir=str(tmp_path / "batch"))
    cols = ["EncounterID", "accm_txn_complete_time", "txn_process_time_hours"]
    assert _rows(got, cols) == _rows(want, cols)


def test_clinical_ingest_stages_every_line_once(spark, split_source, tmp_path):
    root, medications, arrive = split_source("medications")
    wh = str(tmp_path / "wh")
    arrive(0)
    jobs.ingest_clinical_files_stream(spark, root, warehouse_dir=wh)
    arrive(1)
    arrive(2)
    jobs.ingest_clinical_files_stream(spark, root, warehouse_dir=wh)
    got = {r.table_name: r for r in jobs.ingest_clinical_files_stream(spark, root, warehouse_dir=wh).collect()}
    assert got["medications"].staged_lines == medications.count()
    bad = medications.where(
        ~(C.is_decimal_text("base_cost") & C.is_decimal_text("payer_coverage") & C.is_decimal_text("totalcost"))
    ).count()
    assert got["medications"].bad_lines == bad
    assert got["conditions"].staged_lines == spark.read.parquet(os.path.join(root, "conditions.parquet")).count()


def test_daily_org_cost_survives_a_stop_inside_a_batch(spark, smoke_dir, tmp_path, monkeypatch):
    write = TableStore.write

    def write_and_stop(self, *args, **kwargs):
        write(self, *args, **kwargs)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write", write_and_stop)
        with pytest.raises(Exception, match="stopped for the test"):
            jobs.stream_daily_org_cost(spark, smoke_dir, warehouse_dir=str(tmp_path / "stopped"))
    got = jobs.stream_daily_org_cost(spark, smoke_dir, warehouse_dir=str(tmp_path / "stopped"))
    want = jobs.stream_daily_org_cost(spark, smoke_dir, warehouse_dir=str(tmp_path / "whole"))
    assert want.count() > 0
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_encounters_that_arrive_again_or_late_keep_their_completions(spark, smoke_dir, split_source, tmp_path):
    root, encounters, arrive = split_source("encounters", parts=2)
    wh = str(tmp_path / "wh")
    arrive(0)
    jobs.stream_encounter_fact_append(spark, root, warehouse_dir=wh)
    jobs.stream_completions_into_fact(spark, root, warehouse_dir=wh)
    arrive(0)
    # Made up for the test: a row that reuses an id with another claim.
    victim = encounters.orderBy("id").limit(1)
    arrive(1, victim.withColumn("total_claim_cost", F.col("total_claim_cost") + 1))
    jobs.stream_encounter_fact_append(spark, root, warehouse_dir=wh)
    got = loads._store(spark, wh).read("FactEncounter")
    want = loads.apply_encounter_completions(spark, smoke_dir, warehouse_dir=str(tmp_path / "batch"))
    lost = victim.first().id.strip()
    cols = ["EncounterID", "accm_txn_complete_time", "txn_process_time_hours"]
    assert _rows(got, cols) == _rows(want.where(F.col("EncounterID") != lost), cols)
    quarantined = spark.read.option("recursiveFileLookup", True).parquet(f"{wh}/stream_encounters_quarantine")
    assert lost in {r.id for r in quarantined.collect()}
