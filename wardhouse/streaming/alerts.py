"""Alerts on patients whose uncovered cost passes a yearly limit, kept right while encounters arrive.

Two streaming aggregations keep what they need in Spark's state store, so that a micro-batch costs what it
brings and not what came before it:

1. by encounter id: whether all its rows so far are equal, and the first one. Each batch appends the ids that
   it touches, with their present standing, to the folder ``encounter_changes``.
2. by patient and year, over these changes: the visits with their uncovered cost, from which the first visit
   above the limit follows. Each batch appends the patients that it touches to ``debt_alerts``.

Both folders may hold a batch twice after a stop. That does no harm: an id once found in conflict stays so,
equal visits count once, and the newest batch decides a patient's alert.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.operators.dedupe import row_fingerprint, trim_keys
from wardhouse.session import work_dir
from wardhouse.streaming.jobs import read_stream

DEFAULT_LIMIT = Decimal("1000.00")
CHANGES = "id string, patient string, start timestamp_ntz, debt decimal(18,2), clean boolean"
ALERT = "struct<EncounterID:string,crossed_at:timestamp_ntz,debt:decimal(28,2)>"


def encounter_changes(encounters: DataFrame) -> DataFrame:
    """The standing of each encounter id: its first row's patient, start and uncovered cost, and whether it is clean.

    When a differing row turns up, the first row names the patient whose sum has to be corrected. Rows
    are told apart by a 128-bit fingerprint of all columns.
    """
    rows = trim_keys(encounters, "id").where("id is not null")
    one, two = row_fingerprint(rows.columns)
    owed = C.money("total_claim_cost") - C.money("payer_coverage")
    visit = F.struct(
        F.current_timestamp().alias("arrived"),  # the same for all rows of a micro-batch, also when it is repeated
        F.trim("patient").alias("patient"),
        C.event_time("start").alias("start"),
        F.coalesce(owed, F.lit(0)).cast(C.MONEY).alias("debt"),
    )
    standing = rows.select("id", one.alias("one"), two.alias("two"), visit.alias("visit")).groupBy("id").agg(
        F.min("visit").alias("visit"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("one", "two") for f in (F.min, F.max)]
    )
    clean = (F.col("min_one") == F.col("max_one")) & (F.col("min_two") == F.col("max_two"))
    return standing.select("id", "visit.patient", "visit.start", "visit.debt", clean.alias("clean"))


def first_above(visits, limit: Decimal):
    """The first visit, in order of start and id, at which the running sum of debts is above the limit; else NULL."""

    def add(so_far, visit):
        total = (so_far["total"] + visit["debt"]).cast("decimal(28,2)")
        here = F.struct(visit["id"].alias("EncounterID"), visit["start"].alias("crossed_at"), total.alias("debt"))
        return F.struct(total.alias("total"), F.coalesce(so_far["alert"], F.when(total > F.lit(limit), here)).alias("alert"))

    nothing = F.struct(F.lit(0).cast("decimal(28,2)").alias("total"), F.lit(None).cast(ALERT).alias("alert"))
    return F.aggregate(F.array_sort(visits), nothing, add, lambda end: end["alert"])


def patient_alerts(changes: DataFrame, limit: Decimal = DEFAULT_LIMIT) -> DataFrame:
    """Each patient and start year with its alert, NULL while the sum was never above the limit.

    A group holds one patient's visits of one year. Visits without a patient or a readable start don't count.
    """
    visits = changes.where("patient is not null and start is not null").groupBy("patient", F.year("start").alias("year")).agg(
        F.collect_set(F.when(F.col("clean"), F.struct("start", "id", "debt"))).alias("visits"),
        F.collect_set(F.when(~F.col("clean"), F.col("id"))).alias("void"),
    )
    valid = F.filter("visits", lambda v: ~F.array_contains("void", v["id"]))
    return visits.select("patient", "year", first_above(valid, limit).alias("alert"))


class DebtAlertStream:
    """The two streams and their folders under one root."""

    def __init__(self, spark: SparkSession, folder: str, limit: Decimal = DEFAULT_LIMIT):
        self.spark, self.limit = spark, limit
        self.changes, self.log, self.checkpoints = f"{folder}/encounter_changes", f"{folder}/debt_alerts", f"{folder}/_checkpoints"

    def _append(self, table: DataFrame, target: str, name: str) -> None:
        """Add what each micro-batch changes to ``target``, until all that has arrived is handled."""

        def store(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(target)

        writer = table.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{self.checkpoints}/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def advance(self, encounters: DataFrame) -> None:
        """Take in the encounters that arrived since the last call."""
        self._append(encounter_changes(encounters), self.changes, "changes")
        self._append(patient_alerts(self.spark.readStream.schema(CHANGES).parquet(self.changes), self.limit), self.log, "alerts")

    def alerts(self) -> DataFrame:
        """The alerts that stand now."""
        newest = self.spark.read.parquet(self.log).groupBy("patient", "year").agg(F.max_by("alert", "batch").alias("alert"))
        return newest.where("alert is not null").select("patient", "year", "alert.*")


def stream_debt_alerts(
    spark: SparkSession,
    root: str,
    limit: Decimal = DEFAULT_LIMIT,
    warehouse_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Patients and years whose uncovered cost passed the limit, and the encounter at which it did."""
    job = DebtAlertStream(spark, warehouse_dir or work_dir(spark, "debt-alerts"), limit)
    job.advance(read_stream(spark, root, "encounters", max_files_per_trigger))
    return job.alerts()


# -- Reference SQL (DuckDB, tables registered under their source names) ------------------------

STREAM_DEBT_ALERTS_SQL = f"""{M.with_ctes(M.ENCOUNTER_MODEL_SQL)},
sums AS (
    SELECT patient, Year AS year, id AS EncounterID, start_time AS crossed_at,
           sum(coalesce(PatientResponsibility, 0)) OVER (PARTITION BY patient, Year ORDER BY start_time, id ROWS UNBOUNDED PRECEDING) AS debt
    FROM enc WHERE start_time IS NOT NULL AND patient IS NOT NULL)
SELECT DISTINCT ON (patient, year) * FROM sums WHERE debt > 1000 ORDER BY patient, year, crossed_at, EncounterID"""
