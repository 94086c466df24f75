"""Session helpers: a tuned SparkSession for command-line use and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every wardhouse job relies on. Timestamps are wall-clock (NTZ) values, so the session
# zone only matters for zoned literals; UTC keeps it neutral. AQE re-plans joins at run time:
# it turns a sort-merge join into a broadcast once it has measured that one side is small, and
# splits skewed partitions (one organization holds a tenth of all encounters).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardhouse", **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or write intermediate tables put them under this folder, so that a lost
    executor never loses work that lived on one machine.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own temporary one will do.
        found = tempfile.mkdtemp(prefix="wardhouse-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return found.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/wardhouse/{name}-{uuid.uuid4().hex[:12]}"
