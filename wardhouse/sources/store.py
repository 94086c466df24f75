"""A folder of versioned Parquet tables: the warehouse's storage between jobs.

Parquet files cannot be updated in place, and a plan must never overwrite the files it is reading.
So every write of a table goes to a new version folder ``<root>/<table>/v<NNNNNN>``; a version is
complete once Spark has written its ``_SUCCESS`` marker, and readers take the newest complete one.
A job that stops half way leaves an incomplete folder that readers ignore and the next write steps
over, which is what makes every load restartable. Nothing is ever overwritten or deleted.

A version may also hold only some partitions of a partitioned table (``v<NNNNNN>.part``). It replaces
these partitions and leaves the files of all others where they are, so that an update writes what it
changes. Logs that only ever grow are appended to in place.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = ".part"

# Keys are mostly hexadecimal text, which zstd stores in about half the space.
CODEC = "zstd"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through the Hadoop client Spark already ships --------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def _folders(self, path: str) -> list[str]:
        fs, hpath = self._fs_path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []

    def _versions(self, name: str) -> dict[int, str]:
        """The folder of each version, complete or not."""
        found = {}
        for leaf in self._folders(f"{self.root}/{name}"):
            if leaf.startswith("v") and leaf[1:].removesuffix(PART).isdigit():
                found[int(leaf[1:].removesuffix(PART))] = f"{self.root}/{name}/{leaf}"
        return dict(sorted(found.items()))

    def _next(self, name: str, kind: str = "") -> str:
        return f"{self.root}/{name}/v{max(self._versions(name), default=0) + 1:06d}{kind}"

    # -- public API ---------------------------------------------------------------------------
    def complete_versions(self, name: str) -> list[int]:
        return [v for v, folder in self._versions(name).items() if self._exists(f"{folder}/_SUCCESS")]

    def latest(self, name: str) -> int | None:
        done = self.complete_versions(name)
        return done[-1] if done else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The table as of a version, by default the newest complete one; None without any."""
        done, folders = self.complete_versions(name), self._versions(name)
        upto = [folders[v] for v in done if version is None or v <= version]
        if not upto:
            return None
        whole = max(i for i, folder in enumerate(upto) if not folder.endswith(PART))
        table = self.spark.read.parquet(upto[whole])
        if whole == len(upto) - 1:
            return table
        # Each partition comes from the newest folder that holds it, so there is at most one read for each.
        home = {partition: folder for folder in upto[whole:] for partition in self._folders(folder) if "=" in partition}
        parts = []
        for folder in sorted(set(home.values())):
            held = [f"{folder}/{partition}" for partition, newest in home.items() if newest == folder]
            parts.append(self.spark.read.schema(table.schema).option("basePath", folder).parquet(*held))
        return reduce(DataFrame.unionAll, parts)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the stored table."""
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._next(name))
        return self.read(name)

    def replace_partitions(self, name: str, change: Callable[[DataFrame], DataFrame], column: str, values: list, keeps_rows: bool = False) -> DataFrame:
        """Store what ``change`` makes of the partitions ``values`` of ``column``; return the table.

        ``change`` takes the rows of these partitions and returns their new rows, which stay in the
        same partitions. Other partitions are neither read nor written. If a partition ends up
        without rows, which no folder can say, the whole table is written. That is looked up first, unless
        ``keeps_rows`` says that ``change`` never takes a row away.
        """
        table = self.read(name)
        if not values:
            return table
        chosen = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(None in values))
        rows = change(table.where(chosen)).select(*table.columns)
        if keeps_rows or {r[0] for r in rows.select(column).distinct().collect()} == set(values):
            rows.write.mode("errorifexists").option("compression", CODEC).partitionBy(column).parquet(self._next(name, PART))
            return self.read(name)
        return self.write(name, table.where(~chosen).unionAll(rows), [column])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to the newest version, leaving the files of earlier rows as they are.

        A stop may leave some of the rows behind; a caller that adds only what is missing can run again.
        """
        done = self.latest(name)
        rows.write.mode("append").option("compression", CODEC).parquet(self._next(name) if done is None else self._versions(name)[done])
        return self.read(name)
