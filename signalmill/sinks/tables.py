"""A folder of keyed tables whose versions are replaced only when complete.

Each write of a table goes to a new version folder ``<root>/<table>/v=<n>``; Spark's
job commit writes the ``_SUCCESS`` marker only after every task has committed, and
readers take the newest version that has it. A failed write therefore never replaces
the current table, and a retried write produces a new complete version. All file
system access goes through Hadoop's FileSystem API, so the store works on any shared
file system the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        # Version folders that this object began to write; only these may it remove.
        self._own: set[str] = set()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        path = self._Path(self.table_path(name))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v="):
                number = int(leaf[2:])
                done = self._fs.exists(self._Path(status.getPath(), _SUCCESS))
                out.append((number, done))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return any(done for _, done in self._versions(name))

    def latest_path(self, name: str) -> str | None:
        done = [n for n, ok in self._versions(name) if ok]
        return f"{self.table_path(name)}/v={done[-1]:06d}" if done else None

    def read_first(self, name: str, schema: StructType) -> DataFrame:
        """The oldest complete version of ``name``: the table as it was created."""
        first = next(n for n, ok in self._versions(name) if ok)
        return self.spark.read.schema(schema).parquet(f"{self.table_path(name)}/v={first:06d}")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The newest complete version of ``name``, read with ``schema``."""
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return self.spark.read.schema(schema).parquet(path)

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name``; returns its folder."""
        versions = self._versions(name)
        number = (versions[-1][0] + 1) if versions else 1
        path = f"{self.table_path(name)}/v={number:06d}"
        self._own.add(path)
        df.write.mode("errorifexists").parquet(path)
        return path

    def create_if_absent(self, name: str, schema: StructType, initial: DataFrame | None = None) -> bool:
        """Create ``name`` from ``initial`` (or empty) unless it has a complete version.

        Returns whether it was created. Creating an existing table is not an error.
        """
        if self.exists(name):
            return False
        df = initial if initial is not None else self.spark.createDataFrame([], schema)
        self.write(name, df.select(*schema.fieldNames()))
        return True

    def write_rounds(self, name: str, df: DataFrame, partition: str = "cycle_id", covers: DataFrame | None = None) -> str:
        """Write per-round rows of an append-style table (message log, quarantine,
        tagged round posts) as a new version partitioned by ``partition``.

        Nothing is overwritten: readers take each round from the newest complete
        version that holds it, so a repeated or retried run supersedes the rounds it
        rewrites and leaves every other round as it was. ``covers`` names the rounds that
        the version stands for, also those without a row in it: their earlier rows are gone.
        """
        versions = self._versions(name)
        number = (versions[-1][0] + 1) if versions else 1
        if covers is not None:
            covers.select(partition).distinct().write.mode("errorifexists").parquet(self._covered_path(name, number))
        path = f"{self.table_path(name)}/v={number:06d}"
        self._own.add(path)
        df.write.mode("errorifexists").partitionBy(partition).parquet(path)
        return path

    def _covered_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}_covered/v={version:06d}"

    def _rounds(self, name: str, schema: StructType, partition: str) -> tuple[DataFrame, DataFrame] | None:
        """The rows of all complete versions with their version ``v``, and the rounds that each version stands for."""
        done = [n for n, ok in self._versions(name) if ok]
        if not done:
            return None
        full = T.StructType(list(schema.fields) + [T.StructField("v", T.IntegerType())])
        paths = [f"{self.table_path(name)}/v={n:06d}" for n in done]
        rows = (self.spark.read.schema(full).option("basePath", self.table_path(name))
                .parquet(*paths))
        written = rows.select(partition, "v")
        covered = [p for n in done if self._fs.exists(self._Path(p := self._covered_path(name, n)))]
        if covered:
            lists = self.spark.read.schema(written.schema).option("basePath", f"{self.table_path(name)}_covered")
            written = written.unionByName(lists.parquet(*covered))
        return rows, written

    def read_rounds(self, name: str, schema: StructType, partition: str = "cycle_id") -> DataFrame:
        """Each round's rows from the newest complete version that wrote it."""
        found = self._rounds(name, schema, partition)
        if found is None:
            return self.spark.createDataFrame([], schema)
        rows, written = found
        if len([n for n, ok in self._versions(name) if ok]) == 1:
            return rows.where(F.col(partition).isNotNull()).select(*schema.fieldNames())
        # One small row per round, so that a round's rows need not meet in one task.
        newest = F.broadcast(written.groupBy(partition).agg(F.max("v").alias("__newest")))
        return rows.join(newest, partition, "inner").filter(F.col("v") == F.col("__newest")).select(
            *schema.fieldNames()
        )

    def compact_rounds(self, name: str, schema: StructType, partition: str = "cycle_id") -> None:
        """Write a table of rounds as one version, and remove the versions that it replaces.

        The new version is complete before anything goes, and the oldest goes first, so a stop midway
        loses no row and brings none back. Versions that another process wrote stay. Nothing else may
        use the table meanwhile.
        """
        replaced = [n for n, _ in self._versions(name) if f"{self.table_path(name)}/v={n:06d}" in self._own]
        found = self._rounds(name, schema, partition)
        if len(replaced) < 2 or found is None:
            return
        rows = self.read_rounds(name, schema, partition).hint("rebalance", F.col(partition))
        self.write_rounds(name, rows, partition, covers=found[1])
        for number in replaced:
            self._fs.delete(self._Path(f"{self.table_path(name)}/v={number:06d}"), True)
            self._fs.delete(self._Path(self._covered_path(name, number)), True)

    def stored_bytes(self, name: str) -> int:
        """The size of all files of a table, of all its versions."""
        folders = [self._Path(self.table_path(name)), self._Path(f"{self.table_path(name)}_covered")]
        return sum(self._fs.getContentSummary(f).getLength() for f in folders if self._fs.exists(f))

    def read_all_versions(self, name: str, schema: StructType) -> DataFrame:
        """The union of every complete version (for append-only inputs). Versions
        written by ``write_rounds`` keep their round partitioning, so filters and
        semi-joins on the round column prune whole folders."""
        done = [n for n, ok in self._versions(name) if ok]
        if not done:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(list(schema.fields) + [T.StructField("v", T.IntegerType())])
        paths = [f"{self.table_path(name)}/v={n:06d}" for n in done]
        rows = self.spark.read.schema(full).option("basePath", self.table_path(name)).parquet(*paths)
        return rows.select(*schema.fieldNames())
