"""Reading the pipeline's tables from a folder of Parquet files, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmill.schemas import TABLE_SCHEMAS
from signalmill.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema; nothing is inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class TableFolder:
    """The input tables of one deployment, all stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def feed_landing(self) -> DataFrame:
        return self.read("feed_landing")

    def watch_list(self) -> DataFrame:
        return self.read("watch_list")

    def lexicon_files(self) -> DataFrame:
        return self.read("lexicon_files")

    def stored_posts(self) -> DataFrame:
        return self.read("stored_posts")

    def stored_profiles(self) -> DataFrame:
        return self.read("stored_profiles")

    def post_log(self) -> DataFrame:
        return self.read("post_log")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the scan is narrow.

    A table stored as one large row group scans as one partition, which would leave a
    tokeniser on one core. Only then are rows redistributed round-robin to the
    session's default parallelism; a scan that already has that many partitions, as a
    large multi-file table does, is returned unchanged and costs no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
