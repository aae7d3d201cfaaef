"""The versioned table store and the narrow-scan spread."""

import os

from signalmill.schemas import STORED_POSTS
from signalmill.sinks.tables import TableStore
from signalmill.sources.tables import TableFolder, spread
from tests.conftest import data_root, rows_of


def test_incomplete_version_is_ignored(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    posts = TableFolder(spark, os.path.join(data_root(), "sf0.001")).stored_posts()
    store.write("raw_posts", posts)
    # A version folder without the commit marker stands for a write that failed.
    broken = os.path.join(scratch_dir, "raw_posts", "v=000002")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert store.latest_path("raw_posts").endswith("v=000001")
    assert rows_of(store.read("raw_posts", STORED_POSTS)) == rows_of(posts)
    # The next write gets a fresh version after the failed one and becomes current.
    store.write("raw_posts", posts.limit(3))
    assert store.latest_path("raw_posts").endswith("v=000003")
    assert store.read("raw_posts", STORED_POSTS).count() == 3


def test_rounds_take_the_newest_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "cycle_id bigint, x string")
    second = spark.createDataFrame([(2, "c")], "cycle_id bigint, x string")
    store.write_rounds("t", first)
    store.write_rounds("t", second)
    got = sorted(map(tuple, store.read_rounds("t", first.schema).collect()))
    assert got == [(1, "a"), (2, "c")]
    assert sorted(map(tuple, store.read_all_versions("t", first.schema).collect())) == [(1, "a"), (2, "b"), (2, "c")]


def test_spread_only_narrow_scans(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism)
    assert spread(wide) is wide
