"""Physical plan properties: no Python in the hot path, no needless shuffles, pruning."""

import os

from pyspark.sql import functions as F

from signalmill.operators import posts as P
from signalmill.plans import queries as Q
from signalmill.sinks.tables import TableStore
from signalmill.sources import landing as L
from signalmill.sources.tables import TableFolder
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_is_narrow_and_jvm_only(spark):
    posts = TableFolder(spark, os.path.join(data_root(), "sf0.01")).stored_posts()
    plan = _plan(P.enriched_posts(posts))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_pruning_and_pushdown(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _plan(Q.post_engagement(spark, d))
    assert "ReadSchema: struct<id:string,score:bigint,num_comments:bigint>" in plan
    plan = _plan(Q.subreddit_activity(spark, d))
    assert "EqualTo(source,reddit)" in plan
    plan = _plan(Q.hn_top_ids(spark, d))
    assert "EqualTo(kind,hn_top)" in plan


def test_per_group_top_n_limits_before_shuffle(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _plan(Q.author_leaderboard(spark, d))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_a_large_round_is_not_gathered_by_its_number(spark, scratch_dir):
    # Without size limits for broadcasts, only the joins' own hints keep a round's rows spread.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store, rows = TableStore(spark, scratch_dir), spark.range(100).selectExpr("1L cycle_id", "id", "timestamp'2026-01-01' fetched_at")
        store.write_rounds("t", rows)
        once = store.read_rounds("t", rows.schema)
        store.write_rounds("t", rows)
        for found in (once, store.read_rounds("t", rows.schema), rows.join(L.round_as_of(rows), "cycle_id")):
            plan = _plan(found)
            assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
            assert found.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
