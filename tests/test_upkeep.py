"""Erasing an account, scoring by a new keyword file, further feeds, and rounds that become empty."""

import json
import os

import pytest
from pyspark.sql import functions as F

from signalmill.plans import cycle as C
from signalmill.plans import queries as Q
from signalmill.plans import upkeep as U
from signalmill.schemas import FEED_LANDING, POST_LOG, STORED_POSTS, STORED_PROFILES
from signalmill.sinks.tables import TableStore
from signalmill.sources.tables import TableFolder
from tests import bruteforce as B
from tests.conftest import data_root, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erase_account(spark, scratch_dir, scale):
    data_dir, own = os.path.join(data_root(), scale), ("hackernews", "digest_relay")
    posts, log, landing = (B.table(data_dir, name) for name in ("stored_posts", "post_log", "feed_landing"))
    ids = {p["id"] for p in posts if (p["source"], p["author"]) == own}
    ids |= {p["id"] for p in B.hn_items(data_dir) if (p["source"], p["author"]) == own}
    for message in log:
        value, error = B.parse(message["value"].decode())
        if not error and isinstance(value, dict) and (value.get("source"), value.get("author")) == own:
            ids.add(value["id"])

    def is_item(r):
        item = B.decode_item(r["payload"]) if r["kind"] == "hn_item" else None
        return item is not None and f"hn_{item['id']}" in ids

    profiles = B.table(data_dir, "stored_profiles")
    removed = {
        "feed_landing": sum(map(is_item, landing)), "post_log": sum(m["key"].decode() in ids for m in log),
        "stored_posts": sum(p["id"] in ids for p in posts), "stored_profiles": sum((p["source"], p["username"]) == own for p in profiles),
    }
    total = {"feed_landing": len(landing), "post_log": len(log), "stored_posts": len(posts), "stored_profiles": len(profiles)}
    found = {r.table_name: (r.removed, r.kept) for r in Q.erase_account(spark, data_dir, out_dir=scratch_dir).collect()}
    assert found == {name: (removed[name], total[name] - removed[name]) for name in total} and removed["stored_posts"] > 0

    # A second run, on the written tables, removes nothing.
    once, after = TableStore(spark, scratch_dir), os.path.join(scratch_dir, "after")
    for name, schema in (("feed_landing", FEED_LANDING), ("post_log", POST_LOG), ("stored_posts", STORED_POSTS), ("stored_profiles", STORED_PROFILES)):
        once.read(name, schema).write.parquet(f"{after}/{name}.parquet")
    TableFolder(spark, data_dir).watch_list().write.parquet(f"{after}/watch_list.parquet")
    assert all(r.removed == 0 for r in Q.erase_account(spark, after).collect())


def _landing(spark, rows):
    rows = spark.createDataFrame(rows, "cycle_id long, kind string, payload string, day int")
    at = F.date_add(F.lit("2026-01-01").cast("date"), F.col("day")).cast("timestamp")
    return rows.select("cycle_id", "kind", F.lit(None).cast("string").alias("channel"), at.alias("fetched_at"), "payload")


def test_a_further_feed_joins_its_rounds(spark, scratch_dir):
    # Posts made up for this test: the new feed adds to a landed round and brings one of its own.
    landing = _landing(spark, [(1, "hn_top", "[5]", 1), (1, "hn_item", '{"id":5,"by":"ann","title":"rust rust","score":3}', 1)])
    watch = spark.createDataFrame([], "position long, subreddit string")
    feed = spark.createDataFrame(
        [(1, 4, "x_1", "x", "ann", "python news", 2), (1, 2, "x_2", "x", "ann", "docker news", 1), (2, 0, "x_3", "x", "bob", "later", 0)],
        "cycle_id long, position long, id string, source string, author string, title string, score long",
    ).selectExpr("*", "'' body", "'' url", "0L num_comments", "timestamp'2026-01-05' created_at", "timestamp'2026-01-05' fetched_at", "'' subreddit")
    store = TableStore(spark, scratch_dir)
    found = {(r.username, r.source): (r.post_count, r.total_engagement, r.top_keywords) for r in C.run_rounds(store, landing, watch, None, feeds=[feed]).collect()}
    assert found == {("ann", "hackernews"): (1, 3, ["rust"]), ("ann", "x"): (2, 3, ["docker", "news", "python"]), ("bob", "x"): (1, 0, ["later"])}
    assert store.read_rounds(C.MESSAGES, C.MESSAGES_SCHEMA).count() == 4


def test_a_round_that_becomes_empty_loses_its_posts(spark, scratch_dir):
    store, watch = TableStore(spark, scratch_dir), spark.createDataFrame([], "position long, subreddit string")
    first = _landing(spark, [(1, "hn_top", "[5]", 1), (1, "hn_item", '{"id":5,"by":"ann","title":"rust"}', 1), (2, "hn_top", "[5]", 1), (2, "hn_item", '{"id":5,"by":"ann"}', 1)])
    C.write_round_outputs(store, first, watch)
    assert store.read_rounds(C.ROUND_POSTS, C.ROUND_POSTS_SCHEMA).count() == 2
    # A later, empty ranking of round 1 leaves it without posts.
    C.write_round_outputs(store, first.where("cycle_id = 1").unionAll(_landing(spark, [(1, "hn_top", "[]", 2)])), watch)
    assert [r.cycle_id for r in store.read_rounds(C.ROUND_POSTS, C.ROUND_POSTS_SCHEMA).collect()] == [2]
    assert [r.cycle_id for r in store.read_rounds(C.MESSAGES, C.MESSAGES_SCHEMA).collect()] == [2]


def test_a_round_keeps_its_rejects_in_one_file(spark, scratch_dir):
    # Broken payloads made up for this test.
    store, watch = TableStore(spark, scratch_dir), spark.createDataFrame([], "position long, subreddit string")
    C.write_round_outputs(store, _landing(spark, [(1, "hn_item", f"broken {n}", 1) for n in range(50)]), watch)
    folder = os.path.join(store.latest_path(C.QUARANTINE), "cycle_id=1")
    assert len([name for name in os.listdir(folder) if name.endswith(".parquet")]) == 1
    assert store.read_rounds(C.QUARANTINE, C.QUARANTINE_SCHEMA).count() == 50


def test_withdrawing_a_round_looks_only_for_its_own_posts(spark, scratch_dir):
    # Posts made up for this test.
    store, watch = TableStore(spark, scratch_dir), spark.createDataFrame([], "position long, subreddit string")
    item = '{"id":%d,"by":"%s","title":"rust"}'
    landing = _landing(spark, [(1, "hn_top", "[5]", 1), (1, "hn_item", item % (5, "ann"), 1), (2, "hn_top", "[6]", 1), (2, "hn_item", item % (6, "bob"), 1)])
    C.run_rounds(store, landing, watch, None)
    store.create_if_absent(U.LANDING_TABLE, FEED_LANDING, landing)
    assert [r.username for r in U.withdraw_round(store, None, 2).collect()] == ["ann"]
    assert rows_of(store.read("withdrawn_ids", STORED_POSTS[:1])) == [("hn_6",)]
    assert rows_of(store.read("withdrawn_authors", STORED_PROFILES[:2])) == [("bob", "hackernews")]
