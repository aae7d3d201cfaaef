"""Engagement forecasts, audiences found from data, alerts, stream lag and withdrawn rounds."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from signalmill.operators import forecast as FC
from signalmill.plans import cycle as C
from signalmill.plans import queries as Q
from signalmill.plans import upkeep as U
from signalmill.schemas import FEED_LANDING, STORED_POSTS, STORED_PROFILES
from signalmill.sinks.tables import TableStore
from signalmill.sources.tables import TableFolder
from tests.conftest import data_root, rows_of


def test_forecast_learns_from_earlier_rounds_only(spark):
    posts = Q.all_posts(spark, os.path.join(data_root(), "sf0.1")).drop("title", "body", "url").cache()
    found = {r.id: r for r in FC.engagement_forecast(FC.growth_steps(posts)).collect()}
    latest = posts.agg(F.max("cycle_id")).first()[0]
    history = {}
    for r in posts.orderBy("cycle_id", F.desc("seq")).collect():
        history.setdefault(r.id, {})[r.cycle_id] = (r.score or 0) + 2 * (r.num_comments or 0)
    want = {i: list(h.values())[-2:] for i, h in history.items() if latest in h and len(h) > 1}
    assert {i: [r.previous_engagement, r.actual_engagement] for i, r in found.items()} == want
    error = sum(abs(r.forecast - r.actual_engagement) for r in found.values())
    assert error <= 0.5 * sum(abs(a - b) for a, b in want.values())
    # Other counts in the latest round change no forecast.
    now = F.col("cycle_id") == latest
    other = posts.withColumn("score", F.when(now, F.lit(7)).otherwise(F.col("score"))).withColumn("num_comments", F.when(~now, F.col("num_comments")))
    again = FC.engagement_forecast(FC.growth_steps(other)).collect()
    assert {r.id: r.forecast for r in again} == pytest.approx({i: r.forecast for i, r in found.items()})


def _least_cost(points: np.ndarray, k: int, starts: int = 60) -> float:
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == c].mean(0) if (near == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


def _landing(spark, rows):
    rows = spark.createDataFrame(rows, "cycle_id long, kind string, payload string, day int")
    at = F.date_add(F.lit("2026-01-01").cast("date"), F.col("day")).cast("timestamp")
    return rows.select("cycle_id", "kind", F.lit(None).cast("string").alias("channel"), at.alias("fetched_at"), "payload")


def test_withdrawn_round_leaves_no_trace(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "odd")
    t = TableFolder(spark, data_dir)
    lexicon = C.load_lexicon(t.lexicon_files(), 1)
    expected, store = TableStore(spark, os.path.join(scratch_dir, "never")), TableStore(spark, os.path.join(scratch_dir, "taken"))
    want = rows_of(C.run_rounds(expected, t.feed_landing().where("cycle_id <> 2"), t.watch_list(), lexicon, t.stored_posts(), t.stored_profiles()))
    posts = rows_of(expected.read(C.POSTS_TABLE, STORED_POSTS))
    assert rows_of(Q.withdraw_round(spark, data_dir, out_dir=store.root)) == want
    moved = lambda: rows_of(store.read_rounds(U.WITHDRAWN, FEED_LANDING))
    # Again, and for a round that never landed: nothing changes.
    for cycle_id in (2, 99):
        assert rows_of(store.read(C.POSTS_TABLE, STORED_POSTS)) == posts
        assert moved() == rows_of(t.feed_landing().where("cycle_id = 2"))
        assert rows_of(store.read(U.LANDING_TABLE, FEED_LANDING)) == rows_of(t.feed_landing().where("cycle_id <> 2"))
        assert rows_of(U.withdraw_round(store, lexicon, cycle_id)) == want
    # The round job over what is left of the landing rows doesn't bring the round back.
    assert rows_of(C.run_rounds(store, store.read(U.LANDING_TABLE, FEED_LANDING), t.watch_list(), lexicon)) == want
    assert rows_of(store.read(C.PROFILES_TABLE, STORED_PROFILES)) == want
