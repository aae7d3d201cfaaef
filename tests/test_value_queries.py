"""Queries about texts, profiles and audiences against direct statements of their rules."""

import collections
import fractions
import os

import pytest
from pyspark.sql import functions as F
from signalmill.plans import queries as Q
from signalmill.schemas import FEED_LANDING
from signalmill.sources import landing as L
from tests import bruteforce as B
from tests.conftest import data_root, norm, rows_of

SCALES = ["sf0.001", "odd"]


def _d(scale):
    return os.path.join(data_root(), scale)


def _rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_texts_of_stored_posts(spark, scale):
    tokens, terms, counts = [], [], []
    for p in B.table(_d(scale), "stored_posts"):
        found = B.TOKEN.findall(B.simple_lower((p["title"] or "") + " " + (p["body"] or "")))
        kept = [(k, t) for k, t in enumerate(found) if len(t.encode()) > 2 and t not in B.STOP]
        tokens += [(p["id"], k, t) for k, t in enumerate(found)]
        terms += [(p["id"], k, t) for k, t in kept]
        counts += [(p["id"], t, n) for t, n in collections.Counter(t for _, t in kept).items()]
    assert rows_of(Q.post_tokens(spark, _d(scale))) == _rows(tokens)
    assert rows_of(Q.post_terms(spark, _d(scale))) == _rows(terms)
    assert rows_of(Q.term_frequencies(spark, _d(scale))) == _rows(counts)


@pytest.mark.parametrize("scale", SCALES)
def test_parts_of_round_profiles(spark, scale):
    profiles = B.user_profiles(_d(scale))
    for query, columns in (
        (Q.profile_totals, ["post_count", "total_engagement", "avg_score"]),
        (Q.profile_seen_range, ["first_seen", "last_seen"]),
        (Q.profile_active_hours, ["active_hours"]),
        (Q.profile_subreddits, ["top_subreddits"]),
        (Q.profile_keywords, ["top_keywords"]),
    ):
        columns = ["cycle_id", "source", "username", *columns]
        assert rows_of(query(spark, _d(scale)).select(*columns)) == _rows([[p[c] for c in columns] for p in profiles])
    posts = [[p[c] for c in ("cycle_id", "seq", *B.POST_KEYS)] for p in B.all_posts(_d(scale)) if p["author"] not in ("", "[deleted]")]
    assert rows_of(Q.attributable_posts(spark, _d(scale)).select("cycle_id", "seq", *B.POST_KEYS)) == _rows(posts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_responses(spark, scale):
    landing, watched = B.distinct_landing(_d(scale)), B.watch(_d(scale))
    rounds = {r["cycle_id"] for r in landing}
    ranked = {r["cycle_id"] for r in landing if r["kind"] == "hn_top" and B.decode_top(r["payload"]) is not None}
    listed = {(r["cycle_id"], r["channel"]) for r in landing if r["kind"] == "reddit_listing" and B.decode_listing(r["payload"]) is not None}
    items = {(p["cycle_id"], p["item_id"]) for p in B.hn_items(_d(scale))}
    want = [(c, "hn_top", "") for c in rounds - ranked]
    want += [(c, "reddit_listing", s) for c in rounds for s in watched if (c, s) not in listed]
    want += [(c, "hn_item", str(i)) for c, i in {(c, i) for c, _, i in B.hn_top_ids(_d(scale))} - items if i]
    assert rows_of(Q.missing_responses(spark, _d(scale))) == _rows(want)


def test_null_ids_keep_their_place_in_a_ranking(spark):
    # Payloads made up for this test.
    rows = [(1, "hn_top", None, "[5,null,7]"), (2, "hn_top", None, "[null]"), (3, "hn_top", None, "[1,\"2\"]"), (1, "hn_item", None, '{"id":7}')]
    landing = spark.createDataFrame(rows, "cycle_id long, kind string, channel string, payload string").withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp"))
    decoded = L.decode(landing.select(*FEED_LANDING.fieldNames()), spark.createDataFrame([], "position long, subreddit string"))
    assert rows_of(L.hn_top_ids(decoded)) == [(1, 0, 5), (1, 1, 0), (1, 2, 7), (2, 0, 0)]
    assert [r.cycle_id for r in L.payload_rejects(decoded).collect()] == [3]
    assert [(r.rank, r.id) for r in L.hn_top_stories(decoded).collect()] == [(2, "hn_7")]
