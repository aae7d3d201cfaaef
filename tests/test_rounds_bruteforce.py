"""Landing decoding, round posts, tagging, profiles and merges against a direct
row-at-a-time statement of the same rules (tests/bruteforce.py)."""

import os

import pytest

from signalmill.plans import queries as Q
from tests import bruteforce as B
from tests.conftest import data_root, norm, rows_of

SCALES = ["sf0.001", "sf0.01", "odd"]


def _d(scale):
    return os.path.join(data_root(), scale)


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_payload_rejects(spark, scale):
    got = {tuple(r)[:5] for r in Q.payload_rejects(spark, _d(scale)).collect()}
    assert {tuple(norm(v) for v in r) for r in got} == {tuple(norm(v) for v in r) for r in B.rejects(_d(scale))}


@pytest.mark.parametrize("scale", SCALES)
def test_hn_top_ids(spark, scale):
    assert rows_of(Q.hn_top_ids(spark, _d(scale))) == _sorted(B.hn_top_ids(_d(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_hn_posts(spark, scale):
    cols = ["cycle_id", "item_id"] + B.POST_KEYS
    want = _sorted([[p[c] for c in cols] for p in B.hn_items(_d(scale))])
    assert rows_of(Q.hn_posts(spark, _d(scale)).select(*cols)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_reddit_listing_rows(spark, scale):
    cols = ["cycle_id", "channel", "position", "rank", "fetched_at", "reddit_id", "author", "title",
            "selftext", "url", "score", "num_comments", "created_utc", "subreddit"]
    want = _sorted([[d[c] for c in cols] for d in B.listing_children(_d(scale))])
    assert rows_of(Q.reddit_listing_rows(spark, _d(scale)).select(*cols)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_all_posts_and_tags(spark, scale):
    cols = ["cycle_id", "seq"] + B.POST_KEYS + ["tags"]
    want = _sorted([[p[c] for c in cols] for p in B.enriched(_d(scale))])
    assert rows_of(Q.enriched_posts(spark, _d(scale)).select(*cols)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_user_profiles(spark, scale):
    cols = ["cycle_id", "username", "source", "post_count", "avg_score", "total_engagement", "top_keywords",
            "active_hours", "top_subreddits", "first_seen", "last_seen", "updated_at"]
    want = _sorted([[p[c] for c in cols] for p in B.user_profiles(_d(scale))])
    assert rows_of(Q.user_profiles(spark, _d(scale)).select(*cols)) == want
