"""Stored-table queries against their plain-SQL statements, run in DuckDB."""

import os

import pytest

from signalmill.operators import reports as R
from signalmill.operators import signals as S
from signalmill.plans import queries as Q
from tests.conftest import data_root, duck_rows, rows_of

CASES = {
    "post_engagement": R.POST_ENGAGEMENT_SQL,
    "flat_signals": R.FLAT_SIGNALS_SQL,
    "table_counts": R.TABLE_COUNTS_SQL,
    "posts_by_source": R.POSTS_BY_SOURCE_SQL,
    "message_count": R.MESSAGE_COUNT_SQL,
    "recent_posts": R.RECENT_POSTS_SQL,
    "top_ai_users": R.TOP_AI_USERS_SQL,
    "high_ai_users": R.HIGH_AI_USERS_SQL,
    "profile_segments": R.PROFILE_SEGMENTS_SQL,
    "tag_counts": R.TAG_COUNTS_SQL,
    "tag_search": R.TAG_SEARCH_SQL,
    "keyword_trends": R.KEYWORD_TRENDS_SQL,
    "subreddit_activity": R.SUBREDDIT_ACTIVITY_SQL,
    "hourly_activity": R.HOURLY_ACTIVITY_SQL,
    "author_leaderboard": R.AUTHOR_LEADERBOARD_SQL,
    "top_viral_posts": R.TOP_VIRAL_POSTS_SQL,
    "influence_score": S.INFLUENCE_SCORE_SQL,
    "recency": S.RECENCY_SQL,
    "activity_consistency": S.ACTIVITY_CONSISTENCY_SQL,
    "post_virality": S.POST_VIRALITY_SQL,
    "post_freshness": S.POST_FRESHNESS_SQL,
    "post_signals": S.POST_SIGNALS_SQL,
    "topic_affinity": S.TOPIC_AFFINITY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    got = rows_of(getattr(Q, name)(spark, data_dir))
    want = duck_rows(CASES[name], data_dir)
    assert got == want
