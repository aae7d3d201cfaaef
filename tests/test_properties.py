"""Properties: generated texts against the direct tokeniser, and laws of the tables."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalmill.constants import STOP_WORDS
from signalmill.functions.text import post_text, with_top_terms
from signalmill.plans import queries as Q
from tests import bruteforce as B
from tests.conftest import data_root, rows_of

# Characters from several scripts, digits, marks, punctuation and white space; all
# letters here are classified the same way by every current Unicode version.
ALPHABET = (
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    "éÉçàÀüÜßøÅİıΣσςΟΔαβγжЖдДданные日本語数据한국어١٢٣"
    " \t\n.,;:!?'\"-_&#<>/()[]{}@́̈🎉😀"
)
WORDS = st.sampled_from(STOP_WORDS + ["go", "ai", "rust", "Rust", "RUST", "x27", "quot", "İSTANBUL", "ΟΔΟΣ", "çà"])
TEXT = st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=12), WORDS), max_size=40).map(" ".join)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=8))
def test_tags_match_direct_tokeniser(spark, rows):
    df = spark.createDataFrame(list(enumerate(r for r in rows)), "i int, p struct<title:string,body:string>")
    df = df.select("i", "p.title", "p.body")
    got = {r["i"]: r["tags"] for r in with_top_terms(df, post_text(F.col("title"), F.col("body")), "tags").collect()}
    for i, (title, body) in enumerate(rows):
        assert got[i] == B.top_terms(title, body)


def test_profile_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    for r in Q.scored_round_profiles(spark, d).collect():
        assert sum(r["active_hours"].values()) == r["post_count"]
        assert sum(r["top_subreddits"].values()) <= r["post_count"]
        assert r["first_seen"] <= r["last_seen"]
        assert len(r["top_keywords"]) <= 15 and len(set(r["top_keywords"])) == len(r["top_keywords"])
        assert len(r["signals"]) == 7 and all(0.0 <= v <= 1.0 for v in r["signals"].values())


def test_tag_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    for r in Q.enriched_posts(spark, d).collect():
        tags = r["tags"]
        assert tags is not None and len(tags) <= 10 and len(set(tags)) == len(tags)
        assert all(len(t.encode()) > 2 and t not in STOP_WORDS for t in tags)


def test_repartitioning_changes_nothing(spark):
    d = os.path.join(data_root(), "sf0.01")
    a = Q.history_profiles(spark, d)
    posts = Q._tables(spark, d).stored_posts().repartition(7, "title")
    from signalmill.operators.profiles import history_profiles
    b = history_profiles(posts)
    assert rows_of(a) == rows_of(b)


def test_trends_sum_to_tag_counts(spark):
    d = os.path.join(data_root(), "odd")
    trends = Q.keyword_trends(spark, d).groupBy("tag").agg(F.sum("posts").alias("posts"))
    assert sorted(map(tuple, trends.collect())) == sorted(map(tuple, Q.tag_counts(spark, d).collect()))
