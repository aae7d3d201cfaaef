"""Small hand-built inputs with hand-derived results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from signalmill.operators import posts as P
from signalmill.operators import profiles as PR
from signalmill.operators import signals as S
from signalmill.schemas import FEED_LANDING, WATCH_LIST
from signalmill.sources import landing as L

T = dt.datetime


@pytest.mark.parametrize("title,body,tags", [
    ("Ape Coding [fiction]", None, ["ape", "coding", "fiction"]),
    ("AI in Go", "", []),
    ("foo", "bar", ["bar", "foo"]),
    ("Don't use C++ or gpt-4; snake_case 2026", None, ["2026", "case", "don", "gpt", "snake", "use"]),
    ("日 çà éa ab", None, ["çà", "éa", "日"]),
    ("İSTANBUL ΟΔΟΣ", None, ["istanbul", "οδοσ"]),
    (None, "<p>it&#x27;s &quot;null&quot;</p>", ["quot", "null", "x27"]),
    ("lll kkk jjj iii hhh ggg fff eee ddd ccc bbb aaa", "lll",
     ["lll", "aaa", "bbb", "ccc", "ddd", "eee", "fff", "ggg", "hhh", "iii"]),
    (None, None, []),
    ("emoji 🎉🎉 tabs\tand\nnewlines café́", "x", ["café", "emoji", "newlines", "tabs"]),
])
def test_keyword_examples(spark, title, body, tags):
    df = spark.createDataFrame([(title, body)], "title string, body string")
    assert P.enriched_posts(df).collect()[0]["tags"] == tags


def _landing(spark, rows):
    return spark.createDataFrame(rows, FEED_LANDING)


def test_payload_examples(spark):
    t = T(2026, 1, 1)
    # Landing rows made up for this test, including deliberately broken payloads.
    rows = [
        (1, "hn_top", None, t, "[3,1,2]"),
        (1, "hn_item", None, t, '{"id":1,"by":"ana","title":"T","score":7,"time":86400}'),
        (1, "hn_item", None, t, '{"id":1,"score":"x"}'),
        (1, "hn_item", None, t, "{oops"),
        (1, "hn_item", None, t, "null"),
        (1, "hn_item", None, t, "{}"),
        (1, "hn_item", None, t, None),
        (1, "hn_item", None, t, '{"id":2,"title":5}'),
        (1, "reddit_listing", "golang", t, '{"data":{"children":[{"data":{"id":"a","created_utc":1.9}}]}}'),
        (1, "reddit_listing", "golang", t, '{"data":{"children":[]}}'),
        (1, "reddit_listing", "python", t, "{broken"),
        (1, "reddit_listing", "golang", t, '{"data":{"children":[{"data":{"id":"b","num_comments":"7"}}]}}'),
        (1, "mystery", None, t, "{}"),
        (1, "hn_item", None, t, '{"id":1,"by":"ana","title":"T","score":7,"time":86400}'),
    ]
    watch = spark.createDataFrame([(1, "golang")], WATCH_LIST)
    decoded = L.decode(_landing(spark, rows), watch)
    top = L.hn_top_ids(decoded, 2).orderBy("rank").collect()
    assert [(r["rank"], r["item_id"]) for r in top] == [(0, 3), (1, 1)]
    items = L.hn_posts(decoded).collect()
    assert len(items) == 1
    item = items[0]
    assert (item["id"], item["body"], item["url"], item["subreddit"], item["num_comments"]) == ("hn_1", "", "", "", 0)
    assert item["created_at"] == T(1970, 1, 2)
    stories = L.hn_top_stories(decoded, 2).collect()
    assert [(r["rank"], r["id"]) for r in stories] == [(1, "hn_1")]
    reddit = L.reddit_posts(L.reddit_listing_rows(decoded)).collect()
    assert [(r["id"], r["created_at"]) for r in reddit] == [("reddit_a", T(1970, 1, 1, 0, 0, 1))]
    rejected = sorted(((r["kind"], r["payload"]) for r in L.payload_rejects(decoded).collect()), key=repr)
    assert rejected == sorted([
        ("hn_item", '{"id":1,"score":"x"}'), ("hn_item", "{oops"), ("hn_item", "null"),
        ("hn_item", "{}"), ("hn_item", None), ("hn_item", '{"id":2,"title":5}'),
        ("reddit_listing", '{"data":{"children":[{"data":{"id":"b","num_comments":"7"}}]}}'),
        ("mystery", "{}"),
    ], key=repr)
    numbered = P.all_posts(decoded).orderBy("seq").collect()
    assert [(r["seq"], r["id"]) for r in numbered] == [(0, "hn_1"), (1, "reddit_a")]


# Two rounds of posts made up for these tests; authors and texts are not real.
ROUND1 = [
    (1, 0, "hn_1", "hackernews", "ana", "Show HN: LLM inference in Rust", "rust, RUST and an LLM", 100, 50, "", T(2026, 2, 28, 8)),
    (1, 1, "hn_2", "hackernews", "ana", "AI model training", "", 300, 50, "", T(2026, 3, 1)),
    (1, 2, "reddit_a", "reddit", "ana", "The ETF market", "", 2000, 2000, "finance", T(2026, 3, 15)),
    (1, 3, "reddit_b", "reddit", "[deleted]", "Docker API", "", 5, 0, "golang", T(2026, 3, 15, 12)),
    (1, 4, "reddit_c", "reddit", "bo", "It is a go", "", -4, 1, "golang", T(2026, 1, 1, 23)),
]
ROUND2 = [
    (2, 0, "hn_1", "hackernews", "ana", "Edited title", "", 150, 60, "", T(2026, 2, 28, 8)),
    (2, 1, "reddit_d", "reddit", "ana", "Python cloud", "", 10, 0, "programming", T(2026, 3, 10, 0, 15)),
]
ROUND_SCHEMA = ("cycle_id bigint, seq bigint, id string, source string, author string, title string, "
                "body string, score bigint, num_comments bigint, subreddit string, created_at timestamp")


def _round(spark, rows, fetched):
    df = spark.createDataFrame(rows, ROUND_SCHEMA)
    return P.enriched_posts(df.withColumn("url", F.lit("")).withColumn("fetched_at", F.lit(fetched)))


def _scored(spark, tagged, as_of, cycle):
    as_of_df = spark.createDataFrame([(cycle, as_of)], "cycle_id bigint, updated_at timestamp")
    return S.with_signals(PR.user_profiles(tagged, as_of_df), F.col("updated_at"))


def test_round_one_profiles(spark):
    tagged = _round(spark, ROUND1, T(2026, 3, 16))
    tags = {r["id"]: r["tags"] for r in tagged.collect()}
    assert tags == {
        "hn_1": ["rust", "llm", "inference", "show"], "hn_2": ["model", "training"],
        "reddit_a": ["etf", "market"], "reddit_b": ["api", "docker"], "reddit_c": [],
    }
    virality = {r["id"]: round(r["virality"], 6) for r in S.post_virality(tagged).collect()}
    assert virality == {"hn_1": 0.04, "hn_2": 0.08, "reddit_a": 1.0, "reddit_b": 0.001, "reddit_c": 0.0}
    fresh = S.post_freshness(tagged, F.lit(T(2026, 3, 16)))
    assert {r["id"]: round(r["freshness"], 6) for r in fresh.collect()} == {
        "hn_1": 0.0, "hn_2": 0.0, "reddit_a": 0.367879, "reddit_b": 0.606531, "reddit_c": 0.0}
    profiles = {(r["username"], r["source"]): r for r in _scored(spark, tagged, T(2026, 3, 16), 1).collect()}
    assert set(profiles) == {("ana", "hackernews"), ("ana", "reddit"), ("bo", "reddit")}
    a = profiles[("ana", "hackernews")]
    assert (a["post_count"], a["total_engagement"], a["avg_score"]) == (2, 600, 300.0)
    assert a["top_keywords"] == ["rust", "llm", "inference", "show", "model", "training"]
    assert a["active_hours"] == {0: 1, 8: 1} and a["top_subreddits"] == {}
    sig = {k: round(v, 6) for k, v in a["signals"].items()}
    assert sig == {"tech_interest": 0.1, "finance_interest": 0.0, "ai_interest": 0.4, "high_influence": 0.1,
                   "influence_score": 0.3, "activity_consistency": 0.218104, "recency": 0.5}
    r = profiles[("ana", "reddit")]
    assert r["top_subreddits"] == {"finance": 1}
    assert round(r["signals"]["recency"], 6) == 0.966667 and r["signals"]["influence_score"] == 1.0
    b = profiles[("bo", "reddit")]
    assert b["top_keywords"] == [] and b["signals"]["influence_score"] == 0.0 and b["signals"]["recency"] == 0.0


def test_topic_score_counts_repeats_and_case(spark):
    df = spark.createDataFrame([(["API", "rust", None, "api"],)], "top_keywords array<string>")
    words = F.array(F.lit("api"), F.lit("rust"), F.lit("api"), F.lit("go"))
    score = df.select(S.topic_score(F.col("top_keywords"), words, F.lit(4)).alias("s")).collect()[0]["s"]
    assert score == 0.75


def test_trailing_text_is_refused(spark):
    t = T(2026, 1, 1)
    # Payloads made up for this test; two carry text after a complete JSON value.
    rows = [
        (1, "hn_top", None, t, "[1,2] x"),
        (2, "hn_top", None, t, " [3] \n"),
        (2, "hn_item", None, t, '{"id":3} junk'),
        (2, "hn_item", None, t, ' {"id":3,"title":"ok"}\n'),
        (3, "hn_item", None, t, '{"id":4}}'),
        (3, "hn_item", None, t, '{"id":5} {"id":6}'),
        (3, "hn_item", None, t, '{"id":7,"title":"a {[ b"}'),
    ]
    watch = spark.createDataFrame([(1, "golang")], WATCH_LIST)
    decoded = L.decode(_landing(spark, rows), watch)
    rejected = sorted(r["payload"] for r in L.payload_rejects(decoded).collect())
    assert rejected == sorted(["[1,2] x", '{"id":3} junk', '{"id":4}}', '{"id":5} {"id":6}'])
    assert [r["id"] for r in L.hn_top_stories(decoded).collect()] == ["hn_3"]


def test_valid_payloads_are_accepted_whatever_their_unused_fields(spark):
    t = T(2026, 1, 1)
    child = '{"kind":"t3","data":{"id":"a","link_flair_richtext":[],"gildings":{},"title":"[x}","created_utc":%s}}'
    listing = '{"kind":"Listing","data":{"children":[%s]}}'
    # Payloads made up for this test.
    rows = [
        (1, "hn_item", None, t, '{"id":1,"title":"{x}","kids":[2]}'),
        (1, "hn_item", None, t, '{"title":"\\u007b","zeta":{"b":[],"a":{}},"id":2}'),
        (1, "hn_item", None, t, '{"id":3,"id":4}'),
        (1, "hn_item", None, t, '{"id":5,"time":9000000000000000000}'),
        (1, "hn_item", None, t, '{"id":6},{"id":7}'),
        (2, "reddit_listing", "golang", t, listing % (child % "1.5")),
        (3, "reddit_listing", "golang", t, listing % (child % "1e300")),
        (4, "reddit_listing", "golang", t, listing % '{"kind":"t3","data":7}'),
    ]
    decoded = L.decode(_landing(spark, rows), spark.createDataFrame([(1, "golang")], WATCH_LIST))
    assert sorted(r["id"] for r in L.hn_posts(decoded).collect()) == ["hn_1", "hn_2", "hn_4"]
    posts = L.reddit_posts(L.reddit_listing_rows(decoded)).collect()
    assert [(r["cycle_id"], r["id"], r["title"]) for r in posts] == [(2, "reddit_a", "[x}")]
    assert len(L.payload_rejects(decoded).collect()) == 4
