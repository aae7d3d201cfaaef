"""Explicit schemas of every table the pipeline reads or writes."""

from pyspark.sql import types as T

FEED_LANDING = T.StructType([
    T.StructField("cycle_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

WATCH_LIST = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("subreddit", T.StringType()),
])

LEXICON_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

POST_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("subreddit", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
]
STORED_POSTS = T.StructType(POST_FIELDS)
POST_COLUMNS = [f.name for f in POST_FIELDS]

# Columns of a decoded post before tagging, in the order the cycle tables use.
CYCLE_POST_COLUMNS = [
    "id", "source", "author", "title", "body", "url", "score", "num_comments",
    "created_at", "fetched_at", "subreddit",
]

PROFILE_FIELDS = [
    T.StructField("username", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("post_count", T.LongType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("total_engagement", T.LongType()),
    T.StructField("top_keywords", T.ArrayType(T.StringType())),
    T.StructField("active_hours", T.MapType(T.IntegerType(), T.LongType())),
    T.StructField("top_subreddits", T.MapType(T.StringType(), T.LongType())),
    T.StructField("signals", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
]
STORED_PROFILES = T.StructType(PROFILE_FIELDS)
PROFILE_COLUMNS = [f.name for f in PROFILE_FIELDS]

POST_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

# JSON value of a published post message; times are RFC 3339 text.
MESSAGE_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("subreddit", T.StringType()),
])

TABLE_SCHEMAS = {
    "feed_landing": FEED_LANDING,
    "watch_list": WATCH_LIST,
    "lexicon_files": LEXICON_FILES,
    "stored_posts": STORED_POSTS,
    "stored_profiles": STORED_PROFILES,
    "post_log": POST_LOG,
}
