"""Reports over the stored post and profile tables: counts, rankings, tag statistics.

Rankings use ``row_number`` over a window; for per-feed top-N Spark applies the limit
before the shuffle as well, and a global top-N plans as a single take-ordered step.
Each ``*_SQL`` constant states the same result in plain SQL over the stored tables
(DuckDB dialect), used as an independent check of the DataFrame version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalmill.constants import EXPORT_SIGNALS
from signalmill.operators.posts import engagement, is_attributable
from signalmill.operators.signals import virality


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Stored profiles, one row per (username, source): repeated rows are copies."""
    return profiles.dropDuplicates(["username", "source"])


def signal(name: str, signals: str = "signals") -> Column:
    """A stored signal value; NULL when the key or the map is missing."""
    return F.try_element_at(F.col(signals), F.lit(name))


def ranked(df: DataFrame, order: list, n: int, partition: list | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (per ``partition``), with a 1-based rank."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= n)


# ---- simple table facts -----------------------------------------------------------

POST_ENGAGEMENT_SQL = """
SELECT id, coalesce(score, 0) + 2 * coalesce(num_comments, 0) AS engagement FROM stored_posts
"""


def post_engagement(posts: DataFrame) -> DataFrame:
    return posts.select("id", engagement().alias("engagement"))


FLAT_SIGNALS_SQL = """
SELECT DISTINCT username, source, """ + ", ".join(
    f"CAST(signals['{s}'] AS DOUBLE) AS {s}" for s in EXPORT_SIGNALS) + """
FROM stored_profiles
"""


def flat_signals(profiles: DataFrame, names=EXPORT_SIGNALS) -> DataFrame:
    """One numeric column per named signal; a missing key gives NULL."""
    return distinct_profiles(profiles).select(
        "username", "source", *[signal(n).alias(n) for n in names]
    )


TABLE_COUNTS_SQL = """
SELECT 'raw_posts' AS table_name, count(*) AS row_count FROM stored_posts
UNION ALL SELECT 'user_profiles', count(*) FROM stored_profiles
"""


def table_counts(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    return posts.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("raw_posts").alias("table_name"), "row_count"
    ).unionByName(profiles.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("user_profiles").alias("table_name"), "row_count"
    ))


POSTS_BY_SOURCE_SQL = "SELECT source, count(*) AS posts FROM stored_posts GROUP BY source"


def posts_by_source(posts: DataFrame) -> DataFrame:
    return posts.groupBy("source").agg(F.count(F.lit(1)).alias("posts"))


MESSAGE_COUNT_SQL = """
SELECT (SELECT sum(m + 1) FROM (SELECT max("offset") AS m FROM post_log GROUP BY topic, "partition"))::BIGINT
         AS end_offset_total,
       (SELECT count(*) FROM post_log) AS retained_messages
"""


def message_count(log: DataFrame) -> DataFrame:
    """Sum of partition end offsets (largest offset + 1) next to the retained rows."""
    ends = log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end"), F.count(F.lit(1)).alias("n")
    )
    return ends.agg(
        F.coalesce(F.sum("end"), F.lit(0)).cast("bigint").alias("end_offset_total"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("retained_messages"),
    )


RECENT_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY fetched_at DESC, id) AS rank, id, source, author,
       left(title, 60) AS title, score
FROM stored_posts ORDER BY fetched_at DESC, id LIMIT 10
"""


def recent_posts(posts: DataFrame, n: int = 10) -> DataFrame:
    top = posts.orderBy(F.desc("fetched_at"), "id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("fetched_at"), "id")).cast("bigint").alias("rank"),
        "id", "source", "author", F.substring("title", 1, 60).alias("title"), "score",
    )


# ---- signal rankings and segments ---------------------------------------------------

TOP_AI_USERS_SQL = """
SELECT row_number() OVER (ORDER BY ai_score DESC, username, source) AS rank, *
FROM (SELECT DISTINCT username, source, signals['ai_interest'] AS ai_score,
             signals['tech_interest'] AS tech_score, post_count FROM stored_profiles)
WHERE ai_score > 0.2 ORDER BY rank LIMIT 15
"""

HIGH_AI_USERS_SQL = """
SELECT row_number() OVER (ORDER BY ai_score DESC, username, source) AS rank, *
FROM (SELECT DISTINCT username, source, signals['ai_interest'] AS ai_score,
             signals['influence_score'] AS influence FROM stored_profiles)
WHERE ai_score > 0.5 ORDER BY rank LIMIT 20
"""


def top_by_signal(
    profiles: DataFrame, by: str, threshold: float, n: int, extra: dict[str, Column]
) -> DataFrame:
    """Profiles whose signal ``by`` exceeds ``threshold``, best first, top ``n``.

    Ties order by username then source. ``extra`` names further output columns.
    """
    scored = distinct_profiles(profiles).select(
        "username", "source", signal(by).alias("__by"), *[c.alias(k) for k, c in extra.items()]
    ).filter(F.col("__by") > threshold)
    order = [F.desc("__by"), "username", "source"]
    top = scored.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "username", "source", *[F.col(k) for k in extra], "__by",
    )


def top_ai_users(profiles: DataFrame, threshold: float = 0.2, n: int = 15) -> DataFrame:
    out = top_by_signal(profiles, "ai_interest", threshold, n, {
        "tech_score": signal("tech_interest"), "post_count": F.col("post_count"),
    })
    return out.select("rank", "username", "source", F.col("__by").alias("ai_score"), "tech_score", "post_count")


def high_ai_users(profiles: DataFrame, threshold: float = 0.5, n: int = 20) -> DataFrame:
    out = top_by_signal(profiles, "ai_interest", threshold, n, {"influence": signal("influence_score")})
    return out.select("rank", "username", "source", F.col("__by").alias("ai_score"), "influence")


# Audience segments: name -> list of (signal, comparison, threshold), all required.
DEFAULT_SEGMENTS = {
    "influential_ai": [("ai_interest", ">", 0.5), ("influence_score", ">", 0.5)],
    "active_tech": [("tech_interest", ">", 0.3), ("recency", ">", 0.5)],
    "stale": [("recency", "<", 0.1)],
}

PROFILE_SEGMENTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'influential_ai' AS segment, username, source FROM stored_profiles
   WHERE signals['ai_interest'] > 0.5 AND signals['influence_score'] > 0.5
  UNION ALL
  SELECT 'active_tech', username, source FROM stored_profiles
   WHERE signals['tech_interest'] > 0.3 AND signals['recency'] > 0.5
  UNION ALL
  SELECT 'stale', username, source FROM stored_profiles WHERE signals['recency'] < 0.1)
"""


def profile_segments(profiles: DataFrame, segments: dict = DEFAULT_SEGMENTS) -> DataFrame:
    """One row per profile and segment whose signal conditions it meets.

    A condition on a missing signal is not met. One pass: each profile carries the
    array of its segment names, which is exploded.
    """
    def cond(rules):
        out = F.lit(True)
        for name, op, value in rules:
            v = signal(name)
            out = out & (v > value if op == ">" else v < value)
        return F.coalesce(out, F.lit(False))

    names = F.array(*[F.when(cond(rules), F.lit(seg)) for seg, rules in segments.items()])
    return distinct_profiles(profiles).select(
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("segment"), "username", "source"
    )


# ---- tags -------------------------------------------------------------------------

def _post_tags(posts: DataFrame, *cols) -> DataFrame:
    """One row per stored post and distinct non-NULL tag it carries."""
    return posts.select(*cols, F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))


TAG_COUNTS_SQL = """
SELECT tag, count(DISTINCT id) AS posts
FROM (SELECT id, unnest(tags) AS tag FROM stored_posts) WHERE tag IS NOT NULL GROUP BY tag
"""


def tag_counts(posts: DataFrame) -> DataFrame:
    return _post_tags(posts, "id").groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


TAG_SEARCH_SQL = """
SELECT id, source, author, title, timezone('UTC', created_at) AS created_at
FROM stored_posts WHERE list_contains(tags, 'docker')
"""


def tag_search(posts: DataFrame, tag: str = "docker") -> DataFrame:
    return posts.filter(F.coalesce(F.array_contains("tags", F.lit(tag)), F.lit(False))).select(
        "id", "source", "author", "title", "created_at"
    )


KEYWORD_TRENDS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, tag, count(DISTINCT id) AS posts
FROM (SELECT id, created_at, unnest(tags) AS tag FROM stored_posts) WHERE tag IS NOT NULL
GROUP BY 1, 2
"""


def keyword_trends(posts: DataFrame) -> DataFrame:
    return _post_tags(posts, F.to_date("created_at").alias("day")).groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("posts")
    )


# ---- activity ---------------------------------------------------------------------

SUBREDDIT_ACTIVITY_SQL = """
SELECT subreddit, count(*) AS posts,
       count(DISTINCT CASE WHEN author <> '' AND author <> '[deleted]' THEN author END) AS authors,
       sum(coalesce(score, 0) + 2 * coalesce(num_comments, 0))::BIGINT AS total_engagement,
       timezone('UTC', min(created_at)) AS first_post, timezone('UTC', max(created_at)) AS last_post
FROM stored_posts WHERE source = 'reddit' AND subreddit <> '' GROUP BY subreddit
"""


def _reddit_subreddit_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(
        (F.col("source") == "reddit") & F.col("subreddit").isNotNull() & (F.col("subreddit") != "")
    )


def subreddit_activity(posts: DataFrame) -> DataFrame:
    """Per subreddit: posts, distinct creditable authors, engagement, time range.

    Distinct authors are counted from (subreddit, author) pairs aggregated first, so
    a subreddit holding a third of all posts still shuffles one row per author and map
    task, not one per post.
    """
    rows = _reddit_subreddit_posts(posts)
    per_author = rows.groupBy("subreddit", "author").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(engagement()).alias("e"),
        F.min("created_at").alias("lo"),
        F.max("created_at").alias("hi"),
    )
    return per_author.groupBy("subreddit").agg(
        F.sum("n").cast("bigint").alias("posts"),
        F.count_if(is_attributable("author")).cast("bigint").alias("authors"),
        F.sum("e").cast("bigint").alias("total_engagement"),
        F.min("lo").alias("first_post"),
        F.max("hi").alias("last_post"),
    )


HOURLY_ACTIVITY_SQL = """
SELECT source, CAST((epoch_us(created_at) // 3600000000) % 24 AS INTEGER) AS hour, count(*) AS posts
FROM stored_posts GROUP BY 1, 2
"""


def hourly_activity(posts: DataFrame) -> DataFrame:
    return posts.groupBy("source", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts")
    )


AUTHOR_LEADERBOARD_SQL = """
SELECT source, rank, username, posts, total_engagement FROM (
  SELECT source, author AS username, count(*) AS posts,
         sum(coalesce(score, 0) + 2 * coalesce(num_comments, 0))::BIGINT AS total_engagement,
         row_number() OVER (PARTITION BY source
             ORDER BY sum(coalesce(score, 0) + 2 * coalesce(num_comments, 0)) DESC, author) AS rank
  FROM stored_posts WHERE author IS NOT NULL AND author <> '' AND author <> '[deleted]'
  GROUP BY source, author) WHERE rank <= 20
"""


def author_leaderboard(posts: DataFrame, n: int = 20) -> DataFrame:
    totals = posts.filter(is_attributable("author")).groupBy("source", "author").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(engagement()).cast("bigint").alias("total_engagement")
    ).withColumnRenamed("author", "username")
    return ranked(totals, [F.desc("total_engagement"), "username"], n, ["source"]).select(
        "source", "rank", "username", "posts", "total_engagement"
    )


TOP_VIRAL_POSTS_SQL = """
SELECT source, rank, id, title, engagement,
       least(1.0, greatest(0.0, engagement / 5000.0)) AS virality FROM (
  SELECT source, id, title, coalesce(score, 0) + 2 * coalesce(num_comments, 0) AS engagement,
         row_number() OVER (PARTITION BY source
             ORDER BY coalesce(score, 0) + 2 * coalesce(num_comments, 0) DESC, id) AS rank
  FROM stored_posts) WHERE rank <= 10
"""


def top_viral_posts(posts: DataFrame, n: int = 10) -> DataFrame:
    scored = posts.select(
        "source", "id", "title", engagement().alias("engagement"),
        virality(F.col("score"), F.col("num_comments")).alias("virality"),
    )
    return ranked(scored, [F.desc("engagement"), "id"], n, ["source"]).select(
        "source", "rank", "id", "title", "engagement", "virality"
    )
