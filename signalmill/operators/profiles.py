"""Author profiles: per-author aggregates of a set of posts.

Every part of a profile is computed without gathering an author's posts in one place,
so a very prolific author costs no more memory than any other:

* totals, time range and the hour histogram are one aggregation with map-side
  partial results (24 conditional counts build the sparse hour map);
* the subreddit map comes from the same aggregation: it first groups (author,
  subreddit) pairs, then gathers at most one entry per distinct subreddit;
* the first-N distinct keywords take each keyword's first occurrence (a partial
  aggregation), then an exact per-author top-N whose limit Spark also applies before
  the shuffle, so at most N rows per author and map task cross the network.

Both parts share their grouping keys, so the join that assembles them reuses the
aggregations' hash partitioning.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalmill.constants import KEYWORDS_PER_PROFILE
from signalmill.operators.posts import attributable_posts, engagement, is_attributable

CYCLE_KEYS = ("cycle_id", "source", "author")
HISTORY_KEYS = ("source", "author")


def _totals_ranges_subreddits(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals, time range, hour counts and the subreddit map in two aggregations.

    The first groups by author and subreddit, so the map needs no collection of posts:
    the second gathers one (subreddit, count) entry per distinct subreddit.
    """
    hour = F.hour("created_at")
    sub = F.coalesce(F.col("subreddit"), F.lit(""))
    pairs = posts.groupBy(*keys, sub.alias("__sub")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(engagement()).alias("__e"),
        F.min("created_at").alias("__lo"),
        F.max("created_at").alias("__hi"),
        *[F.count_if(hour == h).alias(f"__h{h}") for h in range(24)],
    )
    entry = F.when(F.col("__sub") != "", F.struct(F.col("__sub").alias("k"), F.col("__n").alias("v")))
    return pairs.groupBy(*keys).agg(
        F.sum("__n").cast("bigint").alias("post_count"),
        F.sum("__e").cast("bigint").alias("total_engagement"),
        F.min("__lo").alias("first_seen"),
        F.max("__hi").alias("last_seen"),
        *[F.sum(f"__h{h}").alias(f"__h{h}") for h in range(24)],
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("top_subreddits"),
    )


def _hour_map(df: DataFrame) -> DataFrame:
    hours = F.map_from_arrays(
        F.array(*[F.lit(h).cast("int") for h in range(24)]),
        F.array(*[F.col(f"__h{h}").cast("bigint") for h in range(24)]),
    )
    return df.withColumn("active_hours", F.map_filter(hours, lambda k, v: v > 0)).drop(
        *[f"__h{h}" for h in range(24)]
    )


def subreddit_counts(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys + top_subreddits for groups with at least one non-empty subreddit."""
    pairs = (
        posts.filter(F.col("subreddit").isNotNull() & (F.col("subreddit") != ""))
        .groupBy(*keys, "subreddit")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("subreddit", "n")))).alias("top_subreddits")
    )


def first_keywords(
    posts: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = KEYWORDS_PER_PROFILE
) -> DataFrame:
    """keys + top_keywords: the first ``n`` distinct tags, walking posts by ``order``
    and each post's tags in array order. Groups without tags are absent."""
    occurrences = posts.select(
        *keys, *order, F.posexplode("tags").alias("__pos", "tag")
    ).filter(F.col("tag").isNotNull())
    first = occurrences.groupBy(*keys, "tag").agg(
        F.min(F.struct(*order, "__pos")).alias("__first")
    )
    ranked = first.withColumn(
        "__rank", F.row_number().over(Window.partitionBy(*keys).orderBy("__first", "tag"))
    ).filter(F.col("__rank") <= n)
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("__rank", "tag"))), lambda x: x["tag"]
        ).alias("top_keywords")
    )


def assemble_profiles(
    posts: DataFrame, keys: Sequence[str], keyword_order: Sequence[str], n: int = KEYWORDS_PER_PROFILE
) -> DataFrame:
    """Profile columns for every group of ``posts`` (already filtered to creditable
    authors). ``posts`` needs score, num_comments, created_at, subreddit and tags."""
    keys = list(keys)
    main = _hour_map(_totals_ranges_subreddits(posts, keys)).withColumn(
        "avg_score", F.col("total_engagement") / F.col("post_count")
    )
    words = first_keywords(posts, keys, keyword_order, n)
    return (
        main.join(words, keys, "left")
        .withColumn("top_keywords", F.coalesce("top_keywords", F.array().cast("array<string>")))
        .withColumnRenamed("author", "username")
    )


def user_profiles(enriched: DataFrame, as_of: DataFrame, n: int = KEYWORDS_PER_PROFILE) -> DataFrame:
    """The unscored profile of each author in each round.

    ``enriched`` is the round posts with tags; ``as_of`` maps cycle_id to updated_at.
    Keywords are the first ``n`` distinct tags walking posts by ``seq``.
    """
    posts = attributable_posts(enriched)
    profiles = assemble_profiles(posts, CYCLE_KEYS, ["seq"], n)
    return profiles.join(as_of, "cycle_id", "inner").select(
        "cycle_id", "username", "source", "post_count", "avg_score", "total_engagement",
        "top_keywords", "active_hours", "top_subreddits", "first_seen", "last_seen", "updated_at",
    )


def history_profiles(stored_posts: DataFrame, n: int = KEYWORDS_PER_PROFILE) -> DataFrame:
    """Profiles over the whole stored post history, one per (source, author).

    Keywords walk posts by created_at then id, skipping NULL tag arrays and elements.
    """
    posts = stored_posts.filter(is_attributable("author")).withColumn(
        "tags", F.coalesce("tags", F.array().cast("array<string>"))
    )
    profiles = assemble_profiles(posts, HISTORY_KEYS, ["created_at", "id"], n)
    return profiles.select(
        "username", "source", "post_count", "total_engagement", "avg_score", "first_seen",
        "last_seen", "active_hours", "top_subreddits", "top_keywords",
    )
