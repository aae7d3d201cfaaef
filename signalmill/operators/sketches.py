"""Approximate statistics with stated error bounds, using Spark's built-in sketches.

Each aggregate merges per-partition sketches, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.posts import engagement, is_attributable
from signalmill.operators.reports import _post_tags, _reddit_subreddit_posts

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside a
# 10% relative error bound.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct creditable authors per subreddit of Reddit posts."""
    rows = _reddit_subreddit_posts(posts)
    return rows.groupBy("subreddit").agg(
        F.approx_count_distinct(F.when(is_attributable("author"), F.col("author")), rsd)
        .cast("double").alias("authors_estimate")
    )


def approx_engagement_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of engagement per feed.

    Each value is one that occurs in the data, at a rank within n / accuracy of the
    exact one.
    """
    q = posts.groupBy("source").agg(
        F.percentile_approx(engagement(), [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "source",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def tag_heavy_hitters(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tags carried by at least ``min_share`` of all stored posts, with their share.

    Tag counts are combined map-side, so the shuffle carries one row per distinct tag
    and map task, and the shares are exact (zero estimation error). The post total is
    a scalar subquery over the same table.
    """
    total = posts.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = _post_tags(posts, "id").groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select("tag", (F.col("posts") / total).alias("share_estimate")).filter(
        F.col("share_estimate") >= min_share
    )
