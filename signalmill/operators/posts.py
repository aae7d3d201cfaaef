"""Round posts: union of both feeds, numbering, tagging and author filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalmill.constants import DELETED_AUTHOR, HN_TOP_LIMIT, REDDIT_SOURCE, TAGS_PER_POST
from signalmill.functions.text import post_text, with_top_terms
from signalmill.schemas import CYCLE_POST_COLUMNS
from signalmill.sources import landing as L

ROUND_POST_COLUMNS = ["cycle_id", "seq"] + CYCLE_POST_COLUMNS


def _post_struct(**cols) -> "F.Column":
    return F.struct(*[cols[c].alias(c) for c in CYCLE_POST_COLUMNS])


def all_posts(decoded: DataFrame, hn_limit: int = HN_TOP_LIMIT) -> DataFrame:
    """All posts of every round, numbered by ``seq`` within the round.

    Hacker News stories come first by rank, then Reddit children by watch-list
    position, listing and child rank. No post is de-duplicated.

    Numbering works on units rather than posts: each story is a unit of one post and
    each accepted listing a unit of its kept children. A running sum of unit sizes
    over the round's units gives each unit's first ``seq``; exploding the units then
    numbers the posts. The window holds at most ``hn_limit`` stories plus one row per
    listing of the round, never the round's posts.
    """
    stories = L.hn_top_stories(decoded, hn_limit)
    hn_units = stories.select(
        "cycle_id",
        F.struct(F.lit(0).alias("feed"), F.col("rank").alias("k1"),
                 F.lit(None).cast("timestamp").alias("k2"), F.lit(0).cast("bigint").alias("k3")).alias("__order"),
        F.array(_post_struct(**{c: F.col(c) for c in CYCLE_POST_COLUMNS})).alias("__posts"),
    )
    listings = decoded.filter(
        (F.col("kind") == L.REDDIT_LISTING) & F.col("position").isNotNull() & F.col("reason").isNull()
    )
    reddit_units = listings.select(
        "cycle_id",
        F.struct(F.lit(1).alias("feed"), F.col("position").alias("k1"),
                 F.col("fetched_at").alias("k2"), F.col("payload_hash").alias("k3")).alias("__order"),
        F.transform("children", lambda c: _post_struct(
            id=F.concat(F.lit("reddit_"), c["id"]), source=F.lit(REDDIT_SOURCE), author=c["author"],
            title=c["title"], body=c["selftext"], url=c["url"], score=c["score"],
            num_comments=c["num_comments"],
            created_at=F.timestamp_seconds(c["created_utc"].cast("bigint")),
            fetched_at=F.col("fetched_at"), subreddit=c["subreddit"],
        )).alias("__posts"),
    )
    units = hn_units.unionByName(reddit_units)
    before = Window.partitionBy("cycle_id").orderBy("__order").rowsBetween(Window.unboundedPreceding, -1)
    units = units.withColumn("__offset", F.coalesce(F.sum(F.size("__posts")).over(before), F.lit(0)))
    return units.select(
        "cycle_id", "__offset", F.posexplode("__posts").alias("__pos", "__p")
    ).select(
        "cycle_id", (F.col("__offset") + F.col("__pos")).cast("bigint").alias("seq"), "__p.*"
    )


def enriched_posts(posts: DataFrame, n: int = TAGS_PER_POST) -> DataFrame:
    """Each post with ``tags``: the top ``n`` keywords of its own title and body."""
    return with_top_terms(posts, post_text(F.col("title"), F.col("body")), "tags", n)


def is_attributable(author) -> "F.Column":
    """An author that can be credited: not NULL, not '' and not '[deleted]' (exact)."""
    col = F.col(author) if isinstance(author, str) else author
    return col.isNotNull() & (col != "") & (col != DELETED_AUTHOR)


def attributable_posts(posts: DataFrame) -> DataFrame:
    """Posts whose author is neither '' nor '[deleted]'; used for profiling only."""
    return posts.filter(is_attributable("author"))


def engagement(score="score", num_comments="num_comments") -> "F.Column":
    """score + 2 x num_comments, NULLs counting as 0."""
    s = F.col(score) if isinstance(score, str) else score
    c = F.col(num_comments) if isinstance(num_comments, str) else num_comments
    return F.coalesce(s, F.lit(0)) + F.lit(2) * F.coalesce(c, F.lit(0))
