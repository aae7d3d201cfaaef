"""Change tracking across rounds and between the stored tables and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def post_score_history(round_posts: DataFrame) -> DataFrame:
    """Score and comments of each post in each round it landed in, with the change
    since its previous round. Of two occurrences in one round, the smaller seq counts.

    The window is per post id and holds at most one row per round.
    """
    per_round = round_posts.groupBy("id", "cycle_id").agg(
        F.min_by(F.struct("fetched_at", "score", "num_comments"), F.col("seq")).alias("p")
    ).select("id", "cycle_id", "p.*")
    w = Window.partitionBy("id").orderBy("cycle_id")
    return per_round.select(
        "id", "cycle_id", "fetched_at", "score", "num_comments",
        (F.col("score") - F.lag("score").over(w)).alias("score_delta"),
        (F.col("num_comments") - F.lag("num_comments").over(w)).alias("comments_delta"),
    )


def edited_posts(stored: DataFrame, round_posts: DataFrame) -> DataFrame:
    """Posts with at least two distinct titles across the stored table and the rounds.

    One aggregation per id over the union of stored and round titles.
    """
    order = F.struct("cycle_id", "seq")
    rows = stored.select("id", F.col("title").alias("stored_title"), F.lit(None).cast("string").alias("t"),
                         F.lit(None).cast("bigint").alias("cycle_id"), F.lit(None).cast("bigint").alias("seq")) \
        .unionByName(round_posts.select("id", F.lit(None).cast("string").alias("stored_title"),
                                        F.col("title").alias("t"), "cycle_id", "seq"))
    merged = rows.groupBy("id").agg(
        F.max("stored_title").alias("stored_title"),
        F.min_by("t", F.when(F.col("cycle_id").isNotNull(), order)).alias("first_title"),
        F.max_by("t", F.when(F.col("cycle_id").isNotNull(), order)).alias("last_title"),
        F.count_distinct(F.coalesce("t", "stored_title")).alias("titles"),
        F.count("cycle_id").alias("__rounds"),
    )
    return merged.filter((F.col("titles") >= 2) & (F.col("__rounds") > 0)).select(
        "id", "stored_title", "first_title", "last_title", F.col("titles").cast("bigint")
    )


def log_reconcile(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Posts present in both tables whose score, comments or fetch time differ."""
    s = stored.select("id", F.col("score").alias("stored_score"), F.col("num_comments").alias("stored_comments"),
                      F.col("fetched_at").alias("stored_fetched_at"))
    r = rebuilt.select("id", F.col("score").alias("log_score"), F.col("num_comments").alias("log_comments"),
                       F.col("fetched_at").alias("log_fetched_at"))
    joined = s.join(r, "id", "inner")
    same = (
        F.col("stored_score").eqNullSafe(F.col("log_score"))
        & F.col("stored_comments").eqNullSafe(F.col("log_comments"))
        & F.col("stored_fetched_at").eqNullSafe(F.col("log_fetched_at"))
    )
    return joined.filter(~same).select(
        "id", "stored_score", "log_score", "stored_comments", "log_comments",
        "stored_fetched_at", "log_fetched_at",
    )


def cycle_metrics(rounds: DataFrame, round_posts: DataFrame, profiles: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per round: posts by feed and subreddit, messages published, rows stored,
    profiles built and payloads rejected. ``rounds`` lists every cycle_id."""
    counts = round_posts.groupBy("cycle_id").agg(
        F.count_if(F.col("source") == "hackernews").alias("hn_posts"),
        F.count_if(F.col("source") == "reddit").alias("reddit_posts"),
        F.count(F.lit(1)).alias("published"),
    )
    subs = round_posts.filter(F.col("source") == "reddit").groupBy("cycle_id", "subreddit").agg(
        F.count(F.lit(1)).alias("n")
    ).groupBy("cycle_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("subreddit", "n")))).alias("subreddit_posts"))
    built = profiles.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("profiles"))
    bad = rejects.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("rejects"))
    zero = F.lit(0).cast("bigint")
    return (
        rounds.join(counts, "cycle_id", "left").join(subs, "cycle_id", "left")
        .join(built, "cycle_id", "left").join(bad, "cycle_id", "left")
        .select(
            "cycle_id",
            F.coalesce("hn_posts", zero).cast("bigint").alias("hn_posts"),
            F.coalesce("reddit_posts", zero).cast("bigint").alias("reddit_posts"),
            F.coalesce("subreddit_posts", F.create_map().cast("map<string,bigint>")).alias("subreddit_posts"),
            F.coalesce("published", zero).cast("bigint").alias("published"),
            F.coalesce("published", zero).cast("bigint").alias("stored"),
            F.coalesce("profiles", zero).cast("bigint").alias("profiles"),
            F.coalesce("rejects", zero).cast("bigint").alias("rejects"),
        )
    )


def profile_merge_audit(stored_profiles: DataFrame, round_profiles: DataFrame) -> DataFrame:
    """Per round, in merge order: profile keys inserted, replaced and left unchanged.

    A key is inserted by the first round that holds it unless the table already had
    it; every other key of the round is replaced; keys of the table before the round
    that the round does not hold are unchanged. Key-level work is two aggregations;
    the running totals are over one row per round.
    """
    keys = ["username", "source"]
    stored = stored_profiles.select(*keys).distinct().withColumn("__stored", F.lit(True))
    per_key = round_profiles.select(*keys, "cycle_id").distinct()
    first = per_key.groupBy(*keys).agg(F.min("cycle_id").alias("__first")).join(stored, keys, "left")
    new_keys = first.filter(F.col("__stored").isNull()).groupBy(F.col("__first").alias("cycle_id")).agg(
        F.count(F.lit(1)).alias("inserted")
    )
    held = per_key.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("__held"))
    rounds = held.join(new_keys, "cycle_id", "left").withColumn(
        "inserted", F.coalesce("inserted", F.lit(0)).cast("bigint")
    )
    before = Window.orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, -1)
    start = stored.agg(F.count(F.lit(1)).alias("n")).scalar()
    rounds = rounds.withColumn(
        "__before", start + F.coalesce(F.sum("inserted").over(before), F.lit(0))
    ).withColumn("replaced", (F.col("__held") - F.col("inserted")).cast("bigint"))
    return rounds.select(
        "cycle_id", "inserted", "replaced",
        (F.col("__before") - F.col("replaced")).cast("bigint").alias("unchanged"),
    )
