"""Scores in [0, 1] for authors and posts, as column expressions and operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.constants import (
    DERIVED_SIGNALS, FRESHNESS_CONFIDENCE, FRESHNESS_DESCRIPTION, FRESHNESS_HOURS,
    INFLUENCE_SCALE, RECENCY_DAYS, VIRALITY_CONFIDENCE, VIRALITY_DESCRIPTION, VIRALITY_SCALE,
    DEFAULT_LEXICON,
)
from signalmill.functions.text import clamp01, simple_lower
from signalmill.operators.posts import engagement
from signalmill.sources.lexicon import default_lexicon_map

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def topic_score(keywords: Column, words: Column, size: Column) -> Column:
    """Share of a topic list found among a profile's keywords.

    The number of keyword entries whose lower-case form is one of the topic's
    lower-cased ``words``, over the topic list's length ``size`` (repeats included),
    limited to [0, 1]; 0 when either side is empty. Not a Jaccard index.
    """
    kw = F.coalesce(keywords, F.array().cast("array<string>"))
    hits = F.size(F.filter(kw, lambda k: F.coalesce(F.array_contains(words, simple_lower(k)), F.lit(False))))
    return F.when((F.size(kw) == 0) | (size == 0), F.lit(0.0)).otherwise(clamp01(hits / size))


def topic_scores(keywords: Column, lexicon: Column) -> Column:
    """map<signal, score> for a ``lexicon_map`` value."""
    return F.map_from_entries(F.transform(
        F.map_entries(lexicon),
        lambda e: F.struct(e["key"], topic_score(keywords, e["value"]["words"], e["value"]["size"]).cast("double")),
    ))


def influence(post_count: Column, avg_score: Column) -> Column:
    """Mean engagement over 1000 limited to [0, 1]; NULL when post_count is not > 0."""
    return F.when(post_count > 0, clamp01(F.coalesce(avg_score, F.lit(0.0)) / INFLUENCE_SCALE))


def activity_consistency(active_hours: Column) -> Column:
    """Normalised Shannon entropy of the non-zero hour counts, limited to [0, 1]."""
    counts = F.coalesce(F.map_values(active_hours), F.array().cast("array<bigint>"))
    nonzero = F.filter(counts, lambda v: v != 0)
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, v: a + v)
    entropy = F.aggregate(
        nonzero, F.lit(0.0),
        lambda a, v: a - (v / total) * F.log2(v / total),
    )
    return F.when((F.size(nonzero) <= 1) | (total == 0), F.lit(0.0)).otherwise(
        clamp01(entropy / F.log2(F.lit(24.0)))
    )


def recency(last_seen: Column, as_of: Column) -> Column:
    """1 - days since last_seen / 30, limited to [0, 1]; NULL last_seen gives 0."""
    days = (F.unix_micros(as_of) - F.unix_micros(last_seen)) / MICROS_PER_DAY
    return clamp01(F.lit(1.0) - days / RECENCY_DAYS)


def profile_signal_map(
    top_keywords: Column, post_count: Column, avg_score: Column, active_hours: Column,
    last_seen: Column, as_of: Column, lexicon: Column | None = None,
) -> Column:
    """The signals map: one topic score per lexicon signal, then influence_score
    (left out when post_count is not > 0), activity_consistency and recency, which
    replace a topic of the same name."""
    lex = default_lexicon_map() if lexicon is None else lexicon
    reserved = F.array(*[F.lit(s) for s in DERIVED_SIGNALS])
    topics = F.map_filter(topic_scores(top_keywords, lex), lambda k, v: ~F.array_contains(reserved, k))
    derived = F.map_from_entries(F.filter(
        F.array(
            F.struct(F.lit("influence_score").alias("k"), influence(post_count, avg_score).alias("v")),
            F.struct(F.lit("activity_consistency").alias("k"), activity_consistency(active_hours).alias("v")),
            F.struct(F.lit("recency").alias("k"), recency(last_seen, as_of).alias("v")),
        ),
        lambda e: e["v"].isNotNull(),
    ))
    return F.map_concat(topics, derived)


def with_signals(profiles: DataFrame, as_of: Column, lexicon: Column | None = None) -> DataFrame:
    """Profiles with their ``signals`` map computed at ``as_of``.

    A lexicon given as a scalar subquery is first projected into a column, since
    subqueries cannot appear inside the lambdas that score it.
    """
    if lexicon is None:
        return profiles.withColumn("signals", profile_signal_map(
            F.col("top_keywords"), F.col("post_count"), F.col("avg_score"),
            F.col("active_hours"), F.col("last_seen"), as_of, None,
        ))
    return profiles.withColumn("__lexicon", lexicon).withColumn("signals", profile_signal_map(
        F.col("top_keywords"), F.col("post_count"), F.col("avg_score"),
        F.col("active_hours"), F.col("last_seen"), as_of, F.col("__lexicon"),
    )).drop("__lexicon")


def default_topic_columns(profiles: DataFrame) -> DataFrame:
    """username, source and one score column per default topic."""
    return profiles.select("username", "source", *[
        topic_score(
            F.col("top_keywords"), F.array(*[F.lit(w.lower()) for w in words]), F.lit(len(words))
        ).cast("double").alias(name)
        for name, words in DEFAULT_LEXICON.items()
    ])


def virality(score: Column, num_comments: Column) -> Column:
    return clamp01(engagement(score, num_comments) / VIRALITY_SCALE)


def freshness(created_at: Column, as_of: Column) -> Column:
    hours = (F.unix_micros(as_of) - F.unix_micros(created_at)) / MICROS_PER_HOUR
    return clamp01(F.exp(-hours / FRESHNESS_HOURS))


def post_virality(posts: DataFrame) -> DataFrame:
    return posts.select(
        "id", virality(F.col("score"), F.col("num_comments")).alias("virality"),
        F.lit(VIRALITY_CONFIDENCE).alias("confidence"),
    )


def post_freshness(posts: DataFrame, as_of: Column) -> DataFrame:
    return posts.select(
        "id", freshness(F.col("created_at"), as_of).alias("freshness"),
        F.lit(FRESHNESS_CONFIDENCE).alias("confidence"),
    )


def post_signals(posts: DataFrame, as_of: Column) -> DataFrame:
    """Two signal rows per post, virality then freshness, with one computation time."""
    rows = F.array(
        F.struct(F.lit("virality").alias("name"),
                 virality(F.col("score"), F.col("num_comments")).alias("score"),
                 F.lit(VIRALITY_CONFIDENCE).alias("confidence"),
                 F.lit(VIRALITY_DESCRIPTION).alias("description")),
        F.struct(F.lit("freshness").alias("name"),
                 freshness(F.col("created_at"), as_of).alias("score"),
                 F.lit(FRESHNESS_CONFIDENCE).alias("confidence"),
                 F.lit(FRESHNESS_DESCRIPTION).alias("description")),
    )
    return posts.select("id", F.inline(rows)).withColumn("computed_at", as_of.cast("timestamp"))


# ---- stored-profile and stored-post scores, with plain-SQL statements --------------

def _clamp_sql(x: str) -> str:
    return f"least(1.0, greatest(0.0, {x}))"


INFLUENCE_SCORE_SQL = f"""
SELECT DISTINCT username, source, {_clamp_sql('coalesce(avg_score, 0) / 1000.0')} AS influence_score
FROM stored_profiles WHERE post_count > 0
"""

RECENCY_SQL = f"""
SELECT DISTINCT username, source,
  coalesce({_clamp_sql("1.0 - (epoch_us(TIMESTAMPTZ '2026-11-28 12:00:00+00') - epoch_us(last_seen)) / 86400000000.0 / 30.0")}, 0.0)
  AS recency
FROM stored_profiles
"""

ACTIVITY_CONSISTENCY_SQL = """
WITH p AS (SELECT DISTINCT username, source, active_hours FROM stored_profiles),
e AS (SELECT username, source, unnest(map_values(active_hours)) AS c FROM p),
t AS (SELECT username, source, sum(c) AS total, count(*) FILTER (WHERE c <> 0) AS bins FROM e
      GROUP BY 1, 2),
h AS (SELECT e.username, e.source,
             -sum(CASE WHEN c <> 0 THEN (c / total) * log2(c / total) END) AS entropy
      FROM e JOIN t USING (username, source) GROUP BY 1, 2)
SELECT p.username, p.source,
       CASE WHEN coalesce(t.bins, 0) <= 1 OR t.total = 0 THEN 0.0
            ELSE least(1.0, greatest(0.0, h.entropy / log2(24))) END AS activity_consistency
FROM p LEFT JOIN t USING (username, source) LEFT JOIN h USING (username, source)
"""

POST_VIRALITY_SQL = f"""
SELECT id, {_clamp_sql('(coalesce(score, 0) + 2 * coalesce(num_comments, 0)) / 5000.0')} AS virality,
       0.8 AS confidence FROM stored_posts
"""

POST_FRESHNESS_SQL = f"""
SELECT id, {_clamp_sql("exp(-((epoch_us(TIMESTAMPTZ '2026-11-28 12:00:00+00') - epoch_us(created_at)) / 3600000000.0) / 24.0)")}
       AS freshness, 0.95 AS confidence FROM stored_posts
"""

POST_SIGNALS_SQL = f"""
SELECT id, 'virality' AS name,
       {_clamp_sql('(coalesce(score, 0) + 2 * coalesce(num_comments, 0)) / 5000.0')} AS score,
       0.8 AS confidence, 'Engagement-weighted virality estimate' AS description,
       TIMESTAMP '2026-11-28 12:00:00' AS computed_at FROM stored_posts
UNION ALL
SELECT id, 'freshness',
       {_clamp_sql("exp(-((epoch_us(TIMESTAMPTZ '2026-11-28 12:00:00+00') - epoch_us(created_at)) / 3600000000.0) / 24.0)")},
       0.95, 'Exponential decay freshness (24h half-life)', TIMESTAMP '2026-11-28 12:00:00' FROM stored_posts
"""


def _topic_sql(name: str, words: list) -> str:
    # Lower-casing here is ASCII-safe: the default topic words are ASCII, and a keyword
    # with any other character cannot equal one of them after lower-casing.
    lst = ", ".join(f"'{w.lower()}'" for w in words)
    return (
        f"CASE WHEN coalesce(len(top_keywords), 0) = 0 THEN 0.0 ELSE least(1.0, "
        f"len(list_filter(top_keywords, lambda k: list_contains([{lst}], lower(k)))) / {float(len(words))}) END AS {name}"
    )


TOPIC_AFFINITY_SQL = (
    "SELECT DISTINCT username, source, "
    + ", ".join(_topic_sql(n, w) for n, w in DEFAULT_LEXICON.items())
    + " FROM stored_profiles"
)


def signal_drift(profiles: DataFrame, as_of: Column, lexicon: Column | None = None,
                 tolerance: float = 1e-9) -> DataFrame:
    """Stored signal values that differ from the values recomputed from the stored
    profile at ``as_of``: one row per profile and differing (or one-sided) signal.

    Shows which stored scores are stale (for example the recency of authors absent from
    recent rounds) without diffing whole tables.
    """
    recomputed = with_signals(profiles.withColumnRenamed("signals", "__stored"), as_of, lexicon)
    names = F.array_union(
        F.coalesce(F.map_keys("__stored"), F.array().cast("array<string>")), F.map_keys("signals")
    )
    rows = recomputed.select(
        "username", "source", "__stored", "signals", F.explode(names).alias("signal")
    ).select(
        "username", "source", "signal",
        F.try_element_at("__stored", F.col("signal")).alias("stored_value"),
        F.try_element_at("signals", F.col("signal")).alias("recomputed_value"),
    )
    differs = (
        F.col("stored_value").isNull() != F.col("recomputed_value").isNull()
    ) | (F.abs(F.col("stored_value") - F.col("recomputed_value")) > tolerance)
    return rows.filter(differs)
