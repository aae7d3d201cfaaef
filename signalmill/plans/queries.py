"""Every named query of the library as a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each function
reads only the tables it needs, pins the session time zone to UTC, and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.constants import HN_TOP_LIMIT, KEYWORDS_PER_PROFILE, TAGS_PER_POST
from signalmill.functions.text import post_text, tokens, is_kept_term, keep_terms, with_term_counts, with_top_terms
from signalmill.operators import forecast as FC
from signalmill.operators import history as H
from signalmill.operators import posts as P
from signalmill.operators import reports as R
from signalmill.operators import sketches as K
from signalmill.operators import profiles as PR
from signalmill.operators import signals as S
from signalmill.plans import cycle as C
from signalmill.plans import upkeep as U
from signalmill.schemas import FEED_LANDING, STORED_POSTS, STORED_PROFILES
from signalmill.session import job_dir, shared_dir, use_utc
from signalmill.sinks.tables import TableStore
from signalmill.sources import landing as L
from signalmill.sources.tables import TableFolder, spread

# The fixed evaluation time of the stored-table scores.
STORED_AS_OF = _dt.datetime(2026, 11, 28, 12, 0, 0)


def _tables(spark: SparkSession, data_dir: str) -> TableFolder:
    use_utc(spark)
    return TableFolder(spark, data_dir)


def as_of_literal(when: _dt.datetime = STORED_AS_OF):
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and continue from there.

    Used where several branches of one query consume the same tagged posts: without
    it each branch would decode and tag the landing rows again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tagged_round_posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(tagged round posts, materialised; each round's as-of time)."""
    t = _tables(spark, data_dir)
    landing = t.feed_landing()
    decoded = L.decode(landing, t.watch_list())
    tagged = cut_lineage(P.enriched_posts(P.all_posts(decoded), TAGS_PER_POST))
    return tagged, L.round_as_of(landing)


def decoded_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return L.decode(t.feed_landing(), t.watch_list())


# ---- sources -------------------------------------------------------------------

def hn_top_ids(spark, data_dir):
    return L.hn_top_ids(decoded_landing(spark, data_dir), HN_TOP_LIMIT)


def hn_posts(spark, data_dir):
    return L.hn_posts(decoded_landing(spark, data_dir))


def reddit_listing_rows(spark, data_dir):
    return L.reddit_listing_rows(decoded_landing(spark, data_dir)).drop("payload")


def reddit_posts(spark, data_dir):
    return L.reddit_posts(L.reddit_listing_rows(decoded_landing(spark, data_dir)).drop("payload"))


def _written(spark, job: str, name: str, schema, df: DataFrame, out_dir: str | None) -> DataFrame:
    """Write ``df`` as the next version of a table and return what the table then holds."""
    store = TableStore(spark, out_dir or job_dir(spark, job))
    store.write(name, df.select(*schema.fieldNames()))
    return store.read(name, schema)


def payload_rejects(spark, data_dir, out_dir: str | None = None):
    """Landing rows that do not decode, written to the quarantine table."""
    return _written(spark, "payload_rejects", C.QUARANTINE, C.QUARANTINE_SCHEMA, L.payload_rejects(decoded_landing(spark, data_dir)), out_dir)


def missing_responses(spark, data_dir):
    return L.missing_responses(decoded_landing(spark, data_dir), _tables(spark, data_dir).watch_list())


def hn_top_stories(spark, data_dir):
    return L.hn_top_stories(decoded_landing(spark, data_dir), HN_TOP_LIMIT)


# ---- round posts -----------------------------------------------------------------

def all_posts(spark, data_dir):
    return P.all_posts(decoded_landing(spark, data_dir))


def attributable_posts(spark, data_dir):
    return P.attributable_posts(all_posts(spark, data_dir))


def enriched_posts(spark, data_dir):
    return P.enriched_posts(all_posts(spark, data_dir), TAGS_PER_POST)


# ---- text of stored posts --------------------------------------------------------

def _stored_text(spark, data_dir):
    posts = spread(_tables(spark, data_dir).stored_posts().select("id", "title", "body"))
    return posts.select("id", post_text(F.col("title"), F.col("body")).alias("__text"))


def post_tokens(spark, data_dir):
    return _stored_text(spark, data_dir).select(
        "id", F.posexplode(tokens(F.col("__text"))).alias("pos", "token")
    ).select("id", F.col("pos").cast("bigint"), "token")


def post_terms(spark, data_dir):
    return post_tokens(spark, data_dir).filter(is_kept_term(F.col("token"))).withColumnRenamed("token", "term")


def term_frequencies(spark, data_dir):
    text = _stored_text(spark, data_dir).withColumn("__terms", keep_terms(tokens(F.col("__text"))))
    counted = with_term_counts(text, "__terms", "__counts")
    return counted.select("id", F.inline("__counts"))


def top_keywords(spark, data_dir):
    text = _stored_text(spark, data_dir)
    return with_top_terms(text, F.col("__text"), "keywords", TAGS_PER_POST).select("id", "keywords")


# ---- round profiles --------------------------------------------------------------

def _round_profile_input(spark, data_dir):
    return P.attributable_posts(all_posts(spark, data_dir))


def profile_totals(spark, data_dir):
    posts = _round_profile_input(spark, data_dir)
    return posts.groupBy(*PR.CYCLE_KEYS).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum(P.engagement()).cast("bigint").alias("total_engagement"),
    ).select(
        "cycle_id", "source", F.col("author").alias("username"), "post_count", "total_engagement",
        (F.col("total_engagement") / F.col("post_count")).alias("avg_score"),
    )


def profile_seen_range(spark, data_dir):
    posts = _round_profile_input(spark, data_dir)
    return posts.groupBy(*PR.CYCLE_KEYS).agg(
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen")
    ).withColumnRenamed("author", "username")


def profile_active_hours(spark, data_dir):
    posts = _round_profile_input(spark, data_dir)
    hour = F.hour("created_at")
    agg = posts.groupBy(*PR.CYCLE_KEYS).agg(*[F.count_if(hour == h).alias(f"__h{h}") for h in range(24)])
    return PR._hour_map(agg).select("cycle_id", "source", F.col("author").alias("username"), "active_hours")


def profile_subreddits(spark, data_dir):
    posts = _round_profile_input(spark, data_dir)
    groups = posts.select(*PR.CYCLE_KEYS).distinct()
    subs = PR.subreddit_counts(posts, PR.CYCLE_KEYS)
    return groups.join(subs, list(PR.CYCLE_KEYS), "left").select(
        "cycle_id", "source", F.col("author").alias("username"),
        F.coalesce("top_subreddits", F.create_map().cast("map<string,bigint>")).alias("top_subreddits"),
    )


def profile_keywords(spark, data_dir):
    posts = P.attributable_posts(enriched_posts(spark, data_dir))
    groups = posts.select(*PR.CYCLE_KEYS).distinct()
    words = PR.first_keywords(posts, PR.CYCLE_KEYS, ["seq"], KEYWORDS_PER_PROFILE)
    return groups.join(words, list(PR.CYCLE_KEYS), "left").select(
        "cycle_id", "source", F.col("author").alias("username"),
        F.coalesce("top_keywords", F.array().cast("array<string>")).alias("top_keywords"),
    )


def user_profiles(spark, data_dir):
    tagged, as_of = tagged_round_posts(spark, data_dir)
    return PR.user_profiles(tagged, as_of, KEYWORDS_PER_PROFILE)


# ---- stored posts ----------------------------------------------------------------


def post_engagement(spark, data_dir):
    return R.post_engagement(_tables(spark, data_dir).stored_posts())


def table_counts(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.table_counts(t.stored_posts(), t.stored_profiles())


def posts_by_source(spark, data_dir):
    return R.posts_by_source(_tables(spark, data_dir).stored_posts())


def recent_posts(spark, data_dir):
    return R.recent_posts(_tables(spark, data_dir).stored_posts(), 10)


def post_virality(spark, data_dir):
    return S.post_virality(_tables(spark, data_dir).stored_posts())


def post_freshness(spark, data_dir):
    return S.post_freshness(_tables(spark, data_dir).stored_posts(), as_of_literal())


def post_signals(spark, data_dir):
    return S.post_signals(_tables(spark, data_dir).stored_posts(), as_of_literal())


def tag_counts(spark, data_dir):
    return R.tag_counts(_tables(spark, data_dir).stored_posts())


def tag_search(spark, data_dir):
    return R.tag_search(_tables(spark, data_dir).stored_posts(), "docker")


def keyword_trends(spark, data_dir):
    return R.keyword_trends(_tables(spark, data_dir).stored_posts())


def subreddit_activity(spark, data_dir):
    return R.subreddit_activity(_tables(spark, data_dir).stored_posts())


def hourly_activity(spark, data_dir):
    return R.hourly_activity(_tables(spark, data_dir).stored_posts())


def author_leaderboard(spark, data_dir):
    return R.author_leaderboard(_tables(spark, data_dir).stored_posts(), 20)


def top_viral_posts(spark, data_dir):
    return R.top_viral_posts(_tables(spark, data_dir).stored_posts(), 10)


def history_profiles(spark, data_dir):
    return PR.history_profiles(_tables(spark, data_dir).stored_posts(), KEYWORDS_PER_PROFILE)


def approx_distinct_authors(spark, data_dir):
    return K.approx_distinct_authors(_tables(spark, data_dir).stored_posts())


def approx_tag_heavy_hitters(spark, data_dir):
    return K.tag_heavy_hitters(_tables(spark, data_dir).stored_posts(), 0.01)


def approx_engagement_quantiles(spark, data_dir):
    return K.approx_engagement_quantiles(_tables(spark, data_dir).stored_posts())


# ---- stored profiles ---------------------------------------------------------------

def _profiles(spark, data_dir):
    return R.distinct_profiles(_tables(spark, data_dir).stored_profiles())


def flat_signals(spark, data_dir):
    return R.flat_signals(_tables(spark, data_dir).stored_profiles())


def topic_affinity(spark, data_dir):
    return S.default_topic_columns(_profiles(spark, data_dir))


def custom_topic_affinity(spark, data_dir, file_id: int = 2):
    t = _tables(spark, data_dir)
    lex = C.load_lexicon(t.lexicon_files(), file_id)
    scored = R.distinct_profiles(t.stored_profiles()).withColumn("__lexicon", lex).select(
        "username", "source", S.topic_scores(F.col("top_keywords"), F.col("__lexicon")).alias("__scores")
    )
    return scored.select("username", "source", F.explode("__scores").alias("signal", "score"))


def influence_score(spark, data_dir):
    p = _profiles(spark, data_dir)
    return p.filter(F.col("post_count") > 0).select(
        "username", "source", S.influence(F.col("post_count"), F.col("avg_score")).alias("influence_score")
    )


def activity_consistency(spark, data_dir):
    return _profiles(spark, data_dir).select(
        "username", "source", S.activity_consistency(F.col("active_hours")).alias("activity_consistency")
    )


def recency(spark, data_dir):
    return _profiles(spark, data_dir).select(
        "username", "source", S.recency(F.col("last_seen"), as_of_literal()).alias("recency")
    )


def profile_signals(spark, data_dir):
    p = _profiles(spark, data_dir)
    return S.with_signals(p, as_of_literal()).select("username", "source", "signals")


def signal_drift(spark, data_dir):
    return S.signal_drift(_profiles(spark, data_dir), as_of_literal())


def top_ai_users(spark, data_dir):
    return R.top_ai_users(_tables(spark, data_dir).stored_profiles(), 0.2, 15)


def high_ai_users(spark, data_dir):
    return R.high_ai_users(_tables(spark, data_dir).stored_profiles(), 0.5, 20)


def profile_segments(spark, data_dir):
    return R.profile_segments(_tables(spark, data_dir).stored_profiles())


# ---- message log ---------------------------------------------------------------------

def message_count(spark, data_dir):
    return R.message_count(_tables(spark, data_dir).post_log())


# ---- rounds against stored tables ------------------------------------------------


def profile_merge_audit(spark, data_dir):
    t = _tables(spark, data_dir)
    tagged, as_of = tagged_round_posts(spark, data_dir)
    return H.profile_merge_audit(t.stored_profiles(), PR.user_profiles(tagged, as_of))


def post_score_history(spark, data_dir):
    return H.post_score_history(all_posts(spark, data_dir))


def engagement_forecast(spark, data_dir):
    """Engagement to expect in the latest round, beside what it then was."""
    return FC.engagement_forecast(cut_lineage(FC.growth_steps(all_posts(spark, data_dir))))


def edited_posts(spark, data_dir):
    return H.edited_posts(_tables(spark, data_dir).stored_posts(), all_posts(spark, data_dir))


def cycle_metrics(spark, data_dir):
    t = _tables(spark, data_dir)
    landing = t.feed_landing()
    decoded = cut_lineage(L.compact(L.decode(landing, t.watch_list())))
    tagged = cut_lineage(P.enriched_posts(P.all_posts(decoded), TAGS_PER_POST))
    profiles = PR.user_profiles(tagged, L.round_as_of(landing))
    return H.cycle_metrics(
        landing.select("cycle_id").distinct(), tagged, profiles, L.payload_rejects(decoded)
    )


# ---- jobs that write -------------------------------------------------------------

def batch_cycle(spark, data_dir, lexicon_file_id: int = 1, out_dir: str | None = None):
    """Run the round job over every landed round into a fresh table store; returns
    the final profile table."""
    t = _tables(spark, data_dir)
    store = TableStore(spark, out_dir or job_dir(spark, "batch_cycle"))
    lexicon = C.load_lexicon(t.lexicon_files(), lexicon_file_id)
    return C.run_rounds(store, t.feed_landing(), t.watch_list(), lexicon, t.stored_posts(), t.stored_profiles())


def _checksum(df: DataFrame) -> tuple:
    """Number of rows and a checksum of their JSON, whatever their order."""
    text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(text).cast("decimal(38,0)"))).first())


def table_roundtrip(spark, data_dir, out_dir: str | None = None):
    """Create both tables if absent, write the stored tables and read them back.

    Fails if either table does not hold what was written; returns the post table.
    """
    t = _tables(spark, data_dir)
    store = TableStore(spark, out_dir or job_dir(spark, "table_roundtrip"))
    tables = [(C.POSTS_TABLE, STORED_POSTS, t.stored_posts()), (C.PROFILES_TABLE, STORED_PROFILES, t.stored_profiles())]
    for name, schema, rows in tables:
        store.create_if_absent(name, schema)
        store.write(name, rows)
        if _checksum(store.read(name, schema)) != _checksum(rows.select(*schema.fieldNames())):
            raise RuntimeError(f"{name} does not read back as it was written")
    return store.read(C.POSTS_TABLE, STORED_POSTS)


def erase_account(spark, data_dir, source: str = "hackernews", username: str = "digest_relay", out_dir: str | None = None):
    """Remove one account from all tables; returns rows removed and kept per table."""
    store = TableStore(spark, out_dir or job_dir(spark, "erase_account"))
    return U.erase_account(_tables(spark, data_dir), store, source, username)


def withdraw_round(spark, data_dir, cycle_id: int = 2, lexicon_file_id: int = 1, out_dir: str | None = None):
    """Run the round job, then take one round back; returns the profile table afterwards."""
    t, out_dir = _tables(spark, data_dir), out_dir or job_dir(spark, "withdraw_round")
    store = TableStore(spark, out_dir)
    if not store.exists(C.PROFILES_TABLE):
        batch_cycle(spark, data_dir, lexicon_file_id, out_dir)
    store.create_if_absent(U.LANDING_TABLE, FEED_LANDING, t.feed_landing())
    return U.withdraw_round(store, C.load_lexicon(t.lexicon_files(), lexicon_file_id), cycle_id)


def scored_round_profiles(spark, data_dir):
    """Every round's author profiles with their signals at the round's as-of time."""
    tagged, as_of = tagged_round_posts(spark, data_dir)
    return C.score_round_profiles(tagged, as_of)
