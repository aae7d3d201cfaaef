"""Jobs that keep the tables in order: erasing an account, withdrawing a round, and scoring profiles by a changed lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.constants import DERIVED_SIGNALS
from signalmill.operators import merge as M
from signalmill.operators import signals as S
from signalmill.operators.posts import attributable_posts
from signalmill.operators.reports import distinct_profiles
from signalmill.plans import cycle as C
from signalmill.plans.cycle import PROFILES_TABLE
from signalmill.schemas import FEED_LANDING, POST_LOG, PROFILE_COLUMNS, STORED_POSTS, STORED_PROFILES
from signalmill.sinks.export import export_profiles
from signalmill.sinks.tables import TableStore
from signalmill.sources import landing as L
from signalmill.sources.lexicon import keyword_file, lexicon_map, topic_lexicon
from signalmill.sources.message_log import message_replay
from signalmill.sources.tables import TableFolder


def account_post_ids(t: TableFolder, source: str, username: str) -> DataFrame:
    """``id`` of every post that any table credits to the account at least once."""
    seen = [t.stored_posts(), message_replay(t.post_log()), L.hn_posts(L.decode(t.feed_landing(), t.watch_list()))]
    own = (F.col("source") == source) & (F.col("author") == username)
    ids = [posts.where(own).select("id") for posts in seen]
    return ids[0].unionAll(ids[1]).unionAll(ids[2]).where("id IS NOT NULL").distinct()


def erase_account(t: TableFolder, store: TableStore, source: str, username: str) -> DataFrame:
    """Write all four tables without the account, and count what went and what stayed.

    Posts go by id, also where another table names another author for them. Names compare exactly.
    A listing holds many authors' posts and stays.
    """
    store.write("erased_ids", account_post_ids(t, source, username))
    ids = store.read("erased_ids", STORED_POSTS[:1])
    landing = t.feed_landing()
    items = L.hn_posts(L.decode(landing.where(F.col("kind") == L.HN_ITEM), t.watch_list()), keep_hash=True)
    gone = items.join(ids, "id", "left_semi").select("cycle_id", "fetched_at", "payload_hash").distinct()
    hashed = landing.withColumn("payload_hash", F.when(F.col("kind") == L.HN_ITEM, F.xxhash64("payload")))
    key = F.col("key").cast("string").alias("id")
    kept = {
        "feed_landing": (FEED_LANDING, landing, hashed.join(gone, ["cycle_id", "fetched_at", "payload_hash"], "left_anti")),
        "post_log": (POST_LOG, t.post_log(), t.post_log().withColumn("id", key).join(ids, "id", "left_anti")),
        "stored_posts": (STORED_POSTS, t.stored_posts(), t.stored_posts().join(ids, "id", "left_anti")),
        "stored_profiles": (STORED_PROFILES, t.stored_profiles(), t.stored_profiles().where(~_is_account(source, username))),
    }
    counts = []
    for name, (schema, before, after) in kept.items():
        store.write(name, after.select(*schema.fieldNames()))
        rows = before.select(F.lit(1).alias("before")).unionAll(store.read(name, schema).select(F.lit(0)))
        counts.append(rows.select(F.lit(name).alias("table_name"), "before"))
    every = counts[0]
    for more in counts[1:]:
        every = every.unionAll(more)
    total = every.groupBy("table_name").agg(F.count_if(F.col("before") == 1).alias("before"), F.count_if(F.col("before") == 0).alias("kept"))
    names = store.spark.createDataFrame([(name,) for name in kept], "table_name string")
    found = names.join(total, "table_name", "left").fillna(0)
    return found.select("table_name", (F.col("before") - F.col("kept")).alias("removed"), "kept")


def _is_account(source: str, username: str) -> Column:
    return (F.col("source") == source) & (F.col("username") == username)


LANDING_TABLE, WITHDRAWN = "feed_landing", "withdrawn_landing"


def withdraw_round(store: TableStore, lexicon, cycle_id: int) -> DataFrame:
    """Take back a round that ``run_rounds`` merged into ``store``; returns the profile table without it.

    Only posts and authors that the round held are merged anew, from the tables as they were created and
    the other rounds. The round's rows move from the store's landing table to the withdrawn rows; its
    messages stay. The round's own posts go last, so a run that fails before can be repeated.

    The round's ids and authors are written first: Spark then knows how few they are, and finds their rows
    in the large tables without a shuffle of these.
    """
    ours = F.col("cycle_id") == cycle_id
    rounds = store.read_rounds(C.ROUND_POSTS, C.ROUND_POSTS_SCHEMA)
    gone, others = rounds.where(ours), rounds.where(~ours)

    store.write("withdrawn_ids", gone.select("id").distinct())
    ids = store.read("withdrawn_ids", STORED_POSTS[:1])
    before, now = store.read_first(C.POSTS_TABLE, STORED_POSTS), store.read(C.POSTS_TABLE, STORED_POSTS)
    merged = M.upsert_posts(before.join(ids, "id", "left_semi"), others.join(ids, "id", "left_semi"))
    store.write(C.POSTS_TABLE, now.join(ids, "id", "left_anti").select(*STORED_POSTS.fieldNames()).unionByName(merged))

    keys = ["username", "source"]
    store.write("withdrawn_authors", attributable_posts(gone).select(F.col("author").alias("username"), "source").distinct())
    authors = store.read("withdrawn_authors", STORED_PROFILES[:2])
    theirs = others.join(authors.withColumnRenamed("username", "author"), ["author", "source"], "left_semi")
    # A message's send time is its round's as-of time.
    sent = store.read_rounds(C.MESSAGES, C.MESSAGES_SCHEMA).select("cycle_id", F.col("timestamp").alias("fetched_at"))
    before, now = store.read_first(PROFILES_TABLE, STORED_PROFILES), store.read(PROFILES_TABLE, STORED_PROFILES)
    merged = M.upsert_profiles(before.join(authors, keys, "left_semi"), C.score_round_profiles(theirs, L.round_as_of(sent), lexicon))
    store.write(PROFILES_TABLE, now.join(authors, keys, "left_anti").select(*PROFILE_COLUMNS).unionByName(merged))

    landing = store.read(LANDING_TABLE, FEED_LANDING)
    store.write_rounds(WITHDRAWN, landing.where(ours))
    store.write(LANDING_TABLE, landing.where(~ours))
    store.write_rounds(C.ROUND_POSTS, rounds.limit(0), covers=store.spark.range(1).select(F.lit(cycle_id).cast("bigint").alias("cycle_id")))
    return store.read(PROFILES_TABLE, STORED_PROFILES)


def rescore_profiles(spark: SparkSession, profiles: DataFrame, keyword_path: str, as_of: Column, store: TableStore) -> DataFrame:
    """Score every profile by the keyword file at ``keyword_path``, write the profile table, and export it.

    All of a profile's signals are replaced. The export, one for each version of the table, lies under
    ``profile_exports`` in the store. It has a column for each signal of the file, which is known only
    now. Without a valid file the default lists count.
    """
    lexicon = topic_lexicon(keyword_file(spark, keyword_path))
    # One configuration file's names.
    names = [r.signal for r in lexicon.select("signal").collect()]
    scored = S.with_signals(distinct_profiles(profiles), as_of, lexicon_map(lexicon))
    path = store.write(PROFILES_TABLE, scored.select(*PROFILE_COLUMNS))
    written = store.read(PROFILES_TABLE, STORED_PROFILES)
    export = f"{store.table_path('profile_exports')}/{path.rsplit('/', 1)[1]}/profiles.csv"
    export_profiles(spark, written, export, list(dict.fromkeys([*names, *DERIVED_SIGNALS])))
    return written
