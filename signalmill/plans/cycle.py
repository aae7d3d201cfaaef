"""The round job: landed payloads to merged post and profile tables.

For every landed round, in one batch: decode and quarantine payloads, assemble and tag
the round's posts, publish one message per tagged post, merge the posts into the post
table, build the round's author profiles, score them and merge them into the profile
table. Rounds are processed together; the merges apply them in round order, so the
result is the one a round-by-round run would leave.

Outputs live in a ``TableStore``. The tagged round posts are written once and read
back, which cuts the lineage and lets every later step start from stored data. The
message log and the quarantine are replaced per round partition, and both keyed tables
get a new complete version, so a failed or repeated run leaves the tables as one
successful run would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.constants import HN_TOP_LIMIT, KEYWORDS_PER_PROFILE, LISTING_LIMIT, TAGS_PER_POST
from signalmill.operators import merge as M
from signalmill.operators import posts as P
from signalmill.operators import profiles as PR
from signalmill.operators import signals as S
from signalmill.schemas import CYCLE_POST_COLUMNS, FEED_LANDING, POST_FIELDS, STORED_POSTS, STORED_PROFILES
from signalmill.sinks.messages import post_messages
from signalmill.session import use_utc
from signalmill.sinks.tables import TableStore
from signalmill.sources import landing as L
from signalmill.sources.lexicon import lexicon_map, topic_lexicon

POSTS_TABLE, PROFILES_TABLE = "raw_posts", "user_profiles"
ROUND_POSTS, MESSAGES, QUARANTINE = "round_posts", "post_messages", "payload_rejects"

ROUND_POSTS_SCHEMA = T.StructType(
    [T.StructField("cycle_id", T.LongType()), T.StructField("seq", T.LongType())]
    + [f for f in POST_FIELDS]
)
MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("cycle_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType(FEED_LANDING.fields + [T.StructField("reason", T.StringType())])


def load_lexicon(lexicon_files: DataFrame, file_id: int):
    """The lexicon of one file as a map value; defaults if the file is missing or bad.

    Evaluated once per job as a scalar subquery.
    """
    files = lexicon_files.filter(F.col("file_id") == file_id)
    wanted = files.unionByName(
        lexicon_files.sparkSession.createDataFrame(
            [(file_id, None, None)], "file_id bigint, path string, content string"
        ).join(files.select("file_id"), "file_id", "left_anti")
    )
    return lexicon_map(topic_lexicon(wanted))


def score_round_profiles(tagged: DataFrame, as_of: DataFrame, lexicon=None) -> DataFrame:
    """Scored profiles of every round: user_profiles plus ``signals`` at updated_at."""
    profiles = PR.user_profiles(tagged, as_of, KEYWORDS_PER_PROFILE)
    return S.with_signals(profiles, F.col("updated_at"), lexicon)


# Posts of further feeds are numbered from here on, so that they follow the landed posts of their round.
_FEED_SEQ = 1 << 40


def feed_posts(feeds: Sequence[DataFrame]) -> list[DataFrame]:
    """The posts of further feeds, numbered behind the landed ones and in the order of ``feeds``.

    A feed has ``cycle_id``, ``position`` (its posts' order in the round) and the shared post columns.
    """
    return [
        feed.select("cycle_id", (F.lit(_FEED_SEQ * number) + F.col("position")).alias("seq"), *CYCLE_POST_COLUMNS)
        for number, feed in enumerate(feeds, 1)
    ]


def write_round_outputs(store: TableStore, landing: DataFrame, watch_list: DataFrame,
                        with_quarantine: bool = True, feeds: Sequence[DataFrame] = ()):
    """Decode, tag and publish the rounds of ``landing``; returns (tagged round posts
    read back from the store, each round's as-of time).

    Landing rows are decoded once: the compact decoded rows are kept for the writes
    that read them (quarantine, tagged round posts), then released. A message's send
    time is its round's as-of time, so a repeated run writes the same log.
    """
    decoded = L.compact(L.decode(landing, watch_list, LISTING_LIMIT)).persist(StorageLevel.MEMORY_AND_DISK)
    posts, fetched = P.all_posts(decoded, HN_TOP_LIMIT), landing.select("cycle_id", "fetched_at")
    for further in feed_posts(feeds):
        posts, fetched = posts.unionByName(further), fetched.unionByName(further.select("cycle_id", "fetched_at"))
    as_of = L.round_as_of(fetched)
    covers = as_of.select("cycle_id")
    if with_quarantine:
        # A round's few rejects go to one file instead of one for each task.
        store.write_rounds(QUARANTINE, L.payload_rejects(decoded).hint("rebalance", F.col("cycle_id")), covers=covers)
    store.write_rounds(ROUND_POSTS, P.enriched_posts(posts, TAGS_PER_POST), covers=covers)
    decoded.unpersist()
    rounds = store.read_rounds(ROUND_POSTS, ROUND_POSTS_SCHEMA).join(covers, "cycle_id", "left_semi")
    timed = rounds.join(as_of, "cycle_id", "inner")
    store.write_rounds(MESSAGES, post_messages(timed, F.col("updated_at"), ("cycle_id",)), covers=covers)
    return rounds, as_of


def run_rounds(
    store: TableStore, landing: DataFrame, watch_list: DataFrame, lexicon,
    initial_posts: DataFrame | None = None, initial_profiles: DataFrame | None = None, feeds: Sequence[DataFrame] = (),
) -> DataFrame:
    """Process every round of ``landing`` into ``store``; returns the profile table.

    ``feeds`` adds posts of other feeds, in the form of ``feed_posts``, to their rounds.
    """
    use_utc(store.spark)
    store.create_if_absent(POSTS_TABLE, STORED_POSTS, initial_posts)
    store.create_if_absent(PROFILES_TABLE, STORED_PROFILES, initial_profiles)
    rounds, as_of = write_round_outputs(store, landing, watch_list, feeds=feeds)

    posts = M.upsert_posts(store.read(POSTS_TABLE, STORED_POSTS), rounds)
    store.write(POSTS_TABLE, posts)

    scored = score_round_profiles(rounds, as_of, lexicon)
    profiles = M.upsert_profiles(store.read(PROFILES_TABLE, STORED_PROFILES), scored)
    store.write(PROFILES_TABLE, profiles)
    return store.read(PROFILES_TABLE, STORED_PROFILES)
