"""Decoding landed feed responses into typed rows, and quarantining the rest.

A landing row holds one raw response: a ranked Hacker News id array (``hn_top``), one
Hacker News item (``hn_item``) or one Reddit listing (``reddit_listing``). Payloads are
parsed once into Spark's VARIANT type, whose per-value type lets the decoder accept a
payload only when every declared field has the declared JSON type, exactly as a strict
typed decoder would, and reject it as a whole otherwise. Decoding is a narrow
projection; the only shuffle is the removal of exact repeated landing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.constants import HN_SOURCE, HN_TOP_LIMIT, LISTING_LIMIT, REDDIT_SOURCE
from signalmill.sources.json_text import one_json_value

HN_TOP, HN_ITEM, REDDIT_LISTING = "hn_top", "hn_item", "reddit_listing"
LANDING_COLUMNS = ["cycle_id", "kind", "channel", "fetched_at", "payload"]

_INTEGER_TYPES = "'TINYINT', 'SMALLINT', 'INT', 'BIGINT'"
# ``__kind`` is the type of the parsed payload, NULL unless the text is one JSON value.
_OBJECT = "coalesce(__kind LIKE 'OBJECT<%', false)"
_ARRAY = "coalesce(__kind LIKE 'ARRAY<%', false)"
# Whole seconds from year 1 to year 9999; other times cannot be told as a timestamp.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799

HN_ITEM_INTEGERS = ("id", "score", "descendants", "time")
HN_ITEM_STRINGS = ("by", "title", "text", "url", "type")
REDDIT_INTEGERS = ("score", "num_comments")
REDDIT_STRINGS = ("id", "author", "title", "selftext", "url", "subreddit")


def _type_of(v: str, path: str) -> str:
    return f"schema_of_variant(variant_get({v}, '{path}'))"


def _absent_or(v: str, path: str, allowed: str) -> str:
    """SQL: the field is missing, JSON null, or of one of the ``allowed`` types, named without their parameters."""
    return _null_or(_type_of(v, path), allowed)


def _null_or(type_name: str, allowed: str) -> str:
    # The type is named once: Spark would look it up again for each comparison.
    return f"(substring_index(substring_index(coalesce({type_name}, 'VOID'), '(', 1), '<', 1) IN ('VOID', {allowed}))"


def _absent_or_integer_array(v: str, path: str) -> str:
    return (
        f"(coalesce({_type_of(v, path)}, 'VOID') IN ('VOID', 'ARRAY<BIGINT>', 'ARRAY<VOID>') "
        f"AND NOT coalesce(exists(variant_get({v}, '{path}', 'array<bigint>'), x -> x IS NULL), false))"
    )


def _text(v: str, path: str) -> str:
    return f"coalesce(variant_get({v}, '{path}', 'string'), '')"


def _integer(v: str, path: str) -> str:
    return f"coalesce(variant_get({v}, '{path}', 'bigint'), 0)"


def distinct_rows(landing: DataFrame) -> DataFrame:
    """Landing rows with exact repeats removed (map-side partial aggregation first)."""
    return landing.select(*LANDING_COLUMNS).dropDuplicates()


def _hn_top_columns() -> tuple[str, str]:
    accepted = (
        f"__v IS NOT NULL AND {_ARRAY} "
        "AND schema_of_variant(__v) IN ('ARRAY<BIGINT>', 'ARRAY<VOID>')"
    )
    reason = (
        "CASE WHEN payload IS NULL THEN 'payload is NULL' "
        "WHEN __v IS NULL THEN 'not valid JSON' "
        f"WHEN NOT ({accepted}) THEN 'not a JSON array of integers' END"
    )
    # A null element reads as 0, which names no item; its place in the ranking stays taken.
    ids = f"CASE WHEN {accepted} THEN transform(variant_get(__v, '$', 'array<bigint>'), x -> coalesce(x, 0L)) END"
    return reason, ids


def _hn_item_columns() -> tuple[str, str]:
    checks = [_OBJECT]
    checks += [_absent_or("__v", f"$.{f}", _INTEGER_TYPES) for f in HN_ITEM_INTEGERS]
    checks += [_absent_or("__v", f"$.{f}", "'STRING'") for f in HN_ITEM_STRINGS]
    checks.append(_absent_or_integer_array("__v", "$.kids"))
    well_typed = " AND ".join(checks)
    item_id = _integer("__v", "$.id")
    reason = (
        "CASE WHEN payload IS NULL THEN 'payload is NULL' "
        "WHEN __v IS NULL THEN 'not valid JSON' "
        f"WHEN NOT {_OBJECT} THEN 'not a JSON object' "
        f"WHEN NOT ({well_typed}) THEN 'field of the wrong JSON type' "
        f"WHEN {item_id} = 0 THEN 'no nonzero item id' "
        f"WHEN {_integer('__v', '$.time')} NOT BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND} THEN 'time out of range' END"
    )
    item = (
        "named_struct("
        f"'item_id', {item_id}, 'by', {_text('__v', '$.by')}, "
        f"'title', {_text('__v', '$.title')}, 'text', {_text('__v', '$.text')}, "
        f"'url', {_text('__v', '$.url')}, 'score', {_integer('__v', '$.score')}, "
        f"'descendants', {_integer('__v', '$.descendants')}, 'time', {_integer('__v', '$.time')})"
    )
    return reason, item


def _listing_columns(n: int) -> tuple[str, str]:
    child_ok = " AND ".join(
        [_null_or("schema_of_variant(c)", "'OBJECT'")]
        + [_absent_or("c", f"$.data.{f}", "'STRING'") for f in REDDIT_STRINGS]
        + [_absent_or("c", f"$.data.{f}", _INTEGER_TYPES) for f in REDDIT_INTEGERS]
        + [_absent_or("c", "$.data.created_utc", f"'DOUBLE', 'FLOAT', 'DECIMAL', {_INTEGER_TYPES}")]
        + [_absent_or("c", "$.data", "'OBJECT'")]
    )
    created = "coalesce(variant_get(c, '$.data.created_utc', 'double'), 0D)"
    children = "try_variant_get(__v, '$.data.children', 'array<variant>')"
    reason = (
        "CASE WHEN payload IS NULL THEN 'payload is NULL' "
        "WHEN __v IS NULL THEN 'not valid JSON' "
        f"WHEN NOT {_OBJECT} THEN 'not a JSON object' "
        f"WHEN {children} IS NULL "
        "THEN 'data.children is not an array' "
        f"WHEN NOT forall({children}, c -> {child_ok}) THEN 'child field of the wrong JSON type' "
        f"WHEN exists({children}, c -> {created} NOT BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}) THEN 'time out of range' END"
    )
    rows = (
        f"transform(slice({children}, 1, {int(n)}), c -> named_struct("
        + ", ".join(f"'{f}', {_text('c', f'$.data.{f}')}" for f in REDDIT_STRINGS)
        + ", "
        + ", ".join(f"'{f}', {_integer('c', f'$.data.{f}')}" for f in REDDIT_INTEGERS)
        + f", 'created_utc', {created}))"
    )
    return reason, rows


def decode(landing: DataFrame, watch_list: DataFrame, listing_limit: int = LISTING_LIMIT) -> DataFrame:
    """Distinct landing rows with their decoded content and, for rejects, a reason.

    Columns: the five landing columns; ``position`` (watch-list position of a watched
    listing's channel, else NULL); ``payload_hash`` (orders rows that tie otherwise); ``top_ids`` (accepted ``hn_top``); ``item``
    (accepted ``hn_item``); ``children`` (first ``listing_limit`` children of an
    accepted watched listing); ``reason`` (NULL unless the row is quarantined).
    Listings of unwatched channels are ignored, neither decoded nor rejected.
    """
    watch = watch_list.select(F.col("subreddit").alias("__channel"), "position")
    rows = distinct_rows(landing)
    rows = rows.join(
        watch,
        (rows["kind"] == F.lit(REDDIT_LISTING)) & (rows["channel"] == watch["__channel"]),
        "left",
    ).drop("__channel")
    rows = rows.withColumn("__v", F.expr("try_parse_json(payload)"))
    rows = rows.withColumn("__kind", F.when(one_json_value("payload"), F.expr("schema_of_variant(__v)")))
    top_reason, top_ids = _hn_top_columns()
    item_reason, item = _hn_item_columns()
    listing_reason, children = _listing_columns(listing_limit)
    rows = rows.withColumn("__reason", F.expr(
        f"CASE kind WHEN '{HN_TOP}' THEN {top_reason} "
        f"WHEN '{HN_ITEM}' THEN {item_reason} "
        f"WHEN '{REDDIT_LISTING}' THEN CASE WHEN position IS NOT NULL THEN {listing_reason} END "
        "ELSE 'unknown landing kind' END"
    ))
    ok = "__reason IS NULL"
    rows = rows.select(
        *LANDING_COLUMNS, "position", "__reason",
        F.expr(f"CASE WHEN kind = '{HN_TOP}' AND {ok} THEN {top_ids} END").alias("__top_ids"),
        F.expr(f"CASE WHEN kind = '{HN_ITEM}' AND {ok} THEN {item} END").alias("__item"),
        F.expr(
            f"CASE WHEN kind = '{REDDIT_LISTING}' AND position IS NOT NULL AND {ok} THEN {children} END"
        ).alias("__children"),
    )
    # The decoded record leaves through a generator over a one-element array: filters
    # on its fields then stay above the generator instead of being pushed below it
    # with the parse inlined into every field check.
    record = F.struct(
        F.col("__top_ids").alias("top_ids"), F.col("__item").alias("item"),
        F.col("__children").alias("children"), F.col("__reason").alias("reason"),
    )
    return rows.select(
        *LANDING_COLUMNS, "position", F.xxhash64("payload").alias("payload_hash"), F.inline(F.array(record))
    )


def compact(decoded: DataFrame) -> DataFrame:
    """Decoded rows keeping the raw payload only where it is still needed: on rejects.

    This is the form worth persisting when one job reads the decoded rows twice."""
    return decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def payload_rejects(decoded: DataFrame) -> DataFrame:
    """Distinct landing rows that do not decode, each with a short reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*LANDING_COLUMNS, "reason")


def hn_top_ids(decoded: DataFrame, n: int = HN_TOP_LIMIT) -> DataFrame:
    """The first ``n`` ranked ids of each round's accepted id array, with 0-based rank.

    When a round holds several different accepted arrays, the latest landed one
    counts (ties broken by the payload hash, so the choice is deterministic).
    """
    tops = decoded.filter((F.col("kind") == HN_TOP) & F.col("reason").isNull())
    latest = tops.groupBy("cycle_id").agg(
        F.max_by(F.col("top_ids"), F.struct("fetched_at", "payload_hash")).alias("top_ids")
    )
    return latest.select(
        "cycle_id", F.posexplode(F.slice("top_ids", 1, n)).alias("rank", "item_id")
    ).select("cycle_id", F.col("rank").cast("bigint"), "item_id")


def hn_posts(decoded: DataFrame, keep_hash: bool = False) -> DataFrame:
    """Every accepted Hacker News item as a row of the shared post schema
    (with ``payload_hash`` when ``keep_hash``, to order repeated landings)."""
    items = decoded.filter((F.col("kind") == HN_ITEM) & F.col("reason").isNull())
    return items.select(
        "cycle_id",
        F.col("item.item_id").alias("item_id"),
        F.concat(F.lit("hn_"), F.col("item.item_id").cast("string")).alias("id"),
        F.lit(HN_SOURCE).alias("source"),
        F.col("item.by").alias("author"),
        F.col("item.title").alias("title"),
        F.col("item.text").alias("body"),
        F.col("item.url").alias("url"),
        F.col("item.score").alias("score"),
        F.col("item.descendants").alias("num_comments"),
        F.timestamp_seconds(F.col("item.time")).alias("created_at"),
        "fetched_at",
        F.lit("").alias("subreddit"),
        *(["payload_hash"] if keep_hash else []),
    )


def hn_top_stories(decoded: DataFrame, n: int = HN_TOP_LIMIT) -> DataFrame:
    """Each round's first ``n`` ranked ids resolved to that round's accepted items.

    An inner equi-join on (round, item id); ranked ids without an item drop out. Of
    several accepted rows for one id in one round, the latest landed one counts.
    """
    ranked = hn_top_ids(decoded, n)
    posts = hn_posts(decoded, keep_hash=True)
    latest = posts.groupBy("cycle_id", "item_id").agg(
        F.max_by(
            F.struct(*[c for c in posts.columns if c not in ("cycle_id", "item_id", "payload_hash")]),
            F.struct("fetched_at", "payload_hash"),
        ).alias("post")
    )
    return ranked.join(latest, ["cycle_id", "item_id"], "inner").select(
        "cycle_id", "rank", "post.*"
    )


def reddit_listing_rows(decoded: DataFrame) -> DataFrame:
    """One row per kept child of each accepted listing of a watched channel."""
    listings = decoded.filter(
        (F.col("kind") == REDDIT_LISTING) & F.col("position").isNotNull() & F.col("reason").isNull()
    )
    return listings.select(
        "cycle_id", "channel", "position", "fetched_at", "payload",
        F.posexplode("children").alias("rank", "child"),
    ).select(
        "cycle_id", "channel", "position", F.col("rank").cast("bigint"), "fetched_at",
        F.col("child.id").alias("reddit_id"),
        *[F.col(f"child.{f}").alias(f) for f in
          ("author", "title", "selftext", "url", "score", "num_comments", "created_utc", "subreddit")],
        "payload",
    )


def reddit_posts(listing_rows: DataFrame) -> DataFrame:
    """Unnested Reddit children as rows of the shared post schema.

    ``created_at`` is ``created_utc`` truncated toward zero to whole seconds; the
    subreddit is the child's own, not the requested channel.
    """
    return listing_rows.select(
        "cycle_id", "position", "rank",
        F.concat(F.lit("reddit_"), F.col("reddit_id")).alias("id"),
        F.lit(REDDIT_SOURCE).alias("source"),
        "author", "title", F.col("selftext").alias("body"), "url", "score", "num_comments",
        F.timestamp_seconds(F.col("created_utc").cast("bigint")).alias("created_at"),
        "fetched_at", "subreddit",
        *(["payload"] if "payload" in listing_rows.columns else []),
    )


def round_as_of(landing: DataFrame) -> DataFrame:
    """Each round's as-of time: the latest ``fetched_at`` among all its landing rows.

    It is one small row per round and is broadcast to joins, so a large round's posts stay spread over tasks.
    """
    return F.broadcast(landing.groupBy("cycle_id").agg(F.max("fetched_at").alias("updated_at")))


def missing_responses(decoded: DataFrame, watch_list: DataFrame, n: int = HN_TOP_LIMIT) -> DataFrame:
    """Responses that a round should have but lacks: ``cycle_id, kind, target``.

    A round needs an accepted ranking, an accepted item of its own for each of its first ``n`` ranked
    ids, and an accepted listing of every watched subreddit. Id 0 names no item.
    """
    accepted = decoded.where(F.col("reason").isNull())
    rounds = decoded.select("cycle_id").distinct()
    watched = watch_list.agg(F.collect_set("subreddit")).scalar()
    wanted = (
        rounds.select("cycle_id", F.lit(HN_TOP).alias("kind"), F.lit("").alias("target"))
        .unionAll(rounds.withColumn("__watched", watched).select("cycle_id", F.lit(REDDIT_LISTING), F.explode("__watched")))
        .unionAll(hn_top_ids(decoded, n).where("item_id <> 0").select("cycle_id", F.lit(HN_ITEM), F.col("item_id").cast("string")).distinct())
    )
    target = F.when(F.col("kind") == HN_ITEM, F.col("item.item_id").cast("string")).when(F.col("kind") == REDDIT_LISTING, F.col("channel")).otherwise("")
    return wanted.join(accepted.select("cycle_id", "kind", target.alias("target")), ["cycle_id", "kind", "target"], "left_anti")
