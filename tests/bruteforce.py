"""A direct, row-at-a-time statement of the pipeline's rules, used only to check the
Spark operators on small tables. It reads the Parquet files with DuckDB and applies
each rule with plain Python, in the order a sequential implementation would."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import regex
import xxhash

from signalmill.constants import DEFAULT_LEXICON, STOP_WORDS

EPOCH = dt.datetime(1970, 1, 1)
TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")
STOP = set(STOP_WORDS)


def table(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        rec = {}
        for c, v in zip(cols, row):
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            rec[c] = v
        out.append(rec)
    return out


def _strict(text):
    def bad(_):
        raise ValueError("not JSON")
    return json.loads(text, parse_constant=bad)


def payload_hash(text):
    """Spark's xxhash64 of a string (XXH64 of its UTF-8 bytes, seed 42, signed)."""
    if text is None:
        return 42
    x = xxhash.xxh64_intdigest(text.encode(), seed=42)
    return x - (1 << 64) if x >= (1 << 63) else x


def parse(text):
    if text is None:
        return None, "null"
    try:
        return _strict(text), None
    except (ValueError, RecursionError):
        return None, "invalid"


def is_int(v):
    return type(v) is int and -(2 ** 63) <= v < 2 ** 63


def is_num(v):
    return is_int(v) or type(v) is float


def absent_or(obj, key, check):
    return key not in obj or obj[key] is None or check(obj[key])


def decode_top(payload):
    v, err = parse(payload)
    if err or not isinstance(v, list) or not all(x is None or is_int(x) for x in v):
        return None
    return [x or 0 for x in v]


def decode_item(payload):
    v, err = parse(payload)
    if err or not isinstance(v, dict):
        return None
    ok = all(absent_or(v, k, is_int) for k in ("id", "score", "descendants", "time"))
    ok = ok and all(absent_or(v, k, lambda x: isinstance(x, str)) for k in ("by", "title", "text", "url", "type"))
    ok = ok and absent_or(v, "kids", lambda x: isinstance(x, list) and all(is_int(k) for k in x))
    if not ok or not v.get("id"):
        return None
    return v


def decode_listing(payload):
    v, err = parse(payload)
    if err or not isinstance(v, dict) or not isinstance(v.get("data"), dict):
        return None
    children = v["data"].get("children")
    if not isinstance(children, list):
        return None
    out = []
    for c in children:
        if c is None:
            c = {}
        if not isinstance(c, dict):
            return None
        d = c.get("data") or {}
        if not isinstance(d, dict):
            return None
        ok = all(absent_or(d, k, lambda x: isinstance(x, str))
                 for k in ("id", "author", "title", "selftext", "url", "subreddit"))
        ok = ok and all(absent_or(d, k, is_int) for k in ("score", "num_comments"))
        ok = ok and absent_or(d, "created_utc", is_num)
        if not ok:
            return None
        out.append(d)
    return out


def s(obj, key):
    v = obj.get(key)
    return "" if v is None else v


def n(obj, key):
    v = obj.get(key)
    return 0 if v is None else v


def distinct_landing(data_dir):
    seen, out = set(), []
    for r in table(data_dir, "feed_landing"):
        k = (r["cycle_id"], r["kind"], r["channel"], r["fetched_at"], r["payload"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def watch(data_dir):
    return {r["subreddit"]: r["position"] for r in table(data_dir, "watch_list")}


def rejects(data_dir):
    w = watch(data_dir)
    out = set()
    for r in distinct_landing(data_dir):
        k = r["kind"]
        bad = (
            (k == "hn_top" and decode_top(r["payload"]) is None)
            or (k == "hn_item" and decode_item(r["payload"]) is None)
            or (k == "reddit_listing" and r["channel"] in w and decode_listing(r["payload"]) is None)
            or k not in ("hn_top", "hn_item", "reddit_listing")
        )
        if bad:
            out.add((r["cycle_id"], r["kind"], r["channel"], r["fetched_at"], r["payload"]))
    return out


def hn_top_ids(data_dir, limit=50):
    best = {}
    for r in distinct_landing(data_dir):
        if r["kind"] != "hn_top":
            continue
        ids = decode_top(r["payload"])
        if ids is None:
            continue
        key = (r["fetched_at"], payload_hash(r["payload"]))
        if r["cycle_id"] not in best or key > best[r["cycle_id"]][0]:
            best[r["cycle_id"]] = (key, ids)
    return [(c, i, x) for c, (_, ids) in best.items() for i, x in enumerate(ids[:limit])]


def hn_items(data_dir):
    out = []
    for r in distinct_landing(data_dir):
        if r["kind"] != "hn_item":
            continue
        v = decode_item(r["payload"])
        if v is None:
            continue
        out.append(dict(
            cycle_id=r["cycle_id"], item_id=v["id"], id=f"hn_{v['id']}", source="hackernews",
            author=s(v, "by"), title=s(v, "title"), body=s(v, "text"), url=s(v, "url"),
            score=n(v, "score"), num_comments=n(v, "descendants"),
            created_at=EPOCH + dt.timedelta(seconds=n(v, "time")), fetched_at=r["fetched_at"], subreddit="",
            payload_hash=payload_hash(r["payload"]),
        ))
    return out


def listing_children(data_dir, limit=25):
    w = watch(data_dir)
    out = []
    for r in distinct_landing(data_dir):
        if r["kind"] != "reddit_listing" or r["channel"] not in w:
            continue
        children = decode_listing(r["payload"])
        if children is None:
            continue
        for rank, d in enumerate(children[:limit]):
            out.append(dict(
                cycle_id=r["cycle_id"], channel=r["channel"], position=w[r["channel"]], rank=rank,
                fetched_at=r["fetched_at"], payload_hash=payload_hash(r["payload"]), reddit_id=s(d, "id"),
                author=s(d, "author"),
                title=s(d, "title"), selftext=s(d, "selftext"), url=s(d, "url"), score=n(d, "score"),
                num_comments=n(d, "num_comments"), created_utc=float(n(d, "created_utc")), subreddit=s(d, "subreddit"),
            ))
    return out


POST_KEYS = ["id", "source", "author", "title", "body", "url", "score", "num_comments", "created_at",
             "fetched_at", "subreddit"]


def all_posts(data_dir):
    """Round posts in sequential order: stories by rank, then children by watch-list
    position, listing (fetch time, payload hash) and rank."""
    items = {}
    for it in hn_items(data_dir):
        key = (it["cycle_id"], it["item_id"])
        order = (it["fetched_at"], it["payload_hash"])
        if key not in items or order > items[key][0]:
            items[key] = (order, it)
    rounds = {}
    for c, rank, item_id in sorted(hn_top_ids(data_dir)):
        if (c, item_id) in items:
            rounds.setdefault(c, []).append(items[(c, item_id)][1])
    children = sorted(listing_children(data_dir),
                      key=lambda d: (d["cycle_id"], d["position"], d["fetched_at"], d["payload_hash"], d["rank"]))
    for d in children:
        rounds.setdefault(d["cycle_id"], []).append(dict(
            id="reddit_" + d["reddit_id"], source="reddit", author=d["author"], title=d["title"],
            body=d["selftext"], url=d["url"], score=d["score"], num_comments=d["num_comments"],
            created_at=EPOCH + dt.timedelta(seconds=math.trunc(d["created_utc"])),
            fetched_at=d["fetched_at"], subreddit=d["subreddit"],
        ))
    out = []
    for c, posts in rounds.items():
        for seq, p in enumerate(posts):
            out.append(dict(cycle_id=c, seq=seq, **{k: p[k] for k in POST_KEYS}))
    return out


def simple_lower(text):
    return "".join("i" if ch == "İ" else ch.lower() for ch in text)


def top_terms(title, body, limit=10):
    text = simple_lower((title or "") + " " + (body or ""))
    terms = [t for t in TOKEN.findall(text) if len(t.encode()) > 2 and t not in STOP]
    counts = {}
    for t in terms:
        counts[t] = counts.get(t, 0) + 1
    return [t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))][:limit]


def enriched(data_dir):
    return [dict(p, tags=top_terms(p["title"], p["body"])) for p in all_posts(data_dir)]


def round_as_of(data_dir):
    out = {}
    for r in table(data_dir, "feed_landing"):
        out[r["cycle_id"]] = max(out.get(r["cycle_id"], r["fetched_at"]), r["fetched_at"])
    return out


def user_profiles(data_dir, limit=15):
    as_of = round_as_of(data_dir)
    groups = {}
    for p in sorted(enriched(data_dir), key=lambda p: (p["cycle_id"], p["seq"])):
        if p["author"] in ("", "[deleted]"):
            continue
        groups.setdefault((p["cycle_id"], p["source"], p["author"]), []).append(p)
    out = []
    for (c, src, author), posts in groups.items():
        hours, subs, words = {}, {}, []
        for p in posts:
            hours[p["created_at"].hour] = hours.get(p["created_at"].hour, 0) + 1
            if p["subreddit"]:
                subs[p["subreddit"]] = subs.get(p["subreddit"], 0) + 1
            for t in p["tags"]:
                if t not in words and len(words) < limit:
                    words.append(t)
        total = sum(p["score"] + 2 * p["num_comments"] for p in posts)
        out.append(dict(
            cycle_id=c, username=author, source=src, post_count=len(posts), avg_score=total / len(posts),
            total_engagement=total, top_keywords=words, active_hours=hours, top_subreddits=subs,
            first_seen=min(p["created_at"] for p in posts), last_seen=max(p["created_at"] for p in posts),
            updated_at=as_of[c],
        ))
    return out


def clamp(x):
    return min(1.0, max(0.0, x))


def signals(profile, as_of):
    kws = profile["top_keywords"] or []
    out = {}
    for name, words in DEFAULT_LEXICON.items():
        lw = [simple_lower(w) for w in words]
        hits = sum(1 for k in kws if k is not None and simple_lower(k) in lw)
        out[name] = 0.0 if not kws or not words else clamp(hits / len(words))
    if profile["post_count"] and profile["post_count"] > 0:
        out["influence_score"] = clamp((profile["avg_score"] or 0.0) / 1000.0)
    counts = list((profile["active_hours"] or {}).values())
    nz = [c for c in counts if c != 0]
    total = sum(counts)
    if len(nz) <= 1 or total == 0:
        out["activity_consistency"] = 0.0
    else:
        out["activity_consistency"] = clamp(-sum((c / total) * math.log2(c / total) for c in nz) / math.log2(24))
    last = profile["last_seen"]
    out["recency"] = 0.0 if last is None else clamp(1 - (as_of - last).total_seconds() / 86400 / 30)
    return out


def upsert_posts(data_dir):
    table_rows = {r["id"]: dict(r) for r in table(data_dir, "stored_posts")}
    for p in sorted(enriched(data_dir), key=lambda p: (p["cycle_id"], p["seq"])):
        if p["id"] in table_rows:
            t = table_rows[p["id"]]
            t["score"], t["num_comments"], t["fetched_at"] = p["score"], p["num_comments"], p["fetched_at"]
        else:
            table_rows[p["id"]] = {k: p[k] for k in POST_KEYS + ["tags"]}
    return list(table_rows.values())


def upsert_profiles(data_dir):
    rows = {}
    for r in table(data_dir, "stored_profiles"):
        rows[(r["username"], r["source"])] = dict(r)
    for p in sorted(user_profiles(data_dir), key=lambda p: p["cycle_id"]):
        q = {k: v for k, v in p.items() if k != "cycle_id"}
        q["signals"] = signals(p, p["updated_at"])
        key = (p["username"], p["source"])
        if key in rows:
            q["first_seen"] = rows[key]["first_seen"]
        rows[key] = q
    return list(rows.values())
