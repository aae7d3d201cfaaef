"""Message log, round history and approximate statistics against direct statements."""

import datetime as dt
import json
import math
import os

import pytest

from signalmill.plans import queries as Q
from signalmill.schemas import POST_COLUMNS
from tests import bruteforce as B
from tests.conftest import data_root, norm, rows_of

SCALES = ["sf0.01", "odd"]


def _d(scale):
    return os.path.join(data_root(), scale)


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def _rfc3339(text):
    if text is None:
        return None
    head, _, frac = text.rstrip("Z").partition(".")
    base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    return base + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else base


def replay(data_dir):
    out = []
    for r in B.table(data_dir, "post_log"):
        try:
            v = json.loads(bytes(r["value"]).decode())
        except ValueError:
            v = None
        if isinstance(v, dict):
            post = dict(id=v.get("id"), source=v.get("source"), author=v.get("author"), title=v.get("title"),
                        body=v.get("body"), url=v.get("url"), score=v.get("score"),
                        num_comments=v.get("num_comments"), tags=v.get("tags"),
                        subreddit=v.get("subreddit", ""), created_at=_rfc3339(v.get("created_at")),
                        fetched_at=_rfc3339(v.get("fetched_at")))
        else:
            post = {k: None for k in POST_COLUMNS}
        out.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                        timestamp=r["timestamp"], **post))
    return out


def rebuilt(data_dir):
    table = {}
    msgs = [m for m in replay(data_dir) if m["id"] is not None]
    for m in sorted(msgs, key=lambda m: (m["fetched_at"] is None, m["fetched_at"] or dt.datetime.min,
                                         m["partition"], m["offset"])):
        if m["id"] in table:
            t = table[m["id"]]
            t["score"], t["num_comments"], t["fetched_at"] = m["score"], m["num_comments"], m["fetched_at"]
        else:
            table[m["id"]] = {c: m[c] for c in POST_COLUMNS}
    return table


@pytest.mark.parametrize("scale", SCALES)
def test_post_score_history(spark, scale):
    first = {}
    for p in B.all_posts(_d(scale)):
        key = (p["id"], p["cycle_id"])
        if key not in first or p["seq"] < first[key]["seq"]:
            first[key] = p
    want, prev = [], {}
    for (i, c), p in sorted(first.items()):
        before = prev.get(i)
        want.append([i, c, p["fetched_at"], p["score"], p["num_comments"],
                     None if before is None else p["score"] - before["score"],
                     None if before is None else p["num_comments"] - before["num_comments"]])
        prev[i] = p
    assert rows_of(Q.post_score_history(spark, _d(scale))) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_edited_posts(spark, scale):
    stored = {r["id"]: r["title"] for r in B.table(_d(scale), "stored_posts")}
    by_id = {}
    for p in sorted(B.all_posts(_d(scale)), key=lambda p: (p["cycle_id"], p["seq"])):
        by_id.setdefault(p["id"], []).append(p["title"])
    want = []
    for i, titles in by_id.items():
        st = stored.get(i)
        distinct = set(titles) | ({st} if st is not None else set())
        if len(distinct) >= 2:
            want.append([i, st, titles[0], titles[-1], len(distinct)])
    assert rows_of(Q.edited_posts(spark, _d(scale))) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_cycle_metrics(spark, scale):
    posts = B.all_posts(_d(scale))
    profiles = B.user_profiles(_d(scale))
    rejects = B.rejects(_d(scale))
    want = []
    for c in sorted({r["cycle_id"] for r in B.table(_d(scale), "feed_landing")}):
        mine = [p for p in posts if p["cycle_id"] == c]
        subs = {}
        for p in mine:
            if p["source"] == "reddit":
                subs[p["subreddit"]] = subs.get(p["subreddit"], 0) + 1
        want.append([c, sum(p["source"] == "hackernews" for p in mine), sum(p["source"] == "reddit" for p in mine),
                     subs, len(mine), len(mine), sum(p["cycle_id"] == c for p in profiles),
                     sum(r[0] == c for r in rejects)])
    assert rows_of(Q.cycle_metrics(spark, _d(scale))) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_history_profiles(spark, scale):
    groups = {}
    posts = [p for p in B.table(_d(scale), "stored_posts") if p["author"] not in (None, "", "[deleted]")]
    for p in sorted(posts, key=lambda p: (p["created_at"], p["id"])):
        groups.setdefault((p["author"], p["source"]), []).append(p)
    want = []
    for (a, s), ps in groups.items():
        hours, subs, words = {}, {}, []
        for p in ps:
            hours[p["created_at"].hour] = hours.get(p["created_at"].hour, 0) + 1
            if p["subreddit"]:
                subs[p["subreddit"]] = subs.get(p["subreddit"], 0) + 1
            for t in p["tags"] or []:
                if t is not None and t not in words and len(words) < 15:
                    words.append(t)
        total = sum((p["score"] or 0) + 2 * (p["num_comments"] or 0) for p in ps)
        want.append([a, s, len(ps), total, total / len(ps), min(p["created_at"] for p in ps),
                     max(p["created_at"] for p in ps), hours, subs, words])
    assert rows_of(Q.history_profiles(spark, _d(scale))) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_sketches_within_bounds(spark, scale):
    posts = B.table(_d(scale), "stored_posts")
    authors = {}
    for p in posts:
        if p["source"] == "reddit" and p["subreddit"]:
            authors.setdefault(p["subreddit"], set())
            if p["author"] not in (None, "", "[deleted]"):
                authors[p["subreddit"]].add(p["author"])
    got = {r["subreddit"]: r["authors_estimate"] for r in Q.approx_distinct_authors(spark, _d(scale)).collect()}
    assert set(got) == set(authors)
    for k, v in authors.items():
        assert abs(got[k] - len(v)) <= 0.1 * len(v)

    n = len(posts)
    share = {}
    for p in posts:
        for t in set(x for x in (p["tags"] or []) if x is not None):
            share[t] = share.get(t, 0) + 1 / n
    hh = {r["tag"]: r["share_estimate"] for r in Q.approx_tag_heavy_hitters(spark, _d(scale)).collect()}
    assert {t for t, v in share.items() if v >= 0.01} <= set(hh)
    assert all(share[t] >= 0.005 and abs(hh[t] - share[t]) <= 0.05 * share[t] for t in hh)

    by_source = {}
    for p in posts:
        by_source.setdefault(p["source"], []).append((p["score"] or 0) + 2 * (p["num_comments"] or 0))
    for r in Q.approx_engagement_quantiles(spark, _d(scale)).collect():
        vals = sorted(by_source[r["source"]])
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, got_v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = math.ceil(q * len(vals))
            window = vals[max(0, exact - 1 - slack): exact + slack]
            assert got_v in window
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_signal_drift(spark):
    data_dir = _d("odd")
    as_of = dt.datetime(2026, 11, 28, 12)
    profiles = {}
    for p in B.table(data_dir, "stored_profiles"):
        profiles[(p["username"], p["source"])] = p
    want = []
    for (u, s_), p in profiles.items():
        fresh = B.signals(p, as_of)
        stored = p["signals"] or {}
        for k in set(stored) | set(fresh):
            a, b = stored.get(k), fresh.get(k)
            if (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-9):
                want.append([u, s_, k, a, b])
    assert rows_of(Q.signal_drift(spark, data_dir)) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_profile_merge_audit(spark, scale):
    table = {(p["username"], p["source"]) for p in B.table(_d(scale), "stored_profiles")}
    rounds = {}
    for p in B.user_profiles(_d(scale)):
        rounds.setdefault(p["cycle_id"], set()).add((p["username"], p["source"]))
    want = []
    for c in sorted(rounds):
        held = rounds[c]
        inserted = len(held - table)
        replaced = len(held & table)
        want.append([c, inserted, replaced, len(table) - replaced])
        table |= held
    assert rows_of(Q.profile_merge_audit(spark, _d(scale))) == _sorted(want)
