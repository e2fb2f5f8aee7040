"""A plain-Python statement of the post rules, row by row, used to check the Spark jobs.

It reads the tables with pyarrow and applies each rule directly: JSON objects only, ids as the
number's digits, counts only when they are integers, creation time parsed to UTC, the first
delivery of each post id, Python's own white-space split for tokens."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

TIME_SHAPE = re.compile(r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def tokens(text):
    if text is None:
        return None
    out = []
    for piece in text.split():
        kept = "".join(ch for ch in piece if ch.isalpha()).lower()
        if kept:
            out.append(kept)
    return out


def score(toks, lexicon):
    if toks is None:
        return None, None, None
    vals = [lexicon[t] for t in toks if t in lexicon]
    if not vals:
        return 0, 0, 0.0
    return len(vals), sum(vals), sum(vals) / (1000.0 * len(vals))


def post_time(s):
    if not isinstance(s, str) or not TIME_SHAPE.match(s):
        return None
    try:
        t = dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def decode(value):
    fields = {}
    obj = None
    if value is not None:
        text = value.decode("utf-8", errors="replace")
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        obj = {}
    for name in ["tweet_created_at", "location", "url", "tweet_id", "text",
                 "user_acount_created_at", "user_id", "name"]:
        fields[name] = _text(obj.get(name))
    for name in ["followers_count", "friends_count", "listed_count"]:
        fields[name] = _int(obj.get(name))
    return fields


def lexicon_of(folder):
    t = pq.read_table(f"{folder}/lexicon.parquet").to_pylist()
    return {r["word"]: r["polarity_milli"] for r in t if r["word"] is not None}


def stop_set(folder):
    out = set()
    for r in pq.read_table(f"{folder}/stop_words.parquet").to_pylist():
        out.update(tokens(r["word"]) or [])
    return out


def live_records(folder):
    rows = pq.read_table(f"{folder}/post_messages.parquet").to_pylist()
    out = []
    for r in rows:
        if r["topic"] != "posts_live":
            continue
        rec = decode(r["value"])
        rec.update(partition=r["partition"], offset=r["offset"],
                   timestamp=r["timestamp"].replace(tzinfo=None))
        rec["event_ts"] = post_time(rec["tweet_created_at"])
        rec["date"] = rec["event_ts"].date() if rec["event_ts"] else None
        out.append(rec)
    return out


def distinct_posts(records, lexicon):
    first = {}
    for r in records:
        if r["tweet_id"] is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["tweet_id"] not in first or key < first[r["tweet_id"]][0]:
            first[r["tweet_id"]] = (key, r)
    out = []
    for _, r in first.values():
        r = dict(r)
        r["tokens"] = tokens(r["text"])
        r["hits"], r["total"], r["sentiment"] = score(r["tokens"], lexicon)
        out.append(r)
    return out


def mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def daily_post_kpi(posts):
    by_day = defaultdict(list)
    for p in posts:
        if p["date"] is not None:
            by_day[p["date"]].append(p)
    out = {}
    for day, ps in by_day.items():
        authors = defaultdict(int)
        for p in ps:
            if p["user_id"] is not None:
                authors[p["user_id"]] += 1
        top = max(authors.values()) if authors else None
        out[day] = (len(ps), len(authors), mean(p["sentiment"] for p in ps),
                    None if top is None else top / len(ps))
    return out


def histogram(posts):
    out = defaultdict(int)
    for p in posts:
        if p["date"] is None or p["sentiment"] is None:
            continue
        b = 5 if p["hits"] == 0 else min(9, (p["total"] + 1000 * p["hits"]) // (200 * p["hits"]))
        out[(p["date"], b)] += 1
    return dict(out)


def word_ranking(posts, stops):
    counts = defaultdict(int)
    for p in posts:
        if p["date"] is None or p["tokens"] is None:
            continue
        for t in p["tokens"]:
            if t not in stops:
                counts[(p["date"], t)] += 1
    by_day = defaultdict(list)
    for (day, w), c in counts.items():
        by_day[day].append((-c, w))
    out = {}
    for day, items in by_day.items():
        for rank, (negc, w) in enumerate(sorted(items), start=1):
            out[(day, w)] = (-negc, rank)
    return out


def lateness(records):
    out = defaultdict(lambda: [0, 0, 0, -math.inf])
    for r in records:
        if r["event_ts"] is None:
            continue
        late = (r["timestamp"] - r["event_ts"]).total_seconds()
        row = out[r["date"]]
        row[0] += 1
        row[1] += late > 3600
        row[2] += late > 86400
        row[3] = max(row[3], late)
    return {k: tuple(v) for k, v in out.items()}
