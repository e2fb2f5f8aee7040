"""Stream jobs and topic post reports against the plain-Python statement of the rules, with the
daily topics taken from the reference SQL."""


import json
import os

import duckdb
import pyarrow.parquet as pq
import pytest

import post_reference as ref
from tonecast.plans import news_sql, post_jobs, stream_jobs


@pytest.fixture(scope="module")
def world(medium):
    con = duckdb.connect()
    for t in ["articles", "stop_words", "lexicon"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(medium, t + '.parquet')}')")
    topics = {r[0]: r[1] for r in con.execute(news_sql.DAILY_TOP_WORD_SQL).fetchall()}
    records = ref.live_records(medium)
    posts = ref.distinct_posts(records, ref.lexicon_of(medium))
    return topics, records, posts, ref.stop_set(medium)


def test_post_index_stream(spark, medium, world):
    _, _, posts, _ = world
    known = {r["doc_id"] for r in pq.read_table(f"{medium}/index_docs.parquet").to_pylist()
             if r["index_name"] == "post_records"}
    want = {p["tweet_id"]: (p["text"], p["event_ts"], p["sentiment"]) for p in posts
            if p["tweet_id"] not in known}
    got = stream_jobs.post_index_stream(spark, medium).collect()
    assert len(got) == len(want)
    for r in got:
        text, ts, score = want[r.tweet_id]
        assert (r.text, r.event_ts) == (text, ts)
        assert (r.sentiment is None and score is None) or r.sentiment == pytest.approx(score)
        assert r.hour == r.current_ts.hour and r.minute == r.current_ts.minute


def test_live_topic_post_counts(spark, medium, world):
    topics, _, posts, _ = world
    want = {}
    for p in posts:
        day = p["date"]
        if day is None or day not in topics:
            continue
        n, k = want.get(day, (0, 0))
        want[day] = (n + 1, k + (topics[day] in (p["tokens"] or [])))
    got = {r.date: (r.posts, r.topic_posts, r.daily_top_word)
           for r in stream_jobs.live_topic_post_counts(spark, medium).collect()}
    assert got == {d: (n, k, topics[d]) for d, (n, k) in want.items()}


def test_top_posts_by_reach(spark, medium, world):
    topics, _, posts, _ = world
    by_day = {}
    for p in posts:
        if p["date"] in topics and topics[p["date"]] in (p["tokens"] or []):
            by_day.setdefault(p["date"], []).append(p)
    want = {}
    for day, ps in by_day.items():
        ps.sort(key=lambda p: (p["followers_count"] is None, -(p["followers_count"] or 0),
                               p["tweet_id"]))
        for place, p in enumerate(ps[:5], start=1):
            want[(day, place)] = (p["tweet_id"], p["followers_count"])
    got = {(r.date, r.place): (r.tweet_id, r.followers_count)
           for r in post_jobs.top_posts_by_reach(spark, medium).collect()}
    assert got == want


def test_hourly_post_word_trends(spark, medium, world):
    _, _, posts, stops = world
    counts = {}
    for p in posts:
        if p["event_ts"] is None:
            continue
        hour = p["event_ts"].replace(minute=0, second=0, microsecond=0)
        for t in p["tokens"] or []:
            if t not in stops:
                counts.setdefault(hour, {}).setdefault(t, 0)
                counts[hour][t] += 1
    want = {}
    for hour, words in counts.items():
        for place, (w, c) in enumerate(sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:10],
                                       start=1):
            want[(hour, place)] = (w, c)
    got = {(r.window_start, r.place): (r.word, r.occurrences)
           for r in post_jobs.hourly_post_word_trends(spark, medium).collect()}
    assert got == want


def test_author_burst_alerts(spark, medium, world):
    _, _, posts, _ = world
    windows = {}
    for p in posts:
        if p["user_id"] is None or p["event_ts"] is None:
            continue
        ts = p["event_ts"]
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        windows[(p["user_id"], start)] = windows.get((p["user_id"], start), 0) + 1
    want = {k: n for k, n in windows.items() if n >= 20}
    got = {(r.user_id, r.window_start): r.posts
           for r in stream_jobs.author_burst_alerts(spark, medium).collect()}
    assert got == want


def test_archive_and_republish_keep_every_record(spark, medium, world):
    _, records, _, _ = world
    archived = stream_jobs.post_archive_stream(spark, medium)
    assert archived.count() == len(records)
    rows = pq.read_table(f"{medium}/post_messages.parquet").to_pylist()
    objects = 0
    for r in rows:
        if r["topic"] != "posts_live" or r["value"] is None:
            continue
        try:
            objects += isinstance(json.loads(r["value"].decode("utf-8", "replace")), dict)
        except ValueError:
            pass
    published = stream_jobs.republish_scored_posts(spark, medium)
    assert published.count() == objects
    sample = json.loads(published.first().value)
    assert {"wordCount", "sentiment", "event_ts", "tweet_id"} <= set(sample)


def test_topic_posts_and_producer(spark, medium, world):
    topics, _, _, _ = world
    raw = pq.read_table(f"{medium}/raw_posts.parquet").to_pylist()
    want = []
    for r in raw:
        t = ref.post_time(r["created_at"])
        if r["lang"] != "en" or t is None or t.date() not in topics:
            continue
        if topics[t.date()] in (ref.tokens(r["text"]) or []):
            want.append((r["id"], (r["user"] or {}).get("id"), t.date(), topics[t.date()]))
    got = [(r.id, r.user_id, r.date, r.daily_top_word)
           for r in post_jobs.topic_posts(spark, medium).collect()]
    assert sorted(got) == sorted(want)
    published = post_jobs.topic_post_producer(spark, medium).collect()
    assert len(published) == 2 * len(want)
    assert {r.topic for r in published} == {"posts_live", "posts_archive"}
    one = json.loads(published[0].value)
    assert set(one) >= {"tweet_created_at", "tweet_id", "text", "user_id",
                        "user_acount_created_at", "followers_count", "withheld_in_countries"}


def test_live_run_reports_what_it_published_and_continues(spark, medium, world, tmp_path):
    topics, _, _, _ = world
    lexicon = ref.lexicon_of(medium)
    known = {r["doc_id"] for r in pq.read_table(f"{medium}/index_docs.parquet").to_pylist()
             if r["index_name"] == "post_records"}
    days = {}
    for r in pq.read_table(f"{medium}/raw_posts.parquet").to_pylist():
        t = ref.post_time(r["created_at"])
        toks = ref.tokens(r["text"]) or []
        if r["lang"] == "en" and t and topics.get(t.date()) in toks:
            days.setdefault(t.date(), []).append((str(r["id"]), ref.score(toks, lexicon)[2]))
    want = {day: (topics[day], len(posts), len({i for i, _ in posts} - known),
                  round(ref.mean([s for _, s in posts]), 9)) for day, posts in days.items()}

    def run():
        return {r.date: (r.daily_top_word, r.messages, r.new_posts, round(r.average_sentiment, 9))
                for r in stream_jobs.live_post_run(spark, medium, str(tmp_path)).collect()}

    assert run() == want
    # Nothing has arrived since, so nothing is published, archived or stored again.
    assert run() == want
    stored = spark.read.parquet(f"{tmp_path}/index").select("tweet_id").toPandas().tweet_id
    assert sorted(stored) == sorted({i for posts in days.values() for i, _ in posts} - known)
