"""Authors' sittings against following each author's posts one by one."""

import datetime as dt
from collections import defaultdict

import pytest

import post_reference as ref
from tonecast.operators.activity import author_sessions
from tonecast.plans import post_jobs

SCHEMA = "user_id string, tweet_id string, event_ts timestamp, sentiment double"


def one_by_one(posts):
    """posts: (user_id, tweet_id, event_ts, sentiment). Sittings by author and start."""
    authors = defaultdict(list)
    for user, post, at, score in posts:
        if user is not None and at is not None:
            authors[user].append((at, post, score))
    out = {}
    for user, rows in authors.items():
        rows.sort(key=lambda r: r[:2])
        sitting = []
        for before, row in zip([None, *rows], rows):
            if before is None or row[0] - before[0] >= dt.timedelta(minutes=30):
                sitting = out[user, row[0]] = []
            sitting.append(row)
    return {key: (rows[-1][0], len(rows), ref.mean(r[2] for r in rows), rows[0][2], rows[-1][2])
            for key, rows in out.items()}


def compared(df, want):
    got = {(r.user_id, r.started_at): r for r in df.collect()}
    assert got.keys() == want.keys()
    for key, (end, posts, mean, first, last) in want.items():
        r = got[key]
        assert (r.ended_at, r.posts, r.first_sentiment, r.last_sentiment) == (end, posts, first, last)
        assert r.average_sentiment == (None if mean is None else pytest.approx(mean, abs=1e-9))
        assert r.tone_change == (None if None in (first, last) else last - first)


def test_sittings(spark):
    start = dt.datetime(2024, 3, 5, 23, 31)
    # Made-up posts: pauses of just under and of exactly 30 minutes, equal times, missing values.
    minutes = [("a", 0, 0.5), ("a", 29, None), ("a", 58, -0.5), ("a", 88, 0.1), ("a", 88, 0.3),
               ("b", 0, None), ("b", 600, 1.0), (None, 0, 1.0)]
    rows = [(user, str(i), start + dt.timedelta(minutes=m), score)
            for i, (user, m, score) in enumerate(minutes)] + [("b", "99", None, 1.0)]
    want = one_by_one(rows)
    assert sorted(w[1] for w in want.values()) == [1, 1, 2, 3]
    compared(author_sessions(spark.createDataFrame(rows, SCHEMA)), want)


def test_no_posts(spark):
    assert author_sessions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_matches_one_by_one(spark, medium):
    posts = ref.distinct_posts(ref.live_records(medium), ref.lexicon_of(medium))
    compared(post_jobs.author_sessions(spark, medium), one_by_one(
        [(p["user_id"], p["tweet_id"], p["event_ts"], p["sentiment"]) for p in posts]))
