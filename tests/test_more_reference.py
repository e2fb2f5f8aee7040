"""More jobs against reference SQL or plain Python on the sf0.01 tables."""

import datetime as dt
import json
import os

import duckdb
import pyarrow.parquet as pq
import pytest

import post_reference as ref
from tonecast.plans import news_jobs, news_sql, post_jobs


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    for t in ["articles", "stop_words", "lexicon"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(medium, t + '.parquet')}')")
    return con


def test_approx_vocabulary_within_bound(spark, medium, duck):
    exact = {r[0]: r[2] for r in duck.execute(news_sql.DAILY_VOCABULARY_SQL).fetchall()
             if r[2] > 0}
    got = {r.date: r.distinct_words_estimate
           for r in news_jobs.approx_daily_vocabulary(spark, medium).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_topic_streaks(spark, medium, duck):
    topics = sorted((r[0], r[1]) for r in duck.execute(news_sql.DAILY_TOP_WORD_SQL).fetchall())
    want, start, prev = [], None, None
    for day, word in topics:
        if prev and word == prev[1] and day - prev[0] == dt.timedelta(days=1):
            prev = (day, word)
            continue
        if prev:
            want.append((prev[1], start, prev[0], (prev[0] - start).days + 1))
        start, prev = day, (day, word)
    want.append((prev[1], start, prev[0], (prev[0] - start).days + 1))
    got = sorted((r.daily_top_word, r.first_date, r.last_date, r.days)
                 for r in news_jobs.topic_streaks(spark, medium).collect())
    assert got == sorted(want)


def test_post_quarantine(spark, medium):
    want = []
    for r in pq.read_table(f"{medium}/post_messages.parquet").to_pylist():
        if r["topic"] != "posts_live":
            continue
        if r["value"] is None:
            reason = "null_value"
        else:
            try:
                obj = json.loads(r["value"].decode("utf-8", "replace"))
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                reason = "not_json"
            else:
                rec = ref.decode(r["value"])
                if rec["tweet_id"] is None:
                    reason = "no_id"
                elif ref.post_time(rec["tweet_created_at"]) is None:
                    reason = "bad_time"
                elif rec["text"] is None:
                    reason = "no_text"
                else:
                    continue
        want.append((r["partition"], r["offset"], reason))
    got = [(r.partition, r.offset, r.reason)
           for r in post_jobs.post_quarantine(spark, medium).collect()]
    assert sorted(got) == sorted(want)


def test_article_tokens(spark, medium):
    rows = pq.read_table(f"{medium}/articles.parquet").to_pylist()
    current = {}
    for r in rows:
        body = (r["fields"] or {}).get("bodyText")
        key = (r["landed_date"], body is not None, body or "")
        if r["id"] not in current or key > current[r["id"]][0]:
            current[r["id"]] = (key, body)
    got = {r.news_id: (r.tokens, r.n_tokens)
           for r in news_jobs.article_tokens(spark, medium).collect()}
    assert set(got) == set(current)
    for news_id, (_, body) in current.items():
        toks = ref.tokens(body)
        assert got[news_id] == (toks, None if toks is None else len(toks))


def _four_places(x):
    from decimal import ROUND_HALF_UP, Decimal

    text = str(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
    text = text.rstrip("0")
    return text + "0" if text.endswith(".") else text


def test_alert_log(spark, medium, duck):
    duck.execute(f"CREATE OR REPLACE VIEW index_docs AS SELECT * FROM read_parquet('"
                 f"{os.path.join(medium, 'index_docs.parquet')}')")
    digest = duck.execute(news_sql.DAILY_DIGEST_JOB_SQL).fetchall()
    averages = {r[0]: r[4] for r in duck.execute(news_sql.NEWS_KPI_BY_DAY_SQL).fetchall()}
    want = set()
    for d in digest:
        ts = dt.datetime.combine(d[0], dt.time())
        want.add((ts, "top_word", f"word={d[1]} average={_four_places(averages[d[0]])}"))
        want.add((ts, "headlines", f"negative={d[5] or ''} | positive={d[8] or ''}"))
        want.add((ts, "links", f"negative={d[3] or ''} | positive={d[6] or ''}"))
    from tonecast.plans import daily_jobs

    got = {(r.ts, r.alert_name, r.details) for r in daily_jobs.alert_log(spark, medium).collect()}
    assert got == want
