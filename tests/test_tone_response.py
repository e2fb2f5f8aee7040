"""Jobs on what moves public tone, and on words and search, against plain-Python versions."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

import article_reference as news
import post_reference as ref
from tonecast.operators import response
from tonecast.plans import daily_jobs, news_jobs, post_jobs
from tonecast.session import run_folder

FOLDERS = ["medium", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(folder):
    lexicon, stops = ref.lexicon_of(folder), ref.stop_set(folder)
    articles = news.current_articles(folder)
    counts = news.day_counts(articles, stops)
    topics = news.topics_of(counts)
    return {"lexicon": lexicon, "stops": stops, "articles": articles, "counts": counts,
            "topics": topics, "scored": news.topic_articles(articles, topics, lexicon),
            "posts": ref.distinct_posts(ref.live_records(folder), lexicon)}


def close(found, wanted):
    """Equal rows, numbers with a fraction to nine digits."""
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(b, float) else b), key


def test_lead_test_finds_the_leader(spark):
    """The posts repeat yesterday's news; the news are random."""
    rng = np.random.default_rng(4)
    tone = rng.normal(size=40)
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    schema = "date date, average_sentiment double"
    made = [spark.createDataFrame([(d, float(v)) for d, v in zip(days, values)], schema)
            for values in (tone, np.roll(tone, 1) + rng.normal(size=40) / 10)]
    found = {r["leader"]: r for r in response.lead_test(*made).collect()}
    assert found["news"]["f_statistic"] > 50 > 5 > found["posts"]["f_statistic"]
    constant = made[0].selectExpr("date", "0.5D AS average_sentiment")
    assert {tuple(r) for r in response.lead_test(constant, constant).collect()} == {
        ("news", 37, None, None, None), ("posts", 37, None, None, None)}
    none = made[0].limit(0)
    assert {tuple(r)[:2] for r in response.lead_test(none, none).collect()} == {
        ("news", 0), ("posts", 0)}


def test_trending_words(spark, folder, facts):
    wanted = {}
    for day, words in facts["counts"].items():
        back = Counter()
        for other, counted in facts["counts"].items():
            if 1 <= (day - other).days <= 28:
                back.update(counted)
        c, d, hot = sum(words.values()), sum(back.values()), []
        for word, a in words.items():
            b = back[word]
            if d and a / c > b / d:
                t = (a + b) / (c + d)
                value = 2 * (a * math.log(a / (c * t)) + (b * math.log(b / (d * t)) if b else 0))
                if value > 10.83:
                    hot.append((-value, word, a, b))
        for rank, (value, word, a, b) in enumerate(sorted(hot), 1):
            wanted[day, word] = (a, b, -value)
    rows = news_jobs.trending_words(spark, folder).collect()
    close({(r[0], r[1]): tuple(r)[2:5] for r in rows}, wanted)
    for day in {r["date"] for r in rows}:
        of_day = sorted((r for r in rows if r["date"] == day), key=lambda r: r["rank"])
        assert [r["rank"] for r in of_day] == list(range(1, len(of_day) + 1))
        assert of_day == sorted(of_day, key=lambda r: (-r["unusualness"], r["word"]))


def test_induced_lexicon(spark, folder, facts):
    toned = [(p["sentiment"] > 0, set(p["tokens"])) for p in facts["posts"] if p["sentiment"]]
    totals = Counter(positive for positive, _ in toned)
    seen = Counter((positive, word) for positive, words in toned for word in words)
    wanted = {}
    for word in {w for _, w in seen} - facts["lexicon"].keys() - facts["stops"]:
        counts = seen[True, word], seen[False, word]
        p, n = (k / totals[side] if totals[side] else 0 for k, side in zip(counts, (True, False)))
        wanted[word] = (*counts, (p - n) / (p + n))
    rows = post_jobs.induced_lexicon(spark, folder).collect()
    close({r[0]: tuple(r)[1:] for r in rows}, wanted)


def test_article_search(spark, folder, facts):
    bags = {i: Counter(a["tokens"]) for i, a in facts["articles"].items() if a["tokens"]}
    mean = sum(sum(bag.values()) for bag in bags.values()) / len(bags)
    wanted = {}
    for day, words in facts["counts"].items():
        query = sorted(words, key=lambda w: (-words[w], w))[:3]
        scores = Counter()
        for word in query:
            n = sum(word in bag for bag in bags.values())
            for i, bag in bags.items():
                if f := bag[word]:
                    scores[i] += math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * f / (
                        f + 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean))
        best = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:10]
        for place, i in enumerate(best, 1):
            wanted[day, place] = (" ".join(query), i, scores[i])
    rows = news_jobs.article_search(spark, folder).collect()
    close({(r["date"], r["place"]): (r["query"], r["news_id"], r["match_score"]) for r in rows},
          wanted)


def test_late_landing_run(spark, folder, facts):
    since = dt.date(2024, 3, 27)
    old = news.current_articles(folder, landed_before=since)
    new = facts["articles"]
    changed = {state[i]["date"] for i in old.keys() | new.keys() for state in (old, new)
               if i in state and (i not in old or i not in new or old[i]["row"] != new[i]["row"])}
    wanted = {day: [] for day in changed}
    for articles in (new, old):
        topics = news.topics_of(news.day_counts(articles, facts["stops"]))
        means = news.averages(news.topic_articles(articles, topics, facts["lexicon"]))
        for day in changed:
            wanted[day] += [sum(a["date"] == day for a in articles.values()), topics.get(day),
                            means.get(day)]
    root = run_folder(spark, "test_late")
    for _ in range(2):
        rows = daily_jobs.late_landing_run(spark, folder, root=root).collect()
        close({r["date"]: tuple(r)[1:] for r in rows}, wanted)
        stored = spark.read.parquet(f"{root}/word_ranking").where("rank = 1").collect()
        assert {r["date"]: r["word"] for r in stored} == {
            day: values[1] for day, values in wanted.items() if values[1]}
