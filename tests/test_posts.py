import datetime as dt

import pytest

from helpers import lexicon, messages
from tonecast import schemas
from tonecast.operators import posts as post_ops

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def test_decode_tolerates_bad_records(spark):
    rows = [
        (0, 1, T0, b'{"tweet_id":1513000000000000001,"text":"a","verified":true}'),
        (0, 2, T0, b'{"tweet_id":2,"followers_count":"many","text":"b","friends_count":3}'),
        (0, 3, T0, b"{oops"), (0, 4, T0, b""), (0, 5, T0, None), (0, 6, T0, b"[]"),
        (0, 7, T0, b'{"tweet_id":8,"text":"caf\xc3\xa9 \xff"}'),
    ]
    got = post_ops.decode_messages(messages(spark, rows)).orderBy("offset").collect()
    assert got[0].tweet_id == "1513000000000000001" and got[0].text == "a"
    assert got[1].followers_count is None and got[1].friends_count == 3
    assert all(r.tweet_id is None and r.text is None for r in got[2:6])
    assert got[6].text == "café �"


def test_event_time_and_day(spark):
    value = b'{"tweet_id":1,"tweet_created_at":"Mon Apr 11 23:15:00 -0200 2022","text":"x"}'
    r = post_ops.decode_messages(messages(spark, [(0, 1, T0, value)])).first()
    assert r.event_ts == dt.datetime(2022, 4, 12, 1, 15) and r.date == dt.date(2022, 4, 12)


def test_first_delivery_by_broker_order(spark):
    later = T0 + dt.timedelta(seconds=5)
    rows = [
        (1, 9, later, b'{"tweet_id":5,"text":"second"}'),
        (2, 1, T0, b'{"tweet_id":5,"text":"first"}'),
        (0, 4, T0, b'{"tweet_id":5,"text":"first too, lower partition"}'),
        (0, 5, T0, b'{"text":"no id"}'),
    ]
    got = post_ops.first_delivery(post_ops.decode_messages(messages(spark, rows))).collect()
    assert [(r.tweet_id, r.text) for r in got] == [("5", "first too, lower partition")]


def test_enrich_word_count_and_score(spark):
    rows = [(0, 1, T0, b'{"tweet_id":1,"text":"good  day "}'), (0, 2, T0, b'{"tweet_id":2}')]
    e = post_ops.enrich(post_ops.decode_messages(messages(spark, rows)),
                        lexicon(spark, {"good": 700}))
    got = {r.tweet_id: (r.wordCount, r.sentiment) for r in e.collect()}
    assert got["1"] == (4, 0.7)
    assert got["2"] == (None, None)


def _raw(spark, rows):
    user = (7, "n", "c", None, None, False, False, 1, 2, 3, 4, 5, [])
    return spark.createDataFrame([(i, c, t, lang, user) for i, c, t, lang in rows],
                                 schemas.RAW_POST)


def test_topic_posts_whole_word_english_only(spark):
    created = "Tue Mar 05 10:00:00 +0000 2024"
    raw = _raw(spark, [(1, created, "Rain!", "en"), (2, created, "train", "en"),
                       (3, created, "rain", "fr"), (4, created, "#RAIN today", "en"),
                       (5, "garbage", "rain", "en")])
    topics = spark.createDataFrame([(dt.date(2024, 3, 5), "rain")],
                                   "date date, daily_top_word string")
    kept = post_ops.topic_raw_posts(raw, topics)
    assert sorted(r.id for r in kept.collect()) == [1, 4]


def test_producer_writes_both_topics_with_nulls(spark):
    created = "Tue Mar 05 10:00:00 +0000 2024"
    raw = _raw(spark, [(1, created, "rain", "en")])
    out = post_ops.producer_messages(raw).collect()
    assert sorted(r.topic for r in out) == ["posts_archive", "posts_live"]
    assert '"location":null' in out[0].value and '"tweet_id":1' in out[0].value


def test_score_same_text_same_value_as_article(spark):
    from helpers import articles
    from tonecast.operators import articles as article_ops
    from tonecast.operators import news as news_ops

    lex = lexicon(spark, {"good": 700, "bad": -200})
    body = "Good, good and BAD news"
    a = news_ops.score_articles(article_ops.article_table(
        articles(spark, [("a", "2024-03-05T00:00:00Z", body, "5")])), lex).first()
    raw = _raw(spark, [(1, "Tue Mar 05 10:00:00 +0000 2024", body, "en")])
    p = post_ops.with_post_scores(raw, lex).first()
    assert (a.hits, a.sentiment) == (p.hits, p.sentiment) == (3, pytest.approx(0.4))


def test_topic_post_sentiment(spark):
    from tonecast.operators.activity import topic_post_sentiment

    day = dt.date(2024, 3, 5)
    posts = spark.createDataFrame(
        [("1", "rain again", 0.5, day), ("2", "train late", -0.5, day),
         ("3", "#Rain!", 0.1, day), ("4", "rain", 0.9, dt.date(2024, 3, 6))],
        "tweet_id string, text string, sentiment double, date date")
    topics = spark.createDataFrame([(day, "rain")], "date date, daily_top_word string")
    news = spark.createDataFrame([(day, 0.2)], "date date, average_sentiment double")
    r = topic_post_sentiment(posts, topics, news).collect()
    assert len(r) == 1
    assert (r[0].topic_posts, r[0].posts, r[0].news_average) == (2, 3, 0.2)
    assert r[0].topic_posts_average == pytest.approx(0.3)
    assert r[0].all_posts_average == pytest.approx(0.1 / 3)


def test_numbers_are_no_texts(spark):
    import datetime as dt

    from helpers import messages
    from tonecast.operators.posts import decode_messages

    # Made-up records with fields of the wrong kind.
    values = [b'{"tweet_id":7,"text":5,"name":true,"url":{"a":1},"location":"x"}',
              b'{"tweet_id":8,"text":"t\\u00e9","name":null,"followers_count":"many"}']
    rows = [(0, i, dt.datetime(2024, 3, 5), v) for i, v in enumerate(values)]
    a, b = decode_messages(messages(spark, rows)).orderBy("offset").collect()
    assert (a.tweet_id, a.text, a.name, a.url, a.location) == ("7", None, None, None, "x")
    assert (b.tweet_id, b.text, b.name, b.followers_count) == ("8", "t\u00e9", None, None)
