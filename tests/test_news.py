import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import articles, lexicon, words
from tonecast.operators import articles as article_ops
from tonecast.operators import digest as digest_ops
from tonecast.operators import news as news_ops
from tonecast.operators import topics as topic_ops

DAY = "2024-03-05T09:15:00Z"
ONE_DAY = [
    ("a1", DAY, "Rain is good. Rain, rain: a great harvest!", "11"),
    ("a2", DAY, "The RAIN is bad and the flood is awful", "12"),
    ("a3", DAY, "The train is good", " 11 "),
    ("a4", DAY, "rain flood flood", "10"),
    ("a5", DAY, "Don't co-op 2022 café harvest", "50"),
    ("a6", DAY, None, "n/a"),
]
LEXICON = {"good": 700, "great": 800, "bad": -700, "awful": -1000}


@pytest.fixture(scope="module")
def day(spark):
    landed = articles(spark, ONE_DAY)
    arts = article_ops.dated_articles(landed)
    counts = news_ops.topic_counts(arts, words(spark, ["the", "is", "a", "and"]))
    topics = topic_ops.daily_topics(counts)
    lex = lexicon(spark, LEXICON)
    scored = news_ops.scored_topic_articles(arts, topics, lex)
    return arts, counts, topics, lex, scored


def test_ranking(day):
    _, counts, _, _, _ = day
    ranked = topic_ops.rank_words(counts).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in ranked[:4]] == [
        ("rain", 5), ("flood", 3), ("good", 2), ("harvest", 2)]
    assert [r.word for r in ranked[4:]] == ["awful", "bad", "café", "coop", "dont", "great",
                                            "train"]
    assert [r["rank"] for r in ranked] == list(range(1, 12))


def test_topic_and_phrase(day):
    _, counts, topics, _, _ = day
    t = topics.first()
    assert (t.daily_top_word, t["count"], t.runner_up_count, t.tied) == ("rain", 5, 3, False)
    assert topic_ops.topic_phrase(counts).first().topic_phrase == "rain flood good"


def test_substring_topic_articles_and_average(day):
    _, _, topics, _, scored = day
    got = {r.news_id: r.sentiment for r in scored.collect()}
    assert sorted(got) == ["a1", "a2", "a3"]
    assert got["a1"] == pytest.approx(0.75)
    assert got["a2"] == pytest.approx(-0.85)
    assert got["a3"] == pytest.approx(0.7)
    kpi = news_ops.news_kpi(topics, scored).first()
    assert kpi.article_count == 3
    assert kpi.average_sentiment == pytest.approx(0.2)


def test_token_match_drops_train(day):
    arts, _, topics, lex, _ = day
    scored = news_ops.scored_topic_articles(arts, topics, lex, match="token")
    assert sorted(r.news_id for r in scored.collect()) == ["a1", "a2"]
    assert news_ops.daily_average(scored).first().average_sentiment == pytest.approx(-0.05)


def test_extremes(day):
    _, _, _, _, scored = day
    assert digest_ops.most_negative(scored).first().news_id == "a2"
    assert digest_ops.most_positive(scored).first().news_id == "a1"
    d = digest_ops.daily_digest(scored).first()
    assert d.article_count == 3
    assert d.negative_headline == "Headline a" and d.negative_sentiment == pytest.approx(-0.85)


def test_null_text_scores_null_and_no_hit_scores_zero(spark, day):
    arts, _, _, lex, _ = day
    got = {r.news_id: (r.hits, r.sentiment)
           for r in news_ops.score_articles(arts, lex).collect()}
    assert got["a6"] == (None, None)
    assert got["a4"] == (0, 0.0)
    assert got["a1"][0] == 2


def test_current_version_prefers_latest_landing_then_greatest_body(spark):
    landed = articles(spark, [
        ("x", DAY, "short", "3", dt.date(2024, 3, 5)),
        ("x", DAY, "longer body", "4", dt.date(2024, 3, 6)),
        ("x", DAY, "longer body", "4", dt.date(2024, 3, 6)),
        ("y", DAY, None, "1", dt.date(2024, 3, 6)),
        ("y", DAY, "b", "2", dt.date(2024, 3, 6)),
    ])
    got = {r.id: r for r in article_ops.current_version_report(landed).collect()}
    assert got["x"].wordcount == "4" and got["x"].landings == 3
    assert got["x"].first_landed == dt.date(2024, 3, 5)
    assert got["y"].wordcount == "2" and got["y"].body_length == 1


def test_ties_go_to_smaller_word(spark):
    landed = articles(spark, [("t1", DAY, "beta alpha", "20")])
    counts = news_ops.topic_counts(article_ops.dated_articles(landed), words(spark, []))
    t = topic_ops.daily_topics(counts).first()
    assert (t.daily_top_word, t.tied) == ("alpha", True)


def test_streaks(spark):
    topics = spark.createDataFrame(
        [(dt.date(2024, 3, d), w) for d, w in [(1, "a"), (2, "a"), (3, "b"), (4, "a"),
                                               (6, "a"), (7, "a")]],
        "date date, daily_top_word string")
    got = sorted((r.daily_top_word, r.first_date.day, r.days)
                 for r in topic_ops.topic_streaks(topics).collect())
    assert got == [("a", 1, 2), ("a", 4, 1), ("a", 6, 2), ("b", 3, 1)]


def test_unparseable_date_drops_article(spark):
    landed = articles(spark, [("d1", None, "rain", "20"), ("d2", "yesterday", "rain", "20"),
                              ("d3", DAY, "sun", "20")])
    arts = article_ops.dated_articles(landed)
    assert [r.news_id for r in arts.collect()] == ["d3"]
    assert arts.where(F.col("date").isNull()).count() == 0


def test_global_position_matches_a_single_sort(spark):
    from tonecast.operators.ordering import global_position

    rows = [(i % 37, f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id string").repartition(7)
    got = global_position(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.position, r.k, r.id) for r in got) == [
        (i + 1, k, id_) for i, (k, id_) in enumerate(want)]


def test_positions_have_no_gaps_over_many_slices(spark):
    from tonecast.operators.ordering import global_position
    from tonecast.operators.topics import rank_words

    many = spark.range(300_000).select(
        F.col("id"), F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("other"))
    got = global_position(many.repartition(9), [F.col("k").asc()]).agg(
        F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (300_000, 1, 300_000)

    counts = many.select(F.when(F.col("id") < 250_000, "2024-03-01").otherwise("2024-03-02")
                         .cast("date").alias("date"), F.col("id").cast("string").alias("word"),
                         (F.col("k") % 5).alias("count"))
    days = rank_words(counts.repartition(9)).groupBy("date").agg(
        F.countDistinct("rank"), F.max("rank")).orderBy("date").collect()
    assert [tuple(d)[1:] for d in days] == [(250_000, 250_000), (50_000, 50_000)]


def test_headline_vs_body(spark, day):
    _, _, _, lex, scored = day
    r = news_ops.headline_vs_body(scored, lex).first()
    # Headlines here are "Headline aN": no lexicon hit, so they score 0.0 and none is sharper.
    assert (r.articles, r.headline_average, r.sharper_headlines) == (3, 0.0, 0)
    assert r.body_average == pytest.approx(0.2)
