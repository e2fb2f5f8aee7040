"""Topic restatements, opinion over time, the index audit and one-day runs on hand-made rows."""

import datetime as dt

import pytest

from helpers import articles, lexicon, words
from tonecast.operators import activity
from tonecast.operators.articles import article_table
from tonecast.operators.topics import topic_restatements
from tonecast.plans import daily_jobs, post_jobs
from tonecast.session import run_folder


def day(n):
    return dt.date(2024, 3, n)


def test_topic_restatements_follow_late_and_revised_articles(spark):
    at = "2024-03-05T10:00:00Z"
    landed = articles(spark, [
        ("a", at, "rain rain the the the sun", "20", day(5)),
        ("b", at, "sun sun", "20", day(6)),                       # a late article: sun 3, rain 2
        ("b", at, "wind", "20", day(7)),                          # revised: rain 2 again
        ("c", at, "Sun", "20", day(8)),                           # a tie: rain comes first
        ("a", "no date", "rain", "20", day(9)),                   # a leaves: sun 1, wind 1
        ("c", "2024-03-04T10:00:00Z", "sun", "20", day(10)),      # c moves to another day
        ("b", at, "the", "20", day(11)),                          # no word is left
        ("d", "2024-03-03T10:00:00Z", None, "20", day(5))])       # never had one
    got = [tuple(r) for r in topic_restatements(landed, words(spark, ["The"]))
           .select("date", "landed_date", "daily_top_word", "count", "previous_top_word")
           .orderBy("date", "landed_date").collect()]
    assert got == [
        (day(4), day(10), "sun", 1, None),
        (day(5), day(5), "rain", 2, None), (day(5), day(6), "sun", 3, "rain"),
        (day(5), day(7), "rain", 2, "sun"), (day(5), day(9), "sun", 1, "rain"),
        (day(5), day(10), "wind", 1, "sun"), (day(5), day(11), None, None, "wind")]


def test_topic_opinion_follows_each_topic_day(spark):
    topics = spark.createDataFrame([(day(5), "rain"), (day(6), "rain")],
                                   "date date, daily_top_word string")
    posts = spark.createDataFrame(
        [(day(5), "Rain!", 0.5), (day(6), "rain rain", -0.5), (day(6), "rain", 0.0),
         (day(7), "train", 1.0), (None, "rain", 1.0), (day(7), None, None)],
        "date date, text string, sentiment double")
    got = sorted(tuple(r) for r in activity.topic_opinion(posts, topics, 2).collect())
    assert got == [(day(5), "rain", 0, 1, 0.5), (day(5), "rain", 1, 2, -0.25),
                   (day(6), "rain", 0, 2, -0.25), (day(6), "rain", 1, 0, None)]


def test_stored_record_audit_shuffles_texts_once(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audit = post_jobs.stored_record_audit(spark, small)
        plan = audit._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Texts lie by the id of their article or post, and are joined to the records there.
    assert "hashpartitioning(id" in plan and "hashpartitioning(tweet_id" in plan
    assert "hashpartitioning(index_name" not in plan


def test_one_day_run_changes_only_its_day(spark, small):
    root = run_folder(spark, "test_one_day")
    full = {r.date: r for r in daily_jobs.daily_news_run(spark, small).collect()}
    one = daily_jobs.one_day_news_run(spark, small, "2024-03-29", root).first()
    expected = full[one.date]
    assert (one.daily_top_word, one.article_count) == (expected.daily_top_word,
                                                       expected.article_count or 0)
    assert one.average_sentiment == pytest.approx(expected.average_sentiment)
    for table in ("word_ranking", "scored_articles"):
        days = spark.read.parquet(f"{root}/{table}").select("date").distinct().collect()
        assert [r.date for r in days] == [dt.date(2024, 3, 29)]
    again = daily_jobs.one_day_news_run(spark, small, "2024-03-29", root).first()
    assert (again.landed, again.newly_indexed, again.digest_added) == (0, 0, False)
    assert again.ranked_words == one.ranked_words
