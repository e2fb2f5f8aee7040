"""Jobs over social posts: raw posts from the social API and the broker's live messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonecast.operators import activity
from tonecast.operators import posts as post_ops
from tonecast.operators import post_copies, quality
from tonecast.operators.topics import rank_words
from tonecast.plans.context import Tables
from tonecast.session import store_folder
from tonecast.sources.stores import append_missing


def decode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Live broker records parsed into typed post columns, repeats kept."""
    d = Tables(spark, folder).decoded_messages
    return d.select("partition", "offset", *post_ops.PARSED_FIELDS)


def enrich_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the stream enrichment: event time, word count and polarity per record."""
    t = Tables(spark, folder)
    e = post_ops.enrich(t.decoded_messages, t.lexicon)
    return e.select("partition", "offset", "tweet_id", "user_id", "event_ts", "date",
                    F.col("wordCount").alias("word_count"), "sentiment")


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posts flattened with their author's fields, clashing names renamed."""
    return post_ops.flatten_raw_posts(Tables(spark, folder).table("raw_posts"))


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity of every raw post text, scored exactly as article bodies are."""
    t = Tables(spark, folder)
    scored = post_ops.with_post_scores(t.table("raw_posts"), t.lexicon)
    return scored.select("id", "hits", "sentiment")


def topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    """English raw posts carrying their day's topic as a whole word."""
    t = Tables(spark, folder)
    kept = post_ops.topic_raw_posts(t.table("raw_posts"), t.topics)
    return kept.select("id", F.col("user.id").alias("user_id"), "date", "daily_top_word")


def post_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and language: raw posts and distinct post ids."""
    return post_ops.language_mix(Tables(spark, folder).table("raw_posts"))


def post_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Live records that fail validation, with the first reason. Those that the quarantine table
    lacks are stored there and returned."""
    t = Tables(spark, folder)
    failing = quality.post_quarantine(t.live_messages)
    return append_missing(failing, store_folder(spark, root, "post_quarantine"),
                          ["partition", "offset"])


def post_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day: live records, posts first delivered that day and repeats."""
    return quality.redelivery_report(Tables(spark, folder).decoded_messages)


def late_post_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of creation: records and how many reached the broker over an hour or a day late."""
    return quality.lateness_report(Tables(spark, folder).decoded_messages)


def daily_post_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct live posts, authors, mean polarity and the busiest author's share."""
    return activity.daily_post_kpi(Tables(spark, folder).scored_posts)


def user_post_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: distinct posts, mean polarity, first and last post time."""
    return activity.user_activity(Tables(spark, folder).scored_posts)


def top_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten authors with most distinct posts on each day."""
    return activity.top_users(Tables(spark, folder).distinct_posts, 10)


def top_posts_by_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's five topic posts from the authors with the most followers."""
    t = Tables(spark, folder)
    return activity.top_posts_by_reach(activity.topic_posts(t.distinct_posts, t.topics), 5)


def approx_daily_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: a HyperLogLog++ estimate of distinct authors (within about 1%)."""
    return activity.approx_daily_authors(Tables(spark, folder).decoded_messages)


def approx_post_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: post count and sketch estimates of the median and 90th percentile score."""
    return activity.approx_sentiment_quantiles(Tables(spark, folder).scored_posts)


def approx_heavy_post_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: words making up at least 1% of the non-stop tokens of live posts."""
    t = Tables(spark, folder)
    counts = activity.post_word_counts(t.distinct_posts.where(F.col("date").isNotNull()),
                                       t.stop_words)
    return activity.heavy_words(counts, 0.01)


def post_word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the non-stop words of live posts ranked by occurrences."""
    t = Tables(spark, folder)
    counts = activity.post_word_counts(t.distinct_posts.where(F.col("date").isNotNull()),
                                       t.stop_words)
    return rank_words(counts)


def hourly_post_word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: the ten most frequent non-stop words of live posts."""
    t = Tables(spark, folder)
    return activity.hourly_top_words(t.distinct_posts, t.stop_words, 10)


def sentiment_distribution_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: live posts in polarity bins of width 0.2 from -1."""
    t = Tables(spark, folder)
    return activity.sentiment_histogram(t.distinct_posts, t.lexicon)


def post_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly post count and average polarity over distinct live posts (batch)."""
    return activity.hourly_trend(Tables(spark, folder).scored_posts)


def topic_post_producer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish each English raw post carrying its day's topic, flattened with its author's
    fields, to the live and the archive topic. Offline the topics are folders of a message
    table partitioned by topic. Publishes and returns the posts not published there before."""
    t = Tables(spark, folder)
    kept = post_ops.topic_raw_posts(t.table("raw_posts"), t.topics)
    return append_missing(post_ops.producer_messages(kept),
                          store_folder(spark, root, "post_topics"), ["tweet_id"])


def topic_post_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """News tone beside the tone of the live posts that mention the day's topic."""
    t = Tables(spark, folder)
    return activity.topic_post_sentiment(t.scored_posts, t.topics, t.news_series)


def post_sentiment_by_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Daily post polarity, plain and weighted by the authors' followers."""
    return activity.reach_weighted_sentiment(Tables(spark, folder).scored_posts)


def index_preview(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """The first ``size`` stored records of each document index by ``doc_id``, as a default
    match-all search shows them."""
    docs = Tables(spark, folder).table("index_docs")
    w = Window.partitionBy("index_name").orderBy("doc_id")
    return (docs.withColumn("place", F.row_number().over(w)).where(F.col("place") <= size)
            .select("index_name", "place", "doc_id", "stored_at"))


def stored_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the document index whose source is gone or now scores otherwise. Stored records
    are never replaced, so this tells which of them to rebuild."""
    t = Tables(spark, folder)
    return quality.stored_record_audit(t.table("index_docs"), t.articles, t.distinct_posts,
                                       t.lexicon)


def induced_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The tone of words that the lexicon lacks, learned from the posts they appear in."""
    t = Tables(spark, folder)
    return activity.induced_lexicon(t.scored_posts, t.lexicon, t.stop_words)


def post_tone_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Daily post tone, plain and with near-identical posts counted once."""
    return post_copies.tone_without_copies(Tables(spark, folder).scored_posts)


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's sittings, with the tone of each from its first to its last post."""
    return activity.author_sessions(Tables(spark, folder).scored_posts)
