"""Jobs that run the post consumers as streams over a folder's broker export and return the
stores they produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.plans.context import Tables
from tonecast.session import run_folder, store_folder
from tonecast.sources.stores import append_log
from tonecast.sources.tables import read_stream
from tonecast.streaming import consumers


def _setup(spark: SparkSession, folder: str, name: str, root: str | None):
    """The tables, the consumer's folder, which a later run with the same ``root`` continues, and
    the messages."""
    return (Tables(spark, folder), store_folder(spark, root, name),
            consumers.message_stream(spark, folder))


def post_index_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the post index consumer over the broker export; returns the records it stored."""
    t, root, messages = _setup(spark, folder, "post_index", root)
    known = (t.table("index_docs").where(F.col("index_name") == "post_records")
             .select("doc_id"))
    consumers.post_index_stream(messages, t.lexicon, known, f"{root}/index",
                                f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/index").select(*consumers.INDEX_COLUMNS)


def post_archive_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the archive consumer over the broker export; returns the archive."""
    t, root, messages = _setup(spark, folder, "post_archive", root)
    consumers.post_archive_stream(messages, t.lexicon, f"{root}/archive", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/archive").select(*consumers.ARCHIVE_COLUMNS)


def post_trend_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the hourly trend stream; returns the trend it keeps."""
    t, root, messages = _setup(spark, folder, "post_trend", root)
    consumers.post_trend_stream(messages, t.lexicon, f"{root}/trend", f"{root}/checkpoint")
    return consumers.post_trend(spark, f"{root}/trend")


def post_trend_stream_watermarked(spark: SparkSession, folder: str,
                                  root: str | None = None) -> DataFrame:
    """Run the hourly trend stream with a two-hour watermark; returns the closed hours."""
    t, root, messages = _setup(spark, folder, "post_trend_watermarked", root)
    consumers.post_trend_stream_watermarked(messages, t.lexicon, f"{root}/trend",
                                            f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/trend").drop("batch")


def republish_scored_posts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Republish scored live posts to the scored topic; returns what was published."""
    t, root, messages = _setup(spark, folder, "scored_posts_topic", root)
    consumers.republish_scored_posts(messages, t.lexicon, "parquet",
                                     {"path": f"{root}/topic"}, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic").drop("batch")


def live_topic_post_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Count live posts mentioning each day's topic on the stream; returns the counts."""
    t, root, messages = _setup(spark, folder, "live_topic_counts", root)
    # The topics are stored first, or every micro-batch would rank all articles again.
    topics = append_log(t.topics, f"{root}/topics")
    consumers.live_topic_post_counts(messages, topics, f"{root}/counts", f"{root}/checkpoint")
    return consumers.topic_post_counts(spark, f"{root}/counts")


def author_burst_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Alert on authors with 20 or more posts in a ten-minute window; returns the alerts."""
    t, root, messages = _setup(spark, folder, "author_bursts", root)
    consumers.author_burst_alerts(messages, f"{root}/alerts", f"{root}/checkpoint")
    return consumers.standing_alerts(spark, f"{root}/alerts")


def unarchived_posts_stream(spark: SparkSession, folder: str,
                            root: str | None = None) -> DataFrame:
    """Follow the live and the archive topic; returns the live posts that never reached the
    archive."""
    _, root, messages = _setup(spark, folder, "unarchived_posts", root)
    consumers.unarchived_posts_stream(messages, f"{root}/posts", f"{root}/checkpoint")
    return consumers.unarchived_posts(spark, f"{root}/posts")


def live_post_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The live side from end to end, each step a stream: publish the raw posts on their day's
    topic, consume them again, score them, and fill the archive and the post index.

    Returns, for every day with a published post, its topic, the archived messages, the distinct
    posts among them that the index did not hold before, and the mean score of the messages. A run
    with the ``root`` of an earlier one takes up what has arrived since."""
    t = Tables(spark, folder)
    root = root or run_folder(spark, "live_posts")
    checkpoints = f"{root}/checkpoints"
    # Stored first, or every micro-batch would rank all articles again.
    topics = append_log(t.topics, f"{root}/topics")
    known = (t.table("index_docs").where(F.col("index_name") == "post_records")
             .select(F.col("doc_id").alias("tweet_id")))

    consumers.topic_post_producer_stream(read_stream(spark, folder, "raw_posts"), topics, "parquet",
                                         {"path": f"{root}/published"}, f"{checkpoints}/producer")
    messages = consumers.published_stream(spark, f"{root}/published")
    consumers.post_archive_stream(messages, t.lexicon, f"{root}/archive", f"{checkpoints}/archive")
    consumers.post_index_stream(messages, t.lexicon, known, f"{root}/index", f"{checkpoints}/index")

    archive = (spark.read.schema("tweet_id string, sentiment double, date date")
               .parquet(f"{root}/archive"))
    new_posts = (archive.select("date", "tweet_id").dropna().distinct()
                 .join(known, "tweet_id", "left_anti")
                 .groupBy("date").agg(F.count(F.lit(1)).alias("new_posts")))
    return (archive.groupBy("date").agg(F.count(F.lit(1)).alias("messages"),
                                        F.avg("sentiment").alias("average_sentiment"))
            .join(topics.select("date", "daily_top_word"), "date").join(new_posts, "date", "left")
            .select("date", "daily_top_word", "messages",
                    F.coalesce("new_posts", F.lit(0)).alias("new_posts"), "average_sentiment"))
