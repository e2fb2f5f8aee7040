"""Shared, lazily built inputs of the jobs over one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions.text import word_tokens
from tonecast.operators import articles as article_ops
from tonecast.operators import news as news_ops
from tonecast.operators import posts as post_ops
from tonecast.operators import topics as topic_ops
from tonecast.session import apply_core_conf
from tonecast.sources.tables import read_table


class Tables:
    """The input tables of one folder and the derived frames most jobs start from.

    Every property is a lazy DataFrame; building one runs nothing. Frames that several
    branches of one plan share (current articles, daily topics) come from the same object, so
    Spark reuses their shuffle output within a query."""

    def __init__(self, spark: SparkSession, folder: str,
                 landed: DataFrame | None = None,
                 post_records: DataFrame | None = None) -> None:
        """``landed`` replaces the landed article table; ``post_records`` is a stored table of
        distinct scored posts (see ``daily_jobs.store_post_records``) that the post reports
        then read instead of decoding the broker export again."""
        apply_core_conf(spark)
        self.spark = spark
        self.folder = folder
        self._landed = landed
        self._post_records = post_records

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # news -----------------------------------------------------------------
    @cached_property
    def landed(self) -> DataFrame:
        return self._landed if self._landed is not None else self.table("articles")

    @cached_property
    def articles(self) -> DataFrame:
        """Current version of every article, flattened; ``date`` may be null."""
        return article_ops.article_table(self.landed)

    @cached_property
    def dated_articles(self) -> DataFrame:
        return self.articles.where(F.col("date").isNotNull())

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def topic_counts(self) -> DataFrame:
        return news_ops.topic_counts(self.dated_articles, self.stop_words)

    @cached_property
    def topics(self) -> DataFrame:
        return topic_ops.daily_topics(self.topic_counts)

    @cached_property
    def scored_topic_articles(self) -> DataFrame:
        return news_ops.scored_topic_articles(self.dated_articles, self.topics, self.lexicon)

    @cached_property
    def news_series(self) -> DataFrame:
        from tonecast.operators.series import news_series
        return news_series(self.scored_topic_articles)

    # posts ----------------------------------------------------------------
    @cached_property
    def live_messages(self) -> DataFrame:
        return post_ops.live_messages(self.table("post_messages"))

    @cached_property
    def decoded_messages(self) -> DataFrame:
        return post_ops.decode_messages(self.live_messages)

    @cached_property
    def distinct_posts(self) -> DataFrame:
        if self._post_records is not None:
            return self._post_records.select("tweet_id", *post_ops.REPORT_FIELDS)
        return post_ops.first_delivery(self.decoded_messages, post_ops.REPORT_FIELDS)

    @cached_property
    def scored_posts(self) -> DataFrame:
        if self._post_records is not None:
            return self._post_records.withColumn("tokens", word_tokens("text"))
        return post_ops.with_post_scores(self.distinct_posts, self.lexicon, "tweet_id")

    @cached_property
    def post_series(self) -> DataFrame:
        from tonecast.operators.series import post_series
        return post_series(self.scored_posts)
