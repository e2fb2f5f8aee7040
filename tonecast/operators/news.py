"""The daily topic of the news and the scoring of the articles that carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.functions import polarity
from tonecast.functions.text import word_tokens
from tonecast.operators import topics as topic_ops


def topic_counts(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of each non-stop word per publication day over all the day's articles."""
    return topic_ops.word_counts(topic_ops.day_words(articles, stop_words=stop_words))


def ranked_topics(ranking: DataFrame) -> DataFrame:
    """The topics of a word ranking: each day's first word, with its count."""
    return ranking.where(F.col("rank") == 1).select(
        "date", F.col("word").alias("daily_top_word"), "count")


def tag_topics(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Attach each article's day topic as ``daily_top_word``. Topics hold one row per day, a
    size bounded by the calendar, so they are broadcast and the articles never shuffle."""
    return articles.join(F.broadcast(topics.select("date", "daily_top_word")), "date")


def topic_articles(articles: DataFrame, topics: DataFrame, match: str = "substring",
                   above: int = 10) -> DataFrame:
    """Articles with a publisher word count above ``above`` that mention their day's topic.

    ``match='substring'`` tests the lower-cased body for the topic anywhere (``rain`` matches
    ``train``); ``match='token'`` requires the topic as a whole cleaned token."""
    tagged = tag_topics(articles.where(F.col("wordcount") > above), topics)
    if match == "substring":
        cond = F.lower("body_text").contains(F.col("daily_top_word"))
    elif match == "token":
        cond = F.array_contains(word_tokens("body_text"), F.col("daily_top_word"))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return tagged.where(cond)


def score_articles(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tokens``, ``hits`` and ``sentiment`` computed from the body (not the headline)."""
    return polarity.with_scores(articles.withColumn("tokens", word_tokens("body_text")),
                                "body_text", lexicon, "news_id")


def scored_topic_articles(articles: DataFrame, topics: DataFrame, lexicon: DataFrame,
                          match: str = "substring") -> DataFrame:
    """Topic articles with ``body_text_lower_words`` and their polarity."""
    chosen = topic_articles(articles, topics, match=match)
    return score_articles(chosen.withColumn("body_text_lower_words", F.lower("body_text")),
                          lexicon)


def daily_average(scored: DataFrame) -> DataFrame:
    """Per day: topic article count and the unweighted mean of non-null scores."""
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.avg("sentiment").alias("average_sentiment"))


def news_kpi(topics: DataFrame, scored: DataFrame) -> DataFrame:
    """Per day with a topic: the topic, its count, the number of topic articles and their
    average polarity (null when none has a score)."""
    return (topics.select("date", "daily_top_word", "count")
            .join(daily_average(scored), "date", "left")
            .select("date", "daily_top_word", "count",
                    F.coalesce("article_count", F.lit(0)).cast("long").alias("article_count"),
                    "average_sentiment"))


def ranking_with_average(ranking: DataFrame, scored: DataFrame) -> DataFrame:
    """The same day's topic-article average on every ranking row of that day."""
    averages = daily_average(scored).select(
        "date", F.col("average_sentiment").alias("average_sentiment_column"))
    return ranking.join(F.broadcast(averages), "date", "left")


def lexicon_word_contributions(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per day and lexicon word found in the day's topic articles: hits, the polarity they add
    and the number of articles holding the word."""
    hits = polarity.lexicon_hits(scored, ["date", "news_id"], "body_text", lexicon)
    per_article = hits.groupBy("date", "word", "news_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("polarity_milli").alias("p"))
    return (per_article.groupBy("date", "word")
            .agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("articles"),
                 F.first("p").alias("p"))
            .select("date", "word", "hits",
                    (F.col("hits") * F.col("p") / F.lit(1000.0)).alias("polarity_sum"),
                    "articles"))


def headline_vs_body(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per day: mean polarity of topic-article headlines beside that of their bodies, and how
    many headlines run more extreme (larger absolute score) than their body."""
    with_head = polarity.with_scores(scored, "headline", lexicon, "news_id",
                                     hits_col="_head_hits", sentiment_col="headline_sentiment")
    sharper = F.abs(F.col("headline_sentiment")) > F.abs(F.col("sentiment"))
    return (with_head.groupBy("date", "daily_top_word")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.avg("headline_sentiment").alias("headline_average"),
                 F.avg("sentiment").alias("body_average"),
                 F.count(F.when(sharper, 1)).alias("sharper_headlines")))


def group_sentiment(scored: DataFrame, key: str, out_key: str) -> DataFrame:
    """Per day and ``key`` (null is its own group): rows, scored rows and mean score."""
    return (scored.groupBy("date", F.col(key).alias(out_key))
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count("sentiment").alias("scored"),
                 F.avg("sentiment").alias("average_sentiment")))
