"""Jobs over the landed news articles: versions, words, topics and topic-article scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions import pattern, polarity
from tonecast.functions.text import word_tokens
from tonecast.operators import articles as article_ops
from tonecast.operators import digest as digest_ops
from tonecast.operators import news as news_ops
from tonecast.operators import quality, search
from tonecast.operators import topics as topic_ops
from tonecast.operators.landing import flatten_pages, missing_days
from tonecast.plans.context import Tables
from tonecast.session import run_folder, store_folder
from tonecast.sources.stores import append_log, upsert_snapshot


def news_kpi_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the topic word, its count, the number of topic articles and their average
    polarity."""
    t = Tables(spark, folder)
    return news_ops.news_kpi(t.topics, t.scored_topic_articles)


def scan_landed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row, flattened to snake case with a typed word count and the UTC day."""
    return article_ops.flatten_articles(Tables(spark, folder).landed)


def current_article_versions(spark: SparkSession, folder: str,
                             root: str | None = None) -> DataFrame:
    """One current version per article id with its number of landings, upserted into the keyed
    current-article table under ``root``; returns that table."""
    report = article_ops.current_version_report(Tables(spark, folder).landed)
    return upsert_snapshot(report, store_folder(spark, root, "current_articles"), "id")


def articles_in_range(spark: SparkSession, folder: str, start: str = "2024-03-01",
                      end: str = "2024-03-07") -> DataFrame:
    """Articles published between two days (both included), newest first, numbered 1..n."""
    return article_ops.articles_in_range(Tables(spark, folder).articles, start, end)


def long_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose publisher word count is strictly above ten."""
    return article_ops.long_articles(Tables(spark, folder).articles)


def article_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each article body as the cleaned words the topic and scoring jobs see."""
    return article_ops.article_tokens(Tables(spark, folder).articles)


def clean_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines reduced to ASCII letters and single spaces, as the digest shows them."""
    return article_ops.clean_headlines(Tables(spark, folder).articles)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word per day, stop words included."""
    t = Tables(spark, folder)
    return topic_ops.word_counts(topic_ops.day_words(t.dated_articles))


def daily_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: articles, distinct non-stop words and total non-stop tokens."""
    t = Tables(spark, folder)
    return topic_ops.daily_vocabulary(t.dated_articles, t.stop_words)


def approx_daily_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: a HyperLogLog++ estimate of distinct non-stop words (within about 1%)."""
    t = Tables(spark, folder)
    return topic_ops.approx_daily_vocabulary(t.dated_articles, t.stop_words)


def word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's non-stop words ranked by occurrences (not stored)."""
    return topic_ops.rank_words(Tables(spark, folder).topic_counts)


def daily_top_word(spark: SparkSession, folder: str) -> DataFrame:
    """The day's topic: its most frequent non-stop word, with the count and the runner-up's."""
    return Tables(spark, folder).topics


def article_search(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The ten articles of any day that best match each day's three top words, from a word index
    stored under ``root``."""
    t = Tables(spark, folder)
    index = search.store_word_index(t.dated_articles, store_folder(spark, root, "word_index"))
    return search.search(index, search.day_queries(index, t.stop_words))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each day's news that are used unusually often against the 28 days before."""
    return topic_ops.trending_words(Tables(spark, folder).topic_counts)


def topic_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """When late or revised articles changed a day's topic. Posts are collected on the topic known
    at the time, so a later change means that they followed another word."""
    t = Tables(spark, folder)
    return topic_ops.topic_restatements(t.landed, t.stop_words)


def topic_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """The day's three highest ranked non-stop words joined by spaces."""
    return topic_ops.topic_phrase(Tables(spark, folder).topic_counts, 3)


def topic_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days that share the same topic word."""
    return topic_ops.topic_streaks(Tables(spark, folder).topics)


def score_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity of every current article body."""
    t = Tables(spark, folder)
    return news_ops.score_articles(t.articles, t.lexicon).select("news_id", "hits", "sentiment")


def negation_aware_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Article polarity where a hit right after a negating word counts -0.5 times its value."""
    t = Tables(spark, folder)
    bodies = t.articles.select("news_id", "body_text")
    return polarity.negation_aware(bodies, "body_text", t.lexicon, "news_id").select(
        "news_id", "hits", "negated_hits", "sentiment")


def topic_articles_whole_word(spark: SparkSession, folder: str) -> DataFrame:
    """Long articles that carry their day's topic as a whole word, with its occurrences."""
    t = Tables(spark, folder)
    chosen = news_ops.topic_articles(t.dated_articles, t.topics, match="token")
    occurrences = F.size(F.filter(word_tokens("body_text"),
                                  lambda w: w == F.col("daily_top_word")))
    return chosen.select("news_id", "date", "daily_top_word",
                         occurrences.cast("long").alias("occurrences"))


def most_negative_article(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest scored topic article of each day (ties to the smallest id)."""
    return digest_ops.most_negative(Tables(spark, folder).scored_topic_articles)


def most_positive_article(spark: SparkSession, folder: str) -> DataFrame:
    """The highest scored topic article of each day (ties to the smallest id)."""
    return digest_ops.most_positive(Tables(spark, folder).scored_topic_articles)


def lexicon_word_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the lexicon words in the topic articles, their hits and the polarity they add."""
    t = Tables(spark, folder)
    return news_ops.lexicon_word_contributions(t.scored_topic_articles, t.lexicon)


def headline_vs_body_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether headlines of topic articles run more extreme than the articles themselves."""
    t = Tables(spark, folder)
    return news_ops.headline_vs_body(t.scored_topic_articles, t.lexicon)


def section_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Average polarity per day and section over all articles."""
    t = Tables(spark, folder)
    scored = news_ops.score_articles(t.dated_articles, t.lexicon)
    return news_ops.group_sentiment(scored, "section_id", "section_id")


def office_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Average topic-article polarity per day and production office."""
    t = Tables(spark, folder)
    g = news_ops.group_sentiment(t.scored_topic_articles, "production_office",
                                 "production_office")
    return g.select("date", "production_office", "articles", "average_sentiment")


def article_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: duplicates, missing text, unusable word counts and dates. Rows that fail
    validation are also written to a quarantine side table."""
    landed = Tables(spark, folder).landed
    append_log(quality.failing_articles(landed), run_folder(spark, "article_quarantine"))
    return quality.article_quality_report(landed)


def flatten_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article of every stored API response, repeats kept."""
    pages = Tables(spark, folder).table("news_pages")
    return flatten_pages(pages).select(
        "page_key", "query_date", "page", "position", "id",
        F.col("sectionId").alias("section_id"),
        F.col("webPublicationDate").alias("web_publication_date"),
        F.col("fields.headline").alias("headline"),
        F.col("fields.wordcount").alias("wordcount"))


def missing_article_days(spark: SparkSession, folder: str, start: str = "2024-02-26",
                         end: str = "2024-04-25") -> DataFrame:
    """Days of a date range for which no articles have landed yet."""
    return missing_days(Tables(spark, folder).landed, start, end)


def pattern_polarity_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, raw posts and distinct live posts scored by both the plain lexicon mean and
    the pattern analyser (intensifiers, negation)."""
    t = Tables(spark, folder)
    articles = t.articles.select(F.lit("article").alias("medium"),
                                 F.col("news_id").alias("item_id"),
                                 F.col("body_text").alias("text"))
    raw = t.table("raw_posts").select(F.lit("raw_post").alias("medium"),
                                      F.col("id").cast("string").alias("item_id"), "text")
    live = t.distinct_posts.select(F.lit("live_post").alias("medium"),
                                   F.col("tweet_id").alias("item_id"), "text")
    return pattern.score_frame(articles.unionByName(raw).unionByName(live), "text", t.lexicon)
