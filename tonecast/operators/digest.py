"""The daily digest of topic articles, its outbox message and the alert rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.functions.text import clean_headline

_PICK = ["news_id", "short_url", "sentiment", "headline"]


def _extreme(order: F.Column) -> F.Column:
    scored = F.col("sentiment").isNotNull()
    return F.min_by(F.when(scored, F.struct(*_PICK)), F.when(scored, order))


def extremes(scored: DataFrame) -> DataFrame:
    """Per day and topic: topic article count (null scores included) and the most negative and
    most positive scored article, ties to the smallest ``news_id``. Days without a score have
    null extremes. One aggregate keyed by day."""
    return (scored.groupBy("date", "daily_top_word")
            .agg(F.count(F.lit(1)).alias("article_count"),
                 _extreme(F.struct("sentiment", "news_id")).alias("neg"),
                 _extreme(F.struct(-F.col("sentiment"), F.col("news_id"))).alias("pos")))


def most_negative(scored: DataFrame) -> DataFrame:
    return (extremes(scored).where(F.col("neg").isNotNull())
            .select("date", "neg.news_id", "neg.short_url", "neg.sentiment", "neg.headline"))


def most_positive(scored: DataFrame) -> DataFrame:
    return (extremes(scored).where(F.col("pos").isNotNull())
            .select("date", "pos.news_id", "pos.short_url", "pos.sentiment", "pos.headline"))


def daily_digest(scored: DataFrame) -> DataFrame:
    """One row per day with a scored topic article, in the digest table's shape."""
    ex = extremes(scored).where(F.col("neg").isNotNull())
    return ex.select(
        "date", "daily_top_word", "article_count",
        F.col("neg.short_url").alias("negative_url"),
        F.col("neg.sentiment").alias("negative_sentiment"),
        clean_headline("neg.headline").alias("negative_headline"),
        F.col("pos.short_url").alias("positive_url"),
        F.col("pos.sentiment").alias("positive_sentiment"),
        clean_headline("pos.headline").alias("positive_headline"))


def digest_rows(digest: DataFrame) -> DataFrame:
    """The digest in the stored table's column order (``news_date`` last)."""
    return digest.select("daily_top_word", "negative_url", "negative_sentiment",
                         "negative_headline", "positive_url", "positive_sentiment",
                         "positive_headline", F.col("date").alias("news_date"))


def render_digest(digest: DataFrame) -> DataFrame:
    """An outbox message per digest day: a subject and a body of one fact per line."""
    def fmt(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("-"))

    subject = F.format_string("News tone for %s: %s", F.col("date").cast("string"),
                              fmt("daily_top_word"))
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Date: "), F.col("date").cast("string")),
        F.concat(F.lit("Topic: "), fmt("daily_top_word")),
        F.concat(F.lit("Topic articles: "), fmt("article_count")),
        F.concat(F.lit("Most negative: "), fmt("negative_url"), F.lit(" score "),
                 fmt("negative_sentiment"), F.lit(" - "), fmt("negative_headline")),
        F.concat(F.lit("Most positive: "), fmt("positive_url"), F.lit(" score "),
                 fmt("positive_sentiment"), F.lit(" - "), fmt("positive_headline")))
    return digest.select("date", subject.alias("subject"), body.alias("body"))


def decimal_text(c: str, places: int) -> F.Column:
    """A number rounded to ``places`` decimals in plain notation without trailing zeros
    (``0.1``, ``-0.05``, ``0.0``)."""
    fixed = F.round(F.col(c), places).cast(f"decimal(20,{places})").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"\.0+$", ".0"), r"(\.\d*?[1-9])0+$", "$1")


def alert_log(digest: DataFrame, averages: DataFrame) -> DataFrame:
    """Three alert rows per digest day, stamped at midnight UTC of the day: the topic with its
    average, the two extreme headlines and the two extreme links."""
    j = digest.join(averages.select("date", "average_sentiment"), "date", "left")

    def txt(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))

    top = F.concat(F.lit("word="), txt("daily_top_word"), F.lit(" average="),
                   F.coalesce(decimal_text("average_sentiment", 4), F.lit("null")))
    heads = F.concat(F.lit("negative="), txt("negative_headline"), F.lit(" | positive="),
                     txt("positive_headline"))
    links = F.concat(F.lit("negative="), txt("negative_url"), F.lit(" | positive="),
                     txt("positive_url"))
    wide = j.select(F.col("date").cast("timestamp").alias("ts"),
                    top.alias("top_word"), heads.alias("headlines"), links.alias("links"))
    return wide.unpivot("ts", ["top_word", "headlines", "links"], "alert_name", "details")
