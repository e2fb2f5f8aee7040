"""Reports over distinct live posts: volumes, authors, words and score distributions.

Inputs are distinct posts (``posts.first_delivery``) with ``date`` and, where needed,
``tokens``/``sentiment``. Every per-author or per-word count is a two-level aggregate with
map-side combining, so an automated account or a hot word that makes up a large share of the
stream is collapsed before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonecast.functions import polarity
from tonecast.functions.text import word_tokens
from tonecast.operators import topics as topic_ops


def daily_post_kpi(posts: DataFrame) -> DataFrame:
    """Per day: posts, distinct authors, mean score and the busiest author's share."""
    dated = posts.where(F.col("date").isNotNull())
    per_author = dated.groupBy("date", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("s"),
        F.count("sentiment").alias("k"))
    return (per_author.groupBy("date")
            .agg(F.sum("n").alias("posts"), F.count("user_id").alias("authors"),
                 F.try_divide(F.sum("s"), F.sum("k")).alias("average_sentiment"),
                 F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("_top"))
            .select("date", F.col("posts").cast("long").alias("posts"),
                    F.col("authors").cast("long").alias("authors"), "average_sentiment",
                    (F.col("_top") / F.col("posts")).alias("top_author_share")))


def user_activity(posts: DataFrame) -> DataFrame:
    """Per author: distinct posts, mean score, first and last event time."""
    return (posts.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("average_sentiment"),
                 F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))


def top_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` authors with most posts (ties by user id as text)."""
    counts = (posts.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
              .groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("date").orderBy(F.col("posts").desc(), F.col("user_id"))
    return (counts.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
            .select("date", "place", "user_id", "posts"))


def topic_posts(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Distinct posts whose cleaned tokens include their day's topic (topics broadcast: one
    row per day)."""
    tagged = posts.join(F.broadcast(topics.select("date", "daily_top_word")), "date")
    return tagged.where(F.array_contains(word_tokens("text"), F.col("daily_top_word")))


def top_posts_by_reach(topic_post_rows: DataFrame, k: int = 5) -> DataFrame:
    """Per day, ``k`` topic posts whose authors have the most followers (nulls last, ties by
    post id)."""
    w = Window.partitionBy("date").orderBy(F.col("followers_count").desc_nulls_last(),
                                           F.col("tweet_id"))
    return (topic_post_rows.withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= k)
            .select("date", "place", "tweet_id", "followers_count"))


def approx_daily_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per day."""
    return (posts.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("authors_estimate")))


def approx_sentiment_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact post count and approximate median and 90th percentile of the scores
    (Greenwald-Khanna sketches merged across tasks; each answer is a score of that day)."""
    scored = posts.where(F.col("date").isNotNull() & F.col("sentiment").isNotNull())
    q = F.percentile_approx("sentiment", [0.5, 0.9], accuracy)
    return (scored.groupBy("date").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("date", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def post_word_counts(posts: DataFrame, stop_words: DataFrame,
                     bucket: F.Column | None = None) -> DataFrame:
    """Non-stop word occurrences of distinct posts per day (or per ``bucket`` of event
    time, named ``date`` in the output)."""
    keyed = posts.withColumn("_bucket", bucket) if bucket is not None else posts.withColumn(
        "_bucket", F.col("date"))
    words = topic_ops.day_words(keyed, day_col="_bucket", text_col="text",
                                stop_words=stop_words)
    return topic_ops.word_counts(words)


def heavy_words(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Words making up at least ``min_share`` of the day's non-stop tokens, with the share.
    Shares come from exact counts, so the report has no estimation error."""
    totals = counts.groupBy("date").agg(F.sum("count").alias("_total"))
    # One row per day: bounded by the calendar, so it is broadcast.
    return (counts.join(F.broadcast(totals), "date")
            .withColumn("estimated_share", F.col("count") / F.col("_total"))
            .where(F.col("estimated_share") >= min_share)
            .select("date", "word", "estimated_share"))


def hourly_top_words(posts: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    counts = post_word_counts(posts.where(F.col("event_ts").isNotNull()), stop_words,
                              bucket=F.date_trunc("hour", "event_ts"))
    ranked = topic_ops.top_words(counts, k)
    return ranked.select(F.col("date").alias("window_start"), F.col("rank").alias("place"),
                         "word", F.col("count").alias("occurrences"))


def sentiment_histogram(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per day: posts in bins of width 0.2 from -1. The bin is computed exactly from the
    integer sum and hit count: floor(5 * (score + 1)) = (total + 1000 hits) div (200 hits),
    with a score of 1.0 in bin 9."""
    kept = posts.where(F.col("date").isNotNull() & F.col("text").isNotNull())
    scored = polarity.with_scores(kept, "text", lexicon, "tweet_id", "_hits", "_score", "_total")
    hits, total = F.col("_hits"), F.col("_total")
    raw_bin = F.when(hits == 0, F.lit(5)).otherwise(
        ((total + F.lit(1000) * hits) / (F.lit(200) * hits)).cast("long"))
    binned = scored.withColumn("bin", F.least(raw_bin, F.lit(9)).cast("int"))
    return (binned.groupBy("date", "bin").agg(F.count(F.lit(1)).alias("posts"))
            .select("date", "bin", (F.lit(-1.0) + F.lit(0.2) * F.col("bin")).alias("bin_low"),
                    "posts"))


def author_bursts(posts: DataFrame, min_posts: int = 20, width: str = "10 minutes") -> DataFrame:
    """Authors with at least ``min_posts`` posts in a tumbling event-time window."""
    counted = (posts.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
               .groupBy("user_id", F.window("event_ts", width).alias("w"))
               .agg(F.count(F.lit(1)).alias("posts")))
    return (counted.where(F.col("posts") >= min_posts)
            .select("user_id", F.col("w.start").alias("window_start"), "posts"))


def author_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The sittings of every author and how the tone develops within them.

    A sitting is a run of posts, each less than ``gap_minutes`` after the one before. Per sitting:
    its first and last time, its posts, their mean score and that of its first and last post
    (equal times by post id), and the change between these two. Posts without an author or a time
    are left out."""
    gap = 60 * gap_minutes
    # Posts in the same slot of the clock belong to one sitting anyway. They collapse before the
    # shuffle, so the window sees at most one row per slot of an author who posts all day.
    post = F.struct("event_ts", "tweet_id", "sentiment")
    slots = (posts.where("user_id is not null and event_ts is not null")
             .groupBy("user_id", F.floor(F.unix_seconds("event_ts") / gap).alias("slot"))
             .agg(F.min(post).alias("first"), F.max(post).alias("last"),
                  F.count(F.lit(1)).alias("posts"), F.count("sentiment").alias("scored"),
                  F.sum("sentiment").alias("total")))
    w = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_seconds("first.event_ts") - F.unix_seconds(F.lag("last.event_ts").over(w))
    return (slots.withColumn("starts", F.coalesce(pause >= gap, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("starts").over(w))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("posts").alias("posts"),
                 F.try_divide(F.sum("total"), F.sum("scored")).alias("average_sentiment"))
            .select("user_id", F.col("first.event_ts").alias("started_at"),
                    F.col("last.event_ts").alias("ended_at"), "posts", "average_sentiment",
                    F.col("first.sentiment").alias("first_sentiment"),
                    F.col("last.sentiment").alias("last_sentiment"),
                    (F.col("last.sentiment") - F.col("first.sentiment")).alias("tone_change")))


def induced_lexicon(scored_posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The tone of words that the lexicon lacks, learned from the posts they appear in.

    Per word: the positive and negative posts that have it, and ``polarity`` in [-1, 1], by the
    shares of all positive and all negative posts that these are."""
    toned = scored_posts.where(F.col("sentiment") != 0).select(
        (F.col("sentiment") > 0).alias("positive"), "tokens")
    # One row; an empty side counts as one post, as its share is 0 anyway.
    totals = toned.agg(F.greatest(F.count_if("positive"), F.lit(1)).alias("all_positive"),
                       F.greatest(F.count_if(~F.col("positive")), F.lit(1)).alias("all_negative"))
    words = (toned.select("positive", F.explode(F.array_distinct("tokens")).alias("word"))
             .groupBy("word").agg(F.count_if("positive").alias("positive_posts"),
                                  F.count_if(~F.col("positive")).alias("negative_posts"))
             .join(lexicon.select("word").unionByName(topic_ops.stop_word_set(stop_words)), "word", "left_anti"))
    p = F.col("positive_posts") / F.col("all_positive")
    n = F.col("negative_posts") / F.col("all_negative")
    return words.join(F.broadcast(totals)).select("word", "positive_posts", "negative_posts",
                                                  ((p - n) / (p + n)).alias("polarity"))


def hourly_trend(posts: DataFrame) -> DataFrame:
    """Per UTC hour holding a post: post count and mean non-null score."""
    return (posts.where(F.col("event_ts").isNotNull())
            .groupBy(F.window("event_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("average_sentiment"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "posts", "average_sentiment"))


def topic_post_sentiment(posts: DataFrame, topics: DataFrame, news: DataFrame) -> DataFrame:
    """Per day with a topic: the news average beside the average of the posts that mention the
    topic and of all posts. The producer publishes only topic posts, so the topic-post average
    is the reaction the comparison is about; all posts give the background tone."""
    tagged = posts.join(F.broadcast(topics.select("date", "daily_top_word")), "date")
    mentions = F.array_contains(word_tokens("text"), F.col("daily_top_word"))
    per_day = (tagged.groupBy("date", "daily_top_word")
               .agg(F.count(F.when(mentions, 1)).alias("topic_posts"),
                    F.avg(F.when(mentions, F.col("sentiment"))).alias("topic_posts_average"),
                    F.count(F.lit(1)).alias("posts"),
                    F.avg("sentiment").alias("all_posts_average")))
    n = news.select("date", F.col("average_sentiment").alias("news_average"))
    return (per_day.join(F.broadcast(n), "date", "left")
            .select("date", "daily_top_word", "news_average", "topic_posts",
                    "topic_posts_average", "posts", "all_posts_average"))


def reach_weighted_sentiment(posts: DataFrame) -> DataFrame:
    """Per day: the plain mean post score and the mean weighted by the author's followers
    (what many readers saw rather than what many authors wrote). Posts without a follower
    count or score are left out of the weighted mean."""
    dated = posts.where(F.col("date").isNotNull())
    w = F.when(F.col("sentiment").isNotNull(), F.col("followers_count").cast("double"))
    return (dated.groupBy("date")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg("sentiment").alias("average_sentiment"),
                 F.try_divide(F.sum(w * F.col("sentiment")), F.sum(w))
                 .alias("reach_weighted_sentiment"),
                 F.sum(w).cast("long").alias("reach")))


def topic_share(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Per day with a topic and a post: posts, posts mentioning the topic, and the share."""
    tagged = posts.join(F.broadcast(topics.select("date", "daily_top_word")), "date")
    mentions = F.array_contains(word_tokens("text"), F.col("daily_top_word"))
    return (tagged.groupBy("date", "daily_top_word")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(mentions, 1)).alias("topic_posts"))
            .withColumn("topic_share", F.col("topic_posts") / F.col("posts")))


def topic_opinion(posts: DataFrame, topics: DataFrame, days: int = 7) -> DataFrame:
    """Per topic day and each of the ``days`` days from it on: the posts that mention the day's
    topic and their mean score. A topic of several days is followed from each."""
    # A few rows per day of the calendar, so they are broadcast.
    followed = (topics.select(F.col("date").alias("topic_date"), "daily_top_word",
                              F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("days_after"))
                .withColumn("date", F.date_add("topic_date", F.col("days_after"))))
    mentions = (posts.withColumn("_tokens", word_tokens("text"))
                .join(F.broadcast(followed), "date")
                .where(F.array_contains("_tokens", F.col("daily_top_word")))
                .groupBy("topic_date", "days_after")
                .agg(F.count(F.lit(1)).alias("posts"),
                     F.avg("sentiment").alias("average_sentiment")))
    return followed.join(mentions, ["topic_date", "days_after"], "left").select(
        "topic_date", "daily_top_word", "days_after",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), "average_sentiment")
