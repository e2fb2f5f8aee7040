"""Word counting, stop words, the daily word ranking and the day's topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.functions.text import iso_instant, utc_date, word_tokens
from tonecast.operators.ordering import global_position


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Stop words cleaned like article text (``don't`` -> ``dont``, ``The`` -> ``the``);
    blank lines are ignored. One row per distinct word."""
    return (stop_words.select(F.explode(word_tokens("word")).alias("word"))
            .distinct())


def day_words(texts: DataFrame, day_col: str = "date", text_col: str = "body_text",
              stop_words: DataFrame | None = None) -> DataFrame:
    """One row per token occurrence: ``(day, word)``. With ``stop_words`` the stop words are
    removed; the stop set is a bounded list, which Spark broadcasts by its measured size."""
    words = (texts.where(F.col(day_col).isNotNull())
             .select(F.col(day_col).alias("date"),
                     F.explode(word_tokens(text_col)).alias("word")))
    if stop_words is not None:
        words = words.join(stop_word_set(stop_words), "word", "left_anti")
    return words


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences of each word per day. Partial aggregation collapses a hot word map-side,
    so a word that makes up a large share of the text does not skew the shuffle."""
    return words.groupBy("date", "word").agg(F.count(F.lit(1)).alias("count"))


def distinct_words(ranking: DataFrame) -> DataFrame:
    """The day's distinct ranked words."""
    return ranking.select("date", "word").distinct()


def by_count() -> list[Column]:
    """The ranking's order: most frequent first, ties by word."""
    return [F.col("count").desc(), F.col("word").asc()]


def rank_words(counts: DataFrame) -> DataFrame:
    """Rank 1..n per day: count descending, then word in code-point order (no ties). A day's
    vocabulary is shared out over several tasks."""
    return global_position(counts, by_count(), "rank", within="date")


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ranked words of each day. A rank filter over a window is planned as a
    group limit that trims each day to ``k`` rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("date").orderBy(*by_count()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def daily_topics(counts: DataFrame) -> DataFrame:
    """The day's topic: its rank-1 word, with the count, the runner-up's count and a tie flag."""
    best = top_words(counts, 2)
    return (best.groupBy("date")
            .agg(F.max(F.when(F.col("rank") == 1, F.col("word"))).alias("daily_top_word"),
                 F.max(F.when(F.col("rank") == 1, F.col("count"))).alias("count"),
                 F.max(F.when(F.col("rank") == 2, F.col("count"))).alias("runner_up_count"))
            .withColumn("tied", F.coalesce(F.col("runner_up_count") == F.col("count"),
                                           F.lit(False))))


def topic_phrase(counts: DataFrame, k: int = 3) -> DataFrame:
    """The day's top ``k`` words joined by single spaces in rank order."""
    best = top_words(counts, k)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "word")))
    return (best.groupBy("date")
            .agg(ordered.alias("_w"))
            .select("date", F.concat_ws(" ", F.col("_w.word")).alias("topic_phrase"),
                    F.size("_w").alias("words")))


def daily_vocabulary(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per day with an article: articles, distinct and total non-stop tokens."""
    words = day_words(articles, stop_words=stop_words)
    per_word = word_counts(words)
    vocab = per_word.groupBy("date").agg(F.count(F.lit(1)).alias("distinct_words"),
                                         F.sum("count").alias("tokens"))
    days = articles.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("articles"))
    return (days.join(vocab, "date", "left")
            .select("date", "articles",
                    F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
                    F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")))


def approx_daily_vocabulary(articles: DataFrame, stop_words: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each day's distinct non-stop words. Each task keeps one
    fixed-size sketch per day, so no per-word shuffle is needed."""
    words = day_words(articles, stop_words=stop_words)
    return words.groupBy("date").agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words_estimate"))


def topic_streaks(topics: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with the same topic.

    Gaps-and-islands: ``date - row_number`` is constant along a run of consecutive days of one
    word. Topics hold one row per day, so the table is bounded by the calendar."""
    w = Window.partitionBy("daily_top_word").orderBy("date")
    runs = topics.select("daily_top_word", "date").withColumn(
        "_island", F.date_sub(F.col("date"), F.row_number().over(w)))
    return (runs.groupBy("daily_top_word", "_island")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_island"))


def trending_words(counts: DataFrame, days: int = 28, least: float = 10.83) -> DataFrame:
    """Per day: the non-stop words used unusually often against the ``days`` days before, ranked by
    how unlikely that is by chance (log-likelihood ratio; 10.83 is once in 1,000).

    A word has one row per day, so its window is bounded by the calendar, and a day's ranking holds
    only the words that stand out."""
    day = F.unix_date("date")
    back = Window.orderBy(day).rangeBetween(-days, -1)
    # One row per day.
    totals = (counts.groupBy("date").agg(F.sum("count").alias("all_now"))
              .withColumn("all_before", F.sum("all_now").over(back)))
    a, b = F.col("count"), F.col("background_count")
    c, d = F.col("all_now"), F.col("all_before")
    expected = (a + b) / (c + d)
    ratio = 2 * (a * F.ln(a / (c * expected))
                 + F.when(b > 0, b * F.ln(F.greatest(b, F.lit(1)) / (d * expected))).otherwise(0.0))
    of_word = Window.partitionBy("word").orderBy(day).rangeBetween(-days, -1)
    hot = (counts.withColumn("background_count", F.coalesce(F.sum("count").over(of_word), F.lit(0)))
           .join(F.broadcast(totals), "date").where(d > 0)
           .withColumn("unusualness", ratio)
           .where((a * d > b * c) & (F.col("unusualness") > least)))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("unusualness"), "word"))
    return hot.select("date", "word", "count", "background_count", "unusualness", rank.alias("rank"))


def topic_restatements(landed: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How each day's topic changed as articles landed late or were revised: one row per day and
    ``landed_date`` at which the topic became another one, with the one before.

    A version of an article counts from its landing until the next version lands. Word counts are
    summed from these comings and goings, so no landing day counts the articles again."""
    body = F.col("fields.bodyText")
    versions = (landed.groupBy("id", "landed_date")
                .agg(F.max_by(F.struct("webPublicationDate", body.alias("body_text")),
                              F.struct(body)).alias("_v"))
                .withColumn("until", F.lead("landed_date").over(
                    Window.partitionBy("id").orderBy("landed_date")))
                .select(utc_date(iso_instant("_v.webPublicationDate")).alias("date"),
                        "landed_date", "until", "_v.body_text")
                .where(F.col("date").isNotNull()))
    words = (versions.select("date", "landed_date", "until",
                             F.explode_outer(word_tokens("body_text")).alias("word"))
             .groupBy("date", "landed_date", "until", "word").agg(F.count("word").alias("n")))
    moves = words.select("date", "word", F.explode(F.array(
        F.struct(F.col("landed_date").alias("at"), F.col("n")),
        F.struct(F.col("until").alias("at"), (-F.col("n")).alias("n")))).alias("_m")).select(
        "date", "word", "_m.*").where(F.col("at").isNotNull())
    steps = moves.groupBy("date", "word", "at").agg(F.sum("n").alias("n"))
    over_time = Window.partitionBy("date", "word").orderBy("at")
    counts = (steps.join(stop_word_set(stop_words), "word", "left_anti")
              .where(F.col("word").isNotNull())
              .withColumn("next", F.lead("at").over(over_time))
              .withColumn("count", F.sum("n").over(over_time)).where(F.col("count") > 0))
    # One row per day and landing day that touches it: bounded by the calendar, so broadcast.
    changes = steps.select("date", F.col("at").alias("landed_date")).distinct()
    best = (counts.join(F.broadcast(changes), "date")
            .where((F.col("landed_date") >= F.col("at"))
                   & (F.col("next").isNull() | (F.col("landed_date") < F.col("next"))))
            .groupBy("date", "landed_date")
            .agg(F.min(F.struct((-F.col("count")).alias("less"), "word")).alias("_top")))
    known = changes.join(best, ["date", "landed_date"], "left").select(
        "date", "landed_date", F.col("_top.word").alias("daily_top_word"),
        (-F.col("_top.less")).alias("count"))
    previous = F.lag("daily_top_word").over(Window.partitionBy("date").orderBy("landed_date"))
    return known.withColumn("previous_top_word", previous).where(
        ~F.col("daily_top_word").eqNullSafe(F.col("previous_top_word")))
