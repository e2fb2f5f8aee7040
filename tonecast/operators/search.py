"""A stored word index of the articles, and full-text search by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonecast.functions.text import word_tokens
from tonecast.operators.topics import stop_word_set, top_words

# Matches of an article with a day's word that one task scores.
MATCHES_PER_TASK = 500_000


def word_occurrences(articles: DataFrame) -> DataFrame:
    """How often every word occurs in every article, with the article's day and number of words.
    ``articles`` has one row for each.

    Words are counted within the row, where equal ones stand side by side once they are sorted, so
    no task has to keep the words of many articles at once."""
    tokens = articles.select("news_id", "date", F.sort_array(word_tokens("body_text")).alias("_t"))
    placed = F.transform("_t", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    firsts = tokens.withColumn("_firsts", F.filter(
        placed, lambda p: ~F.get("_t", p["at"] - 1).eqNullSafe(p["word"])))
    counted = F.transform("_firsts", lambda p, i: F.struct(p["word"].alias("word"), (
        F.coalesce(F.get("_firsts", i + 1)["at"], F.size("_t")) - p["at"]).cast("long")
        .alias("occurrences")))
    return (firsts.select("news_id", "date", F.size("_t").alias("words"), F.explode(counted).alias("_c"))
            .select("_c.word", "news_id", "date", "words", "_c.occurrences"))


def store_word_index(articles: DataFrame, path: str) -> DataFrame:
    """Write the ``word_occurrences`` of the articles. The rows are sorted by word, so a search reads
    only the parts with its words."""
    index = word_occurrences(articles)
    (index.repartitionByRange("word", "news_id").sortWithinPartitions("word", "news_id")
     .write.mode("overwrite").parquet(path))
    return articles.sparkSession.read.schema(index.schema).parquet(path)


def day_queries(index: DataFrame, stop_words: DataFrame, k: int = 3) -> DataFrame:
    """Each day's ``k`` most frequent non-stop words: ``date, word, rank``."""
    counts = index.groupBy("date", "word").agg(F.sum("occurrences").alias("count"))
    return top_words(counts.join(stop_word_set(stop_words), "word", "left_anti"), k).select(
        "date", "word", "rank")


def search(index: DataFrame, queries: DataFrame, places: int = 10) -> DataFrame:
    """The articles that match each day's query best. Rare words count more, repeated ones less and
    less, and all of them less in long articles. Equal scores go by ``news_id``."""
    # Each day has a few words, so there are no more of them than the calendar allows.
    asked = dict(map(tuple, queries.groupBy("word").count().collect()))
    found = index.where(F.col("word").isin(list(asked)))
    articles = index.select("news_id").distinct().count()
    mean_words = F.lit((index.agg(F.sum("occurrences")).first()[0] or 0) / (articles or 1))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.ln(1 + (articles - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f = F.col("occurrences")
    weight = f / (f + 1.2 * (0.25 + 0.75 * F.col("words") / mean_words))
    asked_for = queries.join(holding, "word").select("date", "word", "rank", rarity.alias("rarity"))
    # A common word matches most articles, for every day that asks for it.
    matches = sum(asked[word] * n for word, n in found.groupBy("word").count().collect())
    by_article = found.drop("date").repartition(matches // MATCHES_PER_TASK + 1, "news_id")
    scores = (by_article.join(F.broadcast(asked_for), "word").groupBy("date", "news_id")
              .agg(*[F.sum(F.when(F.col("rank") == r, F.col("rarity") * weight)).alias(str(r))
                     for r in (1, 2, 3)]))
    # Added up in the order of the query, so equal articles have equal scores.
    total = sum((F.coalesce(F.col(str(r)), F.lit(0.0)) for r in (2, 3)),
                F.coalesce(F.col("1"), F.lit(0.0)))
    place = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("match_score"), "news_id"))
    best = (scores.select("date", "news_id", total.alias("match_score"))
            .withColumn("place", place).where(F.col("place") <= places))
    text = queries.groupBy("date").agg(F.concat_ws(" ", F.array_sort(
        F.collect_list(F.struct("rank", "word")))["word"]).alias("query"))
    return best.join(F.broadcast(text), "date").select("date", "query", "place", "news_id",
                                                       "match_score")
