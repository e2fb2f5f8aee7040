"""Lexicon polarity scoring.

A lexicon is a table ``(word, polarity_milli)`` with unique words and integer polarities in
[-1000, 1000]. A text's score is ``sum(polarity_milli) / (1000 * hits)`` over its tokens found in
the lexicon, repeats included; no hit scores 0.0 and null text scores null. Integer sums make the
score independent of row order and of how the input is split.

Texts are scored by a join: their tokens, with only the row's key beside them, meet the lexicon and
are summed by key. Spark chooses the join by the lexicon's measured size, so a lexicon of any size
gives the same scores. Where no column identifies a row, the text itself is the key, since a score
depends on nothing else. Streams score each micro-batch this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.functions.text import word_tokens

# Words that flip the polarity of the lexicon hit that follows them.
NEGATORS = ["not", "never", "no", "dont", "doesnt", "didnt", "isnt", "wasnt", "wont", "cant",
            "cannot"]


def lexicon_hits(texts: DataFrame, key: list[str], text_col: str, lexicon: DataFrame,
                 neighbours: bool = False) -> DataFrame:
    """One row per token found in the lexicon: the ``key`` columns, ``word``, ``polarity_milli``
    and, with ``neighbours``, the two tokens before it, ``previous`` and ``before_previous``."""
    tokens = texts.select(*key, word_tokens(text_col).alias("_tokens"))
    if neighbours:
        placed = F.transform("_tokens", lambda word, i: F.struct(
            word.alias("word"), F.get("_tokens", i - 1).alias("previous"),
            F.get("_tokens", i - 2).alias("before_previous")))
        words = tokens.select(*key, F.explode_outer(placed).alias("_w")).select(*key, "_w.*")
    else:
        words = tokens.select(*key, F.explode_outer("_tokens").alias("word"))
    return words.join(lexicon.where(F.col("polarity_milli").isNotNull())
                      .select("word", "polarity_milli"), "word")


def with_hit_sums(df: DataFrame, text_col: str, lexicon: DataFrame, sums: dict[str, Column],
                  key: str | None = None, neighbours: bool = False) -> DataFrame:
    """Add ``sums``, integer aggregates over the lexicon hits of ``text_col``: 0 without a hit, null
    for null text. ``key`` names a column that identifies a row; without it rows may repeat, and
    each distinct text is summed once."""
    row = key or "_text"
    if key:
        keyed = texts = df
    else:
        keyed = df.withColumn(row, F.sha2(text_col, 256))
        texts = keyed.groupBy(row).agg(F.first(text_col).alias(text_col))
    # The key comes out of the aggregate, or the join's null check on it would be pushed down to the
    # source and Spark would no longer see that both branches share their first shuffle.
    found = (lexicon_hits(texts.withColumnRenamed(row, "_row"), ["_row"], text_col, lexicon,
                          neighbours)
             .groupBy("_row").agg(F.max("_row").alias(row),
                                  *[total.alias(name) for name, total in sums.items()])
             .drop("_row"))
    filled = {name: F.when(F.col(text_col).isNotNull(), F.coalesce(name, F.lit(0))).cast("long")
              for name in sums}
    joined = keyed.join(found, row, "left").withColumns(filled)
    return joined if key else joined.drop(row)


def mean_score(total: str, hits: str, unit: float = 1000.0) -> Column:
    """``total`` in ``unit`` parts over ``hits``; 0.0 without a hit, null for null text."""
    return (F.when(F.col(hits) == 0, F.lit(0.0))
            .otherwise(F.col(total) / (F.lit(unit) * F.col(hits))))


def with_scores(df: DataFrame, text_col: str, lexicon: DataFrame, key: str | None = None,
                hits_col: str = "hits", sentiment_col: str = "sentiment",
                total_col: str | None = None) -> DataFrame:
    """Add the hit count and score of ``text_col`` (and optionally the integer total)."""
    total = total_col or "_total"
    sums = {hits_col: F.count(F.lit(1)), total: F.sum("polarity_milli")}
    scored = with_hit_sums(df, text_col, lexicon, sums, key).withColumn(
        sentiment_col, mean_score(total, hits_col))
    return scored if total_col else scored.drop(total)


def is_negator(word: str) -> Column:
    return F.coalesce(F.col(word).isin(NEGATORS), F.lit(False))


def negation_aware(df: DataFrame, text_col: str, lexicon: DataFrame,
                   key: str | None = None) -> DataFrame:
    """Add ``hits``, ``negated_hits`` and ``sentiment`` where a hit right after a negator
    counts -0.5 times its polarity. Halves are summed as integers (value * 2) to stay exact."""
    negated, value = is_negator("previous"), F.col("polarity_milli")
    sums = {"hits": F.count(F.lit(1)), "negated_hits": F.count_if(negated),
            "_doubled": F.sum(F.when(negated, -value).otherwise(value * 2))}
    return (with_hit_sums(df, text_col, lexicon, sums, key, neighbours=True)
            .withColumn("sentiment", mean_score("_doubled", "hits", 2000.0)).drop("_doubled"))
