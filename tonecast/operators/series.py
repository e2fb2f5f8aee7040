"""Daily polarity series of news and posts, and the comparisons between them.

All series hold one row per day (or week, or lag), so after the first aggregation every step
here works on tables bounded by the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def news_series(scored_articles: DataFrame) -> DataFrame:
    """Per day: mean non-null score of the topic articles and their number."""
    return scored_articles.groupBy("date").agg(
        F.avg("sentiment").alias("average_sentiment"), F.count(F.lit(1)).alias("items"))


def post_series(scored_posts: DataFrame) -> DataFrame:
    """Per UTC day of event time: mean non-null score of distinct posts and their number."""
    return (scored_posts.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.avg("sentiment").alias("average_sentiment"),
                 F.count(F.lit(1)).alias("items")))


def _pearson(x: str, y: str) -> F.Column:
    # corr() raises on a constant series under ANSI mode; try_divide gives null instead.
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def paired(news: DataFrame, posts: DataFrame, lag: int = 0) -> DataFrame:
    """News of day d beside posts of day d + lag, both non-null."""
    n = news.where(F.col("average_sentiment").isNotNull()).select(
        F.col("date").alias("news_date"), F.col("average_sentiment").alias("x"))
    p = posts.where(F.col("average_sentiment").isNotNull()).select(
        F.col("date").alias("post_date"), F.col("average_sentiment").alias("y"))
    return n.join(p, F.col("post_date") == F.date_add("news_date", lag))


def correlation(news: DataFrame, posts: DataFrame, min_days: int = 3) -> DataFrame:
    """Sample Pearson correlation over days present in both series; null below ``min_days``
    pairs or when either side is constant."""
    pairs = paired(news, posts)
    return pairs.agg(F.count(F.lit(1)).alias("n_days"), _pearson("x", "y").alias("r")).select(
        "n_days", F.when(F.col("n_days") >= min_days, F.col("r")).alias("correlation"))


def lead_lag(news: DataFrame, posts: DataFrame, max_lag: int = 3,
             min_days: int = 3) -> DataFrame:
    """Correlation of news on day d with posts on day d + lag for every lag in
    [-max_lag, max_lag]. A peak at a positive lag means news leads."""
    n = news.where(F.col("average_sentiment").isNotNull()).select(
        F.col("date").alias("news_date"), F.col("average_sentiment").alias("x"))
    p = posts.where(F.col("average_sentiment").isNotNull()).select(
        F.col("date").alias("post_date"), F.col("average_sentiment").alias("y"))
    shifted = (n.withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
               .withColumn("post_date", F.date_add("news_date", F.col("lag"))))
    pairs = shifted.join(p, "post_date")
    stats = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("n_days"),
                                     _pearson("x", "y").alias("r"))
    lags = news.sparkSession.range(-max_lag, max_lag + 1).select(
        F.col("id").cast("int").alias("lag"))
    return (lags.join(stats, "lag", "left")
            .select("lag", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    F.when(F.col("n_days") >= min_days, F.col("r")).alias("correlation")))


def by_medium(news: DataFrame, posts: DataFrame) -> DataFrame:
    """Both series stacked with a ``medium`` column (``news`` or ``posts``)."""
    return (news.select(F.lit("news").alias("medium"), "date", "average_sentiment")
            .unionByName(posts.select(F.lit("posts").alias("medium"), "date",
                                      "average_sentiment")))


def sentiment_change(news: DataFrame, posts: DataFrame) -> DataFrame:
    """Per medium and day with an average: the change since the previous observed day."""
    both = by_medium(news, posts).where(F.col("average_sentiment").isNotNull())
    w = Window.partitionBy("medium").orderBy("date")
    return (both.withColumn("previous_date", F.lag("date").over(w))
            .withColumn("change", F.col("average_sentiment")
                        - F.lag("average_sentiment").over(w)))


def rolling_mean(news: DataFrame, posts: DataFrame, days: int = 7) -> DataFrame:
    """Per medium and day: mean of the daily averages over the ``days`` calendar days ending at
    the day, missing days skipped."""
    both = (by_medium(news, posts).where(F.col("average_sentiment").isNotNull())
            .withColumn("_day", F.unix_date("date")))
    w = Window.partitionBy("medium").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (both.withColumn("rolling_7d", F.avg("average_sentiment").over(w))
            .withColumn("days_in_window", F.count(F.lit(1)).over(w).cast("int"))
            .drop("_day"))


def weekly_rollup(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Per medium and ISO week (Monday start): items and the mean of their non-null scores."""
    items = (articles.select(F.lit("news").alias("medium"), "date", "sentiment")
             .unionByName(posts.where(F.col("date").isNotNull())
                          .select(F.lit("posts").alias("medium"), "date", "sentiment")))
    return (items.groupBy("medium", F.date_trunc("week", "date").cast("date")
                          .alias("week_start"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.avg("sentiment").alias("average_sentiment")))


def side_by_side(news: DataFrame, posts: DataFrame, large: float = 0.2) -> DataFrame:
    """Per day in either series: both averages, their gap and whether it is large."""
    n = news.select("date", F.col("average_sentiment").alias("news_average"))
    p = posts.select("date", F.col("average_sentiment").alias("posts_average"))
    gap = F.col("posts_average") - F.col("news_average")
    return (n.join(p, "date", "full")
            .withColumn("gap", gap)
            .withColumn("large_gap", F.abs(F.col("gap")) >= large))


def lead_regression(news: DataFrame, posts: DataFrame, min_days: int = 3) -> DataFrame:
    """Least squares of posts on day d against news on day d - 1: slope, intercept and R²,
    null below ``min_days`` pairs or when news is constant."""
    pairs = paired(news, posts, lag=1)
    stats = pairs.agg(F.count(F.lit(1)).alias("n_days"),
                      F.covar_samp("x", "y").alias("sxy"), F.var_samp("x").alias("sxx"),
                      F.var_samp("y").alias("syy"), F.avg("x").alias("mx"),
                      F.avg("y").alias("my"))
    ok = (F.col("n_days") >= min_days) & (F.col("sxx") > 0)
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    r2 = (F.when(F.col("syy") == 0, F.lit(1.0))
          .otherwise(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))))
    return stats.select(
        "n_days",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, r2).alias("r_squared"))


def tone_shifts(news: DataFrame, posts: DataFrame, days: int = 7,
                min_score: float = 3.0) -> DataFrame:
    """Per medium and day: the tone before and after, and whether it ``shifted`` there for good.

    The daily averages of the ``days`` days before a day are compared with those from it on
    (missing days skipped; days with fewer than three on either side are left out). ``score`` is
    the difference of their means in standard errors. A shift scores ``min_score`` or more in
    either direction and more than any day less than ``days`` away; of equal ones the first
    counts."""
    both = (by_medium(news, posts).where(F.col("average_sentiment").isNotNull())
            .withColumn("_day", F.unix_date("date")))
    w = Window.partitionBy("medium").orderBy("_day")
    sides = {"before": w.rangeBetween(-days, -1), "after": w.rangeBetween(0, days - 1)}
    for side, frame in sides.items():
        n = F.count(F.lit(1)).over(frame)
        both = (both.withColumn(side, F.avg("average_sentiment").over(frame))
                .withColumn(f"_error_{side}", F.when(
                    n >= 3, F.var_samp("average_sentiment").over(frame) / n)))
    # The lower bound keeps the score finite where both sides are constant.
    error = F.greatest(F.sqrt(F.col("_error_before") + F.col("_error_after")), F.lit(1e-6))
    place = F.struct(F.abs("score"), -F.col("_day"))
    return (both.withColumn("shift", F.col("after") - F.col("before"))
            .where("_error_before is not null and _error_after is not null")
            .withColumn("score", F.col("shift") / error)
            .withColumn("shifted", (F.abs("score") >= min_score)
                        & (F.max(place).over(w.rangeBetween(1 - days, days - 1)) == place))
            .select("medium", "date", "before", "after", "shift", "score", "shifted"))
